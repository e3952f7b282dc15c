"""Data ingestion, validation and export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import schemas
from matinee.jobs.features import build_features
from matinee.operators.history import union_with_source_name
from matinee.operators.partitioning import ensure_min_partitions
from matinee.operators.quality import OK, count_field_parse_statuses, validate_ratings
from matinee.plans import inputs
from matinee.sources.libsvm import read_libsvm
from matinee.sources.raw_files import STATUS_KEPT, parse_movie_lines, read_lines
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.tables import read_input, read_inputs, write_table


def repair_movie_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair movie lines with commas in the title, and report the reason for each rejected line.

    Valid and rejected lines are written separately so that rejects can be fixed and reprocessed.
    """
    workspace = inputs.create_workspace_with_files(spark, sf_dir, "movie")
    parsed = parse_movie_lines(read_lines(spark, workspace.movie_file))
    output_dir = new_scratch_path(spark, "repaired")
    is_valid = F.col("status") == STATUS_KEPT
    valid_lines = write_table(parsed.filter(is_valid), f"{output_dir}/kept")
    return valid_lines.union(
        write_table(parsed.filter(~is_valid), f"{output_dir}/rejected")
    )


def csv_field_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count parsed, missing and unparsable values per field in the user and rating files."""

    def build_report(source: str, schema: str) -> DataFrame:
        lines = ensure_min_partitions(read_input(spark, sf_dir, f"{source}_lines"))
        return count_field_parse_statuses(lines, schema).select(
            F.lit(source).alias("source_name"), "*"
        )

    return build_report("user", schemas.VIEWERS).union(
        build_report("rating", schemas.RATINGS)
    )


def rating_integrity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count historical and new ratings by validation result, and quarantine invalid rows."""
    ratings, new_ratings, viewers, movies = read_inputs(
        spark, sf_dir, "ratings", "new_ratings", "viewers", "movies"
    )
    validated = validate_ratings(
        union_with_source_name(ratings=ratings, new_ratings=new_ratings),
        viewers,
        movies,
    )
    validated = materialize(validated, "verdicts")
    write_table(
        validated.filter(F.col("verdict") != OK), new_scratch_path(spark, "quarantine")
    )
    return validated.groupBy("source_name", "verdict").agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )


def prepare_rating_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a random 70/30 train/test split of the raw ratings and return the stored rows."""
    workspace = inputs.create_workspace_with_files(spark, sf_dir, "rating")
    build_features(spark, workspace, "rating")
    return workspace.read_splits(spark)


def libsvm_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the ranker's training examples in LibSVM format and read them back."""
    feature_space = inputs.build_feature_space(spark, sf_dir)
    path = new_scratch_path(spark, "libsvm")
    feature_space.export_libsvm(read_input(spark, sf_dir, "ratings"), path)
    vector = F.unwrap_udt("features")
    return read_libsvm(spark, path, len(feature_space.names)).select(
        "label",
        vector["size"].alias("width"),
        F.transform(vector["indices"], lambda index: index + 1).alias("indices"),
        vector["values"].alias("feature_values"),
    )
