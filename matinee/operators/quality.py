"""Data quality checks that report which input is dropped before it reaches the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.parsing import parse_field
from matinee.functions.ratings import has_ids, has_rating, is_rankable
from matinee.operators.lookups import attach
from matinee.sources.raw_files import get_field_types

OK = "ok"


def count_field_parse_statuses(lines: DataFrame, schema: str) -> DataFrame:
    """Count the nonblank lines in which each field is `parsed`, `absent` or `unparsable`."""
    field_types = get_field_types(schema)
    split_lines = lines.filter(F.trim("raw_line") != "").select(
        F.split("raw_line", ",", len(field_types) + 1).alias("fields")
    )
    reports = []
    for position, (name, dtype) in enumerate(field_types.items()):
        raw_value = F.nullif(F.get("fields", position), F.lit(""))
        present_count = F.count(raw_value)
        parsed_count = F.count(parse_field(raw_value, dtype))
        reports.append(
            F.struct(
                F.lit(name).alias("field_name"),
                parsed_count.alias("parsed"),
                (F.count("*") - present_count).alias("absent"),
                (present_count - parsed_count).alias("unparsable"),
            )
        )
    return split_lines.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def validate_ratings(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add `verdict`: the first failed check that excludes the row from ranker training, or `ok`."""
    verdict = (
        F.when(~has_ids(), "null_id")
        .when(~has_rating(), "no_rating")
        .when(F.col("rankable").isNull(), "unknown_user")
        .when(~F.col("rankable"), "incomplete_user")
        .when(F.col("listed").isNull(), "unknown_movie")
        .otherwise(OK)
    )
    joined = attach(
        ratings,
        "left",
        user_id=viewers.select("user_id", is_rankable().alias("rankable")),
        movie_id=movies.select("movie_id", F.lit(True).alias("listed")),
    )
    return joined.select(*ratings.columns, verdict.alias("verdict"))
