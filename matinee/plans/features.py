"""Queries that build and inspect user and movie features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.defaults import TITLE_VECTOR_SIZE
from matinee.functions import genres
from matinee.functions.titles import release_year, strip_year, title_tokens
from matinee.functions.vectors import vector_columns
from matinee.jobs.features import build_features
from matinee.models.genre_classifier import GenreClassifier
from matinee.models.title_embedding import embed_titles, fit_word_vectors
from matinee.operators import catalogue
from matinee.operators.feature_tables import MovieFeatureTable, UserFeatureTable
from matinee.operators.features import title_vector_columns
from matinee.operators.history import get_distinct_users
from matinee.operators.lookups import attach
from matinee.operators.profiles import PROFILE_FIELD_TYPES, with_imputed_profiles
from matinee.operators.splits import TRAIN, draw_split
from matinee.plans import inputs
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.raw_files import select_valid_movies, parse_movie_lines, read_lines
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.tables import (
    read_input,
    read_inputs,
    read_table,
    create_small_dataframe,
)


def build_movie_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the movie feature table (genre flags, year and title vector) from the raw catalogue."""
    workspace = inputs.create_workspace_with_files(spark, sf_dir, "movie")
    build_features(spark, workspace, "movie")
    feature_table = MovieFeatureTable(spark, workspace.movie_features)
    return feature_table.decoded().withColumnRenamed("genres", "flags_set")


def build_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the user feature table from the raw file, one-hot encoding gender and occupation."""
    workspace = inputs.create_workspace_with_files(spark, sf_dir, "user")
    build_features(spark, workspace, "user")
    return UserFeatureTable(spark, workspace.user_features).rows()


def build_all_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the feature job on all three raw files and compare lines read with rows written."""
    workspace = inputs.create_workspace_with_files(spark, sf_dir, "all")
    build_features(spark, workspace, "all")
    sources = {
        "movie": (workspace.movie_file, read_table(spark, workspace.movie_features)),
        "user": (workspace.user_file, read_table(spark, workspace.user_features)),
        "rating": (workspace.rating_file, workspace.read_splits(spark)),
    }
    row_counts = (
        output_df.agg(F.count("*").alias("rows_written")).select(
            F.lit(name).alias("source_name"),
            read_lines(spark, raw_file).agg(F.count("*")).scalar().alias("lines_read"),
            "rows_written",
        )
        for name, (raw_file, output_df) in sources.items()
    )
    return reduce(DataFrame.union, row_counts)


def genre_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the genres in encoding order, with their flag column names and movie counts."""
    vocabulary = catalogue.build_genre_vocabulary(read_input(spark, sf_dir, "movies"))
    rows = [
        (genre.name, index, genres.flag_name(genre.name), genre.movie_count)
        for index, genre in enumerate(vocabulary)
    ]
    schema = "genre string, slot int, flag_column string, movie_count bigint"
    return create_small_dataframe(spark, rows, schema)


def genre_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-hot encode each movie's genres by exact and by substring match, for comparison."""
    movies = read_input(spark, sf_dir, "movies")
    vocabulary = [genre.name for genre in catalogue.build_genre_vocabulary(movies)]
    return movies.select(
        "movie_id",
        genres.genre_flags(F.col("genres"), vocabulary, "name").alias("name_flags"),
        genres.genre_flags(F.col("genres"), vocabulary, "substring").alias(
            "substring_flags"
        ),
    )


def title_year_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each title into its release year, the title without the year, and tokens to embed."""
    title = F.col("title")
    return read_input(spark, sf_dir, "movies").select(
        "movie_id",
        release_year(title).alias("release_year"),
        strip_year(title).alias("short_title"),
        title_tokens(title).alias("tokens"),
    )


def title_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a three-dimensional skip-gram vector for every word in the titles."""
    word_vectors = fit_word_vectors(read_input(spark, sf_dir, "movies"))
    return word_vectors.select(
        "word", "occurrences", *vector_columns("vector", ["v1", "v2", "v3"])
    )


def title_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's title tokens, their vectors, and the mean vector used by the ranker."""
    movies = read_input(spark, sf_dir, "movies")
    return embed_titles(movies, fit_word_vectors(movies)).select(
        "movie_id", "tokens", "word_vectors", *title_vector_columns(TITLE_VECTOR_SIZE)
    )


def encode_new_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a batch of raw movies to the movie feature table, preserving its schema."""
    path = new_scratch_path(spark, "movie-features")
    MovieFeatureTable.create(read_input(spark, sf_dir, "movies"), path, title_size=0)
    feature_table = MovieFeatureTable(spark, path)
    new_movies = select_valid_movies(
        parse_movie_lines(read_input(spark, sf_dir, "movie_lines"))
    )
    new_movies = materialize(new_movies, "movies")
    feature_table.append(new_movies)
    # The table does not store unseen genres, so re-encode the batch and semi-join it to the table.
    stored_features = feature_table.rows().select(
        "movie_id", feature_table.flags().alias("flags"), "release_year"
    )
    return (
        feature_table.encode(new_movies)
        .join(stored_features, stored_features.columns, "left_semi")
        .select(
            "movie_id",
            F.col("flags").alias("name_flags"),
            "unseen_genres",
            "release_year",
        )
    )


def ratings_with_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left-join ratings to user and movie attributes, which are null for unknown users or movies."""
    ratings, viewers = read_inputs(spark, sf_dir, "ratings", "viewers")
    joined = attach(
        ratings.select(*USER_MOVIE_KEYS, "rating"),
        "left",
        user_id=viewers.select("user_id", *PROFILE_FIELD_TYPES),
        movie_id=inputs.catalogue(spark, sf_dir).drop("title"),
    )
    genre_names = F.col("genres").alias("genre_names")
    return joined.select(
        *USER_MOVIE_KEYS, "rating", *PROFILE_FIELD_TYPES, "release_year", genre_names
    )


def training_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the labelled feature vectors used to train the linear ranker."""
    return inputs.build_feature_space(spark, sf_dir).examples(
        inputs.read_partitioned_ratings(spark, sf_dir)
    )


def impute_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing profile fields for every viewer and every active user."""
    viewers, new_ratings = read_inputs(spark, sf_dir, "viewers", "new_ratings")
    return with_imputed_profiles(get_distinct_users(viewers, new_ratings), viewers)


def predict_missing_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a genre from each movie's title, holding out the `test` split for evaluation."""
    genre_labels = F.array_remove("genres", genres.NO_GENRES)
    split = F.when(F.size("genres") == 0, "unlabelled").otherwise(
        draw_split("movie_id")
    )
    movies = inputs.catalogue(spark, sf_dir).withColumn("genres", genre_labels)
    movies = movies.withColumn("split_name", split)
    classifier = GenreClassifier.fit(movies.filter(F.col("split_name") == TRAIN))
    return classifier.predict(movies).select(
        "movie_id", "split_name", "predicted_genre"
    )
