"""Schemas of the stored tables. Timestamps are epoch seconds; ratings are always read as doubles."""

MOVIES = "movie_id bigint, title string, genres string"
VIEWERS = "user_id bigint, gender string, age int, occupation int, zip_code string"
RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
LANDED_RATINGS = f"{RATINGS}, batch_at bigint"
SERVED_RECS = "user_id bigint, movie_id bigint, prediction double, served_at bigint"
WEIGHTS = "feature string, weight double"
USER_FACTORS = "user_id bigint, factors array<float>"
MOVIE_FACTORS = "movie_id bigint, factors array<float>"
RAW_LINES = "raw_line string"

USER_MOVIE_KEYS = ["user_id", "movie_id"]
