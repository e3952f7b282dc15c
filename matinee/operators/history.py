"""Queries over users' rating history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import has_ids, is_rankable
from matinee.operators.lookups import attach
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.scratch import materialize


def union_ratings(*dfs: DataFrame) -> DataFrame:
    """Union rating DataFrames without deduplicating."""
    return reduce(
        DataFrame.union,
        (df.select(*USER_MOVIE_KEYS, "rating", "rated_at") for df in dfs),
    )


def union_with_source_name(**sources: DataFrame) -> DataFrame:
    """Union rating DataFrames, setting `source_name` to each one's keyword argument name."""
    tagged = (
        union_ratings(df).withColumn("source_name", F.lit(name))
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, tagged)


def get_rated_pairs(*dfs: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs across the inputs, regardless of rating value."""
    pairs = reduce(DataFrame.union, (df.select(*USER_MOVIE_KEYS) for df in dfs))
    return pairs.filter(has_ids()).distinct()


def get_distinct_users(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values across the inputs."""
    users = reduce(DataFrame.union, (df.select("user_id") for df in dfs))
    return users.dropna().distinct()


def get_active_users(ratings: DataFrame) -> DataFrame:
    """Materialize the distinct users in `ratings` for use in semi joins.

    Once their size is known, Spark can broadcast a small user set and avoid a shuffle.
    """
    return materialize(get_distinct_users(ratings), "active-users")


def get_user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Filter `ratings` to the given users."""
    return attach(ratings, "left_semi", user_id=users.select("user_id"))


def get_active_user_pairs(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Return all user-movie pairs for users in `recent`, with `in_history` and `in_new` flags."""
    history_pairs = get_user_history(
        history.select(*USER_MOVIE_KEYS, F.lit(False).alias("is_new")),
        get_active_users(recent),
    )
    new_pairs = recent.select(*USER_MOVIE_KEYS, F.lit(True).alias("is_new"))
    return (
        history_pairs.union(new_pairs)
        .filter(has_ids())
        .groupBy(*USER_MOVIE_KEYS)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_history"),
            F.bool_or("is_new").alias("in_new"),
        )
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove candidate movies that the user has already rated.

    Uses a sort-merge join: id pairs compress so well that Spark would otherwise underestimate a
    large history and try to broadcast it.
    """
    return candidates.join(seen.hint("merge"), USER_MOVIE_KEYS, "left_anti")


def get_last_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return each user's most recently rated movie.

    Null timestamps sort as oldest, and ties are broken by the lowest `movie_id`.
    """
    # The bitwise complement reverses the order of ids and, unlike negation, cannot overflow.
    latest = F.max(F.struct("rated_at", F.bitwise_not("movie_id").alias("reversed_id")))
    return (
        ratings.filter(has_ids())
        .groupBy("user_id")
        .agg(F.bitwise_not(latest["reversed_id"]).alias("movie_id"))
    )


def route_users(viewers: DataFrame, history: DataFrame, recent: DataFrame) -> DataFrame:
    """Route users to `refresh` (new ratings), `keep` (history only) or `cold_start` (no ratings)."""
    has_movie = F.col("movie_id").isNotNull()
    false_lit = F.lit(False)
    user_flags = (
        history.select("user_id", has_movie, false_lit, false_lit)
        .union(recent.select("user_id", false_lit, has_movie, false_lit))
        .union(viewers.select("user_id", false_lit, false_lit, is_rankable()))
        .toDF("user_id", "is_old", "is_new", "rankable")
    )
    route = (
        F.when(F.col("new_rows") > 0, "refresh")
        .when(F.col("history_rows") > 0, "keep")
        .otherwise("cold_start")
    )
    return (
        user_flags.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count_if("is_old").alias("history_rows"),
            F.count_if("is_new").alias("new_rows"),
            F.bool_or("rankable").alias("rankable"),
        )
        .select("user_id", "history_rows", "new_rows", route.alias("route"), "rankable")
    )
