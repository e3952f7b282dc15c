"""Count the candidate movies available to genre-based recall without enumerating them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.defaults import NUM_CANDIDATES
from matinee.operators.catalogue import explode_genres, with_genres
from matinee.operators.history import (
    get_active_users,
    exclude_seen,
    get_last_rated_movies,
    get_rated_pairs,
    get_user_history,
)
from matinee.operators.lookups import attach
from matinee.sources.scratch import materialize

# A set of this many genres has 255 nonempty subsets. Larger sets are rare and compared directly.
MAX_EXPANDED_GENRES = 8


def _explode_genre_subsets() -> Column:
    masks = F.sequence(F.lit(1), F.expr("shiftleft(1, size(genres)) - 1"))
    subsets = F.transform(
        masks,
        lambda mask: F.filter("genres", lambda _, index: F.getbit(mask, index) == 1),
    )
    return F.explode(subsets)


def _count_by_inclusion_exclusion(
    probes: DataFrame, pool: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    subset_counts = (
        pool.withColumn("subset", _explode_genre_subsets())
        .groupBy(*group_cols, "subset")
        .agg(F.sum("count").alias("count"))
    )
    sign = F.when(F.size("subset").bitwiseAND(1) == 1, 1).otherwise(-1)
    return (
        probes.withColumn("subset", _explode_genre_subsets())
        .join(subset_counts, [*group_cols, "subset"])
        .select(*group_cols, "genres", (sign * F.col("count")).alias("count"))
    )


def _count_by_first_shared_genre(
    probes: DataFrame, pool: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        explode_genres(probes)
        .join(
            explode_genres(pool).withColumnRenamed("genres", "pool_genres"),
            [*group_cols, "genre"],
        )
        .filter(
            F.col("genre") == F.array_min(F.array_intersect("genres", "pool_genres"))
        )
        .select(*group_cols, "genres", "count")
    )


def with_overlap_count(
    df: DataFrame,
    pool: DataFrame,
    output_col: str,
    max_genres: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the number of `pool` rows that match on `group_cols` and share a genre.

    Both sides are first reduced to their distinct sorted `genres`. Inclusion-exclusion then derives
    the number of movies with any of the genres from the number containing each genre subset.
    `max_genres` is the maximum number of genres per movie.
    """
    key_cols = [*group_cols, "genres"]
    probes = df.select(*key_cols).distinct()
    pool = pool.groupBy(*key_cols).count()
    is_expandable = F.size("genres").between(1, MAX_EXPANDED_GENRES)
    partial_counts = [
        _count_by_inclusion_exclusion(
            probes.filter(is_expandable), pool.filter(is_expandable), group_cols
        )
    ]
    if max_genres > MAX_EXPANDED_GENRES:
        partial_counts.append(
            _count_by_first_shared_genre(
                probes.filter(~is_expandable), pool, group_cols
            )
        )
        partial_counts.append(
            _count_by_first_shared_genre(
                probes.filter(is_expandable), pool.filter(~is_expandable), group_cols
            )
        )
    counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias(output_col))
    )
    join_key = F.struct(*key_cols).alias("probe")
    counts = materialize(counts.select(join_key, output_col), "overlaps")
    return (
        attach(df.select("*", join_key), "left", probe=counts)
        .drop("probe")
        .fillna({output_col: 0})
    )


def _max_genres_per_movie(catalogue: DataFrame) -> int:
    return catalogue.agg(F.max(F.size("genres"))).first()[0] or 0


def count_candidates(
    seeds: DataFrame, catalogue: DataFrame, seen: DataFrame
) -> DataFrame:
    """Count the movies sharing a genre with each seed, in total (`alike`) and unseen (`eligible`)."""
    max_genres = _max_genres_per_movie(catalogue)
    df = materialize(with_genres(seeds, catalogue), "seeds")
    df = with_overlap_count(
        df, with_genres(seen, catalogue), "rated", max_genres, ["user_id"]
    )
    df = with_overlap_count(df, catalogue, "alike", max_genres)
    return df.select(
        "user_id",
        F.col("movie_id").alias("seed_movie_id"),
        "alike",
        (F.col("alike") - F.col("rated")).alias("eligible"),
    )


def compute_expected_hits(
    history: DataFrame,
    holdout: DataFrame,
    catalogue: DataFrame,
    num_candidates: int = NUM_CANDIDATES,
) -> DataFrame:
    """Evaluate recall offline as the expected holdout hits among `num_candidates` sampled movies.

    Each user's last rated movie is the seed. `targets` counts the movies first rated in `holdout`,
    `eligible` those that recall could sample, and `reachable` their intersection.
    """
    history = materialize(
        get_user_history(history, get_active_users(holdout)), "history"
    )
    seen = get_rated_pairs(history)
    targets = exclude_seen(get_rated_pairs(holdout), seen)
    movies = seen.withColumn("is_target", F.lit(False)).unionByName(
        targets.withColumn("is_target", F.lit(True))
    )
    seeds = materialize(with_genres(get_last_rated_movies(history), catalogue), "seeds")
    seeds = with_overlap_count(
        seeds, catalogue, "alike", _max_genres_per_movie(catalogue)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    shares_genre = F.arrays_overlap("genres", "movie_genres")
    is_target = F.col("is_target")
    sampling_probability = F.least(
        F.lit(1.0), F.try_divide(F.lit(num_candidates), "eligible")
    )
    return (
        with_genres(movies, catalogue)
        .groupBy("user_id", "is_target", F.col("genres").alias("movie_genres"))
        .count()
        .join(seeds, "user_id")
        .groupBy("user_id", F.col("movie_id").alias("seed_movie_id"))
        .agg(
            count_where(is_target).alias("targets"),
            (F.max("alike") - count_where(shares_genre & ~is_target)).alias("eligible"),
            count_where(shares_genre & is_target).alias("reachable"),
        )
        .filter(F.col("targets") > 0)
        .withColumn("expected_hits", F.col("reachable") * sampling_probability)
    )
