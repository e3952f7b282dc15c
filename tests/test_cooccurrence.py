"""Test tiled co-occurrence counts against brute-force pair enumeration in Python."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matinee.operators import cooccurrence
from matinee.operators import neighbours
from matinee.operators.cooccurrence import count_pairs, count_frequent_pairs
from matinee.operators.neighbours import find_ground_truth_candidates, similar_users
from matinee.sources.tables import create_small_dataframe
from matinee.streaming.cooccurrence import PairCounts
from tests.support import NO_BROADCAST, collect_sorted_rows, session_settings

USER_MOVIE_SCHEMA = "user_id bigint, movie_id bigint"


def generate_random_entries(num_users, num_movies, samples_per_user, seed=1):
    rng = random.Random(seed)
    return {
        (user, rng.randrange(num_movies))
        for user in range(num_users)
        for _ in range(samples_per_user)
    }


def brute_force_pair_counts(entries):
    movies_by_user = {}
    for user, movie in sorted(entries):
        movies_by_user.setdefault(user, []).append(movie)
    return Counter(
        pair for movies in movies_by_user.values() for pair in combinations(movies, 2)
    )


def filter_by_min_count(min_count, counts):
    return sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )


@pytest.mark.parametrize("pairs_per_tile", [100, 1_000_000])
def test_counts_are_exact_with_two_hot_movies(spark, pairs_per_tile):
    entries = generate_random_entries(400, 200, 4)
    entries |= {(user, movie) for user in range(400) for movie in (-1, 2**40)}
    result = count_pairs(
        create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA),
        2,
        pairs_per_tile=pairs_per_tile,
    )
    assert collect_sorted_rows(result) == filter_by_min_count(
        2, brute_force_pair_counts(entries)
    )


def generate_skewed_entries():
    """Generate typical users plus three heavy users with slightly overlapping 400-movie sets."""
    heavy_user_entries = {
        (-user, 395 * (user - 1) + movie) for user in (1, 2, 3) for movie in range(400)
    }
    hot_movie_entries = {
        (user, movie) for user in range(-3, 200) for movie in (-1, -2, -3)
    }
    return generate_random_entries(300, 100, 5) | heavy_user_entries | hot_movie_entries


@pytest.mark.parametrize("min_common", [2, 3])
def test_heavy_users_are_counted_without_pair_explosion(spark, monkeypatch, min_common):
    entries = generate_skewed_entries()
    pair_totals = []

    def count_pairs_spy(df, *args, **kwargs):
        pair_totals.append(brute_force_pair_counts(df.collect()).total())
        return count_pairs(df, *args, **kwargs)

    monkeypatch.setattr(cooccurrence, "count_pairs", count_pairs_spy)
    with session_settings(spark, NO_BROADCAST):
        result = collect_sorted_rows(
            count_frequent_pairs(
                create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA), min_common
            )
        )
    assert result == filter_by_min_count(min_common, brute_force_pair_counts(entries))
    assert 0 < sum(pair_totals) < 0.05 * brute_force_pair_counts(entries).total()


def test_heavy_user_pairs_are_split_across_keys(spark):
    entries = {(user, movie) for user in (1, 2) for movie in range(0, 2500, user**4)}
    result = count_pairs(
        create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA),
        2,
        pairs_per_tile=100_000,
    )
    assert collect_sorted_rows(result) == [
        (*pair, 2) for pair in combinations(range(0, 2500, 16), 2)
    ]


def test_streaming_state_excludes_heavy_user_pairs(spark, tmp_path):
    entries = generate_skewed_entries()
    history = {(user, movie) for user, movie in entries if user != -3 and movie % 7}
    job = PairCounts(spark, str(tmp_path), busy_from=100)
    job.start_from(create_small_dataframe(spark, history, USER_MOVIE_SCHEMA))
    job.handle(create_small_dataframe(spark, entries - history, USER_MOVIE_SCHEMA), 0)
    before = brute_force_pair_counts(history)
    after = brute_force_pair_counts(entries)
    assert collect_sorted_rows(job.result()) == [
        (a, b, n, n - before[a, b]) for a, b, n in filter_by_min_count(2, after)
    ]
    assert job.counts.read().count() < 0.05 * len(after)


def test_hot_movies_do_not_inflate_ground_truth_candidates(spark):
    hot_movie_entries = {
        (user, movie) for user in range(3000) for movie in (-1, -2, -3)
    }
    pairs = create_small_dataframe(
        spark,
        generate_random_entries(3000, 2000, 2) | hot_movie_entries,
        USER_MOVIE_SCHEMA,
    )
    sizes = pairs.groupBy("user_id").agg(F.count("*").alias("size"))
    assert (
        find_ground_truth_candidates(
            pairs, sizes, spark.range(20).toDF("user_id"), 10
        ).count()
        < 20 * 30
    )


def test_incremental_update_counts_only_pairs_with_new_entries(spark):
    old = generate_random_entries(100, 60, 8)
    new = generate_random_entries(120, 60, 2, seed=2) - old
    rows = [(*entry, entry in old) for entry in old | new]
    entries = create_small_dataframe(
        spark, rows, f"{USER_MOVIE_SCHEMA}, counted boolean"
    )
    increments = count_pairs(entries, pairs_per_tile=100)
    totals = increments.groupBy("movie_a", "movie_b").agg(F.sum("common_users"))
    assert collect_sorted_rows(totals) == filter_by_min_count(
        1, brute_force_pair_counts(old | new) - brute_force_pair_counts(old)
    )


@pytest.mark.parametrize("max_aside", [1, 2])
def test_streaming_counts_handle_replays_and_new_heaviest_user(
    spark, tmp_path, max_aside
):
    history = generate_random_entries(60, 80, 5) | {(0, movie) for movie in range(15)}
    batches = [
        generate_random_entries(70, 80, 1, seed=2)
        | {(0, 15), (0, 16)}
        | {(1, n) for n in range(60)},
        {(0, 20), (1, 70), (2, 3), (1, 3)},
    ]
    job = PairCounts(spark, str(tmp_path), busy_from=12, max_aside=max_aside)
    job.start_from(create_small_dataframe(spark, history, USER_MOVIE_SCHEMA))
    for batch_id in (0, 0, 1):
        job.handle(
            create_small_dataframe(spark, batches[batch_id], USER_MOVIE_SCHEMA),
            batch_id,
        )

    assert {row.user_id for row in job.aside.read().collect()} == {0, 1}
    before = brute_force_pair_counts(history)
    after = brute_force_pair_counts(history.union(*batches))
    expected = [
        (a, b, count, count - before[a, b])
        for a, b, count in filter_by_min_count(2, after)
    ]
    assert collect_sorted_rows(job.result()) == expected


def test_similar_users_expands_search_when_sparse_users_dominate_candidates(spark):
    identical_user_entries = {
        (user, movie) for user in range(30) for movie in range(16)
    }
    sparse_user_entries = {
        (100 + 4 * movie + i, movie) for movie in range(16) for i in range(4)
    }
    result = similar_users(
        create_small_dataframe(
            spark, identical_user_entries | sparse_user_entries, USER_MOVIE_SCHEMA
        ),
        k=1,
        piece_size=6,
    )
    assert collect_sorted_rows(
        result.filter("user_id < 30").select("similarity").distinct()
    ) == [(1.0,)]


def test_users_meeting_quality_target_are_searched_once(spark, monkeypatch):
    identical_user_entries = {
        (user, movie) for user in range(30) for movie in range(16)
    }
    sparse_user_entries = {
        (100 + 4 * movie + i, movie) for movie in range(16) for i in range(4)
    }
    query_user_counts = []
    original_candidates = neighbours._candidates

    def candidates_spy(queries, *args):
        query_user_counts.append(queries.select("user_id").distinct().count())
        return original_candidates(queries, *args)

    monkeypatch.setattr(neighbours, "_candidates", candidates_spy)
    result = similar_users(
        create_small_dataframe(
            spark, identical_user_entries | sparse_user_entries, USER_MOVIE_SCHEMA
        ),
        k=1,
    )
    assert query_user_counts == [94, 30]
    assert collect_sorted_rows(result.groupBy("similarity").count()) == [(1.0, 94)]


def test_similar_users_is_exact_at_full_quality(spark):
    entries = generate_random_entries(150, 25, 4) | {
        (user, -1) for user in range(50, 200)
    }
    movies_by_user = {
        user: {movie for other, movie in entries if other == user}
        for user, _ in entries
    }
    expected = []
    for user, user_movies in sorted(movies_by_user.items()):
        candidate_sets = (
            movies for other, movies in movies_by_user.items() if other != user
        )
        similarities = [
            len(user_movies & movies) / (len(user_movies) * len(movies)) ** 0.5
            for movies in candidate_sets
        ]
        expected += sorted(similarities, reverse=True)[:3]
    result = similar_users(
        create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA),
        k=3,
        quality=1,
        pilot_count=200,
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == pytest.approx(expected)


def test_tiled_counting_bounds_shuffle_bytes_per_pair(spark):
    entries = generate_random_entries(3000, 50_000, 10)
    df = create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA)
    expected = brute_force_pair_counts(entries)

    def get_shuffle_write_bytes():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        store = spark._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("counting"))
        stages = {stage for job in jobs for stage in job.stageIds}
        return sum(
            store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "counting")
    try:
        assert collect_sorted_rows(
            count_pairs(df, 2, pairs_per_tile=2000)
        ) == filter_by_min_count(2, expected)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_shuffle_write_bytes() < 10 * expected.total()
