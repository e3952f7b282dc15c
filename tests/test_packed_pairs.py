"""Tests for packed singleton pairs (one common user), checked against brute-force counts."""

import pytest

from matinee.operators.cooccurrence import (
    MOVIE_PAIR_KEYS,
    count_pairs,
    lookup_singleton_pairs,
)
from matinee.sources.scratch import materialize
from matinee.sources.tables import create_small_dataframe
from matinee.streaming.cooccurrence import PairCounts
from tests.support import collect_sorted_rows
from tests.test_cooccurrence import (
    USER_MOVIE_SCHEMA,
    filter_by_min_count,
    brute_force_pair_counts,
    generate_random_entries,
)


@pytest.mark.parametrize("busy_from", [30, 2000])
def test_packed_pairs_are_counted_when_incremented_by_batch_or_heavy_user(
    spark, tmp_path, busy_from
):
    history = generate_random_entries(200, 300, 6) | {(0, movie) for movie in range(40)}
    batch = generate_random_entries(220, 300, 2, seed=2) | {
        (1, movie) for movie in range(20, 150)
    }
    job = PairCounts(spark, str(tmp_path), busy_from, max_aside=1, pack_from=0)
    job.start_from(create_small_dataframe(spark, history, USER_MOVIE_SCHEMA))
    assert job.counts.read().filter("common_users = 1").isEmpty()
    job.handle(create_small_dataframe(spark, batch, USER_MOVIE_SCHEMA), 0)
    before = brute_force_pair_counts(history)
    after = brute_force_pair_counts(history | batch)
    assert collect_sorted_rows(job.result()) == [
        (a, b, n, n - before[a, b]) for a, b, n in filter_by_min_count(2, after)
    ]


def test_packing_preserves_all_pairs_in_split_tiles_of_hot_movie(spark):
    entries = generate_random_entries(300, 500, 2) | {
        (user, 2**40) for user in range(300)
    }
    entries_df = create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA)
    counts = materialize(
        count_pairs(entries_df, pairs_per_tile=20, pack_singles=True), "counts"
    )
    unpacked_pairs = counts.select(*MOVIE_PAIR_KEYS, "common_users").dropna()
    singleton_pairs = lookup_singleton_pairs(
        counts, unpacked_pairs, entries_df.select("movie_id")
    )
    assert not unpacked_pairs.filter("common_users = 1").isEmpty()
    assert collect_sorted_rows(
        unpacked_pairs.union(singleton_pairs)
    ) == filter_by_min_count(1, brute_force_pair_counts(entries))
