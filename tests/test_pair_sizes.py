"""Tests for adding both movies' audience sizes to pair counts without joining the pairs."""

from collections import Counter

from matinee.operators.cooccurrence import count_frequent_pairs
from matinee.sources.tables import create_small_dataframe
from tests.costs import measure_shuffle_bytes
from tests.support import NO_BROADCAST, collect_sorted_rows, session_settings
from tests.test_cooccurrence import (
    USER_MOVIE_SCHEMA,
    filter_by_min_count,
    brute_force_pair_counts,
    generate_random_entries,
)


def assert_pair_sizes(spark, entries, **tile_options):
    sizes = Counter(movie for _, movie in entries)
    sizes_df = create_small_dataframe(
        spark, sizes.items(), "movie_id bigint, size bigint"
    )
    actual = collect_sorted_rows(
        count_frequent_pairs(
            create_small_dataframe(spark, entries, USER_MOVIE_SCHEMA),
            sizes=sizes_df,
            **tile_options
        )
    )
    assert actual == [
        (a, b, n, sizes[a], sizes[b])
        for a, b, n in filter_by_min_count(2, brute_force_pair_counts(entries))
    ]


def test_pair_sizes_are_correct_in_unsplit_split_and_empty_tiles(spark):
    hot_movie_entries = {(user, 2**40) for user in range(300)}
    assert_pair_sizes(
        spark,
        generate_random_entries(300, 30, 2) | hot_movie_entries,
        pairs_per_tile=20,
    )


def test_adding_sizes_does_not_shuffle_pairs(spark):
    entries = {(user, movie) for user in range(2) for movie in range(250)}
    with session_settings(spark, NO_BROADCAST):
        assert (
            0
            < measure_shuffle_bytes(spark, lambda: assert_pair_sizes(spark, entries))
            < 250 * 249
        )
