"""Incremental collaborative filtering: maintain co-occurrence counts for each movie pair."""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.cooccurrence import (
    MAX_HEAVY_USERS,
    MOVIE_PAIR_KEYS,
    PACKED_SINGLETONS_SCHEMA,
    count_common_voters,
    count_pairs,
    measure_workload,
    build_candidate_pairs,
    lookup_singleton_pairs,
)
from matinee.operators.history import (
    get_active_users,
    exclude_seen,
    get_rated_pairs,
    get_user_history,
)
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.tables import create_small_dataframe
from matinee.streaming.history import UserLog
from matinee.streaming.job import StreamJob
from matinee.streaming.tables import HISTORY_BATCH_ID, BatchLog, UpsertTable


def _changes(counts: DataFrame, common_sign: int, gained_sign: int) -> DataFrame:
    """Convert pair counts to deltas for the stored table, applying each column's given sign."""
    count = F.col("common_users")
    return counts.withColumns(
        {"common_users": count * common_sign, "gained": count * gained_sign}
    )


def _sum_pair_deltas(deltas: DataFrame) -> DataFrame:
    by_pair = deltas.dropna(subset=MOVIE_PAIR_KEYS).groupBy(*MOVIE_PAIR_KEYS)
    return by_pair.agg(
        F.sum("common_users").alias("common_users"), F.sum("gained").alias("gained")
    )


class PairCounts(StreamJob):
    """Track pairs with at least two `common_users`, and the number `gained` since the backfill.

    Each batch pairs a user's new movies with one another and with that user's earlier movies.

    Users who have rated much of the catalogue would fill the table with singleton (single-user)
    pairs. The heaviest users with at least `busy_from` movies are therefore tracked separately:
    their contributions, and the pairs that only they share, are merged in at read time.

    If the history has at least `pack_from` pairs, its singleton pairs are stored packed. A read
    unpacks only those whose count a later batch or a heavy user may have increased.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        busy_from: int = 2000,
        max_aside: int = MAX_HEAVY_USERS,
        pack_from: int = 1_000_000,
    ):
        super().__init__(spark, folder)
        self.busy_from = busy_from
        self.max_aside = max_aside
        self.pack_from = pack_from
        entries_schema = "user_id bigint, movie_id bigint, in_history boolean"
        counts_schema = (
            "movie_a bigint, movie_b bigint, common_users bigint, gained bigint"
        )
        self.entries = UserLog(spark, f"{folder}/entries", entries_schema)
        self.aside = BatchLog(
            spark, f"{folder}/aside", "user_id bigint, movie_count bigint"
        )
        self.counts = UpsertTable(
            spark, f"{folder}/counts", counts_schema, _sum_pair_deltas
        )
        self.singles = BatchLog(spark, self.counts.path, PACKED_SINGLETONS_SCHEMA)

    def start_from(self, history: DataFrame) -> Self:
        """Backfill the counts from historical ratings, unless a previous run already did."""
        if not self.counts.folders():
            with scratch_scope(self.spark):
                self.process(history, HISTORY_BATCH_ID)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_history = batch_id == HISTORY_BATCH_ID
        prior_entries = self._earlier_entries(batch, batch_id)
        new_entries = exclude_seen(get_rated_pairs(batch), prior_entries)
        new_entries = self.entries.append(
            batch_id, new_entries.withColumn("in_history", F.lit(is_history))
        )
        entries = new_entries.withColumn("counted", F.lit(False)).union(
            prior_entries.withColumn("counted", F.lit(True))
        )

        workload = measure_workload(entries)
        heavy_before = self._aside_after(batch_id - 1)
        heavy_after = self._choose_aside(heavy_before, workload.busiest)
        if heavy_after != heavy_before:
            self.aside.append(
                batch_id,
                create_small_dataframe(
                    self.spark, heavy_after.items(), self.aside.schema
                ),
            )
        if excluded_users := list(heavy_before | heavy_after):
            entries = entries.filter(~F.col("user_id").isin(excluded_users))
            workload = measure_workload(entries)
        should_pack = is_history and workload.pairs >= self.pack_from
        counts = count_pairs(entries, workload=workload, pack_singles=should_pack)
        deltas = _changes(counts, 1, 0 if is_history else 1)
        if new_heavy_users := heavy_after.keys() - heavy_before.keys():
            user_deltas = self._all_pairs_of(new_heavy_users, batch_id - 1, -1)
            deltas = deltas.unionByName(user_deltas, allowMissingColumns=True)
        if evicted_users := heavy_before.keys() - heavy_after.keys():
            user_deltas = self._all_pairs_of(evicted_users, batch_id, 1)
            deltas = deltas.unionByName(user_deltas, allowMissingColumns=True)
        self.counts.upsert(batch_id, deltas)

    def result(self) -> DataFrame:
        counts = self.counts.read()
        batch_id = self.counts.last_id()
        heavy_users = self._aside_after(batch_id)
        heavy_entries = self._entries_of(heavy_users, batch_id)
        entries = self.entries.read(through=batch_id)
        singletons = self.singles.read(through=HISTORY_BATCH_ID)
        if not singletons.filter(F.col("tile").isNotNull()).isEmpty():
            deltas = self.counts.changes()
            unpacked_pairs = lookup_singleton_pairs(
                singletons, deltas, heavy_entries.select("movie_id").distinct()
            )
            stored_counts = self.counts.batch(HISTORY_BATCH_ID).union(deltas)
            counts = _sum_pair_deltas(
                stored_counts.union(_changes(unpacked_pairs, 1, 0))
            )
        if heavy_users:
            history_voters = F.collect_list(
                F.when(F.col("in_history"), F.col("user_id"))
            ).alias("old_voters")
            heavy_count = count_common_voters("voters")
            history_count = count_common_voters("old_voters")
            counts = build_candidate_pairs(
                counts, heavy_entries, entries, 2, history_voters
            ).select(
                *MOVIE_PAIR_KEYS,
                (F.col("common_users") + heavy_count).alias("common_users"),
                (F.col("gained") + heavy_count - history_count).alias("gained"),
            )
        return counts.filter(F.col("common_users") >= 2)

    def _earlier_entries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the entries logged for this batch's users in earlier batches."""
        if batch_id == HISTORY_BATCH_ID:
            return create_small_dataframe(self.spark, [], self.entries.schema)
        users = get_active_users(batch)
        candidate_entries = self.entries.around(users, batch_id - 1)
        return materialize(
            get_user_history(candidate_entries, users), "earlier-entries"
        )

    def _aside_after(self, batch_id: float) -> dict[int, int]:
        """Return the heavy users tracked as of a batch, mapped to their movie counts."""
        return (
            dict(self.aside.last(through=batch_id).collect())
            if self.aside.folders()
            else {}
        )

    def _choose_aside(
        self, current: dict[int, int], candidates: dict[int, int]
    ) -> dict[int, int]:
        """Select the heavy users to track separately.

        A swap recomputes both users' pairs, so evicting a current user takes twice as many movies.
        """
        counts = {
            user: count
            for user, count in (current | candidates).items()
            if count >= self.busy_from
        }
        ranked_users = sorted(
            counts, key=lambda user: (-counts[user] * (1 + (user in current)), user)
        )
        return {user: counts[user] for user in ranked_users[: self.max_aside]}

    def _entries_of(self, user_ids: Collection[int], batch_id: float) -> DataFrame:
        return self.entries.read(through=batch_id).filter(
            F.col("user_id").isin(list(user_ids))
        )

    def _all_pairs_of(
        self, user_ids: Collection[int], batch_id: int, sign: int
    ) -> DataFrame:
        """Return deltas that add (`sign=1`) or retract (`sign=-1`) users' pairs up to a batch."""
        entries = self._entries_of(user_ids, batch_id)
        deltas = _changes(count_pairs(entries), sign, sign)
        return deltas.union(
            _changes(count_pairs(entries.filter("in_history")), 0, -sign)
        )
