"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch is published atomically as one directory containing its journal entries and the running
totals (the previous totals plus those entries). The ledger is append-only and never recounts data.
Commits are idempotent: replaying a batch is a no-op. Only one writer may commit at a time.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.stages import store
from matinee.sources.files import list_partition_folders, publish_folder
from matinee.sources.scratch import scratch_scope
from matinee.sources.tables import create_small_dataframe, write_table

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class TokenLedger:
    """A token ledger stored at `path`, which need not exist yet."""

    spark: SparkSession
    path: str

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return `n_docs` and `n_tokens` per group at the latest batch, up to `as_of` if given.

        A null source or language forms its own group. Groups with no remaining documents are omitted.
        """
        batch_dirs = [
            batch_dir
            for batch_id, batch_dir in self._batches().items()
            if as_of is None or batch_id <= as_of
        ]
        return self._read(batch_dirs[-1:], "totals", _TOTALS_SCHEMA)

    def journal(self) -> DataFrame:
        """Return all signed journal entries. A document's entries sum to its current counts."""
        return self._read(list(self._batches().values()), "entries", _ENTRIES_SCHEMA)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch, returning False if it was already committed. Batch ids must increase.

        Records are keyed by (`doc_id`, `tokenizer`). `counts` holds upserts, with the key columns,
        `source`, `lang` and `n_tokens`. Rows sharing an id, including null, are all counted and
        are updated or deleted together. `deletes` holds the keys to delete; it is applied before
        `counts`, and unknown keys are ignored.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        if batch_id < max(batches, default=batch_id):
            raise ValueError(f"batch {batch_id} comes after batch {max(batches)}")
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        with scratch_scope(self.spark):
            changes = store(self._changes(counts, deletes), "ledger-changes")
            deltas = _compute_net_totals(
                changes.union(self._reversals(changes)), "doc_id", *GROUP_KEYS
            )
            entries = write_table(
                deltas.sortWithinPartitions("doc_id"), f"{staging_dir}/entries"
            )
        totals = _compute_net_totals(
            self.totals().union(entries.drop("doc_id")), *GROUP_KEYS
        )
        write_table(totals, f"{staging_dir}/totals")
        publish_folder(self.spark, staging_dir, f"{self.path}/batch={batch_id}")
        return True

    def _batches(self) -> dict[int, str]:
        return list_partition_folders(self.spark, self.path, "batch")

    def _read(self, batch_dirs: list[str], table: str, schema: str) -> DataFrame:
        if not batch_dirs:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{batch_dir}/{table}" for batch_dir in batch_dirs)
        )

    def _changes(
        self, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the new counts for each affected document, with zeros for deletes."""
        changes = create_small_dataframe(self.spark, [], _ENTRIES_SCHEMA)
        if counts is not None:
            measures = (F.lit(1), F.coalesce("n_tokens", F.lit(0)))
            changes = changes.union(counts.select("doc_id", *GROUP_KEYS, *measures))
        if deletes is not None:
            null_dimensions = [F.lit(None)] * 2
            zero_measures = [F.lit(0)] * 2
            changes = changes.union(
                deletes.select("doc_id", *null_dimensions, "tokenizer", *zero_measures)
            )
        return changes

    def _reversals(self, changes: DataFrame) -> DataFrame:
        """Return the affected documents' existing journal entries with their measures negated.

        Journal files are sorted by id, so the range filter skips all of their rows when a batch
        contains only new, higher ids.
        """
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        candidates = self.journal().filter(
            F.col("doc_id").between(min_id, max_id) | F.col("doc_id").isNull()
        )
        join_condition = [
            candidates[key].eqNullSafe(changes[key]) for key in ("doc_id", "tokenizer")
        ]
        affected_entries = candidates.join(changes, join_condition, "left_semi")
        return affected_entries.withColumns({name: -F.col(name) for name in MEASURES})


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    totals = entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return totals.filter("n_docs <> 0 OR n_tokens <> 0")
