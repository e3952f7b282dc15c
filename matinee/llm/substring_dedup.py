"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted forward by the
same offset, less than the period, to land in the set. Short windows (anchors) are hashed only at
those positions, about 20% of the total. Two identical long windows therefore share an anchor at the
same offset, and only anchors that occur in multiple documents need to be extended to their
surrounding windows.

Texts are shuffled once, into blocks. Each block resolves its own duplicates locally and emits only
one candidate document per passage, so even a passage in a third of the corpus creates no hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.batches import (
    arrow_schema,
    arrow_table,
    assign_blocks,
    restore_columns,
    nest_other_columns,
)
from matinee.llm.ragged import (
    binary_array,
    coverage_mask,
    find_sorted,
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from matinee.llm.words import MIX_MULTIPLIERS, Words, mix64, rolling_hashes
from matinee.operators.partitioning import group_by_tile

WINDOW_SIZE = 50
BLOCK_BYTES = 4 << 20

# Perfect difference sets, keyed by period: each difference arises from exactly one pair of residues.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_ANCHORS_SCHEMA = "block int, anchor bigint, in_several boolean"
_WINDOWS_SCHEMA = (
    "block int, high bigint, low bigint, doc_id bigint, start int, extra int"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string,"
    " removed array<struct<start: bigint, stop: bigint>>"
)


def remove_duplicate_spans(
    docs: DataFrame, window_size: int = WINDOW_SIZE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every span of `window_size` words that also occurs in a document with a smaller id.

    For each row, returns `doc_id`, `n_words`, `n_removed`, the remaining `text`, the `removed` word
    ranges, and `others`, a positional struct of the other columns. Spans are matched against the
    original input. Whitespace after a removed word is dropped; all other whitespace is preserved.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching.
    """
    rows, num_blocks = assign_blocks(nest_other_columns(docs), block_bytes)
    result_schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), rows.schema["others"]]
    )
    passes = _DedupPasses(
        window_size,
        arrow_schema(_ANCHORS_SCHEMA),
        arrow_schema(_WINDOWS_SCHEMA),
        to_arrow_schema(result_schema),
    )

    def apply_pass(
        side_input: DataFrame, pass_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_tile(rows, num_blocks, "block").cogroup(
            group_by_tile(side_input, num_blocks, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, side_rows: pass_fn(block, side_rows), schema
        )

    anchors = group_by_tile(rows, num_blocks, "block").applyInArrow(
        lambda block: passes.anchors(block), _ANCHORS_SCHEMA
    )
    blocks_per_anchor = F.count("*").over(Window.partitionBy("anchor"))
    shared_anchors = anchors.withColumn(
        "is_shared", F.col("in_several") | (blocks_per_anchor > 1)
    )
    shared_anchors = shared_anchors.where("is_shared").select("block", "anchor")

    windows = apply_pass(shared_anchors, passes.extend, _WINDOWS_SCHEMA)
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("high", "low")
    )
    duplicates = windows.withColumn("is_first", is_first).where("is_first IS NOT TRUE")
    return apply_pass(
        duplicates.select("block", "start", "extra"), passes.cut, result_schema
    )


def deduplicate_passages(docs: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Remove duplicate passages from `text`, dropping rows whose words are all removed."""
    deduplicated = remove_duplicate_spans(docs, window_size).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return restore_columns(deduplicated, docs.columns)


class _Block:
    """A block's documents, sorted deterministically so word positions are stable across passes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.words = Words.of(self.rows["text"].combine_chunks())
        self.text_of_word = parent_indices(self.words.offsets)

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].fill_null(0).to_numpy()[self.text_of_word[positions]]


@dataclass(frozen=True)
class _DedupPasses:
    """The three passes over each block: find anchors, extend them to windows, remove duplicates."""

    window: int
    anchor_schema: pa.Schema
    window_schema: pa.Schema
    result_schema: pa.Schema

    @property
    def period(self) -> int:
        """Largest period that keeps anchors at least a third of a window, to avoid chance matches."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) <= 2 * self.window
        )

    def _anchors_of(
        self, block: _Block, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = block.words
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_eligible = (words.counts >= self.window) & block.rows[
            "doc_id"
        ].is_valid().to_numpy()
        starts, _ = words.windows(width)
        doc_indices = block.text_of_word[starts]
        starts = starts[
            in_cover[(starts - words.offsets[doc_indices]) % self.period]
            & is_eligible[doc_indices]
        ]
        return starts, rolling_hashes(hashes, starts, width).view(np.int64)

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, flagging those in more than one of its documents."""
        block = _Block(rows)
        starts, anchors = self._anchors_of(block, block.words.hashes())
        order = np.argsort(anchors)
        group_starts = run_offsets(anchors[order])[:-1]
        doc_ids = block.ids_at(starts[order])
        in_multiple_docs = np.minimum.reduceat(
            doc_ids, group_starts
        ) < np.maximum.reduceat(doc_ids, group_starts)
        columns = [
            np.full(len(group_starts), block.number),
            anchors[order[group_starts]],
            in_multiple_docs,
        ]
        return arrow_table(columns, self.anchor_schema)

    def extend(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the windows around the shared anchors, each with a 128-bit hash.

        Only the block's first document containing a window needs a corpus-wide check. Windows in
        later documents are known duplicates: each consecutive run becomes one row with a null id,
        where `extra` is the number of words beyond the first window.
        """
        block = _Block(rows)
        words, hashes = block.words, block.words.hashes()
        anchor_starts, anchors = self._anchors_of(block, hashes)
        anchor_starts = anchor_starts[
            find_sorted(np.sort(shared_anchors["anchor"].to_numpy()), anchors) >= 0
        ]
        doc_indices = block.text_of_word[anchor_starts]
        min_starts = np.maximum(
            anchor_starts - self.period + 1, words.offsets[doc_indices]
        )
        max_starts = np.minimum(
            anchor_starts, words.offsets[doc_indices + 1] - self.window
        )
        starts = np.flatnonzero(coverage_mask(min_starts, max_starts + 1, len(words)))
        high, low = (
            rolling_hashes(hashes, starts, self.window, base)
            for base in MIX_MULTIPLIERS
        )

        order = np.argsort(high)
        doc_ids = block.ids_at(starts)
        group_offsets = run_offsets(high[order])
        min_doc_ids = np.minimum.reduceat(doc_ids[order], group_offsets[:-1])
        is_first = np.empty(len(starts), bool)
        is_first[order] = doc_ids[order] == min_doc_ids[parent_indices(group_offsets)]
        duplicate_starts = starts[~is_first]
        runs = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
        run_starts = duplicate_starts[runs[:-1]]
        salt_keys = mix64((run_starts + (block.number << 32)).view(np.uint64))
        candidate_columns = [
            high[is_first],
            low[is_first],
            doc_ids[is_first],
            starts[is_first],
        ]
        duplicate_columns = [
            salt_keys,
            salt_keys,
            pa.nulls(len(run_starts)),
            run_starts,
        ]
        return pa.concat_tables(
            [
                self._window_rows(
                    block, *candidate_columns, np.zeros(is_first.sum(), int)
                ),
                self._window_rows(block, *duplicate_columns, np.diff(runs) - 1),
            ]
        )

    def _window_rows(
        self, block: _Block, high: np.ndarray, low: np.ndarray, *other_columns
    ) -> pa.Table:
        columns = [
            np.full(len(high), block.number),
            high.view(np.int64),
            low.view(np.int64),
            *other_columns,
        ]
        return arrow_table(columns, self.window_schema)

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        block = _Block(rows)
        words = block.words
        starts = duplicates["start"].to_numpy()
        is_removed = coverage_mask(
            starts, starts + self.window + duplicates["extra"].to_numpy(), len(words)
        )
        runs = run_offsets(2 * block.text_of_word + is_removed)
        span_starts, span_stops = (
            bounds[is_removed[runs[:-1]]] for bounds in (runs[:-1], runs[1:])
        )
        doc_indices = block.text_of_word[span_starts]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(rows) + 1))
        spans = [
            bounds - words.offsets[doc_indices] for bounds in (span_starts, span_stops)
        ]

        next_word_starts = np.append(words.starts, len(words.content))[span_stops]
        removed_byte_ranges = np.column_stack(
            [
                words.starts[span_starts],
                np.minimum(next_word_starts, words.byte_offsets[doc_indices + 1]),
            ]
        )
        lengths = np.diff(np.r_[0, removed_byte_ranges.ravel(), len(words.content)])
        retained_bytes = words.content[
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        ]
        columns = [
            block.rows["doc_id"],
            words.counts,
            list_sums(is_removed, words.offsets),
            binary_array(
                retained_bytes,
                words.byte_offsets - lengths_to_offsets(lengths[1::2])[span_offsets],
            ),
            list_array(
                pa.StructArray.from_arrays(spans, ["start", "stop"]), span_offsets
            ),
            block.rows["others"],
        ]
        return arrow_table(columns, self.result_schema)
