"""The n-gram table for one order of a Katz model, partitioned by context.

Each shard stores its contexts with their totals and backoff weights, and the words that follow each
context with their counts. To handle skew, frequent contexts are salted by the following word and
spread over several shards, so that every shard fits in a task. The number of salted contexts is
bounded, and their totals and weights are replicated to every shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import arrow_schema, arrow_table
from matinee.llm.good_turing import (
    KATZ_LIMIT,
    Discounts,
    backoff_weights,
    count_of_counts,
)
from matinee.llm.parcels import (
    Columns,
    MessageRouter,
    map_pages,
    serialize_columns,
    decode_messages,
    deserialize_columns,
)
from matinee.llm.ragged import (
    find_sorted,
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from matinee.llm.stages import Stage, store
from matinee.llm.token_blocks import (
    END,
    START,
    TokenBlocks,
    ShardedTable,
    TaskSizes,
    UnigramCounts,
)
from matinee.llm.words import GOLDEN_RATIO_64, mix64
from matinee.operators.partitioning import (
    group_by_tile,
    collect_array_sum,
    get_task_count,
)

# The part size is chosen so that at most this many contexts are salted.
MAX_FREQUENT_CONTEXTS = 1 << 22

_PARTS_PER_SHARD = 4
_SUM_FIELDS = ("total", "freed", "lower")
_COUNTS_SCHEMA = (
    "shard bigint, ngrams binary, count_of_counts array<bigint>,"
    " frequent array<struct<key: bigint, count: bigint>>"
)
_PAGES_SCHEMA = (
    "shard bigint, contexts binary, followers binary,"
    " parts array<struct<key: bigint, total: bigint, freed: double, lower: double>>"
)


def sortable_codes(columns: Columns) -> np.ndarray:
    """Encode each row of the columns as a single integer that preserves lexicographic order."""
    codes = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            _, codes = _unique_codes(codes)
        codes = codes * radix + column
    return codes


def _sort_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted codes. Indices are packed into spare bits if they fit."""
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)) >> 63 - index_bits:
        order = np.argsort(codes)
        return order, codes[order]
    packed = np.sort(codes << index_bits | np.arange(len(codes)))
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _unique_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct code, in ascending code order, and the inverse indices."""
    order, sorted_codes = _sort_codes(codes)
    is_new = np.ones(len(codes), bool)
    is_new[1:] = sorted_codes[1:] != sorted_codes[:-1]
    inverse = np.empty(len(codes), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return order[is_new], inverse


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ids of a block's documents, with per-document offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: dict, only_learned: bool) -> Self:
        """Decode a block's tokens, keeping only training documents if `only_learned` is set."""
        (ids,), (lengths, is_training) = deserialize_columns(
            block["tokens"]
        ), deserialize_columns(block["documents"])
        if only_learned:
            ids = ids[np.repeat(is_training > 0, lengths)]
            lengths = lengths[is_training > 0]
        return cls(ids, lengths_to_offsets(lengths))

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, earliest word first, left-padded with START."""
        columns = [self.ids]
        while len(columns) < order:
            shifted = np.roll(columns[0], 1)
            shifted[self.offsets[:-1]] = START
            columns.insert(0, shifted)
        return columns


@dataclass(frozen=True)
class Ngrams:
    """A block's distinct n-grams, sorted by shard.

    `places` holds one end position per n-gram, and `of_token` maps each token to its n-gram.
    """

    shards: np.ndarray
    words: list[np.ndarray]
    places: np.ndarray
    of_token: np.ndarray


def _hash_rows(words: Columns) -> np.ndarray:
    """Return a 64-bit hash of each row of ids."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for ids in words:
        hashes = mix64(hashes + ids.view(np.uint64) + GOLDEN_RATIO_64)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The shard assignment for the n-grams of one order.

    A context gets one part per `part_tokens` occurrences. Salted contexts, those with several
    parts, have their hashes sorted in `keys`. They contain only frequent words, whose ids are
    below `rare_ids`.
    """

    order: int
    unigrams: UnigramCounts
    shards: MessageRouter
    part_tokens: int
    rare_ids: int
    keys: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls,
        order: int,
        unigrams: UnigramCounts,
        sizes: TaskSizes,
        frequent_contexts: pa.Table | None,
    ) -> Self:
        """Build the layout. Orders above 2 need the `key` and `count` of `frequent_contexts`."""
        router = MessageRouter(unigrams.tokens // sizes.shard_tokens + 1, sizes.fan_out)
        part_tokens = max(
            sizes.shard_tokens // _PARTS_PER_SHARD,
            unigrams.tokens // MAX_FREQUENT_CONTEXTS + 1,
        )
        is_frequent = unigrams.counts[END + 1 :] > part_tokens
        ids = np.arange(END + 1 + unigrams.sizes[END + 1 :][is_frequent].sum())
        if frequent_contexts is None:
            keys = _hash_rows([ids[END:]])
            counts = unigrams.of(ids[END:])
        else:
            keys, counts = (column.to_numpy() for column in frequent_contexts.columns)
        keys = np.append(keys, _hash_rows([np.array([START])] * (order - 1)))
        parts = -(-np.append(counts, unigrams.counts[END]) // part_tokens)
        salted = np.flatnonzero(parts > 1)
        salted = salted[np.argsort(keys[salted])]
        return cls(
            order, unigrams, router, part_tokens, len(ids), keys[salted], parts[salted]
        )

    def frequent(self, context: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with a salted context, and the matching indices in `keys`."""
        rows = np.flatnonzero(np.maximum.reduce(context) < self.rare_ids)
        key_idx = find_sorted(self.keys, _hash_rows([ids[rows] for ids in context]))
        return rows[key_idx >= 0], key_idx[key_idx >= 0]

    def shortfall(self, context: Columns, totals: np.ndarray) -> np.ndarray:
        """Delta-encode lower-order context totals against their upper bound; reapply to decode.

        A context is never more frequent than its last word, so for trigrams the delta is one bit.
        """
        if self.order == 2:
            return self.unigrams.tokens + 1 - totals
        return (
            self.unigrams.of(np.where(context[-1] == START, END, context[-1]))
            + 1
            - totals
        )

    def distinct(self, words: Columns) -> Ngrams:
        """Deduplicate a block's n-grams and sort them by destination shard."""
        *context, word = words
        shards = (_hash_rows(context) & 0x7FFFFFFF) * self.shards.count >> 31
        rows, key_idx = self.frequent(context)
        shards[rows] = (
            shards[rows] + word[rows] % self.parts[key_idx]
        ) % self.shards.count
        unique_idx, inverse = _unique_codes(sortable_codes([shards, *words]))
        return Ngrams(
            shards[unique_idx], [ids[unique_idx] for ids in words], unique_idx, inverse
        )


@dataclass(frozen=True)
class NgramTable:
    """The materialised shards and global statistics for one n-gram order.

    `wholes` holds the totals and backoff weights of the salted contexts, and `frequent` holds the
    n-grams that become salted contexts in the next order.
    """

    layout: ShardLayout
    discounts: Discounts
    rows: DataFrame
    wholes: tuple[np.ndarray, np.ndarray]
    frequent: pa.Table | None = None

    @classmethod
    def fit(
        cls, layout: ShardLayout, lower: Discounts, messages: DataFrame, stage: Stage
    ) -> Self:
        """Build the table by aggregating (words, count, lower-order count, shortfall) entries."""
        aggregate = partial(
            _aggregate_counts, layout.part_tokens, arrow_schema(_COUNTS_SCHEMA)
        )
        by_shard = group_by_tile(
            layout.shards.delivered(messages), layout.shards.count, "address"
        )
        counts_df = store(
            by_shard.applyInArrow(lambda group: aggregate(group), _COUNTS_SCHEMA),
            "ngram-counts",
        )
        discounts = Discounts.of(
            collect_array_sum(counts_df, "count_of_counts", KATZ_LIMIT + 2)
        )
        frequent = counts_df.select(F.inline("frequent")).toArrow()

        compute_weights = partial(
            _compute_shard_weights,
            layout,
            discounts,
            lower,
            arrow_schema(_PAGES_SCHEMA),
        )
        weights_df = map_pages(
            counts_df.select("shard", "ngrams"), compute_weights, _PAGES_SCHEMA
        )
        pages = stage.keep_by(
            weights_df, "shard", min(layout.shards.count, get_task_count(messages))
        )
        by_context = pages.select(F.inline("parts")).groupBy("key")
        sums = (
            by_context.agg(*(F.sum(name).alias(name) for name in _SUM_FIELDS))
            .toArrow()
            .sort_by("key")
        )
        # No word follows a salted context that ends in END, so its missing sums default to zero.
        sum_idx = find_sorted(sums["key"].to_numpy(), layout.keys)
        context_stats = backoff_weights(
            *(np.append(sums[name].to_numpy(), 0)[sum_idx] for name in _SUM_FIELDS)
        )
        return cls(layout, discounts, pages.drop("parts"), context_stats, frequent)

    def look_up(
        self, blocks: TokenBlocks, get_ngrams: Callable[[dict], Columns]
    ) -> DataFrame:
        """Look up each block's distinct n-grams. Read the results with `decode_lookup_results`."""
        layout = self.layout

        def build_requests(block: dict) -> tuple[np.ndarray, Columns]:
            ngrams = layout.distinct(get_ngrams(block))
            return ngrams.shards, ngrams.words

        table = ShardedTable(self.rows, layout.shards)
        lookup_fn = partial(_lookup_ngrams, layout, self.wholes)
        return store(
            blocks.ask(build_requests, table, lookup_fn), f"{layout.order}-gram-answers"
        )


def decode_lookup_results(
    results: Columns,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's count, context total (if seen) and backoff weight (if unseen)."""
    counts, totals, weight_bits = (
        results if len(results) else np.zeros((3, 0), np.int64)
    )
    return counts, totals, weight_bits.astype(np.uint32).view(np.float32)


def _float_to_bits(weights: np.ndarray) -> np.ndarray:
    return weights.astype(np.float32).view(np.uint32).astype(np.int64)


def _single_row_list(fields: dict[str, np.ndarray]) -> pa.Array:
    items = pa.record_batch(fields).to_struct_array()
    return list_array(items, np.array([0, len(items)]))


def _aggregate_counts(
    part_tokens: int, schema: pa.Schema, messages: pa.Table
) -> pa.Table:
    _, (*words, counts, lower_counts, deltas) = decode_messages(messages)
    unique_idx, inverse = _unique_codes(sortable_codes(words))
    words, counts = [ids[unique_idx] for ids in words], np.bincount(
        inverse, counts
    ).astype(np.int64)
    frequent = np.flatnonzero(counts > part_tokens)
    columns = [
        messages["address"][:1],
        [
            serialize_columns(
                [*words, counts, lower_counts[unique_idx], deltas[unique_idx]]
            )
        ],
        [count_of_counts(counts)],
        _single_row_list(
            {
                "key": _hash_rows([ids[frequent] for ids in words]),
                "count": counts[frequent],
            }
        ),
    ]
    return arrow_table(columns, schema)


def _compute_shard_weights(
    layout: ShardLayout,
    discounts: Discounts,
    lower: Discounts,
    schema: pa.Schema,
    page: dict,
) -> pa.Table:
    """Compute a shard's context totals and weights, plus partial sums for its salted contexts."""
    *context, word, counts, lower_counts, deltas = deserialize_columns(page["ngrams"])
    lower_totals = layout.shortfall(context, deltas)
    offsets = run_offsets(sortable_codes(context))
    context = [ids[offsets[:-1]] for ids in context]
    sums = [
        list_sums(counts, offsets),
        list_sums(discounts.taken_from(counts), offsets),
        list_sums(lower.probability(lower_counts, lower_totals), offsets),
    ]
    totals, weights = backoff_weights(*sums)
    rows, key_idx = layout.frequent(context)
    columns = [
        [page["shard"]],
        [
            serialize_columns(
                [*context, np.diff(offsets), totals, _float_to_bits(weights)]
            )
        ],
        [serialize_columns([word, counts])],
        _single_row_list(
            {"key": layout.keys[key_idx]}
            | {name: col[rows] for name, col in zip(_SUM_FIELDS, sums)}
        ),
    ]
    return arrow_table(columns, schema)


def _lookup_ngrams(
    layout: ShardLayout, context_stats: Columns, shard: pa.Table, queries: Columns
) -> Columns:
    *query_context, query_word = queries
    counts, totals = np.zeros((2, len(query_word)), np.int64)
    weight_bits = np.repeat(_float_to_bits(np.ones(1)), len(query_word))
    for page in shard.to_pylist():
        *context, sizes, page_totals, page_weight_bits = deserialize_columns(
            page["contexts"]
        )
        word, page_counts = deserialize_columns(page["followers"])
        context_idx = _find_rows(context, query_context)
        ngram_idx = _find_rows(
            [parent_indices(lengths_to_offsets(sizes)) + 1, word],
            [context_idx + 1, query_word],
        )
        counts = page_counts[ngram_idx] * (ngram_idx >= 0)
        totals = page_totals[context_idx]
        weight_bits = np.where(
            context_idx >= 0, page_weight_bits[context_idx], weight_bits
        )
    rows, key_idx = layout.frequent(query_context)
    totals[rows], weight_bits[rows] = (
        context_stats[0][key_idx],
        _float_to_bits(context_stats[1])[key_idx],
    )
    return [counts, totals * (counts > 0), weight_bits * (counts == 0)]


def _find_rows(table: Columns, queries: Columns) -> np.ndarray:
    """Return the index of each query row in a sorted table, or -1 if it is missing."""
    codes = sortable_codes(
        [np.concatenate(pair) for pair in zip(table, queries, strict=True)]
    )
    return find_sorted(codes[: len(table[0])], codes[len(table[0]) :])
