"""Encode a corpus as blocks of word ids and run per-block lookups against a sharded table.

Each block deduplicates its lookup keys, so even a word or phrase that makes up a third of the corpus
produces only one request per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import (
    arrow_schema,
    arrow_table,
    assign_blocks,
    select_id_and_text,
)
from matinee.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Columns,
    MessageRouter,
    map_pages,
    single_row_to_dict,
    serialize_columns,
    decode_messages,
    deserialize_columns,
)
from matinee.llm.ragged import (
    find_sorted,
    list_array,
    list_sums,
    lengths_to_offsets,
    run_offsets,
)
from matinee.llm.stages import Stage, store
from matinee.llm.words import Words
from matinee.operators.ordering import with_global_row_number
from matinee.operators.partitioning import group_by_tile

# Special token ids. Word ids begin at FIRST_WORD and are assigned by descending frequency.
START, UNKNOWN, END, FIRST_WORD = range(4)

RequestFn = Callable[[dict], tuple[np.ndarray, Columns]]
LookupFn = Callable[[pa.Table, Columns], Columns]

# Nearly all tokens have ids below this limit; their counts are indexed directly, with no search.
_COMMON_IDS = 1 << 18

_SPLIT_SCHEMA = (
    "block bigint, doc_ids array<bigint>, documents binary, tokens binary, words binary"
)
_WORD_COUNTS_SCHEMA = "word bigint, count bigint"
_ENCODED_SCHEMA = "block bigint, doc_ids array<bigint>, documents binary, tokens binary"


@dataclass(frozen=True)
class TaskSizes:
    """Settings for how much data a task holds at a time. They do not affect results."""

    block_bytes: int = 5 << 20
    shard_tokens: int = 1_000_000
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class ShardedTable:
    """A DataFrame with a `shard` column, and the message router for its shards."""

    rows: DataFrame
    shards: MessageRouter


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenized corpus with one row per block of documents.

    `documents` holds each document's serialized token count and training flag; `tokens` holds the
    serialized, concatenated tokens.
    """

    rows: DataFrame
    blocks: MessageRouter

    def send(self, request_fn: RequestFn, shard_router: MessageRouter) -> DataFrame:
        """Route each block's entries as messages to the shards returned by `request_fn`."""

        def build_messages(block: dict) -> pa.Table:
            return shard_router.send(block["block"], *request_fn(block))

        return shard_router.delivered(
            map_pages(self.rows.drop("doc_ids"), build_messages, MESSAGE_SCHEMA)
        )

    def ask(
        self, request_fn: RequestFn, table: ShardedTable, lookup_fn: LookupFn
    ) -> DataFrame:
        """Look up each block's requests in `table` and return the responses, addressed by block."""
        block_router = self.blocks

        def handle_requests(messages: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(messages):
                return block_router.send(0, np.zeros(0, np.int64), [])
            senders, keys = decode_messages(messages)
            return block_router.send(
                messages["address"][0].as_py(), senders, lookup_fn(shard, keys)
            )

        requests = self.send(request_fn, table.shards).groupBy("address")
        responses = requests.cogroup(table.rows.groupBy("shard")).applyInArrow(
            handle_requests, MESSAGE_SCHEMA
        )
        return block_router.delivered(responses)

    def with_answers(
        self,
        responses: DataFrame,
        block_fn: Callable[[dict, Columns], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `block_fn` to each block and its responses in request order (`[]` if it made none)."""

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return block_fn(
                single_row_to_dict(block),
                decode_messages(messages)[1] if len(messages) else [],
            )

        grouped_responses = group_by_tile(responses, self.blocks.count, "address")
        grouped_blocks = group_by_tile(self.rows, self.blocks.count, "block")
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )

    def without(self, *columns: str) -> Self:
        """Return a copy with `columns` dropped so that the next step does not read them."""
        return replace(self, rows=self.rows.drop(*columns))


def split_into_blocks(
    docs: DataFrame, is_training: Column, sizes: TaskSizes
) -> TokenBlocks:
    """Tokenize documents into dictionary-encoded blocks.

    Tokens index into the block's own `words` dictionary of hashes and training counts. Only ASCII
    letters are lowercased.
    """
    flagged_docs = select_id_and_text(
        docs, F.coalesce(is_training, F.lit(False)).alias("learn")
    )
    rows, num_blocks = assign_blocks(flagged_docs, sizes.block_bytes)
    schema = arrow_schema(_SPLIT_SCHEMA)
    num_shards = _num_word_shards(num_blocks)

    def tokenize_block(block: pa.Table) -> pa.Table:
        words = Words.of(pc.ascii_lower(block["text"]).combine_chunks())
        encoded = pa.array((words.hashes() >> 1).view(np.int64)).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        tokens = encoded.indices.to_numpy()
        training_mask = block["learn"].to_numpy()
        counts = np.bincount(
            tokens[np.repeat(training_mask, words.counts)], minlength=len(hashes)
        )
        columns = [
            block["block"][:1],
            list_array(block["doc_id"].combine_chunks(), np.array([0, len(block)])),
            [serialize_columns([words.counts + 1, training_mask.astype(np.int64)])],
            [serialize_columns([tokens])],
            [serialize_columns([hashes % num_shards, hashes, counts])],
        ]
        return arrow_table(columns, schema)

    blocks_df = store(
        group_by_tile(rows, num_blocks, "block").applyInArrow(
            tokenize_block, _SPLIT_SCHEMA
        ),
        "word-blocks",
    )
    return TokenBlocks(blocks_df, MessageRouter(num_blocks, sizes.fan_out))


def _num_word_shards(num_blocks: int) -> int:
    """Use one shard per four blocks, since a block has far fewer distinct words than tokens."""
    return math.ceil(num_blocks / 4)


def _sort_words_by_shard(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sort a block's words by shard, returning the sort indices and (shard, hash, count) arrays."""
    words = deserialize_columns(block["words"])
    order = np.argsort(words[0] << 32 | np.arange(words.shape[1]))
    return order, words[:, order]


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded counts: ids in `[first_ids[i], first_ids[i + 1])` have count `counts[i]`.

    N tokens yield fewer than sqrt(2 N) distinct counts, so this is small enough to send to tasks.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Number of ids that share each count."""
        return np.diff(self.first_ids)

    @property
    def tokens(self) -> int:
        """Total number of training tokens."""
        return int(self.sizes @ self.counts)

    @property
    def types(self) -> int:
        """Number of distinct training tokens."""
        return int(self.sizes[self.counts > 0].sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the count of each id."""
        common_counts = np.repeat(
            self.counts, np.diff(np.minimum(self.first_ids, _COMMON_IDS))
        )
        counts = common_counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _COMMON_IDS)
        counts[rare_indices] = self.counts[
            np.searchsorted(self.first_ids, ids[rare_indices], "right") - 1
        ]
        return counts


@dataclass(frozen=True)
class Vocabulary:
    """A table of each training `word` (a 63-bit hash) with its `count` and `id`."""

    words: DataFrame
    unigrams: UnigramCounts

    @classmethod
    def fit(cls, corpus: TokenBlocks, stage: Stage) -> Self:
        """Count the words in the training documents and assign their ids."""
        shard_router = replace(
            corpus.blocks, count=_num_word_shards(corpus.blocks.count)
        )

        def get_training_words(block: dict) -> tuple[np.ndarray, Columns]:
            _, words = _sort_words_by_shard(block)
            shard_ids, *columns = words[:, words[2] > 0]
            return shard_ids, columns

        def sum_word_counts(messages: pa.Table) -> pa.Table:
            _, (hashes, counts) = decode_messages(messages)
            order = np.argsort(hashes)
            runs = run_offsets(hashes[order])
            return pa.table(
                {
                    "word": hashes[order[runs[:-1]]],
                    "count": list_sums(counts[order], runs),
                }
            )

        def count_end_tokens(block: dict) -> pa.Table:
            return pa.table(
                {"ends": [deserialize_columns(block["documents"])[1].sum()]}
            )

        partial_counts = corpus.without("documents", "tokens").send(
            get_training_words, shard_router
        )
        word_counts = group_by_tile(
            partial_counts, shard_router.count, "address"
        ).applyInArrow(sum_word_counts, _WORD_COUNTS_SCHEMA)
        ranked = with_global_row_number(
            store(word_counts, "word-counts"), [F.desc("count"), "word"]
        )
        words = stage.keep(
            ranked.withColumn("id", F.col("number") + FIRST_WORD).drop("number")
        )
        end_counts = map_pages(
            corpus.rows.select("documents"), count_end_tokens, "ends bigint"
        )
        num_end_tokens = end_counts.agg(F.sum("ends")).first()[0] or 0
        histogram = words.groupBy("count").agg(F.count("*").alias("size")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        first_ids = lengths_to_offsets(
            np.r_[np.ones(FIRST_WORD, np.int64), histogram["size"].to_numpy()]
        )
        return cls(
            words,
            UnigramCounts(
                first_ids, np.r_[0, 0, num_end_tokens, histogram["count"].to_numpy()]
            ),
        )

    def encode(self, corpus: TokenBlocks) -> DataFrame:
        """Map each block's tokens to vocabulary ids, appending END after each document."""
        shard_router = replace(
            corpus.blocks, count=_num_word_shards(corpus.blocks.count)
        )
        words = self.words.select(
            (F.col("word") % shard_router.count).alias("shard"), "word", "id"
        )
        schema = arrow_schema(_ENCODED_SCHEMA)

        def build_requests(block: dict) -> tuple[np.ndarray, Columns]:
            _, (shard_ids, hashes, _) = _sort_words_by_shard(block)
            return shard_ids, [hashes]

        def lookup_ids(shard: pa.Table, keys: Columns) -> Columns:
            shard = shard.sort_by("word")
            ids = np.append(shard["id"].to_numpy(), UNKNOWN)
            return [ids[find_sorted(shard["word"].to_numpy(), keys[0])]]

        def encode_block(block: dict, responses: Columns) -> pa.Table:
            order, _ = _sort_words_by_shard(block)
            ids = np.empty(len(order), np.int64)
            if len(order):
                ids[order] = responses[0]
            doc_ends = np.cumsum(deserialize_columns(block["documents"])[0] - 1)
            tokens = serialize_columns(
                [np.insert(ids[deserialize_columns(block["tokens"])[0]], doc_ends, END)]
            )
            row = [block["block"], block["doc_ids"], block["documents"], tokens]
            return arrow_table([[value] for value in row], schema)

        pruned_blocks = corpus.without("documents", "tokens")
        word_ids = store(
            pruned_blocks.ask(
                build_requests, ShardedTable(words, shard_router), lookup_ids
            ),
            "word-ids",
        )
        return corpus.with_answers(word_ids, encode_block, _ENCODED_SCHEMA)
