"""Byte-level BPE implemented in SQL, using one in-memory DuckDB database per partition.

A word starts as one row per byte. A recursive query joins the rows to the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pairs remain. An ordered aggregation
decodes ids back into bytes. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from matinee.llm.batches import select_id_and_text, split_by_size, slice_batches
from matinee.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
)
from matinee.llm.tokenizing import (
    ID_TYPE,
    Batches,
    WordCache,
    encode_batches,
    pretokenize_byte_level,
)

# Pre-tokenization pattern that the rank files assume. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query rewrites all rows of a word for each merge, which is quadratic. Longer words use a
# heap-based implementation that applies the same merges in the same order.
MAX_SQL_WORD_LENGTH = 512

_ENCODED_SCHEMA = "doc_id bigint, token_ids binary"
_ROWS_PER_QUERY = 250_000

# Most repeated words are deduplicated before the split pattern runs, so this cache can be small.
_MATCH_CACHE_SIZE = 100_000

# Each row holds a token spanning bytes `start` to `stop`, and the id of the next token. A merge
# drops the pair's left row and extends its right row, so no iteration needs a sort.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, finished) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((rank::BIGINT << 40) + (start::BIGINT << 20) + stop) AS pair
            FROM state JOIN merges ON token = left_token AND following = right_token
            WHERE NOT finished
            GROUP BY word
        ), best AS (
            SELECT word, (pair >> 40)::INTEGER AS merged,
                   (pair >> 20 & 1048575)::INTEGER AS pair_start,
                   (pair & 1048575)::INTEGER AS seam
            FROM chosen
        )
        SELECT word,
               CASE WHEN start = seam THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = seam THEN merged ELSE token END,
               CASE WHEN stop = pair_start THEN merged ELSE following END,
               merged IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT start, token FROM state WHERE finished ORDER BY start
"""

# A token may not be valid UTF-8 on its own, so tokens are concatenated as hex strings.
DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS decoded, count(*) AS known
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the table of all valid pair merges."""

    ranks: dict[bytes, int]
    merges: pa.Table

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        """Derive the merge table from `ranks`, which must cover all single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merge_rules, np.int32).reshape(-1, 3).T
        return cls(
            ranks, pa.table(list(columns), names=["left_token", "right_token", "rank"])
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, including duplicate rows and null ids.

    Null or empty text produces no tokens. No string is treated as a special token.
    """
    return select_id_and_text(docs).mapInArrow(
        _make_encode_fn(docs.sparkSession, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    Null or empty `token_ids` decode to empty bytes. Rows with an out-of-vocabulary id get null.
    """
    df = encoded_df.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", BinaryType())])
    return df.mapInArrow(_make_decode_fn(df.sparkSession, vocabulary), schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode the documents in a single Python worker per task."""
    encode_fn, decode_fn = (
        factory(docs.sparkSession, vocabulary)
        for factory in (_make_encode_fn, _make_decode_fn)
    )
    schema = f"{_ENCODED_SCHEMA}, decoded binary"
    return select_id_and_text(docs).mapInArrow(
        lambda batches: decode_fn(encode_fn(batches)), schema
    )


def _make_encode_fn(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    vocab_bc = spark.sparkContext.broadcast((vocabulary.ranks, vocabulary.merges))

    def encode_partition(batches: Batches) -> Batches:
        return encode_batches(
            batches, pretokenize_byte_level, lambda: Encoder(*vocab_bc.value).encode
        )

    return encode_partition


def _make_decode_fn(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    ids = pa.array(vocabulary.ranks.values(), pa.uint32())
    tokens = pa.table(
        {"token": ids, "digits": [token.hex() for token in vocabulary.ranks]}
    )
    vocab_bc = spark.sparkContext.broadcast(tokens)

    def decode_partition(batches: Batches) -> Batches:
        with _connect_with_table("vocabulary", vocab_bc.value) as conn:
            for batch in slice_batches(
                batches, "token_ids", _ROWS_PER_QUERY * ID_TYPE.itemsize
            ):
                yield batch.append_column(
                    "decoded", _decode_batch(conn, batch["token_ids"])
                )

    return decode_partition


def _connect_with_table(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load `table` into a per-task, single-threaded in-memory database with spilling disabled."""
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    conn.from_arrow(table).create(name)
    return conn


def _decode_batch(conn: duckdb.DuckDBPyConnection, token_ids: pa.Array) -> pa.Array:
    content, byte_offsets = get_bytes_and_offsets(token_ids)
    tokens = content.view(ID_TYPE)
    offsets = byte_offsets // ID_TYPE.itemsize
    columns = {
        "text": parent_indices(offsets).astype(np.int32),
        "position": np.arange(len(tokens), dtype=np.int32),
        "token": tokens,
    }
    conn.register("text_tokens", pa.table(columns))
    decoded = [None if length else b"" for length in np.diff(offsets)]
    for text_idx, value, num_matched in conn.execute(DECODE_TOKENS_SQL).fetchall():
        if num_matched == offsets[text_idx + 1] - offsets[text_idx]:
            decoded[text_idx] = value
    return pa.array(decoded, pa.binary())


class Encoder:
    """Per-task BPE encoder with a DuckDB merge table and a cache of encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = _connect_with_table("merges", merges)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words, _MATCH_CACHE_SIZE)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as bytes."""
        matches = [self._split(text.decode(errors="replace")) for text in texts]
        words = pa.array(chain.from_iterable(matches), pa.large_string()).cast(
            pa.large_binary()
        )
        ids = self._cache.ids(
            words, lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        )
        return ids.to_numpy(zero_copy_only=False).tolist()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids_by_word, sql_words = {}, []
        for word in words:
            if word in self._ranks:
                ids_by_word[word] = self._ranks[word].to_bytes(
                    ID_TYPE.itemsize, "little"
                )
            elif len(word) > MAX_SQL_WORD_LENGTH:
                ids_by_word[word] = np.array(
                    merge_pairs_with_heap(word, self._ranks), ID_TYPE
                ).tobytes()
            else:
                sql_words.append(word)
        for start, stop in split_by_size(
            np.fromiter(map(len, sql_words), np.int64), _ROWS_PER_QUERY
        ):
            ids_by_word.update(
                zip(sql_words[start:stop], self._contract(sql_words[start:stop]))
            )
        return [ids_by_word[word] for word in words]

    def _contract(self, words: list[bytes]) -> np.ndarray:
        content, offsets = get_bytes_and_offsets(pa.array(words, pa.large_binary()))
        tokens = self._byte_ids[content]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": parent_indices(offsets).astype(np.int32),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        result = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
        bounds = np.searchsorted(result["start"], offsets)
        return binary_array(result["token"].astype(ID_TYPE), bounds).to_numpy(
            zero_copy_only=False
        )


def merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one long word, using a heap to repeatedly merge the leftmost lowest-rank pair."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
