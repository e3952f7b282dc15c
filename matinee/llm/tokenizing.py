"""Tokenization with a per-task word cache to avoid re-encoding repeated words.

Token ids are stored as one binary value per text: little-endian unsigned 32-bit integers, the
format that trainers read.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee.llm.batches import select_id_and_text, slice_batches
from matinee.llm.ragged import binary_array, get_bytes_and_offsets, concat_binary_lists
from matinee.llm.words import NON_SPACE, Words

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000

Batches = Iterable[pa.RecordBatch]
EncodeFn = Callable[[list[bytes]], list[bytes]]
PreTokenizeFn = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_WORDS_PER_CALL = 2048

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!,.:;?"))
_IS_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(token_ids: str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("bigint")


def pretokenize_uncased(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize for an uncased tokenizer that drops whitespace and splits off punctuation."""
    words = Words.of(texts)
    content = words.content.copy()
    content[words.starts] = _LOWER_CASE[content[words.starts]]
    punctuated = np.flatnonzero(
        _is_trailing_punctuation(content, words.stops - 1)
        & (words.stops > words.starts + 1)
    )
    starts = np.insert(words.starts, punctuated + 1, words.stops[punctuated] - 1)
    stops = np.insert(words.stops, punctuated, words.stops[punctuated] - 1)
    offsets = words.offsets + np.searchsorted(punctuated, words.offsets)
    return Words(content, starts, stops, offsets, words.byte_offsets).values(), offsets


def pretokenize_byte_level(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before unambiguous whitespace or punctuation, for a byte-level tokenizer."""
    content, offsets = get_bytes_and_offsets(texts)
    is_non_space = np.frombuffer(content.tobytes().translate(NON_SPACE.tobytes()), bool)
    splits = np.flatnonzero(is_non_space[:-1] & ~is_non_space[1:]) + 1
    is_ambiguous = (content[splits - 1] >= 0x80) & _IN_WIDE_SPACE[content[splits - 2]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[splits[~is_ambiguous]] = True
    is_boundary[splits[_is_trailing_punctuation(content, splits - 1)] - 1] = True
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array(content, bounds), np.searchsorted(bounds, offsets)


def _is_trailing_punctuation(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag punctuation after a letter or digit. Splitting it off avoids extra distinct words."""
    return (
        _IS_PUNCTUATION[content[positions]]
        & _IS_ASCII_ALPHANUMERIC[content[positions - 1]]
    )


class WordCache:
    """A cache of token ids by word. On overflow, evicts the newest entries until half full."""

    def __init__(self, encode: EncodeFn, capacity: int = WORD_CACHE_SIZE):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the concatenated token ids for each list of words."""
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._known.get, distinct_words)), object)
        misses = np.flatnonzero(np.equal(ids, None))
        if len(misses):
            new_words = distinct_words[misses].tolist()
            encoded = self._encode(new_words)
            ids[misses] = np.array(encoded, object)
            self._remember(new_words, encoded)
        return concat_binary_lists(
            pa.array(ids, pa.large_binary()).take(dict_array.indices), offsets
        )

    def _remember(self, words: list[bytes], ids: list[bytes]) -> None:
        self._known.update(zip(words, ids, strict=True))
        if len(self._known) > self._capacity:
            # Frequent words tend to appear early, so evict the newest entries.
            for _ in range(len(self._known) - self._capacity // 2):
                self._known.popitem()


def encode_batches(
    batches: Batches, cut: PreTokenizeFn, start_encoder: Callable[[], EncodeFn]
) -> Batches:
    """Replace `text` with `token_ids` in each batch. Empty partitions skip encoder setup."""
    cache = None
    for batch in slice_batches(batches):
        cache = cache or WordCache(start_encoder())
        ids = cache.ids(*cut(batch["text"])).cast(pa.binary())
        yield batch.drop_columns("text").append_column("token_ids", ids)


@dataclass(frozen=True)
class JsonTokenizer:
    """A `tokenizers` JSON file, paired with a pre-tokenizer that never splits inside a token."""

    path: str
    cut: PreTokenizeFn

    @property
    def version(self) -> str:
        """The tokenizer name recorded with its token counts."""
        return Path(self.path).stem

    def count(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` (0 for null text)."""
        return self.encode(docs, keep=("source", "lang")).select(
            "doc_id",
            "source",
            "lang",
            F.lit(self.version).alias("tokenizer"),
            token_count("token_ids").alias("n_tokens"),
        )

    def encode(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return `doc_id`, the `keep` columns and `token_ids` per row, without special tokens."""
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(
            Path(self.path).read_bytes()
        )

        def create_encoder() -> EncodeFn:
            tokenizer = Tokenizer.from_buffer(tokenizer_json.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda words: _encode_words(tokenizer, words)

        df = select_id_and_text(docs, *keep)
        encode_partition = partial(
            encode_batches, cut=self.cut, start_encoder=create_encoder
        )
        return df.mapInArrow(
            encode_partition, f"{df.drop('text').schema.toDDL()}, token_ids binary"
        )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    encoded = []
    for chunk in batched(words, _WORDS_PER_CALL):
        result = tokenizer.encode(
            [word.decode(errors="replace") for word in chunk],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = np.searchsorted(
            np.array(result.word_ids, np.int64), np.arange(len(chunk) + 1)
        )
        ids = binary_array(np.array(result.ids, ID_TYPE), offsets)
        encoded.extend(ids.to_numpy(zero_copy_only=False))
    return encoded
