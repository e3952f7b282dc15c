"""Quality filtering: heuristics for short or repetitive texts, plus a log-likelihood ratio.

One multinomial over hashed unigrams and bigrams is fitted to trusted texts and another to the raw
corpus. A text's score is the mean of log(trusted probability / raw probability) over its n-grams.
Prose is about equally likely under both and scores near 0; low-quality text scores far lower.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.batches import compute_text_fields, select_id_and_text, slice_batches
from matinee.llm.ragged import (
    coverage_mask,
    list_sums,
    matrix_to_list_array,
    parent_indices,
)
from matinee.llm.words import (
    ALPHANUMERIC_OR_SYMBOL,
    WHITE_SPACE,
    Words,
    mix64,
    rolling_hashes,
)
from matinee.operators.partitioning import collect_array_sum
from matinee.sources.files import read_json, write_json

NUM_BUCKETS = 1 << 14
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_SIZE = 3

# Reject a text if its n-grams are, on average, over 20% less likely under the trusted distribution.
MIN_LOG_RATIO = math.log(0.8)

# Pseudocounts per bucket that smooth the trusted multinomial towards the raw distribution. With few
# trusted texts all log ratios stay near 0, so nothing is rejected on insufficient evidence.
PRIOR_PER_BUCKET = 2.0

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, log_ratio double"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_BEGINS_WORD_CHARACTER = ~np.isin(np.arange(256), [*WHITE_SPACE, *range(0x80, 0xC0)])


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios per n-gram hash bucket, and the minimum mean a text needs to pass."""

    log_ratios: np.ndarray
    min_log_ratio: float = MIN_LOG_RATIO

    @classmethod
    def fit(
        cls, trusted_df: DataFrame, raw_df: DataFrame, buckets: int = NUM_BUCKETS
    ) -> Self:
        """Fit on all n-grams in both `text` columns. With no trusted texts, all log ratios are 0."""
        raw_counts = count_ngrams(raw_df, buckets) + 1
        raw_probs = raw_counts / raw_counts.sum()
        trusted_counts = (
            count_ngrams(trusted_df, buckets) + PRIOR_PER_BUCKET * buckets * raw_probs
        )
        return cls(np.log(trusted_counts / trusted_counts.sum() / raw_probs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file. Fails if the file already exists."""
        write_json(spark, path, [self.log_ratios.tolist(), self.min_log_ratio])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        log_ratios, min_log_ratio = read_json(spark, path)
        return cls(np.array(log_ratios), min_log_ratio)

    def verdict(self, text: Column) -> Column:
        """Return a struct column with each text's quality metrics, `log_ratio` and `kept` flag."""
        return compute_text_fields(text, self._describe, _METRICS_SCHEMA)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and quality metrics for every row, including duplicates and null ids.

        A null or empty text has zero counts and a log ratio of 0, and fails the length check.
        Identical texts get identical results. The threshold is inclusive.
        """
        scored = select_id_and_text(docs).select(
            "doc_id", self.verdict(F.col("text")).alias("verdict")
        )
        return scored.select("doc_id", "verdict.*")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filter, preserving all columns."""
        return docs.filter(self.verdict(F.col("text"))["kept"])

    def _describe(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        n_words = words.counts
        n_repeat_words = _count_repeated_words(words)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        log_ratio = self._mean_log_ratios(texts)
        return [
            n_words,
            _count_bytes(words, _BEGINS_WORD_CHARACTER),
            _count_bytes(words, _IS_SYMBOL),
            np.array(
                [
                    _count_duplicate_lines(text)
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            ),
            n_repeat_words,
            base_failed,
            ~base_failed & (log_ratio >= self.min_log_ratio),
            log_ratio,
        ]

    def _mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for bucket_ids, offsets in _ngram_buckets(texts, len(self.log_ratios)):
            total += list_sums(self.log_ratios[bucket_ids], offsets)
            count += np.diff(offsets)
        return total / np.maximum(count, 1)


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits one array of partial counts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_batches(batches):
            for bucket_ids, _ in _ngram_buckets(batch["text"], buckets):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch({"counts": matrix_to_list_array(counts[None])})

    texts = docs.select(F.col("text").cast("string"))
    return collect_array_sum(
        texts.mapInArrow(count_partition, "counts array<bigint>"), "counts", buckets
    )


def _ngram_buckets(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and offsets for unigrams, then bigrams. A run of symbols is a single token."""
    tokens = Words.of(pc.ascii_lower(texts), ALPHANUMERIC_OR_SYMBOL)
    unigrams = tokens.hashes()
    starts, bigram_offsets = tokens.windows(2)
    bigrams = rolling_hashes(unigrams, starts, 2)
    for hashes, offsets in ((unigrams, tokens.offsets), (bigrams, bigram_offsets)):
        yield ((hashes >> 32) * buckets >> 32).view(np.int64), offsets


def _count_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return list_sums(byte_mask.take(words.content), words.byte_offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, per text, the words covered by a window that occurs more than once in that text."""
    starts, offsets = words.windows(REPEAT_WINDOW_SIZE)
    text_salts = mix64(np.arange(len(offsets) - 1, dtype=np.uint64))
    keys = (
        rolling_hashes(words.hashes(), starts, REPEAT_WINDOW_SIZE)
        + text_salts[parent_indices(offsets)]
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return list_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW_SIZE, len(words)),
        words.offsets,
    )
