"""Toxicity classification by multiple-instance learning, with document labels and sentence scores.

A logistic model assigns each sentence a probability, and a document is toxic unless all its
sentences are non-toxic (noisy-OR). Fitting this to document labels identifies the sentences that
explain them. Spark selects the words and prefixes associated with toxic documents; only their
occurrences in a bounded sample are passed to the optimiser.

Some words are toxic in any context; others have benign uses and are toxic only in texts with a high
density of such words. Each feature therefore has a second weight for feature-dense texts.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.batches import compute_text_fields, select_id_and_text, map_batches
from matinee.llm.labelled import sample_labelled_docs
from matinee.llm.noisy_or import Bags, NoisyOr
from matinee.llm.ragged import (
    find_sorted,
    list_array,
    lengths_to_offsets,
    parent_indices,
)
from matinee.llm.stages import store
from matinee.llm.words import ALPHANUMERIC, Words, mix64
from matinee.operators.partitioning import ensure_min_partitions
from matinee.sources.files import read_json, write_json
from matinee.sources.scratch import scratch_scope

MAX_LABELLED_DOCUMENTS = 40_000
MAX_FEATURES = 20_000
THRESHOLD = 0.5

# Prefix lengths in bytes. Prefix features match a word's inflections and compounds.
PREFIX_BYTES = (4, 6, 8)

# Feature selection thresholds: G statistic, and frequency ratio of toxic to clean documents.
MIN_EVIDENCE = 8.0
MIN_LIFT = 4.0

# A text is feature-dense if at least 1 in N words matches a feature, excluding the first match.
COMMON_FEATURE_ONE_IN = 200

# Log-likelihood penalty per unit of weight, for base and dense-text weights. The base penalty is
# lower, so a word with no benign use is learned as toxic on its own.
WEIGHT_PENALTIES = (0.3, 0.5)

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_FILTER_BITS = 22
_SENTENCE_SCHEMA = "struct<start: bigint, stop: bigint, score: double>"


@dataclass(frozen=True)
class _Sentences:
    """The lowercased words of a batch of texts, with the sentence index of each word."""

    words: Words
    of_word: np.ndarray
    first_words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        # Both steps preserve character positions, so spans also apply to the original text.
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        words = Words.of(pc.utf8_lower(cleaned), ALPHANUMERIC)
        is_start = np.zeros(len(words) + 1, bool)
        terminators = np.flatnonzero(_ENDS_SENTENCE.take(words.content))
        is_start[np.searchsorted(words.starts, terminators)] = True
        is_start[words.offsets] = True
        first_words = np.flatnonzero(is_start)
        offsets = np.searchsorted(first_words, words.offsets)
        return cls(words, np.cumsum(is_start[:-1]) - 1, first_words, offsets)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and feature hashes for whole words, then for each prefix length."""
        yield np.arange(len(self.words)), self.words.hashes()
        for length in PREFIX_BYTES:
            word_indices = np.flatnonzero(
                self.words.stops - self.words.starts >= length
            )
            yield word_indices, self.words.hashes(length)[word_indices] + length

    def bags(self, features: np.ndarray) -> Bags:
        """Build bags from the occurrences of `features`, given as hashes in ascending order.

        In a feature-dense text, feature `i` also counts as feature `len(features) + i`.
        """
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[features >> 64 - _FILTER_BITS] = True
        hits = []
        for word_indices, hashes in self.features():
            candidates = np.flatnonzero(
                prefilter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            index = find_sorted(features, hashes[candidates])
            hits.append((word_indices[candidates[index >= 0]], index[index >= 0]))
        word_indices, feature_indices = map(np.concatenate, zip(*hits, strict=True))
        instances, hit_instances = np.unique(
            self.of_word[word_indices], return_inverse=True
        )
        is_dense = self._in_crowded_text(word_indices)
        return Bags(
            sizes=np.diff(self.offsets),
            instances=instances,
            hit_instances=np.r_[hit_instances, hit_instances[is_dense]],
            hit_features=np.r_[
                feature_indices, feature_indices[is_dense] + len(features)
            ],
        )

    def _in_crowded_text(self, word_indices: np.ndarray) -> np.ndarray:
        offsets = self.words.offsets
        match_counts = np.diff(np.searchsorted(np.unique(word_indices), offsets))
        is_dense = (match_counts - 1) * COMMON_FEATURE_ONE_IN >= self.words.counts
        return is_dense[np.searchsorted(offsets, word_indices, "right") - 1]

    def spans(self, sentences: np.ndarray) -> list[np.ndarray]:
        """Return the start and stop character offsets of each sentence's words within its text."""
        words = self.words
        text_starts = words.byte_offsets[
            np.searchsorted(self.offsets, sentences, "right") - 1
        ]
        starts = words.starts[self.first_words[sentences]]
        stops = words.stops[self.first_words[sentences + 1] - 1]
        continuation_bytes = np.flatnonzero(words.content & 0xC0 == 0x80)
        text_starts, starts, stops = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (text_starts, starts, stops)
        )
        return [starts - text_starts, stops - text_starts]


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier and its feature hashes, sorted in ascending order."""

    features: np.ndarray
    noisy_or: NoisyOr

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_LABELLED_DOCUMENTS,
    ) -> Self:
        """Train on `labels.toxic` for at most `max_documents` ids.

        Texts are deduplicated. With no toxic examples, the model classifies every text as clean.
        """
        with scratch_scope(docs.sparkSession):
            sample = sample_labelled_docs(docs, labels, "toxic", max_documents)
            deduplicated = sample.groupBy("text").agg(
                (F.max("label") > 0).alias("toxic")
            )
            examples = ensure_min_partitions(store(deduplicated, "toxicity-examples"))
            features = _select_features(examples)
            penalties = np.repeat(WEIGHT_PENALTIES, len(features))
            return cls(
                features, NoisyOr.fit(*_collect_bags(examples, features), penalties)
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file; fails if the file exists."""
        fields = {"features": self.features, **asdict(self.noisy_or)}
        write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in fields.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        fields = read_json(spark, path)
        features = np.array(fields.pop("features"), np.uint64)
        return cls(features, NoisyOr(np.array(fields.pop("weights")), **fields))

    def verdict(self, text: Column) -> Column:
        """Return a struct of each text's `score`, `predicted` label and `offending` sentences.

        A sentence is flagged if it alone would make a text toxic. If a text is toxic only through
        several sentences combined, those scoring at least half its top sentence score are flagged.
        """
        fields = f"score double, predicted int, offending array<{_SENTENCE_SCHEMA}>"
        return compute_text_fields(
            text, partial(_describe, self.features, self.noisy_or), fields
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `verdict` fields per row, including duplicates and null ids.

        Null or empty text has no sentences and gets the minimum score. Scores depend only on the
        text, and a score of exactly 0.5 is classified as toxic.
        """
        scored = select_id_and_text(docs).select(
            "doc_id", self.verdict(F.col("text")).alias("verdict")
        )
        return scored.select("doc_id", "verdict.*")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out toxic rows, preserving all columns."""
        return docs.filter(self.verdict(F.col("text"))["predicted"] == 0)


def _describe(features: np.ndarray, noisy_or: NoisyOr, texts: pa.Array) -> list:
    sentences = _Sentences.of(texts)
    bags = sentences.bags(features)
    scores = noisy_or.bag_scores(bags)
    sentence_scores = noisy_or.instance_scores(bags)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, bags.owners, sentence_scores)
    cutoffs = np.where(max_scores >= THRESHOLD, THRESHOLD, max_scores / 2)
    flagged = (scores >= THRESHOLD)[bags.owners] & (
        sentence_scores >= cutoffs[bags.owners]
    )
    spans = pa.StructArray.from_arrays(
        [*sentences.spans(bags.instances[flagged]), sentence_scores[flagged]],
        ["start", "stop", "score"],
    )
    offsets = lengths_to_offsets(
        np.bincount(bags.owners[flagged], minlength=len(texts))
    )
    return [scores, (scores >= THRESHOLD).astype(np.int32), list_array(spans, offsets)]


def _count_document_frequencies(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each feature in a batch with its toxic and clean document counts."""
    sentences = _Sentences.of(batch["text"])
    word_indices, hashes = map(np.concatenate, zip(*sentences.features(), strict=True))
    text_indices = parent_indices(sentences.words.offsets)[word_indices]
    pair_hashes = hashes + mix64(text_indices.view(np.uint64))
    order = np.argsort(pair_hashes)
    unique_indices = order[
        np.diff(pair_hashes[order], prepend=~pair_hashes[order[:1]]) != 0
    ]
    features, index = np.unique(hashes[unique_indices], return_inverse=True)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
        text_indices[unique_indices]
    ]
    counts = [
        np.bincount(index[mask], minlength=len(features))
        for mask in (is_toxic, ~is_toxic)
    ]
    return [features.view(np.int64), *counts]


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic documents."""
    totals = dict(examples.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return np.zeros(0, np.uint64)
    counts = map_batches(
        examples,
        _count_document_frequencies,
        "feature bigint, toxic bigint, clean bigint",
    )
    doc_freqs = counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("toxic", "clean"))
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    prior = totals[True] / sum(totals.values())
    g_statistic = 2 * (
        toxic * F.log(toxic / ((toxic + clean) * prior))
        + clean * F.log(F.greatest(clean, F.lit(1)) / ((toxic + clean) * (1 - prior)))
    )
    has_min_lift = toxic / totals[True] >= MIN_LIFT * clean / totals[False]
    candidates = doc_freqs.filter(
        has_min_lift & (toxic > 1) & (g_statistic >= MIN_EVIDENCE)
    )
    selected = (
        candidates.orderBy(g_statistic.desc(), "feature")
        .limit(MAX_FEATURES)
        .select("feature")
    )
    return np.sort(selected.toArrow()["feature"].to_numpy().view(np.uint64))


def _collect_bags(examples: DataFrame, features: np.ndarray) -> tuple[Bags, np.ndarray]:
    """Collect the sample as bags and labels. Sentences with no features only add to bag sizes."""

    def extract_hits(batch: pa.RecordBatch) -> list:
        bags = _Sentences.of(batch["text"]).bags(features)
        order = np.argsort(bags.hit_instances, kind="stable")
        text_indices = bags.owners[bags.hit_instances[order]]
        positions = (
            bags.instances[bags.hit_instances[order]]
            - lengths_to_offsets(bags.sizes)[text_indices]
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        hits = [
            list_array(values, offsets)
            for values in (positions, bags.hit_features[order])
        ]
        return [batch["digest"], batch["toxic"], bags.sizes, *hits]

    ddl = (
        "digest bigint, toxic boolean, size int, places array<int>, features array<int>"
    )
    hits_df = map_batches(
        examples.withColumn("digest", F.xxhash64("text")), extract_hits, ddl
    )
    table = hits_df.toArrow().sort_by("digest")
    sizes = table["size"].to_numpy()
    text_indices = pc.list_parent_indices(table["places"].combine_chunks()).to_numpy()
    sentences = (
        lengths_to_offsets(sizes)[text_indices]
        + pc.list_flatten(table["places"]).to_numpy()
    )
    instances, hit_instances = np.unique(sentences, return_inverse=True)
    bags = Bags(
        sizes, instances, hit_instances, pc.list_flatten(table["features"]).to_numpy()
    )
    return bags, table["toxic"].to_numpy()
