"""Score texts with an unpruned Katz backoff n-gram language model.

P(word | context) is the discounted relative frequency if the n-gram was seen. Otherwise it is the
context's backoff weight times P(word | context without its first word). The probability mass freed
by unigram discounting goes to a single unknown token, so every distribution sums to 1.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import arrow_schema, arrow_table
from matinee.llm.good_turing import Discounts, backoff_weights, count_of_counts
from matinee.llm.ngram_tables import (
    ShardLayout,
    NgramTable,
    Tokens,
    decode_lookup_results,
)
from matinee.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    map_pages,
    serialize_columns,
    deserialize_columns,
)
from matinee.llm.ragged import list_sums, parent_indices
from matinee.llm.stages import Stage
from matinee.llm.token_blocks import (
    TokenBlocks,
    TaskSizes,
    UnigramCounts,
    Vocabulary,
    split_into_blocks,
)

ORDER = 3

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

_SUM_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORING_STATE_SCHEMA = (
    "block bigint, doc_ids array<bigint>, unseen binary, "
    + ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _SUM_COLUMN_TYPES.items()
    )
)


@dataclass(frozen=True)
class _UnigramModel:
    """The unigram distribution, which is the base case of the backoff recursion."""

    unigrams: UnigramCounts
    discounts: Discounts
    total: int
    unknown: float

    @classmethod
    def of(cls, unigrams: UnigramCounts) -> Self:
        discounts = Discounts.of(count_of_counts(unigrams.counts, unigrams.sizes))
        freed_mass = unigrams.sizes @ discounts.taken_from(unigrams.counts)
        return cls(
            unigrams, discounts, *backoff_weights(unigrams.tokens, freed_mass, 0.0)
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(
            counts > 0, self.discounts.probability(counts, self.total), self.unknown
        )

    def baseline(self, counts: np.ndarray) -> np.ndarray:
        vocab_size = self.unigrams.types + 1
        return (counts + BASE_PSEUDO_COUNT) / (
            self.unigrams.tokens + BASE_PSEUDO_COUNT * vocab_size
        )


def _unresolved_tokens(block: dict, order: int) -> Columns:
    """Return the document index and n-gram of each token not yet matched to a seen n-gram."""
    if "unseen" in block:
        return deserialize_columns(block["unseen"])
    tokens = Tokens.of(block, only_learned=False)
    return [parent_indices(tokens.offsets), *tokens.ngrams(order)]


@dataclass(frozen=True)
class _BackoffScorer:
    """Applies one backoff step to a block's unresolved tokens.

    Only unseen n-grams continue to the next lower order.
    """

    first: _UnigramModel
    schema: pa.Schema

    def back_off(
        self,
        layout: ShardLayout,
        discounts: Discounts,
        block: dict,
        lookup_results: Columns,
    ) -> pa.Table:
        doc_indices, *words = _unresolved_tokens(block, layout.order)
        counts, totals, weights = decode_lookup_results(lookup_results)
        factors = np.where(counts > 0, discounts.probability(counts, totals), weights)
        ngram_indices = layout.distinct(words).of_token
        unseen = np.flatnonzero((counts == 0)[ngram_indices])
        backoff_ngrams = serialize_columns(
            [column[unseen] for column in (doc_indices, *words[1:])]
        )
        return self._advanced(
            block, doc_indices, np.log10(factors)[ngram_indices], backoff_ngrams
        )

    def finish(self, block: dict) -> pa.Table:
        doc_indices, words = _unresolved_tokens(block, 1)
        factors = self.first.probability(self.first.unigrams.of(words))
        return self._advanced(block, doc_indices, np.log10(factors), None)

    def _advanced(
        self,
        block: dict,
        doc_indices: np.ndarray,
        log_factors: np.ndarray,
        unseen: bytes | None,
    ) -> pa.Table:
        row = block if "score" in block else block | self._first_sums(block)
        scores = row["score"] + np.bincount(doc_indices, log_factors, len(row["score"]))
        row |= {"unseen": unseen, "score": scores}
        return arrow_table([[row[name]] for name in self.schema.names], self.schema)

    def _first_sums(self, block: dict) -> dict[str, np.ndarray]:
        tokens = Tokens.of(block, only_learned=False)
        counts = self.first.unigrams.of(tokens.ids)
        return {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": list_sums(counts > 0, tokens.offsets),
            "base_score": list_sums(
                np.log10(self.first.baseline(counts)), tokens.offsets
            ),
            "score": np.zeros(len(block["doc_ids"])),
        }


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: its vocabulary, n-gram tables (order 2 and up) and source corpus."""

    vocabulary: Vocabulary
    tables: tuple[NgramTable, ...]
    corpus: TokenBlocks | None
    sizes: TaskSizes

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        learn: Column | None = None,
        order: int = ORDER,
        sizes: TaskSizes = TaskSizes(),
    ) -> Self:
        """Count all n-grams in the rows where `learn` is true (all rows by default)."""
        with Stage(docs.sparkSession, "token-blocks") as stage:
            blocks = split_into_blocks(
                docs, F.lit(True) if learn is None else learn, sizes
            )
            vocabulary = Vocabulary.fit(blocks, stage)
            corpus = replace(blocks, rows=stage.keep(vocabulary.encode(blocks)))
        model = cls(vocabulary, (), corpus, sizes)
        while len(model.tables) + 1 < order:
            model = replace(model, tables=(*model.tables, model._next_table()))
        return model

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score `docs`, or by default every row passed to `fit`.

        Each output row has `doc_id`, `n_tokens` (words plus an end-of-text token), `n_known`
        (tokens seen in training), `train_tokens` (training corpus size), and the text's log10
        probability: `base_score` under smoothed unigrams and `score` under the model. A null or
        empty text has only the end-of-text token. Duplicate rows and null ids are scored like any
        other row. If the training set was empty, every score is 0.
        """
        blocks = self.corpus if docs is None else self._encode(docs)
        if blocks is None:
            raise ValueError("a loaded model has no corpus of its own to score")
        unigrams = self.vocabulary.unigrams
        scorer = _BackoffScorer(
            _UnigramModel.of(unigrams), arrow_schema(_SCORING_STATE_SCHEMA)
        )
        for table in reversed(self.tables):
            with Stage(blocks.rows.sparkSession, "partial-scores") as stage:
                order = table.layout.order
                lookup_results = table.look_up(
                    blocks, lambda block, n=order: _unresolved_tokens(block, n)[1:]
                )
                backoff_step = partial(scorer.back_off, table.layout, table.discounts)
                partial_scores = blocks.with_answers(
                    lookup_results, backoff_step, _SCORING_STATE_SCHEMA
                )
                blocks = replace(blocks, rows=stage.keep(partial_scores))
        final_scores = map_pages(blocks.rows, scorer.finish, _SCORING_STATE_SCHEMA)
        rows = final_scores.select(
            F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), *_SUM_COLUMN_TYPES))
        )
        train_tokens = F.lit(unigrams.tokens).cast("bigint").alias("train_tokens")
        return rows.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )

    def _encode(self, docs: DataFrame) -> TokenBlocks:
        with Stage(docs.sparkSession, "token-blocks") as stage:
            blocks = split_into_blocks(docs, F.lit(False), self.sizes)
            return replace(blocks, rows=stage.keep(self.vocabulary.encode(blocks)))

    def _next_table(self) -> NgramTable:
        """Count the next order's n-grams, attaching the statistics needed for backoff weights."""
        unigram_model = _UnigramModel.of(self.vocabulary.unigrams)
        order = len(self.tables) + 2
        lower_table = self.tables[-1] if self.tables else None
        layout = ShardLayout.of(
            order,
            unigram_model.unigrams,
            self.sizes,
            lower_table and lower_table.frequent,
        )
        lower_layout = lower_table and lower_table.layout

        def count_ngrams(block: dict, lookup_results: Columns = ()) -> pa.Table:
            words = Tokens.of(block, only_learned=True).ngrams(order)
            ngrams = layout.distinct(words)
            *context, word = ngrams.words
            if lower_layout:
                suffixes = lower_layout.distinct(words[1:]).of_token[ngrams.places]
                counts, totals = (
                    column[suffixes]
                    for column in decode_lookup_results(lookup_results)[:2]
                )
            else:
                counts = unigram_model.unigrams.of(word)
                totals = np.full_like(word, unigram_model.total)
            lower_stats = [counts, layout.shortfall(context, totals)]
            entries = [*ngrams.words, np.bincount(ngrams.of_token), *lower_stats]
            return layout.shards.send(block["block"], ngrams.shards, entries)

        def get_suffixes(block: dict) -> Columns:
            return Tokens.of(block, only_learned=True).ngrams(order - 1)

        corpus = self.corpus.without("doc_ids")
        with Stage(corpus.rows.sparkSession, f"{order}-grams") as stage:
            if lower_table:
                messages = corpus.with_answers(
                    lower_table.look_up(corpus, get_suffixes),
                    count_ngrams,
                    MESSAGE_SCHEMA,
                )
            else:
                messages = map_pages(corpus.rows, count_ngrams, MESSAGE_SCHEMA)
            return NgramTable.fit(
                layout, (lower_table or unigram_model).discounts, messages, stage
            )
