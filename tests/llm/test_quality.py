import math
from collections import Counter

import numpy as np
import pytest

from matinee.llm.quality import QualityModel
from matinee.llm.queries import quality_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import collect_sorted_rows


def compute_base_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_counts_match_brute_force(spark, tmp_path):
    distinct = [f"d{i}" for i in range(50)]
    boundary_cases = [
        distinct,
        distinct[1:],
        distinct + ["r"] * 50,
        distinct + ["r"] * 51,
    ]
    rows = (
        read_test_rows("documents", "doc_id", "text")
        + make_edge_case_rows(2000)
        + [(-9, generate_text(1, 600_000))]
    )
    rows += [(-1 - i, " ".join(words)) for i, words in enumerate(boundary_cases)]
    result = quality_scores(spark, write_documents(tmp_path, rows))
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in rows]
    # Without trusted documents, the log-ratio filter does not reject any rows.
    assert collect_sorted_rows(result.drop("log_ratio")) == sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_filter_separates_held_out_documents_by_quality(spark, tmp_path):
    labels = read_test_rows("labels", "doc_id", "quality", "toxic")
    folder = write_documents(
        tmp_path, read_test_rows("documents", "doc_id", "text"), labels[::2]
    )
    scores_by_id = {row.doc_id: row for row in quality_scores(spark, folder).collect()}
    held_out = [(quality, scores_by_id[doc_id]) for doc_id, quality, _ in labels[1::2]]
    for quality in (0, 1):
        kept_flags = [
            row.kept
            for label, row in held_out
            if label == quality and not row.base_failed
        ]
        assert len(kept_flags) > 5 and abs(np.mean(kept_flags) - quality) < 0.02


def test_log_ratio_is_averaged_over_unigrams_and_bigrams(spark, tmp_path):
    trusted = [(1, "a " * 2_000_001)]
    untrusted = [(2, "b " * 2_000_001)]
    fitted = QualityModel.fit(
        create_documents_df(spark, trusted),
        create_documents_df(spark, trusted + untrusted),
        buckets=1000,
    )
    fitted.save(spark, str(tmp_path / "model.json"))
    model = QualityModel.load(spark, str(tmp_path / "model.json"))
    rows = [(1, "a"), (2, "A a a a"), (3, "b b"), (4, None)]
    ratios = dict(
        model.judge(create_documents_df(spark, rows))
        .select("doc_id", "log_ratio")
        .collect()
    )
    expected = {1: math.log(2), 2: math.log(2), 3: math.log(2000 / 4_000_000), 4: 0}
    assert ratios == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 100)), (2, "too short"), (3, None)]]
)
def test_filter_preserves_input_columns(spark, rows):
    docs = create_documents_df(spark, rows)
    assert collect_sorted_rows(QualityModel.fit(docs, docs).keep(docs)) == [
        (*r, *CONFLICTING_COLUMNS) for r in rows[:1]
    ]
