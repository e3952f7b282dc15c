from hashlib import sha256
from random import Random

import pytest

from matinee.llm.queries import duplicate_passages
from matinee.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_duplicate_spans,
    deduplicate_passages,
)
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
from tests.support import get_executed_plan, collect_sorted_rows


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, word count, removed count, remaining text) per row, checking every window."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]

    def get_ngrams(doc_id, words):
        count = 0 if doc_id is None else len(words) - window + 1
        return [(i, " ".join(words[i : i + window])) for i in range(count)]

    min_doc_ids = {}
    for doc_id, words in tokenized:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in tokenized:
        starts = [
            i for i, ngram in get_ngrams(doc_id, words) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i for start in starts for i in range(start, start + window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def run_substring_dedup(spark, rows, window, **options):
    result = remove_duplicate_spans(
        create_documents_df(spark, rows), window, **options
    ).collect()
    return sort_rows((*row[:3], " ".join(split_words(row.text))) for row in result)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_duplicate_passages_match_brute_force(spark, tmp_path):
    long_texts = [
        (-1, generate_text(1, 100_000)),
        (5000, "new " + generate_text(1, 60_000) + " end"),
    ]
    rows = (
        read_test_rows("documents", "doc_id", "text")
        + make_edge_case_rows(2000)
        + make_edge_case_rows(3000)
        + long_texts
    )
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in brute_force_substring_dedup(rows, 50)
    ]
    result = duplicate_passages(spark, write_documents(tmp_path, rows))
    assert collect_sorted_rows(result.drop("removed")) == sort_rows(expected)


def test_finds_single_window_match_at_every_offset_pair(spark):
    rows = []
    for offset in range(31):
        passage = [f"p{offset}-{i}" for i in range(50)]
        rows.append((len(rows), " ".join(["x"] * offset + passage)))
        rows.append((len(rows), " ".join(passage[:49] + ["short"])))
    for offset in range(31):
        for duplicate_offset in range(31):
            passage = [f"q{offset}-{duplicate_offset}-{i}" for i in range(50)]
            rows.append((len(rows), " ".join(["x"] * offset + passage + ["end"])))
            rows.append((len(rows), " ".join(["y"] * duplicate_offset + passage)))
    result = run_substring_dedup(spark, rows, 50, block_bytes=50_000)
    assert result == sort_rows(brute_force_substring_dedup(rows, 50))
    assert sum(row[2] for row in result) == 31 * 31 * 50


@pytest.mark.parametrize("window", [1, 4, 11, 20])
def test_overlapping_spans_match_brute_force_with_two_word_vocabulary(spark, window):
    rng = Random(window)
    rows = [
        (
            rng.randrange(-20, 60),
            " ".join(rng.choices("ab", (5, 1), k=rng.randrange(70))),
        )
        for _ in range(80)
    ]
    assert run_substring_dedup(spark, rows, window, block_bytes=1500) == sort_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_preserves_columns_and_whitespace_and_drops_fully_duplicated_rows(spark):
    rows = [(1, "a b c"), (2, " x\n\ta b\nc  y\n\nz a b c"), (3, "a b c"), (4, None)]
    docs = create_documents_df(spark, rows)
    expected = [(1, "a b c"), (2, " x\n\ty\n\nz "), (4, "")]
    assert collect_sorted_rows(deduplicate_passages(docs, 3)) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
    assert remove_duplicate_spans(docs, 3).filter("doc_id = 2").first().removed == [
        (1, 4),
        (6, 9),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 50) == []


def test_documents_are_shuffled_once(spark, tmp_path):
    docs = spark.read.parquet(
        write_documents(tmp_path, make_edge_case_rows()) + "/documents.parquet"
    )
    result = deduplicate_passages(docs, 3)
    result.collect()
    assert get_executed_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
