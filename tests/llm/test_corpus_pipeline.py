import pytest

import corpus_pipeline
from matinee.llm.stages import store
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_documents,
)

SHARED_PASSAGE = generate_text("passage", 70)

# Synthetic low-quality and toxic documents.
LOW_QUALITY_DOCS = [
    (500 + i, generate_text(i, 120).replace(" ", "### ")) for i in range(15)
]
TOXIC_DOCS = [
    (600 + i, generate_text(f"toxic {i}", 150) + ". You grobnik.") for i in range(15)
]

CLEAN_DOCS = [(i, generate_text(f"clean {i}", 300)) for i in range(200)]
DUPLICATE_DOCS = [(700, CLEAN_DOCS[3][1]), (701, CLEAN_DOCS[4][1] + " one more")]
SHARED_PASSAGE_DOCS = [
    (800 + i, f"{generate_text(f'quoting {i}', 100)} said{i} {SHARED_PASSAGE}")
    for i in range(2)
]
LABELS = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:150]] + [
    (doc_id, 1, 1) for doc_id, _ in TOXIC_DOCS[:10]
]


def get_doc_ids(rows):
    return {row[0] for row in rows}


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + [(900, None), (901, "too short")]
    )
    folder = write_documents(tmp_path, rows, LABELS)
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_removals = [
        get_doc_ids(LOW_QUALITY_DOCS) | {900, 901},
        get_doc_ids(TOXIC_DOCS),
        get_doc_ids(DUPLICATE_DOCS),
        set(),
    ]
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_removals, strict=True
    ):
        output_df = store(run_stage(spark, docs, folder), "stage")
        assert output_df.dtypes == docs.dtypes
        assert (
            get_doc_ids(docs.collect()) - get_doc_ids(output_df.collect())
            == removed_ids
        )
        docs = output_df
    changed = {
        row.doc_id: row for row in docs.collect() if row.text != dict(rows)[row.doc_id]
    }
    assert list(changed) == [801]
    assert (
        split_words(changed[801].text) == split_words(SHARED_PASSAGE_DOCS[1][1])[:101]
    )
    assert changed[801].n_chars == len(changed[801].text)


@pytest.mark.parametrize(
    ("rows", "ids"), [([], []), (make_edge_case_rows(), [None, 1100, 1101])]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, ids):
    chunks = corpus_pipeline.run(spark, write_documents(tmp_path, rows)).orderBy(
        "doc_id"
    )
    assert [chunk.doc_id for chunk in chunks.collect()] == ids
