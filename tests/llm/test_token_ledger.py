from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from matinee.llm import token_ledger
from matinee.llm.token_ledger import TokenLedger
from matinee.llm.tokenizing import (
    JsonTokenizer,
    pretokenize_byte_level,
    tokenizer_file,
    pretokenize_uncased,
)
from matinee.sources.tables import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
)
from tests.support import collect_sorted_rows

COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
DELETES_SCHEMA = "doc_id bigint, tokenizer string"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def compute_expected_totals(counts):
    doc_counts, token_counts = Counter(), Counter()
    for _, *group, n_tokens in counts:
        doc_counts[*group] += 1
        token_counts[*group] += n_tokens or 0
    return sort_rows(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


def test_totals_match_full_recompute_after_upserts_and_deletes(spark, ledger):
    rng, current_rows, history = Random(0), [], []

    def generate_key():
        return rng.choice([None, *range(12)]), rng.choice(["v1", "v2"])

    for batch in range(4):
        counts = [
            (
                doc_id,
                rng.choice(["web", None]),
                rng.choice("ab"),
                version,
                rng.choice([None, 0, 7, 90]),
            )
            for doc_id, version in (generate_key() for _ in range(12))
        ]
        counts, deletes = counts + counts[:1], [generate_key() for _ in range(6)]
        affected_keys = {*deletes, *((row[0], row[3]) for row in counts)}
        current_rows = [
            row for row in current_rows if (row[0], row[3]) not in affected_keys
        ] + counts
        assert ledger.commit(
            2 * batch,
            create_small_dataframe(spark, counts, COUNTS_SCHEMA),
            create_small_dataframe(spark, deletes, DELETES_SCHEMA),
        )
        history.append(compute_expected_totals(current_rows))
        assert collect_sorted_rows(ledger.totals()) == history[-1]
    assert collect_sorted_rows(ledger.totals(as_of=3)) == history[1]


def test_commit_is_idempotent_after_failure_and_replay(spark, ledger, monkeypatch):
    counts = create_small_dataframe(spark, [(1, "web", "en", "v1", 10)], COUNTS_SCHEMA)

    def fail_publish(*_):
        raise OSError("lost before the batch was published")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_ledger, "publish_folder", fail_publish)
        ledger.commit(5, counts)
    assert collect_sorted_rows(ledger.totals()) == []
    assert ledger.commit(5, counts)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 10)]
    assert ledger.commit(6, deletes=counts)
    assert not ledger.commit(5, counts)
    assert collect_sorted_rows(ledger.totals()) == []
    with pytest.raises(ValueError):
        ledger.commit(4, counts)


def test_commits_empty_batch(ledger):
    assert ledger.commit(0) and not ledger.commit(0)
    assert collect_sorted_rows(ledger.totals()) == []


@pytest.mark.parametrize(
    ("name", "cut"),
    [("word_bpe_49k", pretokenize_uncased), ("byte_bpe_50k", pretokenize_byte_level)],
)
def test_token_counts_match_full_text_tokenization(spark, name, cut):
    rows = (
        read_test_rows("documents", "doc_id", "text", folder="sf0.001")
        + make_edge_case_rows()
    )
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "'web' AS source", "string(NULL) AS lang"
    )
    path = tokenizer_file(f"{name}.json")
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, "web", None, name, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(JsonTokenizer(path, cut).count(docs)) == sort_rows(
        expected
    )
