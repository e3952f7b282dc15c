from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import byte_bpe
from matinee.llm.queries import BYTE_RANKS_FILE, bpe_round_trip
from matinee.llm.tokenizing import (
    ID_TYPE,
    WordCache,
    pretokenize_byte_level,
    tokenizer_file,
)
from matinee.sources.tables import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(tokenizer_file(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


@pytest.fixture(scope="module")
def forgetful_cache(vocabulary):
    return WordCache(
        byte_bpe.Encoder(vocabulary.ranks, vocabulary.merges).encode, capacity=8
    )


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


def test_query_matches_tiktoken_and_round_trips(spark, tmp_path, expected_ids):
    long_texts = [
        (-1, generate_text(1, 200_000)),
        (-2, "abcde" * 4000),
        (-3, "a <|endoftext|> b"),
    ]
    rows = (
        read_test_rows("documents", "doc_id", "text", folder="sf0.001")
        + make_edge_case_rows()
        + long_texts
    )
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
        for ids in [expected_ids(text)]
    ]
    assert collect_sorted_rows(
        bpe_round_trip(spark, write_documents(tmp_path, rows))
    ) == sort_rows(expected)


@given(st.lists(st.text("ae's1. \n\t\x1c\x85  　àß日🙂", max_size=30), max_size=5))
@settings(deadline=None, max_examples=150)
def test_encoding_matches_tiktoken_for_mixed_whitespace_and_unicode(
    forgetful_cache, expected_ids, texts
):
    ids = forgetful_cache.ids(*pretokenize_byte_level(pa.array(texts, pa.string())))
    assert ids.to_pylist() == list(map(expected_ids, texts))


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", min_size=6, max_size=25),
)
@settings(deadline=None, max_examples=40)
def test_encoder_and_heap_merge_leftmost_lowest_rank_pair_for_any_ranks(tokens, word):
    all_tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    custom_vocab = byte_bpe.Vocabulary.of(
        {token: rank for rank, token in enumerate(all_tokens)}
    )
    expected = make_tiktoken_encoder(custom_vocab.ranks)(word)
    assert byte_bpe.Encoder(custom_vocab.ranks, custom_vocab.merges).encode(
        [word.encode()]
    ) == [expected]
    heap_ids = byte_bpe.merge_pairs_with_heap(word.encode(), custom_vocab.ranks)
    assert np.array(heap_ids, ID_TYPE).tobytes() == expected


def test_decode_returns_empty_bytes_for_null_and_null_for_unknown_id(spark, vocabulary):
    rows = [(1, None, "old"), (2, np.array([64, 999_999], ID_TYPE).tobytes(), "old")]
    encoded = create_small_dataframe(
        spark, rows, "doc_id bigint, token_ids binary, decoded string"
    )
    decoded = byte_bpe.decode(encoded, vocabulary)
    assert collect_sorted_rows(decoded.select("doc_id", "decoded")) == [
        (1, b""),
        (2, None),
    ]
    assert "Exchange" not in get_executed_plan(decoded)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_round_trip_handles_extra_columns_and_empty_input(spark, vocabulary, rows):
    decoded = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert [(row.doc_id, row.decoded.decode()) for row in decoded.collect()] == rows
