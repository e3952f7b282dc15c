import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import packing
from matinee.llm.queries import WORD_TOKENIZER_FILE, pack_documents, packed_chunks
from matinee.llm.tokenizing import ID_TYPE, tokenizer_file
from matinee.sources.tables import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import collect_sorted_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)


def test_packing_covers_each_token_once_and_fills_sequences_without_gaps(
    spark, tmp_path
):
    rows = read_test_rows("documents", "doc_id", "text") + make_edge_case_rows(2000)
    rows += [
        (-1, generate_text(1, 50_000)),
        (-2, "a " * 2047),
        (-3, "a " * 2048),
        (-4, "x<|endoftext|> y"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    chunks = packed_chunks(spark, write_documents(tmp_path, rows)).collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)

    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert sum(chunk.length for chunk in chunks) > 0.995 * 2048 * len(sequences)


@given(HISTOGRAMS, st.integers(0, 90))
@settings(deadline=None)
def test_closest_subset_sum_minimizes_unused_capacity(available, capacity):
    selected = packing.closest_subset_sum(available, capacity)
    subsets = product(
        *(range(0, size * count + 1, size) for size, count in available.items())
    )
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(
        sum(subset) for subset in subsets if sum(subset) <= capacity
    )


@given(HISTOGRAMS, st.integers(1, 10**12))
@settings(deadline=None)
def test_plan_assigns_all_chunks_with_bounded_pattern_count(histogram, scale):
    histogram = {length: count * scale + length for length, count in histogram.items()}
    used = Counter()
    plan = list(packing.plan_sequences(histogram, 40))
    for pattern in plan:
        assert sum(Counter(pattern.copies).elements()) <= 40
        used.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.copies.items()
            }
        )
    assert used == Counter(histogram) and len(plan) <= 8 * len(histogram)


@pytest.mark.parametrize(
    ("last", "expected"), [([7], [7, 1]), ([7, 8], [7, 8, 1, 0, 0, 0, 0, 0])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, last, expected):
    rows = [
        (i, np.array(ids, ID_TYPE).tobytes()) for i, ids in enumerate([[5] * 6, last])
    ]
    encoded = create_small_dataframe(
        spark, [*rows, (2, None)], "doc_id bigint, token_ids binary"
    )
    assigned_chunks = packing.assign_chunks_to_sequences(
        packing.split_into_chunks(encoded, 1, 8), 8
    )
    sequences = collect_sorted_rows(packing.assemble_sequences(assigned_chunks, 0, 8))
    ids = [np.frombuffer(row[3], ID_TYPE).tolist() for row in sequences]
    assert ids == [[5] * 6 + [1, 1], expected]
    assert sequences[0][:3] == (0, 8, [7, 1])


@pytest.mark.parametrize("rows", [[], [(1, "a a")]])
def test_packing_handles_extra_columns_and_empty_input(spark, rows):
    assert [
        chunk.length
        for chunk in pack_documents(create_documents_df(spark, rows)).collect()
    ] == [3] * len(rows)
