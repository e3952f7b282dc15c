from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.components import connected_components
from matinee.llm.jaccard_join import (
    TaskLimits,
    cluster_documents,
    deduplicate_documents,
)
from matinee.llm.lsh_forest import (
    MAX_DEPTH,
    LSHForest,
    iter_first_collisions,
    prefix_mask,
)
from matinee.llm.queries import near_duplicate_clusters
from matinee.sources.tables import create_small_dataframe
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
from tests.support import NO_BROADCAST, collect_sorted_rows, session_settings


def get_shingles(text):
    words = split_words(text)
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force_jaccard_join(rows, threshold=0.8):
    docs = [(doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None]
    degrees = Counter()
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for (i, (left_id, left)), (j, (right_id, right)) in combinations(
        enumerate(docs), 2
    ):
        overlap = len(left & right)
        if overlap / (len(left) + len(right) - overlap) >= threshold:
            degrees.update((i, j))
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    clustered = [
        (doc_id, min(clusters[doc_id]), degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    ]
    return sort_rows(clustered + [(None, None, 0)] * (len(rows) - len(docs)))


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_near_duplicate_clusters_match_brute_force(spark, tmp_path):
    long_texts = [
        (-1, generate_text(1, 100_000)),
        (-2, apply_random_edits(generate_text(1, 100_000), 2, 500)),
    ]
    rows = (
        read_test_rows("documents", "doc_id", "text")[:500]
        + make_edge_case_rows(2000)
        + long_texts
    )
    result = near_duplicate_clusters(spark, write_documents(tmp_path, rows))
    assert collect_sorted_rows(result) == brute_force_jaccard_join(rows)


def test_tiling_large_groups_counts_each_edge_once(spark):
    near_duplicates = [
        (i, apply_random_edits(generate_text(1, 150), i, i % 5)) for i in range(120)
    ]
    exact_duplicates = [(i, near_duplicates[7][1]) for i in range(120, 200)]
    rows = (
        near_duplicates
        + exact_duplicates
        + [
            (i, generate_text(i, 40) + " " + generate_text(2, 60))
            for i in range(200, 240)
        ]
    )
    with session_settings(spark, NO_BROADCAST):
        result = cluster_documents(
            create_documents_df(spark, rows), limits=TaskLimits(25, 6000)
        )
    assert collect_sorted_rows(result) == brute_force_jaccard_join(rows)


def test_transitive_matches_at_exact_threshold_form_one_cluster(spark):
    words = [f"word{i}" for i in range(200)]
    # Each text has 45 shingles and shares 40 with the next.
    chain = [(30 - i, " ".join(words[5 * i : 5 * i + 49])) for i in range(20)]
    below_threshold = [(40, " ".join(words[101:150]))]
    result = collect_sorted_rows(
        cluster_documents(create_documents_df(spark, chain + below_threshold))
    )
    assert result == brute_force_jaccard_join(chain + below_threshold)
    assert {cluster_id for _, cluster_id, _ in result} == {11, 40}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (5, "b"),
        (5, "a"),
        (5, "a"),
        (None, text),
        (7, None),
    ]
    expected = [(None, text), rows[1], (5, "a"), (7, None)]
    assert collect_sorted_rows(
        deduplicate_documents(create_documents_df(spark, rows))
    ) == [(*row, *CONFLICTING_COLUMNS) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(cluster_documents(create_documents_df(spark, []))) == []


def test_prefix_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(shift, shift + 94))
        for pair in range(400)
        for shift in (0, 10)
    ]
    labels = LSHForest().labels(pa.array(texts))
    for depth in (1, 6, 8):
        matches = (labels[0::2] ^ labels[1::2]) & prefix_mask(depth) == 0
        assert matches.mean() == pytest.approx(0.8**depth, abs=0.015)


@pytest.mark.parametrize("depths", [range(MAX_DEPTH, -1, -1), (MAX_DEPTH, 3, 0)])
def test_first_collisions_yield_each_pair_once(depths):
    labels = (
        np.random.default_rng(0).integers(0, 2, (30, 3 * 8), np.uint8).view(np.int64)
    )
    collisions = Counter()
    for previous_depth, depth in pairwise([None, *depths]):
        nodes = defaultdict(list)
        for (doc_id, tree), prefix in np.ndenumerate(labels & prefix_mask(depth)):
            nodes[tree, prefix].append(doc_id)
        for (tree, _), doc_ids in nodes.items():
            size, doc_ids = len(doc_ids), np.array(doc_ids)
            candidate_ranges = np.arange(size) + 1, np.full(size, size)
            trees = np.full(size, tree)
            for left, right in iter_first_collisions(
                labels[doc_ids], trees, depth, previous_depth, *candidate_ranges
            ):
                collisions.update(zip(doc_ids[left], doc_ids[right]))
    assert collisions == Counter(combinations(range(30), 2))


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    roots = connected_components(
        create_small_dataframe(spark, edges, "node bigint, lower bigint")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert collect_sorted_rows(roots) == expected
