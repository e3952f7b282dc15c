import math

import numpy as np
import pytest

from matinee.llm import mtree
from matinee.llm.queries import nearest_neighbours
from matinee.llm.top_k_search import MTreeIndex
from matinee.sources.tables import create_small_dataframe
from tests.llm.support import read_test_rows, write_table
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<float>, id string, vector string, score string"
)


def brute_force_top_k(rows, queries, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return sorted(expected)


def run_query(spark, folder, rows):
    write_table(
        folder, "embeddings", [(*row, "a", "b", "c") for row in rows], EMBEDDINGS_SCHEMA
    )
    return collect_sorted_rows(nearest_neighbours(spark, str(folder)))


def quantize_embeddings(rows):
    return [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-200, 200, (12, 6))
    return centroids[rng.integers(0, 12, count)] + rng.integers(-8, 8, (count, 6))


def test_nearest_neighbours_match_brute_force_and_exclude_invalid_vectors(
    spark, tmp_path
):
    rows = read_test_rows("embeddings", "vec_id", "embedding")
    rows += [
        rows[0],
        rows[1],
        (-50, [0.0] * 64),
        (1000, [3.5, -0.001]),
        (1001, []),
        (1002, [4e5] * 64),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [3e38]]
    invalid_rows = [
        (2000 + 50 * i, vector) for i, vector in enumerate(invalid_vectors)
    ] + [(None, [9.0] * 64)]
    queries = {
        vec_id: vector
        for vec_id, vector in quantize_embeddings(rows)
        if vec_id % 50 == 0
    }
    expected = brute_force_top_k(quantize_embeddings(rows), queries.items(), 5)
    assert run_query(spark, tmp_path, rows + invalid_rows) == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.5])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path, rows):
    expected = brute_force_top_k(
        quantize_embeddings(rows), quantize_embeddings(rows)[:1], 5
    )
    assert run_query(spark, tmp_path, rows) == expected


def test_sharded_search_is_exact_and_balanced_with_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_small_dataframe(spark, rows, "id bigint, vector array<bigint>")
    index = MTreeIndex.build(df, shard_vectors=150)
    result = index.search(df.filter("id % 20 = 0"), 7, queries_per_block=30)
    assert collect_sorted_rows(result) == brute_force_top_k(rows, rows[::20], 7)
    leaves = index.pages.filter("is_leaf").selectExpr("shard", "size(targets) AS n")
    shard_sizes = leaves.groupBy("shard").sum("n")
    assert max(size for _, size in shard_sizes.collect()) < 200


def test_pruning_skips_most_computations_for_clustered_vectors():
    vectors = generate_clustered_vectors(6000)
    ids = np.arange(6000)
    max_squared_norm = int(mtree.squared_norms(vectors).max())
    pages = mtree.bulk_load(ids, vectors, max_squared_norm)
    lower_bounds = np.full(40, mtree.NO_SCORE)
    search = mtree.BestFirstSearch(
        ids[:40], vectors[:40], lower_bounds, 5, max_squared_norm
    ).run(pages)
    scores = np.where(ids[:40, None] == ids, mtree.NO_SCORE, vectors[:40] @ vectors.T)
    assert (search.found == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.computed < 0.3 * scores.size
