from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from forgelens.llm import plans
from forgelens.llm.neighbours import (
    EXACT_RELAXATION,
    build_index,
    measure_recall,
    search_index,
)
from forgelens.llm.vantage import Points, KnnSearch, VantagePointTree, build_tree
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import assert_rows, make_df, collect_dicts, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_nearest_neighbours(ids, vectors, queries, k=5):
    norms = np.linalg.norm(vectors, axis=1)
    for query in queries:
        cosines = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        top_k = [
            neighbour for neighbour in np.lexsort((ids, -cosines)) if neighbour != query
        ][:k]
        for rank, neighbour in enumerate(top_k, 1):
            yield int(ids[query]), rank, int(ids[neighbour]), float(cosines[neighbour])


def make_clustered_vectors(count: int, dimension: int = 8) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, dimension))
    return centres[rng.integers(20, size=count)] + 0.2 * rng.normal(
        size=(count, dimension)
    )


def test_relaxation_of_one_is_exact_and_higher_values_prune_more_within_error_bound():
    vectors = make_clustered_vectors(3001)
    ids = np.arange(3001)
    order, vantage_points, radii = build_tree(Points(ids, vectors).units, leaf_size=8)
    tree = VantagePointTree(Points(ids[order], vectors[order]), vantage_points, radii)
    exact, relaxed = (
        KnnSearch(tree, Points(ids[:100], vectors[:100]), 5, f)
        for f in (EXACT_RELAXATION, 2)
    )
    assert exact.ids.ravel().tolist() == [
        r[2] for r in reference_nearest_neighbours(ids, vectors, range(100))
    ]
    assert relaxed.compared < exact.compared < 0.3 * 100 * 3001
    assert (1 - relaxed.scores <= 4 * (1 - exact.scores) + 1e-9).all()
    assert (
        np.mean([np.isin(a, b).mean() for a, b in zip(exact.ids, relaxed.ids)]) >= 0.9
    )


def test_sample_recall_against_brute_force(spark, test_data):
    table = pq.read_table(test_data / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = list(
        reference_nearest_neighbours(ids, vectors, np.flatnonzero(ids % 50 == 0))
    )
    scores = {(query, neighbour): score for query, _, neighbour, score in expected}
    actual = collect_tuples(plans.nearest_embeddings(spark, str(test_data / "sf0.1")))
    score_errors = [
        score - scores[q, neighbour]
        for q, _, neighbour, score in actual
        if (q, neighbour) in scores
    ]
    assert len(actual) == len(expected) and len(score_errors) >= 0.9 * len(expected)
    assert score_errors == pytest.approx([0] * len(score_errors), abs=1e-8)


def test_searches_multiple_shards_and_blocks_with_tied_scores(spark):
    vectors = make_clustered_vectors(300)
    ids = np.random.default_rng(2).permutation(300)
    vectors[::3] = vectors[0]
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, list(zip(ids.tolist(), vectors.tolist()))
    )
    index = build_index(vectors_df, shard_size=70, leaf_size=4)
    neighbours_df = search_index(index, vectors_df, 5, EXACT_RELAXATION, block_size=100)
    assert_rows(neighbours_df, reference_nearest_neighbours(ids, vectors, range(300)))
    assert measure_recall(index, vectors_df, 5, 2) >= 0.9


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), (20, [1.0, 0.0, 0.0])]
    rows += [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    expected += [(3, 1, 2, -0.6), (3, 2, 1, -1.0)]
    assert_rows(search_index(build_index(vectors_df), vectors_df), expected)


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    for indexed_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert collect_dicts(search_index(build_index(indexed_df), queries_df)) == []
