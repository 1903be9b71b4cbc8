import numpy as np
import pytest

from shopstrata.llm.neighbours import NeighbourIndex
from shopstrata.llm.small_world import SmallWorldGraph
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_graph_layers_shrink_and_round_trip_through_flat_format():
    vectors = np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)
    graph = SmallWorldGraph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=8, beam=16
    )
    assert [len(layer) for layer in graph.layers] == [600, 150, 37, 9, 2]
    assert all(layer.max() < len(layer) for layer in graph.layers)
    assert all(
        map(
            np.array_equal,
            SmallWorldGraph.from_flat(graph.units, *graph.flat(), 8).layers,
            graph.layers,
        )
    )


def test_sharded_search_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 0.05, vectors[1::9].shape)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = NeighbourIndex.build(vectors_df, shard_rows=1100)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = collect_sorted_rows(index.search(queries_df, beam=64, block_rows=80))

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = (unit_vectors @ unit_vectors.T).round(13) - 3 * np.eye(3000)
    ground_truth = {
        (query, neighbour)
        for query in range(0, 3000, 20)
        for neighbour in np.argsort(-similarities[query], kind="stable")[:5]
    }
    recall = len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) / len(ground_truth)

    assert recall >= 0.95
    assert index.recall(queries_df, beam=64) == pytest.approx(recall)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 20) for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[row[0], row[2]] for row in actual], abs=1e-12
    )
    assert [neighbour for query, _, neighbour, _ in actual if query in (0, 60)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]
    assert index.nodes.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (3000, 3)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        *2 * [(2, [3e38, 0.0])],
        (3, [0.0, 1e-40]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "shard", "score"
    )
    assert collect_sorted_rows(NeighbourIndex.build(vectors_df).search(vectors_df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_handles_empty_index_or_queries(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_vector_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert NeighbourIndex.build(empty_df).search(single_vector_df).count() == 0
    assert NeighbourIndex.build(single_vector_df).search(empty_df).count() == 0
    assert NeighbourIndex.build(single_vector_df).search(single_vector_df).count() == 0
