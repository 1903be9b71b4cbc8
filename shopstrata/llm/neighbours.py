"""Approximate nearest-neighbour search by cosine similarity, merging results from one small-world graph per shard.

Vector DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its
id is null, or if its vector is null, empty, all zeros or contains a null or non-finite component. Rows
are deduplicated, and only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.llm.arrays import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
)
from shopstrata.llm.saving import load_arrays, save_arrays
from shopstrata.llm.small_world import SmallWorldGraph
from shopstrata.session import materialise

_NODES_SCHEMA = "shard int, node long, vec_ids array<long>, embedding array<double>, neighbours array<int>"
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# The graph ranks in single precision, so fetch extra candidates for exact rescoring.
_EXTRA_CANDIDATES = 8
_QUERIES_PER_STEP = 512


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour index stored as an ordinary table with one row per graph node.

    Each row has a ``shard``, a ``node`` id, the ``vec_ids`` that share its ``embedding``, and a flat
    array of ``neighbours`` with ``degree`` slots per layer.
    """

    nodes: DataFrame
    shards: int
    degree: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 8192,
        degree: int = 32,
        beam: int = 64,
    ) -> "NeighbourIndex":
        """Build the index, hash-partitioning rows into shards of about ``shard_rows`` so duplicate vectors spread evenly.

        Each query searches every shard, so make shards as large as task memory allows.
        """
        if degree < 4 or beam < 1:
            raise ValueError(
                "The graph needs a degree of at least 4 and a beam of at least 1."
            )
        sharded, num_shards = _assign_groups(vectors, shard_rows, "shard")
        grouped = sharded.repartitionById(num_shards, "shard").groupBy("shard")
        nodes = grouped.applyInArrow(
            lambda table: _index_shard(table, degree, beam), _NODES_SCHEMA
        )
        return cls(materialise(nodes, "graph"), num_shards, degree)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        self.nodes.write.parquet(f"{path}/nodes")
        save_arrays(spark, f"{path}/arrays", shards=self.shards, degree=self.degree)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        metadata = load_arrays(spark, f"{path}/arrays")
        return cls(
            spark.read.parquet(f"{path}/nodes"),
            int(metadata["shards"]),
            int(metadata["degree"]),
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        beam: int = 192,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``count`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision cosine similarity of the original vectors, and ties go to the
        smaller id. A query never matches its own id, and an id with several vectors gets its highest score.
        A wider ``beam`` improves recall. Each task searches one shard for about ``block_rows`` queries.
        The result is empty if the index or ``queries`` is empty.
        """
        searcher_factory = partial(
            _graph_candidates,
            degree=self.degree,
            beam=max(beam, count + _EXTRA_CANDIDATES),
        )
        return self._merged(queries, count, block_rows, searcher_factory)

    def recall(self, queries: DataFrame, count: int = 5, beam: int = 192) -> float:
        """Compute the recall of :meth:`search` against a brute-force search."""
        exact = self._merged(queries, count, 8192, _brute_force_candidates).select(
            "query_id", "vec_id"
        )
        joined = exact.join(
            self.search(queries, count, beam), ["query_id", "vec_id"], "left"
        )
        num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
        return num_found / num_expected if num_expected else 1.0

    def _merged(
        self,
        queries: DataFrame,
        count: int,
        block_rows: int,
        searcher_factory: Callable,
    ) -> DataFrame:
        query_blocks, num_blocks = _assign_groups(queries, block_rows, "block")
        sides = (
            self.nodes.selectExpr(
                "*",
                f"explode(sequence(shard * {num_blocks}, (shard + 1) * {num_blocks} - 1)) task",
            ),
            query_blocks.selectExpr(
                "*",
                f"explode(sequence(block, {self.shards * num_blocks - 1}, {num_blocks})) task",
            ),
        )
        nodes, query_blocks = (
            side.repartitionById(self.shards * num_blocks, "task").groupBy("task")
            for side in sides
        )
        hits = nodes.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, searcher_factory),
            "query_id long, vec_id long, score double",
        )
        best_hits = (
            hits.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return best_hits.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= count)


def _assign_groups(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash-based group id in ``group_col``, and the number of groups."""
    valid_vectors = (
        vectors.selectExpr(
            "cast(vec_id AS long) vec_id", "cast(embedding AS array<double>) embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
    )
    num_groups = max(1, math.ceil(vectors.count() / rows_per_group))
    return (
        valid_vectors.distinct().withColumn(
            group_col, F.expr(f"int(pmod(xxhash64(vec_id, embedding), {num_groups}))")
        ),
        num_groups,
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield each distinct vector dimension with its rows and their embedding matrix."""
    dims = flatten_lists(table["embedding"])[1]
    for dim in np.unique(dims):
        group = table.filter(dims == dim)
        yield dim, group, flatten_lists(group["embedding"])[0].reshape(-1, dim)


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling is exact and avoids overflow when squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = _rescale(vectors)
    return (vectors / norms[:, None]).astype(np.float32)


def _index_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    graphs = []
    for _, group, vectors in _group_by_dimension(table.sort_by("vec_id")):
        vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[order]
        nodes = np.argsort(order)[nodes]
        graph = {
            "shard": group["shard"][: len(vectors)],
            "node": np.arange(len(vectors)),
            "vec_ids": to_list_array(
                group["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
                np.bincount(nodes),
            ),
            "embedding": to_list_array(
                vectors.ravel(), np.full(len(vectors), vectors.shape[1])
            ),
            "neighbours": to_list_array(
                *SmallWorldGraph.build(_to_unit_vectors(vectors), degree, beam).flat()
            ),
        }
        graphs.append(pa.table(graph))
    return pa.concat_tables(graphs)


def _graph_candidates(
    nodes: pa.Table, units: np.ndarray, degree: int, beam: int
) -> Callable:
    graph = SmallWorldGraph.from_flat(
        units, *flatten_lists(nodes["neighbours"]), degree
    )
    return lambda queries, count: graph.search(queries, beam, count)


def _brute_force_candidates(_: pa.Table, units: np.ndarray) -> Callable:
    def search_all_nodes(
        queries: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        top_k = np.argsort(-(queries @ units.T), axis=1)[:, :count]
        return np.repeat(np.arange(len(queries)), top_k.shape[1]), top_k.ravel()

    return search_all_nodes


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, searcher_factory: Callable
) -> pa.Table:
    hits = [_HITS_SCHEMA.empty_table()]
    graphs = {
        dim: (nodes, vectors)
        for dim, nodes, vectors in _group_by_dimension(shard.sort_by("node"))
    }
    for dim, queries, query_vectors in _group_by_dimension(block):
        if dim not in graphs:
            continue
        nodes, vectors = graphs[dim]
        find_candidates, (vectors, norms) = searcher_factory(
            nodes, _to_unit_vectors(vectors)
        ), _rescale(vectors)
        ids, ids_per_node = flatten_lists(nodes["vec_ids"])
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            query_batch, query_norms = _rescale(
                query_vectors[start : start + _QUERIES_PER_STEP]
            )
            query_indices, node_ids = find_candidates(
                _to_unit_vectors(query_batch), count + _EXTRA_CANDIDATES
            )
            scores = (query_batch[query_indices] * vectors[node_ids]).sum(axis=1) / (
                query_norms[query_indices] * norms[node_ids]
            )
            # A node's ids tie on score, so only the smallest can rank. Take one extra in case it is the query's own.
            id_counts = np.minimum(ids_per_node[node_ids], count + 1)
            query_ids = np.repeat(
                queries["vec_id"].to_numpy()[start + query_indices], id_counts
            )
            vec_ids = ids[
                concat_ranges(sizes_to_offsets(ids_per_node)[node_ids], id_counts)
            ]
            hits.append(
                _top_k_hits(query_ids, vec_ids, np.repeat(scores, id_counts), count)
            )
    return pa.concat_tables(hits)


def _top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, count: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.sort(
            np.unique(
                np.column_stack([query_ids, vec_ids])[order], axis=0, return_index=True
            )[1]
        )
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
        < count
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_HITS_SCHEMA
    )
