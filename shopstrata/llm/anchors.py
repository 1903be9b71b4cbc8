"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: every point lies within the covering radius of one.
If two points are within a threshold of each other, both are within radius plus threshold of the
anchor that covers either. Each point is therefore replicated to all anchors within that distance,
and points are compared per anchor.

Over all 64 bits, those Hamming balls overlap so much that this would take more comparisons than a
cross join. The code therefore covers six 31-bit *projections*, chosen so that four differing bits leave
at most one in some projection. It is the perfect Hamming code, with 2**26 anchors and radius 1. At a
distance of four, a fingerprint maps to about 93 anchors, and two unrelated ones share 0.00002 on average.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, combinations_with_replacement
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import find_runs
from shopstrata.llm.components import merge_labels
from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
# A fingerprint is split into six segments at these bit offsets. A projection is the first 31 bits of three segments.
_SEGMENT_BOUNDARIES = (0, 11, 22, 33, 44, 54, 64)
_PROJECTIONS = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
# Anchor sizes are estimated from a sample with this many fingerprints per full block.
_SAMPLES_PER_BLOCK = 32


def projection_threshold(max_distance: int) -> int:
    """Return the worst-case distance, in their closest projection, of two fingerprints within ``max_distance``."""
    placements = combinations_with_replacement(
        range(len(_SEGMENT_BOUNDARIES) - 1), max_distance
    )
    return max(
        min(sum(segment in proj for segment in placement) for proj in _PROJECTIONS)
        for placement in placements
    )


def replicate_to_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within covering radius plus threshold of any of its projections."""
    flip_masks = _flips_by_syndrome(
        _COVERING_RADIUS + projection_threshold(max_distance)
    )
    flip_masks = F.from_json(F.lit(str(flip_masks)), "array<array<long>>")
    projections = points.select(
        "fingerprint",
        F.explode(F.array(*map(_project_fingerprint, range(len(_PROJECTIONS))))).alias(
            "view"
        ),
    )
    replicated = projections.select(
        "*", F.explode(flip_masks[_syndrome(F.col("view"))]).alias("flip")
    )
    return replicated.selectExpr("view ^ flip AS anchor", "fingerprint")


def find_similarity_edges(
    points: DataFrame, max_distance: int, block_size: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``max_distance``.

    ``points`` must be unique by ``fingerprint``. Tasks emit spanning trees rather than all matching pairs.
    A skewed anchor, with more than about ``block_size`` members, is split into blocks, and each pair of blocks
    is compared as a separate tile. The sample used to detect skew affects only load balancing.
    """
    sample = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(block_size)) < _SAMPLES_PER_BLOCK
    )
    num_blocks = F.ceil(F.count("*") / min(_SAMPLES_PER_BLOCK, block_size)).alias(
        "blocks"
    )
    skewed_anchors = materialise(
        replicate_to_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(num_blocks)
        .filter("blocks > 1"),
        "crowded",
    )

    members = lookup_join(
        replicate_to_anchors(points, max_distance),
        skewed_anchors,
        "anchor",
        "left",
        spread_by="fingerprint",
    )
    tiles = (
        members.fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(hash(fingerprint, 1), blocks) own",
            "explode(sequence(0L, blocks - 1)) other",
        )
        .selectExpr(
            "anchor + shiftleft(least(own, other) * blocks + greatest(own, other), 34) tile",
            "fingerprint",
        )
    )

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            complete_tiles, pending_rows = np.hsplit(
                rows, [np.searchsorted(rows[0], rows[0, -1])]
            )
            yield _find_spanning_edges(*complete_tiles, max_distance)
        yield _find_spanning_edges(*pending_rows, max_distance)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_within_tiles, "a long, b long")
    )


def _project_fingerprint(number: int) -> Column:
    """Return the fingerprint's 31-bit projection, with the projection ``number`` in the higher bits."""
    bits, offset = F.lit(0).cast("long"), 0
    for segment in _PROJECTIONS[number]:
        start = _SEGMENT_BOUNDARIES[segment]
        width = _SEGMENT_BOUNDARIES[segment + 1] - _SEGMENT_BOUNDARIES[segment]
        bits += F.shiftleft(
            F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1),
            offset,
        )
        offset += width
    return bits.bitwiseAND((1 << _CODE_BITS) - 1) + (number << _CODE_BITS)


def _syndrome(projection: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is zero for anchors."""
    parity_masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    )
    return sum(
        F.bit_count(projection.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(max_flips: int) -> list[list[int]]:
    """Return, for each syndrome, every XOR mask of at most ``max_flips`` set bits that produces an anchor."""
    flip_masks = [[] for _ in range(1 << _CHECK_BITS)]
    for num_flips in range(max_flips + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return flip_masks


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile, and link each fingerprint to the first member of its connected component."""
    sizes = find_runs(tiles)[1]
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(bits))
    remaining_in_tile = np.repeat(np.cumsum(sizes), sizes) - rows - 1
    for offset in range(1, sizes.max(initial=0)):
        rows = rows[remaining_in_tile[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[offset:][rows]) <= max_distance
        ]
        labels = merge_labels(labels, node_ids[matches], node_ids[matches + offset])
    is_non_root = labels != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[labels[is_non_root]], "b": nodes[is_non_root]})
