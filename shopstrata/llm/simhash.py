"""Find and drop near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.anchors import find_similarity_edges
from shopstrata.llm.arrays import sizes_to_segment_ids, concat_ranges
from shopstrata.llm.batches import map_texts
from shopstrata.llm.components import components
from shopstrata.llm.words import raw_bytes, split_at_white_space
from shopstrata.operators.joins import lookup_join, unique_column_name
from shopstrata.session import materialise

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in over half the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive words, with A to Z lower-cased, joined by single spaces.
    A shorter text forms a single shingle. A text that is null or has no words gets fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``;
    no such pair is missed. Texts are never truncated, and null and empty texts match through fingerprint zero.
    Duplicate rows are preserved, and sharing an id alone does not connect rows.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "identity.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties on id are broken by a hash of the
    text, and ties on both id and text are broken arbitrarily.
    """
    identity_col = unique_column_name(docs, "identity")
    canonical = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "identity = keeper"
    )
    # Cast the struct key to a string so that deduplication and the join share one shuffle of the texts.
    canonical = canonical.select(
        F.col("keeper").cast("string").alias(identity_col)
    ).distinct()
    deduplicated = docs.withColumn(
        identity_col, _row_identity().cast("string")
    ).dropDuplicates([identity_col])
    return deduplicated.join(canonical, identity_col, "left_semi").drop(identity_col)


def _row_identity() -> Column:
    """Return a struct key that identifies a row and sorts the row to keep first."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, with the smallest identity in its group as ``keeper``."""
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 8."
        )
    fingerprinted = docs.select(
        _row_identity().alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprinted = materialise(
        fingerprinted.withColumn("row", F.monotonically_increasing_id()), "fingerprints"
    )
    vertices = materialise(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "points",
    )

    component_labels = components(
        find_similarity_edges(vertices.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "component")
    members = materialise(
        vertices.join(component_labels, "fingerprint", "left"), "members"
    )
    canonical_by_component = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    connected = lookup_join(
        members.dropna(subset="component"),
        canonical_by_component,
        "component",
        spread_by="fingerprint",
    )
    singletons = members.filter("component IS NULL").select("fingerprint", "first")
    canonical_by_fingerprint = connected.select("fingerprint", "keeper").union(
        singletons
    )
    return lookup_join(
        fingerprinted, canonical_by_fingerprint, "fingerprint", spread_by="row"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_at_white_space(texts, lower_ascii=True)
    words.data[words.ends] = ord(" ")
    buffer, offsets = raw_bytes(words.spellings(with_next_byte=True))

    shingle_counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = starts + np.repeat(
        np.minimum(words.per_text, shingle_words), shingle_counts
    )
    buffer, hash_fn = buffer.tobytes(), xxhash.xxh64_intdigest
    byte_ranges = zip(memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    hashes = np.fromiter(
        (hash_fn(buffer[start:end], _SEED) for start, end in byte_ranges),
        "<u8",
        len(starts),
    )

    bin_offsets = sizes_to_segment_ids(shingle_counts) * 256
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None])
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )
