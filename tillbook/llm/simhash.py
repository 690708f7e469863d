"""Near-duplicate document detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The index
maps each (position, byte value) to a posting list of fingerprints; pairs that share enough lists
are verified by Hamming distance. A single global index would pair each fingerprint with 1/32 of
the corpus, so it is partitioned by *anchors*: small sets of byte positions, chosen so that every
pair with enough matching bytes matches on at least one full anchor. Tasks emit spanning trees
rather than all pairs.

A large near-duplicate group skews a few buckets. Its members are first linked to their neighbours
in sort order, and members connected by that pass are not compared with each other again.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import concat_ranges, iter_text_batches
from tillbook.llm.corpus import (
    hash_bucket,
    get_bucket_count,
    read_table,
    unique_column_name,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup, get_shuffle_partitions, spread, union_all
from tillbook.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 512

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Single-tile buckets share an index to avoid one call per bucket. This is its size in tiles.
_SHARED_TILES = 8
_BUCKET_KEY = ["mask", "bucket"]
_EDGE_SCHEMA = "node long, parent long"


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long, or 0 if null or without words.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles. Text shorter than a shingle counts as one shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches(texts.fill_null("").cast(pa.large_binary()))
        hashes = [
            _simhash(data, shingle_words)
            for batch in batches
            for data in batch.to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    return simhash(text)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    anchor_bytes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Build edges from ``node`` to a smaller ``parent`` that span each near-duplicate group.

    ``fingerprints`` needs a ``fingerprint`` column. ``anchor_bytes`` and ``tile_rows`` do not
    affect the resulting groups. Each bucket holds about ``1 / 256 ** anchor_bytes`` of all
    fingerprints: 2 assigns each fingerprint to 7 buckets, and 3 to 35. The default is 2 as long as
    a typical bucket fills at most half a tile. Buckets larger than ``tile_rows`` are split into
    tiles, which are compared pairwise.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, or a near pair may share no byte"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    count = distinct.count()
    if anchor_bytes is None:
        anchor_bytes = 2 if count / 256**2 <= tile_rows / 2 else 3
    masks = lit(_build_anchor_masks(8 - max_distance, anchor_bytes)).cast("array<long>")
    bucketed = distinct.withColumn("mask", explode(masks)).withColumn(
        "bucket", col("fingerprint").bitwiseAND(col("mask"))
    )
    hot_keys = materialize(
        bucketed.groupBy(*_BUCKET_KEY).count().filter(col("count") > tile_rows)
    )
    regular_cells = bucketed.join(hot_keys, _BUCKET_KEY, "left_anti").select(
        "fingerprint",
        "mask",
        hash_bucket(count, _SHARED_TILES * tile_rows, "bucket").alias("cell"),
        lit(0).alias("side"),
    )
    edges = _link_cells(regular_cells, max_distance)
    if hot_keys.isEmpty():
        return edges
    skewed = materialize(bucketed.join(hot_keys, _BUCKET_KEY, "left_semi"))
    components = connected_components(
        _build_neighbour_edges(skewed, max_distance, tile_rows)
    )
    unresolved_cells = _find_unresolved_tile_pairs(
        _with_groups(skewed, components), tile_rows
    )
    return union_all([edges, components, _link_cells(unresolved_cells, max_distance)])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **index_options,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, so texts without words form
    one group. Null ids are ignored when choosing ``component_id``. ``index_options`` are passed to
    :func:`build_fingerprint_edges`.
    """
    members = _assign_fingerprint_groups(
        docs, shingle_words, max_distance, **index_options
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **index_options,
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest ``doc_id`` (nulls last)."""
    rank = struct(isnull("doc_id"), "doc_id", "text_hash")
    row_key = unique_column_name(docs, "row_key")
    retained_key = unique_column_name(docs, "kept_key")
    representatives = (
        _assign_fingerprint_groups(docs, shingle_words, max_distance, **index_options)
        .groupBy("group")
        .agg(min_by(concat_ws(":", "doc_id", "text_hash"), rank).alias(retained_key))
        .select(retained_key)
    )
    return (
        docs.withColumn(row_key, concat_ws(":", "doc_id", xxhash64("text")))
        .join(representatives.hint("merge"), col(row_key) == col(retained_key))
        .dropDuplicates([row_key])
        .drop(row_key, retained_key)
    )


def compute_simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _assign_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, **index_options
) -> DataFrame:
    """Compute each row's ``fingerprint`` and ``group``, its component's minimum fingerprint."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, **index_options)
    )
    return _with_groups(fingerprints, components)


def _with_groups(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    joined = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("group", coalesce("parent", "fingerprint")).drop("parent")


def _link_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Build edges per ``mask`` and ``cell``. See :func:`_iter_candidate_pairs` for ``side``."""

    def build_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("side")
        fingerprints = cell["fingerprint"].to_numpy()
        side = cell["side"].to_numpy()
        return _build_spanning_edges(
            fingerprints, side, cell["mask"][0].as_py(), max_distance
        )

    return (
        spread(cells, "mask", "cell")
        .groupBy("mask", "cell")
        .applyInArrow(build_edges, _EDGE_SCHEMA)
    )


def _build_neighbour_edges(
    skewed: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build a subset of edges at linear cost by comparing within tiles of sorted fingerprints.

    The sort key is bit-rotated per mask, so a fingerprint gets different neighbours under each.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["mask"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for mask in np.unique(masks).tolist():
                members = fingerprints[masks == mask]
                for tile in np.array_split(
                    members, get_bucket_count(len(members), tile_rows)
                ):
                    edges = _build_spanning_edges(
                        tile, np.zeros(len(tile)), mask, max_distance
                    )
                    yield from edges.to_batches()

    value = col("fingerprint")
    rotation = pmod(F.hash("mask"), lit(64))
    high_bits = call_function("shiftleft", value, rotation)
    sort_keys = [
        *_BUCKET_KEY,
        high_bits.bitwiseOR(call_function("shiftrightunsigned", value, 64 - rotation)),
    ]
    partitioned = skewed.repartitionByRange(get_shuffle_partitions(skewed), *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        build_edges, _EDGE_SCHEMA
    )


def _find_unresolved_tile_pairs(members: DataFrame, tile_rows: int) -> DataFrame:
    """Create a cell per tile pair in a bucket, skipping pairs within its largest ``group``."""
    members = materialize(members)
    buckets = (
        members.groupBy(*_BUCKET_KEY, "group")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            ceil(F.max("count") / tile_rows).alias("settled_tiles"),
            ceil((F.sum("count") - F.max("count")) / tile_rows).alias("open_tiles"),
        )
        .filter(col("open_tiles") > 0)
    )
    is_resolved = col("group") == col("largest")
    tile_hash = xxhash64("fingerprint")
    unresolved_tiles = col("open_tiles")
    resolved_tiles = col("settled_tiles")
    tile_id = when(is_resolved, unresolved_tiles + pmod(tile_hash, resolved_tiles))
    pair_count = unresolved_tiles + when(is_resolved, 0).otherwise(resolved_tiles)
    return (
        spread(members.join(materialize(buckets), _BUCKET_KEY), "fingerprint")
        .withColumn("own", tile_id.otherwise(pmod(tile_hash, unresolved_tiles)))
        .withColumn("other", explode(sequence(lit(0), pair_count - 1)))
        .select(
            "fingerprint",
            "mask",
            xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
                "cell"
            ),
            signum(col("own") - col("other")).cast("byte").alias("side"),
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def _build_anchor_masks(min_shared: int, anchor_bytes: int) -> list[int]:
    """Build byte masks such that any ``min_shared`` positions fully cover at least one mask.

    Positions are assigned round-robin to few enough groups that, by the pigeonhole principle, one
    group must contain ``size`` shared positions.
    """
    size = min(anchor_bytes, min_shared - 1)
    if size < 1:
        return [0]
    group_count = (min_shared - 1) // (size - 1) if size > 1 else 1
    position_count = 8 - (min_shared - 1 - group_count * (size - 1))
    return [
        int.from_bytes(
            bytes(255 * (pos in anchor) for pos in range(8)), "little", signed=True
        )
        for group in range(group_count)
        for anchor in combinations(range(group, position_count, group_count), size)
    ]


def _build_spanning_edges(
    fingerprints: np.ndarray, side: np.ndarray, mask: int, max_distance: int
) -> pa.Table:
    """Verify pairs with enough matching bytes and link each node to its component's minimum."""
    unmasked_shifts = [shift for shift in range(0, 64, 8) if not mask >> shift & 255]
    candidates = list(_iter_candidate_pairs(fingerprints, side, mask, unmasked_shifts))
    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(
        pairs[match_counts >= len(unmasked_shifts) - max_distance], len(fingerprints)
    )
    is_near = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )

    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    parents = nodes[
        _label_components(len(nodes), node_ids[left[is_near]], node_ids[right[is_near]])
    ]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _iter_candidate_pairs(
    fingerprints: np.ndarray, side: np.ndarray, mask: int, shifts: list[int]
) -> Iterator[np.ndarray]:
    """For each byte position, yield ``i * n + j`` for same-bucket rows ``i < j`` that match on it.

    Rows must be sorted by ``side``: -1 and 1 mark two tiles compared with each other, and 0 marks a
    tile compared with itself.
    """
    n = len(fingerprints)
    _, bucket = np.unique(fingerprints & mask, return_inverse=True)
    probe_rows = np.flatnonzero(side <= 0)
    build_rows = np.flatnonzero(side >= 0)
    for shift in shifts:
        term = (bucket * 256 + (fingerprints >> shift & 255)) * n
        postings = np.sort(term[build_rows] + build_rows)
        starts = np.searchsorted(postings, term[probe_rows] + probe_rows + 1)
        sizes = np.searchsorted(postings, term[probe_rows] + n) - starts
        yield np.repeat(probe_rows * n, sizes) + (postings % n)[
            concat_ranges(starts, sizes)
        ]


def _label_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its connected component."""
    root = np.arange(node_count)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
