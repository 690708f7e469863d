import random
import re
from itertools import combinations

import pytest
import xxhash

from tests import brute_force
from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import (
    ALL_TEXTS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import simhash
from tillbook.operators.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_fingerprint_chains(count, flips):
    """Generate chains of signed fingerprints, each made by flipping bits in an earlier one."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.choice(flips)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


def test_simhash_groups_match_brute_force(spark, tmp_path, like_a_cluster):
    base = prose(77, 600)
    texts = [
        *ALL_TEXTS,
        base,
        base.upper(),
        *(f"{base} {prose(n, n)}" for n in range(1, 40, 3)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force.groups(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 4)
    )
    expected = [
        (n, f"{fp:016x}", min(map(fingerprints.index, groups[fp])))
        for n, fp in enumerate(fingerprints)
    ]
    assert any(len(group) > 1 for group in groups.values())
    assert_same(
        simhash.compute_simhash_groups(spark, corpora.write_documents(tmp_path, texts)),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "anchor_bytes", "tile_rows"),
    [(4, 2, 512), (4, 2, 8), (4, 3, 16), (3, 1, 64), (7, 2, 100), (0, 2, 512)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, distance, anchor_bytes, tile_rows
):
    fingerprints = generate_fingerprint_chains(600, flips=[1, 3, 4, 4, 5, 7, 8])
    df = spark.createDataFrame(
        [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    edges = rows(simhash.build_fingerprint_edges(df, distance, anchor_bytes, tile_rows))
    expected = brute_force.groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert brute_force.groups(fingerprints, edges) == expected


def test_finds_pairs_regardless_of_which_bytes_differ(spark):
    rng, pairs = random.Random(2), set()
    for byte_positions in combinations(range(8), 4):
        value = rng.getrandbits(63)
        other = value ^ sum(1 << 8 * position for position in byte_positions)
        pairs.add((max(value, other), min(value, other)))
    df = spark.createDataFrame(
        [(v,) for pair in pairs for v in pair], "fingerprint long"
    )
    assert set(rows(simhash.build_fingerprint_edges(df))) == pairs


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [(1 << a) | (1 << b) for a, b in combinations(range(63), 2)]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    assert simhash.build_fingerprint_edges(df).count() < 20 * len(fingerprints)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(48), 3)]
    # These are at Hamming distance 4 and 5 from the cluster, and 9 from each other.
    neighbor = cluster[0] | 0b1111 << 48
    outlier = cluster[0] | 0b11111 << 56
    df = spark.createDataFrame(
        [(v,) for v in (*cluster, neighbor, outlier)], "fingerprint long"
    )
    original_link_cells = simhash._link_cells
    row_counts = []

    def link_cells_spy(cells, max_distance):
        row_counts.append(cells.count())
        return original_link_cells(cells, max_distance)

    monkeypatch.setattr(simhash, "_link_cells", link_cells_spy)
    components_df = connected_components(
        simhash.build_fingerprint_edges(df, tile_rows=128)
    )
    assert dict(rows(components_df)) == dict.fromkeys(
        [*cluster[1:], neighbor], cluster[0]
    )
    assert sum(row_counts) < 7 * len(cluster)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = prose(1), prose(2), prose(3)
    docs = create_documents_df(
        spark, [a, a.upper(), a, b, b, c, None, " "], [5, 3, None, 7, 7, None, 8, 9]
    )
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = [(3, a.upper()), (7, b), (None, c), (8, None)]
    result = simhash.drop_near_duplicates(with_conflicting_columns(docs))
    assert_same(result, [(*row, *extra_values) for row in expected])


def test_empty_input_returns_no_groups(spark, empty_corpus):
    assert rows(simhash.compute_simhash_groups(spark, empty_corpus)) == []


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), max_distance=8
        )


def test_drop_near_duplicates_shuffles_texts_once(spark, capsys):
    simhash.drop_near_duplicates(create_documents_df(spark, ["a"])).explain()
    assert (
        len(re.findall(r"hashpartitioning\([^,]*row_key", capsys.readouterr().out)) == 1
    )
