"""SimHash fingerprints and duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from reviewlens.llm import jobs
from reviewlens.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm import brute_force
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows, create_df


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
def test_duplicate_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.find_text_duplicates(read_table_rows(data_dir, "documents"))
    assert_same_rows(jobs.text_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_match_pairs_within_hamming_radius(spark, radius):
    rng, pairs = random.Random(radius), []
    for distance in range(1, 6):
        for values in product((0, 1), repeat=distance):
            bits = [63, *rng.sample(range(63), distance - 1)]
            mask = sum(1 << bit for bit in bits)
            first = rng.getrandbits(64) & ~mask | sum(
                value << bit for value, bit in zip(values, bits)
            )
            pairs.append(
                (
                    distance,
                    frozenset({to_signed_int64(first), to_signed_int64(first ^ mask)}),
                )
            )
    edges = build_fingerprint_edges(
        create_df(spark, [(node,) for _, pair in pairs for node in pair], "node long"),
        radius,
    )
    assert set(map(frozenset, edges.collect())) == {
        pair for distance, pair in pairs if distance <= radius
    }


def test_dense_cluster_is_connected_with_bounded_edge_count(spark):
    fingerprints = [1 << bit for bit in range(63)]
    edges = build_fingerprint_edges(
        create_df(spark, zip(fingerprints), "node long")
    ).collect()
    assert brute_force.find_connected_components(fingerprints, edges)[1] == set(
        fingerprints
    )
    assert len(edges) <= len(list(combinations(fingerprints, 2)))


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    first, second, third = (generate_text(rng, 3000) for _ in range(3))
    rows = [
        (2, first + " more", "a"),
        (1, first, "c"),
        (1, first, "b"),
        (None, first, "a"),
        (1, second, "a"),
    ]
    rows += [(None, third, "a"), (None, third, "a"), (8, None, "a"), (9, " ", "a")]
    deduplicated = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, key string")
    )
    assert_same_rows(
        deduplicated,
        [(1, first, "b"), (1, second, "a"), (None, third, "a"), (8, None, "a")],
    )
