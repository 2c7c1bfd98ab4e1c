"""Tests that near-duplicate vector detection has no false positives and high recall."""

import numpy as np
import pytest

from reviewlens.llm import hyperplanes, jobs
from reviewlens.llm.hyperplanes import SignHash, find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpus import read_table_rows
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, create_df, settings

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input vector, generate a random unit vector whose cosine similarity to it is exactly ``cosine``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def to_embedding_rows(*matrices: np.ndarray) -> list[tuple]:
    return [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(np.vstack(matrices).tolist())
    ]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the output row count of each ``_tiles`` call: first for sketches, then for full vectors."""
    original_tiles = hyperplanes._tiles
    row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(hyperplanes, "_tiles", tiles_spy)
    return row_counts


def test_invalid_vectors_are_unmatched_and_duplicates_match(spark, odd_corpus):
    expected = brute_force.find_vector_duplicates(
        read_table_rows(odd_corpus, "embeddings")
    )
    assert (21, 4, 6, False) in expected
    assert_same_rows(jobs.embedding_duplicates(spark, odd_corpus), expected)


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(2, 500, 48))
    rows = to_embedding_rows(
        near,
        generate_vectors_at_cosine(near, 0.930001, rng),
        far,
        generate_vectors_at_cosine(far, 0.929999, rng),
    )
    link_counts = [
        row.n_links
        for row in sorted(
            find_near_duplicate_vectors(create_df(spark, rows, SCHEMA)).collect()
        )
    ]
    assert max(link_counts[:1000]) == 1 and np.mean(link_counts[:1000]) >= 0.99
    assert not any(link_counts[1000:])


def test_skewed_buckets_are_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(2)
    centre = np.tile(rng.normal(size=16), (150, 1))
    tight_cluster = generate_vectors_at_cosine(centre, 0.999, rng)
    loose_cluster = generate_vectors_at_cosine(centre[:40], 0.96, rng)
    rows = to_embedding_rows(
        tight_cluster,
        loose_cluster,
        tight_cluster[:30],
        loose_cluster[:5],
        rng.normal(size=(150, 16)),
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        actual = find_near_duplicate_vectors(
            create_df(spark, rows, SCHEMA).repartition(3),
            block_vectors=16,
            recall=0.999999,
        )
        assert_same_rows(actual, brute_force.find_vector_duplicates(rows))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, tile_rows
):
    rows = to_embedding_rows(
        generate_vectors_at_cosine(np.ones((5000, 16)), 0.995, np.random.default_rng(4))
    )
    actual = find_near_duplicate_vectors(
        create_df(spark, rows, SCHEMA), block_vectors=50
    )
    assert_same_rows(actual, [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)])
    assert sum(tile_rows) < 5000


def test_full_vectors_are_shuffled_once_and_only_for_candidate_pairs(spark, tile_rows):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(2000, 64))
    actual = find_near_duplicate_vectors(
        create_df(
            spark,
            to_embedding_rows(
                originals, generate_vectors_at_cosine(originals[:50], 0.99, rng)
            ),
            SCHEMA,
        )
    )
    assert {
        row.vec_id: row.component_id for row in actual.collect() if not row.kept
    } == {2000 + n: n for n in range(50)}
    assert 100 <= tile_rows[1] <= 110


def test_sketch_false_negative_rate_is_bounded_at_threshold():
    rng = np.random.default_rng(6)
    hasher = SignHash.for_recall(0, 0.93, 0.5)
    left = rng.normal(size=(20_000, 256))
    distances = (
        hasher.sides(left) != hasher.sides(generate_vectors_at_cosine(left, 0.93, rng))
    ).sum(axis=1)
    assert 0 < np.mean(distances > hasher.sketch_distance) <= 0.006


@pytest.mark.parametrize("vectors", [0, 10**6, 10**9])
def test_recall_is_independent_of_dataset_size(vectors):
    rng = np.random.default_rng(3)
    hasher = SignHash.for_recall(vectors, 0.93, 0.95)
    left = rng.normal(size=(2000, 64))
    collisions = hasher.signatures(left) == hasher.signatures(
        generate_vectors_at_cosine(left, 0.93, rng)
    )
    assert collisions.any(axis=1).mean() == pytest.approx(0.955, abs=0.025)
