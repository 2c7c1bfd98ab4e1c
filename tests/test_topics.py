"""Tests that the topic model recovers known topics from synthetic data and accounts for every review."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.models import topic_steps
from reviewlens.models.topics import review_topics
from reviewlens.plans import inputs, models
from reviewlens.sources.tables import REVIEWS, STOP_WORDS
from tests.support import assert_same_rows, create_df

# Each synthetic review samples its words from one theme; only the first theme's reviews are labelled helpful.
THEMES = {
    "fit": ["fit", "snug", "loose", "waist", "tight"],
    "material": ["fabric", "cotton", "wool", "silk", "linen"],
    "color": ["colour", "red", "navy", "faded", "bright"],
}


def test_recovers_synthetic_topics_and_computes_lift(spark):
    rng = random.Random(4)
    rows = [
        (f"The {', '.join(rng.choices(words, k=8))}!", int(theme == "fit"), 0)
        for _ in range(200)
        for theme, words in THEMES.items()
    ]
    reviews = create_df(
        spark,
        [*rows, ("", 0, 0), ("the 42", 0, 0)],
        "text string, is_helpful int, helpful_vote long",
    )
    stop_words = create_df(spark, [("the",)], "word string")
    unassigned, *topic_rows = review_topics(
        reviews, stop_words, topics=3, terms_per_topic=5
    ).collect()
    assert (unassigned.topic, unassigned.review_count) == (None, 2)
    expected_terms = {name: set(words) for name, words in THEMES.items()}
    assert {
        row.aspect: set(row.top_terms.split()) for row in topic_rows
    } == expected_terms
    assert [row.review_count for row in topic_rows] == [200] * 3
    assert {row.aspect: row.lift for row in topic_rows} == pytest.approx(
        {"fit": 602 / 200, "material": 0, "color": 0}
    )


def test_edge_case_reviews_are_counted_exactly_once(spark, odd_dir):
    topics = models.review_topics(spark, odd_dir).collect()
    reviews = inputs.read_clean_reviews(spark, odd_dir, "helpful_vote")
    assert sum(row.review_count for row in topics) == reviews.count()
    helpful_count = sum(
        row.review_count * row.helpful_rate for row in topics if row.review_count
    )
    assert helpful_count == pytest.approx(reviews.filter("is_helpful = 1").count())


def test_topics_are_independent_of_input_partitioning(spark, small_dir, tmp_path):
    for table in (REVIEWS, STOP_WORDS):
        table.read(spark, small_dir).repartition(3).write.parquet(table.path(tmp_path))
    assert_same_rows(
        models.review_topics(spark, str(tmp_path)),
        models.review_topics(spark, small_dir),
        1e-6,
    )


def test_blocks_are_bounded_in_count_and_size_and_match_per_review_results(monkeypatch):
    monkeypatch.setattr(topic_steps, "_ENTRIES_PER_BLOCK", 40)
    rng = np.random.default_rng(5)
    topics = rng.dirichlet(np.ones(60), 4)
    indices = [
        rng.choice(60, length, replace=False)
        for length in [50, *rng.integers(5, size=300)]
    ]
    counts = [rng.integers(1, 4, len(term_ids)) for term_ids in indices]
    expected_counts = np.zeros(topics.shape)
    expected_topics = []
    for term_ids, term_counts in zip(indices, counts):
        soft_counts = np.zeros((4, len(term_ids)))
        for _ in range(10):
            soft_counts = (soft_counts.sum(axis=1, keepdims=True) + 1 / 4) * topics[
                :, term_ids
            ]
            soft_counts *= term_counts / soft_counts.sum(axis=0)
        expected_counts[:, term_ids] += soft_counts
        expected_topics.append(
            soft_counts.sum(axis=1).argmax() + 1 if len(term_ids) else None
        )

    reviews = pa.table(
        {
            "number": range(301),
            "is_helpful": [0] * 301,
            "indices": indices,
            "values": counts,
        }
    )
    blocks = pa.concat_batches(list(topic_steps.to_blocks(reviews.to_batches(7))))
    assert len(blocks) < 30 and sorted(blocks["indices"].value_lengths().to_pylist())[
        -2:
    ] == [40, 50]
    assert np.allclose(
        topic_steps.compute_topic_word_counts([blocks], topics),
        expected_counts,
        rtol=1e-12,
    )
    actual_topics = zip(
        blocks["number"].flatten().to_pylist(),
        topic_steps.get_dominant_topics(blocks, topics).to_pylist(),
    )
    assert dict(actual_topics) == dict(enumerate(expected_topics))
