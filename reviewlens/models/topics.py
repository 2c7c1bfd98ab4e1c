"""Topic modelling of review texts with latent Dirichlet allocation (LDA), and helpfulness metrics per topic."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import ArrayType, StructField, StructType

from reviewlens.defaults import ASPECT_KEYWORDS, SEED
from reviewlens.functions.text import bare_words
from reviewlens.functions.vectors import active_indices, active_values
from reviewlens.models import topic_steps
from reviewlens.operators.summary import HELPFULNESS_METRICS, mean, summarize
from reviewlens.operators.terms import remove_stop_words
from reviewlens.operators.vectors import Vocabulary, fit_vocabulary
from reviewlens.runtime import cached, materialize

# Pickle the task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(topic_steps)

_TOPIC_SCHEMA = pa.schema(
    [("topic", pa.int32()), ("aspect", pa.string()), ("top_terms", pa.string())]
)
# The weight of a word's lift versus its probability when ranking a topic's terms (Sievert and Shirley, 2014).
_LIFT_WEIGHT = 0.4
# Stop early once an iteration changes every topic's word distribution by less than this L1 distance.
_CONVERGENCE_TOLERANCE = 0.001


def _build_count_blocks(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack the reviews' labels and word counts into blocks, with many reviews per row."""
    features = col("features")
    entries = active_indices(features).alias("indices"), active_values(features).cast(
        "array<int>"
    ).alias("values")
    counts = vocabulary.with_counts(documents, "features").select(
        "is_helpful", "helpful_vote", *entries
    )
    label_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in counts.schema[:2]
    ]
    return counts.mapInArrow(
        topic_steps.to_blocks,
        StructType(label_fields + counts.schema[2:].toNullable().fields),
    )


def _expected_word_counts(blocks: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Return the expected counts by topic and word over all reviews, pre-aggregating within each partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = topic_steps.compute_topic_word_counts(batches, topics)
        yield pa.record_batch(
            {"cell": np.arange(partial_counts.size), "count": partial_counts.ravel()}
        )

    totals = (
        blocks.mapInArrow(aggregate_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return totals.sort_by("cell")["sum(count)"].to_numpy().reshape(topics.shape)


def _normalize_word_counts(word_counts: np.ndarray) -> np.ndarray:
    return word_counts / word_counts.sum(axis=1, keepdims=True)


def _fit_topics(
    blocks: DataFrame, shape: tuple[int, int], iterations: int, seed: int
) -> np.ndarray:
    """Fit smoothed word counts by topic with expectation-maximisation over all reviews (Asuncion et al., 2009)."""
    word_counts = np.random.default_rng(seed).exponential(size=shape)
    for _ in range(iterations):
        topics = _normalize_word_counts(word_counts)
        word_counts = _expected_word_counts(blocks, topics) + 1 / shape[0]
        if (
            np.abs(_normalize_word_counts(word_counts) - topics).sum(axis=1).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return word_counts


def _with_dominant_topic(blocks: DataFrame, topics: np.ndarray) -> DataFrame:
    """Unpack ``blocks`` into one row per review, with its labels and dominant ``topic``."""
    label_fields = [
        StructField(field.name, field.dataType.elementType)
        for field in blocks.drop(*topic_steps.ENTRY_COLUMNS).schema
    ]

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = {
                field.name: batch[field.name].flatten() for field in label_fields
            }
            yield pa.record_batch(
                {**columns, "topic": topic_steps.get_dominant_topics(batch, topics)}
            )

    return blocks.mapInArrow(
        assign_topics, StructType([*label_fields]).add("topic", "integer")
    )


def _describe_topics(
    word_counts: np.ndarray,
    vocabulary: Vocabulary,
    aspects: Mapping[str, Iterable[str]],
    terms_per_topic: int,
) -> list[dict]:
    """Return each topic's most relevant terms and the aspects whose keywords occur in it more than in any other."""
    word_probs = word_counts / word_counts.sum(axis=0)
    marginal_probs = word_counts.sum(axis=1, keepdims=True) / word_counts.sum()
    relevance = np.log(word_probs) - _LIFT_WEIGHT * np.log(marginal_probs)
    words = np.array(vocabulary.terms, dtype=object)
    mentions = {
        aspect: word_counts[np.isin(words, list(keywords))].sum(axis=0)
        for aspect, keywords in aspects.items()
    }
    topic_by_aspect = {
        aspect: counts.argmax() for aspect, counts in mentions.items() if counts.any()
    }
    return [
        {
            "topic": topic + 1,
            "aspect": ", ".join(
                aspect
                for aspect, top_topic in topic_by_aspect.items()
                if top_topic == topic
            )
            or None,
            "top_terms": " ".join(
                words[np.argsort(-relevance[:, topic], kind="stable")[:terms_per_topic]]
            ),
        }
        for topic in range(word_counts.shape[1])
    ]


def review_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    *,
    topics: int = 8,
    vocabulary_size: int = 1000,
    terms_per_topic: int = 10,
    iterations: int = 30,
    aspects: Mapping[str, Iterable[str]] = ASPECT_KEYWORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per topic: its words, and the helpfulness of the clean reviews that are mostly about it.

    Words are taken without punctuation here, so that ``fit`` and ``fit.`` are one. Reviews without any known
    word form a row with a null topic. ``lift`` is a topic's helpful share over that of all reviews. Every review
    with a known word takes part in every iteration, so the file layout matters only through rounding.
    """
    spark = reviews.sparkSession
    tokenized = reviews.select(
        "is_helpful", "helpful_vote", bare_words(col("text")).alias("tokens")
    )
    documents = remove_stop_words(tokenized, stop_words).drop("tokens")
    vocabulary = fit_vocabulary(documents, vocabulary_size)
    descriptions = []
    summary = summarize(documents, lit(None).cast("int").alias("topic"))
    if vocabulary.terms:
        with cached(_build_count_blocks(documents, vocabulary)) as blocks:
            word_counts = _fit_topics(
                blocks, (topics, vocabulary.width()), iterations, seed
            )
            summary = materialize(
                summarize(
                    _with_dominant_topic(blocks, _normalize_word_counts(word_counts)),
                    "topic",
                )
            )
        descriptions = _describe_topics(
            word_counts.T, vocabulary, aspects, terms_per_topic
        )

    report = spark.createDataFrame(
        pa.Table.from_pylist(descriptions, _TOPIC_SCHEMA)
    ).join(summary, "topic", "full")
    global_window = Window.partitionBy()
    overall_rate = F.sum("helpful_total").over(global_window) / F.sum(
        "review_count"
    ).over(global_window)
    return report.select(
        *_TOPIC_SCHEMA.names,
        coalesce("review_count", lit(0)).alias("review_count"),
        *map(mean, HELPFULNESS_METRICS),
        try_divide(mean("helpful_rate"), overall_rate).alias("lift"),
    ).orderBy("topic")
