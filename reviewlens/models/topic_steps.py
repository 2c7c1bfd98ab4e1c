"""Executor-side NumPy routines for topic modelling, operating on blocks of word counts.

All reviews in a block have the same number of distinct words, so they form a dense matrix with one column per review.
The matrix is small enough to stay in the CPU cache across all inner iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ENTRY_COLUMNS = ("indices", "values")

_INNER_STEPS = 10
_ENTRIES_PER_BLOCK = 2**13
_SORT_BUFFER_BYTES = 2**25


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _SORT_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of reviews, with ``ENTRY_COLUMNS`` as flattened matrices and other columns as lists."""
    for reviews in _coalesce_batches(batches):
        lengths = reviews["indices"].value_lengths().to_numpy()
        order = np.argsort(lengths, kind="stable")
        for same_length_rows in np.split(
            order, np.flatnonzero(np.diff(lengths[order])) + 1
        ):
            length = int(lengths[same_length_rows[0]])
            block_size = max(_ENTRIES_PER_BLOCK // max(length, 1), 1)
            for start in range(0, len(same_length_rows), block_size):
                block = reviews.take(same_length_rows[start : start + block_size])
                transpose_indices = (
                    np.arange(len(block) * length).reshape(len(block), length).T.ravel()
                )
                columns = dict(zip(block.schema.names, block.columns))
                columns |= {
                    name: columns[name].flatten().take(transpose_indices)
                    for name in ENTRY_COLUMNS
                }
                list_arrays = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in columns.values()
                ]
                yield pa.record_batch(list_arrays, names=list(columns))


def _iter_block_matrices(
    blocks: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index matrix and the word count matrix of each block."""
    block_sizes = blocks["is_helpful"].value_lengths().to_pylist()
    for block_size, words, counts in zip(
        block_sizes, blocks["indices"], blocks["values"]
    ):
        shape = len(words) // block_size, block_size
        yield np.asarray(words.values, np.intp).reshape(shape), np.asarray(
            counts.values, float
        ).reshape(shape)


def _infer_topic_assignments(
    words: np.ndarray, counts: np.ndarray, topics: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Soft-assign a block's words to ``topics`` (rows of word probabilities), independently for each review.

    Returns the expected counts by topic and review, the topic weights and the entry scales. A topic's expected count
    for an entry is the product of its word probability, its weight in the review and the entry's scale.
    """
    likelihoods = np.take(topics, words, axis=1)
    topic_counts = np.zeros((len(topics), words.shape[1]))
    for _ in range(_INNER_STEPS):
        weights = topic_counts + 1 / len(topics)
        scales = counts / np.einsum("twr,tr->wr", likelihoods, weights)
        topic_counts = weights * np.einsum("twr,wr->tr", likelihoods, scales)
    return topic_counts, weights, scales


def compute_topic_word_counts(
    batches: Iterable[pa.RecordBatch], topics: np.ndarray
) -> np.ndarray:
    """Return the expected counts by topic and word, summed over all blocks."""
    totals = np.zeros(topics.shape)
    for blocks in batches:
        for words, counts in _iter_block_matrices(blocks):
            _, weights, scales = _infer_topic_assignments(words, counts, topics)
            for topic_totals, weight in zip(totals, weights):
                topic_totals += np.bincount(
                    words.ravel(), (scales * weight).ravel(), len(topic_totals)
                )
    return totals * topics


def get_dominant_topics(blocks: pa.RecordBatch, topics: np.ndarray) -> pa.Array:
    """Return the 1-based ID of the topic with the highest expected count in each review, or null if it has no words."""
    ids_by_block = [
        _infer_topic_assignments(*block, topics)[0].argmax(axis=0) + bool(block[0].size)
        for block in _iter_block_matrices(blocks)
    ]
    topic_ids = np.concatenate(ids_by_block)
    return pa.array(topic_ids, pa.int32(), mask=topic_ids == 0)
