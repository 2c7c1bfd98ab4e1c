"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine search in a block-max index.

Toxicity comes from a few words, so neighbours over the full vocabulary would only share a text's topic. The vectors
are therefore limited to terms associated with toxic examples, selected by a likelihood-ratio test (Yang and
Pedersen, 1997). All other words map to one out-of-vocabulary term, which distinguishes an isolated toxic word in a
long text from a text that is toxic throughout.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from reviewlens.llm.block_max import BlockMaxIndex
from reviewlens.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from reviewlens.llm.simhash import hash_shingles
from reviewlens.llm.tasks import (
    Batches,
    Columns,
    iter_bounded_blocks,
    concat_lists,
    map_batches,
    map_texts,
    sanitise_text,
)
from reviewlens.runtime import get_shuffle_parallelism, materialize_to_parquet

NEIGHBOURS = 50
MAX_REPORTED_NEIGHBOURS = 5
MAX_TERMS = 20_000
MAX_POSTINGS = 3_000_000
# Critical value of the likelihood-ratio statistic at p = 0.0001.
MIN_ASSOCIATION = 15.1
# Minimum ratio of a term's rate in toxic examples to its rate in non-toxic ones.
MIN_LIFT = 4.0
REJECT_THRESHOLD = 0.5

SCORE_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: long, toxic: int, cosine: double>>"

# Index of the term that represents all out-of-vocabulary words; it is stored as the empty string.
OTHER_WORDS_INDEX = 0

_NON_WORD_PATTERN = r"[^\pL\pM\pN_]+"
_STEM_LETTERS = 5
_SHINGLE_WORDS = 5
_SKETCH_HASHES = 16
_NEWTON_STEPS = 100


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
    """Return the vocabulary, and each text's sorted term indices and term counts.

    Terms are lower-cased words, plus prefix stems of longer words so that inflections match. ``terms`` defaults to
    every term in ``texts``. Words missing from the given ``terms`` are counted under ``OTHER_WORDS_INDEX``.
    """
    tokens = pc.ascii_split_whitespace(texts)
    token_dict = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(token_dict.dictionary), _NON_WORD_PATTERN
    )
    word_dict = token_words.flatten().dictionary_encode()
    by_token = pa.ListArray.from_arrays(token_words.offsets, word_dict.indices)
    by_text = concat_lists(by_token.take(token_dict.indices), tokens.offsets)
    words = word_dict.dictionary.cast(pa.string())

    lengths = pc.utf8_length(words)
    stems = pc.utf8_replace_slice(words, _STEM_LETTERS, 2**31, "*")
    forms = [
        pc.if_else(pc.greater(lengths, bound), form, None)
        for form, bound in ((words, 0), (stems, _STEM_LETTERS))
    ]
    terms = pa.concat_arrays(forms).drop_null().unique() if terms is None else terms
    word_ids, stem_ids = (pc.index_in(form, terms) for form in forms)
    lookup = np.array(
        [
            pc.if_else(forms[0].is_valid(), word_ids.fill_null(OTHER_WORDS_INDEX), -1),
            stem_ids.fill_null(-1),
        ]
    )
    term_ids = np.take(lookup, by_text.flatten().to_numpy(), axis=1)
    width = max(len(terms), 1)
    text_indices = by_text.value_parent_indices().to_numpy()
    flat_indices, counts = np.unique(
        (text_indices * width + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * width)
    return (
        terms,
        pa.ListArray.from_arrays(offsets, flat_indices % width),
        pa.ListArray.from_arrays(offsets, counts),
    )


@dataclass(frozen=True)
class TermSpace:
    """Vocabulary terms and their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def weights(self, term_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the L2-normalised TF-IDF vector, using sublinear term frequencies."""
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return weights / np.linalg.norm(weights) if len(term_ids) else weights


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples, and the logistic calibration that converts their vote to a probability."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def nearest(
        self, term_ids: np.ndarray, counts: np.ndarray, extra: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and cosine similarities of the ``neighbours + extra`` nearest examples.

        A text with only out-of-vocabulary words has no neighbours.
        """
        if (term_ids == OTHER_WORDS_INDEX).all():
            return np.empty(0, np.int64), np.empty(0)
        return self.index.search(
            term_ids, self.space.weights(term_ids, counts), self.neighbours + extra
        )[:2]

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic fraction of votes, weighted by squared cosine similarity.

        Adding 1 to the denominator stops a few distant neighbours from producing a high vote.
        """
        weights = cosines**2
        return float(weights @ self.labels[rows] / (weights.sum() + 1))

    def judge(self, texts: pa.Array) -> Columns:
        """Score ``texts`` and return the columns of ``SCORE_SCHEMA``."""
        vectors = (
            column.to_numpy(zero_copy_only=False)
            for column in count_terms(texts, self.space.terms)[1:]
        )
        votes = np.zeros(len(texts))
        matched_terms = [[]] * len(texts)
        top_neighbours = [[]] * len(texts)
        for i, (term_ids, counts) in enumerate(zip(*vectors)):
            rows, cosines = self.nearest(term_ids, counts)
            if len(rows):
                votes[i], rows = (
                    self.vote(rows, cosines),
                    rows[:MAX_REPORTED_NEIGHBOURS],
                )
                matched_terms[i] = self.space.terms.take(
                    term_ids[term_ids != OTHER_WORDS_INDEX]
                ).to_pylist()
                top_neighbours[i] = list(
                    zip(
                        self.doc_ids[rows].tolist(),
                        self.labels[rows].tolist(),
                        cosines.tolist(),
                    )
                )
        return (
            _sigmoid(self.slope * votes + self.intercept),
            matched_terms,
            top_neighbours,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    max_terms: int = MAX_TERMS,
    min_association: float = MIN_ASSOCIATION,
    min_lift: float = MIN_LIFT,
) -> ToxicityModel:
    """Index the ``documents`` that have a ``toxic`` label in ``labels``, and calibrate their votes.

    Examples are sampled by hash, up to ``max_examples`` documents and ``max_postings`` postings in total, which
    bounds the size of the broadcast model. Duplicates and near-duplicates count once. Document frequencies cover
    all documents. Calibration uses leave-one-out votes. With no toxic examples, every score is below 0.5.
    """
    texts = documents.select("doc_id", sanitise_text("text").alias("text"))
    sample = broadcast(
        materialize_to_parquet(
            _deduplicate_examples(
                sample_labelled_documents(texts, labels, "toxic", max_examples)
            )
        )
    )
    terms = _select_toxic_terms(
        texts.join(sample, "doc_id"), max_terms, min_association, min_lift
    )
    vectors = materialize_to_parquet(_vectorise_texts(texts, terms))
    space = TermSpace(terms, _compute_idf(vectors, len(terms)))

    deduplicated = (
        vectors.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(struct("terms", "counts")))
    )
    examples = materialize_to_parquet(
        deduplicated.toDF("doc_id", "label", "vector").select(
            "doc_id", "label", "vector.*"
        )
    )
    model = _index_examples(
        _limit_to_postings_budget(examples, max_postings).toArrow(), space, neighbours
    )
    votes = (
        _compute_leave_one_out_votes(examples, model)
        .toArrow()
        .sort_by([("vote", "ascending"), ("label", "ascending")])
    )
    slope, intercept = fit_logistic_curve(
        votes["vote"].to_numpy(), votes["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``SCORE_SCHEMA`` for each row: the score, and the terms and neighbours that explain it.

    A score depends only on the full text, so ids may be null or duplicated. A text with no vocabulary terms, such
    as a null or empty one, has no neighbours and is scored as a vote of 0. Ties between neighbours are broken
    deterministically. Other columns are ignored, and empty input gives an empty result.
    """
    return _score_documents(documents, col("doc_id"), model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all their columns regardless of name. No shuffle is required."""
    return (
        _score_documents(documents, struct("*").alias("row"), model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def fit_logistic_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Label smoothing keeps both finite for separable classes."""
    n_toxic = int(labels.sum())
    n_clean = int((1 - labels).sum())
    if not n_toxic:
        return 0.0, float(-np.log(n_clean + 2))
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ params)
        step = np.linalg.pinv(features.T * (scores * (1 - scores)) @ features) @ (
            features.T @ (targets - scores)
        )
        params += step / max(1, np.abs(features @ step).max())
    return float(params[0]), float(params[1])


def _sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def _score_documents(
    documents: DataFrame, passthrough: Column, model: ToxicityModel
) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents,
        [passthrough],
        "text",
        lambda texts: broadcast_model.value.judge(texts),
        SCORE_SCHEMA,
    )


def _compute_minhash_sketches(texts: pa.Array) -> Columns:
    hashes_per_text = (
        hash_shingles(text, _SHINGLE_WORDS)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [
        [np.sort(hashes)[:_SKETCH_HASHES].view(np.int64) for hashes in hashes_per_text]
    ]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, and return ``(doc_id, label, rows)``.

    An example is kept if it has the smallest id for more than half of the hashes in its MinHash sketch. Without
    this, every word of a toxic text with many near-duplicates would look toxic.
    """
    sketches = materialize_to_parquet(
        map_texts(
            sample,
            ["doc_id", "label"],
            "text",
            _compute_minhash_sketches,
            "hashes array<long>",
        )
    )
    doc_struct = struct("doc_id", size(array_distinct("hashes")).alias("size")).alias(
        "holder"
    )
    doc_hashes = sketches.select("label", doc_struct, explode("hashes").alias("hash"))
    first_seen_counts = (
        doc_hashes.groupBy("label", "hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("label", "holder")
        .count()
    )
    canonical_ids = first_seen_counts.filter(
        2 * col("count") > col("holder.size")
    ).select("holder.doc_id")
    return (
        sketches.groupBy("doc_id", "label")
        .agg(count("*").alias("rows"))
        .join(canonical_ids, "doc_id", "left_semi")
    )


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    """Yield each term's overall and toxic document frequencies per block. The empty term holds the totals.

    Rows are weighted by ``1 / rows``, so a duplicated id counts as one document.
    """
    for block in iter_bounded_blocks(batches):
        terms, ids_per_text, _ = count_terms(block["text"])
        term_ids = ids_per_text.flatten().to_numpy()
        text_indices = ids_per_text.value_parent_indices().to_numpy()
        weights = 1 / block["rows"].to_numpy()
        toxic_weights = weights * block["label"].to_numpy()
        yield terms, np.bincount(term_ids, weights[text_indices]), np.bincount(
            term_ids, toxic_weights[text_indices]
        )
        yield [""], [weights.sum()], [toxic_weights.sum()]


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_association: float, min_lift: float
) -> pa.Array:
    """Return the out-of-vocabulary term, followed by the terms most strongly associated with toxicity."""
    partial_counts = map_batches(
        examples.drop("doc_id"),
        _count_document_frequencies,
        "term string, texts double, toxic double",
    )
    sums = partial_counts.groupBy("term").agg(
        *(F.round(F.sum(name)).alias(name) for name in ("texts", "toxic"))
    )
    counts = materialize_to_parquet(sums.filter(col("toxic") > 0))
    if (totals := counts.filter(col("term") == "").first()) is None:
        return pa.array([""])

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / n_texts)).otherwise(0)
            for n in (n_toxic, n_texts - n_toxic)
        )

    n_toxic, n_texts = col("toxic"), col("texts")
    total_toxic = lit(totals.toxic)
    total_texts = lit(totals.texts)
    alt_log_likelihood = log_likelihood(n_toxic, n_texts) + log_likelihood(
        total_toxic - n_toxic, total_texts - n_texts
    )
    association = F.round(
        2 * (alt_log_likelihood - log_likelihood(total_toxic, total_texts)), 6
    )
    meets_min_lift = n_toxic * (total_texts - total_toxic) >= min_lift * total_toxic * (
        n_texts - n_toxic
    )
    candidates = counts.filter(
        (col("term") != "") & (association >= min_association) & meets_min_lift
    )
    return pa.array(
        [
            "",
            *(
                row.term
                for row in candidates.orderBy(association.desc(), "term").take(
                    max_terms
                )
            ),
        ]
    )


def _vectorise_texts(texts: DataFrame, terms: pa.Array) -> DataFrame:
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(terms)
    schema = "terms array<long>, counts array<long>"
    return map_texts(
        texts,
        ["doc_id"],
        "text",
        lambda block: count_terms(block, broadcast_terms.value)[1:],
        schema,
    )


def _compute_idf(vectors: DataFrame, vocab_size: int) -> np.ndarray:
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), vocab_size
    )
    return 1 + np.log((vectors.count() + 1) / (frequencies + 1))


def _limit_to_postings_budget(examples: DataFrame, max_postings: int) -> DataFrame:
    """Keep non-empty examples in id-hash order for as long as their postings fit within ``max_postings``."""
    id_hash = col("draw")
    n_postings = size("terms")
    examples = examples.withColumn("draw", xxhash64("doc_id"))
    sizes = examples.select(id_hash, n_postings.alias("size")).toArrow().sort_by("draw")
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    return examples.filter(n_postings > 0).filter(
        id_hash < int(over_budget[0]) if len(over_budget) else lit(True)
    )


def _index_examples(
    examples: pa.Table, space: TermSpace, neighbours: int
) -> ToxicityModel:
    """Index the examples sorted by their highest-weighted term, which keeps the block-max bounds tight.

    Ties go to earlier rows, so only the first ``neighbours + 1`` identical vectors can be retrieved and are kept.
    """
    examples = examples.sort_by("draw")
    terms = list(examples["terms"].to_numpy())
    weights = list(map(space.weights, terms, examples["counts"].to_numpy()))
    order, vector_counts = [], Counter()
    for row in sorted(
        range(len(terms)),
        key=lambda row: (terms[row][weights[row].argmax()], weights[row].max()),
    ):
        vector_counts.update([vector := (terms[row].tobytes(), weights[row].tobytes())])
        if vector_counts[vector] <= neighbours + 1:
            order.append(row)
    postings = [
        (np.full(len(terms[row]), i), terms[row], weights[row])
        for i, row in enumerate(order)
    ]
    index = BlockMaxIndex(
        *map(np.concatenate, zip(np.empty((3, 0), np.int64), *postings))
    )
    doc_ids, labels = (examples[name].to_numpy()[order] for name in ("doc_id", "label"))
    return ToxicityModel(space, index, doc_ids, labels, neighbours)


def _compute_leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Return ``(vote, label)`` for each example, excluding the example from its own neighbours."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_vote(doc_id: int, term_ids: np.ndarray, counts: np.ndarray) -> float:
        local_model = broadcast_model.value
        rows, cosines = local_model.nearest(term_ids, counts, extra=1)
        keep_indices = np.flatnonzero(local_model.doc_ids[rows] != doc_id)[
            : local_model.neighbours
        ]
        return local_model.vote(rows[keep_indices], cosines[keep_indices])

    def compute_batch_votes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("doc_id", "terms", "counts")
            )
            yield list(map(compute_vote, *columns)), batch["label"]

    repartitioned = examples.repartition(
        get_shuffle_parallelism(examples.sparkSession), "doc_id"
    )
    return map_batches(repartitioned, compute_batch_votes, "vote double, label int")
