"""The index returns exact nearest neighbours, and k-NN voting detects toxicity in unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm import jobs
from reviewlens.llm.block_max import BlockMaxIndex
from reviewlens.llm.tables import LABELS
from reviewlens.llm.toxicity import (
    count_terms,
    fit_logistic_curve,
    fit_toxicity,
    score_toxicity,
)
from tests.brute_force import compute_roc_auc
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_toxic_text,
    generate_text,
    read_table_rows,
)
from tests.support import create_df


def extract_terms(text: str) -> list[str]:
    words = re.findall(r"\w+", text.lower())
    return words + [word[:5] + "*" for word in words if len(word) > 5]


def test_count_terms_includes_words_and_stems():
    texts = ["", " ...", "Été, été-ÉTÉS 42", "gribbler's\xa0Gribblers! gribb"]
    terms, term_ids, counts = (
        array.to_pylist() for array in count_terms(pa.array(["skipped", *texts])[1:])
    )
    actual = [
        {terms[term_id]: count for term_id, count in zip(*row)}
        for row in zip(term_ids, counts)
    ]
    assert actual == [Counter(extract_terms(text)) for text in texts]


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_index_returns_exact_top_k_and_prunes_blocks(k):
    rng = np.random.default_rng(k)
    # Integer weights keep dot products exact and produce frequent ties.
    matrix = rng.geometric(0.4, (4000, 60)) * (rng.random((4000, 60)) < 0.04) * 1.0
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_rows=8)
    scored_block_counts = []
    for query in matrix[:100]:
        terms, expected = np.flatnonzero(query), matrix @ query
        rows, dot_products, n_blocks = index.search(terms, query[terms], k)
        assert rows.tolist() == [
            row for row in np.argsort(-expected, kind="stable")[:k] if expected[row]
        ]
        assert dot_products.tolist() == expected[rows].tolist()
        scored_block_counts.append(n_blocks)
    assert k == 5000 or np.mean(scored_block_counts) < 0.15 * 500


def test_logistic_fit_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    votes = rng.random(20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(3 - 6 * votes))).astype(int)
    assert fit_logistic_curve(votes, labels) == pytest.approx((6, -3), abs=0.2)
    assert np.isfinite(fit_logistic_curve(np.array([0.0, 0.9]), np.array([0, 1]))).all()


def test_neighbours_are_nearest_by_tfidf_cosine_and_model_size_is_bounded(spark):
    rng = random.Random(7)
    texts = [
        generate_toxic_text(rng, 30) if n % 3 == 0 else generate_text(rng, 30)
        for n in range(300)
    ]
    documents = create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)
    labels = create_df(
        spark, [(n, int(n % 3 == 0)) for n in range(240)], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        documents, labels, neighbours=4, max_examples=200, max_postings=250
    )

    vocabulary = set(model.space.terms.to_pylist())
    term_freqs = [
        Counter(
            t if t in vocabulary else ""
            for t in extract_terms(text)
            if t in vocabulary or "*" not in t
        )
        for text in texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {term: 1 + math.log(301 / (count + 1)) for term, count in doc_freqs.items()}
    matrix = np.array(
        [
            [(1 + math.log(tf[t])) * idf[t] if t in tf else 0 for t in idf]
            for tf in term_freqs
        ]
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    assert 100 < np.count_nonzero(matrix[model.doc_ids]) <= 250
    for row in score_toxicity(documents, model).collect():
        top_cosines = sorted(
            filter(None, matrix[model.doc_ids] @ matrix[row.doc_id]), reverse=True
        )[: 4 * bool(row.terms)]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            top_cosines
        )
        assert (row.score >= 0.5) == (row.doc_id % 3 == 0)


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, odd_corpus):
    scores = jobs.toxicity_scores(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in read_table_rows(odd_corpus, "documents")
    )
    assert all(0 < row.score < 1 for row in scores)
    assert {row.doc_id for row in scores if row.predicted} == set(range(200, 240))
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    assert held_out_ids and not held_out_ids & {
        neighbour.doc_id for row in scores for neighbour in row.neighbours
    }


def test_exact_and_near_duplicates_do_not_mark_neutral_terms_as_toxic(spark):
    rng = random.Random(8)
    toxic_text = " ".join(f"topic{n}" for n in range(100)) + " blorf"
    texts = [generate_text(rng, 30) for _ in range(100)] + [
        generate_toxic_text(rng, 30) for _ in range(30)
    ]
    texts += [f"{toxic_text} edit{n}" for n in range(60)]
    labels = create_df(
        spark, [(n, int(n >= 100)) for n in range(190)], "doc_id long, toxic int"
    )
    documents = create_df(
        spark, [*enumerate(texts), *[(130, texts[130])] * 50], DOCUMENT_SCHEMA
    )
    terms = fit_toxicity(documents, labels).space.terms.to_pylist()
    assert "blorf" in terms and not any(term.startswith("topic") for term in terms)


def test_predicts_non_toxic_without_labels(spark):
    documents = create_df(spark, [(1, "blorf")], DOCUMENT_SCHEMA)
    model = fit_toxicity(documents, create_df(spark, [], "doc_id long, toxic int"))
    assert score_toxicity(documents, model).first().score < 0.5


def test_held_out_auc_and_accuracy_meet_thresholds(spark, medium_dir):
    scores = jobs.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scores.join(LABELS.read(spark, medium_dir), "doc_id").collect()
    assert (
        compute_roc_auc([row.toxic for row in rows], [row.score for row in rows]) >= 0.8
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
