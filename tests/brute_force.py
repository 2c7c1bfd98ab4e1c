"""Brute-force reference implementations of the library's algorithms, in plain Python and NumPy."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np


def extract_terms(text: str, stop_words: frozenset = frozenset()) -> list[str]:
    """Tokenize a text and remove stop words."""
    tokens = re.split(r"[ \t\n\v\f\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in stop_words]


def build_vocabulary(
    documents: Sequence[list[str]], size: int = 5000
) -> dict[str, float]:
    """Map the most frequent terms to their IDF, in descending order of frequency."""
    term_freq = Counter(term for document in documents for term in document)
    doc_freq = Counter(term for document in documents for term in set(document))
    top_terms = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:size]
    return {
        term: math.log((len(documents) + 1) / (doc_freq[term] + 1))
        for term in top_terms
    }


def tfidf_matrix(
    documents: Sequence[list[str]], vocabulary: dict[str, float]
) -> np.ndarray:
    """Build a dense TF-IDF matrix with one row per document."""
    term_index = {term: index for index, term in enumerate(vocabulary)}
    matrix = np.zeros((len(documents), len(vocabulary)))
    for row, document in enumerate(documents):
        for term in filter(vocabulary.__contains__, document):
            matrix[row, term_index[term]] += vocabulary[term]
    return matrix


def penalised_loss(
    matrix, labels, coefficients, intercept, penalty: float = 0.01
) -> float:
    """Return the mean log loss plus the L2 penalty on the standardised coefficients."""
    margins = matrix @ coefficients + intercept
    standardised = coefficients * matrix.std(axis=0, ddof=1)
    return (
        np.mean(np.logaddexp(0, margins) - labels * margins)
        + penalty / 2 * standardised @ standardised
    )


def fit_by_newton(matrix, labels, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Minimise ``penalised_loss`` with Newton's method and return the coefficients and intercept."""
    variances = matrix.var(axis=0, ddof=1)
    has_variance = variances > 0
    design = np.column_stack([matrix[:, has_variance], np.ones(len(labels))])
    ridge = penalty * np.append(variances[has_variance], 0)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge * weights
        if np.abs(gradient).max() < 1e-12:
            break
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient)
    coefficients = np.zeros(matrix.shape[1])
    coefficients[has_variance] = weights[:-1]
    return coefficients, weights[-1]


def compute_roc_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
