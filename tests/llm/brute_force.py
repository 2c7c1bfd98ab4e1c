"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import split_lowercase_words, split_words


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _min_id(rows: list[tuple], indices: Iterable[int]) -> int | None:
    return min(
        (rows[index][0] for index in indices if rows[index][0] is not None),
        default=None,
    )


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = split_lowercase_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_text_duplicates(documents: list[tuple]) -> list[tuple]:
    """Compare all document pairs and return ``(doc_id, fingerprint, component_id)`` rows."""
    fingerprints = [simhash(text) for _, text in documents]
    indices = range(len(documents))
    components = find_connected_components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    return [
        (
            documents[index][0],
            f"{fingerprints[index]:016x}",
            _min_id(documents, components[index]),
        )
        for index in indices
    ]


def find_vector_duplicates(rows: list[tuple], min_cosine: float = 0.93) -> list[tuple]:
    """Compare all vector pairs and return ``(vec_id, n_links, component_id, kept)`` rows."""
    unit_vectors = {
        index: np.array(vector) / np.linalg.norm(vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = Counter(index for edge in edges for index in edge)
    components = find_connected_components(range(len(rows)), edges)
    component_ids = [_min_id(rows, components[index]) for index in range(len(rows))]
    return [
        (row[0], degrees[index], component_ids[index], row[0] == component_ids[index])
        for index, row in enumerate(rows)
    ]


def base_statistics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


class SuffixModel:
    """A dictionary-backed probabilistic suffix tree. The empty string is both the start and the end token."""

    def __init__(
        self,
        texts: Iterable[str | None],
        depth: int,
        min_count: int,
        penalty: float,
        smoothing: float,
    ):
        self.depth = depth
        self.smoothing = smoothing
        self.next = defaultdict(Counter)
        for text in texts:
            for token, contexts in self._tokens(text):
                for context in contexts:
                    self.next[context][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.next.items()}
        )
        penalty_per_param = penalty * math.log(max(self.totals[()], 1)) / 2
        frequent = [
            context for context, total in self.totals.items() if total >= min_count
        ]
        significant = [
            context
            for context in frequent
            if self._divergence(context) > penalty_per_param * len(self.next[context])
        ]
        self.retained = {
            context[start:] for context in significant for start in range(len(context))
        }

    def _tokens(self, text: str | None) -> Iterable[tuple[str, list[tuple]]]:
        tokens = ["", *split_lowercase_words(text), ""]
        for index in range(1, len(tokens)):
            yield tokens[index], [
                tuple(tokens[index - size : index])
                for size in range(min(self.depth, index) + 1)
            ]

    def _divergence(self, context: tuple) -> float:
        scale = self.totals[context[1:]] / self.totals[context]
        parent = self.next[context[1:]]
        return sum(
            count * math.log(scale * count / parent[token])
            for token, count in self.next[context].items()
        )

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return ``(n_tokens, n_known, base_score, score)`` for a text."""
        root, token_scores = self.next[()], []
        for token, contexts in self._tokens(text):
            prob = base_prob = (root[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(root) + 1)
            )
            for context in filter(self.retained.__contains__, contexts):
                escape = self.smoothing * len(self.next[context])
                prob = (self.next[context][token] + escape * prob) / (
                    self.totals[context] + escape
                )
            token_scores.append(
                (1, root[token] > 0, math.log10(base_prob), math.log10(prob))
            )
        return tuple(map(sum, zip(*token_scores)))
