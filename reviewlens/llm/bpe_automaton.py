"""Byte-pair encoding and decoding with a tokenization automaton (Berglund, Martens and van der Merwe, 2024).

The automaton is a DFA over tokens that accepts exactly the token sequences the merges can produce. Each word
therefore has a unique path: encoding follows that path, and decoding emits its transition labels.
"""

import json
from array import array
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from reviewlens.llm.tasks import (
    Batches,
    Columns,
    iter_bounded_blocks,
    concat_lists,
    map_batches,
    map_texts,
)
from reviewlens.llm.tokenizer_files import TOKEN_IDS_TYPE, WordTokenizer, byte_alphabet

START_STATE = 0
NO_TRANSITION = -1

# Sentinel for the end-of-word suffix during label matching; byte-level words never contain a space.
_WORD_END = " "
_CODE_POINTS = 0x110000


class TokenAutomaton:
    """Transition table that stores each state's disallowed tokens and each token's target state.

    Construction starts from one state with a self-loop per symbol. Each merge of ``left`` and ``right``, in order,
    adds a transition for the merged token alongside every path ``left right``, and redirects ``left`` to a copy of
    its target state without the ``right`` transition. All transitions on a token therefore share one target.

    Each token is assigned a range of columns, with a subrange for every token merged from it as ``left``. Merged
    tokens thereby inherit its transitions, and a row only needs to store the bounds of its disallowed ranges.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        suffix: str = "",
    ):
        symbols = [
            label for label in vocabulary if len(label.removesuffix(suffix)) == 1
        ]
        widths = _column_counts(symbols, merges)
        spans = dict(
            zip(symbols, pairwise(accumulate(map(widths.get, symbols), initial=0)))
        )
        rows = [array("i")]
        targets = dict.fromkeys(spans, START_STATE)
        for left, right in merges:
            if left not in targets or right not in targets:
                continue
            row = rows[targets[left]]
            if (insert_at := bisect(row, spans[right][0])) % 2:
                continue
            rows.append(row[:insert_at] + array("i", spans[right]) + row[insert_at:])
            targets[left + right], targets[left] = targets[right], len(rows) - 1
            start, stop = spans[left]
            split_at = stop - widths[left + right]
            spans[left], spans[left + right] = (start, split_at), (split_at, stop)

        self._width = len(widths)
        tokens = [vocabulary[label] for label in targets]
        reachable = sorted(set(targets.values()))
        self._closed = np.concatenate(
            [
                np.array(rows[state], np.int64) + state * self._width
                for state in reachable
            ]
        )
        self._targets, self._columns = np.full(
            (2, max(vocabulary.values()) + 1), NO_TRANSITION
        )
        self._targets[tokens], self._columns[tokens] = list(targets.values()), [
            spans[label][0] for label in targets
        ]
        self._word_end = _WORD_END if suffix else ""
        trie_labels = [
            label.removesuffix(suffix) + self._word_end * label.endswith(suffix)
            for label in targets
        ]
        self._labels = _TokenTrie(trie_labels, tokens)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or ``NO_TRANSITION`` if the merges disallow it."""
        is_disallowed = (
            np.searchsorted(
                self._closed, states * self._width + self._columns[tokens], "right"
            )
            % 2
        )
        return np.where(
            is_disallowed | (tokens == NO_TRANSITION),
            NO_TRANSITION,
            self._targets[tokens],
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Encode non-empty ``words`` as token ids, vectorizing each step across all words.

        The longest label with a valid transition is tried first, backtracking on a dead end. Each word prefix has
        a unique path, so no position is entered twice and the running time is linear.
        """
        longest, starts, ends = self._labels.longest(
            [word + self._word_end for word in words]
        )
        lengths = self._labels.lengths
        fallbacks = self._labels.shorter
        states = np.full(len(longest), START_STATE)
        path_tokens = np.full(len(longest), NO_TRANSITION)
        positions = starts
        active_ends = ends
        tokens = longest[starts]
        while len(positions):
            next_states = self.step(states[positions], tokens)
            advance = np.flatnonzero(next_states != NO_TRANSITION)
            backtrack = np.flatnonzero(tokens == NO_TRANSITION)
            tokens[backtrack], path_tokens[positions[backtrack]] = (
                path_tokens[positions[backtrack]],
                NO_TRANSITION,
            )
            if NO_TRANSITION in tokens[backtrack]:
                raise ValueError("The vocabulary lacks a character of a word")
            positions[backtrack] -= lengths[tokens[backtrack]]
            positions[advance] = next_positions = (
                positions[advance] + lengths[tokens[advance]]
            )
            states[next_positions], path_tokens[next_positions] = (
                next_states[advance],
                tokens[advance],
            )
            tokens = fallbacks[tokens]
            tokens[advance] = longest[next_positions]
            is_active = positions < active_ends
            positions = positions[is_active]
            active_ends = active_ends[is_active]
            tokens = tokens[is_active]
        token_ends = np.flatnonzero(path_tokens != NO_TRANSITION)
        offsets = np.append(0, np.searchsorted(token_ends, ends, "right"))
        return pa.ListArray.from_arrays(
            offsets, path_tokens[token_ends].astype(np.int32)
        )


class _TokenTrie:
    """Trie of token labels, with each token's length and its longest proper prefix token (``shorter``)."""

    def __init__(self, labels: list[str], tokens: list[int]):
        prefixes = sorted(
            {label[:stop] for label in labels for stop in range(1, len(label) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes], start=-1)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1]) for prefix in prefixes]
        )
        self._tokens = np.full(len(prefixes), NO_TRANSITION)
        self._tokens[[nodes[label] for label in labels]] = tokens
        self.lengths, self.shorter = np.zeros((2, max(tokens) + 1), np.int64)
        longest, starts, _ = self.longest([label[:-1] for label in labels])
        self.lengths[tokens], self.shorter[tokens] = (
            list(map(len, labels)),
            longest[starts],
        )

    def longest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest token at each position of the newline-joined ``words``, and word start and end offsets."""
        code_points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), "<i4")
        longest = np.full(len(code_points), NO_TRANSITION)
        starts = np.arange(len(code_points))
        nodes = np.int64(-1)
        for depth in count():
            nodes = self._edges.get_indexer(
                nodes * _CODE_POINTS + code_points[starts + depth]
            )
            if not len(matched := np.flatnonzero(nodes >= 0)):
                break
            starts, nodes = starts[matched], nodes[matched]
            longest[starts] = np.where(
                (tokens := self._tokens[nodes]) == NO_TRANSITION,
                longest[starts],
                tokens,
            )
        word_lengths = np.fromiter(map(len, words), np.int64)
        ends = np.cumsum(word_lengths + 1) - 1
        return longest, ends - word_lengths, ends


class AutomatonTokenizer(WordTokenizer):
    """Byte-level BPE tokenizer for a ``tokenizers`` file. The library only pre-tokenizes; the automaton encodes."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        config = json.loads(self.library.to_str())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        options = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        alphabet = byte_alphabet()
        if (
            model["type"] != "BPE"
            or options
            or decoder not in (None, "ByteLevel")
            or alphabet.keys() - model["vocab"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.automaton = TokenAutomaton(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )

        def label_to_bytes(label: str) -> bytes:
            is_byte_level = decoder and alphabet.keys() >= set(label)
            return bytes(map(alphabet.get, label)) if is_byte_level else label.encode()

        token_bytes = {
            token: label_to_bytes(label)
            for label, token in self.library.get_vocab().items()
        }
        self._emitted = pa.array(
            map(token_bytes.get, range(max(token_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens, offsets = [], [0]
        for word in words:
            pre_tokens += self.pre_tokens(word)
            offsets.append(len(pre_tokens))
        added_ids = list(self.added_ids.values())
        codes, uniques = pd.factorize(np.array([*added_ids, *pre_tokens], object))
        added_encodings = pa.array([[token] for token in added_ids], TOKEN_IDS_TYPE)
        ids = pa.concat_arrays(
            [added_encodings, self.automaton.encode(uniques[len(added_ids) :])]
        )
        return concat_lists(ids.take(codes[len(added_ids) :]), offsets)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode token ids by concatenating their bytes, or joining labels with spaces if no decoder is configured.

        Special tokens are kept, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        tokens = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(tokens, 0), pc.less(tokens, len(self._emitted))
        )
        token_bytes = self._emitted.take(pc.if_else(in_range, tokens, None))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        skipped = np.searchsorted(
            pc.indices_nonzero(token_bytes.is_null()).to_numpy().astype(np.int64),
            offsets,
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets - skipped, token_bytes.drop_null()),
            self._separator,
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def encode_texts(
    documents: DataFrame, tokenizer: AutomatonTokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Encode each row of ``documents`` as ``(doc_id, ids)``, optionally adding the round-trip ``decoded`` text.

    No special tokens are added, but any that appear in the text map to their ids. Null and empty texts produce no
    ids, and long texts are not truncated. ``doc_id`` is passed through, so it may be null or duplicated. Other
    columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return [ids, broadcast_tokenizer.value.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(documents, ["doc_id"], "text", encode_batch, schema)


def decode_ids(encoded_df: DataFrame, tokenizer: AutomatonTokenizer) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, decoded)``. A null array decodes to an empty string."""
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for block in iter_bounded_blocks(batches, "ids"):
            yield block["doc_id"], broadcast_tokenizer.value.decode(block["ids"])

    ids_df = encoded_df.select("doc_id", coalesce("ids", F.array()).alias("ids"))
    return map_batches(
        ids_df,
        decode_batches,
        StructType([ids_df.schema["doc_id"]]).add("decoded", "string"),
    )


def _column_counts(
    symbols: Sequence[str], merges: Sequence[tuple[str, str]]
) -> dict[str, int]:
    """Count the table columns each token needs: its own, plus those of all tokens merged from it as ``left``."""
    counts = dict.fromkeys(symbols, 1)
    for left, right in merges:
        if left not in counts or right not in counts or left + right in counts:
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token of two earlier ones"
            )
        counts[left + right] = 1
    for left, right in reversed(merges):
        counts[left] += counts[left + right]
    return counts
