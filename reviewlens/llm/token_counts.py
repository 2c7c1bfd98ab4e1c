"""Exact token counts with a fast path for single-token pre-tokens.

Before the job starts, each vocabulary entry is encoded on its own to find those that merge into exactly one token.
A pre-token that matches such an entry counts as 1 with just a set lookup. Only the rest go through the merges.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from itertools import chain, filterfalse
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from reviewlens.llm.tasks import Columns, map_texts
from reviewlens.llm.tokenizer_files import WordTokenizer, split_before_whitespace

_SPACE_MARK = "▁"
_MARKED_WORD = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*")
_MAX_CACHED_WORDS = 750_000
_MAX_CACHED_WORD_LENGTH = 40


class _BoundedCache(dict):
    """Cache of ``compute`` results for short strings, cleared whenever it is full."""

    def __init__(self, compute: Callable[[str], object]):
        self.compute = compute

    def __missing__(self, word: str) -> object:
        result = self.compute(word)
        if len(self) == _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


class TokenCounter(ABC):
    """Base counter with the fast path. Subclasses implement pre-tokenisation and merging for their file format."""

    def __init__(self, vocabulary: Iterable[str | int]):
        self.whole_tokens = frozenset(
            entry for entry in vocabulary if self.merged_length(entry) == 1
        )
        self._lengths = _BoundedCache(self.merged_length)

    @abstractmethod
    def pre_tokens(self, text: str) -> list:
        """Split ``text`` into pre-tokens, whose boundaries no token crosses."""

    @abstractmethod
    def merged_length(self, pre_token) -> int:
        """Return the number of tokens in one pre-token after merging."""

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        pre_tokens = self.pre_tokens(text)
        to_merge = list(filterfalse(self.whole_tokens.__contains__, pre_tokens))
        return (
            len(pre_tokens)
            - len(to_merge)
            + sum(map(self._lengths.__getitem__, to_merge))
        )


class SentencePieceCounter(TokenCounter):
    """Token counter for a SentencePiece ``.model`` file.

    A pre-token is a word with its leading space markers. Pieces must not span multiple words.
    """

    def __init__(self, path: str | Path):
        self.library = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        pieces = [
            self.library.id_to_piece(piece_id) for piece_id in range(len(self.library))
        ]
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        if (
            spans_words
            or _SPACE_MARK not in pieces
            or self.library.normalize("a") != f"{_SPACE_MARK}a"
        ):
            raise ValueError(f"The pieces of {path} do not begin anew with every word")
        super().__init__(filter(_MARKED_WORD.fullmatch, pieces))

    def pre_tokens(self, text: str) -> list[str]:
        return _MARKED_WORD.findall(self.library.normalize(text))

    def merged_length(self, pre_token: str) -> int:
        # SentencePiece re-adds the leading space marker, unless the remaining input is empty.
        return len(self.library.encode(pre_token[1:])) or 1


class TokenizersCounter(TokenCounter):
    """Token counter for a ``tokenizers`` ``.json`` file, which defines its own normaliser and pre-tokeniser.

    Added tokens are represented by their ids.
    """

    def __init__(self, path: str | Path):
        self.words = WordTokenizer(path)
        self._splits = _BoundedCache(self.words.pre_tokens)
        super().__init__(
            [
                *self.words.library.get_vocab(with_added_tokens=False),
                *self.words.added_ids.values(),
            ]
        )

    def pre_tokens(self, text: str) -> list[str | int]:
        (words,) = split_before_whitespace(pa.array([text])).to_pylist()
        return list(chain.from_iterable(map(self._splits.__getitem__, words)))

    def merged_length(self, pre_token: str | int) -> int:
        return (
            1
            if isinstance(pre_token, int)
            else len(self.words.library.model.tokenize(pre_token))
        )


def token_counter(path: str | Path) -> TokenCounter:
    """Create the counter for a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
    return (
        SentencePieceCounter(path)
        if Path(path).suffix == ".model"
        else TokenizersCounter(path)
    )


def count_tokens(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each document, without adding BOS, EOS or other special tokens.

    Null and empty texts count as 0, and long texts are not truncated. Ids are passed through, so they may be null
    or duplicated. Other columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        token_counter(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return [list(map(broadcast_counter.value.count, texts.to_pylist()))]

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return map_texts(
        documents, ["doc_id", n_bytes], "text", count_batch, "n_tokens long"
    )
