"""Tokenizer file lookup, and cached word-by-word encoding with the ``tokenizers`` library."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewlens.llm.tasks import concat_lists

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_BYTES = 2**24
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "It's one  of the 12 (twelve).\n\n Ends,\r\n\tcafé\xa0- x \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Executors do not need access to the file.
    """
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def split_before_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text before every run of ASCII whitespace, so each word keeps its leading whitespace.

    The parts are zero-copy views of ``texts``. No split is made after a character that might itself be whitespace.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[offsets - offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets - offsets[0]), words
    )


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte value.

    Printable bytes other than space keep their code point; the rest are assigned code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class WordTokenizer:
    """Wrapper for a ``tokenizers`` file that encodes without padding, truncation or adding special tokens.

    Each distinct word in a block is encoded once, and frequent words are cached. Tokenizers whose tokens span a
    word and its trailing whitespace are rejected. Subclasses override ``encode_words``.
    """

    def __init__(self, path: str | Path):
        self.library = Tokenizer.from_file(str(path))
        self.library.no_padding()
        self.library.no_truncation()
        self._normalizer, self._splitter = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )
        added_tokens = self.library.get_added_tokens_decoder()
        self.added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        (probe_words,) = split_before_whitespace(pa.array([_PROBE_TEXT])).to_pylist()
        per_word_ids = [
            token_id for word in probe_words for token_id in self.library_ids(word)
        ]
        has_boundary_flags = any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        if has_boundary_flags or per_word_ids != self.library_ids(_PROBE_TEXT):
            raise ValueError(f"The tokens of {path} depend on more than one word")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.empty(0)

    def library_ids(self, text: str) -> list[int]:
        """Return the token ids of ``text`` directly from the underlying tokenizer."""
        return self.library.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word produced by ``split_before_whitespace``."""
        return pa.array(map(self.library_ids, words), TOKEN_IDS_TYPE)

    def pre_tokens(self, word: str) -> list[str | int]:
        """Split ``word`` into the inputs of the merge step: normalised pre-tokens and the ids of added tokens."""
        result = []
        for part in self.added_pattern.split(word):
            if part in self.added_ids:
                result.append(self.added_ids[part])
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                result += (
                    [piece for piece, _ in self._splitter.pre_tokenize_str(part)]
                    if self._splitter
                    else [part]
                )
        return result

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = split_before_whitespace(texts)
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self.encode_words(encoded.dictionary[n_cached:].to_pylist())]
        )
        self._remember(
            encoded.dictionary,
            ids,
            np.bincount(encoded.indices[n_cached:].to_numpy(), minlength=len(ids)),
        )
        return concat_lists(ids.take(encoded.indices[n_cached:]), words.offsets)

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, new_counts: np.ndarray
    ) -> None:
        """Update the cache. Above twice ``REMEMBERED_BYTES``, evict the least used words to fit that budget."""
        counts = new_counts + np.pad(self._uses, (0, len(words) - len(self._uses)))
        if words.nbytes + ids.nbytes > 2 * REMEMBERED_BYTES:
            sizes = pc.binary_length(words).to_numpy() + 4 * (
                ids.value_lengths().to_numpy() + 2
            )
            order = np.argsort(-counts, kind="stable")
            keep_indices = np.sort(order[np.cumsum(sizes[order]) <= REMEMBERED_BYTES])
            words = words.take(keep_indices)
            ids = ids.take(keep_indices)
            counts = counts[keep_indices] / 2
        self._words, self._ids, self._uses = words, ids, counts
