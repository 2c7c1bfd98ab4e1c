"""Dictionary-encoded token blocks, and the sparse per-symbol format used to shuffle their tokens."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reviewlens.llm.number_arrays import (
    sort_with_indices,
    unique_with_counts,
    packed,
    unique_with_inverse,
    get_row_offsets,
    expand_run_ids,
    runs,
    unpack_array,
)

ROOT_STATE = 0
END_SYMBOL = np.uint64(xxh3_64_intdigest(b"")).view(np.int64)
BLOCK_SCHEMA = "alphabet binary, codes binary, lengths binary"
ENTRY_SCHEMA = "symbols binary, runs binary, states binary"

# Supported value columns for entries, with their dtypes.
_VALUE_DTYPES = {"counts": np.int64, "block_counts": np.int32, "texts": np.int16}
# Odd multiplier with well-mixed bits, used to extend a context's hash key by one symbol.
_KEY_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_SHORT_WORD_BYTES = 32
_LENGTH_SEEDS = np.array(
    [xxh3_64_intdigest(bytes(size)) for size in range(_SHORT_WORD_BYTES + 1)], np.uint64
)
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Contexts:
    """Suffix tree states ordered by depth, root first. A context's parent is that context without its oldest symbol."""

    keys: np.ndarray
    parents: np.ndarray

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def has_children(self) -> np.ndarray:
        return np.bincount(self.parents[1:], minlength=len(self)) > 0

    def __len__(self) -> int:
        return len(self.keys)


@dataclass(frozen=True)
class TokenBlock:
    """A block of tokenized texts, each as ASCII-lowercased words plus an end token. A symbol is a word's 64-bit hash.

    ``codes`` holds each token's index in the sorted ``alphabet``, and ``lengths`` holds each text's token count.
    A text's end token also marks the start of the next text, and no context extends past it.
    """

    alphabet: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "TokenBlock":
        """Tokenize ``texts`` on ASCII whitespace. The array must not contain nulls."""
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.binary()), b"", b" "
        )
        content = unpack_array(padded, np.uint8)
        is_space = (content == ord(" ")) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        starts, stops = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        bounds = np.searchsorted(starts, get_row_offsets(padded, np.uint8))
        alphabet, codes = unique_with_inverse(
            np.insert(
                _hash_words(content, starts, stops - starts), bounds[1:], END_SYMBOL
            )
        )
        return cls(alphabet, codes.astype(np.int32), np.diff(bounds) + 1)

    @classmethod
    def read(cls, row: pa.RecordBatch) -> "TokenBlock":
        """Deserialise a block from one ``BLOCK_SCHEMA`` row."""
        lengths = unpack_array(row["lengths"], np.int32)
        high_plane, *lower_planes = unpack_array(row["codes"], np.uint8).reshape(
            -1, lengths.sum()
        )
        codes = high_plane.astype(np.int32)
        for byte_plane in lower_planes:
            codes <<= 8
            codes |= byte_plane
        return cls(unpack_array(row["alphabet"], np.int64), codes, lengths)

    def to_row(self) -> list[pa.BinaryArray]:
        """Serialise to ``BLOCK_SCHEMA`` columns. Codes use as few byte planes as needed, most significant first."""
        shifts = reversed(range(0, len(self.alphabet).bit_length(), 8))
        byte_planes = np.concatenate(
            [(self.codes >> shift).astype(np.uint8) for shift in shifts]
        )
        return [
            packed(self.alphabet, np.int64),
            packed(byte_planes, np.uint8),
            packed(self.lengths, np.int32),
        ]

    def codes_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the codes at ``positions``, wrapping around so that the block's last token precedes its first."""
        return self.codes.take(positions, mode="wrap")

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions``, wrapping around like ``codes_at``."""
        return self.alphabet.take(self.codes_at(positions))

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of ``positions``, which must be sorted."""
        return expand_run_ids(
            np.diff(np.searchsorted(positions, np.cumsum(self.lengths)), prepend=0)
        )

    def word_states(self, contexts: Contexts) -> np.ndarray:
        """Map each alphabet symbol to the state of its one-word context, or to the root if there is none."""
        unigram_states = np.flatnonzero(contexts.parents == ROOT_STATE)
        alphabet_idx = np.minimum(
            np.searchsorted(self.alphabet, contexts.keys[unigram_states]),
            len(self.alphabet) - 1,
        )
        states = np.full(len(self.alphabet), ROOT_STATE, np.int32)
        is_match = self.alphabet[alphabet_idx] == contexts.keys[unigram_states]
        states[alphabet_idx[is_match]] = unigram_states[is_match]
        return states

    def longest_states(self, contexts: Contexts, positions: np.ndarray) -> np.ndarray:
        """Return the state of the longest matching context preceding each token at ``positions``."""
        states = (
            self.word_states(contexts)
            .take(self.codes_at(positions - 1))
            .astype(np.int64)
        )
        depth = 1
        active_idx = np.flatnonzero(
            contexts.has_children[states] & (states != ROOT_STATE)
        )
        while len(active_idx):
            depth += 1
            keys = longer_keys(
                contexts.keys[states[active_idx]],
                self.symbols_at(positions[active_idx] - depth),
            )
            match_idx = np.flatnonzero(
                (child_states := contexts.index.get_indexer(keys)) >= 0
            )
            active_idx = active_idx[match_idx]
            child_states = child_states[match_idx]
            states[active_idx] = child_states
            active_idx = active_idx[contexts.has_children[child_states]]
        return states


@dataclass(frozen=True)
class Entries:
    """A sparse symbol-by-state matrix. ``cells`` holds the sorted flat indices ``symbol_index * width + state``."""

    symbols: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def read(cls, batch: pa.RecordBatch, column: str | None, width: int) -> "Entries":
        """Deserialise an ``ENTRY_SCHEMA`` batch, reading values from ``column`` or using zeros if it is None."""
        symbols = unpack_array(batch["symbols"], np.int64)
        states = unpack_array(batch["states"], get_state_dtype(width))
        cells = np.repeat(
            np.arange(len(symbols)) * width, unpack_array(batch["runs"], np.int32)
        )
        cells += states
        values = (
            unpack_array(batch[column], _VALUE_DTYPES[column])
            if column
            else np.zeros(len(cells), np.int64)
        )
        return cls(symbols, cells, values, width)

    def to_rows(self, starts: np.ndarray, column: str | None) -> list[pa.BinaryArray]:
        """Serialise to ``ENTRY_SCHEMA`` columns plus ``column``, starting a row at each symbol index in ``starts``."""
        bounds = np.append(starts, len(self.symbols))
        run_lengths = np.bincount(self.words, minlength=len(self.symbols))
        entry_bounds = np.searchsorted(self.cells, bounds * self.width)
        symbol_columns = [
            packed(self.symbols, np.int64, bounds),
            packed(run_lengths, np.int32, bounds),
        ]
        value_columns = (
            [packed(self.values, _VALUE_DTYPES[column], entry_bounds)] if column else []
        )
        return [
            *symbol_columns,
            packed(self.states, get_state_dtype(self.width), entry_bounds),
            *value_columns,
        ]

    @cached_property
    def words(self) -> np.ndarray:
        return self.cells // self.width

    @cached_property
    def states(self) -> np.ndarray:
        return self.cells - self.words * self.width

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.symbols)

    def plus(self, other: "Entries") -> "Entries":
        """Return the element-wise sum with ``other``, with symbols sorted."""
        symbols, symbol_idx = unique_with_inverse(
            np.append(self.symbols, other.symbols)
        )
        self_offsets, other_offsets = np.split(
            symbol_idx * self.width, [len(self.symbols)]
        )
        cells = np.append(
            self_offsets[self.words] + self.states,
            other_offsets[other.words] + other.states,
        )
        return _sum_entries(
            symbols, cells, np.append(self.values, other.values), self.width
        )

    def followed_by(self, other: "Entries") -> "Entries":
        """Concatenate with ``other``. The two symbol sets must be disjoint."""
        cells = np.append(self.cells, other.cells + len(self.symbols) * self.width)
        return Entries(
            np.append(self.symbols, other.symbols),
            cells,
            np.append(self.values, other.values),
            self.width,
        )

    def only(self, cells: np.ndarray) -> "Entries":
        """Select one entry for each of the sorted ``cells``, dropping unused symbols."""
        used_words, words = unique_with_inverse(cells // self.width)
        return Entries(
            self.symbols[used_words],
            cells - (used_words[words] - words) * self.width,
            self.at(cells),
            self.width,
        )

    def with_suffixes(self, cells: np.ndarray, contexts: Contexts) -> np.ndarray:
        """Return ``cells`` plus the same symbols' cells in all ancestor states, sorted and deduplicated."""
        levels = [cells]
        states = cells - cells // self.width * self.width
        while len(non_root_idx := np.flatnonzero(states)):
            root_cells = levels[-1][non_root_idx] - states[non_root_idx]
            states = contexts.parents[states[non_root_idx]]
            levels.append(root_cells + states)
        return unique_with_counts(np.concatenate(levels))[0]

    def with_ancestors(self, contexts: Contexts) -> "Entries":
        """Roll up counts from each longest matching state to all of its ancestors (suffixes)."""
        cells = [self.cells]
        values = [self.values]
        states = self.states
        while len(non_root_idx := np.flatnonzero(states)):
            root_cells = cells[-1][non_root_idx] - states[non_root_idx]
            states = contexts.parents[states[non_root_idx]]
            cells.append(root_cells + states)
            values.append(values[-1][non_root_idx])
        return _sum_entries(
            self.symbols, np.concatenate(cells), np.concatenate(values), self.width
        )

    def parent_places(self, contexts: Contexts) -> np.ndarray:
        """Return the index of each entry's parent (same symbol, parent state). Requires rolled-up counts."""
        parent_idx = np.flatnonzero(self.states == ROOT_STATE)[self.words]
        parents = contexts.parents[self.states]
        non_root_idx = np.flatnonzero(parents)
        parent_idx[non_root_idx] = np.searchsorted(
            self.cells, self.words[non_root_idx] * self.width + parents[non_root_idx]
        )
        return parent_idx

    def at(self, cells: np.ndarray) -> np.ndarray:
        """Look up the values at ``cells``, returning 0 for missing entries."""
        if not len(self.cells):
            return np.zeros(len(cells), np.int64)
        entry_idx = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        return self.values[entry_idx] * (self.cells[entry_idx] == cells)


def longer_keys(keys: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    """Return the hash keys of the contexts extended by one preceding symbol."""
    return keys * _KEY_HASH_MULTIPLIER + symbols


def assign_shards(hashes: np.ndarray, n_shards: np.ndarray | int) -> np.ndarray:
    """Range-partition symbols or keys into ``n_shards`` equal ranges, so sorted hashes are also in shard order."""
    return ((hashes >> 32) + 2**31) * n_shards >> 32


def get_state_dtype(n_states: int) -> np.dtype:
    """Return the dtype used to pack the ids of ``n_states`` states."""
    return np.promote_types(np.min_scalar_type(n_states), np.uint16)


def empty_entries(width: int) -> Entries:
    """Return an ``Entries`` with no symbols."""
    empty = np.empty(0, np.int64)
    return Entries(empty, empty, empty, width)


def _hash_words(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each word in ``content``. Short words use a vectorised path, eight bytes at a time."""
    chunks = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=1
    )
    hashes = _splitmix64_finalise(
        _LENGTH_SEEDS.take(sizes, mode="clip")
        ^ chunks[starts] & _BYTE_MASKS.take(sizes, mode="clip")
    )
    active_idx = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[active_idx] = _splitmix64_finalise(
            hashes[active_idx]
            ^ chunks[starts[active_idx] + offset]
            & _BYTE_MASKS.take(sizes[active_idx] - offset, mode="clip")
        )
        active_idx = active_idx[sizes[active_idx] > offset + 8]
    long_words = (
        content[start:stop]
        for start, stop in zip(
            starts[active_idx], starts[active_idx] + sizes[active_idx]
        )
    )
    hashes[active_idx] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return hashes.view(np.int64)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is a bijective mixer with full avalanche."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _sum_entries(
    symbols: np.ndarray, cells: np.ndarray, values: np.ndarray, width: int
) -> Entries:
    cells, order = sort_with_indices(cells)
    (starts, lengths), prefix_sums = runs(cells), np.append(0, np.cumsum(values[order]))
    return Entries(
        symbols,
        cells[starts],
        prefix_sums[starts + lengths] - prefix_sums[starts],
        width,
    )
