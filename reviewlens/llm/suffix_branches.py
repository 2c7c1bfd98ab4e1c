"""Suffix tree states below the broadcast top tree, stored in a table sharded by context.

A branch is a context directly below the top tree plus all longer contexts that have it as a suffix. Each branch is
counted, tested and applied by one task. No branch is a hot key, because frequent contexts belong to the top tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, shiftright

from reviewlens.llm.number_arrays import (
    sort_with_indices,
    unique_with_counts,
    packed,
    unique_with_inverse,
    get_row_offsets,
    expand_run_ids,
    find_run_starts,
    runs,
    unpack_array,
)
from reviewlens.llm.symbol_blocks import (
    END_SYMBOL,
    ENTRY_SCHEMA,
    ROOT_STATE,
    Contexts,
    Entries,
    TokenBlock,
    longer_keys,
    empty_entries,
    assign_shards,
    get_state_dtype,
)
from reviewlens.llm.tasks import (
    Batches,
    Columns,
    iter_bounded_blocks,
    iter_sorted_groups,
)

PATH_SCHEMA = "symbols binary, states binary, codes binary"
BRANCH_SCHEMA = (
    f"keys array<long>, followers binary, places binary, tallies binary, {ENTRY_SCHEMA}"
)

_NO_PASS = -1
_LITERAL_SYMBOL_CODE = ROOT_STATE
_KEY_FILTER_WORDS = 2**20
# A context id and a next-word index are packed into one 64-bit integer.
_INDEX_BITS = 32


@dataclass(frozen=True)
class TopContexts:
    """Frequent contexts, each with its total (``totals``) and distinct (``followers``) next-word counts."""

    contexts: Contexts
    totals: np.ndarray
    followers: np.ndarray
    max_depth: int
    shards: int

    @cached_property
    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self.contexts), np.int64)
        for _ in range(self.max_depth):
            depths[1:] = depths[self.contexts.parents[1:]] + 1
        return depths

    @cached_property
    def path_lengths(self) -> np.ndarray:
        """Path length in words for each state: the next word plus the words preceding the state's context."""
        return self.max_depth + 1 - self.depths

    @cached_property
    def spreads(self) -> np.ndarray:
        """Number of shards for each state's branches, chosen so they fill at most about a quarter of each shard."""
        child_totals = np.bincount(
            self.contexts.parents[1:], self.totals[1:], len(self.contexts)
        )
        return 1 + (
            4
            * self.shards
            * (self.totals - child_totals)
            / max(self.totals[ROOT_STATE], 1)
        ).astype(np.int64)

    def branches_at(
        self, block: TokenBlock, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest matching state, branch key and branch shard for each token at ``positions``."""
        states = block.longest_states(self.contexts, positions)
        keys = longer_keys(
            self.contexts.keys[states],
            block.symbols_at(positions - self.depths[states] - 1),
        )
        shards = states + assign_shards(keys, self.spreads[states])
        return states, keys, shards - shards // self.shards * self.shards

    def known_counts(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return how often each symbol follows its state, or 0 if the combined context is not in the top tree."""
        factors = np.ones(len(self.contexts), np.int64)
        for depth in range(self.max_depth):
            factors = np.where(self.depths > depth, longer_keys(factors, 0), factors)
        indices = self.contexts.index.get_indexer(
            symbols * factors[states] + self.contexts.keys[states]
        )
        return np.append(self.totals, 0).astype(np.int64)[indices]

    def base_chances(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram (root state) probabilities of words with the given ``counts``."""
        return (counts + 0.5) / (
            self.totals[ROOT_STATE] + 0.5 * (self.followers[ROOT_STATE] + 1)
        )

    def chances(self, counts: Entries, smoothing: float) -> np.ndarray:
        """Return the probability of each entry's symbol given its state. ``counts`` must cover every suffix."""
        probs = self.base_chances(counts.values)
        parents = counts.parent_places(self.contexts)
        depths = self.depths[counts.states]
        escapes = smoothing * self.followers
        for depth in range(1, self.max_depth + 1):
            states = counts.states[indices := np.flatnonzero(depths == depth)]
            probs[indices] = (
                counts.values[indices] + escapes[states] * probs[parents[indices]]
            ) / (self.totals + escapes)[states]
        return probs


@dataclass(frozen=True)
class Branches:
    """The contexts in one shard, identified by ``keys``. ``followers`` holds the number of entries per context.

    Each entry is a next word: ``tallies`` holds its count after the context, and ``places`` its index into
    ``in_top``, which stores the word's counts after the context's suffixes in the top tree.
    """

    keys: np.ndarray
    followers: np.ndarray
    places: np.ndarray
    tallies: np.ndarray
    in_top: Entries

    @classmethod
    def read(cls, row: pa.RecordBatch, top_entries: Entries) -> "Branches":
        """Deserialize the contexts from one ``BRANCH_SCHEMA`` row."""
        arrays = (
            unpack_array(row[name], np.int32).astype(np.int64)
            for name in ("followers", "places", "tallies")
        )
        return cls(row["keys"].flatten().to_numpy(), *arrays, top_entries)

    def to_row(self, column: str | None) -> list[pa.Array]:
        """Serialize to the ``BRANCH_SCHEMA`` columns, plus the ``in_top`` counts as ``column`` if given."""
        keys = pa.ListArray.from_arrays([0, len(self.keys)], self.keys)
        arrays = (
            packed(values, np.int32)
            for values in (self.followers, self.places, self.tallies)
        )
        return [keys, *arrays, *self.in_top.to_rows(np.array([0]), column)]

    @cached_property
    def owners(self) -> np.ndarray:
        """The context id of each entry."""
        return expand_run_ids(self.followers)

    @cached_property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.tallies)

    @cached_property
    def stems(self) -> np.ndarray:
        """Each context's longest suffix in the top tree."""
        return self.in_top.states[
            self.places[np.cumsum(self.followers) - self.followers]
        ]

    def only(self, mask: np.ndarray, top: TopContexts) -> "Branches":
        """Return the contexts selected by ``mask``, with only the ``in_top`` entries they need."""
        used_indices, top_indices = unique_with_inverse(
            self.places[entries := np.flatnonzero(mask[self.owners])]
        )
        required_cells = self.in_top.with_suffixes(
            cells := self.in_top.cells[used_indices], top.contexts
        )
        top_indices = np.searchsorted(required_cells, cells)[top_indices]
        top_entries = self.in_top.only(required_cells)
        return Branches(
            self.keys[mask],
            self.followers[mask],
            top_indices,
            self.tallies[entries],
            top_entries,
        )


@dataclass(frozen=True)
class _BranchLevel:
    """Contexts at the same depth below the top tree. ``entries`` is sorted by context, then by next word."""

    keys: np.ndarray
    parents: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    entries: np.ndarray
    places: np.ndarray
    tallies: np.ndarray
    passing: np.ndarray


def build_key_filter(branches: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset of all keys in ``branches``. A false positive only shuffles a token unnecessarily."""
    keys = branches.select(explode("keys").alias("key"))
    word_index = pmod(shiftright("key", 6), lit(_KEY_FILTER_WORDS)).alias("word")
    nonzero_words = (
        keys.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_KEY_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def assign_path_passes(
    block: TokenBlock, top: TopContexts, passes: int, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Assign each token to the pass that processes its branch's shard.

    A token gets ``_NO_PASS`` if its context ends within the top tree, or if its branch is not in the ``wanted``
    bitset (see ``build_key_filter``).
    """
    states, keys, shards = top.branches_at(
        block, positions := np.arange(len(block.codes))
    )
    depths = top.depths[states]
    needs_shuffle = (depths < top.max_depth) & (
        (depths == 0) | (block.symbols_at(positions - depths) != END_SYMBOL)
    )
    if wanted is not None:
        needs_shuffle &= (
            wanted[(keys >> 6) & (_KEY_FILTER_WORDS - 1)] >> (keys & 63) & 1
        ).astype(bool)
    return np.where(
        needs_shuffle,
        (np.arange(top.shards) % passes).astype(np.int8)[shards],
        _NO_PASS,
    )


def build_path_rows(
    block: TokenBlock, positions: np.ndarray, top: TopContexts
) -> Columns:
    """Pack the tokens at the ascending ``positions`` into one row per shard: shard, ``PATH_SCHEMA`` and text indices.

    Frequent words are dictionary-encoded as their state id in the top tree; all others are stored as literal symbols.
    """
    states, _, shards = top.branches_at(block, positions)
    _, order = sort_with_indices(shards * len(top.contexts) + states)
    token_positions = positions[order]
    states = states[order]
    shards = shards[order]
    text_indices = block.texts_at(positions)[order]

    lengths = top.path_lengths[states]
    path_offsets = np.append(0, np.cumsum(lengths))
    source_positions = np.repeat(
        token_positions - top.depths[states] + path_offsets[:-1], lengths
    )
    source_positions -= np.arange(len(source_positions))
    source_positions[path_offsets[:-1]] = token_positions
    word_ids = block.codes_at(source_positions)
    word_states = block.word_states(top.contexts)
    codes = (
        np.where(
            word_states > np.iinfo(np.uint16).max, _LITERAL_SYMBOL_CODE, word_states
        )
        .astype(np.uint16)
        .take(word_ids)
    )
    literal_indices = np.flatnonzero(codes == _LITERAL_SYMBOL_CODE)

    bounds = np.append(find_run_starts(shards), len(token_positions))
    return (
        shards[bounds[:-1]],
        packed(
            block.alphabet.take(word_ids[literal_indices]),
            np.int64,
            np.searchsorted(literal_indices, path_offsets[bounds]),
        ),
        packed(states, get_state_dtype(len(top.contexts)), bounds),
        packed(codes, np.uint16, path_offsets[bounds]),
        packed(text_indices, np.int16, bounds),
    )


def count_branches(
    batches: Batches, top: Broadcast, min_count: int, price: float
) -> Iterator[Columns]:
    """Yield each shard's candidate contexts: shard, ``BRANCH_SCHEMA`` and a mask of those certain to be retained.

    Only lower bounds on the top-tree counts are available here. They overestimate divergence, so no state is lost.
    """
    for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
        top_entries, levels = _count_paths(
            pa.concat_batches(list(shard_batches)), top.value, min_count, price
        )
        confirmed = [
            np.zeros_like(levels[0].passing),
            *(level.passing.copy() for level in levels[1:]),
        ]
        for child_depth, parent_depth in pairwise(reversed(range(len(levels)))):
            confirmed[parent_depth][
                levels[child_depth].parents[confirmed[child_depth]]
            ] = True
        columns = (
            (level.keys, level.followers, level.places, level.tallies, level.passing)
            for level in levels
        )
        *contexts, passing = map(np.concatenate, zip(*columns))
        is_candidate = passing | (confirmed := np.concatenate(confirmed))
        yield [shard], *Branches(*contexts, top_entries).only(
            is_candidate, top.value
        ).to_row(None), packed(confirmed[is_candidate], bool)


def ask_top_counts(batches: Batches, top: Broadcast) -> Iterator[Columns]:
    """Yield each branch shard's requests for top-tree counts: word shard, requesting shard and ``ENTRY_SCHEMA``."""
    for (requesting_shard,), (row,) in iter_sorted_groups(batches, ["shard"]):
        requested = Entries.read(row, None, len(top.value.contexts))
        starts = find_run_starts(
            shards := assign_shards(requested.symbols, top.value.shards)
        )
        yield shards[starts], np.full(
            len(starts), requesting_shard
        ), *requested.to_rows(starts, None)


def tell_top_counts(batches: Batches, top: Broadcast) -> Iterator[Columns]:
    """Look up the counts for each request and yield the requesting shard (``home``), this shard and the counts.

    Within each shard, the next-word count rows must precede the request rows.
    """
    num_states = len(top.value.contexts)
    for _, shard_batches in iter_sorted_groups(batches, ["shard"]):
        counts = empty_entries(num_states)
        for rows in iter_bounded_blocks(shard_batches, "states"):
            if num_count_rows := rows["home"].null_count:
                counts = counts.followed_by(
                    Entries.read(rows[:num_count_rows], "counts", num_states)
                )
            if len(rows := rows[num_count_rows:]):
                requested = Entries.read(rows, None, num_states)
                matched_counts = counts.at(
                    (counts.index.get_indexer(requested.symbols) * num_states)[
                        requested.words
                    ]
                    + requested.states
                )
                bounds = get_row_offsets(rows["states"], get_state_dtype(num_states))
                yield rows["home"], rows["shard"], packed(
                    matched_counts, np.int64, bounds
                )


def prune_branches(batches: Batches, top: Broadcast, price: float) -> Iterator[Columns]:
    """Prune each shard's states by exact divergence, yielding shard, ``BRANCH_SCHEMA``, counts and distinct stems.

    Expects the shard's ``count_branches`` row first, followed by the counts it requested, ordered by source shard.
    """
    for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
        rows = pa.concat_batches(list(shard_batches))
        requested = Entries.read(rows[:1], None, len(top.value.contexts))
        candidates = Branches.read(
            rows[:1],
            replace(requested, values=unpack_array(rows["counts"][1:], np.int64)),
        )
        parent_counts = candidates.in_top.values[candidates.places]
        parent_totals = top.value.totals[candidates.stems]
        divergences = _weighted_kl_divergences(
            candidates.owners,
            candidates.tallies,
            parent_counts,
            candidates.totals,
            parent_totals,
        )
        retained = candidates.only(
            unpack_array(rows["settled"][:1], bool)
            | (divergences > price * candidates.followers),
            top.value,
        )
        if len(retained.keys):
            yield [shard], *retained.to_row("counts"), [np.unique(retained.stems)]


class BranchShard:
    """The retained states of one shard, indexed for scoring paths."""

    def __init__(self, row: pa.RecordBatch, top: TopContexts, smoothing: float):
        branches = Branches.read(row, Entries.read(row, "counts", len(top.contexts)))
        self._top = top
        self._keys = pd.Index(branches.keys)
        word_ids = branches.in_top.words[branches.places]
        self._words = branches.in_top.index
        self._entries = branches.owners << _INDEX_BITS | word_ids
        self._totals = branches.totals
        self._escapes = smoothing * branches.followers
        self._weights = (
            branches.tallies / top.chances(branches.in_top, smoothing)[branches.places]
        )

    def gains(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return each path's log10 ratio of next-word probabilities: longest retained suffix over top-tree state."""
        top = self._top
        states, path_offsets, symbols = _read_paths(rows, top)
        word_ids = self._words.get_indexer(symbols[path_offsets])
        ratios = np.ones(len(states))
        active_paths = np.arange(len(states))
        keys = top.contexts.keys[states]
        for step in range(1, top.max_depth + 1):
            keys = longer_keys(keys, symbols[path_offsets[active_paths] + step])
            hits = np.flatnonzero((context_ids := self._keys.get_indexer(keys)) >= 0)
            active_paths = active_paths[hits]
            keys = keys[hits]
            context_ids = context_ids[hits]
            weights = self._weights_of(
                context_ids << _INDEX_BITS | word_ids[active_paths]
            )
            escapes = self._escapes[context_ids]
            ratios[active_paths] = (weights + escapes * ratios[active_paths]) / (
                self._totals[context_ids] + escapes
            )
            extendable = np.flatnonzero(
                top.path_lengths[states[active_paths]] > step + 1
            )
            active_paths = active_paths[extendable]
            keys = keys[extendable]
        return np.log10(ratios)

    def _weights_of(self, entries: np.ndarray) -> np.ndarray:
        """Look up the weights of ``entries``, returning 0 for those missing from this shard."""
        (entries, order), weights = sort_with_indices(entries), np.empty(len(entries))
        indices = np.minimum(
            np.searchsorted(self._entries, entries), len(self._entries) - 1
        )
        weights[order] = self._weights[indices] * (self._entries[indices] == entries)
        return weights


def _read_paths(
    rows: pa.RecordBatch, top: TopContexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode path rows into each token's top-tree state, its path offset and the symbols of all paths."""
    states = unpack_array(rows["states"], get_state_dtype(len(top.contexts))).astype(
        np.int64
    )
    codes = unpack_array(rows["codes"], np.uint16)
    symbols = top.contexts.keys[codes]
    lengths = top.path_lengths[states]
    symbols[np.flatnonzero(codes == _LITERAL_SYMBOL_CODE)] = unpack_array(
        rows["symbols"], np.int64
    )
    return states, np.cumsum(lengths) - lengths, symbols


def _count_lower_bounds(
    states: np.ndarray, symbols: np.ndarray, top: TopContexts
) -> tuple[Entries, np.ndarray]:
    """Return lower bounds on how often ``symbols`` follow their ``states``, and each token's index into the bounds."""
    symbols, word_ids = unique_with_inverse(symbols)
    cells, indices = unique_with_inverse(word_ids * len(top.contexts) + states)
    observed = Entries(symbols, cells, np.bincount(indices), len(top.contexts))
    return (
        replace(
            observed,
            values=np.maximum(
                observed.values,
                top.known_counts(observed.states, symbols[observed.words]),
            ),
        ),
        indices,
    )


def _count_paths(
    rows: pa.RecordBatch, top: TopContexts, min_count: int, price: float
) -> tuple[Entries, list[_BranchLevel]]:
    """Count and test the contexts below the top tree that occur at least ``min_count`` times, shortest first.

    A context's count times its next-word entropy is an upper bound on the divergence of any longer context ending
    in it. If that bound is at most ``price``, none of them can pass, so they are pruned without being counted.
    """
    states, path_offsets, symbols = _read_paths(rows, top)
    top_entries, token_top_indices = _count_lower_bounds(
        states, symbols[path_offsets], top
    )
    active_paths = np.arange(len(states))
    keys = top.contexts.keys
    context_ids = states
    levels = []
    for step in range(1, top.max_depth + 1):
        keys, order = sort_with_indices(
            longer_keys(keys[context_ids], symbols[path_offsets[active_paths] + step])
        )
        starts, totals = runs(keys)
        is_frequent = totals >= min_count
        representatives = order[starts[is_frequent]]
        keys = keys[starts[is_frequent]]
        parents = context_ids[representatives]
        representatives = active_paths[representatives]
        active_paths = active_paths[order[np.repeat(is_frequent, totals)]]
        totals = totals[is_frequent]
        context_ids = expand_run_ids(totals)

        entries, counts = unique_with_counts(
            context_ids << _INDEX_BITS | token_top_indices[active_paths]
        )
        entry_context_ids = entries >> _INDEX_BITS
        top_indices = entries & ~(-1 << _INDEX_BITS)
        if levels:
            parent_level = levels[-1]
            parent_counts = parent_level.tallies[
                np.searchsorted(
                    parent_level.entries,
                    parents[entry_context_ids] << _INDEX_BITS | top_indices,
                )
            ]
            parent_totals = parent_level.totals[parents]
        else:
            parent_counts = top_entries.values[top_indices]
            parent_totals = top.totals[parents]
        distinct_counts = np.bincount(entry_context_ids)
        passing = (
            _weighted_kl_divergences(
                entry_context_ids, counts, parent_counts, totals, parent_totals
            )
            > price * distinct_counts
        )
        levels.append(
            _BranchLevel(
                keys,
                parents,
                totals,
                distinct_counts,
                entries,
                top_indices,
                counts,
                passing,
            )
        )

        has_more_context = (top.path_lengths[states[representatives]] > step + 1) & (
            symbols[path_offsets[representatives] + step] != END_SYMBOL
        )
        entropies = totals * np.log(totals) - np.bincount(
            entry_context_ids, counts * np.log(counts)
        )
        extendable = np.flatnonzero(
            (has_more_context & (entropies > price))[context_ids]
        )
        active_paths = active_paths[extendable]
        context_ids = context_ids[extendable]
    return top_entries, levels


def _weighted_kl_divergences(
    context_ids: np.ndarray,
    counts: np.ndarray,
    parent_counts: np.ndarray,
    totals: np.ndarray,
    parent_totals: np.ndarray,
) -> np.ndarray:
    """Return each context's Kullback-Leibler divergence from its parent, weighted by the context's count."""
    return np.bincount(
        context_ids, counts * np.log(counts / parent_counts)
    ) - totals * np.log(totals / parent_totals)
