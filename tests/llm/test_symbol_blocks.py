"""Words map one-to-one to symbols, and numeric arrays are packed and sorted without losing values or ordering."""

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm.number_arrays import (
    sort_with_indices,
    packed,
    unique_with_inverse,
    get_row_offsets,
    unpack_array,
)
from reviewlens.llm.symbol_blocks import END_SYMBOL, Entries, TokenBlock
from tests.llm.corpus import split_lowercase_words


def test_words_map_one_to_one_to_symbols():
    # Synthetic data: words that differ only in one byte or in length, plus unusual whitespace.
    similar_words = [
        f"{'a' * pos}{char}{'a' * (size - pos)}"
        for size in range(42)
        for pos in range(size + 1)
        for char in "ab\0é"
    ]
    high_cardinality_text = " ".join(map(str, range(70_000)))
    texts = [
        "",
        " ".join(similar_words),
        " \t",
        "\n".join(similar_words[::-1]).upper(),
        "\ra\vb\fc\x1cd\x08e\x0ef\xa0g ",
        high_cardinality_text,
        "a",
        "",
    ]
    row = TokenBlock.split(pa.array(["left out", *texts])[1:]).to_row()
    block = TokenBlock.read(
        pa.record_batch(row, names=["alphabet", "codes", "lengths"])
    )
    tokens = [token for text in texts for token in [*split_lowercase_words(text), ""]]
    pairs = set(zip(tokens, block.alphabet[block.codes], strict=True))
    assert len(pairs) == len(set(tokens)) == len(block.alphabet)
    assert ("", END_SYMBOL) in pairs
    assert block.lengths.tolist() == [
        len(split_lowercase_words(text)) + 1 for text in texts
    ]


@pytest.mark.parametrize(
    "bases", [[], [0], [-5, 2**40], [-(2**63), -3, 2**62, 2**63 - 8]]
)
def test_sort_and_unique_distinguish_values_differing_only_in_low_bits(bases):
    values = np.array(
        [base + offset for offset in (5, 0, 7, 5, 1, 0) for base in bases], np.int64
    )
    sorted_values, sort_indices = sort_with_indices(values)
    assert sorted_values.tolist() == values[sort_indices].tolist() == sorted(values)
    unique_values, inverse_indices = unique_with_inverse(values)
    assert unique_values.tolist() == sorted(set(values))
    assert unique_values[inverse_indices].tolist() == values.tolist()


def test_unpacking_respects_slice_bounds():
    rows = packed(np.arange(7), np.int32, [0, 2, 2, 5, 7])[1:3]
    assert unpack_array(rows, np.int32).tolist() == [2, 3, 4]
    assert get_row_offsets(rows, np.int32).tolist() == [0, 0, 3]


@pytest.mark.parametrize("width", [2, 2**16 - 1, 2**16 + 1])
def test_entries_round_trip_preserves_large_states_and_counts(width):
    entries = Entries(
        np.array([-9, 4]),
        np.array([0, width - 1, 2 * width - 1]),
        np.array([2**40, 1, 2]),
        width,
    )
    batch = pa.record_batch(
        entries.to_rows(np.arange(2), "counts"),
        names=["symbols", "runs", "states", "counts"],
    )
    restored = Entries.read(batch, "counts", width)
    assert (restored.cells.tolist(), restored.values.tolist()) == (
        entries.cells.tolist(),
        entries.values.tolist(),
    )
