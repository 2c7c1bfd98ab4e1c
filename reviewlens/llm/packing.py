"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

``split_into_pieces`` tokenizes documents and splits only those longer than a sequence. ``pack_pieces`` partitions
the pieces into lanes and streams each lane through one online packer. ``assemble_sequences`` concatenates the ids.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reviewlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_sorted_groups,
)
from reviewlens.llm.tokenizer_files import TOKEN_IDS_TYPE, WordTokenizer, byte_alphabet
from reviewlens.runtime import get_shuffle_parallelism, materialize_to_parquet

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
MAX_OPEN_BINS = 4096

_WAVES_PER_LANE = 4
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Much longer runs of whitespace cause a stack overflow in tiktoken's regex engine.
_MAX_FAST_PATH_WORD_LENGTH = 10_000


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin whenever more than ``open_bins`` are open.

    Free space is tracked in a bitmask: bit ``n`` is set while an open bin has exactly ``n`` tokens free. The best
    fit is the lowest set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self._rooms = self._open = self._opened = 0
        self._bins_by_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._open > self.open_bins:
            self._take(_lowest_set_bit(self._rooms))
        return bin_id, self.capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_room[free_space].append(bin_id)
        self._rooms |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return bins.pop()


class RankTokenizer(WordTokenizer):
    """Tokenizer for a ``tokenizers`` file that uses the much faster ``tiktoken`` when the ids are sure to match.

    This holds for a plain byte-level BPE whose ids increase in merge order and whose tokens all encode to themselves.
    Words with added tokens, or with characters whose class may vary by Unicode version, fall back to ``tokenizers``.
    """

    # The split pattern of the byte-level pre-tokenizer.
    PATTERN = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )

    def __init__(self, path: str | Path):
        super().__init__(path)
        self.by_rank = None
        if ranks := self._equivalent_ranks():
            self.by_rank = tiktoken.Encoding(
                str(path),
                pat_str=self.PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(map(self._word_ids, words), TOKEN_IDS_TYPE, size=len(words))

    def _word_ids(self, word: str) -> list[int]:
        is_plain = (
            len(word) <= _MAX_FAST_PATH_WORD_LENGTH and word.lstrip().isprintable()
        )
        if self.by_rank and is_plain and not self.added_pattern.search(word):
            return self.by_rank.encode_ordinary(word)
        return self.library_ids(word)

    def _equivalent_ranks(self) -> dict[bytes, int] | None:
        config = json.loads(self.library.to_str())
        alphabet = byte_alphabet()
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        split_settings = [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        if (
            config["normalizer"]
            or split_settings != ["ByteLevel", True, False]
            or model["type"] != "BPE"
        ):
            return None
        vocabulary = model["vocab"]
        tokenize = self.library.model.tokenize
        if any(
            [token.id for token in tokenize(text)] != [token_id]
            for text, token_id in vocabulary.items()
        ):
            return None
        merged_ids = [vocabulary[left + right] for left, right in model["merges"]]
        if merged_ids != sorted(set(merged_ids)) or set("".join(vocabulary)) != set(
            alphabet
        ):
            return None
        return {
            bytes(map(alphabet.get, text)): token_id
            for text, token_id in vocabulary.items()
        }


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result only if it exceeds ``sequence_tokens``.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` encoded as little-endian uint32. The first piece
    holds the remainder. A null or empty text yields only ``end_id``. ``doc_id`` is passed through, so it may be
    null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        RankTokenizer(tokenizer_path)
    )

    def tokenize_and_split(texts: pa.Array) -> Columns:
        ids_with_eos = (
            np.append(ids.values.to_numpy(), end_id).astype(_TOKEN_ID_DTYPE)
            for ids in tokenizer.value.encode(texts)
        )
        return [[_split_token_ids(ids, sequence_tokens) for ids in ids_with_eos]]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return map_texts(documents, ["doc_id"], "text", tokenize_and_split, schema).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that the pieces of a sequence are contiguous.

    Pieces are hashed to lanes by row position rather than content, so duplicates cannot cause skew. Each lane is
    processed in waves of about ``2 * open_bins`` pieces, by descending ``length``, so short pieces can fill bins
    that are still open. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    rows = materialize_to_parquet(
        pieces.select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("place"),
        )
    )
    num_waves = max(math.ceil(rows.count() / (2 * open_bins)), 1)
    num_lanes = math.ceil(num_waves / _WAVES_PER_LANE)
    wave_id = pmod(xxhash64("place"), lit(num_waves))
    sorted_rows = (
        rows.withColumn("lane", wave_id % num_lanes)
        .repartition(get_shuffle_parallelism(pieces.sparkSession), "lane")
        .sortWithinPartitions("lane", wave_id, desc("length"), "place")
    )
    pack = partial(
        _pack_lanes, lanes=num_lanes, capacity=sequence_tokens, open_bins=open_bins
    )
    packed = map_batches(
        sorted_rows,
        pack,
        rows.select("row").schema.add("sequence_id", "long").add("offset", "long"),
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return packed.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, length, ids, offsets)`` per sequence; ``offsets`` gives the attention mask boundaries."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    aggregations = (
        F.sum("length").alias("length"),
        ids.alias("ids"),
        pieces["offset"].alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(*aggregations)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_token_ids(
    ids: np.ndarray, max_length: int
) -> list[tuple[int, int, int, bytes]]:
    stops = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
    spans = enumerate(zip([0, *stops], stops))
    return [
        (piece, start, stop - start, ids[start:stop].tobytes())
        for piece, (start, stop) in spans
    ]


def _pack_lanes(
    batches: Batches, lanes: int, capacity: int, open_bins: int
) -> Iterator[Columns]:
    for (lane,), lane_batches in iter_sorted_groups(batches, ["lane"]):
        packer = BestFitPacker(capacity, open_bins)
        for batch in lane_batches:
            bin_ids, offsets = zip(*map(packer.place, batch["length"].to_pylist()))
            yield batch["row"], np.array(bin_ids) * lanes + lane, offsets
