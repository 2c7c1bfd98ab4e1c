"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant halfway between them. Each distinct fingerprint
therefore emits its variants within half the radius, and a shuffle groups equal variants. The resulting candidate
pairs are deduplicated, verified and merged into connected components. There are no false negatives.
"""

from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reviewlens.llm.components import with_component_ids, with_roots
from reviewlens.llm.tasks import Columns, map_texts
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import get_shuffle_parallelism, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS = 64
_MAX_RADIUS = 6
_VARIANTS_PER_TASK = 2_000_000


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` words in a UTF-8 text.

    Lowercases A-Z and splits on ASCII whitespace. A shorter text with at least one word forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the strict bitwise majority of the shingle hashes as a signed 64-bit integer, or 0 for blank text."""
    hashes = hash_shingles(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(node, other)`` edges that connect all distinct ``node`` fingerprints within ``max_distance``.

    For an odd distance ``2h + 1`` the Hamming ball has radius ``h + 1``, but its outermost shell only needs to
    clear bits, since one of the two fingerprints has ``h + 1`` of the differing bits set. A fingerprint within
    ``h`` flips of a variant matches all others sharing it, so they are linked to one such hub instead of pairwise.
    Variants cannot become hot keys, because only the distinct fingerprints within one ball can share a variant.
    """
    if not 0 <= max_distance <= _MAX_RADIUS:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_RADIUS}, not {max_distance}"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    node, flip_mask = col("node"), col("flips")
    is_inner = bit_count(flip_mask) <= inner_radius
    variant = node.bitwiseXOR(flip_mask)
    typical_ball_size = sum(comb(_BITS, bits) for bits in range(inner_radius + 1)) + (
        outer_radius - inner_radius
    ) * comb(_BITS // 2, outer_radius)
    num_partitions = max(
        get_shuffle_parallelism(fingerprints.sparkSession),
        fingerprints.count() * typical_ball_size // _VARIANTS_PER_TASK,
    )
    collisions = (
        fingerprints.select(node)
        .repartition(num_partitions, node)
        .select(node, explode(_bit_flip_masks(outer_radius)).alias("flips"))
        .filter(is_inner | (node.bitwiseAND(flip_mask) == flip_mask))
        # Shuffle the fingerprint and flip mask, which compress far better than the variant itself.
        .repartition(num_partitions, variant)
        .select(
            node,
            F.min(when(is_inner, node))
            .over(Window.partitionBy(variant))
            .alias("other"),
        )
    )
    candidate_pairs = collisions.filter(node != col("other")).distinct()
    return candidate_pairs.filter(
        bit_count(node.bitwiseXOR(col("other"))) <= max_distance
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row in ``documents``.

    ``component_id`` is the smallest id reachable through fingerprints within ``max_distance`` bits. Null and blank
    texts get fingerprint 0 and are matched normally; long texts are not truncated. Duplicate rows are preserved.
    Rows with a null id are linked but never supply the component id, so a group of only such rows has a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = _compute_fingerprints(documents, col("doc_id"), shingle_words)
    groups = with_component_ids(
        _cluster_fingerprints(fingerprints, max_distance), "first_member"
    ).select("node", "component_id")
    members = join_with_skew_handling(fingerprints, groups, "node", unique_lookup=True)
    return members.select(
        col("member").alias("doc_id"), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns regardless of their names.

    Keeps the row with the smallest ``doc_id``, ordering nulls last. Ties and duplicate rows are resolved by row
    content, so the result does not depend on input order.
    """
    key = concat_ws(":", "doc_id", xxhash64("text")).alias("key")
    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), "doc_id", key)
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, sort_key, shingle_words), max_distance
    )
    canonical_keys = clusters.groupBy("root").agg(
        F.min("first_member")["key"].alias("key")
    )
    rows = documents.select(key, struct("*").alias("row"))
    deduplicated = rows.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    return deduplicated.join(canonical_keys.hint("shuffle_hash"), "key").select("row.*")


def _fingerprint_block(texts: pa.Array, shingle_words: int) -> Columns:
    return [
        [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    ]


def _compute_fingerprints(
    documents: DataFrame, member: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    compute = partial(_fingerprint_block, shingle_words=shingle_words)
    return materialize_to_parquet(
        map_texts(documents, [member.alias("member")], "text", compute, "node long")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, first_member, root)`` per distinct fingerprint, combining duplicates before the shuffle."""
    nodes = materialize_to_parquet(
        fingerprints.groupBy("node").agg(F.min("member").alias("first_member"))
    )
    return with_roots(nodes, build_fingerprint_edges(nodes, max_distance))


def _bit_flip_masks(radius: int) -> Column:
    """Return all 64-bit masks with at most ``radius`` bits set as a single constant array."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    return split(lit(",".join(map(str, masks))), ",").cast("array<long>")
