"""Find near-duplicate vectors using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

Identical vectors are first deduplicated into one weighted vector. Each hash table then buckets the vectors by the
signs of their hyperplane projections. Oversized buckets are split into blocks, and each pair of blocks forms a tile
that can be verified independently. A tile emits one row per linked vector rather than one per pair.

Tiles are built in two passes. The first uses only 24-byte sketches to find which vectors have a candidate match in
which table. The second shuffles full vectors for those candidates only, to compute exact cosine similarities.

A large cluster of near duplicates would still produce a quadratic number of tiles. However, all vectors within half
the threshold angle of a centre are guaranteed to link, so links within such a clique are counted without comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewlens.defaults import SEED
from reviewlens.functions.numeric import total
from reviewlens.llm.components import with_component_ids, with_roots
from reviewlens.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from reviewlens.operators.sampling import sample_exactly
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import get_shuffle_parallelism, materialize_to_parquet

MIN_COSINE = 0.93
RECALL = 0.999
BLOCK_VECTORS = 512

_MIN_SIGNATURE_BITS = 8
_TARGET_BUCKET_SIZE = 128
_SKETCH_BITS = 192
# Fraction of the false-negative budget (1 - recall) allocated to the sketches. The rest goes to the hash tables.
_SKETCH_MISS_FRACTION = 0.01
# Number of vectors sampled to find clique centres. Missing a clique increases runtime but loses no links.
_CENTRE_SAMPLE_SIZE = 2048
_NO_CLIQUE = -1
_ROUNDING_TOLERANCE = 1e-9
_BUCKET_KEYS = ("scope", "table", "signature")
_TILE_KEYS = (*_BUCKET_KEYS, "low_block", "high_block")
_CANDIDATE_SCHEMA = "node long, clique long, table int, signature long"


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane LSH with ``tables`` independent hash tables of ``bits`` sign bits each.

    A vector's leading sign bits also serve as its sketch. Two vectors form a candidate pair if the Hamming distance
    between their sketches is at most ``sketch_distance``.
    """

    tables: int
    bits: int
    sketch_distance: int
    seed: int = SEED

    @classmethod
    def for_recall(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = SEED
    ) -> "SignHash":
        """Choose bits to keep random collisions per vector constant, and tables and distance to reach ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
        bits = max(_MIN_SIGNATURE_BITS, (n_vectors // _TARGET_BUCKET_SIZE).bit_length())
        flip_prob = math.acos(min_cosine) / math.pi
        sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
        tables = math.ceil(
            math.log(1 - recall - sketch_miss_rate)
            / math.log1p(-((1 - flip_prob) ** bits))
        )
        distance_probs = (
            math.comb(_SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (_SKETCH_BITS - distance)
            for distance in range(_SKETCH_BITS)
        )
        return cls(
            tables,
            bits,
            sum(1 - cdf > sketch_miss_rate for cdf in accumulate(distance_probs)),
            seed,
        )

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits, with one row per vector and one column per hyperplane."""
        return (
            vectors
            @ _generate_hyperplanes(
                self.seed, vectors.shape[1], max(self.tables * self.bits, _SKETCH_BITS)
            )
            > 0
        )

    def signatures_of_sides(self, signs: np.ndarray) -> np.ndarray:
        """Return one signature column per table fully covered by ``signs``, which may be just a sketch."""
        tables = min(self.tables, signs.shape[1] // self.bits)
        signs_by_table = signs[:, : tables * self.bits].reshape(
            len(signs), tables, self.bits
        )
        return (signs_by_table > 0) @ (1 << np.arange(self.bits))

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signatures, with one row per vector and one column per table."""
        return self.signatures_of_sides(self.sides(vectors))


@dataclass(frozen=True)
class _Cliques:
    """Clique centres with their scopes, and the minimum cosine to a centre that guarantees all its members link."""

    centres: list[tuple[str, np.ndarray]]
    min_cosine: float

    @classmethod
    def find(
        cls, distinct_vectors: DataFrame, link_cosine: float, min_share: float
    ) -> "_Cliques":
        """Find the centres of cliques that contain roughly ``min_share`` of the vectors or more."""
        min_cosine = math.sqrt((1 + link_cosine) / 2) + _ROUNDING_TOLERANCE
        centres = []
        sample = (
            sample_exactly(distinct_vectors, _CENTRE_SAMPLE_SIZE, key="content")
            .toArrow()
            .sort_by("content")
            .sort_by("scope")
        )
        for (scope,), scope_batches in iter_sorted_groups(
            sample.to_batches(), ["scope"]
        ):
            vectors = _normalise_vectors(
                pa.concat_batches(list(scope_batches))["embedding"]
            )
            adjacency = vectors @ vectors.T >= min_cosine
            while (
                members := adjacency[adjacency.sum(axis=1).argmax()].copy()
            ).sum() > max(2, min_share * len(sample)):
                centre = vectors[members].sum(axis=0)
                centres.append((scope, centre / np.linalg.norm(centre)))
                adjacency[:, members] = False
        return cls(centres, min_cosine)

    def assign(self, scopes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first matching clique for each vector. Expects unit vectors of equal dimension."""
        clique_ids = np.full(len(vectors), _NO_CLIQUE)
        for clique_id, (scope, centre) in enumerate(self.centres):
            if len(
                unassigned := np.flatnonzero(
                    (clique_ids == _NO_CLIQUE) & (scopes == scope)
                )
            ):
                clique_ids[
                    unassigned[vectors[unassigned] @ centre >= self.min_cosine]
                ] = clique_id
        return clique_ids


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    within: str | None = "label",
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings`` ``(vec_id, embedding)``.

    Rows are compared if they have the same vector dimension and the same non-null ``within`` value. Pairs below
    ``min_cosine`` are never linked. Pairs at the threshold are found with probability ``recall``, and more similar
    pairs with higher probability. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if it equals the row's own id.

    Null, empty, zero and non-finite vectors have no links. Duplicate rows are preserved and count as links of each
    other. A null id is never chosen as a component id, and is kept only if its component has no non-null id. Other
    columns are ignored, and empty input returns an empty result.
    """
    vector = col("embedding")
    label = col(within).cast("string") if within else lit("")
    scope = when(
        _is_finite_nonzero(vector),
        concat(F.size(vector).cast("string"), lit(":"), label),
    )
    keyed_vectors = embeddings.select(
        "vec_id", vector, scope.alias("scope")
    ).withColumn("content", _content_key())
    distinct_vectors = materialize_to_parquet(
        keyed_vectors.filter(col("scope").isNotNull())
        .groupBy("content", "scope")
        .agg(
            first(vector).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    n_vectors, max_scope_size = (
        distinct_vectors.groupBy("scope")
        .count()
        .agg(total("count"), F.max("count"))
        .first()
    )
    hashing = SignHash.for_recall(max_scope_size or 0, min_cosine, recall, seed)
    cliques = _Cliques.find(
        distinct_vectors, min_cosine, block_vectors / max(n_vectors, 1)
    )
    edges = _build_similarity_edges(
        distinct_vectors.select("node", "copies", "scope", "embedding"),
        hashing,
        cliques,
        min_cosine,
        block_vectors,
    )

    link_counts = distinct_vectors.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_roots = with_roots(
        link_counts.select("node", "content", "first_id", n_links.alias("n_links")),
        edges,
    )
    components = with_component_ids(node_roots, "first_id").select(
        "content", "n_links", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return join_with_skew_handling(
        materialize_to_parquet(keyed_vectors.select("vec_id", "content")),
        components,
        "content",
        unique_lookup=True,
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_similarity_edges(
    nodes: DataFrame,
    hashing: SignHash,
    cliques: _Cliques,
    min_cosine: float,
    block_vectors: int,
) -> DataFrame:
    """Return ``(node, other, links)`` edges connecting all linked vectors; ``links`` sums to each node's link count."""
    schema = "node long, copies long, scope string, clique long, signatures array<long>, sketch binary"
    hashed_nodes = materialize_to_parquet(
        map_batches(
            nodes,
            partial(_compute_signatures, hashing=hashing, cliques=cliques),
            schema,
        )
    )
    exploded_signatures = posexplode("signatures").alias("table", "signature")
    sketches = hashed_nodes.select(
        "clique", "scope", "sketch", exploded_signatures, "node"
    )
    sketch_matches = map_batches(
        _tiles(sketches, block_vectors),
        partial(_screen_tiles, hashing=hashing),
        _CANDIDATE_SCHEMA,
    )
    buckets = sketch_matches.groupBy("node", "clique").agg(
        collect_set(struct("table", "signature")).alias("buckets")
    )
    candidates = (
        materialize_to_parquet(nodes.join(materialize_to_parquet(buckets), "node"))
        .select("*", inline("buckets"))
        .drop("buckets")
    )
    verify = partial(_verify_tiles, hashing=hashing, min_cosine=min_cosine)
    verified_edges = map_batches(
        _tiles(candidates, block_vectors), verify, "node long, other long, links long"
    )
    return materialize_to_parquet(
        verified_edges.union(_build_clique_edges(hashed_nodes))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _content_key() -> Column:
    """Build a deduplication key from a 128-bit vector hash and the scope. The key is null if the scope is null."""
    hash_parts = [
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in range(2)
    ]
    return concat(*hash_parts, "scope")


@lru_cache(maxsize=8)
def _generate_hyperplanes(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, count)
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return vectors of equal dimension as L2-normalised rows, rescaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_signatures(
    batches: Batches, hashing: SignHash, cliques: _Cliques
) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            group = batch.filter(pc.equal(lengths, length))
            vectors = _normalise_vectors(group["embedding"])
            scopes = group["scope"].to_numpy(zero_copy_only=False)
            signs = hashing.sides(vectors)
            signatures = list(hashing.signatures_of_sides(signs))
            sketches = list(map(bytes, np.packbits(signs[:, :_SKETCH_BITS], axis=1)))
            yield group["node"], group["copies"], group["scope"], cliques.assign(
                scopes, vectors
            ), signatures, sketches


def _build_clique_edges(hashed_nodes: DataFrame) -> DataFrame:
    """Return ``(node, other, links)`` edges within cliques. The sample size bounds the number of cliques broadcast."""
    members = hashed_nodes.filter(col("clique") != _NO_CLIQUE)
    clique_sizes = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(clique_sizes), "clique").select(
        "node", "other", col("size") - col("copies")
    )


def _tiles(members: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate bucket ``members`` to their tiles, partitioned and sorted so that each tile's rows are contiguous.

    In an oversized bucket, each clique gets its own range of blocks and is paired only with blocks outside that range.
    """
    join_key = xxhash64(*_BUCKET_KEYS, "clique").alias("part")
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    n_blocks = ceil(col("count") / block_vectors)
    block_columns = {
        "own_blocks": n_blocks,
        "run_end": F.sum(n_blocks).over(bucket_window.orderBy("clique")),
        "blocks": F.sum(n_blocks).over(bucket_window),
        "partners": F.sum(n_blocks).over(bucket_window)
        - when(col("clique") != _NO_CLIQUE, n_blocks).otherwise(0),
    }
    member_counts = members.groupBy(*_BUCKET_KEYS, "clique").count()
    oversized_buckets = member_counts.withColumns(
        {**block_columns, "size": F.sum("count").over(bucket_window)}
    ).filter(col("size") > block_vectors)
    return (
        join_with_skew_handling(
            members.select("*", join_key),
            materialize_to_parquet(oversized_buckets.select(join_key, *block_columns)),
            "part",
            unique_lookup=True,
        )
        .fillna(1, list(block_columns))
        .filter(col("partners") > 0)
        .withColumn("block", col("run_end") - 1 - pmod(xxhash64("node"), "own_blocks"))
        .withColumn(
            "partner",
            explode(sequence("run_end", col("run_end") + col("partners") - 1)),
        )
        .withColumn("partner", col("partner") % col("blocks"))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select("low_block", "high_block", "block", *members.columns)
        .repartition(get_shuffle_parallelism(members.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile, skipping tiles with no pairs to compare."""
    for (*_, low_block, high_block), tile_batches in iter_sorted_groups(
        batches, _TILE_KEYS
    ):
        tile = pa.concat_batches(list(tile_batches))
        if len(tile) > 1 and (
            low_block == high_block or tile["block"][0] != tile["block"][-1]
        ):
            yield tile


def _find_new_pairs(
    tile: pa.RecordBatch,
    vectors: np.ndarray,
    min_dot_product: float,
    sign: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs whose ``vectors`` have a dot product of at least ``min_dot_product``.

    To avoid double counting, pairs are excluded if they share a clique or if their signatures (computed by ``sign``)
    collide in an earlier table.
    """
    blocks = tile["block"].to_numpy()
    if split := np.searchsorted(blocks, blocks[-1]):
        left, right = np.nonzero(vectors[:split] @ vectors[split:].T >= min_dot_product)
        right = right + split
    else:
        left, right = np.nonzero(vectors @ vectors.T >= min_dot_product)
    cliques = tile["clique"].to_numpy()
    is_new = (left < right) & (
        (cliques[left] != cliques[right]) | (cliques[left] == _NO_CLIQUE)
    )
    left, right = left[is_new], right[is_new]
    if len(left):
        for signatures in sign(vectors).T[: tile["table"][0].as_py()]:
            is_new = signatures[left] != signatures[right]
            left, right = left[is_new], right[is_new]
    return left, right


def _screen_tiles(batches: Batches, hashing: SignHash) -> Iterator[Columns]:
    """Compare sketches within each tile and yield ``_CANDIDATE_SCHEMA`` columns for vectors with a candidate match."""
    for tile in _iter_tiles(batches):
        bits = np.unpackbits(
            np.frombuffer(
                b"".join(tile["sketch"].to_numpy(zero_copy_only=False)), np.uint8
            )
        )
        signs = 2 * bits.reshape(len(tile), _SKETCH_BITS).astype(np.float32) - 1
        left, right = _find_new_pairs(
            tile,
            signs,
            _SKETCH_BITS - 2 * hashing.sketch_distance,
            hashing.signatures_of_sides,
        )
        if len(left):
            yield tile.select(["node", "clique", "table", "signature"]).take(
                np.union1d(left, right)
            ).columns


def _verify_tiles(
    batches: Batches, hashing: SignHash, min_cosine: float
) -> Iterator[Columns]:
    """Yield the node, tile-local component root and link count of each linked vector in each tile."""
    for tile in _iter_tiles(batches):
        left, right = _find_new_pairs(
            tile, _normalise_vectors(tile["embedding"]), min_cosine, hashing.signatures
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        if len(linked := np.flatnonzero(link_counts)):
            yield nodes[linked], nodes[
                _find_local_roots(left, right, len(tile))[linked]
            ], link_counts[linked].astype(np.int64)


def _find_local_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Map each index below ``size`` to the smallest index in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
