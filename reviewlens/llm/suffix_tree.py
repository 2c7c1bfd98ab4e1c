"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A recurring context is retained if its next-word distribution diverges from its parent's, so the tree grows with the
corpus. Only the structure of the top tree (the most frequent contexts) is broadcast. Its next-word counts stay in a
table sharded by next word, so one task has a word's counts for all suffixes of a context. Tokens are shuffled to their
shard as packed arrays, and hot shards are salted. All rarer states (the branches) are sharded by context (see
``suffix_branches``) and add their log-probability gain to the score from the top tree.

Tokens with their contexts take many times more space than the raw text, so a large corpus is processed in multiple
passes. Each pass handles a subset of the shards and cleans up its shuffle files before the next begins. The texts are
tokenized only once, into a temporary table of blocks that records each token's pass.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, pmod, sequence

from reviewlens.functions.numeric import integer_divide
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
from reviewlens.llm.suffix_branches import (
    BRANCH_SCHEMA,
    PATH_SCHEMA,
    BranchShard,
    TopContexts,
    ask_top_counts,
    count_branches,
    build_key_filter,
    build_path_rows,
    assign_path_passes,
    prune_branches,
    tell_top_counts,
)
from reviewlens.llm.symbol_blocks import (
    BLOCK_SCHEMA,
    END_SYMBOL,
    ENTRY_SCHEMA,
    ROOT_STATE,
    Contexts,
    Entries,
    TokenBlock,
    longer_keys,
    empty_entries,
    assign_shards,
)
from reviewlens.llm.tasks import (
    Batches,
    Columns,
    iter_bounded_blocks,
    map_batches,
    iter_sorted_groups,
    sanitise_text,
)
from reviewlens.runtime import (
    get_checkpoint_dir,
    get_shuffle_parallelism,
    materialize_with_shuffle_cleanup,
)
from reviewlens.sources.files import staging_folder

MAX_DEPTH = 4
MIN_COUNT = 2
TOP_SHARE = 2e-5
PENALTY = 1.0
SMOOTHING = 4.0
MAX_PASSES = 5

_BLOCK_BYTES = 6 * 2**20
_PASS_BYTES = 64 * 2**20
_STATE_BYTES_PER_BATCH = 2**20
_TOKENS_PER_SHARD = 2_000_000
_SYMBOLS_PER_ROW = 64
# Exclusive upper bound on texts per block, guaranteed by the per-row overhead in the block size.
_TEXT_SLOTS = 2**15
_SUM_DTYPES = {"n_known": np.int32, "base_score": np.float64, "score": np.float64}
_SUM_SCHEMA = "block long, shard long, texts binary, n_known binary, base_score binary, score binary"
_COUNT_SCHEMA = f"shard long, salts long, {ENTRY_SCHEMA}, counts binary"
# Sentinel salt that distinguishes context shards from next-word shards in the same shuffle.
_BRANCH_SALT = -1
# A row of packed arrays can be several megabytes, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class ShardLayout:
    """Token routing metadata needed by every task: the tree states and the number of salts per shard."""

    contexts: Contexts
    salts: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. ``layout`` holds the retained states of ``top``, and ``branches`` holds all rarer states.

    ``totals`` and ``followers`` are the total and distinct next-token counts for each state of ``layout``.
    """

    layout: ShardLayout
    totals: np.ndarray
    followers: np.ndarray
    counts: DataFrame
    top: TopContexts
    branches: DataFrame
    branch_filter: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.totals[ROOT_STATE])


def fit_suffix_tree(
    documents: DataFrame,
    *,
    max_depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    penalty: float = PENALTY,
    top_share: float = TOP_SHARE,
    max_passes: int = MAX_PASSES,
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of all ``documents``. Null and empty texts count as one end token.

    A context of up to ``max_depth`` words must occur at least ``min_count`` times. It passes the divergence test if
    its count times the Kullback-Leibler (KL) divergence from its parent exceeds ``penalty`` times the Bayesian
    information criterion (BIC) cost of its distinct next words. Suffixes of retained contexts are retained too.

    Contexts that precede at least ``top_share`` of all tokens are broadcast, which only affects where a state is stored.
    More passes use less disk but take longer. Neither ``top_share`` nor ``max_passes`` affects the scores.
    """
    if not 0 < top_share <= 1:
        raise ValueError(f"top_share must be above 0 and at most 1, not {top_share}")
    spark = documents.sparkSession
    texts = documents.select(sanitise_text("text").alias("text"))
    with _scratch_folder(spark) as candidates_dir:
        with _scratch_folder(spark) as passes_dir:
            with _scratch_folder(spark) as blocks_dir:
                blocks = _materialise(
                    map_batches(
                        texts,
                        _tokenize_texts,
                        f"block long, bytes long, {BLOCK_SCHEMA}",
                    ),
                    blocks_dir,
                )
                layout = _build_top_layout(blocks, max_depth, top_share)
                contexts = layout.contexts
                layout_bc = spark.sparkContext.broadcast(layout)
                counts = _count_next_words(blocks, layout_bc, candidates_dir)
                top, divergence = _compute_top_statistics(counts, layout_bc, max_depth)
                top_bc = spark.sparkContext.broadcast(top)
                passes = _choose_pass_count(
                    blocks.agg(F.sum("bytes")).first()[0], top, max_passes
                )
                assign_passes = partial(_assign_block_passes, top=top_bc, passes=passes)
                assigned_blocks = _materialise(
                    map_batches(blocks, assign_passes, f"{BLOCK_SCHEMA}, turns binary"),
                    passes_dir,
                )
            bic_penalty = penalty * np.log(max(top.totals[ROOT_STATE], 1)) / 2
            pass_dfs = (
                _count_branch_candidates(
                    assigned_blocks, top_bc, turn, passes, min_count, bic_penalty
                )
                for turn in range(passes)
            )
            candidates = [_materialise(pass_df, candidates_dir) for pass_df in pass_dfs]
        branches = _prune_branches(
            candidates, counts, top_bc, bic_penalty, candidates_dir
        )

        retained = (top.totals >= min_count) & (
            divergence > bic_penalty * top.followers
        )
        retained[
            branches.select(explode("stems")).distinct().toArrow()[0].to_numpy()
        ] = True
        retained[ROOT_STATE] = True
        for _ in range(max_depth):
            retained[contexts.parents[retained]] = True
        remap_counts = partial(
            _remap_retained_counts, layout=layout_bc, retained=retained
        )
        retained_counts = _materialise(map_batches(counts, remap_counts, _COUNT_SCHEMA))

    pruned_contexts = Contexts(
        contexts.keys[retained], (np.cumsum(retained) - 1)[contexts.parents[retained]]
    )
    layout = ShardLayout(pruned_contexts, layout.salts)
    return SuffixTree(
        layout,
        top.totals[retained],
        top.followers[retained],
        retained_counts,
        top,
        branches,
        build_key_filter(branches),
    )


def score_texts(
    documents: DataFrame,
    tree: SuffixTree,
    *,
    smoothing: float = SMOOTHING,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each ``(doc_id, text)`` row of ``documents``.

    ``score`` is the text's log10 probability, with each token conditioned on its longest retained context. A state's
    counts are interpolated with its parent's distribution, weighted by ``smoothing`` per distinct next word. The root
    uses add-0.5 smoothing over the vocabulary plus one unknown word; ``base_score`` is this unigram score alone.

    Null and empty texts count as one end token, and long texts are not truncated. Rows are scored independently, so ids
    may be null or duplicated. Other columns are ignored, and empty input gives an empty result. Triggers Spark jobs.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", sanitise_text("text").alias("text"))
    pruned = replace(
        tree.top,
        contexts=tree.layout.contexts,
        totals=tree.totals,
        followers=tree.followers,
    )
    layout_bc, top_bc, pruned, filter_bc = map(
        spark.sparkContext.broadcast,
        (tree.layout, tree.top, pruned, tree.branch_filter),
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    branches = tree.branches.drop("stems").withColumn("salt", lit(_BRANCH_SALT))
    model = _replicate_across_salts(tree.counts).unionByName(
        branches, allowMissingColumns=True
    )
    passes = _choose_pass_count(
        documents.agg(F.sum(octet_length("text"))).first()[0], tree.top, max_passes
    )
    tokenize = partial(
        _tokenize_and_assign_passes, top=top_bc, passes=passes, wanted=filter_bc
    )
    score = partial(_score_shards, top=top_bc, pruned=pruned, smoothing=smoothing)

    def partition_by_block(sums: DataFrame) -> DataFrame:
        return sums.repartition("block").sortWithinPartitions("block", "shard")

    def score_pass(blocks: DataFrame, turn: int) -> DataFrame:
        route = partial(
            _route_tokens, layout=layout_bc, top=top_bc, turn=turn, passes=passes
        )
        schema = f"shard long, salt long, {ENTRY_SCHEMA}, texts binary, block long, codes binary"
        tokens = map_batches(blocks.drop("ids"), route, schema)
        model_and_tokens = _filter_to_pass(model, tree.top, turn, passes).unionByName(
            tokens, allowMissingColumns=True
        )
        sums = map_batches(
            _partition_by_shard(
                model_and_tokens, tree.top.shards, passes, "salt", "block"
            ),
            score,
            _SUM_SCHEMA,
        )
        return map_batches(partition_by_block(sums), _sum_blocks, _SUM_SCHEMA)

    with _scratch_folder(spark) as scratch_dir:
        tokenized = map_batches(
            texts,
            tokenize,
            f"block long, ids array<{id_type}>, {BLOCK_SCHEMA}, turns binary",
        )
        blocks = _materialise(tokenized, scratch_dir)
        sums = reduce(
            DataFrame.union,
            [
                _materialise(score_pass(blocks, turn), scratch_dir)
                for turn in range(passes)
            ],
        )
        ids_and_sums = blocks.select("block", "ids", "lengths").unionByName(
            sums, allowMissingColumns=True
        )
        result_schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
        return materialize_with_shuffle_cleanup(
            map_batches(
                partition_by_block(ids_and_sums), _build_document_scores, result_schema
            )
        )


def _scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    return staging_folder(spark, get_checkpoint_dir(spark))


def _materialise(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    return materialize_with_shuffle_cleanup(df, scratch_dir, _LARGE_ROW_PARQUET_OPTIONS)


def _choose_pass_count(
    text_bytes: int | None, top: TopContexts, max_passes: int
) -> int:
    return max(
        min(
            math.ceil((text_bytes or 0) / _PASS_BYTES),
            max_passes,
            top.shards,
            np.iinfo(np.int8).max,
        ),
        1,
    )


def _build_top_layout(
    blocks: DataFrame, max_depth: int, top_share: float
) -> ShardLayout:
    """Build a layout for a superset of the contexts that reach ``top_share``, with at most ``2 / top_share`` per depth.

    Each block emits only contexts that reach half that share locally, so global sums undercount by less than half
    the threshold.
    """
    find_frequent = partial(
        _find_frequent_contexts, max_depth=max_depth, share=top_share / 2
    )
    local_counts = map_batches(
        blocks, find_frequent, "depth long, key long, parent long, tokens long"
    )
    global_counts = materialize_with_shuffle_cleanup(
        local_counts.groupBy("depth", "key", "parent").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    n_tokens = (
        global_counts.where(col("depth") == 0).agg(F.sum("tokens")).first()[0] or 0
    )
    frequent = global_counts.where(
        (col("depth") > 0) & (col("tokens") >= n_tokens * top_share / 2)
    ).toArrow()
    frequent = frequent.sort_by([("depth", "ascending"), ("key", "ascending")])
    depths, keys, parents, counts = (
        np.append(0, column.to_numpy()) for column in frequent.columns
    )

    # The key of a one-word context is that word's symbol, so the same counts identify the hot shards.
    n_shards = max(
        get_shuffle_parallelism(blocks.sparkSession),
        math.ceil(n_tokens / _TOKENS_PER_SHARD),
    )
    hot_tokens = np.bincount(
        assign_shards(keys[depths == 1], n_shards), counts[depths == 1], n_shards
    )
    salts = 1 + (hot_tokens * n_shards / max(n_tokens, 1)).astype(np.int64)
    return ShardLayout(Contexts(keys, pd.Index(keys).get_indexer(parents)), salts)


def _count_next_words(
    blocks: DataFrame, layout: Broadcast, scratch_dir: str
) -> DataFrame:
    """Count how often each word follows each top context, keeping all counts for a word in one row."""

    def merge_counts(df: DataFrame, column: str) -> DataFrame:
        merge = partial(_merge_shards, layout=layout, column=column)
        return _materialise(
            map_batches(
                _partition_by_shard(df, len(layout.value.salts), 1, "salt"),
                merge,
                _COUNT_SCHEMA,
            ),
            scratch_dir,
        )

    schema = f"shard long, salt long, {ENTRY_SCHEMA}, block_counts binary"
    salted_counts = merge_counts(
        map_batches(blocks, partial(_count_blocks, layout=layout), schema),
        "block_counts",
    )
    is_hot = col("salts") > 1
    return salted_counts.where(~is_hot).unionByName(
        merge_counts(salted_counts.where(is_hot).withColumn("salt", lit(0)), "counts")
    )


def _compute_top_statistics(
    counts: DataFrame, layout: Broadcast, max_depth: int
) -> tuple[TopContexts, np.ndarray]:
    """Return the top contexts with their totals, and each state's count-weighted KL divergence from its parent."""
    contexts = layout.value.contexts
    schema = "state long, total long, followers long, log_ratio double"
    sums = (
        map_batches(counts, partial(_sum_divergence_terms, layout=layout), schema)
        .groupBy("state")
        .sum()
        .toArrow()
    )
    totals, followers, log_ratios = (
        np.bincount(
            sums["state"].to_numpy(), sums[f"sum({name})"].to_numpy(), len(contexts)
        )
        for name in ("total", "followers", "log_ratio")
    )
    log_totals = np.log(np.maximum(totals, 1))
    divergence = log_ratios - totals * (log_totals - log_totals[contexts.parents])
    return (
        TopContexts(contexts, totals, followers, max_depth, len(layout.value.salts)),
        divergence,
    )


def _count_branch_candidates(
    blocks: DataFrame,
    top: Broadcast,
    turn: int,
    passes: int,
    min_count: int,
    price: float,
) -> DataFrame:
    """Count the candidate contexts below the top tree, returning one row per shard in pass ``turn``."""
    paths = map_batches(
        blocks, partial(_route_paths, top=top, turn=turn), f"shard long, {PATH_SCHEMA}"
    )
    count = partial(count_branches, top=top, min_count=min_count, price=price)
    schema = f"shard long, {BRANCH_SCHEMA}, settled binary"
    return map_batches(
        _partition_by_shard(paths, top.value.shards, passes), count, schema
    )


def _prune_branches(
    candidates: list[DataFrame],
    counts: DataFrame,
    top: Broadcast,
    price: float,
    scratch_dir: str,
) -> DataFrame:
    """Look up the top-tree ``counts`` each shard is compared against, then prune the ``candidates`` of every pass."""
    lookup_keys = reduce(DataFrame.union, candidates).select(
        "shard", "symbols", "runs", "states"
    )
    requests = map_batches(
        lookup_keys,
        partial(ask_top_counts, top=top),
        f"shard long, home long, {ENTRY_SCHEMA}",
    )
    colocated = _partition_by_shard(
        counts.drop("salts").unionByName(requests, allowMissingColumns=True),
        top.value.shards,
        1,
        "home",
    )
    responses = _materialise(
        map_batches(
            colocated,
            partial(tell_top_counts, top=top),
            "shard long, source long, counts binary",
        ),
        scratch_dir,
    )
    prune = partial(prune_branches, top=top, price=price)
    passes = len(candidates)

    def prune_pass(turn: int) -> DataFrame:
        combined = candidates[turn].unionByName(
            _filter_to_pass(responses, top.value, turn, passes),
            allowMissingColumns=True,
        )
        schema = f"shard long, {BRANCH_SCHEMA}, counts binary, stems array<long>"
        return _materialise(
            map_batches(
                _partition_by_shard(combined, top.value.shards, passes, "source"),
                prune,
                schema,
            )
        )

    return reduce(DataFrame.union, map(prune_pass, range(passes)))


def _filter_to_pass(
    df: DataFrame, top: TopContexts, turn: int, passes: int
) -> DataFrame:
    """Filter to the shards in pass ``turn``. Unlike a modulo, an IN list allows predicate pushdown."""
    return df.where(col("shard").isin(*range(turn, top.shards, passes)))


def _replicate_across_salts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("salt", explode(sequence(lit(0), col("salts") - 1))).drop(
        "salts"
    )


def _partition_by_shard(
    df: DataFrame, n_shards: int, passes: int, *order: str
) -> DataFrame:
    """Repartition into one sorted partition per shard in a pass, offsetting the partition id by the salt if present."""
    n_partitions = math.ceil(n_shards / passes)
    salt = col("salt") if "salt" in df.columns else lit(0)
    partition_id = pmod(
        integer_divide(col("shard"), lit(passes)) + salt, lit(n_partitions)
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shard", *order
    )


def _enumerate_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate(
        iter_bounded_blocks(batches, size=_BLOCK_BYTES),
        TaskContext.get().partitionId() << 32,
    )


def _read_token_blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, TokenBlock]]:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            yield row, TokenBlock.read(row)


def _tokenize_texts(batches: Batches) -> Iterator[Columns]:
    for block_id, batch in _enumerate_blocks(batches):
        yield [block_id], [batch["text"].nbytes], *TokenBlock.split(
            batch["text"]
        ).to_row()


def _assign_block_passes(
    batches: Batches, top: Broadcast, passes: int
) -> Iterator[Columns]:
    for _, block in _read_token_blocks(batches):
        yield *block.to_row(), packed(
            assign_path_passes(block, top.value, passes), np.int8
        )


def _tokenize_and_assign_passes(
    batches: Batches, top: Broadcast, passes: int, wanted: Broadcast
) -> Iterator[Columns]:
    for block_id, batch in _enumerate_blocks(batches):
        block = TokenBlock.split(batch["text"])
        ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        yield [block_id], ids, *block.to_row(), packed(
            assign_path_passes(block, top.value, passes, wanted.value), np.int8
        )


def _find_frequent_contexts(
    batches: Batches, max_depth: int, share: float
) -> Iterator[Columns]:
    for _, block in _read_token_blocks(batches):
        yield [0], [0], [0], [len(block.codes)]
        # Every token precedes exactly one other, so word counts equal one-word context counts.
        keys = block.alphabet
        parents = np.zeros_like(block.alphabet)
        counts = np.bincount(block.codes)
        frequent = counts >= (threshold := share * len(block.codes))
        is_frequent = frequent.take(block.codes)
        is_word = block.codes != np.searchsorted(block.alphabet, END_SYMBOL)
        for depth in range(1, max_depth + 1):
            yield np.full(frequent.sum(), depth), keys[frequent], parents[
                frequent
            ], counts[frequent]
            if depth == max_depth:
                break
            # Apriori pruning: a context can only be frequent if both its prefix and its suffix are.
            context_starts = np.flatnonzero(
                is_frequent & np.roll(is_frequent & is_word, -1)
            )
            parent_keys = reduce(
                longer_keys,
                (
                    block.symbols_at(context_starts + offset)
                    for offset in range(depth, 0, -1)
                ),
            )
            keys, order = sort_with_indices(
                longer_keys(parent_keys, block.symbols_at(context_starts))
            )
            starts, counts = runs(keys)
            keys = keys[starts]
            parents = parent_keys[order[starts]]
            frequent = counts >= threshold
            is_frequent = np.zeros(len(block.codes), bool)
            is_frequent[context_starts[order[np.repeat(frequent, counts)]]] = True


def _to_salted_shard_rows(
    entries: Entries, column: str, salts: np.ndarray, block_id: int
) -> list:
    """Serialise a block's entries as one row per shard, with a random salt seeded by the block id."""
    starts = find_run_starts(shards := assign_shards(entries.symbols, len(salts)))
    row_salts = np.random.default_rng(block_id).integers(salts[shards[starts]])
    return [shards[starts], row_salts, *entries.to_rows(starts, column)]


def _count_blocks(batches: Batches, layout: Broadcast) -> Iterator[Columns]:
    contexts = layout.value.contexts
    salts = layout.value.salts
    for row, block in _read_token_blocks(batches):
        states = block.longest_states(contexts, np.arange(len(block.codes)))
        counts = Entries(
            block.alphabet,
            *unique_with_counts(block.codes * np.int64(len(contexts)) + states),
            len(contexts),
        )
        yield _to_salted_shard_rows(
            counts, "block_counts", salts, row["block"][0].as_py()
        )


def _merge_shards(
    batches: Batches, layout: Broadcast, column: str
) -> Iterator[Columns]:
    """Sum counts per shard and salt. ``block_counts`` cover only the longest state, so roll them up to its ancestors."""
    contexts = layout.value.contexts
    for (shard, _), group in iter_sorted_groups(batches, ["shard", "salt"]):
        merged = empty_entries(len(contexts))
        for batch in iter_bounded_blocks(group, "states"):
            merged = merged.plus(Entries.read(batch, column, len(contexts)))
        if column == "block_counts":
            merged = merged.with_ancestors(contexts)
        starts = np.arange(0, len(merged.symbols), _SYMBOLS_PER_ROW)
        n_salts = layout.value.salts[shard]
        yield np.full(len(starts), shard), np.full(
            len(starts), n_salts
        ), *merged.to_rows(starts, "counts")


def _sum_divergence_terms(batches: Batches, layout: Broadcast) -> Iterator[Columns]:
    """Yield per-state partial sums of the divergence terms that are additive over next words."""
    contexts = layout.value.contexts
    for batch in iter_bounded_blocks(batches, "states", _STATE_BYTES_PER_BATCH):
        counts = Entries.read(batch, "counts", len(contexts))
        parent_counts = counts.values[counts.parent_places(contexts)]
        log_ratios = np.bincount(
            counts.states, counts.values * np.log(counts.values / parent_counts)
        )
        totals = np.bincount(counts.states, counts.values).astype(np.int64)
        followers = np.bincount(counts.states)
        observed_states = np.flatnonzero(followers)
        yield observed_states, totals[observed_states], followers[
            observed_states
        ], log_ratios[observed_states]


def _remap_retained_counts(
    batches: Batches, layout: Broadcast, retained: np.ndarray
) -> Iterator[Columns]:
    """Drop the counts of pruned states from each row and remap the retained states to their new ids."""
    contexts = layout.value.contexts
    new_state_ids = np.cumsum(retained) - 1
    n_states = int(retained.sum())
    for batch in iter_bounded_blocks(batches, "states", _STATE_BYTES_PER_BATCH):
        counts = Entries.read(batch, "counts", len(contexts))
        retained_idx = np.flatnonzero(retained[counts.states])
        cells = (
            counts.words[retained_idx] * n_states
            + new_state_ids[counts.states[retained_idx]]
        )
        pruned = Entries(counts.symbols, cells, counts.values[retained_idx], n_states)
        yield batch["shard"], batch["salts"], *pruned.to_rows(
            get_row_offsets(batch["symbols"], np.int64)[:-1], "counts"
        )


def _get_pass_positions(row: pa.RecordBatch, turn: int) -> np.ndarray:
    return np.flatnonzero(unpack_array(row["turns"], np.int8) == turn)


def _route_paths(batches: Batches, top: Broadcast, turn: int) -> Iterator[Columns]:
    for row, block in _read_token_blocks(batches):
        yield build_path_rows(block, _get_pass_positions(row, turn), top.value)[:-1]


def _route_tokens(
    batches: Batches, layout: Broadcast, top: Broadcast, turn: int, passes: int
) -> Iterator[Columns]:
    """Emit the symbol, state and in-block text index of each token whose word shard is in pass ``turn``.

    A token that may have a state below the top tree is also routed to that branch's shard.
    """
    contexts = layout.value.contexts
    salts = layout.value.salts
    shard_in_pass = np.arange(len(salts)) % passes == turn
    for row, block in _read_token_blocks(batches):
        block_id = row["block"][0].as_py()
        symbol_in_pass = shard_in_pass[assign_shards(block.alphabet, len(salts))]
        positions = np.flatnonzero(symbol_in_pass.take(block.codes))
        words = (np.cumsum(symbol_in_pass) - 1).take(block.codes[positions])
        states = block.longest_states(contexts, positions)
        tokens = np.sort(
            (words * len(contexts) + states) * _TEXT_SLOTS + block.texts_at(positions)
        )
        entries = Entries(
            block.alphabet[symbol_in_pass],
            tokens // _TEXT_SLOTS,
            tokens & (_TEXT_SLOTS - 1),
            len(contexts),
        )
        columns = _to_salted_shard_rows(entries, "texts", salts, block_id)
        yield *columns, np.full(len(columns[0]), block_id), pa.nulls(len(columns[0]))

        shards, symbols, states, codes, texts = build_path_rows(
            block, _get_pass_positions(row, turn), top.value
        )
        salt = np.full(len(shards), _BRANCH_SALT)
        block_ids = np.full(len(shards), block_id)
        nulls = pa.nulls(len(shards))
        yield shards, salt, symbols, nulls, states, texts, block_ids, codes


def _score_shards(
    batches: Batches, top: Broadcast, pruned: Broadcast, smoothing: float
) -> Iterator[Columns]:
    """Yield per-text score sums for each shard. Its counts sort first and stay in memory while its tokens are streamed."""
    for (_, salt), group in iter_sorted_groups(batches, ["shard", "salt"]):
        group = iter_bounded_blocks(group, "states", _STATE_BYTES_PER_BATCH)
        if salt == _BRANCH_SALT:
            yield from _score_branches(group, top.value, smoothing)
        else:
            yield from _score_words(group, pruned.value, smoothing)


def _score_words(
    batches: Batches, top: TopContexts, smoothing: float
) -> Iterator[Columns]:
    """Score one shard's words using the retained states of the top tree."""
    n_states = len(top.contexts)
    escape_counts = smoothing * top.followers
    counts = empty_entries(n_states)
    for batch in batches:
        if n_count_rows := batch["block"].null_count:
            counts = counts.followed_by(
                Entries.read(batch[:n_count_rows], "counts", n_states)
            )
        if not len(batch := batch[n_count_rows:]):
            continue
        tokens = Entries.read(batch, "texts", n_states)
        vocab_idx = counts.index.get_indexer(tokens.symbols)
        unigram_counts = np.append(counts.values[counts.states == ROOT_STATE], 0)[
            vocab_idx
        ]
        base_probs, (starts, run_lengths) = top.base_chances(unigram_counts), runs(
            tokens.cells
        )
        words = tokens.words[starts]
        states = tokens.states[starts]
        probs = np.zeros(len(starts))
        backoff_weights = np.ones(len(starts))
        while len(non_root_idx := np.flatnonzero(states != ROOT_STATE)):
            current_states = states[non_root_idx]
            weights = (
                backoff_weights[non_root_idx]
                / (top.totals + escape_counts)[current_states]
            )
            probs[non_root_idx] += weights * counts.at(
                vocab_idx[words[non_root_idx]] * n_states + current_states
            )
            backoff_weights[non_root_idx], states[non_root_idx] = (
                weights * escape_counts[current_states],
                top.contexts.parents[current_states],
            )
        scores = np.repeat(
            np.log10(probs + backoff_weights * base_probs[words]), run_lengths
        )
        yield _sum_by_text(
            batch,
            (unigram_counts > 0)[tokens.words],
            np.log10(base_probs)[tokens.words],
            scores,
        )


def _score_branches(
    batches: Batches, top: TopContexts, smoothing: float
) -> Iterator[Columns]:
    """Yield one branch shard's score gain per text. ``n_known`` and ``base_score`` come from the word shards."""
    shard = None
    for batch in batches:
        if batch["block"].null_count:
            shard = BranchShard(batch[:1], top, smoothing)
            batch = batch[1:]
        if shard and len(batch):
            gains = shard.gains(batch)
            yield _sum_by_text(batch, *np.zeros((2, len(gains))), gains)


def _sum_by_text(batch: pa.RecordBatch, *values: np.ndarray) -> Columns:
    """Sum per-token ``values`` (one array per ``_SUM_DTYPES`` entry) by text into ``_SUM_SCHEMA`` rows."""
    text_idx = unpack_array(batch["texts"], np.int16)
    n_texts = int(text_idx.max()) + 1
    group_keys, group_idx = unique_with_inverse(
        expand_run_ids(np.diff(get_row_offsets(batch["texts"], np.int16))) * n_texts
        + text_idx
    )
    bounds = np.searchsorted(group_keys, np.arange(len(batch) + 1) * n_texts)
    sums = (
        packed(np.bincount(group_idx, weights), dtype, bounds)
        for weights, dtype in zip(values, _SUM_DTYPES.values())
    )
    return (
        batch["block"],
        batch["shard"],
        packed(group_keys % n_texts, np.int16, bounds),
        *sums,
    )


def _merge_partial_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Merge one block's partial sums by text, up to the highest text index present."""
    text_idx = unpack_array(batch["texts"], np.int16).astype(np.int64)
    return [
        np.bincount(text_idx, unpack_array(batch[name], dtype))
        for name, dtype in _SUM_DTYPES.items()
    ]


def _sum_blocks(batches: Batches) -> Iterator[Columns]:
    for _, group in iter_sorted_groups(batches, ["block"]):
        sums = _merge_partial_sums(batch := pa.concat_batches(list(group)))
        text_idx = packed(np.arange(len(sums[0])), np.int16)
        yield batch["block"][:1], batch["shard"][:1], text_idx, *map(
            packed, sums, _SUM_DTYPES.values()
        )


def _build_document_scores(batches: Batches) -> Iterator[Columns]:
    """Build per-document scores. Each block's first row holds its ids and lengths; the rest hold the per-pass sums."""
    for _, group in iter_sorted_groups(batches, ["block"]):
        batch = pa.concat_batches(list(group))
        n_known, *scores = _merge_partial_sums(batch[1:])
        n_tokens = unpack_array(batch["lengths"][:1], np.int32)
        yield batch["ids"][:1].flatten(), n_tokens.astype(np.int64), n_known.astype(
            np.int64
        ), *scores
