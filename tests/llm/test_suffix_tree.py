"""The sharded suffix tree matches the scores of a dict-based reference model and learns informative contexts."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import udf

from reviewlens.llm import jobs, suffix_tree
from reviewlens.llm.suffix_tree import (
    MAX_DEPTH,
    MIN_COUNT,
    PENALTY,
    SMOOTHING,
    fit_suffix_tree,
    score_texts,
)
from reviewlens.runtime import get_checkpoint_dir
from reviewlens.sources.files import list_dir
from tests.llm.brute_force import SuffixModel
from tests.llm.corpus import DOCUMENT_SCHEMA, read_table_rows
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    create_df,
    settings,
    get_shuffle_file_sizes,
)

# The word after "of" depends on the word before it; "the" makes up a third of all tokens.
PHRASES = ["cup of tea", "bag of rice", "the the the", "the", "cat", "dog"]


def make_random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(PHRASES, k=40))


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
def test_scores_match_reference_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_table_rows(data_dir, "documents")
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    training = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    model = SuffixModel(training, MAX_DEPTH, MIN_COUNT, PENALTY, SMOOTHING)
    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out):
        n_tokens, n_known, *scores = model.score(text)
        expected.append(
            (doc_id, is_held_out, n_tokens, n_known, model.totals[()], *scores)
        )
    assert_same_rows(jobs.language_scores(spark, data_dir), expected)


def test_batching_sharding_and_salting_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", 2000)
    rng = random.Random(1)
    rows = [(n, f"{make_random_text(rng)} rare{n % 40}") for n in range(300)]
    documents = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(7)
    min_count = math.ceil(0.01 * sum(len(text.split()) + 1 for _, text in rows))
    model = SuffixModel([text for _, text in rows], 3, min_count, PENALTY, SMOOTHING)
    with settings(
        spark,
        {**FORCE_SHUFFLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "9"},
    ):
        tree = fit_suffix_tree(
            documents, max_depth=3, min_count=min_count, top_share=0.01
        )
        assert_same_rows(
            score_texts(documents, tree),
            [(doc_id, *model.score(text)) for doc_id, text in rows],
        )
    assert tree.layout.salts.max() > 4
    assert len(tree.layout.contexts) == len(model.retained) + 1
    assert ("cup", "of") in model.retained and ("dog", "cat") not in model.retained


def test_learns_rare_context_in_large_corpus(spark):
    rows = [(n, "cat dog " * 2000) for n in range(100)] + [
        (n, "bag of rice") for n in range(3)
    ]
    tree = fit_suffix_tree(create_df(spark, rows, DOCUMENT_SCHEMA))
    (scored,) = score_texts(
        create_df(spark, [(0, "bag of rice")], DOCUMENT_SCHEMA), tree
    ).collect()
    model = SuffixModel([text for _, text in rows], MAX_DEPTH, 0, PENALTY, SMOOTHING)
    assert {("bag",), ("of",), ("rice",)} <= model.retained
    assert_same_rows([scored], [(0, *model.score("bag of rice"))])


@pytest.mark.parametrize(
    ("top_share", "min_count"), [(1.0, MIN_COUNT), (0.002, MIN_COUNT), (0.02, 1)]
)
def test_top_share_does_not_affect_states_or_scores(
    spark, small_dir, odd_corpus, top_share, min_count
):
    rows = read_table_rows(small_dir, "documents") + read_table_rows(
        odd_corpus, "documents"
    )
    model = SuffixModel(
        [text for _, text in rows[::2]], MAX_DEPTH, min_count, PENALTY, 2.5
    )
    training, documents = (
        create_df(spark, subset, DOCUMENT_SCHEMA).repartition(3)
        for subset in (rows[::2], rows)
    )
    with settings(
        spark,
        {**FORCE_SHUFFLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "9"},
    ):
        tree = fit_suffix_tree(training, min_count=min_count, top_share=top_share)
        scores = score_texts(documents, tree, smoothing=2.5)
        assert_same_rows(
            scores, [(doc_id, *model.score(text)) for doc_id, text in rows]
        )
    branch_keys = {key for row in tree.branches.collect() for key in row["keys"]}
    assert (
        branch_keys
        and len(branch_keys) + len(tree.layout.contexts) == len(model.retained) + 1
    )


def test_multiple_passes_preserve_scores_and_clean_up_shuffle_files(
    spark, small_dir, odd_corpus, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    duplicate_id_rows = [(None, "the"), (None, "the"), (None, "of"), (7, None), (7, "")]
    rows = (
        read_table_rows(small_dir, "documents")
        + read_table_rows(odd_corpus, "documents")
        + duplicate_id_rows
    )
    model = SuffixModel(
        [text for _, text in rows[::2]], MAX_DEPTH, MIN_COUNT, PENALTY, SMOOTHING
    )
    tree = fit_suffix_tree(
        create_df(spark, rows[::2], DOCUMENT_SCHEMA), top_share=0.002, max_passes=3
    )
    assert len({path.rpartition("/")[0] for path in tree.branches.inputFiles()}) == 3
    for input_rows in (rows, duplicate_id_rows[:1]):
        sizes_before = get_shuffle_file_sizes(spark)
        scores = score_texts(
            create_df(spark, input_rows, DOCUMENT_SCHEMA), tree, max_passes=3
        )
        assert (
            sum(
                size
                for path, size in get_shuffle_file_sizes(spark).items()
                if path not in sizes_before
            )
            < 5000
        )
        assert_same_rows(
            scores, [(doc_id, *model.score(text)) for doc_id, text in input_rows]
        )


def test_multiple_passes_avoid_rescanning_input_and_clean_up_staging_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    rng = random.Random(3)
    read_count = spark.sparkContext.accumulator(0)
    rows = [(n, f"{make_random_text(rng)} rare{n % 10}") for n in range(40)]
    count_reads_udf = udf(lambda text: read_count.add(1) or text).asNondeterministic()
    documents = create_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "text", count_reads_udf("text")
    )
    tree = fit_suffix_tree(documents, top_share=0.1, max_passes=3)
    assert read_count.value == len(rows)
    scores = score_texts(documents, tree, max_passes=3)
    assert not [
        name
        for name in list_dir(spark, get_checkpoint_dir(spark))
        if name.startswith("_staging")
    ]
    model = SuffixModel(
        [text for _, text in rows], MAX_DEPTH, MIN_COUNT, PENALTY, SMOOTHING
    )
    assert_same_rows(scores, [(doc_id, *model.score(text)) for doc_id, text in rows])
    # Scoring scans the input twice: once to measure its size and once to tokenize it.
    assert read_count.value == 3 * len(rows)


def test_unseen_text_scores_above_baseline_and_shuffled_text(spark):
    rng = random.Random(2)
    tree = fit_suffix_tree(
        create_df(
            spark, [(n, make_random_text(rng)) for n in range(200)], DOCUMENT_SCHEMA
        )
    )
    words = make_random_text(rng).split()
    unseen = create_df(
        spark,
        [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))],
        DOCUMENT_SCHEMA,
    )
    original, shuffled = sorted(score_texts(unseen, tree).collect())
    assert np.isclose(original.base_score, shuffled.base_score)
    assert shuffled.score < original.base_score < original.score


def test_tree_fitted_on_empty_input_has_no_known_tokens(spark):
    tree = fit_suffix_tree(create_df(spark, [], DOCUMENT_SCHEMA))
    assert_same_rows(
        score_texts(create_df(spark, [(1, "two words")], DOCUMENT_SCHEMA), tree),
        [(1, 3, 0, 0.0, 0.0)],
    )
