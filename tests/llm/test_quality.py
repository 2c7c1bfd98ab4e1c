"""Tests that quality statistics match the reference, and learned rules are interpretable and accurate on held-out data."""

import random
import re

import pytest
from pyspark.sql.functions import avg, col

from reviewlens.llm import jobs
from reviewlens.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from reviewlens.llm.labels import is_in_fold, sample_labelled_documents
from reviewlens.llm.quality import drop_low_quality, evaluate_quality
from reviewlens.llm.tables import DOCUMENTS, LABELS
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, read_table_rows
from tests.support import assert_same_rows, create_df, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_edge_case_statistics_match_reference_and_rules_flag_only_spam(
    spark, odd_corpus
):
    verdicts = jobs.quality_verdicts(spark, odd_corpus).collect()
    expected = [
        (doc_id, *brute_force.base_statistics(text))
        for doc_id, text in read_table_rows(odd_corpus, "documents")
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert {
        row.doc_id for row in verdicts if not row.kept and (row.doc_id or 0) >= 100
    } == set(range(300, 330))


def test_words_in_overlapping_and_distant_repeated_ngrams_are_counted_once(spark):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choice("aab") + rng.choice("   \n") for _ in range(n)))
        for n in range(90)
    ]
    actual = evaluate_quality(
        create_df(spark, rows, DOCUMENT_SCHEMA), DecisionList(())
    ).select(BASE_COLUMNS)
    assert_same_rows(
        actual, [(doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows]
    )


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise(
    spark,
):
    rng = random.Random(5)
    points = [[round(rng.random(), 2) for _ in range(4)] for _ in range(3000)]
    true_labels = [a > 0.6 and b <= 0.3 or c > 0.9 for a, b, c, _ in points]
    rows = [
        (*point, label, label != (rng.random() < 0.02), n < 2000)
        for n, (point, label) in enumerate(zip(points, true_labels))
    ]
    examples = create_df(
        spark,
        rows,
        "a double, b double, c double, d double, bad boolean, told boolean, seen boolean",
    )
    model = learn_decision_list(
        examples.where("seen"), ["a", "b", "c", "d"], col("told")
    )
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert (
        {"a", "b"} in rule_features
        and {"c"} in rule_features
        and len(rule_features) <= 4
    )
    is_correct = model.first_match().isNotNull() == col("bad")
    assert (
        examples.where("NOT seen").agg(avg(is_correct.cast("int"))).first()[0] >= 0.98
    )


def test_returns_first_matching_rule(spark):
    compound_rule = Rule((Condition("a", True, 0.5), Condition("b", False, 2.0)))
    simple_rule = Rule((Condition("a", True, 0),))
    df = create_df(
        spark, [(1.0, 2.0), (1.0, 3.0), (0.0, 0.0), (None, 0.0)], "a double, b double"
    )
    matched_rules = [
        rule
        for (rule,) in df.select(
            DecisionList((compound_rule, simple_rule)).first_match()
        ).collect()
    ]
    assert matched_rules == ["a > 0.5 AND b <= 2.0", "a > 0", None, None]


def test_held_out_predictions_match_labels(spark, medium_dir):
    verdicts = jobs.quality_verdicts(spark, medium_dir).where(
        is_in_fold(jobs.LABEL_TEST_FOLD) & ~col("base_failed")
    )
    outcomes = (
        verdicts.join(LABELS.read(spark, medium_dir), "doc_id")
        .select("kept", "quality")
        .collect()
    )
    assert sum(row.kept == row.quality for row in outcomes) >= 0.97 * len(outcomes)
    assert all(row.kept for row in outcomes if row.quality)


def test_filter_splits_text_once_without_python_udfs_or_shuffle(spark, small_dir):
    rules = DecisionList(
        (Rule((Condition("symbol_share", True, 0.1), Condition("n_words", False, 50))),)
    )
    plan = get_physical_plan(drop_low_quality(DOCUMENTS.read(spark, small_dir), rules))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert [
        plan.count(name)
        for name in ("split(", "zip_with(", "sort_array(", "array_except(")
    ] == [1, 3, 1, 1]


@pytest.mark.parametrize(("most", "drawn"), [(10, 10), (1000, 129)])
def test_sample_is_bounded_and_excludes_invalid_labels(spark, odd_corpus, most, drawn):
    sample = sample_labelled_documents(
        DOCUMENTS.read(spark, odd_corpus),
        LABELS.read(spark, odd_corpus),
        "quality",
        most,
    )
    ids = {row.doc_id for row in sample.collect()}
    assert len(ids) == drawn and not ids & {101, 999, None}
