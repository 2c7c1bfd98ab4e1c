"""Keyword studies. Each takes clean reviews that have ``terms``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    try_divide,
)

from reviewlens.defaults import FIRST_TREND_YEAR, VOCABULARY_SIZE
from reviewlens.functions.numeric import total
from reviewlens.operators.catalogue import PRODUCT_KEY
from reviewlens.operators.cleaning import cohort_name
from reviewlens.operators.ranking import top_n_per_group
from reviewlens.operators.skew import (
    SOURCE_PARTITION_COLUMN,
    repartition_by_key_and_source,
    compute_task_count,
)
from reviewlens.operators.terms import (
    smoothed_idf,
    roll_up_term_statistics,
    explode_terms,
    term_statistics,
    build_vocabulary_table,
)
from reviewlens.operators.vectors import fit_vocabulary
from reviewlens.runtime import materialize

# Number of keywords to report for each cohort.
KEYWORDS_PER_COHORT = {"all": 30, "helpful": 20, "unhelpful": 20}

# Sort by descending IDF using integer document frequencies; break ties by vocabulary order.
_IDF_SORT_COLUMNS = ("doc_freq", "term_index")


def top_idf_terms(
    reviews: DataFrame, *, limit: int = 20, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``limit`` vocabulary terms with the highest IDF, i.e. the rarest of the frequent terms."""
    vocabulary = build_vocabulary_table(term_statistics(reviews), vocabulary_size)
    return top_n_per_group(vocabulary, [], _IDF_SORT_COLUMNS, limit).select(
        "rank", "term", "doc_freq", "idf"
    )


def keyword_analysis(
    reviews: DataFrame,
    *,
    limits: Mapping[str, int] = KEYWORDS_PER_COHORT,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute ``top_idf_terms`` for all, helpful and unhelpful reviews, with a separate vocabulary per cohort.

    The reviews are scanned once: terms are counted by label, then rolled up to the cohorts.
    """
    by_label = term_statistics(reviews, ["is_helpful"])
    by_cohort = by_label.withColumn("cohort", explode(array(lit("all"), cohort_name())))
    vocabularies = build_vocabulary_table(
        roll_up_term_statistics(by_cohort, "cohort"), vocabulary_size, ["cohort"]
    )
    ranked = top_n_per_group(
        vocabularies, ["cohort"], _IDF_SORT_COLUMNS, max(limits.values())
    )
    cohort_limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[
        col("cohort")
    ]
    return ranked.filter(col("rank") <= cohort_limit).select(
        "cohort", "rank", "term", "doc_freq", "idf"
    )


def term_helpfulness_lift(
    reviews: DataFrame, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute the helpfulness lift of each vocabulary term.

    ``lift`` is the helpful rate of reviews containing the term divided by the overall rate. ``idf_gap`` is the term's
    IDF in unhelpful reviews minus its IDF in helpful ones, so it is positive for terms typical of helpful reviews.
    """
    helpful_docs = total(col("doc_freq") * col("is_helpful")).alias("helpful_docs")
    statistics = roll_up_term_statistics(
        term_statistics(reviews, ["is_helpful"]), extra=[helpful_docs]
    )
    vocabulary = build_vocabulary_table(
        statistics, vocabulary_size, corpus_totals={"helpful_documents": "helpful_docs"}
    )

    helpful_freq = col("helpful_docs")
    helpful_total = col("helpful_documents")
    unhelpful_freq = col("doc_freq") - helpful_freq
    unhelpful_total = col("documents") - helpful_total
    return vocabulary.select(
        "term",
        helpful_freq,
        unhelpful_freq.alias("unhelpful_docs"),
        try_divide(
            helpful_freq / col("doc_freq"), helpful_total / col("documents")
        ).alias("lift"),
        (
            smoothed_idf(unhelpful_freq, unhelpful_total)
            - smoothed_idf(helpful_freq, helpful_total)
        ).alias("idf_gap"),
    )


def product_keywords(
    reviews: DataFrame, *, limit: int = 5, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each product's top non-empty terms by total TF-IDF weight. Triggers Spark jobs.

    The task count scales with the review count to keep task size stable. Hot products are spread across many tasks.
    """
    vocabulary = fit_vocabulary(reviews, vocabulary_size).to_table(reviews.sparkSession)
    product_terms = reviews.filter(col(PRODUCT_KEY).isNotNull()).select(
        PRODUCT_KEY, "terms"
    )
    num_tasks = compute_task_count(reviews.sparkSession, product_terms.count())
    term_weights = (
        explode_terms(
            repartition_by_key_and_source(product_terms, PRODUCT_KEY, num_tasks),
            PRODUCT_KEY,
            SOURCE_PARTITION_COLUMN,
        )
        .join(vocabulary.filter(col("term") != ""), "term")
        .groupBy(PRODUCT_KEY, SOURCE_PARTITION_COLUMN, "term_index")
        .count()
        .repartition(num_tasks, PRODUCT_KEY)
        .groupBy(PRODUCT_KEY, "term_index")
        .agg(F.sum("count").alias("count"))
        .join(vocabulary, "term_index")
        .select(PRODUCT_KEY, "term", (col("count") * col("idf")).alias("weight"))
    )
    ranked = top_n_per_group(
        term_weights, [PRODUCT_KEY], [desc("weight"), "term"], limit
    )
    return ranked.select(PRODUCT_KEY, "rank", "term", "weight")


def yearly_keywords(
    reviews: DataFrame,
    *,
    since: int = FIRST_TREND_YEAR,
    limit: int = 10,
    min_docs: int = 5,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return each year's top vocabulary terms, ranked by the share of their reviews that fall in that year.

    ``lift`` is that share divided by the year's share of all reviews. Terms in fewer than ``min_docs`` of the year's
    reviews are excluded as noise. Triggers Spark jobs.
    """
    recent_reviews = reviews.filter(col("review_year") >= since)
    by_year = materialize(term_statistics(recent_reviews, ["review_year"]))
    vocabulary = build_vocabulary_table(
        roll_up_term_statistics(by_year), vocabulary_size
    ).select("term", col("doc_freq").alias("all_docs"), "documents")
    yearly_counts = by_year.filter(col("term").isNull()).select(
        "review_year", col("doc_freq").alias("year_size")
    )
    candidates = (
        by_year.filter((col("term") != "") & (col("doc_freq") >= min_docs))
        .select("review_year", "term", col("doc_freq").alias("year_docs"))
        .join(vocabulary, "term")
    )
    year_share = col("year_docs") / col("all_docs")
    ranked = top_n_per_group(
        candidates,
        ["review_year"],
        [year_share.desc(), desc("year_docs"), "term"],
        limit,
    )
    lift = year_share / (col("year_size") / col("documents"))
    return ranked.join(yearly_counts, "review_year").select(
        "review_year", "rank", "term", "year_docs", "all_docs", lift.alias("lift")
    )
