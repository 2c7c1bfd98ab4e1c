"""Tokenization, stop word removal, term statistics and vocabulary building.

A term is any token that is not a stop word, including the empty token. Stop word DataFrames have one
lowercase ``word`` per row. Vocabularies break ties by code point order, so they are deterministic.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    first,
    lit,
    log,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from reviewlens.defaults import VOCABULARY_SIZE
from reviewlens.functions.text import tokens
from reviewlens.operators.ranking import top_n_per_group
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import materialize

# Stop word lists up to this length are inlined as literals; longer ones are joined.
MAX_INLINE_STOP_WORDS = 5000


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for use when there is no custom stop word table."""
    return spark.createDataFrame(
        pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
    )


def with_tokens(documents_df: DataFrame, *, text: str = "text") -> DataFrame:
    """Tokenize the column ``text`` into a new ``tokens`` array column."""
    return documents_df.withColumn("tokens", tokens(col(text)))


def explode_tokens(
    documents_df: DataFrame, *keep_cols: str, source: str = "tokens"
) -> DataFrame:
    """Explode the array column ``source`` into ``(*keep_cols, pos, token)`` rows, with a zero-based ``pos``."""
    # The outer explode, here and below, stops Spark from inferring a filter that would tokenize each text again.
    exploded_df = documents_df.select(
        *keep_cols, posexplode_outer(source).alias("pos", "token")
    )
    return exploded_df.filter(col("pos").isNotNull())


def aggregate_joined_tokens(
    documents_df: DataFrame, source: str, lookup_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Explode ``source``, left-join the tokens to ``lookup_df`` and add the aggregate ``agg_expr`` to each document.

    Use this for lookup tables that are too large to inline or broadcast. They must have one row per ``token``.
    Triggers Spark jobs.
    """
    indexed_df = materialize(
        documents_df.withColumn("_row", monotonically_increasing_id())
    )
    tokens_df = explode_tokens(indexed_df, "_row", source=source)
    joined_df = join_with_skew_handling(
        tokens_df, lookup_df, "token", "left", unique_lookup=True
    )
    return indexed_df.join(
        joined_df.groupBy("_row").agg(agg_expr), "_row", "left"
    ).drop("_row")


def remove_stop_words(
    tokenized_df: DataFrame,
    stop_words_df: DataFrame,
    *,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add a ``terms`` array of ``tokens`` with stop words removed, preserving order and duplicates."""
    stop_words = [
        row.word for row in stop_words_df.select("word").limit(max_inline + 1).collect()
    ]
    if len(stop_words) <= max_inline:
        return tokenized_df.withColumn(
            "terms", F.filter("tokens", lambda token: ~token.isin(stop_words))
        )
    lookup_df = stop_words_df.select(
        col("word").alias("token"), lit(True).alias("is_stop_word")
    ).distinct()
    term_structs = collect_list(
        when(col("is_stop_word").isNull(), struct("pos", "token"))
    )
    terms_df = aggregate_joined_tokens(
        tokenized_df,
        "tokens",
        lookup_df,
        sort_array(term_structs)["token"].alias("terms"),
    )
    return terms_df.withColumn("terms", coalesce("terms", "tokens"))


def with_terms(
    documents_df: DataFrame, stop_words_df: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Add ``tokens`` and ``terms`` from the column ``text``. These terms are the input to all word-level analysis."""
    return remove_stop_words(with_tokens(documents_df, text=text), stop_words_df)


def explode_terms(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``terms`` into ``(*keep_cols, term)`` rows."""
    return explode_tokens(documents_df, *keep_cols, source="terms").select(
        *keep_cols, col("token").alias("term")
    )


def term_statistics(
    documents_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's total count and document frequency as ``(*group_cols, term, total_count, doc_freq)``.

    A null sentinel term is added once per document, so its ``doc_freq`` is the document count. All counts come
    from a single pass with map-side aggregation, so document-term pairs are never shuffled.
    """
    entries = concat("terms", array_distinct("terms"), array(lit(None)))
    entries_df = documents_df.select(
        *group_cols, array_size("terms").alias("_length"), entries.alias("_listing")
    )
    exploded_df = entries_df.select(
        *group_cols, "_length", posexplode_outer("_listing").alias("_place", "term")
    )
    is_occurrence = col("_place") < col("_length")
    counts = [
        count_if(is_occurrence).alias("total_count"),
        count_if(~is_occurrence).alias("doc_freq"),
    ]
    return exploded_df.groupBy(*group_cols, "term").agg(*counts)


def roll_up_term_statistics(
    stats_df: DataFrame, *group_cols: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Roll up term statistics to the coarser grouping ``group_cols``, with any ``extra`` aggregates."""
    sums = (F.sum(name).alias(name) for name in ("total_count", "doc_freq"))
    return stats_df.groupBy(*group_cols, "term").agg(*sums, *extra)


def most_frequent_terms(
    documents_df: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``(term_index, term, total_count)`` for the ``size`` most frequent ``terms``."""
    counts_df = (
        explode_terms(documents_df).groupBy("term").agg(count("*").alias("total_count"))
    )
    ranked_df = top_n_per_group(counts_df, [], [desc("total_count"), "term"], size)
    return ranked_df.select(
        (col("rank") - 1).alias("term_index"), "term", "total_count"
    )


def smoothed_idf(doc_freq: Column, doc_count: Column) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term that appears in every document."""
    return log((doc_count + 1) / (doc_freq + 1))


def build_vocabulary_table(
    stats_df: DataFrame,
    size: int = VOCABULARY_SIZE,
    group_cols: Sequence[str] = (),
    *,
    corpus_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the ``size`` most frequent terms per group from the output of ``term_statistics``.

    Adds ``term_index`` (0 for the most frequent term), ``documents`` (the group's document count) and ``idf``.
    ``corpus_totals`` maps additional output columns to source columns, read from the group's null sentinel row.
    """
    sort_cols = [col("term").isNotNull(), desc("total_count"), "term"]
    ranked_df = top_n_per_group(
        stats_df, group_cols, sort_cols, size + 1, name="term_index"
    )
    null_first_window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    source_cols = {"documents": "doc_freq", **(corpus_totals or {})}
    with_totals_df = ranked_df.withColumns(
        {
            name: first(source).over(null_first_window)
            for name, source in source_cols.items()
        }
    )
    return with_totals_df.filter(col("term").isNotNull()).withColumns(
        {
            "term_index": col("term_index") - 2,
            "idf": smoothed_idf(col("doc_freq"), col("documents")),
        }
    )
