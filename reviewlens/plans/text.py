"""Text processing jobs for reviews: tokenization, vocabulary, TF-IDF weights and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from reviewlens.defaults import FIRST_TREND_YEAR, VOCABULARY_SIZE
from reviewlens.operators import keywords, terms
from reviewlens.operators.cleaning import (
    is_posted_since,
    with_date_columns,
    with_text_length,
    with_word_count,
)
from reviewlens.operators.vectors import fit_vocabulary, explode_vector
from reviewlens.plans import inputs


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every clean review into lower-case tokens with their positions."""
    return terms.explode_tokens(
        terms.with_tokens(inputs.texts(spark, data_dir)), "review_id"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from every clean review, preserving token order and duplicates."""
    return inputs.read_documents(spark, data_dir).select(
        "review_id",
        array_size("tokens").alias("token_count"),
        array_size("terms").alias("kept_count"),
        array_join("terms", " ").alias("filtered_text"),
    )


def vocabulary(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """List the most frequent review terms in a deterministic order."""
    return terms.most_frequent_terms(
        inputs.read_documents(spark, data_dir), vocabulary_size
    )


def idf_weights(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute the document frequency and the inverse document frequency of every vocabulary term."""
    term_stats = terms.term_statistics(inputs.read_documents(spark, data_dir))
    return terms.build_vocabulary_table(term_stats, vocabulary_size).select(
        "term", "doc_freq", "idf"
    )


def _compute_term_weights(
    spark: SparkSession, data_dir: str, vocabulary_size: int
) -> DataFrame:
    reviews = inputs.read_documents(spark, data_dir)
    fitted_vocabulary = fit_vocabulary(reviews, vocabulary_size)
    return fitted_vocabulary.term_weights(reviews, "review_id")


def term_counts(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Count each vocabulary term in each clean review to build a sparse document-term matrix."""
    return _compute_term_weights(spark, data_dir, vocabulary_size).select(
        "review_id", "term_index", "term", "term_count"
    )


def tfidf(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute TF-IDF (term count times IDF) for each vocabulary term in each clean review."""
    return _compute_term_weights(spark, data_dir, vocabulary_size).select(
        "review_id", "term", "tfidf"
    )


def assemble_features(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """List the non-zero entries of the feature vectors: TF-IDF weights, then rating, length and word count."""
    reviews = with_word_count(
        with_text_length(inputs.read_training_documents(spark, data_dir))
    )
    fitted_vocabulary = fit_vocabulary(reviews, vocabulary_size)
    vectors = fitted_vocabulary.with_features(
        reviews, ["rating", "text_length", "word_count"]
    )
    entries = explode_vector(vectors, "features", "review_id").filter(col("value") != 0)
    return entries.toDF("review_id", "feature_index", "feature_value")


def top_idf_terms(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """List the vocabulary terms with the highest inverse document frequency."""
    return keywords.top_idf_terms(inputs.read_documents(spark, data_dir), limit=limit)


def keyword_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-IDF terms per cohort (all, helpful, unhelpful), using a separate vocabulary for each."""
    return keywords.keyword_analysis(
        inputs.read_documents(spark, data_dir, "helpful_vote")
    )


def term_helpfulness_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per term to identify terms that distinguish helpful from unhelpful reviews."""
    return keywords.term_helpfulness_lift(
        inputs.read_documents(spark, data_dir, "helpful_vote")
    )


def product_keywords(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """List the terms with the highest TF-IDF weight in each product's reviews."""
    return keywords.product_keywords(
        inputs.read_documents(spark, data_dir, "parent_asin"), limit=limit
    )


def yearly_keywords(
    spark: SparkSession, data_dir: str, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """List the most overrepresented terms in each year to track changes in review language."""
    reviews = with_date_columns(
        inputs.read_documents(spark, data_dir, "timestamp").filter(
            is_posted_since(since)
        )
    )
    return keywords.yearly_keywords(reviews, since=since)
