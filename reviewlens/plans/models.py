"""Jobs that train, apply and validate helpfulness models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.defaults import (
    REG_PARAM,
    REG_PARAM_GRID,
    VOCABULARY_SIZE_GRID,
    VOCABULARY_SIZE,
)
from reviewlens.models import oversampling, scoring, topics, validation
from reviewlens.models.classifier import fit_classifier, structured_features
from reviewlens.models.release import (
    ModelStore,
    promote_if_better,
    with_structured_features,
)
from reviewlens.operators.cleaning import (
    clean_reviews,
    is_clean,
    filter_training_rows,
    with_date_columns,
    with_text_length,
)
from reviewlens.operators.skew import (
    SOURCE_PARTITION_COLUMN,
    repartition_by_key_and_source,
    compute_task_count,
)
from reviewlens.operators.terms import with_terms
from reviewlens.operators.vectors import fit_vocabulary
from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir, materialize_to_parquet
from reviewlens.sources.json_lines import parse_json_lines
from reviewlens.sources.tables import (
    PRODUCTS,
    REVIEW_LINES,
    REVIEW_UPDATES,
    REVIEWS,
    SAVED_MODEL,
)
from reviewlens.stores import current_reviews


def train_helpfulness_model(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    penalty: float = REG_PARAM,
) -> DataFrame:
    """Fit the text classifier on all eligible reviews; its weights can be stored as the ``saved_model`` table."""
    reviews = inputs.read_training_documents(spark, data_dir)
    vocabulary = fit_vocabulary(reviews, vocabulary_size)
    return fit_classifier(reviews, vocabulary, penalty=penalty).to_table(spark)


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text classifier on the training split and score both the training and held-out reviews."""
    reviews = inputs.read_training_documents(spark, data_dir)
    vocabulary = validation.training_vocabulary(reviews)
    scored = validation.fit_and_score(reviews, vocabulary)
    return scored.select(
        "review_id", "is_helpful", "split", "margin", "probability", "prediction"
    )


def class_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score with class weights to improve recall on the minority (helpful) class."""
    reviews = inputs.read_training_documents(spark, data_dir)
    vocabulary = validation.training_vocabulary(reviews)
    scored = validation.fit_and_score(reviews, vocabulary, balance_classes=True)
    return scored.select(
        "review_id", "is_helpful", "split", "probability", "prediction"
    )


def structured_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score on text features combined with rating, text length and product price."""
    featurised = _read_structured_reviews(spark, data_dir)
    vocabulary = validation.training_vocabulary(
        inputs.read_training_documents(spark, data_dir)
    )
    scored = validation.fit_and_score(
        featurised, vocabulary, extra_features=list(structured_features())
    )
    return scored.select(
        "review_id", "is_helpful", "price_numeric", "split", "probability", "prediction"
    )


def _read_structured_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = filter_training_rows(
        inputs.texts(spark, data_dir, "parent_asin", "helpful_vote")
    )
    key_profile = inputs.read_raw_reviews(spark, data_dir, "parent_asin")
    featurised = with_structured_features(
        reviews, PRODUCTS.read(spark, data_dir), key_profile=key_profile
    )
    return with_terms(featurised, inputs.stop_words(spark, data_dir))


def publish_structured_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on text, rating, length and price, publish the model, and score new review lines with the saved copy.

    ``fitted_probability`` is the in-memory model's score, included to verify that saving and loading is lossless.
    """
    lines = parse_json_lines(REVIEW_LINES.read(spark, data_dir), REVIEWS.record)
    stop_words = inputs.stop_words(spark, data_dir)
    vocabulary = fit_vocabulary(inputs.read_training_documents(spark, data_dir))
    features = list(structured_features())
    classifier = fit_classifier(
        _read_structured_reviews(spark, data_dir), vocabulary, extra_features=features
    )
    store = ModelStore(spark, resolve_output_dir(spark, output_dir, "structured_model"))
    store.publish(classifier.to_table(spark), stop_words)

    new_reviews = lines.filter(is_clean()).select(
        "line_id", "text", "rating", "parent_asin"
    )
    featurised = with_structured_features(
        with_text_length(new_reviews), PRODUCTS.read(spark, data_dir)
    )
    fitted_scores = classifier.score(with_terms(featurised, stop_words))
    scored = store.score(
        fitted_scores.select(
            *featurised.columns, col("probability").alias("fitted_probability")
        )
    )
    score_columns = (
        "numeric_margin",
        "margin",
        "probability",
        "prediction",
        "fitted_probability",
    )
    return scored.select(
        "line_id", "rating", "text_length", "price_numeric", *score_columns
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain after review updates and promote the candidate if it ranks new reviews better than the current model."""
    snapshot = inputs.read_raw_reviews(spark, data_dir, "helpful_vote")
    current_model = SAVED_MODEL.read(spark, data_dir)
    updates = REVIEW_UPDATES.needing(
        "update_id", "changed_at", "is_deleted", *snapshot.columns
    ).read(spark, data_dir)
    eligible = materialize_to_parquet(
        filter_training_rows(clean_reviews(current_reviews(snapshot, updates)))
    )
    reviews = with_terms(eligible, inputs.stop_words(spark, data_dir))
    is_new = col("is_new")
    store = ModelStore(spark, resolve_output_dir(spark, output_dir, "active_model"))
    return promote_if_better(
        reviews.filter(~is_new), reviews.filter(is_new), current_model, store
    )


def oversampled_model(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = oversampling.NEIGHBOURS,
    orderings: int = oversampling.ORDERINGS,
    block_size: int = oversampling.BLOCK_SIZE,
    tolerance: float = oversampling.TOLERANCE,
) -> DataFrame:
    """Compare the baseline classifier with one trained with synthetic oversampling of the helpful class."""
    search_params = {
        "neighbours": neighbours,
        "orderings": orderings,
        "block_size": block_size,
        "tolerance": tolerance,
    }
    return oversampling.oversampling_study(
        inputs.read_training_documents(spark, data_dir), **search_params
    )


def tune_model(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZE_GRID,
    penalties: Sequence[float] = REG_PARAM_GRID,
    folds: int = 3,
) -> DataFrame:
    """Tune the classifier's vocabulary size and regularisation strength by cross-validation."""
    reviews = inputs.read_training_documents(spark, data_dir)
    return validation.cross_validate(
        reviews, vocabulary_sizes=vocabulary_sizes, penalties=penalties, folds=folds
    )


def backtest_by_year(
    spark: SparkSession, data_dir: str, *, years: int = 3
) -> DataFrame:
    """Backtest the classifier on each recent year, training on the years before it."""
    reviews = with_date_columns(
        inputs.read_training_documents(spark, data_dir, "timestamp")
    )
    return validation.backtest_by_year(reviews, years=years)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored text model to all clean reviews without refitting it."""
    model = SAVED_MODEL.read(spark, data_dir)
    scored = scoring.score_with_table(inputs.read_documents(spark, data_dir), model)
    return scored.select("review_id", "margin", "probability", "prediction")


def explain_scores(spark: SparkSession, data_dir: str, *, limit: int = 3) -> DataFrame:
    """Return the top positive and negative term contributions to each review's score under the saved model."""
    num_tasks = compute_task_count(
        spark, inputs.read_raw_reviews(spark, data_dir).count()
    )
    partially_deduplicated = repartition_by_key_and_source(
        inputs.read_clean_reviews(spark, data_dir).select("review_id", "text"),
        "review_id",
        num_tasks,
    ).distinct()
    deduplicated = (
        partially_deduplicated.drop(SOURCE_PARTITION_COLUMN)
        .repartition(num_tasks, "review_id")
        .distinct()
    )
    reviews = with_terms(deduplicated, inputs.stop_words(spark, data_dir))
    return scoring.explain_scores(
        reviews, SAVED_MODEL.read(spark, data_dir), limit=limit, tasks=num_tasks
    )


def promising_unvoted_reviews(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return each product's top unvoted reviews, ranked by the saved model's predicted helpfulness."""
    model = SAVED_MODEL.read(spark, data_dir)
    reviews = inputs.read_documents(spark, data_dir, "parent_asin", "helpful_vote")
    return scoring.promising_unvoted_reviews(reviews, model, limit=limit)


def model_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's vocabulary coverage by year to detect when it needs retraining."""
    reviews = with_date_columns(inputs.read_documents(spark, data_dir, "timestamp"))
    return scoring.term_coverage(
        reviews, SAVED_MODEL.read(spark, data_dir), ["review_year"]
    )


def review_topics(spark: SparkSession, data_dir: str, *, count: int = 8) -> DataFrame:
    """Train a topic model with ``count`` topics, such as fit, material and colour, and compare their helpful rates."""
    reviews = inputs.texts(spark, data_dir, "helpful_vote")
    stop_words = inputs.stop_words(spark, data_dir)
    return topics.review_topics(reviews, stop_words, topics=count)
