"""Text classifier: L2-regularised logistic regression on TF-IDF weights and optional numeric features.

Inputs are cleaned reviews with a ``terms`` column and, for training, the ``is_helpful`` label.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit, when

from reviewlens.defaults import DECISION_THRESHOLD, MAX_ITERATIONS, REG_PARAM
from reviewlens.functions.numeric import finite_or_zero, sigmoid
from reviewlens.functions.vectors import vector_sum
from reviewlens.operators.vectors import Vocabulary, scale_vectors
from reviewlens.runtime import cached

# Reserved feature names in a model table: the intercept, and the prefixes for numeric features and stop words.
# Terms are lower case, so they cannot collide with these.
INTERCEPT = "INTERCEPT"
NUMERIC_PREFIX = "NUMERIC:"
STOP_WORD_PREFIX = "STOP:"


def with_prediction(
    df: DataFrame, margin: Column, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``margin``, the corresponding ``probability`` and the 0/1 ``prediction``."""
    probability = sigmoid(col("margin"))
    prediction_columns = {
        "probability": probability,
        "prediction": (probability > threshold).cast("int"),
    }
    return df.withColumn("margin", margin).withColumns(prediction_columns)


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class."""

    unhelpful: int
    helpful: int

    @classmethod
    def count(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows of ``df`` in each class."""
        return cls(
            *df.agg(*(count_if(col("is_helpful") == label) for label in (0, 1))).first()
        )

    @property
    def rows(self) -> int:
        """Total row count across both classes."""
        return self.unhelpful + self.helpful

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.unhelpful > 0 and self.helpful > 0

    def balancing_weight(self) -> Column:
        """Return the sample weight that gives each class half of the total weight."""
        return self.rows / (
            2
            * when(col("is_helpful") == 1, float(self.helpful)).otherwise(
                self.unhelpful
            )
        )


@dataclass(frozen=True, eq=False)
class LinearWeights:
    """Fitted coefficients and intercept for the ``features`` vector column."""

    coefficients: np.ndarray
    intercept: float

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margin``, ``probability`` and ``prediction``."""
        products = scale_vectors(vectors, "features", self.coefficients, "_products")
        return with_prediction(
            products, self.intercept + vector_sum(col("_products"))
        ).drop("_products", "features")


def fit_weights(
    vectors: DataFrame,
    n_features: int,
    class_sizes: ClassSizes,
    *,
    penalty: float = REG_PARAM,
    max_iterations: int = MAX_ITERATIONS,
    weight: Column | None = None,
) -> LinearWeights:
    """Fit logistic regression on ``features`` vectors of size ``n_features``, given the ``class_sizes``.

    Regularisation applies to standardised features and excludes the intercept. Single-class input gives a model
    that predicts that class with probability 1, and empty input gives a probability of 0.5.
    """
    if not class_sizes.has_both:
        intercept = math.inf if class_sizes.helpful else -math.inf
        return LinearWeights(
            np.zeros(n_features), intercept if class_sizes.rows else 0.0
        )
    estimator = LogisticRegression(
        labelCol="is_helpful",
        weightCol="_weight",
        regParam=penalty,
        maxIter=max_iterations,
        family="binomial",
    )
    weighted = vectors.withColumn("_weight", lit(1.0) if weight is None else weight)
    model = estimator.fit(weighted)
    return LinearWeights(model.coefficients.toArray(), model.intercept)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. Scoring requires no shuffle and supports both batch and streaming DataFrames."""

    vocabulary: Vocabulary
    weights: LinearWeights
    extra_features: tuple[str, ...] = ()
    trained_on: ClassSizes | None = None

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``. Out-of-vocabulary terms are ignored."""
        return self.weights.score(
            self.vocabulary.with_features(reviews, self.extra_features)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model as ``(feature, idf, coefficient)`` rows, to be stored and used by ``score_with_table``."""
        features = [
            *self.vocabulary.terms,
            *(NUMERIC_PREFIX + name for name in self.extra_features),
        ]
        columns = {
            "feature": [*features, INTERCEPT],
            "idf": [*self.vocabulary.idf, *[1.0] * len(self.extra_features), 1.0],
            "coefficient": [
                *self.weights.coefficients[: len(features)],
                self.weights.intercept,
            ],
        }
        return spark.createDataFrame(pa.table(columns))


def fit_classifier(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    extra_features: Sequence[str] = (),
    balance_classes: bool = False,
    penalty: float = REG_PARAM,
    max_iterations: int = MAX_ITERATIONS,
) -> TextClassifier:
    """Fit the classifier on ``train_df``, using a vocabulary built from the same rows. Texts are read only once.

    ``balance_classes`` weights the rows so that the minority helpful class counts as much as the majority class.
    """
    n_features = vocabulary.width(extra_features)
    with cached(
        vocabulary.with_features(train_df, extra_features).select(
            "is_helpful", "features"
        )
    ) as vectors:
        class_sizes = ClassSizes.count(vectors)
        weight = class_sizes.balancing_weight() if balance_classes else None
        weights = fit_weights(
            vectors,
            n_features,
            class_sizes,
            penalty=penalty,
            max_iterations=max_iterations,
            weight=weight,
        )
    return TextClassifier(vocabulary, weights, tuple(extra_features), class_sizes)


def structured_features() -> dict[str, Column]:
    """Return the rating, text length and price features for reviews with a ``price_numeric`` column.

    Missing prices are imputed as 0, and an indicator column distinguishes them from free products.
    """
    price = col("price_numeric")
    return {
        "rating_feature": finite_or_zero(col("rating")),
        "length_feature": length("text"),
        "price_feature": finite_or_zero(price),
        "unpriced_feature": price.isNull().cast("double"),
    }
