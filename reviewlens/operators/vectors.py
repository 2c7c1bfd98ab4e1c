"""Count, TF-IDF and feature vectors over a fitted vocabulary.

A vocabulary is bounded by its requested size, so it can be broadcast and documents can be vectorized
without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, inline_outer

from reviewlens.defaults import VOCABULARY_SIZE
from reviewlens.functions.vectors import active_entries
from reviewlens.operators.terms import term_statistics, build_vocabulary_table

# Placeholder for an empty vocabulary; it never matches a token.
_PLACEHOLDER_TERM = "\t"


def _with_vector_size_metadata(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Set size-only metadata on ``vector_col``; MLlib's per-feature attributes would bloat downstream query plans."""
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})


def scale_vectors(
    df: DataFrame, vector_col: str, factors: Sequence[float], output_col: str
) -> DataFrame:
    """Add ``output_col``, the element-wise product of ``vector_col`` and ``factors``."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol=vector_col, outputCol=output_col
    ).transform(df)


def explode_vector(df: DataFrame, vector_col: str, *keep_cols: str) -> DataFrame:
    """Explode the active entries of ``vector_col`` into ``(*keep_cols, index, value)`` rows."""
    entries_df = df.select(
        *keep_cols,
        inline_outer(active_entries(col(vector_col))).alias("index", "value"),
    )
    return entries_df.filter(col("index").isNotNull())


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order, with their IDF weights. Input documents must have a ``terms`` column."""

    terms: tuple[str, ...] = ()
    idf: tuple[float, ...] = ()

    def width(self, extra_features: Sequence[str] = ()) -> int:
        """Return the vector size. MLlib does not support empty vectors, so one with no features holds a single 0."""
        return max(len(self.terms) + len(extra_features), 1)

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Vocabulary":
        """Create a vocabulary from the collected output of ``build_vocabulary_table``."""
        sorted_rows = sorted(rows, key=lambda row: row.term_index)
        return cls(
            tuple(row.term for row in sorted_rows),
            tuple(row.idf for row in sorted_rows),
        )

    def with_counts(
        self, documents_df: DataFrame, output_col: str = "counts"
    ) -> DataFrame:
        """Add a sparse vector of term counts, ignoring out-of-vocabulary terms."""
        # ``from_vocabulary`` would make a JVM call per term. Terms contain no spaces, so pass them as one string.
        jvm = documents_df.sparkSession._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(
            " ".join(self.terms or [_PLACEHOLDER_TERM]), -1
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return _with_vector_size_metadata(
            vectorizer.setInputCol("terms")
            .setOutputCol(output_col)
            .transform(documents_df),
            output_col,
            self.width(),
        )

    def with_tfidf(
        self, documents_df: DataFrame, output_col: str = "tfidf"
    ) -> DataFrame:
        """Add a sparse vector of unnormalised TF-IDF weights (term count times IDF)."""
        counts_df = self.with_counts(documents_df, "_counts")
        return scale_vectors(counts_df, "_counts", self.idf or [0.0], output_col).drop(
            "_counts"
        )

    def with_features(
        self, documents_df: DataFrame, extra_features: Sequence[str] = ()
    ) -> DataFrame:
        """Add a ``features`` vector of TF-IDF weights followed by the numeric columns ``extra_features``.

        A null or NaN in any of these columns causes an error.
        """
        if not extra_features:
            return self.with_tfidf(documents_df, "features")
        tfidf_df = _with_vector_size_metadata(
            self.with_tfidf(documents_df, "_tfidf"), "_tfidf", self.width()
        )
        input_cols = ["_tfidf", *extra_features] if self.terms else list(extra_features)
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return _with_vector_size_metadata(
            assembler.transform(tfidf_df), "features", self.width(extra_features)
        ).drop("_tfidf")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a ``(term_index, term, idf)`` DataFrame with a broadcast hint."""
        columns = {
            "term_index": pa.array(range(len(self.terms)), pa.int32()),
            "term": pa.array(self.terms, pa.string()),
            "idf": pa.array(self.idf, pa.float64()),
        }
        return broadcast(spark.createDataFrame(pa.table(columns)))

    def term_weights(self, documents_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the sparse document-term matrix as ``(*keep_cols, term_index, term, term_count, tfidf)`` rows."""
        counts_df = explode_vector(
            self.with_counts(documents_df, "_counts"), "_counts", *keep_cols
        )
        return counts_df.join(
            self.to_table(documents_df.sparkSession), col("index") == col("term_index")
        ).select(
            *keep_cols,
            "term_index",
            "term",
            col("value").cast("int").alias("term_count"),
            (col("value") * col("idf")).alias("tfidf"),
        )


def fit_vocabulary(documents_df: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
    """Fit a vocabulary of the ``size`` most frequent terms and their IDF in a single pass. Triggers Spark jobs."""
    return Vocabulary.from_rows(
        build_vocabulary_table(term_statistics(documents_df), size).collect()
    )


def fit_vocabularies(
    stats_df: DataFrame, group_col: str, size: int = VOCABULARY_SIZE
) -> dict:
    """Fit one vocabulary per value of ``group_col`` from the output of ``term_statistics``.

    ``group_col`` should have low cardinality. Unseen values default to an empty vocabulary.
    """
    rows_by_group = defaultdict(list)
    for row in build_vocabulary_table(stats_df, size, [group_col]).collect():
        rows_by_group[row[group_col]].append(row)
    return defaultdict(
        Vocabulary,
        {group: Vocabulary.from_rows(rows) for group, rows in rows_by_group.items()},
    )
