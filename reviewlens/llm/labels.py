"""Fold assignment by document id, and bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from reviewlens.operators.sampling import sample_exactly
from reviewlens.runtime import materialize_to_parquet

FOLDS = 5
MAX_EXAMPLES = 50_000


def is_in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``FOLDS``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, column: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a hash-based sample of up to ``max_examples`` ids labelled in ``column``.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. The sampled ids, bounded by
    ``max_examples``, are broadcast to avoid shuffling the text.
    """
    label = col(column).cast("int")
    valid_labels = materialize_to_parquet(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )
    sampled_labels = sample_exactly(valid_labels, max_examples, key="doc_id")
    return documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
