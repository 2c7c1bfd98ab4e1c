"""Pipeline from raw documents to training sequences: quality and toxicity filters, near-deduplication, packing.

Each stage consumes the full output of the previous one. The filtering stages preserve the input schema and filter
individual rows, so ids may be null or duplicated. The first stage drops null and empty texts, and the third drops
duplicate rows. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reviewlens.llm.jobs import PACKING_TOKENIZER, training_labels
from reviewlens.llm.packing import split_into_pieces, pack_pieces
from reviewlens.llm.quality import drop_low_quality, learn_quality_rules
from reviewlens.llm.simhash import drop_near_duplicates
from reviewlens.llm.tables import DOCUMENTS
from reviewlens.llm.tokenizer_files import resolve_tokenizer_path
from reviewlens.llm.toxicity import drop_toxic, fit_toxicity
from reviewlens.runtime import materialize_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or match a rule learned from the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, training_labels(spark, sf_dir))
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, checksum each chunk, and pack them into training sequences."""
    return pack_pieces(
        split_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
