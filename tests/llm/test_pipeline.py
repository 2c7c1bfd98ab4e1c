"""Tests that each pipeline stage removes exactly the documents it targets."""

from collections import Counter

import corpus_pipeline
from reviewlens.llm.tables import DOCUMENTS
from reviewlens.runtime import materialize_to_parquet
from tests.llm.corpus import CONFLICTING_COLUMNS

CLEAN = range(100, 160)
TOXIC = range(200, 240)
COPIES = range(400, 470)


def test_stages_drop_low_quality_toxic_and_duplicate_documents_before_packing(
    spark, odd_corpus
):
    long_text_id = 16
    duplicate_row_id = 101
    null_id = None
    expected_ids = {
        "quality_rules": [
            long_text_id,
            null_id,
            *CLEAN,
            duplicate_row_id,
            *COPIES,
            *TOXIC,
        ],
        "toxicity": [long_text_id, null_id, *CLEAN, duplicate_row_id, *COPIES],
        "simhash_near_dedup": [long_text_id, null_id, *CLEAN],
    }
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = source = DOCUMENTS.read(spark, odd_corpus)
    for name, stage in filters:
        docs = materialize_to_parquet(stage(spark, docs, odd_corpus))
        rows = docs.collect()
        assert docs.dtypes == source.dtypes
        assert Counter(row.doc_id for row in rows) == Counter(expected_ids[name]), name
        assert {row[2:] for row in rows} == {tuple(CONFLICTING_COLUMNS)}
    assert {row.doc_id for row in pack(spark, docs, odd_corpus).collect()} == {
        long_text_id,
        null_id,
        *CLEAN,
    }


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
