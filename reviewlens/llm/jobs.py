"""Jobs that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    when,
)

from reviewlens.llm import warc
from reviewlens.llm.bpe_automaton import AutomatonTokenizer, encode_texts
from reviewlens.llm.hyperplanes import find_near_duplicate_vectors
from reviewlens.llm.labels import is_in_fold
from reviewlens.llm.packing import split_into_pieces, pack_pieces
from reviewlens.llm.quality import evaluate_quality, learn_quality_rules
from reviewlens.llm.simhash import find_near_duplicate_groups
from reviewlens.llm.site_templates import extract_main_text, find_templates
from reviewlens.llm.suffix_tree import fit_suffix_tree, score_texts
from reviewlens.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from reviewlens.llm.token_counts import count_tokens
from reviewlens.llm.tokenizer_files import resolve_tokenizer_path
from reviewlens.llm.toxicity import REJECT_THRESHOLD, fit_toxicity, score_toxicity
from reviewlens.runtime import resolve_output_dir
from reviewlens.sources.files import join_path

# Held-out folds for evaluating the classifiers and the language model.
LABEL_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return LABELS.read(spark, data_dir).filter(~is_in_fold(LABEL_TEST_FOLD))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its site template."""
    pages = PAGES.read(spark, data_dir)
    return extract_main_text(pages, find_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the terms and the labelled neighbours that explain the score."""
    documents = DOCUMENTS.read(spark, data_dir)
    scores = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    held_out = is_in_fold(LABEL_TEST_FOLD).alias("held_out")
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted, "terms", "neighbours")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against fixed checks and rules learned from the labels, and report the matching rule."""
    documents = DOCUMENTS.read(spark, data_dir)
    results = evaluate_quality(
        documents, learn_quality_rules(documents, training_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and return metadata for each record read back by offset.

    Payload size and digest are recomputed for responses. Revisit records have no payload, so both come from headers.
    """
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    monolithic_dir = join_path(archive_dir, "monolithic")
    seekable_dir = join_path(archive_dir, "seekable")
    warc.write_archives(PAGES.read(spark, data_dir), monolithic_dir)
    warc.normalise_archives(spark, monolithic_dir, seekable_dir)
    headers = col("headers")
    payload = col("payload")
    is_response = headers["warc-type"] == "response"
    payload_size = when(is_response, length(payload)).otherwise(
        col("http_headers")["content-length"].cast("long")
    )
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, seekable_dir)).select(
        headers["page-id"].cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_response, warc.base32_sha1(payload))
        .otherwise(header_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on documents outside the held-out fold."""
    documents = DOCUMENTS.read(spark, data_dir)
    held_out = is_in_fold(LANGUAGE_TEST_FOLD)
    tree = fit_suffix_tree(documents.filter(~held_out))
    train_tokens = lit(tree.train_tokens).cast("long")
    scores = score_texts(documents, tree).withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed a model's context window."""
    counts = count_tokens(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and the decoded text."""
    tokenizer = AutomatonTokenizer(
        resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return encode_texts(
        DOCUMENTS.read(spark, data_dir), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences, and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of every document."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and flag one per group to keep."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir))
