"""Tests for schema validation, strict JSON parsing, landing jobs and report writers."""

import gzip
import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, unix_millis

from reviewlens.plans import ingest, preparation, reports, studies, text
from reviewlens.sources.json_lines import parse_json_lines
from reviewlens.sources.sinks import write_csv_report, write_json_report, write_table
from reviewlens.sources.tables import (
    PRODUCTS,
    REVIEW_LINES,
    REVIEWS,
    SCORE_LOG,
    SchemaError,
)
from tests.odd_tables import NEW_YEAR_2024_MS, make_review, write_all_tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_df,
    get_physical_plan,
)

# Synthetic, intentionally malformed JSON lines.
MALFORMED_LINES = [
    None,
    "",
    "null",
    '"text"',
    '[{"rating": 5}]',
    '{"rating": 5',
    '{"rating": 5,}',
    '{"rating": 5} trailing',
    '{"rating": 5}, {"rating": 4}',
    '{"rating": 5}]}',
    '{"rating": 5}, {"_end_of_line": 1}]}',
    "{'rating': 5}",
    '{"rating": NaN}',
    '{"rating": "NaN"}',
    '{"rating": "5"}',
    '{"rating": ""}',
    '{"rating": true}',
    '{"helpful_vote": 1.5}',
    '{"timestamp": 99999999999999999999}',
    '{"verified_purchase": 1}',
    '{"verified_purchase": "true"}',
    '{"text": 7}',
    '{"text": {"a": "b"}}',
    '{"title": ["a"]}',
    '{"images": {}}',
    '{"images": ""}',
    '{"images": ["a.jpg"]}',
    '{"images": [[]]}',
    '{"images": [{"image_url": 3}]}',
]


def parse(spark, lines):
    return parse_json_lines(
        create_df(spark, zip(lines), "line string"), REVIEWS.record
    ).collect()


def test_malformed_lines_are_flagged_unreadable(spark):
    for row in parse(spark, MALFORMED_LINES):
        assert row[1:] == (False, *[None] * len(REVIEWS.record)), row.line


def test_parsing_preserves_values_of_valid_lines(spark):
    line = r' {"images": [null, {"x": 1}], "crawl": {"text": 1}, "text": "É \"7\"\n😍", "title": "7", "rating": 4} '
    full, empty, nulls = parse(
        spark, [line, "{}", '{"text": null, "images": null, "_end_of_line": []}']
    )
    assert (full.is_readable, full.rating, full.title, full.text) == (
        True,
        4.0,
        "7",
        'É "7"\n😍',
    )
    assert full.images == [None, (None, None)]
    assert empty[1:] == nulls[1:] == (True, *[None] * len(REVIEWS.record))


def test_json_is_parsed_once_with_downstream_filter(spark, odd_dir):
    valid_df = parse_json_lines(
        REVIEW_LINES.read(spark, odd_dir), REVIEWS.record
    ).filter("is_readable")
    assert get_physical_plan(valid_df).count("from_json") == 1


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = (
        create_df(spark, [make_review(1)], REVIEWS.schema)
        .drop("text")
        .withColumn("rating", lit("five"))
    )
    with pytest.raises(SchemaError, match="rating is string.*text is missing"):
        REVIEWS.conform(invalid_df)
    with pytest.raises(SchemaError, match="products: column price is double"):
        PRODUCTS.conform(create_df(spark, [], "parent_asin string, price double"))


def test_jobs_require_only_used_columns_and_write_jobs_report_all_missing_columns(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    schema = "parent_asin string, rating int, text string, helpful_vote int"
    create_df(
        spark, [("P1", 5, "Soft scarf", 2), ("P2", 1, "Torn", 0)], schema
    ).write.parquet(REVIEWS.path(data_dir))
    assert ingest.scan_reviews(spark, data_dir).count() == 2
    assert_same_rows(
        text.tokenize(spark, data_dir).drop("review_id"),
        [(0, "soft"), (1, "scarf"), (0, "torn")],
    )
    assert_same_rows(
        reports.helpfulness_by_rating(spark, data_dir),
        [(1.0, 0.0, 0.0, 1), (5.0, 1.0, 2.0, 1)],
    )
    with pytest.raises(SchemaError, match="reviews: column images is missing$"):
        reports.photo_impact(spark, data_dir)
    for job in (
        ingest.validate_inputs,
        preparation.enriched_reviews,
        studies.report_bundle,
    ):
        with pytest.raises(
            SchemaError,
            match="images is missing.*timestamp is missing.*verified_purchase is missing",
        ):
            job(spark, data_dir)


def test_conform_accepts_narrow_numeric_types_extra_columns_and_missing_optional_columns(
    spark,
):
    overrides = {
        "rating": lit(4),
        "helpful_vote": lit(2),
        "images": lit(["a.jpg"]),
        "extra": lit("kept"),
    }
    conformed = REVIEWS.conform(
        create_df(spark, [make_review(1)], REVIEWS.schema)
        .drop("asin")
        .withColumns(overrides)
    )
    assert {
        ("rating", "double"),
        ("helpful_vote", "bigint"),
        ("extra", "string"),
    } <= set(conformed.dtypes)


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    schema = "review_id long, model_name string, scored_at timestamp_ntz, probability double, audit_votes long"
    score_log = SCORE_LOG.conform(
        create_df(spark, [(1, "m", datetime(2024, 1, 1), 0.5, 0)], schema)
    )
    assert score_log.select(unix_millis("scored_at")).first()[0] == NEW_YEAR_2024_MS


def test_generated_review_id_is_shared_only_by_duplicates(spark):
    rows = [
        make_review(1),
        make_review(2),
        make_review(3, title=None, text="a"),
        make_review(4, title="a", text=None),
    ]
    first, duplicate, *others = REVIEWS.conform(
        create_df(spark, rows, REVIEWS.schema).drop("review_id")
    ).collect()
    assert first.review_id == duplicate.review_id
    assert len({row.review_id for row in (first, *others)}) == 3


@pytest.mark.parametrize(
    "job", [ingest.land_reviews, ingest.land_products, ingest.land_parquet]
)
def test_landing_is_idempotent_and_recovers_from_partial_write(
    spark, odd_dir, small_dir, tmp_path, job
):
    landed = job(spark, odd_dir, str(tmp_path)).collect()
    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(job(spark, small_dir, str(tmp_path)), landed)
    assert get_file_mtimes(tmp_path) == mtimes

    for marker in tmp_path.rglob("_SUCCESS"):
        marker.unlink()
    next(tmp_path.rglob("part-*.parquet")).unlink()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), landed)
    assert_same_rows(
        job(spark, small_dir, str(tmp_path), overwrite=True), job(spark, small_dir)
    )


def test_landing_preserves_images_and_rejected_lines_verbatim(spark, odd_dir, tmp_path):
    ingest.land_reviews(spark, odd_dir, str(tmp_path))
    source = {row.line_id: row for row in REVIEW_LINES.read(spark, odd_dir).collect()}
    landed, rejected = (
        spark.read.parquet(f"{tmp_path}/landed_reviews/status={status}").collect()
        for status in ("landed", "rejected")
    )
    assert len(landed) + len(rejected) == len(source)
    assert all(
        (row.line_id, row.source_file, row.line) == source[row.line_id]
        for row in rejected
    )
    assert all(
        row.asDict(True)["images"] == json.loads(source[row.line_id].line).get("images")
        for row in landed
    )


def test_json_lines_files_land_as_parquet_data_dir(spark, tmp_path):
    record = json.dumps(
        {"rating": 4, "text": "été", "parent_asin": "P1"}, ensure_ascii=False
    )
    (tmp_path / "reviews.jsonl.gz").write_bytes(
        gzip.compress(f"{record}\n{record[:9]}\n{record}\n".encode())
    )
    (tmp_path / "products.jsonl").write_text('{"parent_asin": "P1", "price": "$3.50"}')
    assert_same_rows(
        ingest.land_parquet(spark, str(tmp_path), str(tmp_path)),
        [("reviews", 2), ("products", 1)],
    )

    landed_dir = str(tmp_path / "raw")
    assert_same_rows(
        spark.read.parquet(f"{landed_dir}/reviews_rejected.parquet"),
        [("reviews.jsonl.gz", record[:9])],
    )
    first, duplicate = preparation.attach_products(spark, landed_dir).collect()
    assert first == duplicate and first.price_numeric == 3.5


def test_enrichment_validates_before_overwriting_and_passes_columns_through(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    target = tmp_path / "out"
    create_df(spark, [make_review(1)], REVIEWS.schema).drop("timestamp").write.parquet(
        REVIEWS.path(source)
    )
    with pytest.raises(SchemaError, match="timestamp"):
        preparation.enriched_reviews(spark, source, str(target))
    assert not target.exists()

    for review_id in (1, 2):
        data_dir = write_all_tables(
            tmp_path / str(review_id), {"reviews": [make_review(review_id)]}
        )
        preparation.enriched_reviews(spark, data_dir, str(target))
    output_df = spark.read.parquet(str(target / "enriched_reviews"))
    assert_same_rows(
        output_df.select("review_id", "user_id", "word_count"), [(2, "U1", 3)]
    )


def test_overwrite_rejects_non_table_paths_and_source_dir(spark, small_dir, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(target))
    assert notes.read_text() == "keep me"

    ingest.land_parquet(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="own source"):
        ingest.land_parquet(
            spark, (tmp_path / "raw").as_uri(), str(tmp_path), overwrite=True
        )


def test_csv_report_round_trips_as_single_sorted_file(spark, tmp_path):
    rows = [(None, None, 0.1 + 0.2), (False, "", None), (True, ' a, "b"\nc ', math.nan)]
    schema = "flag boolean, label string, value double"
    write_csv_report(
        create_df(spark, [(True, "earlier", 1.0)], schema),
        str(tmp_path),
        "report",
        ["flag"],
    )
    output_df = write_csv_report(
        create_df(spark, rows[::-1], schema).repartition(3),
        str(tmp_path),
        "report",
        ["flag"],
    )
    assert_same_rows(
        output_df, [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.csv"]
    assert (
        (tmp_path / "report.csv")
        .read_text()
        .startswith("flag,label,value\n,,0.30000000000000004\n")
    )


def test_json_report_is_written_as_plain_object(spark, tmp_path):
    write_json_report(
        create_df(spark, [(1 / 3, None)], "f1 double, tp long"),
        str(tmp_path),
        "metrics",
    )
    assert json.loads((tmp_path / "metrics.json").read_text()) == {
        "f1": 1 / 3,
        "tp": None,
    }


def test_report_is_replaced_when_filesystem_lacks_rename_with_overwrite(
    spark, tmp_path
):
    conf = spark._jsc.hadoopConfiguration()
    key = "fs.AbstractFileSystem.file.impl"
    original_impl = conf.get(key)
    conf.unset(key)
    try:
        for count in (1, 2):
            write_json_report(
                create_df(spark, [(count,)], "tp long"), str(tmp_path), "metrics"
            )
    finally:
        conf.set(key, original_impl)
    assert [json.loads(path.read_text()) for path in tmp_path.glob("[!.]*")] == [
        {"tp": 2}
    ]
