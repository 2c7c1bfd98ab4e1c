"""Streams end in the batch result, however the rows are cut into batches and wherever a run stops."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewlens.plans import ingest_sql, reports_sql, streams, streams_sql
from reviewlens.sources.tables import (
    REVIEW_LINES,
    REVIEW_UPDATES,
    REVIEWS,
    SAVED_MODEL,
    SCORE_LOG,
    STOP_WORDS,
)
from reviewlens.streaming import ingest, reports
from tests.odd_tables import ALL_TABLES, make_edge_case_rows, make_review, write_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)

STREAMS = {
    streams.stream_land_reviews: (REVIEW_LINES, streams_sql.STREAM_LAND_REVIEWS),
    streams.stream_review_upserts: (REVIEW_UPDATES, ingest_sql.MERGE_REVIEW_UPDATES),
    streams.stream_score_reviews: (REVIEWS, streams_sql.STREAM_SCORE_REVIEWS),
    streams.stream_temporal_trends: (REVIEWS, reports_sql.TEMPORAL_TRENDS),
    streams.stream_helpfulness_reports: (
        REVIEWS,
        streams_sql.STREAM_HELPFULNESS_REPORTS,
    ),
    streams.stream_category_report: (REVIEWS, streams_sql.STREAM_CATEGORY_REPORT),
    streams.stream_rating_alerts: (REVIEWS, streams_sql.STREAM_RATING_ALERTS),
    streams.stream_model_monitor: (SCORE_LOG, streams_sql.STREAM_MODEL_MONITOR),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output: Path) -> None:
    """Make it look as if the run had stopped after writing its last batch, but before recording that."""
    for commits in output.glob("**/checkpoint/commits"):
        last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_restart_replays_a_batch_and_takes_late_files_without_doubling(
    spark, tmp_path, job
):
    streamed, statement = STREAMS[job]
    rows = make_edge_case_rows()
    data_dir = str(tmp_path / "in")
    output = tmp_path / "out"
    for table in ALL_TABLES:
        if table is not streamed:
            write_rows(Path(table.path(data_dir)), table, rows[table.name])
    arriving = rows[streamed.name]
    random.Random(2).shuffle(arriving)

    def deliver(part):
        write_rows(
            Path(streamed.path(data_dir), f"{part}.parquet"),
            streamed,
            arriving[part::3],
        )

    deliver(0)
    deliver(1)
    assert_matches_sql(
        job(spark, data_dir, str(output), files_per_batch=1), data_dir, statement
    )
    delete_last_commit(output)
    deliver(2)
    assert_matches_sql(
        job(spark, data_dir, str(output), files_per_batch=1), data_dir, statement
    )


@pytest.mark.parametrize(
    ("job", "needs"),
    [
        (streams.stream_score_reviews, []),
        (streams.stream_temporal_trends, ["helpful_vote", "timestamp"]),
        (streams.stream_helpfulness_reports, ["helpful_vote", "images"]),
        (streams.stream_category_report, ["helpful_vote", "parent_asin"]),
        (streams.stream_rating_alerts, ["parent_asin", "timestamp"]),
    ],
)
def test_a_stream_needs_only_the_review_columns_that_it_uses(
    spark, odd_dir, tmp_path, job, needs
):
    rows = make_edge_case_rows()
    columns = ["review_id", "rating", "text", *needs]
    for table in ALL_TABLES:
        write_rows(Path(table.path(tmp_path)), table, rows[table.name])
    reviews = pq.read_table(REVIEWS.path(tmp_path))

    pq.write_table(reviews.select(columns[:-1]), REVIEWS.path(tmp_path))
    with pytest.raises(ValueError, match=f"column {columns[-1]} is missing"):
        job(spark, str(tmp_path))
    pq.write_table(reviews.select(columns), REVIEWS.path(tmp_path))
    assert_matches_sql(job(spark, str(tmp_path)), odd_dir, STREAMS[job][1])


def test_a_running_query_raises_an_alert_and_a_late_review_withdraws_it(
    spark, tmp_path
):
    source = Path(REVIEWS.path(tmp_path))
    source.mkdir()
    live = reports.rating_alerts(
        REVIEWS.stream(spark, str(tmp_path)), str(tmp_path / "out"), interval="1 second"
    )

    def alerts_after(name, ratings):
        write_rows(
            source / f"_{name}",
            REVIEWS,
            [make_review(1, rating=rating) for rating in ratings],
        )
        (source / f"_{name}").rename(source / name)
        live.query.processAllAvailable()
        return sorted(
            (str(row.window_start), row.review_count) for row in live.read().collect()
        )

    try:
        assert alerts_after("a.parquet", [2.0, 2.0]) == []
        mondays = ["2023-12-11", "2023-12-18", "2023-12-25", "2024-01-01"]
        assert alerts_after("b.parquet", [3.0]) == [(monday, 3) for monday in mondays]
        assert alerts_after("c.parquet", [5.0]) == []
    finally:
        live.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_lines_that_are_not_clean_are_kept_verbatim(spark, odd_dir, tmp_path):
    stored = ingest.land_reviews(
        REVIEW_LINES.stream(spark, odd_dir), str(tmp_path)
    ).final()
    set_aside = stored.filter("status <> 'clean'").select(REVIEW_LINES.schema.names)
    folders = {path.name for path in tmp_path.glob("table/status=*")}
    assert folders == {"status=clean", "status=dropped", "status=rejected"}
    assert_same_rows(
        set_aside,
        REVIEW_LINES.read(spark, odd_dir).join(set_aside, "line_id", "left_semi"),
    )


def test_one_folder_resumes_across_every_size_of_model_and_stop_list(spark, tmp_path):
    rows = make_edge_case_rows()
    data_dir = str(tmp_path / "in")
    output = tmp_path / "out"
    for table in (SAVED_MODEL, STOP_WORDS):
        write_rows(Path(table.path(data_dir)), table, rows[table.name])
    model = SAVED_MODEL.read(spark, data_dir)
    short_list = STOP_WORDS.read(spark, data_dir)
    long_list = short_list.union(spark.range(5000).selectExpr("concat('unused', id)"))
    runs = [(short_list, 99), (long_list, 99), (short_list, 2), (short_list, 99)]
    for part, (stop_words, inlined) in enumerate(runs):
        write_rows(
            Path(REVIEWS.path(data_dir), f"{part}.parquet"),
            REVIEWS,
            rows["reviews"][part::4],
        )
        live = ingest.score_reviews(
            REVIEWS.stream(spark, data_dir),
            model,
            stop_words,
            str(output),
            max_inline=inlined,
        )
        for scores in (live.final(), spark.read.parquet(str(output / "table"))):
            assert_matches_sql(scores, data_dir, streams_sql.STREAM_SCORE_REVIEWS)
        delete_last_commit(output)


def test_copies_of_a_review_are_thinned_out_in_the_jvm_before_the_shuffle(spark):
    scored = create_df(
        spark, [(1, 0.7, 1)] * 9, "review_id long, probability double, prediction int"
    )
    plan = get_physical_plan(ingest.deduplicate_scores(scored))
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan) and not re.search(
        "Python|Arrow", plan
    )


def test_running_scoring_queries_hand_each_delivery_on_and_stop_together(
    spark, odd_dir, tmp_path
):
    model = SAVED_MODEL.read(spark, odd_dir)
    stop_words = STOP_WORDS.read(spark, odd_dir)
    live = ingest.score_reviews(
        REVIEWS.stream(spark, odd_dir),
        model,
        stop_words,
        str(tmp_path),
        interval="1 second",
    )
    try:
        live.feeder.processAllAvailable()
        live.query.processAllAvailable()
        assert_matches_sql(live.read(), odd_dir, streams_sql.STREAM_SCORE_REVIEWS)
    finally:
        live.stop()
    assert not spark.streams.active
