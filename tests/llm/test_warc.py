"""WARC archives round-trip, and normalisation writes each record as one gzip member at its indexed offset."""

import gzip
import json
import random
import zlib

import pytest
from pyspark.errors import PythonException

from reviewlens.llm import jobs, jobs_sql, warc
from tests.llm.corpus import SCHEMAS
from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql, create_df, settings


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nX-Note: folded\r\n over lines\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic records: one empty, one containing a nested record, and one larger than any buffer.
BLOCKS = {
    "warcinfo": b"",
    "metadata": record("inner", b"x"),
    "resource": random.Random(1).randbytes(3_000_000),
}
RECORDS = [record(record_type, block) for record_type, block in BLOCKS.items()]


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
def test_pages_round_trip_as_response_and_revisit_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_matches_sql(
            jobs.archived_pages(spark, data_dir), data_dir, jobs_sql.ARCHIVED_PAGES
        )


def test_revisits_respect_min_size_and_reference_original_response(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate(["é", "é", "éé", "éé"])
    ]
    warc.write_archives(
        create_df(spark, rows, SCHEMAS["pages"]),
        str(tmp_path / "in"),
        min_revisit_bytes=4,
    )
    warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).collect()
    records.sort(key=lambda row: row.headers["page-id"])
    assert [row.payload.decode() for row in records] == ["é", "é", "éé", ""]
    assert records[3].headers["warc-refers-to"] == records[2].headers["warc-record-id"]


@pytest.mark.parametrize(
    "cut", [0, 100], ids=["one_stream", "member_ends_inside_a_record"]
)
def test_normalise_writes_one_gzip_member_per_record_at_indexed_offset(
    spark, tmp_path, cut
):
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    content = b"".join(RECORDS)
    source.mkdir()
    members = [
        gzip.compress(part, 1) for part in (content[:cut], content[cut:]) if part
    ]
    (source / "crawl.warc.gz").write_bytes(b"".join(members))
    for _ in range(2):
        assert [
            row.records
            for row in warc.normalise_archives(
                spark, str(source), str(target)
            ).collect()
        ] == [3]
    archive, sidecar = sorted(target.iterdir())
    entries = [json.loads(line) for line in sidecar.read_text().splitlines()]
    archive_bytes = archive.read_bytes()
    assert gzip.decompress(archive_bytes) == content
    assert [
        zlib.decompress(archive_bytes[entry["offset"] :][: entry["length"]], 31)
        for entry in entries
    ] == RECORDS

    records = warc.read_records(
        warc.read_index(spark, str(target)).filter("record_type <> 'warcinfo'")
    ).collect()
    assert {row.headers["warc-type"]: row.payload for row in records} == {
        k: v for k, v in BLOCKS.items() if v
    }
    assert records[0].headers["x-note"] == "folded over lines"


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "broken",
    [
        gzip.compress(RECORDS[1])[:-12],
        gzip.compress(RECORDS[1][:-9]),
        gzip.compress(b"<html>\n"),
        RECORDS[0],
    ],
    ids=["cut_stream", "cut_record", "no_archive", "no_gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, broken
):
    (tmp_path / "broken.warc.gz").write_bytes(broken)
    with pytest.raises(PythonException, match="broken.warc.gz is not a whole archive"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*"))
