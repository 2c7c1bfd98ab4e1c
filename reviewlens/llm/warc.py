"""Web archives (WARC 1.1): writing pages, making monolithic gzip files seekable, and reading by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
``normalise_archives`` decompresses such a file once, rewrites each record as a separate gzip member, and stores the
member offsets in a sidecar index. ``read_records`` can then distribute any subset of records across tasks.

Tasks access the archives through ``pyarrow.fs``, so they must be on a filesystem that it supports.
"""

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    transform,
    translate,
    when,
)

from reviewlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    sanitise_text,
)
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import get_shuffle_parallelism, materialize_to_parquet
from reviewlens.sources.files import join_path, exists, qualify_path

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
COMPRESSION_LEVEL = 4
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's ``conv`` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in upper-case base 32, as used in WARC digests.

    Each group of ten hex digits converts to eight base-32 digits.
    """
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = concat_ws(
        "", transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    )
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    directory: str,
    *,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> None:
    """Write one record per row of ``pages`` ``(page_id, url, html)`` to monolithic gzip files in a new ``directory``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response, and the others as revisit records that refer to it and omit the payload. Rows sharing that id are all
    responses, and null ids sort last. Null HTML becomes empty, a null URL becomes ``about:blank``, and whitespace
    in URLs is percent-encoded. Other columns are ignored, and empty input writes no records.
    """
    rows = pages.select("page_id", "url", sanitise_text("html").alias("payload"))
    rows = rows.withColumns(
        {"digest": base32_sha1(col("payload")), "size": octet_length("payload")}
    )
    keys = materialize_to_parquet(
        rows.drop("payload").filter(col("size") >= min_revisit_bytes)
    )
    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
        "original"
    )
    duplicate_digests = (
        keys.groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    duplicates = join_with_skew_handling(
        keys,
        materialize_to_parquet(duplicate_digests.drop("copies")),
        "digest",
        "inner",
        unique_lookup=True,
    )
    revisits = materialize_to_parquet(duplicates.filter(is_revisit))

    join_key = concat_ws(":", "digest", "page_id").alias("key")
    responses = (
        rows.select("*", join_key)
        .join(revisits.select(join_key), "key", "left_anti")
        .drop("key")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        _format_record(date)
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        directory, compression="gzip", lineSep=2 * _CRLF
    )


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source`` into ``target`` with one gzip member per record, plus its index.

    Returns ``(source, archive, records)``. Record bytes are preserved regardless of the source's member boundaries.
    Data is streamed, so neither files nor records need to fit in memory. Files are renamed into place only when
    complete, and task retries are idempotent. A truncated or malformed archive fails the job with an error naming it.
    """
    files = (
        spark.read.format("binaryFile")
        .load(source, pathGlobFilter="*.gz")
        .select("path")
    )
    rewrite = partial(
        _normalise_files, target=qualify_path(spark, target), level=compression_level
    )
    return materialize_to_parquet(
        map_batches(files, rewrite, "source string, archive string, records long")
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the sidecar indexes in ``directory`` into one DataFrame of ``INDEX_SCHEMA``, with full archive paths."""
    if not exists(spark, directory):
        return spark.createDataFrame([], INDEX_SCHEMA)
    entries = spark.read.json(
        directory, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", concat(lit(join_path(qualify_path(spark, directory), "")), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``RECORD_SCHEMA``, with lower-cased header names.

    The payload is the HTTP body, or the entire content block for non-HTTP records.
    """
    offset_bucket = floor(col("offset") / _BUFFER_BYTES).alias("stretch")
    entries = index.select("archive", offset_bucket, "offset", "length")
    repartitioned = entries.repartition(
        get_shuffle_parallelism(index.sparkSession), "archive", "stretch"
    )
    return map_batches(
        repartitioned.sortWithinPartitions("archive", "offset"),
        _read_members,
        RECORD_SCHEMA,
    )


def _format_record(date: str) -> Column:
    """Format a WARC record without its trailing blank line. Null-valued header fields are omitted."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))

    def build_record_id(page_id: Column, url: Column) -> Column:
        hex_digest = md5(concat_ws(" ", "digest", page_id, url))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    def format_target_uri(url: Column) -> Column:
        for char in " \t\r\n":
            url = replace(url, lit(char), lit(quote(char)))
        return coalesce(url, lit("about:blank"))

    original = col("original")
    is_revisit = col("original").isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(col("page_id"), col("url")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": format_target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, build_record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, format_target_uri(original["url"])
        ),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat_ws("", format_header("WARC/1.1", fields), http_header, "payload")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not percent-encoded, to a filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(quote(path, safe=":/@"))


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, and rename the file to ``path`` once it closes successfully."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(posixpath.dirname(fs_path))
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f"_unfinished-{uuid.uuid4().hex}"
    )
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def _normalise_files(batches: Batches, target: str, level: int) -> Iterator[Columns]:
    for batch in batches:
        for source in batch["path"].to_pylist():
            stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", posixpath.basename(source))
            archive = join_path(
                target, f"{stem}-{zlib.crc32(source.encode()):08x}.warc.gz"
            )
            try:
                n_records = _normalise_archive(source, archive, level)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{source} is not a whole archive: {error}") from error
            yield [source], [archive], [n_records]


def _normalise_archive(source: str, archive: str, level: int) -> int:
    """Rewrite one archive and return its record count.

    The index is committed last, so it never exists without its archive.
    """
    fs, fs_path = _resolve_filesystem(source)
    n_records = offset = 0
    with (
        fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        ) as decompressed,
        _open_atomic_output(archive + INDEX_SUFFIX) as index,
        _open_atomic_output(archive) as output,
    ):
        while header := _read_header(decompressed):
            fields = _parse_header_fields(header)
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            length = output.write(compressor.compress(header))
            for chunk in _read_block(decompressed, fields):
                length += output.write(compressor.compress(chunk))
            length += output.write(
                compressor.compress(_BLANK_LINE) + compressor.flush()
            )
            entry = {
                "archive": posixpath.basename(archive),
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            n_records, offset = n_records + 1, offset + length
    return n_records


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's version line, header fields and trailing blank line. Return empty bytes at EOF."""
    header = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not header and line.isspace():
            continue
        header += line
        if not header.startswith(b"WARC/") or len(header) > _MAX_HEADER_BYTES:
            raise ValueError(f"no record header begins with {header[:40]!r}")
        if line in (b"\r\n", b"\n"):
            return header
    if header:
        raise EOFError("the last header is cut off")
    return header


def _read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record states no Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
            raise EOFError("the last record is cut off")
        remaining -= len(chunk)
        yield chunk


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, joining folded lines. Duplicate names keep the last value."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _read_members(batches: Batches) -> Iterator[Columns]:
    """Fetch the requested gzip members with one range read per archive and offset bucket."""
    for (archive, _), group_batches in iter_sorted_groups(
        batches, ["archive", "stretch"]
    ):
        entries = pa.concat_batches(list(group_batches))
        offsets, lengths = entries["offset"].to_numpy(), entries["length"].to_numpy()
        starts = offsets - offsets[0]
        fs, fs_path = _resolve_filesystem(archive)
        with fs.open_input_file(fs_path) as file:
            buffer = file.read_at(starts[-1] + lengths[-1], offsets[0])
        records = [
            _parse_member(buffer[start : start + length])
            for start, length in zip(starts, lengths)
        ]
        yield entries["archive"], offsets, *map(list, zip(*records))


def _parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    record = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    fields = _parse_header_fields(_read_header(record))
    block = b"".join(_read_block(record, fields))
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, body = block.partition(_BLANK_LINE)
    return fields, _parse_header_fields(http_header), body
