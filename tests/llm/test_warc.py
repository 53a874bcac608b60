"""Tests for WARC I/O and the content-addressed archive. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns
from tests.rows import make_df
from tillwright.llm import queries, warc


def record(warc_type, block, content_type="application/http; msgtype=response"):
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nX-Odd:   kept \r\ncontent-type: {content_type}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_gzip_members(directory):
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_records_round_trip_exactly_and_payloads_are_deduplicated(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n\0"
    records = [
        record("response", b"HTTP/1.1 200 OK\r\nX: %d\r\n\r\n" % n + binary)
        for n in [*range(30), 0]
    ]
    records += [
        record("warcinfo", b"a: b\r\n\r\nc", "text/plain"),
        record("request", b"GET / HTTP/1.1\r\n\r\n"),
    ]
    records += [
        record("resource", b"x" * 17_000_000, "text/plain"),
        record("metadata", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:20]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[20:]))
    )

    archive = warc.Archive(spark, str(tmp_path / "an archive"))
    archive.store_records(warc.read_warc_files(spark, str(tmp_path / "in")))
    assert archive.payloads().count() == 3
    warc.write_warc_files(archive.records(), str(tmp_path / "out"))
    assert sorted(filter(None, read_gzip_members(tmp_path / "out"))) == sorted(records)


def test_large_partition_is_split_into_size_limited_files(spark, tmp_path):
    blocks = [random.Random(n).randbytes(9000 if n == 40 else 700) for n in range(400)]
    records = [record("resource", block, "text/plain") for block in blocks]
    rows = [
        (raw_record[: -len(block) - 4], block)
        for raw_record, block in zip(records, blocks)
    ]
    output_dir = tmp_path / "out"
    single_partition_df = spark.createDataFrame(
        rows, "header binary, payload binary"
    ).coalesce(1)
    warc.write_warc_files(single_partition_df, str(output_dir), file_bytes=4000)

    *regular_files, largest_file = sorted(
        output_dir.glob("*.warc.gz"), key=lambda file: file.stat().st_size
    )
    assert len(regular_files) == 100 and regular_files[-1].stat().st_size <= 4000
    assert gzip.decompress(largest_file.read_bytes()) == records[40]
    assert not any(entry.is_dir() for entry in output_dir.iterdir())
    assert_rows_equal(warc.read_warc_files(spark, str(output_dir)), rows)


def test_large_duplicate_pages_become_revisit_records_of_highest_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "http://a.test/\r\nWARC-Type: x", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (2, "", large_html),
    ]
    rows += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (7, "u", ""),
        (None, "u", large_html),
    ]
    archive = warc.Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, rows), "digest", "payload", "size"
        )
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    revisits = dict.fromkeys([1, 2], ("revisit", 3))
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, data in payloads
    ]
    assert_rows_equal(warc.list_pages(archive.records()), expected)


def test_archive_uses_bucketed_scan_and_detects_altered_payloads(spark, tmp_path):
    archive = warc.Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(make_df(spark, PAGES_SCHEMA, [(1, "u", "original")]))
    assert (
        "Bucketed: true"
        in archive.records()._jdf.queryExecution().executedPlan().toString()
    )
    for file in (tmp_path / "archive" / "payloads").glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.set_column(
                1, "payload", pa.array([b"altered"] * len(table), pa.binary())
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="payload missing or altered"):
        archive.records().collect()


def test_truncated_file_is_rejected(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("resource", b"0123456789")[:-9])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_archive(spark, str(tmp_path)).isEmpty()


def test_warc_archive_query_matches_sql(spark, tiny_data):
    assert_matches_sql(
        queries.warc_archive(spark, tiny_data), queries.PAGE_RECORDS_SQL, tiny_data
    )
