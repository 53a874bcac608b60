"""WARC (ISO 28500) file I/O and a content-addressed archive for WARC records.

A record is represented by two binary columns. ``header`` holds every byte before the payload (the WARC header and the
HTTP header, if any), and ``payload`` holds the rest of the block. An archive stores each distinct payload once, keyed
by its SHA-256, and the exact headers in a separate table. Joining the two reconstructs the records byte for byte.
Payloads are bucketed by digest, so they are shuffled once on write and never on read.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tillwright.llm.words import CHUNK_BYTES, iter_chunks
from tillwright.operators.joins import join_many_to_one
from tillwright.operators.ordered import top_per_key
from tillwright.session import (
    eager_shuffle_cleanup,
    materialize,
    release_materialized,
    using_settings,
)
from tillwright.sources import files

PAGE_ID_FIELD = "WARC-Page-ID"
# Standard profile URI for a revisit record whose payload is identical to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_BUCKETS = 100_000
# Without concurrent writers, Spark sorts all of a task's rows by output file before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_BLOCK = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


def _content_address(payload: Column) -> list[Column]:
    """Return the payload's SHA-256 digest and an independent checksum for detecting digest collisions."""
    return [
        unhex(sha2(payload, 256)).alias("digest"),
        xxhash64(payload).alias("checksum"),
    ]


def _binary_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("binary"), lit(b""))


@dataclass(frozen=True)
class Archive:
    """A write-once, content-addressed archive in the directory ``path``. The write is atomic."""

    spark: SparkSession
    path: str

    def store_records(self, records: DataFrame) -> None:
        """Store the ``header`` and ``payload`` of every row, including duplicates.

        Nulls are treated as empty, and other columns are ignored.
        """
        payload = _binary_or_empty("payload").alias("payload")
        self._store(
            records.select(
                _binary_or_empty("header").alias("header"), *_content_address(payload)
            ),
            records.select(payload),
        )

    def store_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        captured_at: str = "1970-01-01T00:00:00Z",
    ) -> None:
        """Store one record per row, dated ``captured_at``, with the UTF-8 encoded ``html`` as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID becomes a
        response record and the rest become revisits that refer to it. Pages with smaller payloads or a null ID are
        always responses. Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and whitespace in
        URLs is percent-encoded. Duplicate rows produce duplicate records, other columns are ignored, and empty input
        produces an empty archive.
        """
        payload = _binary_or_empty("html").alias("payload")
        size = length(payload).alias("size")
        sha1 = F.sha1(payload).alias("sha1")
        captures = materialize(
            pages.select(
                col("page_id").cast("long"),
                "url",
                size,
                sha1,
                *_content_address(payload),
            )
        )
        large_payload_groups = captures.filter(
            col("size") >= min_revisit_bytes
        ).groupBy("digest", "checksum")
        originals = large_payload_groups.agg(
            F.max("page_id").alias("original"), count("*").alias("copies")
        ).filter("copies > 1")
        joined = join_many_to_one(captures, originals, ["digest", "checksum"], "left")

        is_revisit = col("page_id") < col("original")
        address_cols = [
            when(is_revisit, empty_hash).otherwise(col(name)).alias(name)
            for name, empty_hash in zip(
                ("digest", "checksum"), _content_address(lit(b""))
            )
        ]
        headers = joined.select(
            _page_header(is_revisit, captured_at).cast("binary").alias("header"),
            *address_cols,
        )
        self._store(headers, pages.select(payload))
        release_materialized(captures)

    def records(self) -> DataFrame:
        """Read the ``header`` and ``payload`` of every record. The read fails if a payload is missing or corrupt."""
        headers = self.spark.read.schema(
            "header binary, digest binary, checksum long"
        ).parquet(f"{self.path}/headers")
        is_empty = col("digest") == _content_address(lit(b""))[0]
        payload_headers = headers.filter(~is_empty)
        n_buckets = self._buckets()

        # A bucket cannot be split, so records with skewed digests go through a separate, salted join.
        # There are fewer skewed digests than buckets.
        digest_counts = payload_headers.groupBy("digest").count()
        skewed_digests = materialize(
            digest_counts.filter(
                col("count") > max(headers.count() / n_buckets, 1)
            ).select("digest")
        )
        unskewed_headers = payload_headers.join(
            broadcast(skewed_digests), "digest", "left_anti"
        ).repartition(n_buckets, "digest")
        joined = unskewed_headers.join(self.payloads().hint("merge"), "digest", "left")
        if not skewed_digests.isEmpty():
            skewed_inputs = (
                df.join(broadcast(skewed_digests), "digest", "left_semi")
                for df in (payload_headers, self.payloads())
            )
            joined = joined.unionByName(
                join_many_to_one(*skewed_inputs, ["digest"], "left")
            )

        digest, checksum = _content_address(col("payload"))
        integrity_error = raise_error(
            concat(lit("payload missing or altered: "), F.hex("digest"))
        )
        verified_payload = when(
            (digest == col("digest")) & (checksum == col("checksum")), col("payload")
        )
        verified_records = joined.select(
            "header", verified_payload.otherwise(integrity_error).alias("payload")
        )
        return verified_records.union(
            headers.filter(is_empty).select("header", lit(b""))
        )

    def payloads(self) -> DataFrame:
        """Read the ``digest`` and ``payload`` of each distinct non-empty payload."""
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (digest BINARY, payload BINARY) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets()} BUCKETS LOCATION :path",
                {"path": files.qualify_path(self.spark, f"{self.path}/payloads")},
            )
            return self.spark.table(table_name)

    def _buckets(self) -> int:
        return int(files.read_text(self.spark, f"{self.path}/buckets"))

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        # With one bucket per shuffle partition, the deduplication shuffle also buckets the payloads.
        n_buckets = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
        )
        hashed_payloads = payloads.filter(length("payload") > 0).select(
            *_content_address(col("payload")), "payload"
        )
        distinct_payloads = top_per_key(
            hashed_payloads, ["digest"], ["checksum"], 1, "rank"
        ).select("digest", "payload")
        with files.staged(self.spark, self.path) as staging, eager_shuffle_cleanup(
            self.spark
        ):
            with self._table_name() as table_name:
                writer = (
                    distinct_payloads.write.bucketBy(n_buckets, "digest")
                    .sortBy("digest")
                    .format("parquet")
                )
                writer.saveAsTable(
                    table_name,
                    path=files.qualify_path(self.spark, f"{staging}/payloads"),
                    compression="zstd",
                )
            headers.write.parquet(f"{staging}/headers", compression="zstd")
            files.write_text(self.spark, f"{staging}/buckets", str(n_buckets))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. The table is external, so dropping it preserves the files.
        """
        name = f"archive_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from a page and its payload, so a revisit can derive it without reading the record."""
    name_hash = md5(
        concat_ws(
            ":", coalesce(col(page_id_col).cast("string"), md5("url")), F.hex("digest")
        )
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header(is_revisit: Column, captured_at: str) -> Column:
    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))

    target_uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for char in "\t\n\r ":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": target_uri,
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size").cast("long")),
    }
    return concat(format_header("WARC/1.1", fields), http_header)


def header_field(name: str) -> Column:
    """Extract a field from the WARC section of the ``header`` column, or null if it is missing."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r?\n)*?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(col("header").cast("string"), pattern, 1), lit(""))


def write_warc_files(
    records: DataFrame, path: str, level: int = 3, file_bytes: int = 64 << 20
) -> None:
    """Write a new directory of ``.warc.gz`` files, with one gzip member per record.

    Regardless of partition size, tasks roll over to a new file before exceeding ``file_bytes``, so that a single task
    can read each file back. A record over that limit gets its own file. Nulls are treated as empty, and empty input
    produces no files.
    """

    # Spark's text writer gives atomic, retryable output on any file system, but appends a separator to each row. We use
    # a zero byte: gzip members under 16 MB already end in one, and any that don't get an empty member that does.
    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + _RECORD_END, level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_index, current_bytes = 0, 0
        for chunk in iter_chunks(batches, "record"):
            rows = []
            for compressed in map(compress_record, chunk["record"].to_pylist()):
                if current_bytes and current_bytes + len(compressed) > file_bytes:
                    file_index, current_bytes = file_index + 1, 0
                current_bytes += len(compressed)
                rows.append({"volume": file_index, "member": compressed[:-1]})
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({"volume": pa.int64(), "member": pa.binary()})
            )

    serialized = records.select(
        concat(_binary_or_empty("header"), _binary_or_empty("payload")).alias("record")
    )
    gzip_members = serialized.mapInArrow(
        compress_batches, "volume long, member binary"
    ).select("volume", col("member").cast("string"))
    spark = records.sparkSession
    with files.staged(spark, path) as staging, eager_shuffle_cleanup(
        spark
    ), using_settings(spark, _CONCURRENT_WRITER_CONF):
        gzip_members.write.partitionBy("volume").text(
            staging, compression="none", lineSep="\0"
        )
        for partition_dir in files.list_names(spark, staging, "volume=*"):
            suffix = f"{int(partition_dir.removeprefix('volume=')):05}.warc.gz"
            for name in files.list_names(
                spark, f"{staging}/{partition_dir}", "part-*.txt"
            ):
                files.publish(
                    spark,
                    f"{staging}/{partition_dir}/{name}",
                    f"{staging}/{name.split('.')[0]}-{suffix}",
                )
            fs, partition_path = files.get_fs_and_path(
                spark, f"{staging}/{partition_dir}"
            )
            fs.delete(partition_path, False)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in the plain or gzipped WARC files at ``path``.

    A task loads an entire file into memory and decompresses it record by record, so files must be under 2 GB on disk.
    The read fails if a file is truncated or malformed.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            buffer, buffered_bytes = [], 0
            for record in _parse_records(stream):
                buffer.append(record)
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(parse_files, "header binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    for line in stream:
        if not line.strip():
            continue
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not (header.startswith(b"WARC/") and length_match and line):
            raise ValueError(f"malformed WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"WARC record is cut off: {header[:80]!r}")
        http_end = _HTTP_HEAD_END.search(block) if _HTTP_BLOCK.search(header) else None
        payload_offset = http_end.end() if http_end else 0
        yield {
            "header": header + block[:payload_offset],
            "payload": block[payload_offset:],
        }


def list_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for each record written by :meth:`Archive.store_pages`.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the bytes read. For a revisit, they come from
    the referenced response, whose page ID is in ``refers_to``.
    """
    metadata = materialize(
        records.select(
            header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            coalesce(
                header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
            ).alias("holder"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata.filter(~is_revisit)
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = metadata.filter(is_revisit).select("page_id", "record_type", "holder")
    resolved_revisits = join_many_to_one(revisits, response_lookup, ["holder"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )
