"""Write web pages as WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, so files are splittable without an index: each task scans its byte range for
the first valid member and reads the records that start within the range. Tasks access files through PyArrow, which
supports shared mounts, HDFS, S3 and Google Cloud Storage.
"""

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dunlin.llm.arrays import rebatch_by_size
from dunlin.llm.tables import (
    ScratchDirectory,
    broadcast_if_small,
    deduplicate_by_id,
    store,
)
from dunlin.llm.warc_format import Archive, Record, encode_record
from dunlin.operators.skew import join_dimensions

# Constants from the WARC 1.1 standard, and the RFC 4648 base32 alphabet.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BASE32 = string.ascii_uppercase + "234567"

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
ARCHIVE_GLOB = "*.warc.gz"
BATCH_BYTES = 1 << 22

# Maximum read tasks per core. Beyond this, a task reads multiple splits.
MAX_WAVES = 8

HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": "warc-page-id",
}
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return each file's `path`, `records` and `bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits that refer to it. The folder must not already contain archives. Each task writes one
    temporary file and then renames it, so task retries leave no partial or duplicate archives.

    Null html becomes an empty payload, a null url becomes "about:blank", and whitespace and non-ASCII characters in a
    url are percent-encoded. Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored, and
    empty input writes no files.
    """
    output_uri = _create_archive_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    unique_pages = deduplicate_by_id(
        pages.select(
            F.col("page_id").cast("long"), "html", F.col("url").cast("string")
        ),
        "page_id",
    )
    encoded_pages = unique_pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    hashed_pages = encoded_pages.withColumn("digest", payload_digest(F.col("payload")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in rebatch_by_size(batches) for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        uri = f"{output_uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        fs, path = _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        record_count = 0
        bytes_written = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            for page in chain([first_row], rows):
                bytes_written += stream.write(
                    _encode_page_record(page, date, compression_level)
                )
                record_count += 1
        fs.move(temp_path, path)
        yield pa.record_batch(
            {"path": [uri], "records": [record_count], "bytes": [bytes_written]}
        )

    with ScratchDirectory(pages.sparkSession) as scratch:
        digests = scratch.store(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), F.count("*").alias("times")
        )
        duplicates = join_dimensions(
            digests, "digest", derived=[digest_groups.where("times > 1")], how="inner"
        )
        revisits = scratch.store(
            duplicates.where("page_id != original").select("page_id", "original")
        )
        output_pages = hashed_pages.join(
            broadcast_if_small(revisits), "page_id", "left"
        )
        return store(
            output_pages.mapInArrow(
                write_partition, "path string, records long, bytes long"
            )
        )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from a folder's `.warc.gz` files in splits of `split_bytes` (default: Spark's split size).

    Returns the file's `path`, the record's `offset`, `record_type`, `record_id`, `refers_to_record`, `url`, `date`,
    `stated_digest` and `page_id` (null where the header is absent), and the `payload` without HTTP headers.
    A corrupt or truncated file fails the job with an error naming the file. An empty folder or file yields no rows.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", ARCHIVE_GLOB)
        .load(folder)
        .where("length > 0")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archive_files.select("path", F.explode(starts).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(
                    split["path"], split["start"], split["start"] + split_bytes
                )

    num_partitions = min(
        max(splits.count(), 1), MAX_WAVES * spark.sparkContext.defaultParallelism
    )
    records = splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that response's page id as `refers_to`.

    These are null if the response is not in `records`. The input is materialized, so prune unneeded columns first.
    """
    records = store(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = join_dimensions(
        records.where(is_revisit).drop(*columns), "refers_to_record", responses
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 of the payload, converting every ten hex digits to eight base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, (string.digits + string.ascii_uppercase)[:32], BASE32)


def _encode_page_record(page: dict, date: str, compression_level: int) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": HTTP_RESPONSE,
    }
    http_header = HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return encode_record(headers, http_header + page["payload"], compression_level)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original"], page["digest"], date),
    }
    return encode_record(headers | revisit_headers, http_header, compression_level)


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read_range(uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        buffer, buffered_bytes = [], 0
        for record in Archive(file, uri).records(start, end):
            buffer.append(record)
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= BATCH_BYTES:
                yield _to_record_batch(uri, buffer)
                buffer, buffered_bytes = [], 0
        yield _to_record_batch(uri, buffer)


def _to_record_batch(uri: str, records: list[Record]) -> pa.RecordBatch:
    headers = (
        [record.headers.get(name) for record in records]
        for name in HEADER_COLUMNS.values()
    )
    offsets = [record.offset for record in records]
    payloads = [record.payload() for record in records]
    return pa.record_batch(
        [[uri] * len(records), offsets, *headers, payloads], schema=RECORD_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _create_archive_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified URI, so it resolves identically on every executor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    path = hadoop_path(str(folder))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    if fs.globStatus(hadoop_path(path, ARCHIVE_GLOB)):
        raise FileExistsError(f"{folder} already holds archives")
    return fs.makeQualified(path).toString()
