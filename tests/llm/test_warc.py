import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dunlin.llm.queries import archived_pages
from dunlin.llm.warc import read_archives, resolve_revisits, write_archives
from dunlin.llm.warc_format import GZIP_MAGIC, Archive, ArchiveError, encode_record
from dunlin.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, generate_prose, collect_rows


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def encode_resource_record(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, split_bytes):
    offsets = range(0, len(content), split_bytes)
    return [
        record.block
        for offset in offsets
        for record in Archive(pa.BufferReader(content), "a").records(
            offset, offset + split_bytes
        )
    ]


@pytest.mark.parametrize("step", [1, 7, 100, 10_000])
def test_reads_each_record_once_regardless_of_split_boundaries(step):
    # Level 0 disables compression, so these false record boundaries appear verbatim: magic bytes, a gzip file, an archive.
    false_boundaries = [
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        encode_resource_record(b"inner") + encode_resource_record(b"archive"),
    ]
    blocks = [b"", b"plain", *false_boundaries, b"\r\n\r\nlast"]
    content = b"".join(encode_resource_record(block, level=0) for block in blocks)
    assert false_boundaries[-1] in content
    assert read_in_ranges(content, step) == blocks


def test_reads_record_spanning_multiple_splits():
    blocks = [b"first", random.Random(0).randbytes(3_000_000), b"last"]
    assert (
        read_in_ranges(b"".join(map(encode_resource_record, blocks)), 200_000) == blocks
    )


@pytest.mark.parametrize("step", [30_000, 100_000, 10**6])
@pytest.mark.parametrize("place", [5, 99_990, 130_000, 170_000, 290_000])
def test_corrupt_archive_always_raises(step, place):
    # The archive is deliberately corrupted for the test, by flipping one byte or by truncating it.
    content = bytearray(
        b"".join(
            encode_resource_record(random.Random(n).randbytes(5000)) for n in range(60)
        )
    )
    truncated = bytes(content[:place])
    content[place + 20] ^= 0xFF
    for corrupted in (bytes(content), truncated):
        with pytest.raises(ArchiveError):
            read_in_ranges(corrupted, step)


def test_pages_round_trip_across_multiple_splits(spark, tmp_path, without_broadcasts):
    html = {
        n: "tiny" if n % 10 == 1 else f"<p>{generate_prose(n if n % 2 else 0, 200)}</p>"
        for n in range(120)
    }
    archive_dir = str(tmp_path / "with space")
    pages_df = create_pages_df(
        spark, [(n, f"https://example.org/{n}", text) for n, text in html.items()]
    )
    assert (
        sum(
            row["records"]
            for row in collect_rows(
                write_archives(pages_df, archive_dir, min_revisit_bytes=5)
            )
        )
        == 120
    )
    records_df = resolve_revisits(
        read_archives(spark, archive_dir, split_bytes=1500), "payload"
    )
    assert collect_by_id(records_df, "payload", "page_id") == {
        n: text.encode() for n, text in html.items()
    }
    assert collect_by_id(records_df, "refers_to", "page_id") == {
        n: 0 if n and n % 2 == 0 else None for n in html
    }

    files = list((tmp_path / "with space").iterdir())
    assert all(file.name.endswith(".warc.gz") for file in files)
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 120
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_handles_edge_case_rows(spark, tmp_path):
    # The URL of page 4 simulates a header injection attempt.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "é" * 900_000),
        (4, "a b\r\nWARC-Type: x", "\r\n\r\n"),
    ]
    rows += [(5, "u", "z")]
    pages_df = create_pages_df(
        spark, [*rows, (5, "u", "z"), (5, "u", "a"), (None, "u", "no id")]
    )
    pages_df.withColumns(
        dict.fromkeys(("digest", "payload", "original"), F.lit(1))
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", 1) if page_id == 2 else ("response", None)),
            )
        )
    assert {
        tuple(row.values())
        for row in collect_rows(archived_pages(spark, tmp_path, tmp_path))
    } == expected
    urls = collect_by_id(
        read_archives(spark, str(tmp_path / "archives")), "url", "page_id"
    )
    assert (urls[1], urls[4]) == ("about:blank", "a%20b%0D%0AWARC-Type:%20x")


def test_handles_empty_input(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_rows(archived_pages(spark, tmp_path)) == []
