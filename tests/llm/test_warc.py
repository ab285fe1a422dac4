"""Round-trip tests for WARC archives. All pages are synthetic and all corruption is simulated."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col

from scholarlake.llm.warc import read_archives, with_originals, write_archives
from scholarlake.llm.warc_records import Archive, DamagedArchiveError, gzip_member
from tests.comparison import row_multiset, sorted_rows
from tests.llm.texts import generate_prose, table, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


def build_archive(blocks: list[bytes], level: int = 6) -> bytes:
    return b"".join(
        gzip_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_splits(
    content: bytes, split_size: int, skip_damage: bool = False
) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(content), split_size)
        for record in Archive(pa.BufferReader(content)).records(
            start, start + split_size, skip_damage
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 61, 500, 10**6])
def test_each_record_belongs_to_exactly_one_split(size):
    blocks = [
        b"",
        b"\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        Random(1).randbytes(900),
        b"WARC/1.1\r\n",
    ]
    assert (
        read_in_splits(build_archive(blocks) + build_archive(blocks, level=0), size)
        == blocks * 2
    )


@pytest.mark.parametrize("size", [997, 8192, 70_000])
def test_nested_archive_is_not_parsed_as_records(size):
    nested_archive = build_archive([Random(seed).randbytes(3000) for seed in range(70)])
    blocks = [
        b"before",
        nested_archive,
        b"between",
        nested_archive[:20_000],
        build_archive([b"last"]),
    ]
    content = build_archive(blocks, level=0)
    assert nested_archive[:10_000] in content
    assert read_in_splits(content, size) == blocks


def test_detects_corruption_at_any_offset():
    blocks = [Random(seed).randbytes(3000) for seed in range(100)]
    original = build_archive(blocks)
    for offset in range(500, len(original), 9 * len(original) // 100):
        corrupted = original[:offset] + bytes(20) + original[offset + 20 :]
        for content in (corrupted, original[:offset]):
            with pytest.raises(DamagedArchiveError):
                read_in_splits(content, 50_000)
        recovered = read_in_splits(corrupted, 50_000, skip_damage=True)
        assert 70 < len(recovered) == len(set(recovered) & set(blocks)) < 100


def test_parses_headers_from_other_writers():
    header_bytes = b"WARC/1.0\r\nwarc-type:request\r\nX: a\r\n\tb\r\nX: c\r\nCONTENT-LENGTH: 2\r\n\r\n"
    record_bytes = header_bytes + b"hi\r\n\r\n"
    (record,) = Archive(pa.BufferReader(gzip.compress(record_bytes))).records(0, 1)
    assert record.headers == {
        "warc-type": "request",
        "x": "a b, c",
        "content-length": "2",
    }
    assert record.payload == b"hi"


def test_pages_round_trip_with_revisits_referencing_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "a", large_html),
        (9, "b", large_html),
        (4, None, large_html),
        (4, None, large_html),
        (None, "", large_html),
    ]
    rows += [
        (2, "c", small_html),
        (3, "d", small_html),
        (5, "e\r\nf é", None),
        (6, "g", generate_prose(1, 50_000)),
    ]
    output_dir = tmp_path / "with space"
    write_archives(
        pages(spark, rows), str(output_dir), datetime(2023, 5, 1, tzinfo=timezone.utc)
    )

    records_df = read_archives(spark, str(output_dir), 20_000).where(
        "record_type <> 'warcinfo'"
    )
    records_df = records_df.withColumn(
        "page_id", col("headers")["page-id"].cast("long")
    )
    html_col = coalesce("original.payload", "payload").cast("string")
    result_df = with_originals(records_df, "page_id", "payload")
    result_df = result_df.select("page_id", html_col, "original.page_id")
    assert row_multiset(result_df.toDF("id", "html", "of")) == {
        (page_id, html or "", 9 if page_id in (1, 4) else None): rows.count(
            (page_id, url, html)
        )
        for page_id, url, html in rows
    }
    assert sorted_rows(records_df.where("page_id = 5").select("url")) == [
        ("e%0D%0Af%20%C3%A9",)
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: revisit\r\n") == 3
        and decompressed.count(large_html.encode()) == 2
    )
    assert b"WARC-Date: 2023-05-01T00:00:00Z\r\n" in decompressed


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    (tmp_path / "empty.warc.gz").touch()
    assert read_archives(spark, str(tmp_path)).collect() == []
