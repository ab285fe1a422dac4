"""WARC archives: write pages with revisit records and read large archives in parallel."""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from scholarlake.llm import files
from scholarlake.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sanitised_text,
)
from scholarlake.llm.warc_records import Archive, DamagedArchiveError, gzip_member
from scholarlake.operators.joins import Lookup, skew_join
from scholarlake.sources.scratch import drop_materialized, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    revisit_bytes: int = 1000,
    gzip_level: int = 4,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to an empty or new folder.

    Each task writes one ``.warc.gz`` file. Once all tasks finish, a Parquet index in ``_index``
    lists the files. Identical payloads of at least ``revisit_bytes`` are deduplicated: the page
    with the highest page_id becomes a response record and the rest become revisit records that
    refer to it. The page_id is stored in the ``Page-ID`` header.

    A null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Duplicate
    rows produce identical records. A row with a null page_id becomes an unreferenced response.
    """
    spark = pages.sparkSession
    folder = files.create_output_folder(spark, folder)
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = sanitised_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        sanitised_text("url").alias("url"),
        payload.alias("payload"),
    )
    can_dedup = (length("payload") >= revisit_bytes) & isnotnull("page_id")
    pages = pages.withColumn("content", when(can_dedup, unhex(sha2("payload", 256))))
    originals = pages.groupBy("content").agg(
        F.max("page_id").alias("original"), count("content")
    )
    originals = Lookup.of(
        originals.where(originals[2] > 1).select("content", "original")
    )
    try:
        records = originals.join(pages, "content", "left").drop("content")
        write_fn = partial(_write_archive, folder, date, gzip_level)
        map_batches(records, write_fn, "name string, n_pages long").write.parquet(
            f"{folder}/_index"
        )
    finally:
        drop_materialized(originals.rows)


def read_archives(
    spark: SparkSession,
    location: str,
    split_bytes: int = 32 * 1024**2,
    skip_damage: bool = False,
) -> DataFrame:
    """Read records from the ``.warc.gz`` files at ``location`` (a file, folder or glob pattern).

    Returns one row per record with file, offset, record_type, record_id, url, refers_to, headers
    (keyed by lowercase name) and payload. Each task scans a split of ``split_bytes`` for the first
    gzip member that is a valid record, then reads all records that start within the split.

    Corrupt data raises an error. With ``skip_damage``, reading resumes at the next valid sequence
    of records, and records up to 64 KiB before the corruption may also be lost. An empty file or
    folder yields no records.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files_df.where("length > 0").select("path", split_starts.alias("start"))
    read_fn = partial(_read_splits, split_bytes, skip_damage)
    schema = "file string, offset long, headers map<string, string>, payload binary"
    headers = col("headers")
    return map_batches(
        splits.repartition(max(1, splits.count())), read_fn, schema
    ).select(
        "file",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response a revisit refers to, or null.

    The input is materialized first, so trim payloads to what is needed before calling this.
    """
    records = materialize(records.drop("original"))
    responses = records.where("record_type = 'response'")
    responses = responses.groupBy(col("record_id").alias("refers_to"))
    responses = responses.agg(any_value(struct(*columns)).alias("original"))
    revisits = skew_join(
        records.where("refers_to IS NOT NULL"), responses, "refers_to", "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Batches
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    n_pages = 0
    with files.publish(f"{folder}/{filename}") as archive:
        archive.write(
            gzip_member(warcinfo_headers, b"software: scholarlake\r\n", level)
        )
        for page in chain([first_page], pages):
            archive.write(gzip_member(*_page_record(date, **page), level))
            n_pages += 1
    yield [filename], [n_pages]


def _page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: int | None
) -> tuple[dict[str, object], bytes]:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page_id):
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original, digest),
    }
    return headers | revisit_headers, http_head


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _read_splits(
    split_bytes: int, skip_damage: bool, batches: Batches
) -> Iterator[Columns]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        rows, buffered_bytes = [], 0
        with files.open_file(path) as file:
            try:
                for record in Archive(file).records(
                    start, start + split_bytes, skip_damage
                ):
                    rows.append((path, record.offset, record.headers, record.payload))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes >= SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            except DamagedArchiveError as error:
                raise DamagedArchiveError(f"{path}: {error}") from None
        if rows:
            yield list(zip(*rows))
