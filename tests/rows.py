"""Helpers for building test inputs. All papers, people, repositories and files are synthetic."""

from __future__ import annotations

import base64
import gzip
import json
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, inline, lit

HOST = "https://code.hub.example/"

_STRING_TYPE = pa.string()
_PAPER_STRING_COLUMNS = (
    "paper_url",
    "arxiv_id",
    "title",
    "abstract",
    "url_abs",
    "url_pdf",
    "proceeding",
)
PAPER_SCHEMA = pa.schema(
    [
        *((name, _STRING_TYPE) for name in _PAPER_STRING_COLUMNS),
        ("authors", pa.list_(_STRING_TYPE)),
        ("tasks", pa.list_(_STRING_TYPE)),
        ("date", _STRING_TYPE),
        ("methods", pa.list_(pa.struct([("name", _STRING_TYPE)]))),
    ]
)
LINK_SCHEMA = pa.schema(
    [
        ("paper_url", _STRING_TYPE),
        ("repo_url", _STRING_TYPE),
        ("mentioned_in_paper", pa.bool_()),
        ("mentioned_in_github", pa.bool_()),
    ]
)
FILE_SCHEMA = pa.schema(
    [(name, _STRING_TYPE) for name in ("repo_url", "path", "encoding", "content")]
)
FETCH_SCHEMA = pa.schema(
    [*FILE_SCHEMA, ("fetched_at", pa.timestamp("us", "UTC")), ("status", pa.int32())]
)
EVENT_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("type", _STRING_TYPE),
        ("repo", pa.struct([("id", pa.int64()), ("name", _STRING_TYPE)])),
        ("actor", pa.struct([("id", pa.int64()), ("login", _STRING_TYPE)])),
        ("payload", _STRING_TYPE),
        ("created_at", pa.timestamp("us", "UTC")),
        ("archive_day", pa.date32()),
    ]
)

_event_ids = count(1_000_000)


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def paper(
    url: str | None, paper_date: str | None = "2023-03-01", **columns: object
) -> dict:
    return {"paper_url": url, "date": paper_date, **columns}


def link(paper_url: str | None, repo: str | None, **flags: bool | None) -> dict:
    """Build a link row. ``repo`` is either a path on the code host or a full URL."""
    url = repo if repo is None or "//" in repo else HOST + repo
    return {"paper_url": paper_url, "repo_url": url, **flags}


def repo_file(
    repo_name: str, content: str | bytes, path: str = "requirements.txt"
) -> dict:
    raw = content.encode() if isinstance(content, str) else content
    encoded = base64.encodebytes(raw).decode()
    return {
        "repo_url": HOST + repo_name,
        "path": path,
        "encoding": "base64",
        "content": encoded,
    }


def pyproject(repo_name: str, *libraries: str) -> dict:
    return repo_file(
        repo_name,
        f"[project]\ndependencies = {json.dumps(libraries)}\n",
        "pyproject.toml",
    )


def fetch(file: dict, fetched_at: str, status: int | None = 200) -> dict:
    return {
        **file,
        "fetched_at": at(fetched_at).replace(tzinfo=timezone.utc),
        "status": status,
    }


def event(
    repo_name: str | None,
    created_at: str = "2023-03-01 12:00",
    kind: str | None = "PushEvent",
    *,
    filed: str | None = None,
    event_id: int | None = None,
    repo_id: int | None = None,
    actor: tuple[int | None, str | None] | None = (1, "someone"),
) -> dict:
    return {
        "event_id": next(_event_ids) if event_id is None else event_id,
        "type": kind,
        "repo": {"id": repo_id, "name": repo_name},
        "actor": actor and {"id": actor[0], "login": actor[1]},
        "created_at": at(created_at).replace(tzinfo=timezone.utc),
        "archive_day": day(filed) if filed else at(created_at).date(),
    }


def write_rows(path: Path, rows: list[dict], schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(
    folder: Path,
    papers=(),
    links=(),
    files=(),
    events=(),
    earlier_papers=(),
    earlier_links=(),
    fetches=(),
) -> str:
    write_rows(folder / "paper_dump.parquet", papers, PAPER_SCHEMA)
    write_rows(folder / "paper_dump_prev.parquet", earlier_papers, PAPER_SCHEMA)
    write_rows(folder / "link_dump.parquet", links, LINK_SCHEMA)
    write_rows(folder / "link_dump_prev.parquet", earlier_links, LINK_SCHEMA)
    write_rows(folder / "repo_files.parquet", files, FILE_SCHEMA)
    write_rows(folder / "repo_file_fetches.parquet", fetches, FETCH_SCHEMA)
    write_rows(folder / "archive_events.parquet", events, EVENT_SCHEMA)
    return str(folder)


def write_archive(folder: Path, events: list[dict]) -> str:
    """Write events as a Parquet dataset partitioned by ``archive_day``."""
    table = pa.Table.from_pylist(events, EVENT_SCHEMA)
    pq.write_to_dataset(table, folder, partition_cols=["archive_day"])
    return str(folder)


def write_dump(path: Path, rows: list[dict] | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    text = (
        rows
        if isinstance(rows, str)
        else json.dumps(list(rows), indent=2, ensure_ascii=False)
    )
    path.write_bytes(gzip.compress(text.encode()))


def write_dumps(
    folder: Path, papers: list[dict] | str = (), links: list[dict] | str = ()
) -> str:
    write_dump(folder / "papers.json.gz", papers)
    write_dump(folder / "links.json.gz", links)
    return str(folder)


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that can be evaluated without Python workers."""
    column_names = spark.createDataFrame([], schema).columns
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows], default=str)
    return spark.range(1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def evaluate(spark: SparkSession, expression: Column, texts: list[str | None]) -> list:
    """Evaluate an expression on the ``text`` column for each input, preserving order."""
    df = spark.range(1).select(
        explode(from_json(lit(json.dumps(texts)), "array<string>"))
    )
    return [row[0] for row in df.toDF("text").select(expression).collect()]
