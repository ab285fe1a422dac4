"""Readers for the code host's event archive and manifest fetch responses."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarlake.session import repartition_for_parsing
from scholarlake.sources import storage

# The payload is omitted: no job uses it, and it accounts for most of the archive's size.
EVENT_SCHEMA = """
    event_id bigint, type string, repo struct<id: bigint, name: string>,
    actor struct<id: bigint, login: string>, created_at timestamp, archive_day date
"""

REPO_FILE_SCHEMA = "repo_url string, path string, encoding string, content string"

FILE_FETCH_SCHEMA = f"{REPO_FILE_SCHEMA}, fetched_at timestamp, status int"


class DayNotArrivedError(Exception):
    """Raised when the archive has no data yet on or after the requested day."""


class DayRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def year_to(cls, day: date) -> DayRange:
        return cls(date(day.year, 1, 1), day)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


def read_events(
    spark: SparkSession, archive: str, days: DayRange | None = None
) -> DataFrame:
    """Read the events archived on the given days (default: all) and apply `flatten_events`.

    The archive is either partitioned as ``archive_day=YYYY-MM-DD``, in which case only the
    requested partitions are listed and read, or plain Parquet with an ``archive_day`` column.
    """
    reader = spark.read.schema(EVENT_SCHEMA)
    if days is None:
        return flatten_events(reader.parquet(archive))
    partition_glob = f"{archive}/archive_day={{{','.join(map(str, days.days()))}}}"
    if storage.glob_exists(spark, partition_glob):
        events = reader.option("basePath", archive).parquet(partition_glob)
    elif storage.glob_exists(spark, f"{archive}/archive_day=*"):
        events = reader.parquet()
    else:
        events = reader.parquet(archive)
    return flatten_events(events.where(col("archive_day").between(*days)))


def require_day(spark: SparkSession, archive: str, day: date) -> None:
    """Raise if the archive has not reached ``day``. An empty day is valid if later data exists."""
    if partitions := storage.glob_names(spark, f"{archive}/archive_day=*"):
        candidates = (
            name for name in sorted(partitions) if name >= f"archive_day={day}"
        )
        has_data = any(
            storage.glob_exists(spark, f"{archive}/{name}/[^._]*")
            for name in candidates
        )
    else:
        has_data = (
            not read_events(spark, archive).where(col("archive_day") >= day).isEmpty()
        )
    if not has_data:
        raise DayNotArrivedError(f"{archive} has nothing yet for {day} or later")


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the nested repository and actor fields into top-level columns."""
    return events.select(
        "event_id",
        "type",
        col("repo.id").alias("repo_id"),
        col("repo.name").alias("name"),
        col("actor.id").alias("actor_id"),
        col("actor.login").alias("login"),
        "created_at",
        "archive_day",
    )


def read_repo_files(spark: SparkSession, location: str) -> DataFrame:
    """Read fetched repository files. Retries can leave duplicates on (repo_url, path)."""
    return repartition_for_parsing(
        spark.read.schema(REPO_FILE_SCHEMA).parquet(location)
    )


def read_file_fetches(spark: SparkSession, location: str) -> DataFrame:
    """Read manifest refetch responses, each with its fetch timestamp and HTTP status."""
    return repartition_for_parsing(
        spark.read.schema(FILE_FETCH_SCHEMA).parquet(location)
    )
