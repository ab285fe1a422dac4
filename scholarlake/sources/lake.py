"""Access to the data directory of raw Parquet inputs used by the named queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.links import with_repo_names
from scholarlake.operators.papers import with_typed_date
from scholarlake.settings import Settings
from scholarlake.sources.archive import (
    DayRange,
    read_events,
    read_file_fetches,
    read_repo_files,
)
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.dumps import LINK_DUMP_SCHEMA, PAPER_DUMP_SCHEMA
from scholarlake.sources.tables import PAPER, PAPER_REPO


class Lake:
    """A snapshot of the inputs for one daily run.

    The directory contains ``paper_dump``, ``link_dump``, ``repo_files`` and ``archive_events``,
    plus the previous day's ``paper_dump_prev`` and ``link_dump_prev``, each as ``NAME.parquet``.
    ``repo_file_fetches`` contains the responses from refetching the manifests.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, day_before: bool = False):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.settings = Settings.of(spark)
        self.day: date = self.settings.snapshot_day - timedelta(
            days=1 if day_before else 0
        )
        self.archive = self._location("archive_events")
        self.manifests = self._location("repo_files")
        self._dump_suffix = "_prev" if day_before else ""

    def previous(self) -> Lake:
        """Return the previous day's snapshot of the same directory."""
        return Lake(self.spark, self.data_dir, day_before=True)

    def tracked_dates(self) -> DayRange:
        """The publication dates whose papers a first run extracts dependencies for."""
        return DayRange(self.settings.tracked_since, self.day)

    def paper_dump(self) -> DataFrame:
        return self._dump("paper_dump", PAPER_DUMP_SCHEMA)

    def link_dump(self) -> DataFrame:
        return self._dump("link_dump", LINK_DUMP_SCHEMA)

    def papers(self) -> DataFrame:
        """Return valid rows for the paper table, retaining authors, tasks and methods."""
        return with_typed_date(self.paper_dump()).where(PAPER.accepts())

    def links(self) -> DataFrame:
        """Return valid rows for the paper_repo table, plus the `with_repo_names` columns."""
        valid_links = self.link_dump().where(PAPER_REPO.accepts())
        return with_repo_names(valid_links, self.settings.code_host)

    def catalogue(self) -> Catalogue:
        return Catalogue(self.papers(), self.links(), self.settings.tracked_since)

    def repo_files(self) -> DataFrame:
        return read_repo_files(self.spark, self.manifests)

    def file_fetches(self) -> DataFrame:
        return read_file_fetches(self.spark, self._location("repo_file_fetches"))

    def events(self, days: DayRange | None = None) -> DataFrame:
        return read_events(self.spark, self.archive, days)

    def dump_location(self, name: str) -> str:
        return self._location(name + self._dump_suffix)

    def _dump(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.dump_location(name))

    def _location(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
