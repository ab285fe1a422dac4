"""The papers and links of one day, which decide whose dependencies and pushes are collected."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from scholarlake.operators.links import paper_repos, tracked_repos, with_repo_names
from scholarlake.settings import Settings
from scholarlake.sources.tables import PAPER, PAPER_REPO
from scholarlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Catalogue:
    papers: DataFrame
    links: DataFrame
    tracked_since: date

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Catalogue:
        """Load the most recently ingested catalogue from a warehouse."""
        settings = Settings.of(warehouse.spark)
        links = with_repo_names(warehouse.read(PAPER_REPO), settings.code_host)
        return cls(warehouse.read(PAPER), links, settings.tracked_since)

    def tracked(self) -> DataFrame:
        return tracked_repos(self.papers, self.links, self.tracked_since)

    def linked(self) -> DataFrame:
        return paper_repos(self.links)
