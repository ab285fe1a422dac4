"""Report definitions: table schemas, descriptions, inputs, sort order and uniqueness tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from scholarlake.reports import models
from scholarlake.sources.tables import (
    PAPER,
    PAPER_REPO,
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_ACTIVITY_BY_DAY,
    PAPER_REPO_DEPS,
    Field,
    Table,
)
from scholarlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    table: Table
    model: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    count_column: str
    unique_column: str | None = None
    largest_first: bool = True

    def rows_from(self, warehouse: Warehouse) -> DataFrame:
        return self.model(*map(warehouse.read, self.inputs))

    def columns_of_type(self, *types: str) -> list[str]:
        return [field.name for field in self.table.fields if field.type in types]

    def over_all_days(self) -> Report:
        """Return a copy that reads pushes from all merged days instead of only the latest run."""
        overrides = {PAPER_REPO_ACTIVITY: PAPER_REPO_ACTIVITY_BY_DAY}
        return replace(
            self, inputs=tuple(overrides.get(table, table) for table in self.inputs)
        )

    def ordered(self, df: DataFrame) -> DataFrame:
        """Sort rows into the report's display order, since stored tables are unordered."""
        count_order = [desc(self.count_column)] if self.largest_first else []
        other_columns = [
            name for name in self.table.columns if name != self.count_column
        ]
        return df.orderBy(*count_order, *other_columns)


BY_CONFERENCE = Report(
    Table(
        "by_conference",
        "How many catalogue entries each conference proceeding has.",
        (
            Field(
                "proceeding",
                "string",
                "The proceeding as spelled; null for papers in none.",
            ),
            Field(
                "paper_count", "bigint", "Catalogue rows, repeated listings included."
            ),
        ),
    ),
    models.by_conference,
    inputs=(PAPER,),
    count_column="paper_count",
    unique_column="proceeding",
)

MONTHLY_PAPER_WITH_REPO_RATIO = Report(
    Table(
        "monthly_paper_with_repo_ratio",
        "How the share of papers that come with code develops over time.",
        (
            Field(
                "month", "date", "First day of the publication month; null if undated."
            ),
            Field("paper_count", "bigint", "Distinct papers dated in the month."),
            Field(
                "paper_with_repo_count",
                "bigint",
                "Those that link a repository on any host.",
            ),
            Field("paper_with_repo_ratio", "double", "Their share, from 0 to 1."),
        ),
    ),
    models.monthly_paper_with_repo_ratio,
    inputs=(PAPER, PAPER_REPO),
    count_column="paper_count",
    unique_column="month",
    largest_first=False,
)

TOP_GITHUB_PAPER_PUBLISHERS = Report(
    Table(
        "top_github_paper_publishers",
        "Which repository owners provide code for the most papers.",
        (
            Field("github_user", "string", "Owner in the link's URL, on any host."),
            Field(
                "paper_count",
                "bigint",
                "Distinct papers that link one of their repositories.",
            ),
        ),
    ),
    models.top_github_paper_publishers,
    inputs=(PAPER_REPO,),
    count_column="paper_count",
    unique_column="github_user",
)

TOP_LIBS_IN_RESEARCH = Report(
    Table(
        "top_libs_in_research",
        "Which dependencies the code of tracked papers asks for most often.",
        (
            Field("repo_dep", "string", "The dependency as manifests spell it."),
            Field(
                "dep_count",
                "bigint",
                "Manifest entries, each once per link to its repository.",
            ),
        ),
    ),
    models.top_libs_in_research,
    inputs=(PAPER_REPO_DEPS,),
    count_column="dep_count",
    unique_column="repo_dep",
)

DL_FRAMEWORK_COUNTS = Report(
    Table(
        "dl_framework_counts",
        "How the main deep-learning frameworks compare in the code of tracked papers.",
        (
            Field("dl_framework", "string", "The framework's package name."),
            Field(
                "repo_count",
                "bigint",
                "Manifest entries naming it, each once per link.",
            ),
        ),
    ),
    models.dl_framework_counts,
    inputs=(PAPER_REPO_DEPS,),
    count_column="repo_count",
    unique_column="dl_framework",
)

REPO_ACTIONS = Report(
    Table(
        "repo_actions",
        "When the repositories of tracked papers are worked on.",
        (
            Field(
                "push_month",
                "timestamp",
                "First instant of the UTC month of the pushes.",
            ),
            Field("repo", "string", "The owner/repo that was pushed to."),
            Field(
                "push_count", "bigint", "Pushes, each once per link to the repository."
            ),
        ),
    ),
    models.repo_actions,
    inputs=(PAPER_REPO_ACTIVITY,),
    count_column="push_count",
)

REPORTS = (
    BY_CONFERENCE,
    MONTHLY_PAPER_WITH_REPO_RATIO,
    TOP_GITHUB_PAPER_PUBLISHERS,
    TOP_LIBS_IN_RESEARCH,
    DL_FRAMEWORK_COUNTS,
    REPO_ACTIONS,
)
