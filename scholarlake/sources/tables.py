"""Definitions of the core warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Field:
    """A column definition. Internal columns only affect file layout and are hidden from readers."""

    name: str
    type: str
    description: str
    required: bool = False
    internal: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. If ``key`` is set, reads return each key's rows from its latest write."""

    name: str
    description: str
    fields: tuple[Field, ...]
    partition_by: str | None = None
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.internal]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def rejects(self) -> Table:
        """The quarantine table for rows that fail this table's not-null checks."""
        return Table(
            f"rejected/{self.name}",
            f"Rows kept out of {self.name} because a required column is null.",
            tuple(replace(field, required=False) for field in self.fields),
            self.partition_by,
        )

    @property
    def with_all_columns(self) -> Table:
        """A copy of this definition that also exposes the internal columns to readers."""
        return replace(
            self, fields=tuple(replace(field, internal=False) for field in self.fields)
        )

    def accepts(self) -> Column:
        """Return a predicate that all required columns are non-null, which Parquet cannot enforce."""
        not_null_checks = (col(name).isNotNull() for name in self.required_columns)
        return reduce(and_, not_null_checks, lit(True))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns in schema order, adding descriptions as column comments."""
        return df.select([_cast_to_field(field) for field in self.fields])


def _cast_to_field(field: Field) -> Column:
    cast_column = col(field.name).cast(field.type)
    return cast_column.alias(field.name, metadata={"comment": field.description})


PAPER_URL = Field("paper_url", "string", "Catalogue page of the paper.", required=True)
REPO_URL = Field(
    "repo_url", "string", "Repository address, as the link spells it.", required=True
)
TITLE = Field("title", "string", "Title of the paper.")
PROCEEDING = Field(
    "proceeding", "string", "Conference proceeding, if the paper is in one."
)
PUBLICATION_DATE = Field(
    "date", "date", "Publication day; null if missing or unreadable."
)
MENTION_FLAGS = (
    Field("mentioned_in_paper", "boolean", "The paper names the repository."),
    Field("mentioned_in_github", "boolean", "The repository names the paper."),
)
PUSH_FIELDS = (
    Field("name", "string", "The owner/repo that was pushed to.", required=True),
    Field("created_at", "timestamp", "When the push was made.", required=True),
)

PAPER = Table(
    "paper",
    "The paper catalogue as of the latest dump; a paper may be listed more than once.",
    (
        PAPER_URL,
        Field("arxiv_id", "string", "Preprint number."),
        TITLE,
        Field("abstract", "string", "Abstract of the paper."),
        Field("url_abs", "string", "Landing page of the paper."),
        Field("url_pdf", "string", "The paper as a document."),
        PROCEEDING,
        PUBLICATION_DATE,
    ),
)

PAPER_REPO = Table(
    "paper_repo",
    "Links from papers to repositories as of the latest dump; many to many.",
    (PAPER_URL, REPO_URL, *MENTION_FLAGS),
)

PAPER_REPO_DEPS = Table(
    "paper_repo_deps",
    "One row per link of a tracked paper and entry in the manifest of the linked repository.",
    (
        PAPER_URL,
        REPO_URL,
        Field(
            "repo_dep",
            "string",
            "Dependency, as the manifest spells it.",
            required=True,
        ),
    ),
)

CHANGED_MANIFEST = Table(
    "changed_manifest",
    "The repositories whose stored dependencies come from another manifest than their first.",
    (
        Field("root_url", "string", "Root of the repository.", required=True),
        Field(
            "digest",
            "string",
            "Digest of that manifest; null if there is none any more.",
        ),
    ),
)

REPO_ACTIVITY = Table(
    "repo_activity",
    "Pushes to any repository on the archive days of the latest staging run.",
    PUSH_FIELDS,
)

PAPER_REPO_ACTIVITY = Table(
    "paper_repo_activity",
    "Pushes of the latest run to repositories of tracked papers, once per link.",
    PUSH_FIELDS,
)

PAPER_REPO_ACTIVITY_BY_DAY = Table(
    "paper_repo_activity_by_day",
    "Pushes of all runs to repositories of tracked papers, once per link known at the time.",
    (
        Field("archive_day", "date", "Day the archive filed the push.", required=True),
        *PUSH_FIELDS,
    ),
    partition_by="archive_day",
)

CORE_TABLES = (PAPER, PAPER_REPO, PAPER_REPO_DEPS, PAPER_REPO_ACTIVITY)
