"""Parse fetched repository files into dependency entries and libraries."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    when,
)

from scholarlake.functions import manifests as parse
from scholarlake.functions.manifests import PYPROJECT, REQUIREMENTS


class PyprojectMode(str, Enum):
    """Parsing mode for pyproject files."""

    SECTIONS = "sections"
    """Only the dependency table and the dependency array."""
    WHOLE_FILE = "whole-file"
    """Every line of a file that has both sections, for tables that were first filled this way."""


def decode_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its decoded text and a ``readable`` flag."""
    decoded = _decode_content(files).distinct()
    return decoded.select(
        "repo_url", "path", col("text").isNotNull().alias("readable"), "text"
    )


def requirements_lines(files: DataFrame) -> DataFrame:
    """Return the numbered lines of readable requirements files, without deduplicating files."""
    return _numbered_lines(_decode_content(files, REQUIREMENTS), col("text"))


def requirements_entries(files: DataFrame) -> DataFrame:
    """Parse each requirements file into entries with line numbers."""
    return _numbered_entries(_decode_content(files, REQUIREMENTS), col("text"))


def whole_file_entries(files: DataFrame) -> DataFrame:
    """Parse each pyproject file in whole-file mode into entries with line numbers."""
    return _numbered_entries(
        _decode_content(files, PYPROJECT), parse.strip_pyproject_lines(col("text"))
    )


def pyproject_entries(files: DataFrame) -> DataFrame:
    """Parse each pyproject file's dependency sections into entries tagged by section style."""
    sections = _decode_content(files, PYPROJECT).select(
        "repo_url",
        parse.table_style_entries("text").alias("table"),
        parse.array_style_entries("text").alias("array"),
    )
    by_style = sections.distinct().unpivot(
        "repo_url", ["table", "array"], "style", "entries"
    )
    return by_style.select("repo_url", "style", explode("entries").alias("repo_dep"))


def preferred_manifests(
    files: DataFrame, mode: PyprojectMode = PyprojectMode.SECTIONS
) -> DataFrame:
    """Return the preferred manifest's path and entries for each repository with a manifest.

    A readable requirements file takes precedence, even if empty; pyproject is the fallback. Both
    columns are null if neither is readable. Files are parsed map-side, so the only shuffle moves
    entries rather than file contents.
    """
    return prefer_requirements(parsed_manifests(files, mode), "entries")


def parsed_manifests(
    files: DataFrame, mode: PyprojectMode = PyprojectMode.SECTIONS
) -> DataFrame:
    """Parse requirements and pyproject files into ``entries``, which is null if unreadable."""
    text = col("text")
    if mode is PyprojectMode.SECTIONS:
        fallback = concat(
            parse.table_style_entries(text), parse.array_style_entries(text)
        )
    else:
        fallback = parse.line_entries(parse.strip_pyproject_lines(text))
    entries = when(col("path") == REQUIREMENTS, parse.line_entries(text)).otherwise(
        fallback
    )
    return (
        _decode_content(files, REQUIREMENTS, PYPROJECT)
        .withColumn("entries", entries)
        .drop("text")
    )


def manifest_digests(files: DataFrame) -> DataFrame:
    """Hash the path and text of each repository's preferred readable manifest into ``digest``."""
    digest = sha2(concat("path", lit("\n"), "text"), 256)
    decoded = _decode_content(files, REQUIREMENTS, PYPROJECT).withColumn(
        "digest", digest
    )
    return prefer_requirements(decoded, "digest").drop("path").dropna()


def prefer_requirements(df: DataFrame, content_col: str) -> DataFrame:
    """Select the preferred path and content per repo_url, treating null content as unreadable."""
    sort_key = struct(
        (col("path") == REQUIREMENTS).alias("preferred"), "path", content_col
    )
    best = F.max(when(col(content_col).isNotNull(), sort_key)).alias("best")
    return (
        df.groupBy("repo_url")
        .agg(best)
        .select("repo_url", "best.path", f"best.{content_col}")
    )


def library_sets(files: DataFrame) -> DataFrame:
    """Return the path and libraries (possibly empty) per repository with a readable manifest."""
    readable = preferred_manifests(files).where(col("path").isNotNull())
    return readable.select(
        "repo_url", "path", parse.extract_libraries("entries").alias("libraries")
    )


def repo_libraries(files: DataFrame) -> DataFrame:
    """Return one row per repository and library, with the path of the manifest that lists it."""
    library = explode(parse.extract_libraries("entries")).alias("library")
    return preferred_manifests(files).select("repo_url", library, "path")


def _decode_content(files: DataFrame, *paths: str) -> DataFrame:
    if paths:
        files = files.where(col("path").isin(*paths))
    text = parse.decode_content(col("content"), col("encoding"))
    return files.withColumn("text", text).drop("encoding", "content")


def _numbered_lines(decoded: DataFrame, text: Column) -> DataFrame:
    lines = decoded.select(
        "repo_url", posexplode(split(text, "\n")).alias("index", "line")
    )
    return lines.select("repo_url", (col("index") + 1).alias("line_no"), "line")


def _numbered_entries(decoded: DataFrame, text: Column) -> DataFrame:
    entry = parse.parse_line_entry("line").alias("repo_dep")
    entries = _numbered_lines(decoded.distinct(), text).select(
        "repo_url", "line_no", entry
    )
    return entries.where(col("repo_dep").isNotNull())
