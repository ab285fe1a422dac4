"""Queries that run the URL and manifest parsers over an entire data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators import manifests
from scholarlake.sources.lake import Lake


def link_repo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each linked URL to the owner/repo name used to look up its events and files."""
    return Lake(spark, data_dir).links().select("repo_url", "name").distinct()


def manifest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each fetched file to text and flag the unreadable ones."""
    return manifests.decode_files(Lake(spark, data_dir).repo_files())


def requirements_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each requirements file, without normalising them."""
    return manifests.requirements_entries(Lake(spark, data_dir).repo_files())


def pyproject_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in each pyproject file's dependency table and dependency array."""
    return manifests.pyproject_entries(Lake(spark, data_dir).repo_files())


def pyproject_deps_whole_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each pyproject file, parsing every line as an entry."""
    return manifests.whole_file_entries(Lake(spark, data_dir).repo_files())


def repo_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised library names from each repository's preferred manifest."""
    return manifests.repo_libraries(Lake(spark, data_dir).repo_files())
