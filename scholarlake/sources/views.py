"""Register warehouse tables as views in Spark's catalog, so SQL clients can query them by name.

Each view selects from the table's current paths. Sessions cache file listings for catalog tables
but not for these views, so every session sees changes immediately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from scholarlake.sources.tables import Field, Table

_LOCATION_PROPERTY = "scholarlake.location"


class NameConflictError(Exception):
    """Raised when the view name is taken by an object that does not point to this table."""


def create(
    spark: SparkSession,
    database: str,
    table: Table,
    location: str,
    paths: Sequence[str],
) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    view_name = qualified_name(database, table)
    if spark.catalog.tableExists(view_name) and not _view_points_to(
        spark, view_name, location
    ):
        raise NameConflictError(f"{view_name} exists and does not stand for {location}")
    _create_or_replace_view(spark, view_name, table, location, paths)


def update(
    spark: SparkSession,
    database: str,
    table: Table,
    location: str,
    paths: Sequence[str],
) -> None:
    """Point the view at new paths, unless it was dropped or now refers to another table."""
    view_name = qualified_name(database, table)
    if spark.catalog.tableExists(view_name) and _view_points_to(
        spark, view_name, location
    ):
        _create_or_replace_view(spark, view_name, table, location, paths)


def qualified_name(database: str, table: Table) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"


def _view_points_to(spark: SparkSession, view_name: str, location: str) -> bool:
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {view_name}").collect()).get(
            _LOCATION_PROPERTY
        )
        == location
    )


def _create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    table: Table,
    location: str,
    paths: Sequence[str],
) -> None:
    def build_expr(field: Field) -> str:
        if not paths:
            return "NULL"
        if field.name == table.partition_by:
            return f"regexp_extract(_metadata.file_path, '.*/{field.name}=([^/]*)')"
        return _quote_identifier(field.name)

    fields = [field for field in table.fields if not field.internal]
    column_defs = ", ".join(
        f"{_quote_identifier(f.name)} COMMENT {_quote_literal(f.description)}"
        for f in fields
    )
    select_list = ", ".join(
        f"CAST({build_expr(f)} AS {f.type}) AS {_quote_identifier(f.name)}"
        for f in fields
    )
    path_glob = _quote_identifier(f"{location}/{{{','.join(paths)}}}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} ({column_defs}) COMMENT {_quote_literal(table.description)}"
        f" TBLPROPERTIES ({_quote_literal(_LOCATION_PROPERTY)} = {_quote_literal(location)})"
        f" AS SELECT {select_list} {f'FROM parquet.{path_glob}' if paths else 'WHERE false'}"
    )


def _quote_identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
