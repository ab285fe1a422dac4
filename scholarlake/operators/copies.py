"""Represent duplicate rows compactly as a single row with a count.

The dependency and activity tables have one row per matching link, so popular repositories cause
join fan-out. Joins track this multiplicity in a ``copies`` column instead. Reports sum the column,
and rows are only expanded when a table is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from scholarlake.session import shuffle_partitions
from scholarlake.sources.scratch import staged_measured

_CHUNK_ROWS = 4096
# Minimum row count that justifies a separate task and output file.
_TASK_ROWS = 250_000


def copy_count(rows: DataFrame) -> Column:
    return col("copies") if "copies" in rows.columns else lit(1)


def expand_copies(
    rows: DataFrame,
    total_rows: int | None = None,
    rows_each: Column | None = None,
    by: str | None = None,
) -> DataFrame:
    """Repeat each row ``copies`` times, balancing the work across partitions.

    Rows are split into bounded chunks and shuffled once, before being exploded. Each copy is
    weighted by ``rows_each``, the number of rows the caller will derive from it, and a small
    weighted total (``total_rows``) uses fewer partitions. If ``by`` names a date column, each day
    goes to as few partitions as its size allows, which requires reading the input twice.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    rows_each = lit(1) if rows_each is None else rows_each
    columns = [name for name in rows.columns if name != "copies"]
    copies_per_chunk = ceil(_CHUNK_ROWS / rows_each)
    remaining = explode(sequence(col("copies"), lit(1), -copies_per_chunk))
    chunks = rows.select(*columns, remaining.alias("remaining"))
    if by:
        # Safe to broadcast: there is only one row per day.
        bucket_counts = rows.groupBy(by).agg(
            ceil(_total(rows_each) / _TASK_ROWS).alias("shares")
        )
        salt = pmod(xxhash64(*chunks.columns), col("shares"))
        chunks = chunks.join(broadcast(bucket_counts), by).repartition(
            num_partitions, by, salt
        )
    else:
        chunks = chunks.repartition(
            num_partitions
            if total_rows is None
            else min(num_partitions, total_rows // _TASK_ROWS + 1)
        )
    chunk_size = least("remaining", copies_per_chunk).cast("int")
    return chunks.select(*columns, explode(array_repeat(lit(True), chunk_size))).select(
        columns
    )


@contextmanager
def expanded(
    rows: DataFrame, rows_each: Column | None = None, by: str | None = None
) -> Iterator[DataFrame]:
    """Yield `expand_copies` of the rows, which are sized and staged unexpanded until exit."""
    rows_each = lit(1) if rows_each is None else rows_each
    with staged_measured(rows, _total(rows_each)) as (staged_df, total_rows):
        yield expand_copies(staged_df, total_rows, rows_each, by)


def _total(rows_each: Column) -> Column:
    return zeroifnull(F.sum(col("copies") * rows_each))
