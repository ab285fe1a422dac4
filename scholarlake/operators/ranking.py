"""Ranking operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by ``count_col`` in descending order, with ties sharing a rank.

    Only the histogram of the counts is sorted and broadcast. Counts that sum to n have at
    most sqrt(2n) + 1 distinct values: under 1.5 million for a trillion counted rows.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("tied"))
    running_total = F.sum("tied").over(Window.orderBy(desc(count_col)))
    ranks = histogram.select(
        count_col, (running_total - col("tied") + 1).alias(rank_col)
    )
    return df.join(broadcast(ranks), count_col).select(*df.columns, rank_col)
