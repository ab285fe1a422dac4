"""Join strategies for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from scholarlake.session import shuffle_partitions
from scholarlake.settings import Settings
from scholarlake.sources.scratch import materialize_with_metric, staged_measured

_KEY_HASH = "_key_hash"
_BYTES_PER_FIELD = 16
_FILTER_WORDS = 2**20
_FILTER_BITS_PER_KEY = 3


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose hot keys adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just aggregated on the key
    breaks the first condition, and grouping the result by the key breaks the second. Adding the
    key's hash to the join key satisfies both, and lets the sort compare numbers instead of URLs
    with a common prefix. Spark can still broadcast a small side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` as a sort-merge join, for two sides that both grow with the input.

    Spark estimates a table's size from its compressed files, even after an explode, and would
    otherwise collect many times its broadcast threshold into one process.
    """
    return skew_join(left, right.hint("merge"), on, how)


def bloom_prefilter(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop most fact rows that have no match in ``keys``, without shuffling the facts.

    The keys are aggregated into a Bloom filter of 2^20 words, so the broadcast is at most that
    many rows of two numbers, regardless of the key count. There are no false negatives, but there
    are false positives (5% at ten million keys), so an exact join must follow, ideally after the
    facts have been aggregated.
    """
    key_hash = xxhash64(on)
    has_key = col(on).isNotNull()
    word_idx = pmod(key_hash, lit(_FILTER_WORDS))
    positions = [shiftright(key_hash, 32 + 6 * n) for n in range(_FILTER_BITS_PER_KEY)]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_single_bit, positions))
    bloom = (
        keys.where(has_key)
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    may_match = (col("_word") == word_idx) & (col("_bits").bitwiseAND(mask) == mask)
    return facts.where(has_key).join(broadcast(bloom), may_match, "left_semi")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, to join to facts that cannot be pre-aggregated.

    Spark only learns a derived table's size once the shuffle of the facts is already running.
    """

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        return cls(*materialize_with_metric(df, F.sum(_row_bytes(df))))

    @classmethod
    @contextmanager
    def staged(cls, df: DataFrame) -> Iterator[Lookup]:
        """Yield a temporary lookup that is dropped when the context exits."""
        with staged_measured(df, zeroifnull(F.sum(_row_bytes(df)))) as df_and_size:
            yield cls(*df_and_size)

    def join(self, facts: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the lookup fits the `Settings` limit, otherwise `skew_join`."""
        if (
            self.size_in_bytes
            <= Settings.of(self.rows.sparkSession).broadcast_limit_bytes
        ):
            return facts.join(broadcast(self.rows), on, how)
        if how in ("inner", "left_semi"):
            facts = bloom_prefilter(facts, self.rows, on)
        return skew_join(facts, self.rows, on, how)


def block_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = 512
) -> DataFrame:
    """Run a salted many-to-many inner join that handles keys that are hot on both sides.

    Such a key may be too small in bytes for AQE to detect, yet produce most of the output. Each
    side of a key is split into blocks of about ``block_rows`` rows, and every pair of blocks gets
    its own join key. Both sides are scanned twice, so materialize them first. Neither side is
    broadcast; only the `Lookup` of keys with multiple blocks may be.
    """
    left, right = (side.where(col(on).isNotNull()) for side in (left, right))
    keys = left.select(on, lit(True).alias("is_left")).union(
        right.select(on, lit(False))
    )
    block_counts = keys.groupBy(on).agg(
        ceil(count_if("is_left") / block_rows).alias("_rows"),
        ceil(count_if(~col("is_left")) / block_rows).alias("_columns"),
    )
    hot_keys = Lookup.of(block_counts.where("_rows > 1 OR _columns > 1"))
    # Use one plain column so the optimizer cannot rewrite it into a key that needs another shuffle.
    salted_key = concat_ws(":", col(on).cast("string"), "_row", "_column").alias(
        "_cell"
    )

    def add_salt(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            hot_keys.join(side, on, "left")
            .fillna(1, ["_rows", "_columns"])
            .where("_rows > 0 AND _columns > 0")
            .withColumn(salt_col, pmod(xxhash64(*side.columns), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .select(*side.columns, salted_key)
            .repartition(shuffle_partitions(side.sparkSession), "_cell")
        )

    salted_left = add_salt(left, "_row", "_column").hint("merge")
    return salted_left.join(add_salt(right, "_column", "_row").drop(on), "_cell").drop(
        "_cell"
    )


def _single_bit(position: Column) -> Column:
    """Return a 64-bit mask with one bit set; the shift uses only the position's lowest six bits."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of string, binary and fixed-width columns."""
    size = lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if "<" in data_type:
            raise TypeError(f"cannot bound the size of nested column {name}")
        if data_type in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
    return size
