"""Compact the small files produced by daily and streaming appends, leaving the data unchanged."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from scholarlake.session import concurrently
from scholarlake.sources.tables import Table
from scholarlake.sources.warehouse import Warehouse, partition_of

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    table_name: str
    files_before: int
    merged_files: int


def compact_tables(
    warehouse: Warehouse, tables: Sequence[Table], target_bytes: int = TARGET_BYTES
) -> list[CompactionResult]:
    jobs = [partial(compact, warehouse, table, target_bytes) for table in tables]
    return concurrently(warehouse.spark, jobs)


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_BYTES
) -> CompactionResult:
    """Compact files under half the target size in each partition that has at least two of them.

    Other files are untouched. The small files are replaced atomically, so a failure leaves the
    table unchanged. Like any write, this must not run concurrently with another write to the table.
    """
    if table.key:
        raise ValueError(
            f"{table.name} is kept by upserts, which merge its files themselves"
        )
    file_sizes = warehouse.files(table)
    small_files = defaultdict(list)
    for file, size in file_sizes.items():
        if 2 * size < target_bytes:
            small_files[table.partition_by and partition_of(file)].append(file)
    file_groups = {
        partition: files for partition, files in small_files.items() if len(files) > 1
    }
    input_files = list(chain(*file_groups.values()))
    if input_files:
        file_counts = {
            partition: math.ceil(sum(map(file_sizes.get, files)) / target_bytes)
            for partition, files in file_groups.items()
        }
        df = warehouse.read(table.with_all_columns, input_files)
        keys = []
        if table.partition_by:
            file_count_map = create_map(*map(lit, chain(*file_counts.items())))
            num_buckets = file_count_map[col(table.partition_by).cast("string")]
            keys = [table.partition_by, pmod(xxhash64(*df.columns), num_buckets)]
        warehouse.replace_files(
            table, df.repartition(sum(file_counts.values()), *keys), input_files
        )
    log.info("%s: merged %d of %d files", table.name, len(input_files), len(file_sizes))
    return CompactionResult(table.name, len(file_sizes), len(input_files))
