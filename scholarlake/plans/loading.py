"""Table loads that handle nulls in required columns by quarantining rows or rejecting the load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from scholarlake.operators.checks import NullCheck, check_required
from scholarlake.operators.copies import expand_copies
from scholarlake.sources import storage
from scholarlake.sources.tables import Table
from scholarlake.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

_ACCEPTED = "accepted"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    created: bool
    stored_rows: int
    rejected_rows: int

    @property
    def read_rows(self) -> int:
        return self.stored_rows + self.rejected_rows


@dataclass
class PendingLoad:
    """A staged table load and its rejected rows, not visible to readers until `publish`."""

    warehouse: Warehouse
    draft: StagedWrite
    rejected_rows: int = 0

    def write(self, rows: DataFrame) -> None:
        """Write valid and rejected rows to separate partitions in a single pass."""
        table = self.draft.table
        observation = Observation()
        flagged = table.conform(rows).withColumn(_ACCEPTED, table.accepts())
        flagged = flagged.observe(observation, count_if(~col(_ACCEPTED)).alias("rows"))
        self.warehouse.write(self.draft, flagged, partition_by=_ACCEPTED)
        self.rejected_rows = observation.get["rows"]

    def publish(self) -> LoadResult:
        """Overwrite ``rejected/<table>`` with the rejected rows and the table with valid rows."""
        warehouse = self.warehouse
        draft = self.draft
        table = self.draft.table
        created = warehouse.create(table)
        with warehouse.draft(table.rejects) as rejects:
            if self.rejected_rows:
                draft.paths.remove(rejected_dir := f"{draft.folder}/{_ACCEPTED}=false")
                target_path = warehouse.location(table.rejects, rejects.folder)
                storage.move(
                    warehouse.spark,
                    warehouse.location(table, rejected_dir),
                    target_path,
                )
                rejects.paths.append(rejects.folder)
            warehouse.publish(rejects, loaded=True)
        warehouse.publish(draft, loaded=True)
        result = LoadResult(
            table.name,
            created,
            draft.row_count - self.rejected_rows,
            self.rejected_rows,
        )
        log.info(
            "%s: stored %d, rejected %d",
            table.name,
            result.stored_rows,
            result.rejected_rows,
        )
        return result


def load_valid_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> LoadResult:
    """Overwrite the table with the valid rows and quarantine the rest in ``rejected/<table>``."""
    with warehouse.draft(table) as staged_write:
        load = PendingLoad(warehouse, staged_write)
        load.write(rows)
        return load.publish()


def load_all_or_nothing(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> NullCheck:
    """Overwrite the table only if no required column contains nulls; otherwise write nothing."""
    check = check_required(table, rows)
    if check.passed:
        warehouse.replace(
            table, expand_copies(rows) if "copies" in rows.columns else rows
        )
    else:
        log.warning(
            "%s: load refused, nulls in required columns %s",
            table.name,
            check.null_counts,
        )
    return check
