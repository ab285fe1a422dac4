"""Running numpy code in Spark's tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarlake.operators.joins import Lookup
from scholarlake.sources import scratch, storage

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# A task's working arrays are a small multiple of this much text, or of one longer text.
SLICE_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def sanitised_text(column: Column | str = "text") -> Column:
    """The text, empty for null, and with U+FFFD for any bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitised_text().alias("text"))


def exclude_documents(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose doc_id is not among the unwanted ones, with their columns as they were."""
    doc_ids = unwanted.select(col("doc_id").cast(documents.schema["doc_id"].dataType))
    return (
        Lookup.of(doc_ids).join(documents, "doc_id", "left_anti").select(documents["*"])
    )


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Give each partition's batches to ``work``, which yields lists of the schema's columns."""
    prepare_workers(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        # With one allocator, what Arrow frees can serve numpy and the other way round.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, schema)


def slices_by_bytes(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of a text or binary column that hold about ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    if len(ends):
        marks = np.linspace(
            0, ends[-1], max(1, round(ends[-1] / size)), endpoint=False
        )[1:]
        bounds = np.unique(
            [0, *np.searchsorted(ends, marks, "right"), len(ends)]
        ).tolist()
        yield from map(slice, bounds, bounds[1:])


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """The batches, cut into the `slices` of one of their columns."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_bytes(batch[column], size)
    )


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Batches sorted by an integer key, recut so that none splits a group, with their groups."""

    def grouped(batch: pa.RecordBatch) -> list[slice]:
        keys = batch[key].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        return list(map(slice, bounds, bounds[1:]))

    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        *groups, last = grouped(batch)
        unfinished = [batch[last]]
        if groups:
            yield batch[: last.start], groups
    for batch in unfinished:
        yield batch, grouped(batch)


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the executors, and ask for small batches unless a size has been set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package = Path(__file__).parents[1]
        if package.is_dir():
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as modules:
                for module in package.rglob("*.py"):
                    modules.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            location = (
                f"{scratch.create_scratch_folder(spark, 'code')}/{package.name}.zip"
            )
            storage.write_bytes(spark, location, archive.getvalue())
            spark.sparkContext.addPyFile(location)
        _prepared_contexts.add(spark.sparkContext)
