"""Incrementally update library usage counts from manifests that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from scholarlake.functions.manifests import PYPROJECT, REQUIREMENTS, extract_libraries
from scholarlake.operators.manifests import parsed_manifests
from scholarlake.sources.tables import Field, Table
from scholarlake.streaming.job import StreamJob


class LibraryCountStream(StreamJob):
    """Counts repositories per library by applying each batch's deltas to the stored counts.

    Spark's state store holds each repository's two manifests, so a batch looks up only its own
    repositories. A requirements file that arrives after the pyproject file retracts the pyproject
    file's counts. Each count stores the last batch ID applied to it, making replays idempotent.
    """

    table = Table(
        "library_count",
        "The number of repositories per library, over the manifests received so far.",
        (
            Field("library", "string", "Normalised package name.", required=True),
            Field(
                "repo_count",
                "bigint",
                "Repositories that use it; 0 once all have withdrawn.",
            ),
            Field("batch_id", "bigint", "The last batch that changed the count."),
        ),
        key=("library",),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return each affected repository's libraries ``before`` and ``after`` the batch.

        The batch timestamp, which is stable across replays, separates new manifests from older ones.
        """

        def aggregate_manifest(path: str) -> Column:
            libraries = when(col("path") == path, extract_libraries("entries"))
            batch_ts = when(col("path") == path, col("batch"))
            ts_bounds = [F.min(batch_ts).alias("first"), F.max(batch_ts).alias("last")]
            return struct(F.max(libraries).alias("libraries"), *ts_bounds)

        valid_df = parsed_manifests(stream_df).where("entries IS NOT NULL")
        repos = valid_df.withColumn("batch", current_timestamp()).groupBy("repo_url")
        repos = repos.agg(
            aggregate_manifest(REQUIREMENTS), aggregate_manifest(PYPROJECT)
        )
        repos = repos.toDF("repo_url", "preferred", "other")
        manifests = [col("preferred"), col("other")]
        current_ts = current_timestamp()
        previous = [
            when((m["first"] != current_ts) | (m["last"] != current_ts), m)
            for m in manifests
        ]
        return repos.select(
            coalesce(*(m["libraries"] for m in previous)).alias("before"),
            coalesce(*(m["libraries"] for m in manifests)).alias("after"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        added_df = batch_df.select(
            explode("after").alias("library"), lit(1).alias("change")
        )
        retracted_df = batch_df.select(explode("before"), lit(-1))
        deltas_df = (
            added_df.union(retracted_df)
            .groupBy("library")
            .agg(F.sum("change").alias("change"))
        )
        updates_df = (
            deltas_df.where("change <> 0")
            .join(self.warehouse.read(self.table), "library", "left")
            .where(col("batch_id").isNull() | (col("batch_id") < batch_id))
            .select(
                "library",
                (zeroifnull("repo_count") + col("change")).alias("repo_count"),
                lit(batch_id).alias("batch_id"),
            )
        )
        self.warehouse.upsert(self.table, updates_df)

    def result(self) -> DataFrame:
        return super().result().where("repo_count > 0").select("library", "repo_count")
