"""Deployment-specific settings, read from the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Deployment settings, each configurable with a ``spark.scholarlake.*`` key via ``--conf``.

    code_host: URL prefix of the host that provides repository manifests and events.
    tracked_since: earliest paper date for which dependencies and push activity are collected.
    snapshot_day: snapshot date of the current dumps in a data directory.
    broadcast_limit_bytes: maximum measured size of a lookup table to broadcast.
    """

    code_host: str = "https://code.hub.example/"
    tracked_since: date = date(2023, 1, 1)
    snapshot_day: date = date(2023, 9, 30)
    broadcast_limit_bytes: int = 64 * 1024 * 1024

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        def get_conf(key: str, default: object) -> str:
            return spark.conf.get(f"spark.scholarlake.{key}", str(default))

        return cls(
            code_host=get_conf("codeHost", cls.code_host).rstrip("/") + "/",
            tracked_since=date.fromisoformat(
                get_conf("trackedSince", cls.tracked_since)
            ),
            snapshot_day=date.fromisoformat(get_conf("snapshotDay", cls.snapshot_day)),
            broadcast_limit_bytes=int(
                get_conf("broadcastLimitBytes", cls.broadcast_limit_bytes)
            ),
        )
