"""Streaming jobs that update tables as event and manifest files arrive.

Some events reach the archive weeks late, so no job uses a watermark or drops late data. Spark's
state store holds only aggregates; per-event data is stored in tables. Each batch writes only the
rows it changes. An event is joined once, against the catalogue the job was running with when the
event arrived, and is not reprocessed if the catalogue changes.
"""
