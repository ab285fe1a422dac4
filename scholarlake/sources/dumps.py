"""Parse the daily paper catalogue dumps: gzip files that each contain one JSON array."""

from __future__ import annotations

import json
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    from_json,
    lit,
    substring_index,
    when,
)

from scholarlake.session import concurrently, repartition_for_parsing
from scholarlake.sources import storage

log = logging.getLogger(__name__)

PAPER_LISTING_SCHEMA = """
    paper_url string, arxiv_id string, title string, abstract string, url_abs string,
    url_pdf string, proceeding string, date string
"""

PAPER_DUMP_SCHEMA = f"""
    {PAPER_LISTING_SCHEMA},
    authors array<string>, tasks array<string>, methods array<struct<name: string>>
"""

LINK_DUMP_SCHEMA = """
    paper_url string, repo_url string, mentioned_in_paper boolean, mentioned_in_github boolean
"""

_GZIP_FILES = "*.gz"
_HEAD_BYTES = 64 * 1024
_ELEMENT_SEPARATOR_RE = re.compile(r"\s*[\[,]\s*")
# Matches the opening brace plus the first key's indentation, or the key itself if unindented.
_ELEMENT_PREFIX_RE = re.compile(r'\{\r?\n[ \t]+"|\{\s*"\w+"')


class IncompleteDumpError(Exception):
    """Raised when a dump file decompresses but does not contain a complete JSON array."""


def parse_dump(
    spark: SparkSession, pattern: str, schema: str, write: Callable[[DataFrame], object]
) -> None:
    """Parse matching gzip files or directories and call ``write`` with one row per array element.

    A missing, empty, truncated or malformed file raises an error, possibly only after the write.
    ``write`` must therefore target a staging location and overwrite it if called a second time.

    Spark's JSON reader loads an entire array into one task's memory. Here each task only
    decompresses its file and splits it on a prefix inferred from the first few elements, and the
    fragments are parsed across the cluster. A split inside an element always yields a malformed
    fragment; only then does parsing fall back to reading whole files.
    """
    files = [
        *map(unquote, spark.read.text(pattern, pathGlobFilter=_GZIP_FILES).inputFiles())
    ]
    if not files:
        raise FileNotFoundError(f"no gzip file matches {pattern}")
    by_prefix = defaultdict(list)
    prefixes = concurrently(
        spark, [partial(_detect_element_prefix, spark, file) for file in files]
    )
    for file, prefix in zip(files, prefixes):
        by_prefix[prefix].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    df = reduce(
        DataFrame.union, (_read_fragments(spark, *group) for group in by_prefix.items())
    )
    metrics = Observation()
    df = repartition_for_parsing(df).observe(
        metrics, count_if(_closes_array()).alias("arrays")
    )
    try:
        write(_parse_fragments(df, schema))
    except Exception as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        log.warning(
            "%s is malformed or laid out unevenly; reading each file whole", pattern
        )
        json_options = {
            "multiLine": True,
            "mode": "FAILFAST",
            "pathGlobFilter": _GZIP_FILES,
        }
        write(spark.read.json(pattern, schema, **json_options))
        return
    if metrics.get["arrays"] != len(files):
        raise IncompleteDumpError(f"an array in {pattern} is cut off")


def _detect_element_prefix(spark: SparkSession, file: str) -> str:
    """Return the most common prefix among a file's first array elements.

    The prefix contains an unescaped quote or newline, so it cannot occur inside a JSON string.
    Nested objects are either indented further or usually start with a different key.
    """
    head = storage.read_gzip_head(spark, file, _HEAD_BYTES).decode(
        "utf-8-sig", "replace"
    )
    if not head.lstrip().startswith("["):
        raise IncompleteDumpError(f"{file} holds no array, not even an empty one")
    matches = (_ELEMENT_PREFIX_RE.match(head, start) for start in _element_starts(head))
    prefix_counts = Counter(match[0] for match in matches if match)
    return max(prefix_counts, key=prefix_counts.get, default='{\n"')


def _element_starts(head: str) -> Iterator[int]:
    position = 0
    with suppress(json.JSONDecodeError):
        while separator := _ELEMENT_SEPARATOR_RE.match(head, position):
            yield separator.end()
            _, position = json.JSONDecoder().raw_decode(head, separator.end())


def _read_fragments(spark: SparkSession, prefix: str, files: list[str]) -> DataFrame:
    return spark.read.text(files, lineSep=prefix).withColumn("opening", lit(prefix))


def _parse_fragments(fragments: DataFrame, schema: str) -> DataFrame:
    """Wrap each fragment as a JSON array, adding null after its trailing comma, and parse it."""
    json_array = concat(
        when(_opens_array(), "").otherwise(concat(lit("["), "opening")),
        "value",
        when(_closes_array(), "").otherwise("null]"),
    )
    parsed = from_json(json_array, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    elements = fragments.select(explode(parsed).alias("element"))
    return elements.where(col("element").isNotNull()).select("element.*")


def _opens_array() -> Column:
    return substring_index("value", '"', 1).rlike(r"^\s*\[")


def _closes_array() -> Column:
    return substring_index("value", "}", -1).contains("]")
