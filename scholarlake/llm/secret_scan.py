"""Detect and mask passwords, keys and tokens using regex patterns and the `assignments` module."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scholarlake.llm.assignments import ASSIGNMENT_HINT, find_sensitive_literals
from scholarlake.llm.tasks import prepare_workers, sanitised_text

# Maps each kind to a regex whose last capture group is the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*PATTERNS, "literal", "propagated")
MASK = "[REDACTED]"

_COMPILED = {
    kind: (re.compile(regex, re.ASCII), min_len)
    for kind, (regex, min_len) in PATTERNS.items()
}
_PREFILTER_PATTERN = f"{ASSIGNMENT_HINT}|{PATTERNS['access'][0]}|{PATTERNS['hex'][0]}"
_SPAN = "kind: string, start: long, end: long, secret_start: long, target: string, score: double"


class Span(NamedTuple):
    """The location of a detected secret. Offsets are in code points, and ``end`` is exclusive.

    An ``assign`` span starts at the variable name, and its secret at ``secret_start``. A ``literal``
    is assigned directly to the sensitive name ``target``; a ``propagated`` one via other variables.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    target: str | None = None
    score: float = 1.0


def find_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's doc_id and the ``spans`` in its full text, sorted by start, then `KINDS`.

    Each pattern's matches are leftmost and non-overlapping; spans of different kinds may overlap.
    Literals are included if they score at least ``threshold``. A null or empty text has no spans.
    Rows are scanned independently, even if their doc_id is null or duplicated.
    """
    spans = _scan_with_prefilter(
        documents, partial(spans_in, threshold), f"array<struct<{_SPAN}>>"
    )
    return documents.select("doc_id", coalesce(spans, array()).alias("spans"))


def mask_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each secret with `MASK`. Texts without secrets, including nulls, are unchanged."""
    masked = _scan_with_prefilter(documents, partial(_mask_text, threshold), "string")
    return documents.withColumn("text", coalesce(masked, "text"))


def spans_in(threshold: float, text: str) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_len) in _COMPILED.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_len
    ]
    for start, end, target, score, is_direct in find_sensitive_literals(
        text, threshold
    ):
        kind = "literal" if is_direct else "propagated"
        spans.append(Span(kind, start, end, start, target, score))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_text(threshold: float, text: str) -> str | None:
    segments, position = [], 0
    for start, end in sorted(
        (span.secret_start, span.end) for span in spans_in(threshold, text)
    ):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return MASK.join([*segments, text[position:]]) if segments else None


def _scan_with_prefilter(
    documents: DataFrame, scan_fn: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``scan_fn`` to each text, returning null where a cheap prefilter rules out secrets."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            results[row] = scan_fn(texts[row].as_py())
        return pa.array(results, arrow_type)

    prepare_workers(documents.sparkSession)
    return arrow_udf(scan_for_secrets, return_type)(sanitised_text())
