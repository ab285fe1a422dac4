"""Detect benchmark questions in documents, even with different numbers, names or units.

Items and documents are converted to `templates`, and their sliding word windows (n-grams) are
joined by hash. The windows that a document shares with an item at the same relative offset form an
alignment, which is valid only if its slots are filled consistently. Texts are also matched
literally to catch copies with different casing, where names are indistinguishable from other words.

A text's *trace* consists of the windows it shares with the benchmark, with their relative positions
and slot values. Traces are deduplicated before alignment, so boilerplate that occurs in N documents
and M items costs O(N + M) rather than O(N * M).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scholarlake.llm import templates
from scholarlake.llm.ragged import Ragged
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    slice_batches,
    sanitised_text,
    exclude_documents,
)
from scholarlake.llm.words import MEMO_SLICE_BYTES, window_hashes
from scholarlake.operators.joins import skew_join
from scholarlake.sources.scratch import materialize, materialize_with_metric

_MIN_ITEM_WORDS = 4
# Maximum size of the Bloom filter over benchmark windows, in 64-bit words (16 MiB).
_MAX_FILTER_WORDS = 2**21
_FILTER_SHIFTS = (58, 52, 46, 40)

_WINDOW = "window long, is_template boolean, width int"
_WINDOW_KEY = ["window", "is_template", "width"]


class Matches(NamedTuple):
    """Two tables that give the matching document-item pairs when joined on ``trace``.

    documents: doc_id and trace of every text that shares a window with the benchmark.
    items: trace, item_id, the item's matched_words and item_words, and the changed_slots.
    """

    documents: DataFrame
    items: DataFrame


def find_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 8
) -> Matches:
    """Find the ``benchmark`` items (item_id, text) that align consistently with a document.

    An alignment is consistent if a value repeated in the item always gets the same replacement,
    and distinct names remain distinct.

    An item shorter than a window is treated as a single window. Items with no text or fewer than
    four words never match, as they are indistinguishable from ordinary prose. Items with identical
    words are deduplicated to the lowest item_id.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitised_text().alias("text")
    )
    schema = f"item_id long, form long, item_words int, {_WINDOW}, place int, original array<long>"
    windows = map_batches(items, partial(_item_windows, window_words), schema)
    windows = windows.groupBy(windows.columns[1:]).agg(
        F.min("item_id").alias("item_id")
    )
    summary = struct(count("*"), collect_set("width"))
    windows, (window_count, widths) = materialize_with_metric(windows, summary)

    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, window_count)
    )
    schema = f"doc_id long, text_hash long, {_WINDOW}, position int, found array<long>"
    texts = document_texts(documents).where("doc_id IS NOT NULL")
    texts = texts.withColumn("text_hash", xxhash64("text"))
    hits = map_batches(texts, partial(_document_windows, bloom, list(widths)), schema)
    hits = skew_join(hits, windows.select(_WINDOW_KEY).distinct(), _WINDOW_KEY)
    traces = materialize(_build_hit_traces(hits))
    distinct_hits = traces.dropDuplicates(["trace"]).select("trace", inline("hits"))
    matched_windows = skew_join(distinct_hits, windows, _WINDOW_KEY)
    return Matches(traces.select("doc_id", "trace"), _best_alignments(matched_windows))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag and the matching item count (n_items) for each row.

    An item contaminates a document if `find_matches` matches at least ``min_words`` of its words,
    or a ``min_coverage`` fraction of them. item_id, matched_words and changed_slots describe the
    longest such match, with ties broken by lowest item_id, and are null for clean documents.

    Null and empty texts are clean, as are all rows if the benchmark is empty. Rows that share a
    doc_id all get the result of the row with the longest match. Rows with a null doc_id cannot be
    identified and are reported as clean.
    """
    contaminated = _find_contaminated_documents(
        documents, benchmark, min_words, min_coverage
    )
    return skew_join(
        document_texts(documents).drop("text"), contaminated, "doc_id", "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.item_id",
        "longest.matched_words",
        "longest.changed_slots",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return the rows that `find_contamination` reports as clean, preserving all columns."""
    return exclude_documents(
        documents,
        _find_contaminated_documents(documents, benchmark, min_words, min_coverage),
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Return n_items and the ``longest`` match for each contaminated doc_id."""
    matches = find_matches(documents, benchmark)
    threshold = least(lit(min_words), min_coverage * col("item_words"))
    longest = F.min(
        struct(-col("matched_words"), "item_id", "matched_words", "changed_slots")
    )
    summary = struct(longest.alias("longest"), count("*").alias("n_items")).alias(
        "leak"
    )
    per_trace = (
        matches.items.where(col("matched_words") >= threshold)
        .groupBy("trace")
        .agg(summary)
    )
    per_document = skew_join(matches.documents, per_trace, "trace").groupBy("doc_id")
    return per_document.agg(F.min("leak").alias("leak")).select("doc_id", "leak.*")


def _build_hit_traces(hits: DataFrame) -> DataFrame:
    """Collect and hash each text's hits (at most a few per word), offset from the first hit."""
    hit = struct("is_template", "position", "width", "window", "found")
    first_positions = [
        F.min(when(hits.is_template == is_template, hits.position))
        for is_template in (False, True)
    ]
    per_text = hits.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set(hit)).alias("hits"),
        array(first_positions).alias("firsts"),
    )

    def with_relative_position(hit: Column) -> Column:
        first_position = get("firsts", hit["is_template"].cast("int"))
        return hit.withField("position", hit["position"] - first_position)

    per_text = per_text.select(
        "doc_id", transform("hits", with_relative_position).alias("hits")
    )
    return per_text.withColumn("trace", unhex(md5(col("hits").cast("string"))))


def _best_alignments(matched_windows: DataFrame) -> DataFrame:
    pair_key = ["trace", "form", "item_id"]
    view_key = [*pair_key, "is_template", "item_words"]
    item_positions = sequence("place", col("place") + col("width") - 1)
    alignments = matched_windows.groupBy(*view_key, col("position") - col("place")).agg(
        _array_union_agg(item_positions).alias("places"),
        _array_union_agg(arrays_zip("original", "found")).alias("fills"),
    )
    slots = col("fills")
    name_slots = F.filter(slots, lambda slot: _kind(slot["original"]) == templates.NAME)
    changed_count = F.size(
        F.filter(slots, lambda slot: slot["original"] != slot["found"])
    )
    view_metrics = (
        alignments.where(
            _has_no_duplicates(slots["original"])
            & _has_no_duplicates(name_slots["found"])
        )
        .groupBy(view_key)
        .agg(
            F.size(_array_union_agg(col("places"))).alias("matched_words"),
            F.max(changed_count).alias("changed_slots"),
        )
    )
    metrics = ["matched_words", "item_words", "changed_slots"]
    coverage = col("matched_words") / col("item_words")
    best = F.max(struct(coverage, ~col("is_template"), *metrics)).alias("best")
    pairs = view_metrics.groupBy(pair_key).agg(best)
    return pairs.select("trace", "item_id", *(f"best.{metric}" for metric in metrics))


def _array_union_agg(arrays: Column) -> Column:
    """Union a group's arrays. Here the result size is bounded by a single item's word count."""
    return array_distinct(flatten(collect_set(arrays)))


def _has_no_duplicates(values: Column) -> Column:
    return F.size(array_distinct(values)) == F.size(values)


def _kind(code: Column) -> Column:
    return code.bitwiseAND(templates.KIND_BITS)


def _build_bloom_filter(windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a filter that prunes most document windows before the join, with no false negatives."""
    size = min(_MAX_FILTER_WORDS, 4 << window_count.bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    words = (
        windows.groupBy(pmod("window", lit(size))).agg(bit_or(expr(mask_sql))).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _literal_and_template_codes(texts: pa.Array) -> Iterator[tuple[bool, Ragged]]:
    codes = templates.word_codes(texts)
    yield False, templates.without_slot_kinds(codes)
    yield True, templates.with_merged_slots(codes)


def _extract_slot_values(
    codes: Ragged, rows: np.ndarray, positions: np.ndarray, width: int
) -> Ragged:
    """Return the slot values in the windows at the given rows and positions."""
    starts = codes.bounds[rows] + positions
    words = Ragged.of_matrix(
        codes.values[starts[:, None] + np.arange(width)].view(np.int64)
    )
    return words.where(words.values & templates.KIND_BITS != templates.WORD)


def _item_windows(window_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        views = dict(_literal_and_template_codes(batch["text"]))
        fingerprints = window_hashes(views[False], 2)
        fingerprints = Ragged(
            fingerprints.values.view(np.int64), fingerprints.bounds
        ).sums()
        for is_template, codes in views.items():
            widths = np.minimum(codes.lengths, window_words)
            for width in np.unique(widths[codes.lengths >= _MIN_ITEM_WORDS]).tolist():
                hashes = window_hashes(templates.with_placeholders(codes), width)
                rows = hashes.owners()
                positions = np.arange(len(rows)) - hashes.bounds[rows]
                slots = _extract_slot_values(codes, rows, positions, width)
                # Skip windows that are mostly slots, since they would match any numeric table.
                selected = np.flatnonzero(
                    (widths[rows] == width) & (3 * slots.lengths < 2 * width)
                )
                rows = rows[selected]
                positions = positions[selected]
                item = (
                    batch["item_id"].take(rows),
                    fingerprints[rows],
                    codes.lengths[rows],
                )
                window = _window_columns(hashes.values[selected], is_template, width)
                yield *item, *window, positions, slots.take(selected).to_lists()


def _document_windows(
    bloom: Broadcast, widths: Sequence[int], batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, size=MEMO_SLICE_BYTES):
        for is_template, codes in _literal_and_template_codes(batch["text"]):
            canonical = templates.with_placeholders(codes)
            for width in widths:
                hashes = window_hashes(canonical, width)
                candidates = _probe_bloom_filter(
                    hashes.values.view(np.int64), bloom.value
                )
                rows = np.searchsorted(hashes.bounds, candidates, "right") - 1
                positions = candidates - hashes.bounds[rows]
                document = (batch["doc_id"].take(rows), batch["text_hash"].take(rows))
                window = _window_columns(hashes.values[candidates], is_template, width)
                slots = _extract_slot_values(codes, rows, positions, width).to_lists()
                yield *document, *window, positions, slots


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[hashes & (len(bloom) - 1)]
    candidates = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _window_columns(hashes: np.ndarray, is_template: bool, width: int) -> Columns:
    return (
        hashes.view(np.int64),
        np.full(len(hashes), is_template),
        np.full(len(hashes), width),
    )
