"""Near-duplicate detection with b-bit MinHash, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. Those that share a band key form an
LSH bucket, and buckets are compared in bounded-size work units called *cells*: signature bit counts
select candidate pairs, which are then verified on the texts. A cell emits only links that merge two
groups, so a group of n near duplicates produces O(n) rows rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from scholarlake.llm.minhash import MinHash
from scholarlake.llm.ragged import Ragged
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    slice_batches,
    rebatch_by_group,
    exclude_documents,
)
from scholarlake.operators.graphs import component_roots
from scholarlake.operators.joins import bloom_prefilter, skew_join
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    staged,
)

# Once the graph is contracted to this many links, a single task computes its components.
_LINKS_IN_A_TASK = 250_000
# Maximum number of oversized buckets (larger than one cell) tried per document in the first pass.
_INITIAL_ATTEMPTS = 2


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), rows_per_cell: int = 256
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and ``kept`` (survives deduplication) for each row.

    Two documents are linked if their similarity meets the threshold. component_id is the smallest
    doc_id in the connected component. ``rows_per_cell`` bounds work per task, not the result.

    A null or blank text has no shingles and is never linked. A row with a null doc_id is also never
    linked, and is kept. Rows sharing a doc_id count as one document with all their texts' links.
    """
    texts = document_texts(documents).withColumn("text_hash", xxhash64("text"))
    schema = (
        "doc_id long, text_hash long, n_shingles long,"
        " set_key binary, band_keys array<long>, signature binary"
    )
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, minhash), schema)
    )
    sets = materialize(_deduplicate_shingle_sets(sketches))
    find_links = partial(_links_in_cells, sets, texts, minhash)

    members, max_bucket_size = materialize_with_metric(
        _bucket_members(sets), F.max("size")
    )
    with find_links(_assign_initial_cells(members, rows_per_cell)) as links:
        components = _connected_components(
            links.union(_exact_duplicate_links(sketches, sets))
        )
    if max_bucket_size > rows_per_cell:
        initial_components = components
        with find_links(
            _assign_remaining_cells(members, initial_components, rows_per_cell)
        ) as links:
            components = _connected_components(links.union(initial_components))
        drop_materialized(initial_components)

    result = materialize(_assign_components(sketches, components))
    drop_materialized(sketches, sets, members, components)
    return result


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    return exclude_documents(
        documents, find_near_duplicates(documents, minhash).where("NOT kept")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "band_keys", "signature")
    ]
    return (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min(struct("doc_id", "text_hash")).alias("first"), *sketch_aggs)
        .select("first.*", "set_key", "n_shingles", "band_keys", "signature")
    )


def _exact_duplicate_links(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Link each document to the smallest doc_id with the same shingle set."""
    representatives = sets.select("set_key", col("doc_id").alias("first"))
    return skew_join(sketches, representatives, "set_key").select("doc_id", "first")


def _bucket_members(sets: DataFrame) -> DataFrame:
    entries = sets.select("doc_id", posexplode("band_keys").alias("band", "bucket"))
    buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return skew_join(entries, buckets, "bucket")


def _assign_initial_cells(members: DataFrame, rows_per_cell: int) -> DataFrame:
    """Assign each small bucket to one cell and hash-partition larger ones, differently per band.

    This covers only some pairs of an oversized bucket, but enough to connect most near duplicates.
    """
    is_oversized = col("size") > rows_per_cell
    attempts = count_if(is_oversized).over(Window.partitionBy("doc_id").orderBy("band"))
    members = members.withColumn("tries", attempts).where(
        ~is_oversized | (col("tries") <= _INITIAL_ATTEMPTS)
    )
    cell = xxhash64("bucket", _hash_block_id(ceil(col("size") / rows_per_cell)))
    return members.select(
        cell.alias("cell"),
        "band",
        "doc_id",
        col("doc_id").alias("group"),
        lit(0).alias("side"),
    )


def _assign_remaining_cells(
    members: DataFrame, components: DataFrame, rows_per_cell: int
) -> DataFrame:
    """Assign cells covering all pairs in an oversized bucket, except within its largest group.

    The largest (main) group and the remaining members are each split into blocks. Every block of
    remaining members is compared with itself and with all other blocks.
    """
    oversized = members.where(col("size") > rows_per_cell)
    oversized = oversized.join(components.toDF("doc_id", "group"), "doc_id", "left")
    oversized = oversized.withColumn("group", coalesce("group", "doc_id"))
    group_sizes = oversized.groupBy("bucket", "group").count().groupBy("bucket")
    oversized = skew_join(
        oversized,
        group_sizes.agg(F.max(struct("count", "group")).alias("main")),
        "bucket",
    )

    is_remaining = col("group") != col("main.group")
    n_remaining_blocks = ceil((col("size") - col("main.count")) / rows_per_cell)
    n_main_blocks = ceil(col("main.count") / rows_per_cell)
    block = when(is_remaining, _hash_block_id(n_remaining_blocks))
    block = block.otherwise(n_remaining_blocks + _hash_block_id(n_main_blocks))
    n_pairings = n_remaining_blocks + when(is_remaining, n_main_blocks).otherwise(0)
    block_pairs = oversized.where(n_remaining_blocks > 0).select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_pairings - 1)).alias("other"),
    )
    cell = xxhash64("bucket", least("block", "other"), greatest("block", "other"))
    side = signum(col("block") - col("other")).cast("int")
    return block_pairs.select(
        cell.alias("cell"), "band", "doc_id", "group", side.alias("side")
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


@contextmanager
def _links_in_cells(
    sets: DataFrame, texts: DataFrame, minhash: MinHash, cells: DataFrame
) -> Iterator[DataFrame]:
    """Yield links (a, b) with the same connectivity as all similar pairs within the cells."""
    with_sketches = skew_join(cells, sets.drop("set_key"), "doc_id")
    schema = (
        "cell long, doc_id long, text_hash long, group long, seat int, partners binary"
    )
    with staged(
        map_batches(
            _partition_by_cell(with_sketches),
            partial(_find_candidates, minhash),
            schema,
        )
    ) as candidates:
        candidate_texts = bloom_prefilter(texts, candidates, "doc_id").dropDuplicates(
            ["doc_id", "text_hash"]
        )
        with_texts = _partition_by_cell(
            candidates.join(candidate_texts, ["doc_id", "text_hash"])
        )
        yield map_batches(
            with_texts, partial(_verify_candidates, minhash), "a long, b long"
        )


def _partition_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell")


def _connected_components(links: DataFrame) -> DataFrame:
    def solve_in_single_task(edges: DataFrame) -> DataFrame:
        return map_batches(
            edges.coalesce(1), _local_component_roots, "node long, root long"
        )

    return component_roots(links, solve_in_single_task, _LINKS_IN_A_TASK)


def _assign_components(sketches: DataFrame, components: DataFrame) -> DataFrame:
    min_doc_ids = components.groupBy("root").agg(F.min("node").alias("least"))
    min_doc_ids = skew_join(components, min_doc_ids, "root").selectExpr(
        "node AS doc_id", "least"
    )
    component_id = coalesce("least", "doc_id")
    return skew_join(sketches, min_doc_ids, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        set_keys = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        band_keys, signatures = map(Ragged.of_matrix, minhash.sketch(sets))
        sketch = (sets.lengths, set_keys, band_keys.to_lists(), signatures.to_binary())
        yield batch["doc_id"], batch["text_hash"], *sketch


def _find_candidates(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    """Yield each member of a candidate pair with the in-cell positions of its later partners."""
    for batch, cells in rebatch_by_group(batches, "cell"):
        group, side, band, size = (
            batch[name].to_numpy() for name in ("group", "side", "band", "n_shingles")
        )
        band_keys = batch["band_keys"].flatten().to_numpy().reshape(len(batch), -1)
        signatures = Ragged.of_bytes(batch["signature"], np.uint64).values.reshape(
            len(batch), -1
        )
        positions = np.empty(len(batch), np.int32)
        pairs = []
        for cell in cells:
            positions[cell] = np.arange(cell.stop - cell.start)
            a, b = _pair_indices(cell.stop - cell.start) + cell.start
            is_eligible = (group[a] != group[b]) & (side[a] == -side[b])
            is_eligible &= minhash.reaches_threshold(
                *np.sort([size[a], size[b]], axis=0)
            )
            a, b = a[is_eligible], b[is_eligible]
            is_similar = (
                minhash.estimate(signatures[a], signatures[b]) >= minhash.least_estimate
            )
            a, b = a[is_similar], b[is_similar]
            # A pair that collides in several bands is emitted only for the first of them.
            is_first_band = (band_keys[a] == band_keys[b]).argmax(axis=1) == band[a]
            pairs.append((a[is_first_band], b[is_first_band]))
        a, b = map(np.concatenate, zip(*pairs))
        rows = np.union1d(a, b)
        partners = Ragged.of_lengths(
            positions[b], np.bincount(a, minlength=len(batch))[rows]
        )
        members = batch.select(["cell", "doc_id", "text_hash", "group"]).take(rows)
        yield *members.columns, positions[rows], partners.to_binary()


@lru_cache(maxsize=16)
def _pair_indices(count: int) -> np.ndarray:
    return np.array(np.triu_indices(count, 1))


def _verify_candidates(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch, cells in rebatch_by_group(slice_batches(batches), "cell"):
        sets = minhash.shingle_sets(batch["text"])
        partners = Ragged.of_bytes(batch["partners"], np.int32)
        doc_ids, groups, positions = (
            batch[name].to_numpy() for name in ("doc_id", "group", "seat")
        )
        links = []
        for cell in cells:
            rows = cell.start + np.argsort(positions[cell])
            candidates = partners.take(rows)
            candidates = Ragged(
                np.searchsorted(positions[rows], candidates.values), candidates.bounds
            )
            for link in _spanning_links(
                minhash, sets.take(rows), candidates, groups[rows]
            ):
                links.append(doc_ids[rows[link]])
        yield np.array(links, np.int64).reshape(-1, 2).T.copy()


def _spanning_links(
    minhash: MinHash, sets: Ragged, candidates: Ragged, groups: np.ndarray
) -> Iterator[list[int]]:
    """Verify candidate pairs by exact Jaccard similarity and yield those that merge two groups."""
    shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets, sizes = Ragged(shingle_ids, sets.bounds), sets.lengths
    in_current_set = np.zeros(len(shingles), bool)
    for row in range(len(sets)):
        others = candidates[row][groups[candidates[row]] != groups[row]]
        if not len(others):
            continue
        other_sets = sets.take(others)
        in_current_set[sets[row]] = True
        overlap = Ragged(in_current_set[other_sets.values], other_sets.bounds).sums()
        in_current_set[sets[row]] = False
        for other in others[
            minhash.reaches_threshold(overlap, sizes[row] + sizes[others] - overlap)
        ]:
            if groups[other] != groups[row]:
                groups[groups == groups[other]] = groups[row]
                yield [row, other]


def _local_component_roots(batches: Batches) -> Iterator[Columns]:
    batches = list(batches)
    if not batches:
        return
    edges = np.array(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield nodes, nodes[roots]
