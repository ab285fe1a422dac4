"""Detect research communities by label propagation on the author-paper graph."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from scholarlake.networks.authorship import Authorship
from scholarlake.operators.joins import bloom_prefilter, shuffle_join
from scholarlake.operators.papers import code_ratio, paper_counts, with_code_flags
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    union_materialized,
)

log = logging.getLogger(__name__)

# Scale votes to integers so that ties do not depend on summation order.
_VOTE_SCALE = 2**20
# If more than this fraction of authors change label, nearly every author has a changed co-author.
_LOW_CHURN_RATIO = 1 / 8
# Below this size, a full iteration is faster than finding the co-authors of changed authors.
_MANY_AUTHORS = 50_000
# Caps the number of tables scanned per label lookup; a full iteration replaces them with one.
_MAX_TABLES = 32


def propagate_labels(network: Authorship) -> DataFrame:
    """Assign each person a community ``label`` using label propagation.

    Each paper takes the most common label among its authors, then casts a vote for that label for
    each author, weighted by the fraction of the team that has it, not counting that author. Authors
    adopt the label with the most votes. Ties go to the smallest label, so the result does not
    depend on partitioning. Iteration stops on convergence or when a state repeats (oscillation).

    Votes change only on papers where an author changed label. Once churn is low in a large network,
    iterations become incremental: only those papers and their authors are recomputed, and only
    their labels are shuffled and written.
    """
    author_store = _LabelStore("person")
    paper_store = _LabelStore("paper")
    author_store.replace(
        network.authors.select("person", _initial_label().alias("label"))
    )
    edges = network.seats
    label_changed = col("own") != col("label")
    row_hash_delta = xxhash64("person", "own").bitwiseXOR(xxhash64("person", "label"))
    metrics = struct(count_if(label_changed), zeroifnull(bit_xor(row_hash_delta)))
    churn_threshold = (
        _LOW_CHURN_RATIO * network.author_count
        if network.author_count >= _MANY_AUTHORS
        else 0
    )
    changed_authors = None
    state_hash = 0
    seen_states = set()
    while True:
        if changed_authors is None:
            labels = author_store.current()
            paper_store.replace(_compute_paper_labels(edges, labels))
            new_labels = _compute_author_labels(edges, labels, paper_store.current())
            changed_count, hash_delta = author_store.replace(new_labels, metrics)
        else:
            affected_edges = bloom_prefilter(
                edges, bloom_prefilter(edges, changed_authors, "person"), "paper"
            )
            labels = materialize(
                author_store.current(affected_edges).select("person", "label")
            )
            paper_store.update(_compute_paper_labels(affected_edges, labels))
            coauthor_edges = bloom_prefilter(edges, labels, "person")
            new_labels = _compute_author_labels(
                coauthor_edges, labels, paper_store.current(coauthor_edges)
            )
            changed_count, hash_delta = author_store.update(
                new_labels.where(label_changed), metrics
            )
            drop_materialized(labels)
        state_hash ^= hash_delta
        if not changed_count or state_hash in seen_states:
            log.info(
                "%d rounds; %d authors keep changing sides",
                len(seen_states) + 1,
                changed_count,
            )
            labels = materialize(author_store.current().select("person", "label"))
            drop_materialized(*author_store.tables, *paper_store.tables)
            return labels
        seen_states.add(state_hash)
        incremental = (
            changed_count <= churn_threshold and len(author_store.tables) < _MAX_TABLES
        )
        changed_authors = (
            author_store.tables[-1].where(label_changed) if incremental else None
        )


def coauthor_communities(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per community, named after its most prolific author, with its code ratio.

    Each co-authored paper is assigned to the most common community among its authors. code_lift
    is the community's share of papers with code divided by that of all co-authored papers.
    """
    network = Authorship.of(papers)
    labels = propagate_labels(network)
    most_prolific = F.min(struct(-col("paper_count"), "author"))["author"]
    communities = (
        shuffle_join(network.authors, labels, "person")
        .groupBy("label")
        .agg(most_prolific.alias("community"), count("*").alias("author_count"))
    )
    labelled_papers = shuffle_join(
        network.papers, _compute_paper_labels(network.seats, labels), "paper"
    )
    paper_stats = materialize(
        with_code_flags(labelled_papers, links).groupBy("label").agg(*paper_counts())
    )
    overall_ratio = paper_stats.agg(
        try_divide(F.sum("paper_with_repo_count"), F.sum("paper_count"))
    )
    lift = try_divide(code_ratio(), overall_ratio.scalar()).alias("code_lift")
    community_stats = (
        communities.join(paper_stats, "label", "left").drop("label").fillna(0)
    )
    return community_stats.select("*", code_ratio(), lift)


class _LabelStore:
    """Merge-on-read store of labels by key: a full snapshot followed by incremental updates."""

    def __init__(self, key: str):
        self.key = key
        self.tables: list[DataFrame] = []

    def update(self, df: DataFrame, metric: Column | None = None) -> Any:
        """Upsert the rows of ``df`` and return ``metric`` aggregated over them."""
        versioned = df.withColumn("version", lit(len(self.tables)))
        table, metric_value = materialize_with_metric(versioned, metric)
        self.tables.append(table)
        return metric_value

    def replace(self, df: DataFrame, metric: Column | None = None) -> Any:
        """Like `update`, but write a full snapshot and drop the previous tables."""
        previous_tables, self.tables = self.tables, []
        metric_value = self.update(df, metric)
        drop_materialized(*previous_tables)
        return metric_value

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally prefiltered to a superset of ``keys_df``."""
        df = union_materialized(*self.tables)
        if keys_df is not None:
            df = bloom_prefilter(df, keys_df, self.key)
        if len(self.tables) > 1:
            latest = max_by(struct(*df.drop(self.key).columns), "version").alias(
                "latest"
            )
            df = df.groupBy(self.key).agg(latest).select(self.key, "latest.*")
        return df.drop("version")


def _initial_label() -> Column:
    """Build a label that sorts prolific authors first, so communities form around them."""
    return struct((-col("paper_count")).alias("rank"), xxhash64("author").alias("draw"))


def _compute_paper_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _majority(shuffle_join(edges, labels, "person"), ["paper"], lit(1))


def _compute_author_labels(
    edges: DataFrame, labels: DataFrame, paper_labels: DataFrame
) -> DataFrame:
    """Return the current label (``own``) and top-voted label for each person in ``labels``."""
    labelled_edges = shuffle_join(
        edges, labels.select("person", col("label").alias("own")), "person"
    )
    coauthor_votes = col("votes") - (col("own") == col("label")).cast("int")
    weight = floor(coauthor_votes * _VOTE_SCALE / col("team_size"))
    candidates = shuffle_join(labelled_edges, paper_labels, "paper")
    return _majority(candidates, ["person", "own"], weight).drop("votes")


def _majority(ballots: DataFrame, voter: list[str], weight: Column) -> DataFrame:
    """Return the top-voted label and its vote total, grouped by the ``voter`` columns."""
    vote_totals = ballots.groupBy(*voter, "label").agg(F.sum(weight).alias("votes"))
    top_label = F.min(struct(-col("votes"), "label"))["label"]
    return vote_totals.groupBy(voter).agg(
        top_label.alias("label"), F.max("votes").alias("votes")
    )
