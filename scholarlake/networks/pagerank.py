"""PageRank over distinct co-authors, without materializing an edge for every author pair.

Scores propagate through *channels*: partial sums that multiple authors can receive. An author's
neighbours are split into:

- all authors of their *home* paper (the one with the most authors), with one channel per home;
- the remaining members of their other large teams, with one channel per *circle* (the authors
  who belong to the same set of large teams);
- the remaining co-authors from their small teams, with one channel per author.

A paper with n authors therefore needs O(n) rows, as does its overlap with another large team.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from scholarlake.networks.authorship import Authorship
from scholarlake.operators.joins import skew_join
from scholarlake.session import shuffle_partitions
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    staged,
)

_ITERATIONS_PER_WRITE = 5
_SMALL_TEAM_SIZE = 32
# Sender rows per person and receiver rows per channel are salted into blocks of about this size.
_BLOCK_ROWS = 50_000
_OWN, _HOME, _CIRCLE = _KINDS = range(3)


def coauthor_pagerank(
    papers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return coauthor_count and PageRank score for authors with a co-author. Scores sum to 1."""
    network = Authorship.of(papers)
    senders, receivers = build_channels(network)
    channel_sizes = senders.groupBy("channel").agg(F.sum("sign").alias("size"))
    degrees = skew_join(receivers, channel_sizes, "channel").groupBy("person")
    degrees = degrees.agg(F.sum("size").alias("coauthor_count"))
    authors = network.authors.select("person", "author").join(degrees, "person")
    authors = materialize(authors.join(_count_blocks(senders, "person"), "person"))
    channel_blocks = _count_blocks(receivers, "channel")

    # Each edge carries its own block id and the block count of its destination key.
    send_edges = skew_join(senders, authors, "person").select(
        "person",
        "channel",
        _block_id("channel"),
        expr("sign / coauthor_count AS weight"),
    )
    send_edges, edge_count = materialize_with_metric(
        skew_join(send_edges, channel_blocks, "channel")
    )
    receive_edges = skew_join(receivers, channel_blocks, "channel")
    receive_edges = receive_edges.select("channel", "person", _block_id("person"))
    receive_edges = materialize(
        receive_edges.join(authors.select("person", "blocks"), "person")
    )
    drop_materialized(senders, receivers)

    uniform_score = 1 / max(network.author_count, 1)
    flow = F.sum(col("weight") * col("score")).alias("flow")
    score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score")
    tasks = min(shuffle_partitions(papers.sparkSession), edge_count // _BLOCK_ROWS + 1)
    scores = authors.select("person", "blocks", lit(uniform_score).alias("score"))
    checkpoints = []
    with _cached_by_key(send_edges, "person", tasks) as send_df, _cached_by_key(
        receive_edges, "channel", tasks
    ) as receive_df:
        for iteration in range(1, iterations + 1):
            flows = (
                _join_to_blocks(send_df, scores, "person", tasks)
                .groupBy("channel", "blocks")
                .agg(flow)
            )
            scores = (
                _join_to_blocks(receive_df, flows, "channel", tasks)
                .groupBy("person", "blocks")
                .agg(score)
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores)
                drop_materialized(*checkpoints)
                checkpoints = [scores]
    drop_materialized(send_edges, receive_edges)
    return authors.join(scores, "person").select("author", "coauthor_count", "score")


def build_channels(network: Authorship) -> tuple[DataFrame, DataFrame]:
    """Return materialized tables of each channel's senders (with a ``sign``) and receivers.

    Each person's own channel cancels out their contribution to their home channel.
    """
    members = network.seats.select("paper", col("person").alias("other"))

    def find_non_home_coauthors(edges: DataFrame) -> DataFrame:
        coauthors = skew_join(edges, members, "paper")
        return skew_join(
            coauthors, members.toDF("home", "other"), ["home", "other"], "left_anti"
        )

    is_large = col("team_size") > _SMALL_TEAM_SIZE
    with staged(_assign_circles(network.seats.where(is_large))) as circles:
        non_home_edges = skew_join(
            network.seats.where("paper <> home"), circles, "person", "left"
        )
        circle_senders = find_non_home_coauthors(
            non_home_edges.where(is_large).select("circle", "home", "paper").distinct()
        )
        circle_senders = circle_senders.select("circle", "other").distinct()
        direct_senders = find_non_home_coauthors(non_home_edges.where(~is_large))
        direct_senders = skew_join(
            direct_senders, circle_senders, ["circle", "other"], "left_anti"
        )
        home_papers = network.authors.select(col("home").alias("paper")).distinct()
        home_senders = skew_join(members, home_papers, "paper", "left_semi")
        plus_sign = lit(1).alias("sign")
        senders = (
            home_senders.select(
                col("other").alias("person"), _channel_id(_HOME, "paper"), plus_sign
            )
            .union(
                circle_senders.select(
                    "other", _channel_id(_CIRCLE, "circle"), plus_sign
                )
            )
            .union(
                direct_senders.select(
                    "other", _channel_id(_OWN, "person"), plus_sign
                ).distinct()
            )
            .union(
                network.authors.select("person", _channel_id(_OWN, "person"), lit(-1))
            )
        )
        channel_ids = array_compact(
            array(*map(_channel_id, _KINDS, ("person", "home", "circle")))
        )
        receivers = network.authors.join(circles, "person", "left")
        receivers = receivers.select("person", explode(channel_ids).alias("channel"))
        return materialize(senders), materialize(receivers)


def _assign_circles(large_team_edges: DataFrame) -> DataFrame:
    """Set ``circle`` to the min person id among authors with the same 128-bit paper set hash."""
    hash_parts = [bit_xor(xxhash64(lit(seed), "paper")) for seed in (0, 1)]
    fingerprints = large_team_edges.groupBy("person").agg(
        struct(hash_parts).alias("papers")
    )
    circles = fingerprints.groupBy("papers").agg(F.min("person").alias("circle"))
    return skew_join(fingerprints, circles, "papers").drop("papers")


def _channel_id(kind: int, number: str) -> Column:
    return (col(number) * len(_KINDS) + kind).alias("channel")


def _count_blocks(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(ceil(count("*") / _BLOCK_ROWS).alias("blocks"))


def _block_id(hash_column: str) -> Column:
    return pmod(xxhash64(hash_column), col("blocks")).alias("block")


@contextmanager
def _cached_by_key(stored: DataFrame, key: str, tasks: int) -> Iterator[DataFrame]:
    """Repartition and cache a table once for all iterations. Spark recomputes lost partitions."""
    cached_df = stored.repartition(tasks, key, "block").persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _join_to_blocks(
    cached_df: DataFrame, values: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Run a salted join, replicating each key's value to all of its blocks."""
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated = (
        values.withColumn("block", block_ids)
        .drop("blocks")
        .repartition(tasks, key, "block")
    )
    return cached_df.join(replicated.hint("shuffle_hash"), [key, "block"])
