"""Scalability tests for large and skewed input, verified against physical query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from scholarlake.analytics.libraries import similar_repos
from scholarlake.networks.components import repo_families
from scholarlake.operators import similarity
from scholarlake.operators.copies import expand_copies, expanded
from scholarlake.operators.joins import Lookup, block_join, bloom_prefilter, skew_join
from scholarlake.operators.ranking import top_n_per_group
from scholarlake.registry import named_queries
from scholarlake.sql_text import statement
from tests.comparison import assert_matches_sql, row_multiset
from tests.rows import repo_file

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.scholarlake.broadcastLimitBytes": "0",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast("string")
    return spark.range(0, 300_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def lookup(spark) -> DataFrame:
    return (
        spark.range(10_000)
        .groupBy((col("id") % 5000).cast("string").alias("key"))
        .count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    set_conf, facts, lookup, how
):
    set_conf({**NO_BROADCAST_CONF, **SMALL_PARTITIONS_CONF})
    joined_df = skew_join(facts, lookup, "key", how)
    # Reference a lookup column, otherwise the optimizer eliminates the left join.
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max(joined_df.columns[-1]))
    assert sum(total for _, total, _ in totals_df.collect()) == sum(range(300_000))
    assert "skew=true" in get_query_plan(totals_df)


def test_lookup_is_broadcast_only_within_size_limit(set_conf, facts, lookup):
    sized_lookup = Lookup.of(lookup)
    set_conf({**NO_BROADCAST_CONF, "spark.scholarlake.broadcastLimitBytes": "1000000"})
    assert "BroadcastHashJoin Inner" in get_query_plan(sized_lookup.join(facts, "key"))
    set_conf({"spark.scholarlake.broadcastLimitBytes": "100000"})
    assert "Broadcast" not in get_query_plan(sized_lookup.join(facts, "key", "left"))
    inner_df = sized_lookup.join(facts, "key")
    assert "SortMergeJoin Inner" in get_query_plan(
        inner_df
    ) and "HashJoin Inner" not in get_query_plan(inner_df)
    assert inner_df.count() == 300_000


def test_bloom_prefilter_keeps_all_matches_and_few_false_positives_with_many_keys(
    spark,
):
    keys_df = spark.range(2_000_000)
    facts_df = spark.range(1_900_000, 3_000_000)
    filtered_df = bloom_prefilter(facts_df, keys_df, "id")
    matches, total = filtered_df.agg(
        count_if(col("id") < 2_000_000), count("*")
    ).first()
    assert matches == 100_000 and total - matches < 5_000
    assert "SortMergeJoin" not in get_query_plan(filtered_df)


def test_block_join_distributes_key_skewed_on_both_sides(spark):
    skewed_df = spark.range(400).select(lit("hot").alias("key"), "id")
    pairs_df = block_join(
        skewed_df, skewed_df.toDF("key", "other"), "key", block_rows=32
    )
    assert (pairs_df.count(), pairs_df.distinct().count()) == (160_000, 160_000)
    assert get_max_partition_fraction(pairs_df) < 0.25


def test_block_join_equals_inner_join_for_hot_rare_unmatched_and_null_keys(spark):
    def create_keyed_df(id_col: str, key_cases: str) -> DataFrame:
        return spark.range(60).selectExpr(
            f"CASE {key_cases} END AS key", f"id AS {id_col}"
        )

    left_df = create_keyed_df("one", "WHEN id < 30 THEN id % 3 WHEN id < 50 THEN id")
    right_df = create_keyed_df(
        "other", "WHEN id < 20 THEN 0 WHEN id = 20 THEN 1 WHEN id < 40 THEN id"
    )
    assert row_multiset(
        block_join(left_df, right_df, "key", block_rows=4)
    ) == row_multiset(left_df.join(right_df, "key"))


@pytest.mark.parametrize("search, found", [(similar_repos, 190), (repo_families, 20)])
def test_signatures_and_library_sets_are_not_broadcast(
    make_lake, monkeypatch, search, found
):
    plans = []
    original_verified = similarity._verified

    def verify_and_record_plan(*args):
        verified_df = original_verified(*args)
        plans.append(get_query_plan(verified_df))
        return verified_df

    monkeypatch.setattr(similarity, "_verified", verify_and_record_plan)
    shared_requirements = "".join(f"lib{i}\n" for i in range(30))
    files = [repo_file(f"near/{i}", f"{shared_requirements}own{i}") for i in range(20)]
    assert search(make_lake(files=files).repo_files()).count() == found
    assert plans and not any("BroadcastHashJoin Inner" in plan for plan in plans)


def test_expand_copies_distributes_single_row_across_partitions(spark):
    df = spark.range(1).select("id", lit(1_000_001).alias("copies"))
    assert expand_copies(df).count() == 1_000_001
    assert get_max_partition_fraction(expand_copies(df)) < 0.25


def test_expand_copies_is_exact_at_chunk_boundaries(spark):
    counts = [1, 4095, 4096, 4097, 8192]
    df = spark.range(5).select("id", lit(counts)[col("id")].alias("copies"))
    expected = {(index,): copies for index, copies in enumerate(counts)}
    assert row_multiset(expand_copies(df)) == expected


@pytest.mark.parametrize("by", [None, "day"])
def test_expansion_shuffles_before_exploding_and_distributes_skewed_day(spark, by):
    df = spark.range(300).selectExpr(
        "id", "id % 3 AS day", "if(day = 0, 50000, 1) AS copies"
    )
    with expanded(df, by=by) as expanded_df:
        plan = get_query_plan(expanded_df)
        assert plan.index("Generate") < plan.index("Exchange")
        assert (
            expanded_df.count() == 5_000_200
            and get_max_partition_fraction(expanded_df) < 0.4
        )


def test_top_n_per_group_limits_rows_before_shuffle(facts):
    plan = get_query_plan(top_n_per_group(facts, "key", ["id"], 10, "place"))
    assert "WindowGroupLimit" in plan and "row_number(), 10, Partial" in plan


def test_archive_scan_pushes_down_filters_and_prunes_columns(spark, data_root):
    query = named_queries()["repo_actions_once_per_push"]
    plan = get_query_plan(query(spark, str(data_root / "sf0.001")))
    assert "EqualTo(type,PushEvent)" in plan
    assert "GreaterThanOrEqual(archive_day,2023-01-01)" in plan
    assert "repo:struct<name:string>" in plan
    assert not any(
        unused in plan for unused in ("actor", "payload", "abstract", "Python")
    )


@pytest.mark.parametrize(
    "name",
    ["activity_backfill", "deps_backfill", "activity_missed_pushes", "paper_code_mart"],
)
def test_results_match_sql_with_broadcast_disabled(spark, set_conf, data_root, name):
    set_conf(NO_BROADCAST_CONF)
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        named_queries()[name](spark, data_dir).toArrow(), statement(name), data_dir
    )


@pytest.mark.parametrize(
    "name, runs", [("activity_daily_replace", 1), ("deps_daily_append", 2)]
)
def test_small_run_writes_single_file(spark, data_root, name, runs):
    assert (
        len(named_queries()[name](spark, str(data_root / "sf0.01")).inputFiles())
        == runs
    )
