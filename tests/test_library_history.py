"""Tests for library history across repeated fetches: edge-case results and shuffle behaviour."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, count_if

from scholarlake.operators.fetches import count_library_migrations
from scholarlake.operators.timeline import has_hot_key, with_nearest_non_null
from scholarlake.plans.manifest_changes import store_library_history
from scholarlake.plans.queries import library_history
from scholarlake.sources.scratch import materialize
from scholarlake.sql_text import statement
from tests.comparison import assert_matches_sql, row_multiset, sorted_rows
from tests.rows import HOST, at, fetch, create_dataframe, pyproject, repo_file
from tests.test_scale import NO_BROADCAST_CONF, get_query_plan


def build_periodic_fetches(*files: dict, num_fetches: int = 1200) -> list[dict]:
    """Build fetch records at seven-minute intervals, cycling through the given files."""
    timestamps = (
        at("2023-10-02") + timedelta(minutes=7 * i) for i in range(num_fetches)
    )
    return [fetch(files[i % len(files)], str(ts)) for i, ts in enumerate(timestamps)]


def test_non_skewed_repos_are_shuffled_once(make_lake, warehouse, monkeypatch):
    plans = []
    monkeypatch.setattr(
        warehouse, "replace", lambda _, df: plans.append(get_query_plan(df))
    )
    fetches = [fetch(repo_file("a/x", "torch"), "2023-10-02")]
    lake = make_lake(files=[repo_file("a/x", "keras")], fetches=fetches)
    store_library_history(warehouse, lake.repo_files(), lake.file_fetches())
    (plan,) = plans
    assert "content:string" in plan and "Join" not in plan
    # Plan nodes are listed bottom-up; the first scan after the windows is the hot-key branch.
    nodes = re.findall(r"^\(\d+\) (Scan|Exchange|Window)", plan, re.MULTILINE)
    assert nodes[:6] == ["Scan", "Scan", "Exchange", "Window", "Window", "Scan"]


def test_history_matches_sql_for_skewed_and_non_skewed_repos(spark, make_lake):
    names = [f"a/{i}" for i in range(300)]
    files = [pyproject(name, "theano") for name in [*names, "a/busy"]]
    fetches = [fetch(repo_file(name, "numpy"), "2023-10-03") for name in names]
    fetches += build_periodic_fetches(
        repo_file("a/busy", "numpy\ntorch"), repo_file("a/busy", "numpy\nkeras")
    )
    fetches.append(fetch(repo_file("a/busy", ""), "2023-12-01", 404))
    data_dir = make_lake(files=files, fetches=fetches).data_dir
    history = library_history(spark, data_dir).toArrow()
    assert_matches_sql(history, statement("library_history"), data_dir)


@pytest.mark.parametrize("copies", [1, 2, 600])
def test_history_handles_nulls_duplicates_and_empty_files(spark, make_lake, copies):
    null_url_file = {**repo_file("a/x", "scipy"), "repo_url": None}
    files = [
        pyproject("a/x", "keras"),
        null_url_file,
        {**repo_file("a/x", "scipy"), "path": None},
    ]
    fetches = [
        fetch(repo_file("a/x", "torch"), "2023-10-02"),
        fetch(repo_file("a/x", "scipy"), "2023-10-03", None),
        fetch(repo_file("a/x", ""), "2023-10-04"),
        fetch({**repo_file("a/x", ""), "content": None}, "2023-10-05"),
        fetch(null_url_file, "2023-10-02"),
        {**repo_file("a/y", "numpy"), "fetched_at": None, "status": 200},
    ]
    lake = make_lake(files=files * copies, fetches=fetches * copies)
    assert sorted_rows(library_history(spark, lake.data_dir)) == [
        (f"{HOST}a/x", "keras", None, at("2023-10-02")),
        (f"{HOST}a/x", "keras", at("2023-10-05"), None),
        (f"{HOST}a/x", "torch", at("2023-10-02"), at("2023-10-04")),
        (f"{HOST}a/y", "numpy", None, None),
    ]


@pytest.fixture
def readings(spark):
    """Return skewed data: key 0 in 20% of rows, mostly null values and one null timestamp."""
    return materialize(
        spark.range(20_000).selectExpr(
            "if(id % 5 = 0, 0, id % 3000) AS key",
            "timestamp_seconds(nullif(id, 0) * 50) AS instant",
            "if(id % 97 = 0, id, NULL) AS value",
        )
    )


def test_detects_hot_key_with_few_false_positives(readings):
    hot_df = readings.where(has_hot_key(readings, ["key"]))
    hot_row_count, total = hot_df.agg(count_if(col("key") == 0), count("*")).first()
    assert hot_row_count == 4000 and total - hot_row_count < 400


@pytest.mark.parametrize("ahead", [False, True])
def test_hot_key_partitioned_by_hour_matches_single_window(readings, ahead):
    args = (readings, ["key"], "instant", {"nearest": "value"}, ahead)
    result_df = with_nearest_non_null(*args)
    assert "_hour" in get_query_plan(result_df) and "Broadcast" not in get_query_plan(
        result_df
    )
    assert row_multiset(result_df) == row_multiset(
        with_nearest_non_null(*args, skewed=False)
    )


@pytest.fixture
def periods(spark):
    """Return validity periods with reverse, repeated and self-migrations, duplicates and nulls."""
    t1, t2, t3 = (at(f"2023-10-0{day}") for day in (2, 3, 4))
    rows = [
        ("x", "keras", None, t1),
        ("x", "torch", t1, t2),
        ("x", "keras", t2, t3),
        ("x", "torch", t3, None),
        *[("y", "keras", None, t1), ("y", "torch", t1, None), ("y", "jax", t1, None)]
        * 2,
        ("z", "keras", None, t1),
        ("z", None, t1, t2),
        ("z", "numpy", None, t2),
        ("z", "numpy", t2, None),
        (None, "keras", None, t1),
        (None, "torch", t1, None),
    ]
    schema = "repo_url string, library string, valid_from timestamp, valid_to timestamp"
    return materialize(create_dataframe(spark, rows, schema))


def test_migrations_count_each_repo_once_per_direction(periods):
    assert sorted_rows(count_library_migrations(periods)) == [
        ("keras", "jax", 1, 0, 1 / 3),
        ("keras", "torch", 2, 1, 2 / 3),
        ("numpy", "numpy", 1, 1, 1.0),
        ("torch", "keras", 1, 2, 1.0),
    ]
    assert (
        sorted_rows(count_library_migrations(periods.where("valid_to IS NULL"))) == []
    )


def test_migrations_are_computed_once_for_both_directions(set_conf, periods):
    set_conf(NO_BROADCAST_CONF)
    plan = get_query_plan(count_library_migrations(periods))
    assert plan.count(") Scan parquet") == 3 and plan.count(") SortMergeJoin") == 2
