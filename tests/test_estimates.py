"""Tests comparing sketch-based estimates with exact counts on the largest sample dataset."""

from __future__ import annotations

import math

import pytest

from scholarlake.analytics import estimates, queries
from scholarlake.sources.lake import Lake
from scholarlake.sql_text import expand
from tests.comparison import run_sql, to_tuples

PUSH_EVENTS_SQL = """(
    SELECT name IN {{paper_repo_names}} AS linked, date_trunc('month', created_at)::DATE AS month, *
    FROM {{push_rows}}
)"""


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def exact(columns: str, group_by: str, data_dir: str) -> list[tuple]:
    return to_tuples(
        run_sql(
            expand(f"SELECT {columns} FROM {PUSH_EVENTS_SQL} GROUP BY {group_by}"),
            data_dir,
        )
    )


def test_approx_monthly_reach_is_within_five_percent(spark, data_dir):
    columns = "linked, month, count(*), count(DISTINCT name), count(DISTINCT actor_id)"
    expected = {
        row[:2]: row[2:] for row in exact(columns, "linked, ROLLUP (month)", data_dir)
    }
    estimated = {
        row[:2]: row[2:]
        for row in to_tuples(queries.approx_monthly_reach(spark, data_dir))
    }
    assert estimated.keys() == expected.keys()
    for group, (row_count, *distinct_counts) in expected.items():
        assert estimated[group][0] == row_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    counts_by_group: dict[tuple, list[int]] = {}
    for month, linked, push_count in exact(
        "month, linked, count(*)", "month, linked, name", data_dir
    ):
        counts_by_group.setdefault((month, linked), []).append(push_count)
    estimated = to_tuples(queries.approx_push_count_quantiles(spark, data_dir))
    assert len(estimated) == len(counts_by_group)
    for month, linked, size, *quantiles in estimated:
        counts = sorted(counts_by_group[month, linked])
        assert size == len(counts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * size)
            max_rank = math.ceil((probability + 0.005) * size)
            assert value in counts[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("one_in", [1000, 100])
def test_finds_all_heavy_hitters_even_when_sketch_overflows(spark, data_dir, one_in):
    expected = {
        name: rest for name, *rest in exact("name, count(*), linked", "ALL", data_dir)
    }
    threshold = sum(push_count for push_count, _ in expected.values()) / one_in
    lake = Lake(spark, data_dir)
    estimated = to_tuples(
        estimates.busiest_repos(lake.links(), lake.events().repartition(5), one_in)
    )
    heavy_hitters = {
        name for name, (push_count, _) in expected.items() if push_count >= threshold
    }
    assert heavy_hitters and heavy_hitters <= {name for name, _, _ in estimated}
    for name, estimate, linked in estimated:
        assert expected[name] == [pytest.approx(estimate, abs=threshold / 2), linked]
        assert expected[name][0] >= threshold / 2
