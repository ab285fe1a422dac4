"""Tests for ingesting gzipped JSON dumps. The malformed dumps are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from scholarlake.plans.ingest import ingest_dumps, ingest_links, ingest_papers
from scholarlake.plans.loading import LoadResult, load_all_or_nothing
from scholarlake.sources.dumps import IncompleteDumpError
from scholarlake.sources.tables import PAPER, PAPER_REPO
from tests.comparison import row_multiset, sorted_rows
from tests.rows import HOST, day, create_dataframe, link, paper, write_dump, write_dumps

JSON_FORMATTERS = {
    "two spaces": lambda rows: json.dumps(rows, indent=2),
    "tabs and CRLF": lambda rows: json.dumps(rows, indent="\t").replace("\n", "\r\n")
    + "\r\n",
    "no indentation": lambda rows: json.dumps(rows, indent=0),
    "one line": json.dumps,
    "a line each": lambda rows: "[\n" + ",\n".join(map(json.dumps, rows)) + "\n]",
    "joined braces": lambda rows: f"[ {', '.join(json.dumps(row, indent=2) for row in rows)} ]",
    "blank first line": lambda rows: "\n" + json.dumps(rows, indent=4),
}


def test_ingest_preserves_text_and_parses_dates(warehouse, tmp_path):
    title = ' "Quoted" \\ Ünï\r\ncode 😀 '
    papers = [
        *[
            paper(
                "p1",
                "2023-3",
                title=title,
                abstract="",
                authors=["Ann"],
                unknown={"a": 1},
            )
        ]
        * 2,
        paper("p2", "soon", proceeding=None),
        paper(None, title="No address"),
    ]
    result = ingest_papers(warehouse, write_dumps(tmp_path / "dumps", papers))
    assert (result, result.read_rows) == (
        LoadResult("paper", True, stored_rows=3, rejected_rows=1),
        4,
    )
    assert row_multiset(warehouse.read(PAPER)) == {
        ("p1", None, title, "", None, None, None, day("2023-03-01")): 2,
        ("p2", *[None] * 7): 1,
    }
    assert sorted_rows(warehouse.read(PAPER.rejects).select("title")) == [
        ("No address",)
    ]


def test_ingest_reads_multipart_dump(warehouse, tmp_path):
    parts = [
        [link("p1", "a/x", mentioned_in_paper=True)],
        [],
        [link("", "b"), link("p2", None)],
    ]
    for i, part in enumerate(parts):
        write_dump(tmp_path / "dumps" / "links" / f"part-{i}.json.gz", part)
    assert ingest_links(warehouse, str(tmp_path / "dumps")).rejected_rows == 1
    assert sorted_rows(warehouse.read(PAPER_REPO)) == [
        ("", f"{HOST}b", None, None),
        ("p1", f"{HOST}a/x", True, None),
    ]


def test_new_snapshot_overwrites_previous_rows_and_rejects(warehouse, tmp_path):
    first_dump = write_dumps(
        tmp_path / "1", [paper("old"), paper(None)], [link("old", "a/x")]
    )
    second_dump = write_dumps(tmp_path / "2", [paper("new")], [])
    ingest_dumps(warehouse, first_dump)
    results = ingest_dumps(warehouse, second_dump)
    assert results == [
        LoadResult("paper", False, 1, 0),
        LoadResult("paper_repo", False, 0, 0),
    ]
    assert sorted_rows(warehouse.read(PAPER).select("paper_url")) == [("new",)]
    assert (
        warehouse.read(PAPER_REPO).isEmpty() and warehouse.read(PAPER.rejects).isEmpty()
    )


@pytest.mark.parametrize(
    "broken", ['[{"paper_url": "a"}, {"paper_u', '[{"paper_url": "a",}]']
)
def test_malformed_dump_leaves_table_unchanged(warehouse, tmp_path, broken):
    ingest_papers(warehouse, write_dumps(tmp_path / "good", [paper("kept")]))
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        ingest_papers(warehouse, write_dumps(tmp_path / "bad", broken))
    assert sorted_rows(warehouse.read(PAPER).select("paper_url")) == [("kept",)]


@pytest.mark.parametrize("layout", JSON_FORMATTERS)
def test_ingest_is_independent_of_json_formatting(warehouse, tmp_path, layout):
    title = 'looks like the next\n  {"paper_url": "x"}]'
    papers = [
        paper("p1", title=title, methods=[{"name": "a"}, {}]),
        {},
        paper("p2", tasks=[]),
    ]
    write_dump(tmp_path / "papers" / "1.gz", JSON_FORMATTERS[layout](papers))
    write_dump(tmp_path / "papers" / "2.gz", json.dumps([{"paper_url": "p3"}]))
    assert ingest_papers(warehouse, str(tmp_path)).rejected_rows == 1
    stored_rows = sorted_rows(warehouse.read(PAPER).select("paper_url", "title"))
    assert stored_rows == [("p1", title), ("p2", None), ("p3", None)]


@pytest.mark.parametrize("layout", JSON_FORMATTERS)
def test_large_file_is_parsed_in_parallel(spark, warehouse, tmp_path, layout):
    rng = random.Random(3)
    papers = [
        paper(f"p{i}", abstract=rng.randbytes(2048).hex(), methods=[{"name": "a"}] * 2)
        for i in range(1024)
    ]
    ingest_papers(
        warehouse, write_dumps(tmp_path / "with space", JSON_FORMATTERS[layout](papers))
    )
    assert warehouse.read(PAPER).distinct().count() == len(papers)
    assert len(warehouse.files(PAPER)) == min(4, spark.sparkContext.defaultParallelism)


def test_each_part_file_is_split_by_its_own_indentation(warehouse, tmp_path, caplog):
    for indent in (3, 1):
        papers = [
            paper(f"p{indent}-{n}", methods=[{"name": "a"}] * 2) for n in range(26)
        ]
        write_dump(
            tmp_path / "papers" / f"[{indent}].gz", json.dumps(papers, indent=indent)
        )
    assert ingest_papers(warehouse, str(tmp_path)).stored_rows == 52
    assert "reading each file whole" not in caplog.text


def test_nested_object_is_not_parsed_as_top_level_record(warehouse, tmp_path):
    papers = [paper("p1", cites=[{"paper_url": "inner"}]), paper("p2")]
    ingest_papers(warehouse, write_dumps(tmp_path, json.dumps(papers)))
    assert sorted_rows(warehouse.read(PAPER).select("paper_url")) == [("p1",), ("p2",)]


@pytest.mark.parametrize("is_packed", [True, False])
def test_ingest_rejects_dump_with_one_empty_part_file(warehouse, tmp_path, is_packed):
    write_dump(tmp_path / "papers" / "1.gz", [paper("p1")])
    empty_part = tmp_path / "papers" / "2.gz"
    write_dump(empty_part, "") if is_packed else empty_part.touch()
    with pytest.raises(IncompleteDumpError, match="2.gz holds no array"):
        ingest_papers(warehouse, str(tmp_path))


def test_malformed_link_dump_leaves_both_tables_unchanged(warehouse, tmp_path):
    ingest_dumps(
        warehouse, write_dumps(tmp_path / "good", [paper("old")], [link("old", "a/x")])
    )
    paths_before = set(Path(warehouse.root).rglob("*"))
    truncated_json = json.dumps([link("new", "a/y")], indent=2)[:-2]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD|cut off"):
        ingest_dumps(
            warehouse, write_dumps(tmp_path / "bad", [paper("new")], truncated_json)
        )
    assert set(Path(warehouse.root).rglob("*")) == paths_before
    for table in (PAPER, PAPER_REPO):
        assert sorted_rows(warehouse.read(table).select("paper_url")) == [("old",)]


@pytest.mark.parametrize("ending", ["", "[", '"p1', "}", "},", '"p2"\n  }'])
def test_ingest_rejects_dump_truncated_at_any_position(warehouse, tmp_path, ending):
    full_json = json.dumps([{"paper_url": "p1"}, {"paper_url": "p2"}], indent=2)
    truncated_json = full_json[: full_json.index(ending) + len(ending)]
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|MALFORMED_RECORD|cut off|no array"
    ):
        ingest_papers(warehouse, write_dumps(tmp_path / "dumps", truncated_json))
    assert not warehouse.exists(PAPER)


def test_empty_dump_directory_raises_file_not_found(warehouse, tmp_path):
    (tmp_path / "dumps" / "papers").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        ingest_papers(warehouse, str(tmp_path / "dumps"))


def test_load_all_or_nothing_writes_only_when_all_rows_are_valid(spark, warehouse):
    valid_rows = [("p1", "", None, None)]
    input_df = create_dataframe(
        spark, [*valid_rows, ("p2", None, True, True)], PAPER_REPO.schema
    )
    check = load_all_or_nothing(warehouse, PAPER_REPO, input_df)
    assert (check.row_count, check.null_counts) == (2, {"paper_url": 0, "repo_url": 1})
    assert not check.passed and not warehouse.exists(PAPER_REPO)
    assert load_all_or_nothing(
        warehouse, PAPER_REPO, input_df.where("paper_url = 'p1'")
    ).passed
    assert sorted_rows(warehouse.read(PAPER_REPO)) == valid_rows
