"""Edge-case tests for column functions. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    lit,
    repeat,
    size,
    split,
    unix_seconds,
)

from scholarlake.functions import dates, manifests, urls
from scholarlake.functions.text import is_bot, extract_venue, extract_words
from tests.rows import HOST, day, evaluate


@pytest.fixture
def text(spark) -> Column:
    return col("text")


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_parse_date_accepts_partial_unpadded_and_datetime_strings(spark, text):
    cases = {
        "2018-05-27": day("2018-05-27"),
        "2018-5-7": day("2018-05-07"),
        "2018-05": day("2018-05-01"),
        " 2018 ": day("2018-01-01"),
        "2018-05-27T23:59:59-11:00": day("2018-05-27"),
        "2018-05-27 at noon": day("2018-05-27"),
        "2024-02-29": day("2024-02-29"),
    }
    assert_maps(spark, dates.parse_date(text), cases)


def test_parse_date_returns_null_for_invalid_input(spark, text):
    inputs = [
        None,
        "",
        "soon",
        "2023-02-29",
        "2023-13",
        "27/05/2018",
        "18-05-27",
        "20180527",
    ]
    inputs += ["2018-05T10", "2018-05 x", "2018-05-271", "+2018", "0000-01-01", "2018-"]
    assert_maps(spark, dates.parse_date(text), dict.fromkeys(inputs))


def test_day_and_month_truncation_uses_utc(spark, text):
    timestamp = text.cast("timestamp")
    cases = {
        "2023-01-31 23:59:59.999999Z": day("2023-01-31"),
        "2023-02-01 00:00:00Z": day("2023-02-01"),
        "1969-12-31 23:59:59.5Z": day("1969-12-31"),
    }
    assert_maps(spark, dates.utc_day(timestamp), cases)
    month_start = unix_seconds(dates.utc_midnight(dates.utc_month(timestamp)))
    assert_maps(spark, month_start, {"1970-01-31 23:00:00Z": 0})


def test_repo_name_returns_first_two_path_segments_verbatim(spark, text):
    cases = {
        f"{HOST}a/b": "a/b",
        f"{HOST}A/b/tree/main": "A/b",
        f"{HOST}a/b.git ": "a/b.git ",
        f"{HOST}a/": "a/",
        f"{HOST}a/{HOST}b/c": "a/",
        f"{HOST}a": None,
        HOST: None,
        "http://code.hub.example/a/b": None,
        "https://codeXhubXexample/a/b": None,
        f" {HOST}a/b": None,
        "": None,
        None: None,
    }
    assert_maps(spark, urls.repo_name(text, HOST), cases)


def test_extracts_owner_and_host_from_any_url(spark, text):
    owners = {
        "https://x.example/Ann/r": "Ann",
        "x.example/a/b": None,
        "https://x//r": "",
        "": None,
    }
    assert_maps(spark, urls.url_owner(text), owners)
    hosts = {
        "http://X.Example/a": "x.example",
        "https://": "",
        "HTTP://x/a": None,
        "x/y/z": None,
    }
    assert_maps(spark, urls.url_host(text), hosts)


def test_normalise_repo_name_lowercases_and_strips_query_fragment_and_one_git_suffix(
    spark, text
):
    cases = {
        "A/B.GIT #top": "a/b",
        "a/b?tab=1": "a/b",
        "a/b.git.git": "a/b.git",
        "a/git": "a/git",
    }
    assert_maps(spark, urls.normalise_repo_name(text), cases)


def test_decode_content_requires_padded_base64_and_valid_utf8(spark, text):
    cases = {
        "dG9yY2g=": "torch",
        "dG9y\r\n Y2g=\n": "torch",
        "77u/YQ0K": "\ufeffa\r\n",
        "": "",
        "dG9yY2g": None,
        "dG=y": None,
        "YQ==YQ==": None,
        "a": None,
        "!!!!": None,
        "/w==": None,
        None: None,
    }
    assert_maps(spark, manifests.decode_content(text, lit("base64")), cases)


@pytest.mark.parametrize("encoding", [None, "utf-8", "BASE64"])
def test_decode_content_passes_through_other_encodings(spark, text, encoding):
    decoded = manifests.decode_content(text, lit(encoding).cast("string"))
    assert_maps(spark, decoded, {"dG9yY2g=": "dG9yY2g=", None: None})


def test_line_entries_are_truncated_but_not_normalised(spark, text):
    lines = [
        "torch==1.0",
        "numpy >= 1\r",
        "# c",
        "",
        " ",
        "-r base.txt",
        "git+https://x/y#egg=z",
    ]
    lines += ["pandas~=2.0; python_version<'3'", "A[b]!=1", "torch\r", "a\rb"]
    expected = [
        "torch",
        "numpy ",
        " ",
        "-r base.txt",
        "git+https://x/y",
        "pandas~",
        "A[b]!",
    ]
    expected += ["torch\r", "a\rb"]
    cases = {"\n".join(lines): expected, "": [], None: None}
    assert_maps(spark, manifests.line_entries(text), cases)


def test_table_style_parsing_stops_at_next_section(spark, text):
    marker = manifests.TABLE_MARKER
    cases = {
        f'{marker}\npython = "3"\n  "A.b" = {{extras = ["x"]}}\n# no\nc=1\n [d]\ne=1': [
            "A.b",
            "c",
        ],
        f"{marker} same = 1\r\nPython = 1\r\n": ["Python"],
        f"{marker}\n[next]\na = 1\n{marker}\nb = 1": [],
        "a = 1": [],
        None: None,
    }
    assert_maps(spark, manifests.table_style_entries(text), cases)


def test_array_style_respects_quotes_and_comments(spark, text):
    cases = {
        'dependencies = ["a[x]>=1", \' b\']  # ["c"]': ["a", "b"],
        'dependencies=[\n "a",  # it\'s [fine]\n # "b",\n "c @ u#sha=1",\n]': [
            "a",
            "c",
        ],
        'dev-dependencies = ["a"]\n  dependencies = ["b"]\ndependencies = ["c"]': ["b"],
        'dependencies = ["never", "closed"': [],
        "": [],
        None: None,
    }
    assert_maps(spark, manifests.array_style_entries(text), cases)


def parse_array_reference(body: str) -> list[str]:
    """Parse a dependency array character by character, as a reference implementation."""
    items, terminator, current = [], None, ""
    for character in body:
        if terminator and character == terminator:
            items += [current] if terminator != "\n" else []
            terminator = None
        elif terminator:
            current += character
        elif character == "]":
            matches = (re.match(r"[A-Za-z0-9][\w.-]*", item.strip()) for item in items)
            return [match[0] for match in matches if match]
        elif character in "\"'#":
            terminator, current = character.replace("#", "\n"), ""
    return []


def test_array_style_matches_reference_parser_on_random_input(spark, text):
    rng = random.Random(0)
    tokens = ['"', "'", "#", "\n", "]", "[", " ", ",", "a", "b-1", '"c"', "'d.e'", "-"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)]
    cases = {
        manifests.ARRAY_MARKER + body: parse_array_reference(body) for body in bodies
    }
    assert_maps(spark, manifests.array_style_entries(text), cases)


def test_large_manifests_are_fully_parsed(spark):
    num_lines = 100_000
    array = concat(
        lit("dependencies = ["), repeat(lit('"a", # b\n'), num_lines), lit("]\n")
    )
    content = concat(
        array, lit(manifests.TABLE_MARKER), repeat(lit("\nc = 1"), num_lines)
    )
    decoded = manifests.decode_content(base64(content.cast("binary")), lit("base64"))
    parsers = (
        manifests.array_style_entries,
        manifests.table_style_entries,
        manifests.line_entries,
    )
    sizes = spark.range(1).select([size(parse(decoded)) for parse in parsers]).first()
    assert tuple(sizes) == (num_lines, num_lines, 2 * num_lines + 2)


def test_whole_file_mode_requires_both_markers_and_strips_lines(spark, text):
    content = f" {manifests.TABLE_MARKER}\r\n\ttorch = 1\r\n \t\r\n{manifests.ARRAY_MARKER}\n 'a', "
    cases = {
        content: [manifests.TABLE_MARKER, "torch ", "dependencies ", "'a',"],
        manifests.TABLE_MARKER: None,
    }
    assert_maps(
        spark, manifests.line_entries(manifests.strip_pyproject_lines(text)), cases
    )


def test_extract_libraries_returns_normalised_package_names(spark, text):
    entries = ["\ufeff Torch", "torch\r", "A_b.-C[x]", "d~", "e @ u"]
    entries += ["-r f", "./g", "git+https://h", " "]
    libraries = manifests.extract_libraries(split(text, "\n"))
    assert_maps(spark, libraries, {"\n".join(entries): ["torch", "a-b-c", "d", "e"]})


def test_extract_pinned_version_requires_exact_pin(spark, text):
    line = manifests.clean_requirement(text)
    parsed = F.array(
        manifests.extract_library_name(line), manifests.extract_pinned_version(line)
    )
    cases = {
        "Torch [a] == 1.12.0+x ; os=='z' # note": ["torch", "1.12"],
        "a===1.2": ["a", None],
        "a==1.*": ["a", None],
        "a>=1.2,==1.3": ["a", None],
        "a": ["a", None],
        "-r a==1.2": ["", None],
    }
    assert_maps(spark, parsed, cases)


def test_extracts_venues_and_words_and_detects_bots(spark, text):
    assert_maps(
        spark, extract_venue(text), {" ven 2023 7": "VEN", " ": None, None: None}
    )
    assert_maps(spark, extract_words(text), {"Été, b2 3.": ["été", "b2"], None: []})
    assert_maps(spark, is_bot(text), {"a[bot]": True, "[bot]a": False, None: False})
