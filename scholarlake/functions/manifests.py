"""Parsers for dependency manifests: requirements and pyproject files.

An *entry* is a dependency as written in a manifest, which is what the warehouse stores. A
*library* is the normalised package name of an entry. Only LF is treated as a line terminator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    try_to_binary,
    try_validate_utf8,
    when,
)

# Manifest file names, and the start marker for each style of pyproject dependency section.
REQUIREMENTS = "requirements.txt"
PYPROJECT = "pyproject.toml"
TABLE_MARKER = "[tool.poetry.dependencies]"
ARRAY_MARKER = "dependencies = ["

# Deep learning frameworks tracked in the reports.
FRAMEWORKS = ("tensorflow", "torch", "theano", "keras")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on large files.
_ENTRY = r"^[^#<=>\n]++"
_NAME = r"[A-Za-z0-9][A-Za-z0-9._-]*+"
_QUOTED_OR_COMMENT = r"\"[^\"]*+\"|'[^']*+'|#[^\n]*+"
_BLANKS = r"[^\S\n]*+"


def decode_content(content: Column, encoding: Column) -> Column:
    """Decode fetched file content; return null if it is missing, invalid base64 or not UTF-8."""
    stripped = regexp_replace(content, r"\p{javaWhitespace}", "")
    raw = when(octet_length(stripped) % 4 == 0, try_to_binary(stripped, lit("base64")))
    decoded = try_validate_utf8(raw.cast("string"))
    return when(encoding == "base64", decoded).otherwise(content)


def parse_line_entry(line: Column | str) -> Column:
    """Return the untrimmed text before any comment or version comparison, or null if empty."""
    return regexp_substr(line, lit(_ENTRY))


def line_entries(text: Column | str) -> Column:
    """Extract the entry from each line that has one (see `parse_line_entry`), keeping duplicates."""
    return regexp_extract_all(text, lit(f"(?md){_ENTRY}"), 0)


def strip_pyproject_lines(text: Column) -> Column:
    """Trim each line for whole-file mode; return null unless the file contains both markers."""
    has_both_markers = text.contains(TABLE_MARKER) & text.contains(ARRAY_MARKER)
    trim_pattern = r"(?md)^[^\S\n]++|(?<=\S)[^\S\n]++$"
    return when(has_both_markers, regexp_replace(text, trim_pattern, ""))


def table_style_entries(text: Column | str) -> Column:
    """Extract the keys of a pyproject's Poetry dependency table, excluding ``python``."""
    after_marker = _text_after_first_match(text, rf"{re.escape(TABLE_MARKER)}[^\n]*+")
    section = split(after_marker, rf"\n{_BLANKS}\[", 2)[0]
    names = regexp_extract_all(section, lit(rf"\n{_BLANKS}[\"']?({_NAME})"), 1)
    return array_remove(names, "python")


def array_style_entries(text: Column | str) -> Column:
    """Extract names from a pyproject's first dependency array; an unclosed array yields none."""
    after_marker = _text_after_first_match(
        text, rf"(?md)^{_BLANKS}dependencies{_BLANKS}={_BLANKS}\["
    )
    body = regexp_extract(
        after_marker, rf"^((?:{_QUOTED_OR_COMMENT}|[^\"'#\]]++)*+)\]", 1
    )
    tokens = regexp_extract_all(body, lit(_QUOTED_OR_COMMENT), 0)
    names = transform(
        tokens, lambda token: regexp_extract(token, rf"^[\"']\s*+({_NAME})", 1)
    )
    return array_remove(names, "")


def normalise_name(name: Column) -> Column:
    """Normalise a package name per PEP 503: lowercase it and collapse separators to a hyphen."""
    return regexp_replace(lower(name), r"[._-]++", "-")


def library_of(entry: Column | str) -> Column:
    """Return an entry's library name, or an empty string for options, paths and URLs."""
    package_pattern = rf"^[\s\uFEFF]*+({_NAME})(?=[\s\[~!;@(]|\z)"
    return normalise_name(regexp_extract(entry, package_pattern, 1))


def extract_libraries(entries: Column | str) -> Column:
    """Return the distinct library names in an array of entries."""
    return array_remove(array_distinct(transform(entries, library_of)), "")


def clean_requirement(line: Column | str) -> Column:
    """Remove the comment, environment marker and whitespace from a requirements line."""
    return regexp_replace(line, r"(?s)[#;].*+|[\s\uFEFF]++", "")


def extract_library_name(requirement: Column | str) -> Column:
    """Extract the library from `clean_requirement` output; non-packages yield an empty string."""
    package_pattern = rf"^({_NAME})(?:\[[^\]]*+\])?(?:[=<>~!@]|\z)"
    return normalise_name(regexp_extract(requirement, package_pattern, 1))


def extract_pinned_version(requirement: Column | str) -> Column:
    """Return the major.minor version pinned with ``==`` in `clean_requirement` output, or null."""
    pin_pattern = rf"^{_NAME}(?:\[[^\]]*+\])?==(\d++\.\d++)"
    return nullif(regexp_extract(requirement, pin_pattern, 1), lit(""))


def _text_after_first_match(text: Column | str, pattern: str) -> Column:
    """Return the text after the first match: empty if there is no match, null for null input."""
    return array_join(F.slice(split(text, pattern, 2), 2, 1), "")
