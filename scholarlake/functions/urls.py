"""Repository URL parsing. Malformed URLs never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    trim,
    when,
)


def url_segment(url: Column | str, index: int) -> Column:
    """Return the slash-delimited URL segment at a 0-based index, or null if out of range."""
    return get(split(url, "/", index + 2), index)


def url_host(url: Column) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, otherwise null."""
    is_http = url.startswith("http://") | url.startswith("https://")
    return when(is_http, lower(url_segment(url, 2)))


def url_owner(url: Column | str) -> Column:
    """Extract the owner from ``scheme://host/owner/repo``, regardless of host."""
    return url_segment(url, 3)


def repo_name(url: Column, code_host: str) -> Column:
    """Return the unnormalised ``owner/repo`` of a URL on the code host, otherwise null."""
    path = substring_index(substr(url, lit(len(code_host) + 1)), code_host, 1)
    return when(
        url.startswith(code_host) & path.contains("/"), substring_index(path, "/", 2)
    )


def name_owner(name: Column | str) -> Column:
    """Extract the lowercase owner from an ``owner/repo`` name."""
    return lower(substring_index(name, "/", 1))


def normalise_repo_name(name: Column | str) -> Column:
    """Lowercase and trim a name, removing any URL fragment, query string and ``.git`` suffix."""
    stripped = trim(regexp_extract(name, r"^[^#?]*", 0))
    return regexp_replace(lower(stripped), r"\.git\z", "")
