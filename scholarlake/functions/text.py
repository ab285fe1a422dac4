"""Column expressions for cleaning the catalogue's free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring_index,
    trim,
    upper,
)


def extract_venue(proceeding: Column | str) -> Column:
    """Return the uppercase venue from a ``VENUE YYYY`` proceeding, or null if missing."""
    return nullif(upper(substring_index(trim(proceeding), " ", 1)), lit(""))


def extract_words(*text_cols: Column | str) -> Column:
    """Tokenise text columns into lowercase words, keeping duplicates and skipping nulls."""
    return regexp_extract_all(
        lower(concat_ws(" ", *text_cols)), lit(r"\p{L}[\p{L}\p{N}]*+"), 0
    )


def is_bot(login: Column) -> Column:
    """Return whether a login belongs to a bot account; false for a null login."""
    return coalesce(login.endswith("[bot]"), lit(False))
