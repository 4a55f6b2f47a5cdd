"""Search tokens and keyword normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits; a dot between two digits stays inside (1.5l).
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+(?:(?<=\p{Nd})\.(?=\p{Nd})[\p{L}\p{Nd}]+)*"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def tokens(text: Column) -> Column:
    """Lower-cased tokens in order, repeats kept; an empty array for null or token-less text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def query_terms(keyword: Column) -> Column:
    """Distinct tokens of a keyword, sorted so that equal term sets compare equal."""
    return F.array_sort(F.array_distinct(tokens(keyword)))


def normalized_keyword(keyword: Column) -> Column:
    """Surrounding white space removed and ASCII letters lower-cased; other characters stay as stored."""
    trimmed = F.regexp_replace(keyword, r"^\s+|\s+$", "")
    return F.translate(trimmed, ASCII_UPPER, ASCII_LOWER)
