"""Parsing of movie titles such as `Red Kite (1995)`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.parsing import digits_or_zero, split_without_trailing

_YEAR_SUFFIX = r"\([0-9]{4}\)\z"
_YEAR_SUFFIX_LENGTH = 6


def release_year(title: Column) -> Column:
    """Parse the year from up to four characters before the last one; 0 if they are not digits."""
    return digits_or_zero(F.substring(title, -5, 4), "int")


def strip_year(title: Column, only_if_present: bool = False) -> Column:
    """Drop the last six characters. With `only_if_present`, titles without a year are unchanged."""
    if only_if_present:
        return F.regexp_replace(title, _YEAR_SUFFIX, "")
    return F.left(title, F.length(title) - _YEAR_SUFFIX_LENGTH)


def title_tokens(title: Column) -> Column:
    """Strip the year and split the title on spaces, preserving case and inner empty tokens."""
    return split_without_trailing(strip_year(title), " ")


def title_keywords(title: Column) -> Column:
    """Return the distinct runs of letters in the lowercased title; empty for a null title."""
    words = F.split(F.lower(F.coalesce(title, F.lit(""))), r"[^\p{L}\p{M}]+")
    return F.array_distinct(F.array_remove(words, ""))
