"""Strict parsing of text fields. Malformed input returns null or zero instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def digits_or_zero(text: Column, dtype: str) -> Column:
    """Parse a string of ASCII digits. Return null on overflow, and 0 for any other text."""
    return F.when(text.rlike(_DIGITS), text.try_cast(dtype)).otherwise(
        F.lit(0).cast(dtype)
    )


def parse_field(text: Column, dtype: str) -> Column:
    """Parse text as `string`, `int`, `bigint` or `double`. Space-padded integers return null."""
    if dtype == "string":
        return text
    return F.when(text.rlike(_PATTERNS[dtype]), text.try_cast(dtype))


def split_without_trailing(text: Column, separator: str) -> Column:
    """Split on one character, keeping leading and inner empty parts but not trailing ones.

    Empty text returns one empty part; text made only of separators returns an empty array.
    """
    trimmed = F.rtrim(text, F.lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return F.when(only_separators, F.array()).otherwise(
        F.split(trimmed, f"[{separator}]")
    )
