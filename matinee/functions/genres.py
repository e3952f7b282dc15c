"""Genre parsing and multi-hot encoding."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.vectors import array_literal

# The catalogue's placeholder genre, the column name of its flag, and the prefix of other flags.
NO_GENRES = "(no genres listed)"
NO_GENRES_FLAG = "is_no_genres_listed"
FLAG_PREFIX = "is"

GenreMatch = Literal["name", "substring"]


def split_genres(genres: Column) -> Column:
    """Split a pipe-separated string into distinct nonempty names, in order and untrimmed."""
    names = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.array_distinct(F.array_remove(names, ""))


def multi_hot(names: Column, vocabulary: Sequence[str]) -> Column:
    """Encode an array of names as one 0/1 flag per vocabulary entry."""
    # Referencing `names` inside the lambda would re-evaluate it for every entry.
    return F.zip_with(
        F.array_repeat(names, len(vocabulary)),
        array_literal(vocabulary, "string"),
        lambda row_names, entry: F.array_contains(row_names, entry).cast("int"),
    )


def genre_flags(
    genres: Column, vocabulary: Sequence[str], match: GenreMatch = "name"
) -> Column:
    """Encode a pipe-separated string as one 0/1 flag per vocabulary entry.

    Matching by `substring` also sets `Opera` for a `Space-Opera`; matching by `name` does not.
    """
    delimiter = F.lit({"name": "|", "substring": ""}[match])
    text = F.concat(delimiter, F.coalesce(genres, F.lit("")), delimiter)
    return F.transform(
        array_literal(vocabulary, "string"),
        lambda entry: F.contains(text, F.concat(delimiter, entry, delimiter)).cast(
            "int"
        ),
    )


def flag_name(genre: str) -> str:
    """Return the name of a genre's flag column."""
    return NO_GENRES_FLAG if genre == NO_GENRES else FLAG_PREFIX + genre


def flag_columns(vocabulary: Sequence[str]) -> list[str]:
    """Return a unique flag column name for each genre.

    Spark column names are case-insensitive, so `isfarce` after `isFarce` gets the suffix `_2`.
    """
    columns: dict[str, str] = {}
    for genre in vocabulary:
        name, suffix = flag_name(genre), 1
        while name.lower() in columns:
            suffix += 1
            name = f"{flag_name(genre)}_{suffix}"
        columns[name.lower()] = name
    return list(columns.values())
