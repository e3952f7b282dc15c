"""Helpers for vectors stored as array columns, or as NumPy matrices inside tasks."""

import json
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, dtype: str) -> Column:
    """Build an array literal. JSON reaches the JVM in one call and keeps the type when empty."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{dtype}>")


def look_up(key: Column, mapping: Mapping[str, float], dtype: str) -> Column:
    """Look up a string column in a small mapping, returning null for missing keys."""
    keys = array_literal(mapping, "string")
    values = array_literal(mapping.values(), dtype)
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def position_in(value: Column, categories: Sequence, dtype: str) -> Column:
    """Return the 1-based position of the value in `categories`, or 0 if it is null or missing."""
    position = F.array_position(array_literal(categories, dtype), value)
    return F.coalesce(position, F.lit(0)).cast("int")


def one_hot(value: Column, categories: Sequence, dtype: str) -> Column:
    """One-hot encode the value as an array with one double per category."""
    return one_hot_at(position_in(value, categories, dtype), len(categories))


def one_hot_at(position: Column, width: int) -> Column:
    """Return `width` doubles with a 1 at the 1-based position, or all zeros for position 0.

    The result is a slice of a constant array with a single 1, so the expression supports codegen
    at any width.
    """
    zero = F.lit(0.0)
    padded = F.concat(
        F.array_repeat(zero, width), F.array(F.lit(1.0)), F.array_repeat(zero, width)
    )
    return F.slice(padded, width + 2 - position, F.lit(width))


def total(values: Column) -> Column:
    """Sum a numeric array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return total(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of an array."""
    return F.sqrt(dot(vector, vector))


def is_nonzero(vector: Column | str) -> Column:
    """Check that the array has at least one nonzero element."""
    return F.exists(vector, lambda value: value != 0)


def vector_columns(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per element."""
    return [F.col(vector_col)[index].alias(name) for index, name in enumerate(names)]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a nonempty Arrow column of equal-length lists to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))
