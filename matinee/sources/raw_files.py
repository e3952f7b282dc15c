"""Parse the raw movie, user and rating files: comma-separated, with no header or quoting."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.functions.parsing import (
    digits_or_zero,
    parse_field,
    split_without_trailing,
)

# A catalogue line holds id, title and genres; commas may split the title into up to three fields.
MIN_MOVIE_FIELDS = 3
MAX_MOVIE_FIELDS = 5

STATUS_KEPT = "kept"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a text file or folder as `raw_line`, including empty lines."""
    return spark.read.text(path).toDF("raw_line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write `raw_line` as plain text; fails if the path exists."""
    lines.select("raw_line").write.text(path)


def parse_movie_lines(
    lines: DataFrame, max_fields: int | None = MAX_MOVIE_FIELDS
) -> DataFrame:
    """Parse each catalogue line into a `status` and, where recoverable, id, title and genres.

    The first field is the id and the last the genres; those between are joined by spaces into the
    title. An id that is not plain digits becomes 0. `max_fields=None` accepts any title.
    """
    fields = F.col("fields")
    num_fields = F.size("fields")
    movie_id = digits_or_zero(F.get(fields, 0), "bigint")
    status = (
        F.when(num_fields < MIN_MOVIE_FIELDS, "too_few_fields")
        .when(movie_id.isNull(), "id_overflow")
        .when(
            F.lit(False) if max_fields is None else num_fields > max_fields,
            "too_many_fields",
        )
        .otherwise(STATUS_KEPT)
    )
    repairable = F.col("status").isin(STATUS_KEPT, "too_many_fields")
    return (
        lines.withColumn("fields", split_without_trailing(F.col("raw_line"), ","))
        .withColumn("status", status)
        .select(
            "raw_line",
            "status",
            F.when(repairable, movie_id).alias("movie_id"),
            F.when(
                repairable, F.array_join(F.slice(fields, 2, num_fields - 2), " ")
            ).alias("title"),
            F.when(repairable, F.element_at(fields, -1)).alias("genres"),
        )
    )


def select_valid_movies(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_movie_lines` as a movie table, keeping duplicates."""
    return parsed_lines.filter(F.col("status") == STATUS_KEPT).select(
        "movie_id", "title", "genres"
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid movies from a raw catalogue file."""
    return select_valid_movies(parse_movie_lines(read_lines(spark, path)))


def get_field_types(schema: str) -> dict[str, str]:
    """Map each field of a DDL schema to its type name, in schema order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def parse_csv_fields(line: Column, schema: str, separator: str = ",") -> list[Column]:
    """Parse an unquoted line. Extra fields are ignored; empty, missing or invalid ones are null."""
    types = get_field_types(schema)
    parts = F.split(line, re.escape(separator), len(types) + 1)
    raw_values = (
        F.nullif(F.get(parts, index), F.lit("")) for index in range(len(types))
    )
    return [
        parse_field(value, types[name]).alias(name)
        for value, name in zip(raw_values, types)
    ]


def _read_csv(spark: SparkSession, path: str, schema: str, separator: str) -> DataFrame:
    """Read a CSV file, skipping only empty and space-only lines.

    Spark's CSV source would skip tab-only lines as well.
    """
    line = F.col("raw_line")
    non_blank_lines = read_lines(spark, path).filter(F.trim(line) != "")
    return non_blank_lines.select(parse_csv_fields(line, schema, separator))


def read_users(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read profiles from a raw user file. Zip codes stay strings to preserve leading zeros."""
    return _read_csv(spark, path, schemas.VIEWERS, separator)


def read_ratings(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a raw rating file, including rows in which no field could be parsed."""
    return _read_csv(spark, path, schemas.RATINGS, separator)
