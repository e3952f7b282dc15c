"""Read and write Parquet tables."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import schemas

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

INPUT_SCHEMAS = {
    "movies": schemas.MOVIES,
    "viewers": schemas.VIEWERS,
    "ratings": schemas.RATINGS,
    "new_ratings": schemas.LANDED_RATINGS,
    "served_recs": schemas.SERVED_RECS,
    "ranker_weights": schemas.WEIGHTS,
    "user_factors": schemas.USER_FACTORS,
    "movie_factors": schemas.MOVIE_FACTORS,
    "movie_lines": schemas.RAW_LINES,
    "user_lines": schemas.RAW_LINES,
    "rating_lines": schemas.RAW_LINES,
}


def input_path(folder: str, name: str) -> str:
    """Return the path of the named table in an input folder."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return read_table(spark, input_path(folder, name), INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, folder, name) for name in names]


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file, folder or glob, inferring the schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new table and read it back; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return read_table(df.sparkSession, path, df.schema)


def write_bucketed(
    df: DataFrame, path: str, key: str | list[str], num_buckets: int
) -> DataFrame:
    """Like `write_table`, but bucketed by `key`, so that grouping by it needs no shuffle.

    Spark supports bucketing only for tables in its catalog. The catalog entry is dropped
    immediately, which does not affect the files or the returned DataFrame.
    """
    spark = df.sparkSession
    name = f"matinee_{uuid.uuid4().hex}"
    df.write.bucketBy(min(num_buckets, MAX_BUCKETS), key).saveAsTable(
        name, "parquet", path=path
    )
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a table, creating it if needed, and return the full table."""
    df.write.mode("append").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model weights or a report.

    Converting through Arrow avoids a Spark job with Python tasks.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
