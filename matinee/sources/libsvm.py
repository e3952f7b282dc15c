"""Read and write training examples in LibSVM format, for exchange with other ML libraries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def format_libsvm_entries(vector: Column | str, first_index: int = 1) -> Column:
    """Format each nonzero array element as ` index:value` and concatenate the results."""
    entries = F.transform(
        vector,
        lambda value, index: F.when(
            value != 0, F.concat(F.lit(" "), index + first_index, F.lit(":"), value)
        ),
    )
    return F.array_join(entries, "")


def write_libsvm(
    examples: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write `label index:value ...` lines from `label` and `features`, omitting ids and zeros.

    A preformatted `entries` column may replace the `features` array. Spark's built-in writer is not
    used because it writes the zeros of a dense vector, which make up most of a one-hot row.
    """
    entries = (
        F.col("entries")
        if "entries" in examples.columns
        else format_libsvm_entries("features")
    )
    lines = examples.select(F.concat(F.col("label").cast("string"), entries))
    lines.write.text(path, compression)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read `label` and a sparse `features` vector.

    `num_features` is required because features that are zero in every row are not in the file.
    """
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
