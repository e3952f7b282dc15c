"""Helpers for comparing results."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.sources.tables import INPUT_SCHEMAS, input_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Tables:
    """A folder of input tables registered as DuckDB views."""

    def __init__(self, folder):
        self.folder = folder
        self.db = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self.db.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_path(folder, name)}'"
            )

    def run(self, spark, query, expected_schema=None):
        """Run a query, optionally check its schema, and register it in DuckDB as `result`."""
        result = query(spark, self.folder)
        if expected_schema is not None:
            assert (
                result.schema.simpleString()
                == StructType.fromDDL(expected_schema).simpleString()
            )
        return self.keep(result)

    def keep(self, df):
        """Register a DataFrame in DuckDB as `result` and return it as an Arrow table."""
        arrow_table = df.toArrow()
        self.db.register("result", arrow_table)
        return arrow_table

    def arrow(self, sql):
        return self.db.sql(sql).to_arrow_table()

    def rows(self, sql):
        return self.db.sql(sql).fetchall()

    def value(self, sql):
        ((value,),) = self.rows(sql)
        return value

    def assert_none(self, sql):
        assert self.rows(f"SELECT * FROM ({sql}) LIMIT 5") == []

    def assert_same(self, actual_sql, expected_sql):
        """Assert both queries return the same rows, duplicates included, within float tolerance."""
        actual, expected = (
            self.rows(f"SELECT * FROM ({sql}) ORDER BY ALL")
            for sql in (actual_sql, expected_sql)
        )
        assert [pair for pair in zip(actual, expected) if not close(*pair)][:5] == []
        assert len(actual) == len(expected)

    def assert_ranked(self, partition_by, order_by):
        """Assert `list_rank` in `result` equals the 1-based row number over the given window."""
        expected_rank = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        self.assert_none(f"SELECT * FROM result QUALIFY list_rank <> {expected_rank}")


def close(left, right):
    """Return whether two nested values are equal within floating-point tolerance."""
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return close(list(left.items()), list(right.items()))
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    return False


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def to_matrix(column):
    return np.array(column.to_pylist(), dtype=float)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def fit_ridge_numpy(features, labels, reg_param):
    """Fit standardised ridge regression by augmented least squares; return (intercept, weights)."""
    centred = features - features.mean(axis=0)
    reg_matrix = np.diag(
        features.std(axis=0) * math.sqrt(len(labels) * reg_param / labels.std())
    )
    targets = np.append(labels - labels.mean(), np.zeros(len(reg_matrix)))
    weights = np.linalg.lstsq(np.vstack([centred, reg_matrix]), targets)[0]
    return labels.mean() - features.mean(axis=0) @ weights, weights


def solve_factors_numpy(ratings, fixed_factors, reg_param=0.01):
    """Solve each ID's ALS factor vector individually from (entity_id, fixed_id, rating) rows."""
    grouped = {}
    for entity_id, fixed_id, rating in ratings:
        grouped.setdefault(entity_id, []).append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, rows in grouped.items():
        design, target = (np.array(column, dtype=float) for column in zip(*rows))
        normal_matrix = design.T @ design + reg_param * len(rows) * np.eye(
            design.shape[1]
        )
        factors[entity_id] = np.linalg.solve(normal_matrix, design.T @ target)
    return factors


def write_landing_file(landing_dir, epoch_second, rows, filename="part-0.parquet"):
    """Write ratings to a Parquet file in the landing folder for the given epoch second."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.RATINGS))
    folder = landing_dir / str(epoch_second)
    folder.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / filename)
