"""JDBC access to the serving table in a relational database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.scratch import is_local_mode

JDBC_CONF_PREFIX = "spark.matinee.jdbc."
DEFAULT_TABLE = "recommendations"

_INSERT_BATCH_ROWS = 10_000

# The table's only string columns are short labels, which Spark would otherwise store as CLOBs.
_LABEL_TYPE = "VARCHAR(255)"


@dataclass(frozen=True)
class ServingDatabase:
    """An append-only JDBC table with a `user_id` column.

    `properties` holds credentials and any other Spark JDBC options. `connections` limits how many
    tasks connect to the database concurrently.
    """

    url: str = field(repr=False)
    table: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Build from the session's `spark.matinee.jdbc.*` config; return None if no URL is set."""
        settings = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        table = settings.pop("table", DEFAULT_TABLE)
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, table, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create an in-memory Derby database for local runs, visible only to this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_CONF_PREFIX}url to a database that all executors reach"
            )
        # By default, Derby writes a log file to the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(
            f"jdbc:derby:memory:matinee{uuid.uuid4().hex};create=true", connections=2
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows, creating the table if it does not exist."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(_INSERT_BATCH_ROWS),
        }
        if col_defs := [
            f"{name} {_LABEL_TYPE}" for name, dtype in df.dtypes if dtype == "string"
        ]:
            options["createTableColumnTypes"] = ", ".join(col_defs)
        df.write.jdbc(self.url, self.table, "append", {**options, **self.properties})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows in `user_id` range partitions, which can use an index on that column.

        Filters on the result are pushed down to the database.
        """
        column = (
            "`user_id`"
            if self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else '"user_id"'
        )
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}) bounds"
        properties = dict(self.properties)
        low, high = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        return spark.read.jdbc(
            self.url,
            self.table,
            "user_id",
            low or 0,
            high or 0,
            self.connections,
            None,
            properties,
        )
