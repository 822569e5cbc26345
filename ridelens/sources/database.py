"""Read and write relational database tables over JDBC. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

CONNECTIONS = 16

_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}

# Databases that use CLOB instead of TEXT for unbounded strings.
_CLOB_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:", "jdbc:h2:", "jdbc:oracle:")

# Maps DataFrame column names to their names in the database's metrics table.
_DATABASE_COLUMN_NAMES = {"metricvalue": "value", "metrictime": "timestamp"}


class DatabaseTable:
    """A table at ``jdbc:url#table`` whose first column is a unique numeric or UUID key."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.url, _, self.name = location.rpartition("#")
        if not self.url:
            raise ValueError("A database location has the form jdbc:url#table")

    def read(self, schema: StructType) -> DataFrame:
        """Read the columns of ``schema`` over parallel connections, partitioned by key range."""
        key = schema.fields[0]
        column = f'"{key.name}"'
        bounds = (
            self._number_borders(column)
            if isinstance(key.dataType, LongType)
            else _uuid_partition_bounds()
        )
        predicates = [f"{column} < {bounds[0]}", f"{column} >= {bounds[-1]}"]
        predicates += [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        df = self.spark.read.jdbc(self.url, self.name, predicates=predicates)
        return df.withColumnsRenamed(
            {db_name: name for name, db_name in _DATABASE_COLUMN_NAMES.items()}
        ).to(schema)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table, first creating the table and any missing columns.

        The primary key prevents a rerun task from inserting duplicates. The job fails in that case, and
        calling this method again inserts the remaining rows.
        """
        key = df.schema.fields[0]
        renamed = df.withColumnsRenamed(_DATABASE_COLUMN_NAMES)
        self._ensure_columns(renamed.schema)
        missing = renamed.join(self.read(StructType([key])), key.name, "anti")
        missing.repartition(CONNECTIONS, key.name).write.jdbc(
            self.url, self.name, mode="append"
        )

    def _number_borders(self, column: str) -> list[int]:
        min_max_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}) extremes"
        low, high = (
            value or 0
            for value in self.spark.read.jdbc(self.url, min_max_query).first()
        )
        return [low + (high - low) * i // CONNECTIONS for i in range(1, CONNECTIONS)]

    def _ensure_columns(self, schema: StructType) -> None:
        key, *non_key_fields = schema.fields
        key_type = "BIGINT" if isinstance(key.dataType, LongType) else "VARCHAR(36)"
        text_type = "CLOB" if self.url.startswith(_CLOB_URL_PREFIXES) else "TEXT"
        try:
            existing, statements = self.spark.read.jdbc(self.url, self.name).columns, []
        except (PySparkException, Py4JJavaError):
            # The missing-table error varies by database. Any other error will resurface in CREATE TABLE.
            existing, statements = [], [
                f'CREATE TABLE {self.name} ("{key.name}" {key_type} NOT NULL PRIMARY KEY)'
            ]
        for field in non_key_fields:
            if field.name not in existing:
                sql_type = _SQL_TYPES.get(field.dataType.simpleString(), text_type)
                statements.append(
                    f'ALTER TABLE {self.name} ADD "{field.name}" {sql_type}'
                )
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)


def _uuid_partition_bounds() -> list[str]:
    """Return evenly spaced partition bounds as full UUID literals, comparable with both UUID and text columns."""
    return [
        f"'{uuid.UUID(int=i * 2**128 // CONNECTIONS)}'" for i in range(1, CONNECTIONS)
    ]
