"""Report tables: managed catalog tables, or a SQL database over JDBC."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_task_id() -> str:
    """One id for one run of a job; every row the run writes carries it."""
    return str(uuid.uuid4())


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of a result, for inspection while developing a job."""
    df.show(rows, truncate=False)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a managed table's contents and schema with ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


@dataclass(frozen=True)
class TableSink:
    """Where report rows are appended.

    By default rows go to managed Parquet tables in ``database``. With
    ``jdbc_url`` they are appended over JDBC instead (for example to a
    MySQL reporting database); the connection properties are passed as
    given.
    """

    spark: SparkSession
    database: str
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def append(self, df: DataFrame, table: str) -> None:
        if self.jdbc_url:
            df.write.jdbc(self.jdbc_url, table, mode="append", properties=self.jdbc_properties)
        else:
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))

    def read(self, table: str) -> DataFrame:
        if self.jdbc_url:
            return self.spark.read.jdbc(self.jdbc_url, table, properties=self.jdbc_properties)
        return self.spark.table(self.name(table))


def append_run(df: DataFrame, sink: TableSink, table: str, task_id: str) -> DataFrame:
    """Append ``df`` tagged with ``task_id`` and return this run's rows as stored."""
    sink.append(df.select(F.lit(task_id).alias("task_id"), "*"), table)
    return sink.read(table).where(F.col("task_id") == F.lit(task_id))


def run_database(spark: SparkSession, root: str, prefix: str = "clickmart") -> str:
    """Create a database stored below ``root`` for one run and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{root.rstrip('/')}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
