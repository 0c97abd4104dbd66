"""Loading the source tables into managed tables.

* The action log goes into a typed table partitioned by ``date``; loads
  merge on ``action_id``, so re-loading rows or re-running a load changes
  nothing.
* The user, product and city dimensions are replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.session import shared_dir
from clickmart.sinks.tables import TableSink, overwrite_table, run_database
from clickmart.sources import ShopTables, typed_actions

TASKS_PER_DATE = 8
DIMENSIONS = ("user_info", "product_info", "city_info")


def load_actions(tables: ShopTables, sink: TableSink, table: str = "user_visit_action") -> DataFrame:
    """Merge the raw action log into the typed, date-partitioned table.

    Copies of an action (same ``action_id``) are identical, so merging is
    insert-if-absent. Ids not yet stored are found from dates and ids alone, and
    whole rows are moved only for these; stored ids are read from the partitions
    between the first and the last incoming date. One shuffle by date brings
    copies together and groups the rows for the write, each date over at most
    ``TASKS_PER_DATE`` tasks, so that a load adds few files.
    """
    spark = sink.spark
    name = sink.name(table)
    columns = [f.name for f in schemas.TYPED_ACTIONS.fields]
    incoming = typed_actions(tables.actions())
    if not spark.catalog.tableExists(name):
        _append_actions(incoming, name)
        return spark.table(name).select(columns)
    key = ["date", "action_id"]
    first, last = incoming.agg(F.min("date"), F.max("date")).first()
    stored = spark.table(name).where(F.col("date").between(first, last)).select(key)
    absent = incoming.select(key).join(stored, key, "left_anti").distinct().persist()
    try:
        # Counting fills the cache, whose size then decides how the ids are joined.
        if absent.count():
            same = [incoming[column].eqNullSafe(absent[column]) for column in key]
            _append_actions(incoming.join(absent, same, "left_semi"), name)
    finally:
        absent.unpersist()
    return spark.table(name).select(columns)


def _append_actions(actions: DataFrame, name: str) -> None:
    """Append one row per action to the date-partitioned table."""
    part = F.pmod(F.xxhash64("action_id"), F.lit(TASKS_PER_DATE))
    grouped = actions.withColumn("part", part).repartition("date", "part")
    # The keys include those of the shuffle, so that copies are dropped without another one.
    once = grouped.dropDuplicates(["date", "part", "action_id"]).drop("part")
    once.write.mode("append").format("parquet").partitionBy("date").saveAsTable(name)


def load_dimensions(tables: ShopTables, sink: TableSink) -> DataFrame:
    """Replace the managed dimension tables; one row per table with its row count."""
    counts = None
    for table in DIMENSIONS:
        overwrite_table(tables.raw(table), sink.name(table))
        written = sink.spark.table(sink.name(table)).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        one = written.select(F.lit(table).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _run_sink(spark: SparkSession) -> TableSink:
    root = f"{shared_dir(spark).rstrip('/')}/clickmart/warehouse"
    return TableSink(spark, run_database(spark, root))


def actions_table_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the action log twice into a fresh table; the second load adds nothing."""
    tables = ShopTables(spark, source)
    sink = _run_sink(spark)
    load_actions(tables, sink)
    return load_actions(tables, sink)


def dimension_tables_load(spark: SparkSession, source: str) -> DataFrame:
    return load_dimensions(ShopTables(spark, source), _run_sink(spark))
