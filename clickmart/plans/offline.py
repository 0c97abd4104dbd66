"""Offline report jobs: filter the action log by the run's conditions,
compute a report, and append its rows to the report table tagged with one
run id.

Reports and their tables:

* ``category_top10``: the ten leading categories by clicks, orders, payments;
* ``top10_session_per_top10_cid``: the ten most active sessions in each;
* ``page_convert_ratio``: single-hop conversion along the target page flow;
* ``area_count_info``: each area's top three products with city shares.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.conditions import STANDARD_RUN, RunConditions
from clickmart.operators import actions as act
from clickmart.operators import areas
from clickmart.operators import categories as cat
from clickmart.operators import pages
from clickmart.session import shared_dir
from clickmart.sinks.tables import TableSink, append_run, new_task_id, run_database
from clickmart.sources import ShopTables

CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "top10_session_per_top10_cid"
CONVERSION_TABLE = "page_convert_ratio"
AREA_TABLE = "area_count_info"

# Columns of the action log that the condition-filtered reports use.
REPORT_COLUMNS = ("action_id", "session_id", "action_time", "page_id",
                  "click_category_id", "order_category_ids", "pay_category_ids")


def _filtered(tables: ShopTables, cond: RunConditions) -> DataFrame:
    cond.require_unused_empty()
    return act.filter_actions(tables.actions(), tables.users(), cond)


def category_report(filtered: DataFrame) -> DataFrame:
    return cat.top_categories(filtered, 10).select(
        "category_id", "click_count", "order_count", "pay_count"
    )


def session_report(filtered: DataFrame, leading: DataFrame) -> DataFrame:
    return cat.top_sessions(filtered, leading, 10)


def conversion_report(filtered: DataFrame, cond: RunConditions) -> DataFrame:
    return pages.page_conversion(filtered, cond.target_page_flow, "to")


def run_top_categories(
    tables: ShopTables, sink: TableSink, cond: RunConditions, task_id: str | None = None
) -> DataFrame:
    """Append the ten leading categories of the filtered actions; return the rows written."""
    task_id = task_id or new_task_id()
    return append_run(category_report(_filtered(tables, cond)), sink, CATEGORY_TABLE, task_id)


def run_top_sessions(
    tables: ShopTables, sink: TableSink, cond: RunConditions, task_id: str | None = None
) -> DataFrame:
    """Append the top ten sessions of each leading category; return the rows written."""
    task_id = task_id or new_task_id()
    filtered = _filtered(tables, cond)
    report = session_report(filtered, category_report(filtered))
    return append_run(report, sink, SESSION_TABLE, task_id)


def run_page_conversion(
    tables: ShopTables, sink: TableSink, cond: RunConditions, task_id: str | None = None
) -> DataFrame:
    """Append single-hop conversion along the target flow; return the rows written."""
    task_id = task_id or new_task_id()
    return append_run(
        conversion_report(_filtered(tables, cond), cond), sink, CONVERSION_TABLE, task_id
    )


def run_all_reports(
    tables: ShopTables, sink: TableSink, cond: RunConditions, task_id: str | None = None
) -> DataFrame:
    """Write all three condition-filtered reports under one run id.

    The filtered actions are computed once and kept (memory, then disk), in
    the columns that the three reports use. The session report takes the
    leading categories from the rows just written. Returns one row per table
    with the number of rows written and the shared run id.
    """
    task_id = task_id or new_task_id()
    filtered = _filtered(tables, cond).select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        leading = append_run(category_report(filtered), sink, CATEGORY_TABLE, task_id)
        written = {
            CATEGORY_TABLE: leading,
            SESSION_TABLE: append_run(session_report(filtered, leading), sink, SESSION_TABLE, task_id),
            CONVERSION_TABLE: append_run(
                conversion_report(filtered, cond), sink, CONVERSION_TABLE, task_id
            ),
        }
    finally:
        filtered.unpersist()
    counts = None
    for table, rows in written.items():
        one = rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(task_id).alias("task_id"), F.lit(table).alias("report"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_area_top3_products(tables: ShopTables, sink: TableSink) -> DataFrame:
    """Append each area's top three products to ``area_count_info``.

    The table carries no run id, so the rows of this run are written to a
    staging table first and appended from there; the staged rows are
    returned.
    """
    result = areas.top_products_per_area(
        tables.actions(), tables.cities(), tables.products(), 3
    )
    staging = f"{AREA_TABLE}_run_{new_task_id().replace('-', '')}"
    result.write.mode("overwrite").format("parquet").saveAsTable(sink.name(staging))
    staged = sink.spark.table(sink.name(staging))
    sink.append(staged, AREA_TABLE)
    return staged


# ------------------------------------------------------------- (spark, source) entry points


def run_sink(spark: SparkSession) -> TableSink:
    root = f"{shared_dir(spark).rstrip('/')}/clickmart/warehouse"
    return TableSink(spark, run_database(spark, root))


def offline_top_categories_job(spark: SparkSession, source: str) -> DataFrame:
    return run_top_categories(ShopTables(spark, source), run_sink(spark), STANDARD_RUN)


def offline_top_sessions_job(spark: SparkSession, source: str) -> DataFrame:
    return run_top_sessions(ShopTables(spark, source), run_sink(spark), STANDARD_RUN)


def offline_page_conversion_job(spark: SparkSession, source: str) -> DataFrame:
    return run_page_conversion(ShopTables(spark, source), run_sink(spark), STANDARD_RUN)


def offline_all_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return run_all_reports(ShopTables(spark, source), run_sink(spark), STANDARD_RUN)


def area_top3_products_job(spark: SparkSession, source: str) -> DataFrame:
    return run_area_top3_products(ShopTables(spark, source), run_sink(spark))
