"""The whole offline run: load the shop tables, then write every report from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.conditions import STANDARD_RUN, RunConditions
from clickmart.operators.actions import FILTER_ACTIONS_SQL
from clickmart.operators.areas import TOP_PRODUCTS_PER_AREA_SQL
from clickmart.operators.categories import TOP_CATEGORIES_SQL, TOP_SESSIONS_SQL
from clickmart.operators.pages import PAGE_CONVERSION_SQL
from clickmart.plans import loads, offline
from clickmart.sinks.tables import TableSink, new_task_id
from clickmart.sources import ShopTables


def _measure_sql(report: str, item: str, measures: tuple[str, ...], table: str, detail: str = "NULL") -> str:
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, {item} AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value, "
        f"CAST({detail} AS VARCHAR) AS detail FROM {table}" for m in measures)


_KEPT = "(SELECT DISTINCT * FROM kept)"
WAREHOUSE_REPORTS_SQL = f"""
WITH kept AS ({FILTER_ACTIONS_SQL}),
categories AS ({TOP_CATEGORIES_SQL.replace('user_visit_action', _KEPT)}),
sessions AS ({TOP_SESSIONS_SQL.replace('user_visit_action', _KEPT)}),
conversion AS ({PAGE_CONVERSION_SQL.replace('user_visit_action', _KEPT)}),
areas AS ({TOP_PRODUCTS_PER_AREA_SQL.replace('user_visit_action', '(SELECT DISTINCT * FROM user_visit_action)')})
{_measure_sql('category_top10', 'CAST(category_id AS VARCHAR)', ('click_count', 'order_count', 'pay_count'), 'categories')}
UNION ALL {_measure_sql('top10_session_per_top10_cid', "category_id || ':' || session_id", ('click_count',), 'sessions')}
UNION ALL {_measure_sql('page_convert_ratio', 'page_jump', ('conversion_pct',), 'conversion')}
UNION ALL {_measure_sql('area_count_info', "area || ':' || product_id", ('clickcount',), 'areas', 'city_remark')}
"""


def load_tables(source: ShopTables, sink: TableSink) -> ShopTables:
    """Load the four shop tables into the sink's database and return them from there."""
    loads.load_actions(source, sink)
    loads.load_dimensions(source, sink)
    return ShopTables(sink.spark, sink.database, catalog=True)


def _measures(rows: DataFrame, report: str, item: list[str], measures: list[str], detail: str | None = None) -> DataFrame:
    """One row per measure of each report row."""
    def measure(name: str) -> Column:
        return F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"))

    named = F.concat_ws(":", *[F.col(name).cast("string") for name in item])
    text = F.col(detail) if detail else F.lit(None).cast("string")
    return rows.select(F.lit(report).alias("report"), named.alias("item"), text.alias("detail"),
                       F.inline(F.array(*map(measure, measures)))).select("report", "item", "measure", "value", "detail")


def run_warehouse(source: ShopTables, sink: TableSink, cond: RunConditions) -> DataFrame:
    """Load the shop tables, write all four reports, and return their measures as rows.

    The reports read the loaded tables, which hold each action once, so
    repeated rows and repeated runs change nothing. The three reports with
    conditions share one run id.
    """
    tables = load_tables(source, sink)
    task_id = new_task_id()
    offline.run_all_reports(tables, sink, cond, task_id)

    def of_run(table: str) -> DataFrame:
        return sink.read(table).where(F.col("task_id") == task_id)

    return reduce(DataFrame.unionByName, [
        _measures(of_run(offline.CATEGORY_TABLE), offline.CATEGORY_TABLE, ["category_id"],
                  ["click_count", "order_count", "pay_count"]),
        _measures(of_run(offline.SESSION_TABLE), offline.SESSION_TABLE, ["category_id", "session_id"], ["click_count"]),
        _measures(of_run(offline.CONVERSION_TABLE), offline.CONVERSION_TABLE, ["page_jump"], ["conversion_pct"]),
        _measures(offline.run_area_top3_products(tables, sink), offline.AREA_TABLE, ["area", "product_id"],
                  ["clickcount"], "city_remark"),
    ])


def warehouse_reports_job(spark: SparkSession, source: str) -> DataFrame:
    """The standard run over the tables below ``source``, into a database of its own."""
    return run_warehouse(ShopTables(spark, source), offline.run_sink(spark), STANDARD_RUN)
