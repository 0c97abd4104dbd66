"""Offline report jobs and table loads: written rows, run ids, idempotence."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickmart.conditions import STANDARD_RUN, RunConditions
from clickmart.operators import actions as act
from clickmart.operators import categories as cat
from clickmart.operators import pages
from clickmart.operators.categories import category_counts
from clickmart.operators.pages import page_conversion
from clickmart.plans import loads, offline, warehouse
from clickmart.sinks.tables import TableSink, run_database
from clickmart.sources import ShopTables, typed_actions
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

# The action table seen by the reports: the condition-filtered actions.
FILTERED = {
    "user_visit_action": act.FILTER_ACTIONS_SQL.replace("user_visit_action", "user_visit_action_source")
}


@pytest.fixture()
def sink(spark):
    return TableSink(spark, run_database(spark, tempfile.mkdtemp(prefix="wh-")))


def test_job_reports_match_filtered_sql(spark, sf001, sink):
    tables = ShopTables(spark, sf001)
    cats = offline.run_top_categories(tables, sink, STANDARD_RUN)
    assert cats.select("task_id").distinct().count() == 1
    top_sql = f"SELECT category_id, click_count, order_count, pay_count FROM ({cat.TOP_CATEGORIES_SQL})"
    assert_matches_sql(cats.drop("task_id"), top_sql, sf001, FILTERED)
    sessions = offline.run_top_sessions(tables, sink, STANDARD_RUN)
    assert_matches_sql(sessions.drop("task_id"), cat.TOP_SESSIONS_SQL, sf001, FILTERED)
    conversion = offline.run_page_conversion(tables, sink, STANDARD_RUN)
    assert_matches_sql(conversion.drop("task_id"), pages.PAGE_CONVERSION_SQL, sf001, FILTERED)
    ids = {r.task_id for t in (cats, sessions, conversion) for r in t.select("task_id").distinct().collect()}
    assert len(ids) == 3


def test_all_reports_share_one_run_id(spark, sf001, sink):
    tables = ShopTables(spark, sf001)
    summary = {r.report: r for r in offline.run_all_reports(tables, sink, STANDARD_RUN).collect()}
    assert set(summary) == {"category_top10", "top10_session_per_top10_cid", "page_convert_ratio"}
    task_ids = {r.task_id for r in summary.values()}
    assert len(task_ids) == 1
    task_id = task_ids.pop()
    for table, row in summary.items():
        stored = sink.read(table).where(F.col("task_id") == task_id).count()
        assert stored == row.rows > 0


def test_jobs_refuse_unsupported_conditions(spark, sf001, sink):
    cond = RunConditions(start_date="2026-11-05", keywords=("phone case",))
    with pytest.raises(ValueError):
        offline.run_page_conversion(ShopTables(spark, sf001), sink, cond)


def test_area_job_appends_each_run(spark, sf001, sink):
    tables = ShopTables(spark, sf001)
    first = offline.run_area_top3_products(tables, sink).count()
    second = offline.run_area_top3_products(tables, sink).count()
    assert first == second > 0
    assert sink.read("area_count_info").count() == first + second


def test_actions_load_merges_on_action_id(spark, odd_dir, sink):
    tables = ShopTables(spark, odd_dir)
    loaded = loads.load_actions(tables, sink)
    raw = tables.actions()
    distinct_ids = raw.select("action_id").distinct().count()
    assert loaded.count() == distinct_ids
    assert loaded.select("action_id").distinct().count() == distinct_ids
    again = loads.load_actions(tables, sink)
    assert again.count() == distinct_ids
    expected = typed_actions(raw).dropDuplicates(["action_id"])
    as_text = lambda df: sorted(repr(tuple(r)) for r in df.select(expected.columns).collect())
    assert as_text(expected) == as_text(again)
    assert "date" in spark.catalog.listColumns(sink.name("user_visit_action"))[-1].name


def test_reload_moves_only_rows_not_yet_stored(spark, odd_dir, sink, monkeypatch, tmp_path):
    raw = ShopTables(spark, odd_dir).actions()
    raw.where("action_id % 3 = 0").write.parquet(str(tmp_path / "user_visit_action.parquet"))
    appended, append = [], loads._append_actions
    monkeypatch.setattr(loads, "_append_actions", lambda rows, name: (
        appended.append(rows.where("action_id % 3 = 0").count()), append(rows, name)))
    third = loads.load_actions(ShopTables(spark, str(tmp_path)), sink).count()
    assert third == raw.where("action_id % 3 = 0").select("action_id").distinct().count()
    for _ in range(2):
        assert loads.load_actions(ShopTables(spark, odd_dir), sink).count() == raw.select("action_id").distinct().count()
    # The first load brings a third of the ids, the second only the others, the last nothing.
    assert len(appended) == 2 and appended[0] >= third and appended[1] == 0


def test_reports_read_the_loaded_table_like_the_raw_log(spark, odd_dir, sink):
    tables = ShopTables(spark, odd_dir)
    loads.load_actions(tables, sink)
    assert not [t.name for t in spark.catalog.listTables(sink.database) if "_load_" in t.name]
    loaded = ShopTables(spark, sink.database, catalog=True).actions()
    raw = tables.actions().dropDuplicates(["action_id"])
    for report in (category_counts, page_conversion):
        expected = sorted(map(tuple, report(raw).collect()))
        assert expected and sorted(map(tuple, report(loaded).collect())) == expected
    plan = loaded.where("date >= '2026-11-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_dimension_load_overwrites(spark, odd_dir, sink):
    tables = ShopTables(spark, odd_dir)
    first = {r.table_name: r.rows for r in loads.load_dimensions(tables, sink).collect()}
    second = {r.table_name: r.rows for r in loads.load_dimensions(tables, sink).collect()}
    assert first == second
    for name in loads.DIMENSIONS:
        assert first[name] == tables.raw(name).count()
    assert spark.table(sink.name("user_info")).schema == tables.users().schema


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_warehouse_run_reports_from_loaded_tables(spark, data_set, sink):
    folder = os.path.join(data_root(), data_set)
    source = ShopTables(spark, folder)
    first = warehouse.run_warehouse(source, sink, STANDARD_RUN)
    assert_matches_sql(first, warehouse.WAREHOUSE_REPORTS_SQL, folder)
    rows = {tuple(r) for r in first.collect()}
    if data_set == "odd":
        assert {tuple(r) for r in warehouse.run_warehouse(source, sink, STANDARD_RUN).collect()} == rows
    ids = [sink.read(t).select("task_id").distinct() for t in (offline.CATEGORY_TABLE, offline.SESSION_TABLE, offline.CONVERSION_TABLE)]
    assert len({r.task_id for table in ids for r in table.collect()}) == (2 if data_set == "odd" else 1)
