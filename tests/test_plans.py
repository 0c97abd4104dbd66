"""Physical plans: no Python evaluation, filters and columns pushed to the
scan, per-group top-n limited before the shuffle, and every window keyed."""

import re

import pytest

from clickmart.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.filtered_actions,
    reports.category_activity,
    reports.leading_categories,
    reports.leading_sessions,
    reports.flow_page_transitions,
    reports.flow_conversion_to,
    reports.flow_funnel,
    reports.area_top_products,
    reports.fraud_blacklist,
    reports.clean_daily_top_ads,
    reports.daily_top_ads,
    reports.trailing_hour_minutes_json,
    reports.trailing_hour_by_arrival,
    reports.sliding_hour_windows,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation(spark, sf0001, report):
    text = plan_text(report(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(reports.filtered_actions(spark, sf0001))
    assert "GreaterThanOrEqual(date,2026-11-05)" in text
    assert "LessThanOrEqual(age,50)" in text
    views = plan_text(reports.flow_page_views(spark, sf0001))
    assert re.search(r"ReadSchema: struct<page_id:bigint>", views)


@pytest.mark.parametrize("report", [reports.leading_sessions, reports.area_top_products,
                                    reports.daily_top_ads])
def test_top_n_is_limited_before_the_shuffle(spark, sf0001, report):
    df = report(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("report", [reports.flow_page_transitions, reports.sliding_hour_windows,
                                    reports.area_top_products, reports.daily_top_ads])
def test_windows_have_partition_keys(spark, sf0001, report):
    text = report(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in text.splitlines() if re.match(r"^[\s:+-]*Window \[", line)]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert not spec.startswith(("specifiedwindowframe", "ASC", "DESC")), line


def test_conversion_reads_the_actions_twice(spark, sf0001):
    df = reports.flow_conversion_to(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan") == 2
