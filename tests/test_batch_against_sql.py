"""Batch reports compared with DuckDB SQL over the same Parquet tables."""

import os

import pytest

from clickmart.operators import actions as act_sql
from clickmart.operators import ads as ads_sql
from clickmart.operators import areas as areas_sql
from clickmart.operators import categories as cat_sql
from clickmart.operators import engagement as engagement_sql
from clickmart.operators import pages as pages_sql
from clickmart.operators import sellers as sellers_sql
from clickmart.operators import sessions as sessions_sql
from clickmart.plans import reports
from clickmart.sources import tables as tables_sql
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (reports.typed_action_scan, tables_sql.READ_ACTIONS_TYPED_SQL),
    (reports.filtered_actions, act_sql.FILTER_ACTIONS_SQL),
    (reports.filtered_actions_declared, act_sql.FILTER_ACTIONS_DECLARED_SQL),
    (reports.category_activity, cat_sql.CATEGORY_COUNTS_SQL),
    (reports.leading_categories, cat_sql.TOP_CATEGORIES_SQL),
    (reports.leading_sessions, cat_sql.TOP_SESSIONS_SQL),
    (reports.flow_page_views, pages_sql.PAGE_VIEWS_SQL),
    (reports.flow_page_transitions, pages_sql.PAGE_TRANSITIONS_SQL),
    (reports.flow_conversion_to, pages_sql.PAGE_CONVERSION_SQL),
    (reports.flow_conversion_from, pages_sql.PAGE_CONVERSION_FROM_SQL),
    (reports.flow_funnel, pages_sql.PAGE_FUNNEL_REPORT_SQL),
    (reports.flow_funnel_by_date, pages_sql.SESSION_FUNNEL_BY_DAY_SQL),
    (reports.category_purchase_funnel, sessions_sql.PURCHASE_FUNNEL_SQL),
    (reports.keyword_clicks, sessions_sql.SEARCH_TO_CLICK_SQL),
    (reports.daily_session_engagement, engagement_sql.SESSION_ENGAGEMENT_SQL),
    (reports.user_retention_by_week, engagement_sql.WEEKLY_RETENTION_SQL),
    (reports.area_seller_type_sales, sellers_sql.SELLER_TYPE_SALES_SQL),
    (reports.area_product_click_counts, areas_sql.AREA_PRODUCT_CLICKS_SQL),
    (reports.area_product_city_histogram, areas_sql.AREA_PRODUCT_CITY_CLICKS_SQL),
    (reports.area_product_remarks, areas_sql.AREA_PRODUCT_CITY_REMARK_SQL),
    (reports.area_top_products, areas_sql.TOP_PRODUCTS_PER_AREA_SQL),
    (reports.parsed_clicks, ads_sql.PARSE_AD_LOG_SQL),
    (reports.rejected_messages, ads_sql.AD_LOG_REJECTS_SQL),
    (reports.user_ad_day_counters, ads_sql.USER_AD_DAILY_COUNTS_SQL),
    (reports.user_ad_day_counters_keyed, ads_sql.USER_AD_DAILY_KEYED_SQL),
    (reports.fraud_blacklist, ads_sql.BLACKLIST_USERS_SQL),
    (reports.clicks_without_blacklisted, ads_sql.EXCLUDE_BLACKLISTED_SQL),
    (reports.fraud_click_share, ads_sql.BLACKLISTED_CLICK_SHARE_SQL),
    (reports.daily_area_city_ad_clicks, ads_sql.AREA_CITY_AD_DAILY_COUNTS_SQL),
    (reports.daily_area_city_ad_clicks_keyed, ads_sql.AREA_CITY_AD_DAILY_KEYED_SQL),
    (reports.daily_area_ad_clicks, ads_sql.AREA_AD_DAILY_COUNTS_SQL),
    (reports.daily_top_ads_ranked, ads_sql.TOP_ADS_PER_AREA_RANKED_SQL),
    (reports.daily_top_ads, ads_sql.TOP_ADS_PER_AREA_SQL),
    (reports.clean_daily_area_city_ad_clicks, ads_sql.CLEAN_AREA_CITY_AD_DAILY_COUNTS_SQL),
    (reports.clean_daily_top_ads, ads_sql.CLEAN_TOP_ADS_PER_AREA_SQL),
    (reports.ad_minutes, ads_sql.AD_MINUTE_COUNTS_SQL),
    (reports.trailing_hour_minute_counts, ads_sql.LAST_HOUR_AD_MINUTE_COUNTS_SQL),
    (reports.trailing_hour_minutes_json, ads_sql.LAST_HOUR_AD_CLICKS_SQL),
    (reports.trailing_hour_by_arrival, ads_sql.LAST_HOUR_AD_CLICKS_BY_ARRIVAL_SQL),
]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_set, report, sql):
    source = os.path.join(data_root(), data_set)
    if not os.path.isdir(source):
        pytest.skip(f"no {data_set} tables")
    assert_matches_sql(report(spark, source), sql, source) >= 0


def test_sliding_hour_matches_sql(spark, sf0001):
    rows = assert_matches_sql(
        reports.sliding_hour_windows(spark, sf0001), ads_sql.SLIDING_HOUR_AD_CLICKS_SQL, sf0001
    )
    assert rows > 0


def test_known_results_at_sf001(spark, sf001):
    # Row counts of the reports over the sf0.01 tables.
    assert reports.leading_categories(spark, sf001).count() == 10
    assert reports.flow_conversion_to(spark, sf001).count() == 6
    assert reports.leading_sessions(spark, sf001).count() == 100


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_transitions_of_timestamps_match_sql_over_text(spark, data_set):
    from clickmart.operators import pages
    from clickmart.sources import ShopTables, typed_actions

    source = os.path.join(data_root(), data_set)
    typed = typed_actions(ShopTables(spark, source).actions())
    assert_matches_sql(pages.page_transitions(typed), pages_sql.PAGE_TRANSITIONS_SQL, source)
