"""Batch reports over the shop tables, one function per report.

Each function takes ``(spark, source)``, where ``source`` is the folder
holding the ``<table>.parquet`` sources, and returns a lazy DataFrame with
the report's parameters at their standard values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.conditions import DEFAULT_FLOW, STANDARD_RUN, RunConditions
from clickmart.operators import actions as act
from clickmart.operators import ads
from clickmart.operators import areas
from clickmart.operators import categories as cat
from clickmart.operators import engagement, pages, sellers, sessions
from clickmart.sources import ShopTables, read_actions_typed

# ------------------------------------------------------------- action log


def typed_action_scan(spark: SparkSession, source: str) -> DataFrame:
    """Raw actions bound to the typed schema, every row kept."""
    return read_actions_typed(ShopTables(spark, source))


def filtered_actions(spark: SparkSession, source: str) -> DataFrame:
    """Actions kept by the standard run's date and age conditions."""
    t = ShopTables(spark, source)
    return act.filter_actions(t.actions(), t.users(), STANDARD_RUN)


# Conditions used to show the declared filters: the standard bounds, two
# professions, women only, and clicks or purchases in categories 1 to 10.
DECLARED_EXAMPLE = RunConditions(
    start_date=STANDARD_RUN.start_date,
    end_date=STANDARD_RUN.end_date,
    age_lo=STANDARD_RUN.age_lo,
    age_hi=STANDARD_RUN.age_hi,
    professionals=("teacher", "engineer"),
    gender="female",
    category_ids=tuple(range(1, 11)),
)


def filtered_actions_declared(spark: SparkSession, source: str) -> DataFrame:
    """Actions kept by the standard bounds plus declared profession, gender
    and category conditions."""
    t = ShopTables(spark, source)
    return act.filter_actions_declared(t.actions(), t.users(), DECLARED_EXAMPLE)


def category_activity(spark: SparkSession, source: str) -> DataFrame:
    return cat.category_counts(ShopTables(spark, source).actions())


def leading_categories(spark: SparkSession, source: str) -> DataFrame:
    return cat.top_categories(ShopTables(spark, source).actions(), 10)


def leading_sessions(spark: SparkSession, source: str) -> DataFrame:
    actions = ShopTables(spark, source).actions()
    return cat.top_sessions(actions, cat.top_categories(actions, 10), 10)


def flow_page_views(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_views(ShopTables(spark, source).actions(), DEFAULT_FLOW)


def flow_page_transitions(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_transitions(ShopTables(spark, source).actions(), DEFAULT_FLOW)


def flow_conversion_to(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_conversion(ShopTables(spark, source).actions(), DEFAULT_FLOW, "to")


def flow_conversion_from(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_conversion(ShopTables(spark, source).actions(), DEFAULT_FLOW, "from")


def flow_funnel(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_funnel_report(spark, ShopTables(spark, source).actions(), DEFAULT_FLOW)


def flow_funnel_by_date(spark: SparkSession, source: str) -> DataFrame:
    return pages.page_funnel_by_date(ShopTables(spark, source).actions(), DEFAULT_FLOW)


def category_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Sessions that click, order and pay per category, for the standard run's actions."""
    return sessions.purchase_funnel(filtered_actions(spark, source))


def keyword_clicks(spark: SparkSession, source: str) -> DataFrame:
    return sessions.search_to_click(ShopTables(spark, source).actions())


def daily_session_engagement(spark: SparkSession, source: str) -> DataFrame:
    return engagement.session_engagement(ShopTables(spark, source).actions())


def user_retention_by_week(spark: SparkSession, source: str) -> DataFrame:
    return engagement.weekly_retention(ShopTables(spark, source).actions())


def area_seller_type_sales(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return sellers.seller_type_sales(t.actions(), t.products(), t.cities())


def area_product_click_counts(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return areas.area_product_clicks(t.actions(), t.cities())


def area_product_city_histogram(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return areas.area_product_city_clicks(t.actions(), t.cities())


def area_product_remarks(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return areas.area_product_city_remark(t.actions(), t.cities())


def area_top_products(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return areas.top_products_per_area(t.actions(), t.cities(), t.products(), 3)


# ------------------------------------------------------------- ad clicks


def _clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.parse_ad_log(ShopTables(spark, source).ads_log())


def parsed_clicks(spark: SparkSession, source: str) -> DataFrame:
    return _clicks(spark, source)


def rejected_messages(spark: SparkSession, source: str) -> DataFrame:
    return ads.ad_log_rejects(ShopTables(spark, source).ads_log())


def user_ad_day_counters(spark: SparkSession, source: str) -> DataFrame:
    return ads.user_ad_daily_counts(_clicks(spark, source))


def user_ad_day_counters_keyed(spark: SparkSession, source: str) -> DataFrame:
    return ads.keyed_layout(
        ads.user_ad_daily_counts(_clicks(spark, source)), ["uid", "date", "ad_id"], "clicks"
    )


def fraud_blacklist(spark: SparkSession, source: str) -> DataFrame:
    return ads.blacklist_users(_clicks(spark, source), ads.DEFAULT_BLACKLIST_THRESHOLD)


def clicks_without_blacklisted(spark: SparkSession, source: str) -> DataFrame:
    clicks = _clicks(spark, source)
    return ads.exclude_blacklisted(
        clicks, ads.blacklist_users(clicks, ads.DEFAULT_BLACKLIST_THRESHOLD)
    )


def fraud_click_share(spark: SparkSession, source: str) -> DataFrame:
    return ads.blacklisted_click_share(_clicks(spark, source), ads.DEFAULT_BLACKLIST_THRESHOLD)


def daily_area_city_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.area_city_ad_daily_counts(_clicks(spark, source))


def daily_area_city_ad_clicks_keyed(spark: SparkSession, source: str) -> DataFrame:
    return ads.keyed_layout(
        ads.area_city_ad_daily_counts(_clicks(spark, source)),
        ["date", "area", "city", "ad_id"],
        "clicks",
    )


def daily_area_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.area_ad_daily_counts(ads.area_city_ad_daily_counts(_clicks(spark, source)))


def daily_top_ads_ranked(spark: SparkSession, source: str) -> DataFrame:
    counts = ads.area_ad_daily_counts(ads.area_city_ad_daily_counts(_clicks(spark, source)))
    return ads.rank_ads_per_area(counts, 3)


def daily_top_ads(spark: SparkSession, source: str) -> DataFrame:
    counts = ads.area_ad_daily_counts(ads.area_city_ad_daily_counts(_clicks(spark, source)))
    return ads.top_ads_per_area(counts, 3)


def _clean_clicks(spark: SparkSession, source: str) -> DataFrame:
    clicks = _clicks(spark, source)
    return ads.exclude_blacklisted(
        clicks, ads.blacklist_users(clicks, ads.DEFAULT_BLACKLIST_THRESHOLD)
    )


def clean_daily_area_city_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.area_city_ad_daily_counts(_clean_clicks(spark, source))


def clean_daily_top_ads(spark: SparkSession, source: str) -> DataFrame:
    counts = ads.area_ad_daily_counts(ads.area_city_ad_daily_counts(_clean_clicks(spark, source)))
    return ads.top_ads_per_area(counts, 3)


def ad_minutes(spark: SparkSession, source: str) -> DataFrame:
    return ads.ad_minute_counts(_clicks(spark, source))


def trailing_hour_minute_counts(spark: SparkSession, source: str) -> DataFrame:
    return ads.last_hour_ad_minute_counts(_clicks(spark, source))


def trailing_hour_minutes_json(spark: SparkSession, source: str) -> DataFrame:
    return ads.last_hour_ad_clicks(_clicks(spark, source))


def trailing_hour_by_arrival(spark: SparkSession, source: str) -> DataFrame:
    return ads.last_hour_ad_clicks_by_arrival(_clicks(spark, source))


def sliding_hour_windows(spark: SparkSession, source: str) -> DataFrame:
    return ads.sliding_hour_ad_clicks(_clicks(spark, source))
