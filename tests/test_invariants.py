"""Relations between reports that must hold on any data."""

import pytest
from pyspark.sql import functions as F

from clickmart.plans import reports


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("report", [reports.category_activity, reports.flow_page_transitions,
                                    reports.area_top_products, reports.daily_top_ads,
                                    reports.sliding_hour_windows])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(report(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(report(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_area_totals_equal_city_totals(spark, odd_dir):
    city = reports.daily_area_city_ad_clicks(spark, odd_dir).agg(F.sum("clicks")).first()[0]
    area = reports.daily_area_ad_clicks(spark, odd_dir).agg(F.sum("clicks")).first()[0]
    clicks = reports.parsed_clicks(spark, odd_dir).count()
    assert city == area == clicks


def test_city_histogram_sums_to_product_clicks(spark, odd_dir):
    hist = reports.area_product_city_histogram(spark, odd_dir).groupBy("area", "product_id").agg(
        F.sum("clicks").alias("clickcount"))
    assert rows(hist) == rows(reports.area_product_click_counts(spark, odd_dir))


def test_every_message_is_parsed_or_rejected(spark, odd_dir):
    good = reports.parsed_clicks(spark, odd_dir).select("log_seq")
    bad = reports.rejected_messages(spark, odd_dir).select("log_seq")
    all_seq = spark.read.parquet(f"{odd_dir}/ads_log.parquet").select("log_seq")
    assert good.join(bad, "log_seq").count() == 0
    assert good.count() + bad.count() == all_seq.count()


def test_blacklisted_share_adds_up(spark, odd_dir):
    share = reports.fraud_click_share(spark, odd_dir).agg(
        F.sum("clicks").alias("all"), F.sum("blacklisted_clicks").alias("listed")).first()
    kept = reports.clicks_without_blacklisted(spark, odd_dir).count()
    assert share["all"] - share["listed"] == kept


def test_funnel_agrees_with_conversion(spark, odd_dir):
    funnel = {f"{r.from_page}-{r.to_page}": r.pct_of_to
              for r in reports.flow_funnel(spark, odd_dir).collect() if r.jumps > 0}
    conv = {r.page_jump: r.conversion_pct for r in reports.flow_conversion_to(spark, odd_dir).collect()}
    assert funnel == conv
