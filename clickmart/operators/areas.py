"""Product clicks per sales area, their city breakdown, and each area's top
products with a remark on the leading cities' shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import city_share_remark


# Test SQL for the default parameters over the raw tables.
AREA_PRODUCT_CLICKS_SQL = """
SELECT c.area, a.click_product_id AS product_id, CAST(count(*) AS BIGINT) AS clickcount
FROM user_visit_action a JOIN city_info c ON c.city_id = a.city_id
WHERE a.click_product_id > 0
GROUP BY 1, 2
"""

AREA_PRODUCT_CITY_CLICKS_SQL = """
SELECT c.area, a.click_product_id AS product_id, c.city_name, CAST(count(*) AS BIGINT) AS clicks
FROM user_visit_action a JOIN city_info c ON c.city_id = a.city_id
WHERE a.click_product_id > 0
GROUP BY 1, 2, 3
"""

_PART_SQL = (
    "{name} || '点击数：' || {n} || ',占比：' || "
    "printf('%.1f', floor((2000 * {n} + clickcount) / (2 * clickcount)) / 10.0) || '%'"
)

AREA_PRODUCT_CITY_REMARK_SQL = f"""
WITH cc AS ({AREA_PRODUCT_CITY_CLICKS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_id
                               ORDER BY clicks DESC, city_name) AS rn,
         sum(clicks) OVER (PARTITION BY area, product_id) AS clickcount
  FROM cc
), g AS (
  SELECT area, product_id, CAST(max(clickcount) AS BIGINT) AS clickcount,
         max(CASE WHEN rn = 1 THEN city_name END) AS c1, max(CASE WHEN rn = 1 THEN clicks END) AS n1,
         max(CASE WHEN rn = 2 THEN city_name END) AS c2, max(CASE WHEN rn = 2 THEN clicks END) AS n2
  FROM ranked GROUP BY area, product_id
)
SELECT area, product_id, clickcount,
       {_PART_SQL.format(name='c1', n='n1')} || ',' ||
       CASE WHEN c2 IS NOT NULL THEN {_PART_SQL.format(name='c2', n='n2')} || ',' ELSE '' END ||
       {_PART_SQL.format(name="'其他'", n='(clickcount - n1 - coalesce(n2, 0))')} AS city_remark
FROM g
"""

TOP_PRODUCTS_PER_AREA_SQL = f"""
SELECT r.area, r.product_id, p.product_name, r.clickcount, r.city_remark
FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS rk
      FROM ({AREA_PRODUCT_CITY_REMARK_SQL})) r
JOIN product_info p ON p.product_id = r.product_id
WHERE r.rk <= 3
"""


def product_clicks_with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Product clicks (``click_product_id > 0``) with their city's name and area.

    Clicks in cities missing from the dimension drop out (inner join). Spark
    broadcasts the cities when their size allows it.
    """
    clicks = actions.where(F.col("click_product_id") > 0).select(
        "city_id", F.col("click_product_id").alias("product_id")
    )
    return clicks.join(cities.select("city_id", "city_name", "area"), "city_id").select(
        "area", "product_id", "city_name"
    )


def area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per (area, product)."""
    return (
        product_clicks_with_city(actions, cities)
        .groupBy("area", "product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("clickcount"))
    )


def area_product_city_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """City histogram of clicks per (area, product)."""
    return (
        product_clicks_with_city(actions, cities)
        .groupBy("area", "product_id", "city_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("clicks"))
    )


def city_share_remarks(city_clicks: DataFrame, leaders: int = 2) -> DataFrame:
    """One remark per (area, product) from its city histogram.

    Cities are ranked by clicks descending, then name in code-point order;
    the first ``leaders`` are named, then '其他' (other) with the rest, even
    0. The per-group city list holds at most the area's cities, a bounded
    dimension, so collecting it stays small whatever the click volume.
    """
    grouped = city_clicks.groupBy("area", "product_id").agg(
        F.sum("clicks").cast("bigint").alias("clickcount"),
        F.collect_list(
            F.struct(
                (-F.col("clicks")).alias("neg"),
                F.col("city_name"),
                F.col("clicks"),
            )
        ).alias("cities"),
    )
    top = F.slice(F.array_sort(F.col("cities")), 1, leaders)
    top = F.transform(top, lambda e: F.struct(e["city_name"].alias("city_name"), e["clicks"].alias("clicks")))
    return grouped.select(
        "area",
        "product_id",
        "clickcount",
        city_share_remark(top, F.col("clickcount")).alias("city_remark"),
    )


def area_product_city_remark(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per (area, product) with the city-share remark."""
    return city_share_remarks(area_product_city_clicks(actions, cities))


def top_products_per_area(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Each area's top ``n`` products by clicks, ties kept (rank 1, 2, 2, 4).

    Ranking happens before the product join, so a product missing from the
    product table still uses up its rank and is then dropped. The rank
    filter runs as a partial group limit before the area shuffle; the join
    sees only the few ranked rows, which the planner broadcasts at run time
    instead of moving the product table.
    """
    remarks = area_product_city_remark(actions, cities)
    order = Window.partitionBy("area").orderBy(F.desc("clickcount"))
    ranked = remarks.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") <= n)
    return ranked.join(products.select("product_id", "product_name"), "product_id").select(
        "area", "product_id", "product_name", "clickcount", "city_remark"
    )
