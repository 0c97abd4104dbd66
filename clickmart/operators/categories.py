"""Category activity: clicks, orders and payments per category, the leading
categories, and the most active sessions inside each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import parse_id_list

# Test SQL for the default parameters (n = 10), over the raw action table.
CATEGORY_COUNTS_SQL = """
WITH typed AS (
  SELECT CASE WHEN click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
         click_category_id, order_category_ids, pay_category_ids
  FROM user_visit_action
), ids AS (
  SELECT kind, click_category_id AS category_id FROM typed WHERE kind = 'click'
  UNION ALL
  SELECT kind, TRY_CAST(trim(item) AS BIGINT) AS category_id
  FROM (SELECT kind, unnest(string_split(CASE kind WHEN 'order' THEN order_category_ids
                                                   ELSE pay_category_ids END, ',')) AS item
        FROM typed WHERE kind IN ('order', 'pay'))
  WHERE regexp_full_match(trim(item), '[+-]?[0-9]+')
)
SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM ids WHERE category_id IS NOT NULL
GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC,
                                         pay_count DESC, category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM ({CATEGORY_COUNTS_SQL})
ORDER BY rank
LIMIT 10
"""

TOP_SESSIONS_SQL = f"""
WITH top AS (SELECT category_id FROM ({TOP_CATEGORIES_SQL})),
counts AS (
  SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
  FROM user_visit_action
  WHERE click_category_id IN (SELECT category_id FROM top)
  GROUP BY 1, 2
)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id
                               ORDER BY click_count DESC, session_id) AS rn
  FROM counts)
WHERE rn <= 10
"""

def _rank_order():
    return (
        F.desc("click_count"),
        F.desc("order_count"),
        F.desc("pay_count"),
        F.asc("category_id"),
    )


def action_kind() -> Column:
    """'click', 'order', 'pay' or null, by the precedence in ``category_counts``."""
    return (
        F.when(F.col("click_category_id") != -1, F.lit("click"))
        .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
        .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
    )


def category_ids(kind: Column) -> Column:
    """The categories that an action of this kind counts for, repeats included."""
    return (
        F.when(kind == "click", F.array(F.col("click_category_id")))
        .when(kind == "order", parse_id_list(F.col("order_category_ids")))
        .when(kind == "pay", parse_id_list(F.col("pay_category_ids")))
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category.

    Each action counts as one kind, by precedence: a click if
    ``click_category_id`` is not -1, else an order if its category list is
    set, else a payment if its list is set, else nothing. A click counts for
    its category; an order or payment once per item of its category list,
    repeats included. One explode and one hash aggregate; the partial
    aggregate leaves at most one row per category and task before the
    shuffle, so hot categories cost nothing extra.
    """
    kind = action_kind()
    exploded = actions.select(kind.alias("kind"), F.explode(category_ids(kind)).alias("category_id"))
    return exploded.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").cast("bigint").alias("click_count"),
        F.count_if(F.col("kind") == "order").cast("bigint").alias("order_count"),
        F.count_if(F.col("kind") == "pay").cast("bigint").alias("pay_count"),
    )


def rank_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of category counts by clicks, orders, payments
    (all descending), then category id; ``rank`` is the 1-based position.

    ``orderBy().limit()`` plans as a partial top-n per task, so only
    ``n`` rows per task reach one place; the rank window then runs over
    those ``n`` rows.
    """
    top = counts.orderBy(*_rank_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*_rank_order())).cast("int")
    return top.select(
        rank.alias("rank"), "category_id", "click_count", "order_count", "pay_count"
    )


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of ``actions``."""
    return rank_categories(category_counts(actions), n)


def top_sessions(
    actions: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """In each given category, the ``n`` sessions with most clicks on it.

    Only clicks count. Ties go to the smaller session id. ``categories``
    is a ranked top list (at most a fixed ``n`` rows), so it is broadcast
    into a semi join; counts are aggregated per (category, session) with a
    map-side combine, and the per-category top-n runs as a partial group
    limit before the shuffle, so a category with millions of sessions
    sends only ``n`` candidates per task.
    """
    clicks = actions.where(F.col("click_category_id") != -1).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    wanted = F.broadcast(categories.select("category_id"))
    counts = (
        clicks.join(wanted, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("click_count"))
    )
    order = Window.partitionBy("category_id").orderBy(
        F.desc("click_count"), F.asc("session_id")
    )
    return (
        counts.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= n)
        .select("category_id", "session_id", "click_count")
    )
