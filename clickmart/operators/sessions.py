"""What happens inside sessions: purchases step by step, and clicks after searches.

Both reports need actions in time order. Each hour of a session is ordered by
itself and summed up; then only these summaries are put in order, so no task
holds all actions of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import half_up_percent
from clickmart.operators.actions import FILTER_ACTIONS_SQL
from clickmart.operators.categories import action_kind, category_ids
from clickmart.operators.pages import hour_slot

PURCHASE_FUNNEL_SQL = f"""
WITH kept AS ({FILTER_ACTIONS_SQL}), typed AS (
  SELECT *, CASE WHEN click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM kept
), listed AS (
  SELECT session_id, action_time, action_id, kind,
         unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN string_split(order_category_ids, ',')
                          ELSE string_split(pay_category_ids, ',') END) AS item
  FROM typed WHERE kind IS NOT NULL
), events AS (
  SELECT session_id, (action_time, action_id) AS place, kind, TRY_CAST(trim(item) AS BIGINT) AS category_id
  FROM listed WHERE regexp_full_match(trim(item), '[+-]?[0-9]+') AND TRY_CAST(trim(item) AS BIGINT) IS NOT NULL
), clicked AS (
  SELECT session_id, category_id, min(place) AS place FROM events WHERE kind = 'click' GROUP BY ALL
), ordered AS (
  SELECT e.session_id, e.category_id, min(e.place) AS place
  FROM events e JOIN clicked c ON e.session_id = c.session_id AND e.category_id = c.category_id AND e.place > c.place
  WHERE e.kind = 'order' GROUP BY ALL
), paid AS (
  SELECT DISTINCT e.session_id, e.category_id
  FROM events e JOIN ordered o ON e.session_id = o.session_id AND e.category_id = o.category_id AND e.place > o.place
  WHERE e.kind = 'pay'
), counts AS (
  SELECT c.category_id, CAST(count(*) AS BIGINT) AS clicked_sessions,
         CAST(count(o.session_id) AS BIGINT) AS ordered_sessions, CAST(count(p.session_id) AS BIGINT) AS paid_sessions
  FROM clicked c LEFT JOIN ordered o USING (session_id, category_id) LEFT JOIN paid p USING (session_id, category_id)
  GROUP BY ALL
)
SELECT *,
       CAST(floor((2000 * ordered_sessions + clicked_sessions) / (2 * clicked_sessions)) / 10.0 AS DOUBLE) AS order_pct,
       CASE WHEN ordered_sessions > 0
            THEN CAST(floor((2000 * paid_sessions + ordered_sessions) / (2 * ordered_sessions)) / 10.0 AS DOUBLE) END AS pay_pct
FROM counts
"""

SEARCH_TO_CLICK_SQL = """
WITH events AS (
  SELECT session_id, action_time, action_id, any_value(click_category_id) AS category_id,
         any_value(CASE WHEN click_category_id = -1 AND trim(search_keyword) <> ''
                        THEN lower(trim(search_keyword)) END) AS keyword
  FROM user_visit_action GROUP BY ALL
), placed AS (
  SELECT *, last_value(CASE WHEN keyword IS NOT NULL THEN action_id END IGNORE NULLS)
              OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS search
  FROM events
), searches AS (SELECT action_id AS search, keyword FROM events WHERE keyword IS NOT NULL),
clicks AS (
  SELECT s.keyword, p.search, p.category_id FROM placed p JOIN searches s ON s.search = p.search
  WHERE p.category_id <> -1
), ranked AS (
  SELECT keyword, category_id, row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, category_id) AS place
  FROM clicks GROUP BY keyword, category_id
)
SELECT s.keyword, CAST(count(*) AS BIGINT) AS searches,
       (SELECT CAST(count(DISTINCT c.search) AS BIGINT) FROM clicks c WHERE c.keyword = s.keyword) AS clicked_searches,
       (SELECT CAST(count(*) AS BIGINT) FROM clicks c WHERE c.keyword = s.keyword) AS clicks,
       (SELECT l.category_id FROM ranked l WHERE l.keyword = s.keyword AND l.place = 1) AS top_category_id
FROM searches s GROUP BY s.keyword
"""


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category, the sessions that click it, later order it, and later still pay for it.

    Kinds and categories of actions are those of ``category_counts``; other
    actions may lie between. An hour is summed up as the step that a session
    reaches by its end from each step it may have been at before (0 nothing,
    1 clicked, 2 ordered, 3 paid); following these through a session's hours
    gives its last step. Copies of an action change nothing.
    """
    kind = action_kind()
    events = actions.select(
        "session_id", hour_slot(actions).alias("_slot"), "action_time", "action_id", kind.alias("_kind"),
        F.explode(category_ids(kind)).alias("category_id"),
    ).distinct()
    hour = ["session_id", "category_id", "_slot"]
    so_far = Window.partitionBy(*hour).orderBy("action_time", "action_id")
    place = F.struct("action_time", "action_id")
    click, order, pay = (F.col("_kind") == name for name in ("click", "order", "pay"))
    hours = events.withColumn("_clicked", F.max(click).over(so_far)).groupBy(*hour).agg(
        F.max(click).alias("_click"),
        F.min(F.when(order, place)).alias("_order"),
        F.min(F.when(order & F.col("_clicked"), place)).alias("_order_after_click"),
        F.max(F.when(pay, place)).alias("_pay"),
    )
    first, late, paid = F.col("_order"), F.col("_order_after_click"), F.col("_pay")
    reached = F.array(
        F.when(paid > late, 3).when(late.isNotNull(), 2).when(F.col("_click"), 1).otherwise(0),
        F.when(paid > first, 3).when(first.isNotNull(), 2).otherwise(1),
        F.when(paid.isNotNull(), 3).otherwise(2),
        F.lit(3),
    )
    sessions = hours.groupBy("session_id", "category_id").agg(
        F.sort_array(F.collect_list(F.struct("_slot", reached.alias("reached")))).alias("_hours"))
    last = F.aggregate("_hours", F.lit(0), lambda step, hour: hour["reached"][step])
    counts = sessions.select("category_id", last.alias("_last")).groupBy("category_id").agg(
        *[F.count_if(F.col("_last") >= step).cast("bigint").alias(name)
          for step, name in enumerate(("clicked_sessions", "ordered_sessions", "paid_sessions"), 1)])
    return counts.where("clicked_sessions > 0").select(
        "*",
        half_up_percent(F.col("ordered_sessions"), F.col("clicked_sessions")).alias("order_pct"),
        half_up_percent(F.col("paid_sessions"), F.col("ordered_sessions")).alias("pay_pct"),
    )


def search_to_click(actions: DataFrame) -> DataFrame:
    """Per search keyword: searches, those followed by clicks, the clicks, and their leading category.

    A click belongs to the last search before it in its session, however long
    ago. Inside an hour that search is looked up directly; clicks before an
    hour's first search take the last search of the hours before. Keywords are
    compared in lower case without outer spaces. Copies of an action count once.
    """
    click = F.col("click_category_id") != -1
    keyword = F.lower(F.trim("search_keyword"))
    events = actions.select(
        "session_id", hour_slot(actions).alias("_slot"), "action_time", "action_id",
        F.when(click, F.col("click_category_id")).alias("category_id"),
        F.when(~click & (keyword != ""), keyword).alias("keyword"),
    ).where("category_id IS NOT NULL OR keyword IS NOT NULL").distinct()
    in_hour = Window.partitionBy("session_id", "_slot").orderBy("action_time", "action_id")
    search = F.when(F.col("keyword").isNotNull(), F.struct("action_time", "action_id", "keyword"))
    hours = (
        events.withColumn("search", F.last(search, ignorenulls=True).over(in_hour))
        .groupBy("session_id", "_slot", "search", "category_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("session_id", "_slot")
        .agg(F.max("search").alias("_last"), F.collect_list(F.struct("search", "category_id", "n")).alias("_found"))
    )
    earlier = Window.partitionBy("session_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        hours.select(F.last("_last", ignorenulls=True).over(earlier).alias("_carried"), "_found")
        .select("_carried", F.inline("_found"))
        .select(F.coalesce("search", "_carried").alias("search"), "category_id", "n")
        .where("search IS NOT NULL")
    )
    # Each search has one row without a category, from the search itself.
    per_category = found.groupBy("search.keyword", "category_id").agg(F.sum("n").alias("n"))
    clicked = F.col("category_id").isNotNull()
    totals = per_category.groupBy("keyword").agg(
        F.sum(F.when(~clicked, F.col("n"))).cast("bigint").alias("searches"),
        F.coalesce(F.sum(F.when(clicked, F.col("n"))), F.lit(0)).cast("bigint").alias("clicks"),
        F.max_by("category_id", F.when(clicked, F.struct("n", -F.col("category_id")))).alias("top_category_id"),
    )
    followed = found.where(clicked).select("search").distinct().groupBy("search.keyword").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicked_searches"))
    return totals.join(followed, "keyword", "left").select(
        "keyword", "searches", F.coalesce("clicked_searches", F.lit(0)).cast("bigint").alias("clicked_searches"),
        "clicks", "top_category_id")
