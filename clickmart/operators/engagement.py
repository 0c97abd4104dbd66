"""How sessions of a day go, and whether users come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import half_up_percent, parse_action_time
from clickmart.operators.categories import action_kind

SESSION_ENGAGEMENT_SQL = """
WITH sessions AS (
  SELECT session_id, min(date) AS date, count(DISTINCT action_id) AS actions,
         date_diff('second', CAST(min(action_time) AS TIMESTAMP), CAST(max(action_time) AS TIMESTAMP)) AS seconds,
         bool_or(click_category_id = -1 AND order_category_ids IS NOT NULL) AS ordering,
         bool_or(click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS paying
  FROM user_visit_action GROUP BY session_id
), users AS (
  SELECT s.date, CAST(count(DISTINCT a.user_id) AS BIGINT) AS users
  FROM sessions s JOIN user_visit_action a USING (session_id) GROUP BY s.date
), placed AS (
  SELECT date, seconds, row_number() OVER (PARTITION BY date ORDER BY seconds) AS place,
         count(*) OVER (PARTITION BY date) AS total FROM sessions
)
SELECT s.date, CAST(count(*) AS BIGINT) AS sessions, any_value(u.users) AS users,
       CAST(count(*) FILTER (WHERE actions = 1) AS BIGINT) AS single_action_sessions,
       CAST(count(*) FILTER (WHERE ordering) AS BIGINT) AS ordering_sessions,
       CAST(count(*) FILTER (WHERE paying) AS BIGINT) AS paying_sessions,
       (SELECT min(p.seconds) FROM placed p WHERE p.date = s.date AND 2 * p.place >= p.total) AS median_seconds,
       (SELECT min(p.seconds) FROM placed p WHERE p.date = s.date AND 10 * p.place >= 9 * p.total) AS p90_seconds
FROM sessions s JOIN users u USING (date) GROUP BY s.date
"""

WEEKLY_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week FROM user_visit_action
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY user_id),
sizes AS (SELECT cohort_week, CAST(count(*) AS BIGINT) AS cohort_users FROM cohorts GROUP BY cohort_week),
steps AS (
  SELECT cohort_week, cohort_users, unnest(range(date_diff('day', cohort_week, (SELECT max(week) FROM seen)) // 7 + 1)) AS later
  FROM sizes
), counts AS (
  SELECT s.cohort_week, s.later, s.cohort_users,
         (SELECT CAST(count(*) AS BIGINT) FROM seen w JOIN cohorts c USING (user_id)
          WHERE c.cohort_week = s.cohort_week AND date_diff('day', c.cohort_week, w.week) = 7 * s.later) AS active_users
  FROM steps s
)
SELECT cohort_week, CAST(later AS INTEGER) AS weeks_later, cohort_users, active_users,
       CAST(floor((2000 * active_users + cohort_users) / (2 * cohort_users)) / 10.0 AS DOUBLE) AS retained_pct
FROM counts
"""


def session_engagement(actions: DataFrame) -> DataFrame:
    """Per day: sessions, their users, how many have one action, order or pay, and how long they last.

    A session counts on its earliest date, and lasts from its first to its last
    action. The median and the 90th percentile are lengths that occur: the
    smallest that at least this share of the day's sessions doesn't exceed.
    They come from counts per length, so no task sorts a day's sessions.
    Copies of an action change nothing.
    """
    kind = action_kind()
    time = F.unix_seconds(parse_action_time(F.col("action_time")))
    sessions = (
        actions.select("session_id", "action_id", "date", "user_id", time.alias("_time"), kind.alias("_kind"))
        .groupBy("session_id")
        .agg(
            F.min("date").alias("date"), F.collect_set("user_id").alias("_users"),
            (F.max("_time") - F.min("_time")).alias("_seconds"),
            (F.min("action_id") == F.max("action_id")).alias("_single"),
            F.coalesce(F.bool_or(F.col("_kind") == "order"), F.lit(False)).alias("_orders"),
            F.coalesce(F.bool_or(F.col("_kind") == "pay"), F.lit(False)).alias("_pays"),
        )
    )
    counts = sessions.groupBy("date", "_seconds").agg(
        F.count(F.lit(1)).alias("_sessions"),
        *[F.count_if(name).alias(name) for name in ("_single", "_orders", "_pays")])
    day = Window.partitionBy("date")
    upto = F.sum("_sessions").over(day.orderBy("_seconds"))
    placed = counts.withColumn("_upto", upto).withColumn("_total", F.sum("_sessions").over(day))
    days = placed.groupBy("date").agg(
        F.sum("_sessions").alias("sessions"), F.sum("_single").alias("single_action_sessions"),
        F.sum("_orders").alias("ordering_sessions"), F.sum("_pays").alias("paying_sessions"),
        F.min(F.when(2 * F.col("_upto") >= F.col("_total"), F.col("_seconds"))).alias("median_seconds"),
        F.min(F.when(10 * F.col("_upto") >= 9 * F.col("_total"), F.col("_seconds"))).alias("p90_seconds"),
    )
    users = sessions.select("date", F.explode("_users").alias("user_id")).distinct().groupBy("date").agg(
        F.count(F.lit(1)).alias("users"))
    return days.join(users, "date").select(
        "date", "sessions", "users", "single_action_sessions", "ordering_sessions", "paying_sessions",
        "median_seconds", "p90_seconds")


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Users by the week of their first action, and how many of them act in each later week.

    Weeks start on Monday. Weeks without returning users have a row too, up to
    the last week with any action.
    """
    week = F.trunc(F.to_date("date"), "week")
    seen = actions.select("user_id", week.alias("week")).distinct()
    first = seen.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = first.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("users"))
    # One row per pair of weeks from here on.
    last = F.max(F.max("week")).over(Window.partitionBy())
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("users"), last.alias("last"))
    later = F.explode(F.sequence(F.lit(0), F.floor(F.date_diff("last", "cohort_week") / 7).cast("int"))).alias("weeks_later")
    size = F.col("users")[F.col("cohort_week")]
    found = F.coalesce(F.try_element_at("users", F.date_add("cohort_week", 7 * F.col("weeks_later"))), F.lit(0))
    return cohorts.select("*", later).select(
        "cohort_week", "weeks_later", size.alias("cohort_users"), found.cast("bigint").alias("active_users"),
    ).withColumn("retained_pct", half_up_percent(F.col("active_users"), F.col("cohort_users")))
