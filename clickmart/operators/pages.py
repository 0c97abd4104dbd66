"""Page-flow conversion: views per page, page-to-page jumps inside
time-ordered sessions, and single-hop conversion rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmart.conditions import DEFAULT_FLOW
from clickmart.functions import half_up_percent

SECONDS_PER_HOUR = 3600

# Test SQL for the default flow 1..7 over the raw action table.
PAGE_VIEWS_SQL = """
SELECT page_id, CAST(count(*) AS BIGINT) AS views
FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6, 7)
GROUP BY page_id
"""

PAGE_TRANSITIONS_SQL = """
WITH prev AS (
  SELECT page_id,
         lag(page_id, 1, 0) OVER (PARTITION BY session_id
                                  ORDER BY action_time, action_id) AS prev_page
  FROM user_visit_action
)
SELECT prev_page AS from_page, page_id AS to_page, CAST(count(*) AS BIGINT) AS jumps
FROM prev
WHERE (prev_page, page_id) IN ((1,2),(2,3),(3,4),(4,5),(5,6),(6,7))
GROUP BY 1, 2
"""

PAGE_CONVERSION_SQL = f"""
SELECT t.from_page || '-' || t.to_page AS page_jump,
       CAST(floor((2000 * t.jumps + v.views) / (2 * v.views)) / 10.0 AS DOUBLE) AS conversion_pct
FROM ({PAGE_TRANSITIONS_SQL}) t JOIN ({PAGE_VIEWS_SQL}) v ON v.page_id = t.to_page
"""

PAGE_CONVERSION_FROM_SQL = f"""
SELECT t.from_page || '-' || t.to_page AS page_jump,
       CAST(floor((2000 * t.jumps + v.views) / (2 * v.views)) / 10.0 AS DOUBLE) AS conversion_pct
FROM ({PAGE_TRANSITIONS_SQL}) t JOIN ({PAGE_VIEWS_SQL}) v ON v.page_id = t.from_page
"""

PAGE_FUNNEL_REPORT_SQL = f"""
WITH pairs AS (
  SELECT * FROM (VALUES (1,1,2),(2,2,3),(3,3,4),(4,4,5),(5,5,6),(6,6,7)) p(step, a, b)
), t AS ({PAGE_TRANSITIONS_SQL}), v AS ({PAGE_VIEWS_SQL}),
j AS (
  SELECT CAST(p.step AS INTEGER) AS step, CAST(p.a AS BIGINT) AS from_page,
         CAST(p.b AS BIGINT) AS to_page,
         CAST(coalesce(t.jumps, 0) AS BIGINT) AS jumps,
         CAST(coalesce(vf.views, 0) AS BIGINT) AS from_views,
         CAST(coalesce(vt.views, 0) AS BIGINT) AS to_views
  FROM pairs p
  LEFT JOIN t ON t.from_page = p.a AND t.to_page = p.b
  LEFT JOIN v vf ON vf.page_id = p.a
  LEFT JOIN v vt ON vt.page_id = p.b
)
SELECT step, from_page, to_page, jumps, from_views, to_views,
       CASE WHEN to_views > 0 THEN CAST(floor((2000 * jumps + to_views) / (2 * to_views)) / 10.0 AS DOUBLE) END AS pct_of_to,
       CASE WHEN from_views > 0 THEN CAST(floor((2000 * jumps + from_views) / (2 * from_views)) / 10.0 AS DOUBLE) END AS pct_of_from
FROM j
"""

SESSION_FUNNEL_BY_DAY_SQL = """
WITH pairs AS (
  SELECT * FROM (VALUES (1,1,2),(2,2,3),(3,3,4),(4,4,5),(5,5,6),(6,6,7)) p(step, a, b)
), prev AS (
  SELECT date, page_id,
         lag(page_id, 1, 0) OVER (PARTITION BY session_id
                                  ORDER BY action_time, action_id) AS prev_page
  FROM user_visit_action
), counts AS (
  SELECT date, step, a, b,
         CAST(count(*) FILTER (WHERE page_id = b AND prev_page = a) AS BIGINT) AS jumps,
         CAST(count(*) FILTER (WHERE page_id = b) AS BIGINT) AS views
  FROM prev CROSS JOIN pairs GROUP BY ALL
)
SELECT date, CAST(step AS INTEGER) AS step, CAST(a AS BIGINT) AS from_page,
       CAST(b AS BIGINT) AS to_page, jumps, views,
       CASE WHEN views > 0 THEN CAST(floor((2000 * jumps + views) / (2 * views)) / 10.0 AS DOUBLE) END AS conversion_pct
FROM counts
"""


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int, int]]:
    """Consecutive pairs of the flow as (step, from_page, to_page)."""
    flow = [int(p) for p in flow]
    return [(i + 1, a, b) for i, (a, b) in enumerate(zip(flow, flow[1:]))]


def page_views(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Actions of any kind on each flow page (not distinct sessions)."""
    pages = sorted({int(p) for p in flow})
    return (
        actions.where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("views"))
    )


def hour_slot(actions: DataFrame) -> Column:
    """A key that never falls as ``action_time`` rises and changes once an hour.

    The first 13 characters of 'yyyy-MM-dd HH:mm:ss' text, or the UTC hour
    number of a timestamp, so no clock change of the session's zone matters.
    """
    time = F.col("action_time")
    if isinstance(actions.schema["action_time"].dataType, StringType):
        return F.substring(time, 1, 13)
    return F.expr(f"floor(unix_seconds(action_time) / {SECONDS_PER_HOUR})")


def page_transitions(
    actions: DataFrame,
    flow: Sequence[int] = DEFAULT_FLOW,
    tiebreak: str = "action_id",
) -> DataFrame:
    """Jumps between consecutive flow pages inside time-ordered sessions.

    Within a session, actions are ordered by ``action_time`` then
    ``tiebreak``; an action's previous page is that of the action before it,
    or 0 for the session's first. Pages are paired before any page filter,
    so a visit 1, 9, 2 has no 1-2 jump. One row per flow pair with jumps.

    The actions are read once, and no task holds a whole session:

    1. copies of an action are collapsed before the shuffle and carried as a
       count: n copies in a row make n - 1 jumps from the page to itself;
    2. each hour of a session is ordered by itself and summed up in one row:
       its jumps per flow pair, its first page and its last one;
    3. these rows are ordered per session, which adds the jumps from the last
       page of an hour to the first page of the next hour with actions.
    """
    pairs = sorted({(source, target) for _, source, target in flow_pairs(flow)})
    order = ["action_time", "_tiebreak", "page_id"]
    steps = (
        actions.select("session_id", hour_slot(actions).alias("_slot"), "action_time",
                       F.col(tiebreak).alias("_tiebreak"), "page_id")
        .groupBy("session_id", "_slot", *order)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    in_hour = Window.partitionBy("session_id", "_slot").orderBy(*order)
    page, before = F.col("page_id"), F.col("_before")

    def jumps_of(source: int, target: int) -> Column:
        jumps = F.when((before == source) & (page == target), 1).otherwise(0)
        if source == target:
            jumps += F.when(page == source, F.col("_copies") - 1).otherwise(0)
        return F.sum(jumps)

    hours = (
        steps.withColumn("_before", F.lag("page_id").over(in_hour))
        .groupBy("session_id", "_slot")
        .agg(
            F.min_by("page_id", F.struct(*order)).alias("_first"),
            F.max_by("page_id", F.struct(*order)).alias("_last"),
            *[jumps_of(*pair).alias(f"_jumps_{i}") for i, pair in enumerate(pairs)],
        )
    )
    in_session = Window.partitionBy("session_id").orderBy("_slot")
    linked = hours.withColumn("_before", F.lag("_last", 1, 0).over(in_session))
    totals = [
        F.struct(
            F.lit(source).cast("bigint").alias("from_page"),
            F.lit(target).cast("bigint").alias("to_page"),
            F.sum(F.col(f"_jumps_{i}") + F.when((before == source) & (F.col("_first") == target), 1)
                  .otherwise(0)).alias("jumps"),
        )
        for i, (source, target) in enumerate(pairs)
    ]
    found = F.array(*totals).cast("array<struct<from_page:bigint,to_page:bigint,jumps:bigint>>")
    return linked.agg(found.alias("_found")).select(F.inline("_found")).where("jumps > 0")


def page_funnel_by_date(
    actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW, tiebreak: str = "action_id"
) -> DataFrame:
    """Every flow step per action date: jumps, views of the destination page and conversion.

    A jump belongs to the date of the later action, and the previous page may
    be of an earlier date. As in ``page_transitions``, each hour of a session
    is ordered by itself; its jumps are summed up per date, and its first
    action keeps its own date for the jump from the hour before. The rate is
    null when the page has no views on that date.
    """
    steps = flow_pairs(flow)
    order = ["action_time", "_tiebreak", "page_id", "date"]
    ordered = (
        actions.select("session_id", hour_slot(actions).alias("_slot"), "action_time",
                       F.col(tiebreak).alias("_tiebreak"), "page_id", "date")
        .groupBy("session_id", "_slot", *order)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    in_hour = Window.partitionBy("session_id", "_slot").orderBy(*order)
    in_session = Window.partitionBy("session_id").orderBy("_slot")

    def jumps(before: Column, page: Column, copies: Column) -> Column:
        """One number per step: the jump to an action, and those between its copies."""
        return F.array(*[
            F.when((before == a) & (page == b), 1).otherwise(0)
            + (F.when(page == a, copies - 1).otherwise(0) if a == b else 0)
            for _, a, b in steps
        ]).cast("array<bigint>")

    days = (
        ordered.withColumn("_before", F.lag("page_id").over(in_hour))
        .withColumn("_jumps", jumps(F.col("_before"), F.col("page_id"), F.col("_copies")))
        .groupBy("session_id", "_slot", "date")
        .agg(F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last"),
             F.array(*[F.sum(F.col("_jumps")[i]) for i in range(len(steps))]).alias("_jumps"))
    )
    hours = days.groupBy("session_id", "_slot").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.collect_list(F.struct("date", "_jumps")).alias("_days"),
    )
    linked = hours.withColumn("_before", F.lag("_last.page_id", 1, 0).over(in_session))
    link = F.struct(
        F.col("_first.date").alias("date"),
        jumps(F.col("_before"), F.col("_first.page_id"), F.lit(1)).alias("_jumps"),
    )
    found = (
        linked.select(F.inline(F.concat("_days", F.array(link))))
        .groupBy("date")
        .agg(F.array(*[F.sum(F.col("_jumps")[i]) for i in range(len(steps))]).alias("_jumps"))
    )
    views = actions.groupBy("date").agg(
        F.array(*[F.count_if(F.col("page_id") == b) for _, _, b in steps]).alias("_views"))
    table = F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(a).cast("bigint").alias("from_page"),
                 F.lit(b).cast("bigint").alias("to_page"), F.col("_jumps")[i].alias("jumps"),
                 F.col("_views")[i].alias("views"))
        for i, (step, a, b) in enumerate(steps)
    ])
    return views.join(found, "date").select("date", F.inline(table)).withColumn(
        "conversion_pct", half_up_percent(F.col("jumps"), F.col("views")))


def page_conversion(
    actions: DataFrame,
    flow: Sequence[int] = DEFAULT_FLOW,
    denominator: str = "to",
    tiebreak: str = "action_id",
) -> DataFrame:
    """Single-hop conversion ``100 * jumps / views`` per flow step.

    ``denominator="to"`` divides by views of the destination page (the
    report's historical definition); ``"from"`` by views of the source
    page, the usual funnel rate. Steps without jumps are omitted. Views are
    at most one row per flow page, so that side is broadcast.
    """
    if denominator not in ("to", "from"):
        raise ValueError("denominator must be 'to' or 'from'")
    side = "to_page" if denominator == "to" else "from_page"
    views = F.broadcast(page_views(actions, flow).withColumnRenamed("page_id", side))
    jumps = page_transitions(actions, flow, tiebreak)
    return jumps.join(views, side).select(
        F.concat_ws("-", F.col("from_page").cast("string"), F.col("to_page").cast("string")).alias(
            "page_jump"
        ),
        half_up_percent(F.col("jumps"), F.col("views")).alias("conversion_pct"),
    )


def page_funnel_report(
    spark: SparkSession,
    actions: DataFrame,
    flow: Sequence[int] = DEFAULT_FLOW,
    tiebreak: str = "action_id",
) -> DataFrame:
    """Every flow step with jumps, views of both pages and both rates.

    Steps without jumps are kept with 0; a rate is null when its divisor
    is 0.
    """
    steps = spark.createDataFrame(
        flow_pairs(flow), "step int, from_page bigint, to_page bigint"
    )
    views = page_views(actions, flow)
    jumps = page_transitions(actions, flow, tiebreak)
    from_views = F.broadcast(
        views.select(F.col("page_id").alias("from_page"), F.col("views").alias("from_views"))
    )
    to_views = F.broadcast(
        views.select(F.col("page_id").alias("to_page"), F.col("views").alias("to_views"))
    )
    joined = (
        steps.join(F.broadcast(jumps), ["from_page", "to_page"], "left")
        .join(from_views, "from_page", "left")
        .join(to_views, "to_page", "left")
        .select(
            "step",
            "from_page",
            "to_page",
            F.coalesce("jumps", F.lit(0)).cast("bigint").alias("jumps"),
            F.coalesce("from_views", F.lit(0)).cast("bigint").alias("from_views"),
            F.coalesce("to_views", F.lit(0)).cast("bigint").alias("to_views"),
        )
    )
    return joined.select(
        "*",
        half_up_percent(F.col("jumps"), F.col("to_views")).alias("pct_of_to"),
        half_up_percent(F.col("jumps"), F.col("from_views")).alias("pct_of_from"),
    )
