"""Ad-click analytics: message parsing, fraud counters and blacklist,
daily totals per area and city, top ads per area, and per-minute counts
over the trailing hour or in sliding one-hour windows.

Every function here works on batch DataFrames; the streaming jobs apply the
same functions to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import (
    hhmm_label,
    ordered_json_object,
    utc_day,
    utc_minute,
    utc_pane,
)
from clickmart.functions.timeparts import MICROS_PER_MINUTE, MICROS_PER_SECOND

# A decimal integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Epoch milliseconds whose microsecond value fits a timestamp, with two days
# of room for the ends of windows. Clicks beyond it are valid but have no time.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775 - 2 * 86_400_000

CLICK_COLUMNS = ("log_seq", "arrival_time", "ts", "area", "city", "uid", "ad_id")
REJECT_COLUMNS = ("log_seq", "arrival_time", "value")

DEFAULT_BLACKLIST_THRESHOLD = 100
TRAILING_MINUTES = 60
REFRESH_SECONDS = 10


def _int_field(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast("bigint"))


def with_parse(log: DataFrame) -> DataFrame:
    """The log with parsed fields and a ``valid`` flag, one row per message.

    A message is valid if it is not null, has at least five fields when
    split on single spaces (an empty field from a doubled space counts),
    and fields 1, 4 and 5 are 64-bit decimal integers. Extra fields are
    ignored. The split and the integer tests are projected once each, so
    every row is split one time.
    """
    split = log.select("log_seq", "arrival_time", "value", F.split(F.col("value"), " ", -1).alias("_f"))
    fields = split.select(
        "log_seq",
        "arrival_time",
        "value",
        F.size("_f").alias("_n"),
        _int_field(F.get(F.col("_f"), 0)).alias("_ms"),
        F.get(F.col("_f"), 1).alias("area"),
        F.get(F.col("_f"), 2).alias("city"),
        _int_field(F.get(F.col("_f"), 3)).alias("uid"),
        _int_field(F.get(F.col("_f"), 4)).alias("ad_id"),
    )
    valid = (
        F.col("value").isNotNull()
        & (F.col("_n") >= 5)
        & F.col("_ms").isNotNull()
        & F.col("uid").isNotNull()
        & F.col("ad_id").isNotNull()
    )
    ts = F.when(F.col("_ms").between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(F.col("_ms")))
    return fields.select(
        "log_seq",
        "arrival_time",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        ts.alias("ts"),
        "area",
        "city",
        "uid",
        "ad_id",
    )


def parse_ad_log(log: DataFrame) -> DataFrame:
    """Typed clicks from the well-formed messages; re-deliveries stay separate rows."""
    return with_parse(log).where(F.col("valid")).select(*CLICK_COLUMNS)


def ad_log_rejects(log: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, unchanged."""
    return with_parse(log).where(~F.col("valid")).select(*REJECT_COLUMNS)


PARSE_AD_LOG_SQL = """
WITH f AS (
  SELECT log_seq, arrival_time, value, string_split(value, ' ') AS p FROM ads_log
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS ms,
    CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ad_id
  FROM f
)
SELECT log_seq, timezone('UTC', arrival_time) AS arrival_time, make_timestamp(ms * 1000) AS ts,
       p[2] AS area, p[3] AS city, uid, ad_id
FROM t
WHERE value IS NOT NULL AND len(p) >= 5 AND ms IS NOT NULL AND uid IS NOT NULL AND ad_id IS NOT NULL
"""

AD_LOG_REJECTS_SQL = f"""
SELECT log_seq, timezone('UTC', arrival_time) AS arrival_time, value FROM ads_log
WHERE log_seq NOT IN (SELECT log_seq FROM ({PARSE_AD_LOG_SQL}))
"""


# ---------------------------------------------------------------- fraud counters


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (user, UTC event day, ad); the counters behind fraud detection."""
    return clicks.groupBy("uid", utc_day(F.col("ts")).alias("date"), "ad_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )


def blacklist_from_counts(
    counts: DataFrame, threshold: int = DEFAULT_BLACKLIST_THRESHOLD
) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day."""
    return counts.where(F.col("clicks") > F.lit(threshold)).select("uid").distinct()


def blacklist_users(
    clicks: DataFrame, threshold: int = DEFAULT_BLACKLIST_THRESHOLD
) -> DataFrame:
    return blacklist_from_counts(user_ad_daily_counts(clicks), threshold)


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not on the blacklist.

    An anti join on ``uid``: the list is broadcast when it is small at run
    time, otherwise both sides shuffle with hot users split by adaptive
    skew handling.
    """
    return clicks.join(blacklist.select("uid"), "uid", "left_anti").select(*clicks.columns)


def blacklisted_click_share(
    clicks: DataFrame, threshold: int = DEFAULT_BLACKLIST_THRESHOLD
) -> DataFrame:
    """Per (day, ad): all clicks and those of blacklisted users.

    Works from the per-user counters, so the membership join sees one row
    per (user, day, ad) rather than one per click.
    """
    counts = user_ad_daily_counts(clicks)
    listed = blacklist_from_counts(counts, threshold).withColumn("_listed", F.lit(True))
    flagged = counts.join(listed, "uid", "left")
    return flagged.groupBy("date", "ad_id").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(F.when(F.col("_listed"), F.col("clicks")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("blacklisted_clicks"),
    )


USER_AD_DAILY_COUNTS_SQL = f"""
SELECT uid, CAST(ts AS DATE) AS date, ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM ({PARSE_AD_LOG_SQL}) GROUP BY 1, 2, 3
"""

BLACKLIST_USERS_SQL = f"""
SELECT DISTINCT uid FROM ({USER_AD_DAILY_COUNTS_SQL}) WHERE clicks > 100
"""

EXCLUDE_BLACKLISTED_SQL = f"""
SELECT * FROM ({PARSE_AD_LOG_SQL}) WHERE uid NOT IN ({BLACKLIST_USERS_SQL})
"""

BLACKLISTED_CLICK_SHARE_SQL = f"""
SELECT CAST(ts AS DATE) AS date, ad_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE uid IN ({BLACKLIST_USERS_SQL})) AS BIGINT) AS blacklisted_clicks
FROM ({PARSE_AD_LOG_SQL}) GROUP BY 1, 2
"""

# ---------------------------------------------------------------- daily totals


def area_city_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC event day, area, city, ad); late clicks count for their own day."""
    return clicks.groupBy(utc_day(F.col("ts")).alias("date"), "area", "city", "ad_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )


def area_ad_daily_counts(city_counts: DataFrame) -> DataFrame:
    """Daily area-city-ad totals summed over cities."""
    return city_counts.groupBy("date", "area", "ad_id").agg(
        F.sum("clicks").cast("bigint").alias("clicks")
    )


def rank_ads_per_area(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` ads of each (day, area) by clicks, then ad id; ties cut.

    The rank filter runs as a partial group limit before the shuffle on
    (date, area), so a busy area sends only ``n`` candidates per task.
    """
    order = Window.partitionBy("date", "area").orderBy(F.desc("clicks"), F.asc("ad_id"))
    return (
        area_counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("date", "area", "rank", "ad_id", "clicks")
    )


def render_top_ads(ranked: DataFrame) -> DataFrame:
    """One compact JSON object per (day, area), members in rank order."""
    return ranked.groupBy("date", "area").agg(
        ordered_json_object(
            F.array_sort(F.collect_list(F.struct("rank", "ad_id", "clicks"))),
            "ad_id",
            "clicks",
        ).alias("ads_json")
    )


def top_ads_per_area(area_counts: DataFrame, n: int = 3) -> DataFrame:
    return render_top_ads(rank_ads_per_area(area_counts, n))


def keyed_layout(df: DataFrame, key_columns: list[str], value: str) -> DataFrame:
    """Rows as ``field, <value>`` with the keys joined by ':' into one field."""
    parts = [F.col(c).cast("string") for c in key_columns]
    return df.select(F.concat_ws(":", *parts).alias("field"), F.col(value))


AREA_CITY_AD_DAILY_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS date, area, city, ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM ({PARSE_AD_LOG_SQL}) GROUP BY 1, 2, 3, 4
"""

AREA_AD_DAILY_COUNTS_SQL = f"""
SELECT date, area, ad_id, CAST(sum(clicks) AS BIGINT) AS clicks
FROM ({AREA_CITY_AD_DAILY_COUNTS_SQL}) GROUP BY 1, 2, 3
"""

TOP_ADS_PER_AREA_RANKED_SQL = f"""
SELECT date, area, rank, ad_id, clicks FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, area
                                    ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank
  FROM ({AREA_AD_DAILY_COUNTS_SQL}))
WHERE rank <= 3
"""

TOP_ADS_PER_AREA_SQL = f"""
SELECT date, area,
       '{{' || string_agg('"' || ad_id || '":' || clicks, ',' ORDER BY rank) || '}}' AS ads_json
FROM ({TOP_ADS_PER_AREA_RANKED_SQL}) GROUP BY 1, 2
"""

CLEAN_AREA_CITY_AD_DAILY_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS date, area, city, ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM ({EXCLUDE_BLACKLISTED_SQL}) GROUP BY 1, 2, 3, 4
"""

CLEAN_TOP_ADS_PER_AREA_SQL = f"""
WITH c AS (
  SELECT date, area, ad_id, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM ({CLEAN_AREA_CITY_AD_DAILY_COUNTS_SQL}) GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY clicks DESC, ad_id) AS rank FROM c
)
SELECT date, area,
       '{{' || string_agg('"' || ad_id || '":' || clicks, ',' ORDER BY rank) || '}}' AS ads_json
FROM r WHERE rank <= 3 GROUP BY 1, 2
"""

AREA_CITY_AD_DAILY_KEYED_SQL = f"""
SELECT strftime(date, '%Y-%m-%d') || ':' || area || ':' || city || ':' || ad_id AS field, clicks
FROM ({AREA_CITY_AD_DAILY_COUNTS_SQL})
"""

USER_AD_DAILY_KEYED_SQL = f"""
SELECT uid || ':' || strftime(date, '%Y-%m-%d') || ':' || ad_id AS field, clicks
FROM ({USER_AD_DAILY_COUNTS_SQL})
"""

# ---------------------------------------------------------------- minutes and hours


def trailing_window_end(clicks: DataFrame, time_col: str = "ts") -> Column:
    """The refresh boundary after the latest click, in epoch microseconds.

    The smallest multiple of 10 s strictly after the latest ``time_col``,
    computed once as a scalar subquery.
    """
    step = REFRESH_SECONDS * MICROS_PER_SECOND
    latest = F.unix_micros(F.max(time_col))
    return clicks.select(latest - F.pmod(latest, F.lit(step)) + F.lit(step)).scalar()


def in_trailing_window(
    time_col: Column, end_micros: Column, minutes: int = TRAILING_MINUTES
) -> Column:
    """``end - minutes <= time < end`` with ``end`` in epoch microseconds."""
    micros = F.unix_micros(time_col)
    return (micros >= end_micros - F.lit(minutes * MICROS_PER_MINUTE)) & (micros < end_micros)


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (ad, UTC event minute)."""
    return clicks.groupBy("ad_id", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )


def last_hour_ad_minute_counts(
    clicks: DataFrame, minutes: int = TRAILING_MINUTES, end: Column | None = None
) -> DataFrame:
    """Per-(ad, minute) clicks with event time in ``[end - minutes, end)``.

    ``end`` (a timestamp) defaults to the first 10-second boundary after
    the latest click.
    """
    end_micros = trailing_window_end(clicks) if end is None else F.unix_micros(end)
    return ad_minute_counts(clicks.where(in_trailing_window(F.col("ts"), end_micros, minutes)))


def render_minutes(minute_counts: DataFrame) -> DataFrame:
    """One compact JSON object per ad: 'HH:mm' (UTC) to clicks, in time order.

    Each ad holds at most one entry per minute of the trailing window, so
    the collected list is bounded by the window length.
    """
    entries = F.array_sort(
        F.collect_list(F.struct("minute", hhmm_label(F.col("minute")).alias("label"), "clicks"))
    )
    return minute_counts.groupBy("ad_id").agg(
        ordered_json_object(entries, "label", "clicks").alias("minutes_json")
    )


def last_hour_ad_clicks(
    clicks: DataFrame, minutes: int = TRAILING_MINUTES, end: Column | None = None
) -> DataFrame:
    return render_minutes(last_hour_ad_minute_counts(clicks, minutes, end))


def last_hour_ad_clicks_by_arrival(
    clicks: DataFrame, minutes: int = TRAILING_MINUTES
) -> DataFrame:
    """Trailing hour chosen by arrival time, minutes labelled by event time.

    Labels carry no date, so late clicks of other days with the same label
    add up; members are ordered by the earliest event time under each label.
    At most 1,440 labels exist, which bounds each ad's list.
    """
    end = trailing_window_end(clicks, "arrival_time")
    recent = clicks.where(in_trailing_window(F.col("arrival_time"), end, minutes))
    per_label = recent.groupBy("ad_id", hhmm_label(F.col("ts")).alias("label")).agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).cast("bigint").alias("clicks")
    )
    entries = F.array_sort(F.collect_list(F.struct("first_ts", "label", "clicks")))
    return per_label.groupBy("ad_id").agg(
        ordered_json_object(entries, "label", "clicks").alias("minutes_json")
    )


def ad_pane_counts(clicks: DataFrame, pane_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Clicks per (ad, pane) on the epoch grid of ``pane_seconds``."""
    return clicks.groupBy("ad_id", utc_pane(F.col("ts"), pane_seconds).alias("pane")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )


MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def sliding_window_counts(
    pane_counts: DataFrame,
    minutes: int = TRAILING_MINUTES,
    slide_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Per-ad counts of every ``minutes`` window ending on the slide grid.

    ``pane_counts`` holds one row per (ad, pane) with panes of
    ``slide_seconds`` on the epoch grid. A pane holding ``c`` clicks adds
    ``c`` to the window ending right after it and removes ``c`` from the
    window ending one window length later, so per ad the count is a step
    function of the window end. A running sum over these +c/-c events gives
    each step's count, and each step with a positive count is expanded to
    one row per window end. The work is proportional to the output, not to
    windows times clicks.

    The running sum is split by (ad, UTC day of the event): within a day an
    ad has at most two events per pane, so no window partition can exceed
    2 * 8,640 rows however hot the ad; a second window over one summary row
    per (ad, day) carries the sum and the next event across days.
    """
    step = slide_seconds * MICROS_PER_SECOND
    length = minutes * MICROS_PER_MINUTE
    pane = F.unix_micros("pane")
    enter = F.struct((pane + F.lit(step)).alias("t"), F.col("clicks").alias("delta"))
    leave = F.struct((pane + F.lit(length + step)).alias("t"), (-F.col("clicks")).alias("delta"))
    events = (
        pane_counts.select("ad_id", F.explode(F.array(enter, leave)).alias("e"))
        .groupBy("ad_id", F.col("e.t").alias("t"))
        .agg(F.sum("e.delta").alias("delta"))
        .withColumn("day", F.floor(F.col("t") / F.lit(MICROS_PER_DAY)))
        .repartition("ad_id", "day")
    )
    in_day = Window.partitionBy("ad_id", "day").orderBy("t")
    local = events.select(
        "ad_id",
        "day",
        "t",
        F.sum("delta").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("local"),
        F.lead("t").over(in_day).alias("next_t"),
    )
    days = events.groupBy("ad_id", "day").agg(
        F.sum("delta").alias("day_delta"), F.min("t").alias("day_first")
    )
    across = Window.partitionBy("ad_id").orderBy("day")
    carried = days.select(
        "ad_id",
        "day",
        F.coalesce(
            F.sum("day_delta").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.lead("day_first").over(across).alias("next_day_first"),
    )
    steps = local.join(carried, ["ad_id", "day"]).select(
        "ad_id",
        "t",
        (F.col("before") + F.col("local")).alias("clicks"),
        F.coalesce("next_t", "next_day_first").alias("until"),
    )
    ends = F.explode(
        F.sequence(F.col("t"), F.col("until") - F.lit(step), F.lit(step).cast("bigint"))
    ).alias("end_micros")
    expanded = steps.where((F.col("clicks") > 0) & F.col("until").isNotNull()).select(
        "ad_id", F.col("clicks").cast("bigint").alias("clicks"), ends
    )
    return expanded.select(
        F.timestamp_micros(F.col("end_micros") - F.lit(length)).alias("window_start"),
        F.timestamp_micros("end_micros").alias("window_end"),
        "ad_id",
        "clicks",
    )


def sliding_hour_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks of each ad in every one-hour window sliding by ten seconds."""
    return sliding_window_counts(ad_pane_counts(clicks))


AD_MINUTE_COUNTS_SQL = f"""
SELECT ad_id, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS clicks
FROM ({PARSE_AD_LOG_SQL}) GROUP BY 1, 2
"""

LAST_HOUR_AD_MINUTE_COUNTS_SQL = f"""
WITH c AS ({PARSE_AD_LOG_SQL}),
e AS (SELECT make_timestamp((epoch_us(max(ts)) // 10000000) * 10000000 + 10000000) AS w_end FROM c)
SELECT ad_id, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS clicks
FROM c, e
WHERE ts >= w_end - INTERVAL 60 MINUTE AND ts < w_end
GROUP BY 1, 2
"""

LAST_HOUR_AD_CLICKS_SQL = f"""
SELECT ad_id,
       '{{' || string_agg('"' || strftime(minute, '%H:%M') || '":' || clicks, ',' ORDER BY minute) || '}}' AS minutes_json
FROM ({LAST_HOUR_AD_MINUTE_COUNTS_SQL}) GROUP BY 1
"""

LAST_HOUR_AD_CLICKS_BY_ARRIVAL_SQL = f"""
WITH c AS ({PARSE_AD_LOG_SQL}),
e AS (SELECT (epoch_us(max(arrival_time)) // 10000000) * 10000000 + 10000000 AS w_end FROM c),
l AS (
  SELECT ad_id, strftime(ts, '%H:%M') AS label, min(ts) AS first_ts, count(*) AS clicks
  FROM c, e
  WHERE epoch_us(arrival_time) >= w_end - 3600000000 AND epoch_us(arrival_time) < w_end
  GROUP BY 1, 2
)
SELECT ad_id,
       '{{' || string_agg('"' || label || '":' || clicks, ',' ORDER BY first_ts, label) || '}}' AS minutes_json
FROM l GROUP BY 1
"""

SLIDING_HOUR_AD_CLICKS_SQL = f"""
WITH p AS (
  SELECT ad_id, (epoch_us(ts) // 10000000) * 10000000 AS pane, count(*) AS clicks
  FROM ({PARSE_AD_LOG_SQL}) GROUP BY 1, 2
), w AS (
  SELECT ad_id, pane + k * 10000000 AS w_end, clicks
  FROM p, range(1, 361) r(k)
)
SELECT make_timestamp(w_end - 3600000000) AS window_start, make_timestamp(w_end) AS window_end,
       ad_id, CAST(sum(clicks) AS BIGINT) AS clicks
FROM w GROUP BY w_end, ad_id
"""
