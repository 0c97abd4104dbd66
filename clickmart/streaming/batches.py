"""Per-micro-batch steps of the ad-click streams.

Each step takes the batch's rows and its ``batch_id`` and writes its store
partition for that batch, reading other stores only up to that batch, so
running a batch again produces the same partitions.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.timeparts import MICROS_PER_MINUTE, MICROS_PER_SECOND
from clickmart.functions import utc_minute
from clickmart.operators import ads
from clickmart.streaming.stores import AdStores


_held = threading.local()


def hold(frame: DataFrame) -> DataFrame:
    """Keep a table in memory until ``release``, which ends the batch."""
    if not hasattr(_held, "frames"):
        _held.frames = []
    _held.frames.append(frame.persist())
    return frame


def release() -> None:
    """Drop what the batch running on this thread holds, and nothing else."""
    for frame in getattr(_held, "frames", []):
        frame.unpersist()
    _held.frames = []


def quarantine(batch: DataFrame, batch_id: int, stores: AdStores) -> DataFrame:
    """Split the batch's messages into typed clicks and rejects; store both.

    Returns the batch's clicks, kept in memory for the steps that follow.
    """
    parsed = hold(ads.with_parse(batch))
    clicks = parsed.where(F.col("valid")).select(*ads.CLICK_COLUMNS)
    stores.clicks.write(clicks, batch_id)
    stores.rejects.write(parsed.where(~F.col("valid")).select(*ads.REJECT_COLUMNS), batch_id)
    return clicks


def enforce_blacklist(clicks: DataFrame, batch_id: int, stores: AdStores) -> DataFrame:
    """Drop clicks of users listed by earlier batches (not by this one)."""
    if batch_id == 0:
        return clicks
    listed = stores.blacklist.read(upto=batch_id - 1)
    return clicks if listed is None else ads.exclude_blacklisted(clicks, listed)


def count_users(clicks: DataFrame, batch_id: int, stores: AdStores) -> DataFrame:
    """Increment the (user, day, ad) counters by this batch's clicks."""
    delta = hold(ads.user_ad_daily_counts(clicks))
    stores.user_counts.write(delta, batch_id)
    return delta


def event_days(changed: DataFrame) -> list:
    """The event days that a batch's rows fall on: few, and all that a batch reads of its stores."""
    return [row[0] for row in changed.select("date").distinct().collect()]


def update_blacklist(delta: DataFrame, batch_id: int, stores: AdStores, threshold: int,
                     days: list | None = None) -> None:
    """List users whose counter on some key touched by this batch passed the threshold."""
    totals = stores.user_counts.state_for(delta, upto=batch_id, only=days)
    if totals is not None:
        stores.blacklist.add(ads.blacklist_from_counts(totals, threshold), batch_id)


def count_daily(clicks: DataFrame, batch_id: int, stores: AdStores) -> DataFrame:
    """Increment the daily (area, city, ad) totals by this batch's clicks."""
    delta = hold(ads.area_city_ad_daily_counts(clicks))
    stores.daily.write(delta, batch_id)
    return delta


def refresh_top3(changed: DataFrame, totals_store, batch_id: int, stores: AdStores, days: list, n: int = 3) -> None:
    """Re-rank every (day, area) with changed totals over its full running totals."""
    groups = changed.select("date", "area")
    totals = totals_store.read(upto=batch_id, only=days)
    if totals is None:
        return
    totals = totals.join(groups, ["date", "area"], "left_semi")
    stores.top3.write(ads.top_ads_per_area(ads.area_ad_daily_counts(totals), n), batch_id)


def refresh_area_daily(changed: DataFrame, totals_store, batch_id: int, stores: AdStores, days: list) -> None:
    """Re-sum over cities the (day, area, ad) totals touched by this batch."""
    keys = changed.select("date", "area", "ad_id")
    totals = totals_store.read(upto=batch_id, only=days)
    if totals is None:
        return
    totals = totals.join(keys, ["date", "area", "ad_id"], "left_semi")
    stores.area_daily.write(ads.area_ad_daily_counts(totals), batch_id)


def refresh_last_hour(clicks: DataFrame, batch_id: int, stores: AdStores,
                      minutes: int = ads.TRAILING_MINUTES) -> None:
    """Add this batch's pane counts and replace the trailing-hour result.

    The window ends 10 s after the newest pane (the first 10 s boundary
    after the latest click) and covers whole panes, so pane counts give the
    exact per-minute clicks of the window.
    """
    stores.panes.write(ads.ad_pane_counts(clicks, ads.REFRESH_SECONDS), batch_id)
    panes = stores.panes.read(upto=batch_id)
    if panes is None:
        return
    step = ads.REFRESH_SECONDS * MICROS_PER_SECOND
    end_micros = panes.select(F.unix_micros(F.max("pane")) + F.lit(step)).scalar()
    recent = panes.where(ads.in_trailing_window(F.col("pane"), end_micros, minutes))
    per_minute = recent.groupBy("ad_id", utc_minute(F.col("pane")).alias("minute")).agg(
        F.sum("clicks").cast("bigint").alias("clicks")
    )
    stores.last_hour.write(ads.render_minutes(per_minute), batch_id)


def count_sliding(clicks: DataFrame, batch_id: int, stores: AdStores) -> None:
    """Add this batch's clicks to every one-hour window they fall in."""
    stores.sliding.write(
        ads.sliding_window_counts(ads.ad_pane_counts(clicks)).select("window_end", "ad_id", "clicks"),
        batch_id,
    )


def sliding_state(stores: AdStores) -> DataFrame | None:
    state = stores.sliding.read()
    if state is None:
        return None
    return state.select(
        F.timestamp_micros(
            F.unix_micros("window_end") - F.lit(ads.TRAILING_MINUTES * MICROS_PER_MINUTE)
        ).alias("window_start"),
        "window_end",
        "ad_id",
        "clicks",
    )
