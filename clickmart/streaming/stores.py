"""The keyed stores the ad-click streams maintain, under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.ads import CLICK_COLUMNS, REJECT_COLUMNS, TRAILING_MINUTES
from clickmart.functions.timeparts import MICROS_PER_MINUTE
from clickmart.sinks.keyed import (
    BatchLog,
    IncrementStore,
    LatestValueStore,
    MemberSet,
    ReplacedResult,
)


class PaneCounts(IncrementStore):
    """Per (ad, 10 s pane) counters; snapshots keep only the trailing window.

    The trailing window ends after the newest pane and only moves forward,
    so panes older than the window can never count again and are dropped
    when the store is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int = TRAILING_MINUTES,
                 compact_every: int = 50):
        super().__init__(spark, path, ["ad_id", "pane"], ["clicks"], compact_every)
        self.minutes = minutes

    def snapshot_state(self, state: DataFrame) -> DataFrame:
        newest = state.select(F.max("pane")).scalar()
        keep_from = F.timestamp_micros(
            F.unix_micros(newest) - F.lit(self.minutes * MICROS_PER_MINUTE)
        )
        return state.where(F.col("pane") >= keep_from).select(*self.keys, *self.values)


class AdStores:
    """All stores of the ad-click jobs, in sub-folders of ``root``."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        root = root.rstrip("/")
        self.spark = spark
        self.root = root
        c = compact_every
        self.clicks = BatchLog(spark, f"{root}/clicks", CLICK_COLUMNS)
        self.rejects = BatchLog(spark, f"{root}/rejects", REJECT_COLUMNS)
        # Counters that a batch reads back are partitioned also by event day: it
        # reads only the days its clicks fall on, not the whole history.
        self.user_counts = IncrementStore(spark, f"{root}/user_ad_counts", ["uid", "date", "ad_id"], ["clicks"], c,
                                          prune_by="date")
        self.user_totals = LatestValueStore(spark, f"{root}/user_ad_totals", ["uid", "date", "ad_id"], ["clicks"], c)
        self.blacklist = MemberSet(spark, f"{root}/blacklist", ["uid"], c)
        self.daily = IncrementStore(spark, f"{root}/area_city_ad_daily", ["date", "area", "city", "ad_id"], ["clicks"], c,
                                    prune_by="date")
        self.daily_totals = LatestValueStore(spark, f"{root}/area_city_ad_daily_totals", ["date", "area", "city", "ad_id"], ["clicks"], c,
                                             prune_by="date")
        self.area_daily = LatestValueStore(spark, f"{root}/area_ad_daily", ["date", "area", "ad_id"], ["clicks"], c)
        self.top3 = LatestValueStore(spark, f"{root}/top3_ads_per_day", ["date", "area"], ["ads_json"], c)
        self.panes = PaneCounts(spark, f"{root}/ad_panes", compact_every=c)
        self.last_hour = ReplacedResult(spark, f"{root}/last_hour_ads_click", ["ad_id", "minutes_json"])
        self.minutes = LatestValueStore(spark, f"{root}/ad_minute_counts", ["ad_id", "minute"], ["clicks"], c)
        self.sliding = IncrementStore(spark, f"{root}/ad_sliding_hour", ["window_end", "ad_id"], ["clicks"], c)
        self.watermarked = LatestValueStore(spark, f"{root}/area_city_ad_daily_watermarked", ["date", "area", "city", "ad_id"], ["clicks"], c)

    @staticmethod
    def state(store, columns) -> DataFrame | None:
        df = store.read()
        return None if df is None else df.select(*columns)
