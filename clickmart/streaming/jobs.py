"""Streaming jobs of the ad-click log.

Every ``start_*`` function takes a streaming DataFrame of log messages
(``log_seq, arrival_time, value``), the stores, a checkpoint folder and a
trigger, and returns the running ``StreamingQuery``. Production runs use a
processing-time trigger (5 s batches; 10 s for the trailing-hour refresh);
replays of a finished log use ``AVAILABLE_NOW``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart import schemas
from clickmart.operators import ads
from clickmart.functions import utc_day, utc_minute
from clickmart.session import new_run_dir
from clickmart.streaming import batches as steps
from clickmart.streaming.stores import AdStores

FIVE_SECONDS = {"processingTime": "5 seconds"}
TEN_SECONDS = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}

BatchFn = Callable[[DataFrame, int], None]


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``ads_log`` table below ``source`` as a stream of messages.

    ``source`` holds ``ads_log.parquet``, either one file (read through a
    file-name filter on its folder) or a folder of files (read file by
    file in arrival order of the files).
    """
    path = os.path.join(source, "ads_log.parquet")
    reader = spark.readStream.schema(schemas.ADS_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The path may be in any file system that Spark reads; a missing log raises.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(folder).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", "ads_log.parquet").load(source)


def read_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of Parquet files in the ``ads_log`` layout as a stream.

    Files are taken oldest first, so a log written out in arrival order is
    replayed in that order, ``max_files_per_trigger`` files per batch.
    """
    reader = spark.readStream.schema(schemas.ADS_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


@contextmanager
def one_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside shuffle into one partition per core, or fewer if the session says so.

    A stream keeps the number it starts with, and every batch opens and commits
    each partition of its state, however few rows the batch has. The session's
    own setting is back once the stream has started.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = spark.conf.get(key)
    spark.conf.set(key, min(int(wanted), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, wanted)


def start_batches(df: DataFrame, fn: BatchFn, checkpoint: str, trigger: dict, name: str,
           output_mode: str = "append") -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            fn(batch, batch_id)
        finally:
            steps.release()

    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(run)
        .start()
    )


def _parsed(batch: DataFrame) -> DataFrame:
    return ads.parse_ad_log(batch)


# ----------------------------------------------------------------- jobs


def start_ingest(log: DataFrame, stores: AdStores, checkpoint: str,
                 trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Typed clicks table plus a rejects table for malformed messages."""
    return start_batches(log, lambda b, i: steps.quarantine(b, i, stores), checkpoint, trigger, "ads_ingest")


def _user_totals(log: DataFrame) -> DataFrame:
    """Running (user, day, ad) totals kept in the streaming aggregate's state."""
    return ads.user_ad_daily_counts(ads.parse_ad_log(log))


def start_user_counts(log: DataFrame, stores: AdStores, checkpoint: str,
                      trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Durable (user, day, ad) click counters.

    The counters are the state of a streaming aggregate, kept in the
    checkpoint; each batch upserts the new totals of the keys it changed,
    so a batch's work follows its own clicks, not the number of counters.
    """
    return start_batches(_user_totals(log), lambda b, i: stores.user_totals.write(b, i), checkpoint, trigger,
                  "ads_user_counts", "update")


def start_blacklist(log: DataFrame, stores: AdStores, checkpoint: str, threshold: int = ads.DEFAULT_BLACKLIST_THRESHOLD,
                    trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Counters plus an add-only blacklist of users above the threshold.

    Only keys changed by a batch can cross the threshold, and the
    aggregate hands each batch exactly those keys with their new totals.
    """
    def run(changed: DataFrame, batch_id: int) -> None:
        changed = steps.hold(changed)
        stores.user_totals.write(changed, batch_id)
        stores.blacklist.add(ads.blacklist_from_counts(changed, threshold), batch_id)

    return start_batches(_user_totals(log), run, checkpoint, trigger, "ads_blacklist", "update")


def start_area_city_daily(log: DataFrame, stores: AdStores, checkpoint: str,
                          trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Running (day, area, city, ad) totals kept by the streaming aggregate.

    The aggregate's state lives in the checkpoint and has no watermark, so
    a late click of any age raises its own day's total. Each batch upserts
    the new totals of changed keys, then refreshes the per-area sums and
    the top three ads of the changed (day, area) groups.
    """
    clicks = ads.parse_ad_log(log)
    totals = clicks.groupBy(utc_day(F.col("ts")).alias("date"), "area", "city", "ad_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )

    def run(changed: DataFrame, batch_id: int) -> None:
        changed = steps.hold(changed)
        stores.daily_totals.write(changed, batch_id)
        days = steps.event_days(changed)
        steps.refresh_area_daily(changed, stores.daily_totals, batch_id, stores, days)
        steps.refresh_top3(changed, stores.daily_totals, batch_id, stores, days)

    return start_batches(totals, run, checkpoint, trigger, "ads_area_city_daily", "update")


def start_minute_counts(log: DataFrame, stores: AdStores, checkpoint: str,
                        trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Running (ad, event minute) counts, upserted per batch, no watermark."""
    counts = ads.parse_ad_log(log).groupBy("ad_id", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )
    return start_batches(counts, lambda b, i: stores.minutes.write(b, i), checkpoint, trigger,
                  "ads_minute_counts", "update")


def start_area_city_watermarked(log: DataFrame, stores: AdStores, checkpoint: str,
                                delay: str = "2 hours", trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Running daily totals whose state expires behind an event-time watermark.

    A day's state is dropped once the watermark (latest event time minus
    ``delay``) passes the day's end; clicks older than the watermark are
    no longer counted. Keeps state bounded on an endless stream, so one
    state partition per core is enough.
    """
    clicks = ads.parse_ad_log(log).withWatermark("ts", delay)
    totals = clicks.groupBy(F.window("ts", "1 day").alias("day"), "area", "city", "ad_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks")
    )
    shaped = totals.select(utc_day(F.col("day.start")).alias("date"), "area", "city", "ad_id", "clicks")
    with one_task_per_core(log.sparkSession):
        return start_batches(shaped, lambda b, i: stores.watermarked.write(b, i), checkpoint, trigger,
                      "ads_area_city_watermarked", "update")


def start_last_hour(log: DataFrame, stores: AdStores, checkpoint: str,
                    trigger: dict = TEN_SECONDS) -> StreamingQuery:
    """Every refresh, each ad's per-minute clicks over the trailing hour."""
    return start_batches(
        log, lambda b, i: steps.refresh_last_hour(_parsed(b), i, stores), checkpoint, trigger, "ads_last_hour"
    )


def start_sliding_hour(log: DataFrame, stores: AdStores, checkpoint: str,
                       trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Clicks per ad in every one-hour window sliding by ten seconds."""
    return start_batches(
        log, lambda b, i: steps.count_sliding(_parsed(b), i, stores), checkpoint, trigger, "ads_sliding_hour"
    )


def realtime_batch(stores: AdStores, enforce_blacklist: bool = False,
                   threshold: int = ads.DEFAULT_BLACKLIST_THRESHOLD) -> BatchFn:
    """The per-batch work of the real-time application.

    Parses and quarantines the batch, optionally drops clicks of users
    listed by earlier batches, then updates the fraud counters and
    blacklist, the daily (area, city, ad) totals, the top three ads of each
    changed (day, area), and the trailing-hour minute counts, all from the
    same cached batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        clicks = steps.quarantine(batch, batch_id, stores)
        if enforce_blacklist:
            clicks = steps.enforce_blacklist(clicks, batch_id, stores)
        clicks = steps.hold(clicks)
        delta = steps.count_users(clicks, batch_id, stores)
        daily = steps.count_daily(clicks, batch_id, stores)
        days = steps.event_days(daily)
        steps.update_blacklist(delta, batch_id, stores, threshold, days)
        steps.refresh_top3(daily, stores.daily, batch_id, stores, days)
        steps.refresh_last_hour(clicks, batch_id, stores)

    return run


def start_realtime_app(log: DataFrame, stores: AdStores, checkpoint: str, enforce_blacklist: bool = False,
                       threshold: int = ads.DEFAULT_BLACKLIST_THRESHOLD,
                       trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """One click stream in five-second batches feeding every real-time store.

    Every shuffle of a batch ends in store files, one per task and event day,
    which later batches read again; one task per core keeps them few.
    """
    with one_task_per_core(log.sparkSession):
        return start_batches(log, realtime_batch(stores, enforce_blacklist, threshold), checkpoint, trigger,
                      "ads_realtime_app")


# ----------------------------------------------------------------- replays of a finished log


def replay(spark: SparkSession, source: str, purpose: str, start, *, max_files_per_trigger: int | None = None,
           **kwargs) -> AdStores:
    """Run one job over the whole log below ``source`` and wait for it.

    Stores and checkpoint go to a fresh folder below the shared folder
    named by ``spark.checkpoint.dir``.
    """
    root = new_run_dir(spark, purpose)
    stores = AdStores(spark, f"{root}/stores")
    query = start(log_stream(spark, source, max_files_per_trigger), stores, f"{root}/checkpoint",
                  trigger=AVAILABLE_NOW, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {purpose} failed: {query.exception()}")
    return stores


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _state(spark: SparkSession, store, schema: str) -> DataFrame:
    state = store.read()
    return _empty(spark, schema) if state is None else state


CLICKS_DDL = "log_seq bigint, arrival_time timestamp, ts timestamp, area string, city string, uid bigint, ad_id bigint"
DAILY_DDL = "date date, area string, city string, ad_id bigint, clicks bigint"


def ads_log_ingest_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_ingest", start_ingest)
    return _state(spark, stores.clicks, CLICKS_DDL)


def ads_user_counts_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_user_counts", start_user_counts)
    return _state(spark, stores.user_totals, "uid bigint, date date, ad_id bigint, clicks bigint")


def ads_blacklist_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_blacklist", start_blacklist)
    return _state(spark, stores.blacklist, "uid bigint")


def ads_area_city_daily_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_area_city_daily", start_area_city_daily)
    return _state(spark, stores.daily_totals, DAILY_DDL)


def ads_area_daily_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_area_daily", start_area_city_daily)
    return _state(spark, stores.area_daily, "date date, area string, ad_id bigint, clicks bigint")


def ads_area_top3_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_area_top3", start_area_city_daily)
    return _state(spark, stores.top3, "date date, area string, ads_json string")


def ads_last_hour_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_last_hour", start_last_hour)
    return _state(spark, stores.last_hour, "ad_id bigint, minutes_json string")


def ads_minute_counts_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_minute_counts", start_minute_counts)
    return _state(spark, stores.minutes, "ad_id bigint, minute timestamp, clicks bigint")


def ads_sliding_hour_stream(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_sliding_hour", start_sliding_hour)
    state = steps.sliding_state(stores)
    return _empty(spark, "window_start timestamp, window_end timestamp, ad_id bigint, clicks bigint") if state is None else state


def ads_realtime_app(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_realtime_app", start_realtime_app)
    return _state(spark, stores.daily, DAILY_DDL)


def ads_realtime_app_enforced(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_realtime_app_enforced", start_realtime_app, enforce_blacklist=True)
    return _state(spark, stores.daily, DAILY_DDL)


def area_city_ad_counts_watermarked(spark: SparkSession, source: str) -> DataFrame:
    stores = replay(spark, source, "ads_area_city_watermarked", start_area_city_watermarked)
    return _state(spark, stores.watermarked, DAILY_DDL)
