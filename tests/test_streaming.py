"""Streaming jobs replayed over the ad-click log in several micro-batches.

Each replay must leave its stores equal to the batch reports over the whole
log, however the log is cut, when stopped and restarted from the
checkpoint, and when a batch is run a second time.
"""

import datetime as dt
import glob
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clickmart.operators import ads
from clickmart.schemas import ADS_LOG
from clickmart.streaming import jobs
from clickmart.streaming.stores import AdStores

UTC = dt.timezone.utc


def write_log_files(source: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write the log in arrival order as ``parts`` files, oldest file first."""
    table = pq.read_table(os.path.join(source, "ads_log.parquet"))
    table = table.sort_by([("arrival_time", "ascending"), ("log_seq", "ascending")])
    size = math.ceil(table.num_rows / parts)
    target = os.path.join(folder, "ads_log.parquet")
    os.makedirs(target, exist_ok=True)
    for i in range(first, parts if last is None else last):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def rows(df):
    # A store that has received no rows reads as None.
    return [] if df is None else sorted(tuple(r) for r in df.collect())


def run(spark, folder, start, root, **kwargs):
    stores = AdStores(spark, os.path.join(root, "stores"), compact_every=2)
    query = start(jobs.log_stream(spark, folder, 1), stores, os.path.join(root, "checkpoint"),
                  trigger=jobs.AVAILABLE_NOW, **kwargs)
    query.awaitTermination()
    assert query.exception() is None
    return stores


@pytest.fixture(scope="module")
def batch_truth(spark, sf0001):
    log = spark.read.schema(ADS_LOG).parquet(os.path.join(sf0001, "ads_log.parquet"))
    clicks = ads.parse_ad_log(log)
    daily = ads.area_city_ad_daily_counts(clicks)
    return {
        "clicks": rows(clicks),
        "rejects": rows(ads.ad_log_rejects(log)),
        "user_counts": rows(ads.user_ad_daily_counts(clicks)),
        "blacklist_2": rows(ads.blacklist_users(clicks, 2)),
        "daily": rows(daily),
        "area_daily": rows(ads.area_ad_daily_counts(daily)),
        "top3": rows(ads.top_ads_per_area(ads.area_ad_daily_counts(daily), 3)),
        "last_hour": rows(ads.last_hour_ad_clicks(clicks)),
        "minutes": rows(ads.ad_minute_counts(clicks)),
        "sliding": rows(ads.sliding_hour_ad_clicks(clicks)),
    }


def test_realtime_app_replay_with_restart(spark, sf0001, batch_truth):
    root = tempfile.mkdtemp(prefix="app-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=5, last=2)
    run(spark, feed, jobs.start_realtime_app, root, threshold=2)
    write_log_files(sf0001, feed, parts=5, first=2)
    stores = run(spark, feed, jobs.start_realtime_app, root, threshold=2)
    assert rows(stores.clicks.read()) == batch_truth["clicks"]
    assert rows(stores.rejects.read()) == batch_truth["rejects"]
    assert rows(stores.user_counts.read()) == batch_truth["user_counts"]
    assert rows(stores.blacklist.read()) == batch_truth["blacklist_2"]
    assert rows(stores.daily.read()) == batch_truth["daily"]
    assert rows(stores.top3.read()) == batch_truth["top3"]
    assert rows(stores.last_hour.read()) == batch_truth["last_hour"]


def test_running_aggregate_streams(spark, sf0001, batch_truth):
    root = tempfile.mkdtemp(prefix="agg-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=4)
    stores = run(spark, feed, jobs.start_area_city_daily, os.path.join(root, "daily"))
    assert rows(stores.daily_totals.read()) == batch_truth["daily"]
    assert rows(stores.area_daily.read()) == batch_truth["area_daily"]
    assert rows(stores.top3.read()) == batch_truth["top3"]
    stores = run(spark, feed, jobs.start_minute_counts, os.path.join(root, "minutes"))
    assert rows(stores.minutes.read()) == batch_truth["minutes"]


def test_sliding_and_last_hour_streams(spark, sf0001, batch_truth):
    from clickmart.streaming import batches

    root = tempfile.mkdtemp(prefix="slide-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=3)
    stores = run(spark, feed, jobs.start_sliding_hour, os.path.join(root, "sliding"))
    assert rows(batches.sliding_state(stores)) == batch_truth["sliding"]
    stores = run(spark, feed, jobs.start_last_hour, os.path.join(root, "hour"))
    assert rows(stores.last_hour.read()) == batch_truth["last_hour"]


def test_blacklist_and_ingest_streams(spark, sf0001, batch_truth):
    root = tempfile.mkdtemp(prefix="bl-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=3, last=1)
    run(spark, feed, jobs.start_blacklist, os.path.join(root, "bl"), threshold=2)
    write_log_files(sf0001, feed, parts=3, first=1)
    stores = run(spark, feed, jobs.start_blacklist, os.path.join(root, "bl"), threshold=2)
    assert rows(stores.blacklist.read()) == batch_truth["blacklist_2"]
    assert rows(stores.user_totals.read()) == batch_truth["user_counts"]
    stores = run(spark, feed, jobs.start_user_counts, os.path.join(root, "counts"))
    assert rows(stores.user_totals.read()) == batch_truth["user_counts"]
    stores = run(spark, feed, jobs.start_ingest, os.path.join(root, "ingest"))
    assert rows(stores.clicks.read()) == batch_truth["clicks"]


def test_realtime_app_replay_on_odd_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="odd-")
    feed = os.path.join(root, "feed")
    write_log_files(odd_dir, feed, parts=4)
    stores = run(spark, feed, jobs.start_realtime_app, root)
    log = spark.read.schema(ADS_LOG).parquet(os.path.join(odd_dir, "ads_log.parquet"))
    clicks = ads.parse_ad_log(log)
    daily = ads.area_city_ad_daily_counts(clicks)
    assert rows(stores.daily.read()) == rows(daily)
    assert rows(stores.blacklist.read()) == rows(ads.blacklist_users(clicks))
    assert rows(stores.top3.read()) == rows(ads.top_ads_per_area(ads.area_ad_daily_counts(daily)))
    assert rows(stores.last_hour.read()) == rows(ads.last_hour_ad_clicks(clicks))
    assert rows(stores.rejects.read()) == rows(ads.ad_log_rejects(log))


def test_rerun_batch_adds_nothing(spark, sf0001, batch_truth):
    root = tempfile.mkdtemp(prefix="rerun-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=3)
    files = sorted(os.listdir(os.path.join(feed, "ads_log.parquet")))
    stores = AdStores(spark, os.path.join(root, "stores"), compact_every=0)
    step = jobs.realtime_batch(stores, threshold=2)
    read = lambda name: spark.read.schema(ADS_LOG).parquet(os.path.join(feed, "ads_log.parquet", name))
    step(read(files[0]), 0)
    step(read(files[1]), 1)
    step(read(files[1]), 1)
    step(read(files[2]), 2)
    step(read(files[2]), 2)
    assert rows(stores.user_counts.read()) == batch_truth["user_counts"]
    assert rows(stores.daily.read()) == batch_truth["daily"]
    assert rows(stores.clicks.read()) == batch_truth["clicks"]


def _log(spark, values, start):
    data = [(start * 100 + i, dt.datetime(2026, 11, 22, 10, 0, i, tzinfo=UTC), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, ADS_LOG)


@pytest.mark.parametrize("enforce,total", [(True, 4), (False, 6)])
def test_enforced_blacklist_drops_later_batches(spark, enforce, total):
    stores = AdStores(spark, tempfile.mkdtemp(prefix="enforce-"), compact_every=0)
    step = jobs.realtime_batch(stores, enforce_blacklist=enforce, threshold=2)
    ts = 1795341600000  # 2026-11-22 10:00 UTC
    # Made-up click messages: user 1 clicks ad 5 three times, then twice more.
    step(_log(spark, [f"{ts} X A 1 5"] * 3, 0), 0)
    step(_log(spark, [f"{ts} X A 1 5"] * 2 + [f"{ts} X A 2 5"], 1), 1)
    daily = stores.daily.read().collect()
    assert [(r.ad_id, r.clicks) for r in daily] == [(5, total)]
    assert [r.uid for r in stores.blacklist.read().collect()] == [1]


def test_counter_reads_prune_to_the_batch_days(spark):
    stores = AdStores(spark, tempfile.mkdtemp(prefix="prune-"), compact_every=2)
    step = jobs.realtime_batch(stores, threshold=2)
    day1, day2 = 1795341600000, 1795341600000 + 86_400_000  # 2026-11-22 and 11-23, 10:00 UTC
    # Made-up click messages on two event days.
    step(_log(spark, [f"{day1} X A 1 5"] * 2, 0), 0)
    step(_log(spark, [f"{day2} X A 1 5"] * 2, 1), 1)
    step(_log(spark, [f"{day2} X A 2 5"], 2), 2)
    keys = spark.createDataFrame([(1, dt.date(2026, 11, 23), 5)], "uid long, date date, ad_id long")
    state = stores.user_counts.state_for(keys)
    assert [(r.uid, r.date, r.clicks) for r in state.collect()] == [(1, dt.date(2026, 11, 23), 2)]
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert rows(stores.blacklist.read()) == []


@pytest.fixture()
def many_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    wanted = spark.conf.get(key)
    spark.conf.set(key, "50")
    yield
    assert spark.conf.get(key) == "50"
    spark.conf.set(key, wanted)


def test_watermarked_totals_keep_one_state_partition_per_core(spark, sf0001, many_partitions):
    root = tempfile.mkdtemp(prefix="state-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=2)
    stores = AdStores(spark, os.path.join(root, "stores"))
    query = jobs.start_area_city_watermarked(jobs.log_stream(spark, feed, 1), stores,
                                             os.path.join(root, "checkpoint"), trigger=jobs.AVAILABLE_NOW)
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numShufflePartitions"] == spark.sparkContext.defaultParallelism < 50


def test_realtime_app_writes_at_most_one_file_per_core_and_day(spark, sf0001, many_partitions):
    root = tempfile.mkdtemp(prefix="files-")
    feed = os.path.join(root, "feed")
    write_log_files(sf0001, feed, parts=1)
    stores = run(spark, feed, jobs.start_realtime_app, root, enforce_blacklist=True)
    days = glob.glob(os.path.join(stores.user_counts.delta_path, "span=*", "batch_id=*", "date=*"))
    files = [len(glob.glob(os.path.join(day, "*.parquet"))) for day in days]
    assert 0 < max(files) <= spark.sparkContext.defaultParallelism
