"""Users judged in stream state, against the enforcing application and store layouts."""

import datetime as dt
import os
import tempfile

import pytest

from clickmart.schemas import ADS_LOG
from clickmart.sinks.keyed import IncrementStore, ReplacedResult
from clickmart.streaming import jobs, judging
from clickmart.streaming.stores import AdStores
from tests.test_streaming import _log, rows, run, write_log_files


@pytest.mark.parametrize("parts", [1, 3, 5])
def test_judged_totals_equal_enforced_application(spark, odd_dir, parts):
    root = tempfile.mkdtemp(prefix="judged-")
    feed = os.path.join(root, "feed")
    write_log_files(odd_dir, feed, parts=parts, last=max(1, parts // 2))
    run(spark, feed, judging.start_judged_totals, root, threshold=2)
    write_log_files(odd_dir, feed, parts=parts, first=max(1, parts // 2))
    judged = run(spark, feed, judging.start_judged_totals, root, threshold=2)
    stores = AdStores(spark, os.path.join(root, "enforced"), compact_every=0)
    step = jobs.realtime_batch(stores, enforce_blacklist=True, threshold=2)
    for k, name in enumerate(sorted(os.listdir(os.path.join(feed, "ads_log.parquet")))):
        step(spark.read.schema(ADS_LOG).parquet(os.path.join(feed, "ads_log.parquet", name)), k)
    assert rows(judged.daily.read()) == rows(stores.daily.read()) != []
    assert rows(judged.blacklist.read()) == rows(stores.blacklist.read())
    if parts == 1:
        assert rows(judged.blacklist.read()) != []


def test_reads_name_only_folders_after_the_last_snapshot(spark):
    store = IncrementStore(spark, tempfile.mkdtemp(prefix="spans-"), ["ad_id"], ["clicks"], compact_every=2)
    for batch in range(8):
        store.write(spark.createDataFrame([(1, 1), (batch, 1)], "ad_id long, clicks long"), batch)
        read = store.read()
        assert {r.ad_id: r.clicks for r in read.collect()}[1] == batch + 1 + (batch >= 1)
        batches = {f.split("batch_id=")[1].split("/")[0] for f in read.inputFiles() if "batch_id=" in f}
        assert batches <= {str(batch), str(batch - 1)}
    again = IncrementStore(spark, store.path, ["ad_id"], ["clicks"], compact_every=2)
    assert rows(again.read()) == rows(store.read()) and rows(again.read(upto=3)) == [(0, 1), (1, 5), (2, 1), (3, 1)]


def test_replaced_result_keeps_two_versions(spark):
    store = ReplacedResult(spark, tempfile.mkdtemp(prefix="latest-"), ["ad_id"])
    for batch in range(5):
        store.write(spark.createDataFrame([(batch,)], "ad_id long"), batch)
        assert rows(store.read()) == [(batch,)]
    assert len(spark.read.parquet(store.delta_path).collect()) == 2


def test_click_thirty_days_late_counts_and_reads_its_day_only(spark):
    stores = AdStores(spark, tempfile.mkdtemp(prefix="late-"), compact_every=2)
    step = jobs.realtime_batch(stores)
    old, new = 1795341600000, 1795341600000 + 30 * 86_400_000  # 2026-11-22 and 30 days later, 10:00 UTC
    # Made-up click messages; the last batch brings one more click on the first day.
    for batch, ts in enumerate([old, new, new, new, old]):
        step(_log(spark, [f"{ts} X A {batch} 5"], batch), batch)
    first, last = dt.date(2026, 11, 22), dt.date(2026, 12, 22)
    assert rows(stores.daily.read()) == [(first, "X", "A", 5, 2), (last, "X", "A", 5, 3)]
    assert dict(rows(stores.top3.read().select("date", "ads_json"))) == {first: '{"5":2}', last: '{"5":3}'}
    days = {f.split("/date=")[1].split("/")[0] for f in stores.daily.read(only=[first]).inputFiles()}
    plan = stores.daily.read(only=[first])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and str(first) in days
