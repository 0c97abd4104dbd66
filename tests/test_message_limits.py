"""Messages at the limits of the parser, and stores cut short while compacting."""

import tempfile

from clickmart.operators import ads
from clickmart.sinks.keyed import SNAPSHOT
from clickmart.streaming import jobs
from clickmart.streaming.stores import AdStores

# Made-up messages for the test.
MESSAGES = {
    "1795000000000 East Alba 54 46": True,
    "1795000000000 East Alba 54 46\n": False,
    "-9223372036854775808 East Alba 54 46": True,
    "9223372036854775807 East Alba 54 46": True,
}


def log_of(spark, messages):
    rows = [(k, None, text) for k, text in enumerate(messages)]
    return spark.createDataFrame(rows, "log_seq long, arrival_time timestamp, value string")


def test_extreme_messages_are_judged_without_failing(spark):
    rows = ads.with_parse(log_of(spark, MESSAGES)).select("value", "valid").collect()
    assert {row.value: row.valid for row in rows} == MESSAGES


def test_log_folder_reads_alike_by_uri(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="log-")
    spark.read.parquet(f"{sf0001}/ads_log.parquet").limit(50).write.parquet(f"{folder}/ads_log.parquet")
    for source in (folder, f"file://{folder}"):
        query = (jobs.log_stream(spark, source).writeStream.format("memory").queryName("seen")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("seen").count() == 50


def test_unfinished_snapshot_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="cut-short-")
    counts = spark.createDataFrame([(3, "2026-11-22", 1, 5), (3, "2026-11-23", 1, 7)],
                                   "uid long, date string, ad_id long, clicks long")
    store = AdStores(spark, root, compact_every=0).user_counts
    store.write(counts, 0)
    # A write cut short leaves one of the two days, and no mark.
    store._write_partition(counts.limit(1), store.snapshot_path, {SNAPSHOT: 0})
    assert AdStores(spark, root, compact_every=0).user_counts.read().count() == 2
