"""Blacklist enforcement with each user's counters in the stream's own state.

The real-time application keeps fraud counters and blacklist in stores and
reads them back in every batch. Here one stateful operator holds them per user,
so a batch is judged while it is read: clicks of users listed by earlier
batches are dropped, the others are counted, and users above the threshold are
listed from the next batch on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date as date_type
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from clickmart.functions import utc_day
from clickmart.operators import ads
from clickmart.streaming import batches as steps
from clickmart.streaming.jobs import FIVE_SECONDS, start_batches
from clickmart.streaming.stores import AdStores

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

JUDGED = "uid bigint, date date, area string, city string, ad_id bigint, clicks bigint, listed boolean"


class UserJudge(StatefulProcessor):
    """One user's clicks per day and ad, and whether the user is listed.

    When a user's clicks reach a later day, counters more than ``keep_days``
    older go, so a user's state doesn't grow with time; the listing stays.
    """

    def __init__(self, threshold: int, keep_days: int):
        self.threshold, self.keep_days = threshold, keep_days

    def init(self, handle) -> None:
        self.counts = handle.getMapState("counts", "date date, ad_id bigint", "clicks bigint")
        self.user = handle.getValueState("user", "listed boolean, latest date")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        listed, latest = self.user.get() or (False, None)
        if listed:
            return
        found = Counter((r.date, r.area, r.city, r.ad_id) for r in rows)
        added: Counter = Counter()
        for (date, _, _, ad_id), clicks in found.items():
            added[date, ad_id] += clicks
        for counter, clicks in added.items():
            known = self.counts.getValue(counter)
            total = clicks + (known[0] if known else 0)
            self.counts.updateValue(counter, (total,))
            listed |= total > self.threshold
        newest = max(date for date, _ in added)
        if latest is None or newest > latest:
            if latest is not None:
                self.forget(newest - timedelta(days=self.keep_days))
            latest = newest
        self.user.update((listed, latest))
        for (date, area, city, ad_id), clicks in found.items():
            yield Row(uid=key[0], date=date, area=area, city=city, ad_id=ad_id, clicks=clicks, listed=listed)

    def forget(self, before: date_type) -> None:
        for counter in [counter for counter in self.counts.keys() if counter[0] < before]:
            self.counts.removeKey(counter)

    def close(self) -> None:
        pass


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which this operator needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_judged_totals(log: DataFrame, stores: AdStores, checkpoint: str,
                        threshold: int = ads.DEFAULT_BLACKLIST_THRESHOLD, keep_days: int = 7,
                        trigger: dict = FIVE_SECONDS) -> StreamingQuery:
    """Daily (area, city, ad) totals without listed users, and the blacklist itself.

    Results equal those of the enforcing real-time application, but a batch
    reads no store. A click more than ``keep_days`` older than its user's latest
    day may start a new fraud counter; the totals have no such limit.
    """
    clicks = ads.parse_ad_log(log).select("uid", utc_day(F.col("ts")).alias("date"), "area", "city", "ad_id")
    judged = clicks.groupBy("uid").transformWithState(UserJudge(threshold, keep_days), JUDGED, "Update", "None")

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = steps.hold(batch)
        totals = kept.groupBy("date", "area", "city", "ad_id").agg(F.sum("clicks").cast("bigint").alias("clicks"))
        stores.daily.write(totals, batch_id)
        stores.blacklist.write(kept.where("listed").select("uid").distinct(), batch_id)

    with rocksdb_state(log.sparkSession):
        return start_batches(judged, run, checkpoint, trigger, "ads_judged_totals", "update")
