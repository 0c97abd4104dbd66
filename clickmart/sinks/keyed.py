"""Keyed stores kept as one Parquet partition per micro-batch.

Each streaming micro-batch writes its rows into the partition
``batch_id=<id>`` with dynamic partition overwrite, so running a batch again
replaces exactly what it wrote before and never adds twice. The store's
current state is computed on read from the partitions:

* ``IncrementStore``: counters; the value is the sum of every batch's delta.
* ``LatestValueStore``: upserts; the value written by the latest batch wins.
* ``MemberSet``: an add-only set of keys.
* ``ReplacedResult``: a result replaced whole on every refresh.

Every ``compact_every`` batches the state up to that batch is written once
as a snapshot, and later reads start from the newest snapshot plus the
batches after it. The batches between two snapshots share a folder, so a read
opens and lists only what was written since, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

SPAN = "span"
BATCH = "batch_id"
SNAPSHOT = "upto"
FOLDERS = (SPAN, BATCH, SNAPSHOT)


class KeyedStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        compact_every: int = 50,
        prune_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.prune_by = prune_by
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = compact_every
        self._snapshots: list[int] | None = None
        self._schema: StructType | None = None

    # -- layout
    @property
    def delta_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshots"

    def span(self, batch_id: int) -> int:
        """Number of the folder that holds a batch; a snapshot is written at a folder's last batch."""
        return (max(batch_id, 1) - 1) // self.compact_every if self.compact_every else 0

    def _write_partition(self, df: DataFrame, path: str, folders: dict[str, int]) -> None:
        if self._schema is None:
            self._schema = df.schema
        for name, value in folders.items():
            df = df.withColumn(name, F.lit(int(value)).cast("bigint"))
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders, *([self.prune_by] if self.prune_by else []))
            .parquet(path)
        )

    def _read_folders(self, path: str, names: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
        """Rows below the named folders of a dataset, with the folders' values as ``columns``."""
        if not names:
            return None
        try:
            # The row schema is known once this store object has written a
            # batch; reading with it skips schema inference on every read.
            reader, paths = self.spark.read.option("basePath", path), [f"{path}/{name}" for name in names]
            if self._schema is None:
                found = reader.parquet(*paths).schema.fields
                self._schema = StructType([f for f in found if f.name not in FOLDERS])
            fields = [f for f in self._schema.fields if f.name != self.prune_by]
            fields += [StructField(column, LongType()) for column in columns]
            fields += [f for f in self._schema.fields if f.name == self.prune_by]
            return reader.schema(StructType(fields)).parquet(*paths)
        except AnalysisException:
            return None

    def _spans(self) -> list[int]:
        """Folders of batches written so far; a store with empty batches only has none."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.delta_path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{SPAN}="))

    def _snapshot_ids(self) -> list[int]:
        # Listed once per store object (one small job after a restart), then
        # kept up to date by compact().
        # Only finished snapshots count: one cut short lacks its mark.
        if self._snapshots is None:
            try:
                marks = self.spark.read.parquet(f"{self.snapshot_path}-finished").distinct().collect()
            except AnalysisException:
                marks = []
            self._snapshots = sorted(int(mark[0]) for mark in marks)
        return self._snapshots

    def _latest_snapshot(self, upto: int | None) -> int | None:
        ids = [i for i in self._snapshot_ids() if upto is None or i <= upto]
        return ids[-1] if ids else None

    def _empty(self) -> DataFrame:
        raise NotImplementedError

    # -- state
    def combine(self, rows: DataFrame) -> DataFrame:
        """Fold stored rows (with ``batch_id``) into the current state."""
        raise NotImplementedError

    def rows(self, upto: int | None = None, after: int | None = None) -> DataFrame | None:
        """Stored delta rows with ``after < batch_id <= upto``."""
        first = 0 if after is None else self.span(after + 1)
        last = None if upto is None else self.span(upto)
        spans = [span for span in self._spans() if first <= span and (last is None or span <= last)]
        deltas = self._read_folders(self.delta_path, [f"{SPAN}={span}/{BATCH}=*" for span in spans], [SPAN, BATCH])
        if deltas is None:
            return None
        if upto is not None:
            deltas = deltas.where(F.col(BATCH) <= F.lit(upto))
        if after is not None:
            deltas = deltas.where(F.col(BATCH) > F.lit(after))
        return deltas

    def read(self, upto: int | None = None, only: list | None = None) -> DataFrame | None:
        """Current state, or the state right after batch ``upto``; None if empty.

        ``only`` restricts the read to these values of the ``prune_by``
        column, which are partition folders, so other values are not read.
        """
        snap_id = self._latest_snapshot(upto)
        parts = []
        if snap_id is not None:
            snap = self._read_folders(self.snapshot_path, [f"{SNAPSHOT}={snap_id}"], [SNAPSHOT])
            if snap is not None:
                if only is not None:
                    snap = snap.where(F.col(self.prune_by).isin(only))
                parts.append(snap.withColumnRenamed(SNAPSHOT, BATCH))
        deltas = self.rows(upto=upto, after=snap_id)
        if deltas is not None and only is not None:
            deltas = deltas.where(F.col(self.prune_by).isin(only))
        if deltas is not None:
            parts.append(deltas.drop(SPAN))
        if not parts:
            return None
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        return self.combine(rows)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch's rows; re-running a batch replaces its rows."""
        self._write_partition(df.select(*self.keys, *self.values), self.delta_path,
                              {SPAN: self.span(batch_id), BATCH: batch_id})
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        state = self.read(upto=batch_id)
        if state is not None:
            self._write_partition(self.snapshot_state(state), self.snapshot_path, {SNAPSHOT: batch_id})
            mark = self.spark.range(batch_id, batch_id + 1, numPartitions=1)
            mark.write.mode("append").parquet(f"{self.snapshot_path}-finished")
            ids = self._snapshot_ids()
            if batch_id not in ids:
                ids.append(batch_id)
                ids.sort()

    def snapshot_state(self, state: DataFrame) -> DataFrame:
        return state.select(*self.keys, *self.values)

    def state_for(self, keys: DataFrame, upto: int | None = None, only: list | None = None) -> DataFrame | None:
        """State restricted to the given key rows (a semi join on the keys).

        With ``prune_by`` set, only the partitions of the values present in
        ``keys`` are read; the distinct values of a batch (its event days)
        are few and are fetched to plan that read, unless ``only`` names them.
        """
        if self.prune_by and only is None:
            only = [r[0] for r in keys.select(self.prune_by).distinct().collect()]
        state = self.read(upto, only)
        if state is None:
            return None
        return state.join(keys.select(*self.keys), self.keys, "left_semi")


class IncrementStore(KeyedStore):
    """Counters: each batch writes deltas, the state is their sum per key."""

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *[F.sum(v).cast("bigint").alias(v) for v in self.values]
        )


class LatestValueStore(KeyedStore):
    """Upserts: the row written by the latest batch wins for each key."""

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), F.col(BATCH)).alias("_v")
        return rows.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values]
        )


class MemberSet(KeyedStore):
    """An add-only set; a batch writes only members not already present."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], compact_every: int = 50):
        super().__init__(spark, path, keys, [], compact_every)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.keys).distinct()

    def add(self, candidates: DataFrame, batch_id: int) -> None:
        """Add members; ones present before this batch are left out."""
        before = self.read(upto=batch_id - 1) if batch_id > 0 else None
        fresh = candidates.select(*self.keys)
        if before is not None:
            fresh = fresh.join(before, self.keys, "left_anti")
        self.write(fresh, batch_id)


class BatchLog(KeyedStore):
    """Rows appended per batch (a table fed by a stream); no key folding."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        super().__init__(spark, path, [], columns, compact_every=0)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.values)


class ReplacedResult(KeyedStore):
    """A result replaced whole on every refresh; reads see the latest one.

    Two folders take turns, so the last result stays readable while the next
    one is written, and older ones are gone.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        super().__init__(spark, path, [], columns, compact_every=0)

    def write(self, df: DataFrame, batch_id: int) -> None:
        numbered = df.select(*self.values, F.lit(int(batch_id)).cast("bigint").alias("refresh"))
        self._write_partition(numbered, self.delta_path, {SPAN: batch_id % 2})

    def read(self, upto: int | None = None) -> DataFrame | None:
        rows = self._read_folders(self.delta_path, [f"{SPAN}={span}" for span in self._spans()], [SPAN])
        if rows is None:
            return None
        last = rows.select(F.max("refresh")).scalar()
        return rows.where(F.col("refresh") == last).select(*self.values)


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))


def key_columns(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]
