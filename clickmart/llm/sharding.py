"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When a
shard is appended, about one row in (shards + 1) moves, and all of them move
into the new shard, so the other shards' files only lose rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.common import free_name, written


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards (0 to ``shards`` - 1) of 64-bit keys, all keys jumping side by side."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        stride = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((shard[moving] + 1) * stride).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def assign(codes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(codes.to_numpy(), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str, slot: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    Every task numbers the rows it holds, and a small table of counts per
    task and shard shifts them, so no shard is ever gathered in one task. The
    rows are written once, which fixes what each task holds. Shards must not
    be null. An empty table stays empty.
    """
    task, offset = free_name(rows, "task"), free_name(rows, "offset")
    layout = rows.withColumn(task, F.spark_partition_id()).withColumn(slot, F.lit(0).cast("long"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, int] = {}
        for batch in batches:
            batch[slot] = batch.groupby(shard).cumcount() + batch[shard].map(seen).fillna(0).astype("int64")
            for value, count in batch[shard].value_counts().items():
                seen[value] = seen.get(value, 0) + int(count)
            yield batch

    numbered = written(layout.mapInPandas(number, layout.schema), "shard-slots")
    earlier = Window.partitionBy(shard).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(shard, task).count().select(
        shard, task, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(offset))
    return (numbered.join(offsets, [shard, task])
            .withColumn(slot, F.col(slot) + F.col(offset))
            .select(*rows.columns, slot))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """One row per document: key, size, text checksum, shard, slot and next shard.

    ``size`` is the text's UTF-8 bytes plus 1. ``grown_shard`` is the shard
    with one more shard: the same as before, or the new one. A null text
    counts as an empty one, null keys share a shard, repeated rows each get a
    slot of their own, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "slot")
