"""The ad-click log as a stream.

In production the log is a Kafka topic whose ``value`` is the message text;
a folder of Parquet files with the ``ads_log`` columns is read the same way,
file by file, which is how replays and tests feed the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas


def read_ads_log_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str = "ads_log",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame with ``log_seq, arrival_time, value``.

    With ``kafka_servers`` the topic is read from its latest offsets; the
    partition offset becomes ``log_seq`` only within a partition, so the
    Kafka form keys messages by (partition, offset) packed into one bigint.
    Otherwise ``path`` is a folder of Parquet files in the ``ads_log`` layout.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "latest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias(
                "log_seq"
            ),
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("either path or kafka_servers is required")
    reader = spark.readStream.schema(schemas.ADS_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
