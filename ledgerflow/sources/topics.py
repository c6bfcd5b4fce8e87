"""Message topics as streams: the request topic in, transfer/account/error topics out.

With a broker, pass ``kafka`` options (``kafka.bootstrap.servers`` etc.); the Kafka connector
must then be on the classpath. Without one, the same functions read and write a folder of
Parquet messages with the same columns, which is how stored feeds are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas


def unique_position(offset: str, partition: str) -> Column:
    """One number for a message's partition and offset; it rises with the offset."""
    return F.shiftleft(F.col(offset).cast("long"), 16) + F.col(partition)


def read_request_topic(spark: SparkSession, topic: str = "transfer_requests", kafka: dict | None = None,
                       path: str | None = None, starting_offsets: str = "latest") -> DataFrame:
    """The request topic as a stream with the stored message columns. A broker numbers each partition on its
    own, so ``log_pos`` puts the offset first and the partition last (up to 65,536 partitions), which no two
    messages share. The message key is carried but never used to decode the transfer."""
    if kafka:
        raw = (spark.readStream.format("kafka").options(**kafka).option("subscribe", topic)
               .option("startingOffsets", starting_offsets).load())
        return raw.select(
            unique_position("offset", "partition").alias("log_pos"), F.col("topic"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    if path is None:
        raise ValueError("give Kafka options or a folder of messages")
    return spark.readStream.schema(schemas.REQUEST_MESSAGES).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(path)


def write_topic(messages: DataFrame, topic: str, checkpoint: str, kafka: dict | None = None,
                path: str | None = None, available_now: bool = False):
    """Publish a stream of ``(key, value)`` messages (at least once to Kafka; exactly once to a
    folder, through the file sink's commit log)."""
    w = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    if kafka:
        return w.format("kafka").options(**kafka).option("topic", topic).start()
    if path is None:
        raise ValueError("give Kafka options or an output folder")
    return w.format("parquet").option("path", path).start()


def with_event_time(df: DataFrame, ts_col: str = "ts_ms", watermark: str | None = None) -> DataFrame:
    """Add ``event_time`` from an epoch-millisecond column. A watermark is declared only when
    asked for: late requests are judged like any other, never dropped."""
    out = df.withColumn("event_time", F.timestamp_millis(F.col(ts_col)))
    return out.withWatermark("event_time", watermark) if watermark else out
