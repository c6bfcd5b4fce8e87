"""Jobs over the request topic: decoding, quarantine reports, replays, lateness, skew,
self-transfer filtering, throttling and each sender's previous request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.text import epoch_ms, utc_day
from ledgerflow.operators.ordered import with_neighbours
from ledgerflow.operators.throttle import throttle
from ledgerflow.session import stage_table
from ledgerflow.sources import messages, tables

TRANSFER_COLS = ["log_pos", "id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms"]


def decode_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request message as a typed transfer row, MALFORMED ones with null values."""
    return messages.decode_transfers(tables.request_messages(spark, base_dir))


def ok_requests(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Requests that decoded cleanly."""
    return messages.ok_transfers(tables.request_messages(spark, base_dir), keep)


def decode_keyed_transfers(spark: SparkSession, base_dir: str, prefix: str = "Hi ") -> DataFrame:
    """Decoded requests together with their message key, prefixed as the keyed consumer does."""
    m = tables.request_messages(spark, base_dir)
    d = messages.decode_messages(m, keep=["msg_key"])
    key_text = F.when(F.col("msg_key").isNotNull(),
                      F.concat(F.lit(prefix), F.col("msg_key").cast("string")))
    return d.select("log_pos", key_text.alias("key_text"), "id", "from_id", "to_id", "pool_id",
                    "pool_type", "amount", "ts_ms", "status")


def malformed_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each quarantined message could not be bound to a transfer."""
    d = messages.decode_messages(tables.request_messages(spark, base_dir), keep=["kafka_ts"])
    return (d.filter(F.col("status") == schemas.MALFORMED)
            .select("log_pos", utc_day(epoch_ms("kafka_ts")).alias("day"),
                    "defect", F.col("defect_field").alias("field")))


def drop_self_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose sender differs from the receiver (exact comparison; a null receiver stays)."""
    return remove_self_transfers(ok_requests(spark, base_dir)).select(*TRANSFER_COLS)


def remove_self_transfers(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("from_id").eqNullSafe(F.col("to_id")))


def hot_sender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact share of request traffic per sender, with its first and last request time."""
    ok = ok_requests(spark, base_dir)
    per = ok.groupBy("from_id").agg(F.count(F.lit(1)).alias("requests"),
                                   F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    total = ok.select(F.count(F.lit(1))).scalar()
    return per.select("from_id", "requests", (F.col("requests") / total).alias("share"),
                      "first_ms", "last_ms")


def request_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer ids delivered more than once, with copies, identity and spread."""
    m = tables.request_messages(spark, base_dir)
    d = messages.decode_messages(m, keep=["kafka_ts", "msg_value"]).filter(F.col("status") == schemas.OK)
    g = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct(F.sha2(F.col("msg_value"), 256)) == 1).alias("identical"),
        F.min("log_pos").alias("first_log_pos"), F.max("log_pos").alias("last_log_pos"),
        (epoch_ms(F.max("kafka_ts")) - epoch_ms(F.min("kafka_ts"))).alias("spread_ms"))
    return g.filter(F.col("copies") >= 2)


def late_requests(spark: SparkSession, base_dir: str, late_ms: int = 60_000) -> DataFrame:
    """Requests that reached the topic at least ``late_ms`` after their own timestamp."""
    d = ok_requests(spark, base_dir, keep=["kafka_ts"]).filter(F.col("ts_ms") > 0)
    delay = epoch_ms("kafka_ts") - F.col("ts_ms")
    return (d.withColumn("delay_ms", delay).filter(F.col("delay_ms") >= late_ms)
            .select("log_pos", "id", "from_id", "ts_ms", "delay_ms"))


def cross_pool_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that appear (as sender or receiver) in two or more pools among the requests."""
    ok = ok_requests(spark, base_dir).filter(F.col("pool_id").isNotNull())
    sides = ok.select(F.explode(F.array("from_id", "to_id")).alias("account_id"), "pool_id")
    pairs = sides.filter(F.col("account_id").isNotNull()).distinct()
    g = pairs.groupBy("account_id").agg(F.sort_array(F.collect_list("pool_id")).alias("pools"))
    return (g.withColumn("n_pools", F.size("pools").cast("long")).filter(F.col("n_pools") >= 2)
            .select("account_id", "n_pools", "pools"))


def throttle_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the throttle judges: clean requests that are not self-transfers (staged once,
    since the ordered scans read it from several branches)."""
    return stage_table(remove_self_transfers(ok_requests(spark, base_dir)), "throttle-input")


def _throttled(rows: DataFrame, window_ms: int) -> DataFrame:
    t = throttle(rows.select("log_pos", "seq", "from_id", "ts_ms"), "from_id", "ts_ms", "seq", window_ms)
    return t.select("log_pos", "from_id", "ts_ms", "passes", "last_pass_ms")


def throttle_requests(spark: SparkSession, base_dir: str, window_ms: int = schemas.THROTTLE_WINDOW_MS) -> DataFrame:
    """Per sender: does each request pass the rate limit, and when was the sender's last pass."""
    return _throttled(throttle_input(spark, base_dir), window_ms)


def throttle_hot_sender(spark: SparkSession, base_dir: str, window_ms: int = schemas.THROTTLE_WINDOW_MS) -> DataFrame:
    """The same limit on the gateway's topic, where some senders never pause for a whole window."""
    rows = remove_self_transfers(messages.ok_transfers(tables.gateway_messages(spark, base_dir)))
    return _throttled(stage_table(rows, "gateway-requests"), window_ms)


def repair_quarantined_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which quarantined messages only had outdated names, extra members or quoted numbers, and the
    transfers they mean."""
    return messages.repair_messages(tables.request_messages(spark, base_dir)).drop("msg_value")


def write_repaired(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Publish repaired messages for the request topic and keep the others in quarantine. Both folders are
    overwritten, so a rerun publishes nothing twice."""
    from ledgerflow.sources.sinks import write_messages
    found = stage_table(messages.repair_messages(tables.request_messages(spark, base_dir)), "repaired")
    paths = {k: f"{out_dir}/{k}" for k in ("requests", "quarantine")}
    write_messages(found.filter("repaired").select(F.lit(None).cast("binary").alias("key"), F.col("msg_value").alias("value")),
                   paths["requests"], mode="overwrite")
    found.filter("not repaired").select("log_pos", "msg_value").write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def previous_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of the same sender's previous request in time order (null for the first)."""
    rows = throttle_input(spark, base_dir).select("log_pos", "seq", "from_id", "id", "ts_ms")
    n = with_neighbours(rows, "from_id", "ts_ms", "seq", ["id"], prev=True, nxt=False)
    return n.select("log_pos", "from_id", "id", F.col("prev_id"))


def approx_heavy_senders(spark: SparkSession, base_dir: str, threshold: float = 0.01,
                         sketch_error: float = 0.0005) -> DataFrame:
    """Senders producing at least ``threshold`` of request traffic, found in one pass with a
    bounded-memory Misra-Gries summary for each partition; the summaries are added up."""
    from ledgerflow.operators.sketches import heavy_hitters
    ok = ok_requests(spark, base_dir).select("from_id")
    return heavy_hitters(ok, "from_id", threshold, sketch_error)


def write_decoded(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Decode the stored topic once and write the typed requests and, separately, the
    quarantine of MALFORMED messages with their defect (overwriting both on a rerun)."""
    d = messages.decode_messages(tables.request_messages(spark, base_dir))
    d.write.mode("overwrite").parquet(f"{out_dir}/all")
    a = spark.read.parquet(f"{out_dir}/all")
    a.filter(F.col("status") == schemas.OK).select(*messages.DECODED_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out_dir}/requests")
    a.filter(F.col("status") == schemas.MALFORMED).select("log_pos", "defect", "defect_field") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {k: f"{out_dir}/{k}" for k in ("requests", "quarantine")}
