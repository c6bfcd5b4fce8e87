"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables with its declared schema (never inferred)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's parallelism when it yields fewer partitions than that.

    A stored table written as one file with one row group is read by a single task; decoding
    the request topic is expensive per message, so such a scan is redistributed round-robin
    first. A large table already has many splits and is left as it is (no extra shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def request_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "request_messages"))


def gateway_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic of senders that never pause; same message format as the request topic."""
    return spread(read_table(spark, base_dir, "gateway_messages"))


def ingress_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingress_requests")


def account_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_cdc")


def transfer_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transfer_ledger")


def balance_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "balance_rules")
