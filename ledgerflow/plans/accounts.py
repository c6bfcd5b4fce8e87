"""The account table kept from the account change feed.

Each change event carries the new row (``after``), the old one (often missing) and its commit
position ``source.lsn``. The account table is the latest version per id by commit position,
whatever the arrival order; deletes carry no new row and never remove an account. Repeated
deliveries share position and content, so they collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources import tables

DEFAULT_AS_OF_MS = 1_771_200_000_000  # 2026-02-16T00:00:00Z


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.account_cdc(spark, base_dir)


def read_account_changes_from(cdc: DataFrame) -> DataFrame:
    """Flatten change envelopes into typed change rows."""
    return cdc.select(
        "cdc_offset", "op",
        F.coalesce(F.col("after.id"), F.col("before.id")).alias("id"),
        F.col("after.poolid").alias("pool_id"),
        F.col("before.poolid").alias("before_pool_id"),
        F.col("source.lsn").alias("lsn"),
        F.col("source.ts_ms").alias("commit_ms"),
        F.col("ts_ms").alias("processed_ms"),
        F.coalesce(F.col("source.snapshot") == "true", F.lit(False)).alias("snapshot"),
    )


def read_account_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_account_changes_from(changes(spark, base_dir))


def extract_after_image_from(cdc: DataFrame) -> DataFrame:
    has_after = F.col("after").isNotNull()
    return cdc.select(
        "cdc_offset", F.col("after.id").alias("id"), F.col("after.poolid").alias("poolid"),
        F.when(~has_after, F.lit(schemas.NO_AFTER_IMAGE)).alias("reason"))


def extract_after_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new account row of each change; envelopes without one are marked NO_AFTER_IMAGE."""
    return extract_after_image_from(changes(spark, base_dir))


def project_accounts_from(cdc: DataFrame) -> DataFrame:
    return cdc.filter(F.col("after").isNotNull()).select(
        "cdc_offset", F.col("after.id").alias("id"), F.col("after.poolid").alias("pool_id"),
        F.col("ts_ms"), F.col("source.lsn").alias("seq"))


def project_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """After-images as account records, stamped with the connector's processing time."""
    return project_accounts_from(changes(spark, base_dir))


def versions_from(cdc: DataFrame) -> DataFrame:
    """One row per account version: (id, lsn, pool_id, ts_ms = commit time)."""
    return (cdc.filter(F.col("after").isNotNull())
            .select(F.col("after.id").alias("id"), F.col("source.lsn").alias("lsn"),
                    F.col("after.poolid").alias("pool_id"), F.col("source.ts_ms").alias("ts_ms"))
            .dropDuplicates(["id", "lsn"]))


def latest_accounts(versions: DataFrame) -> DataFrame:
    """Latest version per account id, by commit position."""
    best = F.max_by(F.struct("pool_id", "lsn", "ts_ms"), F.col("lsn"))
    return versions.groupBy("id").agg(best.alias("v")).select("id", "v.pool_id", "v.lsn", "v.ts_ms")


def sync_accounts_from(cdc: DataFrame) -> DataFrame:
    return latest_accounts(versions_from(cdc))


def sync_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current account table: one row per account with its latest pool."""
    return sync_accounts_from(changes(spark, base_dir))


def accounts_as_of(spark: SparkSession, base_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The account table as it stood at ``as_of_ms`` (commit time)."""
    v = versions_from(changes(spark, base_dir)).filter(F.col("ts_ms") <= as_of_ms)
    return latest_accounts(v)


def account_pool_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every account version."""
    v = versions_from(changes(spark, base_dir))
    w = Window.partitionBy("id").orderBy("lsn")
    return v.select("id", "lsn", "pool_id", F.col("ts_ms").alias("valid_from_ms"),
                    F.lead("ts_ms").over(w).alias("valid_to_ms"))


def account_pool_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of an account's pool (exact comparison), with old and new pool."""
    v = versions_from(changes(spark, base_dir))
    w = Window.partitionBy("id").orderBy("lsn")
    x = v.select("id", "lsn", F.lag("pool_id").over(w).alias("old_pool_id"),
                 F.col("pool_id").alias("new_pool_id"), F.col("ts_ms").alias("commit_ms"),
                 F.row_number().over(w).alias("n"))
    return (x.filter((F.col("n") > 1) & ~F.col("old_pool_id").eqNullSafe(F.col("new_pool_id")))
            .drop("n"))


def pool_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current number of member accounts of every pool."""
    return (sync_accounts(spark, base_dir).filter(F.col("pool_id").isNotNull())
            .groupBy("pool_id").agg(F.count(F.lit(1)).alias("members")))


def pool_at(versions: DataFrame, probes: DataFrame) -> DataFrame:
    """Pool of ``probes.account_id`` at ``probes.t_ms``: the version with the greatest lsn among
    those committed at or before it. ``probes`` has ``probe_id``, ``account_id``, ``t_ms``.

    Accounts have a handful of versions, so an equi-join on the account followed by a max per
    probe stays linear; a hot account only makes its join partition larger, which adaptive
    skew handling splits.
    """
    v = versions.select(F.col("id").alias("account_id"), F.col("lsn").alias("v_lsn"),
                        F.col("pool_id").alias("v_pool"), F.col("ts_ms").alias("v_ts"))
    j = probes.join(v, "account_id", "left").filter(F.col("v_ts").isNull() | (F.col("v_ts") <= F.col("t_ms")))
    return j.groupBy("probe_id").agg(F.max_by("v_pool", "v_lsn").alias("pool_id"))


def encode_account_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account change as a JSON account message keyed by account id, stamped with the
    connector's processing time."""
    from ledgerflow.sources.sinks import account_json, utf8
    p = project_accounts(spark, base_dir)
    return p.select("cdc_offset", utf8("id").alias("key"), account_json().alias("value"))


# --- expected rows, as DuckDB SQL over the stored tables (each table a view of its name) ---
# Money is summed as DECIMAL(38,8) after its shortest text form, as the jobs do.

READ_ACCOUNT_CHANGES_SQL = r"""
SELECT cdc_offset, op, coalesce(after.id, before.id) AS id, after.poolid AS pool_id,
       before.poolid AS before_pool_id, source.lsn AS lsn, source.ts_ms AS commit_ms,
       ts_ms AS processed_ms, coalesce(source.snapshot = 'true', false) AS snapshot
FROM account_cdc
"""

EXTRACT_AFTER_IMAGE_SQL = r"""
SELECT cdc_offset, after.id AS id, after.poolid AS poolid,
       CASE WHEN after IS NULL THEN 'NO_AFTER_IMAGE' END AS reason
FROM account_cdc
"""

PROJECT_ACCOUNTS_SQL = r"""
SELECT cdc_offset, after.id AS id, after.poolid AS pool_id, ts_ms, source.lsn AS seq
FROM account_cdc WHERE after IS NOT NULL
"""

SYNC_ACCOUNTS_SQL = r"""
SELECT id, arg_max(pool_id, lsn) AS pool_id, MAX(lsn) AS lsn, arg_max(ts_ms, lsn) AS ts_ms FROM (
  SELECT after.id AS id, after.poolid AS pool_id, source.lsn AS lsn, source.ts_ms AS ts_ms
  FROM account_cdc WHERE after IS NOT NULL) GROUP BY id
"""

ACCOUNTS_AS_OF_SQL = r"""
SELECT id, arg_max(pool_id, lsn) AS pool_id, MAX(lsn) AS lsn, arg_max(ts_ms, lsn) AS ts_ms FROM (
  SELECT after.id AS id, after.poolid AS pool_id, source.lsn AS lsn, source.ts_ms AS ts_ms
  FROM account_cdc WHERE after IS NOT NULL AND source.ts_ms <= 1771200000000) GROUP BY id
"""

ACCOUNT_POOL_HISTORY_SQL = r"""
WITH v AS (SELECT DISTINCT after.id AS id, source.lsn AS lsn, after.poolid AS pool_id, source.ts_ms AS ts_ms
           FROM account_cdc WHERE after IS NOT NULL)
SELECT id, lsn, pool_id, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS valid_to_ms FROM v
"""

ACCOUNT_POOL_MOVES_SQL = r"""
WITH v AS (SELECT DISTINCT after.id AS id, source.lsn AS lsn, after.poolid AS pool_id, source.ts_ms AS ts_ms
           FROM account_cdc WHERE after IS NOT NULL),
w AS (SELECT *, lag(pool_id) OVER (PARTITION BY id ORDER BY lsn) AS old_pool_id,
             row_number() OVER (PARTITION BY id ORDER BY lsn) AS n FROM v)
SELECT id, lsn, old_pool_id, pool_id AS new_pool_id, ts_ms AS commit_ms
FROM w WHERE n > 1 AND old_pool_id IS DISTINCT FROM pool_id
"""

POOL_SIZES_SQL = r"""
SELECT pool_id, COUNT(*) AS members FROM (
  SELECT after.id AS id, arg_max(after.poolid, source.lsn) AS pool_id
  FROM account_cdc WHERE after IS NOT NULL GROUP BY 1) WHERE pool_id IS NOT NULL GROUP BY pool_id
"""
