"""The minimum-balance rule log: rules in force now, validity intervals, and the rule each
request saw at its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.asof import attach_rule, rule_intervals
from ledgerflow.plans.requests import ok_requests
from ledgerflow.sources import tables


def rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.balance_rules(spark, base_dir)


def latest_rules_from(log: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("min_balance", "ts_ms", "rule_seq"), F.struct("ts_ms", "rule_seq"))
    return log.groupBy("pool_type").agg(best.alias("r")).select(
        "pool_type", "r.min_balance", "r.ts_ms", "r.rule_seq")


def latest_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule now in force per pool type (last by time, then by sequence)."""
    return latest_rules_from(rules(spark, base_dir))


def rule_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule with the interval during which it applied."""
    return rule_intervals(rules(spark, base_dir))


def attach_rule_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minimum balance in force for each request's pool type at the request's time."""
    req = ok_requests(spark, base_dir).select("log_pos", "pool_type", "ts_ms")
    return attach_rule(req, rules(spark, base_dir)).select("log_pos", "pool_type", "rule_seq", "min_balance")


# --- expected rows, as DuckDB SQL over the stored tables (each table a view of its name) ---
# Money is summed as DECIMAL(38,8) after its shortest text form, as the jobs do.

LATEST_RULES_SQL = r"""
SELECT pool_type, arg_max(min_balance, (ts_ms, rule_seq)) AS min_balance,
       arg_max(ts_ms, (ts_ms, rule_seq)) AS ts_ms, arg_max(rule_seq, (ts_ms, rule_seq)) AS rule_seq
FROM balance_rules GROUP BY pool_type
"""

RULE_VALIDITY_INTERVALS_SQL = r"""
SELECT rule_seq, pool_type, min_balance, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER (PARTITION BY pool_type ORDER BY ts_ms, rule_seq) AS valid_to_ms
FROM balance_rules
"""
