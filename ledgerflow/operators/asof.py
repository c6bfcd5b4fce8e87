"""As-of lookups: what a request saw at its own time.

* ``with_sums_as_of`` -- received and sent totals of a row's account over the ledger rows visible at
  the row's time (ledger ``ts_ms + lag_ms`` strictly before it). Rows and ledger movements are
  unioned and scanned with a running sum per account, so no inequality join is needed and hot
  accounts stay spread over time buckets.
* ``account_totals`` -- the same totals over the whole ledger (a plain aggregate).
* ``rule_intervals`` / ``attach_rule`` -- the rule in force for a pool type at a time. Rules
  become intervals, and one join finds the interval that holds the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, money
from ledgerflow.operators.ordered import DEFAULT_BUCKET_MS, with_running_sums


def ledger_movements(ledger: DataFrame, sides: list[str] = ("inflow", "outflow")) -> DataFrame:
    """One row per account side of each ledger row: (account_id, ts_ms, inflow, outflow). With only one of
    ``sides``, the rows of the other one are left out."""
    amt = money("amount")
    zero = F.lit(0).cast(MONEY)
    moves = {"outflow": F.struct(F.col("from_id").alias("account_id"), zero.alias("inflow"), amt.alias("outflow")),
             "inflow": F.struct(F.col("to_id").alias("account_id"), amt.alias("inflow"), zero.alias("outflow"))}
    return ledger.select(
        F.explode(F.array(*(moves[side] for side in moves if side in sides))).alias("m"), "ts_ms",
    ).select("m.account_id", "ts_ms", "m.inflow", "m.outflow").filter(F.col("account_id").isNotNull())


def account_totals(ledger: DataFrame) -> DataFrame:
    """Exact received and sent totals per account over the whole ledger (decimal)."""
    return (ledger_movements(ledger).groupBy("account_id")
            .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")))


def with_sums_as_of(rows: DataFrame, party: str, ledger: DataFrame, sums: dict[str, str], lag_ms: int = 0,
                    busy: list | None = None) -> DataFrame:
    """Add what the account in column ``party`` had moved at each row's time: ``sums`` maps new decimal columns to
    ``inflow`` or ``outflow``, over ledger rows with ``ts_ms + lag_ms < rows.ts_ms`` (0 when nothing is visible).

    The rows themselves are scanned together with the ledger's movements, so nothing has to be joined back.
    """
    zero = F.lit(0).cast(MONEY)
    seen_at = F.col("ts_ms") + F.lit(lag_ms)
    moves = ledger_movements(ledger, sorted(set(sums.values()))).select(
        F.col("account_id").alias(party), seen_at.alias("ts_ms"), *(F.col(side).alias(f"__{name}") for name, side in sums.items()),
        F.lit(True).alias("__moved"))
    asks = rows.select("*", *(zero.alias(f"__{name}") for name in sums), F.lit(False).alias("__moved"))
    # a movement is never visible at its own instant, so at equal times those who ask come first
    summed = with_running_sums(
        asks.unionByName(moves, allowMissingColumns=True), party, ["ts_ms", "__moved"], {name: F.col(f"__{name}") for name in sums},
        F.floor(F.col("ts_ms") / F.lit(DEFAULT_BUCKET_MS)).cast("long"), busy=busy)
    known = [F.when(F.col(party).isNull(), zero).otherwise(F.col(name)).alias(name) for name in sums]
    return summed.filter(~F.col("__moved")).select(*rows.columns, *known)


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Each rule with the interval ``[valid_from_ms, valid_to_ms)`` during which it applied.

    Per pool type, rules are ordered by ``(ts_ms, rule_seq)``; a rule lasts until the next
    one's time (open-ended for the last). A rule followed by one with the same time never
    applies (empty interval).
    """
    w = Window.partitionBy("pool_type").orderBy("ts_ms", "rule_seq")
    return rules.select(
        "rule_seq", "pool_type", "min_balance",
        F.col("ts_ms").alias("valid_from_ms"),
        F.lead("ts_ms").over(w).alias("valid_to_ms"),
    )


def attach_rule(requests: DataFrame, rules: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
    """Add ``rule_seq`` and ``min_balance`` of the rule in force for the row's pool type at
    ``ts_col``: identical pool type, rule time at or before it, greatest ``(ts_ms, rule_seq)``.
    Both are null when there is none. The join has no hint: Spark broadcasts the rule log if it
    measures it as small."""
    iv = rule_intervals(rules).filter(
        F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") > F.col("valid_from_ms")))
    iv = iv.select(F.col("pool_type").alias("__rt"), "rule_seq", "min_balance", "valid_from_ms", "valid_to_ms")
    t = F.col(ts_col)
    cond = ((F.col("pool_type") == F.col("__rt")) & (F.col("valid_from_ms") <= t)
            & (F.col("valid_to_ms").isNull() | (t < F.col("valid_to_ms"))))
    return requests.join(iv, cond, "left").drop("__rt", "valid_from_ms", "valid_to_ms")
