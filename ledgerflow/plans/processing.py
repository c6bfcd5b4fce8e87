"""Transfer processing: decide every request against the throttle, the rules and a ledger.

Stages, in order; a request that fails one reaches no later stage and keeps nulls in the
columns of the stages it never reached:

1. MALFORMED messages            -> QUARANTINED / MALFORMED
2. sender equals receiver        -> DROPPED / SELF_TRANSFER
3. throttle per sender           -> REJECTED / TOO_MANY_REQUESTS
4. no rule for the pool type     -> QUARANTINED / NO_RULE
5. balance gate (balance > min)  -> ACCEPTED, or REJECTED / INSUFFICIENT_BALANCE
6. previous accepted transfer of the sender not yet in the ledger
                                 -> ACCEPTED / TRANSFER_IN_PROGRESS (advisory: still accepted)

The balance is what the lookup sees at the request's time: ledger rows with
``ts_ms + lag_ms < ts_ms``, duplicates counted. In ``cross`` mode it is the receiver's inflow
minus the sender's outflow (the definition the balance lookup uses); ``sender`` mode uses the sender's own
inflow minus outflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import MONEY, money, to_double
from ledgerflow.operators.asof import account_totals, attach_rule, with_sums_as_of
from ledgerflow.operators.ordered import busy_keys, with_neighbours
from ledgerflow.operators.throttle import throttle
from ledgerflow.plans.rules import latest_rules_from
from ledgerflow.session import stage_table
from ledgerflow.sources import messages, sinks, tables

COLUMNS = schemas.DECISION_COLUMNS


def finish(df: DataFrame, status: str, reason: str | None, balance=None, min_balance=None, prev_id=None,
            reason_col=None) -> DataFrame:
    return df.select(
        "log_pos", "id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms",
        (balance if balance is not None else F.lit(None).cast("double")).alias("balance"),
        (min_balance if min_balance is not None else F.lit(None).cast("double")).alias("min_balance"),
        (prev_id if prev_id is not None else F.lit(None).cast("string")).alias("prev_id"),
        F.lit(status).alias("status"),
        (reason_col if reason_col is not None else F.lit(reason).cast("string")).alias("reason"))


def balances_as_of(gate: DataFrame, ledger: DataFrame, lag_ms: int) -> DataFrame:
    """Add decimal ``cross_balance`` and ``sender_balance`` to rows with ``from_id``, ``to_id`` and
    ``ts_ms``, over ledger rows visible at ``ts_ms``. ``gate`` is read twice, so pass a stored table."""
    busy = busy_keys(gate.select("from_id", "to_id").unionByName(ledger.select("from_id", "to_id")), "from_id", "to_id")
    x = with_sums_as_of(gate, "to_id", ledger, {"to_in": "inflow"}, lag_ms, busy)
    x = with_sums_as_of(x, "from_id", ledger, {"from_in": "inflow", "from_out": "outflow"}, lag_ms, busy)
    return x.select(*gate.columns, (F.col("to_in") - F.col("from_out")).alias("cross_balance"),
                    (F.col("from_in") - F.col("from_out")).alias("sender_balance"))


def balances_snapshot(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add decimal ``cross_balance`` and ``sender_balance`` against the whole ledger."""
    # both joins read the same columns, so that one exchange of the sums serves them
    sums = account_totals(ledger)
    f = sums.select(F.col("account_id").alias("from_id"), F.col("inflow").alias("from_in"), F.col("outflow").alias("from_out"))
    t = sums.select(F.col("account_id").alias("to_id"), F.col("inflow").alias("to_in"), F.col("outflow").alias("__to_out"))
    j = rows.join(f, "from_id", "left").join(t, "to_id", "left")
    zero = F.lit(0).cast(MONEY)
    fi, fo, ti = (F.coalesce(F.col(c), zero) for c in ("from_in", "from_out", "to_in"))
    return j.withColumn("cross_balance", ti - fo).withColumn("sender_balance", fi - fo) \
        .drop("from_in", "from_out", "to_in", "__to_out")


def pre_gate(decoded: DataFrame, rules: DataFrame, window_ms: int):
    """Stages 1-4. Returns (finished rows, rows that reach the gate with ``min_balance``); both read the
    throttle's verdicts from one stored table."""
    bad = decoded.filter(F.col("status") == schemas.MALFORMED)
    ok = decoded.filter(F.col("status") == schemas.OK)
    self_t = ok.filter(F.col("from_id") == F.col("to_id"))
    rest = ok.filter(~F.col("from_id").eqNullSafe(F.col("to_id")))
    judged = throttle(rest, "from_id", "ts_ms", "seq", window_ms).drop("last_pass_ms")
    judged = stage_table(attach_rule(judged, rules), "judged")
    slow = judged.filter(~F.col("passes"))
    passed = judged.filter(F.col("passes")).drop("passes")
    no_rule = passed.filter(F.col("rule_seq").isNull())
    gate = passed.filter(F.col("rule_seq").isNotNull())
    done = (finish(bad, schemas.QUARANTINED, schemas.MALFORMED)
            .unionByName(finish(self_t, schemas.DROPPED, schemas.SELF_TRANSFER))
            .unionByName(finish(slow, schemas.REJECTED, schemas.TOO_MANY_REQUESTS))
            .unionByName(finish(no_rule, schemas.QUARANTINED, schemas.NO_RULE)))
    return done, gate


def decide(decoded: DataFrame, rules: DataFrame, ledger: DataFrame, window_ms: int = schemas.THROTTLE_WINDOW_MS,
           lag_ms: int = 0, balance_mode: str = "cross") -> DataFrame:
    """The decision table: one row per decoded message."""
    check_balance_mode(balance_mode)
    done, gate = gated(decoded, rules, ledger, window_ms, lag_ms)
    return done.unionByName(judge_balances(gate, ledger, lag_ms, balance_mode)).select(*COLUMNS)


def check_balance_mode(balance_mode: str) -> None:
    if balance_mode not in ("cross", "sender"):
        raise ValueError("balance_mode must be 'cross' or 'sender'")


def gated(decoded: DataFrame, rules: DataFrame, ledger: DataFrame, window_ms: int,
          lag_ms: int) -> tuple[DataFrame, DataFrame]:
    """Finished rows, and the rows that reach the gate with their rule and both balances (stored)."""
    done, gate = pre_gate(stage_table(decoded, "decoded"), rules, window_ms)
    return done, stage_table(balances_as_of(gate, ledger, lag_ms), "gate-balances")


def judge_balances(gate: DataFrame, ledger: DataFrame, lag_ms: int, balance_mode: str, previous=None) -> DataFrame:
    """Stages 5 and 6 for rows that reach the gate. ``previous`` adds ``prev_id`` to the accepted ones; by
    default it is the sender's accepted transfer before, in time order."""
    g = gate.withColumn("__bal", F.col(f"{balance_mode}_balance"))
    ok_gate = g["__bal"] > F.col("min_balance").cast(MONEY)
    accepted = g.filter(ok_gate)
    acc = previous(accepted) if previous else with_neighbours(accepted, "from_id", "ts_ms", "seq", ["id"], nxt=False,
                                                              busy=busy_keys(accepted, "from_id"))
    first_seen = ledger.groupBy(F.col("id").alias("__lid")).agg(F.min("ts_ms").alias("__lts"))
    acc = acc.join(first_seen, acc["prev_id"] == first_seen["__lid"], "left")
    settled = F.col("prev_id").isNull() | (
        F.col("__lts").isNotNull() & (F.col("__lts") + F.lit(lag_ms) < F.col("ts_ms")))
    balance, least = to_double("__bal"), F.col("min_balance")
    accepted = finish(acc, schemas.ACCEPTED, None, balance, least, F.col("prev_id"),
                       F.when(~settled, F.lit(schemas.TRANSFER_IN_PROGRESS)))
    return finish(g.filter(~ok_gate), schemas.REJECTED, schemas.INSUFFICIENT_BALANCE, balance, least).unionByName(accepted)


def process_transfers(spark: SparkSession, base_dir: str, window_ms: int = schemas.THROTTLE_WINDOW_MS,
                      lag_ms: int = 0, balance_mode: str = "cross") -> DataFrame:
    """Decide every request of the topic against throttle, rules and the stored ledger."""
    decoded = messages.decode_transfers(tables.request_messages(spark, base_dir))
    return decide(decoded, tables.balance_rules(spark, base_dir), tables.transfer_ledger(spark, base_dir),
                  window_ms, lag_ms, balance_mode)


def write_outputs(decisions: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the decision table, then derive every other output from it: transfer messages
    for accepted rows, error lines and the quarantine table. Re-running overwrites the same
    folders, so a restart changes no output."""
    decisions.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    d = decisions.sparkSession.read.parquet(f"{out_dir}/decisions")
    paths = {k: f"{out_dir}/{k}" for k in ("transfers", "errors", "quarantine")}
    sinks.write_messages(transfer_messages(d), paths["transfers"], mode="overwrite")
    sinks.write_lines(error_lines(d), paths["errors"], mode="overwrite")
    d.filter(F.col("status") == schemas.QUARANTINED).write.mode("overwrite").parquet(paths["quarantine"])
    paths["decisions"] = f"{out_dir}/decisions"
    return paths


def transfer_messages(decisions: DataFrame, *keep: str) -> DataFrame:
    """Accepted transfers (in-progress ones included) keyed by sender, as JSON, with the columns ``keep``."""
    a = decisions.filter(F.col("status") == schemas.ACCEPTED)
    return a.select("log_pos", sinks.utf8("from_id").alias("key"), sinks.transfer_json().alias("value"), *keep)


def error_lines(decisions: DataFrame) -> DataFrame:
    """One error-feed line per throttled, insufficient or in-progress transfer."""
    e = decisions.filter(F.col("reason").isin(*schemas.ERROR_REASONS))
    return e.select("log_pos", "reason", sinks.error_line().alias("line"))


# --- reports over the decisions -----------------------------------------------------------

def encode_transfer_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfer_messages(process_transfers(spark, base_dir))


def publish_error_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_lines(process_transfers(spark, base_dir))


def export_rows(decisions: DataFrame, write_time_ms: int | None = None) -> DataFrame:
    """Accepted transfers shaped as rows of the relational export (pool type is not exported;
    the timestamp is the write time)."""
    ts = F.lit(write_time_ms) if write_time_ms is not None else F.unix_millis(F.current_timestamp())
    a = decisions.filter(F.col("status") == schemas.ACCEPTED)
    return a.select("id", F.col("from_id").alias("_from"), F.col("to_id").alias("_to"), "pool_id", "amount",
                    ts.cast("long").alias("timestamp"))


def export_transfers_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_rows(process_transfers(spark, base_dir))


def balance_gate_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which clean, non-self requests clear the current rules against the full ledger."""
    ok = messages.ok_transfers(tables.request_messages(spark, base_dir))
    rows = ok.filter(~F.col("from_id").eqNullSafe(F.col("to_id")))
    rules = latest_rules_from(tables.balance_rules(spark, base_dir)).select(
        F.col("pool_type").alias("__pt"), "min_balance")
    j = rows.join(rules, rows["pool_type"].eqNullSafe(F.col("__pt")) & F.col("pool_type").isNotNull(), "left")
    b = balances_snapshot(j, tables.transfer_ledger(spark, base_dir))
    outcome = (F.when(F.col("min_balance").isNull(), F.lit(schemas.NO_RULE))
               .when(F.col("cross_balance") > F.col("min_balance").cast(MONEY), F.lit(schemas.ACCEPTED))
               .otherwise(F.lit(schemas.INSUFFICIENT_BALANCE)))
    return (b.groupBy("pool_type", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"), to_double(F.sum(money("amount"))).alias("amount")))


def balance_mode_diff(spark: SparkSession, base_dir: str, window_ms: int = schemas.THROTTLE_WINDOW_MS,
                      lag_ms: int = 0) -> DataFrame:
    """Requests whose verdict differs between the cross and the sender balance definitions. Only rows
    that reach the gate can differ, and both balances come from one pass."""
    ledger = tables.transfer_ledger(spark, base_dir)
    decoded = messages.decode_transfers(tables.request_messages(spark, base_dir))
    _, gate = gated(decoded, tables.balance_rules(spark, base_dir), ledger, window_ms, lag_ms)

    def verdicts(mode: str) -> DataFrame:
        return judge_balances(gate, ledger, lag_ms, mode).select(
            "log_pos", F.col("min_balance").alias(f"{mode}_min"), F.col("balance").alias(f"{mode}_balance"),
            F.col("status").alias(f"{mode}_status"), F.col("reason").alias(f"{mode}_reason"))

    same = F.col("cross_status").eqNullSafe(F.col("sender_status")) & F.col("cross_reason").eqNullSafe(F.col("sender_reason"))
    return verdicts("cross").join(verdicts("sender"), "log_pos").filter(~same).select(
        "log_pos", F.col("cross_min").alias("min_balance"), "cross_balance", "cross_status", "cross_reason",
        "sender_balance", "sender_status", "sender_reason")


def rule_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate verdicts that would change if today's rules had applied at the request's time."""
    d = process_transfers(spark, base_dir).filter(F.col("balance").isNotNull())
    latest = latest_rules_from(tables.balance_rules(spark, base_dir)).select(
        F.col("pool_type").alias("__pt"), F.col("min_balance").alias("latest_min"))
    j = d.join(latest, d["pool_type"] == F.col("__pt"), "left")
    bal = money("balance")
    asof_pass = bal > money("min_balance")
    latest_pass = bal > money("latest_min")
    return (j.select("log_pos", "pool_type", "balance", F.col("min_balance").alias("asof_min"), "latest_min",
                     asof_pass.alias("asof_pass"), latest_pass.alias("latest_pass"))
            .filter(~F.col("asof_pass").eqNullSafe(F.col("latest_pass"))))


def sender_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each sender's requests fared through processing."""
    d = process_transfers(spark, base_dir).filter(F.col("from_id").isNotNull())

    def n(cond):
        return F.count(F.when(cond, 1))
    acc = F.col("status") == schemas.ACCEPTED
    return d.groupBy("from_id").agg(
        F.count(F.lit(1)).alias("requests"), n(acc).alias("accepted"),
        n(acc & (F.col("reason") == schemas.TRANSFER_IN_PROGRESS)).alias("in_progress"),
        n(F.col("reason") == schemas.TOO_MANY_REQUESTS).alias("throttled"),
        n(F.col("reason") == schemas.INSUFFICIENT_BALANCE).alias("insufficient"),
        n(F.col("reason") == schemas.NO_RULE).alias("no_rule"),
        n(F.col("reason") == schemas.SELF_TRANSFER).alias("self_transfers"),
        to_double(F.coalesce(F.sum(F.when(acc, money("amount"))), F.lit(0).cast(MONEY))).alias("accepted_amount"))


def hourly_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error-feed volume per UTC hour and reason."""
    d = process_transfers(spark, base_dir).filter(F.col("reason").isin(*schemas.ERROR_REASONS))
    hour = F.timestamp_millis(F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000)
    return d.groupBy(hour.alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("from_id").alias("senders"))


def previous_settled(spark: SparkSession, base_dir: str, lag_ms: int = 21_600_000) -> DataFrame:
    """For accepted transfers: is the sender's previous accepted transfer in the ledger yet,
    given an ingestion lag of ``lag_ms``."""
    d = process_transfers(spark, base_dir).filter(F.col("status") == schemas.ACCEPTED)
    d = d.withColumn("seq", F.col("log_pos"))
    p = with_neighbours(d.select("log_pos", "seq", "from_id", "id", "ts_ms"), "from_id", "ts_ms", "seq",
                        ["id"], prev=True, nxt=False)
    led = tables.transfer_ledger(spark, base_dir)
    first_seen = led.groupBy(F.col("id").alias("__lid")).agg(F.min("ts_ms").alias("__lts"))
    j = p.join(first_seen, p["prev_id"] == first_seen["__lid"], "left")
    settled = F.col("prev_id").isNull() | (F.col("__lts").isNotNull() & (F.col("__lts") + F.lit(lag_ms) < F.col("ts_ms")))
    return j.select("log_pos", "prev_id", settled.alias("settled"), (~settled).alias("in_progress"))


def attach_balance_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean request with the balance the gate would see against the full ledger."""
    ok = messages.ok_transfers(tables.request_messages(spark, base_dir)).select("log_pos", "from_id", "to_id")
    b = balances_snapshot(ok, tables.transfer_ledger(spark, base_dir))
    return b.select("log_pos", "from_id", "to_id", to_double("cross_balance").alias("cross_balance"),
                    to_double("sender_balance").alias("sender_balance"))


def attach_balance_as_of(spark: SparkSession, base_dir: str, lag_ms: int = 0) -> DataFrame:
    """Each clean request with the balance from ledger rows already visible at its time."""
    ok = messages.ok_transfers(tables.request_messages(spark, base_dir)).select("log_pos", "from_id", "to_id", "ts_ms")
    b = balances_as_of(stage_table(ok, "requests"), tables.transfer_ledger(spark, base_dir), lag_ms)
    return b.select("log_pos", "from_id", "to_id", to_double("cross_balance").alias("cross_balance"),
                    to_double("sender_balance").alias("sender_balance"))


def ledger_request_reconciliation(spark: SparkSession, base_dir: str,
                                  period_start_ms: int = schemas.OPENING_BEFORE_MS) -> DataFrame:
    """Match the period's request ids with ledger entries, counting repeats on either side."""
    ok = messages.ok_transfers(tables.request_messages(spark, base_dir))
    led = tables.transfer_ledger(spark, base_dir).filter(F.col("ts_ms") >= period_start_ms)
    content = F.struct("from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms")
    r = ok.groupBy("id").agg(F.count(F.lit(1)).alias("request_count"),
                             F.collect_set(F.sha2(F.to_json(content), 256)).alias("__r"))
    l_ = led.groupBy("id").agg(F.count(F.lit(1)).alias("ledger_count"),
                               F.first(F.sha2(F.to_json(content), 256)).alias("__l"))
    j = r.join(l_, "id", "full")
    same = F.when(F.col("__r").isNotNull() & F.col("__l").isNotNull(), F.array_contains("__r", F.col("__l")))
    return j.select("id", F.coalesce("request_count", F.lit(0)).cast("long").alias("request_count"),
                    F.coalesce("ledger_count", F.lit(0)).cast("long").alias("ledger_count"),
                    same.alias("same_content"))
