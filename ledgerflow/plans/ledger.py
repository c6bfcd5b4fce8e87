"""Reports over the settled-transfer ledger: balances, flows, volumes, replays and patterns.

The ledger is append-only and has no key: a replayed transfer is stored twice and every sum
counts it twice, exactly as the balance lookups do. Sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, money, to_double
from ledgerflow.functions.text import utc_day
from ledgerflow.operators.asof import account_totals
from ledgerflow.operators.ordered import with_neighbours, with_running_sums
from ledgerflow.plans.accounts import pool_at, versions_from
from ledgerflow.session import stage_table
from ledgerflow.schemas import MINT_ACCOUNT
from ledgerflow.sources import tables

DAY_MS = 86_400_000


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.transfer_ledger(spark, base_dir)


def outflow_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minus the total each account sent, over all time and pools (the lookup's credit)."""
    return (ledger(spark, base_dir).groupBy(F.col("from_id").alias("account_id"))
            .agg(to_double(-F.sum(money("amount"))).alias("outflow")))


def inflow_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total each account received, over all time and pools (the lookup's debit)."""
    return (ledger(spark, base_dir).groupBy(F.col("to_id").alias("account_id"))
            .agg(to_double(F.sum(money("amount"))).alias("inflow")))


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received, sent and net position of every account, with its number of transfers."""
    led = ledger(spark, base_dir)
    amt = money("amount")
    zero = F.lit(0).cast(MONEY)
    sides = led.select(F.explode(F.array(
        F.struct(F.col("from_id").alias("account_id"), zero.alias("inflow"), amt.alias("outflow"),
                 F.lit(1).alias("n")),
        F.struct(F.col("to_id").alias("account_id"), amt.alias("inflow"), zero.alias("outflow"),
                 F.when(F.col("from_id") == F.col("to_id"), 0).otherwise(1).alias("n")),
    )).alias("s")).select("s.*")
    g = sides.groupBy("account_id").agg(F.sum("inflow").alias("i"), F.sum("outflow").alias("o"),
                                         F.sum("n").cast("long").alias("transfers"))
    return g.select("account_id", to_double("i").alias("inflow"), to_double("o").alias("outflow"),
                    to_double(F.col("i") - F.col("o")).alias("net"), "transfers")


def _deltas_by_time(led: DataFrame) -> DataFrame:
    amt = money("amount")
    sides = led.select(F.explode(F.array(
        F.struct(F.col("from_id").alias("account_id"), (-amt).alias("d")),
        F.struct(F.col("to_id").alias("account_id"), amt.alias("d")),
    )).alias("s"), "ts_ms").select("s.account_id", "ts_ms", "s.d")
    return sides.groupBy("account_id", "ts_ms").agg(F.sum("d").alias("delta"))


def running_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's net position after every instant at which it moved money."""
    d = _deltas_by_time(ledger(spark, base_dir))
    r = with_running_sums(d, "account_id", ["ts_ms"], {"balance": F.col("delta")},
                          F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("long"))
    return r.select("account_id", "ts_ms", to_double("delta").alias("delta"),
                    to_double("balance").alias("balance"))


def overdraft_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unbroken period in which an account's balance is below zero, with its lowest balance.

    ``end_ms`` is when the balance is zero or more again, null if that never happens. What an account moves
    in one millisecond takes effect together, and copies count each time.
    """
    hour = F.floor(F.col("ts_ms") / 3_600_000).cast("long")
    moments = stage_table(with_running_sums(_deltas_by_time(ledger(spark, base_dir)), "account_id", ["ts_ms"],
                                            {"balance": F.col("delta")}, hour), "balances")
    # an account has one row for each time, so the time itself breaks no tie
    turns = with_neighbours(moments, "account_id", "ts_ms", "ts_ms", ["balance"], nxt=False)
    was_below = F.coalesce(F.col("prev_balance") < 0, F.lit(False))
    below = F.col("balance") < 0
    part = turns.filter(below | was_below).withColumn("falls", (below & ~was_below).cast("long"))
    numbered = with_running_sums(part, "account_id", ["ts_ms"], {"period": F.col("falls")}, hour)
    return numbered.groupBy("account_id", "period").agg(
        F.min("ts_ms").alias("start_ms"), F.min(F.when(~below, F.col("ts_ms"))).alias("end_ms"),
        to_double(F.min("balance")).alias("lowest_balance")).drop("period")


def audit_ledger_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every settled transfer with its parties' pools at its time, and whether both were in its own.

    OUTSIDE: a party was in another pool; UNKNOWN: a party's pool is not known; else INSIDE. The funding
    account is in no pool, so only the receiver of its transfers is judged. Copies count once.
    """
    sent = stage_table(ledger(spark, base_dir).dropDuplicates(["id"]).select("id", "from_id", "to_id", "pool_id", "ts_ms"),
                       "settled-once")
    probes = sent.select(F.explode(F.array("from_id", "to_id")).alias("account_id"), F.col("ts_ms").alias("t_ms")).distinct()
    known = stage_table(pool_at(versions_from(tables.account_cdc(spark, base_dir)),
                                probes.withColumn("probe_id", F.struct("account_id", "t_ms"))), "pools-at-times")

    def pool_of(party: str) -> DataFrame:
        return known.select(F.col("probe_id.account_id").alias(party), F.col("probe_id.t_ms").alias("ts_ms"),
                            F.col("pool_id").alias(party.replace("_id", "_pool")))

    funded = F.col("from_id") == MINT_ACCOUNT
    outside = (~funded & (F.col("from_pool") != F.col("pool_id"))) | (F.col("to_pool") != F.col("pool_id"))
    unknown = (~funded & F.col("from_pool").isNull()) | F.col("to_pool").isNull()
    verdict = F.when(outside, "OUTSIDE").when(unknown, "UNKNOWN").otherwise("INSIDE")
    return sent.join(pool_of("from_id"), ["from_id", "ts_ms"], "left").join(pool_of("to_id"), ["to_id", "ts_ms"], "left").select(
        "id", "from_id", "to_id", "pool_id", "ts_ms", "from_pool", "to_pool", verdict.alias("verdict"))


def daily_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day net position of every account for every day from its first movement to the
    ledger's last day, days without movement included."""
    led = ledger(spark, base_dir)
    amt = money("amount")
    sides = led.select(F.explode(F.array(
        F.struct(F.col("from_id").alias("account_id"), (-amt).alias("d")),
        F.struct(F.col("to_id").alias("account_id"), amt.alias("d")),
    )).alias("s"), utc_day("ts_ms").alias("day")).select("s.account_id", "day", "s.d")
    daily = sides.groupBy("account_id", "day").agg(F.sum("d").alias("delta"))
    last_day = led.select(F.max(utc_day("ts_ms"))).scalar()
    # one row per (account, day with movement): a per-account window over at most one row per
    # calendar day, then each row is stretched over the quiet days up to the next movement
    w = Window.partitionBy("account_id").orderBy("day")
    cum = (daily.withColumn("balance", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day)))
    return cum.select("account_id", F.explode(F.sequence("day", "until")).alias("day"),
                      to_double("balance").alias("balance"))


def pool_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled transfers, amount, senders and receivers per pool and UTC day."""
    led = ledger(spark, base_dir)
    return (led.groupBy("pool_id", "pool_type", utc_day("ts_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"), to_double(F.sum(money("amount"))).alias("amount"),
                 F.countDistinct("from_id").alias("senders"), F.countDistinct("to_id").alias("receivers")))


def top_senders_by_pool(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest senders of each pool by settled amount (ties by account id)."""
    sent = (ledger(spark, base_dir).groupBy("pool_id", "from_id")
            .agg(F.sum(money("amount")).alias("sent")))
    w = Window.partitionBy("pool_id").orderBy(F.col("sent").desc(), F.col("from_id").asc())
    return (sent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("pool_id", F.col("rank").cast("int"), "from_id", to_double("sent").alias("sent")))


def counterparty_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bilateral flows of every pair of accounts that traded, with the net direction."""
    led = ledger(spark, base_dir).filter(F.col("from_id") != F.col("to_id"))
    a = F.least("from_id", "to_id")
    b = F.greatest("from_id", "to_id")
    amt = money("amount")
    zero = F.lit(0).cast(MONEY)
    g = (led.groupBy(a.alias("account_a"), b.alias("account_b"))
         .agg(F.sum(F.when(F.col("from_id") == a, amt).otherwise(zero)).alias("ab"),
              F.sum(F.when(F.col("from_id") == b, amt).otherwise(zero)).alias("ba"),
              F.count(F.lit(1)).alias("transfers")))
    return g.select("account_a", "account_b", to_double("ab").alias("a_to_b"), to_double("ba").alias("b_to_a"),
                    to_double(F.col("ab") - F.col("ba")).alias("net"), "transfers")


def ledger_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger ids stored more than once, and how much each overstates the balances."""
    g = (ledger(spark, base_dir).groupBy("id")
         .agg(F.count(F.lit(1)).alias("copies"), F.first("from_id").alias("from_id"),
              F.first("to_id").alias("to_id"), F.first("amount").alias("amount"),
              F.first("ts_ms").alias("ts_ms")))
    return (g.filter(F.col("copies") >= 2)
            .select("id", "copies", "from_id", "to_id", "amount", "ts_ms",
                    to_double(money("amount") * (F.col("copies") - 1)).alias("excess_amount")))


def round_trip_transfers(spark: SparkSession, base_dir: str, within_ms: int = 3_600_000) -> DataFrame:
    """Pairs of settled transfers where the same amount goes straight back within the window."""
    led = ledger(spark, base_dir).dropDuplicates(["id"]).filter(F.col("from_id") != F.col("to_id"))
    x = led.select(F.col("id").alias("first_id"), F.col("from_id").alias("x_from"), F.col("to_id").alias("x_to"),
                   F.col("amount").alias("x_amount"), F.col("ts_ms").alias("x_ts"))
    y = led.select(F.col("id").alias("second_id"), F.col("from_id").alias("y_from"), F.col("to_id").alias("y_to"),
                   F.col("amount").alias("y_amount"), F.col("ts_ms").alias("y_ts"))
    # the answer lies in the same slot of time or in the next, so a busy pair's history is never joined as a whole
    slot = F.floor(F.col("x_ts") / within_ms)
    x = x.withColumn("x_slot", F.explode(F.array(slot, slot + 1)))
    y = y.withColumn("y_slot", F.floor(F.col("y_ts") / within_ms))
    cond = ((F.col("y_slot") == F.col("x_slot")) & (F.col("y_from") == F.col("x_to")) & (F.col("y_to") == F.col("x_from"))
            & (F.col("y_amount") == F.col("x_amount"))
            & (F.col("y_ts") > F.col("x_ts")) & (F.col("y_ts") - F.col("x_ts") <= within_ms))
    return x.join(y, cond, "inner").select(
        "first_id", "second_id", F.col("x_from").alias("from_id"), F.col("x_to").alias("to_id"),
        F.col("x_amount").alias("amount"), (F.col("y_ts") - F.col("x_ts")).alias("gap_ms"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of settled amounts per pool type, from mergeable
    quantile summaries (each result is an actual amount within 1/accuracy of its rank)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (ledger(spark, base_dir).groupBy("pool_type").agg(q.alias("q"))
            .select("pool_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_counterparties(spark: SparkSession, base_dir: str, precision: int = 14) -> DataFrame:
    """Estimated number of distinct receivers per sender (HyperLogLog sketch, exact for small counts)."""
    return (ledger(spark, base_dir).groupBy("from_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("to_id", precision)).cast("double").alias("receivers")))


def _accounts(spark: SparkSession, base_dir: str, exclude: str) -> DataFrame:
    """Every account on either side of a transfer but ``exclude``, as ``node``."""
    ends = ledger(spark, base_dir).select(F.explode(F.array("from_id", "to_id")).alias("node"))
    return ends.filter(F.col("node") != exclude).distinct()


def counterparty_components(spark: SparkSession, base_dir: str, exclude: str = "mint") -> DataFrame:
    """Clusters of accounts connected by transfers (the funding account left out); each
    cluster is named by its smallest account id."""
    from ledgerflow.operators.graph import connected_components
    nodes = _accounts(spark, base_dir, exclude)
    led = ledger(spark, base_dir).filter((F.col("from_id") != exclude) & (F.col("to_id") != exclude))
    edges = led.filter(F.col("from_id") != F.col("to_id")).select(
        F.col("from_id").alias("src"), F.col("to_id").alias("dst"))
    labels = connected_components(edges)
    lab = nodes.join(labels, "node", "left").select(
        F.col("node").alias("account_id"), F.coalesce("component", "node").alias("component"))
    sizes = lab.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return lab.join(sizes, "component").select("account_id", "component", "size")


def account_flow_rank(spark: SparkSession, base_dir: str, exclude: str = "mint", damping: float = 0.85,
                      tol: float = 1e-10) -> DataFrame:
    """PageRank of accounts over the money-flow graph (edges weighted by amount)."""
    from ledgerflow.operators.graph import pagerank
    led = ledger(spark, base_dir).filter(
        (F.col("from_id") != exclude) & (F.col("to_id") != exclude) & (F.col("from_id") != F.col("to_id")))
    edges = led.select(F.col("from_id").alias("src"), F.col("to_id").alias("dst"), F.col("amount").alias("weight"))
    return pagerank(edges, damping=damping, tol=tol, nodes=_accounts(spark, base_dir, exclude)).select(F.col("node").alias("account_id"), "rank")


# --- expected rows, as DuckDB SQL over the stored tables (each table a view of its name) ---
# Money is summed as DECIMAL(38,8) after its shortest text form, as the jobs do.

OUTFLOW_BY_ACCOUNT_SQL = r"""
SELECT from_id AS account_id, CAST(-SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8))) AS DOUBLE) AS outflow
FROM transfer_ledger GROUP BY from_id
"""

INFLOW_BY_ACCOUNT_SQL = r"""
SELECT to_id AS account_id, CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8))) AS DOUBLE) AS inflow
FROM transfer_ledger GROUP BY to_id
"""

ACCOUNT_BALANCES_SQL = r"""
WITH s AS (
  SELECT from_id AS account_id, 0::DECIMAL(38,8) AS i, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS o, 1 AS n FROM transfer_ledger
  UNION ALL
  SELECT to_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)), 0::DECIMAL(38,8), CASE WHEN from_id = to_id THEN 0 ELSE 1 END FROM transfer_ledger)
SELECT account_id, CAST(SUM(i) AS DOUBLE) AS inflow, CAST(SUM(o) AS DOUBLE) AS outflow,
       CAST(SUM(i) - SUM(o) AS DOUBLE) AS net, CAST(SUM(n) AS BIGINT) AS transfers
FROM s GROUP BY account_id
"""

POOL_DAILY_VOLUME_SQL = r"""
SELECT pool_id, pool_type, CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) AS transfers, CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8))) AS DOUBLE) AS amount,
       COUNT(DISTINCT from_id) AS senders, COUNT(DISTINCT to_id) AS receivers
FROM transfer_ledger GROUP BY ALL
"""

COUNTERPARTY_PAIRS_SQL = r"""
SELECT least(from_id, to_id) AS account_a, greatest(from_id, to_id) AS account_b,
       CAST(SUM(CASE WHEN from_id < to_id THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) ELSE 0 END) AS DOUBLE) AS a_to_b,
       CAST(SUM(CASE WHEN from_id > to_id THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) ELSE 0 END) AS DOUBLE) AS b_to_a,
       CAST(SUM(CASE WHEN from_id < to_id THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) ELSE -CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) END) AS DOUBLE) AS net,
       COUNT(*) AS transfers
FROM transfer_ledger WHERE from_id <> to_id GROUP BY 1, 2
"""

LEDGER_REPLAYS_SQL = r"""
SELECT id, COUNT(*) AS copies, any_value(from_id) AS from_id, any_value(to_id) AS to_id,
       any_value(amount) AS amount, any_value(ts_ms) AS ts_ms,
       CAST(any_value(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8))) * (COUNT(*) - 1) AS DOUBLE) AS excess_amount
FROM transfer_ledger GROUP BY id HAVING COUNT(*) >= 2
"""

TOP_SENDERS_BY_POOL_SQL = r"""
SELECT pool_id, CAST(rank AS INTEGER) AS rank, from_id, CAST(sent AS DOUBLE) AS sent FROM (
  SELECT pool_id, from_id, sent,
         row_number() OVER (PARTITION BY pool_id ORDER BY sent DESC, from_id) AS rank
  FROM (SELECT pool_id, from_id, SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8))) AS sent FROM transfer_ledger GROUP BY ALL))
WHERE rank <= 10
"""

RUNNING_BALANCES_SQL = r"""
WITH d AS (
  SELECT account_id, ts_ms, SUM(x) AS delta FROM (
    SELECT from_id AS account_id, ts_ms, -CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS x FROM transfer_ledger
    UNION ALL SELECT to_id, ts_ms, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) FROM transfer_ledger) GROUP BY ALL)
SELECT account_id, ts_ms, CAST(delta AS DOUBLE) AS delta,
       CAST(SUM(delta) OVER (PARTITION BY account_id ORDER BY ts_ms) AS DOUBLE) AS balance
FROM d
"""

DAILY_CLOSING_BALANCES_SQL = r"""
WITH m AS (
  SELECT from_id AS account_id, ts_ms, -CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS x FROM transfer_ledger
  UNION ALL SELECT to_id, ts_ms, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) FROM transfer_ledger),
d AS (SELECT account_id, CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, SUM(x) AS delta
      FROM m GROUP BY ALL),
last AS (SELECT MAX(day) AS last_day FROM d),
spans AS (SELECT account_id, MIN(day) AS first_day FROM d GROUP BY account_id),
days AS (SELECT s.account_id, CAST(g.day AS DATE) AS day FROM spans s, last,
         LATERAL generate_series(s.first_day, last.last_day, INTERVAL 1 DAY) AS g(day))
SELECT days.account_id, days.day,
       CAST((SELECT SUM(delta) FROM d WHERE d.account_id = days.account_id AND d.day <= days.day) AS DOUBLE) AS balance
FROM days
"""

ROUND_TRIP_TRANSFERS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (id) * FROM transfer_ledger ORDER BY id)
SELECT x.id AS first_id, y.id AS second_id, x.from_id, x.to_id, x.amount, y.ts_ms - x.ts_ms AS gap_ms
FROM l x JOIN l y ON y.from_id = x.to_id AND y.to_id = x.from_id AND y.amount = x.amount
WHERE x.from_id <> x.to_id AND y.ts_ms - x.ts_ms > 0 AND y.ts_ms - x.ts_ms <= 3600000
"""

OVERDRAFT_PERIODS_SQL = r"""
WITH s AS (SELECT from_id AS a, ts_ms, -CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS d FROM transfer_ledger
           UNION ALL SELECT to_id, ts_ms, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) FROM transfer_ledger),
m AS (SELECT a, ts_ms, SUM(d) AS d FROM s GROUP BY ALL),
b AS (SELECT a, ts_ms, SUM(d) OVER (PARTITION BY a ORDER BY ts_ms) AS b FROM m),
p AS (SELECT *, COUNT(*) FILTER (b >= 0) OVER (PARTITION BY a ORDER BY ts_ms) AS n FROM b),
e AS (SELECT a, n, ts_ms FROM p WHERE b >= 0)
SELECT p.a AS account_id, MIN(p.ts_ms) AS start_ms, MIN(e.ts_ms) AS end_ms, CAST(MIN(p.b) AS DOUBLE) AS lowest_balance
FROM p LEFT JOIN e ON e.a = p.a AND e.n = p.n + 1 WHERE p.b < 0 GROUP BY p.a, p.n
"""

AUDIT_LEDGER_MEMBERSHIP_SQL = r"""
WITH v AS (SELECT after.id AS id, after.poolid AS pool_id, source.lsn AS lsn, source.ts_ms AS ts_ms
           FROM account_cdc WHERE after IS NOT NULL),
t AS (SELECT DISTINCT id, from_id, to_id, pool_id, ts_ms FROM transfer_ledger),
k AS (SELECT t.*, (SELECT max_by(struct_pack(p := v.pool_id), v.lsn) FROM v WHERE v.id = t.from_id AND v.ts_ms <= t.ts_ms).p AS from_pool,
                  (SELECT max_by(struct_pack(p := v.pool_id), v.lsn) FROM v WHERE v.id = t.to_id AND v.ts_ms <= t.ts_ms).p AS to_pool FROM t)
SELECT id, from_id, to_id, pool_id, ts_ms, from_pool, to_pool,
       CASE WHEN (from_id <> 'mint' AND from_pool <> pool_id) OR to_pool <> pool_id THEN 'OUTSIDE'
            WHEN (from_id <> 'mint' AND from_pool IS NULL) OR to_pool IS NULL THEN 'UNKNOWN' ELSE 'INSIDE' END AS verdict
FROM k
"""
