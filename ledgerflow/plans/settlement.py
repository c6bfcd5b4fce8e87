"""Settlement with the loop closed: accepted transfers enter the ledger and move later balances.

Requests are taken one at a time in ``(ts_ms, seq)`` order across all senders. Each sees the
opening ledger plus every transfer accepted before it, so a verdict can depend on other
senders' earlier verdicts and no per-sender state or single running sum is enough.

All verdicts are found together. Guess every verdict, compute every balance from the guess with
distributed exclusive running sums per account (hot accounts are cut by time, so they spread), and correct both
until no verdict changes. While many verdicts change, each round also takes every open request both ways: if its balance
suffices even though all open payments before it are taken at their worst, or doesn't at their best, its verdict is
final. Final requests leave the rounds, so these soon work on a small part of the requests. Once few verdicts change, the
stored balances stay as they are: a round adds up only what the changed verdicts move for later requests of the accounts
concerned, and stores only those verdicts. The system is causal, so it has exactly one fixed point, the sequential
result: if two fixed points differed, the earliest request where they differ would see identical
earlier verdicts and hence the same balance. Each round makes at least the earliest open request
final, so the rounds always end; they follow the longest chain of verdict changes (a handful on real
traffic), not the number of requests. Nothing is ever held by one task.

The opening ledger enters as fixed per-account totals joined to the requests. Money is exact
(decimal sums).
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import MONEY, money, to_double
from ledgerflow.operators.asof import account_totals
from ledgerflow.operators.ordered import busy_keys, time_bucket, with_neighbours, with_running_sums
from ledgerflow.plans import admission
from ledgerflow.plans.processing import COLUMNS, check_balance_mode, pre_gate
from ledgerflow.session import new_work_dir, ship_library, stage_table, store_table
from ledgerflow.sources import messages, tables


# a round with at most so many changed verdicts sends them to all tasks (some 100 bytes each)
MOST_CHANGES = 200_000
# what the rounds carry of a request
REQUEST = ["log_pos", "seq", "from_id", "to_id", "ts_ms", "amt", "least", "opening"]


def _with_moved_before(cur: DataFrame, values: dict[str, Column], balance_mode: str, busy: list) -> DataFrame:
    """Add for each of ``values`` what the requests before each one moved: ``out_<name>`` out of the sender's account and
    ``in_<name>`` into the account whose receipts count."""
    z = F.lit(0).cast(MONEY)
    bucket = time_bucket("ts_ms", "seq")
    x = with_running_sums(cur, "from_id", ["ts_ms", "seq"], {f"out_{n}": v for n, v in values.items()}, bucket, False, busy)
    received = {f"in_{n}": v for n, v in values.items()}
    if balance_mode == "cross":
        x = with_running_sums(x, "to_id", ["ts_ms", "seq"], received, bucket, False, busy)
        return x.withColumns({n: F.when(F.col("to_id").isNull(), z).otherwise(F.col(n)) for n in received})
    # received by the sender before this request: its receipts as a receiver, found by scanning receipts and
    # sender probes together per account
    events = cur.filter(F.col("to_id").isNotNull()).select(
        F.col("to_id").alias("acct"), "ts_ms", "seq", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("probe"),
        *(v.alias(f"v_{n}") for n, v in received.items()))
    probes = cur.select(F.col("from_id").alias("acct"), "ts_ms", "seq", F.lit(0).alias("kind"), F.col("log_pos").alias("probe"),
                        *(z.alias(f"v_{n}") for n in received))
    got = with_running_sums(events.unionByName(probes), "acct", ["ts_ms", "seq", "kind"], {n: F.col(f"v_{n}") for n in received},
                            bucket, True, busy).filter(F.col("kind") == 0)
    return x.join(got.select(F.col("probe").alias("log_pos"), *received), "log_pos", "left").fillna(0, list(received))


def _balances(cur: DataFrame, balance_mode: str, busy: list) -> DataFrame:
    """Add ``balance`` to all requests: the opening balance and what the requests with ``v`` moved before."""
    accepted = F.when(F.col("v"), F.col("amt")).otherwise(F.lit(0).cast(MONEY))
    x = _with_moved_before(cur, {"moved": accepted}, balance_mode, busy)
    return x.withColumn("balance", F.col("opening") + F.col("in_moved") - F.col("out_moved"))


def _narrowed(cur: DataFrame, balance_mode: str, busy: list, work: str) -> DataFrame:
    """All requests with their verdicts ``v``, by rounds over those that are still open.

    ``start`` is the balance that final verdicts give a request. A round reads the open requests and those accepted for good
    in the round before, and stores the open ones with their new state."""
    z = F.lit(0).cast(MONEY)
    is_open, amt = F.col("open"), F.col("amt")
    values = {"final": F.when(~is_open, amt).otherwise(z), "guess": F.when(is_open & F.col("v"), amt).otherwise(z),
              "more": F.when(is_open, F.greatest(amt, z)).otherwise(z), "less": F.when(is_open, F.least(amt, z)).otherwise(z)}
    start = F.col("opening")
    rows = cur.select(*REQUEST, start.alias("start"), F.lit(True).alias("open"), F.coalesce(start > F.col("least"), F.lit(False)).alias("v"))
    rounds = []
    for number in itertools.count():
        x = _with_moved_before(rows, values, balance_mode, busy).filter("open").withColumn(
            "start", (F.col("start") + F.col("in_final") - F.col("out_final")).cast(MONEY))
        passes = {name: F.coalesce(F.col("start") + F.col(f"in_{got}") - F.col(f"out_{sent}") > F.col("least"), F.lit(False))
                  for name, got, sent in (("worst", "less", "more"), ("best", "more", "less"), ("now", "guess", "guess"))}
        x = store_table(x.select(*REQUEST, "start", (passes["worst"] != passes["best"]).alias("open"), passes["now"].alias("v"),
                                 (passes["now"] != F.col("v")).alias("changed")), f"{work}/open-{number}")
        rounds.append(x.filter("not open"))
        rows = x.filter("open or v").drop("changed")
        if x.filter("changed").isEmpty():
            return reduce(DataFrame.unionByName, [*rounds, x.filter("open")]).select(*REQUEST, "v")


def _moved_by(changes: DataFrame, party: str) -> DataFrame:
    """What changed verdicts move for their accounts ``party``: a row for each time bucket with changes, valid until
    the next one, with the sum ``earlier`` before the bucket and the changes within it. ``changes`` are few."""
    moved = F.when(F.col("v2"), F.col("amt")).otherwise(-F.col("amt"))
    by_bucket = changes.filter(F.col(party).isNotNull()).coalesce(1).groupBy(
        F.col(party).alias("acct"), time_bucket("ts_ms", "seq").alias("since")).agg(
        F.collect_list(F.struct("ts_ms", "seq", moved.alias("moved"))).alias("changes"), F.sum(moved).alias("here"))
    later = Window.partitionBy("acct").orderBy("since")
    before = F.sum("here").over(later.rowsBetween(Window.unboundedPreceding, -1))
    return by_bucket.select("acct", "since", F.lead("since").over(later).alias("until"), "changes", "here",
                            F.coalesce(before, F.lit(0)).cast(MONEY).alias("earlier"))


def _corrected(cur: DataFrame, changes: DataFrame, balance_mode: str) -> DataFrame:
    """Correct ``balance`` of all requests after ``changes``, the few requests whose ``v2`` differs from ``v``."""
    z = F.lit(0).cast(MONEY)
    x = cur.withColumn("bucket", time_bucket("ts_ms", "seq"))
    for own, party, sign in (("from_id", "from_id", -1), ("to_id" if balance_mode == "cross" else "from_id", "to_id", 1)):
        moved = F.broadcast(_moved_by(changes, party))
        x = x.join(moved, (F.col(own) == F.col("acct")) & (F.col("since") <= F.col("bucket"))
                   & (F.col("until").isNull() | (F.col("bucket") < F.col("until"))), "left")
        is_before = lambda c: F.struct(c["ts_ms"], c["seq"]) < F.struct(F.col("ts_ms"), F.col("seq"))
        within = F.aggregate(F.filter("changes", is_before), z, lambda total, c: (total + c["moved"]).cast(MONEY))
        change = F.col("earlier") + F.when(F.col("since") < F.col("bucket"), F.col("here")).otherwise(within)
        x = x.withColumn("balance", (F.col("balance") + F.coalesce(change, z) * sign).cast(MONEY)).drop(*moved.columns)
    return x.drop("bucket")


def _iterate(g: DataFrame, balance_mode: str) -> DataFrame:
    """Fixed-point iteration of the verdicts (see the module notes). ``g`` has ``log_pos``, ``seq``, ``from_id``, ``to_id``
    (any keys that name the accounts), ``ts_ms``, decimal ``amt`` and ``least``, and the balance ``opening`` that it starts
    from. Returns ``(log_pos, balance, accepted)``."""
    passes = F.coalesce(F.col("balance") > F.col("least"), F.lit(False))
    work = new_work_dir(g.sparkSession, "settle-round")
    # two folders take turns, so that the rounds never hold more than two copies of the requests
    folders = [f"{work}/{side}" for side in ("even", "odd")]

    def store(rows: DataFrame) -> DataFrame:
        folders.reverse()
        return store_table(rows.select(*REQUEST, F.col("balance").cast(MONEY).alias("balance"), "v"), folders[0])

    # first guess: verdicts against the opening ledger alone; ``v`` are the verdicts that ``balance`` rests on
    base = store(g.withColumn("balance", F.col("opening")).withColumn("v", F.lit(False)))
    busy = busy_keys(base, "from_id", "to_id")
    for number in itertools.count():
        judged = base.withColumn("v2", passes)
        changes = judged.filter(F.col("v") != F.col("v2"))
        if changes.count() > MOST_CHANGES:
            base = store(_balances(_narrowed(base, balance_mode, busy, f"{work}/rounds-{number}"), balance_mode, busy))
            continue
        # few verdicts differ from those that ``base`` rests on: only they are stored, and ``base`` stays as it is
        changes = store_table(changes, f"{work}/changes-{number}-0")
        changed = changes.count()
        for correction in itertools.count(1):
            corrected = _corrected(base, changes, balance_mode) if changed else base
            newer = store_table(corrected.withColumn("v2", passes).filter(F.col("v") != F.col("v2")),
                                f"{work}/changes-{number}-{correction}")
            before, changed = changed, newer.count()
            if changed == before and newer.join(changes, "log_pos", "left_anti").isEmpty():
                return corrected.select("log_pos", to_double("balance").alias("balance"), passes.alias("accepted"))
            if changed > MOST_CHANGES:
                moved = changes.select("log_pos", F.col("v2").alias("moved"))
                base = store(corrected.join(moved, "log_pos", "left").withColumn("v", F.coalesce("moved", "v")))
                break
            changes = newer


def settle(decoded: DataFrame, rules: DataFrame, ledger: DataFrame, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
           window_ms: int = schemas.THROTTLE_WINDOW_MS, balance_mode: str = "cross", by_pool: bool = False) -> DataFrame:
    """The settled decision table (same columns and statuses as processing).

    With ``by_pool`` an accepted transfer changes only what later requests of its own pool see; requests
    without a pool form one pool. The opening ledger counts for all pools.
    """
    check_balance_mode(balance_mode)
    ship_library(decoded.sparkSession)
    decoded = stage_table(decoded, "decoded")
    done, gate = pre_gate(decoded, rules, window_ms)
    opening = ledger.filter(F.col("ts_ms") < opening_before_ms)
    tot = account_totals(opening)
    g = (gate.join(tot.select(F.col("account_id").alias("from_id"), F.col("inflow").alias("o_from_in"),
                              F.col("outflow").alias("o_from_out")), "from_id", "left")
         .join(tot.select(F.col("account_id").alias("to_id"), F.col("inflow").alias("o_to_in")), "to_id", "left"))
    if by_pool:
        for party in ("from_id", "to_id"):
            # the pool's length in front keeps names apart that read alike once joined
            g = g.withColumn(party, F.concat(F.coalesce(F.length("pool_id").cast("string"), F.lit("")), F.lit(":"),
                                             F.coalesce("pool_id", F.lit("")), party))
    zero = F.lit(0).cast(MONEY)
    own_in = F.when(F.col("to_id").isNotNull(), F.col("o_to_in")) if balance_mode == "cross" else F.col("o_from_in")
    verdicts = _iterate(g.select(*gate.columns, F.coalesce(money("amount"), zero).alias("amt"), money("min_balance").alias("least"),
                                 (F.coalesce(own_in, zero) - F.coalesce("o_from_out", zero)).cast(MONEY).alias("opening")),
                        balance_mode)
    settled = stage_table(gate.join(verdicts, "log_pos"), "settled")
    rejected = settled.filter(~F.col("accepted"))
    accepted = settled.filter(F.col("accepted"))
    acc = with_neighbours(accepted, "from_id", "ts_ms", "seq", ["id"], prev=True, nxt=False, busy=busy_keys(accepted, "from_id"))
    out_acc = acc.select("log_pos", "id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms",
                         "balance", "min_balance", "prev_id", F.lit(schemas.ACCEPTED).alias("status"),
                         F.lit(None).cast("string").alias("reason"))
    out_rej = rejected.select("log_pos", "id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms",
                              "balance", "min_balance", F.lit(None).cast("string").alias("prev_id"),
                              F.lit(schemas.REJECTED).alias("status"),
                              F.lit(schemas.INSUFFICIENT_BALANCE).alias("reason"))
    return done.unionByName(out_rej).unionByName(out_acc).select(*COLUMNS)


def settle_transfers(spark: SparkSession, base_dir: str, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
                     window_ms: int = schemas.THROTTLE_WINDOW_MS, balance_mode: str = "cross") -> DataFrame:
    """Settle the period's requests in order against the opening ledger."""
    decoded = messages.decode_transfers(tables.request_messages(spark, base_dir))
    return settle(decoded, tables.balance_rules(spark, base_dir), tables.transfer_ledger(spark, base_dir),
                  opening_before_ms, window_ms, balance_mode)


def settle_transfers_by_pool(spark: SparkSession, base_dir: str, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
                             window_ms: int = schemas.THROTTLE_WINDOW_MS, balance_mode: str = "cross") -> DataFrame:
    """Settle the period's requests pool by pool: a request sees accepted transfers of its own pool only.
    ``write_settlement`` stores the result, and ``requests.cross_pool_accounts`` lists the accounts whose
    balance the pools see differently."""
    decoded = messages.decode_transfers(tables.request_messages(spark, base_dir))
    return settle(decoded, tables.balance_rules(spark, base_dir), tables.transfer_ledger(spark, base_dir),
                  opening_before_ms, window_ms, balance_mode, by_pool=True)


def settle_submitted_forms(spark: SparkSession, base_dir: str, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
                           window_ms: int = schemas.THROTTLE_WINDOW_MS, balance_mode: str = "cross") -> DataFrame:
    """Submitted forms all the way: admission, then settlement of the admitted ones in the order of their
    admission. Refused forms are REFUSED for their first violation."""
    forms = stage_table(admission.admit_requests(spark, base_dir), "admission")
    return settle_forms(forms, tables.balance_rules(spark, base_dir), tables.transfer_ledger(spark, base_dir),
                        opening_before_ms, window_ms, balance_mode)


def settle_forms(forms: DataFrame, rules: DataFrame, ledger: DataFrame, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
                 window_ms: int = schemas.THROTTLE_WINDOW_MS, balance_mode: str = "cross") -> DataFrame:
    """Settle admission decisions (``forms``, a stored table); one row for each form."""
    parties = ["from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms"]
    # the form's number stands for its transfer id, so that the previous transfer names the previous form
    admitted = forms.filter(F.col("status") == schemas.ADMITTED).select(
        F.col("request_no").alias("log_pos"), F.col("request_no").alias("seq"), F.col("request_no").cast("string").alias("id"),
        *parties, F.lit(schemas.OK).alias("status"))
    settled = settle(admitted, rules, ledger, opening_before_ms, window_ms, balance_mode).select(
        F.col("log_pos").alias("request_no"), *parties, "balance", "min_balance",
        F.col("prev_id").cast("long").alias("prev_request_no"), "status", "reason")
    refused = forms.filter(F.col("status") == schemas.REFUSED).select(
        "request_no", *parties, F.lit(None).cast("double").alias("balance"), F.lit(None).cast("double").alias("min_balance"),
        F.lit(None).cast("long").alias("prev_request_no"), "status", F.col("violations")[0].alias("reason"))
    return settled.unionByName(refused)


def write_form_settlement(forms: DataFrame, decisions: DataFrame, ledger: DataFrame, out_dir: str,
                          opening_before_ms: int = schemas.OPENING_BEFORE_MS) -> dict[str, str]:
    """Write what admission publishes and refuses, and what settlement of the admitted forms leaves: decision
    table, closing ledger, transfer messages and error lines. Transfers carry the id that admission gave them.
    Everything is overwritten, so a rerun gives the same ledger."""
    from ledgerflow.plans.processing import transfer_messages
    from ledgerflow.sources import sinks
    ids = forms.select("request_no", "id")
    named = decisions.filter(F.col("status") != schemas.REFUSED).join(ids, "request_no").withColumn(
        "log_pos", F.col("request_no"))
    paths = {f"admission_{k}": v for k, v in admission.write_admission(forms, f"{out_dir}/admission").items()}
    paths |= write_settlement(named, ledger, out_dir, opening_before_ms)
    paths["transfers"] = f"{out_dir}/transfers"
    stored = decisions.sparkSession.read.parquet(paths["decisions"])
    sinks.write_messages(transfer_messages(stored), paths["transfers"], mode="overwrite")
    return paths


def closing_ledger(decisions: DataFrame, ledger: DataFrame, opening_before_ms: int = schemas.OPENING_BEFORE_MS) -> DataFrame:
    """Opening ledger rows plus every accepted transfer: the ledger after settlement."""
    opening = ledger.filter(F.col("ts_ms") < opening_before_ms)
    acc = decisions.filter(F.col("status") == schemas.ACCEPTED).select(*[c for c in opening.columns])
    return opening.unionByName(acc)


def write_settlement(decisions: DataFrame, ledger: DataFrame, out_dir: str,
                     opening_before_ms: int = schemas.OPENING_BEFORE_MS) -> dict[str, str]:
    """Write the decision table, the closing ledger and the error lines. Outputs are
    overwritten as a whole, so a rerun over the same inputs gives the same ledger."""
    from ledgerflow.plans.processing import error_lines
    from ledgerflow.sources import sinks
    decisions.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    d = decisions.sparkSession.read.parquet(f"{out_dir}/decisions")
    closing_ledger(d, ledger, opening_before_ms).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    sinks.write_lines(error_lines(d), f"{out_dir}/errors", mode="overwrite")
    return {k: f"{out_dir}/{k}" for k in ("decisions", "ledger", "errors")}


def settled_ledger(spark: SparkSession, base_dir: str, opening_before_ms: int = schemas.OPENING_BEFORE_MS,
                   balance_mode: str = "cross") -> DataFrame:
    """The ledger as settlement leaves it: opening rows plus every accepted transfer of the
    period, in the ledger's own columns (what later balance lookups would read)."""
    led = tables.transfer_ledger(spark, base_dir)
    d = settle_transfers(spark, base_dir, opening_before_ms, balance_mode=balance_mode)
    return closing_ledger(d, led, opening_before_ms)
