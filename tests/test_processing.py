import pytest

import models as rm
from helpers import ledger_row, message, read_parquet_rows, rule, transfer, uid, write_tables
from ledgerflow.plans import processing, settlement

DEFAULT_RULES = [rule(1, "easy", -40), rule(2, "medium", 0), rule(3, "hard", 40)]


def _check(got, exp, with_min=True):
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert (g.status, g.reason, g.prev_id) == (e["status"], e["reason"], e["prev_id"]), (k, g, e)
        if e["balance"] is None:
            assert g.balance is None
        else:
            assert g.balance == pytest.approx(e["balance"], abs=1e-9)


@pytest.mark.parametrize("mode", ["cross", "sender"])
def test_process_matches_model(spark, sf_small, mode):
    msgs = read_parquet_rows(f"{sf_small}/request_messages.parquet")
    rules = read_parquet_rows(f"{sf_small}/balance_rules.parquet")
    led = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    exp = rm.process(msgs, rules, led, mode=mode)
    got = {r.log_pos: r for r in processing.process_transfers(spark, sf_small, balance_mode=mode).collect()}
    _check(got, exp)


@pytest.mark.parametrize("mode", ["cross", "sender"])
def test_settle_matches_model(spark, sf_small, mode):
    msgs = read_parquet_rows(f"{sf_small}/request_messages.parquet")
    rules = read_parquet_rows(f"{sf_small}/balance_rules.parquet")
    led = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    exp = rm.settle(msgs, rules, led, mode=mode)
    got = {r.log_pos: r for r in
           settlement.settle_transfers(spark, sf_small, balance_mode=mode).collect()}
    _check(got, exp)


@pytest.mark.parametrize("mode", ["cross", "sender"])
def test_settle_iterate_matches_model_odd(spark, odd_dir, mode):
    msgs = read_parquet_rows(f"{odd_dir}/request_messages.parquet")
    rules = read_parquet_rows(f"{odd_dir}/balance_rules.parquet")
    led = read_parquet_rows(f"{odd_dir}/transfer_ledger.parquet")
    exp = rm.settle(msgs, rules, led, mode=mode)
    got = {r.log_pos: r for r in
           settlement.settle_transfers(spark, odd_dir, balance_mode=mode).collect()}
    _check(got, exp)


def test_process_matches_model_with_lag(spark, sf_small):
    msgs = read_parquet_rows(f"{sf_small}/request_messages.parquet")
    rules = read_parquet_rows(f"{sf_small}/balance_rules.parquet")
    led = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    exp = rm.process(msgs, rules, led, lag_ms=21_600_000)
    got = {r.log_pos: r for r in processing.process_transfers(spark, sf_small, lag_ms=21_600_000).collect()}
    _check(got, exp)


def test_balance_modes_hand_example(spark):
    # ledger a->b 30, c->a 100, c->b 5; request a->b: cross 5, sender 70
    led = [ledger_row(uid(90), "a", "b", 30, 1), ledger_row(uid(91), "c", "a", 100, 2),
           ledger_row(uid(92), "c", "b", 5, 3)]
    base = write_tables(spark, {"request_messages": [message(0, transfer(uid(1), "a", "b", 1.0, 10_000))],
                                "balance_rules": DEFAULT_RULES, "transfer_ledger": led})
    got = processing.attach_balance_snapshot(spark, base).collect()[0]
    assert (got.cross_balance, got.sender_balance) == (5.0, 70.0)


def test_exact_decimal_gate(spark):
    # inflows 0.1 and 0.2, outflow 0.3: balance exactly 0, rejected under medium (strict >)
    led = [ledger_row(uid(90), "m", "a", 0.1, 1), ledger_row(uid(91), "m", "a", 0.2, 2),
           ledger_row(uid(92), "a", "m", 0.3, 3)]
    base = write_tables(spark, {"request_messages": [message(0, transfer(uid(1), "a", "b", 1.0, 10_000, pool_type="medium"))],
                                "balance_rules": DEFAULT_RULES, "transfer_ledger": led})
    got = processing.process_transfers(spark, base, balance_mode="sender").collect()[0]
    assert got.balance == 0.0 and got.status == "REJECTED" and got.reason == "INSUFFICIENT_BALANCE"


def test_stage_order_and_no_rule(spark):
    msgs = [
        message(0, transfer(uid(0), "a", "b", 1.0, 0, pool_type="EASY")),   # no rule for EASY
        message(1, transfer(uid(1), "a", "b", 1.0, 1000)),                  # throttled first
        message(2, "{broken"),
        message(3, transfer(uid(3), "c", "c", 1.0, 0)),
    ]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": DEFAULT_RULES})
    got = {r.log_pos: (r.status, r.reason) for r in processing.process_transfers(spark, base).collect()}
    assert got == {0: ("QUARANTINED", "NO_RULE"), 1: ("REJECTED", "TOO_MANY_REQUESTS"),
                   2: ("QUARANTINED", "MALFORMED"), 3: ("DROPPED", "SELF_TRANSFER")}


def test_rule_change_applies_to_later_requests(spark):
    rules = DEFAULT_RULES + [rule(4, "easy", 10, 100)]
    msgs = [message(0, transfer(uid(0), "a", "b", 1.0, 99)), message(1, transfer(uid(1), "c", "d", 1.0, 100))]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": rules})
    got = {r.log_pos: (r.status, r.min_balance) for r in processing.process_transfers(spark, base).collect()}
    assert got == {0: ("ACCEPTED", -40.0), 1: ("REJECTED", 10.0)}


def test_in_progress_is_still_accepted(spark):
    msgs = [message(0, transfer(uid(0), "a", "b", 1.0, 10_000)), message(1, transfer(uid(1), "a", "b", 1.0, 20_000))]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": DEFAULT_RULES})
    d = processing.process_transfers(spark, base)
    got = {r.log_pos: (r.status, r.reason, r.prev_id) for r in d.collect()}
    assert got == {0: ("ACCEPTED", None, None), 1: ("ACCEPTED", "TRANSFER_IN_PROGRESS", uid(0))}
    assert processing.transfer_messages(d).count() == 2
    lines = [r.line for r in processing.error_lines(d).collect()]
    assert lines == ["TRANSFER_IN_PROGRESS>Transfer(id=%s, fromId=a, toId=b, poolId=p1, poolType=easy, "
                     "amount=1.0, timestamp=20000)" % uid(1)]


def test_feedback_example(spark):
    # empty ledger, easy, requests 10 s apart (worked by hand)
    spec = [("a", "b", 50), ("a", "c", 10), ("a", "b", 10), ("b", "a", 20), ("a", "c", 5)]
    msgs = [message(i, transfer(uid(i), f, t, float(x), 10_000 * (i + 1))) for i, (f, t, x) in enumerate(spec)]
    rules = [rule(1, "easy", -40)]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": rules})
    cross = {r.log_pos: (r.balance, r.status) for r in settlement.settle_transfers(spark, base).collect()}
    sender = {r.log_pos: (r.balance, r.status) for r in
              settlement.settle_transfers(spark, base, balance_mode="sender").collect()}
    assert [cross[i] for i in range(5)] == [(0.0, "ACCEPTED"), (-50.0, "REJECTED"), (0.0, "ACCEPTED"),
                                            (0.0, "ACCEPTED"), (-60.0, "REJECTED")]
    assert [sender[i] for i in range(5)] == [(0.0, "ACCEPTED"), (-50.0, "REJECTED"), (-50.0, "REJECTED"),
                                             (50.0, "ACCEPTED"), (-30.0, "ACCEPTED")]


def test_closing_ledger_and_rerun(spark, sf_small, tmp_path):
    from ledgerflow.sources import tables
    d = settlement.settle_transfers(spark, sf_small)
    led = tables.transfer_ledger(spark, sf_small)
    p1 = settlement.write_settlement(d, led, str(tmp_path / "run1"))
    p2 = settlement.write_settlement(settlement.settle_transfers(spark, sf_small), led, str(tmp_path / "run2"))
    a = sorted(map(tuple, spark.read.parquet(p1["ledger"]).collect()))
    b = sorted(map(tuple, spark.read.parquet(p2["ledger"]).collect()))
    assert a == b
    opening = led.filter("ts_ms < 1769904000000").count()
    accepted = d.filter("status = 'ACCEPTED'").count()
    assert len(a) == opening + accepted


def test_write_outputs(spark, sf_small, tmp_path):
    d = processing.process_transfers(spark, sf_small)
    paths = processing.write_outputs(d, str(tmp_path / "out"))
    n_acc = d.filter("status = 'ACCEPTED'").count()
    assert spark.read.json(paths["transfers"]).count() == n_acc
    n_err = d.filter("reason in ('TOO_MANY_REQUESTS','INSUFFICIENT_BALANCE','TRANSFER_IN_PROGRESS')").count()
    assert spark.read.text(paths["errors"]).count() == n_err


def test_settling_by_pool_matches_model(spark, odd_dir):
    msgs, rules, led = (read_parquet_rows(f"{odd_dir}/{t}.parquet") for t in ("request_messages", "balance_rules", "transfer_ledger"))
    got = {r.log_pos: r for r in settlement.settle_transfers_by_pool(spark, odd_dir).collect()}
    _check(got, rm.settle(msgs, rules, led, by_pool=True))


def test_pools_do_not_see_each_other(spark):
    # made up for the test: a pays in two pools, and once in none
    spec = [("p", 50), ("q", 10), ("p", 10), (None, 1), (None, 1)]
    msgs = [message(i, transfer(uid(i), "a", "b" if i < 4 else None, float(x), 10_000 * (i + 1), pool_id=p))
            for i, (p, x) in enumerate(spec)]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": [rule(1, "easy", -40)]})
    got = {r.log_pos: (r.balance, r.prev_id) for r in settlement.settle_transfers_by_pool(spark, base).collect()}
    assert got == {0: (0.0, None), 1: (0.0, uid(0)), 2: (0.0, uid(1)), 3: (0.0, uid(2)), 4: (-1.0, uid(3))}


def test_reports_over_decisions_hand_example(spark):
    # made up for the test: b received 5 and sent nothing, a received 100 and sent 30; the rule rises to 10 later on
    led = [ledger_row(uid(90), "a", "b", 30, 1), ledger_row(uid(91), "c", "a", 100, 2), ledger_row(uid(92), "c", "b", 5, 3)]
    sent = [("a", "b", 10_000), ("a", "b", 11_000), ("a", "b", 20_000), ("b", "d", 3_700_000), ("a", "a", 5)]
    msgs = [message(i, transfer(uid(i), f, t, 2.0, ts)) for i, (f, t, ts) in enumerate(sent)]
    base = write_tables(spark, {"request_messages": msgs, "balance_rules": [rule(1, "easy", 0), rule(2, "easy", 10, 10_500)],
                                "transfer_ledger": led})
    diff = {r.log_pos: tuple(r)[1:] for r in processing.balance_mode_diff(spark, base).collect()}
    # cross: b has 35 in, a 30 out, so 5; sender: a has 70
    assert diff == {2: (10.0, 5.0, "REJECTED", "INSUFFICIENT_BALANCE", 70.0, "ACCEPTED", "TRANSFER_IN_PROGRESS"),
                    3: (10.0, 0.0, "REJECTED", "INSUFFICIENT_BALANCE", 35.0, "ACCEPTED", None)}
    impact = processing.rule_change_impact(spark, base).collect()
    assert [(r.log_pos, r.asof_min, r.latest_min, r.asof_pass, r.latest_pass) for r in impact] == [(0, 0.0, 10.0, True, False)]
    counts = {r.from_id: tuple(r)[1:] for r in processing.sender_outcome_counts(spark, base).collect()}
    assert counts == {"a": (4, 1, 0, 1, 1, 0, 1, 2.0), "b": (1, 0, 0, 0, 1, 0, 0, 0.0)}
    errors = sorted((r.hour.hour, r.reason, r.errors, r.senders) for r in processing.hourly_error_counts(spark, base).collect())
    assert [e[1:] for e in errors] == [("INSUFFICIENT_BALANCE", 1, 1), ("TOO_MANY_REQUESTS", 1, 1), ("INSUFFICIENT_BALANCE", 1, 1)]
    seen = {r.log_pos: (r.cross_balance, r.sender_balance) for r in processing.attach_balance_as_of(spark, base).collect()}
    assert seen == {0: (5.0, 70.0), 1: (5.0, 70.0), 2: (5.0, 70.0), 3: (0.0, 35.0), 4: (70.0, 70.0)}


def test_very_large_amounts_count(spark):
    """Amounts far beyond ordinary ones, made up for the test."""
    from ledgerflow.plans import ledger
    base = write_tables(spark, {
        "request_messages": [message(i, transfer(uid(i), *parties, amount, 1_769_904_000_000 + i * 10_000)) for i, (parties, amount) in
                             enumerate([(("a", "b"), 1e20), (("a", "b"), 1.0), (("b", "c"), 1.0), (("c", "a"), 1.0)])],
        "balance_rules": [rule(0, "easy", -40)],
        "transfer_ledger": [ledger_row(uid(90), "mint", "r", 1e20, 1), ledger_row(uid(91), "mint", "r", 5, 2)]})
    totals = {r.account_id: r for r in ledger.account_balances(spark, base).collect()}
    assert totals["r"].inflow == 1e20 and totals["r"].net == 1e20 and totals["mint"].outflow == 1e20
    settled = {r.log_pos: r for r in settlement.settle_transfers(spark, base, balance_mode="sender").collect()}
    assert [settled[i].status for i in range(4)] == ["ACCEPTED", "REJECTED", "ACCEPTED", "ACCEPTED"]
    assert settled[1].balance == -1e20


def test_amounts_out_of_range_stop_the_job(spark):
    from ledgerflow.functions.money import money
    with pytest.raises(Exception, match="out of range"):
        spark.createDataFrame([(1e300,)], "amount double").select(money("amount").alias("m")).collect()
    assert [r.m for r in spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "amount double").select(
        money("amount").alias("m")).collect()] == [None] * 3


@pytest.mark.parametrize("mode", ["cross", "sender"])
def test_rounds_with_many_changes_match_model(spark, mode, monkeypatch):
    """Transfers among a few accounts, made up for the test, so that verdicts depend on each other."""
    import random
    generator = random.Random(8)
    start = 1_769_904_000_000
    base = write_tables(spark, {
        "request_messages": [message(i, transfer(uid(i), *generator.sample("abcde", 2), generator.randint(1, 60),
                                                 start + i * 600_000 if i % 9 else 0)) for i in range(90)],
        "balance_rules": [rule(0, "easy", -40)],
        "transfer_ledger": [ledger_row(uid(900 + i), "mint", a, 30, 1) for i, a in enumerate("abcde")]})
    exp = rm.settle(*(read_parquet_rows(f"{base}/{t}.parquet") for t in ("request_messages", "balance_rules", "transfer_ledger")),
                    mode=mode)
    for most in (settlement.MOST_CHANGES, 5):
        monkeypatch.setattr(settlement, "MOST_CHANGES", most)
        _check({r.log_pos: r for r in settlement.settle_transfers(spark, base, balance_mode=mode).collect()}, exp)


def test_rounds_with_few_changes_store_only_those(spark, monkeypatch):
    """Transfers among a few accounts, made up for the test, so that verdicts depend on each other."""
    import random
    generator = random.Random(8)
    start = 1_769_904_000_000
    base = write_tables(spark, {
        "request_messages": [message(i, transfer(uid(i), *generator.sample("abcde", 2), generator.randint(1, 60),
                                                 start + i * 600_000)) for i in range(40)],
        "balance_rules": [rule(0, "easy", -40)],
        "transfer_ledger": [ledger_row(uid(900 + i), "mint", a, 30, 1) for i, a in enumerate("abcde")]})
    stored, store_table = [], settlement.store_table

    def counted(rows, path):
        out = store_table(rows, path)
        stored.append((path.rsplit("/", 1)[1], out.count()))
        return out

    monkeypatch.setattr(settlement, "store_table", counted)
    settlement.settle_transfers(spark, base).collect()
    assert [n for name, n in stored if not name.startswith("changes")] == [40]
    assert len(stored) > 3


def test_rounds_with_many_changes_leave_out_final_requests(spark, monkeypatch):
    """Transfers among a few accounts, made up for the test; two pools read alike once joined to an account's name."""
    import random
    generator = random.Random(8)
    start = 1_769_904_000_000
    base = write_tables(spark, {
        "request_messages": [message(i, transfer(uid(i), *generator.sample(["a", "1a", "b", "1b", "c"], 2), generator.randint(1, 60),
                                                 start + i * 600_000, pool_id=generator.choice(["p", "p1"]))) for i in range(90)],
        "balance_rules": [rule(0, "easy", -40)],
        "transfer_ledger": [ledger_row(uid(900 + i), "mint", a, 30, 1) for i, a in enumerate(["a", "1a", "b", "1b", "c"])]})
    few = {r.log_pos: r for r in settlement.settle_transfers_by_pool(spark, base).collect()}
    opened, store_table = [], settlement.store_table

    def counted(rows, path):
        out = store_table(rows, path)
        if "/open-" in path:
            opened.append(out.count())
        return out

    monkeypatch.setattr(settlement, "store_table", counted)
    monkeypatch.setattr(settlement, "MOST_CHANGES", 5)
    assert {r.log_pos: r for r in settlement.settle_transfers_by_pool(spark, base).collect()} == few
    assert opened[0] == 90 and opened == sorted(opened, reverse=True) and opened[-1] < 45


def test_rounds_hand_on_whole_requests(spark, monkeypatch):
    """Requests made up for the test: the balances after the rounds need no join with the requests they started from."""
    from pyspark.sql import functions as F
    from ledgerflow.functions.money import MONEY
    from ledgerflow.plans import settlement
    rows = [(i, i, "ab"[i % 2], "ba"[i % 2], 1_000 * i, 10, 0, 5) for i in range(12)]
    requests = spark.createDataFrame(rows, "log_pos long, seq long, from_id string, to_id string, ts_ms long, amt int, least int, opening int") \
        .withColumns({c: F.col(c).cast(MONEY) for c in ("amt", "least", "opening")})
    plans, balances = [], settlement._balances
    monkeypatch.setattr(settlement, "MOST_CHANGES", 5)
    monkeypatch.setattr(settlement, "_balances", lambda cur, *more: plans.append(cur._jdf.queryExecution().toString()) or balances(cur, *more))
    got = {r.log_pos: (r.balance, r.accepted) for r in settlement._iterate(requests, "cross").collect()}
    received, sent, expected = {"a": 0, "b": 0}, {"a": 0, "b": 0}, {}
    for i, _, frm, to, _, amount, least, opening in rows:
        balance = opening + received[to] - sent[frm]
        expected[i] = (float(balance), balance > least)
        if balance > least:
            received[to] += amount
            sent[frm] += amount
    assert got == expected and plans and not any("Join" in plan for plan in plans)
