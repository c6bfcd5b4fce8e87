import models as rm
from helpers import message, read_parquet_rows, transfer, uid, write_tables
from ledgerflow.plans import requests


def test_window_edges(spark):
    times = [0, 3000, 4999, 5000, 8000, 10000]
    rows = [message(i, transfer(uid(i), "a", "b", 1.0, t)) for i, t in enumerate(times)]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: (r.passes, r.last_pass_ms) for r in requests.throttle_requests(spark, base).collect()}
    assert [got[i][0] for i in range(6)] == [True, False, False, True, False, True]
    assert [got[i][1] for i in range(6)] == [0, 0, 0, 5000, 5000, 10000]


def test_self_transfer_does_not_use_the_slot(spark):
    rows = [message(0, transfer(uid(0), "a", "a", 1.0, 0)), message(1, transfer(uid(1), "a", "b", 1.0, 1))]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: r.passes for r in requests.throttle_requests(spark, base).collect()}
    assert got == {1: True}


def test_late_rows_judged_in_time_order(spark):
    # arrival order differs from time order; ties on time break by arrival
    spec = [(0, 10_000), (1, 0), (2, 4_000), (3, 10_000), (4, 5_000)]
    rows = [message(p, transfer(uid(p), "a", "b", 1.0, t)) for p, t in spec]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: r.passes for r in requests.throttle_requests(spark, base).collect()}
    exp = rm.throttle([(p, t, p, "a") for p, t in spec], 5000)
    assert got == {k: v[0] for k, v in exp.items()}


def test_busy_sender_across_buckets_matches_model(spark):
    # one sender that never pauses for a whole window, spanning several hour buckets
    spec = [(i, i * 1700) for i in range(6000)]
    rows = [message(p, transfer(uid(p), "hot", "b", 1.0, t)) for p, t in spec]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: (r.passes, r.last_pass_ms) for r in requests.throttle_requests(spark, base).collect()}
    exp = rm.throttle([(p, t, p, "hot") for p, t in spec], 5000)
    assert got == exp


def _model_compare(spark, base, window_ms):
    msgs = read_parquet_rows(f"{base}/request_messages.parquet")
    rows = []
    for m in msgs:
        st, _, _, rec = rm.decode(m["msg_value"])
        if st == "OK" and rec["from_id"] != rec["to_id"]:
            rows.append((m["log_pos"], rec["ts_ms"], m["log_pos"], rec["from_id"]))
    exp = rm.throttle(rows, window_ms)
    got = {r.log_pos: (r.passes, r.last_pass_ms) for r in requests.throttle_requests(spark, base, window_ms).collect()}
    assert got == exp


def test_matches_model_small(spark, sf_small):
    _model_compare(spark, sf_small, 5000)
    _model_compare(spark, sf_small, 3_600_000)


def test_matches_model_odd(spark, odd_dir):
    _model_compare(spark, odd_dir, 5000)


def test_previous_transfer(spark):
    spec = [(0, "a", 10), (1, "a", 5), (2, "b", 1), (3, "a", 10)]
    rows = [message(p, transfer(uid(p), f, "z", 1.0, t)) for p, f, t in spec]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: r.prev_id for r in requests.previous_transfer(spark, base).collect()}
    assert got == {1: None, 0: uid(1), 3: uid(0), 2: None}


def test_hot_sender_matches_model(spark, odd_dir):
    rows = [(m["log_pos"], *rm.decode(m["msg_value"])) for m in read_parquet_rows(f"{odd_dir}/gateway_messages.parquet")]
    rows = [(p, r["ts_ms"], p, r["from_id"]) for p, status, _, _, r in rows if status == "OK" and r["from_id"] != r["to_id"]]
    got = {r.log_pos: (r.passes, r.last_pass_ms) for r in requests.throttle_hot_sender(spark, odd_dir).collect()}
    assert got == rm.throttle(rows, 5000)


def test_many_ties_and_rows_without_a_time_match_model(spark):
    import random
    from ledgerflow.operators.ordered import with_neighbours
    from ledgerflow.operators.throttle import throttle
    random.seed(3)
    times = [0] * 3000 + [random.choice([1, 4_999, 5_000, 59_999, 60_000, random.randrange(400_000)]) for _ in range(5000)] + [-5, -5]
    random.shuffle(times)
    rows = [(p * 1_000, random.choice("aaaaab"), t) for p, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, from_id string, ts_ms long").repartition(5)
    for window in (0, 1, 5_000, 70_000):
        got = {r.seq: (r.passes, r.last_pass_ms) for r in throttle(df, window_ms=window, bucket_ms=60_000).collect()}
        assert got == rm.throttle([(p, t, p, s) for p, s, t in rows], window)
    near = {r.seq: (r.prev_seq, r.next_seq) for r in with_neighbours(df, "from_id", "ts_ms", "seq", ["seq"]).collect()}
    for sender in "ab":
        own = [None, *(p for t, p in sorted((t, p) for p, s, t in rows if s == sender)), None]
        assert all(near[p] == (before, after) for before, p, after in zip(own, own[1:], own[2:]))


def test_only_busy_keys_are_cut_into_buckets(spark, monkeypatch):
    from pyspark.sql import functions as F
    from ledgerflow.operators import ordered
    rows = [(i, "busy" if i % 3 else f"k{i % 12}", i * 1_000_000) for i in range(60)] + [(60, None, 5)]
    df = spark.createDataFrame(rows, "seq long, k string, ts_ms long")
    monkeypatch.setattr(ordered, "BUSY_ROWS", 30)
    busy = ordered.busy_keys(df, "k")
    assert busy == ["busy"]
    hour = ordered.time_bucket("ts_ms", "seq")

    def results(busy):
        sums = ordered.with_running_sums(df, "k", ["ts_ms"], {"total": F.col("seq")}, hour, busy=busy)
        near = ordered.with_neighbours(df, "k", "ts_ms", "seq", ["seq"], busy=busy)
        return sorted(sums.collect(), key=lambda r: r.seq), sorted(near.collect(), key=lambda r: r.seq)

    assert results(busy) == results([]) == results(None)
    assert [r.total for r in results(busy)[0] if r.k == "k3"] == [3, 18, 45, 84, 135]
