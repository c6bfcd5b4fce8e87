import json

import models as rm
from helpers import message, read_parquet_rows, transfer, uid, write_tables
from ledgerflow.plans import requests


def _compare(spark, base):
    msgs = read_parquet_rows(f"{base}/request_messages.parquet")
    exp = {m["log_pos"]: rm.decode(m["msg_value"]) for m in msgs}
    from ledgerflow.sources import messages, tables
    got = {r.log_pos: r for r in messages.decode_messages(tables.request_messages(spark, base)).collect()}
    assert set(got) == set(exp)
    for k, (status, defect, field, rec) in exp.items():
        g = got[k]
        assert (g.status, g.defect, g.defect_field) == (status, defect, field), (k, g)
        if rec:
            for c, v in rec.items():
                assert getattr(g, c) == v, (k, c)
        else:
            assert g.id is None and g.from_id is None and g.amount is None


def test_decode_matches_model_small(spark, sf_small):
    _compare(spark, sf_small)


def test_decode_matches_model_odd(spark, odd_dir):
    _compare(spark, odd_dir)


# Hand-made messages covering each way a value can fail to bind (made up for the test).
CASES = [
    ({"id": uid(1), "fromId": "a", "toId": "b", "poolId": "p", "poolType": "easy", "amount": 1.5, "timestamp": 7}, "OK", None, None),
    ('{"id":"%s","fromId":"a","fromId":"b"}' % uid(2), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":"a","amount":NaN}' % uid(3), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":"a"} trailing' % uid(4), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":"a"}{"x":1}' % uid(5), "MALFORMED", "BAD_JSON", None),
    ('[1, 2]', "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":{"a":[1]}} trailing' % uid(5), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":{"a":[1]}}}' % uid(5), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":{"a":[1]}},"b":{"c":1}' % uid(5), "MALFORMED", "BAD_JSON", None),
    ('{"id":"%s","fromId":{"a":[1]}} ' % uid(5), "MALFORMED", "BAD_TYPE", "fromId"),
    ({"id": uid(5), "fromId": "a", "amount: STRING, x": 1}, "MALFORMED", "UNKNOWN_FIELD", "amount: STRING, x"),
    ({"id": uid(6), "from": "a", "to": "b"}, "MALFORMED", "UNKNOWN_FIELD", "from"),
    ({"id": uid(7), "fromId": "a", "memo": "x", "extra": 1}, "MALFORMED", "UNKNOWN_FIELD", "extra"),
    ({"id": uid(8), "fromId": "a", "amount": "13.01"}, "MALFORMED", "BAD_TYPE", "amount"),
    ({"id": uid(9), "fromId": "a", "timestamp": 1.5}, "MALFORMED", "BAD_TYPE", "timestamp"),
    ({"id": uid(10), "fromId": "a", "toId": 5}, "MALFORMED", "BAD_TYPE", "toId"),
    ({"id": uid(11), "fromId": None}, "MALFORMED", "NULL_SENDER", "fromId"),
    ({"id": uid(12)}, "MALFORMED", "NULL_SENDER", "fromId"),
    ({"id": "tx-1", "fromId": "a"}, "MALFORMED", "BAD_ID", "id"),
    ({"fromId": "a"}, "MALFORMED", "BAD_ID", "id"),
    ({"id": uid(13).upper(), "fromId": "a"}, "OK", None, None),
    ({"id": uid(14), "fromId": "a ", "toId": "\t", "amount": None, "timestamp": None}, "OK", None, None),
]


def test_decode_edge_cases(spark):
    rows = [message(i, v) for i, (v, *_rest) in enumerate(CASES)]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: r for r in requests.decode_transfers(spark, base).collect()}
    report = {r.log_pos: r for r in requests.malformed_message_report(spark, base).collect()}
    for i, (_v, status, defect, field) in enumerate(CASES):
        assert got[i].status == status, i
        if status == "MALFORMED":
            assert (report[i].defect, report[i].field) == (defect, field), i
        else:
            assert i not in report
    # strings are kept exactly and missing numbers read as zero
    last = got[len(CASES) - 1]
    assert (last.from_id, last.to_id, last.amount, last.ts_ms) == (CASES[-1][0]["fromId"], "\t", 0.0, 0)
    assert got[0].seq == 0 and got[0].amount == 1.5 and got[0].ts_ms == 7


def test_keyed_decode_prefixes_key(spark):
    rows = [message(0, {"id": uid(1), "fromId": "a"}, key=b"a"), message(1, "{bad", key=b"k"),
            message(2, {"id": uid(2), "fromId": "b"})]
    base = write_tables(spark, {"request_messages": rows})
    got = {r.log_pos: r for r in requests.decode_keyed_transfers(spark, base).collect()}
    assert got[0].key_text == "Hi a" and got[0].status == "OK"
    assert got[1].key_text == "Hi k" and got[1].status == "MALFORMED"
    assert got[2].key_text is None


def test_messages_must_end_with_the_object(spark):
    good = {"id": uid(1), "fromId": "a", "toId": "b"}
    rows = [message(0, good), message(1, good | {"id": uid(2) + "\n"}), message(2, json.dumps(good) + "\u0085")]
    base = write_tables(spark, {"request_messages": rows})
    assert [r.status for r in requests.decode_transfers(spark, base).orderBy("log_pos").collect()] == [
        "OK", "MALFORMED", "MALFORMED"]


def test_request_reports(spark):
    # made up for the test: a transfer to oneself, one delivered twice, and an account in two pools
    sent = [transfer(uid(1), "a", "a", 1.0, 1000), transfer(uid(2), "a", "b", 2.0, 2000),
            transfer(uid(2), "a", "b", 2.0, 2000), transfer(uid(3), "b", "c", 3.0, 3000, pool_id="p2")]
    base = write_tables(spark, {"request_messages": [message(i, t, ts_ms=t["timestamp"]) for i, t in enumerate(sent)]})
    assert sorted(r.log_pos for r in requests.drop_self_transfers(spark, base).collect()) == [1, 2, 3]
    assert [r.id for r in requests.request_replays(spark, base).collect()] == [uid(2)]
    assert {r.from_id: r.requests for r in requests.hot_sender_share(spark, base).collect()} == {"a": 3, "b": 1}
    assert requests.late_requests(spark, base).count() == 0
    assert [r[0] for r in requests.cross_pool_accounts(spark, base).collect()] == ["b"]


def _check_repairs(spark, base):
    sent = {m["log_pos"]: m["msg_value"] for m in read_parquet_rows(f"{base}/request_messages.parquet")}
    got = {r.log_pos: r for r in requests.repair_quarantined_messages(spark, base).collect()}
    assert set(got) == {p for p, v in sent.items() if rm.decode(v)[0] != "OK"}
    for p, r in got.items():
        record = rm.repair(sent[p])
        assert (r.repaired, r[2:]) == (record is not None, tuple((record or dict.fromkeys(range(7))).values())), sent[p]
    return got


def test_repairs_match_model(spark, odd_dir):
    got = _check_repairs(spark, odd_dir)
    assert {r.repaired for r in got.values()} == {True, False}


def test_repairs_of_hand_made_messages(spark, tmp_path):
    # made up for the test: old names, taken names, quoted numbers and texts that must stay as they are
    one = {"id": uid(1), "fromId": "a"}
    sent = [{"id": uid(1), "from": 'a"\\ \u00e9\n', "to": None, "x": {"y": [1]}}, one | {"from": "b", "to": "c"}, one | {"fromId": None, "from": "b"},
            one | {"amount": "1e2", "timestamp": "17"}, one | {"amount": " 1"}, one | {"amount": "01"}, one | {"timestamp": "1.5"},
            one | {"amount": "1\n"}, one | {"From": "b", "amount": "-0.5"}, {"id": uid(1), "from": 5}, "{broken", one]
    base = write_tables(spark, {"request_messages": [message(i, v) for i, v in enumerate(sent)]})
    got = _check_repairs(spark, base)
    assert [got[i].repaired for i in range(11)] == [True, True, False, True, False, False, False, False, True, False, False]
    for _ in range(2):
        paths = requests.write_repaired(spark, base, str(tmp_path / "out"))
        assert spark.read.json(paths["requests"]).count() == 4
        assert {bytes(r.msg_value) for r in spark.read.parquet(paths["quarantine"]).collect() if r.log_pos == 10} == {b"{broken"}


def test_plain_messages_decode_like_all_others(spark, monkeypatch):
    from ledgerflow.sources import messages, tables
    # made up for the test: plain messages, and some that only look plain
    usual = {"id": uid(1), "fromId": "a", "toId": "b", "poolId": "p", "poolType": "easy", "amount": 10.76, "timestamp": 7}
    changes = [{}, {"toId": None, "poolId": None}, {"amount": 0}, {"amount": 9999999999.99999}, {"amount": -0.0}, {"amount": 1e300},
               {"timestamp": 10**18 - 1}, {"timestamp": 10**19}, {"fromId": ""}, {"fromId": None}, {"fromId": 'a"\\'}, {"toId": "\u00e9"}, {"id": "1"}]
    values = [usual | c for c in changes]
    values += [json.dumps(v, separators=(",", ":"), ensure_ascii=False) for v in values]
    values += [json.dumps(usual) + end for end in ("\n", " x", "}")] + [json.dumps(usual).replace("10.76", n) for n in ("010", "1.", "+1")]
    base = write_tables(spark, {"request_messages": [message(i, v) for i, v in enumerate(values)]})

    def decoded():
        rows = messages.decode_messages(tables.request_messages(spark, base)).collect()
        return {r.log_pos: repr(r) for r in rows}

    stored = tables.request_messages(spark, base)
    assert stored.filter(stored.msg_value.cast("string").rlike(messages.PLAIN_PATTERN)).count() == 12
    quick = decoded()
    monkeypatch.setattr(messages, "PLAIN_PATTERN", "^never$")
    assert quick == decoded() and len(quick) == len(values)
