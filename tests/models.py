"""Plain-Python models of the jobs' rules, used by the tests as brute-force oracles.

They run row by row over small tables (collected in the test, never in the library) and state
each rule in the most direct way possible, so that a Spark plan can be checked against them.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

UUID_RE = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
WIRE = ["id", "fromId", "toId", "poolId", "poolType", "amount", "timestamp"]


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def decode(value: bytes | None):
    """Return (status, defect, field, record) for one message value."""
    if value is None:
        return "MALFORMED", "BAD_JSON", None, None
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, _Dup):
        return "MALFORMED", "BAD_JSON", None, None
    if not isinstance(obj, dict):
        return "MALFORMED", "BAD_JSON", None, None
    unknown = sorted(k for k in obj if k not in WIRE)
    if unknown:
        return "MALFORMED", "UNKNOWN_FIELD", unknown[0], None
    for k in WIRE:
        if k not in obj or obj[k] is None:
            continue
        v = obj[k]
        if k in ("amount",):
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        elif k == "timestamp":
            ok = isinstance(v, int) and not isinstance(v, bool)
        else:
            ok = isinstance(v, str)
        if not ok:
            return "MALFORMED", "BAD_TYPE", k, None
    if obj.get("fromId") is None:
        return "MALFORMED", "NULL_SENDER", "fromId", None
    if not isinstance(obj.get("id"), str) or not UUID_RE.fullmatch(obj["id"]):
        return "MALFORMED", "BAD_ID", "id", None
    amount = obj.get("amount")
    ts = obj.get("timestamp")
    rec = dict(id=obj["id"], from_id=obj["fromId"], to_id=obj.get("toId"), pool_id=obj.get("poolId"),
               pool_type=obj.get("poolType"), amount=float(amount) if amount is not None else 0.0,
               ts_ms=int(ts) if ts is not None else 0)
    return "OK", None, None, rec


NUMBER_RE = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def repair(value: bytes | None):
    """The record that a quarantined message means once names, members and quotes are put right, or None."""
    try:
        obj = json.loads((value or b"").decode("utf-8", errors="replace"), object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, _Dup):
        return None
    if not isinstance(obj, dict):
        return None
    for old, new in (("from", "fromId"), ("to", "toId")):
        if old in obj and new not in obj:
            obj[new] = obj[old]
    obj = {k: v for k, v in obj.items() if k in WIRE}
    for k in ("amount", "timestamp"):
        if isinstance(obj.get(k), str) and NUMBER_RE.fullmatch(obj[k]):
            obj[k] = json.loads(obj[k])
    return decode(json.dumps(obj).encode())[3]


def dec(x) -> Decimal:
    return Decimal(repr(float(x)))


def throttle(rows, window_ms):
    """rows: iterable of (key, ts, seq, from_id). Returns key -> (passes, last_pass_ms)."""
    out = {}
    last = {}
    for key, ts, seq, sender in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        lp = last.get(sender)
        passes = lp is None or ts - lp >= window_ms
        if passes:
            last[sender] = ts
        out[key] = (passes, last.get(sender))
    return out


def rule_for(rules, pool_type, ts):
    """rules: list of dicts (rule_seq, pool_type, min_balance, ts_ms)."""
    best = None
    for r in rules:
        if r["pool_type"] == pool_type and r["ts_ms"] <= ts:
            if best is None or (r["ts_ms"], r["rule_seq"]) > (best["ts_ms"], best["rule_seq"]):
                best = r
    return best


class LedgerIndex:
    """Visible sums over ledger rows with ts + lag < t, per account and side."""

    def __init__(self, ledger, lag_ms=0):
        import bisect
        self._bisect = bisect
        self.inc = {}
        self.out = {}
        for r in ledger:
            t = r["ts_ms"] + lag_ms
            a = dec(r["amount"])
            self.out.setdefault(r["from_id"], []).append((t, a))
            self.inc.setdefault(r["to_id"], []).append((t, a))
        for d in (self.inc, self.out):
            for k, v in d.items():
                v.sort(key=lambda x: x[0])
                times = [x[0] for x in v]
                pref = [Decimal(0)]
                for x in v:
                    pref.append(pref[-1] + x[1])
                d[k] = (times, pref)

    def _sum(self, d, acct, t):
        if acct not in d:
            return Decimal(0)
        times, pref = d[acct]
        return pref[self._bisect.bisect_left(times, t)]

    def inflow(self, acct, t=float("inf")):
        return self._sum(self.inc, acct, t)

    def outflow(self, acct, t=float("inf")):
        return self._sum(self.out, acct, t)


def decoded_rows(messages):
    out = []
    for m in messages:
        st, de, fi, rec = decode(m["msg_value"])
        row = {"log_pos": m["log_pos"], "seq": m["log_pos"], "status": st}
        row.update(rec or {c: None for c in ["id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms"]})
        out.append(row)
    return out


def process(messages, rules, ledger, window_ms=5000, lag_ms=0, mode="cross", by_arrival=False):
    """Decision per log_pos: dict(status, reason, balance, min_balance, prev_id). With ``by_arrival`` a sender's
    requests are throttled and followed in the order in which they reached the topic, not by their own times."""
    rows = decoded_rows(messages)
    arrived = {m["log_pos"]: m["kafka_ts"] for m in messages}
    idx = LedgerIndex(ledger, lag_ms)
    first_seen = {}
    for r in ledger:
        first_seen[r["id"]] = min(first_seen.get(r["id"], r["ts_ms"]), r["ts_ms"])
    res = {}
    pending = []
    for r in rows:
        if r["status"] != "OK":
            res[r["log_pos"]] = dict(status="QUARANTINED", reason="MALFORMED", balance=None, min_balance=None, prev_id=None)
        elif r["from_id"] == r["to_id"]:
            res[r["log_pos"]] = dict(status="DROPPED", reason="SELF_TRANSFER", balance=None, min_balance=None, prev_id=None)
        else:
            pending.append(r)
    if by_arrival:
        th, last = {}, {}
        for r in sorted(pending, key=lambda r: (arrived[r["log_pos"]], r["log_pos"])):
            passes = r["from_id"] not in last or r["ts_ms"] - last[r["from_id"]] >= window_ms
            th[r["log_pos"]] = (passes,)
            if passes:
                last[r["from_id"]] = r["ts_ms"]
    else:
        th = throttle([(r["log_pos"], r["ts_ms"], r["seq"], r["from_id"]) for r in pending], window_ms)
    gated = []
    for r in pending:
        if not th[r["log_pos"]][0]:
            res[r["log_pos"]] = dict(status="REJECTED", reason="TOO_MANY_REQUESTS", balance=None, min_balance=None, prev_id=None)
            continue
        rule = rule_for(rules, r["pool_type"], r["ts_ms"])
        if rule is None:
            res[r["log_pos"]] = dict(status="QUARANTINED", reason="NO_RULE", balance=None, min_balance=None, prev_id=None)
            continue
        t = r["ts_ms"]
        if mode == "cross":
            bal = (idx.inflow(r["to_id"], t) if r["to_id"] is not None else 0) - idx.outflow(r["from_id"], t)
        else:
            bal = idx.inflow(r["from_id"], t) - idx.outflow(r["from_id"], t)
        ok = bal > dec(rule["min_balance"])
        res[r["log_pos"]] = dict(status="ACCEPTED" if ok else "REJECTED", reason=None if ok else "INSUFFICIENT_BALANCE",
                                 balance=float(bal), min_balance=rule["min_balance"], prev_id=None)
        if ok:
            gated.append(r)
    last = {}
    for r in sorted(gated, key=lambda r: (arrived[r["log_pos"]] if by_arrival else r["ts_ms"], r["seq"])):
        prev = last.get(r["from_id"])
        d = res[r["log_pos"]]
        d["prev_id"] = prev
        if prev is not None and not (prev in first_seen and first_seen[prev] + lag_ms < r["ts_ms"]):
            d["reason"] = "TRANSFER_IN_PROGRESS"
        last[r["from_id"]] = r["id"]
    return res


def settle(messages, rules, ledger, opening_before_ms=1769904000000, window_ms=5000, mode="cross", by_pool=False):
    return settle_rows(decoded_rows(messages), rules, ledger, opening_before_ms, window_ms, mode, by_pool)


def settle_rows(rows, rules, ledger, opening_before_ms=1769904000000, window_ms=5000, mode="cross", by_pool=False):
    res = {}
    pending = []
    for r in rows:
        if r["status"] != "OK":
            res[r["log_pos"]] = dict(status="QUARANTINED", reason="MALFORMED", balance=None, prev_id=None)
        elif r["from_id"] == r["to_id"]:
            res[r["log_pos"]] = dict(status="DROPPED", reason="SELF_TRANSFER", balance=None, prev_id=None)
        else:
            pending.append(r)
    th = throttle([(r["log_pos"], r["ts_ms"], r["seq"], r["from_id"]) for r in pending], window_ms)
    inc, out = {}, {}
    for l in ledger:
        if l["ts_ms"] < opening_before_ms:
            a = dec(l["amount"])
            out[l["from_id"]] = out.get(l["from_id"], Decimal(0)) + a
            inc[l["to_id"]] = inc.get(l["to_id"], Decimal(0)) + a
    gate = []
    for r in pending:
        if not th[r["log_pos"]][0]:
            res[r["log_pos"]] = dict(status="REJECTED", reason="TOO_MANY_REQUESTS", balance=None, prev_id=None)
            continue
        rule = rule_for(rules, r["pool_type"], r["ts_ms"])
        if rule is None:
            res[r["log_pos"]] = dict(status="QUARANTINED", reason="NO_RULE", balance=None, prev_id=None)
            continue
        gate.append((r, rule))
    last = {}
    moved_in, moved_out = {}, {}
    for r, rule in sorted(gate, key=lambda x: (x[0]["ts_ms"], x[0]["seq"])):
        f, t, pool = r["from_id"], r["to_id"], r["pool_id"] if by_pool else 0

        def total(opening, moved, account):
            return opening.get(account, Decimal(0)) + moved.get((pool, account), Decimal(0))

        receiver = t if mode == "cross" else f
        bal = (total(inc, moved_in, receiver) if receiver is not None else Decimal(0)) - total(out, moved_out, f)
        ok = bal > dec(rule["min_balance"])
        d = dict(status="ACCEPTED" if ok else "REJECTED", reason=None if ok else "INSUFFICIENT_BALANCE",
                 balance=float(bal), prev_id=None)
        if ok:
            a = dec(r["amount"])
            moved_out[pool, f] = moved_out.get((pool, f), Decimal(0)) + a
            if t is not None:
                moved_in[pool, t] = moved_in.get((pool, t), Decimal(0)) + a
            d["prev_id"] = last.get(f)
            last[f] = r["id"]
        res[r["log_pos"]] = d
    return res
