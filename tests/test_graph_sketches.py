import numpy as np
import pytest

from helpers import read_parquet_rows
from ledgerflow.plans import ledger, requests
import models as rm


def test_components_match_union_find(spark, sf_small):
    rows = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        for a in (r["from_id"], r["to_id"]):
            if a != "mint":
                parent.setdefault(a, a)
        if "mint" not in (r["from_id"], r["to_id"]) and r["from_id"] != r["to_id"]:
            a, b = find(r["from_id"]), find(r["to_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    exp = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.account_id: (r.component, r.size) for r in ledger.counterparty_components(spark, sf_small).collect()}
    assert got == exp


def test_pagerank_matches_power_iteration(spark, sf_small):
    rows = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    edges = {}
    for r in rows:
        if "mint" in (r["from_id"], r["to_id"]) or r["from_id"] == r["to_id"]:
            continue
        edges[(r["from_id"], r["to_id"])] = edges.get((r["from_id"], r["to_id"]), 0.0) + r["amount"]
    nodes = sorted({a for e in edges for a in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {x.account_id: x.rank for x in ledger.account_flow_rank(spark, sf_small).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, i in ix.items():
        assert got[node] == pytest.approx(r[i], abs=1e-9)


def test_heavy_senders_bounds(spark, odd_dir):
    msgs = read_parquet_rows(f"{odd_dir}/request_messages.parquet")
    counts = {}
    for m in msgs:
        st, _, _, rec = rm.decode(m["msg_value"])
        if st == "OK":
            counts[rec["from_id"]] = counts.get(rec["from_id"], 0) + 1
    total = sum(counts.values())
    got = {r.from_id: r.est_share for r in requests.approx_heavy_senders(spark, odd_dir).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.009 * total:
            assert s not in got
    for s, share in got.items():
        assert abs(share - counts[s] / total) <= 0.001


def test_quantiles_are_amounts_within_rank_error(spark, sf_small):
    rows = read_parquet_rows(f"{sf_small}/transfer_ledger.parquet")
    by_type = {}
    for r in rows:
        by_type.setdefault(r["pool_type"], []).append(r["amount"])
    for r in ledger.approx_amount_quantiles(spark, sf_small).collect():
        vals = sorted(by_type[r.pool_type])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_counterparties_within_error(spark, odd_dir):
    rows = read_parquet_rows(f"{odd_dir}/transfer_ledger.parquet")
    exact = {}
    for r in rows:
        exact.setdefault(r["from_id"], set()).add(r["to_id"])
    got = {r.from_id: r.receivers for r in ledger.approx_distinct_counterparties(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        if len(s) < 10:
            assert got[k] == len(s)
        else:
            assert abs(got[k] - len(s)) <= 0.05 * len(s)


def test_accounts_without_flow_are_ranked_and_clustered(spark):
    from helpers import ledger_row, uid, write_tables
    from ledgerflow.plans import ledger
    rows = [ledger_row(uid(1), "mint", "alone", 5, 1), ledger_row(uid(2), "a", "b", 0, 2), ledger_row(uid(3), "b", "c", 4, 3)]
    base = write_tables(spark, {"transfer_ledger": rows})
    ranks = {r.account_id: r["rank"] for r in ledger.account_flow_rank(spark, base).collect()}
    assert set(ranks) == {"alone", "a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9
    assert ranks["a"] == ranks["b"] == ranks["alone"] < ranks["c"]
    clusters = {r.account_id: (r.component, r["size"]) for r in ledger.counterparty_components(spark, base).collect()}
    assert clusters == {"alone": ("alone", 1), "a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_pagerank_rounds_work_on_numbers(spark, monkeypatch):
    from ledgerflow.operators import graph
    kept, stage_table = [], graph.stage_table
    monkeypatch.setattr(graph, "stage_table", lambda df, name: kept.append((name, dict(df.dtypes))) or stage_table(df, name))
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 2.0)], "src string, dst string, weight double")
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(edges).collect()}
    assert set(ranks) == {"a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9
    rounds = [types for name, types in kept if name in ("visits", "flow-shares")]
    assert rounds and not any("string" in types.values() for types in rounds)
