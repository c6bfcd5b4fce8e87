"""Small-table builders for tests: write rows with the declared schemas into a fresh folder."""

from __future__ import annotations

import json
import tempfile

import pyarrow.parquet as pq

from ledgerflow import schemas

TABLE_NAMES = ["request_messages", "gateway_messages", "ingress_requests", "account_cdc", "transfer_ledger", "balance_rules"]


def write_tables(spark, tables: dict) -> str:
    """Write each given table (list of tuples or dicts) and empty versions of the others."""
    out = tempfile.mkdtemp(prefix="ledgerflow-tables-")
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schemas.TABLES[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


def message(log_pos: int, value, key: bytes | None = None, ts_ms: int | None = None):
    """A request-topic row; ``value`` is a dict (serialised) or raw text."""
    import datetime as dt
    text = value if isinstance(value, str) else json.dumps(value)
    kts = dt.datetime.fromtimestamp((ts_ms or 0) / 1000, tz=dt.timezone.utc)
    return (log_pos, "transfer_requests", 0, log_pos, kts, key, text.encode("utf-8"))


def transfer(tid: str, frm, to, amount, ts_ms, pool_id="p1", pool_type="easy"):
    return {"id": tid, "fromId": frm, "toId": to, "poolId": pool_id, "poolType": pool_type,
            "amount": amount, "timestamp": ts_ms}


def rule(seq, pool_type, min_balance, ts_ms=0):
    return (seq, pool_type, float(min_balance), ts_ms)


def ledger_row(tid, frm, to, amount, ts_ms, pool_id="p1", pool_type="easy"):
    return (tid, frm, to, pool_id, pool_type, float(amount), ts_ms)


def read_parquet_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"
