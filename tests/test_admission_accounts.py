import datetime as dt

from helpers import write_tables
from ledgerflow.plans import accounts


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def _cdc(off, op, acct, pool, lsn, commit_ms):
    after = None if op == "d" else (acct, pool)
    before = (acct, pool) if op == "d" else None
    src = ("postgresql", "db", "public", "accounts", lsn, lsn, commit_ms, "false")
    return (off, op, before, after, src, commit_ms + 5)


def _form(no, frm, to, pool, ptype, amount, ms=10_000, endpoint="blocking", client_id=None):
    return (no, _ts(ms), endpoint, frm, to, pool, ptype, amount, client_id, None)


# Made-up account changes and transfer forms for the tests.
CDC = [
    _cdc(0, "r", "a", "p1", 10, 1000),
    _cdc(1, "r", "b", "p1", 11, 1000),
    _cdc(2, "u", "a", "p2", 13, 5000),     # a moves to p2 at 5000
    _cdc(3, "u", "b", "p9", 12, 5000),     # same commit time, lower lsn: loses to lsn 13? (other account)
    _cdc(4, "d", "b", "p9", 14, 6000),     # deletes never remove
    _cdc(5, "u", "a", "p2", 13, 5000),     # a repeated delivery
]


def test_sync_accounts_latest_by_lsn(spark):
    base = write_tables(spark, {"account_cdc": CDC})
    got = {r.id: (r.pool_id, r.lsn) for r in accounts.sync_accounts(spark, base).collect()}
    assert got == {"a": ("p2", 13), "b": ("p9", 12)}
    moves = {(r.id, r.old_pool_id, r.new_pool_id) for r in accounts.account_pool_moves(spark, base).collect()}
    assert moves == {("a", "p1", "p2"), ("b", "p1", "p9")}
    q = {r.cdc_offset: r.reason for r in accounts.extract_after_image(spark, base).collect()}
    assert q[4] == "NO_AFTER_IMAGE" and q[0] is None


def test_write_decoded(spark, sf_small, tmp_path):
    from ledgerflow.plans import requests
    paths = requests.write_decoded(spark, sf_small, str(tmp_path / "dec"))
    d = requests.decode_transfers(spark, sf_small)
    assert spark.read.parquet(paths["requests"]).count() == d.filter("status = 'OK'").count()
    assert spark.read.parquet(paths["quarantine"]).count() == d.filter("status = 'MALFORMED'").count()
