"""Analytics and reconciliation on small tables made up for these tests."""

import math

from helpers import ledger_row, message, transfer, uid, write_tables

from ledgerflow.plans import processing

FEBRUARY = 1769904000000


def test_requests_are_matched_with_ledger_entries(spark):
    at = FEBRUARY + 5
    sent = [(1, 2.0), (2, 2.0), (2, 2.0), (3, 2.0), (4, 2.0)]
    msgs = [message(pos, transfer(uid(i), "a", "b", amount, at)) for pos, (i, amount) in enumerate(sent)]
    led = [ledger_row(uid(2), "a", "b", 2.0, at), ledger_row(uid(3), "a", "b", 3.0, at), ledger_row(uid(5), "a", "b", 2.0, at),
           ledger_row(uid(5), "a", "b", 2.0, at), ledger_row(uid(4), "a", "b", 2.0, FEBRUARY - 1)]
    base = write_tables(spark, {"request_messages": msgs, "transfer_ledger": led})
    got = {r.id: tuple(r)[1:] for r in processing.ledger_request_reconciliation(spark, base).collect()}
    assert got == {uid(1): (1, 0, None), uid(2): (2, 1, True), uid(3): (1, 1, False), uid(4): (1, 0, None), uid(5): (0, 2, None)}
