"""Plan shape: no row-at-a-time Python UDFs and no Cartesian products, filters and column
pruning reach the scans."""

import pytest

from ledgerflow.plans import ledger, processing, requests


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [requests.decode_transfers, requests.throttle_requests, processing.attach_balance_as_of,
                                processing.balance_gate_outcomes, ledger.running_balances,
                                ledger.daily_closing_balances, requests.previous_transfer])
def test_no_python_row_udf_or_cartesian(spark, sf_small, fn):
    p = _plan(fn(spark, sf_small))
    assert "BatchEvalPython" not in p
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p


def test_column_pruning_reaches_scan(spark, sf_small):
    p = _plan(ledger.outflow_by_account(spark, sf_small))
    assert "ReadSchema: struct<from_id:string,amount:double>" in p


def test_period_filter_pushed_to_scan(spark, sf_small):
    p = _plan(processing.ledger_request_reconciliation(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ts_ms), GreaterThanOrEqual(ts_ms,1769904000000)]" in p
