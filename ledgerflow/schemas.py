"""Declared schemas, wire names, statuses and reasons shared by all jobs.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- stored tables -----------------------------------------------------------------

REQUEST_MESSAGES = T.StructType([
    T.StructField("log_pos", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

INGRESS_REQUESTS = T.StructType([
    T.StructField("request_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("to_id", T.StringType()),
    T.StructField("pool_id", T.StringType()),
    T.StructField("pool_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("client_tx_id", T.StringType()),
    T.StructField("client_ts_ms", T.LongType()),
])

ACCOUNT_ROW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("poolid", T.StringType()),
])

CHANGE_SOURCE = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

ACCOUNT_CDC = T.StructType([
    T.StructField("cdc_offset", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", ACCOUNT_ROW),
    T.StructField("after", ACCOUNT_ROW),
    T.StructField("source", CHANGE_SOURCE),
    T.StructField("ts_ms", T.LongType()),
])

TRANSFER_LEDGER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("to_id", T.StringType()),
    T.StructField("pool_id", T.StringType()),
    T.StructField("pool_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])

BALANCE_RULES = T.StructType([
    T.StructField("rule_seq", T.LongType()),
    T.StructField("pool_type", T.StringType()),
    T.StructField("min_balance", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])

TABLES = {
    "request_messages": REQUEST_MESSAGES,
    "gateway_messages": REQUEST_MESSAGES,
    "ingress_requests": INGRESS_REQUESTS,
    "account_cdc": ACCOUNT_CDC,
    "transfer_ledger": TRANSFER_LEDGER,
    "balance_rules": BALANCE_RULES,
}

# --- the transfer record -----------------------------------------------------------

# Wire names of the transfer record's JSON fields, in record order, and our column names.
TRANSFER_WIRE_FIELDS = ["id", "fromId", "toId", "poolId", "poolType", "amount", "timestamp"]
TRANSFER_COLUMNS = ["id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms"]
WIRE_TO_COLUMN = dict(zip(TRANSFER_WIRE_FIELDS, TRANSFER_COLUMNS))

DECODED_TRANSFER = T.StructType([
    T.StructField("log_pos", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("to_id", T.StringType()),
    T.StructField("pool_id", T.StringType()),
    T.StructField("pool_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("status", T.StringType()),
])

DECISION_COLUMNS = ["log_pos", "id", "from_id", "to_id", "pool_id", "pool_type", "amount", "ts_ms",
                    "balance", "min_balance", "prev_id", "status", "reason"]

# --- statuses and reasons ----------------------------------------------------------

OK = "OK"
MALFORMED = "MALFORMED"

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
DROPPED = "DROPPED"
QUARANTINED = "QUARANTINED"

ADMITTED = "ADMITTED"
REFUSED = "REFUSED"

# The three error kinds of the error feed, as the processing job names them.
TOO_MANY_REQUESTS = "TOO_MANY_REQUESTS"
INSUFFICIENT_BALANCE = "INSUFFICIENT_BALANCE"
TRANSFER_IN_PROGRESS = "TRANSFER_IN_PROGRESS"
ERROR_REASONS = [TOO_MANY_REQUESTS, INSUFFICIENT_BALANCE, TRANSFER_IN_PROGRESS]

# Our own labels for rows the processing job cannot judge.
SELF_TRANSFER = "SELF_TRANSFER"
NO_RULE = "NO_RULE"
NO_AFTER_IMAGE = "NO_AFTER_IMAGE"

# Admission messages, worded as the admission service words them.
MSG_FROM_BLANK = "from may not be blank"
MSG_TO_BLANK = "to may not be blank"
MSG_POOL_BLANK = "pool may not be blank"
MSG_POOL_TYPE_BLANK = "poolType may not be blank"
MSG_CHEATING = "Cheating..."
MSG_NOT_IN_POOL = "Account not in pool"

# Default minimum balances per pool type, re-emitted by the rule source on every start.
DEFAULT_RULES = [("easy", -40.0), ("medium", 0.0), ("hard", 40.0)]

# The account that funds all others; it belongs to no pool.
MINT_ACCOUNT = "mint"

# Defaults of the processing job.
THROTTLE_WINDOW_MS = 5_000
OPENING_BEFORE_MS = 1_769_904_000_000  # 2026-02-01T00:00:00Z, start of the request period
