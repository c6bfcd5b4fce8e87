"""Decoding the transfer request topic into typed transfer rows.

A message is usable only when its value binds cleanly to the transfer record: one flat JSON
object whose keys are all transfer fields (none repeated), a UUID ``id``, a string sender,
string-or-null text fields and unquoted numbers for ``amount`` and ``timestamp``. Anything else
is quarantined as MALFORMED instead of failing the job. A missing ``amount`` reads as 0.0 and a
missing ``timestamp`` as 0, as the record's primitive fields would.

The whole check runs inside the JVM. ``try_parse_json`` rejects broken JSON, ``NaN`` and repeated keys;
one anchored regular expression rejects trailing content; and one test of the parsed value's schema
decides whether all members fit. Only messages that fail are looked at member by member.

Most messages are as ``sinks.transfer_json`` writes them: all members, in order, with plain values. One regular
expression tells that they are usable, and they are read straight into their columns, without the steps above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.text import UUID_PATTERN

# Defect labels of a quarantined message, in the order they are tested.
BAD_JSON = "BAD_JSON"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
BAD_TYPE = "BAD_TYPE"
NULL_SENDER = "NULL_SENDER"
BAD_ID = "BAD_ID"

_TEXT_FIELDS = ["id", "fromId", "toId", "poolId", "poolType"]
_VALUES = ["v_id", "v_from", "v_to", "v_pool", "v_type", "v_amount", "v_ts"]
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# One JSON object with scalar members only, and nothing after it (possessive quantifiers keep
# the match linear even for multi-kilobyte values).
_STR = r'"(?:[^"\\]|\\.)*+"'
_NUM = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VAL = rf"(?:{_STR}|{_NUM}|true|false|null)"
_MEMBER = rf"{_STR}[ \t\r\n]*+:[ \t\r\n]*+{_VAL}"
FLAT_OBJECT_PATTERN = (
    rf"^[ \t\r\n]*+\{{[ \t\r\n]*+(?:{_MEMBER}(?:[ \t\r\n]*+,[ \t\r\n]*+{_MEMBER})*+)?"
    rf"[ \t\r\n]*+\}}[ \t\r\n]*+\z"
)

# A usable message with all members in their usual order, unescaped ASCII text and numbers that a double or a long
# holds exactly as written.
_PLAIN_TEXT = r'"[ !#-\[\]-~]*+"'
_PLAIN_VALUES = dict.fromkeys(_TEXT_FIELDS, rf"(?:{_PLAIN_TEXT}|null)") | {
    "id": '"' + UUID_PATTERN.removeprefix("^").removesuffix(r"\z") + '"', "fromId": _PLAIN_TEXT,
    "amount": r"(?:0|[1-9][0-9]{0,9}+)(?:\.[0-9]{1,5}+)?", "timestamp": r"(?:0|[1-9][0-9]{0,17}+)"}
PLAIN_PATTERN = r"^\{" + ", ?".join(f'"{name}": ?{_PLAIN_VALUES[name]}' for name in schemas.TRANSFER_WIRE_FIELDS) + r"\}\z"
_PLAIN_SCHEMA = ", ".join(f"{name} " + {"amount": "double", "timestamp": "bigint"}.get(name, "string")
                          for name in schemas.TRANSFER_WIRE_FIELDS)


def _materialize(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` exactly once per row.

    Catalyst substitutes a projected expression into every filter and column that refers to it,
    which would parse each message many times. A one-element ``inline`` (a Generate node) is a
    boundary it does not inline across, so the expensive values are computed once and later
    steps read them as plain columns.
    """
    row = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))


def _usable_schema() -> str:
    """Pattern of the schema string of an object whose members all fit the transfer record. Members are
    listed in the order of their names."""
    kinds = dict.fromkeys(_TEXT_FIELDS, "STRING|VOID") | {
        "amount": r"DECIMAL\([0-9,]+\)|DOUBLE|FLOAT|VOID|" + "|".join(_INTEGER_TYPES),
        "timestamp": "VOID|" + "|".join(_INTEGER_TYPES), "fromId": "STRING"}
    members = "".join(rf"(?:{name}: (?:{kinds[name]})(?:, |>))" + ("" if name == "fromId" else "?")
                      for name in sorted(kinds))
    return rf"^OBJECT<{members}\z"


def _is_whole(text: Column) -> Column:
    """Whether nothing follows the JSON value in ``text``, whatever it nests: put in an object in front of
    a member with an unforeseeable name, both must be found."""
    mark = F.sha2(text, 256)
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"'), mark, F.lit('":0}'))
    return F.coalesce(F.try_parse_json(wrapped).isNotNull() & F.array_contains(F.json_object_keys(wrapped), mark)
                      & (F.size(F.json_object_keys(wrapped)) == 2), F.lit(False))


def classified(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Messages with candidate values ``v_*``, ``defect`` and ``defect_field`` columns."""
    text = F.col("msg_value").cast("string")
    # null unless the message is plain; the other steps pass plain messages by
    step0 = _materialize(
        messages, list(dict.fromkeys([*keep, "msg_value"])),
        plain=F.from_json(F.when(text.rlike(PLAIN_PATTERN), text), _PLAIN_SCHEMA))
    is_plain = F.col("plain").isNotNull()
    step1 = _materialize(
        step0, list(dict.fromkeys([*keep, "msg_value", "plain"])),
        parsed=F.when(~is_plain, F.try_parse_json(text)),
        flat=is_plain | F.coalesce(text.rlike(FLAT_OBJECT_PATTERN), F.lit(False)),
    )
    p = F.col("parsed")

    def value(name: str, kind: str) -> Column:
        return F.when(is_plain, F.col("plain")[name]).otherwise(F.try_variant_get(p, f"$.{name}", kind))

    step2 = _materialize(
        step1, list(dict.fromkeys([*keep, "msg_value", "flat"])),
        is_plain=is_plain,
        whole=F.coalesce(F.schema_of_variant(p), F.lit("")),
        # candidate values, kept only when the message turns out usable
        v_id=value("id", "string"),
        v_from=value("fromId", "string"),
        v_to=value("toId", "string"),
        v_pool=value("poolId", "string"),
        v_type=value("poolType", "string"),
        v_amount=value("amount", "double"),
        v_ts=value("timestamp", "bigint"),
    )
    whole = F.col("whole")
    usable = F.col("is_plain") | (
        F.col("flat") & whole.rlike(_usable_schema()) & F.coalesce(F.col("v_id").rlike(UUID_PATTERN), F.lit(False)))

    # for the others: the members' names and JSON types, from the schema string
    # ("OBJECT<amount: DECIMAL(4,2), fromId: STRING, ...>"); empty when a member is absent
    def type_of(name: str) -> Column:
        return F.regexp_extract(whole, rf"(?:^OBJECT<|, ){name}: ([A-Z_]+)", 1)

    step3 = _materialize(
        step2, keep + _VALUES, usable=usable,
        keys=F.when(~usable & whole.startswith("OBJECT<") & (F.col("flat") | _is_whole(text)), F.json_object_keys(text)),
        types=F.when(~usable, F.struct(*(type_of(w).alias(w) for w in schemas.TRANSFER_WIRE_FIELDS))))
    unknown = F.array_except(F.col("keys"), F.array(*[F.lit(k) for k in schemas.TRANSFER_WIRE_FIELDS]))
    t = F.col("types")
    allowed = dict.fromkeys(_TEXT_FIELDS, ["STRING"]) | {
        "amount": ["DOUBLE", "FLOAT", "DECIMAL", *_INTEGER_TYPES], "timestamp": _INTEGER_TYPES}
    bad_type_field = F.coalesce(*[F.when(~t[w].isin("", "VOID", *allowed[w]), F.lit(w)) for w in schemas.TRANSFER_WIRE_FIELDS])

    def v(defect: str, field: Column) -> Column:
        return F.struct(F.lit(defect).alias("d"), field.cast("string").alias("f"))

    verdict = F.when(~F.col("usable"), (
        F.when(F.col("keys").isNull(), v(BAD_JSON, F.lit(None)))
        .when(F.size(unknown) > 0, v(UNKNOWN_FIELD, F.array_min(unknown)))
        .when(bad_type_field.isNotNull(), v(BAD_TYPE, bad_type_field))
        .when(t["fromId"].isin("", "VOID"), v(NULL_SENDER, F.lit("fromId")))
        .otherwise(v(BAD_ID, F.lit("id")))))
    step4 = _materialize(step3, keep + _VALUES, verdict=verdict)
    return step4.select(*keep, *_VALUES, F.col("verdict.d").alias("defect"), F.col("verdict.f").alias("defect_field"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode raw request messages (``log_pos``, ``msg_value``, ...) into transfer rows.

    One row per message: ``log_pos``, ``seq`` (= ``log_pos``, the arrival order), the seven
    transfer columns, ``status`` (OK or MALFORMED) and ``defect``/``defect_field`` for
    quarantined rows. Value columns are null on MALFORMED rows. Columns named in ``keep`` are
    carried through unchanged.
    """
    keep = keep or []
    c = classified(messages, ["log_pos"] + keep)
    ok = F.col("defect").isNull()

    def value(name: str) -> Column:
        return F.when(ok, F.col(name))

    return c.select(
        "log_pos",
        F.col("log_pos").alias("seq"),
        value("v_id").alias("id"),
        value("v_from").alias("from_id"),
        value("v_to").alias("to_id"),
        value("v_pool").alias("pool_id"),
        value("v_type").alias("pool_type"),
        F.when(ok, F.coalesce(F.col("v_amount"), F.lit(0.0))).alias("amount"),
        F.when(ok, F.coalesce(F.col("v_ts"), F.lit(0).cast("bigint"))).alias("ts_ms"),
        F.when(ok, F.lit(schemas.OK)).otherwise(F.lit(schemas.MALFORMED)).alias("status"),
        *keep,
        "defect",
        "defect_field",
    )


DECODED_COLUMNS = [f.name for f in schemas.DECODED_TRANSFER.fields]


def decode_transfers(messages: DataFrame) -> DataFrame:
    """The decoded request topic with exactly the transfer columns and status."""
    return decode_messages(messages).select(*DECODED_COLUMNS)


def ok_transfers(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the requests that decoded cleanly."""
    cols = DECODED_COLUMNS + list(keep or [])
    return decode_messages(messages, keep).filter(F.col("status") == schemas.OK).select(*cols)


_NUMBER_TEXT = rf"^{_NUM}\z"


def in_current_format(text: Column) -> Column:
    """A request message's JSON object rewritten in the current format: ``from`` and ``to`` get their present
    names unless those are taken, other unknown members go, and quoted numbers lose their quotes."""
    p = F.try_parse_json(text)

    def member(name: str) -> Column:
        return F.try_variant_get(p, f"$.{name}", "variant")

    def written(name: str) -> Column:
        value = member(name)
        if name in ("fromId", "toId"):
            value = F.coalesce(value, member(name.removesuffix("Id")))
        as_json = F.to_json(value)
        if name in ("amount", "timestamp"):
            quoted = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
            as_json = F.when(quoted.rlike(_NUMBER_TEXT), quoted).otherwise(as_json)
        return F.concat(F.lit(f'"{name}":'), as_json)

    return F.concat(F.lit("{"), F.concat_ws(",", *map(written, schemas.TRANSFER_WIRE_FIELDS)), F.lit("}"))


def repair_messages(messages: DataFrame) -> DataFrame:
    """Every quarantined message with ``msg_value`` rewritten in the current format and what it then decodes
    to: ``log_pos, repaired, msg_value`` and the transfer's columns. Messages that are broken JSON, or still
    don't fit after that, have ``repaired`` false, their own ``msg_value`` and no transfer."""
    bad = decode_messages(messages, ["msg_value"]).filter(F.col("status") == schemas.MALFORMED).select(
        "log_pos", "defect", F.col("msg_value").alias("original"))
    text = F.when(F.col("defect") != BAD_JSON, in_current_format(F.col("original").cast("string")))
    again = decode_messages(_materialize(bad, ["log_pos", "original"], msg_value=text.cast("binary")),
                            ["original", "msg_value"])
    repaired = F.col("status") == schemas.OK
    return again.select("log_pos", repaired.alias("repaired"),
                        F.when(repaired, F.col("msg_value")).otherwise(F.col("original")).alias("msg_value"),
                        *schemas.TRANSFER_COLUMNS)
