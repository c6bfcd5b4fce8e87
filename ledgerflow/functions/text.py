"""String tests and renderings used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is null or made only of characters U+0000..U+0020 (space, tab,
# control characters). Other Unicode spaces, such as the no-break space, are not blank.
_NOT_BLANK_CHAR = r"[^\x00-\x20]"

# Canonical textual UUID: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for null, empty and U+0000..U+0020-only strings."""
    return F.coalesce(~_c(col).rlike(_NOT_BLANK_CHAR), F.lit(True))


def java_double(col: Column | str) -> Column:
    """A double rendered as Java renders it (``12.0``, ``1.0E7``, ``1.0E-4``, ``NaN``)."""
    return _c(col).cast("string")


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """A lower-case UUID-shaped id derived from a namespace and key columns.

    The same inputs always give the same id, so a rerun or replay reproduces ids, while
    distinct keys give distinct ids (SHA-256 based, version nibble 5, RFC 4122 variant).
    """
    key = F.concat_ws("\u0001", F.lit(namespace), *[_c(p).cast("string") for p in parts])
    h = F.sha2(key, 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_c(ts_ms) / 86_400_000).cast("int"))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_c(ts))
