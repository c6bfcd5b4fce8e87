"""Per-key ordered scans that stay balanced when one key is very hot.

A window partitioned only by key sends every row of a key to one task, so a sender or account
holding a large share of all rows would serialise the job. These operators partition by
``(key, time bucket)`` instead: the window runs inside each bucket, and the only per-key step
left works on one summary row per bucket (a few hundred rows per key per month at the default
bucket of one hour), never on the key's raw rows.

Most keys have few rows, and for them a summary would be as large as the rows. Where the caller names the
``busy`` keys, only those are cut into buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000
# rows without a time read as 0 and would share one bucket; they are split by their position instead
POSITIONS_PER_BUCKET = 1_000_000
# a key with fewer rows than this never weighs on a task; no more than MOST_BUSY / 2 keys are told apart as busy
BUSY_ROWS = 100_000
MOST_BUSY = 10_000


def busy_keys(rows: DataFrame, *keys: str) -> list:
    """The values of the columns ``keys`` that occur in about ``BUSY_ROWS`` rows or more, found in one pass with
    a summary of bounded size. ``rows`` should be cheap to read. An uncertain count only changes how rows are
    spread over tasks, never a result."""
    found = rows.agg(*(F.expr(f"approx_top_k({key}, {MOST_BUSY // 2}, {MOST_BUSY})") for key in keys)).first()
    return sorted({top["item"] for column in found for top in column or [] if top["item"] is not None and top["count"] >= BUSY_ROWS})


def _is_cut(key: str, busy: list | None) -> Column:
    """Whether the rows of ``key`` are cut into buckets; rows without a key always are."""
    return F.lit(True) if busy is None else F.coalesce(F.col(key).isin(busy), F.lit(True))


def time_bucket(ts: str, seq: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """A bucket that never falls in ``(ts, seq)`` order: the hour (or ``bucket_ms``), and for rows at
    time 0 the range of positions. Those rows come before all later ones of their hour."""
    return F.struct(F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long").alias("span"),
                    F.when(F.col(ts) < 0, F.lit(-1)).when(F.col(ts) == 0, F.floor(F.col(seq) / POSITIONS_PER_BUCKET))
                    .otherwise(F.lit(1 << 60)).cast("long").alias("part"))


def with_neighbours(df: DataFrame, key: str, ts: str, seq: str, cols: list[str],
                    prev: bool = True, nxt: bool = True,
                    bucket_ms: int = DEFAULT_BUCKET_MS, busy: list | None = None) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>``: values of the row before/after in ``(ts, seq)`` order
    within the same key (null at the ends). Rows with a null key are their own key. Only ``busy`` keys
    are cut into buckets (all, by default)."""
    b = "__bucket"
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    x = df.withColumn(b, F.when(_is_cut(key, busy), time_bucket(ts, seq, bucket_ms))).withColumn("__payload", payload)
    w = Window.partitionBy(key, b).orderBy(ts, seq)
    if prev:
        x = x.withColumn("__prev_in", F.lag("__payload").over(w))
    if nxt:
        x = x.withColumn("__next_in", F.lead("__payload").over(w))
    # bucket heads and tails come from the windowed rows themselves (the row with no
    # predecessor / successor in its bucket), so both branches share the window's exchange
    # and the input is computed once
    aggs = []
    if prev:
        is_tail = F.col("__next_in").isNull() if nxt else F.lead(F.lit(1)).over(w).isNull()
        x = x.withColumn("__is_tail", is_tail)
        aggs.append(F.first(F.when(F.col("__is_tail"), F.col("__payload")), ignorenulls=True).alias("__tail"))
    if nxt:
        is_head = F.col("__prev_in").isNull() if prev else F.lag(F.lit(1)).over(w).isNull()
        x = x.withColumn("__is_head", is_head)
        aggs.append(F.first(F.when(F.col("__is_head"), F.col("__payload")), ignorenulls=True).alias("__head"))
    summary = x.filter(_is_cut(key, busy)).groupBy(key, b).agg(*aggs)
    wb = Window.partitionBy(key).orderBy(b)
    sel = [key, b]
    if prev:
        sel.append(F.lag("__tail").over(wb).alias("__prev_bucket"))
    if nxt:
        sel.append(F.lead("__head").over(wb).alias("__next_bucket"))
    summary = summary.select(*sel)
    x = x.join(summary, [key, b], "left")
    out_cols = []
    if prev:
        p = F.coalesce(F.col("__prev_in"), F.col("__prev_bucket"))
        out_cols += [p[c].alias(f"prev_{c}") for c in cols]
    if nxt:
        n = F.coalesce(F.col("__next_in"), F.col("__next_bucket"))
        out_cols += [n[c].alias(f"next_{c}") for c in cols]
    return x.select(*[F.col(c) for c in df.columns], *out_cols)


def with_running_sums(df: DataFrame, key: str, order: list[str], values: dict[str, Column],
                      bucket_col: Column, inclusive: bool = True, busy: list | None = None) -> DataFrame:
    """Add running sums per key in ``order``: for each output name, the sum of its value
    expression over the key's rows up to this row (or strictly before it when not
    ``inclusive``).

    ``bucket_col`` must be non-decreasing in ``order`` within a key (a time bucket of the
    first order column); it spreads a hot key's rows over many tasks. Only ``busy`` keys are cut
    into buckets (all, by default).
    """
    b = "__bucket"
    x = df.withColumn(b, F.when(_is_cut(key, busy), bucket_col))
    for name, expr in values.items():
        x = x.withColumn(f"__v_{name}", expr)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    for name in values:
        x = x.withColumn(f"__in_{name}", F.coalesce(F.sum(f"__v_{name}").over(w), F.lit(0).cast(x.schema[f"__v_{name}"].dataType)))
    # bucket totals from the windowed rows (sharing the window's exchange): the running sum
    # at the bucket's last row, plus that row's own value when the frame excludes it
    x = x.withColumn("__last", F.lead(F.lit(1)).over(Window.partitionBy(key, b).orderBy(*order)).isNull())
    totals = x.filter(_is_cut(key, busy)).groupBy(key, b).agg(*[
        F.first(F.when(F.col("__last"), F.col(f"__in_{n}") + (F.lit(0) if inclusive else F.coalesce(F.col(f"__v_{n}"), F.lit(0).cast(x.schema[f"__v_{n}"].dataType)))),
                ignorenulls=True).alias(f"__t_{n}") for n in values])
    wb = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, b, *[F.sum(f"__t_{n}").over(wb).alias(f"__off_{n}") for n in values])
    x = x.join(totals, [key, b], "left")
    outs = []
    for n in values:
        dt = x.schema[f"__v_{n}"].dataType
        outs.append((F.coalesce(F.col(f"__off_{n}"), F.lit(0).cast(dt)) + F.col(f"__in_{n}")).alias(n))
    return x.select(*[F.col(c) for c in df.columns], *outs)
