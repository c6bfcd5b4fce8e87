"""Per-sender throttling: after a request passes, the sender's requests fail for a window.

A verdict depends on the sender's last *pass*, and failures do not extend the period, so it cannot be
written as a window function. It is exact and distributed all the same:

1. Only the first row of a sender in a millisecond can pass, so the rows shrink to distinct times.
   A bucket (one sender, one hour) then has a bounded size, however busy the sender is.
2. What a bucket does to the ones after it depends only on the last pass before it. Each bucket states
   that as a short table: "if the first pass is at or before this time, the last pass is at that one".
   Chains of passes soon run into each other, so few lines are left.
3. One pass over these tables, in order, tells every bucket the last pass before it.
4. Each bucket marks its passes, and the verdicts are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import DEFAULT_BUCKET_MS
from ledgerflow.session import ship_library, stage_table


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut sorted batches (columns ``k, bucket, t, ...``) so that no bucket is split, each with the
    positions where its buckets start."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
        if not len(table):
            continue
        k, bucket = table["k"], table["bucket"]
        new = pc.or_(pc.not_equal(k[1:], k[:-1]), pc.not_equal(bucket[1:], bucket[:-1]))
        starts = np.flatnonzero(np.r_[True, new.to_numpy()])
        if len(starts) > 1:
            yield table[:starts[-1]], starts[:-1]
        held = table[starts[-1]:]
    if held is not None:
        yield held, np.zeros(1, np.int64)


class _Chains:
    """Times of whole buckets, and for each time the next one that passes if it passes itself."""

    def __init__(self, table: pa.Table, starts: np.ndarray, bucket_ms: int, window_ms: int):
        self.t = table["t"].to_numpy()
        self.starts, self.ends = starts, np.append(starts[1:], len(table))
        self.group = np.repeat(np.arange(len(starts)), self.ends - starts)
        self.end = self.ends[self.group]
        # one increasing axis for all buckets, with a window's room between them
        self.room = bucket_ms + window_ms + 1
        self.base = table["bucket"].to_numpy()[starts] * bucket_ms
        self.axis = self.group * self.room + self.t - self.base[self.group]
        self.next = np.minimum(np.searchsorted(self.axis, self.axis + window_ms), self.end)

    def first_from(self, times: np.ndarray) -> np.ndarray:
        """Per bucket the first position at or after its own one of ``times`` (the bucket's end if none)."""
        offset = np.clip(times - self.base, 0, self.room - 1)
        return np.minimum(np.searchsorted(self.axis, np.arange(len(self.starts)) * self.room + offset), self.ends)

    def last_passes(self) -> np.ndarray:
        """For each position the last pass of the chain that starts there."""
        last = np.where(self.next >= self.end, np.arange(len(self.t)), self.next)
        while True:
            further = last[last]
            if np.array_equal(further, last):
                return last
            last = further


def throttle(rows: DataFrame, key: str = "from_id", ts: str = "ts_ms", seq: str = "seq",
             window_ms: int = 5_000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``passes`` and ``last_pass_ms`` to every row.

    Per ``key``, in ``(ts, seq)`` order, a row passes when the key has no earlier pass or
    ``ts - last pass >= window_ms``. ``last_pass_ms`` is the time of the latest passing row at or before
    this one. Late rows are judged in time order like any other. A row without a key always passes.
    ``rows`` is read twice, so pass a stored table.
    """
    own_time = F.col(ts).cast("long")
    if window_ms <= 0:
        return rows.withColumn("passes", F.lit(True)).withColumn("last_pass_ms", own_time)
    ship_library(rows.sparkSession)
    bucket_ms = max(bucket_ms, window_ms)
    times = (rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("k"), own_time.alias("t"))
             .agg(F.min(seq).alias("first_seq"))
             .withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_ms)).cast("long")))
    times = stage_table(times.select("k", "bucket", "t", "first_seq"), "throttle-times")
    key_type = rows.schema[key].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_buckets(batches):
            chains = _Chains(table, starts, bucket_ms, window_ms)
            last = chains.last_passes()
            # a pass before the bucket blocks at most its first window, so the first pass lies there or right after
            at = np.arange(len(last))
            first = at <= chains.first_from(chains.base + window_ms)[chains.group]
            line_ends = np.r_[(last[1:] != last[:-1]) | (chains.group[1:] != chains.group[:-1]) | ~first[1:], True]
            kept = np.flatnonzero(first & line_ends)
            yield from table.select(["k", "bucket"]).take(kept).append_column(
                "upto", pa.array(chains.t[kept])).append_column(
                "last", pa.array(chains.t[last[kept]])).combine_chunks().to_batches()

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bucket, before, last, found = None, None, None, None, False
        for batch in batches:
            out = []
            for k, b, upto, end in zip(*(column.to_pylist() for column in batch.columns)):
                if k != own:
                    own, bucket, last = k, None, None
                if b != bucket:
                    bucket, before, found = b, last, False
                    out.append((k, b, before))
                if not found and (before is None or upto >= before + window_ms):
                    last, found = end, True
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field(0).type),
                                              *(pa.array(c, pa.int64()) for c in columns[1:])], ["k", "bucket", "before"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_buckets(batches):
            chains = _Chains(table, starts, bucket_ms, window_ms)
            before = table["before"].take(starts)
            known = before.is_valid().to_numpy()
            entry = before.fill_null(0).to_numpy()
            at = np.where(known, chains.first_from(entry + window_ms), starts)
            ends, passes = chains.ends, np.zeros(len(chains.t), bool)
            while len(at):
                live = at < ends
                at, ends = at[live], ends[live]
                passes[at] = True
                at = chains.next[at]
            latest = np.maximum.accumulate(np.where(passes, np.arange(len(passes)), -1))
            inside = latest >= starts[chains.group]
            last = np.where(inside, chains.t[latest], entry[chains.group])
            yield from table.select(["k", "t", "first_seq"]).append_column("pass", pa.array(passes)).append_column(
                "last_pass_ms", pa.array(last)).combine_chunks().to_batches()

    lines = times.select("k", "bucket", "t").repartition("k", "bucket").sortWithinPartitions("k", "bucket", "t") \
        .mapInArrow(summarise, f"k {key_type}, bucket long, upto long, last long")
    entries = lines.repartition("k").sortWithinPartitions("k", "bucket", "upto").mapInArrow(
        enter, f"k {key_type}, bucket long, before long")
    seq_type = times.schema["first_seq"].dataType.simpleString()
    verdicts = times.join(entries, ["k", "bucket"]).select("k", "bucket", "t", "first_seq", "before") \
        .repartition("k", "bucket").sortWithinPartitions("k", "bucket", "t").mapInArrow(
        judge, f"k {key_type}, t long, first_seq {seq_type}, pass boolean, last_pass_ms long")
    passes = F.coalesce(F.col("pass") & (F.col(seq) == F.col("first_seq")), F.col(key).isNull())
    return rows.join(verdicts, (F.col(key) == F.col("k")) & (own_time == F.col("t")), "left").select(
        *rows.columns, passes.alias("passes"),
        F.coalesce("last_pass_ms", own_time).alias("last_pass_ms"))
