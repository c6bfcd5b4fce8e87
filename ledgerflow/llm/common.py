"""What the corpus operators share: table readers, staged intermediates and Arrow helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ship_library, stage_table
from ledgerflow.sources.tables import table_path

# xxhash64 values are split into this many equal steps when rows are sampled by key
SAMPLE_STEPS = 1_000_000


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the stored corpus tables (documents, pages, benchmark, labels)."""
    return spark.read.parquet(table_path(base_dir, name))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                rows_at_once: int = 1 << 31) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``, in parts of ``rows_at_once``; batches without rows are passed over."""
    ship_library(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows_at_once):
                yield work(batch.slice(first, rows_at_once))

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """A text column as Python strings, null as the empty string."""
    return [t or "" for t in column.to_pylist()]


def in_sample(key: Column, share: Column | float, seed: int) -> Column:
    """True for about ``share`` of all keys, always the same ones for a seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SAMPLE_STEPS)) < F.lit(SAMPLE_STEPS) * share


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones stand for themselves, the
    others, in order, for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """What ``make`` returns for a word, remembered. Long words are made anew each time, and all is forgotten
    once ``size`` words are held, so that memory stays bounded."""

    def __init__(self, make: Callable, size: int = 400_000, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest

    def __missing__(self, word: str):
        value = self.make(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[word] = value
        return value


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


__all__ = ["corpus_table", "map_batches", "texts", "in_sample", "unused_name", "Remembered", "byte_letters", "stage_table", "SAMPLE_STEPS"]
