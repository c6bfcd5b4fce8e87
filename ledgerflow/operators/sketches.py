"""Bounded-memory summaries that merge across partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, col: str, threshold: float, error: float = 0.0005) -> DataFrame:
    """Values holding at least ``threshold`` of the rows, with estimated shares.

    Each partition keeps a Misra-Gries summary of at most ``ceil(1/error)`` counters, updated
    batch by batch (memory never depends on the number of distinct values). Summaries are
    added together, which undercounts any value by at most ``error * N``; values whose
    estimate reaches ``threshold - error`` are reported, so every value at or above the
    threshold is found and none below ``threshold - error`` is. The share is centred in its
    error band.
    """
    from ledgerflow.session import ship_library, stage_table
    ship_library(df.sparkSession)
    k = int(np.ceil(1.0 / error))
    schema = T.StructType([T.StructField("value", df.schema[col].dataType),
                           T.StructField("count", T.LongType()), T.StructField("n", T.LongType())])

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            v = pdf[col]
            n += len(v)
            counts = counts.add(v.value_counts(dropna=False), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"value": counts.index, "count": counts.to_numpy(dtype="int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({"value": [None], "count": [0], "n": [n]})], ignore_index=True)

    s = stage_table(df.select(col).mapInPandas(summarise, schema), "summary")
    total = s.select(F.sum("n")).scalar()
    merged = s.filter(F.col("count") > 0).groupBy("value").agg(F.sum("count").alias("c"))
    est = F.col("c") / total + F.lit(error / 2)
    return (merged.filter(F.col("c") >= (F.lit(threshold - error) * total))
            .select(F.col("value").alias(col), est.alias("est_share")))
