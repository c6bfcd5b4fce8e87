"""Training shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked; the rank divided by the size of
the source says how far through the source a row lies. Sorting all rows by that fraction
interleaves the sources in proportion, so any run of consecutive rows has the mixture of the whole.
The order is cut into runs whose lengths differ by at most one row.

Ranks are exact without sorting in one task: rows fall into cells by hash (then by fraction),
are numbered within their cell, and the cells' counts add up to what comes before each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, stage_table

SHARDS = 24
ROWS_PER_CELL = 50_000


def _before(cell: str, *within: str) -> Column:
    """Rows in the cells before this one."""
    return F.coalesce(F.sum("n").over(Window.partitionBy(*within).orderBy(cell)
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def interleave(rows: DataFrame, shards: int = SHARDS, seed: int = 17, stratum: str = "source") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0, without gaps) to ``rows``.

    All columns of ``rows`` identify a row and break ties, so select few and short ones first; rows
    equal in all of them are interchangeable. A null stratum is a stratum of its own. The result has
    the columns of ``rows`` but for the stratum, which is replaced if ``shard`` or ``slot`` clash.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in (stratum, "shard", "slot")]
    row = F.struct(*names)
    mix = F.xxhash64(F.lit(seed), *names)
    rows = stage_table(rows.select(F.col(stratum).alias("stratum"), row.alias("row"), mix.alias("mix")), "shard-rows")
    total = rows.count()
    cells = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_CELL))
    hashed = rows.withColumn("cell", F.floor(F.shiftrightunsigned("mix", 33) * F.lit(cells) / F.lit(2 ** 31)))
    sizes = hashed.groupBy("stratum", "cell").agg(F.count("*").alias("n")).select(
        F.col("stratum").alias("s"), F.col("cell").alias("c"), _before("cell", "stratum").alias("before"),
        F.sum("n").over(Window.partitionBy("stratum")).alias("size"))
    order = Window.partitionBy("stratum", "cell").orderBy("mix", "row")
    ranked = hashed.withColumn("place", F.row_number().over(order)).join(
        sizes, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
    fraction = (F.col("before") + F.col("place") - 0.5) / F.col("size")
    ranked = stage_table(ranked.select("row", "mix", fraction.alias("fraction"),
                                       F.floor(fraction * cells).alias("cell")), "shard-ranks")
    starts = ranked.groupBy("cell").agg(F.count("*").alias("n")).select("cell", _before("cell").alias("before"))
    order = Window.partitionBy("cell").orderBy("fraction", "mix", "row")
    place = F.col("before") + F.col("place") - 1
    placed = ranked.withColumn("place", F.row_number().over(order)).join(starts, "cell").select("row", place.alias("place"))
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal all documents into shards of equal row counts (at most one apart) and equal source mixture.

    ``size`` is the text's length in UTF-8 bytes (null: none) plus 8 for its record header.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = corpus_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source")
    return interleave(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
