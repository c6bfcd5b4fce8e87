"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are equal when they are identical after lower-casing A to Z. A Misra-Gries summary finds the
digests that may make up more than a given share of all rows; an exact count confirms them, and
the few confirmed ones are broadcast, so that their copies are settled where they are read. All
other digests are grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, stage_table, unused_name

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# a digest on more than this share of all rows is frequent; at most 1 / share digests can be
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A to Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower())), 256)


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the documents with an equal text. Null texts are equal to
    empty ones. A null id loses to any other; if a group has only null ids, ``keep_id`` is null and
    its rows are kept. Rows repeated with the same id and text are all labelled kept;
    ``remove_copies`` leaves one of them. Other columns of ``docs`` are ignored.
    """
    rows = stage_table(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                       "digests")
    candidates = rows.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = rows.count() * frequent_share
    frequent = stage_table(
        rows.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > least), "frequent-digests")
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
              .withColumn("keep_id", F.max("doc_id").over(group))
              .withColumn("group_size", F.count("*").over(group)))
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def remove_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    digest = unused_name(docs, "text_digest")
    kept = label_copies(docs, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    own = docs.withColumn(digest, text_digest(F.col(text_col)))
    return (own.join(kept, own[id_col].eqNullSafe(kept["kept_id"]) & (own[digest] == kept["kept_digest"]), "left_semi")
            .dropDuplicates([id_col, digest]).drop(digest))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return label_copies(corpus_table(spark, base_dir, "documents"))


DOCUMENT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
