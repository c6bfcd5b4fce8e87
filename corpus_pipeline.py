"""Prepare the documents of a corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, base_dir)``, works on all documents that the stage before it kept, and
returns a DataFrame. All but the last return the columns of ``documents``; the last one returns the
documents' piece ids and the texts that they decode to, with a digest of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, exact_dedup, language_id, pieces, simhash
from ledgerflow.llm.common import corpus_table, stage_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language can't be told (no text, or none with a letter)."""
    return language_id.remove_undetermined(docs, language_id.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    return decontamination.remove_contaminated(docs, corpus_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode what is left."""
    return pieces.with_digests(pieces.encode_texts(docs))


STAGES = [
    ("language", keep_known_languages),
    ("copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``; each result is stored before the next stage reads it."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
