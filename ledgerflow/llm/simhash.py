"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

Fingerprints that differ in at most ``distance`` bits agree on two whole blocks when the 64 bits are
cut into ``distance + 2`` blocks. Every distinct fingerprint is sent once to each pair of blocks,
where those it may be close to have the same bits. There the fingerprints are sorted by Gray rank,
which puts similar ones side by side, and runs of them become the nodes of a tree: a node holds the
bits that all its members share and that its parent does not hold yet. A search walks down, adds up
the differences on the shared bits, and drops a whole node once the sum exceeds the limit.

Copies never meet as pairs: only distinct fingerprints are indexed, and a task reports each cluster
that it finds as a star. The stars are joined into components by distributed label rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, map_batches, stage_table, texts, unused_name
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FANOUT = 8

SHINGLES_AT_ONCE = 200_000
SEARCHES_AT_ONCE = 50_000

# a null id sorts after every other one
NO_ID = 2 ** 63 - 1


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 if it has no word.

    Words are separated by ASCII white space after lower-casing A to Z. A text with fewer words than
    a shingle is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(1))], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), work,
                       "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the sequence of Gray codes."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class GrayIndex:
    """Trees over Gray-sorted fingerprints, one for each group of equal keys.

    ``prints`` must be sorted by group and Gray rank. ``levels`` runs from the leaves to the roots;
    each level has, for a node, its first child, its last leaf and the bits its members share.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        every = np.arange(len(prints))
        all_ones = np.full(len(prints), ~np.uint64(0))
        self.levels = [{"first": every, "last": every, "mask": all_ones, "bits": prints}]
        both, either = prints, prints
        while True:
            opens = np.r_[True, groups[1:] != groups[:-1]]
            place = np.arange(len(groups)) - np.maximum.accumulate(np.where(opens, np.arange(len(groups)), 0))
            if len(self.levels) > 1 and opens.all():
                break
            first = np.flatnonzero(place % FANOUT == 0)
            both, either = np.bitwise_and.reduceat(both, first), np.bitwise_or.reduceat(either, first)
            mask = ~(both ^ either)
            after = np.r_[first[1:], len(groups)]
            self.levels.append({"first": first, "after": after, "last": self.levels[-1]["last"][after - 1],
                                "mask": mask, "bits": both & mask})
            groups = groups[first]
        self.root_of = np.searchsorted(self.levels[-1]["last"], every)

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of fingerprints of one group at most ``distance`` bits apart, each pair once."""
        for start in range(0, len(self.prints), SEARCHES_AT_ONCE):
            seeker = np.arange(start, min(start + SEARCHES_AT_ONCE, len(self.prints)))
            node, apart = self.root_of[seeker], np.zeros(len(seeker), np.uint8)
            for upper, lower in zip(self.levels[:0:-1], self.levels[-2::-1]):
                count = upper["after"][node] - upper["first"][node]
                parent = np.repeat(np.arange(len(node)), count)
                child = upper["first"][node][parent] + np.arange(len(parent)) - (np.cumsum(count) - count)[parent]
                known = upper["mask"][node][parent]
                new = (self.prints[seeker][parent] ^ lower["bits"][child]) & lower["mask"][child] & ~known
                total = apart[parent] + np.bitwise_count(new)
                stays = (total <= distance) & (lower["last"][child] > seeker[parent])
                seeker, node, apart = seeker[parent][stays], child[stays], total[stays]
            yield seeker, node


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links between ``a`` and ``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _stars(groups: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Clusters of close fingerprints within the groups, each member beside the cluster's first."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    same = groups[1:] == groups[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    groups, prints = groups[shared], prints[shared]
    if not len(prints):
        return prints, prints
    pairs = list(GrayIndex(groups, prints).close_pairs(distance))
    label = smallest_reachable(len(prints), *(np.concatenate(side) for side in zip(*pairs)))
    moved = label != np.arange(len(label))
    return prints[moved], prints[label[moved]]


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints at most ``distance`` bits apart."""
    ship_library(prints.sparkSession)
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]
    routes = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                                 for i, m in enumerate(signed))))
    routed = prints.select("fingerprint", routes.alias("r")).select("r.table", "r.key", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table, key, own):
            if len(own):
                group = np.cumsum(np.r_[False, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
                src, dst = _stars(group, own.view(np.uint64), distance)
                if len(src):
                    yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                                     ["src", "dst"])
        held = [np.empty(0, t) for t in (np.int32, np.int64, np.int64)]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            open_group = (held[0] == held[0][-1]) & (held[1] == held[1][-1]) if len(held[0]) else np.empty(0, bool)
            yield from found(*(h[~open_group] for h in held))
            held = [h[open_group] for h in held]
        yield from found(*held)

    return (routed.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInArrow(search, "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links between fingerprints at most ``distance``
    bits apart. Null and empty texts have fingerprint zero and are linked like any other. A null id
    is named as component only if its component has no other id. Other columns are ignored.
    """
    rows = stage_table(document_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first_id")
    distinct = stage_table(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    member = connected_components(close_fingerprints(distinct.select("fingerprint"), distance)).select(
        F.col("node").alias("fingerprint"), "component").join(distinct, "fingerprint")
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = member.join(smallest, "component").select("fingerprint", "component_id")
    component = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component (the smallest id), all columns unchanged.

    Ids may be null or shared by different texts: documents are told apart by id and fingerprint.
    """
    prints = document_fingerprints(docs, id_col, text_col, SHINGLE_WORDS)
    first = F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first_id")
    distinct = stage_table(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"))).select(
        F.col("node").alias("fingerprint"), "component")
    kept = distinct.join(linked, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint")).agg(
        F.min(F.struct("first_id", "fingerprint")).alias("kept")).select("kept.first_id", F.col("kept.fingerprint").alias("kept_print"))

    into, place = unused_name(docs, "fingerprint"), docs.columns.index(text_col)
    marked = docs.withColumn(into, F.lit(None).cast("long"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = np.array([fingerprint(t) for t in texts(batch.column(place))], np.uint64)
        return batch.set_column(batch.num_columns - 1, into, pa.array(own.view(np.int64)))

    marked = map_batches(marked, work, marked.schema)
    same = (marked[into] == kept["kept_print"]) & (F.coalesce(marked[id_col].cast("long"), F.lit(NO_ID)) == kept["first_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates([into]).drop(into)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
