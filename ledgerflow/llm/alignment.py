"""Align the tokens of two tokenizers, for moving knowledge from a model with one vocabulary to another.

Both tokenizers cut the same bytes, so their tokens can be compared by the byte offsets where they end. Offsets
where both end cut a text into groups: the tokens of one side and those of the other that cover the same bytes.
The shorter list of ends drives a galloping search (steps that double, then a binary search) through the longer
one. The ranks of two neighbouring common ends in either list tell which tokens lie between them.

Tokens that end together are linked. A pair of linked ids is counted over the whole corpus: of two such tokens one
is the end of the other, so the two vocabularies bound the number of pairs, however large the corpus is.

No token of either side reaches across the start of a word, so words are aligned on their own and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import Remembered, corpus_table, map_batches, stage_table

BYTE_NAME = "byte_bpe_50k.tiktoken"
PIECE_NAME = "piece_bpe_32k.model"
SPACE = "▁"

# where the byte-level tokenizer cuts a text before it looks for tokens
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# documents that a task works on before it passes them on
ROWS_AT_ONCE = 500

_SPACE_BY_SPACE = re.compile(r"\s | \s")


def common_ends(short: list[int], long: list[int]) -> Iterator[tuple[int, int]]:
    """Ranks in both rising lists of the numbers that they share. ``short`` should be the shorter one."""
    low, size = 0, len(long)
    for rank, end in enumerate(short):
        if low < size and long[low] < end:
            step = 1
            while low + step < size and long[low + step] < end:
                step *= 2
            low = bisect_left(long, end, low + step // 2, min(low + step + 1, size))
        if low == size:
            return
        if long[low] == end:
            yield rank, low
            low += 1


def words_of(text: str) -> list[str]:
    """Parts of a space and ``text`` in which both tokenizers can work on their own; each starts with a space.

    A part starts at a space that follows another character, unless it stands between white space on both sides."""
    parts = text.split(" ")
    if text[0] != " " and text[-1] != " " and not _SPACE_BY_SPACE.search(text):
        return [" " + part for part in parts]
    words, held, last = [], [parts[0]], parts[0][-1:] or " "
    for part in parts[1:]:
        if last != " " and not (last.isspace() and (not part or part[0].isspace())):
            words.append(" " + " ".join(held))
            held = []
        held.append(part)
        last = part[-1:] or " "
    return [*words, " " + " ".join(held)]


class Aligner:
    """Aligns texts cut by a byte-level tokenizer (A) and by a SentencePiece model (B)."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_length = {i: len(token) for token, i in ranks.items()}
        self.b_length = list(map(len, self.b_bytes))
        self.decimal = list(map(str, range(max(self.b_size, *ranks.values()) + 1)))
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = Remembered(self._align, size=150_000)

    def _align(self, word: str) -> tuple[int, int, str, bytes] | None:
        """Numbers of A and B tokens, the groups as text, and the linked pairs; None if B changes the bytes."""
        a = self.a.encode_ordinary(word)
        # the library puts a space in front of a text, unless the text is empty
        b = self.b.encode(word[1:]) if len(word) > 1 else [self.b.piece_to_id(SPACE)]
        if b"".join([self.b_bytes[i] for i in b]) != word.encode():
            return None
        ends_a = list(accumulate([self.a_length[i] for i in a]))
        ends_b = list(accumulate([self.b_length[i] for i in b]))
        of_a, of_b = [self.decimal[i] for i in a], [self.decimal[i] for i in b]
        swap = len(ends_a) > len(ends_b)
        groups, links, i, j = [], array("q"), 0, 0
        for last_a, last_b in common_ends(ends_b, ends_a) if swap else common_ends(ends_a, ends_b):
            if swap:
                last_a, last_b = last_b, last_a
            if i == last_a and j == last_b:
                groups.append(of_a[i] + "|" + of_b[j])
            else:
                groups.append(",".join(of_a[i:last_a + 1]) + "|" + ",".join(of_b[j:last_b + 1]))
            links.append(a[last_a] * self.b_size + b[last_b])
            i, j = last_a + 1, last_b + 1
        return len(a), len(b), ";".join(groups), links.tobytes()

    def align(self, text: str) -> tuple[int, int, str, bytes]:
        """Numbers of tokens on both sides, the groups ``a1,a2|b1;a3|b2,b3``, and the linked pairs as numbers
        ``a * size of B + b`` of 64 bits. All are empty if either side doesn't give back a space and the text."""
        nothing = 0, 0, "", b""
        if not text or SPACE in text:
            return nothing
        known = self.words
        found = [known[word] for word in (words_of(text) if self.by_word else [" " + text])]
        if None in found:
            return nothing
        of_a, of_b, groups, links = zip(*found)
        return sum(of_a), sum(of_b), ";".join(groups), b"".join(links)


_ALIGNERS: dict[str, Aligner] = {}


def align_texts(docs: DataFrame, tokenizer_dir: str | None = None, byte_name: str = BYTE_NAME, piece_name: str = PIECE_NAME,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, groups, links`` (see ``Aligner.align``).

    Null and empty texts have no tokens, nor have texts of which a tokenizer changes the bytes. Texts may be of any
    length, repeated rows are aligned each, other columns are ignored, and without rows the result is empty.
    ``tokenizer_dir`` holds both files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_name), "rb") as a, open(os.path.join(folder, piece_name), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    name = hashlib.sha256(files.value[0] + files.value[1]).hexdigest()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if name not in _ALIGNERS:
            _ALIGNERS[name] = Aligner(*files.value)
        rows = [_ALIGNERS[name].align(text or "") for text in batch.column(1).to_pylist()]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                          ["doc_id", "n_a", "n_b", "groups", "links"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), work,
                       "doc_id long, n_a long, n_b long, groups string, links binary", ROWS_AT_ONCE)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows one after the other, and where each row's end."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64), np.cumsum([len(row) // 8 for row in rows])


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair of ids is linked."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        links, n = np.unique(_joined(batch.column(0))[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])

    return map_batches(aligned.select("links"), count, "link long, n long", 4 * ROWS_AT_ONCE).groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` (a stored table) without its links, but with ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its B id, ties included) and ``count_sum`` (the corpus-wide counts of the links, added up)."""
    counts = count_links(aligned).toPandas().sort_values("link")
    links, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    most = np.zeros(b_size, np.int64)
    np.maximum.at(most, links % b_size, n)
    table = aligned.sparkSession.sparkContext.broadcast((links, n, n == most[links % b_size]))
    kept = [c for c in aligned.columns if c != "links"]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, n, best = table.value
        own, ends = _joined(batch.column("links"))
        at = np.searchsorted(known, own)
        sums = [np.r_[0, np.cumsum(values)][ends] for values in (np.ones(len(own), np.int64), best[at].astype(np.int64), n[at])]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(np.diff(s, prepend=0)) for s in sums)],
                                          [*kept, "n_links", "n_best", "count_sum"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return map_batches(aligned, score, f"{columns}, n_links long, n_best long, count_sum long", ROWS_AT_ONCE)


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers align in every document, with the groups as a digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    aligned = stage_table(align_texts(corpus_table(spark, base_dir, "documents"), folder).select(
        "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "aligned")
    b_size = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_NAME)).get_piece_size()
    return score_links(aligned, b_size).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
