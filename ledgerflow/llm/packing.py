"""Pack tokenised documents into training sequences of one length, with little padding.

A document that is longer than a sequence fills whole sequences of its own first; what is left of it, at most
one sequence, is packed together with others. Documents are dealt into random groups of bounded size, and each
group is packed on its own by first-fit decreasing: the longest remainder comes first and goes into the first
sequence with room for it, which a tournament tree over the free room of all sequences finds in a few steps.

A remainder is only cut where that saves padding: the emptiest sequences are taken apart to fill the gaps of the
others, and the last one is split into short sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import Remembered, byte_letters, corpus_table, texts
from ledgerflow.session import ship_library

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
# a group is packed in memory; its size is estimated from the length of the texts
TOKENS_PER_GROUP = 4_000_000
BYTES_PER_TOKEN = 4
# gaps of fewer tokens are padded instead of cutting a document for them
LEAST_GAP = 8
# rows that a task turns into ids before it passes them on
ROWS_AT_ONCE = 1000
ID_BYTES = 4

_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
LONGEST_PLAIN = 100


class WordIds:
    """Ids of texts, equal to those of a byte-level tokenizer that lower-cases, splits letters from what follows
    them, and drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words = Remembered(self._encode)

    def _encode(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain or len(word) > LONGEST_PLAIN:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        # words of Latin letters need none of the tokenizer's preparation, which takes longer than the encoding
        letters = plain[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids + self.words[plain[2]] if plain[2] else ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned numbers of 32 bits."""
        known = self.words
        return b"".join([known[word] for word in text.replace("\n", " ").split(" ")])


class Sequences:
    """Free room of sequences, as a tournament tree: each node holds the greatest room below it."""

    def __init__(self, count: int, length: int):
        self.leaves = 1 << max(count - 1, 0).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has room for it, and return its number."""
        at, room = 1, self.room
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        sequence = at - self.leaves
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return sequence


def _take(pieces: list[tuple[int, int, int]], room: int) -> tuple[int, int, int]:
    """Take the last piece (item, start, length) off ``pieces``, or as much of its front as fits into ``room``."""
    item, start, length = pieces.pop()
    if length > room:
        pieces.append((item, start + room, length - room))
    return item, start, min(length, room)


def pack(sizes: list[int], length: int = SEQUENCE_LENGTH, least_gap: int = LEAST_GAP) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold all of ``sizes``, each of 1 to ``length`` tokens.

    A sequence has fewer than ``least_gap`` tokens to pad, or its length is a power of two."""
    tree = Sequences(len(sizes), length)
    filled: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        number = tree.place(sizes[item])
        if number == len(filled):
            filled.append([])
        filled[number].append((item, 0, sizes[item]))
    by_gap = sorted(zip(tree.room[tree.leaves:], filled), key=lambda sequence: sequence[0])
    packed: list[list[tuple[int, int, int]]] = []
    # the fullest sequences take what they have room for from the emptiest ones
    while len(by_gap) > len(packed) + 1:
        gap, pieces = by_gap[len(packed)]
        while gap >= least_gap and len(by_gap) > len(packed) + 1:
            pieces.append(_take(by_gap[-1][1], gap))
            gap -= pieces[-1][2]
            if not by_gap[-1][1]:
                by_gap.pop()
        packed.append(pieces)
    rest = by_gap[-1][1] if len(by_gap) > len(packed) else packed.pop() if packed else []
    left = sum(size for _, _, size in rest)
    if length - left < least_gap:
        return [*packed, rest]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        short: list[tuple[int, int, int]] = []
        while room:
            short.append(_take(rest, room))
            room -= short[-1][2]
        packed.append(short)
    return packed


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def _placed(group: int, rows: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Pack the ``rows`` of one group: ``doc_id, start, doc_tokens, ids``."""
    out = []
    for number, pieces in enumerate(pack([len(ids) // ID_BYTES for *_, ids in rows], length)):
        offset = 0
        for item, skipped, size in pieces:
            doc_id, start, tokens, ids = rows[item]
            own = ids[skipped * ID_BYTES:(skipped + size) * ID_BYTES]
            out.append((doc_id, start + skipped, size, tokens, group << 32 | number, offset, own))
            offset += size
    for first in range(0, len(out), ROWS_AT_ONCE):
        columns = zip(*out[first:first + ROWS_AT_ONCE])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_name: str = TOKENIZER_NAME,
                   length: int = SEQUENCE_LENGTH, tokens_per_group: int = TOKENS_PER_GROUP, seed: int = 29,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document's ids are those of the tokenizer and one end id, ``doc_tokens`` in all. A piece holds ``length`` of
    them from ``start`` on, as ``ids`` (little-endian, 32 bits each), and lies at ``offset`` of its sequence; the
    pieces of a sequence leave no gap. Null and empty texts consist of the end id. Repeated rows are documents of
    their own, texts may be of any length, other columns are ignored, and without rows the result is empty.
    ``tokenizer_dir`` holds the tokenizer's file and defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_name), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, round((count + size / BYTES_PER_TOKEN) / tokens_per_group))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for every whole sequence that a document fills, and one for what is left of it."""
        words = WordIds(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), texts(part.column(1))):
                    ids = words.encode(text) + end
                    tokens = len(ids) // ID_BYTES
                    rows += [(doc_id, start, tokens, ids[start * ID_BYTES:(start + length) * ID_BYTES])
                             for start in range(0, tokens, length)]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "start", "doc_tokens", "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = 0, []
        for batch in batches:
            for own, *row in zip(*[column.to_pylist() for column in batch.columns]):
                if own != group:
                    yield from _placed(group, held, length)
                    group, held = own, []
                held.append(row)
        yield from _placed(group, held, length)

    encoded = docs.mapInArrow(encode, "doc_id long, start long, doc_tokens long, ids binary").withColumn("mix", F.rand(seed))
    dealt = encoded.withColumn("group", F.floor(F.col("mix") * groups)).repartition("group").sortWithinPartitions("mix")
    return dealt.select("group", "doc_id", "start", "doc_tokens", "ids").mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(corpus_table(spark, base_dir, "documents"), tokenizer_dir)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
