"""Packing: every id lies in one piece, sequences have no gaps and little padding."""

import collections
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import packing
from ledgerflow.llm.common import corpus_table

SCHEMA = "doc_id long, text string, ids int, Offset int"
# Made up for the test: white space of all kinds, marks that join letters, special tokens and long runs.
ODD_TEXTS = [None, "", " ", "a", "  A\tb\n\nC  ", "x\x1cy z\x85w v", "é É́ ́a", "ΟΔΟΣ Σ ΑΣ. İI", "<|endoftext|>a b<|startoftext|>",
             "it's I'LL 12a3 don't", "word " * 30_000, "x" * 9_000, "\x00 ﻿a", "ab " * 4095]


def end_ids(text, tokenizer):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def check(rows, texts, length=packing.SEQUENCE_LENGTH):
    """``texts``: (doc_id, text) for every row of the packed table."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    expected = collections.Counter((doc_id, tuple(end_ids(text, tokenizer))) for doc_id, text in texts)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = struct.unpack(f"<{r['length']}I", r["ids"])
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, parts in pieces.items():
        wanted = [(ids, n) for (own, ids), n in expected.items() if own == doc_id]
        assert sum(len(ids) for _, ids, _ in parts) == sum(len(ids) * n for ids, n in wanted)
        for start, ids, tokens in parts:
            assert any(len(w) == tokens and w[start:start + len(ids)] == ids for w, _ in wanted)
    assert set(pieces) == {doc_id for doc_id, _ in texts}
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        assert at <= length
        if at & (at - 1):
            assert length - at < packing.LEAST_GAP
            padding += length - at
    return padding


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents(spark, data_root, name):
    docs = corpus_table(spark, os.path.join(data_root, name), "documents")
    check(packing.pack_documents(docs).collect(), [(r["doc_id"], r["text"]) for r in docs.collect()])
    digests = packing.document_sequences(spark, os.path.join(data_root, name))
    assert digests.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert digests.agg({"length": "sum"}).first()[0] == packing.pack_documents(docs).agg({"length": "sum"}).first()[0]


def test_odd_texts_in_many_groups(spark):
    texts = list(enumerate(ODD_TEXTS * 2)) + [(None, "a b"), (0, None)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], SCHEMA).repartition(3)
    packed = packing.pack_documents(docs, tokens_per_group=9_000)
    assert packed.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    rows = packed.collect()
    check(rows, texts)
    assert len({r["sequence_id"] >> 32 for r in rows}) > 3
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_first_fit_decreasing():
    assert packing.pack([]) == []
    tree = packing.Sequences(3, 10)
    assert [tree.place(size) for size in (7, 6, 4, 3, 10)] == [0, 1, 1, 0, 2]
    generator = random.Random(5)
    for count in (1, 2, 3, 10, 500):
        sizes = [generator.choice([1, 5, generator.randint(1, 100), 51, 100]) for _ in range(count)]
        covered = collections.defaultdict(list)
        for pieces in packing.pack(sizes, 100, 4):
            total = sum(size for _, _, size in pieces)
            assert total <= 100 and (100 - total < 4 or total & (total - 1) == 0)
            for item, start, size in pieces:
                covered[item].append((start, size))
        for item, size in enumerate(sizes):
            at = 0
            for start, part in sorted(covered[item]):
                assert start == at
                at += part
            assert at == size
