"""Alignment of two tokenizers against both libraries, text by text."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.common import byte_letters, corpus_table

SCHEMA = "doc_id long, text string, n_a int, Links int"
# Made up for the test: white space in every order, characters of several tokens, special tokens and long runs.
ODD_TEXTS = [None, "", " ", "  ", "\n", " \n ", "a", " a", "a ", "a  b", "a \n b\n  c \t d", "a  b 　c", "x \x1c y", "▁a", "a ▁",
             "<|endoftext|> <s> </s><unk> <0x41>", "😀 é é 日本語 ñandú", "word " * 3_000, "x" * 5_000, " " * 3_000, "a\x00b", "it's 1234 ..."]


def model(texts):
    """What the alignment of each text must be, from the libraries' results for whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_NAME))
    letters = {letter: b for b, letter in byte_letters().items()}
    found, counts = [], collections.Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text or "")]
        if not text or b"".join(t for _, t in of_a) != whole or b"".join(t for _, t in of_b) != whole:
            found.append((0, 0, "", []))
            continue
        ends = []
        for tokens in (of_a, of_b):
            at, own = 0, {}
            for rank, (_, t) in enumerate(tokens):
                at += len(t)
                own[at] = rank
            ends.append(own)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            x, y = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(t) for t, _ in of_a[i:x]) + "|" + ",".join(str(t) for t, _ in of_b[j:y]))
            links.append((of_a[x - 1][0], of_b[y - 1][0]))
            i, j = x, y
        counts.update(links)
        found.append((len(of_a), len(of_b), ";".join(groups), links))
    most = collections.Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = [(r["doc_id"], r["text"]) for r in corpus_table(spark, folder, "documents").collect()]
    rows = alignment.document_alignment(spark, folder)
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = [(doc_id, *row) for (doc_id, _), row in zip(docs, model([t for _, t in docs]))]
    assert collections.Counter(tuple(r) for r in rows.collect()) == collections.Counter(expected)


def test_odd_texts(spark):
    rows = [(i, t, 1, 2) for i, t in enumerate(ODD_TEXTS)] + [(None, "a b", 1, 2), (1, "", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    aligned = alignment.score_links(alignment.align_texts(docs), 32_000)
    got = collections.Counter((r["doc_id"], r["n_a"], r["n_b"], r["n_links"], r["n_links"], r["n_best"], r["count_sum"],
                               r["groups"] and hashlib.sha256(r["groups"].encode()).hexdigest()) for r in aligned.collect())
    assert got == collections.Counter((r[0], *m) for r, m in zip(rows, model([r[1] for r in rows])))
    assert alignment.score_links(alignment.align_texts(docs.limit(0)), 32_000).count() == 0


def test_common_ends():
    for short, long in [([], [1]), ([5], []), ([3, 9], [1, 2, 3, 4, 5, 6, 7, 8, 9]), ([1, 2, 50], [2, 3, 49, 50]), ([7], [7]), ([8], [7])]:
        assert [(short[i], long[j]) for i, j in alignment.common_ends(short, long)] == [(x, x) for x in short if x in long]
