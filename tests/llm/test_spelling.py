"""Spelling variants against a plain comparison of all words with their changed forms."""

import collections
import random
import re

from ledgerflow.llm import spelling

SCHEMA = "text string, word int, N int"


def model(texts, least_length=6, least_count=5, ratio=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_length}
    letters = {c for w in counts for c in w}
    near, form = {}, {}
    for word, n in counts.items():
        halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        changed = {a + b[1:] for a, b in halves if b} | {a + c + b for a, b in halves for c in letters} | {
            a + c + b[1:] for a, b in halves if b for c in letters}
        near[word] = [w for w in changed - {word} if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def made_up_texts():
    """Words over few letters, so that most have near ones, with very different frequencies; made up for the test."""
    generator = random.Random(3)
    words = list({"".join(generator.choices("abÀ", k=generator.randint(5, 9))) for _ in range(600)})
    texts = [" ".join(generator.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(80)]
    long = "long" * 300
    chain = ["abcdefgh"] * 700 + ["abcdefg"] * 130 + ["abcdef"] * 25 + ["abcdeg"] * 5
    return texts + [None, "", "1 2", " ".join([long] * 30), " ".join([long + "s"] * 5), "Ünder-Ünder_ünder×÷ " * 6, ", ".join(chain).title()]


def test_forms(spark):
    texts = made_up_texts()
    expected = model(texts)
    assert ("abcdeg", "abcdefg", "abcdefgh", 5, 2, 130) in expected and len(expected) > 300
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], SCHEMA).repartition(3)
    rows = spelling.spelling_forms(docs)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in rows.collect()} == expected
    assert rows.count() == len(expected)
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_short_words_and_large_groups_in_blocks(spark):
    texts = made_up_texts()[:80] + ["a b c ab ba bb aa abc"] * 9
    expected = {(w, near) for w, _, _, _, near, _ in model(texts, 1) if near}
    words = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), least_length=1).filter("n >= 5")
    for letters in (50, 100_000):
        assert {(r["word"], r["n_near"]) for r in spelling.near_words(words, letters).collect()} == expected
