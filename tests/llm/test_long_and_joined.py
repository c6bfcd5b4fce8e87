"""Secrets that touch other text, and personal data in texts with very long runs."""

import random
import string
import time

import pytest

from ledgerflow.llm import personal_data, secret_scan


def found_secrets(spark, texts):
    rows = secret_scan.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    return [(r["doc_id"], texts[r["doc_id"]][s["start"]:s["end"]]) for r in rows for s in r["spans"] if s["kind"] == 3]


@pytest.mark.parametrize("size", [40, 400])
def test_keys_beside_other_text(spark, size):
    """Keys and surroundings are made up for the test."""
    generator = random.Random(4)
    key = lambda: "".join(generator.choices(string.ascii_letters + string.digits, k=size))
    word = lambda: "".join(generator.choices(["the", "ing", "ation", "er", "on", "ly"], k=generator.choice([2, 3, 8])))
    places = ["It is {}.", "auth={}", "https://site.org/a?sig={}&b=1", "https://site.org/keys/{}", "see {} there"]
    texts = {i: f"see {word()} token = {key()} and {word()}/{word()}.html, {word()}={word()}." for i in range(300)}
    keys = {1000 + i: key() for i in range(200)}
    texts |= {i: places[i % len(places)].format(k) for i, k in keys.items()}
    found = found_secrets(spark, texts)
    for place in range(len(places)):
        assert sum(i % len(places) == place and keys.get(i) == k for i, k in found) >= 36
    assert all(keys.get(i) == k for i, k in found)


# Made up for the test.
LONG_TEXTS = {
    "letters": "x" * 1_000_000 + " me@x.org", "digits": "7" * 1_000_000 + " 10.0.0.1", "numbers": "123, " * 100_000 + "me@x.org",
    "addresses": "a@b.cc_d@e.ff " * 3_000, "dots": "1.2." * 50_000}


def test_personal_data_in_long_runs(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(LONG_TEXTS.values())], "doc_id long, text string").repartition(4)
    started = time.time()
    found = {r["doc_id"]: r["base"] for r in personal_data.find_personal_data(docs).collect()}
    assert time.time() - started < 240
    texts = list(LONG_TEXTS.values())
    pieces = {i: [texts[i][s["start"]:s["end"]] for s in base] for i, base in found.items()}
    assert pieces[0] == ["me@x.org"] and pieces[1] == ["10.0.0.1"] and pieces[2] == ["me@x.org"]
    assert pieces[3] == ["a@b.cc", "_d@e.ff"] * 3_000
    assert pieces[4] == ["1.2.1.2"] * 25_000
