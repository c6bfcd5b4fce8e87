"""Personal data in documents: fixed rules, and weak supervision for numbers that the rules don't settle.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone numbers. Other groups of digits
may be personal too. Three labelers vote on every candidate, those of the rules included: a pattern
labeler, a gazetteer of known prefixes and domains, and a labeler that looks for cue words in front.
Expectation-maximisation finds from their agreement how reliable each one is and how likely each vote
pattern means personal data. With these likelihoods as soft labels a naive Bayes classifier is trained
on what a span looks like. A candidate that no rule covers is reported if the classifier takes it for
personal data, or if its votes alone make that likely.

All of it is column expressions and aggregates. Only counts by vote pattern and look, whose number is
bounded by their definition, come to the driver to be fitted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, stage_table

KINDS = ["email", "ip", "card", "phone", "number"]

# Repeated groups are possessive: nothing follows them, so it matches the same and needs no recursion. A match can only
# start where a run of its characters starts or the last match ended (\G), so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALID = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# digits in groups, as in national phone numbers, identity numbers and account numbers
NUMBER = r"\(?[0-9](?:[\x20().-]{0,2}[0-9])++"
LEAST_DIGITS, MOST_DIGITS = 7, 19
# the longest account numbers (IBAN) have so many digits after the country's letters
MOST_ACCOUNT_DIGITS = 32

# Numbers that stand side by side look like one. These are the forms that tell them apart, tried in this order;
# each consists of whole groups of digits.
_FORMS = [
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",  # IP address
    r"(?<=[A-Z]{2})[0-9]{2}(?:\x20?[0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",  # IBAN behind its country
    r"[0-9]{4}(?:[\x20-][0-9]{4}){3}|3[47][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{5}",  # payment card
    r"0[0-9](?:[\x20.-][0-9]{2}){4}",  # phone number in pairs
    r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}?(?<=[0-9]{4})",  # groups up to one of four digits or more
    r"[0-9]{7,}",  # one long group
    r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}?(?![0-9])(?:(?:[\x20().-]{0,2}[0-9]){1,6}$)?",  # any groups, and a short rest
]
SINGLE_NUMBER = r"(?<![0-9])(?:" + "|".join(f"(?:{form})(?![0-9])" for form in _FORMS) + ")"

# first digits of payment cards, country calling codes, and top-level domains in wide use
GAZETTEER = (r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)[0-9 -]{11,}$|^\+(?:1|33|34|39|41|43|44|49|61|81|86|91)\b"
             r"|@.*\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu)$")
CUES = (r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|call|fax|mobile|mail|e-mail|contact|card|karte|carte|tarjeta"
        r"|account|konto|compte|cuenta|iban|ssn|passport|ip|host)\b[^\n]{0,8}$")
CUE_REACH = 24

# matches whose places are found together
STRETCH = 256
ROUNDS = 50
# a candidate must be this likely to be personal data
LIKELY = 0.9


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: ``array<struct<start, end, text>>`` in code points, end exclusive.

    The parts between the matches have known lengths, so each match starts where the lengths before it end. They are
    added up in short stretches first, because appending to a long array copies it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    span = "struct<start: int, end: int, text: string>"

    def start(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["between"])
        last = first + F.length(pair["found"])
        own = F.struct(first.alias("start"), last.alias("end"), pair["found"].alias("text"))
        return F.struct(last.alias("at"), F.array_append(state["spans"], own).alias("spans"))

    def join(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["text"].alias("text")))
        return F.struct((state["at"] + part["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    def located(pairs: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(STRETCH)), lambda first: F.aggregate(
            F.slice(pairs, first, F.lit(STRETCH)), start(span), add))
        return F.aggregate(parts, start(f"array<{span}>"), join, lambda s: F.flatten(s["spans"]))

    # the last part, behind all matches, has no partner
    pairs = F.filter(F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("between")), lambda p: p["found"].isNotNull())
    # within the outer function the pairs are a variable, so that they are made once
    return F.transform(F.array(pairs), located)[0]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit: from the right, every second one counts double."""
    def weight(i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda s, i: s + weight(i))
    return total % 10 == 0


def _kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end"), s["text"].alias("text")))


def _none() -> Column:
    return F.array().cast("array<struct<start: int, end: int, text: string>>")


def valid_card(span: Column) -> Column:
    number = digits(span["text"])
    return F.when(F.length(number).between(16, 19), passes_luhn(number)).otherwise(False)


def rule_spans(text: Column) -> Column:
    """What the fixed rules find, by kind and then in order."""
    email = F.when(text.contains("@"), matches(text, EMAIL)).otherwise(_none())
    ip = F.filter(matches(text, IP), lambda s: s["text"].rlike(IP_VALID))
    card = F.filter(matches(text, CARD), valid_card)
    phone = F.when(text.contains("+"), F.filter(
        matches(text, PHONE), lambda s: F.length(digits(s["text"])).between(8, 15))).otherwise(_none())
    return F.concat(*(_kind(spans, kind) for kind, spans in enumerate((email, ip, card, phone))))


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document ``base`` (what the rules find) and ``rest`` (other numbers), with votes and look.

    Groups of digits are one number unless they are too many for one, or a rule covers some of them.
    Then they are taken apart, and each number among them is a candidate.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    none = F.array().cast("array<struct<kind: int, start: int, end: int, text: string>>")
    docs = docs.withColumn("base", F.when(F.col("text").rlike("[0-9@]"), rule_spans(F.col("text"))).otherwise(none))

    def is_free(s: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def numbers(s: Column) -> Column:
        # two characters more, for the country of an account number
        first = F.greatest(s["start"] - 2, F.lit(0))
        apart = F.transform(matches(F.substring(F.col("text"), first + 1, s["end"] - first), SINGLE_NUMBER), lambda n: F.struct(
            (first + n["start"]).alias("start"), (first + n["end"]).alias("end"), n["text"].alias("text")))
        return F.when((F.length(digits(s["text"])) <= MOST_DIGITS) & is_free(s), F.array(s)).otherwise(F.filter(
            apart, lambda n: F.length(digits(n["text"])).between(LEAST_DIGITS, MOST_ACCOUNT_DIGITS) & is_free(n)))

    groups = F.filter(matches(F.col("text"), NUMBER), lambda s: F.length(digits(s["text"])) >= LEAST_DIGITS)
    rest = _kind(F.flatten(F.transform(groups, numbers)), 4)
    docs = docs.withColumn("rest", F.when(F.col("text").rlike("[0-9]"), rest).otherwise(none))

    def judged(s: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(s["start"] - CUE_REACH, F.lit(0)) + 1,
                             F.least(s["start"], F.lit(CUE_REACH)))
        look = F.struct(
            F.length(digits(s["text"])).alias("digits"),
            F.size(F.array_distinct(F.split(F.regexp_replace(s["text"], "[A-Za-z0-9]", ""), ""))).alias("signs"),
            before.rlike(r"[\p{L}0-9]$").alias("joined"))
        votes = F.struct(((s["kind"] < 4) | valid_card(s)).alias("pattern"), s["text"].rlike(GAZETTEER).alias("gazetteer"),
                         before.rlike(CUES).alias("cue"))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        votes.alias("votes"), F.struct(*(F.least(look[c].cast("int"), F.lit(MOST_ACCOUNT_DIGITS)).alias(c)
                                                         for c in LOOKS)).alias("look"))

    return docs.select("doc_id", F.transform("base", judged).alias("base"), F.transform("rest", judged).alias("rest"))


VOTES = ["pattern", "gazetteer", "cue"]
LOOKS = ["digits", "signs", "joined"]


def estimate_votes(counts: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """For each vote pattern the probability of personal data, by expectation-maximisation.

    Each labeler says yes with one probability for personal data and with another for the rest,
    independently of the others. The start holds every labeler for better than chance.
    """
    total = sum(counts.values())
    prior, yes = 0.5, [[0.2, 0.7] for _ in VOTES]
    likely: dict[tuple[bool, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in counts:
            weight = [1 - prior, prior]
            for v, rates in zip(votes, yes):
                weight = [w * (r if v else 1 - r) for w, r in zip(weight, rates)]
            likely[votes] = weight[1] / (sum(weight) or 1)
        mass = [sum(n * (1 - likely[v]) for v, n in counts.items()), sum(n * likely[v] for v, n in counts.items())]
        prior = (mass[1] + 1) / (total + 2)
        for i in range(len(VOTES)):
            for side in (0, 1):
                agreed = sum(n * (likely[v] if side else 1 - likely[v]) for v, n in counts.items() if v[i])
                yes[i][side] = (agreed + 1) / (mass[side] + 2)
    return likely


def train_classifier(found: DataFrame) -> tuple[float, list[dict[int, float]], dict[tuple[bool, ...], float]]:
    """Log-odds that a span is personal data: a constant, and one for each value of each look.

    Also returned is the probability for each vote pattern that the classifier was trained on.
    """
    spans = found.select(F.explode(F.concat("base", "rest")).alias("s")).select("s.votes.*", "s.look.*")
    rows = [(tuple(r[v] for v in VOTES), [r[c] for c in LOOKS], r["count"])
            for r in spans.groupBy(*VOTES, *LOOKS).count().collect()]
    patterns: dict[tuple[bool, ...], int] = {}
    for votes, _, n in rows:
        patterns[votes] = patterns.get(votes, 0) + n
    likely = estimate_votes(patterns)
    personal = sum(n * likely[v] for v, _, n in rows)
    other = sum(n * (1 - likely[v]) for v, _, n in rows)
    tables = []
    for i in range(len(LOOKS)):
        values = {look[i] for _, look, _ in rows}
        table = {}
        for value in values:
            yes = sum(n * likely[v] for v, look, n in rows if look[i] == value) + 1
            no = sum(n * (1 - likely[v]) for v, look, n in rows if look[i] == value) + 1
            table[value] = math.log(yes / (personal + len(values))) - math.log(no / (other + len(values)))
        tables.append(table)
    return math.log((personal + 1) / (other + 1)), tables, likely


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, base, spans``, arrays of ``kind, start, end`` (code points, end exclusive).

    ``base`` is what the rules find; ``spans`` adds numbers that the trained classifier or the labelers'
    votes take for personal data. Null texts count as empty, texts may be of any length, and repeated rows get a
    row each. Other columns of ``docs`` are ignored.
    """
    found = stage_table(candidates(docs, id_col, text_col), "personal-data")
    constant, tables, likely = train_classifier(found)
    agreed = [votes for votes, chance in likely.items() if chance > LIKELY]

    def is_personal(s: Column) -> Column:
        odds = F.lit(constant)
        for name, table in zip(LOOKS, tables):
            for value, weight in table.items():
                odds = odds + F.when(s["look"][name] == value, F.lit(weight)).otherwise(0.0)
        voted = [F.struct(*(F.lit(v).alias(name) for name, v in zip(VOTES, votes))) for votes in agreed]
        return (odds > math.log(LIKELY / (1 - LIKELY))) | (s["votes"].isin(voted) if voted else F.lit(False))

    def short(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", short(F.col("base")).alias("base"),
                        short(F.concat(F.col("base"), F.filter("rest", is_personal))).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by rule, and all spans as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_personal_data(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, range(4)), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
