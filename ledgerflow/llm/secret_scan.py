"""Secrets in documents: fixed rules, and credential formats inferred from what the rules find.

The rules label credentials by kind. From a sample of each kind a prefix tree is built, and its states
are merged where their statistics are compatible, which turns it into a probabilistic automaton of the
format. Every other run of credential characters in the corpus is scored by all automata and by some
inferred from ordinary words and numbers; where a credential format is far likelier, the run is reported too.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, map_batches, stage_table, texts

KINDS = ["assign", "access", "hex", "learned"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6
# what may be a credential: a whole run of the characters that occur in them
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_VALUE)

# characters that may stand between a credential and its surroundings
_SEPARATORS = [re.compile(f"[{signs}]") for signs in ("=", ".=", "/=", "/.=")]

# Runs that can't be credentials, as their parts are words, words in capitals, or numbers. The automata of
# ordinary text learn from these alone, so that bare credentials never pass for ordinary, however many there are.
_PARTS = ["[A-Z]?[a-z]{2,20}[0-9]{0,2}|[A-Za-z]{1,2}|[0-9]{1,4}", "[A-Z]{2,20}[0-9]{0,2}|[A-Z]|[0-9]{1,4}", "[0-9]+"]
ORDINARY = [re.compile(rf"[+/_.=-]*+(?:(?:{part})(?:[+/_.=-]++|\Z))*+\Z") for part in reversed(_PARTS)]
# no word of a natural language, or hardly any
UNSPEAKABLE = re.compile("[bcdfghjklmnpqrstvwxz]{5}", re.I)

# automata are inferred from at most so many strings of each kind, and so many characters in all
TRAINING_STRINGS = 1_500
TRAINING_CHARACTERS = 300_000
# error bound of the compatibility test
ALPHA = 0.05
# by how many nats a credential format must beat ordinary text
MARGIN = 12.0

_CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+", "/", "_", ".", "=", "-"]
SYMBOL = {c: i for i, group in enumerate(_CLASSES) for c in group}


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed rules find, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_runs(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, str]]:
    """Start and text of all runs that no span of ``base`` touches."""
    at = reach = 0
    for m in RUN.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][2])
            at += 1
        if reach <= m.start():
            yield m.start(), m[0]


def parts_of(run: str) -> Iterator[list[tuple[int, str]]]:
    """Candidates in ``run`` with their starts, from coarse to fine: the run itself, and what lies between separators.

    A credential may hold separators itself, so fewer kinds of them are tried before more."""
    yield [(0, run)]
    for separators in _SEPARATORS:
        if any(s in run for s in separators.pattern[1:-1]):
            at, parts = 0, []
            for part in separators.split(run):
                if len(part) >= LEAST_VALUE:
                    parts.append((at, part))
                at += len(part) + 1
            yield parts


def ordinary_kind(run: str) -> int | None:
    """Which of the ``ORDINARY`` forms ``run`` has, if any."""
    if UNSPEAKABLE.search(run):
        return None
    return next((kind for kind, form in enumerate(ORDINARY) if form.match(run)), None)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred by merging prefix-tree states.

    ``ends[s]`` counts strings that end in state s; ``moves[s]`` maps a symbol to its count and target.
    """

    def __init__(self, strings: list[str]):
        self.ends: list[int] = [0]
        self.moves: list[dict[int, list[int]]] = [{}]
        for text in strings:
            state = 0
            for c in text:
                move = self.moves[state].setdefault(SYMBOL[c], [0, len(self.ends)])
                if move[1] == len(self.ends):
                    self.ends.append(0)
                    self.moves.append({})
                move[0] += 1
                state = move[1]
            self.ends[state] += 1
        settled = self._infer()
        # for every state that is left, what each character costs and where it leads
        self.costs = {state: {c: self._cost(state, c) for c in SYMBOL} for state in settled}
        self.end_costs = {s: math.log((self.ends[s] + 0.1) / (self._total(s) + 1)) for s in settled}
        scores = sorted(self.score(s) / (len(s) + 1) for s in strings)
        self.typical = scores[len(scores) // 100] if scores else 0.0

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for n, _ in self.moves[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether both states, and what follows them, may have the same probabilities (Hoeffding bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            pairs = [(self.ends[a], self.ends[b])]
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                pairs.append((x[0] if x else 0, y[0] if y else 0))
                if x and y and x[1] != y[1]:
                    waiting.append((x[1], y[1]))
            if any(abs(x / n - y / m) > bound for x, y in pairs):
                return False
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.ends[into] += self.ends[state]
            for symbol, (n, target) in self.moves[state].items():
                known = self.moves[into].get(symbol)
                if known is None:
                    self.moves[into][symbol] = [n, target]
                else:
                    known[0] += n
                    waiting.append((known[1], target))

    def _infer(self) -> list[int]:
        settled = [0]
        while True:
            border = [(move[0], s, symbol) for s in settled for symbol, move in self.moves[s].items()
                      if move[1] not in settled]
            if not border:
                return settled
            _, parent, symbol = max(border)
            move = self.moves[parent][symbol]
            state = move[1]
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                move[1] = same
                self._fold(same, state)

    def _cost(self, state: int, c: str) -> tuple[float, int]:
        """Log-probability of ``c``, and the next state; a symbol never seen in a state has a tenth of a count."""
        n, target = self.moves[state].get(SYMBOL[c], (0.1, 0))
        return math.log(n / (self._total(state) + 1) / len(_CLASSES[SYMBOL[c]])), target

    def score(self, text: str) -> float:
        """Log-likelihood of ``text``."""
        total, state = 0.0, 0
        for c in text:
            cost, state = self.costs[state][c]
            total += cost
        return total + self.end_costs[state]


def infer_formats(credentials: list[list[str]], runs: list[list[str]]) -> tuple[list[FormatAutomaton], list[FormatAutomaton]]:
    """A format for each list of credentials, and one for each list of ordinary runs."""
    formats, ordinary = ([FormatAutomaton(strings) for strings in lists if strings] for lists in (credentials, runs))
    return formats, ordinary or [FormatAutomaton([])]


def is_credential(text: str, formats: list[FormatAutomaton], ordinary: list[FormatAutomaton]) -> bool:
    """Whether ``text`` fits some format, and is far likelier in it than among ordinary runs.

    It fits a format if it is as likely, for its length, as all but the oddest examples.
    """
    scores = [(form.score(text), form.typical) for form in formats]
    best = max((score for score, typical in scores if score / (len(text) + 1) >= typical), default=None)
    return best is not None and all(best > form.score(text) + MARGIN for form in ordinary)


def credentials_in(run: str, formats: list[FormatAutomaton], ordinary: list[FormatAutomaton]) -> list[tuple[int, int]]:
    """Start and end of the credentials in ``run``; of candidates that overlap, the coarsest counts."""
    found: list[tuple[int, int]] = []
    judged = set()
    for parts in parts_of(run):
        for start, part in parts:
            end = start + len(part)
            if (start, end) in judged or any(start < e and s < end for s, e in found):
                continue
            judged.add((start, end))
            if is_credential(part, formats, ordinary):
                found.append((start, end))
    return sorted(found)


def within(chosen: list[tuple[int, str]], characters: int) -> list[tuple[int, str]]:
    """``chosen`` without the strings that would take it beyond so many characters in all."""
    kept = []
    for place, text in chosen:
        if len(text) <= characters:
            characters -= len(text)
            kept.append((place, text))
    return kept


def _examples(docs: DataFrame, limit: int, characters: int) -> list[list[str]]:
    """For each kind of rule, and then for each ordinary form, a repeatable choice of distinct strings.

    ``docs`` has one column, the text. Every batch hands on only strings that may be among those chosen.
    """
    kinds = 3 + len(ORDINARY)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[set[str]] = [set() for _ in range(kinds)]
        runs: set[str] = set()
        for text in texts(batch.column(0)):
            base = rule_spans(text)
            for start, kind, end in base:
                found[kind].add(ASSIGN.match(text, start)[2] if kind == 0 else text[start:end])
            runs.update(run for _, run in other_runs(text, base))
        for run in runs:
            if (kind := ordinary_kind(run)) is not None:
                found[3 + kind].add(run)
        rows = [{"kind": kind, "place": place, "text": text} for kind, own in enumerate(found) for place, text in
                within(heapq.nsmallest(limit, ((xxhash.xxh64_intdigest(t) >> 1, t) for t in own)), characters)]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.int32()), ("place", pa.int64()), ("text", pa.string())]))

    found = stage_table(map_batches(docs, work, "kind int, place long, text string"), "secret-examples")
    return [[text for _, text in within(found.filter(F.col("kind") == kind).select("place", "text").distinct()
                                        .orderBy("place", "text").limit(limit).collect(), characters)] for kind in range(kinds)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 training_strings: int = TRAINING_STRINGS, training_characters: int = TRAINING_CHARACTERS) -> DataFrame:
    """One row per document: ``doc_id, base, spans``, arrays of ``start, kind, end`` (code points, end exclusive).

    ``base`` is what the rules find; ``spans`` adds what has an inferred credential format, be it a whole run or a part
    between separators. The formats are learned from at most ``training_strings`` credentials of each kind, with at most
    ``training_characters`` in all. Null texts count as empty, texts may be of any length, and repeated rows get a row each.
    Without any credential in the corpus nothing is inferred. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    examples = _examples(docs.select("text"), training_strings, training_characters)
    shared = docs.sparkSession.sparkContext.broadcast(infer_formats(examples[:3], examples[3:]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: dict[str, list] = {"base": [], "spans": []}
        verdicts: dict[str, list[tuple[int, int]]] = {}
        for text in texts(batch.column(1)):
            base = rule_spans(text)
            new = []
            for start, run in other_runs(text, base):
                if run not in verdicts:
                    verdicts[run] = credentials_in(run, *shared.value)
                new += [(start + first, 3, start + last) for first, last in verdicts[run]]
            for name, spans in (("base", base), ("spans", sorted(base + new))):
                rows[name].append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(own, kind) for own in rows.values())],
                                          ["doc_id", *rows])

    span = "array<struct<start: int, kind: int, end: int>>"
    return map_batches(docs, work, f"doc_id long, base {span}, spans {span}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by rule, and all spans as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_secrets(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, range(3)), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
