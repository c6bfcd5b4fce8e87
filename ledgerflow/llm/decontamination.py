"""Find benchmark passages in training documents with a suffix automaton.

The test items' words build one generalised suffix automaton. A document's words stream through it;
after each word the automaton knows the longest run of words, ending there, that occurs in any item.
A run as long as a window (13 words, or a whole item that is shorter) is a hit. Documents whose hits
cover too much of them are contaminated; from the others the hit spans can be cut.

The automaton goes to every task, so its size is bounded: items are split into blocks by a hash of
their id and text when they have more words than fit one automaton, and the documents pass block after block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, map_batches, stage_table, unused_name

WINDOW_WORDS = 13
# a document is contaminated when one word in this many, or more, is hit
COVERAGE = 20
# about so many words of test items go into one automaton
BLOCK_WORDS = 2_000_000

# lower-cases A to Z and turns every other ASCII character but digits and letters into a space
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
NEVER = 1 << 60


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PassageAutomaton:
    """Generalised suffix automaton of test items, over words, with the windows it must report."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.full: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for item_id, item in items:
            for state, at in self._walk(item):
                if at >= window:
                    self.full.setdefault(self._holding(state, window), set()).add(item_id)
            if 0 < len(item) < window:
                self.short.setdefault(self._holding(state, len(item)), []).append((len(item), item_id))
        self.least = [self._least(state) for state in range(len(self.step))]

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, -1, length[last] + 1)
        while last != -1 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last == -1:
            link[new] = 0
        else:
            known = step[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, known, word)
        return new

    def _split(self, last: int, known: int, word: bytes) -> int:
        """Give the shorter strings of state ``known`` a state of their own."""
        twin = self._state(dict(self.step[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        while last != -1 and self.step[last].get(word) == known:
            self.step[last][word] = twin
            last = self.link[last]
        return twin

    def _state(self, step: dict, link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _walk(self, item: list[bytes]):
        state = 0
        for at, word in enumerate(item, 1):
            state = self.step[state][word]
            yield state, at

    def _holding(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _least(self, state: int) -> int:
        """The shortest match in ``state`` that completes a window."""
        least = self.window if self.length[state] >= self.window else NEVER
        while state > 0:
            least = min([least, *(n for n, _ in self.short.get(state, ()))])
            state = self.link[state]
        return least

    def hits(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged ranges of hit words (end exclusive) and the items whose windows occur."""
        step, link, length, least = self.step, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        state = run = 0
        for at, word in enumerate(document, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                run = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state = after
            run += 1
            if run >= least[state]:
                start = self._report(state, run, at, found)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found

    def _report(self, state: int, run: int, at: int, found: set[str | None]) -> int:
        longest = 0
        if run >= self.window:
            longest = self.window
            found |= self.full[self._holding(state, self.window)]
        while state > 0:
            for n, item_id in self.short.get(state, ()):
                if n <= run:
                    longest = max(longest, n)
                    found.add(item_id)
            state = self.link[state]
        return at - longest


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> list[DataFrame]:
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text")).filter(
        "text is not null")
    # a word and the space behind it take two bytes at least
    words_at_most = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    blocks = int(words_at_most // block_words) + 1
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) for b in range(blocks)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS,
                  into: str = "passages") -> DataFrame:
    """``docs`` with a column ``into``: ``struct<n_words, spans array<struct<start, end>>, items array>``.

    ``spans`` are ranges of hit words, apart from each other and in order; ``items`` are the ids of the
    test items whose windows occur, sorted as strings. Null texts have no words. Test items
    without words are left out. Those with a null id count as hits, but ``items`` can't name them. An existing column ``into`` is replaced.
    """
    spark = docs.sparkSession
    kind = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
    docs = docs.withColumn(into, F.lit(None).cast(kind))
    blocks = _item_blocks(benchmark, item_id_col, item_text_col, block_words)
    for i, block in enumerate(blocks):
        automaton = spark.sparkContext.broadcast(
            PassageAutomaton([(r["item_id"], words(r["text"])) for r in block.toLocalIterator()], window))
        places = docs.columns.index(text_col), docs.columns.index(into)

        def work(batch: pa.RecordBatch, automaton=automaton, places=places) -> pa.RecordBatch:
            rows = []
            earlier = batch.column(places[1]).to_pylist()
            for text, before in zip(batch.column(places[0]).to_pylist(), earlier):
                document = words(text)
                spans, found = automaton.value.hits(document)
                if before:
                    spans = _merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                    found = found | set(before["items"])
                rows.append({"n_words": len(document), "spans": [{"start": s, "end": e} for s, e in spans],
                             "items": sorted(found - {None})})
            return batch.set_column(places[1], batch.schema.field(places[1]).name,
                                    pa.array(rows, batch.schema.field(places[1]).type))

        docs = map_batches(docs, work, docs.schema)
        if i + 1 < len(blocks):
            docs = stage_table(docs, "passages")
    return docs


def _hit_words(passages: str):
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items, contaminated``."""
    marked = mark_passages(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), benchmark)
    return marked.select(
        "doc_id", "passages.n_words", _hit_words("passages").alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"), "passages.items").withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {COVERAGE} * n_hit >= n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; all columns unchanged."""
    into = unused_name(docs, "passages")
    n_hit = _hit_words(into)
    clean = (n_hit == 0) | (COVERAGE * n_hit < F.col(into)["n_words"])
    return mark_passages(docs, benchmark, text_col, into=into).filter(clean).drop(into)


def cut_passages(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    data = text.encode("utf-8", "surrogatepass")
    plain = data.translate(_WORD_BYTES)
    places, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done:places[start][0]])
        done = places[end - 1][1]
    return b"".join([*kept, data[done:]]).decode("utf-8", "surrogatepass")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, and with the remaining hit spans cut from the texts."""
    into = unused_name(docs, "passages")
    marked = mark_passages(remove_contaminated(docs, benchmark, text_col), benchmark, text_col, into=into)
    places = docs.columns.index(text_col), marked.columns.index(into)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        cut = [cut_passages(t, [(s["start"], s["end"]) for s in p["spans"]])
               for t, p in zip(batch.column(places[0]).to_pylist(), batch.column(places[1]).to_pylist())]
        field = batch.schema.field(places[0])
        return batch.set_column(places[0], field.name, pa.array(cut, field.type))

    return map_batches(marked, work, marked.schema).drop(into)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and whether it is contaminated."""
    found = contamination(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
