"""Group the spelling variants of a corpus: each rare word is led back to the frequent word it misspells.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such a pair agrees
in its first or in its last half, so words only meet in groups that share one of the two. Within a group
a bit-sliced index answers for all words at once: for every position and letter it holds a bitset of the
words that have this letter there. Running through a word's letters, a few bitwise operations carry the set
of words that agree so far and the sets that differ by one replacement, one letter more or one letter less.

The words of an index are ordered by frequency, so the lowest bit of an answer is the most frequent near
word and the number of bits is the number of near words; no pair is ever written out. Large groups are
indexed in blocks, each of which is asked about all words of the group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stage_table
from ledgerflow.session import ship_library

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# a word is a variant of a near word that is at least this many times as frequent
LEAST_RATIO = 5
# letters that one index holds
LETTERS_PER_BLOCK = 500_000
# words counted by a task before it passes them on
COUNTED_AT_ONCE = 500_000

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: how often each run of letters occurs, A to Z lower-cased, from ``least_length`` letters on."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

        def counted() -> pa.RecordBatch:
            words: Counter = Counter()
            for run, n in found.items():
                words[run.lower() if run.isascii() else run.translate(_LOWER)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(runs.findall(text.as_py() or ""))
                if len(found) >= COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets of ``words`` (distinct, most frequent first) by position and letter."""

    def __init__(self, words: list[str]):
        self.words = words
        self.all = (1 << len(words)) - 1
        self.at: list[dict[str, int]] = [{} for _ in range(max(map(len, words)) + 2)]
        self.of_length: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self.of_length[len(word)] = self.of_length.get(len(word), 0) | bit
            for here, letter in zip(self.at, word):
                here[letter] = here.get(letter, 0) | bit

    def near(self, word: str, shorter: int, start: int, same_start: bool) -> int:
        """The near words of ``word`` in a group for words of ``shorter`` letters and one more, as a bitset.

        Two words of the longer kind are left to the next group. ``start`` is the length of the shared half:
        ``same_start`` asks for words that share that many first letters, else for those that do not."""
        same, replaced, longer, less = self.all, 0, 0, 0
        before: dict[str, int] = {}
        agree = same
        at = self.at
        for i, letter in enumerate(word):
            here = at[i].get(letter, 0)
            longer = (longer | same) & at[i + 1].get(letter, 0)
            less = (less & before.get(letter, 0)) | same
            hit = same & here
            replaced = (replaced & here) | (same ^ hit)
            same = hit
            before = at[i]
            if i + 1 == start:
                agree = same
                if same_start:
                    replaced, longer, less = replaced & agree, longer & agree, less & agree
            if not (same or replaced or longer or less):
                return 0
        of = self.of_length.get
        if len(word) == shorter:
            found = (replaced & of(shorter, 0)) | ((longer | same) & of(shorter + 1, 0))
        else:
            found = less & of(shorter, 0)
        return found & agree if same_start else found & ~agree


def _grouped(words: DataFrame, letters_per_block: int) -> DataFrame:
    """Each word once for every group that it belongs to, and in a large group once for every block.

    A group is named by the shorter length of its words, by which half they share, and by that half's hash.
    ``indexed`` marks the one block that holds the word; the others are only asked about it."""
    size = F.char_length("word")

    def group(shorter, at_start: bool):
        half = F.floor(shorter / 2).cast("int")
        part = F.substring("word", F.lit(1), half) if at_start else F.substring("word", size - half + 1, half)
        return F.struct(shorter.alias("shorter"), F.lit(at_start).alias("at_start"), F.xxhash64(part).alias("part"))

    groups = F.array(*[group(shorter, at_start) for shorter in (size, size - 1) for at_start in (True, False)])
    rows = words.select("word", "n", F.explode(groups).alias("g")).select("word", "n", "g.*")
    key = ["shorter", "at_start", "part"]
    # at most four times the letters of all words, divided by those of a block
    large = rows.groupBy(*key).agg(F.sum(F.char_length("word")).alias("letters")).filter(
        F.col("letters") > letters_per_block)
    rows = rows.join(F.broadcast(large), key, "left")
    blocks = F.coalesce(F.ceil(F.col("letters") / letters_per_block), F.lit(1)).cast("int")
    return rows.withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int")).select(
        *key, "own", "word", "n", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")).select(
        *key, "block", (F.col("own") == F.col("block")).alias("indexed"), "word", "n")


class _Block:
    """The words of one block of a group; they are indexed when the first question comes."""

    def __init__(self, key: tuple):
        self.key = key
        self.words: list[str] = []
        self.counts: list[int] = []
        self.index: PositionIndex | None = None

    def ask(self, asked: list[str]) -> Iterator[tuple[str, int, int, str]]:
        """For each asked word with near ones here: their number, and count and name of the most frequent."""
        if not self.words:
            return
        if self.index is None:
            self.index = PositionIndex(self.words)
        shorter, at_start = self.key[:2]
        for word in asked:
            found = self.index.near(word, shorter, shorter // 2, at_start)
            if found:
                best = (found & -found).bit_length() - 1
                yield word, found.bit_count(), self.counts[best], self.words[best]

    def ask_own(self) -> Iterator[tuple[str, int, int, str]]:
        return self.ask(self.words) if len(self.words) > 1 else iter(())


def near_words(words: DataFrame, letters_per_block: int = LETTERS_PER_BLOCK) -> DataFrame:
    """``word, n_near, near_n, near``: for each word with near ones their number, and count and name of the most
    frequent (of equals the first in code-point order). ``words`` holds each ``word`` once, with its count ``n``."""
    ship_library(words.sparkSession)
    key = ["shorter", "at_start", "part", "block"]

    def answers(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "near_n", "near"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(())
        for batch in batches:
            found: list[tuple] = []
            for *own, indexed, word, n in zip(*[column.to_pylist() for column in batch.columns]):
                if tuple(own) != block.key:
                    found.extend(block.ask_own())
                    block = _Block(tuple(own))
                if indexed:
                    block.words.append(word)
                    block.counts.append(n)
                else:
                    found.extend(block.ask([word]))
            yield answers(found)
        yield answers(list(block.ask_own()))

    found = _grouped(words, letters_per_block).repartition(*key).sortWithinPartitions(
        *key, F.desc("indexed"), F.desc("n"), "word").mapInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: where the forms lead in the end. Every step at least multiplies the
    frequency, so chains are short, and each round doubles the steps taken."""
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stage_table(roots.join(onward, "root", "left"), "spelling-roots")
        if steps.filter("further is not null").isEmpty():
            return roots
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word with at least ``least_length`` letters that occurs
    ``least_count`` times or more.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased. ``form`` is the most
    frequent near word (of equals the first in code-point order) if it is at least ``least_ratio`` times as frequent
    as the word, else null; ``root`` is where following the forms ends, the word itself if it has none.
    ``n_near`` counts the near words. Null and empty texts have no words, repeated rows count each time, texts and words may be of
    any length, other columns are ignored, and without words the result is empty.
    """
    words = stage_table(count_words(docs, text_col, least_length).filter(F.col("n") >= least_count), "spelling-words")
    near = near_words(words)
    fits = F.col("near_n") >= F.col("n") * least_ratio
    judged = stage_table(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("near_n")).alias("form_n")), "spelling-forms")
    return judged.join(_roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
