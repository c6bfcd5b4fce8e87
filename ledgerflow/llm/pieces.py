"""Encode texts with a merge-type (BPE) SentencePiece model, and decode the ids again.

Merging pairs by score gives one particular sequence of pieces. It is also the only sequence in which
every two neighbours, taken alone, merge into just themselves, so it can be found from left to right:
an Aho-Corasick automaton lists the pieces that start at each place, the longest is tried first, a
candidate must be compatible with the piece before it, and a dead end is stepped back from and
recorded in a bitfield, so that no position is tried twice. Compatibility is found by merging the
two pieces anew, once for each pair.

No piece reaches across the start of a word, so words are encoded on their own and remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, map_batches, texts

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"

# words remembered by a process before it starts anew
REMEMBERED = 400_000
# documents whose ids and decoded texts are held before they are passed on
ROWS_AT_ONCE = 1_000

NEVER = float("-inf")
_WORD = re.compile(" *[^ ]+| +")
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Recent(dict):
    """What ``make`` returns for a key, remembered; all is forgotten once ``size`` keys are held."""

    def __init__(self, make, size: int = REMEMBERED):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PieceCoder:
    """Encoder and decoder of one model, equal to the sentencepiece library without begin and end ids."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        size = model.get_piece_size()
        self.surface: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.starts = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.starts.add_word(piece, piece)
        self.starts.make_automaton()
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.histories = Recent(self._history)
        self.compatible = Recent(self._compatible)
        self.shorter = Recent(self._next_shorter)
        self.written = Recent(self._written)
        self.words = Recent(self._encode_word)

    def _history(self, piece: str) -> tuple[list, list]:
        """How ``piece`` grows from its characters by joining the best-scored pair, the leftmost of equals.

        For each moment, the score of the next join with the piece's last part at that time, and the same
        with its first part; the last moment has no next join. Empty if it doesn't grow into one part.
        """
        parts = list(piece)
        first, last = [], []
        while True:
            best, at = NEVER, 0
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1], NEVER)
                if score > best:
                    best, at = score, i
            first.append((best, parts[0]))
            last.append((best, parts[-1]))
            if best == NEVER:
                return (first, last) if len(parts) == 1 else ([], [])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, pair: tuple[str, str]) -> int:
        """1 if the two pieces, merged anew side by side, become just themselves, else 0.

        Each grows as it does alone until a join across their border scores best, so only the parts at the
        border matter. The first piece may be empty.
        """
        left = self.histories[pair[0]][1] if pair[0] else [(NEVER, "")]
        right = self.histories[pair[1]][0]
        if not left or not right:
            return 0
        i = j = 0
        while True:
            (next_left, a), (next_right, b) = left[i], right[j]
            across = self.score.get(a + b, NEVER) if a else NEVER
            if across > next_left and across >= next_right and across != NEVER:
                return 0
            if next_left == next_right == NEVER:
                return 1
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _next_shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with, or its first character; empty if it is one character."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), piece[:-1][:1])

    def split(self, text: str) -> list[str]:
        """Pieces of ``text`` (with spaces marked): longest matches as long as they fit, else by backtracking."""
        compatible, shorter, matches = self.compatible, self.shorter, self.starts.iter_long
        size = len(text)
        pieces: list[str] = []
        before, at = "", 0
        for last, piece in matches(text):
            while at <= last - len(piece) and compatible[before, text[at]]:
                before = text[at]
                pieces.append(before)
                at += 1
            if last + 1 - len(piece) != at or not compatible[before, piece]:
                break
            pieces.append(piece)
            before = piece
            at = last + 1
        if at == size:
            return pieces
        dead = bytearray(size // 8 + 1)
        back = False
        while at < size:
            if back:
                piece = shorter[piece]
                back = False
            else:
                last, piece = next(matches(text, at), (0, ""))
                if not piece or last + 1 - len(piece) != at:
                    piece = text[at]
            while piece:
                end = at + len(piece)
                if compatible[before, piece] and not dead[end >> 3] >> (end & 7) & 1:
                    break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                before = piece
                at = end
            else:
                dead[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                before = pieces[-1] if pieces else ""
                at -= len(piece)
                back = True
        return pieces

    def _written(self, piece: str) -> bytes:
        """The id of a piece, or those of its bytes, packed."""
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids packed, which is no object that the garbage collector visits."""
        return b"".join([self.written[piece] for piece in self.split(SPACE + word.replace(" ", SPACE))])

    def words_of(self, text: str) -> list[str]:
        """Parts of ``text`` that are encoded on their own, each without the one space in front of it."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in _WORD.findall(" " + text)]
        return text.split(" ")

    def encode_packed(self, text: str) -> array:
        """The ids of ``text`` as an array of integers."""
        known = self.words
        return array("i", b"".join([known[word] for word in self.words_of(text)]))

    def encode(self, text: str) -> list[int]:
        return self.encode_packed(text).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``; the space that encoding puts in front goes, bytes that are no UTF-8 become U+FFFD."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "each_byte")
        first = next((i for i in ids if surface[i]), None)
        return text[1:] if first in self.spaced else text


_CODERS: dict[str, PieceCoder] = {}


def coder(model: bytes, name: str) -> PieceCoder:
    """The process's coder for a model file's content."""
    if name not in _CODERS:
        _CODERS[name] = PieceCoder(model)
    return _CODERS[name]


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, model_name: str = MODEL_NAME,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its piece ``ids`` (integers), and ``decoded``, the text that they decode to.

    Null and empty texts have no ids. ``tokenizer_dir`` holds the model file and defaults to the
    environment variable TOKENIZER_DIR. Other columns of ``docs`` are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_name)
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    name = hashlib.sha256(model.value).hexdigest()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = coder(model.value, name)
        packed, decoded, ends = [], [], [0]
        for text in texts(batch.column(1)):
            ids = own.encode_packed(text)
            packed.append(ids.tobytes())
            ends.append(ends[-1] + len(ids))
            decoded.append(own.decode(ids))
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                                           pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), work,
                       "doc_id long, ids array<int>, decoded string", ROWS_AT_ONCE)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the number of ids, and digests of the ids (decimal, joined by commas) and of the decoded text."""
    return encoded.select("*", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to, as digests."""
    encoded = encode_texts(corpus_table(spark, base_dir, "documents"), tokenizer_dir)
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
