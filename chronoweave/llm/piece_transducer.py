"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer composes three parts: the normaliser (a leading space, spaces
written as a visible mark), the pieces of the vocabulary as arcs that read a
string and write an id, and byte fallback for characters no piece covers.
Composing it with a text gives a lattice; the encoding is its shortest path in
the tropical semiring, where weights add along a path and the least sum wins.

For a unigram model an arc weighs the negative log probability of its piece.
A byte-pair model prefers early merges, which no sum of piece weights states;
there the weight lies on pairs of neighbouring pieces: zero if merging would
leave their boundary in place, infinite if it would cross it.  One path of
finite weight remains, and it is the encoding that merging gives.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.storage import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Encodings of stretches of text that a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: Latin letters, and everything else but spaces.
_LETTER = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"
_OTHER = "[^ A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"


class PieceTransducer:
    """Encodes and decodes with the pieces of one SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text as it is, but for marking spaces, can be compiled")
        if spec.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and byte-pair models have pieces with scores")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == 2
        kinds = proto.ModelProto.SentencePiece
        self.text_of, self.scores, bytes_of = [], [], {}
        #: Id of each piece by its text; -1 for strings that only start longer pieces.
        self.arcs: dict[str, int] = {}
        self.unknown = spec.trainer_spec.unk_id
        for k, piece in enumerate(spec.pieces):
            text = ""
            if piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                bytes_of[value] = k
                text = chr(value) if value < 128 else chr(0xDC00 + value)
            elif piece.type == kinds.UNKNOWN:
                text = " \N{DOUBLE QUESTION MARK} "
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                text = piece.piece.replace(SPACE, " ")
                self.arcs[text] = k
                for cut in range(1, len(text)):
                    self.arcs.setdefault(text[:cut], -1)
            self.text_of.append(text)
            self.scores.append(piece.score)
        self.bytes_of = bytes_of if spec.trainer_spec.byte_fallback else {}
        self.fallback_cost = 10 - min(self.scores)
        self._steady: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        #: For each string that starts a piece, the pieces it starts with, as (length, id).
        self._starts = {x: [(k, self.arcs[x[:k]]) for k in range(1, len(x) + 1) if self.arcs[x[:k]] >= 0] for x in self.arcs}
        self._longest = max(map(len, self.arcs), default=0)
        # No piece reaches across a place where the text may be cut.
        pieces = [x for x, k in self.arcs.items() if k >= 0]
        if any(re.search(r"[^ ] ", x) for x in pieces):
            cut = r"(?s).+"
        elif any(re.search(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}", x) for x in pieces):
            cut = r" *[^ ]+| +"
        else:
            cut = f" *(?:{_LETTER}+|{_OTHER}+)| +"
        self.stretches = re.compile(cut).findall

    def _merged(self, text: str) -> list[str]:
        """What repeated merging of the best neighbours makes of a short text."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                piece = self.arcs.get(parts[k] + parts[k + 1], -1)
                if piece >= 0 and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, before: int, piece: int) -> bool:
        """Whether the boundary between two pieces has weight zero."""
        key = before << 32 | piece
        known = self._steady.get(key)
        if known is None:
            a, b = self.text_of[before], self.text_of[piece]
            known = self._steady[key] = self._merged(a + b) == [a, b]
        return known

    def _fallback(self, char: str) -> list[int]:
        if not self.bytes_of:
            return [self.unknown]
        return [self.bytes_of[b] for b in char.encode("utf-8", "surrogatepass")]

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the shortest path through the lattice of a stretch of normalised text."""
        return self._finite_path(text) if self.merges else self._least_path(text)

    def _least_path(self, text: str) -> list[int]:
        """Relax all arcs from left to right and follow the best ones back."""
        n, arcs = len(text), self.arcs.get
        cost, last, back = [0.0] + [float("inf")] * n, [-1] * (n + 1), [0] * (n + 1)
        for start in range(n):
            if arcs(text[start], -1) < 0 and cost[start] + self.fallback_cost < cost[start + 1]:
                cost[start + 1], last[start + 1], back[start + 1] = cost[start] + self.fallback_cost, -1, start
            for end in range(start + 1, n + 1):
                piece = arcs(text[start:end])
                if piece is None:
                    break
                if piece >= 0 and cost[start] - self.scores[piece] < cost[end]:
                    cost[end], last[end], back[end] = cost[start] - self.scores[piece], piece, start
        ids: list[int] = []
        at = n
        while at:
            ids[:0] = [last[at]] if last[at] >= 0 else self._fallback(text[back[at]])
            at = back[at]
        return ids

    def _finite_path(self, text: str) -> list[int]:
        """Search for the one path of finite weight, the longest pieces first.

        Each place has at most one finite path that leads to it, so a place
        without a way on need not be tried again.
        """
        n, pieces_of, steady, longest = len(text), self._starts, self._steady, self._longest
        closed: set[int] = set()
        start, before = 0, -1
        path: list[tuple[int, int, list[tuple[int, int]]]] = []  # start, piece before it, arcs left to try
        arcs: list[tuple[int, int]] | None = None
        ids: list[int] = []
        while start < n:
            if arcs is None:
                # Strings that start a piece are closed under prefixes: bisect for the longest.
                low, high = 0, min(longest, n - start)
                while low < high:
                    middle = (low + high + 1) >> 1
                    if text[start : start + middle] in pieces_of:
                        low = middle
                    else:
                        high = middle - 1
                arcs = list(pieces_of[text[start : start + low]]) if low else []
                if not arcs or arcs[0][0] > 1:
                    arcs.insert(0, (1, -1))
            while arcs:
                size, piece = arcs.pop()
                if start + size in closed:
                    continue
                if piece >= 0:
                    fits = steady.get(before << 32 | piece) if before >= 0 else self._alone(piece)
                    if fits is None:
                        fits = self._follows(before, piece)
                    if not fits:
                        continue
                path.append((start, before, arcs))
                start, before, arcs = start + size, piece, None
                break
            else:
                closed.add(start)
                start, before, arcs = path.pop()
        before_each = [p[1] for p in path[1:]] + [before]
        for (at, _, _), piece in zip(path, before_each):
            if piece >= 0:
                ids.append(piece)
            else:
                ids += self._fallback(text[at])
        return ids

    def _alone(self, piece: int) -> bool:
        """Whether merging builds this piece from its own characters."""
        known = self._steady.get(-1 - piece)
        if known is None:
            text = self.text_of[piece]
            known = self._steady[-1 - piece] = self._merged(text) == [text]
        return known

    def _stretch(self, text: str) -> bytes:
        known = self._known.get(text)
        if known is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            known = np.array(self.shortest_path(text), np.int32).tobytes()
            if len(text) <= 40:
                self._known[text] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        whole = self.prefix + text.replace(SPACE, " ")
        known, stretch = self._known, self._stretch
        return np.frombuffer(b"".join([known.get(x) or stretch(x) for x in self.stretches(whole)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become replacement marks."""
        text = "".join(map(self.text_of.__getitem__, ids.tolist()))
        if not text.isascii():
            try:
                text.encode()
            except UnicodeEncodeError:
                text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text.removeprefix(self.prefix)


_compiled: dict[str, PieceTransducer] = {}


def _transducer(name: str) -> PieceTransducer:
    """The transducer of a model file sent to the executors, compiled once per worker."""
    if name not in _compiled:
        with open(SparkFiles.get(name), "rb") as f:
            _compiled[name] = PieceTransducer(f.read())
    return _compiled[name]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text and decode it again.

    Takes ``docs(doc_id, text)`` and returns per row ``doc_id``; ``token_ids``,
    the encoding without start and end marks; ``n_tokens``; ``decoded``, the
    text that the ids give back.  That is the text itself, but for the visible
    space mark, which decodes as a space.

    A null text gives null ids, null count and null text; an empty text gives
    no ids.  Rows are independent, so repeated rows repeat their result, and
    other columns are ignored.  ``model_path`` is a SentencePiece model file
    that the driver can read; the executors get their copy from Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = posixpath.basename(model_path)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = _transducer(name)
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                texts = batch.column("text").to_pylist()
                ids = [None if x is None else fst.encode(x) for x in texts]
                decoded = [None if x is None else fst.decode(x) for x in ids]
                sizes = np.array([0 if x is None else len(x) for x in ids], np.int32)
                gone = pa.array([x is None for x in ids])
                ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(sizes, dtype=np.int32)])
                flat = np.concatenate([np.zeros(0, np.int32), *[x for x in ids if x is not None]])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=gone)
                count = pa.array([None if x is None else len(x) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), lists, count, pa.array(decoded, pa.string())], ["doc_id", "token_ids", "n_tokens", "decoded"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(code, "doc_id long, token_ids array<int>, n_tokens long, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded with the piece model in ``tokenizer_dir`` (``TOKENIZER_DIR`` by default)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read(spark, data_dir, "documents"), os.path.join(folder, MODEL_FILE))
