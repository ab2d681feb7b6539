"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so each gives a sparse matrix of tokens by
bytes.  The product of one matrix with the transpose of the other holds a link
for every two tokens that share bytes, with the number of bytes shared.  Where
tokens of both end at one byte the text falls into groups; the product of the
two matrices of tokens by groups links the tokens that share a group.

The matrices are plain arrays of row starts and column numbers.  They are built
for about a megabyte of text at a time, whatever the length of a document.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.storage import read, written

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How texts are split before byte pairs merge; part of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the fast encoder, whose pattern backtracks over it.
LONG_BLANK = re.compile(r"\s{1000}")
#: Bytes of text whose matrices are built at a time.
BLOCK = 1 << 20
#: Columns of :func:`align_tokens`.
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, link_a array<int>, link_b array<int>"


class Csr(NamedTuple):
    """A sparse matrix of ones: the columns of row ``r`` are ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def _bounds(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin, and where the last one ends."""
    out = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=out[1:])
    return out


def by_parts(sizes: np.ndarray) -> Csr:
    """Rows that take the columns in turn, each as many as its size."""
    starts = _bounds(sizes)
    return Csr(starts, np.arange(starts[-1], dtype=np.int32))


def transposed(m: Csr, width: int) -> Csr:
    """The transpose of a matrix with ``width`` columns."""
    rows = np.repeat(np.arange(len(m.starts) - 1, dtype=np.int32), np.diff(m.starts))
    if np.any(m.columns[1:] < m.columns[:-1]):
        rows = rows[np.argsort(m.columns, kind="stable")]
    return Csr(_bounds(np.bincount(m.columns, minlength=width)), rows)


def row_products(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The product of two matrices, row by row: rows, columns and values that are not 0.

    Every row of ``a`` picks rows of ``b``; equal columns among them add up.
    """
    taken = np.diff(b.starts)[a.columns]
    first = _bounds(taken)
    columns = b.columns[np.repeat(b.starts[a.columns] - first[:-1], taken) + np.arange(first[-1], dtype=np.int32)]
    rows = np.repeat(np.arange(len(a.starts) - 1, dtype=np.int32), np.diff(first[a.starts]))
    if np.any((rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])])[: len(rows)])
    return rows[new], columns[new], np.diff(np.append(new, len(rows)))


class Alignment(NamedTuple):
    """Groups and links of two token lists over the same bytes."""

    a_ends: np.ndarray  # tokens of A up to the end of each group
    b_ends: np.ndarray
    overlap_a: np.ndarray  # positions of the linked tokens
    overlap_b: np.ndarray
    overlap_bytes: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align two lists of tokens by their sizes in bytes; both cover the same bytes and no token is empty."""
    a_at, b_at = np.cumsum(a_sizes), np.cumsum(b_sizes)
    is_end = np.zeros((2, int(a_sizes.sum()) + 1), bool)
    is_end[0, a_at], is_end[1, b_at] = True, True
    a_ends, b_ends = np.flatnonzero(is_end[1, a_at]), np.flatnonzero(is_end[0, b_at])
    ends = a_at[a_ends]
    found = []
    # Blocks end where groups end, so no link crosses them.
    cuts = np.unique(np.searchsorted(ends, np.arange(BLOCK, ends[-1] + BLOCK, BLOCK)).clip(max=len(ends) - 1)) if len(ends) else []
    a0 = b0 = 0
    for cut in cuts:
        a1, b1 = a_ends[cut] + 1, b_ends[cut] + 1
        a, b = by_parts(a_sizes[a0:a1]), by_parts(b_sizes[b0:b1])
        rows, columns, shared = row_products(a, transposed(b, len(a.columns)))
        found.append((rows + a0, columns + b0, shared))
        a0, b0 = a1, b1
    links = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return Alignment(a_ends + 1, b_ends + 1, *links)


def group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all two tokens of A and B that share a group."""
    a, b = (transposed(by_parts(np.diff(x, prepend=0)), x[-1] if len(x) else 0) for x in (a_ends, b_ends))
    rows, columns, _ = row_products(a, transposed(b, len(a_ends)))
    return rows, columns


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


@lru_cache
def _plain_tokenizer(path: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


@lru_cache
def byte_tokenizer(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """Encoder and token bytes of a byte-level vocabulary; names of special tokens are plain text to it."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    to_byte = byte_characters()
    tokens = {bytes(to_byte[c] for c in x): k for x, k in model["vocab"].items() if all(c in to_byte for c in x)}
    pieces = [b""] * (max(tokens.values()) + 1)
    for x, k in tokens.items():
        pieces[k] = x
    merges = [x if isinstance(x, str) else " ".join(x) for x in model["merges"]]
    # With ids in the order of the merges, ids are ranks and the faster encoder gives the same tokens.
    ranked = all(model["vocab"].get(x.replace(" ", "")) == 256 + k for k, x in enumerate(merges))
    ranks = {x: k for x, k in tokens.items() if k < 256 + len(merges)}
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranked else None

    def encode(text: str) -> np.ndarray:
        if fast is None or LONG_BLANK.search(text):
            return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.int32)
        return fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    return encode, pieces


@lru_cache
def piece_tokenizer(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """Encoder and token bytes of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    pieces = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
    return lambda text: np.array(model.encode(text), np.int32), pieces


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int32()))


def _aligned(ids: list, a: list[np.ndarray], b: list[np.ndarray], a_bytes: np.ndarray, b_bytes: np.ndarray) -> pa.RecordBatch:
    """Align the tokens of some texts that are laid end to end."""
    counts = [np.cumsum([len(x) for x in tokens]) for tokens in (a, b)]
    a_ids, b_ids = np.concatenate(a), np.concatenate(b)
    found = align(a_bytes[a_ids], b_bytes[b_ids])
    # The last group of a text ends with its last token.
    groups = np.searchsorted(found.a_ends, counts[0], side="right")
    before = [np.repeat(np.concatenate([[0], x[:-1]]), np.diff(groups, prepend=0)) for x in counts]
    a_at, b_at = np.cumsum(a_bytes[a_ids]), np.cumsum(b_bytes[b_ids])
    together = a_at[found.overlap_a] == b_at[found.overlap_b]
    link_a, link_b = found.overlap_a[together], found.overlap_b[together]
    links = np.searchsorted(link_a, counts[0])
    columns = [pa.array(ids, pa.int64()), _lists(a_ids, counts[0]), _lists(b_ids, counts[1]), _lists(found.a_ends - before[0], groups), _lists(found.b_ends - before[1], groups)]
    return pa.RecordBatch.from_arrays([*columns, _lists(a_ids[link_a], links), _lists(b_ids[link_b], links)], [x.split()[0] for x in ALIGNED.split(", ")])


def aligned_batches(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    """Align batches of ``doc_id, text`` within a task, see :func:`align_tokens`; gives a batch for about every megabyte."""
    (encode_a, a_pieces), (encode_b, b_pieces) = byte_tokenizer(byte_path), piece_tokenizer(piece_path)
    sizes = [np.array([len(x) for x in pieces]) for pieces in (a_pieces, b_pieces)]
    none = np.zeros(0, np.int32)
    for batch in batches:
        ids, a, b, held = [], [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text, of_a, of_b = text.as_py(), none, none
            if text:
                whole = (" " + text).encode()
                of_a, of_b = encode_a(" " + text), encode_b(text)
                # Bytes can only be lost by A, but be changed by B.
                if sizes[0][of_a].sum() != len(whole) or b"".join(map(b_pieces.__getitem__, of_b.tolist())) != whole:
                    of_a = of_b = none
                held += len(whole)
            ids.append(doc_id)
            a.append(of_a)
            b.append(of_b)
            if held >= BLOCK:
                yield _aligned(ids, a, b, *sizes)
                ids, a, b, held = [], [], [], 0
        if ids:
            yield _aligned(ids, a, b, *sizes)


def _texts(docs: DataFrame, *paths: str) -> tuple[DataFrame, list[str]]:
    """The columns to align, and the names under which tasks find the tokenizers."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), [posixpath.basename(x) for x in paths]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over ``docs(doc_id, text)``.

    B puts a space before a text, so A gets one too.  Returns ``doc_id``; the
    token ids ``a_ids`` and ``b_ids``; ``a_ends`` and ``b_ends``, the number of
    tokens up to the end of each group; and ``link_a`` and ``link_b``, the ids
    of each two overlapping tokens that end at the same byte.

    Null and empty texts have no tokens, nor have texts that a tokenizer
    changes, such as those with U+2581 in them.  Repeated rows are aligned
    alike, and other columns are ignored.
    """
    rows, names = _texts(docs, byte_path, piece_path)
    return rows.mapInArrow(lambda batches: aligned_batches(batches, *map(SparkFiles.get, names)), ALIGNED)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches cut to fewer rows, as a batch of long documents holds very many links."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked: ``a_id, b_id, links``.

    Of two tokens that end together the shorter one ends the longer one.  So
    there are at most as many rows as the tokens of both vocabularies have
    bytes, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            a, b = (batch.column(x).flatten().to_numpy().astype(np.int64) for x in ("link_a", "link_b"))
            pairs, n = np.unique(a << 32 | b, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(n, pa.int64())], ["a_id", "b_id", "links"])

    counted = aligned.select("link_a", "link_b").mapInArrow(count, "a_id int, b_id int, links long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, names: list[str]) -> str:
    """Groups as text such as ``5,7|2;9|4``: ids of A, a bar, ids of B, a semicolon between groups."""
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    marks = np.zeros(len(a_ids) + len(b_ids), np.int64)
    of_b = np.repeat(np.tile([False, True], len(a_ends)), np.stack([a_sizes, b_sizes], 1).ravel())
    marks[~of_b], marks[of_b] = a_ids, b_ids
    ends = a_ends + b_ends
    marks *= 3
    marks[ends - b_sizes - 1] += 1
    marks[ends - 1] += 2
    return "".join(map(names.__getitem__, marks.tolist()))[:-1]


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Figures of the alignment of every document.

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links between tokens that end together; ``n_best``, the links that
    no other partner of the same B id beats in the corpus; ``count_sum``, the
    corpus-wide count of each link's two ids, added up; and the SHA-256 digest
    of the groups (empty without tokens).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs, files = _texts(read(spark, data_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        # Within the same task, so the token lists never leave it.
        for batch in aligned_batches(batches, *map(SparkFiles.get, files)):
            lists = [batch.column(x) for x in ("a_ids", "b_ids", "a_ends", "b_ends")]
            starts, values = [x.offsets.to_numpy() for x in lists], [x.values.to_numpy() for x in lists]
            most = max((int(x.max()) for x in values[:2] if len(x)), default=-1)
            names += [f"{k}{mark}" for k in range(len(names) // 3, most + 1) for mark in ",|;"]
            hashed = []
            for k in range(len(batch)):
                parts = [v[s[k]:s[k + 1]] for s, v in zip(starts, values)]
                hashed.append(sha256(written_groups(*parts, names).encode()).hexdigest() if len(parts[0]) else "")
            sizes = [pa.array(np.diff(x), pa.int64()) for x in starts[:3]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *sizes, pa.array(hashed, pa.string()), batch.column("link_a"), batch.column("link_b")],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "link_a", "link_b"])

    rows = written(docs.mapInArrow(digest, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, link_a array<int>, link_b array<int>"), "token_alignment", "zstd")
    # One row for each two ids that can be linked at most, see link_counts.
    counts = link_counts(rows).toPandas().sort_values(["a_id", "b_id"])
    best = counts["links"] == counts.groupby("b_id")["links"].transform("max")
    table = spark.sparkContext.broadcast(((counts["a_id"].to_numpy(np.int64) << 32) | counts["b_id"].to_numpy(np.int64), counts["links"].to_numpy(np.int64), best.to_numpy(np.int64)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, is_best = table.value
        for batch in _parts(batches):
            ends = batch.column("link_a").offsets.to_numpy()
            a, b = (batch.column(x).flatten().to_numpy().astype(np.int64) for x in ("link_a", "link_b"))
            at = np.searchsorted(pairs, a << 32 | b)
            sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (is_best, links)]
            ends = ends - ends[0]
            columns = [np.diff(ends).astype(np.int64), *[x[ends[1:]] - x[ends[:-1]] for x in sums]]
            kept = [batch.column(x) for x in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns), batch.column("groups_sha256")], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return rows.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
