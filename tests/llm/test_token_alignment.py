"""Token alignment against a plain loop over tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chronoweave.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: mixed scripts, white space, special-token names and characters the piece model changes.
TEXTS = [
    "The quick brown fox.\n\n  jumps über 12345 lazy dogs 🎉", "x", " ", "", None, "a▁b", "<|endoftext|> </s> <unk> plain text", "日本語のテキスト と text",
    "naïve café\t\ttab\r\nline", "\n" * 3000, "word " * 700, "\x00\x01 odd   marks", "The quick brown fox.\n\n  jumps über 12345 lazy dogs 🎉",
]


def plain_rows(texts):
    """Token lists, groups and end-together links, by walking both token lists."""
    a_model, b_model = Tokenizer.from_file(f"{FOLDER}/{ta.BYTE_FILE}"), SentencePieceProcessor(model_file=f"{FOLDER}/{ta.PIECE_FILE}")
    a_model.encode_special_tokens = True
    to_byte = ta.byte_characters()
    out = []
    for text in texts:
        a = [(k, bytes(to_byte[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, bytes([int(p[3:5], 16)]) if b_model.is_byte(k) else p.replace("▁", " ").encode()) for k, p in ((k, b_model.id_to_piece(k)) for k in b_model.encode(text))] if text else []
        if not text or any(b"".join(x for _, x in t) != (" " + text).encode() for t in (a, b)):
            out.append(([], [], [], []))
            continue
        groups, links, i, j, at_a, at_b = [([], [])], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                at_a += len(a[i][1])
                groups[-1][0].append(a[i][0])
                i += 1
            else:
                at_b += len(b[j][1])
                groups[-1][1].append(b[j][0])
                j += 1
            if at_a == at_b:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        out.append(([k for k, _ in a], [k for k, _ in b], groups[:-1], links))
    return out


def test_figures_of_documents_match_a_plain_walk(spark, tmp_path):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab é\n.1▁中 the", k=rng.randint(1, 90))) for _ in range(150)]
    spark.createDataFrame([(k, x, 7) for k, x in enumerate(texts)], "doc_id long, text string, a_ids int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    want = plain_rows(texts)
    counts = Counter(x for *_, links in want for x in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: r for r in ta.document_alignment(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for k, (a, b, groups, links) in enumerate(want):
        text = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        figures = (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if a else "")
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == figures, texts[k]


def test_links_match_dense_matrices(monkeypatch):
    monkeypatch.setattr(ta, "BLOCK", 16)
    rng = np.random.default_rng(1)
    for _ in range(60):
        size = int(rng.integers(1, 80))
        cuts = [np.diff(np.unique(np.concatenate([[0, size], rng.integers(0, size, int(rng.integers(0, 30)))]))) for _ in range(2)]
        found = ta.align(*cuts)
        dense = [np.zeros((len(x), size), int) for x in cuts]
        for m, x in zip(dense, cuts):
            m[np.repeat(np.arange(len(x)), x), np.arange(size)] = 1
        product = dense[0] @ dense[1].T
        rows, columns = np.nonzero(product)
        assert [*zip(found.overlap_a, found.overlap_b, found.overlap_bytes)] == [*zip(rows, columns, product[rows, columns])]
        ends = sorted(set(np.cumsum(cuts[0])) & set(np.cumsum(cuts[1])))
        group = [np.searchsorted(ends, np.cumsum(x)) for x in cuts]
        assert [*zip(*ta.group_links(found.a_ends, found.b_ends))] == [(i, j) for i, g in enumerate(group[0]) for j, h in enumerate(group[1]) if g == h]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert ta.document_alignment(spark, str(tmp_path)).count() == 0
