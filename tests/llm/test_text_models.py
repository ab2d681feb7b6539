"""Piece encoding against the public library, token totals, and toxicity on held-out rows."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoweave.llm.piece_transducer import MODEL_FILE, encode_texts
from chronoweave.llm.token_totals import TokenTotals, changes, count_tokens, tokenizer_file
from chronoweave.llm.toxicity import Restorer, character_counts, forms, toxicity_scores, without_toxic, written_words
from chronoweave.session import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_public_library_and_decodes_to_the_text(spark):
    rng = random.Random(4)
    chars = "aab eéin thest  \n\t.,<s>0x20éß漢字🙂\u0000\u200d▁"
    texts = ["", " ", "  a  ", "Hello, world", "tab\tand\r\nlines", "ÅÅ ﬁ ½", "a" * 5000, "the " * 20_000, "<0x41><unk></s>", "👩‍👩‍👧"]
    texts += ["".join(rng.choice(chars) for _ in range(rng.randrange(1, 80))) for _ in range(800)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, MODEL_FILE))
    rows = [(k, t, None) for k, t in enumerate(texts)] + [(None, None, "x")]
    got = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), os.path.join(FOLDER, MODEL_FILE)).collect()}
    assert got[None].token_ids is None and got[None].n_tokens is None and got[None].decoded is None
    for k, text in enumerate(texts):
        assert list(got[k].token_ids) == model.encode(text), text[:80]
        assert got[k].n_tokens == len(got[k].token_ids)
        assert got[k].decoded == text.replace("▁", " ")


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark):
    schema = "doc_id long, text string, source string, lang string, tokens string"
    count = lambda *rows: count_tokens(spark.createDataFrame([(*r, "x") for r in rows], schema), tokenizer_file())
    ledger = TokenTotals(spark, run_folder(spark, "totals_test"))
    assert ledger.totals().count() == 0
    old, new = count((1, "one two", "a", "en")), count((1, "one two three four", "a", "en"))
    first = changes(added=count((1, "one two", "a", "en"), (2, None, None, "en"), (3, "", "a", None), (4, "x", "b", "en")))
    ledger.commit("day 1", first)
    for _ in range(4):
        ledger.commit("day 1", changes(added=count((9, "sent again with other content", "a", "en"))))
    ledger.commit("day 2", changes(added=new, removed=old.unionByName(count((4, "x", "b", "en")))))
    ledger.commit("day 3", first.limit(0))
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in ledger.totals().collect()}
    assert got == {("a", "en"): (1, 4), (None, "en"): (1, 0), ("a", None): (1, 0)}


def test_totals_equal_a_recount_after_random_changes(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng, kept = random.Random(6), {}
    schema = "doc_id long, text string, source string, lang string"
    ledger = TokenTotals(spark, run_folder(spark, "totals_test"))
    for batch in range(4):
        gone = [(k, *kept.pop(k)) for k in rng.sample(sorted(kept), len(kept) // 3)]
        new = [(k, rng.choice(["a b", "long  text\n\n" * 9, "", None, " " * 5000, "\n" * 200_000 + "x", "é1"]), rng.choice(["s", "t", None]), rng.choice(["en", "de"])) for k in range(batch * 30, batch * 30 + 30)]
        # Some of those that went come back with another text.
        new += [(k, "revised", *rest) for k, _, *rest in gone[::2]]
        kept.update({k: tuple(rest) for k, *rest in new})
        added, removed = (count_tokens(spark.createDataFrame(x, schema), tokenizer_file()) for x in (new, gone))
        ledger.commit(str(batch), changes(added, removed))
    want = {}
    for text, *group in kept.values():
        documents, tokens = want.get(tuple(group), (0, 0))
        want[tuple(group)] = documents + 1, tokens + len(tokenizer.encode(text or "").ids)
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in ledger.totals().collect()} == want


def test_disguised_insults_of_held_out_documents_are_found(spark):
    """The texts, insults included, are made up for the test."""
    rng = random.Random(9)
    words = ["".join(rng.choice(["ba", "ne", "to", "li", "ru", "sa", "mi", "ko"]) for _ in range(rng.randrange(2, 5))) for _ in range(300)]
    disguise = {"idiot": ["idiot", "1d1ot", "i.d.i.o.t", "idiiiiot", "IDIOT"], "moron": ["moron", "m0r0n", "m o r o n", "morooon"]}
    docs, labels = [], []
    for k in range(1200):
        text = [rng.choice(words) for _ in range(40)]
        toxic = k % 4 == 0
        if toxic:
            text[rng.randrange(40)] = "you " + rng.choice(disguise[rng.choice(list(disguise))])
        docs.append((k, " ".join(text), "x"))
        labels.append((k, int(toxic)))
    docs += [(5000, None, None), (5001, "", None), (5002, "ba " * 100_000, None), (5002, "ba " * 100_000, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity_scores(table, truth).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 5000]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) >= 0.97 * len(unseen) > 200
    assert not any(r.predicted for r in got if r.doc_id >= 5000)
    kept = without_toxic(table, truth)
    assert kept.columns == table.columns
    assert kept.where(F.col("doc_id") >= 5000).count() == 4


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(0 <= r.score < 1e-9 and not r.predicted for r in toxicity_scores(docs, none).collect())
    assert toxicity_scores(docs.limit(0), none).count() == 0


def test_insults_beside_marks_and_stretched_ones_are_looked_up(spark):
    """The texts, insults included, are made up for the test."""
    docs = spark.createDataFrame([("you are an idiot and they are a stupid idiot " * 50,)], "text string")
    restore = Restorer(character_counts(docs))
    for written in ["you,idiot", "and/or/idiot", "you—idiot", "<b>idiot</b>", "you!idiot", "you,1d1ot", "id" + "i" * 60 + "ot", "i" + "." * 50 + "diot", "idiot"]:
        assert "idiot" in forms(written, restore), written
    assert "stupid" in forms("you/$tupid", restore)
    assert len(forms("ab1" * 50_000, restore)) == 3


def test_gaps_inside_words_are_weighed_against_word_ends(spark):
    """The texts, insults included, are made up for the test."""
    docs = spark.createDataFrame([("you are a moron and so is the stupid idiot over there " * 50,)], "text string")
    restore = Restorer(character_counts(docs))
    for written, word in {"m o r o n": "moron", "a m o r o n": "moron", "$ t u p i d": "stupid", "mo r on": "moron", "so 1 d 1 0 t": "idiot", "st up id": "stupid"}.items():
        assert word in written_words(f"They said {written} there", restore), written
    assert {"so", "is", "a"} <= written_words("so is a", restore)
    assert len(written_words("a b " * 50_000, restore)) < 100
