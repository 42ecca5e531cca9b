"""Language, toxicity, decontamination, secrets, packing, likelihood and chat formatting on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import chat_format, decontamination, language_id, lm_scoring, packing, secret_scan, toxicity
from churnlens.session import fresh_work_path

from .test_search_and_duplicates import prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def test_languages_held_out_and_odd_texts(spark):
    words = {"aa": "the and of house water this", "bb": "der und ist wasser haus nicht", "cc": "вода дом это не или да"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 120"))
    out = language_id.identify(docs.where("doc_id >= 120"), model)
    assert all(r.language.name == r.lang and 0 <= r.language.score <= 1 for r in out.collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 ***",), ("Wasser " * 50_000,)], "text string")
    got = [tuple(r.language) for r in language_id.identify(odd, model).collect()]
    assert got[:3] == [("und", 0.0, True)] * 3 and got[3][0] == "bb"
    assert language_id.identify(odd, language_id.fit(docs.limit(0))).count() == 4


def test_toxicity_learns_marked_phrases(spark):
    rng = random.Random(4)
    texts = [(i, prose(i, 30) + (rng.choice([" utter fool", " vile pest"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, mark int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.selectExpr("doc_id", "mark as toxic").where("doc_id < 600"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.mark) for r in got]) > 0.97
    assert len(model.numbers) < 200
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert len({r.toxicity for r in toxicity.score_toxicity(odd, model).collect()}) == 1


def slow_contamination(text, items, n=13):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(n, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == w[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("slice_size", [20_000_000, 50])
def test_contamination_equals_brute_force(spark, slice_size):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (10, "Short one"), (3, None), (4, "--"), (5, prose(2, 13))]
    texts = [None, "", prose(7, 50), "a, SHORT! one; b", prose(8, 9) + " " + prose(1, 20) + " x " + prose(2, 13).upper(), prose(1, 30) * 2, "É" + prose(2, 13)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.find_contamination(docs, bench, 13, max_characters=slice_size)
    got = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in out.collect()}
    assert got == {i: slow_contamination(t, items) for i, t in enumerate(texts)}
    clean = {r.doc_id: r.text for r in decontamination.remove_spans(docs, bench).collect()}
    assert clean[3] == "a, ; b" and clean[2] == texts[2] and clean[0] is None
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, bench).collect()} == {0, 1, 2, 6}  # the accent makes another first word, so no window is whole
    assert decontamination.find_contamination(docs, bench.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_secrets_once_per_blob_and_rule_version(spark):
    # Invented credentials.
    texts = ['é password = "abcdefghijkl" x', "token: password: abcdefghijklmnop", "AKIA" + "Z9" * 7 + " AKIA12", "ff" * 8 + " " + "a" * 15, None, "", "ſecret=abcdefghijklmnop"]
    rows = spark.createDataFrame([*enumerate(texts), (50, texts[0]), (None, texts[2])], "doc_id long, text string")
    ledger = fresh_work_path(spark, "ledger")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan(rows, ledger).collect()}
    assert got[0] == got[50] == [("assign", 2, 26)]
    assert got[1] == [] and got[2] == got[None] == [("access", 0, 18)] and got[3] == [("hex", 0, 16)]
    assert got[4] == got[5] == got[6] == []
    read = spark.read.parquet(ledger).count()
    assert read == 6
    secret_scan.scan(rows, ledger).count()
    assert spark.read.parquet(ledger).count() == read
    newer = (*secret_scan.BASE_RULES, secret_scan.Rule("word", "token", version=2))
    again = secret_scan.scan(rows, ledger, newer).where("doc_id = 1").first()
    assert [tuple(s) for s in again.secrets] == [("word", 0, 5)]
    assert {tuple(r.rules) for r in spark.read.parquet(ledger).collect()} >= {("word@2",)}


def test_a_changed_rule_forgets_what_its_old_version_found(spark):
    rows = spark.createDataFrame([(1, "id abcd and abcdefgh")], "doc_id long, text string").selectExpr("*", "1 as found_id", "2 as todo_id", "3 as secrets")
    loose, strict = (secret_scan.Rule("hex", "[a-h]+", 0, least, version=v) for v, least in ((1, 4), (2, 8)))
    used = fresh_work_path(spark, "ledger")
    assert len(secret_scan.scan(rows, used, (loose,)).first().secrets) == 2
    now = [secret_scan.scan(rows, ledger, (strict,)).first() for ledger in (used, fresh_work_path(spark, "ledger"))]
    assert now[0] == now[1] and [tuple(s) for s in now[0].secrets] == [("hex", 12, 20)]
    assert (now[0].found_id, now[0].todo_id) == (1, 2)


def test_training_samples_are_as_large_as_asked(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language_id, "train", lambda texts, names: sizes.append(len(texts)))
    docs = spark.range(3000).selectExpr("id as doc_id", "'text' as text", "if(id < 2500, 'a', 'b') as lang")
    for asked in (1200, 10):
        language_id.fit(docs, per_language=asked)
    assert sizes == [1700, 20]


@needs_tokenizers
@pytest.mark.parametrize(("shard_items", "waste"), [(4096, 0.01), (32, 0.05)])
def test_packing_keeps_every_token(spark, shard_items, waste):
    texts = [prose(i, random.Random(i).randrange(1, 700)) for i in range(120)] + [None, "", "  two  spaces \n\n x", "<|endoftext|> é", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as piece")
    pieces = packing.token_pieces(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), 1024)
    rows = packing.pack(pieces, 1024, shard_items=shard_items).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert [r.length for r in own[1:]] == [1024] * (len(own) - 1)
    for placed in by_sequence.values():
        at = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    lengths = np.array([r.length for r in rows])
    assert len(by_sequence) <= packing.least_bins(lengths, 1024) * (1 + waste) + 1


def test_crossover_keeps_all_items():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 700, 300)
    parents = [packing.Packing(lengths, 1024) for _ in range(2)]
    for parent in parents:
        parent.best_fit(rng.permutation(300).tolist())
    child = parents[0].crossed(parents[1], rng)
    assert sorted(i for b in child.bins for i in b) == list(range(300))
    assert all(sum(lengths[b]) + room == 1024 for b, room in zip(child.bins, child.room))
    assert packing.evolve(lengths, 1024, [], 1).max() + 1 >= packing.least_bins(lengths, 1024)


def test_lattice_sums_all_segmentations():
    lattice = lm_scoring.SubwordLattice({b"a": 3, b"ab": 2, b"abc": 1}, {b"b": 4, b"bc": 1, b"c": 2, b"cab": 1})

    def brute(word, at=0):
        weights = lattice.further if at else lattice.first
        return 1.0 if at == len(word) else sum(math.exp(w) * brute(word, e) for e in range(at + 1, len(word) + 1) if (w := weights.get(word[at:e])) is not None)

    for word in (b"a", b"abc", b"abcab", b"abcabc", b"xa", b"b"):
        assert lattice.log_probability(word) == pytest.approx(math.log(brute(word)) + lattice.stop)


@needs_tokenizers
def test_likelihood_base_counts(spark):
    texts = [prose(i, 40) for i in range(30)] + [None, "", "River0\tunseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, totals = lm_scoring.score_texts(docs, docs["doc_id"] < 20, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), head_words=10)
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for own in words[:20] for w in own)
    n, v = sum(counts.values()), len(counts)
    assert totals == {"tokens": n, "distinct": v}
    for r in found.collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.base == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0


def test_conversations_parse_back(spark):
    # Invented turns that hold the template's own strings.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> \ [\\INST]", "<s", "", "plain é", "[/INST", "</s></s>", r"<\s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, None), (2, 0, "[/INST]", "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat_format.format_conversations(table).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3]) for r in rows[:8]]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("[/INST]", "x")]
    assert len(got[1].formatted.split("</s>")) == 9
    learned = [got[1].formatted[s.start : s.start + s.length] for s in got[1].loss_spans]
    assert learned[1] == "" and learned[3] == r"<\\s>" and len(learned) == 4
    assert chat_format.format_conversations(table.limit(0)).count() == 0
