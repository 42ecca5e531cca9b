"""Token counts, spelling variants and conversation tries against slow versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import prefix_trie, spelling, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def mixed_text(rng: random.Random, length: int) -> str:
    parts = ["don't", " ", "  ", "\n", "naïve", "été", "12", "…", "日本語、テキスト。", "<|endoftext|>", "<|END", " ́x", "ΑΣ", " ", "a1b2", "'s", "😀", "ab" * 30]
    out = ""
    while len(out) < length:
        out += rng.choice(parts) + rng.choice(["", " "])
    return out


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_have_as_many_tokens_as_the_whole(name):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))

    def spans(piece):
        offsets = np.array(tokenizer.encode(piece, add_special_tokens=False).offsets, dtype=np.int64).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]

    rng = random.Random(4)
    texts = [mixed_text(rng, rng.randrange(400)) for _ in range(150)] + ["x" * 500, "x" * 300 + " y " + "z" * 300, " " * 300, "語" * 200]
    for text in texts:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        for size, overlap in ((40, 10), (90, 31), (20, 3)):
            assert token_counts.count_in_chunks(text, spans, size, overlap) == whole, text


def test_token_counts_of_a_table(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "one", *(mixed_text(rng, n) for n in (10, 500, 5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_tokens")
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path, size=200, overlap=20).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        out[word] = (near[0][1] if near and -near[0][0] >= 2 * n else None, n, len(near))
    full = {}
    for word, (form, n, n_near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        full[word] = (form, root, n, n_near, counts[form] if form else None)
    return full


@pytest.mark.parametrize("group_limit", [5000, 4])
def test_spelling_variants_equal_all_pairs(spark, group_limit):
    rng = random.Random(7)
    words = ["".join(rng.choice("abÉe") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    words += ["letter", "lettre", "leter", "lettter", "Letter", "aaaaa", "aaaaaa", "aaaaaaa", "x" * 300, "x" * 299]
    texts = [" ".join(rng.choice(words) for _ in range(60)) + rng.choice([".", "-", "1letter2"]) for _ in range(80)]
    rows = spark.createDataFrame([(t,) for t in [*texts, texts[0], None, "", "12 !"]], "text string").selectExpr("*", "1 as n", "2 as word")
    lower = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    counts = Counter(w for t in [*texts, texts[0]] for w in spelling.WORD.findall(t.translate(lower)))
    want = slow_variants({w: n for w, n in counts.items() if len(w) >= 3 and n >= 2})
    got = spelling.spelling_variants(rows, least_length=3, least_count=2, group_limit=group_limit).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert len(got) == len(want) > 100 and any(w[0] and w[0] != w[1] for w in want.values())


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0


def slow_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_a_slow_one(spark):
    rng = random.Random(2)
    made_up = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(7))] for i in range(-40, 200)}
    made_up[500] = [("user", "again")] * 150  # deeper than any other, and spread over parts
    made_up |= {600 + i: made_up[500][:60] + [("user", str(i))] for i in range(3)}
    rows = [(c, t if t else None, r or None, x or None) for c, turns in made_up.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as conv")
    ids = spark.createDataFrame([(c,) for c in made_up] + [(None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    want = slow_trie(made_up)
    assert set(got) == want and len(got) == len(want)


def test_trie_of_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    one = prefix_trie.prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [*slow_trie({3: []})]
    repeated = prefix_trie.prefix_trie(spark.createDataFrame([(1, 0, "user", "a")] * 2, schema)).collect()
    assert {tuple(r) for r in repeated} == slow_trie({1: [("user", "a")] * 2})
