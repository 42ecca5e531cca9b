"""Vector search, near-duplicate documents and repeated lines against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from churnlens.llm import jobs, line_dedup, simhash, topk_search
from churnlens.llm.components import connected_components
from churnlens.session import materialize

WORDS = "river stone cloud amber fox lamp orbit velvet tiger maple harbor quartz ember willow falcon prism".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def grouped(links, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-40, 40, 8).astype(float).tolist()) for i in range(600)]
    vectors += [(600 + i, vectors[5][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (None, [1.0] * 8), (905, [30.0, -5.0])]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>").repartition(4)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in topk_search.top_k(table, table.where("id % 50 = 0"), 5).collect())
    usable = {i: np.pad(np.array(v), (0, 8 - len(v))) for i, v in [*vectors, odd[-1]]}
    want = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_nearest_vectors_leave_out_non_finite_ones(spark, tmp_path):
    rows = [(i, [1.0 + i / 256, -0.5]) for i in range(8)]
    rows += [(50, [float("inf"), 1.0]), (51, [float("nan"), 9.0]), (52, [float("-inf"), 1.0]), (53, [None, 9.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect())
    assert got == [(0, rank, i, 256 * (256 + i) + 128 * 128) for rank, i in enumerate((7, 6, 5, 4, 3), 1)]


def test_repeated_queries_get_different_neighbours(spark):
    table = spark.createDataFrame([(i, [float(i)]) for i in range(9)], "id long, vector array<double>")
    query = table.where("id = 0").selectExpr("id", "array(1d) as vector")
    assert [r.vec_id for r in topk_search.top_k(table, query.union(query), 5).orderBy("rank").collect()] == [8, 7, 6, 5, 4]


def test_top_k_skips_blocks_and_handles_few_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (64, 8)).round()
    vectors = np.repeat(centres, 64, axis=0) + rng.integers(-2, 3, (4096, 8))
    best = topk_search._Best(np.arange(10), 5)
    assert topk_search.search_range(np.arange(4096), vectors, vectors[:10], best) < 10 * 64 / 2
    two = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "id long, vector array<double>")
    assert topk_search.top_k(two, two).count() == 2
    assert topk_search.top_k(two.limit(0), two.limit(0)).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    path = [(i * 7919, (i + 1) * 7919) for i in range(60)]
    star = [(-5, -5 - i) for i in range(1, 200)]
    ring = [(1 << 40 | i, 1 << 40 | (i + 1) % 9) for i in range(9)]
    edges = path + star + ring + [(3, 3), (None, 4), path[0]]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    for part in (path, star, ring):
        assert len({found[n] for e in part for n in e}) == 1
    assert len(set(found.values())) == 3 and 3 not in found
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    texts = [prose(i, 12 + i * 5) for i in range(40)]
    for i in range(60):  # chains of small edits
        words = texts[30 + i].split()
        words[i % len(words)] = "Edited"
        texts.append(" ".join(words))
    texts += [None, "", " \t", "one", "ÉTÉ one Two", texts[3], texts[3].upper()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as key")
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(rows, 4, 4).collect()}
    prints = [slow_fingerprint(t, 4) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = grouped(links, range(len(texts)))
    assert len(links) > 20
    assert got == {i: (p, want[i]) for i, p in enumerate(prints)}
    assert {r.doc_id for r in simhash.keep_one_per_group(rows, 4, 4).collect()} == set(want.values())
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_oversized_buckets_lose_no_link(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(12) << 30 for _ in range(500)} | {rng.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.close_links(table, 4, bucket_limit=20).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    every = [(a, b) for a, b in itertools.combinations(sorted(prints), 2) if (a ^ b).bit_count() <= 4]
    assert grouped(links, prints) == grouped(every, prints)


def shingles(line, size):
    return frozenset(line[i : i + size] for i in range(max(1, len(line) - size + 1)))


def are_similar(a, b, similarity):
    return len(a & b) >= similarity * len(a | b)


def test_repeated_lines_keep_the_first(spark):
    long = prose(1, 40)
    near = long.replace("river", "rivet", 1)
    other = prose(2, 40)
    docs = [(3, f"{other}\nShort\n\n{long}"), (1, f"{long}\nshort\n\n{long}\nshort"), (2, near), (4, None), (5, ""), (6, other + " " + prose(9, 30))]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as hash", "1 as line", "2 as row")
    out = line_dedup.remove_repeated_lines(rows)
    assert out.columns == [*rows.columns, "removed_lines"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in out.collect()}
    assert got == {1: (f"{long}\nshort\n", 2), 2: ("", 1), 3: (f"{other}\nShort\n", 1), 4: (None, 0), 5: ("", 0), 6: (docs[5][1], 0)}
    assert line_dedup.remove_repeated_lines(rows.limit(0)).count() == 0


def test_similar_lines_equal_all_pairs(spark, tmp_path):
    lines = []
    for i in range(12):
        base = prose(100 + i, 30).split()
        for edits in range(4):
            lines.append(" ".join(base[: 30 - 2 * edits]) + " naïve" * edits)
    table = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) as hash", "line")
    got = {frozenset((r.a, r.b)) for r in line_dedup.similar_lines(table, 8, 0.8, str(tmp_path)).collect()}
    grams = {r.hash: {r.line[i : i + 8] for i in range(len(r.line) - 7)} for r in table.collect()}
    want = {frozenset((a, b)) for a, b in itertools.combinations(grams, 2) if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
    assert got == want and len(want) > 10


def test_similar_lines_of_a_large_band_are_joined(spark, tmp_path):
    shared, lines = prose(1, 50), []
    for i in range(40):  # lines with a long common passage, similar only in pairs
        own = prose(200 + i, 9)
        lines += [f"{shared} {own}", f"{shared} {own} more"]
    table = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) as hash", "line")
    links = [(r.a, r.b) for r in line_dedup.similar_lines(table, 8, 0.8, str(tmp_path)).collect()]
    grams = {r.hash: {r.line[i : i + 8] for i in range(len(r.line) - 7)} for r in table.collect()}
    every = [(a, b) for a, b in itertools.combinations(grams, 2) if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    want = grouped(every, grams)
    assert len(set(want.values())) > 20
    assert grouped(links, grams) == want


def test_blocks_connect_what_all_pairs_connect():
    rng = random.Random(6)
    lines = []
    for i in range(30):  # one passage in all lines, and groups that differ in a word or two
        own = f"{prose(1, 12)} {prose(100 + i, 6)}"
        lines += [own, own.replace("a", "b", 1), f"{own} {prose(300 + i, 2)}"]
    lines = list(dict.fromkeys(lines))
    rng.shuffle(lines)
    grams = [shingles(x, 8) for x in lines]
    every = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    links = line_dedup.links_of_block(lines, range(len(lines)), [0] * len(lines), 8, 0.8)
    assert set(map(lambda x: tuple(sorted(x)), links)) <= set(every) and len(links) < len(every)
    assert grouped(links, range(len(lines))) == grouped(every, range(len(lines)))
    sides = [i % 2 for i in range(len(lines))]
    across = line_dedup.links_of_block(lines, range(len(lines)), sides, 8, 0.8)
    want = [(a, b) for a, b in every if sides[a] != sides[b]]
    assert grouped(across, range(len(lines))) == grouped(want, range(len(lines)))


def test_banding_finds_nearly_all_similar_lines(spark, tmp_path):
    rng, lines = random.Random(8), []
    for i in range(400):  # pairs at the edge of similarity
        words = prose(1000 + i, 20).split()
        words[rng.randrange(20)] = "x"
        lines += [prose(1000 + i, 20), " ".join(words)]
    table = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) as hash", "line")
    found = {frozenset((r.a, r.b)) for r in line_dedup.similar_lines(table, 8, 0.8, str(tmp_path)).collect()}
    hashes = {r.line: r.hash for r in table.collect()}
    grams = {x: shingles(x, 8) for x in lines}
    want = {frozenset((hashes[a], hashes[b])) for a, b in zip(lines[::2], lines[1::2]) if are_similar(grams[a], grams[b], 0.8)}
    assert len(want) > 200 and len(found & want) >= 0.99 * len(want)


def test_rows_that_share_a_key_are_told_apart(spark):
    first, other, third = prose(1, 40), prose(2, 40), prose(3, 40)
    rows = [(1, first), (2, first), (2, other), (2, other), (None, third), (None, third), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, first), (2, other), (None, third)]
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect()), key=str) == sorted(want, key=str)
    left = line_dedup.remove_repeated_lines(docs)
    assert left.count() == len(rows)
    assert sorted(((r.doc_id, r.text) for r in left.collect() if r.text), key=str) == sorted(want, key=str)


def _joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {kind for kind in ("BroadcastHashJoin", "SortMergeJoin") if kind in plan}


def test_texts_of_lines_are_joined_by_shuffle(spark, monkeypatch):
    written = {}

    def noted(df, path):
        written[path.rsplit("/", 1)[1]] = _joins(df)
        return materialize(df, path)

    monkeypatch.setattr(line_dedup, "materialize", noted)
    words = "the shop sells green tea and black coffee to all of its customers"
    docs = spark.createDataFrame([(i, f"{words}, number {i}\n{words}") for i in range(20)], "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(docs).agg({"removed_lines": "sum"}).first()[0] > 0
    growing = ("members", "texts", "similar", "kept")
    assert [written[name] for name in growing] == [{"SortMergeJoin"}] * len(growing)


def test_large_components_are_joined_by_shuffle(spark):
    edges = spark.range(120_000).selectExpr("id * 2 as a", "id * 2 + 1 as b")
    found = connected_components(spark, edges)
    names = spark.range(240_000).withColumnRenamed("id", "node").join(found, "node")
    assert _joins(names) == {"SortMergeJoin"}
    assert names.count() == 240_000
