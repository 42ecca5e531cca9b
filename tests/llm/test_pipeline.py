"""The corpus pipeline on small made-up documents, with columns whose names its stages use themselves."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = {"en": "the river runs under old stone bridges while people walk home".split(), "de": "der Fluss fließt unter alten Brücken während Leute nach Hause gehen".split()}


def prose(lang: str, seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    passage = prose("en", 999, 30)
    texts = [(lang, prose(lang, i, 40)) for i in range(40) for lang in WORDS]
    texts += [("en", texts[0][1]), ("en", passage), ("en", None), ("de", ""), ("en", "12 34 !"), ("de", f"{texts[1][1]}\n{prose('de', 500, 40)}")]
    rows = [(i, t, lang, "web", len(t or "")) for i, (lang, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "doc_id as language", "doc_id as contamination", "doc_id as removed_lines", "doc_id as row", "doc_id as key", "doc_id as own")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        found = left.collect()
        assert left.columns == docs.columns
        assert all(r.doc_id == r.language == r.contamination == r.removed_lines == r.row == r.key == r.own for r in found), name
        kept.append({r.doc_id: r.text for r in found})
    languages, lines, groups, clean = kept
    assert set(range(80)) <= set(languages) and not {82, 83, 84} & set(languages)
    assert lines[0] == texts[0][1] and lines[80] == "" and lines[85] == prose("de", 500, 40)
    assert set(range(80)) <= set(groups)
    assert 81 in groups and 81 not in clean and set(range(80)) <= set(clean)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)


def test_empty_and_null_tables_pass_through(spark, tmp_path):
    spark.createDataFrame([("q1", "a b")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(None, None, None, None, None)] * 2, schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
