"""Runnable corpus jobs: each reads its tables from a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import chat_format, decontamination, language_id, line_dedup, lm_scoring, packing, secret_scan, simhash, token_counts, topk_search, toxicity
from churnlens.session import fresh_work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _third(key: str = "doc_id"):
    """Which third of the documents a key falls in; the middle one is held out of training."""
    return F.crc32(F.col(key).cast("string")) % 3


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth vector."""
    # From 2**52 on, doubles are whole; they, infinity and NaN would change in floor(), which returns a long.
    whole = "transform(embedding, x -> if(abs(double(x) * 256) < 4503599627370496D, double(floor(double(x) * 256)), double(x) * 256))"
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.expr(whole).alias("vector"))
    return topk_search.top_k(vectors, vectors.where("id % 50 = 0"), 5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_third() != 1))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_third() == 1).alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), 13)
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        F.col("contamination.n_hit").alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with counts and a digest of the base rules' spans."""
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"), fresh_work_path(spark, "secret-ledger"))
    spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{r.kind}'))").cast("long").alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(F.expr(spans.format(base)), 256).alias("base_sha256"), F.expr(spans.format("secrets")).alias("spans"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(_third() != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_third() == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, rank_file or _tokenizer("byte_bpe_50k.tiktoken"), 1024, end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def _tokenizer(name: str) -> str:
    """A file of the public tokenizers in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document under a subword model and under word counts, learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found, totals = lm_scoring.score_texts(docs, ~held_out, vocabulary or _tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier line of the corpus, and how many went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, as digests of the turns and of the learned text that the output holds."""
    found = chat_format.format_conversations(conversations)
    learned = F.transform("loss_spans", lambda s: chat_format.unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.withColumn("learned", F.array_join(learned, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def token_lengths(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context of ``limit`` tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file or _tokenizer("word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
