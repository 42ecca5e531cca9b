"""Clean a document table and pack it into training sequences.

``STAGES`` names the steps in order. Each takes (session, documents, table
folder) and returns the documents it keeps, with their columns; the last
returns the packed token sequences. ``run`` applies them to the folder's
``documents``, writing each step's result to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, language_id, line_dedup, packing, simhash
from churnlens.session import fresh_work_path, materialize, remove_own_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model recognises; it learns from the documents' own labels."""
    model = language_id.fit(spark.read.parquet(f"{folder}/documents.parquet"))
    found = language_id.identify(docs.select("text", F.struct("*").alias("own")), model)
    return found.where("not language.rejected").select("own.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat or nearly repeat an earlier one."""
    others = F.struct("doc_id", *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("own")
    left = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", others))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return left.select(*(changed.get(c, F.col(f"own.`{c}`")) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the benchmark."""
    apart = docs.select("doc_id", "text", F.struct("*").alias("own"))
    return decontamination.remove_contaminated(apart, spark.read.parquet(f"{folder}/benchmark.parquet"), window=13, one_in=20).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 1024)
    return packing.pack(pieces, 1024)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences from the folder's ``documents`` after all cleaning steps."""
    path, docs = fresh_work_path(spark, "corpus-pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{path}/{number}")
        if number:
            remove_own_path(spark, f"{path}/{number - 1}")
    return docs
