"""Scan every version of a text for secrets, each distinct text once.

Texts are blobs addressed by the SHA-256 of their content. A ledger table
records which rule versions have read which blob, so a run scans only the
blobs that a rule version hasn't seen, adds its findings, and joins all
findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import fresh_work_path, materialize

_FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: In the ledger, findings carry the rule with its version, so that those of replaced rules don't come back.
_LEDGER_FINDINGS = "array<struct<rule:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost, non-overlapping matches count if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    either_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, either_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: Private key blocks, signed web tokens and tokens of code hosts.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
)


def find_secrets(text: str, rules: list[tuple[str, re.Pattern, int, int]]) -> list[tuple[str, int, int]]:
    """``(rule, start, end)`` of each secret, by start and then in the order of the rules."""
    found = [(m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(rules) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(rules[i][0], start, end) for start, i, end in sorted(found)]


def _compiled(rules: tuple[Rule, ...]) -> list[tuple[str, re.Pattern, int, int]]:
    """Compiled rules. A rule that is a single run of characters asks for its least length itself, which spares the short matches."""
    out = []
    for r in rules:
        pattern = re.sub(r"^(\[[^]]+\])\+$", lambda m: f"{m[1]}{{{r.least},}}", r.pattern)
        out.append((r.name, re.compile(pattern, re.ASCII | re.IGNORECASE if r.either_case else re.ASCII), r.group, r.least))
    return out


def scan(rows: DataFrame, ledger: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``rows`` with ``blob_id`` and ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    Secrets are sorted by start, then in the order of ``rules``. ``ledger`` is
    a folder that keeps what was scanned between runs; a new one starts empty.
    ``key`` picks which of the rows with the same text carries it to the scan.
    A null text counts as empty and has no secrets; repeated rows, copies and
    rows with a null key all get the findings. Other columns stay as they are,
    existing ``blob_id`` and ``secrets`` are replaced.
    """
    spark, names = rows.sparkSession, [r.name for r in rules]
    addressed = rows.withColumn("blob_id", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    blobs = addressed.select("blob_id", F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    done = _read(spark, ledger).groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    wanted = F.array(*map(F.lit, names))
    todo = (
        blobs.groupBy("blob_id").agg(F.min("key").alias("key")).join(done, "blob_id", "left")
        .select("blob_id", "key", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
        .where("size(rules) > 0").toDF("todo_id", "todo_key", "rules")
    )
    compiled = dict(zip(names, _compiled(rules)))

    @F.pandas_udf(_LEDGER_FINDINGS)
    def scanned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for contents, missing in batches:
            found = (find_secrets(content, [compiled[n] for n in own]) for content, own in zip(contents, missing))
            yield pd.Series([[{"rule": r, "start": s, "end": e} for r, s, e in spans] for spans in found], dtype="object")

    fresh = blobs.join(todo, (F.col("blob_id") == F.col("todo_id")) & F.col("key").eqNullSafe(F.col("todo_key")))
    fresh = fresh.select("blob_id", "rules", scanned("content", "rules").alias("found"))
    fresh.dropDuplicates(["blob_id"]).write.mode("append").parquet(ledger)

    one = _read(spark, ledger).where(F.size("found") > 0).select("blob_id", F.explode("found").alias("s")).withColumn("place", F.array_position(wanted, F.col("s.rule")))
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("place").cast("int"))
    one = one.where("place > 0").select("blob_id", F.struct("s.start", "place", kind.alias("kind"), "s.end").alias("s")).distinct()
    found = one.groupBy("blob_id").agg(F.expr("transform(sort_array(collect_list(s)), s -> struct(s.kind, s.start, s.end))").alias("secrets"))
    found = materialize(found, fresh_work_path(spark, "secrets"))
    own = [F.col(f"`{c}`") for c in addressed.columns if c != "secrets"]
    return addressed.drop("secrets").join(found, "blob_id", "left").select(*own, F.coalesce("secrets", F.array().cast(_FINDINGS)).alias("secrets"))


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows: a blob, the rules that read it in one run, and what they found."""
    schema = f"blob_id string, rules array<string>, found {_LEDGER_FINDINGS}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)
