"""Secret scans over every historical version of every file.

Contents are addressed by their SHA-256, so a text that many paths or versions
share is scanned once. A ledger records each pair of a blob and a rule version
that has been scanned; a later run scans only pairs the ledger lacks, and
findings are joined back to all paths that hold the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored
from chandlery.sources.publish import filesystem
from chandlery.sources.tables import read_table

# Rule, its version, its pattern and the shortest secret it reports. The last
# group of a pattern, or else the whole match, is what the length counts.
# Spans cover whole matches. Give a changed rule a new version.
RULES = (
    (
        "assign",
        1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", 1, r"AKIA[A-Z0-9]+", 20),
    ("hex", 1, r"[0-9a-f]{24,}", 24),
)

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start: long, end: long>>"


def find_spans(text: str, pattern: re.Pattern, shortest: int) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping matches as code-point spans; a match that is
    too short is passed over as a whole."""
    return [m.span() for m in pattern.finditer(text) if len(m[m.re.groups]) >= shortest]


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple = RULES) -> DataFrame:
    """Scan the blobs of ``versions`` (``blob``, ``content``) for the rule
    versions that ``ledger`` lacks, and return the new ledger rows.

    A pair without findings is recorded with no spans, so it is not scanned again.
    A null content counts as empty.
    """
    blobs = versions.select("blob", F.coalesce("content", F.lit("")).alias("content"))
    current = F.array(*[F.lit(f"{name}@{version}") for name, version, _, _ in rules])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "missing", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        )
    else:
        blobs = blobs.withColumn("missing", current)
    blobs = blobs.where(F.size("missing") > 0).dropDuplicates(["blob"]).select("blob", "content", "missing")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = {f"{n}@{v}": (n, v, re.compile(pattern, re.ASCII), shortest) for n, v, pattern, shortest in rules}
        for frame in frames:
            rows = []
            for blob, content, missing in zip(frame["blob"], frame["content"], frame["missing"]):
                for key in missing:
                    rule, version, pattern, shortest = compiled[key]
                    spans = [{"start": a, "end": b} for a, b in find_spans(content, pattern, shortest)]
                    rows.append((blob, rule, version, spans))
            yield pd.DataFrame(rows, columns=["blob", "rule", "version", "spans"])

    return blobs.mapInPandas(scan, LEDGER_SCHEMA)


def secrets_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Join the ledger's findings for the current rule versions back to every
    row of ``versions`` that holds the blob.

    Adds ``secrets``: structs of ``start``, ``rank`` (the rule's place in the
    list), ``end`` and ``rule``, sorted by start and then by rank.
    """
    rank = F.coalesce(*[F.when((F.col("rule") == n) & (F.col("version") == v), i) for i, (n, v, _, _) in enumerate(rules)])
    found = (
        ledger.withColumn("rank", rank)
        .where(F.col("rank").isNotNull() & (F.size("spans") > 0))
        .select("blob", F.transform("spans", lambda s: F.struct(s["start"], F.col("rank"), s["end"], F.col("rule"))).alias("s"))
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_list("s"))).alias("secrets"))
    )
    return versions.join(found, "blob", "left")


def kept_ledger(versions: DataFrame, folder: str, rules: tuple = RULES) -> tuple[DataFrame, int]:
    """Bring the ledger in ``folder`` up to date with ``versions`` and return it,
    with the number of pairs that were scanned. The first run creates the folder."""
    spark = versions.sparkSession
    path, files = filesystem(spark, folder)
    before = spark.read.schema(LEDGER_SCHEMA).parquet(folder) if files.exists(path) else None
    scanned = stored(scan_unseen(versions, before, rules), "secret-scan")
    scanned.write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER_SCHEMA).parquet(folder), scanned.count()


def document_secrets_job(spark: SparkSession, data_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Secrets in every document: counts per rule, all spans as
    ``rule:start:end``, and the SHA-256 of that list. A null text counts as
    empty; a document without secrets has the digest of an empty list.

    With a ``ledger_folder``, only texts that no earlier run with it has seen are scanned."""
    documents = read_table(spark, data_dir, "documents")
    content = F.coalesce("text", F.lit(""))
    versions = documents.select("doc_id", F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("content"))
    known = kept_ledger(versions, ledger_folder)[0] if ledger_folder else stored(scan_unseen(versions), "secret-ledger")
    found = secrets_by_path(versions.select("doc_id", "blob"), known)
    count = {name: F.coalesce(F.size(F.filter("secrets", lambda s: s["rule"] == name)), F.lit(0)) for name, *_ in RULES}
    listed = F.array_join(
        F.transform(
            F.coalesce("secrets", F.expr("array()")), lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])
        ),
        ",",
    )
    return found.select(
        "doc_id",
        *[n.cast("long").alias(f"n_{name}") for name, n in count.items()],
        F.sha2(listed.cast("binary"), 256).alias("base_sha256"),
        listed.alias("spans"),
    )
