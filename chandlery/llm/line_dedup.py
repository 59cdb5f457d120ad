"""Remove passages of lines that occurred earlier in the corpus.

Every run of three consecutive lines is hashed, and every single line or pair of
lines that holds over 50 words. A run seen before, in an earlier document or
higher up in the same one, is a repeat; all lines covered by repeats go. Because
the windows overlap, a longer repeated passage is covered from its first line to
its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored
from chandlery.sources.tables import read_table

WINDOW_LINES = 3
# Fewer lines are a passage of their own if they hold more words than this.
SHORT_PASSAGE_WORDS = 50


def _windows() -> str:
    """The windows of column ``filled``, as SQL.

    A window is left out where smaller ones cover all its lines: these occurred
    earlier whenever it did.
    """
    lines = [f"get(filled, i + {k})" for k in range(WINDOW_LINES)]

    def window(length: int) -> str:
        run = [f"{line}.line" for line in lines[:length]]
        covered = ", ".join(f"{line}.at" for line in lines[:length])
        return (
            f"struct(xxhash64({', '.join(run)}) as h1, xxhash64({', '.join(run[::-1])}, {length}) as h2, "
            f"array({covered}) as covered)"
        )

    a, b, c = (f"{line}.words" for line in lines)
    many = SHORT_PASSAGE_WORDS
    single = f"case when {a} > {many} then {window(1)} end"
    pair = f"case when {a} + {b} > {many} and least({a}, {b}) <= {many} then {window(2)} end"
    triple = f"case when {c} is not null and least({a} + {b}, {b} + {c}) <= {many} then {window(3)} end"
    return f"flatten(transform(sequence(0, size(filled) - 1), i -> array_compact(array({single}, {pair}, {triple}))))"


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    Lines are compared without surrounding white space; blank lines belong to
    no window and stay. The first occurrence, by ``doc_id`` and then by line, is
    kept. Rows with equal id and text count as one document and change alike. A
    text of fewer than three filled lines and at most 50 words, an empty text and
    a null text stay as they are, and a document that only repeats earlier ones ends up with
    its blank lines or an empty text. All columns are returned, whatever their
    names; ``_removed_lines`` is added, in place of a column of that name.
    """
    lines = F.split("text", "\n")
    filled = F.filter(
        F.transform(lines, lambda line, i: F.struct(F.trim(F.translate(line, "\t\r", "  ")).alias("line"), i.alias("at"))),
        lambda x: x["line"] != "",
    )
    counted = F.transform(
        filled, lambda x: F.struct(x["line"].alias("line"), x["at"].alias("at"), F.size(F.split(x["line"], " +")).alias("words"))
    )
    windows = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), counted.alias("filled"))
        .where(F.size("filled") > 0)
        .select("doc_id", "text_hash", F.explode(F.expr(_windows())).alias("w"))
        .select("doc_id", "text_hash", "w.*")
    )
    windows = stored(windows, "line-windows")
    place = F.struct("doc_id", "text_hash", F.col("covered")[0].alias("at"))
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("h1", "h2", "first")
    )
    removed = (
        windows.join(repeated, ["h1", "h2"])
        .where(~place.eqNullSafe(F.col("first")))
        .select("doc_id", "text_hash", F.explode("covered").alias("at"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("at").alias("_covered"))
        .select(F.col("doc_id").alias("_removed_from"), F.col("text_hash").alias("_removed_hash"), "_covered")
    )
    same = documents["doc_id"].eqNullSafe(removed["_removed_from"]) & (
        F.xxhash64(documents["text"]) == removed["_removed_hash"]
    )
    covered = removed["_covered"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    thinned = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    joined = documents.join(removed, same, "left")
    return joined.select(
        *[
            (F.when(covered.isNull(), documents[c]).otherwise(thinned).alias(c) if c == "text" else documents[c])
            for c in documents.columns
            if c != "_removed_lines"
        ],
        F.coalesce(F.size(covered), F.lit(0)).alias("_removed_lines"),
    )


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of lines that occurred earlier."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", F.col("_removed_lines").alias("removed_lines")
    )
