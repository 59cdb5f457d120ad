"""Exact duplicates by radix partitioning on the texts' own bytes.

Texts are split from their first byte on: one round looks at the next run of
bytes of every text that is still in company, and parts each bucket by them. A
text that is alone in its bucket is unique; texts that end together in one
bucket are equal. Nothing is decided by a digest. Runs grow fourfold from round
to round, so the rounds grow with the logarithm of the longest repeated text.

Equal texts of one Arrow batch travel as one row, so a text that a third of the
table repeats reaches any later step at most once for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import small_side, stored
from chandlery.sources.tables import read_table

# Bytes looked at in the first round; each later round takes four times as many.
FIRST_RUN = 128
# Most bytes of bucket keys sent to every task in one round.
SENT_BYTES = 1 << 24


def _run(number: int) -> tuple[int, int]:
    """Where a round's bytes start, and how many they are."""
    return FIRST_RUN * (4**number - 1) // 3, FIRST_RUN * 4**number


def _last_round(length: int) -> int:
    """The round in which a text of ``length`` bytes ends."""
    number = 0
    while sum(_run(number)) <= length:
        number += 1
    return number


def _collapsed(documents: DataFrame) -> DataFrame:
    """One row for the equal texts of each batch.

    ``rep`` is the row's own number, ``ids`` the documents from the largest id
    down (those without one last), ``text`` the bytes with A to Z in lower case and ``ends``
    the round in which the text ends.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rep = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = [(t or b"").lower() for t in batch.column(1).to_pylist()]
            order = sorted(range(len(ids)), key=lambda i: (texts[i], ids[i] is None, -(ids[i] or 0)))
            groups = [list(g) for _, g in groupby(order, key=texts.__getitem__)]
            own = [texts[g[0]] for g in groups]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(rep, rep + len(groups)), pa.int64()),
                    pa.array([[ids[i] for i in g] for g in groups], pa.list_(pa.int64())),
                    pa.array([hashlib.sha256(t).hexdigest() for t in own], pa.string()),
                    pa.array(own, pa.binary()),
                    pa.array([_last_round(len(t)) for t in own], pa.int32()),
                ],
                ["rep", "ids", "text_sha256", "text", "ends"],
            )
            rep += len(groups)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        collapse, "rep long, ids array<long>, text_sha256 string, text binary, ends int"
    )


def _placed(runs: DataFrame, buckets: DataFrame, width: int, total: int) -> DataFrame:
    """``rep``, new ``bucket`` and ``ended`` of each of ``runs`` (``rep``, ``bucket``, ``run``) that is not alone, ``total`` rows together.

    The few buckets that hold a large share of all rows are sent to the tasks,
    so that none of them meets in one; the others are joined by a shuffle.
    """
    # No more than SENT_BYTES / width buckets can have such a share.
    is_large = F.col("members") >= total * max(width, SENT_BYTES >> 10) / SENT_BYTES
    key, large = ["bucket", "run"], F.broadcast(buckets.where(is_large))
    # Always by a shuffle: the plan, and what it writes, is then the same at every size.
    others = runs.join(large, key, "left_anti").join(buckets.where(~is_large).hint("merge"), key)
    return runs.join(large, key).union(others).select("rep", F.col("next").alias("bucket"), "ended")


def equal_texts(documents: DataFrame) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are equal, A to Z in any case.

    Returns a row for every document: ``doc_id``, ``keep_id`` (the largest id of
    its group), ``group_size``, ``kept`` (true for exactly one row of a group) and
    ``text_sha256`` (of the lower-cased text in UTF-8). A null text equals an empty
    one. Rows that repeat an id count one by one; rows without an id stay only if
    the whole group has none. Other columns are ignored; an empty table gives no rows.
    """
    reps = stored(_collapsed(documents), "equal-texts", by="ends")
    longest = reps.agg(F.max("ends")).first()[0]
    groups = reps.select("rep", F.col("rep").alias("bucket")).limit(0)
    company = None
    for number in range(0 if longest is None else longest + 1):
        start, width = _run(number)
        runs = reps.where(F.col("ends") >= number).select("rep", F.substring("text", start + 1, width).alias("run"))
        runs = runs.withColumn("bucket", F.lit(0)) if company is None else runs.join(small_side(company), "rep")
        parted = runs.groupBy("bucket", "run").agg(F.count(F.lit(1)).alias("members"), F.min("rep").alias("next"))
        # A run shorter than the round's is the end of its text.
        parted = parted.where("members > 1").withColumn("ended", F.length("run") < width)
        buckets = stored(parted, "equal-buckets")
        total = buckets.agg(F.sum("members")).first()[0]
        if not total:
            break
        placed = stored(_placed(runs, buckets, width, total), "equal-company")
        groups = groups.union(placed.where("ended").select("rep", "bucket"))
        company = placed.where("not ended").select("rep", "bucket")

    members = reps.select("rep", "ids", "text_sha256").join(groups.hint("merge"), "rep", "left")
    members = members.withColumn("bucket", F.coalesce("bucket", "rep"))
    first = F.struct(F.col("ids")[0].isNotNull().alias("has_id"), F.col("ids")[0].alias("doc_id"), "rep")
    kept = members.groupBy("bucket").agg(F.sum(F.size("ids")).alias("group_size"), F.max(first).alias("keep"))
    return members.join(kept.hint("merge"), "bucket").select(
        F.posexplode("ids").alias("place", "doc_id"), "keep", "rep", "group_size", "text_sha256"
    ).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("place") == 0) & (F.col("rep") == F.col("keep.rep"))).alias("kept"),
        "text_sha256",
    )


def equal_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, dropped rows included."""
    return equal_texts(read_table(spark, data_dir, "documents"))
