"""Find benchmark items inside documents and remove the documents that hold one.

Containment, not resemblance, is what matters: a short item inside a long
document shares few of the document's shingles but nearly all of its own. The
search therefore works on MinHash sketches of the items whose length depends
on the item's size. An item of ``n`` shingles keeps its ``n - ceil(0.8 n) + 1``
smallest hashes; a document that contains 80% of the item misses fewer shingles
than that, so it holds at least one sketched hash and no match is lost.
Candidates are then verified by counting the item's shingles, as text, in the
document. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.llm.workspace import small_side, stored
from chandlery.sources.tables import read_table

SHINGLE_WORDS = 5
# Sketch rows (16 bytes each) up to which the sketches are sent to every task.
BROADCAST_SKETCH_ROWS = 1_000_000


def _words(text: str):
    """Lower-case words between ASCII white space."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[ \t-\r]+"), "")


def _shingles(length: int, combine: str):
    """Every run of ``length`` words of column ``words``, joined or hashed by ``combine``."""
    run = ", ".join(f"words[i + {k}]" for k in range(length))
    return F.expr(
        f"case when size(words) >= {length} "
        f"then transform(sequence(0, size(words) - {length}), i -> {combine.format(run)}) end"
    )


def _all_shingles(lengths: list[int], combine: str):
    return F.flatten(F.array_compact(F.array(*[_shingles(n, combine) for n in lengths])))


HASHED = "xxhash64({})"
JOINED = "concat_ws(' ', {})"


def contained_items(
    documents: DataFrame, items: DataFrame, min_containment: float = 0.8
) -> DataFrame:
    """Pairs of a document and a benchmark item whose distinct five-word
    shingles it contains to at least ``min_containment``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Letters' case does not matter. An item
    of fewer than five words is looked for as one whole word sequence; an item
    without words, or with a null text, is in no document. Items with equal
    shingles are searched for once and all reported.
    Documents that share an id are judged one by one.

    Returns ``doc_id``, ``text_hash`` (tells documents with one id apart),
    ``item_id``, ``item_shingles`` and ``shared_shingles``.
    """
    worded = items.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    sized = worded.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    by_length = F.coalesce(
        *[F.when(F.col("length") == n, _shingles(n, JOINED)) for n in range(1, SHINGLE_WORDS + 1)]
    )
    different = stored(
        sized.select("item_id", "length", F.array_sort(F.array_distinct(by_length)).alias("shingles"))
        .groupBy("shingles")
        .agg(F.collect_set("item_id").alias("item_ids"), F.min("length").alias("length"))
        .withColumn("item", F.xxhash64("shingles")),
        "benchmark-items",
    )
    shingled = stored(
        different.select("item", "length", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")),
        "benchmark-shingles",
    )
    # At most five values.
    lengths = sorted(r["length"] for r in shingled.select("length").distinct().collect())
    if not lengths:
        return documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.lit(None).cast("long").alias("item_id"),
            F.lit(0).alias("item_shingles"), F.lit(0).cast("long").alias("shared_shingles"),
        ).where("false")

    words_of = F.split("shingle", " ")
    hashed = F.coalesce(
        *[
            F.when(F.col("length") == n, F.xxhash64(*[words_of[k] for k in range(n)]))
            for n in range(1, SHINGLE_WORDS + 1)
        ]
    )
    needed = F.ceil(F.col("n") * F.lit(min_containment) - F.lit(1e-9))
    smallest_first = Window.partitionBy("item").orderBy("hash")
    sketches = stored(
        shingled.withColumn("hash", hashed)
        .withColumn("place", F.row_number().over(smallest_first))
        .where(F.col("place") <= F.col("n") - needed + 1)
        .select("hash", "item", needed.cast("int").alias("needed")),
        "benchmark-sketches",
    )
    if sketches.count() <= BROADCAST_SKETCH_ROWS:
        sketches = F.broadcast(sketches)

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    probes = texts.withColumn("words", _words("text")).select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), F.explode(_all_shingles(lengths, HASHED)).alias("hash")
    )
    candidates = stored(
        probes.join(sketches, "hash")
        # A document with too few words cannot hold the item.
        .where(F.col("n_words") >= F.col("needed"))
        .select("doc_id", "text_hash", "item")
        .distinct(),
        "benchmark-candidates",
    )

    suspects = small_side(stored(candidates.select("doc_id", "text_hash").distinct(), "benchmark-suspects"))
    same_document = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash"))
    found = (
        texts.alias("t")
        .join(suspects.alias("s"), same_document, "left_semi")
        .withColumn("words", _words("text"))
        .select("doc_id", "text_hash", F.explode(F.array_distinct(_all_shingles(lengths, JOINED))).alias("shingle"))
        .join(shingled, "shingle")
        .groupBy("doc_id", "text_hash", "item")
        # Documents with equal id and text repeat each shingle.
        .agg(F.max("n").alias("item_shingles"), F.countDistinct("shingle").alias("shared_shingles"))
        .where(F.col("shared_shingles") >= F.ceil(F.col("item_shingles") * F.lit(min_containment) - F.lit(1e-9)))
    )
    return found.join(small_side(different.select("item", "item_ids")), "item").select(
        "doc_id", "text_hash", F.explode_outer("item_ids").alias("item_id"), "item_shingles", "shared_shingles"
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item.

    Documents with a null text or id are kept unless they hold an item.
    """
    leaks = contained_items(documents, items, min_containment).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")
    ).distinct()
    # Few documents hold an item: their ids go to the texts, which then need no shuffle.
    leaks = small_side(stored(leaks, "benchmark-leaks"))
    held = documents["doc_id"].eqNullSafe(leaks["_leak_id"]) & (F.xxhash64(documents["text"]) == leaks["_leak_hash"])
    return documents.join(leaks, held, "left_anti")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    return contained_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )
