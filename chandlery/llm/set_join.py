"""Exact similarity join of documents on their five-word shingles.

Documents link when the Jaccard similarity of their shingle sets is at least
80%. The join skips work that relations between sets make needless:

* Equal sets are one set, whatever number of documents has it.
* A set is indexed under its prefix only: its rarest fifth of shingles, one of
  which every similar set must share. Rareness comes from a sketch of the
  shingle counts of all documents; an inexact count costs time, never a link.
* Index lists are kept in blocks by set size and by position in the prefix. A
  set skips a whole block when the positions leave too few shingles in common.
* A set first takes over the answer of a highly similar one: each set is compared
  with the best connected set of its lists, and sets found similar share one
  group. Afterwards a set only looks at blocks of other groups, so a crowd
  of near copies is linked without comparing all its pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.components import connected_components
from chandlery.llm.words import pieces, word_hashes
from chandlery.llm.workspace import small_side, stored
from chandlery.sources.tables import read_table

SHINGLE_WORDS = 5
# Least similarity, in percent.
SIMILAR = 80
# Cells of the count sketch (four bytes each), whatever the size of the corpus.
SKETCH_CELLS = 1 << 18
SKETCH_BLOCKS = 16
# Bytes of text hashed together, at eight times their memory for each step.
HASHED_AT_ONCE = 1 << 20


def _byte_codes() -> np.ndarray:
    """An odd 64-bit code for each byte; A to Z share those of a to z, white space has 0."""
    codes = np.array(
        [int.from_bytes(hashlib.blake2b(bytes([b]).lower(), digest_size=8).digest(), "little") | 1 for b in range(256)],
        np.uint64,
    )
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


BYTE_CODES = _byte_codes()


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted, distinct 64-bit shingle hashes of each text.

    Words stand between ASCII white space, A to Z in lower case. Fewer than five
    words make one shingle; a text without words, or null, has none.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for low, high in pieces(bounds, HASHED_AT_ONCE):
        own = bounds[low : high + 1] - bounds[low]
        hashed, starts, _ = word_hashes(BYTE_CODES[data[bounds[low] : bounds[high]]], own)
        runs = max(0, len(hashed) - SHINGLE_WORDS + 1)
        rolled = _mixed([hashed[k : k + runs] for k in range(SHINGLE_WORDS)], runs)
        words = np.searchsorted(starts, own)
        for a, b in zip(words, words[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield _mixed([hashed[i : i + 1] for i in range(a, b)], 1)
            else:
                yield np.zeros(0, np.uint64)


def _mixed(words: list[np.ndarray], length: int) -> np.ndarray:
    """One hash for each run of words, in order."""
    mixed = np.full(length, len(words), np.uint64)
    for word in words:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _memberships_and_counts(documents: DataFrame) -> DataFrame:
    """One pass over the texts, with two kinds of rows.

    Every document has a row with ``doc_id``, ``text_hash``, ``n_shingles`` and
    ``set_id`` (null for an empty set). Every task adds rows with its shingle counts, summed up in
    a fixed number of cells: ``block``, ``lane`` and ``counts``.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())]
        + [("block", pa.int32()), ("lane", pa.int32()), ("counts", pa.binary())]
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, np.int64)
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                np.add.at(cells, (shingles % np.uint64(SKETCH_CELLS)).astype(np.int64), 1)
            rows = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            nothing = [pa.nulls(len(sizes), field.type) for field in list(schema)[4:]]
            yield pa.RecordBatch.from_arrays(rows + nothing, schema=schema)
        if cells.any():
            lane = int(cells.sum() % 32)  # spreads the sums of very many tasks
            counts = [b.astype("<u4").tobytes() for b in np.split(cells, SKETCH_BLOCKS)]
            nothing = [pa.nulls(SKETCH_BLOCKS, pa.int64())] * 4
            blocks = [pa.array(range(SKETCH_BLOCKS), pa.int32()), pa.array([lane] * SKETCH_BLOCKS, pa.int32())]
            yield pa.RecordBatch.from_arrays([*nothing, *blocks, pa.array(counts, pa.binary())], schema=schema)

    return documents.mapInArrow(
        members, "doc_id long, text_hash long, n_shingles long, set_id long, block int, lane int, counts binary"
    )


def _count_sketch(counts: DataFrame) -> np.ndarray:
    """Add up the tasks' ``block``, ``lane`` and ``counts``."""

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SKETCH_CELLS // SKETCH_BLOCKS, np.uint64)
        for some in frame["counts"]:
            total += np.frombuffer(some, "<u4")
        total = np.minimum(total, np.uint64(2**32 - 1)).astype("<u4")
        return frame[["block", "lane"]].head(1).assign(counts=[total.tobytes()])

    schema = "block int, lane int, counts binary"
    lanes = counts.groupBy("block", "lane").applyInPandas(add, schema)
    sketch = np.zeros((SKETCH_BLOCKS, SKETCH_CELLS // SKETCH_BLOCKS), np.uint32)
    for row in lanes.groupBy("block").applyInPandas(add, schema).collect():
        sketch[row["block"]] = np.frombuffer(row["counts"], "<u4")
    return sketch.ravel()


def _prefixes(documents: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Index entries: ``token``, ``set_id``, set size ``n`` and ``rest``, the
    shingles from this one on in the order from rare to frequent."""
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = shared.value, set()
        for batch in batches:
            tokens, ids, sizes, rests = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                n = len(shingles)
                if not n or (set_id := _set_id(shingles)) in seen:
                    continue
                seen.add(set_id)
                length = n - -(-n * SIMILAR // 100) + 1
                rare_first = np.lexsort((shingles, counts[(shingles % np.uint64(SKETCH_CELLS)).astype(np.int64)]))
                tokens.append(shingles[rare_first[:length]].view(np.int64))
                ids.append(np.full(length, set_id, np.int64))
                sizes.append(np.full(length, n, np.int32))
                rests.append(n - np.arange(length, dtype=np.int32))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (tokens, ids, sizes, rests)], ["token", "set_id", "n", "rest"]
                )

    return documents.mapInArrow(entries, "token long, set_id long, n int, rest int")


def _packed_texts(documents: DataFrame) -> DataFrame:
    """``set_id`` and the compressed ``text`` of each document with words. A text
    takes about a third of its set's space, so texts travel and sets do not."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(s), t) for s, t in zip(shingle_sets(batch.column(1)), batch.column(1)) if len(s)]
            ids = pa.array([i for i, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([zlib.compress(t.as_buffer()) for _, t in found], pa.binary())], ["set_id", "text"]
            )

    return documents.mapInArrow(packed, "set_id long, text binary")


def _unpacked_set(text: pa.Scalar) -> np.ndarray:
    return next(shingle_sets(pa.array([zlib.decompress(text.as_buffer())], pa.large_binary())))


def _similar_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``a``, ``b`` whose compressed texts ``x`` and ``y`` have similar sets."""
    last, right = None, None
    for batch in batches:
        similar = []
        for b, x, y in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
            if b != last:  # the rows of a crowd follow each other
                last, right = b, _unpacked_set(y)
            left = _unpacked_set(x)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            similar.append(100 * shared >= SIMILAR * (len(left) + len(right) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _first() -> Column:
    """The row with the smallest id, and of those the smallest text hash; rows without an id come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Whether two tables' ``doc_id``, which may be null, and ``text_hash`` agree."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _verified(pairs: DataFrame, texts: DataFrame, first_with: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar, by the whole sets of one
    document each (``first_with``)."""
    pairs = stored(pairs, "set-pairs")
    compared = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = first_with.join(compared, "set_id", "left_semi").select("doc_id", "text_hash").distinct()
    wanted = small_side(stored(wanted, "set-documents"))
    # Not stored: both sides of the pairs are then read from the one shuffle that drops repeated rows.
    packed = _packed_texts(texts.join(wanted, same_row(texts, wanted), "left_semi")).dropDuplicates(["set_id"])
    left = packed.select(F.col("set_id").alias("a"), F.col("text").alias("x"))
    right = packed.select(F.col("set_id").alias("b"), F.col("text").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_similar_rows, "a long, b long")


def similar_groups(documents: DataFrame) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that links connect.

    Returns ``doc_id``, ``text_hash`` (tells rows with one id apart),
    ``n_shingles`` (the set's size), ``component_id``, the smallest ``doc_id``
    reachable by links, and ``component_hash``, the text hash of that row. The two
    together name a group: an id that repeats may be the smallest of several. A
    document without words links with nothing. Rows that repeat an id or have none
    are judged one by one; a group without any id has a null ``component_id``.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    first_pass = stored(_memberships_and_counts(texts), "set-members")
    members = first_pass.where("block is null").select("doc_id", "text_hash", "n_shingles", "set_id")
    sketch = _count_sketch(first_pass.where("block is not null").select("block", "lane", "counts"))
    prefixes = stored(_prefixes(texts, sketch), "set-prefixes")
    # Only shingles of two or more sets can lead to a link. The join is a shuffle at every size of the corpus.
    shared = prefixes.groupBy("token").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo < hi")
    entries = prefixes.join(shared.select("token").hint("merge"), "token", "left_semi").distinct()
    entries = stored(entries, "set-index")
    first_with = members.groupBy("set_id").agg(_first().alias("first")).select("set_id", "first.doc_id", "first.text_hash")

    # Answers taken over: each set against the best connected set of its largest list.
    connected = entries.groupBy("set_id").agg(F.count(F.lit(1)).alias("lists"))
    hubs = (
        entries.join(connected, "set_id")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"), F.max(F.struct("lists", "set_id", "n", "rest")).alias("hub"))
    )
    to_hub = (
        entries.join(hubs, "token")
        .where(F.col("set_id") != F.col("hub.set_id"))
        .where(F.least("rest", "hub.rest") * (100 + SIMILAR) >= SIMILAR * (F.col("n") + F.col("hub.n")))
        .groupBy("set_id")
        .agg(F.max(F.struct("hub.lists", "df", "hub.set_id")).alias("best"))
        .select(F.col("set_id").alias("a"), F.col("best.set_id").alias("b"))
    )
    links = stored(_verified(to_hub, texts, first_with), "set-links")
    groups = connected_components(links)

    # What is left: sets of different groups, by blocks of the index.
    placed = stored(
        entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "token",
            "set_id",
            "n",
            "rest",
            F.coalesce("component", "set_id").alias("group"),
            F.floor(F.log("n") / F.log(F.lit(1.25))).cast("int").alias("size_class"),
            F.floor((F.col("n") - F.col("rest")) * 20 / F.col("n")).cast("int").alias("position"),
        ),
        "set-index",
    )
    several = placed.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("token")
    open_lists = placed.join(several, "token", "left_semi")
    block = ["token", "group", "size_class", "position"]
    blocks = open_lists.groupBy(*block).agg(F.max("rest").alias("most_rest"), F.min("n").alias("least_n"))
    b = {c: F.col(c).alias("other_" + c) for c in block[1:]}
    reached = open_lists.join(blocks.select("token", *b.values(), "most_rest", "least_n"), "token").where(
        (F.col("group") < F.col("other_group"))
        & (F.least("rest", "most_rest") * (100 + SIMILAR) >= SIMILAR * (F.col("n") + F.col("least_n")))
    )
    others = open_lists.select(
        "token", *b.values(), F.col("set_id").alias("other_set"), F.col("n").alias("other_n"), F.col("rest").alias("other_rest")
    )
    pairs = (
        reached.join(others, ["token", "other_group", "other_size_class", "other_position"])
        .where(F.least("rest", "other_rest") * (100 + SIMILAR) >= SIMILAR * (F.col("n") + F.col("other_n")))
        .select(F.col("set_id").alias("a"), F.col("other_set").alias("b"))
        .distinct()
    )
    links = links.union(_verified(pairs, texts, first_with))
    groups = connected_components(links).withColumnRenamed("node", "set_id")

    group_of = F.coalesce("component", "set_id")
    smallest = (
        first_with.where("set_id is not null")
        .join(groups, "set_id", "left")
        .select("set_id", group_of.alias("group"), "doc_id", "text_hash")
    )
    smallest = stored(smallest, "set-groups")
    named = smallest.groupBy("group").agg(_first().alias("first"))
    return members.join(smallest.join(named, "group").select("set_id", "first"), "set_id", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce("first.text_hash", "text_hash").alias("component_hash"),
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
