"""Ranked lexical search for a set of items, scoring equal bags of words once.

Only the items' own words can earn a document a score. Restricted to these,
many documents are the same bag: equal word counts and equal length norm. The
documents of one bag form a class, which is scored once and stands for all of
them; only the classes that reach an item's top are opened again, from the
smallest document id on.

Scores are whole numbers, so every run and every order of adding gives the same ranks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.ranking import first_k
from chandlery.llm.words import ranges
from chandlery.llm.workspace import sent_to_tasks, stored
from chandlery.sources.tables import read_table

# Bytes of item texts answered together; their words are sent to every task.
ITEM_BYTES = 4 << 20
# Bags scored together, each as a row of a matrix.
BAGS_AT_ONCE = 512

# Terms are runs of digits, letters and all characters beyond ASCII; only A to Z change case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


class Items:
    """The items' words as columns of weights, one row for each different word."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(terms(t)) for t in texts]
        self.row = {word: i for i, word in enumerate(dict.fromkeys(w for c in counts for w in c))}
        self.weights = np.zeros((len(self.row), len(texts)), np.int64)
        for item, count in enumerate(counts):
            for word, times in count.items():
                self.weights[self.row[word], item] = times

    def weigh(self, holders: np.ndarray, documents: int) -> None:
        """Multiply the counts by the words' rarity, given how many documents hold each."""
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()]
        self.weights *= np.array(rarity, np.int64)[:, None]
        # No word earns a million or more, so that most scores are exact as doubles, which multiply faster.
        if self.weights.sum(axis=0).max() * 10**6 < 2**53:
            self.weights = self.weights.astype(np.float64)

    def scores(self, bags: list[bytes], norms: np.ndarray) -> np.ndarray:
        """The score of each bag (a row) for each item (a column)."""
        words, counts = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64).T
        bag = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        earned = np.zeros((len(bags), len(self.row)), self.weights.dtype)
        earned[bag, words] = 1_000_000_000 * counts // (1000 * counts + 12 * norms[bag])
        return (earned @ self.weights).astype(np.int64)


class Best:
    """The ``k`` best classes of each item: higher scores first, then smaller first documents."""

    def __init__(self, k: int):
        self.k = k
        self.item, self.score, self.first, self.bag_hash = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, scores: np.ndarray, first: np.ndarray, bag_hash: np.ndarray) -> None:
        bar = np.ones(scores.shape[1], np.int64)
        full = np.flatnonzero(np.bincount(self.item, minlength=len(bar)) >= self.k)
        bar[full] = self.score[np.searchsorted(self.item, full, side="right") - 1]
        if len(scores) > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=0)[-self.k])
        bag, item = np.nonzero(scores >= bar)
        found = np.concatenate([self.item, item]), np.concatenate([self.score, scores[bag, item]])
        found += np.concatenate([self.first, first[bag]]), np.concatenate([self.bag_hash, bag_hash[bag]])
        order = np.lexsort((found[2], -found[1], found[0]))
        counts = np.bincount(found[0], minlength=len(bar))
        order = order[ranges(np.cumsum(counts) - counts, np.minimum(counts, self.k))]
        self.item, self.score, self.first, self.bag_hash = (column[order] for column in found)


def _bags(documents: DataFrame, items: Items) -> DataFrame:
    """``doc_id``, ``n_terms`` and ``bag`` of each document: the items' words in it
    with their counts, as pairs of 32-bit numbers in the order of the words."""
    known = sent_to_tasks(documents.sparkSession, items.row)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = known()
        for batch in batches:
            found = [terms(text) for text in batch.column(1).to_pylist()]
            pairs = [sorted((row[w], n) for w, n in Counter(words).items() if w in row) for words in found]
            packed = [np.array(p, "<i4").tobytes() for p in pairs]
            columns = [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "bag"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(bags, "doc_id long, n_terms long, bag binary")


def _holders(bags: DataFrame, words: int) -> np.ndarray:
    """How many documents hold each of the items' words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(words, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")
            holders += np.bincount(pairs[::2], minlength=words)
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holders[some])], ["word", "holders"])

    holders = np.zeros(words, np.int64)
    for row in bags.select("bag").mapInArrow(count, "word long, holders long").groupBy("word").sum("holders").collect():
        holders[row[0]] = row[1]
    return holders


def _best_classes(classes: DataFrame, items: Items, k: int) -> DataFrame:
    """``item`` (its number), ``score``, ``first`` and ``bag_hash`` of the k best classes of each item."""
    weighed = sent_to_tasks(classes.sparkSession, items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, top = weighed(), Best(k)
        for batch in batches:
            for start in range(0, len(batch), BAGS_AT_ONCE):
                bags, norms, first, bag_hash = batch.slice(start, BAGS_AT_ONCE).columns
                scores = known.scores(bags.to_pylist(), norms.to_numpy())
                top.add(scores, first.to_numpy(), bag_hash.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (top.item, top.score, top.first, top.bag_hash)], ["item", "score", "first", "bag_hash"]
        )

    found = classes.select("bag", "norm", "first", "bag_hash").mapInArrow(
        best, "item long, score long, first long, bag_hash long"
    )
    return first_k(found, k, ["item"], F.desc("score"), F.col("first")).drop("rank")


def _rank_block(documents: DataFrame, texts: list[bytes | None], k: int) -> DataFrame | None:
    """``item`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score``."""
    items = Items(texts)
    if not items.row:
        return None
    bags = stored(_bags(documents, items), "ranking-bags")
    filled, total = bags.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not filled:
        return None
    items.weigh(_holders(bags, len(items.row)), filled)

    # The norm is 100 for a document of average length.
    norm = F.expr(f"100 - 25 + (25 * n_terms * {filled}L) div {total}L").alias("norm")
    members = bags.where("doc_id is not null and length(bag) > 0").select("doc_id", "bag", norm)
    members = members.withColumn("bag_hash", F.xxhash64("bag", "norm"))
    same = ["bag_hash", "bag", "norm"]
    classes = stored(members.groupBy(*same).agg(F.min("doc_id").alias("first")), "ranking-classes")
    best = stored(_best_classes(classes, items, k), "ranking-best")

    # At most k classes of each item are opened, each up to its k-th document.
    opened = classes.join(F.broadcast(best.select("bag_hash", "first").distinct()), ["bag_hash", "first"])
    opened = members.join(F.broadcast(opened), same).select("bag_hash", "first", "doc_id")
    opened = first_k(opened, k, ["bag_hash", "first"], F.col("doc_id")).drop("rank")
    ranked = opened.join(F.broadcast(best), ["bag_hash", "first"])
    return first_k(ranked, k, ["item"], F.desc("score"), F.col("doc_id")).select("item", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    A document earns, for each of the item's words, the word's rarity times a
    saturating share of its count, less in long documents. Only scores above 0
    count; equal ones go by the smaller ``doc_id``. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``.

    Null and empty texts have no words: such an item returns nothing, and such
    documents do not count as documents. Those without an id count in the
    statistics but are not returned. Rows that repeat an id are taken one by
    one, items too. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BYTES
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        found = _rank_block(documents, [r["text"] for r in rows], k)
        if found is not None:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
            found = found.join(F.broadcast(names), "item")
            results = results.union(found.select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
