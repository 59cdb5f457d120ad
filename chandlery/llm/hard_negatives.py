"""Hard negatives from embeddings by an inverted multi-index.

For an anchor and one of its positives, hard negatives are the rows of other
labels that score highest within a window below the positive's score. Vectors
are cut into halves, each with a codebook of its own; a pair of codes is a cell.
No row of a cell can score above the sum of two half scores: those of the two
centres, raised by the farthest row around each. An anchor visits the cells from the highest such
bound down, through a heap over both sorted codebooks, and stops once no cell
left can change any of its windows.

Codebooks come from a bounded sample, which decides how much is skipped, never what
is found: every row is indexed, and the results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.ranking import first_k
from chandlery.llm.workspace import sent_to_tasks, stored

# A component counts in steps of 1 / STEPS.
STEPS = 256
CODES = 16
SAMPLE_ROWS = 10_000
# Anchors sent to the tasks at a time.
ANCHOR_BLOCK = 8_000
# One row in so many is searched first; its results tell the other tasks what to leave out.
FIRST_SHARE = 16

FOUND_SCHEMA = "anchor int, window int, vec_id long, score long"


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps, of the rows that take part."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(values, lambda x: F.floor(x * STEPS)).alias("vector"),
    )


def _codebook(sample: np.ndarray) -> np.ndarray:
    """Up to ``CODES`` centres of the sample's rows, by k-means."""
    different = np.unique(sample, axis=0)
    centres = different[np.random.default_rng(0).permutation(len(different))[:CODES]]
    for _ in range(10):
        code = _nearest(sample, centres)
        counts = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _matrix(vectors: pa.Array, columns: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), columns)


class Anchors:
    """Anchors with the score windows (``low`` to ``high``, both inclusive) they search."""

    def __init__(self, rows: pa.Table, columns: int):
        self.row, self.vec_id, self.label = (rows.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        self.vectors = _matrix(rows.column("vector").combine_chunks(), columns)
        self.set_windows(np.zeros((len(self.row), 1)) - np.inf, np.zeros((len(self.row), 1)) + np.inf)

    def set_windows(self, low: np.ndarray, high: np.ndarray) -> None:
        """``least`` is what a row must score to matter, so far; nothing can matter to an empty window."""
        self.low, self.high, self.least = low, high, np.where(low <= high, low, np.inf)


class Cells:
    """Some indexed rows, by the codes of their halves."""

    def __init__(self, rows: pa.RecordBatch, codebooks: list[np.ndarray], anchors: Anchors):
        vectors = _matrix(rows.column(3), anchors.vectors.shape[1])
        # Doubles multiply faster and are exact up to 2**53.
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors.vectors).max(initial=0))
        kind = np.float64 if largest * vectors.shape[1] < 2**53 else np.int64
        self.queries = anchors.vectors.astype(kind)
        cut = codebooks[0].shape[1]
        codes, self.bounds = [], []
        for centres, columns in zip(codebooks, (slice(None, cut), slice(cut, None))):
            half, asked = vectors[:, columns].astype(float), self.queries[:, columns].astype(float)
            code = _nearest(half, centres)
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            present = np.flatnonzero(radius >= 0)
            bound = asked @ centres[present].T + np.linalg.norm(asked, axis=1)[:, None] * radius[present]
            codes.append(np.searchsorted(present, code))
            self.bounds.append(bound + 1e-9 * np.abs(bound) + 1e-6)
        self.width = self.bounds[1].shape[1]
        cell = codes[0] * self.width + codes[1]
        order = np.argsort(cell, kind="stable")
        self.row, self.vec_id, self.label = (rows.column(i).to_numpy()[order] for i in range(3))
        self.vectors = vectors[order].astype(kind)
        self.start = np.searchsorted(cell[order], np.arange(self.bounds[0].shape[1] * self.width + 1)).tolist()

    def by_bound(self, anchor: int) -> Iterator[tuple[float, int, int]]:
        """The bound, start and end of every cell with rows, from the highest bound down."""
        first, second = self.bounds[0][anchor], self.bounds[1][anchor]
        rows, columns = np.argsort(-first).tolist(), np.argsort(-second).tolist()
        first, second = first[rows].tolist(), second[columns].tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = rows[i] * self.width + columns[j]
            if self.start[cell] < self.start[cell + 1]:
                yield -bound, self.start[cell], self.start[cell + 1]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, anchors: Anchors, anchor: int, allowed: np.ndarray, k: int) -> list[tuple]:
        """The k best allowed rows in each window: its number, the rows' ids and scores."""
        low, high, least = anchors.low[anchor], anchors.high[anchor], anchors.least[anchor].copy()
        scores, found = np.zeros(0), np.zeros(0, np.int64)
        cells = self.by_bound(anchor)
        cell, enough = next(cells, None), 64
        while cell and cell[0] >= least.min():
            # Few rows at first, then ever more: each round raises the bar.
            opened, size = [], 0
            while cell and cell[0] >= least.min() and size < enough:
                opened.append(np.arange(cell[1], cell[2]))
                size += cell[2] - cell[1]
                cell = next(cells, None)
            enough *= 2
            rows = np.concatenate(opened)
            rows = rows[allowed[rows]]
            rows = rows[self.row[rows] != anchors.row[anchor]]
            score = self.vectors[rows] @ self.queries[anchor]
            useful = score >= least.min()
            scores, found = np.concatenate([scores, score[useful]]), np.concatenate([found, rows[useful]])
            for w in range(len(least)):
                inside = scores[(scores >= least[w]) & (scores <= high[w])]
                if len(inside) >= k:
                    least[w] = np.partition(inside, -k)[-k]
        results = []
        for w in range(len(least)):
            inside = np.flatnonzero((scores >= least[w]) & (scores <= high[w]))
            best = inside[np.lexsort((self.vec_id[found[inside]], -scores[inside]))[:k]]
            results.append((w, self.vec_id[found[best]], scores[best].astype(np.int64)))
        return results


def _search(index: DataFrame, codebooks: list[np.ndarray], anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """The first k rows of each anchor's windows among the rows with its label, or among all others."""
    spark = index.sparkSession

    def searched(rows: DataFrame) -> DataFrame:
        sent = sent_to_tasks(spark, (codebooks, anchors))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books, asked = sent()
            for batch in batches:
                if not len(batch):
                    continue
                cells = Cells(batch, books, asked)
                with_label = {label: (cells.label == label) == same_label for label in set(asked.label.tolist())}
                found = [
                    (np.full(len(ids), anchor), np.full(len(ids), window), ids, scores)
                    for anchor, label in enumerate(asked.label.tolist())
                    for window, ids, scores in cells.search(asked, anchor, with_label[label], k)
                ]
                anchor, window, ids, scores = map(np.concatenate, zip(*found))
                columns = [pa.array(anchor, pa.int32()), pa.array(window, pa.int32()), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "window", "vec_id", "score"])

        found = rows.select("row", "vec_id", "label", "vector").mapInArrow(search, FOUND_SCHEMA)
        return first_k(found, k, ["anchor", "window"], F.desc("score"), F.col("vec_id"))

    # Scores that a fixed share of the rows reaches k times are a bar for all tasks.
    share = searched(index.where(F.pmod(F.xxhash64("row"), F.lit(FIRST_SHARE)) == 0))
    for anchor, window, score in share.where(F.col("rank") == k).select("anchor", "window", "score").collect():
        anchors.least[anchor, window] = max(anchors.least[anchor, window], score)
    return searched(index)


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """Mine negatives for the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``)
    that meet the SQL condition ``anchors``.

    Components are rounded down to whole 256ths; the score of two rows is the
    inner product of these whole numbers, and equal scores go by the smaller id. An
    anchor's positives are the other rows of its label that score highest. For
    each, the highest-scoring rows of other labels are returned whose score is
    at least ``low_percent`` and at most ``high_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label, vector or
    component, or one that is not finite, take no part. A shorter vector counts as
    ending in zeros. Rows that repeat an id are taken one by one. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = spark.createDataFrame([], result)
    whole = _whole_vectors(vectors)
    columns = whole.agg(F.max(F.size("vector"))).first()[0]
    if not columns:
        return results
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(columns) - F.size("vector"))
    whole = whole.withColumn("vector", F.concat("vector", padding)).withColumn("row", F.monotonically_increasing_id())
    whole = stored(whole, "vectors")
    sample = whole.orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = _matrix(sample.column(0).combine_chunks(), columns).astype(float)
    codebooks = [_codebook(sample[:, : columns // 2]), _codebook(sample[:, columns // 2 :])]

    is_anchor = whole.where(anchors)
    blocks = -(-is_anchor.count() // ANCHOR_BLOCK)
    for number in range(blocks):
        block = is_anchor.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).toArrow()
        asked = Anchors(block, columns)
        found = [tuple(r) for r in _search(whole, codebooks, asked, positives, True).collect()]
        if not found:
            continue
        low, high = np.ones((len(asked.row), positives)), np.zeros((len(asked.row), positives))
        for anchor, _, _, score, rank in found:
            # The whole scores within the window, rounded inwards.
            low[anchor, rank - 1] = -(-low_percent * score // 100)
            high[anchor, rank - 1] = high_percent * score // 100
        asked.set_windows(low, high)
        pairs = spark.createDataFrame(
            [(a, rank - 1, int(asked.vec_id[a]), vec_id, score) for a, _, vec_id, score, rank in found],
            "anchor int, window int, anchor_id long, positive_id long, positive_score long",
        )
        mined = _search(whole, codebooks, asked, negatives, False).join(F.broadcast(pairs), ["anchor", "window"])
        results = results.union(
            mined.select(
                "anchor_id",
                "positive_id",
                "rank",
                F.col("vec_id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            )
        )
    return results
