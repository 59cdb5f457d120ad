"""Exact BM25 search: matrix products for common words, inverted lists for the others.

Documents are indexed once, as their hashed words with counts. A task holds a
segment of them at a time. Words that many documents have are columns of a dense
matrix, so their part of the scores of many queries is one matrix product; the
inverted lists of all other words are short. These scores only tell which
documents may be among a query's best. Those are scored again in double precision.

The documents are searched in parts, each several times larger than the one before.
The k-th best score so far is a bar for the next part, so that tasks return few
documents for a query, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.ranking import first_k
from chandlery.llm.workspace import sent_to_tasks, stored
from chandlery.llm.words import counted_words, ranges
from chandlery.sources.tables import read_table

K1, B = 1.2, 0.75
# Characters and documents searched together.
SEGMENT_CHARACTERS = 24_000_000
BLOCK_DOCUMENTS = 16_000
# Words in the dense matrix. A product costs less than lists from about a twelfth of the documents on.
COMMON_WORDS = 320
# Queries multiplied at a time.
PRODUCT_QUERIES = 128
# Relative error allowed for in single precision, more than sums of COMMON_WORDS terms can have.
ROUNDING = 1e-4
# Documents searched without a bar at most, and their tasks; all documents up to each further part are so many times more.
FIRST_DOCUMENTS, FIRST_TASKS, GROWTH = 40_000, 4, 8
# Queries sent to the tasks at a time.
QUERY_BLOCK = 8000

INDEX_SCHEMA = "doc_id long, part int, length long, characters long, words binary, counts binary"
RESULT_SCHEMA = "query int, doc_id long, score double"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of (``doc_id``, ``part``, ``text``) by their words and counts."""
    for batch in batches:
        words, counts, lengths = [], [], []
        for own, times in counted_words(batch.column(2)):
            words.append(own.tobytes())
            counts.append(times.astype(np.int32).tobytes())
            lengths.append(int(times.sum()))
        columns = [batch.column(0), batch.column(1), pa.array(lengths, pa.int64())]
        columns += [pc.fill_null(pc.utf8_length(batch.column(2)), 0).cast(pa.int64())]
        columns += [pa.array(words, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "length", "characters", "words", "counts"])


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Bounded groups of indexed documents: ids, lengths, bounds of their words, words and counts."""
    for batch in batches:
        characters = np.cumsum(batch.column(2).to_numpy())
        start = 0
        while start < len(characters):
            most = SEGMENT_CHARACTERS + (characters[start - 1] if start else 0)
            end = min(int(np.searchsorted(characters, most, side="right")), start + BLOCK_DOCUMENTS)
            own = batch.slice(start, max(1, end - start))
            sizes = pc.binary_length(own.column(3)).to_numpy() // 8
            words, counts = _numbers(own.column(3), np.uint64), _numbers(own.column(4), np.int32)
            yield own.column(0).to_numpy(), own.column(1).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), words, counts
            start += len(own)


class Queries:
    """A block of queries as term weights over a sorted list of hashed terms."""

    def __init__(self, texts: list[str | None]):
        found = list(counted_words(pa.array(texts, pa.string())))
        words = np.concatenate([np.zeros(0, np.uint64), *[w for w, _ in found]])
        self.terms, self.term = np.unique(words, return_inverse=True)
        self.weight = np.concatenate([np.zeros(0), *[c for _, c in found]])
        self.bounds = np.concatenate([[0], np.cumsum([len(w) for w, _ in found])]).astype(np.int64)
        self.common = np.zeros(0, np.int64)
        # What a document must score to be among a query's best, as far as is known.
        self.bars = np.zeros(len(texts))

    def weigh(self, document_counts: np.ndarray, documents: int) -> None:
        """Multiply the weights by the terms' inverse document frequencies, and choose the common terms."""
        rarity = np.log(1 + (documents - document_counts + 0.5) / (document_counts + 0.5))
        self.weight *= rarity[self.term]
        self.common = np.argsort(-document_counts, kind="stable")[:COMMON_WORDS]


class Segment:
    """Some documents with the terms that the queries have, by document and by term."""

    def __init__(self, queries: Queries, known: pd.Index, mean_length: float, segment: tuple[np.ndarray, ...]):
        self.doc_ids, lengths, bounds, words, counts = segment
        term = known.get_indexer(words)
        document = np.repeat(np.arange(len(lengths)), np.diff(bounds))
        some = term >= 0
        self.term, document, count = term[some], document[some], counts[some].astype(np.float64)
        self.bounds = np.searchsorted(document, np.arange(len(lengths) + 1))
        self.score = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[document] / mean_length))

        place = np.full(len(queries.terms), -1)
        place[queries.common] = np.arange(len(queries.common))
        column = place[self.term]
        self.dense = np.zeros((len(queries.common), len(lengths)), np.float32)
        self.dense[column[column >= 0], document[column >= 0]] = self.score[column >= 0]

        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(self.term[rare], kind="stable")]
        self.list_document, self.list_score = document[rare], self.score[rare]
        self.list_start = np.searchsorted(self.term[rare], np.arange(len(queries.terms) + 1))
        self.place, self.weights = place, np.zeros(len(queries.terms))

    def best(self, q: Queries, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's ``k`` best documents of this segment that reach its bar, with their scores."""
        for first in range(0, len(q.bars), PRODUCT_QUERIES):
            bounds = q.bounds[first : first + PRODUCT_QUERIES + 1]
            own = slice(bounds[0], bounds[-1])
            query, column = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), self.place[q.term[own]]
            common = np.zeros((len(bounds) - 1, len(q.common)), np.float32)
            common[query[column >= 0], column[column >= 0]] = q.weight[own][column >= 0]
            for i, total in enumerate(common @ self.dense, first):
                term, weight = (x[q.bounds[i] : q.bounds[i + 1]] for x in (q.term, q.weight))
                size = self.list_start[term + 1] - self.list_start[term]
                postings = ranges(self.list_start[term], size)
                more = np.repeat(weight, size) * self.list_score[postings]
                total = total + np.bincount(self.list_document[postings], more, len(total))
                found = np.flatnonzero(total >= max(q.bars[i] * (1 - ROUNDING), 1e-30))
                if len(found) > k:
                    least = np.partition(total[found], -k)[-k]
                    found = found[total[found] >= least * (1 - 2 * ROUNDING)]
                if len(found):
                    score = self._exact(term, weight, found)
                    top = np.lexsort((self.doc_ids[found], -score))[:k]
                    top = top[score[top] >= q.bars[i]]
                    yield i, self.doc_ids[found[top]], score[top]

    def _exact(self, term: np.ndarray, weight: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Scores in double precision; equal documents have equal ones."""
        self.weights[term] = weight
        scores = []
        # Very many documents can tie.
        for some in np.array_split(documents, len(documents) // 1000 + 1):
            size = self.bounds[some + 1] - self.bounds[some]
            entries = ranges(self.bounds[some], size)
            parts = self.weights[self.term[entries]] * self.score[entries]
            scores.append(np.bincount(np.repeat(np.arange(len(some)), size), parts, len(some)))
        self.weights[term] = 0
        return np.concatenate(scores)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for the
    whole text of each query (``query_id``, ``text``).

    Words are runs of letters and digits, in any case; a query's repeated
    words count repeatedly. Ties go to the smaller id. Documents without an id
    count in the statistics but are not returned; a query without words, or
    whose words no document has, returns nothing. Queries that share an id are
    answered one by one.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = documents.sparkSession
    parts, rest = 1, documents.count()
    while rest > FIRST_DOCUMENTS:
        parts, rest = parts + 1, rest // GROWTH
    # Part 0 has most documents, the last part the fewest.
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(GROWTH ** (parts - 1)))
    part = sum((F.when(draw % GROWTH**i == 0, 1).otherwise(0) for i in range(1, parts)), F.lit(0))
    texts = documents.select(F.col("doc_id").cast("long"), part.cast("int").alias("part"), "text")
    index = stored(texts.mapInArrow(_index, INDEX_SCHEMA), "search-index", by="part")

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    results = None
    for number in range(blocks):
        block = F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == number
        rows = queries.where(block).select(F.col("query_id").cast("long"), "text").orderBy("query_id", "text").collect()
        found = _search_block(index, parts, Queries([r["text"] for r in rows]), k)
        names = spark.createDataFrame([(i, r["query_id"]) for i, r in enumerate(rows)], "query int, query_id long")
        found = found.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")
        results = found if results is None else results.union(found)
    return results


def _statistics(index: DataFrame, queries: Queries) -> tuple[np.ndarray, int, int]:
    """How many documents have each of the queries' terms; all documents and their words."""
    asked = sent_to_tasks(index.sparkSession, queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Index(asked())
        found = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            found += np.bincount(known.get_indexer(_numbers(batch.column(0), np.uint64)) + 1, minlength=len(found))
        some = np.flatnonzero(found[1:])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[1:][some])], ["term", "documents"])

    totals = index.select("words").mapInArrow(count, "term long, documents long")
    totals = totals.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.zeros(len(queries.terms), np.int64)
    frequency[totals.column("term").to_numpy()] = totals.column("documents").to_numpy()
    all_of_them = index.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("words")).first()
    return frequency, all_of_them["documents"], all_of_them["words"] or 0


def _best(weighed: Callable, mean_length: float, k: int) -> Callable:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = weighed()
        known = pd.Index(q.terms)
        top = {}
        for segment in _segments(batches):
            for i, doc_ids, scores in Segment(q, known, mean_length, segment).best(q, k):
                if i in top:
                    doc_ids, scores = (np.concatenate(x) for x in zip(top[i], (doc_ids, scores)))
                    order = np.lexsort((doc_ids, -scores))[:k]
                    doc_ids, scores = doc_ids[order], scores[order]
                top[i] = doc_ids, scores
                if len(scores) == k:
                    q.bars[i] = max(q.bars[i], scores[-1])
        if top:
            query = np.repeat(np.array(list(top), np.int32), [len(s) for _, s in top.values()])
            columns = [pa.array(query), *[pa.array(np.concatenate(x)) for x in zip(*top.values())]]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return best


def _search_block(index: DataFrame, parts: int, queries: Queries, k: int) -> DataFrame:
    spark = index.sparkSession
    found = spark.createDataFrame([], RESULT_SCHEMA)
    frequency, documents, words = _statistics(index, queries)
    if frequency.any():
        queries.weigh(frequency, documents)
    for part in reversed(range(parts if frequency.any() else 0)):
        rows = index.where((F.col("part") == part) & F.col("doc_id").isNotNull())
        rows = rows.select("doc_id", "length", "characters", "words", "counts")
        if part and part == parts - 1:
            rows = rows.coalesce(FIRST_TASKS)
        best = _best(sent_to_tasks(spark, queries), words / documents, k)
        found = found.union(rows.mapInArrow(best, RESULT_SCHEMA))
        if part:
            found = stored(first_k(found, k, ["query"], F.desc("score"), F.col("doc_id")), "search-best")
            for row in found.where(F.col("rank") == k).collect():
                queries.bars[row["query"]] = row["score"]
            found = found.drop("rank")
    return first_k(found, k, ["query"], F.desc("score"), F.col("doc_id")).select("query", "rank", "doc_id", "score")


def document_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each document whose id is divisible by 50,
    taken whole as a query over all documents."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(documents, queries)
