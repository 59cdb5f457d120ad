"""Corpus operators on odd made-up rows: large ids beside nulls, clashing column names, one-sided labels, ties."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from chandlery.llm import decontamination, line_dedup, packing, secret_ledger, text_search, toxicity, warc
from chandlery.llm.workspace import new_folder

LARGE = 2**60


def test_archives_name_pages_with_large_ids(spark):
    pages = spark.createDataFrame([(LARGE + 1, "u", "same"), (LARGE + 3, "u", "same"), (5, "u", "other")], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages.coalesce(1), new_folder(spark, "warc"))).collect()
    assert {r["page_id"]: r["refers_to"] for r in records} == {LARGE + 1: None, LARGE + 3: LARGE + 1, 5: None}


def test_long_white_space_and_large_ids_are_packed(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b\n" * 3
    rows = spark.createDataFrame([(LARGE + 1, text), (None, "null id")], "doc_id long, text string")
    pieces = packing.pack_documents(rows.coalesce(1), path).where("doc_id is not null").orderBy("start").collect()
    assert {p["doc_id"] for p in pieces} == {LARGE + 1}
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0], "<u4")
    assert [p["ids_crc32"] for p in pieces] == [zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in pieces]
    assert sum(p["length"] for p in pieces) == len(ids)


def test_labels_of_one_class_give_a_network_without_words():
    for label in (0, 1):
        scores = toxicity.train(["some words here", "and others"], [label, label]).score(pa.array(["some words", "", None]))
        assert np.isfinite(scores).all() and not scores[1:].any()


def test_a_kept_ledger_spares_the_second_run(spark):
    # Made-up credentials.
    rows = spark.createDataFrame([("a", "token = 'abcdef123'"), ("b", None)], "blob string, content string")
    folder = new_folder(spark, "ledger")
    first, scanned = secret_ledger.kept_ledger(rows, folder)
    again, scanned_again = secret_ledger.kept_ledger(rows, folder)
    assert (scanned, scanned_again) == (6, 0)
    assert first.exceptAll(again).isEmpty() and again.count() == 6


def test_columns_may_have_any_name(spark):
    passage = "alpha\nbeta\ngamma"
    rows = spark.createDataFrame([(1, passage + "\none"), (2, passage + "\ntwo"), (3, "beta beta")], "doc_id long, text string")
    names = ["_leak_id", "_leak_hash", "_covered", "_removed_from", "_removed_hash", "_id", "_hash", "_rows", "_first", "item", "h1"]
    documents = rows.withColumns({n: F.lit(n) for n in names})
    items = spark.createDataFrame([(1, "Beta beta")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.drop_contaminated(documents, items).collect()} == {1, 2}
    thinned = line_dedup.drop_repeated_lines(documents).collect()
    assert {r["doc_id"]: (r["text"], r["_covered"]) for r in thinned}[2] == ("two", "_covered")
    kept = corpus_pipeline.keep_one_of_similar(spark, documents.union(documents), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3] and kept[0]["_hash"] == "_hash"


def test_search_over_many_blocks_equals_scores_one_by_one(spark, monkeypatch):
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice([f"w{i}" for i in range(60)], int(draw.integers(3, 30)), p=np.arange(60, 0, -1) / 1830)) for _ in range(500)]
    texts += texts[:40] * 5  # copies tie
    monkeypatch.setattr(text_search, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(text_search, "SEGMENT_CHARACTERS", 2000)
    bags = [Counter(t.split()) for t in texts]
    holders, mean = Counter(w for b in bags for w in b), sum(b.total() for b in bags) / len(bags)

    def score(query: Counter, bag: Counter) -> float:
        norm = text_search.K1 * (1 - text_search.B + text_search.B * bag.total() / mean)
        rarity = {w: log(1 + (len(bags) - holders[w] + 0.5) / (holders[w] + 0.5)) for w in query}
        return sum(n * rarity[w] * bag[w] * (text_search.K1 + 1) / (bag[w] + norm) for w, n in query.items())

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    found = {(r["query_id"], r["rank"]): r["doc_id"] for r in text_search.search(documents, queries, 10).collect()}
    expected = {}
    for q in range(0, len(texts), 50):
        ranked = sorted(range(len(texts)), key=lambda d: (-round(score(bags[q], bags[d]), 9), d))
        expected |= {(q, i + 1): d for i, d in enumerate(ranked[:10])}
    assert found == expected


def test_search_in_parts_reads_the_texts_once(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.3, int(draw.integers(1, 40))) % 900) for _ in range(600)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    at_once = sorted(text_search.search(documents, queries).collect())
    monkeypatch.setattr(text_search, "FIRST_DOCUMENTS", 20)
    monkeypatch.setattr(text_search, "COMMON_WORDS", 15)
    monkeypatch.setattr(text_search, "QUERY_BLOCK", 5)
    in_parts = text_search.search(documents, queries)
    assert sorted(in_parts.collect()) == at_once and len(at_once) > 100
    assert not [f for f in in_parts.inputFiles() if str(tmp_path) in f]
