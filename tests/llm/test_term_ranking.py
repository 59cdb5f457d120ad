"""Ranked lexical search on small made-up rows, against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from chandlery.llm import term_ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(text or "")]


def expected(documents: list[tuple], items: list[tuple], k: int) -> Counter:
    bags = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    filled = [bag for _, bag in bags if bag]
    length = sum(bag.total() for bag in filled)
    holders = Counter(w for bag in filled for w in bag)
    found = Counter()
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 100 - 25 + 25 * bag.total() * len(filled) // length
            weight = {w: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[w] + 1))) for w in words(text)}
            score = sum(weight[w] * (1_000_000_000 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found.update((item_id, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:k]))
    return found


def test_ranks_equal_scores_worked_out_one_by_one(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["Éclair", "éclair", "naïve", "Zinc", "zinc", "a1", "x_y", "über-all", " ", "日本"] + [f"w{i}" for i in range(30)]

    def text(n: int) -> str:
        return draw.choice(" \n.,").join(draw.choices(vocabulary, k=n))

    texts = [text(draw.choice([1, 3, 8, 40])) for _ in range(150)]
    # Copies and texts that differ only in words no item has: equal bags.
    texts += [texts[0]] * 40 + [texts[1] + " " + other for other in ("p", "q", "r")] + ["", None, ".,;", "zinc " * 5000]
    documents = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(3, texts[0]), (None, texts[2])]
    items = [(1, text(12)), (2, "zinc zinc ZINC"), (3, None), (4, ""), (5, "unknown"), (2, texts[0]), (6, "Éclair")]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(5).selectExpr("*", "1 AS score", "2 AS item")
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(term_ranking, "BAGS_AT_ONCE", 16)
    result = term_ranking.rank_documents(table, asked, 20)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, result.collect())) == expected(documents, items, 20)
    assert term_ranking.rank_documents(table.limit(0), asked).count() == 0
    assert term_ranking.rank_documents(table, asked.limit(0)).count() == 0


def test_large_weights_stay_whole_numbers():
    items = term_ranking.Items([b"rare " * 2_000_000])
    items.weigh(np.array([0]), 10**9)
    assert items.weights.dtype == np.int64
    bag = np.array([0, 3], "<i4").tobytes()
    weight = 2_000_000 * math.floor(1000 * math.log(2 * 10**9 + 2))
    assert items.scores([bag], np.array([90])).item() == weight * (3_000_000_000 // (3000 + 12 * 90))
