"""Exact duplicates on small made-up rows, against plain grouping."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from chandlery.llm import exact_dedup


def expected(rows: list[tuple]) -> list[tuple]:
    """Group by the lower-cased text and keep the largest id."""
    groups: dict[bytes, list] = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, -(i or 0)))
        digest = hashlib.sha256(text).hexdigest()
        found += [(i, ids[0], len(ids), place == 0, digest) for place, i in enumerate(ids)]
    return found


def check(spark, rows: list[tuple], parts: int) -> None:
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts).selectExpr("*", "1 AS bucket", "2 AS rep")
    result = exact_dedup.equal_texts(documents)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, result.collect())) == Counter(expected(rows))


def test_groups_equal_plain_grouping(spark):
    draw = random.Random(5)
    # Made-up texts that part at, before and after the ends of the rounds' runs.
    stem = "".join(draw.choice("abcdefgh é\n") for _ in range(3000))
    texts = [stem[:n] for n in (1, 126, 127, 128, 129, 639, 640, 641, 2000, 2688, 3000)]
    texts += [t[:-1] + "Z" for t in texts] + [t.upper() for t in texts[:5]] + ["É", "é", "", None, "a\0", "a"]
    rows = [(i, draw.choice(texts)) for i in range(400)]
    check(spark, rows + [(7, texts[3]), (7, texts[3]), (None, texts[3]), (None, "only here"), (None, "only here")], 7)


def test_one_text_may_fill_most_of_the_table(spark):
    preamble = "the same opening words " * 40
    rows = [(i, preamble) for i in range(700)] + [(1000 + i, preamble + str(i % 90)) for i in range(300)]
    check(spark, rows, 13)


def test_without_documents_there_are_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.equal_texts(documents).count() == 0
