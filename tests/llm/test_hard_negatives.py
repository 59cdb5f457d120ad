"""Hard negatives on small made-up vectors, against scores of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from chandlery.llm import hard_negatives


def expected(rows: list[tuple]) -> Counter:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if usable(i, label, v)]
    found = Counter()
    for at, (anchor_id, label, anchor) in enumerate(rows):
        if anchor_id % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(anchor, v)), i, other) for n, (i, other, v) in enumerate(rows) if n != at]
        scored.sort(key=lambda s: s[:2])
        for negated, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            p = -negated
            fit = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p]
            found.update((anchor_id, positive_id, r + 1, i, p, s) for r, (i, s) in enumerate(fit[:10]))
    return found


def usable(vec_id, label, vector) -> bool:
    return None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 7))
    # Made-up vectors around few centres, many of them copies, so that scores tie.
    rows = [(i, int(draw.integers(4)), (centres[i % 6] + draw.normal(size=7) * 0.2).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, 2, rows[0][2]) for i in range(120)] + [rows[10], rows[20], (431, 1, [1.0, -2.0]), (432, 1, [])]
    rows += [(440, None, [1.0] * 7), (450, 1, None), (460, 1, [1.0, None]), (470, 1, [math.nan] * 7), (480, 1, [math.inf]),
             (None, 1, [1.0] * 7), (490, 9, [0.5] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)
    result = hard_negatives.hard_negatives(table.selectExpr("*", "0 AS row", "1 AS score"), "vec_id % 10 = 0")
    found = Counter(map(tuple, result.collect()))
    single = np.float32  # the table's components have single precision
    assert found == expected([(i, c, v and [x if x is None else float(single(x)) for x in v]) for i, c, v in rows])
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert hard_negatives.hard_negatives(table, "vec_id < 0").count() == 0
