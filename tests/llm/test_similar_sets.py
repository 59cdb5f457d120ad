"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np

from chandlery.llm.set_join import similar_groups

WORDS = np.array([f"w{i}" for i in range(2000)])


def plain_groups(rows: list[tuple[int, str]]) -> dict[int, int]:
    """The smallest id that links reach from each document."""
    sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_chains_and_crowds_equal_brute_force(spark):
    # Made-up texts. The crowd: one text with up to four words changed, so that some
    # members are similar to the original only. The chain: windows over one long text,
    # each similar to the next ones and not to the far end. The rest: unrelated texts.
    random = np.random.default_rng(5)
    texts = []
    original = random.choice(WORDS, 150)
    for _ in range(300):
        copy = original.copy()
        copy[random.choice(150, random.integers(0, 5), replace=False)] = random.choice(WORDS, 1)
        texts.append(" ".join(copy))
    long_text = random.choice(WORDS, 600)
    texts += [" ".join(long_text[start : start + 104]) for start in range(0, 480, 11)]
    texts += [" ".join(long_text[start : start + 104]) for start in range(7, 480, 60)]
    texts += [" ".join(random.choice(WORDS, 80)) for _ in range(60)]
    rows = [(int(i), text) for i, text in zip(random.permutation(len(texts)), texts)]
    expected = plain_groups(rows)
    assert 60 < len(set(expected.values())) < 120
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
