"""What the corpus operators hold or move at once does not follow the texts' size."""

from __future__ import annotations

import tracemalloc

import numpy as np

from chandlery.llm import decontamination, toxicity


def test_texts_without_an_item_are_not_shuffled(spark):
    # Made-up texts; one of them holds the item.
    documents = spark.createDataFrame([(i, f"a{i} b c d e f") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a7 b c d e f")], "item_id long, text string")
    thresholds = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in thresholds:
        spark.conf.set(name, "-1")
    try:
        kept = decontamination.drop_contaminated(documents, items, 0.9)
        assert {r["doc_id"] for r in kept.collect()} == set(range(20)) - {7}
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in thresholds:
            spark.conf.unset(name)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_word_vectors_are_made_some_words_at_a_time():
    words = [f"madeupword{i:020d}" for i in range(60_000)]
    network = toxicity.ToxicityNetwork(np.array(words[:10], object), np.unique(toxicity.character_groups(words[:10])[0]))
    features = network.features(words)
    tracemalloc.start()
    try:
        vectors = network.vectors(features)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # All groups' vectors together take over 80 million bytes.
    assert peak < 60_000_000
    some = slice(30_000, 30_010)
    assert np.array_equal(vectors[some], network.vectors(network.features(words[some])))
