"""Toxicity scores from a small recurrent network, trained and run in numpy.

A text is read in overlapping windows of words. A bidirectional gated recurrent
network goes over each window; a word comes in as its own vector joined with the
mean vector of its character groups, so unseen forms of a known stem still
count. Attention weighs the words of the window, and a document is as toxic as
its worst window.

Labels speak of whole documents, though most windows of a toxic document are
clean. Training therefore takes, of each toxic document, the windows that hold
the words or character groups most particular to toxic documents. From halfway
on, clean windows that the network still takes for toxic join the clean examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import sent_to_tasks
from chandlery.llm.words import pieces, ranges, split_words
from chandlery.sources.tables import read_table

WINDOW, STRIDE = 32, 16
# Documents from this score on are toxic.
TOXIC_FROM = 0.7
# Most labelled documents of each class that the network is fitted on, picked by hash.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 2500
# Windows of each clean document that training starts with.
CLEAN_WINDOWS = 6
# Words and character groups in fewer training documents share one vector.
LEAST_DOCUMENTS = 4
WORD_SIZE = CHARACTER_SIZE = 12
HIDDEN = 12
BATCH = 256
EPOCHS = 4
LEARNING_RATE = 0.01
# Words whose vectors are made together, at some four hundred bytes of memory each.
WORDS_AT_ONCE = 20_000
# Windows scored at a time.
SCORED_AT_ONCE = 2048
# Characters of text whose words are looked up together.
SCORED_CHARACTERS = 6_000_000


def character_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every four bytes in a row of each word, between marks for its start and
    end, as integers, and the word each belongs to."""
    marked = pa.array([f"<{w}>>>" for w in words], pa.string())
    lengths = pc.binary_length(marked).to_numpy(zero_copy_only=False)
    joined = np.frombuffer(marked.buffers()[2] or b"", np.uint8).astype(np.uint32)[: int(lengths.sum())]
    owner = np.repeat(np.arange(len(words)), lengths)
    grams = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
    inside = owner[:-3] == owner[3:]
    return grams[inside], owner[:-3][inside]


def windows_of(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping windows that cover all positions; the last ends with the text."""
    if end - start <= WINDOW:
        return [(start, end)] if end > start else []
    starts = [*range(start, end - WINDOW, STRIDE), end - WINDOW]
    return [(s, s + WINDOW) for s in starts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x / 2)
    x /= 2
    x += 0.5
    return x


class ToxicityNetwork:
    """The vocabulary and weights; ``score`` needs numpy and pyarrow only."""

    def __init__(self, words: np.ndarray, groups: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.word_rows = {w: i + 1 for i, w in enumerate(words)}  # row 0: any other
        self.groups = groups  # sorted
        n, h = WORD_SIZE + CHARACTER_SIZE, HIDDEN

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.w = {
            "words": 0.1 * weights(len(words) + 1, WORD_SIZE) * np.float32(np.sqrt(len(words) + 1)),
            "groups": 0.1 * weights(len(groups) + 1, CHARACTER_SIZE) * np.float32(np.sqrt(len(groups) + 1)),
            "attend": weights(2 * h, h),
            "attend_to": weights(h),
            "out": weights(2 * h),
            "bias": np.zeros(1, np.float32),
        }
        for side in ("ahead", "back"):
            self.w |= {f"{side}_in": weights(n, 3 * h), f"{side}_state": weights(h, 3 * h), f"{side}_bias": np.zeros(3 * h, np.float32)}

    # Input vectors.

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vector rows of each word, of its character groups, their owners and shares."""
        rows = np.array([self.word_rows.get(w, 0) for w in words], np.int64)
        groups, owner = character_groups(words)
        at = np.minimum(np.searchsorted(self.groups, groups), max(0, len(self.groups) - 1))
        known = self.groups[at] == groups if len(self.groups) else np.zeros(len(groups), bool)
        share = 1 / np.maximum(1, np.bincount(owner, minlength=len(words)))
        return rows, np.where(known, at + 1, 0), owner, share.astype(np.float32)

    def vectors(self, features: tuple) -> np.ndarray:
        rows, groups, owner, share = features
        if not len(rows):
            return np.zeros((0, WORD_SIZE + CHARACTER_SIZE), np.float32)
        starts = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(groups))
        found = np.empty((len(rows), WORD_SIZE + CHARACTER_SIZE), np.float32)
        for low in range(0, len(rows), WORDS_AT_ONCE):
            some = slice(low, min(low + WORDS_AT_ONCE, len(rows)))
            first, end = starts[some.start], starts[some.stop]
            sums = np.add.reduceat(self.w["groups"][groups[first:end]], starts[some] - first)
            found[some, :WORD_SIZE] = self.w["words"][rows[some]]
            found[some, WORD_SIZE:] = sums * share[some, None]
        return found

    # The network on windows: at[window, step] is a row of vectors, live tells real words from filling.

    def projected(self, inputs: np.ndarray) -> dict[str, list[np.ndarray]]:
        """What each input vector adds to the update gate, the reset gate and the new state, both ways."""
        return {
            side: [
                inputs @ part + bias
                for part, bias in zip(np.split(self.w[f"{side}_in"], 3, axis=1), np.split(self.w[f"{side}_bias"], 3))
            ]
            for side in ("ahead", "back")
        }

    def _run(self, side: str, projected: list[np.ndarray], at: np.ndarray, live: np.ndarray, keep: bool):
        recurrent = [np.ascontiguousarray(part) for part in np.split(self.w[f"{side}_state"], 3, axis=1)]
        state = np.zeros((len(at), HIDDEN), np.float32)
        states, kept = np.zeros((at.shape[1], len(at), HIDDEN), np.float32), []
        full = live.all(axis=0)
        for t in range(at.shape[1]) if side == "ahead" else reversed(range(at.shape[1])):
            now = np.ascontiguousarray(at[:, t])
            update = _sigmoid(projected[0].take(now, axis=0) + state @ recurrent[0])
            reset = _sigmoid(projected[1].take(now, axis=0) + state @ recurrent[1])
            reset_input = state @ recurrent[2]
            new = np.tanh(projected[2].take(now, axis=0) + reset * reset_input)
            stay = update if full[t] else 1 - (1 - update) * live[:, t, None]
            if keep:
                kept.append((t, state, update, reset, new, reset_input, stay))
            state = new + stay * (state - new)
            states[t] = state
        return states, kept

    def forward(self, projected: dict[str, list[np.ndarray]], at: np.ndarray, live: np.ndarray, keep: bool = False):
        ahead, kept_ahead = self._run("ahead", projected["ahead"], at, live, keep)
        back, kept_back = self._run("back", projected["back"], at, live, keep)
        states = np.concatenate([ahead, back], axis=2)
        hidden = np.tanh(states @ self.w["attend"])
        weight = np.where(live.T > 0, hidden @ self.w["attend_to"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        scores = _sigmoid(pooled @ self.w["out"] + self.w["bias"])
        return scores, (states, hidden, weight, pooled, kept_ahead, kept_back)

    def gradients(self, features: tuple, at: np.ndarray, live: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy of a batch of windows."""
        w, h, inputs = self.w, HIDDEN, self.vectors(features)
        scores, (states, hidden, weight, pooled, kept_ahead, kept_back) = self.forward(self.projected(inputs), at, live, keep=True)
        error = (scores - labels).astype(np.float32) / len(labels)
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_hidden = d_score[:, :, None] * w["attend_to"] * (1 - hidden**2)
        grad["attend_to"] = np.einsum("tbh,tb->h", hidden, d_score)
        grad["attend"] = np.einsum("tbi,tbj->ij", states, d_hidden, optimize=True)
        d_states += d_hidden @ w["attend"].T
        d_inputs = np.zeros_like(inputs)
        flat = at.T.ravel()  # holds every row of inputs
        by_input = np.argsort(flat, kind="stable")
        for side, kept, own in (("ahead", kept_ahead, d_states[:, :, :h]), ("back", kept_back, d_states[:, :, h:])):
            recurrent = w[f"{side}_state"]
            d_state = np.zeros((len(at), h), np.float32)
            d_recurrent = np.zeros_like(recurrent)
            d_steps = np.zeros((at.shape[1], len(at), 3 * h), np.float32)
            for t, before, update, reset, new, reset_input, stay in reversed(kept):
                d_state = d_state + own[t]
                d_new = d_state * (1 - stay) * (1 - new**2)
                d_update = d_state * (before - new) * live[:, t, None] * update * (1 - update)
                d_reset = d_new * reset_input * reset * (1 - reset)
                d_x = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_steps[t] = d_x
                d_recurrent += before.T @ d_u
                d_state = d_state * stay + d_u @ recurrent.T
            d_projected = np.add.reduceat(d_steps.reshape(-1, 3 * h)[by_input], np.searchsorted(flat[by_input], np.arange(len(inputs))))
            grad[f"{side}_state"] = d_recurrent
            grad[f"{side}_in"] = inputs.T @ d_projected
            grad[f"{side}_bias"] = d_projected.sum(axis=0)
            d_inputs += d_projected @ w[f"{side}_in"].T
        rows, groups, owner, share = features
        grad["words"], grad["groups"] = np.zeros_like(w["words"]), np.zeros_like(w["groups"])
        np.add.at(grad["words"], rows, d_inputs[:, :WORD_SIZE])
        np.add.at(grad["groups"], groups, (d_inputs[:, WORD_SIZE:] * share[:, None])[owner])
        return grad

    # Scores of texts.

    def window_scores(self, inputs: np.ndarray, codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        found, projected = np.zeros(len(windows)), self.projected(inputs)
        for i in range(0, len(windows), SCORED_AT_ONCE):
            at, live = _laid_out(codes, windows[i : i + SCORED_AT_ONCE])
            found[i : i + SCORED_AT_ONCE] = self.forward(projected, at, live)[0]
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        words, codes, ends = split_words(texts)
        windows = [windows_of(a, b) for a, b in zip(ends, ends[1:])]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
        found = np.zeros(len(texts))
        if len(owner):
            flat = np.array([w for own in windows for w in own], np.int64)
            np.maximum.at(found, owner, self.window_scores(self.vectors(self.features(words)), codes, flat))
        return found


def _laid_out(codes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = windows[:, :1] + np.arange(int((windows[:, 1] - windows[:, 0]).max()))
    live = steps < windows[:, 1:]
    return codes[np.where(live, steps, windows[:, :1])], live.astype(np.float32)


def _document_counts(codes: np.ndarray, documents: np.ndarray, toxic: np.ndarray, different: int) -> np.ndarray:
    """In how many clean and toxic documents each of the coded items occurs."""
    pairs = np.unique(codes.astype(np.int64) * len(toxic) + documents)
    return np.bincount(pairs // len(toxic) * 2 + toxic[pairs % len(toxic)], minlength=2 * different).reshape(-1, 2)


def _particular(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How far each item is particular to toxic documents, in standard deviations."""
    expected = (counts[:, 0] + 0.5) * toxic.sum() / max(1, (1 - toxic).sum())
    return (counts[:, 1] - expected) / np.sqrt(expected + 1)


def _examples(texts: list[str | None], toxic: list[int], seed: int, rng: np.random.Generator) -> tuple | None:
    """What a network is trained on: an untrained network, the words' features
    and where each word's character groups start, the words at all positions,
    the windows, their labels, and which of them training starts with. None where
    nothing can be learned."""
    once = dict(zip(texts, toxic))
    texts, toxic = list(once), np.array(list(once.values()), np.int64)
    words, codes, ends = split_words(pa.array(texts, pa.string()))
    document = np.repeat(np.arange(len(texts)), np.diff(ends))
    groups, owner = character_groups(words)
    different_groups, groups = np.unique(groups, return_inverse=True)
    groups = groups.astype(np.int32)
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    if not len(codes) or len(set(toxic.tolist())) < 2:
        return None
    with_word = _document_counts(codes, document, toxic, len(words))
    with_group = np.zeros((len(different_groups), 2), np.int64)
    for low in range(0, len(texts), 200):  # some documents at a time, to save memory
        high = min(low + 200, len(texts))
        held = np.unique(document[ends[low] : ends[high]] * len(words) + codes[ends[low] : ends[high]])
        counts = np.diff(first)[held % len(words)]
        groups_held = groups[ranges(first[held % len(words)], counts)]
        with_group += _document_counts(groups_held, np.repeat(held // len(words), counts), toxic, len(with_group))
    net = ToxicityNetwork(
        np.array(words, dtype=object)[with_word.sum(axis=1) >= LEAST_DOCUMENTS],
        different_groups[with_group.sum(axis=1) >= LEAST_DOCUMENTS],
        seed,
    )
    features = net.features(words)

    evidence = _particular(with_word, toxic)
    np.maximum.at(evidence, owner, _particular(with_group, toxic)[groups])
    windows, labels, used = [], [], []
    for d, label in enumerate(toxic):
        own = windows_of(ends[d], ends[d + 1])
        if label:
            found = np.array([evidence[codes[a:b]].max() for a, b in own])
            own = [w for w, f in zip(own, found) if f >= found.max() / 2]
        windows += own
        labels += [label] * len(own)
        used.append(rng.permutation(len(own)) < (len(own) if label else CLEAN_WINDOWS))
    return net, features, first, codes, np.array(windows), np.array(labels, np.float32), np.concatenate(used)


def train(texts: list[str | None], toxic: list[int], seed: int = 7) -> ToxicityNetwork:
    """Fit a network on labelled texts with Adam. Texts that occur twice count once.

    Where all labels are equal, or no text has words, there is nothing to tell
    apart: the network then knows no words, and its scores mean nothing."""
    rng = np.random.default_rng(seed)
    examples = _examples(texts, toxic, seed, rng)
    if examples is None:
        return ToxicityNetwork(np.zeros(0, object), np.zeros(0, np.uint32), seed)
    net, features, first, codes, windows, labels, used = examples
    mean = {k: np.zeros_like(v) for k, v in net.w.items()}
    square = {k: np.zeros_like(v) for k, v in net.w.items()}
    # Small samples get more passes, so that the network takes enough steps.
    epochs = max(EPOCHS, min(30, 300 * BATCH // int(used.sum())))
    step = 0
    for epoch in range(epochs):
        if epoch >= epochs // 2:
            used |= net.window_scores(net.vectors(features), codes, windows) > 0.1
        order = rng.permutation(np.flatnonzero(used))
        for i in range(0, len(order), BATCH):
            batch = order[i : i + BATCH]
            at, live = _laid_out(codes, windows[batch])
            present, at = np.unique(at, return_inverse=True)
            counts = np.diff(first)[present]
            part = (
                features[0][present],
                features[1][ranges(first[:-1][present], counts)],
                np.repeat(np.arange(len(present)), counts),
                features[3][present],
            )
            step += 1
            rate = LEARNING_RATE * min(1.0, 2 * (1 - epoch / epochs)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in net.gradients(part, at.reshape(live.shape), live, labels[batch]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.w[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
    return net


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """Fit the network on a bounded sample of labelled documents.

    Documents whose CRC-32 of the id, as text, leaves 1 modulo 3 are never
    used, so they can test the network. Null labels are no labels.
    """
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    known = labels.where(learned & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    picked = [
        known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))
    ]
    sample = F.broadcast(picked[0].union(picked[1]))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id", "text").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_texts(documents: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """All columns of ``documents`` and ``_toxicity``, from 0 to 1, for the
    whole ``text``. A null text, like one without words, scores 0."""
    unpack = sent_to_tasks(documents.sparkSession, network)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = unpack()
        for texts in batches:
            ends = np.append(0, np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)))
            found = [model.score(pa.array(texts[a:b], pa.string())) for a, b in pieces(ends, SCORED_CHARACTERS)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return documents.withColumn("_toxicity", toxicity("text"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks those no label was learned from."""
    documents = read_table(spark, data_dir, "documents")
    network = fit_on_labels(documents, read_table(spark, data_dir, "labels"))
    return score_texts(documents.select("doc_id", "text"), network).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
