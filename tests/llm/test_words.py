"""Word splitting and shingle hashing against plain versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import regex

from chandlery.llm import set_join, words

TEXTS = ["one Two  two", None, "", "three", "four", " \t\n", "Ärger, ärger! x2 ①", "a\x0bb\x0cc d e F", "日本 語a" * 3, "one two two"] * 3


@pytest.mark.parametrize("at_once", [1, 7, 1 << 20])
def test_split_words_equals_a_pattern(monkeypatch, at_once):
    monkeypatch.setattr(words, "SPLIT_AT_ONCE", at_once)
    for texts in (pa.array(TEXTS), pa.array(TEXTS).slice(3, 9), pa.array([], pa.string()), pa.array([None], pa.string())):
        different, codes, ends = words.split_words(texts)
        found = [[different[c] for c in codes[a:b]] for a, b in zip(ends, ends[1:])]
        assert found == [regex.findall(r"[\p{L}\p{N}]+", (t or "").lower()) for t in texts.to_pylist()]
        assert len(set(different)) == len(different)


@pytest.mark.parametrize("at_once", [1, 1 << 20])
def test_shingle_hashes_tell_shingles_apart(monkeypatch, at_once):
    monkeypatch.setattr(set_join, "HASHED_AT_ONCE", at_once)
    texts = pa.array(TEXTS + ["a b c d e f a b c d e", "A B C D E f", "ab cde", "abc de"]).slice(2)
    by_hash: dict[int, tuple] = {}
    for text, hashes in zip(texts.to_pylist(), set_join.shingle_sets(texts), strict=True):
        own = regex.findall(r"[^\x20\x09-\x0D]+", regex.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} - {()}
        assert len(hashes) == len(shingles) and np.all(hashes[1:] > hashes[:-1])
        if len(shingles) == 1:
            assert by_hash.setdefault(int(hashes[0]), *shingles) == next(iter(shingles))
    assert len(set(by_hash.values())) == len(by_hash)
