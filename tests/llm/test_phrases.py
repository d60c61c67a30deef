"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tendero.llm import phrases
from tendero.llm.phrases import collocations


def by_counting(rows: list[tuple[str | None, str | None]], longest: int, at_least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            counts.setdefault(lang or "und", Counter()).update(
                tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = {q[i:i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q[i:i + k]] == a}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = np.random.default_rng(6)
    words = ["The", "the", "cat", "é", "\x00", "\x01b", "sat", "A1", "Éa", "日本", *"abcdefgh"]
    rows = [(("en", "de", None)[n % 3], " ".join(rng.choice(words, rng.integers(0, 60), p=None)) + rng.choice([".", "\r", "\t", " !x"]))
            for n in range(240)]
    passage = "On a cold day, the old cat sat on the warm mat by the door\nand the old cat slept"
    return [*rows, *[("en", passage)] * 30, ("en", None), ("fr", ""), ("en", "go " * 3000), ("de", "x" * 50_000)]


def test_same_as_plain_counts(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, words int").repartition(6)
    want = by_counting(rows, 5, 8, 300)
    assert len(want) > 300
    assert sorted(map(tuple, collocations(docs, at_least=8, best=300).collect())) == want


def test_spilled_and_burst_subtrees(rows):
    """What leaves the trie in pieces adds up to what went in."""
    rng = np.random.default_rng(7)
    given = rng.integers(1, 9, (6000, 5)).astype(np.int32)
    given[rng.random(6000) < 0.4, 3:] = 0
    trie, found = phrases.PhraseTrie(), Counter()
    old, phrases.BURST = phrases.BURST, 50
    try:
        for part in np.array_split(given, 10):
            trie.add(part)
            for key, n in trie.spill(300):
                found[key] += n
            assert trie.held <= 300
    finally:
        phrases.BURST = old
    for key, n in trie.spill(0):
        found[key] += n
    assert not trie.held and found == Counter(row.tobytes() for row in given)


def test_no_words(spark):
    docs = spark.createDataFrame([("en", None), (None, " .,")], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.where("false")).count() == 0
