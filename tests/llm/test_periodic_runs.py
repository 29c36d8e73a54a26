"""Runs of repeated words against a search of every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountscope.llm import periodic_runs
from accountscope.llm.jobs import describe_repeats

DOCS = "doc_id long, text string, runs string, start string"  # the last two clash with names used inside


def all_runs(words, min_words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and len(stretch) >= max(min_words, 3 * period) and not smaller:
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    words = []
    while len(words) < size:
        phrase = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
        words += (phrase * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("min_words", [3, 24])
def test_runs_equal_brute_force(monkeypatch, min_words):
    monkeypatch.setattr(periodic_runs, "MIN_WORDS", min_words)
    rng = random.Random(min_words)
    for _ in range(150):
        texts = [repetitive(rng, size) for size in (rng.randint(0, 80), 0, 40)]
        flat = np.array([ord(w) for words in texts for w in words], int)
        found = periodic_runs.periodic_runs(flat, np.repeat(range(3), [len(words) for words in texts]))
        expected, before = [], 0
        for words in texts:
            expected += [(before + start, length, period) for start, length, period in all_runs(words, min_words)]
            before += len(words)
        assert [tuple(run) for run in found.tolist()] == expected


def test_repeats_of_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_A_TIME", 100)
    rng = random.Random(8)
    texts = [" ".join(repetitive(rng, 60)) for _ in range(40)]
    texts += [None, "", " \t\n", "a\x0bb c é", "word " * 30_000, "x y " * 12 + "\r\n" + "z " * 30, "a " * 23, "a " * 24]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "q " * 30, "", "")], DOCS)
    found = {r.doc_id: r for r in describe_repeats(table).collect()}
    assert len(found) == len(texts) + 1 and found[None].n_runs == 1
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, len(words), 1)] if len(words) == 30_000 else all_runs(words, 24)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert tuple(found[i]) == (
            i, len(runs), *most, 1000 * most[1] // most[2] if runs else None,
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(),
        )
    assert table.where("false").select(periodic_runs.run_finder()(F.col("text"))).count() == 0
