"""Whitening, periodic runs and the language model, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from navspark.llm import language_model, periods
from navspark.llm.eigen import leading_eigenpairs
from navspark.llm.language_model import CLASSES, CONTEXT, new_network, score_texts
from navspark.llm.periods import periodic_runs
from navspark.llm.whitening import whiten


def _symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        np.array([[3.0]]),
        np.eye(20),
        np.zeros((4, 4)),
        np.diag([5.0, 5, 5, 3, 3, 1, 0, 0]),
        _symmetric([9.0] * 10 + [4.0] * 10 + [1.0] * 30),
        _symmetric(10.0 ** -np.arange(12)),
        _symmetric(np.arange(70.0)),
    ],
)
def test_eigenpairs_match_numpy(matrix):
    values, vectors = leading_eigenpairs(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, want, atol=1e-13 * max(1, want[0]))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_matches_numpy(spark):
    pick = np.random.default_rng(5)
    data = np.round(pick.standard_normal((60, 5)) @ pick.standard_normal((5, 5)) * 20) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(0, data[3].tolist()), (None, data[4].tolist())]
    odd = [(90, None), (91, []), (92, [1.0, None, 1.0, 1.0, 1.0]), (93, [math.nan] * 5), (94, [math.inf] * 5), (95, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").withColumn("cells", F.lit("clash"))
    got = whiten(df, "vec_id", "vector", components=3).toPandas()
    cells = np.floor(data * 64).astype(int)
    distinct = np.unique(cells, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (cells - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(got) == 3 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(3):
        own = got[(got.component == k + 1) & got.id.between(1, 59)].sort_values("id")
        assert np.allclose(np.abs(own.whitened), np.abs(white[1:, k]), atol=1e-9)
        assert np.allclose(own.explained, values[::-1][k] / values.sum())
        assert own.deviation.tolist() == ((n * cells - sums) ** 2).sum(axis=1)[1:].tolist()
    assert whiten(df.limit(0), "vec_id", "vector").count() == 0
    assert whiten(df.where("vec_id = 5"), "vec_id", "vector").count() == 0


def _all_runs(words):
    """Every run by comparing the words of each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(pick, size):
    words = []
    while len(words) < size:
        part = [pick.choice("abc") for _ in range(pick.randint(1, 12))]
        words += (part * pick.randint(1, 9))[: pick.randint(1, 100)]
    return words


def test_periodic_runs_match_brute_force(spark):
    pick = random.Random(2)
    lists = [_repetitive(pick, pick.randint(1, 300)) for _ in range(150)] + [["x"] * 900, ["é"] * 5, ["é"] * 6]
    texts = [" \n".join(words) + "\t" for words in lists] + [None, "", " \n"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, "a b " * 5, "clash"), (None, "c " * 7, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in periodic_runs(docs).collect()}
    want = {}
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = _all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone)] = runs
    assert got == want
    assert periodic_runs(docs.limit(0)).count() == 0


def test_runs_across_segments_are_joined(spark, monkeypatch):
    monkeypatch.setattr(periods, "SEGMENT_WORDS", 32)
    pick = random.Random(9)
    for _ in range(200):
        words = _repetitive(pick, 150)
        numbers = np.array([ord(w) for w in words], np.uint64)
        _, period, low, high = periods.fragments(numbers, np.array([0, len(words)]))
        places = {}
        for p, a, b in zip(period.tolist(), low.tolist(), high.tolist(), strict=True):
            places.setdefault(p, set()).update(range(a, b))
        for start, length, p in _all_runs(words):
            assert set(range(start, start + length - p)) <= places[p]


def test_network_gives_probabilities():
    shares = np.random.default_rng(1).dirichlet(np.ones(CLASSES))
    net = new_network(shares)
    net.said[:] = np.random.default_rng(2).normal(size=net.said.shape)
    context = np.tile(np.array([[3, 1, 4, 1]])[:, :CONTEXT], (CLASSES, 1))
    assert np.exp(net.log_probabilities(context, np.arange(CLASSES))).sum() == pytest.approx(1, abs=1e-5)


def test_language_model_counts_exactly_and_learns(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 40)
    pick = random.Random(4)
    tongues = [[f"{sound}{a}{b}{end}" for a in "aeiou" for b in "klmn"] for sound, end in (("B", "ing"), ("t", "aux"))]
    texts = [" ".join(pick.choices(tongues[i % 2], k=pick.randint(20, 200))) for i in range(200)]
    texts += [None, "", "unheard of Words", "\n"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 3).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 4 != 3 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i].train_tokens == total and got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i in range(3, 200, 4)]
    assert all(r.score > r.base_score for r in unseen)
    # Knowing the tongue halves the choice of words: log10(2) for each.
    assert sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen) > 0.2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert score_texts(docs.limit(5), F.lit(None).cast("boolean")).count() == 5
