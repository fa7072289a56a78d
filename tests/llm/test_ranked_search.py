"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from sediment.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, query string, score bigint"


def split(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, queries, best):
    held = [(i, Counter(split(t))) for i, t in docs if split(t)]
    total, length = len(held), sum(own.total() for _, own in held)
    found = []
    for query, text in queries:
        scored, terms = [], split(text)
        df = {t: sum(t in own for _, own in held) for t in terms}
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in df.items()}
        for i, own in held:
            penalty = 25 + 75 * own.total() * total // length
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * penalty)) for t in terms)
            if score > 0:
                scored.append((-score, i))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose with shared words, copies, and odd texts."""
    rng = random.Random(3)
    words = [a + b for a in "ka lo mi né ÉR Tu".split() for b in "n st 7 x rr".split()]
    docs = [" ".join(rng.choices(words[: rng.randint(3, 30)], k=rng.randint(1, 60))) for _ in range(500)]
    docs += [docs[3]] * 90 + [None, "", " .,- ", "kan-kan_KAN'kan\x00lo7", "kan " * 30_000, "zz" * 50_000]
    return [(i * 7 % 1009, text) for i, text in enumerate(docs)]


def test_results_equal_brute_force(spark, texts, monkeypatch):
    queries = [(1, texts[3][1]), (2, "KAN lo7 kan"), (3, "é ÉRn nérr"), (4, "unseen"), (5, None), (6, "...")]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries + queries[:2], "item_id bigint, text string")
    want = brute_force(texts, queries, 10)
    assert sorted(map(tuple, ranked_search.best_documents(docs, asked).collect())) == want
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 2)
    assert sorted(map(tuple, ranked_search.best_documents(docs, asked).collect())) == want


def test_empty_tables_find_nothing(spark, texts):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in texts[:5]], SCHEMA)
    asked = spark.createDataFrame([(1, "kan")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.where("false"), asked).isEmpty()
    assert ranked_search.best_documents(docs, asked.where("false")).isEmpty()


def test_subtrees_that_cannot_win_are_not_scored(spark):
    """The walk scores few leaves once good results are known."""
    import numpy as np

    rng = np.random.default_rng(0)
    term = np.sort(rng.random((4000, 50)).argpartition(8, axis=1)[:, :8], axis=1)
    starts = np.arange(0, 4000 * 8 + 1, 8)
    tree = ranked_search.DocumentTree(starts, term.ravel(), np.ones(32_000, np.int64), np.full(4000, 100), 50)
    scored = []
    score = tree.scores
    tree.scores = lambda first, end, weights: scored.append(end - first) or score(first, end, weights)
    weights = np.zeros((1, 50))
    weights[0, :4] = 1000, 900, 800, 700
    results = ranked_search.BestResults(weights, 10)
    results.walk(tree, list(range(4000)))
    own = (ranked_search.gain(np.int64(1), 100) * weights[0][term].sum(axis=1)).astype(int)
    assert [-r[0] for r in results.found[0]] == sorted(own, reverse=True)[:10]
    assert sum(scored) < 2000
