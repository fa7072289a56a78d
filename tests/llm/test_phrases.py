"""Phrases against counts taken one piece at a time."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sediment.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, phrase string, found bigint"


def brute_force(docs, best):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            own = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents in three languages, with punctuation, odd spaces and odd texts."""
    rng = random.Random(5)
    words = "ha Ko li é m rü  x 12 don't a-b".split(" ")
    say = lambda k: "".join(w + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", "\r", "!?", "\x1c"]) for w in rng.choices(words[:k], k=rng.randint(1, 90)))
    docs = [(say(rng.choice([2, 5, 9])), rng.choice(["en", "fr", None])) for _ in range(160)]
    return docs + [("ha li " * 20_000, "en"), (None, "de"), ("", "en"), (" .. ", None), ("z" * 100_000, "fr"), *[("of the old river, of it", "en")] * 40]


@pytest.mark.parametrize("most_numbered", [phrases.MOST_NUMBERED, 7])
def test_phrases_equal_brute_force(spark, texts, most_numbered):
    """With few numbered words the others are counted by their text, with the same result."""
    docs = spark.createDataFrame([(i, text, lang, "clash", 1) for i, (text, lang) in enumerate(texts)], SCHEMA).repartition(4)
    found = phrases.collocations(docs, best=40, most_numbered=most_numbered)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, 40)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_tiles_count_like_a_counter():
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 60_000) % 3000 for _ in range(2))
    got = {(a, b): n for a, b, n in zip(*phrases.tiled_counts(left, right))}
    assert got == Counter(zip(left.tolist(), right.tolist()))
    assert [len(x) for x in phrases.tiled_counts(left[:0], right[:0])] == [0, 0, 0]
