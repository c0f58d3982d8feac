"""Ranked search against scoring every document, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(SMALL))


def _plain(docs, items, k=10):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = set()
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def _texts():
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Été", "naïve", "Ünder", "ünder", "\x80x"]
    prose = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.8) * 12) % 6000)) for _ in range(500)]
    return prose + prose[:60] + [prose[3]] * 40 + [None, "", " .,\n", "W1-w1_w1\tw2", "w3 " * 5000]


@pytest.mark.parametrize("together", [L.QUERIES_TOGETHER, 9])
def test_results_equal_scoring_everything(spark, monkeypatch, together):
    monkeypatch.setattr(L, "QUERIES_TOGETHER", together)
    monkeypatch.setattr(L, "SLICE_BYTES", 40_000)
    rng, texts = random.Random(1), _texts()
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[5]), (3, texts[9]), (3, texts[9])]
    items = [(i, " ".join(rng.choices(" ".join(filter(None, texts[:50])).split(), k=rng.randrange(1, 40)))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "unheard of"), (33, texts[3]), (34, "w3 W3 w3"), (None, "w2 w9")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, key string, number int").repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in L.search(L.index_documents(table), table, queries).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(docs, items)


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    for d, q in ((docs.limit(0), queries), (docs, queries.limit(0))):
        assert L.search(L.index_documents(d), d, q).collect() == []


def test_bounds_are_never_too_low_and_mostly_exact():
    rng = np.random.default_rng(0)
    texts = [b" ".join(b"t%d" % t for t in rng.zipf(1.3, 400) % 5000) for _ in range(300)]
    counts = [Counter(t.split()) for t in texts]
    terms = [b"t%d" % i for i in range(300)]
    known, high = L._Prints(), 0
    for which, _, width, packed, _, _ in L.signatures(texts, known):
        bound = L.levels_reached(np.array([known[t] for t in terms], np.uint64), width, packed)
        for column, i in enumerate(which):
            reached = np.array([sum(counts[i][t] >= level for level in L.LEVELS) for t in terms])
            assert (bound[:, column] >= reached).all()
            high += (bound[:, column] > reached).sum()
    assert high < 0.01 * len(terms) * len(texts)
