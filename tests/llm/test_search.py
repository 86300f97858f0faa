"""Ranked lexical search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def best(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 100 - 25 + 25 * c.total() * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                for t in terms(text)
                if c[t]
            )
            scores += [(-score, i is None, i)] * (score > 0)
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(map(repr, rows))


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 400])
def test_ranking_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rnd = random.Random(1)
    # Made up for the test: few frequent words and many rare ones, with copies that tie.
    word = lambda: f"W{int(rnd.paretovariate(0.6)) % 400}é" if rnd.random() < 0.9 else rnd.choice(["İx", "_a", "0"])
    texts = [" ".join(word() for _ in range(rnd.randrange(1, 60))) for _ in range(400)]
    docs = [*enumerate(texts), *((1000 + i, texts[7]) for i in range(30)), (2000, None), (2001, ""), (2002, "?!"), (None, texts[7]), (7, texts[7])]
    items = [(f"i{i}", " ".join(word() for _ in range(rnd.randrange(1, 20)))) for i in range(25)]
    items += [("none", None), ("empty", " . "), ("unknown", "zzz"), (None, "w1é w1é"), ("long", texts[7])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(4)
    got = ranked_documents(table, spark.createDataFrame(items, "item_id string, text string"), top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(repr(tuple(r)) for r in got.collect()) == best(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
