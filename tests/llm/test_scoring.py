"""The quality classifier and the language model."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm.common import words
from tidemark.llm.language_model import END, fit, scored, tokens, word_counts
from tidemark.llm.line_quality import fit_on_sample, forward_backward, with_quality


def test_marginals_equal_those_of_all_labelings():
    rnd = np.random.default_rng(0)
    odds, links, lengths = rnd.normal(size=(3, 4)), rnd.normal(size=(2, 2)), np.array([4, 1, 3])
    good, pairs = forward_backward(odds, lengths, links)
    for row, n in enumerate(lengths):
        weights = {
            y: math.exp(sum(odds[row, t] * y[t] for t in range(n)) + sum(links[a, b] for a, b in zip(y, y[1:])))
            for y in itertools.product((0, 1), repeat=int(n))
        }
        total = sum(weights.values())
        for t in range(n):
            assert math.isclose(good[row, t], sum(w for y, w in weights.items() if y[t]) / total, rel_tol=1e-9)
        both = sum(w * sum(p == (1, 1) for p in zip(y, y[1:])) for y, w in weights.items()) / total
        assert math.isclose(pairs[row, 1, 1], both, abs_tol=1e-9)


def test_quality_of_held_out_documents(spark):
    rnd = random.Random(5)

    def document(good: bool) -> str:
        """Made up for the test: plain lines, or lines of capitals and marks."""
        lines = [" ".join(f"word{rnd.randrange(300)}" for _ in range(rnd.randrange(3, 20))) for _ in range(rnd.randrange(1, 9))]
        return "\n".join(lines if good else [x.upper().replace(" ", "!! ") for x in lines])

    rows = [(i, document(i % 3 > 0), "x") for i in range(300)]
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [(5000, 1), (7, None), (None, 1)]
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x"), (902, " \n ", "x")], "doc_id long, text string, quality_score string")
    field = fit_on_sample(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = {r.doc_id: r.quality_score for r in with_quality(docs, field).collect()}
    assert len(got) == 303 and all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)) >= 97
    assert got[900] == got[901] == got[902] == field.base
    nothing = fit_on_sample(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality_score for r in with_quality(docs, nothing).collect()} == {0.5}


def test_words_of_many_texts_at_once():
    # Made up for the test: white space of all kinds, and other characters that do not separate words.
    texts = [None, "", " ", "\n\n a  b\t\r\n", "A\x1cb\x85c\x0bD \u00c9 x\u2003y a", *(f"a{chr(i)}B" for i in range(256))]
    distinct, which, sizes = tokens(pa.array(texts))
    own = [[*words(t, lower=True), END] for t in texts]
    assert [distinct[i] for i in which] == [w for some in own for w in some]
    assert sizes.tolist() == [len(some) for some in own] and len(set(distinct)) == len(distinct)


def test_language_model_against_word_counts(spark):
    rnd = random.Random(2)
    # Two made-up languages that share no words: the context tells which one a text is in.
    tongues = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    texts = [" ".join(rnd.choice(tongues[i % 2]) for _ in range(rnd.randrange(30, 200))) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "Never seen"])), "doc_id long, text string")
    training = docs.where("doc_id < 300")
    counts = word_counts(training)
    got = {r.doc_id: r for r in scored(docs, fit(training, counts), counts).collect()}
    words = {i: [w.encode() for w in (t or "").lower().split()] + [END] for i, t in enumerate([*texts, None, "", "Never seen"])}
    seen = Counter(w for i in range(300) for w in words[i])
    n, kinds = sum(seen.values()), len(seen)
    for i, own in words.items():
        base = sum(math.log10((seen[w] + 1) / (n + kinds + 1)) for w in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].n_tokens == len(own)
        assert got[i].n_known == sum(w in seen for w in own) and got[i].train_tokens == n and got[i].score < 0
    held_out = range(300, 400)
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    counts = word_counts(docs.limit(0))
    got = scored(docs, fit(docs.limit(0), counts), counts).collect()
    assert len(got) == 2 and all(r.n_known == 0 and r.score <= 0 for r in got)


def test_word_order_counts_from_the_first_word(spark):
    rnd = random.Random(3)
    # A made-up language in which every word is followed by the next of a ring.
    ring = [f"w{i}" for i in range(30)]
    runs = [[ring[(start + k) % 30] for k in range(rnd.randrange(4, 40))] for start in range(30) for _ in range(40)]
    training = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(runs)], "doc_id long, text string")
    short = [ring[i : i + 6] for i in range(20)]
    pairs = [(i, " ".join(r)) for i, r in enumerate(short)] + [(100 + i, " ".join(r[::-1])) for i, r in enumerate(short)]
    counts = word_counts(training)
    got = {r.doc_id: r for r in scored(spark.createDataFrame(pairs, "doc_id long, text string"), fit(training, counts), counts).collect()}
    assert all(got[i].score > got[100 + i].score for i in range(20))
    assert all(math.isclose(got[i].base_score, got[100 + i].base_score) for i in range(20))


def test_rare_words_tell_the_context(spark):
    rnd = random.Random(4)
    # Made up for the test: 1100 common words, and two languages of rarer words with the same endings.
    common, *tongues = [f"c{i}" for i in range(1100)], *([f"{c}{i}" for i in range(300)] for c in "ab")
    texts = [" ".join(rnd.choices(common, k=200)) for _ in range(1100)]
    texts += [" ".join(rnd.choices(tongues[i % 2], k=100)) for i in range(600)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = word_counts(training)
    model = fit(training, counts)
    pure = [rnd.choices(tongue, k=100) for tongue in tongues * 10]
    mixed = [[w for pair in zip(a[k::2], b[k::2]) for w in pair] for a, b in zip(pure[::2], pure[1::2]) for k in (0, 1)]
    rows = [(i, " ".join(t)) for i, t in enumerate([*pure, *mixed])]
    got = {r.doc_id: r.score for r in scored(spark.createDataFrame(rows, "doc_id long, text string"), model, counts).collect()}
    assert sum(got[i] - got[20 + i] for i in range(20)) > 0.1 * 2000
    every = model.log10([np.array([i]) for i in range(model.ends[-1])])
    assert math.isclose((10**every).sum(), 1, rel_tol=1e-3)
