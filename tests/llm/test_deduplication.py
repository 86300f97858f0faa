"""Near copies, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import benchmark_matches, decontaminated
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, s string, _matches int"


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Documents made up for the test: fresh ones, edited copies, repeats and odd rows."""
    rnd = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(n):
        if texts and rnd.random() < 0.5:
            words = (rnd.choice(texts) or "x").split()
            for _ in range(rnd.randrange(4)):
                words.insert(rnd.randrange(len(words) + 1), f"new{rnd.randrange(99)}")
        else:
            words = [f"w{int(rnd.expovariate(0.02))}" for _ in range(rnd.choice([1, 2, 5, 30, 90]))]
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "la " * 80, "la " * 80]
    return [(i, t, "other", i) for i, t in enumerate(texts)]


def components(edges, nodes):
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (500, 500)]
    edges += [(rnd.randrange(200, 300), rnd.randrange(200, 300)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long"))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == components([e for e in edges if e[0] != e[1]], linked)


def edited_copies(seed: int, n: int) -> list[tuple]:
    """Copies of one text made up for the test, from lightly to heavily edited."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in range(120)]
        for _ in range(rnd.randrange(18)):
            at = rnd.randrange(len(words))
            words[at : at + 1] = rnd.choice([[], [words[at] + rnd.choice("abc")], [words[at], "more"]])
        rows.append((i, " ".join(words), "other", i))
    return rows


@pytest.mark.parametrize("size, rows", [(1, made_up_texts(1, 150)), (2, made_up_texts(2, 150)), (5, made_up_texts(5, 150)), (2, edited_copies(4, 250))])
def test_near_duplicates_equal_brute_force(spark, size, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        n = max(1, len(words) - size + 1)
        sets[i] = {tuple(words[k : k + size]) for k in range(n)} if words else set()
    pairs = [
        (a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = components(pairs, sets)
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), size=size).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "", 0), (1, "a b c", "", 0), (1, "a b c", "", 0), (2, "a b c", "", 0)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


@pytest.mark.parametrize("window", [3, 8, 35])
def test_repeated_passages_equal_brute_force(spark, window):
    rows = made_up_texts(window, 120)
    # Lines of 1 to 11 words written over and over, some of them in two texts.
    circles = [" ".join(([f"w{period}-{k}" for k in range(period)] * 90)[: 60 + 7 * period]) for period in (1, 2, 5, 7, 11, 5)]
    rows += [(1000 + k, f"begins {k} {text} ends", "other", 1000 + k) for k, text in enumerate(circles)]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        assert got[i].n_removed == len(gone)
        assert (got[i].text or "").split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or got[i].text == rows[i][1]
        assert got[i].s == "other" and got[i]._matches == i


def test_repeated_passages_of_odd_tables(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    long = " ".join(map(str, range(50)))
    rows = [(None, long, "", 0), (1, long, "", 0), (2, long + " x", "", 0), (2, "other text", "", 0)]
    got = Counter((r.doc_id, r.text.strip()) for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter([(None, long), (1, ""), (2, "x"), (2, "other text")])


@pytest.mark.parametrize("shard_bytes", [10**6, 400])
def test_benchmark_matches_equal_brute_force(spark, shard_bytes):
    window, pattern = 4, r"[0-9a-z\u0080-\U0010ffff]+"
    docs, rnd = made_up_texts(9, 80), random.Random(1)
    pool = [t for _, t, *_ in docs if t and len(t.split()) > 6]
    items = []
    for i in range(30):
        words = rnd.choice(pool).split()
        at = rnd.randrange(len(words))
        items.append((i % 25, " ".join(words[at : at + rnd.choice([1, 2, 6, 9])]).upper()))
    items += [(90, None), (91, ""), (92, "...")]
    found = defaultdict(set)
    for i, text in items:
        words = re.findall(pattern, (text or "").lower())
        for k in range(max(1, len(words) - window + 1) if words else 0):
            found[tuple(words[k : k + window])].add(str(i))
    got = benchmark_matches(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window, shard_bytes=shard_bytes
    )
    got = {r.doc_id: r for r in got.collect()}
    for i, text, *_ in docs:
        words, hit, names = re.findall(pattern, (text or "").lower()), set(), set()
        for k in range(len(words)):
            for n in range(1, window + 1):
                if own := found.get(tuple(words[k : k + n])) if k + n <= len(words) else None:
                    names |= own
                    hit |= set(range(k, k + n))
        spans = got[i].matches.spans
        assert {k for a, b in spans for k in range(a, b)} == hit and sum(b - a for a, b in spans) == len(hit)
        assert got[i].matches.items == sorted(names) and got[i].matches.n_words == len(words)


def test_decontamination_cuts_passages_and_keeps_clean_texts(spark):
    passage = "Which of these metals, if any, melts in the palm of a warm hand?"
    rows = [(1, f"Before it.\n{passage} After it, there is more to read than the passage had words in it.", "", 1)]
    rows += [(2, passage, "", 2), (3, "Clean  text,\nleft alone.", "", 3), (4, None, "", 4)]
    items = spark.createDataFrame([(None, passage)], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontaminated(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert got.keys() == {1, 3, 4} and got[3] == rows[2][1] and got[4] is None
    assert "metals" not in got[1] and got[1].startswith("Before it.") and "After it, there" in got[1]


def test_repeated_rows_and_rows_without_id_keep_one_text(spark):
    clean = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcd"]
    rows = [(1, clean[0])] * 3 + [(None, clean[1])] * 2 + [(2, clean[2]), (None, clean[2]), (None, clean[3])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    done = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted((r.text, r.doc_id) for r in done) == [(clean[0], 1), (clean[1], None), (clean[2], 2), (clean[3], None)]
