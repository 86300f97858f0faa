"""Packing, sharding, fingerprints, URL rules and dialogue perspectives."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import fingerprints, near_fingerprints
from tidemark.llm.packing import default_tokenizer, pack
from tidemark.llm.perspectives import perspectives
from tidemark.llm.shards import sharded
from tidemark.llm.url_rules import aliases, judged, usual_target

DOCS = "doc_id long, text string, part string"


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    odd = ["It's l'été!! x.’ ½. a.b.\n\tEND.", "", None, "<|endoftext|>. \x1c y.", "long " * 300]
    rows = [(i, t, "x") for i, t in enumerate(odd * 3)] + [(None, "no id", "x")]
    pieces = pack(spark.createDataFrame(rows, DOCS).repartition(3), default_tokenizer(), window=64).collect()
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        docs[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id][p.offset] = p.length
        assert p.length == len(p.ids) // 4 > 0
    for i, text, _ in rows:
        assert sum((x for _, x in sorted(docs[i].items())), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at == 64 or number == max(sequences)
    assert pack(spark.createDataFrame([], DOCS), default_tokenizer()).count() == 0


def test_shards_keep_their_limit(spark):
    rnd = random.Random(4)
    rows = [(i, "x" * rnd.randrange(300), "p") for i in range(500)] + [(7, "same" * 20, "p")] * 40 + [(None, None, "p"), (9, "y" * 5000, "p")]
    got = sharded(spark.createDataFrame(rows, DOCS), limit=1000).collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in got) == sorted((str(i), len(t or "")) for i, t, _ in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    for name, own in shards.items():
        assert sum(r.n_bytes for r in own) == own[0].shard_bytes
        assert own[0].shard_bytes <= 1000 or len(own) == 1
        assert not any(name != other and "#" not in other and other.startswith(name) for other in shards)
    assert sharded(spark.createDataFrame([], DOCS)).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    rnd = random.Random(6)
    base = [rnd.getrandbits(128) for _ in range(12)]
    prints = base + [b ^ sum(1 << rnd.randrange(128) for _ in range(rnd.randrange(6))) for b in base * 4]
    signed = [tuple(int.from_bytes(x.to_bytes(16)[k : k + 8], signed=True) for k in (0, 8)) for x in prints]
    table = spark.createDataFrame(signed + [(None, 1)], "high long, low long")
    for radius in (0, 3, 5):
        want = {(a, b) for a, x in zip(signed, prints) for b, y in zip(signed, prints) if (x ^ y).bit_count() <= radius}
        assert {(tuple(r.query), tuple(r.found)) for r in near_fingerprints(table, table, radius).collect()} == want


def test_fingerprints_follow_the_shared_text(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:390])), (4, " ".join(words[::-1])), (5, None), (6, "")]
    got = {r.id: (r.high, r.low) for r in fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(got[a], got[b]))
    assert len(got) == 6 and got[1] == got[2] and got[5] == got[6]
    assert bits(1, 3) < 20 < bits(1, 4)


def test_aliases_share_a_decision_and_rules_come_first(spark):
    rules = spark.createDataFrame(
        [("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("good.org", "/", "allow")], "host string, path string, verdict string"
    )
    edges = [("http://a.com/1", "http://x.bad.org/1"), ("http://b.com/1", "http://a.com/1"), ("http://c.com", "http://bad.org/c")]
    edges += [("http://c.com", "http://good.org/"), (None, "http://bad.org/c")]
    want = {
        "http://a.com/1": "block", "http://b.com/1": "block", "http://c.com": "allow", "http://BAD.org/c?x": "block",
        "http://bad.org/ok/1#f": "allow", "http://notbad.org/": "allow", "no address": "allow", None: "allow", "": "allow",
    }
    pages = spark.createDataFrame([(u, "x") for u in [*want, "http://a.com/1"]], "url string, rule string")
    got = judged(pages, rules, spark.createDataFrame(edges, "a string, b string")).collect()
    assert len(got) == len(want) + 1 and all(r.verdict == want[r.url] for r in got)
    assert {r.url: (r.host, r.path, r.rule) for r in got}["http://BAD.org/c?x"] == ("bad.org", "/c", "bad.org/")


@pytest.mark.parametrize(
    "url, target",
    [
        ("http://www.Site.org/a/?utm_source=x&id=3#top", "https://site.org/a?id=3"),
        ("https://m.site.org/a.html", "https://site.org/a"),
        ("nothing", None),
    ],
)
def test_usual_redirects(spark, url, target):
    assert spark.createDataFrame([(url,)], "url string").select(usual_target("url")).first()[0] == target


def test_canonical_links_lead_to_the_pages_own_site(spark):
    link = '<LINK REL="CANONICAL" href="{}">'.format
    want = {
        ("http://a.com/x/y?q", "/"): "http://a.com/",
        ("http://b.com/x/y", "../z/./w?k=1"): "http://b.com/z/w?k=1",
        ("http://c.com", "w"): "http://c.com/w",
        ("https://d.com/x", "//www.e.com/p"): "https://www.e.com/p",
        ("http://f.com/x?q", "?k"): "http://f.com/x?k",
        ("http://g.com/x", "http://www.h.com/p/"): "http://www.h.com/p/",
        ("http://i.com/x", "mailto:x"): None,
        ("nothing", "/"): None,
    }
    pages = spark.createDataFrame([(u, link(href)) for u, href in want], "url string, html string")
    got = {(r.a, r.b) for r in aliases(pages).collect()}
    assert {(u, b) for (u, _), b in want.items() if b} <= got
    assert ("http://www.h.com/p/", "https://h.com/p") in got
    assert not any(a in ("http://i.com/x", "nothing") and b not in (None, "https://i.com/x") for a, b in got)


def test_each_speaker_is_the_assistant_once(spark):
    # A dialogue made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "eve", None), (None, 0, "ann", "Alone")]
    got = perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    whole = defaultdict(str)
    for r in got.orderBy("turn").collect():
        learned = r.rendered[r.learn_from : r.learn_to]
        whole[r.conv_id, r.perspective] += r.rendered + (f"[{learned}]" if learned else "")
    assert whole.keys() == {(1, "ann"), (1, "bob"), (1, "eve"), (None, "ann")}
    assert whole[1, "bob"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n[Hello<|im_end|>]<|im_start|>user name=eve\n<|im_end|>\n"
    )
    assert got.where(F.col("learn_to") > F.length("rendered")).count() == 0
