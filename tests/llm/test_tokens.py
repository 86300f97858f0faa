"""Encoding, decoding and aligning tokens, against the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import token_alignment
from tidemark.llm.bpe_codec import decoded, default_vocabulary, encoded, pieces

COLUMNS = "doc_id long, text string, chunk string, ids string"
# Made up for the test: white space of all kinds, marks of special tokens, broken words.
ODD = [
    None,
    "",
    " ",
    "a  b   c \n\n d\t e  ",
    "x  y    z　 w\x1c  v\x85  u᠎  t​  s",
    "tail <|endoftext|>  <|endoftext|>head don't DON'T 12 345!! \x00 \U0001f600\U0001f468‍\U0001f469",
    "▁ under ▁score",
    "été naïve 中文字符 क्षत्रिय ffi",
    "long " * 3000 + "word" * 2000,
]


def documents(spark):
    rnd = random.Random(3)
    made = ["".join(rnd.choice("  \n aeé1.'s中") for _ in range(rnd.randrange(80))) for _ in range(300)]
    rows = [(i, t, f"c{i}", "old") for i, t in enumerate([*ODD, *made])] + [(None, "no id", None, None), (1, "", "c1", "old")]
    return rows, spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_ids_and_texts_equal_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows, docs = documents(spark)
    got = decoded(encoded(docs, default_vocabulary()), default_vocabulary())
    assert got.columns == ["doc_id", "chunk", "ids", "decoded"]
    want = [(i, c, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, c, _ in rows]
    want = [(*r, tokenizer.decode(r[2], skip_special_tokens=False)) for r in want]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert encoded(docs.limit(0), default_vocabulary()).count() == 0


def test_ids_cut_inside_a_character_decode_to_a_mark(spark):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = tokenizer.encode("\U0001f9ff!", add_special_tokens=False).ids
    cuts = [ids[:1], ids[1:], [], None]
    got = decoded(spark.createDataFrame([(c,) for c in cuts], "ids array<int>").coalesce(1), default_vocabulary()).collect()
    assert [r.decoded for r in got] == [tokenizer.decode(c or [], skip_special_tokens=False) for c in cuts]


def expected_alignment(text, encode, models):
    """Tokens, groups and links of a text, token by token."""
    whole, sides = (" " + (text or "")).encode(), []
    for ids, piece in zip(encode(text or ""), models):
        if not text or b"".join(piece[i] for i in ids) != whole:
            return [], [], [], []
        ends = np.cumsum([len(piece[i]) for i in ids]).tolist()
        sides.append(list(zip([0, *ends], ends, ids)))
    a, b = sides
    links = [(i, j) for x, y, i in a for v, w, j in b if max(x, v) < min(y, w)]
    groups, last = [], 0
    for end in sorted({t[1] for t in a} & {t[1] for t in b}):
        groups.append("|".join(",".join(str(i) for x, y, i in side if last <= x and y <= end) for side in sides))
        last = end
    return a, b, groups, links


def test_alignment_equals_brute_force(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.MODEL)
    one, two = Tokenizer.from_file(default_vocabulary()), sentencepiece.SentencePieceProcessor(model_file=model)
    one.encode_special_tokens = True
    models = [pieces(default_vocabulary()).to_pylist(), token_alignment.sentence_pieces(model).pieces.to_pylist()]
    rows, docs = documents(spark)
    rows = [r for r in rows if len(r[1] or "") < 5000]
    docs = docs.where("text IS NULL OR length(text) < 5000")

    def encode(text):
        return one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)

    found = [(i, *expected_alignment(t, encode, models)) for i, t, _, _ in rows]
    count = Counter(p for *_, links in found for p in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = [
        (i, len(a), len(b), len(g), len(links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "",
         sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
        for i, a, b, g, links in found
    ]
    got = token_alignment.link_statistics(docs, default_vocabulary(), model)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert sum(w[1] > 0 for w in want) > 250
    shown = token_alignment.aligned(docs, default_vocabulary(), model, column="chunk").collect()
    texts = [(r.doc_id, r.chunk.groups, sorted(map(tuple, r.chunk.links))) for r in shown]
    assert sorted(map(repr, texts)) == sorted(repr((i, ";".join(g), sorted(links))) for i, _, _, g, links in found)
    assert token_alignment.link_statistics(docs.limit(0), default_vocabulary(), model).count() == 0
