"""Find and remove benchmark passages with a generalised suffix automaton.

The normalised words of all test items form one automaton, whose states stand
for every sequence of words that occurs in an item. Documents are streamed
through it: after each word the state tells the longest run of words ending
there that an item also has. Where that run reaches ``window`` words (or covers
a whole shorter item), the words are hit.

The automaton goes to every worker. Its size is bounded: items are dealt into
shards of at most ``SHARD_BYTES`` of text, with an automaton each, and the
documents pass them one after another.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidemark.llm.common import annotate, free_name, stored, table

WINDOW = 10
SHARD_BYTES = 8_000_000

SPAN = StructType([StructField("start", LongType()), StructField("stop", LongType())])
MATCHES = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(SPAN)),
        StructField("items", ArrayType(StringType())),
    ]
)

#: ASCII letters in lower case, digits and bytes of other characters stay; the rest separates words.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def normalised(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split() if text else []


class Automaton:
    """Every run of words in a set of items, and the items that have it."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: list[set[str]] = [set()]
        whole: dict[int, dict[int, set[str]]] = {}
        self.shortest = window
        for name, tokens in items:
            if not tokens:
                continue
            names = set() if name is None else {name}
            last = 0
            for word in tokens:
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                owners += [set() for _ in range(len(self.next) - len(owners))]
                owners[last] |= names
            if len(tokens) < window:
                self.shortest = min(self.shortest, len(tokens))
                whole.setdefault(last, {}).setdefault(len(tokens), set()).update(names)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                owners[self.link[state]] |= owners[state]
        # What ends at a state: items of its window, and short items by their length.
        self.owners = [o if n >= window else None for o, n in zip(owners, self.length)]
        self.whole: list[dict[int, set[str]]] = [{} for _ in self.next]
        # For each state the one that ends the same window and no longer run.
        self.holder = list(range(len(self.next)))
        for state in order:
            if self.length[self.link[state]] >= window:
                self.holder[state] = self.holder[self.link[state]]
            self.whole[state] = {**self.whole[self.link[state]], **whole.get(state, {})}

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` followed by ``word``, made if need be."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` that come from ``state`` a state of their own."""
        part = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def matches(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of words that are hit, and the items that hit them."""
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, stop in edges.reshape(-1, 2):
            if stop - start >= self.shortest:
                self._stream(ids[start:stop].tolist(), int(start), spans, items)
        return spans, items

    def _stream(self, run: list[int], at: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        state = length = 0
        for stop, word in enumerate(run, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            hit = 0
            for n, names in self.whole[state].items():
                if n <= length:
                    hit = max(hit, n)
                    items |= names
            if length >= self.window:
                hit = self.window
                items |= self.owners[self.holder[state]]
            if hit:
                start = stop - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    column: str = "matches",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``column`` to ``docs``: ``n_words``, the ``spans`` of words that some
    run of ``window`` consecutive words of an item covers, and the ids of those
    ``items`` as sorted strings. An item with fewer words counts as a whole.

    A null or empty text has no words and no spans; a null or empty item matches
    nothing. An item with a null id marks words but is not listed, and an id that
    comes with several texts is listed once. All columns of ``docs`` are kept;
    one named ``column`` is replaced."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-2 * size // shard_bytes) if size > shard_bytes else 1
    for shard in range(shards):
        part = items.where(F.expr(f"pmod(xxhash64(id, text), {shards}) = {shard}")).collect()
        automaton = Automaton([(r.id, normalised(r.text)) for r in part], window)
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        more = free_name(docs, "_found")
        found = annotate(docs, [text], more if shard else column, MATCHES, _matcher(shared))
        if shard:
            found = found.withColumn(column, _both(column, more)).drop(more)
        docs = stored(found, "decontamination") if shard < shards - 1 else found
    return docs


#: Joins spans, sorted by their start, that overlap or touch.
_MERGED = """aggregate(%s, cast(array() AS array<struct<start: bigint, stop: bigint>>), (done, next) ->
    CASE WHEN size(done) > 0 AND next.start <= done[size(done) - 1].stop
    THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
        'start', done[size(done) - 1].start, 'stop', greatest(done[size(done) - 1].stop, next.stop))))
    ELSE concat(done, array(next)) END)"""


def _both(column: str, other: str) -> Column:
    """The matches of two shards in one value."""
    return F.struct(
        F.col(column)["n_words"].alias("n_words"),
        F.expr(_MERGED % f"array_sort(concat(`{column}`.spans, `{other}`.spans))").alias("spans"),
        F.array_sort(F.array_union(F.col(column)["items"], F.col(other)["items"])).alias("items"),
    )


def _matcher(shared):
    def function(texts: list[str | None]) -> pa.Array:
        n, spans, items = [], [], []
        for text in texts:
            tokens = normalised(text)
            found, names = shared.value.matches(tokens)
            n.append(len(tokens))
            spans.append([{"start": a, "stop": b} for a, b in found])
            items.append(sorted(names))
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
            names=MATCHES.names,
        )

    return function


def without_spans(text: str | None, spans: list[dict[str, int]]) -> str | None:
    """The text without the normalised words in ``spans`` and what lies between them."""
    if not spans:
        return text
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_LETTERS))]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at : places[span["start"]][0]])
        at = places[span["stop"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, text: str = "text"
) -> DataFrame:
    """``docs`` without benchmark passages: matched spans are cut from the text,
    and documents of which they cover more than ``max_coverage`` are left out.
    Documents without a match stay as they are. See ``benchmark_matches``."""
    matches, spans, done = (free_name(docs, n) for n in ("_matches", "_spans", "_text"))
    found = benchmark_matches(docs, items, window, text, column=matches)
    found = found.where(_hit(matches) <= max_coverage * F.col(matches)["n_words"]).withColumn(spans, F.col(matches)["spans"])
    cut = annotate(found, [text, spans], done, StringType(), lambda t, s: pa.array(map(without_spans, t, s), pa.string()))
    return cut.select(*(F.col(done).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns))


def _hit(column: str) -> Column:
    """Words within the spans."""
    return F.expr(f"aggregate(`{column}`.spans, 0L, (sum, span) -> sum + span.stop - span.start)")


def benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words that lie in a benchmark
    passage, and a digest of the items that they come from."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        _hit("matches").alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0"))
