"""Remove passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word is removed
that lies in a window whose words also start at another place. Comparing all
windows would shuffle many times the corpus, so they are compared in groups:

1. Each window has an anchor: the smallest hash among the short runs of words
   inside it. Equal windows have equal anchors, and about fifteen neighbouring
   windows share one. Such a stretch is one row: its anchor and the hash of its
   words.
2. A stretch that occurs twice is repeated as a whole. A stretch whose anchor
   occurs nowhere else is unique as a whole.
3. What is left are stretches that share an anchor but differ, at the edges of
   copied passages. Only their windows are compared one by one, with one
   example of every different stretch.

All comparisons are aggregations by hash that are combined before the shuffle,
so thousands of copies of a passage cost as much as two.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm.common import annotate, free_name, hashes, mix, stored, table, words

WINDOW = 35
#: Words in the short runs that anchors are chosen from.
ANCHOR = 5

STRETCH = StructType(
    [
        StructField("start", IntegerType()),
        StructField("n", IntegerType()),
        StructField("times", IntegerType()),
        StructField("anchor", LongType()),
        StructField("content", LongType()),
    ]
)
WINDOWS = StructType([StructField("at", IntegerType()), StructField("code", LongType()), StructField("known", BooleanType())])
CUT = StructType([StructField("text", StringType()), StructField("n_removed", LongType())])
_STEP = 0x9E3779B97F4A7C15


def _runs(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` values, from those of runs half as long."""
    if n == 1:
        return mix(h)
    half = n // 2
    short = _runs(h, half)
    pairs = mix(short[: len(short) - half] * np.uint64(_STEP) + short[half:])
    return pairs if n == 2 * half else mix(pairs[:-1] * np.uint64(_STEP) + h[2 * half :])


def _least(h: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        h, width = np.minimum(h[:-width], h[width:]), 2 * width
    return np.minimum(h[: len(h) - (n - width)], h[n - width :]) if n > width else h


def _list_of(lengths: list[int], columns: dict[str, list[np.ndarray]]) -> pa.Array:
    """An Arrow list of structs per document from the documents' arrays."""
    parts = [pa.array(np.concatenate(c) if c else np.empty(0, np.int64)) for c in columns.values()]
    offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, names=list(columns)))


def _starts(anchors: np.ndarray, codes: np.ndarray, window: int) -> np.ndarray:
    """Where stretches begin. None has more than ``window`` windows, so that its
    first and last window cover all of its words, and none has a window twice."""
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    sizes = np.diff(np.append(starts, len(codes)))
    step = np.full(len(starts), window)
    ordered = np.sort(codes)
    if (ordered[1:] == ordered[:-1]).any():
        owner = np.repeat(np.arange(len(starts)), sizes)
        order = np.lexsort((codes, owner))
        twice = (owner[order][1:] == owner[order][:-1]) & (codes[order][1:] == codes[order][:-1])
        # The shortest way from a window to its next copy: one period of a text that goes in circles.
        np.minimum.at(step, owner[order][1:][twice], np.diff(order)[twice])
    if (sizes <= step).all():
        return starts
    return np.concatenate([np.arange(a, a + n, k) for a, n, k in zip(starts, sizes, step)])


def _stretches(texts: list[str | None], window: int) -> pa.Array:
    """Per text its stretches of windows with one anchor. Equal neighbours, as in
    a line written many times, are one row: ``n`` windows that hold the same
    stretch ``times`` times."""
    lengths: list[int] = []
    columns: dict[str, list[np.ndarray]] = {f: [np.empty(0, t)] for f, t in zip(STRETCH.names, ("i4", "i4", "i4", "i8", "i8"))}
    for text in texts:
        tokens = words(text)
        if len(tokens) < window:
            lengths.append(0)
            continue
        h = hashes(tokens)
        short = min(ANCHOR, window)
        anchors, codes = _least(_runs(h, short), window - short + 1), _runs(h, window)
        starts = _starts(anchors, codes, window)
        sizes = np.diff(np.append(starts, len(anchors)))
        last = codes[starts + sizes - 1]
        content = mix(codes[starts] * np.uint64(_STEP) + last + sizes.astype(np.uint64))
        first = np.flatnonzero(np.append(True, content[1:] != content[:-1]))
        times = np.diff(np.append(first, len(starts)))
        lengths.append(len(first))
        values = (starts[first], sizes[first] * times, times, anchors[starts[first]], content[first])
        for field, column in zip(STRETCH.names, values):
            columns[field].append(column.view(np.int64) if field in ("anchor", "content") else column.astype(np.int32))
    return _list_of(lengths, columns)


def _windows(texts: list[str | None], stretches: list[list[dict]], window: int) -> pa.Array:
    """Per text the hash of every window in the given stretches, and whether it is known to repeat."""
    lengths, at, codes, known = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)], [np.empty(0, bool)]
    for text, rows in zip(texts, stretches):
        places = np.concatenate([np.arange(r["start"], r["start"] + r["n"], dtype=np.int32) for r in rows])
        lengths.append(len(places))
        at.append(places)
        codes.append(_runs(hashes(words(text)), window)[places].view(np.int64))
        known.append(np.repeat([r["known"] for r in rows], [r["n"] for r in rows]))
    return _list_of(lengths, {"at": at, "code": codes, "known": known})


def _without(text: str, windows: list[dict], window: int) -> tuple[str, int]:
    """The text without the words in ``windows`` (runs of ``n`` from ``start``), and their number."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ \t-\r]+", raw)]
    change = np.zeros(len(places) + 1, dtype=np.int64)
    for r in windows:
        change[r["start"]] += 1
        change[r["start"] + r["n"] + window - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
    kept, at = [], 0
    for start, stop in edges.tolist():
        kept.append(raw[at : places[start][0]])
        at = places[stop][0] if stop < len(places) else len(raw)
    return b"".join([*kept, raw[at:]]).decode(), int(gone.sum())


def _cut(texts: list[str | None], windows: list[list[dict] | None], window: int) -> pa.Array:
    done = [_without(t, w, window) if w else (t, 0) for t, w in zip(texts, windows)]
    return pa.StructArray.from_arrays(
        [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=CUT.names
    )


def without_repeats(docs: DataFrame, window: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and ``n_removed``, the words removed.

    Windows are judged on the texts as given, so all copies of a passage go.
    Texts without a repeated window stay as they are, white space included; null
    stays null. Every row is a document: the passages of a repeated row repeat,
    and rows may share an id. A row with a null id is compared with nothing and
    stays as it is. All other columns are kept, but for one named ``n_removed``."""
    docs = docs.drop("n_removed")
    columns = docs.columns
    version, removed, done = (free_name(docs, n) for n in ("_version", "_gone", "_cut"))
    docs = docs.withColumn(version, F.xxhash64(text))
    texts = docs.select(F.col(id).alias("id"), F.col(version).alias("version"), F.col(text).alias("text")).where("id IS NOT NULL")
    key = ["id", "version"]
    found = annotate(texts, ["text"], "s", ArrayType(STRETCH), lambda t: _stretches(t, window))
    stretches = stored(found.select(*key, F.explode("s").alias("s")).select(*key, "s.*"), "repeated_passages")

    anchors = stretches.groupBy("anchor").agg(F.sum("times").alias("places"), F.expr("min(content) < max(content)").alias("mixed"))
    # Stored apart, so that adaptive execution can split the rows of one frequent anchor.
    anchors = stored(anchors.where("places > 1").drop("places"), "repeated_passages")
    shared = stored(stretches.join(anchors, "anchor"), "repeated_passages")
    different = shared.groupBy("anchor", "content").agg(
        F.sum("times").alias("copies"),
        F.first("mixed").alias("mixed"),
        F.min(F.struct(*key, "start", F.expr("n DIV times").cast("int").alias("n"))).alias("example"),
    )
    different = stored(different, "repeated_passages")
    whole = shared.join(different.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    examples = different.where("mixed").select("example.*", F.expr("copies > 1").alias("known"))
    examples = examples.groupBy(*key).agg(F.collect_list(F.struct("start", "n", "known")).alias("open"))
    opened = annotate(
        texts.dropDuplicates(key).join(examples, key), ["text", "open"], "w", ArrayType(WINDOWS), lambda t, s: _windows(t, s, window)
    )
    windows = stored(opened.select(*key, F.explode("w").alias("w")).select(*key, "w.*"), "repeated_passages")
    twice = windows.groupBy("code").agg(F.count("*").alias("places"), F.max("known").alias("known"))
    single = windows.where("NOT known").join(twice.where("places > 1 OR known").select("code"), "code", "left_semi")

    gone = whole.select(*key, "start", "n").union(single.select(*key, "at", F.lit(1)))
    gone = gone.groupBy(*key).agg(F.collect_set(F.struct("start", "n")).alias(removed)).withColumnsRenamed({"id": id, "version": version})
    cut = annotate(docs.join(gone, [id, version], "left"), [text, removed], done, CUT, lambda t, w: _cut(t, w, window))
    kept = [F.col(done)["text"].alias(text) if c == text else F.col(f"`{c}`") for c in columns]
    return cut.select(*kept, F.col(done)["n_removed"].alias("n_removed"))


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, those removed as repeated passages, and a
    digest of the words that stay, joined by single spaces."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    done = without_repeats(docs)
    plain = F.expr(r"trim(regexp_replace(coalesce(text, ''), '[ \\t-\\r]+', ' '))")
    n_kept = F.when(F.length("plain") == 0, 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "))) + 1)
    return done.select("doc_id", plain.alias("plain"), "n_removed").select(
        "doc_id",
        (n_kept + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2("plain", 256).alias("kept_sha256"),
    )
