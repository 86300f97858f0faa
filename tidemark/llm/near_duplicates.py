"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct shingles (runs of ``size`` words). The
set is summarised in ``REGISTERS`` registers: the smallest hash that falls into
a register's range is kept as its number of leading zeros and its next
``MANTISSA`` bits. Then:

1. documents with equal sets are joined without comparing anything;
2. registers are banded; documents that share a band are candidates. A band is
   linked through its smallest document, so a group of n copies gives n links
   and not n * n pairs;
3. candidates whose estimated similarity, corrected for registers that agree by
   chance, is far below the threshold are dropped; the others are confirmed on
   their full sets;
4. bands whose documents are still in different components are searched again,
   so that no link that would join two components is lost. Documents outside a
   band's largest component meet those that share one of their rarest shingles,
   which similar sets always do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidemark.llm.common import annotate, hashes, mix, stored, table, words
from tidemark.llm.components import connected_components

REGISTERS = 160
BAND = 5
MANTISSA = 10
SIMILAR = 80
#: Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 5.0

SIGNATURE = StructType(
    [StructField("n_shingles", LongType()), StructField("digest", BinaryType()), StructField("registers", BinaryType())]
)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z in lower
    case. Fewer words form one run; without words the set is empty."""
    tokens = words(text, lower=True)
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    h = hashes(tokens)
    n = max(1, len(h) - size + 1)
    runs = np.full(n, min(size, len(h)), dtype=np.uint64)
    for i in range(min(size, len(h))):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n])
    return np.unique(runs)


def _ranks() -> np.ndarray:
    """For each register, the order in which it looks for a filled one: itself
    first, then the others in a random order of its own."""
    order = np.random.default_rng(7).random((REGISTERS, REGISTERS))
    np.fill_diagonal(order, -1)
    return order.argsort(axis=1).argsort(axis=1)


_RANKS = _ranks()
_STARTS = np.array([(i << 64) // REGISTERS + (i > 0) for i in range(REGISTERS)], dtype=np.uint64)


def registers(values: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set of hashes.

    A register without a hash copies that of another one, found in an order of
    its own, so that small sets agree as often as their similarity says."""
    first = np.searchsorted(values, _STARTS)
    filled = np.flatnonzero(first < np.append(first[1:], len(values)))
    # The position within the register's range, as a fraction of 2**48.
    least = (values[first[filled]] * np.uint64(REGISTERS)) >> np.uint64(16)
    bits = np.frexp(least.astype(np.float64))[1]
    mantissa = (least << (48 - bits).astype(np.uint64) + np.uint64(MANTISSA + 1)) >> np.uint64(48)
    codes = ((48 - bits) << MANTISSA) | (mantissa & np.uint64(2**MANTISSA - 1)).astype(np.int64)
    if len(filled) < REGISTERS:
        return codes[_RANKS[:, filled].argmin(axis=1)].astype("<u2")
    return codes.astype("<u2")


@lru_cache(maxsize=100_000)
def _chance(a: int, b: int) -> float:
    """Probability that registers of unrelated sets agree, for sizes 2**(a/4) and 2**(b/4)."""
    zeros = 2.0 ** -np.arange(1, 41)[:, None]
    edges = zeros * (1 + np.arange(2**MANTISSA + 1) / 2**MANTISSA)

    def cells(quarter: int) -> np.ndarray:
        return -np.diff(np.exp(-edges * 2 ** (quarter / 4) / REGISTERS), axis=1)

    return float((cells(a) * cells(b)).sum())


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the sets behind two matrices of
    registers, less the agreement to expect by chance for sets of these sizes."""
    agree = (a == b).mean(axis=1)
    quarters = [np.rint(4 * np.log2(np.maximum(n, 1))).astype(int) for n in (n_a, n_b)]
    chance = np.array([_chance(x, y) for x, y in zip(*quarters)])
    return (agree - chance) / (1 - chance)


def _signatures(texts: list[str | None], size: int) -> pa.Array:
    n, digests, codes = [], [], []
    for text in texts:
        values = shingles(text, size)
        n.append(len(values))
        digests.append(blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
        codes.append(registers(values).tobytes() if len(values) else None)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(codes, pa.binary())], names=SIGNATURE.names
    )


def _rows(batches: Iterable[pa.RecordBatch], keep) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.filter(pa.array(keep(batch))).select(["a", "b"])


def _plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose registers do not rule out a similarity of ``percent``. Small
    sets share registers, which makes their estimates coarse: they all pass."""
    limit = percent / 100
    limit -= MARGIN * (limit * (1 - limit) / REGISTERS) ** 0.5

    def keep(batch: pa.RecordBatch) -> np.ndarray:
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(-1, REGISTERS) for c in ("ra", "rb")
        )
        n_a, n_b = (batch.column(c).to_numpy() for c in ("na", "nb"))
        return (np.minimum(n_a, n_b) < 2 * REGISTERS) | (estimate(a, b, n_a, n_b) >= limit)

    return pairs.mapInArrow(lambda batches: _rows(batches, keep), pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets ``sa`` and ``sb`` are similar enough."""

    def keep(batch: pa.RecordBatch) -> list[bool]:
        result = []
        for a, b in zip(batch.column("sa"), batch.column("sb")):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * common >= percent * (len(a) + len(b) - common))
        return result

    return pairs.mapInArrow(lambda batches: _rows(batches, keep), pairs.select("a", "b").schema)


def _sets(texts: list[str | None], size: int) -> pa.Array:
    return pa.array([shingles(t, size).tobytes() for t in texts], pa.binary())


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = SIMILAR, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of
    ``percent`` / 100 or more, directly or through other documents.

    Returns per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept``, true for one document of a group.

    Null, empty and blank texts have an empty set and are linked with nothing.
    Rows that repeat an id are one document as far as links go. A row with a
    null id is linked with nothing, has a null component and is kept. Other
    columns are ignored. An empty table gives an empty result."""
    docs = docs.select(F.col(id).alias("a"), F.col(text).alias("text"))
    signed = annotate(docs, ["text"], "s", SIGNATURE, lambda texts: _signatures(texts, size))
    signed = stored(signed.select("a", "s.*"), "near_duplicates")
    usable = signed.where("a IS NOT NULL AND n_shingles > 0")

    same = usable.groupBy("digest").agg(F.min("a").alias("b"))
    copies = usable.join(same, "digest").where("a > b").select("a", "b")
    distinct = usable.join(same.select(F.col("b").alias("a"), "digest"), ["a", "digest"]).dropDuplicates(["a", "digest"])
    distinct = stored(distinct.select("a", "n_shingles", "registers"), "near_duplicates")

    bands = distinct.select("a", "registers", F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1))).alias("band"))
    code = F.expr(f"xxhash64(band, substring(registers, {2 * BAND} * band + 1, {2 * BAND}))")
    bands = bands.select(code.alias("band"), "a")
    heads = bands.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("band", "b")
    shared = stored(bands.join(heads, "band"), "near_duplicates")

    def links(pairs: DataFrame) -> DataFrame:
        """Of the candidate pairs, those that are similar."""
        left = distinct.select("a", F.col("n_shingles").alias("na"), F.col("registers").alias("ra"))
        right = distinct.select(F.col("a").alias("b"), F.col("n_shingles").alias("nb"), F.col("registers").alias("rb"))
        sized = pairs.join(left, "a").join(right, "b").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        likely = stored(_plausible(sized, percent).distinct(), "near_duplicates")
        # Stored, so that the size is known before Spark plans how to meet the texts.
        needed = stored(likely.select("a").union(likely.select("b")).distinct(), "near_duplicates")
        sets = annotate(docs.join(needed, "a", "left_semi"), ["text"], "sa", BinaryType(), lambda texts: _sets(texts, size))
        sets = stored(sets.select("a", "sa"), "near_duplicates")
        both = likely.join(sets, "a").join(sets.select(F.col("a").alias("b"), F.col("sa").alias("sb")), "b")
        return stored(_confirmed(both, percent), "near_duplicates")

    found = links(shared.where("a > b").select("a", "b").distinct())
    groups = connected_components(found)
    open_ = stored(_open(shared.select("band", "a"), groups), "near_duplicates")
    more = links(_between(docs.join(open_, "a"), size, percent))
    groups = connected_components(copies.union(found).union(more))

    component = F.coalesce("component", "a")
    return signed.join(groups.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("a").alias(id), "n_shingles", component.alias("component_id"), F.expr("a IS NULL OR component IS NULL OR a = component").alias("kept")
    )


def _open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of bands that hold several groups, as ``(a, group, stray)``:
    strays are outside the largest group of such a band."""
    members = members.join(groups.withColumnRenamed("node", "a"), "a", "left")
    members = members.select("band", "a", F.coalesce("component", "a").alias("group"))
    sizes = members.groupBy("band", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups"))
    mixed = members.join(largest.where("groups > 1"), "band")
    return mixed.groupBy("a", "group").agg(F.max(F.expr("group <> main")).alias("stray"))


def _between(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Candidate pairs of a stray and a document of another group.

    With shingles in one order for all documents, rare ones first, two sets with
    ``k`` common shingles share one before the last ``k - 1`` of each. Edited
    copies of a text begin with their own edits, so few of them meet. Rows that
    repeat a document only move its shingles forward, which adds candidates."""
    runs = annotate(
        docs,
        ["text"],
        "runs",
        ArrayType(LongType()),
        lambda texts: pa.array([shingles(t, size).view(np.int64) for t in texts], pa.list_(pa.int64())),
    )
    runs = runs.select("a", "group", "stray", F.xxhash64("text").alias("version"), F.size("runs").alias("n"), F.explode("runs").alias("run"))
    runs = stored(runs, "near_duplicates")
    common = runs.groupBy("run").agg(F.count("*").alias("places")).where("places > 1")
    order = Window.partitionBy("a", "version").orderBy(F.desc("places"), F.desc("run"))
    placed = runs.join(common, "run").withColumn("at", F.col("n") - F.row_number().over(order))
    placed = stored(placed.where(f"100 * at <= {100 - percent} * n").select("run", "a", "group", "stray", "n", "at"), "near_duplicates")

    strays = placed.where("stray").select("run", F.col("a").alias("b"), F.col("group").alias("other"), F.col("n").alias("m"), F.col("at").alias("bt"))
    # Similar sets have at least percent * (n + m) / (100 + percent) common shingles.
    early = f"{100 + percent} * least(n - at, m - bt) >= {percent} * (n + m)"
    pairs = placed.join(strays, "run").where(f"group <> other AND {early}")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies on two-word shingles, and
    whether it is the one of its group to keep."""
    return near_duplicates(table(spark, root, "documents"), size=2)
