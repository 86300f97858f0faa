"""Rank documents for queries by the words they share, exactly.

A document's score is the product of two vectors over the queries' terms: the
weights in the query and the impacts in the document. Both take the square root
of a term's rarity, which leaves the product as it is. As in the LEMP search for
large products:

1. documents are ordered by the length of their vector and cut into buckets. A
   product is at most the product of both lengths, so a query skips buckets whose
   longest vector can't reach its threshold, the score of its ``k``-th best so far;
2. in the other buckets it first looks at the few coordinates that hold most of
   its own length. Their part of the product is exact, and the lengths of what is
   left bound the rest;
3. documents that may still reach the threshold are scored in 64-bit integers.

Each task keeps ``k`` documents per query. The longest vectors of the whole table
are searched first and give every task its thresholds, so most tasks return few
rows. Queries are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import sliced, stored, table
from tidemark.llm.decontamination import normalised

TOP = 20
#: Bytes of query text that are searched in one pass over the documents.
BLOCK_BYTES = 4_000_000
BUCKET = 4096
#: Share of a query's squared length in the coordinates that are looked at first.
FOCUS = 0.8
#: Lanes in which tasks' results are merged before the last ranking.
LANES = 256
NO_ID = np.iinfo(np.int64).max


class Query(NamedTuple):
    """``terms`` in order of falling coordinate, with integer ``weights``; the
    first ``focus`` of them are looked at first. ``length`` is that of the whole
    vector, ``rest`` that of the other coordinates."""

    terms: np.ndarray
    weights: np.ndarray
    focus: int
    length: float
    rest: float


class Statistics(NamedTuple):
    """Documents with a term, terms of all documents, and the rarity of each query term."""

    documents: int
    terms: int
    rarity: np.ndarray

    def impacts(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What ``tf`` occurrences in a document of ``n`` terms count for."""
        size = 75 + 25 * n * self.documents // self.terms
        return 1_000_000_000 * tf // (1000 * tf + 12 * size)


def _counted(texts: list[str | None], vocabulary: dict[bytes, int]) -> pa.StructArray:
    n, terms, times = [], [], []
    for text in texts:
        tokens = normalised(text)
        found = Counter(map(vocabulary.get, tokens))
        found.pop(None, None)
        n.append(len(tokens))
        terms.append(np.fromiter(found.keys(), np.int32, len(found)))
        times.append(np.fromiter(found.values(), np.int64, len(found)))
    lists = [pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], names=["n", "terms", "tf"])


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it has each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counted = _counted(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counted.flatten()], names=["id", "n", "terms", "tf"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, tf array<long>")


def _statistics(vectors: DataFrame, size: int) -> Statistics:
    total = vectors.where("n > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # One row per query term: bounded by the block's text.
    held = dict(map(tuple, vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    rarity = [math.floor(1000 * math.log((2 * total.n + 2) / (2 * held.get(t, 0) + 1))) for t in range(size)]
    return Statistics(total.n, max(total.terms, 1), np.array(rarity, dtype=np.int64))


def _with_length(vectors: DataFrame, stats: Statistics) -> DataFrame:
    """Impacts in place of occurrences, and the vector's length. Documents
    without a query term are left out: they score 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            row = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            n = batch.column("n").to_numpy()[row]
            impact = stats.impacts(batch.column("tf").flatten().to_numpy(), n)
            squares = stats.rarity[terms.flatten().to_numpy()] * impact.astype(float) ** 2
            length = np.sqrt(np.bincount(row, squares, batch.num_rows))
            ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), v) for v in (terms.flatten(), pa.array(impact))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists, pa.array(length)], names=["id", "terms", "impacts", "length"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "id long, terms array<int>, impacts array<long>, length double")


def _query(tokens: list[bytes], vocabulary: dict[bytes, int], rarity: np.ndarray) -> Query:
    counts = Counter(vocabulary[t] for t in tokens)
    terms = np.fromiter(counts.keys(), np.int64, len(counts))
    times = np.fromiter(counts.values(), np.int64, len(counts))
    squares = rarity[terms] * times.astype(float) ** 2
    order = np.argsort(-squares, kind="stable")
    sums = np.cumsum(squares[order])
    total = float(sums[-1]) if len(sums) else 0.0
    focus = min(int(np.searchsorted(sums, FOCUS * total)) + 1, len(terms))
    rest = max(total - float(sums[focus - 1]), 0.0) if focus else 0.0
    return Query(terms[order], (rarity[terms] * times)[order], focus, math.sqrt(total), math.sqrt(rest))


class Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, rarity: np.ndarray):
        self.ids = batch.column("id").fill_null(NO_ID).to_numpy()
        self.lengths = batch.column("length").to_numpy()
        sizes = batch.column("terms").value_lengths().to_numpy()
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = batch.column("terms").flatten().to_numpy()
        self.impacts = batch.column("impacts").flatten().to_numpy()
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(len(rarity) + 1))
        self.rarity = rarity

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Documents whose score may be ``least`` or more."""
        exact, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(query.terms[: query.focus], query.weights):
            own = slice(self.starts[term], self.starts[term + 1])
            rows, impacts = self.rows[own], self.by_term[own].astype(float)
            exact[rows] += weight * impacts
            squares[rows] += self.rarity[term] * impacts**2
        left = np.sqrt(np.maximum(self.lengths**2 - squares, 0))
        # The bound is computed in doubles: a margin far above their error keeps it one.
        return np.flatnonzero((exact + query.rest * left) * (1 + 1e-9) + 1e-6 * self.lengths * query.length >= least)

    def scores(self, query: Query, found: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(self.rarity), dtype=np.int64)
        weights[query.terms] = query.weights
        sizes = self.ends[found + 1] - self.ends[found]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.ends[found] - first, sizes)
        return np.add.reduceat(weights[self.terms[places]] * self.impacts[places], first) if len(found) else first


def _searcher(queries: list[Query], rarity: np.ndarray, top: int, thresholds: np.ndarray):
    """Searches a task's vectors, the longest first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        least = thresholds.copy()
        for batch in sliced(batches, BUCKET):
            longest = float(batch.column("length")[0].as_py())
            wanted = [i for i, q in enumerate(queries) if q.length * longest * (1 + 1e-9) >= least[i]]
            if not wanted:
                continue
            bucket = Bucket(batch, rarity)
            for i in wanted:
                found = bucket.candidates(queries[i], int(least[i]))
                scores = bucket.scores(queries[i], found)
                good = scores >= least[i]
                scores = np.concatenate([best[i][0], scores[good]])
                ids = np.concatenate([best[i][1], bucket.ids[found[good]]])
                order = np.lexsort((ids, -scores))[:top]
                best[i] = scores[order], ids[order]
                if len(order) == top:
                    least[i] = max(least[i], scores[order[-1]])
        sizes = [len(s) for s, _ in best]
        none = np.empty(0, np.int64)
        ids = np.concatenate([none, *(i for _, i in best)])
        yield pa.record_batch(
            {
                "query": pa.array(np.repeat(np.arange(len(queries)), np.array(sizes, dtype=np.int64))),
                "id": pa.array(ids, mask=ids == NO_ID),
                "score": pa.array(np.concatenate([none, *(s for s, _ in best)])),
            }
        )

    return run


FOUND = "query long, id long, score long"


def _ranked(found: DataFrame, top: int, *by: str) -> DataFrame:
    order = Window.partitionBy("query", *by).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """The best documents for each of ``texts``, by its place in the list."""
    tokens = [normalised(t) for t in texts]
    vocabulary: dict[bytes, int] = {}
    for token in (t for own in tokens for t in own):
        vocabulary.setdefault(token, len(vocabulary))
    counted = stored(_vectors(docs, vocabulary), "lexical_search")
    stats = _statistics(counted, len(vocabulary))
    queries = [_query(own, vocabulary, stats.rarity) for own in tokens]
    vectors = _with_length(counted, stats)

    none = np.ones(len(queries), dtype=np.int64)
    longest = vectors.orderBy(F.desc("length")).limit(BUCKET)
    first = longest.mapInArrow(_searcher(queries, stats.rarity, top, none), FOUND).groupBy("query")
    first = first.agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == top)
    for row in first.collect():
        none[row.query] = row.least
    found = vectors.sortWithinPartitions(F.desc("length")).mapInArrow(_searcher(queries, stats.rarity, top, none), FOUND)
    lanes = found.withColumn("lane", F.spark_partition_id() % LANES)
    return _ranked(_ranked(lanes, top, "lane"), top)


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """For each row of ``items`` the ``top`` documents with the highest score
    above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Of equal
    scores the smaller id comes first, and a null id last.

    Null and empty documents have no terms and are never found; items without
    terms find nothing. Repeated documents and repeated items are ranked one by
    one. Other columns are ignored. Without documents or items there are no rows."""
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-2 * size // BLOCK_BYTES) if size > BLOCK_BYTES else 1
    result = None
    for block in range(blocks):
        own = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).collect()
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search(docs, [r.text for r in own], top).join(F.broadcast(names), "query")
        found = found.select(F.col("item_id"), F.col("rank"), F.col("id").alias("doc_id"), "score")
        result = found if result is None else result.unionByName(found)
    return result


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
