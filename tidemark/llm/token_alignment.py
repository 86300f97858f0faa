"""Align the tokens of two tokenizers over the same text.

Every token covers some bytes of the text. For each token's start, a merge "as
of" finds the token of the other side that covers it, by document and for some
hundred documents at a time. Both directions together give all overlapping
pairs; where tokens of both sides start at the same byte, a new group begins.

``link_statistics`` also counts in how many documents each pair of ids is linked.
A chunk of documents keeps the distinct pairs it has and, per document, the
places of its pairs in that list. Only the lists are counted over the corpus and
joined back, not every link of every document.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm import bpe_codec
from tidemark.llm.common import annotate, packed, sliced, stored, table, unpacked

MODEL = "piece_bpe_32k.model"
#: Links of documents that make a chunk. A document with more is a chunk of its own.
CHUNK_LINKS = 6_000_000
#: How a text begins for both tokenizers.
FIRST = " "

GPT_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Side(NamedTuple):
    """A tokenizer: ``encode`` gives the ids of texts; ``pieces`` the bytes of every id."""

    encode: object
    pieces: pa.Array


@lru_cache(maxsize=4)
def byte_level(path: str) -> Side:
    """The byte-level BPE of a tokenizer file. Names of special tokens are plain text."""
    import tiktoken

    pieces = bpe_codec.pieces(path)
    special = bpe_codec.tokenizer(path).get_added_tokens_decoder()
    ranks = {piece: i for i, piece in enumerate(pieces.to_pylist()) if i not in special}
    coder = tiktoken.Encoding(os.path.basename(path), pat_str=GPT_WORDS, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [coder.encode_ordinary(FIRST + t) for t in texts], pieces)


@lru_cache(maxsize=4)
def sentence_pieces(path: str) -> Side:
    """The model in a sentencepiece file, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i in range(model.vocab_size())
        for piece in [model.id_to_piece(i)]
    ]
    return Side(lambda texts: model.encode(texts, num_threads=1), pa.array(pieces, pa.binary()))


def _lists(values: list[list[int]]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values]).astype(np.int32)))


class Aligned(NamedTuple):
    """The alignment of several texts: their tokens ``a`` and ``b`` with the
    columns ``doc``, ``id``, ``start`` and ``head`` (whether a group begins), and
    the ``links`` with ``doc``, ``a`` and ``b`` (ids)."""

    n: int
    a: pd.DataFrame
    b: pd.DataFrame
    links: pd.DataFrame

    def per_text(self, docs: pd.Series) -> np.ndarray:
        return np.bincount(docs, minlength=self.n)

    def groups(self) -> pa.Array:
        """Per text its groups: ids joined by commas, sides by ``|``, groups by ``;``."""
        heads = [np.flatnonzero(side["head"]) for side in (self.a, self.b)]
        next_a = np.append(heads[0][1:], len(self.a))
        next_b = np.append(heads[1][1:], len(self.b))
        at_a = np.arange(len(self.a)) + heads[1][np.cumsum(self.a["head"]) - 1]
        at_b = np.arange(len(self.b)) + next_a[np.cumsum(self.b["head"]) - 1]
        mark = [np.full(len(side), 1) for side in (self.a, self.b)]
        mark[0][next_a - 1] = 2
        mark[1][next_b - 1] = 3
        sizes = [self.per_text(side["doc"]) for side in (self.a, self.b)]
        ends = np.cumsum(sizes[1])
        mark[1][ends[sizes[1] > 0] - 1] = 0
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[at_a], order[at_b] = (4 * side["id"].to_numpy(np.int64) + m for side, m in zip((self.a, self.b), mark))
        offsets = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), _names(int(order.max(initial=0)) // 4 + 1).take(pa.array(order))), "")


@lru_cache(maxsize=1)
def _all_names(n: int) -> pa.Array:
    return pa.array([f"{i}{mark}" for i in range(n) for mark in ("", ",", "|", ";")], pa.string())


def _names(n: int) -> pa.Array:
    """Every id below ``n`` or more as text, with each of the marks that may follow."""
    return _all_names(1 << max(16, (n - 1).bit_length()))


def align(texts: list[str | None], a: Side, b: Side) -> Aligned:
    """Align both sides' tokens of each text. A text is left without tokens if it
    is null or empty, or if one side's pieces don't give back its bytes."""
    found = [_lists(side.encode([t or "" for t in texts])) for side in (a, b)]
    whole = pa.array([(FIRST + t).encode() if t else None for t in texts], pa.binary())
    same = np.ones(len(texts), dtype=bool)
    for side, ids in zip((a, b), found):
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, side.pieces.take(ids.values)), b"")
        same &= pc.fill_null(pc.equal(joined, whole), False).to_numpy(zero_copy_only=False)
    tokens = []
    for side, ids in zip((a, b), found):
        doc = np.repeat(np.arange(len(texts)), pc.list_value_length(ids).to_numpy())
        kept = same[doc]
        ids = ids.values.to_numpy()[kept]
        size = pc.binary_length(side.pieces).to_numpy()[ids].astype(np.int64)
        # Starts run on over all texts, as the merge wants them in order.
        tokens.append(pd.DataFrame({"doc": doc[kept], "start": np.cumsum(size) - size, "id": ids}))
    one, two = tokens
    covers_a, covers_b = (
        pd.merge_asof(x, y.assign(at=y["start"]), on="start", by="doc", suffixes=("", "_other")) for x, y in ((one, two), (two, one))
    )
    one["head"], two["head"] = (m["at"].to_numpy() == m["start"].to_numpy() for m in (covers_a, covers_b))
    inside = ~two["head"].to_numpy()
    links = pd.DataFrame(
        {
            "doc": np.concatenate([one["doc"], two["doc"][inside]]),
            "a": np.concatenate([one["id"], covers_b["id_other"][inside]]).astype(np.int64),
            "b": np.concatenate([covers_a["id_other"], two["id"][inside]]).astype(np.int64),
        }
    )
    return Aligned(len(texts), one, two, links)


LINK = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])
ALIGNMENT = StructType([StructField("groups", StringType()), StructField("links", ArrayType(LINK))])


def aligned(docs: DataFrame, vocabulary: str, model: str, text: str = "text", column: str = "alignment") -> DataFrame:
    """Add ``column`` to ``docs``: the ``groups`` of tokens that cover the same
    bytes, as in ``5,6|7;8|9,10``, and the ``links``, one pair of ids for every
    two tokens that overlap.

    ``vocabulary`` is a byte-level BPE file, ``model`` a sentencepiece file. Null
    and empty texts, and texts that a tokenizer changes, have no groups and links."""

    def function(texts: list[str | None]) -> pa.Array:
        found = align(texts, byte_level(vocabulary), sentence_pieces(model))
        links = found.links.sort_values("doc", kind="stable")
        ends = np.concatenate([[0], np.cumsum(found.per_text(links["doc"]))]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(links[c].astype(np.int32)) for c in "ab"], names=["a", "b"])
        return pa.StructArray.from_arrays([found.groups(), pa.ListArray.from_arrays(pa.array(ends), pairs)], names=ALIGNMENT.names)

    return annotate(docs, [text], column, ALIGNMENT, function)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _chunk(held: list[tuple[pa.RecordBatch, pd.DataFrame]], number: int) -> pa.RecordBatch:
    """One row: the documents with their number of distinct pairs, the place of
    every such pair in the chunk's list, how often the document has it, and the
    list with the number of documents per pair."""
    pairs = np.concatenate([p["pair"] for _, p in held])
    found, places, docs = np.unique(pairs, return_inverse=True, return_counts=True)
    texts = pa.Table.from_batches([b for b, _ in held]).combine_chunks().to_batches()[0]
    raw = places.astype("<i4").view(np.uint8).reshape(-1, 4)
    coded = {f"byte{i}": raw[:, i].copy() for i in range(4)} | {"times": np.concatenate([p["times"] for _, p in held])}
    return pa.record_batch(
        {
            "chunk": pa.array([number], pa.int64()),
            "texts": pa.array([packed(texts)], pa.binary()),
            "places": pa.array([packed(pa.record_batch(coded))], pa.binary()),
            "pairs": pa.array([found], pa.list_(pa.int64())),
            "docs": pa.array([docs], pa.list_(pa.int64())),
        }
    )


def _chunks(batches: Iterable[pa.RecordBatch], vocabulary: str, model: str) -> Iterator[pa.RecordBatch]:
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in sliced(batches):
        found = align(batch.column("_text").to_pylist(), byte_level(vocabulary), sentence_pieces(model))
        links = found.links
        pair = (links["a"].to_numpy() << 32) | links["b"].to_numpy()
        order = np.lexsort((pair, links["doc"].to_numpy()))
        doc, pair = links["doc"].to_numpy()[order], pair[order]
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1]))[: len(doc)])
        counts = [found.a["doc"], found.b["doc"], found.a["doc"][found.a["head"]], links["doc"]]
        made = batch.drop_columns(["_text"])
        for name, docs in zip(COUNTS, counts):
            made = made.append_column(name, pa.array(found.per_text(docs)))
        made = made.append_column("groups_sha256", _digests(found.groups()))
        made = made.append_column("_size", pa.array(found.per_text(doc[first])))
        held.append((made, pd.DataFrame({"pair": pair[first], "times": np.diff(first, append=len(doc))})))
        size += len(links)
        if size >= CHUNK_LINKS:
            yield _chunk(held, number)
            held, size, number = [], 0, number + 1
    if held:
        yield _chunk(held, number)


def _digests(groups: pa.Array) -> pa.Array:
    from hashlib import sha256

    return pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each document's pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            texts, places = (unpacked(batch.column(c)[row]) for c in ("texts", "places"))
            counts = batch.column("counts")[row].values
            by_place = np.argsort(counts.field("place").to_numpy())
            at = np.stack([places.column(f"byte{i}").to_numpy() for i in range(4)], axis=1).view("<i4")[:, 0]
            times = places.column("times").to_numpy()
            ends = np.concatenate([[0], np.cumsum(texts.column("_size").to_numpy())])
            for name, values in (("n_best", counts.field("best")), ("count_sum", counts.field("docs"))):
                part = values.to_numpy(zero_copy_only=False)[by_place][at] * times
                total = np.concatenate([[0], np.cumsum(part, dtype=np.int64)])
                texts = texts.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
            yield texts.drop_columns(["_size"])


def link_statistics(docs: DataFrame, vocabulary: str, model: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` its ``id``, the number of tokens on both sides, of
    groups and of links, a digest of the groups, and two figures from the number
    of documents in which each pair of ids is linked: ``count_sum``, its sum over
    the links, and ``n_best``, the links that no other partner of their first id
    surpasses.

    Null and empty texts and texts that a tokenizer changes have zeros and an
    empty digest. Each row is a document, repeated rows and rows without an id
    included. Other columns are ignored. An empty table gives no rows."""
    layout = "chunk long, texts binary, places binary, pairs array<long>, docs array<long>"
    named = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    chunks = stored(named.mapInArrow(lambda batches: _chunks(batches, vocabulary, model), layout), "token_alignment")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "p")).select("chunk", "place", "p.*")
    total = pairs.groupBy("pairs").agg(F.sum("docs").alias("docs"))
    # An id has at most as many partners as the other vocabulary has ids.
    partners = Window.partitionBy(F.shiftright("pairs", 32))
    total = total.withColumn("best", (F.col("docs") == F.max("docs").over(partners)).cast("int"))
    back = pairs.select("chunk", "place", "pairs").join(total, "pairs").groupBy("chunk")
    back = back.agg(F.collect_list(F.struct("place", "docs", "best")).alias("counts"))
    schema = StructType(
        [StructField("_id", docs.schema[id].dataType)]
        + [StructField(c, LongType()) for c in COUNTS]
        + [StructField("groups_sha256", StringType()), StructField("n_best", LongType()), StructField("count_sum", LongType())]
    )
    # A chunk without any link has no pairs to join.
    joined = chunks.select("chunk", "texts", "places").join(back, "chunk", "left")
    joined = joined.withColumn("counts", F.coalesce("counts", F.expr("array()").cast(back.schema["counts"].dataType)))
    return joined.mapInArrow(_summed, schema).withColumnRenamed("_id", id)


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the figures of its alignment between a byte-level and
    a sentencepiece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    found = link_statistics(table(spark, root, "documents"), bpe_codec.default_vocabulary(), model)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
