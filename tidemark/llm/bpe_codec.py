"""Encode and decode texts with byte-level BPE through a table of distinct words.

Byte-level BPE never merges across the border between a character and a space
after it. So a text's ids are those of its words in turn, and a word always has
the same ids, whichever text it is in:

1. Spark splits the texts into words. Some megabytes of text at a time form a
   chunk: the chunk's distinct words, and each text as the places of its words
   in that list;
2. the words of all chunks are dealt out by their hash, so that equal words meet
   in one task, which encodes each of them once;
3. the ids return to their chunks and are put in the places of the words.

Only distinct words and places move between tasks, never an unbounded group: a
frequent word moves once per chunk. Decoding joins each id with its piece in the
vocabulary and strings the pieces together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.llm.common import hashes, packed, sliced, table, unpacked

VOCABULARY = "byte_bpe_50k.json"
#: Bytes of words, as Arrow holds them, that make a chunk. A longer text is a chunk of its own.
CHUNK_BYTES = 24_000_000

#: Before a space that follows anything but white space or a character that some library takes for it.
WORD_BORDER = r"(?= )(?<=[^\s\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff])(?= )"


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """The tokenizer of a vocabulary file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _chunk(rows: pa.Table, number: int, deals: int) -> pa.RecordBatch:
    """One row: the other columns with the number of words, the place of each
    word in the list of distinct words, and that list in ``deals`` parts.

    Frequent words come first in the list, and places are kept byte by byte:
    both make them small when compressed."""
    words = rows.column("_words").combine_chunks()
    coded = words.flatten().dictionary_encode()
    sizes = pc.fill_null(pc.list_value_length(words), 0)
    others = rows.drop_columns(["_words"]).append_column("_size", sizes).combine_chunks()
    del words, rows
    codes, n = coded.indices.to_numpy(), len(coded.dictionary)
    by_count = np.argsort(-np.bincount(codes, minlength=n), kind="stable")
    rank = np.empty(n, dtype="<i4")
    rank[by_count] = np.arange(n)
    bytes_of = rank[codes].view(np.uint8).reshape(-1, 4)
    distinct = coded.dictionary.take(pa.array(by_count))
    deal = hashes(distinct.to_pylist()) % np.uint64(deals)
    order = np.argsort(deal, kind="stable")
    ends = np.searchsorted(deal[order], np.arange(deals + 1, dtype=np.uint64))
    parts = [
        packed(pa.record_batch({"step": np.diff(order[a:b], prepend=0).astype(np.int32), "word": distinct.take(pa.array(order[a:b]))}))
        for a, b in zip(ends, ends[1:])
    ]
    return pa.record_batch(
        {
            # Names the content too, so that a chunk never meets the words of another one.
            "chunk": pa.array([f"{number}-{crc32(rank[codes])}-{n}"]),
            "texts": pa.array([packed(others.to_batches()[0])], pa.binary()),
            "places": pa.array([packed(pa.record_batch({f"byte{i}": bytes_of[:, i].copy() for i in range(4)}))], pa.binary()),
            "words": pa.array([parts], pa.list_(pa.binary())),
        }
    )


def _chunks(batches: Iterable[pa.RecordBatch], deals: int) -> Iterator[pa.RecordBatch]:
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in chain(sliced(batches, 200), [None]):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
        if size >= CHUNK_BYTES or (batch is None and held):
            rows = pa.Table.from_batches(held)
            held, size = [], 0
            made = _chunk(rows, number, deals)
            del rows
            # Idle workers stay alive: what they don't need goes back to the machine.
            pa.default_memory_pool().release_unused()
            yield made
            number += 1


def _encoder(path: str):
    """Encodes the words of each row. Rows come deal by deal, and the words of
    one deal are remembered until the next."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, now = tokenizer(path).encode_batch_fast, {}, None
        for row in sliced(batches, 1):
            if row.column("deal")[0] != now:
                known, now = {}, row.column("deal")[0]
            part = unpacked(row.column("part")[0])
            words = part.column("word").to_pylist()
            new = [w for w in words if w not in known]
            known.update((w, np.array(e.ids, dtype="<i4").tobytes()) for w, e in zip(new, encode(new, add_special_tokens=False)))
            ids = [known[w] for w in words]
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            done = packed(pa.record_batch({"step": part.column("step"), "ids": lists}))
            yield pa.record_batch({"chunk": row.column("chunk"), "part": pa.array([done], pa.binary())})

    return run


def _placed(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Puts the ids of a chunk's words in their places, some hundred texts at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            if not batch.column("parts")[row].is_valid:
                raise RuntimeError("the texts came in another order when they were read again: store them first")
            texts, places = (unpacked(batch.column(c)[row]) for c in ("texts", "places"))
            parts = [unpacked(p) for p in batch.column("parts")[row]]
            order = np.argsort(np.concatenate([np.cumsum(p.column("step").to_numpy()) for p in parts]))
            by_place = pa.concat_arrays([p.column("ids") for p in parts]).take(pa.array(order))
            places = np.stack([c.to_numpy() for c in places.columns], axis=1).view("<i4")[:, 0]
            at = 0
            for part in sliced([texts], 200):
                words = np.concatenate([[0], np.cumsum(part.column("_size").to_numpy())])
                found = by_place.take(pa.array(places[at : at + words[-1]]))
                at += words[-1]
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])[words]
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found.flatten())
                yield part.drop_columns(["_size"]).append_column(column, ids)
            del texts, parts, by_place, places
            pa.default_memory_pool().release_unused()


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", column: str = "ids") -> DataFrame:
    """The rows of ``docs`` with the token ids of ``text`` in ``column``, in
    place of the text; ``vocabulary`` is a tokenizer's file.

    Ids are the tokenizer's own without added special tokens; the name of a
    special token inside a text becomes that token. Null and empty texts have no
    ids. Repeated rows and null values in other columns pass through; a column
    with the name ``column`` is replaced. An empty table gives no rows.

    ``docs`` is read twice and must give the same rows in the same order, as a
    stored table does; otherwise the job fails."""
    spark = docs.sparkSession
    others = [f for f in docs.schema if f.name not in (text, column)]
    deals = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Other columns go by number, so that no name clashes with those of a chunk.
    named = docs.select(
        *(F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(others)), F.split(text, WORD_BORDER, -1).alias("_words")
    )
    layout = "chunk string, texts binary, places binary, words array<binary>"
    # Split anew for the words and for the places: storing the chunks would take as much room as the texts.
    chunks = named.mapInArrow(lambda batches: _chunks(batches, deals), layout)
    words = chunks.select("chunk", F.posexplode("words").alias("deal", "part")).repartition(deals, "deal")
    ids = words.sortWithinPartitions("deal").mapInArrow(_encoder(vocabulary), "chunk string, part binary")
    # As many parts as the words were dealt into, so a chunk's list stays within the chunk's size.
    back = ids.groupBy("chunk").agg(F.collect_list("part").alias("parts"))
    schema = StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(others)] + [StructField("_ids", ArrayType(IntegerType()))])
    placed = chunks.drop("words").join(back, "chunk", "left").mapInArrow(lambda batches: _placed(batches, "_ids"), schema)
    return placed.toDF(*(f.name for f in others), column)


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others, in order, those from 256 on."""
    plain = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if plain[b] else chr(256 + b - sum(plain[:b])) for b in range(256)]


@lru_cache(maxsize=4)
def pieces(path: str) -> pa.Array:
    """The bytes of every id."""
    codes = {c: b for b, c in enumerate(byte_characters())}
    found = tokenizer(path)
    added = found.get_added_tokens_decoder()
    made: list[bytes] = [b""] * (1 + max(found.get_vocab().values(), default=-1))
    for piece, i in found.get_vocab().items():
        made[i] = piece.encode() if i in added else bytes(codes[c] for c in piece)
    return pa.array(made, pa.binary())


def decoded(docs: DataFrame, vocabulary: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add the text of the token ``ids`` in ``column``: each id is joined with its
    piece, special tokens included. Bytes that are no UTF-8, as ids cut out of a
    text can leave them, become U+FFFD. Null and empty ids give an empty text."""

    others = [f for f in docs.schema if f.name != column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            lists = batch.column(ids)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            found = pieces(vocabulary).take(lists.flatten())
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found), b"")
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), texts], names=[*(f.name for f in others), column])

    return docs.mapInArrow(run, StructType([*others, StructField(column, StringType())]))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def codec_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number and a digest of its token ids, and a digest
    of the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    done = decoded(encoded(docs, default_vocabulary()), default_vocabulary())
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
