"""Pack tokenized documents into fixed windows by concatenating and cutting.

The documents are laid end to end in one long row of tokens, which is cut every
``window`` tokens. Only the last window can be short, so padding is at most one
window however large the corpus is. Two passes find each document's place:

1. every partition tokenizes its documents, numbers their tokens from 0 and is
   stored; its total is one row;
2. a running sum of the totals gives each partition, and so each document, its
   offset in the whole row. Documents that cross a cut become several pieces.

No document moves between tasks and no task sees more than its own partition.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tidemark.llm.bpe_codec import byte_characters
from tidemark.llm.common import sliced, stored, table

WINDOW = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers before it forgets the later half.
REMEMBERED = 300_000
MARKS = ".,;:!?$%&*#|"
#: Letters that are one character in every normal form and in lower case.
letters = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
BYTES = dict(enumerate(byte_characters()))

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Most words of a corpus occur again and again. Where the tokenizer treats
    white space as nothing but a border between words, a text's ids are those
    of its words in turn, and each word is encoded once per worker."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = self._ids
        self.by_word = ids("a b") == ids("a") + ids("b") == ids(" a\n b ") and not ids(" ")
        self.by_mark = ids("été.,") == ids("été") + ids(".,") and ids("a!!") == ids("a") + ids("!!")
        # Plain letters need none of the tokenizer's clean-up, only lower case.
        self.by_letters = all(ids(w) == self._plain(w) for w in ("a", "The", "quickLY", "XQZ", "Éàñÿßçunbelievable", "ÞØÄö"))
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower().encode().decode("latin-1").translate(BYTES))]

    def _learn(self, new: list[str]) -> None:
        plain = [w for w in new if self.by_letters and letters(w)]
        self.known.update((w, np.array(self._plain(w), dtype="<u4").tobytes()) for w in plain)
        others = [w for w in new if w not in self.known]
        for w, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return np.array(self._ids(text), dtype="<u4").tobytes()
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join([self.known[w] for w in parts])
        except KeyError:
            if len(self.known) > REMEMBERED:  # frequent words were met first: they stay
                self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        known = self.known
        new = {w for w in parts if w not in known}
        # Letters with marks after them: the same letters come with other marks too.
        ends = {w: (stem, w[len(stem) :]) for w in new if self.by_mark and (stem := w.rstrip(MARKS)) != w and stem.isalpha()}
        pieces = {p for pair in ends.values() for p in pair} | (new - ends.keys())
        self._learn([p for p in pieces if p not in known])
        known.update({w: known[stem] + known[marks] for w, (stem, marks) in ends.items()})
        return b"".join([known[w] for w in parts])


def encoder(path: str) -> Encoder:
    """This worker's encoder for ``path``, kept between tasks."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``ids`` with ``end_id`` after them, its partition
    ``part`` and the number of tokens ``before`` it in that partition. A null
    text is empty: it has only the end."""
    schema = StructType(
        [docs.schema[id], StructField("part", IntegerType()), StructField("before", LongType()), StructField("ids", BinaryType())]
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
        for batch in sliced(batches):
            ids = [encode(t or "") + end for t in batch.column(1).to_pylist()]
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(starts), pa.array(ids, pa.binary())],
                names=schema.names,
            )

    return docs.select(id, text).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the concatenated documents into windows of ``window`` tokens.

    Returns a row per piece of a document: the document's id, ``start`` (its
    tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Null and empty texts give one piece that holds only the end token. Repeated
    rows and rows with a null id are packed like any other. Other columns of
    ``docs`` are ignored. An empty table gives no pieces."""
    tokens = stored(tokenized(docs, tokenizer, end_id, id, text), "packing")
    size = (F.length("ids") / 4).cast("long")
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + size).alias("total"))
    # One row per partition of the scan, so the running sum and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").select(
        id, "ids", size.alias("doc_tokens"), (F.col("part_offset") + F.col("before")).alias("at")
    )
    pieces = placed.select(
        "*", F.explode(F.expr(f"sequence(at div {window}, (at + doc_tokens - 1) div {window})")).alias("sequence_id")
    )
    start = F.greatest(F.lit(0), F.col("sequence_id") * window - F.col("at"))
    stop = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * window - F.col("at"))
    return pieces.select("*", start.alias("start"), (stop - start).alias("length")).select(
        id,
        "start",
        "length",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        F.expr(f"at + start - {window} * sequence_id").alias("offset"),
    )


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences,
    and the CRC-32 of its token ids."""
    pieces = pack(table(spark, root, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
