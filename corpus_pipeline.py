"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept, with their columns, and ``run`` stores the result of each before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_quality, near_duplicates, packing, repeated_passages
from tidemark.llm.common import free_name, stored, table


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = table(spark, root, "labels").where(~line_quality.held_out())
    scored = line_quality.with_quality(docs, line_quality.fit_on_sample(docs, labels))
    return scored.where(F.col("quality_score") >= line_quality.ACCEPT).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows.

    Documents without an id are compared too, under a number made from their text."""
    own = F.coalesce("doc_id", F.expr("shiftrightunsigned(xxhash64(text), 2) | shiftleft(1L, 62)"))
    number = free_name(docs, "_id")
    docs = docs.withColumn(number, own)
    kept = near_duplicates.near_duplicates(docs, id=number).where("kept").select(number).distinct()
    return docs.join(kept, number, "left_semi").dropDuplicates([number, "text"]).drop(number)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that several documents share; leave out what has no text then."""
    done = repeated_passages.without_repeats(docs).where("n_removed = 0 OR trim(text) <> ''")
    return _measured(done.select(*docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items; leave out documents that mostly consist of them."""
    return _measured(decontamination.decontaminated(docs, table(spark, root, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of equal length."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
