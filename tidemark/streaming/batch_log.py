"""Exactly-once outputs for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. Each attempt writes its outputs to a new
folder ``<root>/batches/<id>-<attempt>/<name>`` and then a one-line marker
``<root>/_committed/<id>``; the marker write fails if the batch was already
committed, and readers only read folders that a marker names. Nothing is
overwritten or deleted, and a batch counts exactly once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import store


class BatchLog:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int, step: int = 0) -> str:
        return f"{self.root}/_committed/{batch_id:012d}" + (f"-{step:06d}" if step else "")

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return store.read_json_line(spark, self._marker(batch_id)) is not None

    def new_attempt(self, batch_id: int) -> str:
        """A new folder for one attempt at a batch."""
        return f"{self.root}/batches/{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def commit(
        self,
        spark: SparkSession,
        batch_id: int,
        outputs: dict[str, DataFrame],
        attempt: str | None = None,
        meta: dict | None = None,
        step: int = 0,
    ) -> dict:
        """Write every output of one batch (into ``attempt``, which may already
        hold outputs the caller wrote itself), then its marker with ``meta``.
        Work done between two batches counts as a further ``step`` of the first.
        Returns the marker's record."""
        attempt = attempt or self.new_attempt(batch_id)
        for name, df in outputs.items():
            store.write(df, f"{attempt}/{name}")
        record = {"batch": batch_id, "step": step, "path": attempt, "meta": meta or {}}
        store.write_json_line(spark, self._marker(batch_id, step), record)
        return record

    def _records(self, spark: SparkSession) -> list[dict]:
        """The markers' records in order (one small row per batch)."""
        found = [json.loads(line) for line in store.text_lines(spark, f"{self.root}/_committed/*")]
        return sorted(found, key=lambda r: (r["batch"], r["step"]))

    def latest(self, spark: SparkSession) -> dict | None:
        """The record of the last committed batch, or None before the first."""
        return next(reversed(self._records(spark)), None)

    def batches(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Committed ``(batch id, folder)`` pairs in batch order."""
        return [(r["batch"], r["path"]) for r in self._records(spark)]

    def read_all(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """One output of every committed batch, with its ``batch_id``, read in
        a single scan whatever the number of batches (the id comes from each
        file's folder)."""
        done = self.batches(spark)
        if not done:
            return spark.createDataFrame([], f"{schema}, batch_id long")
        rows = spark.read.schema(schema).parquet(*[f"{path}/{name}" for _, path in done])
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batches/(\d+)-[0-9a-f]+/", 1)
        return rows.select("*", batch.cast("long").alias("batch_id"))
