"""Helpers shared by the corpus operators: reading tables, storing
intermediate results where every executor finds them, and per-text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tidemark.session import job_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later steps then start from files that outlive any executor, and see the
    same rows however often they are recomputed."""
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a worker unpacks at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def annotate(
    df: DataFrame,
    inputs: list[str],
    column: str,
    kind: DataType,
    function: Callable[..., pa.Array],
) -> DataFrame:
    """Add ``column``, computed by ``function`` from lists of the values of
    ``inputs``, some hundred rows at a time. All other columns pass through
    untouched; one that already has the name ``column`` is replaced."""
    others = [f.name for f in df.schema if f.name != column]
    schema = StructType([df.schema[n] for n in others] + [StructField(column, kind)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            made = function(*(batch.column(n).to_pylist() for n in inputs))
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in others] + [made], names=[*others, column])

    return df.mapInArrow(run, schema)


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as one compressed value, which a row can carry."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.RecordBatch:
    """The batch in a value made by ``packed``."""
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8; with A-Z
    in lower case if asked for."""
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each token, the same in every process."""
    values = np.empty(len(tokens), dtype=object)
    values[:] = tokens
    return pd.util.hash_array(values, categorize=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
