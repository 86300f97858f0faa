"""Stored versioned tables and written outputs.

Layout of a stored versioned table at ``<dir>``::

    <dir>/current/                     the live versions
    <dir>/history/valid_to_month=YYYY-MM/   closed versions by month of end
    <dir>/_description/                one JSON line, written last

The description names the spec and the folders to read; a table without one
is incomplete and is not read. Every write goes to a new folder and fails if
the folder exists, so nothing is overwritten: a changed table is a new folder,
whose description may name files of the old one. Retention and archival move
whole months from one description to another and rewrite only the month in which
the cutoff lies. A change of schema writes no rows: files keep the schema they were
written in, and readers map it to the table's.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.scalars import month_text
from tidemark.model import MONTH, Source, Spec, Versioned


def write(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "zstd") -> str:
    """Write ``df`` as Parquet to a new folder; refuses an existing one.

    A partitioned write is rebalanced on the partition columns first:
    adaptive execution then packs small partitions together and splits large
    ones, so each partition value gets few files and no task holds a whole
    large partition."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a result once under a new ``path`` and read it back, so later
    steps see the same rows even if the sources change, and lineage is cut."""
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_line(spark: SparkSession, path: str, record: dict) -> str:
    """A one-line JSON file in a new folder (descriptions, markers)."""
    line = json.dumps(record, sort_keys=True, default=str)
    spark.range(1, numPartitions=1).select(F.lit(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def text_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of small text files; none if ``path`` does not exist. Any other
    error is raised: a failing store must not look like an empty one."""
    try:
        return [row[0] for row in spark.read.text(path).collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_json_line(spark: SparkSession, path: str) -> dict | None:
    lines = text_lines(spark, path)
    return json.loads(lines[0]) if lines else None


def refuse_plain_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds a stored versioned table: such a table is
    changed only through versioned operations, never truncated or overwritten."""
    if read_json_line(spark, f"{path}/_description") is not None:
        raise PermissionError(f"{path} holds a versioned table; use a versioned operation")


def save_versioned(
    t: Versioned,
    path: str,
    clean: bool | None = None,
    history_sources: list[Source | str] | tuple[Source | str, ...] = (),
) -> Versioned:
    """Persist the pair under a new ``path`` and return it reloaded.

    ``t.history`` is written partitioned by the month of ``valid_to`` so
    period reads prune whole months. ``history_sources`` are earlier history
    folders or files that stay where they are and are listed in the
    description, so appending closed versions writes only the new rows.
    ``clean`` marks a history already deduplicated and period checked
    (readers may then skip deduplication). The description is written last:
    until it exists the table is not readable."""
    refuse_plain_overwrite(t.current.sparkSession, path)
    write(t.current, f"{path}/current")
    t = replace(t, current_path=f"{path}/current", current_written_as=None, clean=t.clean if clean is None else clean)
    return _describe(t, path, [*history_sources, _write_history(t.history, t.spec, f"{path}/history")])


def _write_history(history: DataFrame, spec: Spec, path: str) -> Source:
    rows = history.drop(MONTH) if MONTH in history.columns else history
    return Source(write(rows.withColumn(MONTH, month_text(spec.valid_to)), path, [MONTH]), True)


def _describe(t: Versioned, path: str, sources: list[Source | str]) -> Versioned:
    """Write the description of a table whose files are all in place."""
    spark, spec = t.current.sparkSession, t.spec
    sources = [Source(s, s.endswith("/history")) if isinstance(s, str) else s for s in sources]
    write_json_line(
        spark,
        f"{path}/_description",
        {
            "kind": "versioned",
            "keys": list(spec.keys),
            "valid_from": spec.valid_from,
            "valid_to": spec.valid_to,
            "schema": t.current.schema.json(),
            "current": t.current_path,
            "current_written_as": t.current_written_as,
            "history": [asdict(s) for s in sources],
            "clean": t.clean,
            "retention": t.retention,
            "applied": list(t.applied_paths),
        },
    )
    return load_versioned(spark, path, spec)


def load_versioned(spark: SparkSession, path: str, spec: Spec | None = None) -> Versioned:
    """Read a stored pair with its declared schema. History keeps a month
    column for pruning (``Versioned.versions`` drops it); history files that
    were not written partitioned derive it from ``valid_to``."""
    desc = read_json_line(spark, f"{path}/_description")
    if desc is None:
        raise FileNotFoundError(f"no versioned table description under {path}")
    schema = StructType.fromJson(json.loads(desc["schema"]))
    spec = spec or Spec(keys=tuple(desc["keys"]), valid_from=desc["valid_from"], valid_to=desc["valid_to"])
    current_written_as = desc.get("current_written_as")
    current = _read(spark, desc["current"], schema, current_written_as)
    sources = tuple(Source(**s) for s in desc["history"])
    history = read_history(spark, sources, schema, spec)
    return Versioned(
        current,
        history,
        spec,
        bool(desc.get("clean")),
        current_path=desc["current"],
        current_written_as=current_written_as,
        history_sources=sources,
        retention=desc.get("retention", True),
        applied_paths=tuple(desc.get("applied", ())),
    )


def read_history(spark: SparkSession, sources: Iterable[Source], schema: StructType, spec: Spec) -> DataFrame:
    """The rows of some stored history with their month."""
    parts = []
    for source in sources:
        if source.partitioned:
            part = _read(spark, source.path, schema, source.written_as, [StructField(MONTH, StringType())])
        else:
            part = _read(spark, source.path, schema, source.written_as)
            part = part.withColumn(MONTH, month_text(spec.valid_to))
        if source.after is not None:  # rows without an end have no month: they never expire
            part = part.where(F.col(MONTH).isNull() | (F.col(MONTH) > source.after))
        if source.before is not None:
            part = part.where(F.col(MONTH) < source.before)
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def _read(
    spark: SparkSession, path: str, schema: StructType, written_as: str | None, partitions: list[StructField] = []
) -> DataFrame:
    """Files in the table's schema, whatever schema they were written in."""
    files = StructType.fromJson(json.loads(written_as)) if written_as else schema
    rows = spark.read.schema(StructType([*files.fields, *partitions])).parquet(path)
    if not written_as:
        return rows
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in [*schema.fields, *partitions]])


def misfits(t: Versioned, retype: dict[str, str]) -> DataFrame:
    """Values that new column types can't hold: they don't come back unchanged when
    cast to the new type and back. One row per version and column."""
    rows = t.stacked("source")

    def misfit(column: str, dtype: str) -> Column:
        back = F.col(column).try_cast(dtype).try_cast(t.current.schema[column].dataType)
        value = F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"))
        return F.when(~F.col(column).eqNullSafe(back), value)

    found = F.filter(F.array(*[misfit(c, d) for c, d in retype.items()]), lambda m: m.isNotNull())
    return rows.select("source", *t.spec.keys, *t.spec.period, F.explode(found).alias("_m")).select("*", "_m.*").drop("_m")


def change_schema(t: Versioned, path: str, retype: dict[str, str] | None = None, drop: tuple[str, ...] = ()) -> Versioned:
    """A stored table with retyped and dropped columns, as a new table at ``path``
    that shares all files with ``t``. Only a description is written.

    Values that don't fit are looked for first. If there are any, they are written
    to ``path``/misfits and the change is refused."""
    spark, retype = t.current.sparkSession, retype or {}
    refuse_plain_overwrite(spark, path)
    if t.current_path is None:
        raise ValueError("only a stored table can change its schema without writing rows")
    allowed = t.spec.assignable(t.current)
    if wrong := [c for c in (*retype, *drop) if c not in allowed]:
        raise ValueError(f"cannot change {', '.join(wrong)}: not a plain column of the table")
    if retype and not materialize(misfits(t, retype), f"{path}/misfits").isEmpty():
        raise ValueError(f"some values do not fit the new types: see {path}/misfits")
    before = t.current.schema.json()
    changed = t.current.withColumns({c: F.col(c).cast(d) for c, d in retype.items()}).drop(*drop)
    sources = [replace(s, written_as=s.written_as or before) for s in t.history_sources]
    return _describe(replace(t, current=changed, current_written_as=t.current_written_as or before), path, sources)


def _month_of(spark: SparkSession, cutoff: Column) -> str:
    return spark.range(1).select(month_text(cutoff)).first()[0]


def expire(t: Versioned, cutoff: Column, path: str) -> Versioned:
    """A stored table without the history that ended before ``cutoff``, as a new
    table at ``path``. Only the cutoff's month is written anew; later months and
    the current rows stay in their files. A table whose retention is off keeps all."""
    if not t.retention:
        return t
    spark = t.current.sparkSession
    refuse_plain_overwrite(spark, path)
    month = _month_of(spark, cutoff)
    rest = t.history.where((F.col(MONTH) == month) & (F.col(t.spec.valid_to) >= cutoff))
    later = [replace(s, after=max(month, s.after or "")) for s in t.history_sources if s.before is None or s.before > month]
    return _describe(t, path, [*later, _write_history(rest, t.spec, f"{path}/history")])


def archive(t: Versioned, cutoff: Column, path: str) -> Versioned:
    """The history of a stored table that ended before ``cutoff``, as a table of
    its own at ``path`` without current rows. It shares the files of whole months
    with ``t``; rows of the cutoff's month are written anew."""
    spark = t.current.sparkSession
    refuse_plain_overwrite(spark, path)
    month = _month_of(spark, cutoff)
    part = t.history.where((F.col(MONTH) == month) & (F.col(t.spec.valid_to) < cutoff))
    earlier = [replace(s, before=min(month, s.before or month)) for s in t.history_sources if s.after is None or s.after < month]
    own = replace(t, current_path=write(t.current.limit(0), f"{path}/current"), current_written_as=None)
    return _describe(own, path, [*earlier, _write_history(part, t.spec, f"{path}/history")])


def compact(t: Versioned, path: str) -> Versioned:
    """A stored table whose many small history folders are merged into one, as a new
    table at ``path``. Reads give the same rows.

    Going back from the newest folder, each that holds no more rows than all after
    it together is merged with them. Large folders stay where they are, so a row is
    written again only when its folder at least doubles."""
    spark, sources = t.current.sparkSession, t.history_sources
    refuse_plain_overwrite(spark, path)
    folders = [read_history(spark, [s], t.current.schema, t.spec).select(F.lit(i).alias("i")) for i, s in enumerate(sources)]
    rows = dict(reduce(DataFrame.union, folders).groupBy("i").count().collect())
    start, newer = len(sources) - 1, rows.get(len(sources) - 1, 0)
    while start > 0 and rows.get(start - 1, 0) <= newer:
        start -= 1
        newer += rows.get(start, 0)
    if start == len(sources) - 1:
        return _describe(t, path, list(sources))
    merged = read_history(spark, sources[start:], t.current.schema, t.spec)
    return _describe(t, path, [*sources[:start], _write_history(merged, t.spec, f"{path}/history")])
