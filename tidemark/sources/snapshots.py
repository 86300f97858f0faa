"""A ladder of stored snapshots, for reading a long history far back.

Stored history lies in months of its versions' ends, so a plain read as of an
instant goes through every later month. A rung of the ladder keeps the versions
that were live when a month began and have ended since. A read then takes one
rung after its instant and only the months between the two.

Rungs are set where the versions that ended since the last one outnumber those
that the new one holds. All rungs together are therefore no larger than the
history, however long it is.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import month_text
from tidemark.model import MONTH, Source, Versioned, ts_lit
from tidemark.operators import travel
from tidemark.sources import store


def _per_month(rows: DataFrame, month: Column) -> dict[str, int]:
    """How many rows each month has: one entry a month, however many rows there are."""
    return {r["m"]: r["count"] for r in rows.groupBy(month.alias("m")).count().collect() if r["m"] is not None}


def rung_months(started: dict[str, int], ended: dict[str, int]) -> list[str]:
    """The months at whose beginning a rung is set, the latest first."""
    rungs, live, since = [], 0, 0
    for month in sorted({*started, *ended}, reverse=True):
        live += ended.get(month, 0) - started.get(month, 0)
        since += ended.get(month, 0)
        if since > live > 0:
            rungs.append(month)
            since = 0
    return rungs


def store_ladder(t: Versioned, path: str) -> None:
    """Write the ladder of a stored table to a new folder, its description last.

    It stays right when versions are added to the table. After a change of the
    stored history itself (retention, a new schema) it is refused, and a new one
    must be written."""
    if not t.history_sources:
        raise ValueError("only a stored table can have a ladder")
    spark, (start, end) = t.current.sparkSession, t.spec.period
    rows = t.history.where(F.col(start) < F.col(end))
    ended = _per_month(rows, F.col(MONTH))
    months = rung_months(_per_month(rows, month_text(start)), ended)
    begins = F.array(*[ts_lit(f"{m}-01") for m in months]).cast("array<timestamp_ntz>")
    held = F.filter(begins, lambda at: (F.col(start) < at) & (F.col(end) >= at))
    versions = rows.drop(MONTH) if t.clean else rows.drop(MONTH).dropDuplicates()
    rungs = versions.select("*", F.explode(held).alias("_rung")).withColumn("_rung", month_text("_rung"))
    store.write(rungs, f"{path}/rungs", ["_rung"])
    sizes = _per_month(spark.read.schema(rungs.schema).parquet(f"{path}/rungs"), F.col("_rung"))
    store.write_json_line(
        spark, f"{path}/_ladder", {"sources": [asdict(s) for s in t.history_sources], "ended": ended, "rungs": sizes}
    )


def as_of(t: Versioned, ladder: str, x: str | datetime, with_period: bool = True) -> DataFrame:
    """The table at ``x``, like ``travel.as_of``, from whichever of the rungs and the
    plain history has the fewest rows to read."""
    spark = t.current.sparkSession
    found = store.read_json_line(spark, f"{ladder}/_ladder")
    if found is None:
        raise FileNotFoundError(f"no ladder under {ladder}")
    known = [Source(**s) for s in found["sources"]]
    if not set(known) <= set(t.history_sources):
        raise ValueError(f"the history changed since the ladder under {ladder} was written")
    month = str(x)[:7]

    def rows_until(rung: str | None) -> int:
        return sum(n for m, n in found["ended"].items() if month <= m and (rung is None or m < rung))

    costs = {rung: n + rows_until(rung) for rung, n in found["rungs"].items() if rung > month}
    best = min(costs, key=costs.get, default=None)
    if best is None or costs[best] >= rows_until(None):
        return travel.as_of(t, x, with_period)
    rung = spark.read.schema(t.current.schema).parquet(f"{ladder}/rungs/_rung={best}").withColumn(MONTH, F.lit(best))
    history = store.read_history(spark, known, t.current.schema, t.spec).where(F.col(MONTH) < best).unionByName(rung)
    if added := [s for s in t.history_sources if s not in known]:
        history = history.unionByName(store.read_history(spark, added, t.current.schema, t.spec))
    return travel.as_of(replace(t, history=history), x, with_period)
