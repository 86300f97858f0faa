"""Work late changes into the history they belong to.

A change is late if it is older than the start of its key's current version: the
feed moved on before it came. It holds from its own time until whatever the
history knows next, and the version that stood at its time ends there. The
current table stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import micros_since_epoch
from tidemark.model import Versioned, ts_lit
from tidemark.operators.feed import FeedSpec
from tidemark.operators.sequence import with_next, with_running_max_before


@dataclass(frozen=True)
class LateResult:
    """``history`` has every row of the new history with its ``kind``: added,
    shortened or kept; ``removed`` the rows that late changes replace whole."""

    history: DataFrame
    removed: DataFrame


def apply_late(t: Versioned, late: DataFrame, spec: FeedSpec = FeedSpec()) -> LateResult:
    """The history of ``t`` with the committed changes ``late`` in it.

    Of several changes of one key at one time the last by number counts. A
    deletion ends the version before it and adds none. Exact repeated history
    rows become one; rows with an empty or reversed period stay and end nothing."""
    (key,) = t.spec.keys
    vf, vt = F.col(t.spec.valid_from), F.col(t.spec.valid_to)
    columns, payload = t.current.columns, t.spec.payload(t.current)
    row = F.struct(spec.seq, spec.op, *payload)
    late = late.groupBy(key, F.col(spec.ts).alias("_at")).agg(F.max_by(row, spec.seq).alias("_change"))
    history = t.history_rows().dropDuplicates()
    touched = history.join(late.select(key).distinct(), key, "left_semi")

    # A late change holds until the next time at which the key's history knows anything.
    ends = touched.where(vf < vt).select(key, F.explode(F.array(vf, vt)).alias("_at"))
    ends = ends.unionByName(t.current.join(late.select(key).distinct(), key, "left_semi").select(key, vf.alias("_at")))
    times = late.unionByName(ends.withColumn("_change", F.lit(None).cast(late.schema["_change"].dataType)))
    times = times.groupBy(key, "_at").agg(F.max("_change").alias("_change"))
    placed = with_next(times, [key], ["_at"], {"_until": "_at"}).where(f"_change.{spec.op} <> 'D'")
    added = placed.select(key, "_change.*", F.col("_at").alias(t.spec.valid_from), F.col("_until").alias(t.spec.valid_to))

    # Backwards in time, the last late change passed is the first one at or after a version's start.
    back = (-micros_since_epoch("_at")).alias("_down")
    changes = late.select(key, back, F.lit(0).alias("_turn"), back.alias("_change_down"))
    rows = touched.select(key, vf.alias("_at"), F.struct(*columns).alias("_row")).select(key, back, F.lit(1).alias("_turn"), "_row")
    both = changes.unionByName(rows, allowMissingColumns=True)
    met = with_running_max_before(both, [key], ["_down", "_turn"], "_change_down", "_first").where("_turn = 1")
    first = F.timestamp_add("MICROSECOND", -F.col("_first"), ts_lit("1970-01-01"))
    met = met.select("_row.*", first.alias("_first"))
    cut = F.coalesce(F.col("_first") < vt, F.lit(False))
    replaced = cut & (F.col("_first") == vf)
    kind = F.when(cut, "shortened").otherwise("kept").alias("kind")
    end = F.when(cut, F.col("_first")).otherwise(vt).alias(t.spec.valid_to)
    stayed = met.where(~replaced).select(kind, *[end if c == t.spec.valid_to else c for c in columns])
    others = history.join(late.select(key).distinct(), key, "left_anti").select(F.lit("kept").alias("kind"), *columns)
    result = added.select(F.lit("added").alias("kind"), *columns).unionByName(stayed).unionByName(others)
    return LateResult(result, met.where(replaced).select(*columns))
