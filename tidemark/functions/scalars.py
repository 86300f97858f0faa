"""Scalar helpers: time shifts, the write clock, identifiers, text folding and
an order-independent table checksum. All are built-in Spark expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.model import ts_lit


def shift(ts: Column | str, unit: str, amount: int) -> Column:
    """Calendar-exact shift of a zone-free timestamp; month ends clamp."""
    return F.timestamp_add(unit, F.lit(amount), F.col(ts) if isinstance(ts, str) else ts)


def utc_now() -> Column:
    """The current UTC wall time, taken once on the driver and used as a
    literal so that every row of one write shares the same value."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return ts_lit(now.isoformat(sep=" "))


def month_text(ts: Column | str) -> Column:
    """Year and month of a timestamp as ``YYYY-MM``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def new_id() -> Column:
    """A random version-4 identifier, 36 characters. Non-deterministic, so a
    result that uses it twice must be written or checkpointed first."""
    return F.expr("uuid()")


def fold(text: Column | str) -> Column:
    """Text compared without surrounding blanks and without case."""
    return F.lower(F.trim(F.col(text) if isinstance(text, str) else text))


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 for a zone-free timestamp, with no
    time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01"), F.col(ts) if isinstance(ts, str) else ts)


def to_period_time(text: Column | str, precision: int = 6) -> Column:
    """Text to a zone-free timestamp kept at ``precision`` fractional digits
    (0 to 6); extra digits are cut, not rounded."""
    if not 0 <= precision <= 6:
        raise ValueError("precision must be between 0 and 6")
    ts = (F.col(text) if isinstance(text, str) else text).cast("timestamp_ntz")
    if precision == 6:
        return ts
    step = 10 ** (6 - precision)
    micros = micros_since_epoch(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(step)), ts)


def row_hash(cols: list[str]) -> Column:
    """A 64-bit hash of a row that also tells ``(null, 'a')`` from
    ``('a', null)``: each column contributes its value and a null flag."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def fingerprint(cols: list[str]) -> Column:
    """A 96-bit identity of a row's values (two independent hashes, null
    aware), to compare or deduplicate wide rows without moving them."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def checksum(cols: list[str]) -> Column:
    """Order-independent checksum aggregate of a bag of rows. Summed as
    ``DECIMAL(38,0)`` so it cannot overflow."""
    return F.sum(row_hash(cols).cast("decimal(38,0)"))
