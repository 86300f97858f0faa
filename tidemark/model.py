"""Core data model: the open-end constant, table specs and the versioned pair.

A system-versioned table is two DataFrames that share one schema:

* ``current`` holds the live version of every key, open until ``END``;
* ``history`` holds closed versions, each valid over the half-open period
  ``[valid_from, valid_to)``.

Every operator in this library is a function from DataFrames to DataFrames,
so a ``Versioned`` value is immutable: writes return a new pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest microsecond timestamp: the end of a version that is still open.
END_TEXT = "9999-12-31 23:59:59.999999"
END = datetime(9999, 12, 31, 23, 59, 59, 999999)

# Partition column of stored history: the month of valid_to as YYYY-MM.
MONTH = "valid_to_month"


def end_col() -> Column:
    """``END`` as a zone-free timestamp literal (folded by the optimizer)."""
    return F.lit(END_TEXT).cast("timestamp_ntz")


def ts_lit(text: str) -> Column:
    """A zone-free timestamp literal from ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` text."""
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class Spec:
    """What makes a DataFrame a versioned table.

    ``keys`` identify a row; ``valid_from``/``valid_to`` name the period;
    ``computed`` maps derived column names to the expression that derives them,
    so they are recomputed on every write instead of being assigned.
    """

    keys: tuple[str, ...]
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    computed: dict[str, Column] = field(default_factory=dict)

    @property
    def period(self) -> tuple[str, str]:
        return (self.valid_from, self.valid_to)

    def payload(self, df: DataFrame) -> list[str]:
        """Columns that are neither key nor period."""
        skip = set(self.keys) | set(self.period)
        return [c for c in df.columns if c not in skip]

    def assignable(self, df: DataFrame) -> list[str]:
        """Payload columns that a write may set (computed columns excluded)."""
        return [c for c in self.payload(df) if c not in self.computed]


@dataclass(frozen=True)
class Source:
    """Stored history: a folder by month or a plain file. Of its months, those up
    to ``after`` and those from ``before`` on are not part of the table. Files written
    before a change of the table's schema keep theirs, as JSON in ``written_as``."""

    path: str
    partitioned: bool
    after: str | None = None
    before: str | None = None
    written_as: str | None = None


@dataclass(frozen=True)
class Versioned:
    """A current table and its history, with the spec that binds them.

    ``clean`` records that the history was deduplicated and period-checked when
    it was stored, so readers may skip the deduplicating shuffle.
    """

    current: DataFrame
    history: DataFrame
    spec: Spec
    clean: bool = False
    # Where the rows are stored, when the pair was loaded from storage.
    current_path: str | None = None
    current_written_as: str | None = None
    history_sources: tuple[Source, ...] = ()
    # False keeps all history: a restored table must not expire what it just got back.
    retention: bool = True
    # Folders that list the feed changes already in the stored table.
    applied_paths: tuple[str, ...] = ()

    def with_tables(self, current: DataFrame | None = None, history: DataFrame | None = None) -> Versioned:
        return replace(
            self,
            current=self.current if current is None else current,
            history=self.history if history is None else history,
        )

    def stacked(self, source_col: str | None = None) -> DataFrame:
        """Current and history rows stacked as a bag, optionally tagged."""
        cur, hist = self.current, self.history_rows()
        if source_col:
            cur = cur.select(F.lit("current").alias(source_col), *cur.columns)
            hist = hist.select(F.lit("history").alias(source_col), *hist.columns)
        return cur.unionByName(hist)

    def history_rows(self, end_lo: Column | None = None, end_hi: Column | None = None) -> DataFrame:
        """History without its storage columns. A stored history is
        partitioned by month of ``valid_to``; bounds on ``valid_to`` become
        month predicates so whole partitions are skipped."""
        hist = self.history
        if MONTH in hist.columns:
            if end_lo is not None:
                hist = hist.where(F.col(MONTH) >= F.date_format(end_lo, "yyyy-MM"))
            if end_hi is not None:
                hist = hist.where(F.col(MONTH) <= F.date_format(end_hi, "yyyy-MM"))
            hist = hist.drop(MONTH)
        return hist

    def versions(self, end_lo: Column | None = None, end_hi: Column | None = None) -> DataFrame:
        """Every version once: exact repeated rows collapse and empty or
        reversed periods are ignored.

        Period filters applied on top of this are pushed below the
        deduplication by the optimizer, so only qualifying rows are shuffled;
        ``end_lo``/``end_hi`` (bounds the caller's filter implies on
        ``valid_to``) also prune stored history months.
        """
        vf, vt = F.col(self.spec.valid_from), F.col(self.spec.valid_to)
        stacked = self.current.unionByName(self.history_rows(end_lo, end_hi)).where(vf < vt)
        return stacked if self.clean else stacked.dropDuplicates()
