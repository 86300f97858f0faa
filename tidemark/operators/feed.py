"""Change feeds: deduplication, validation and transaction outcome.

A change feed row is ``(seq, txn_id, key, op, changed_at, after-image...)``.
Redelivered rows are identical copies sharing ``seq``; they collapse to one.
A row is *invalid* when its key is null or its op is not one of the known
operations, *late* when it is older than the start of its key's current
version (system time only advances), and it applies only once its
transaction is known to have committed. Rolled-back rows are dropped and rows
of undecided transactions stay pending for a later run.

Joins against the current table and the transaction outcomes are plain
equi-joins; adaptive execution broadcasts a side when its measured size is
small and splits skewed partitions of a hot key or a bulk transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import end_col
from tidemark.operators.sequence import Slicing, with_next

OPS = ("I", "U", "D")

# Reasons a feed row is not applied.
INVALID_KEY = "null_key"
INVALID_OP = "bad_op"
LATE = "late"
ROLLED_BACK = "rolled_back"
PENDING = "pending"


@dataclass(frozen=True)
class FeedSpec:
    """Column names of a change feed."""

    key: str = "employee_id"
    seq: str = "change_seq"
    txn: str = "txn_id"
    op: str = "op"
    ts: str = "changed_at"


def dedupe(feed: DataFrame, spec: FeedSpec = FeedSpec()) -> DataFrame:
    """One row per ``seq``: redelivered copies collapse."""
    return feed.dropDuplicates([spec.seq])


def is_valid(spec: FeedSpec = FeedSpec()) -> Column:
    return F.col(spec.key).isNotNull() & F.coalesce(F.col(spec.op).isin(*OPS), F.lit(False))


def valid_changes(feed: DataFrame, spec: FeedSpec = FeedSpec()) -> DataFrame:
    """Deduplicated rows with a key and a known op."""
    return dedupe(feed, spec).where(is_valid(spec))


def classify(
    feed: DataFrame,
    current: DataFrame,
    commits: DataFrame,
    spec: FeedSpec = FeedSpec(),
    valid_from: str = "valid_from",
    outcome: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Deduplicate the feed and add a ``reason`` column: null for rows to
    apply, else ``null_key``, ``bad_op``, ``late``, ``rolled_back`` or
    ``pending`` (first that holds, in that order). ``outcome`` names a further
    column for the status of the row's transaction, null while undecided;
    ``until`` one for when the key's next change to apply follows a row to apply,
    ``END`` if none does.

    Reasons and times are found on the few columns that they depend on. Whole rows
    are shuffled once, by their number, to meet them."""
    starts = current.select(F.col(spec.key), F.col(valid_from).alias("_cur_from"))
    outcomes = commits.select(F.col(spec.txn), F.col("status").alias("_status"))
    fault = (
        F.when(F.col(spec.key).isNull(), F.lit(INVALID_KEY))
        .when(~F.coalesce(F.col(spec.op).isin(*OPS), F.lit(False)), F.lit(INVALID_OP))
        .when(F.col(spec.ts) < F.col("_cur_from"), F.lit(LATE))
    )
    undone = F.when(F.col("_status") == "rolled_back", F.lit(ROLLED_BACK)).when(
        F.coalesce(F.col("_status") != "committed", F.lit(True)), F.lit(PENDING)
    )
    reason = F.coalesce("_fault", undone).alias("reason")
    if until:
        # Joined by key last, so that the rows are already dealt for the window.
        judged = feed.join(outcomes, spec.txn, "left").join(starts, spec.key, "left").withColumn("_fault", fault)
        marks = _with_until(judged.select(spec.key, spec.ts, spec.seq, reason, "_status"), feed, until, spec)
    else:
        judged = feed.join(starts, spec.key, "left").select(spec.seq, spec.txn, fault.alias("_fault")).join(outcomes, spec.txn, "left")
        marks = dedupe(judged.select(spec.seq, reason, "_status").where(F.col("reason").isNotNull()), spec)
    # Few rows are copies: dealing them first spares a sort of the whole feed before the shuffle.
    rows = dedupe(feed.repartition(spec.seq), spec).join(marks, spec.seq, "left")
    status = F.when(F.col("reason").isNull(), F.lit("committed")).otherwise(F.col("_status"))
    return rows.select(*feed.columns, "reason", *([status.alias(outcome)] if outcome else []), *([until] if until else []))


def _with_until(judged: DataFrame, feed: DataFrame, until: str, spec: FeedSpec) -> DataFrame:
    """One row per ``seq`` with its reason, its transaction's status and ``until``."""
    # A row not to apply is a group of its own, so it ends no version.
    turn = F.when(F.col("reason").isNull(), F.lit("")).otherwise(F.col(spec.seq).cast("string"))
    slicing = Slicing.from_session(feed).sampling(feed.where(is_valid(spec)).withColumn("_turn", F.lit("")))
    ordered = with_next(judged.withColumn("_turn", turn), [spec.key, "_turn"], [spec.ts, spec.seq], {"_next": spec.ts}, slicing)
    # Copies stand next to each other, and only the last one's next change is another one.
    last = F.max(F.coalesce("_next", end_col())).alias(until)
    return ordered.repartition(spec.seq).groupBy(spec.seq).agg(F.max("reason").alias("reason"), F.max("_status").alias("_status"), last)


def committed(changes: DataFrame, commits: DataFrame, spec: FeedSpec = FeedSpec()) -> DataFrame:
    """Rows of committed transactions only."""
    ok = commits.where(F.col("status") == "committed").select(spec.txn)
    return changes.join(ok, spec.txn, "left_semi")


def not_late(
    changes: DataFrame, current: DataFrame, spec: FeedSpec = FeedSpec(), valid_from: str = "valid_from"
) -> DataFrame:
    """Drop changes older than the start of their key's current version."""
    starts = current.select(F.col(spec.key), F.col(valid_from).alias("_cur_from"))
    return (
        changes.join(starts, spec.key, "left")
        .where(F.col("_cur_from").isNull() | (F.col(spec.ts) >= F.col("_cur_from")))
        .drop("_cur_from")
    )


# Last known state of each key: its row, the number of the change that made it
# (null in the starting table), and whether the key is live.


def starting_states(current: DataFrame) -> DataFrame:
    return current.select("*", F.lit(None).cast("long").alias("_seq"), F.lit(True).alias("_live"))


def states_after(changes: DataFrame, columns: list[str], spec: FeedSpec = FeedSpec()) -> DataFrame:
    """The state that each change leaves its key in. ``columns`` are the table's."""
    stamped = changes.withColumns({"valid_from": F.col(spec.ts), "valid_to": end_col()})
    return stamped.select(*columns, F.col(spec.seq).alias("_seq"), (F.col(spec.op) != "D").alias("_live"))


def newest_states(states: DataFrame, spec: FeedSpec = FeedSpec()) -> DataFrame:
    """The last state of each key by change time and number, whatever the order
    in which the states became known. One aggregation, combined before the
    shuffle, so a key with very many changes is no burden."""
    last = F.max_by(F.struct(*states.columns), F.struct("valid_from", "_seq"))
    return states.groupBy(spec.key).agg(last.alias("_last")).select("_last.*")
