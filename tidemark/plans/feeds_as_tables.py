"""Versioning of plain tables: an event stream read as a change feed, a table
of orders read as the history of each customer's latest order, and plain
tables converted to versioned ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import shift
from tidemark.model import Spec, Versioned, end_col, ts_lit
from tidemark.operators import writes
from tidemark.operators.sequence import with_next
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import read

EVENT_STATE_INSTANT = "2024-01-15 00:00:00"


def event_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """User state at an instant, with each event setting its user's state and
    error events deleting it; summarized per event type.

    The state of a user at ``x`` is its last event at or before ``x`` in
    ``(ts, event_id)`` order, found with one ``max_by`` aggregation per user
    (combined map-side, so a very active user does not load one task)."""
    x = ts_lit(EVENT_STATE_INSTANT)
    events = read(spark, root, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") <= x)
    )
    state = events.groupBy("user_id").agg(
        F.max_by(F.struct("event_type", "value"), F.struct("ts", "event_id")).alias("s")
    )
    live = state.where(~F.col("s.event_type").eqNullSafe("error"))
    return live.groupBy(F.col("s.event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("s.value").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_value"),
    )


EVENT_STATE_AS_OF_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND ts <= TIMESTAMP '{EVENT_STATE_INSTANT}'
)
SELECT event_type, count(*) AS users,
       CAST(sum(CAST(value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
FROM ranked WHERE rn = 1 AND event_type IS DISTINCT FROM 'error'
GROUP BY event_type
"""

ORDERS_NOW = "2001-08-01 00:00:00"


def customer_order_versions(orders: DataFrame) -> Versioned:
    """Each order opens a version of its customer's latest-order state, from
    its order date until the customer's next order (ties broken by order key,
    so equal dates give zero-length versions)."""
    spec = Spec(keys=("o_custkey",))
    seqd = with_next(orders, ["o_custkey"], ["o_orderdate", "o_orderkey"], {"_next": "o_orderdate"})
    versions = seqd.select(
        "o_custkey",
        "o_orderkey",
        "o_orderstatus",
        "o_totalprice",
        F.col("o_orderdate").alias("valid_from"),
        F.coalesce(F.col("_next"), end_col()).alias("valid_to"),
    )
    is_open = F.col("valid_to") == end_col()
    return Versioned(versions.where(is_open), versions.where(~is_open), spec, clean=True)


def orders_history_retention(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each customer's latest order, with a nine-month retention
    applied to the closed ones: how many are current, kept and expired, with a
    zero where there are none. Orders without a customer or a date open no version."""
    orders = read(spark, root, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    t = customer_order_versions(orders)
    cutoff = shift(ts_lit(ORDERS_NOW), "MONTH", -9)
    hist = t.history.select(F.when(F.col("valid_to") < cutoff, "expired").otherwise("kept").alias("kind"))
    kinds = t.current.select(F.lit("current").alias("kind")).unionByName(hist)
    counts = kinds.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("current", "kept", "expired")])
    return counts.selectExpr("stack(3, 'current', `current`, 'kept', kept, 'expired', expired) AS (kind, versions)")


ORDERS_HISTORY_RETENTION_SQL = f"""
WITH v AS (
  SELECT o_custkey,
         lead(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS nxt
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT k.kind, count(x.kind) AS versions
FROM (VALUES ('current'), ('kept'), ('expired')) k(kind)
LEFT JOIN (
  SELECT CASE WHEN nxt IS NULL THEN 'current'
              WHEN nxt < TIMESTAMP '{ORDERS_NOW}' - INTERVAL 9 MONTH THEN 'expired'
              ELSE 'kept' END AS kind
  FROM v) x ON x.kind = k.kind
GROUP BY 1
"""

ENABLE_AT = "2001-08-01 00:00:00"


def enable_versioning(spark: SparkSession, root: str) -> DataFrame:
    """The plain orders table turned into a versioned one at one instant,
    stored with an empty history."""
    t = writes.enable_versioning(read(spark, root, "orders"), Spec(keys=("o_orderkey",)), ts_lit(ENABLE_AT))
    stored = store.save_versioned(t, job_dir(spark, "enable_versioning"))
    return stored.current


ENABLE_VERSIONING_SQL = f"""
SELECT *, TIMESTAMP '{ENABLE_AT}' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
FROM orders
"""

CONVERT_AT = "2025-01-01 00:00:00"


def convert_to_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The plain customer table turned into a versioned one: the key is
    checked first (no nulls, no repeats), every row opens at one instant,
    the history starts empty, and the description is written last."""
    customers = read(spark, root, "customer")
    check = customers.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("c_custkey").alias("keyed"),
        F.count_distinct("c_custkey").alias("distinct_keys"),
    ).first()
    if check["keyed"] != check["n"] or check["distinct_keys"] != check["n"]:
        raise ValueError(
            f"c_custkey must be a key: {check['n'] - check['keyed']} nulls, "
            f"{check['keyed'] - check['distinct_keys']} repeats"
        )
    t = writes.enable_versioning(customers, Spec(keys=("c_custkey",)), ts_lit(CONVERT_AT))
    return store.save_versioned(t, job_dir(spark, "convert_to_versioned")).current


CONVERT_TO_VERSIONED_SQL = f"""
SELECT *, TIMESTAMP '{CONVERT_AT}' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
FROM customer
"""
