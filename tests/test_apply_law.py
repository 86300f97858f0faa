"""One-pass change application equals applying the changes one at a time
with the single-statement writes (random small change sets built here)."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.model import Versioned, ts_lit
from tidemark.operators import writes
from tidemark.sources.tables import EMPLOYEE, EMPLOYEE_SPEC

T0 = datetime(2024, 7, 1)
FEED = (
    "employee_id long, change_seq long, op string, changed_at timestamp_ntz, name string, position string, "
    "department string, address string, annual_salary decimal(10,2)"
)

changes = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["I", "U", "D"]), st.integers(0, 6)), min_size=1, max_size=7
)


def _start(spark):
    rows = [(1, "Base", "Clerk", "Sales", "Road 1", Decimal("10.00"), datetime(2024, 1, 1), datetime(9999, 12, 31, 23, 59, 59, 999999))]
    cur = spark.createDataFrame(rows, EMPLOYEE)
    return Versioned(cur, cur.limit(0), EMPLOYEE_SPEC)


def _one_at_a_time(t, feed_rows):
    for key, seq, op, ts, name, *_ in sorted(feed_rows, key=lambda r: (r[3], r[1])):
        at = ts_lit(ts.isoformat(sep=" "))
        hit = F.col("employee_id") == key
        if op == "D":
            t = writes.delete(t, hit, at).table
            continue
        live = t.current.where(hit).count() > 0
        if live:
            t = writes.update(t, {"name": F.lit(name)}, hit, at).table
        else:
            row = t.current.sparkSession.createDataFrame(
                [(key, name, "Clerk", "Sales", "Road 1", Decimal("10.00"))],
                "employee_id long, name string, position string, department string, address string, annual_salary decimal(10,2)",
            )
            t = writes.insert(t, row, at).table
    return t


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(changes)
def test_one_pass_equals_one_at_a_time(spark, plan):
    feed_rows = [
        (key, seq, op, T0 + timedelta(minutes=minute), f"name{seq}", "Clerk", "Sales", "Road 1", Decimal("10.00"))
        for seq, (key, op, minute) in enumerate(plan, start=1)
    ]
    t = _start(spark)
    feed = spark.createDataFrame(feed_rows, FEED)
    result = writes.apply_changes(t, feed, "changed_at", "change_seq", "op")
    seq = _one_at_a_time(t, feed_rows)
    assert _rows(result.table.current) == _rows(seq.current)
    assert _rows(result.closed) == _rows(seq.history)
