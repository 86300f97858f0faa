"""Shared fixtures: one local Spark session, the test data folder, and DuckDB
views over the same tables for the SQL comparisons.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``; there is no default.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tidemark.session import configure


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    configure(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def shuffles_of(df, column=r"\w+"):
    """How many shuffles of a plan move ``column``; by default, any."""
    with redirect_stdout(io.StringIO()) as plan:
        df.select("*").explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput.*\b{column}#", plan.getvalue()))


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sortable(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_con, sql, ordered=False):
    """Spark result equals the SQL result as a bag (or as a list)."""
    got = rows_of(spark_df)
    res = duck_con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert list(spark_df.columns) == [c for c in res.columns], (spark_df.columns, res.columns)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"missing {len(missing)} e.g. {sorted(missing, key=_sortable)[:3]}; "
            f"extra {len(extra)} e.g. {sorted(extra, key=_sortable)[:3]}"
        )
    return got


END = datetime(9999, 12, 31, 23, 59, 59, 999999)
