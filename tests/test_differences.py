"""Few differences between two tables, found from sums."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import differences


def _both_ways(a, b):
    a, b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    return Counter({(*r, "missing"): n for r, n in (a - b).items()}) + Counter({(*r, "extra"): n for r, n in (b - a).items()})


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(20000).select("id", F.expr("IF(id % 7 = 0, NULL, id % 13)").alias("a"), F.expr("IF(id % 5 = 0, NULL, id % 11)").alias("b"))


@pytest.mark.parametrize("every, read_whole", [(1000, False), (3, True)])
def test_rows_that_differ(spark, table, every, read_whole):
    changed = table.withColumn("a", F.expr(f"IF(id % {every} = 1, -1, a)")).where("id <> 77")
    changed = changed.unionByName(table.where("id IN (5, 6)")).unionByName(table.where("id = 5"))
    sums = differences._sums(table, changed, 256)
    assert (differences._codes(sums, 256) is None) == read_whole
    found = differences.differing_rows(table, changed, 256)
    assert Counter(map(tuple, found.collect())) == _both_ways(table, changed)


def test_swapped_nulls_and_equal_and_empty_tables(spark, table):
    a, b = (spark.createDataFrame([row], "x string, y string") for row in (("v", None), (None, "v")))
    assert {tuple(r) for r in differences.differing_rows(a, b).collect()} == {("v", None, "missing"), (None, "v", "extra")}
    assert differences.differing_rows(table, table.orderBy(F.desc("id"))).isEmpty()
    assert differences.differing_rows(a.limit(0), a.limit(0)).isEmpty()
    assert differences.differing_rows(a.limit(0), a).count() == 1
