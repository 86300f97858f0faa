"""The rows in which two large tables differ, when there are few of them.

Comparing two tables row by row shuffles both. Here each row is added to three
cells of a small table of sums, with a plus for one table and a minus for the
other, so that equal rows cancel out. What remains are sums of the differing rows.
A cell with a single one shows that row's code; taking it out of its other cells
lays open the next. The rows with the found codes are then read and compared
exactly. If too many rows differ to be told apart, the whole tables are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import row_hash

#: Cells for each of a row's three places: enough for about 10,000 differing rows.
CELLS = 4096
#: Codes are two numbers below this prime.
PRIME = 2**31 - 1


def _code(cols: list[str]) -> list[Column]:
    """Two numbers that stand for a row's values."""
    high = F.pmod(row_hash(cols), F.lit(PRIME))
    low = F.pmod(F.xxhash64(F.lit(1), row_hash(cols), *cols), F.lit(PRIME))
    return [high.alias("_high"), low.alias("_low")]


def _places(high, low, cells: int, div) -> list:
    """A code's three cells; for columns as for numbers."""
    return [high % cells, cells + low % cells, 2 * cells + (div(high, cells) + div(low, cells)) % cells]


def _sums(expected: DataFrame, actual: DataFrame, cells: int) -> dict[int, list[int]]:
    """The cells that are not zero: signed counts of rows, and signed sums of both
    numbers of their codes and of the numbers' product."""
    cols = expected.columns
    signed = expected.select(*_code(cols), F.lit(1).alias("_sign")).union(actual.select(*_code(cols), F.lit(-1)))
    places = _places(F.col("_high"), F.col("_low"), cells, lambda a, b: F.floor(a / b))
    rows = signed.select("*", F.explode(F.array(*places)).alias("cell"))
    parts = ["_sign", "_sign * _high", "_sign * _low", f"_sign * (_high * _low % {PRIME})"]
    total = rows.groupBy("cell").agg(*[F.sum(F.expr(p).cast("long")).alias(f"s{i}") for i, p in enumerate(parts)])
    return {r[0]: list(r[1:]) for r in total.where("s0 <> 0 OR s1 <> 0 OR s2 <> 0 OR s3 <> 0").collect()}


def _codes(sums: dict[int, list[int]], cells: int) -> list[tuple[int, int]] | None:
    """The codes of the rows behind the sums; None if they can't all be told apart."""
    found, open_cells = [], list(sums)
    while open_cells:
        if len(found) > 3 * cells:  # sums that only looked like those of one row
            return None
        cell = open_cells.pop()
        n, high, low, product = sums.get(cell, (0, 0, 0, 0))
        if n == 0 or high % n or low % n or (high // n) * (low // n) % PRIME * n != product:
            continue
        code = high // n, low // n
        places = _places(*code, cells, int.__floordiv__)
        if cell not in places:
            continue
        found.append(code)
        for place in places:
            left = [a - b for a, b in zip(sums.get(place, [0] * 4), (n, high, low, product))]
            sums[place] = left
            open_cells.append(place)
    return None if any(any(left) for left in sums.values()) else found


def differing_rows(expected: DataFrame, actual: DataFrame, cells: int = CELLS) -> DataFrame:
    """Rows that only one of two tables with the same columns has, repeats counted:
    ``side`` is ``missing`` for those of ``expected`` and ``extra`` for those of
    ``actual``. Two null values are equal."""
    actual = actual.select(*expected.columns)
    codes = _codes(_sums(expected, actual, cells), cells)
    if codes is not None:
        # At most three cells a row, so the list is no longer than the table of sums.
        highs = sorted({high for high, _ in codes})
        expected, actual = (t.where(_code(t.columns)[0].isin(highs)) for t in (expected, actual))
    missing = expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    return missing.unionByName(actual.exceptAll(expected).withColumn("side", F.lit("extra")))
