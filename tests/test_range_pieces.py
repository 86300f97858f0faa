"""Differentials that skip ranges of equal checksums, on small tables built here."""

import glob
import tempfile

import pytest

from tidemark.sources.range_pieces import RANGES, diff_since, take_full

SCHEMA = "id long, name string, pay decimal(9,2)"


def _diff(spark, before, after, width=4):
    path = tempfile.mkdtemp(prefix="pieces-")
    take_full(spark.createDataFrame(before, SCHEMA), f"{path}/full", "id", width)
    return sorted(map(tuple, diff_since(spark, f"{path}/full", spark.createDataFrame(after, SCHEMA), f"{path}/work").collect()), key=str)


def test_changed_new_and_gone_rows(spark):
    before = [(-5, "a", None), (0, None, None), (3, "c", None), (4, "d", None), (9, "e", None), (50, "x", None)]
    after = [(-5, "a", None), (0, "", None), (3, "c", None), (4, "d", None), (50, "x", None), (77, None, None)]
    assert _diff(spark, before, after) == [("row", 0, "", None), ("row", 77, None, None), ("tombstone", 9, None, None)]


def test_values_swapped_between_keys_of_a_range_are_found(spark):
    assert len(_diff(spark, [(1, "a", None), (2, "b", None)], [(1, "b", None), (2, "a", None)])) == 2


def test_empty_tables(spark):
    row = (1, "a", None)
    assert _diff(spark, [], []) == [] == _diff(spark, [row], [row])
    assert _diff(spark, [], [row]) == [("row", *row)]
    assert _diff(spark, [row], []) == [("tombstone", 1, None, None)]


def test_folders_without_changes_are_not_read(spark):
    path = tempfile.mkdtemp(prefix="pieces-")
    far = 4 * RANGES
    rows = spark.createDataFrame([(1, "a", None), (far, "b", None)], SCHEMA)
    take_full(rows, f"{path}/full", "id", 4)
    # Deliberately corrupted for this test: reading this file would fail.
    for file in glob.glob(f"{path}/full/rows/block=1/*.parquet"):
        with open(file, "r+b") as f:
            f.write(b"x" * 64)
            f.truncate(64)
    now = spark.createDataFrame([(1, "z", None), (far, "b", None)], SCHEMA)
    assert [tuple(r) for r in diff_since(spark, f"{path}/full", now, f"{path}/work").collect()] == [("row", 1, "z", None)]


def test_incomplete_backup_is_refused(spark):
    with pytest.raises(FileNotFoundError):
        diff_since(spark, tempfile.mkdtemp(), spark.createDataFrame([], SCHEMA), "unused")
