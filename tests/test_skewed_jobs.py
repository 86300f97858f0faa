"""Jobs with per-key ordered work give the same answer when hot keys are
split: the slice size is set so low that the busiest keys of the test tables
are cut into many slices."""

import pytest
from conftest import assert_same_rows

from tidemark.plans import employee_writes as ew
from tidemark.plans import feeds_as_tables as ft
from tidemark.plans import maintenance as mt


@pytest.fixture
def forced_slicing(spark):
    spark.conf.set("spark.tidemark.sliceRows", "5")
    spark.conf.set("spark.tidemark.sliceSampleFraction", "1.0")
    yield
    spark.conf.unset("spark.tidemark.sliceRows")
    spark.conf.unset("spark.tidemark.sliceSampleFraction")


@pytest.mark.parametrize(
    "job, sql",
    [
        (mt.check_consistency, mt.CHECK_CONSISTENCY_SQL),
        (mt.coalesce_versions, mt.COALESCE_VERSIONS_SQL),
        (mt.audit_changes, mt.AUDIT_CHANGES_SQL),
        (ew.apply_changes, ew.APPLY_CHANGES_SQL),
        (ft.orders_history_retention, ft.ORDERS_HISTORY_RETENTION_SQL),
        (mt.monthly_headcount, mt.MONTHLY_HEADCOUNT_SQL),
    ],
)
def test_job_with_split_hot_keys(spark, root, duck, forced_slicing, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
