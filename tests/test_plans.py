"""Physical plans: period filters reach the Parquet scans, stored history is
pruned by month, and no row-at-a-time Python runs in the jobs."""

import pytest

from tidemark.model import ts_lit
from tidemark.operators import travel
from tidemark.plans import change_feed, employee_reads, maintenance, people
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import employees, read, table_path


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_as_of_pushes_period_filters(spark, root, capsys):
    plan = _plan(employee_reads.as_of(spark, root), capsys)
    assert plan.count("PushedFilters: [IsNotNull(valid_from), IsNotNull(valid_to), LessThanOrEqual(valid_from") == 2


def test_stored_history_is_pruned_by_month(spark, root, capsys):
    stored = store.save_versioned(employees(spark, root), job_dir(spark, "plan_test"))
    plan = _plan(travel.as_of(stored, ts_lit("2023-06-30 12:00:00")), capsys)
    assert "PartitionFilters: [isnotnull(valid_to_month" in plan and ">= 2023-06" in plan


@pytest.mark.parametrize(
    "job",
    [
        employee_reads.all_versions,
        maintenance.check_consistency,
        maintenance.coalesce_versions,
        maintenance.audit_changes,
        people.just_before,
        change_feed.hot_keys_report,
    ],
)
def test_no_python_in_plans(spark, root, capsys, job):
    plan = _plan(job(spark, root), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_feed_rerun_applies_nothing_twice(spark, root):
    feed = read(spark, root, "employee_changes")
    commits = read(spark, root, "change_commits")
    first_path = job_dir(spark, "feed_first")
    first = change_feed.apply_feed(
        employees(spark, root), feed, commits, first_path, [table_path(root, "employee_history")]
    )
    loaded = store.load_versioned(spark, f"{first_path}/table")
    second = change_feed.apply_feed(loaded, feed, commits, job_dir(spark, "feed_second"), [])
    assert spark.read.parquet(second.applied_paths[-1]).count() == 0
    assert sorted(tuple(r) for r in second.current.collect()) == sorted(tuple(r) for r in first.current.collect())
    assert second.history_rows().count() == first.history_rows().count()


def test_versioned_write_on_a_stored_table_chains_history(spark, root):
    from pyspark.sql import functions as F

    from tidemark.functions.scalars import fold
    from tidemark.operators import writes

    stored = store.save_versioned(employees(spark, root), job_dir(spark, "chain_first"))
    before_cur, before_hist = stored.current.count(), stored.history_rows().count()
    matched = stored.current.where(fold("department") == "legal").count()
    result = writes.delete(stored, fold("department") == "legal", ts_lit("2025-01-01 00:00:00"))
    again = store.save_versioned(
        result.table.with_tables(history=result.closed), job_dir(spark, "chain_second"),
        history_sources=list(stored.history_sources),
    )
    assert again.current.count() == before_cur - matched
    assert again.history_rows().count() == before_hist + matched
    assert again.history_rows().where(F.col("valid_to") == ts_lit("2025-01-01 00:00:00")).count() >= matched
