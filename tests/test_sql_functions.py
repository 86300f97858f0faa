"""Time travel as SQL table functions gives what the functions in Python give."""

import pytest
from conftest import assert_same_rows

from tidemark.operators import travel
from tidemark.plans import employee_reads
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.sql_functions import register
from tidemark.sources.tables import employees

A, B = "2022-03-01 09:30:00", "2023-06-30 12:00:00"


def test_department_moves(spark, root, duck):
    assert assert_same_rows(employee_reads.department_moves(spark, root), duck, employee_reads.DEPARTMENT_MOVES_SQL)


@pytest.mark.parametrize("read", ["as_of", "just_before", "between", "from_to", "contained_in", "all_versions"])
def test_sql_equals_python(spark, root, read):
    t = employees(spark, root)
    instants = {"as_of": [A], "just_before": [A], "all_versions": []}.get(read, [A, B])
    assert f"staff_{read}" in register(t, "staff")
    found = spark.sql(f"SELECT * FROM staff_{read}({', '.join(f'''TIMESTAMP_NTZ'{i}' ''' for i in instants)})")
    want = getattr(travel, read)(t, *instants)
    assert found.schema.simpleString() == want.schema.simpleString()
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty() and not want.isEmpty()


def test_stored_history_is_pruned_by_month_in_sql(spark, root, capsys):
    register(store.save_versioned(employees(spark, root), job_dir(spark, "sql_test")), "kept")
    spark.sql(f"SELECT name FROM kept_as_of(TIMESTAMP_NTZ'{B}')").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(valid_to_month" in plan and ">= 2023-06" in plan
    assert plan.count("LessThanOrEqual(valid_from") == 2
