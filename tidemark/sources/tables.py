"""Declared schemas of the tables the jobs read, and readers that apply them.

Reading with a declared schema means no inference pass over the files and a
stable result type even when a file's own metadata differs. Timestamps are
zone-free (UTC wall time, microseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import Spec, Versioned

EMPLOYEE_COLUMNS = (
    "employee_id BIGINT, name STRING, position STRING, department STRING, address STRING, "
    "annual_salary DECIMAL(10,2)"
)
PERIOD_COLUMNS = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
EMPLOYEE = f"{EMPLOYEE_COLUMNS}, {PERIOD_COLUMNS}"

PEOPLE_COLUMNS = (
    "person_id BIGINT, full_name STRING, preferred_name STRING, search_name STRING, "
    "is_permitted_to_logon BOOLEAN, logon_name STRING, is_external_logon_provider BOOLEAN, "
    "hashed_password BINARY, is_system_user BOOLEAN, is_employee BOOLEAN, is_salesperson BOOLEAN, "
    "user_preferences STRING, phone_number STRING, fax_number STRING, email_address STRING, "
    "photo BINARY, custom_fields STRING, other_languages STRING, last_edited_by BIGINT"
)
PEOPLE = f"{PEOPLE_COLUMNS}, {PERIOD_COLUMNS}"

SCHEMAS = {
    "employee_current": EMPLOYEE,
    "employee_history": EMPLOYEE,
    "employee_changes": (
        "change_seq BIGINT, txn_id BIGINT, employee_id BIGINT, op STRING, "
        "changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, name STRING, position STRING, "
        "department STRING, address STRING, annual_salary DECIMAL(10,2)"
    ),
    "change_commits": "txn_id BIGINT, status STRING, decided_at TIMESTAMP_NTZ",
    "people_current": PEOPLE,
    "people_history": PEOPLE,
    "backup_sets": (
        "piece_id BIGINT, database_name STRING, kind STRING, is_copy_only BOOLEAN, "
        "first_seq BIGINT, last_seq BIGINT, base_piece_id BIGINT, started_at TIMESTAMP_NTZ, "
        "finished_at TIMESTAMP_NTZ, row_count BIGINT"
    ),
    "backup_rows": (
        "piece_id BIGINT, row_key STRING, seq BIGINT, op STRING, txn_id BIGINT, payload STRING"
    ),
    "restore_steps": (
        "plan_id BIGINT, step_no INT, piece_id BIGINT, stop_seq BIGINT, requested_at TIMESTAMP_NTZ"
    ),
    "retention_policies": (
        "table_name STRING, history_table_name STRING, retention_count INT, "
        "retention_unit STRING, retention_enabled BOOLEAN"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}

EMPLOYEE_SPEC = Spec(keys=("employee_id",))
PEOPLE_SPEC = Spec(keys=("person_id",))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def employees(spark: SparkSession, root: str) -> Versioned:
    """The versioned employee table as two raw files (history not yet cleaned)."""
    return Versioned(
        read(spark, root, "employee_current"), read(spark, root, "employee_history"), EMPLOYEE_SPEC
    )


def people(spark: SparkSession, root: str) -> Versioned:
    """The versioned people table as two raw files (history not yet cleaned)."""
    return Versioned(
        read(spark, root, "people_current"), read(spark, root, "people_history"), PEOPLE_SPEC
    )
