"""Jobs on the versioned people table around one incident: at
``2024-03-14 09:26:53.589793`` a single update set ``is_employee`` on every
live row. These jobs locate the incident, read the table around it, and
repair it either keeping or erasing the damaged versions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import fingerprint
from tidemark.model import ts_lit
from tidemark.operators import overlaps, repair, travel
from tidemark.operators.maintain import check_consistency
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import PEOPLE_COLUMNS, people, read, table_path

INCIDENT = "2024-03-14 09:26:53.589793"
JUST_BEFORE_INCIDENT = "2024-03-14 09:26:53.589792"
REPAIR_AT = "2024-07-01 00:00:00"
TIMELINE_KEYS = [9, 3017]
END_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999'"

PAYLOAD = [c.split()[0] for c in PEOPLE_COLUMNS.split(", ")][1:]
PEOPLE_COLS = ["person_id", *PAYLOAD, "valid_from", "valid_to"]


# Computed columns of the people table: the search name and the languages
# listed in the custom-fields document.
def computed_columns() -> dict[str, F.Column]:
    return {
        "search_name": F.concat(F.col("preferred_name"), F.lit(" "), F.trim(F.col("full_name"))),
        "other_languages": F.get_json_object(F.col("custom_fields"), "$.OtherLanguages"),
    }


X_SQL = f"TIMESTAMP '{INCIDENT}'"
VERSIONS_SQL = """
SELECT DISTINCT * FROM (SELECT * FROM people_current UNION ALL SELECT * FROM people_history)
WHERE valid_from < valid_to
"""
BEFORE_SQL = f"SELECT * FROM ({VERSIONS_SQL}) v WHERE valid_from < {X_SQL} AND {X_SQL} <= valid_to"
LAST_FIRST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in ["valid_from", "valid_to", *PAYLOAD])
# One pre-incident version per person: the last by period and then by the other columns.
ONE_BEFORE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY {LAST_FIRST_SQL}) AS rn
  FROM ({BEFORE_SQL}) b) WHERE rn = 1
"""


def _list(prefix: str, cols: list[str]) -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


def just_before(spark: SparkSession, root: str) -> DataFrame:
    """The people table one tick before the incident, at any precision."""
    return travel.just_before(people(spark, root), ts_lit(INCIDENT))


JUST_BEFORE_SQL = BEFORE_SQL


def materialize_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The pre-incident people table stored once and read back, so later
    steps see the same values even if the sources change."""
    return store.materialize(just_before(spark, root), job_dir(spark, "materialize_snapshot"))


MATERIALIZE_SNAPSHOT_SQL = BEFORE_SQL


def key_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The ordered versions of two chosen people."""
    return travel.key_timeline(
        people(spark, root), TIMELINE_KEYS, ["person_id", "full_name", "is_employee", "valid_from", "valid_to"]
    )


KEY_TIMELINE_SQL = f"""
SELECT person_id, full_name, is_employee, valid_from, valid_to FROM ({VERSIONS_SQL}) v
WHERE person_id IN (9, 3017) ORDER BY person_id, valid_to, valid_from
"""


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """History rows that start or end at the incident instant."""
    x = ts_lit(INCIDENT)
    return read(spark, root, "people_history").where((F.col("valid_from") == x) | (F.col("valid_to") == x))


FILTER_COMPARE_SQL = f"SELECT * FROM people_history WHERE valid_from = {X_SQL} OR valid_to = {X_SQL}"


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of a short list of people."""
    return read(spark, root, "people_current").where(F.col("person_id").isin(TIMELINE_KEYS))


FILTER_IN_SQL = "SELECT * FROM people_current WHERE person_id IN (9, 3017)"


def purge_history(spark: SparkSession, root: str) -> DataFrame:
    """People history without the rows that start or end at the incident."""
    x = ts_lit(INCIDENT)
    t = repair.purge_history(people(spark, root), (F.col("valid_from") == x) | (F.col("valid_to") == x))
    return t.history


PURGE_HISTORY_SQL = f"""
SELECT * FROM people_history
WHERE NOT coalesce(valid_from = {X_SQL} OR valid_to = {X_SQL}, false)
"""


def find_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Instants at which a quarter or more of all people changed at once."""
    return repair.find_incidents(people(spark, root), 0.25)


FIND_INCIDENTS_SQL = """
WITH n AS (SELECT count(DISTINCT person_id) AS n FROM (
  SELECT person_id FROM people_current UNION ALL SELECT person_id FROM people_history)),
k AS (SELECT valid_to AS changed_at, count(DISTINCT person_id) AS keys_changed
      FROM people_history WHERE valid_to IS NOT NULL GROUP BY 1)
SELECT changed_at, keys_changed, keys_changed / n.n AS share FROM k, n
WHERE keys_changed >= n.n * 0.25
"""


def revert_keep_history(spark: SparkSession, root: str) -> DataFrame:
    """Per person with a pre-incident version: the replaced current version
    (closed at repair time) and the new version carrying the old values."""
    t = people(spark, root)
    result = repair.revert_keep_history(t, ts_lit(INCIDENT), ts_lit(REPAIR_AT))
    return result.closed.select(F.lit("closed").alias("kind"), *PEOPLE_COLS).unionByName(
        result.opened.select(F.lit("opened").alias("kind"), *PEOPLE_COLS)
    )


REVERT_KEEP_HISTORY_SQL = f"""
WITH s AS ({ONE_BEFORE_SQL})
SELECT 'closed' AS kind, {_list('c.', ['person_id', *PAYLOAD, 'valid_from'])},
       TIMESTAMP '{REPAIR_AT}' AS valid_to
FROM people_current c WHERE c.person_id IN (SELECT person_id FROM s)
UNION ALL
SELECT 'opened', {_list('s.', ['person_id', *PAYLOAD])}, TIMESTAMP '{REPAIR_AT}', {END_SQL}
FROM s JOIN people_current c ON s.person_id = c.person_id
"""


def repair_incident_keep_history(spark: SparkSession, root: str) -> DataFrame:
    """Undo the incident by giving every affected person a new version with
    the pre-incident values; the replaced versions are appended to history,
    the new current table is written, and the result is checked for
    overlaps the repair might have created."""
    t = people(spark, root)
    path = job_dir(spark, "repair_incident_keep_history")
    before = _stored_snapshot(t, f"{path}/_before")
    result = repair.revert_keep_history(t, ts_lit(INCIDENT), ts_lit(REPAIR_AT), before)
    stored = store.save_versioned(
        result.table.with_tables(history=result.closed),
        f"{path}/table",
        history_sources=list(t.history_sources) or [table_path(root, "people_history")],
    )
    overlaps = check_consistency(stored).where(
        (F.col("rule") == "overlap") & (F.col("valid_from") == ts_lit(REPAIR_AT))
    )
    store.write(overlaps, f"{path}/_new_overlaps")
    return stored.current


REPAIR_INCIDENT_KEEP_HISTORY_SQL = f"""
WITH s AS ({ONE_BEFORE_SQL})
SELECT * FROM people_current WHERE person_id NOT IN (SELECT person_id FROM s)
UNION ALL
SELECT {_list('s.', ['person_id', *PAYLOAD])}, TIMESTAMP '{REPAIR_AT}', {END_SQL}
FROM s JOIN people_current c ON s.person_id = c.person_id
"""

REFUSED_SQL = f"""
SELECT DISTINCT h.person_id FROM people_history h
JOIN (SELECT s.person_id, s.valid_from AS s_from FROM ({ONE_BEFORE_SQL}) s
      WHERE s.person_id IN (SELECT person_id FROM people_current)) c ON h.person_id = c.person_id
WHERE NOT coalesce(h.valid_from = {X_SQL} OR h.valid_to = {X_SQL}, false) AND h.valid_to > c.s_from
"""


def _stored_snapshot(t, path: str) -> DataFrame:
    """The pre-incident state, written once so that every output of a repair
    reads the same rows instead of recomputing them."""
    store.write(repair.snapshot_before(t, ts_lit(INCIDENT)), path)
    return t.current.sparkSession.read.schema(t.current.schema).parquet(path)


def _erase(spark: SparkSession, root: str, job: str):
    t = people(spark, root)
    path = job_dir(spark, job)
    result = repair.revert_erase_history(t, ts_lit(INCIDENT), _stored_snapshot(t, f"{path}/_before"))
    store.write(result.refused, f"{path}/_refused")
    stored = store.save_versioned(result.table, f"{path}/table")
    store.write(check_consistency(stored), f"{path}/_consistency")
    return stored


def repair_incident_erase_history(spark: SparkSession, root: str) -> DataFrame:
    """Undo the incident leaving no trace: reopen each person's pre-incident
    version with its original start and remove the incident's versions.
    People whose remaining history would overlap are refused and reported;
    current and history are written as one new table and checked."""
    return _erase(spark, root, "repair_incident_erase_history").current


REPAIR_INCIDENT_ERASE_HISTORY_SQL = f"""
WITH s AS ({ONE_BEFORE_SQL}),
acc AS (SELECT s.* FROM s JOIN people_current c ON s.person_id = c.person_id
        WHERE s.person_id NOT IN ({REFUSED_SQL}))
SELECT * FROM people_current WHERE person_id NOT IN (SELECT person_id FROM acc)
UNION ALL
SELECT {_list('', ['person_id', *PAYLOAD, 'valid_from'])}, {END_SQL} FROM acc
"""


def revert_erase_history(spark: SparkSession, root: str) -> DataFrame:
    """The people history after the erase-history repair: the incident's
    versions gone except for refused people, whose history is unchanged."""
    return _erase(spark, root, "revert_erase_history").history_rows()


REVERT_ERASE_HISTORY_SQL = f"""
SELECT * FROM people_history
WHERE NOT coalesce(valid_from = {X_SQL} OR valid_to = {X_SQL}, false)
   OR person_id IN ({REFUSED_SQL})
"""


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed search name and languages per current person, and whether
    both equal the stored values."""
    cur = read(spark, root, "people_current")
    computed = computed_columns()
    derived = cur.select(
        "person_id",
        computed["search_name"].alias("_search_name"),
        computed["other_languages"].alias("_other_languages"),
        "search_name",
        "other_languages",
    )
    return derived.select(
        "person_id",
        F.col("_search_name").alias("search_name"),
        F.col("_other_languages").alias("other_languages"),
        (
            F.col("_search_name").eqNullSafe(F.col("search_name"))
            & F.col("_other_languages").eqNullSafe(F.col("other_languages"))
        ).alias("matches"),
    )


DERIVE_COLUMNS_SQL = """
SELECT person_id, preferred_name || ' ' || trim(full_name) AS search_name,
       CAST(json_extract(custom_fields, '$.OtherLanguages') AS VARCHAR) AS other_languages,
       (preferred_name || ' ' || trim(full_name)) IS NOT DISTINCT FROM search_name
       AND CAST(json_extract(custom_fields, '$.OtherLanguages') AS VARCHAR)
           IS NOT DISTINCT FROM other_languages AS matches
FROM people_current
"""


def people_state_diff(spark: SparkSession, root: str) -> DataFrame:
    """Which people changed across the incident, and in which columns."""
    return repair.state_diff(people(spark, root), ts_lit(JUST_BEFORE_INCIDENT), ts_lit(INCIDENT))


def _state_at(t: str) -> str:
    return f"SELECT * FROM ({VERSIONS_SQL}) v WHERE valid_from <= TIMESTAMP '{t}' AND TIMESTAMP '{t}' < valid_to"


PEOPLE_STATE_DIFF_SQL = f"""
WITH a AS ({_state_at(JUST_BEFORE_INCIDENT)}), b AS ({_state_at(INCIDENT)}),
j AS (
  SELECT coalesce(a.person_id, b.person_id) AS person_id, a.person_id IS NOT NULL AS in_a,
         b.person_id IS NOT NULL AS in_b,
         list_sort(list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in PAYLOAD)}],
                               lambda x: x IS NOT NULL)) AS diffs
  FROM a FULL OUTER JOIN b ON a.person_id = b.person_id)
SELECT person_id,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed'
            WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN in_a AND in_b THEN array_to_string(diffs, ',') ELSE '' END AS changed_columns
FROM j
"""


def edits_with_editor(spark: SparkSession, root: str) -> DataFrame:
    """Every edit of a person with the name that its editor had at that time;
    null if the editor was not on record then."""
    rows = people(spark, root).stacked()
    columns = ["person_id", "full_name", "valid_from", "valid_to", "last_edited_by"]
    # Photos are only needed to tell versions apart: a fingerprint does.
    edits = rows.select(*columns, fingerprint(rows.columns).alias("_fp")).dropDuplicates().drop("_fp")
    asked = edits.select(F.col("last_edited_by").alias("person_id"), F.col("valid_from").alias("at")).distinct()
    named = asked.join(edits.drop("last_edited_by"), "person_id").where("valid_from <= at AND at < valid_to")
    names = named.groupBy(F.col("person_id").alias("last_edited_by"), F.col("at").alias("valid_from")).agg(
        F.max(F.struct("valid_from", "valid_to", "full_name"))["full_name"].alias("editor_name")
    )
    return edits.join(names, ["last_edited_by", "valid_from"], "left").select(*columns, "editor_name")


EDITS_WITH_EDITOR_SQL = """
WITH v AS (SELECT * FROM people_current UNION SELECT * FROM people_history)
SELECT person_id, full_name, valid_from, valid_to, last_edited_by,
  (SELECT max({'f': e.valid_from, 't': e.valid_to, 'name': e.full_name}).name FROM v e
   WHERE e.person_id = v.last_edited_by AND e.valid_from <= v.valid_from AND v.valid_from < e.valid_to) AS editor_name
FROM v
"""


def repair_incident_keep_edits(spark: SparkSession, root: str) -> DataFrame:
    """Undo the incident column by column and keep every edit made since.

    The replaced versions are appended to history and the new current table is
    written with it. Columns that hold a third value by now keep it; they are
    written to ``conflicts`` with their values before, at and after the incident.
    Returns each current person with the names of restored and conflicting columns."""
    t = people(spark, root)
    t = replace(t, spec=replace(t.spec, computed=computed_columns()))
    path = job_dir(spark, "repair_incident_keep_edits")
    merged = store.materialize(repair.merge_back(t, ts_lit(INCIDENT), ts_lit(REPAIR_AT)), f"{path}/_merged")
    replaced = merged.where("size(restored) > 0").select("old.*").withColumn("valid_to", ts_lit(REPAIR_AT))
    store.save_versioned(
        t.with_tables(current=merged.select("new.*"), history=replaced),
        f"{path}/table",
        history_sources=list(t.history_sources) or [table_path(root, "people_history")],
    )
    store.write(merged.select("new.person_id", F.explode("conflicts").alias("c")).select("person_id", "c.*"), f"{path}/conflicts")
    return merged.select(
        "new.*",
        F.array_join("restored", ",").alias("restored_columns"),
        F.array_join("conflicts.column", ",").alias("conflicting_columns"),
    )


_COMPARED = [c for c in PAYLOAD if c not in ("search_name", "other_languages")]
_BOTH = "b.person_id IS NOT NULL AND i.person_id IS NOT NULL"
_UNDO_SQL = {c: f"({_BOTH} AND b.{c} IS DISTINCT FROM i.{c} AND c.{c} IS NOT DISTINCT FROM i.{c})" for c in _COMPARED}
_CONFLICT_SQL = {
    c: f"({_BOTH} AND b.{c} IS DISTINCT FROM i.{c} AND c.{c} IS DISTINCT FROM i.{c} AND c.{c} IS DISTINCT FROM b.{c})"
    for c in _COMPARED
}


def _names_sql(hits: dict[str, str]) -> str:
    return "concat_ws(',', " + ", ".join(f"CASE WHEN {hits[c]} THEN '{c}' END" for c in sorted(hits)) + ")"


REPAIR_INCIDENT_KEEP_EDITS_SQL = f"""
WITH v AS (SELECT * FROM people_current UNION SELECT * FROM people_history),
b AS (SELECT * FROM v WHERE valid_from < {X_SQL} AND {X_SQL} <= valid_to
      QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {LAST_FIRST_SQL}) = 1),
i AS (SELECT * FROM v WHERE valid_from = {X_SQL}
      QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {LAST_FIRST_SQL}) = 1),
j AS (SELECT c.person_id, {", ".join(f"CASE WHEN {_UNDO_SQL[c]} THEN b.{c} ELSE c.{c} END AS {c}" for c in _COMPARED)},
             c.search_name, c.other_languages, c.valid_from, c.valid_to,
             {_names_sql(_UNDO_SQL)} AS restored_columns, {_names_sql(_CONFLICT_SQL)} AS conflicting_columns
      FROM people_current c LEFT JOIN b ON b.person_id = c.person_id LEFT JOIN i ON i.person_id = c.person_id)
SELECT {", ".join(PEOPLE_COLS)}, restored_columns, conflicting_columns
FROM (SELECT * REPLACE (
  CASE WHEN restored_columns <> '' THEN preferred_name || ' ' || trim(full_name) ELSE search_name END AS search_name,
  CASE WHEN restored_columns <> '' THEN CAST(json_extract(custom_fields, '$.OtherLanguages') AS VARCHAR)
       ELSE other_languages END AS other_languages,
  CASE WHEN restored_columns <> '' THEN TIMESTAMP '{REPAIR_AT}' ELSE valid_from END AS valid_from,
  CASE WHEN restored_columns <> '' THEN {END_SQL} ELSE valid_to END AS valid_to) FROM j)
"""


def people_with_editor_versions(spark: SparkSession, root: str) -> DataFrame:
    """Which version of each person stood together with which version of the
    person who last edited it, and from when to when."""
    rows = people(spark, root).stacked()
    columns = ["person_id", "full_name", "last_edited_by", "is_permitted_to_logon", "valid_from", "valid_to"]
    # Photos are only needed to tell versions apart: a fingerprint does.
    versions = rows.select(*columns, fingerprint(rows.columns).alias("_fp")).dropDuplicates().drop("_fp")
    pairs = overlaps.together(versions, versions, "last_edited_by", "person_id")
    return pairs.select(
        "l.person_id",
        "l.full_name",
        "l.last_edited_by",
        F.col("r.full_name").alias("editor_name"),
        F.col("r.is_permitted_to_logon").alias("editor_may_log_on"),
        "valid_from",
        "valid_to",
    )


PEOPLE_WITH_EDITOR_VERSIONS_SQL = f"""
WITH v AS ({VERSIONS_SQL})
SELECT p.person_id, p.full_name, p.last_edited_by, e.full_name AS editor_name,
       e.is_permitted_to_logon AS editor_may_log_on,
       greatest(p.valid_from, e.valid_from) AS valid_from, least(p.valid_to, e.valid_to) AS valid_to
FROM v p JOIN v e ON e.person_id = p.last_edited_by AND p.valid_from < e.valid_to AND e.valid_from < p.valid_to
"""


def find_incident_periods(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that lasted, such as a faulty job that ran for ten minutes."""
    return repair.incident_periods(people(spark, root))


FIND_INCIDENT_PERIODS_SQL = f"""
WITH c AS (SELECT person_id, valid_to AS ended, date_trunc('minute', valid_to) AS minute
           FROM people_history WHERE valid_to <> {END_SQL}),
l AS (SELECT minute, count(DISTINCT person_id) AS load FROM c GROUP BY 1),
u AS (SELECT CAST(median(load) AS DOUBLE) AS usual_load FROM l),
b AS (SELECT minute, usual_load, minute - lag(minute) OVER (ORDER BY minute) <= INTERVAL 5 MINUTE AS more
      FROM l, u WHERE load >= 10 * usual_load),
n AS (SELECT *, count(*) FILTER (more IS NOT TRUE) OVER (ORDER BY minute) AS no FROM b),
s AS (SELECT no, usual_load, min(minute) AS first, max(minute) AS last FROM n GROUP BY 1, 2)
SELECT min(ended) AS started_at, max(ended) AS ended_at, count(DISTINCT person_id) AS keys_changed, usual_load
FROM s JOIN c ON minute BETWEEN first AND last GROUP BY no, usual_load
"""
