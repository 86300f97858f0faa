"""Backup and restore jobs: taking snapshots and change segments of the
employee table, and restoring the databases described by a backup manifest
(``backup_sets``), its contents (``backup_rows``) and requested restore plans
(``restore_steps``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.scalars import checksum
from tidemark.operators import feed as feeds
from tidemark.operators import recovery as rc
from tidemark.operators.sequence import CATALOG, with_neighbors, with_running_sum
from tidemark.plans.change_feed import SEGMENT_SIZE, capture_segments
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import read

M_SQL = "SELECT DISTINCT * FROM backup_sets"


def _m(spark: SparkSession, root: str) -> DataFrame:
    return rc.manifest(read(spark, root, "backup_sets"))


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "backup_rows")


def _pick_sql(where: str, desc: bool = True) -> str:
    d = "DESC" if desc else "ASC"
    return f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY last_seq {d}, piece_id {d}) AS rn
  FROM ({M_SQL}) WHERE {where}) WHERE rn = 1"""


REGULAR_FULL = "kind = 'full' AND NOT is_copy_only"
REGULAR_LOG = "kind = 'log' AND NOT is_copy_only"

# ---------------------------------------------------------------- snapshots


def _manifest_row(piece: DataFrame, kind: str, first_seq: int, last_seq: int, key: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key:
        aggs.append(F.count_distinct(key).alias("keys"))
    return piece.agg(*aggs).select(
        F.lit(kind).alias("kind"),
        F.lit(False).alias("is_copy_only"),
        F.lit(first_seq).cast("long").alias("first_seq"),
        F.lit(last_seq).cast("long").alias("last_seq"),
        *[F.col(a).cast("long") for a in (["rows", "keys"] if key else ["rows"])],
    )


def snapshot_full(spark: SparkSession, root: str) -> DataFrame:
    """A full, zstd-compressed snapshot of the employee table at position 0
    that seeds a chain; its manifest row is written after the piece and
    counted from it."""
    path = job_dir(spark, "snapshot_full")
    store.write(read(spark, root, "employee_current"), f"{path}/pieces/full-0", compression="zstd")
    piece = spark.read.parquet(f"{path}/pieces/full-0")
    store.write(_manifest_row(piece, "full", 0, 0, "employee_id"), f"{path}/manifest/full-0")
    return spark.read.parquet(f"{path}/manifest/full-0")


SNAPSHOT_FULL_SQL = """
SELECT 'full' AS kind, false AS is_copy_only, CAST(0 AS BIGINT) AS first_seq, CAST(0 AS BIGINT) AS last_seq,
       count(*) AS rows, count(DISTINCT employee_id) AS keys
FROM employee_current
"""


def backup_employee_table(spark: SparkSession, root: str) -> DataFrame:
    """Back up the employee table: a full snapshot at position 0 and the
    change feed cut into log segments, each piece compressed and never
    overwritten, the manifest written after all pieces."""
    path = job_dir(spark, "backup_employee_table")
    store.write(read(spark, root, "employee_current"), f"{path}/pieces/full-0", compression="zstd")
    full = _manifest_row(spark.read.parquet(f"{path}/pieces/full-0"), "full", 0, 0, None)
    logs = capture_segments(feeds.dedupe(read(spark, root, "employee_changes")), f"{path}/pieces/log")
    manifest = full.select("kind", "first_seq", "last_seq", "rows", "is_copy_only").unionByName(
        logs.select(
            F.lit("log").alias("kind"), "first_seq", "last_seq", "rows", F.lit(False).alias("is_copy_only")
        )
    )
    store.write(manifest, f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


BACKUP_EMPLOYEE_TABLE_SQL = f"""
SELECT 'full' AS kind, CAST(0 AS BIGINT) AS first_seq, CAST(0 AS BIGINT) AS last_seq, count(*) AS rows,
       false AS is_copy_only FROM employee_current
UNION ALL
SELECT 'log', CAST(((change_seq - 1) // {SEGMENT_SIZE}) * {SEGMENT_SIZE} AS BIGINT),
       CAST(((change_seq - 1) // {SEGMENT_SIZE}) * {SEGMENT_SIZE} + {SEGMENT_SIZE} AS BIGINT), count(*), false
FROM (SELECT DISTINCT * FROM employee_changes) GROUP BY 2, 3
"""


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per database, the cumulative difference of its last regular full
    from its first, as upserts and tombstones."""
    m = _m(spark, root)
    first = rc.pick_per_database(m, rc.regular("full"), highest=False).select("database_name", F.col("piece_id").alias("a"))
    last = rc.pick_per_database(m, rc.regular("full")).select("database_name", F.col("piece_id").alias("b"))
    pairs = first.join(last, "database_name").where(F.col("a") != F.col("b"))
    rows = _rows(spark, root).where(F.col("op") == "row")
    ra = rc.rows_of(rows, pairs.select(F.col("a").alias("piece_id"), "database_name"), ["database_name"])
    rb = rc.rows_of(rows, pairs.select(F.col("b").alias("piece_id"), "database_name"), ["database_name"])
    return rc.diff_entries(ra, rb, ["database_name"])


SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({_pick_sql(REGULAR_FULL, desc=False)}), b AS ({_pick_sql(REGULAR_FULL)}),
p AS (SELECT a.database_name, a.piece_id AS pa, b.piece_id AS pb FROM a JOIN b USING (database_name)
      WHERE a.piece_id <> b.piece_id),
ra AS (SELECT p.database_name, r.row_key, r.payload, true AS present FROM p JOIN backup_rows r
       ON r.piece_id = p.pa WHERE r.op = 'row'),
rb AS (SELECT p.database_name, r.row_key, r.payload, true AS present FROM p JOIN backup_rows r
       ON r.piece_id = p.pb WHERE r.op = 'row')
SELECT coalesce(rb.database_name, ra.database_name) AS database_name,
       CASE WHEN rb.present THEN rb.row_key ELSE ra.row_key END AS row_key,
       CASE WHEN rb.present THEN 'row' ELSE 'tombstone' END AS op, rb.payload
FROM ra FULL OUTER JOIN rb ON ra.database_name = rb.database_name AND ra.row_key = rb.row_key
WHERE rb.present IS NULL OR ra.present IS NULL OR ra.payload IS DISTINCT FROM rb.payload
"""


def copy_only_backup(spark: SparkSession, root: str) -> DataFrame:
    """For every copy-only piece, the differential base and the log cursor
    in force when it was taken: neither moved because of it."""
    m = _m(spark, root)
    before = Window.partitionBy("database_name").orderBy("last_seq").rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("database_name")
    out = m.select(
        "piece_id",
        "kind",
        "is_copy_only",
        F.max(F.when(rc.regular("full"), F.struct("last_seq", "piece_id"))).over(before)["piece_id"].alias("base_before"),
        F.coalesce(
            F.max(F.when(rc.regular("log"), F.col("last_seq"))).over(before),
            F.min(F.when(rc.regular("full"), F.col("last_seq"))).over(whole),
        ).alias("cursor"),
    )
    return out.where(F.col("is_copy_only")).drop("is_copy_only")


COPY_ONLY_BACKUP_SQL = f"""
WITH m AS ({M_SQL})
SELECT p.piece_id, p.kind,
  (SELECT f.piece_id FROM m f WHERE f.database_name = p.database_name AND f.kind = 'full'
     AND NOT f.is_copy_only AND f.last_seq < p.last_seq ORDER BY f.last_seq DESC, f.piece_id DESC LIMIT 1)
    AS base_before,
  coalesce(
    (SELECT max(l.last_seq) FROM m l WHERE l.database_name = p.database_name AND l.kind = 'log'
       AND NOT l.is_copy_only AND l.last_seq < p.last_seq),
    (SELECT min(f.last_seq) FROM m f WHERE f.database_name = p.database_name AND f.kind = 'full'
       AND NOT f.is_copy_only)) AS cursor
FROM m p WHERE p.is_copy_only
"""

# ---------------------------------------------------------------- restores


def restore_full(spark: SparkSession, root: str) -> DataFrame:
    """Each database as of its latest full snapshot, regular or copy-only."""
    latest = rc.pick_per_database(_m(spark, root), F.col("kind") == "full")
    rows = rc.rows_of(_rows(spark, root).where(F.col("op") == "row"), latest, ["database_name"])
    return rows.select("database_name", "row_key", "payload", "seq")


RESTORE_FULL_SQL = f"""
WITH f AS ({_pick_sql("kind = 'full'")})
SELECT f.database_name, r.row_key, r.payload, r.seq FROM f JOIN backup_rows r ON r.piece_id = f.piece_id
WHERE r.op = 'row'
"""


def restore_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each database's latest differential applied to its own base full."""
    m = _m(spark, root)
    d = rc.pick_per_database(m, F.col("kind") == "diff")
    rows = _rows(spark, root)
    base = rc.rows_of(
        rows.where(F.col("op") == "row"),
        d.select(F.col("base_piece_id").alias("piece_id"), "database_name"),
        ["database_name"],
    )
    entries = rc.rows_of(rows, d.select("piece_id", "database_name"), ["database_name"])
    kept = base.join(entries.select("database_name", "row_key"), ["database_name", "row_key"], "left_anti")
    upserts = entries.where(F.col("op") == "row")
    cols = ["database_name", "row_key", "payload", "seq"]
    return kept.select(*cols).unionByName(upserts.select(*cols))


RESTORE_DIFF_SQL = f"""
WITH d AS ({_pick_sql("kind = 'diff'")}),
base AS (SELECT d.database_name, r.row_key, r.payload, r.seq FROM d JOIN backup_rows r
         ON r.piece_id = d.base_piece_id WHERE r.op = 'row'),
e AS (SELECT d.database_name, r.row_key, r.op, r.payload, r.seq FROM d JOIN backup_rows r ON r.piece_id = d.piece_id)
SELECT * FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.database_name = b.database_name AND e.row_key = b.row_key)
UNION ALL SELECT database_name, row_key, payload, seq FROM e WHERE op = 'row'
"""


def replay_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each database rolled forward from its first regular full through
    every regular log: committed changes only, the last change per key wins."""
    m = _m(spark, root)
    rows = _rows(spark, root)
    start = rc.pick_per_database(m, rc.regular("full"), highest=False)
    base = rc.rows_of(rows.where(F.col("op") == "row"), start, ["database_name"])
    logs = m.where(rc.regular("log")).join(
        start.select("database_name", F.col("last_seq").alias("_p")), "database_name"
    )
    recs = rc.rows_of(rows, logs, ["database_name", "_p"]).where(F.col("seq") > F.col("_p"))
    changes = rc.committed_records(recs, ["database_name"])
    cols = ["database_name", "row_key", "op", "payload", "seq"]
    contributions = base.select(*cols).unionByName(changes.select(*cols)).withColumn("rank", F.lit(0))
    return rc.state_from(contributions, ["database_name", "row_key"])


REPLAY_CHANGES_SQL = f"""
WITH f AS ({_pick_sql(REGULAR_FULL, desc=False)}),
recs AS (SELECT f.database_name, r.* FROM f JOIN ({M_SQL}) l ON l.database_name = f.database_name
         AND l.kind = 'log' AND NOT l.is_copy_only JOIN backup_rows r ON r.piece_id = l.piece_id
         WHERE r.seq > f.last_seq),
c AS (SELECT DISTINCT database_name, txn_id FROM recs WHERE op = 'commit'),
ch AS (SELECT recs.* FROM recs JOIN c USING (database_name, txn_id) WHERE op IN ('insert', 'update', 'delete')),
allc AS (
  SELECT f.database_name, r.row_key, r.payload, r.seq, r.op FROM f JOIN backup_rows r ON r.piece_id = f.piece_id
  WHERE r.op = 'row'
  UNION ALL SELECT database_name, row_key, payload, seq, op FROM ch),
l AS (SELECT *, row_number() OVER (PARTITION BY database_name, row_key ORDER BY seq DESC) AS rn FROM allc)
SELECT database_name, row_key, payload, seq FROM l WHERE rn = 1 AND op <> 'delete'
"""


def recover_committed(spark: SparkSession, root: str) -> DataFrame:
    """Every logged transaction classified as committed, aborted or in
    flight, with its number of change records. Records without a transaction
    count as one transaction."""
    m = _m(spark, root)
    recs = rc.one_record_per_position(
        rc.rows_of(_rows(spark, root), m.where(F.col("kind") == "log"), ["database_name", "is_copy_only"])
    )
    per_txn = recs.groupBy("database_name", "txn_id").agg(
        F.bool_or(F.col("op") == "commit").alias("_c"),
        F.bool_or(F.col("op") == "abort").alias("_a"),
        F.count_if(F.col("op").isin(*rc.CHANGE_OPS)).cast("long").alias("changes"),
    )
    outcome = F.when(F.col("_c"), "committed").when(F.col("_a"), "aborted").otherwise("in_flight")
    return per_txn.select("database_name", "txn_id", outcome.alias("outcome"), "changes")


RECOVER_COMMITTED_SQL = f"""
WITH recs AS (
  SELECT DISTINCT ON (l.database_name, r.seq) l.database_name, r.seq, r.op, r.txn_id
  FROM ({M_SQL}) l JOIN backup_rows r ON r.piece_id = l.piece_id WHERE l.kind = 'log'
  ORDER BY l.database_name, r.seq, l.is_copy_only, r.piece_id),
t AS (SELECT database_name, txn_id, bool_or(op = 'commit') AS c, bool_or(op = 'abort') AS a,
             count(*) FILTER (WHERE op IN ('insert', 'update', 'delete')) AS changes
      FROM recs GROUP BY 1, 2)
SELECT database_name, txn_id,
       CASE WHEN c THEN 'committed' WHEN a THEN 'aborted' ELSE 'in_flight' END AS outcome, changes
FROM t
"""


def verify_backup_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each piece's claimed row count against the rows it actually holds."""
    m = _m(spark, root)
    actual = _rows(spark, root).groupBy("piece_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    j = m.join(actual, "piece_id", "left")
    n = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    return j.select(
        "piece_id", "database_name", F.col("row_count").alias("claimed"), n.alias("actual"),
        (F.col("row_count") == n).alias("ok"),
    )


VERIFY_BACKUP_PIECES_SQL = f"""
WITH a AS (SELECT piece_id, count(*) AS n FROM backup_rows GROUP BY 1)
SELECT m.piece_id, m.database_name, m.row_count AS claimed, coalesce(a.n, 0) AS actual,
       m.row_count = coalesce(a.n, 0) AS ok
FROM ({M_SQL}) m LEFT JOIN a USING (piece_id)
"""


def plan_restore(spark: SparkSession, root: str) -> DataFrame:
    """Per database, the shortest valid set of pieces restoring it to its
    last captured position: the latest regular full, its latest diff if any,
    then the chain of regular logs from there."""
    m = _m(spark, root)
    base = rc.pick_per_database(m, rc.regular("full"))
    diffs = m.where(F.col("kind") == "diff").join(
        base.select("database_name", F.col("piece_id").alias("_base")), "database_name"
    ).where(F.col("base_piece_id") == F.col("_base"))
    diff = rc.pick_per_database(diffs.drop("_base"), F.lit(True))
    cols = ["database_name", "piece_id", "kind", "last_seq"]
    head = base.select(*cols, F.lit(1).alias("_o")).unionByName(diff.select(*cols, F.lit(2).alias("_o")))
    start = head.groupBy("database_name").agg(F.max_by("last_seq", "_o").alias("position"))
    logs = rc.log_chain(m, start).select(*cols, F.lit(3).alias("_o"))
    chosen = head.unionByName(logs)
    numbered = rc.step_numbers(chosen, ["database_name"], ["_o", "last_seq", "piece_id"], "step_no")
    return numbered.select("database_name", "step_no", "piece_id", "kind")


PLAN_RESTORE_SQL = f"""
WITH RECURSIVE m AS ({M_SQL}),
base AS ({_pick_sql(REGULAR_FULL)}),
d AS (SELECT * FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.database_name ORDER BY m.last_seq DESC, m.piece_id DESC) rn2
        FROM m JOIN base b ON m.database_name = b.database_name AND m.kind = 'diff'
         AND m.base_piece_id = b.piece_id) WHERE rn2 = 1),
start AS (SELECT b.database_name, coalesce(d.last_seq, b.last_seq) AS p, d.piece_id IS NOT NULL AS has_diff
          FROM base b LEFT JOIN d ON b.database_name = d.database_name),
tgt AS (SELECT database_name, max(last_seq) AS t FROM m WHERE {REGULAR_LOG} GROUP BY 1),
chain(database_name, piece_id, p, n) AS (
  SELECT database_name, CAST(NULL AS BIGINT), p, 0 FROM start
  UNION ALL
  SELECT c.database_name, l.piece_id, l.last_seq, c.n + 1
  FROM chain c JOIN m l ON l.database_name = c.database_name AND l.kind = 'log' AND NOT l.is_copy_only
   AND l.first_seq <= c.p AND c.p < l.last_seq
  JOIN tgt ON tgt.database_name = c.database_name WHERE c.p < tgt.t)
SELECT database_name, CAST(1 AS INTEGER) AS step_no, piece_id, kind FROM base
UNION ALL SELECT database_name, CAST(2 AS INTEGER), piece_id, kind FROM d
UNION ALL SELECT c.database_name, CAST(c.n + CASE WHEN s.has_diff THEN 2 ELSE 1 END AS INTEGER), c.piece_id, 'log'
FROM chain c JOIN start s ON c.database_name = s.database_name WHERE c.n > 0
"""

STEPS_SQL = f"""
j AS (SELECT s.plan_id, s.step_no, s.piece_id, s.stop_seq, m.database_name, m.kind, m.first_seq, m.last_seq,
             m.base_piece_id
      FROM (SELECT DISTINCT * FROM restore_steps) s LEFT JOIN ({M_SQL}) m ON s.piece_id = m.piece_id),
p AS (SELECT j.*, b.piece_id AS base_piece,
             max(j.last_seq) OVER (PARTITION BY j.plan_id ORDER BY j.step_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position
      FROM j LEFT JOIN (SELECT plan_id, piece_id FROM j WHERE step_no = 1) b ON j.plan_id = b.plan_id),
st AS (SELECT *, CASE WHEN kind IS NULL THEN 'missing'
                      WHEN step_no = 1 THEN CASE WHEN kind = 'full' THEN 'ok' ELSE 'not_full' END
                      WHEN kind = 'full' THEN 'bad_step'
                      WHEN kind = 'diff' THEN CASE WHEN base_piece_id IS DISTINCT FROM base_piece THEN 'bad_base'
                                                   WHEN last_seq <= position THEN 'stale' ELSE 'ok' END
                      WHEN kind = 'log' THEN CASE WHEN first_seq > position THEN 'gap'
                                                  WHEN last_seq <= position THEN 'stale' ELSE 'ok' END
                      ELSE 'bad_step' END AS status FROM p),
f AS (SELECT *, sum(CASE WHEN status <> 'ok' THEN 1 ELSE 0 END) OVER (PARTITION BY plan_id ORDER BY step_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS faults FROM st),
upto AS (SELECT * FROM f WHERE faults - CASE WHEN status <> 'ok' THEN 1 ELSE 0 END = 0),
ok AS (SELECT plan_id, max(CASE WHEN status <> 'ok' THEN 1 ELSE 0 END) = 0 AS plan_ok FROM upto GROUP BY 1)
"""


def validate_chain(spark: SparkSession, root: str) -> DataFrame:
    """Requested restore plans checked against the manifest before any data
    is read: each plan's steps up to its first fault (a missing or misplaced
    full, a diff on another base or older than the position, a log that
    leaves a gap or is stale), with the position reached before each step."""
    steps = read(spark, root, "restore_steps")
    return rc.validate_chain(steps, _m(spark, root)).select("plan_id", "step_no", "piece_id", "position", "status")


VALIDATE_CHAIN_SQL = f"""
WITH {STEPS_SQL}
SELECT plan_id, step_no, piece_id, position, status FROM upto
"""


def restore_plans(
    steps: DataFrame, m: DataFrame, rows: DataFrame, to_stop: bool, stage: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Restore every valid plan; returns ``(state, checked_steps)``.

    The base full's rows, each diff's entries and each log's records after
    the position reached become contributions ordered by (diffs applied so
    far, position, kind): a diff replaces what came before it and later
    logs override it. Log records apply only when their transaction's
    commit marker is among the plan's contributed records. With
    ``to_stop``, records after the plan's ``stop_seq`` are ignored,
    commit markers included. Plans whose base or differential ends past it
    can't be restored to that position: their steps get a status that says so.
    With ``stage``, the checked plan steps are written there once and read
    back, so the row-level joins and the reports share one validation."""
    checked = rc.validate_chain(steps, m)
    stops = steps.dropDuplicates(["plan_id", "step_no"]).select("plan_id", "step_no", "stop_seq")
    checked = checked.join(stops, ["plan_id", "step_no"])
    if to_stop:
        past = F.coalesce((F.col("kind") != "log") & (F.col("last_seq") > F.col("stop_seq")), F.lit(False))
        late = checked.where(past).select("plan_id", F.lit(True).alias("_late")).distinct()
        checked = checked.where(F.col("stop_seq").isNotNull()).join(late, "plan_id", "left").withColumns(
            {
                "status": F.when(past & (F.col("status") == "ok"), "past_stop").otherwise(F.col("status")),
                "plan_ok": F.col("plan_ok") & F.col("_late").isNull(),
            }
        ).drop("_late")
    if stage:
        store.write(checked, stage)
        checked = steps.sparkSession.read.parquet(stage)
    good = checked.where(F.col("plan_ok"))
    good = good.withColumn("_is_diff", (F.col("kind") == "diff").cast("int"))
    good = with_running_sum(good, ["plan_id"], ["step_no"], "_is_diff", "epoch", CATALOG)
    plan_steps = good.select("piece_id", "plan_id", "kind", "position", "last_seq", "stop_seq", "epoch")
    contrib = rows.join(plan_steps, "piece_id")
    in_log = (F.col("seq") > F.col("position")) & (F.col("seq") <= F.col("last_seq"))
    if to_stop:
        in_log = in_log & (F.col("seq") <= F.col("stop_seq"))
    logs = contrib.where((F.col("kind") == "log") & in_log)
    changes = rc.committed_records(logs, ["plan_id"]).withColumn("rank", F.lit(1))
    base = contrib.where((F.col("kind") == "full") & (F.col("op") == "row")).withColumn("rank", F.lit(0))
    diffs = contrib.where(F.col("kind") == "diff").withColumn("rank", F.lit(2))
    cols = ["plan_id", "row_key", "op", "payload", "seq", "epoch", "rank"]
    contributions = base.select(*cols).unionByName(diffs.select(*cols)).unionByName(changes.select(*cols))
    state = rc.state_from(contributions, ["plan_id", "row_key"], ("epoch", "seq", "rank"))
    return state, checked


def _restore_and_store(spark: SparkSession, root: str, job: str, to_stop: bool) -> DataFrame:
    path = job_dir(spark, job)
    state, checked = restore_plans(
        read(spark, root, "restore_steps"), _m(spark, root), _rows(spark, root), to_stop, f"{path}/_checked_steps"
    )
    store.write(checked.where(~F.col("plan_ok")), f"{path}/_faulty_plans")
    store.write(state, f"{path}/restored", ["plan_id"])
    restored = spark.read.schema("row_key STRING, payload STRING, seq BIGINT, plan_id BIGINT").parquet(
        f"{path}/restored"
    )
    verified = restored.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_key").alias("keys"),
        checksum(["row_key", "payload", "seq"]).alias("checksum"),
    ).withColumn("ok", F.col("rows") == F.col("keys"))
    store.write(verified, f"{path}/_verified")
    store.write_json_line(spark, f"{path}/_description", {"kind": "restore", "retention_enabled": False})
    return restored.select("plan_id", "row_key", "payload", "seq")


def restore_database(spark: SparkSession, root: str) -> DataFrame:
    """Restore every requested plan that passes the chain check: base full,
    then diff and logs, committed work only; the restored tables are
    written per plan and their row counts verified."""
    return _restore_and_store(spark, root, "restore_database", to_stop=False)


RESTORE_CONTRIB_SQL = """
g AS (SELECT u.*, sum(CASE WHEN kind = 'diff' THEN 1 ELSE 0 END) OVER (PARTITION BY u.plan_id ORDER BY step_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch
      FROM upto u JOIN ok ON u.plan_id = ok.plan_id AND ok.plan_ok WHERE {plan_filter}),
lr AS (SELECT g.plan_id, g.epoch, r.* FROM g JOIN backup_rows r ON r.piece_id = g.piece_id
       WHERE g.kind = 'log' AND r.seq > g.position AND r.seq <= g.last_seq {stop_filter}),
cm AS (SELECT DISTINCT plan_id, txn_id FROM lr WHERE op = 'commit'),
c AS (
  SELECT g.plan_id, r.row_key, r.op, r.payload, r.seq, g.epoch, 0 AS rank FROM g JOIN backup_rows r
  ON r.piece_id = g.piece_id WHERE g.kind = 'full' AND r.op = 'row'
  UNION ALL SELECT g.plan_id, r.row_key, r.op, r.payload, r.seq, g.epoch, 2 FROM g JOIN backup_rows r
  ON r.piece_id = g.piece_id WHERE g.kind = 'diff'
  UNION ALL SELECT lr.plan_id, lr.row_key, lr.op, lr.payload, lr.seq, lr.epoch, 1 FROM lr
  JOIN cm ON lr.plan_id = cm.plan_id AND lr.txn_id = cm.txn_id WHERE lr.op IN ('insert', 'update', 'delete')),
l AS (SELECT *, row_number() OVER (PARTITION BY plan_id, row_key ORDER BY epoch DESC, seq DESC, rank DESC) AS rn
      FROM c)
SELECT plan_id, row_key, payload, seq FROM l WHERE rn = 1 AND op NOT IN ('delete', 'tombstone')
"""

RESTORE_DATABASE_SQL = f"""
WITH {STEPS_SQL},
{RESTORE_CONTRIB_SQL.format(plan_filter='true', stop_filter='')}
"""


def restore_to_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Restore each plan that names a stop position to that position:
    records after it (commit markers included) are ignored, so work
    committed later is discarded. The restored tables are written with
    history retention turned off."""
    return _restore_and_store(spark, root, "restore_to_point_in_time", to_stop=True)


RESTORE_TO_POINT_IN_TIME_SQL = f"""
WITH {STEPS_SQL},
{RESTORE_CONTRIB_SQL.format(
    plan_filter="u.stop_seq IS NOT NULL AND u.plan_id IN (SELECT plan_id FROM j WHERE step_no = 1 "
                "AND last_seq <= stop_seq)",
    stop_filter='AND r.seq <= g.stop_seq')}
"""


def restore_agreement(state: DataFrame, checked: DataFrame) -> DataFrame:
    """Per valid plan: ``plan_id, database_name, end_seq, restored_rows`` and
    ``agrees``, whether every plan of the database that ends at the same
    position restores the same set of ``(row_key, payload)``."""
    plans = checked.where(F.col("plan_ok")).groupBy("plan_id").agg(
        F.first("database_name", ignorenulls=True).alias("database_name"), F.max_by("last_seq", "step_no").alias("end_seq")
    )
    sums = state.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"), checksum(["row_key", "payload"]).alias("sum"))
    each = plans.join(sums, "plan_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    content = F.struct("n", F.coalesce(F.col("sum").cast("string"), F.lit("")).alias("sum"))
    same = each.groupBy("database_name", "end_seq").agg((F.min(content) == F.max(content)).alias("agrees"))
    return each.join(same, ["database_name", "end_seq"]).select(
        "plan_id", "database_name", "end_seq", F.col("n").alias("restored_rows"), "agrees"
    )


def restore_differences(state: DataFrame, agreement: DataFrame) -> DataFrame:
    """Rows that some plans of a disagreeing group restore and others do not:
    each with the number of plans that ``have`` it and that ``lack`` it."""
    group = ["database_name", "end_seq"]
    differing = agreement.where(~F.col("agrees")).select("plan_id", *group)
    plans = differing.groupBy(*group).agg(F.count(F.lit(1)).alias("plans"))
    rows = state.join(differing, "plan_id").groupBy(*group, "row_key", "payload").agg(F.count_distinct("plan_id").alias("have"))
    return rows.join(plans, group).where(F.col("have") < F.col("plans")).select(
        *group, "row_key", "payload", "have", (F.col("plans") - F.col("have")).alias("lack")
    )


def verify_restored_table(spark: SparkSession, root: str) -> DataFrame:
    """Restores must agree: every valid plan without a stop position, with the
    number of rows it restores and whether it gives the same rows as the other
    plans of its database that end at the same position. Rows that differ are
    written to the job's folder, as ``differences``."""
    path = job_dir(spark, "verify_restored_table")
    steps = read(spark, root, "restore_steps").where(F.col("stop_seq").isNull())
    state, checked = restore_plans(steps, _m(spark, root), _rows(spark, root), to_stop=False, stage=f"{path}/_checked_steps")
    state = store.materialize(state.select("plan_id", "row_key", "payload"), f"{path}/restored")
    agreement = store.materialize(restore_agreement(state, checked), f"{path}/agreement")
    store.write(restore_differences(state, agreement), f"{path}/differences")
    return agreement


VERIFY_RESTORED_TABLE_SQL = f"""
WITH {STEPS_SQL},
ends AS (SELECT u.plan_id, any_value(u.database_name) AS database_name, max(u.last_seq) AS end_seq
         FROM upto u JOIN ok ON u.plan_id = ok.plan_id WHERE ok.plan_ok AND u.stop_seq IS NULL GROUP BY 1),
restored AS ({RESTORE_DATABASE_SQL}),
each AS (SELECT e.*, count(r.plan_id) AS restored_rows,
                coalesce(string_agg(hash(r.row_key, r.payload), ',' ORDER BY hash(r.row_key, r.payload)), '') AS content
         FROM ends e LEFT JOIN restored r ON r.plan_id = e.plan_id GROUP BY ALL)
SELECT plan_id, database_name, end_seq, restored_rows,
       min(content) OVER g = max(content) OVER g AS agrees
FROM each WINDOW g AS (PARTITION BY database_name, end_seq)
"""


def log_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in each database's chain of regular logs, in ``last_seq``
    order: a log that starts after the previous one ended (``gap``: changes
    in between are in no log) or before it (``overlap``). A database with a
    gap cannot be rolled forward across it."""
    m = _m(spark, root)
    logs = m.where(rc.regular("log"))
    nb = with_neighbors(
        logs, ["database_name"], ["last_seq", "piece_id"], previous={"prev_last_seq": "last_seq"}, slicing=CATALOG
    )
    kind = F.when(F.col("first_seq") > F.col("prev_last_seq"), "gap").when(
        F.col("first_seq") < F.col("prev_last_seq"), "overlap"
    )
    return nb.where(F.col("_has_prev")).select(
        "database_name", "piece_id", "prev_last_seq", "first_seq", "last_seq", kind.alias("break")
    ).where(F.col("break").isNotNull())


LOG_CHAIN_BREAKS_SQL = f"""
WITH l AS (
  SELECT database_name, piece_id, first_seq, last_seq,
         lag(last_seq) OVER (PARTITION BY database_name ORDER BY last_seq, piece_id) AS prev_last_seq
  FROM ({M_SQL}) WHERE {REGULAR_LOG})
SELECT database_name, piece_id, prev_last_seq, first_seq, last_seq,
       CASE WHEN first_seq > prev_last_seq THEN 'gap' ELSE 'overlap' END AS break
FROM l WHERE prev_last_seq IS NOT NULL AND first_seq <> prev_last_seq
"""


def history_from_full_backups(spark: SparkSession, root: str) -> DataFrame:
    """Each database's history as its full backups show it: the values that a
    row held from one backup until the first that shows something else."""
    order = Window.partitionBy("database_name").orderBy("last_seq", "piece_id")
    fulls = _m(spark, root).where("kind = 'full'").select(
        "piece_id", "database_name", "last_seq", F.row_number().over(order).alias("no"), F.lead("last_seq").over(order).alias("next_seq")
    )
    rows = _rows(spark, root).where("op = 'row' AND row_key IS NOT NULL").join(fulls, "piece_id")
    shown = rows.groupBy("database_name", "row_key", "no").agg(
        F.max(F.struct("seq", "payload", "last_seq", "next_seq")).alias("r")
    ).select("database_name", "row_key", "no", "r.*")
    # A key has at most one row per full backup, so its window is short.
    key = Window.partitionBy("database_name", "row_key").orderBy("no")
    goes_on = (F.lag("no").over(key) == F.col("no") - 1) & F.lag("payload").over(key).eqNullSafe(F.col("payload"))
    runs = shown.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(key))
    versions = runs.groupBy("database_name", "row_key", "run").agg(
        F.first("payload").alias("payload"), F.min("last_seq").alias("from_seq"), F.max(F.struct("no", "next_seq"))["next_seq"].alias("to_seq")
    )
    return versions.drop("run")


HISTORY_FROM_FULL_BACKUPS_SQL = f"""
WITH p AS (SELECT piece_id, database_name, last_seq, row_number() OVER w AS no, lead(last_seq) OVER w AS next_seq
           FROM ({M_SQL}) WHERE kind = 'full' WINDOW w AS (PARTITION BY database_name ORDER BY last_seq, piece_id)),
r AS (SELECT DISTINCT ON (piece_id, row_key) p.*, row_key, payload FROM backup_rows JOIN p USING (piece_id)
      WHERE op = 'row' AND row_key IS NOT NULL ORDER BY piece_id, row_key, seq DESC),
s AS (SELECT *, no - row_number() OVER (PARTITION BY database_name, row_key, payload ORDER BY no) AS run FROM r)
SELECT database_name, row_key, payload, min(last_seq) AS from_seq, last(next_seq ORDER BY no) AS to_seq
FROM s GROUP BY database_name, row_key, payload, run
"""
