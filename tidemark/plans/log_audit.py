"""Prove that a database's logs are complete: its first full backup, rolled
forward through them, must give every later full backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import recovery as rc
from tidemark.operators.sequence import with_running_max_before
from tidemark.plans.backups import M_SQL
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import read

KEY = ["database_name", "row_key"]


def states_over_time(m: DataFrame, rows: DataFrame) -> DataFrame:
    """What each row of a database held from one log position to the next:
    ``(database_name, row_key, payload, since, until)``, by its first regular
    full and the regular logs after it.

    A change counts from the position of its transaction's commit. Of the changes
    that count by then, the last one logged decides, so a change ends where a
    later one's transaction commits, whichever committed first. All positions are
    covered in one pass over the logs."""
    first = rc.pick_per_database(m, rc.regular("full"), highest=False)
    start = first.select("database_name", F.col("last_seq").alias("start"))
    logs = rc.rows_of(rows, m.where(rc.regular("log")), ["database_name", "is_copy_only"])
    records = rc.one_record_per_position(logs).join(start, "database_name").where("seq > start")
    commits = records.where("op = 'commit'").groupBy("database_name", "txn_id").agg(F.min("seq").alias("committed"))
    commits = commits.withColumnsRenamed({"database_name": "_db", "txn_id": "_txn"})
    changes = records.where(F.col("op").isin(*rc.CHANGE_OPS)).join(commits, F.expr("database_name = _db AND txn_id <=> _txn"))
    changes = changes.select(*KEY, "seq", F.greatest("seq", "committed").alias("since"), F.when(F.col("op") != "delete", F.struct("payload")).alias("held"))
    base = held_rows(rc.rows_of(rows, first, ["database_name"]), KEY).join(start, "database_name")
    base = base.select(*KEY, F.col("start").alias("seq"), F.col("start").alias("since"), F.struct("payload").alias("held"))
    known = base.unionByName(changes).where("row_key IS NOT NULL").select("*", (-F.col("seq")).alias("_back"), (-F.col("since")).alias("_since"))
    # Backwards through the log: the earliest commit among the changes logged later.
    known = with_running_max_before(known, KEY, ["_back"], "_since", "_next").withColumn("until", -F.col("_next"))
    return known.where("held IS NOT NULL AND (until IS NULL OR since < until)").select(*KEY, "held.payload", "since", "until")


def held_rows(rows: DataFrame, by: list[str]) -> DataFrame:
    """The rows that a full backup holds, the last one of each repeated key."""
    kept = rows.where("op = 'row' AND row_key IS NOT NULL").groupBy(*by)
    return kept.agg(F.max_by(F.struct("payload"), "seq").alias("_held")).select(*by, "_held.payload")


def check_fulls_against_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each later full backup against the first one rolled forward to it: keys
    held, missing, surplus and different. The differing rows are written to the
    job's folder with both payloads."""
    m, rows = rc.manifest(read(spark, root, "backup_sets")), read(spark, root, "backup_rows")
    first = rc.pick_per_database(m, rc.regular("full"), highest=False).select("database_name", F.col("last_seq").alias("start"))
    fulls = m.where("kind = 'full'").join(first, "database_name").where("last_seq > start").select("piece_id", "database_name", "last_seq")

    # One short list per database in place of a row per state and full.
    lists = fulls.groupBy("database_name").agg(F.collect_list(F.struct("last_seq", "piece_id")).alias("fulls"))
    states = states_over_time(m, rows).join(lists, "database_name")
    reached = F.filter("fulls", lambda f: (f["last_seq"] >= F.col("since")) & F.coalesce(f["last_seq"] < F.col("until"), F.lit(True)))
    rebuilt = states.select("row_key", F.struct("payload").alias("rebuilt"), F.explode(F.transform(reached, lambda f: f["piece_id"])).alias("piece_id"))
    held = held_rows(rc.rows_of(rows, fulls, []), ["piece_id", "row_key"])
    both = held.select("piece_id", "row_key", F.struct("payload").alias("held")).join(rebuilt, ["piece_id", "row_key"], "full_outer")
    kind = F.expr("CASE WHEN held IS NULL THEN 'missing' WHEN rebuilt IS NULL THEN 'surplus' WHEN NOT held <=> rebuilt THEN 'different' END")
    path = job_dir(spark, "check_fulls_against_logs")
    compared = both.withColumn("kind", kind)
    differing = compared.where("kind IS NOT NULL").select(
        "piece_id", "row_key", "kind", F.col("held.payload").alias("held"), F.col("rebuilt.payload").alias("rebuilt")
    )
    store.write(differing, f"{path}/differing")
    kinds = ("missing", "surplus", "different")
    counts = compared.groupBy("piece_id").agg(F.count("held").alias("held"), *(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    counted = fulls.join(counts, "piece_id", "left")
    return counted.select("piece_id", "database_name", "last_seq", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("held", *kinds)))


CHECK_FULLS_AGAINST_LOGS_SQL = f"""
WITH m AS ({M_SQL}),
f AS (SELECT * FROM m WHERE kind = 'full' AND NOT is_copy_only
      QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY last_seq, piece_id) = 1),
g AS (SELECT m.*, f.last_seq AS start, f.piece_id AS base FROM m JOIN f USING (database_name)
      WHERE m.kind = 'full' AND m.last_seq > f.last_seq),
r AS (SELECT m.database_name, b.* FROM m JOIN backup_rows b USING (piece_id) WHERE m.kind = 'log' AND NOT m.is_copy_only
      QUALIFY row_number() OVER (PARTITION BY m.database_name, b.seq ORDER BY b.piece_id) = 1),
l AS (SELECT g.piece_id AS g, r.* FROM g JOIN r USING (database_name) WHERE r.seq > g.start AND r.seq <= g.last_seq),
a AS (SELECT l.g, l.row_key, l.seq, l.op, l.payload FROM l WHERE op IN ('insert', 'update', 'delete')
      AND EXISTS (SELECT 1 FROM l c WHERE c.g = l.g AND c.op = 'commit' AND c.txn_id IS NOT DISTINCT FROM l.txn_id)
      UNION ALL SELECT g.piece_id, b.row_key, b.seq - 1000000000000, b.op, b.payload FROM g JOIN backup_rows b ON b.piece_id = g.base
      WHERE b.op = 'row'),
s AS (SELECT * FROM (SELECT * FROM a WHERE row_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY g, row_key ORDER BY seq DESC) = 1) WHERE op <> 'delete'),
h AS (SELECT b.* FROM g JOIN backup_rows b USING (piece_id) WHERE b.op = 'row' AND b.row_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY b.piece_id, b.row_key ORDER BY b.seq DESC) = 1),
j AS (SELECT coalesce(h.piece_id, s.g) AS piece_id, h.piece_id IS NOT NULL AS in_h, s.g IS NOT NULL AS in_s,
             h.payload IS DISTINCT FROM s.payload AS differs
      FROM h FULL JOIN s ON h.piece_id = s.g AND h.row_key = s.row_key)
SELECT g.piece_id, g.database_name, g.last_seq, count(*) FILTER (in_h) AS held, count(*) FILTER (in_s AND NOT in_h) AS missing,
       count(*) FILTER (in_h AND NOT in_s) AS surplus, count(*) FILTER (in_h AND in_s AND differs) AS different
FROM g LEFT JOIN j USING (piece_id) GROUP BY 1, 2, 3
"""
