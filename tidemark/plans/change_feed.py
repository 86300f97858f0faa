"""Jobs over the employee change feed: applying it to the versioned table,
validating and deduplicating it, profiling its skew and lateness, and cutting
it into log segments.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import Versioned
from tidemark.operators import feed as feeds
from tidemark.operators import writes
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import employees, read, table_path

SEGMENT_SIZE = 100_000
END_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999'"

VALID_FEED_SQL = """
SELECT DISTINCT * FROM employee_changes
WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
"""


def apply_feed(
    t: Versioned,
    feed: DataFrame,
    commits: DataFrame,
    path: str,
    history_sources: list[str],
) -> Versioned:
    """Apply a change feed to a versioned table and store the outcome under
    ``path``.

    The feed is classified once and stored (``classified/``) with the outcomes of
    its transactions and the end of the version that each row opens, which fixes
    its contents for the rest of the run. Invalid and late rows go to
    ``quarantine/`` with their reason, rows of undecided transactions to
    ``pending/`` for a later run, and rolled-back rows are dropped. Committed
    rows are applied in one pass: closed versions are appended to history and
    the new current table is written. ``applied/`` lists the numbers of the
    changes applied, and the table's description names that folder. It is
    written last, so the table and its progress appear together: wherever a run
    stops, the next one on the last table applies no change twice.
    """
    spark = feed.sparkSession
    if t.applied_paths:
        feed = feed.join(spark.read.schema("change_seq BIGINT").parquet(*t.applied_paths), "change_seq", "left_anti")
    store.write(feeds.classify(feed, t.current, commits, outcome="outcome", until="until"), f"{path}/classified")
    stored = spark.read.parquet(f"{path}/classified").drop("outcome")
    cls = stored.drop("until")
    reason = F.col("reason")
    store.write(cls.where(reason.isin(feeds.INVALID_KEY, feeds.INVALID_OP, feeds.LATE)), f"{path}/quarantine")
    store.write(cls.where(reason == feeds.PENDING).drop("reason"), f"{path}/pending")
    applied = cls.where(reason.isNull()).drop("reason")
    opened = writes.open_versions(t, stored.where(reason.isNull()), "changed_at", "change_seq", "op", until="until")
    result = writes.apply_changes(t, applied, "changed_at", "change_seq", "op", opened=opened)
    # A stored input keeps its history folders; closed versions are appended.
    known = {s.path for s in t.history_sources}
    sources = [*t.history_sources, *[h for h in history_sources if h not in known]]
    done = store.write(applied.select("change_seq"), f"{path}/applied")
    table = replace(result.table.with_tables(history=result.closed), applied_paths=(*t.applied_paths, done))
    return store.save_versioned(table, f"{path}/table", history_sources=sources)


def apply_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The employee current table after the whole feed: redeliveries once,
    invalid and late rows quarantined, committed transactions applied in
    (changed_at, change_seq) order per key, pending ones kept for later."""
    t = employees(spark, root)
    stored = apply_feed(
        t,
        read(spark, root, "employee_changes"),
        read(spark, root, "change_commits"),
        job_dir(spark, "apply_change_feed"),
        [table_path(root, "employee_history")],
    )
    return stored.current


APPLICABLE_FEED_SQL = f"""
SELECT c.* FROM ({VALID_FEED_SQL}) c
JOIN change_commits k ON c.txn_id = k.txn_id AND k.status = 'committed'
LEFT JOIN employee_current e ON c.employee_id = e.employee_id
WHERE e.valid_from IS NULL OR c.changed_at >= e.valid_from
"""

APPLY_CHANGE_FEED_SQL = f"""
WITH a AS ({APPLICABLE_FEED_SQL}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM a) WHERE rn = 1)
SELECT * FROM employee_current WHERE employee_id NOT IN (SELECT employee_id FROM a)
UNION ALL
SELECT employee_id, name, position, department, address, annual_salary, changed_at AS valid_from,
       {END_SQL} AS valid_to
FROM last WHERE op <> 'D'
"""


def validate_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every change that must not be applied, with the reason: a missing key, an
    unknown op, older than the key's current version, a rolled-back or a still
    undecided transaction. ``copies`` counts its deliveries. The rejected rows
    are written whole to the job's folder, as ``quarantine``."""
    feed = read(spark, root, "employee_changes")
    cls = feeds.classify(feed, read(spark, root, "employee_current"), read(spark, root, "change_commits"))
    rejected = store.materialize(
        cls.where(F.col("reason").isNotNull()), f"{job_dir(spark, 'validate_change_feed')}/quarantine"
    )
    copies = feed.groupBy("change_seq").agg(F.count(F.lit(1)).alias("copies"))
    return rejected.select("change_seq", "reason").join(copies, "change_seq").select("change_seq", "reason", "copies")


VALIDATE_CHANGE_FEED_SQL = """
WITH f AS (SELECT change_seq, any_value(txn_id) AS txn_id, any_value(employee_id) AS employee_id,
                  any_value(op) AS op, any_value(changed_at) AS changed_at, count(*) AS copies
           FROM employee_changes GROUP BY change_seq),
c AS (
  SELECT f.change_seq,
    CASE WHEN f.employee_id IS NULL THEN 'null_key'
         WHEN f.op IS NULL OR f.op NOT IN ('I', 'U', 'D') THEN 'bad_op'
         WHEN f.changed_at < e.valid_from THEN 'late'
         WHEN k.status = 'rolled_back' THEN 'rolled_back'
         WHEN k.txn_id IS NULL THEN 'pending' END AS reason, f.copies
  FROM f LEFT JOIN employee_current e ON f.employee_id = e.employee_id
  LEFT JOIN change_commits k ON f.txn_id = k.txn_id)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def dedupe_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per change: redelivered copies dropped, invalid rows kept."""
    return feeds.dedupe(read(spark, root, "employee_changes"))


DEDUPE_CHANGE_FEED_SQL = "SELECT DISTINCT * FROM employee_changes"


def hot_keys_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The employees with the most valid changes (ties at the last place
    kept), their share of all valid changes and their dense rank.

    Counts are one aggregation; only the ``top`` largest counts and the
    total reach the driver, so no global window gathers the keys."""
    counts = feeds.valid_changes(read(spark, root, "employee_changes")).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("changes")
    )
    top_counts = [r[0] for r in counts.select("changes").orderBy(F.desc("changes")).limit(top).collect()]
    if not top_counts:
        return counts.select("employee_id", "changes", F.lit(0.0).alias("share"), F.lit(0).alias("rank")).limit(0)
    total = counts.agg(F.sum("changes")).first()[0]
    levels = sorted(set(top_counts), reverse=True)
    rank = F.lit(None).cast("int")
    for i, level in enumerate(reversed(levels)):
        rank = F.when(F.col("changes") == level, F.lit(len(levels) - i)).otherwise(rank)
    chosen = counts.where(F.col("changes") >= min(top_counts))
    return chosen.select(
        "employee_id",
        "changes",
        (F.col("changes") / F.lit(total)).alias("share"),
        rank.cast("int").alias("rank"),
    )


HOT_KEYS_REPORT_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
c AS (SELECT employee_id, count(*) AS changes FROM f GROUP BY employee_id),
r AS (SELECT *, rank() OVER (ORDER BY changes DESC) AS rk,
             dense_rank() OVER (ORDER BY changes DESC) AS drk FROM c)
SELECT employee_id, changes, changes / (SELECT sum(changes) FROM c) AS share,
       CAST(drk AS INTEGER) AS rank
FROM r WHERE rk <= 10
"""


def approx_changed_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct employees changed per day (HyperLogLog++ sketch,
    about 1% error) and the exact number of valid changes."""
    valid = feeds.valid_changes(read(spark, root, "employee_changes"))
    return valid.groupBy(F.to_date("changed_at").alias("day")).agg(
        F.approx_count_distinct("employee_id", rsd=0.01).alias("keys_estimate"),
        F.count(F.lit(1)).alias("changes"),
    )


def feed_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of arrival delay (seconds from change to
    arrival) and the exact number of rows delayed more than a day."""
    rows = feeds.dedupe(read(spark, root, "employee_changes"))
    lag = (F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) / F.lit(1e6)).alias("lag")
    qs = [0.5, 0.99, 0.999]
    agg = rows.select(lag).agg(
        F.percentile_approx("lag", qs, 1_000_000).alias("p"),
        F.count_if(F.col("lag") > 86400).alias("late_rows"),
    )
    return agg.select(
        F.posexplode("p").alias("i", "lag_seconds"), "late_rows"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("lag_seconds").cast("double").alias("lag_seconds"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def date_add(spark: SparkSession, root: str) -> DataFrame:
    """Change times shifted back a day and forward a millisecond, zone-free."""
    rows = feeds.dedupe(read(spark, root, "employee_changes"))
    return rows.select(
        "change_seq",
        F.timestamp_add("DAY", F.lit(-1), F.col("changed_at")).alias("minus_1_day"),
        F.timestamp_add("MILLISECOND", F.lit(1), F.col("changed_at")).alias("plus_1_ms"),
    )


DATE_ADD_SQL = """
SELECT DISTINCT change_seq, changed_at - INTERVAL 1 DAY AS minus_1_day,
       changed_at + INTERVAL 1 MILLISECOND AS plus_1_ms
FROM employee_changes
"""


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows paired with their transaction's outcome."""
    feed = read(spark, root, "employee_changes")
    commits = read(spark, root, "change_commits")
    return feed.join(commits, "txn_id", "inner").select("change_seq", "employee_id", "op", "status")


JOIN_INNER_SQL = """
SELECT f.change_seq, f.employee_id, f.op, k.status
FROM employee_changes f JOIN change_commits k ON f.txn_id = k.txn_id
"""


def segment_of(seq: str = "change_seq", size: int = SEGMENT_SIZE):
    """First position of the segment ``(a, a + size]`` holding ``seq``."""
    return (F.floor((F.col(seq) - 1) / size) * size).cast("long")


def capture_segments(feed: DataFrame, path: str, size: int = SEGMENT_SIZE, compression: str = "zstd") -> DataFrame:
    """Cut a feed (one row per change) into log segments by position range,
    each written as its own piece under ``path/segments/first_seq=a``, and
    return one manifest row per non-empty segment, counted from the pieces."""
    spark = feed.sparkSession
    pieces = feed.withColumn("first_seq", segment_of("change_seq", size))
    store.write(pieces, f"{path}/segments", ["first_seq"], compression)
    written = spark.read.schema(pieces.schema).parquet(f"{path}/segments")
    return written.groupBy("first_seq").agg(
        (F.col("first_seq") + F.lit(size)).alias("last_seq"),
        F.count(F.lit(1)).alias("rows"),
        F.min("changed_at").alias("min_changed_at"),
        F.max("changed_at").alias("max_changed_at"),
    ).select(F.col("first_seq").cast("long"), "last_seq", "rows", "min_changed_at", "max_changed_at")


def capture_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed cut into log segments of 100,000 positions, each
    holding every change since the previous segment; invalid rows included."""
    path = job_dir(spark, "capture_changes")
    manifest = capture_segments(feeds.dedupe(read(spark, root, "employee_changes")), path)
    store.write(manifest, f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


CAPTURE_CHANGES_SQL = f"""
SELECT CAST(((change_seq - 1) // {SEGMENT_SIZE}) * {SEGMENT_SIZE} AS BIGINT) AS first_seq,
       CAST(((change_seq - 1) // {SEGMENT_SIZE}) * {SEGMENT_SIZE} + {SEGMENT_SIZE} AS BIGINT) AS last_seq,
       count(*) AS rows, min(changed_at) AS min_changed_at, max(changed_at) AS max_changed_at
FROM (SELECT DISTINCT * FROM employee_changes) GROUP BY 1, 2
"""
