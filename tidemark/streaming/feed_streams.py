"""Streaming jobs over arriving change feeds and history appends.

Sources are file streams: a folder (or glob) that receives Parquet files as
the feed arrives. Every job restarts from its checkpoint folder, and its
``foreachBatch`` outputs go through ``BatchLog`` so a re-run batch is
applied once. After the whole input has been consumed, each job's result
equals its batch counterpart however the input was cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import Versioned
from tidemark.operators import feed as feeds
from tidemark.operators import writes
from tidemark.plans.change_feed import SEGMENT_SIZE, segment_of
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import EMPLOYEE, SCHEMAS, employees, people, read, table_path
from tidemark.streaming.batch_log import BatchLog

FEED = SCHEMAS["employee_changes"]
CLASSIFIED = f"{FEED}, reason STRING"
#: Closed versions that a batch adds (``_n`` above zero) or takes back.
CLOSED = f"{EMPLOYEE}, _n BIGINT"
BUCKET_STATE = f"{EMPLOYEE}, _seq BIGINT, _live BOOLEAN"


def _source(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def table_glob(root: str, name: str) -> str:
    """A stream source over one table file of a folder of tables."""
    return table_path(root, name)[:-1] + "[t]"


# ------------------------------------------------------------ feed application


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _net(closed: DataFrame) -> DataFrame:
    return closed.groupBy(*[c for c in closed.columns if c != "_n"]).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def closed_versions(closed: DataFrame) -> DataFrame:
    """The versions left of those that batches added and took back. Rows are only
    shuffled if any was taken back."""
    if not closed.where("_n < 0").isEmpty():
        closed = _net(closed)
    return closed.withColumn("_n", F.explode(F.expr("sequence(1L, _n)"))).drop("_n")


def apply_feed_stream(
    spark: SparkSession,
    source: str,
    base: Versioned,
    commits: DataFrame,
    out: str,
    max_files: int | None = None,
    buckets: int | None = None,
) -> Versioned:
    """Apply an arriving change feed to a versioned table, batch by batch.

    Each micro-batch is joined by the rows whose transactions were undecided so
    far, classified against the *starting* table and the transaction outcomes,
    and stored once under ``out`` with the reason why a row is not applied.
    Transactions decided since the last batch are applied at the end of a run,
    so a restart without new feed files takes them in too.

    The current table is kept in hash buckets of the key: per key the last
    change in ``(changed_at, change_seq)`` order and whether it left the key
    live. A batch rewrites only the buckets that it touches; its marker maps
    every bucket to the folder with its latest state. A change that arrives
    again or out of order is not the key's last and leaves that state as it is.

    Each batch appends the versions that it closed to ``closed``, which follow from
    the keys' states before the batch. Where a change came out of order, it also
    takes back the versions that the change split; only then are earlier changes
    read again, and only those of such keys are used. The table
    after the run is stored in a new folder under ``out``/tables and returned.
    """
    log = BatchLog(out)
    key = "employee_id"
    cols = base.current.columns
    n = buckets or int(spark.conf.get("spark.tidemark.streamBuckets", "64"))
    base_state = feeds.starting_states(base.current)
    last = log.latest(spark)

    def bucket_paths() -> dict[int, str]:
        return {int(b): p for b, p in last["meta"]["buckets"].items()} if last else {}

    def bucket_state(wanted: list[int]) -> DataFrame:
        paths = bucket_paths()
        state = base_state.where(_bucket_of(key, n).isin([b for b in wanted if b not in paths]))
        stored = [f"{paths[b]}/state/bucket={b}" for b in wanted if b in paths]
        return state.unionByName(spark.read.schema(BUCKET_STATE).parquet(*stored)) if stored else state

    def undecided() -> DataFrame:
        rows = spark.read.schema(CLASSIFIED).parquet(f"{last['path']}/classified")
        return rows.where(F.col("reason") == feeds.PENDING).drop("reason")

    def closed_by(changes: DataFrame, n: int, start: Versioned = base) -> DataFrame:
        closed = writes.apply_changes(start, changes, "changed_at", "change_seq", "op").closed
        return closed.select(*cols, F.lit(n).cast("long").alias("_n"))

    def newly_closed(ready: DataFrame, before: DataFrame, work: str) -> DataFrame:
        """What the changes add to the closed versions of their keys, and take from
        them. ``before`` holds the keys' states without these changes."""
        place = F.struct(F.col("valid_from").alias("at"), F.col("_seq").alias("seq"))
        reached = before.select(key, place.alias("_reached"))
        now = F.struct(F.col("changed_at").alias("at"), F.col("change_seq").alias("seq"))
        behind = store.materialize(ready.join(reached, key).where(now <= F.col("_reached")).select(key).distinct(), work)
        states = base.with_tables(current=before.where("_live").select(*cols))
        closed = closed_by(ready.join(behind, key, "left_anti"), 1, states)
        if behind.isEmpty():
            return closed
        ready = ready.join(behind, key, "left_semi")
        applied = log.read_all(spark, "classified", CLASSIFIED).drop("batch_id").where(F.col("reason").isNull())
        # A change may come again in a later batch, but only once within each.
        earlier = feeds.dedupe(applied.join(ready.select(key).distinct(), key, "left_semi").select(*ready.columns))
        both = feeds.dedupe(earlier.unionByName(ready))
        return _net(closed.unionByName(closed_by(both, 1)).unionByName(closed_by(earlier, -1)))

    def advance(rows: DataFrame, batch_id: int, step: int = 0) -> None:
        nonlocal last
        attempt = log.new_attempt(batch_id)
        classified = store.materialize(feeds.classify(rows, base.current, commits), f"{attempt}/classified")
        ready = classified.where(F.col("reason").isNull())
        # At most ``n`` bucket numbers reach the driver.
        touched = sorted(r[0] for r in ready.select(_bucket_of(key, n)).distinct().collect())
        before = bucket_state(touched)
        if touched:
            state = feeds.newest_states(before.unionByName(feeds.states_after(ready, cols)))
            store.write(state.withColumn("bucket", _bucket_of(key, n)), f"{attempt}/state", ["bucket"])
        paths = bucket_paths() | {b: attempt for b in touched}
        closed = newly_closed(ready, before, f"{attempt}/behind")
        last = log.commit(spark, batch_id, {"closed": closed}, attempt, {"buckets": {str(b): p for b, p in paths.items()}}, step)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(spark, batch_id):
            advance(batch.unionByName(undecided()) if last else batch, batch_id)

    _run(_source(spark, source, FEED, max_files).writeStream.foreachBatch(process), f"{out}/_checkpoint")
    if last and not undecided().join(commits, "txn_id", "left_semi").isEmpty():
        advance(undecided(), last["batch"], last["step"] + 1)

    current = bucket_state(list(range(n))).where("_live").select(*cols)
    closed = closed_versions(log.read_all(spark, "closed", CLOSED).drop("batch_id"))
    table = base.with_tables(current=current, history=base.history_rows().unionByName(closed))
    return store.save_versioned(table, f"{out}/tables/{uuid.uuid4().hex}")


def apply_change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The employee change feed applied as a stream, which stores the table with
    its history; the final current table equals the batch job's."""
    return apply_feed_stream(
        spark,
        table_glob(root, "employee_changes"),
        employees(spark, root),
        read(spark, root, "change_commits"),
        job_dir(spark, "apply_change_feed_stream"),
    ).current


# ------------------------------------------------------------ change volume


def change_volume(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running count of valid changes and distinct employees per hour and
    operation. Copies are dropped by a stateful deduplication on the change
    sequence number; counts per (hour, op, employee) are kept in the
    streaming state and each batch's updated counts are logged; the result
    takes every group's latest count."""
    stream = _source(spark, source, FEED, max_files)
    valid = stream.dropDuplicates(["change_seq"]).where(feeds.is_valid())
    ts = F.col("changed_at")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    counts = valid.groupBy(hour.alias("hour"), "op", "employee_id").agg(F.count(F.lit(1)).alias("n"))
    log = BatchLog(out)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(spark, batch_id):
            log.commit(spark, batch_id, {"counts": batch})

    _run(counts.writeStream.outputMode("update").foreachBatch(process), f"{out}/_checkpoint")
    logged = log.read_all(spark, "counts", "hour TIMESTAMP_NTZ, op STRING, employee_id BIGINT, n BIGINT")
    latest = logged.groupBy("hour", "op", "employee_id").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.groupBy("hour", "op").agg(
        F.sum("n").cast("long").alias("changes"), F.count(F.lit(1)).alias("keys")
    )


def change_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Changes and distinct employees per hour and operation, as the feed
    arrives."""
    return change_volume(spark, table_glob(root, "employee_changes"), job_dir(spark, "change_volume_stream"))


CHANGE_VOLUME_STREAM_SQL = """
SELECT date_trunc('hour', changed_at) AS hour, op, count(*) AS changes, count(DISTINCT employee_id) AS keys
FROM (SELECT DISTINCT * FROM employee_changes)
WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D') GROUP BY 1, 2
"""

# ------------------------------------------------------------ log segments


def capture_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Write log segments continuously: each batch's new changes (copies
    dropped by a stateful deduplication) are written as pieces partitioned
    by segment, then the batch's manifest rows. Returns the manifest
    aggregated per segment over all batches."""
    stream = _source(spark, source, FEED, max_files).dropDuplicates(["change_seq"])
    log = BatchLog(out)

    def process(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(spark, batch_id):
            return
        pieces = batch.withColumn("first_seq", segment_of("change_seq", SEGMENT_SIZE))
        manifest = pieces.groupBy("first_seq").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("changed_at").alias("min_changed_at"),
            F.max("changed_at").alias("max_changed_at"),
        )
        log.commit(spark, batch_id, {"pieces": pieces, "manifest": manifest})

    _run(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")
    m = log.read_all(
        spark, "manifest", "first_seq BIGINT, rows BIGINT, min_changed_at TIMESTAMP_NTZ, max_changed_at TIMESTAMP_NTZ"
    )
    return m.groupBy("first_seq").agg(
        (F.col("first_seq") + F.lit(SEGMENT_SIZE)).alias("last_seq"),
        F.sum("rows").cast("long").alias("rows"),
        F.min("min_changed_at").alias("min_changed_at"),
        F.max("max_changed_at").alias("max_changed_at"),
    )


def capture_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Log segments of the employee feed written as it arrives."""
    return capture_stream(spark, table_glob(root, "employee_changes"), job_dir(spark, "capture_changes_stream"))


# ------------------------------------------------------------ incident watch


def incident_watch(
    spark: SparkSession, source: str, key_count: int, out: str, min_share: float = 0.25, max_files: int | None = None
) -> DataFrame:
    """Watch appended history rows and alert on instants at which at least
    ``min_share`` of ``key_count`` keys had a version end. Distinct
    ``(instant, key)`` pairs are kept by a stateful deduplication and
    counted per instant in the streaming state; each batch logs its updated
    counts and the alerts they raise."""
    schema = SCHEMAS["people_history"]
    stream = _source(spark, source, schema, max_files)
    counts = (
        stream.where(F.col("valid_to").isNotNull())
        .dropDuplicates(["valid_to", "person_id"])
        .groupBy(F.col("valid_to").alias("changed_at"))
        .agg(F.count(F.lit(1)).alias("keys_changed"))
    )
    log = BatchLog(out)
    threshold = key_count * min_share

    def process(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(spark, batch_id):
            log.commit(
                spark, batch_id, {"counts": batch, "alerts": batch.where(F.col("keys_changed") >= F.lit(threshold))}
            )

    _run(counts.writeStream.outputMode("update").foreachBatch(process), f"{out}/_checkpoint")
    logged = log.read_all(spark, "counts", "changed_at TIMESTAMP_NTZ, keys_changed BIGINT")
    latest = logged.groupBy("changed_at").agg(F.max_by("keys_changed", "batch_id").alias("keys_changed"))
    return latest.where(F.col("keys_changed") >= F.lit(threshold)).select(
        "changed_at", "keys_changed", (F.col("keys_changed") / F.lit(float(key_count))).alias("share")
    )


def incident_watch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on instants where a quarter of all people changed at once,
    raised while the people history is appended."""
    t = people(spark, root)
    n = t.current.select("person_id").unionByName(t.history.select("person_id")).agg(
        F.count_distinct("person_id")
    ).first()[0]
    return incident_watch(spark, table_glob(root, "people_history"), n or 0, job_dir(spark, "incident_watch_stream"))
