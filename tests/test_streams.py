"""Streaming jobs: after the whole input is consumed their results equal the
batch jobs', however the input is cut into files and however often the
stream is stopped and restarted."""

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, data_root, shuffles_of

from tidemark.plans import change_feed as cf
from tidemark.plans import people as pp
from tidemark.sources.store import load_versioned
from tidemark.sources.tables import employees, read, table_path
from tidemark.streaming import feed_streams as fs


def _arrivals(root, name, order_col, parts, folder=None, start=0, stop=None):
    """The table's own rows cut into ``parts`` files in arrival order; files
    ``start`` to ``stop`` land in ``folder`` (a new one by default)."""
    table = pq.read_table(table_path(root, name)).sort_by(order_col)
    step = -(-table.num_rows // parts)
    folder = folder or tempfile.mkdtemp(prefix="arrive-")
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return None, folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("buckets", [3, 64])
def test_apply_change_feed_stream_matches_batch_with_restart(spark, root, buckets):
    _, folder = _arrivals(root, "employee_changes", "received_at", 6, stop=3)
    out = tempfile.mkdtemp(prefix="stream-")
    base = employees(spark, root)
    commits = read(spark, root, "change_commits")
    # The first run consumes the files that have arrived and stops; more
    # files land; the restart resumes from the checkpoint.
    fs.apply_feed_stream(spark, folder, base, commits, out, max_files=1, buckets=buckets)
    _arrivals(root, "employee_changes", "received_at", 6, folder=folder, start=3)
    result = fs.apply_feed_stream(spark, folder, base, commits, out, max_files=2, buckets=buckets)
    assert _rows(result.current) == _rows(cf.apply_change_feed(spark, root))


def test_late_decisions_and_changes_out_of_order_give_the_batch_tables(spark, root):
    """Files land in reverse order, and half of the transactions are decided only
    after the whole feed has been read."""
    table = pq.read_table(table_path(root, "employee_changes")).sort_by([("received_at", "descending")])
    folder, out = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="stream-")
    half = table.num_rows // 2
    base, commits = employees(spark, root), read(spark, root, "change_commits")
    for i, known in enumerate([commits.where("hash(txn_id) % 2 = 0"), commits.where("hash(txn_id) % 2 = 0"), commits]):
        if i < 2:
            pq.write_table(table.slice(i * half, half if i == 0 else None), f"{folder}/part-{i}.parquet")
        result = fs.apply_feed_stream(spark, folder, base, known, out, buckets=4)
    batch = cf.apply_feed(
        base, read(spark, root, "employee_changes"), commits, tempfile.mkdtemp(prefix="batch-") + "/job", [table_path(root, "employee_history")]
    )
    assert _rows(result.current) == _rows(batch.current)
    columns = batch.current.columns
    difference = result.history.select(columns).exceptAll(batch.history_rows().select(columns))
    assert difference.isEmpty() and result.history.count() == batch.history_rows().count()
    stored = load_versioned(spark, result.history_sources[0].path.removesuffix("/history"))
    assert result.history_sources[0].path.startswith(out) and stored.history.count() == result.history.count()
    assert spark.read.parquet(f"{out}/batches/*/closed").where("_n > 0").count() > 0


def test_changes_in_order_do_not_read_earlier_batches(spark):
    """The feed lands in order of change time, so states alone give the history."""
    root = data_root("sf0.001")
    table = pq.read_table(table_path(root, "employee_changes")).sort_by([("changed_at", "ascending"), ("change_seq", "ascending")])
    folder, out = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="stream-")
    # Copies arrive with the first of their kind; a cut between them would bring one back later.
    numbers = table["change_seq"].to_pylist()
    cuts = [0, *(next(i for i in range(len(numbers) * n // 3, len(numbers)) if numbers[i] != numbers[i - 1]) for n in (1, 2)), len(numbers)]
    base, commits = employees(spark, root), read(spark, root, "change_commits")
    for i in range(3):
        if i == 2:  # Deliberately corrupted for this test: reading the first batch would fail.
            for file in glob.glob(f"{out}/batches/000000000000-*/classified/*.parquet"):
                with open(file, "r+b") as f:
                    f.write(b"x" * 64)
                    f.truncate(64)
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{folder}/part-{i}.parquet")
        result = fs.apply_feed_stream(spark, folder, base, commits, out, buckets=4)
    batch = cf.apply_feed(
        base, read(spark, root, "employee_changes"), commits, tempfile.mkdtemp(prefix="batch-") + "/job", [table_path(root, "employee_history")]
    )
    assert _rows(result.current) == _rows(batch.current)
    columns = batch.current.columns
    difference = result.history.select(columns).exceptAll(batch.history_rows().select(columns))
    assert difference.isEmpty() and result.history.count() == batch.history_rows().count()


@pytest.mark.parametrize("taken_back, left, shuffles", [(0, "aabc", 0), (1, "aab", 1)])
def test_closed_versions_are_shuffled_only_if_some_were_taken_back(spark, taken_back, left, shuffles):
    rows = [("a", 1), ("a", 1), ("b", 1), ("c", 1), *[("c", -1)] * taken_back]
    closed = fs.closed_versions(spark.createDataFrame(rows, "name string, _n long"))
    assert "".join(sorted(r.name for r in closed.collect())) == left
    assert shuffles_of(closed, "name") == shuffles


def test_apply_change_feed_stream_single_batch(spark, root, duck):
    assert_same_rows(fs.apply_change_feed_stream(spark, root), duck, cf.APPLY_CHANGE_FEED_SQL)


def test_change_volume_stream(spark, root, duck):
    _, full = _arrivals(root, "employee_changes", "received_at", 5)
    out = tempfile.mkdtemp(prefix="stream-")
    assert_same_rows(fs.change_volume(spark, full, out, max_files=1), duck, fs.CHANGE_VOLUME_STREAM_SQL)


def test_capture_changes_stream(spark, root, duck):
    _, full = _arrivals(root, "employee_changes", "received_at", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    assert_same_rows(fs.capture_stream(spark, full, out, max_files=1), duck, cf.CAPTURE_CHANGES_SQL)


def test_incident_watch_stream(spark, root, duck):
    _, full = _arrivals(root, "people_history", "valid_to", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    n = duck.sql(
        "SELECT count(DISTINCT person_id) FROM (SELECT person_id FROM people_current "
        "UNION ALL SELECT person_id FROM people_history)"
    ).fetchall()[0][0]
    assert_same_rows(fs.incident_watch(spark, full, n, out, max_files=1), duck, pp.FIND_INCIDENTS_SQL)


@pytest.mark.parametrize("job, sql", [(fs.change_volume, fs.CHANGE_VOLUME_STREAM_SQL), (fs.capture_stream, cf.CAPTURE_CHANGES_SQL)])
def test_restart_counts_each_change_once(spark, root, duck, job, sql):
    _, folder = _arrivals(root, "employee_changes", "received_at", 6, stop=2)
    out = tempfile.mkdtemp(prefix="stream-")
    job(spark, folder, out, max_files=1)
    _arrivals(root, "employee_changes", "received_at", 6, folder=folder, start=2)
    assert_same_rows(job(spark, folder, out, max_files=3), duck, sql)
