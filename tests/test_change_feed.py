from datetime import datetime

from conftest import END, assert_same_rows, shuffles_of

from tidemark.model import Versioned
from tidemark.operators import feed as feeds
from tidemark.operators import writes
from tidemark.plans import change_feed as cf
from tidemark.sources.tables import EMPLOYEE_SPEC, SCHEMAS


def test_apply_change_feed(spark, root, duck):
    assert_same_rows(cf.apply_change_feed(spark, root), duck, cf.APPLY_CHANGE_FEED_SQL)


def test_classifying_a_feed_shuffles_its_rows_once(spark):
    day = lambda n: datetime(2022, 5, n)
    # Changes made up for this test: number, transaction, employee, operation, day; the last one came twice.
    made = [(1, 1, 7, "U", 9), (2, 1, None, "U", 9), (3, 1, 7, "X", 9), (4, 2, 7, "U", 1), (5, 2, 8, "I", 9), (6, 3, 8, "U", 9), (6, 3, 8, "U", 9)]
    feed = spark.createDataFrame([(*r[:4], day(r[4]), day(r[4]), "A", None, "Labs", "B", None) for r in made], SCHEMAS["employee_changes"])
    current = spark.createDataFrame([(7, "A", None, "Labs", None, None, day(5), END)], SCHEMAS["employee_current"])
    commits = spark.createDataFrame([(1, "committed", day(9)), (2, "rolled_back", day(9))], SCHEMAS["change_commits"])
    got = feeds.classify(feed, current, commits, outcome="outcome")
    assert sorted((r.change_seq, r.reason, r.outcome) for r in got.collect()) == [
        (1, None, "committed"),
        (2, feeds.INVALID_KEY, "committed"),
        (3, feeds.INVALID_OP, "committed"),
        (4, feeds.LATE, "rolled_back"),
        (5, feeds.ROLLED_BACK, "rolled_back"),
        (6, feeds.PENDING, None),
    ]
    assert shuffles_of(feeds.classify(feed, current, commits), "address") == 1


def test_a_stored_feed_tells_when_the_next_change_follows(spark):
    day = lambda n: datetime(2022, 5, n)
    # Changes made up for this test: number, transaction, employee, operation, day; the second came twice, the third is rolled back.
    made = [(1, 1, 7, "U", 6), (2, 1, 7, "U", 7), (2, 1, 7, "U", 7), (3, 2, 7, "U", 8), (4, 1, 7, "D", 9), (5, 1, None, "U", 8), (6, 1, 8, "I", 7)]
    feed = spark.createDataFrame([(*r[:4], day(r[4]), day(r[4]), "A", None, "Labs", "B", None) for r in made], SCHEMAS["employee_changes"])
    current = spark.createDataFrame([(7, "A", None, "Labs", None, None, day(5), END)], SCHEMAS["employee_current"])
    commits = spark.createDataFrame([(1, "committed", day(9)), (2, "rolled_back", day(9))], SCHEMAS["change_commits"])
    classified = feeds.classify(feed, current, commits, until="until")
    assert sorted((r.change_seq, r.until) for r in classified.where("reason IS NULL").collect()) == [(1, day(7)), (2, day(9)), (4, END), (6, END)]
    assert shuffles_of(classified, "address") == 1
    table = Versioned(current, current.limit(0), EMPLOYEE_SPEC)
    changes = classified.where("reason IS NULL")
    opened = writes.open_versions(table, changes, "changed_at", "change_seq", "op", until="until")
    ordered = writes.open_versions(table, changes, "changed_at", "change_seq", "op")
    assert sorted(opened.collect()) == sorted(ordered.collect()) and shuffles_of(opened, "address") == 1


def test_validate_change_feed(spark, root, duck):
    rows = assert_same_rows(cf.validate_change_feed(spark, root), duck, cf.VALIDATE_CHANGE_FEED_SQL)
    assert {r[1] for r in rows} == {"null_key", "bad_op", "late", "rolled_back", "pending"}
    assert max(r[2] for r in rows) > 1


def test_dedupe_change_feed(spark, root, duck):
    assert_same_rows(cf.dedupe_change_feed(spark, root), duck, cf.DEDUPE_CHANGE_FEED_SQL)


def test_hot_keys_report(spark, root, duck):
    assert_same_rows(cf.hot_keys_report(spark, root), duck, cf.HOT_KEYS_REPORT_SQL)


def test_date_add(spark, root, duck):
    assert_same_rows(cf.date_add(spark, root), duck, cf.DATE_ADD_SQL)


def test_join_inner(spark, root, duck):
    assert_same_rows(cf.join_inner(spark, root), duck, cf.JOIN_INNER_SQL)


def test_capture_changes(spark, root, duck):
    assert_same_rows(cf.capture_changes(spark, root), duck, cf.CAPTURE_CHANGES_SQL)


def test_approx_changed_keys_per_day(spark, root, duck):
    got = {r.day: (r.keys_estimate, r.changes) for r in cf.approx_changed_keys_per_day(spark, root).collect()}
    exact = duck.sql(
        "SELECT CAST(changed_at AS DATE), count(DISTINCT employee_id), count(*) "
        f"FROM ({cf.VALID_FEED_SQL}) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, keys, changes in exact:
        est, n = got[day]
        assert n == changes and abs(est - keys) <= 0.05 * keys


def test_feed_lag_quantiles(spark, root, duck):
    import math

    rows = cf.feed_lag_quantiles(spark, root).collect()
    lags = sorted(
        r[0]
        for r in duck.sql(
            "SELECT epoch_us(received_at) / 1e6 - epoch_us(changed_at) / 1e6 "
            "FROM (SELECT DISTINCT * FROM employee_changes)"
        ).fetchall()
    )
    late = sum(1 for x in lags if x > 86400)
    assert [r.q for r in rows] == [0.5, 0.99, 0.999]
    for r in rows:
        exact = lags[max(0, math.ceil(r.q * len(lags)) - 1)]
        assert abs(r.lag_seconds - exact) <= 0.01 * abs(exact) + 1e-6
        assert r.late_rows == late
