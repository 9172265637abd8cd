"""Statistics updated from changed pages, nightly releases and replayed alerts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedmart.plans import refresh, release, revenue
from feedmart.sinks.store import current_versions, read_table
from feedmart.sources.tables import load

DAY = dt.datetime(2026, 9, 5, 12, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    """Landed responses from (feed, url, day, records); a text instead of records is sent as it is."""
    schema = "page_id long, feed string, url string, fetched_at timestamp, status int, body string"
    data = [(i, feed, url, DAY + dt.timedelta(days=day), 200, body if isinstance(body, str) else json.dumps(body)) for i, (feed, url, day, body) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("update, changes", [(refresh.refresh_activity, refresh.activity_changes), (refresh.refresh_companies, refresh.company_changes)])
def test_night_by_night_equals_all_at_once(spark, sf001, root, update, changes):
    pages = load(spark, sf001, "api_pages")
    update(pages, f"{root}/once")
    for night in (dt.date(2026, 9, 14), dt.date(2026, 9, 15), dt.date(2026, 10, 20), None):
        update(pages, f"{root}/nightly", night)
    assert _rows(changes(spark, f"{root}/nightly")) == _rows(changes(spark, f"{root}/once"))
    before = current_versions(spark, f"{root}/nightly")
    assert not update(pages, f"{root}/nightly") and not update(pages, f"{root}/nightly", dt.date(2026, 9, 15))
    assert current_versions(spark, f"{root}/nightly") == before


def test_emptied_and_returning_pages(spark, root):
    # Made up for the test: a page that loses its records, stays empty for a night and fills again.
    todo = [{"id": 1, "userId": 7, "completed": True}, {"id": 1, "userId": 7}, {"id": 2}]
    nights = [("todos", "p1", 0, todo), ("todos", "p1", 1, []), ("todos", "p1", 1, "not JSON"), ("todos", "p1", 3, todo[:1])]
    for n in range(1, len(nights) + 1):
        refresh.refresh_activity(_pages(spark, nights[:n]), root, (DAY + dt.timedelta(days=nights[n - 1][2])).date())
    got = {r.run_date.day: tuple(r)[2:] for r in refresh.activity_changes(spark, root).collect()}
    assert got == {5: (2, 1, 0, 0), 6: (0, 0, 0, 0), 8: (1, 1, 0, 0)}
    assert read_table(spark, root, "user_activity").collect() == [(7, 1, 1, 0, 0)]


def test_posts_move_along_with_their_user(spark, root):
    # Made up for the test: user 1 writes first, appears later, then changes company; user 2 has none.
    def user(i, company):
        return {"id": i, "company": {"name": company}}

    nights = [
        ("posts", "q", 0, [{"id": 5, "userId": 1}, {"id": 6, "userId": 1}]),
        ("users", "p", 1, [user(1, " Ünal "), user(2, "  ")]),
        ("users", "p", 2, [user(1, "ünal"), user(1, "Beta"), user(2, None)]),
        ("users", "p", 3, [user(1, "BETA")]),
    ]
    for n in range(len(nights)):
        refresh.refresh_companies(_pages(spark, nights[: n + 1]), root)
    got = sorted(((r.run_date.day, r.company_key or "", r.n_users, r.n_posts) for r in refresh.company_changes(spark, root).collect()))
    assert got == [(6, "", 1, 0), (6, "ünal", 1, 2), (7, "beta", 1, 2), (8, "", 0, 0), (8, "ünal", 0, 0)]


def test_release_that_cannot_be_written_changes_nothing(spark, root):
    pages = _pages(spark, [("todos", "t", 0, [{"id": 1}])])
    release.release_tables(pages, root)
    before = current_versions(spark, root)
    breaks = F.raise_error(F.lit("made up for the test")).cast("string")
    with pytest.raises(Exception, match="made up"):
        release.release_tables(pages.withColumn("body", breaks), root)
    assert current_versions(spark, root) == before


def test_alerts_know_only_what_was_recorded_in_time(spark):
    # Made up for the test: day 2 is recorded after the run of day 3, and part of day 3 a week later.
    def entry(i, day, amount, days_late):
        at = DAY + dt.timedelta(days=day)
        return i, 1, at, at + dt.timedelta(days=days_late), amount

    rows = [entry(1, 1, 100, 0), entry(2, 2, 50, 1.8), entry(3, 3, 104, 0), entry(4, 3, 96, 7), entry(5, 4, 104, 0), entry(5, 4, 104, 0), entry(6, 6, None, 0)]
    ledger = spark.createDataFrame(rows, "entry_id long, user_id long, booked_at timestamp, recorded_at timestamp, amount long").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    got = {r.dt.day - 5: tuple(r)[1:] for r in revenue.revenue_alert_backtest(ledger).collect()}
    assert got == {1: (None, None, False, False), 2: (None, -0.5, False, True), 3: (0.04, 3.0, False, True), 4: (0.0, -0.48, False, True), 6: (-1.0, -1.0, True, True)}
