"""Approximate answers within their stated error, and the anomaly band on held-out spikes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from feedmart.functions.text import normalized_email
from feedmart.functions.time import utc_date
from feedmart.plans.revenue import approx_daily_active_payers, revenue_anomalies
from feedmart.plans.sketches import (
    approx_distinct_commenters_per_post,
    approx_photo_size_quantiles,
    approx_top_albums,
)
from feedmart.sources.tables import load


def test_distinct_commenters_within_five_percent(spark, sf001):
    comments = load(spark, sf001, "comments")
    est = {r.post_id: r.n_commenters_est for r in approx_distinct_commenters_per_post(comments).collect()}
    exact = {
        r.post_id: r.n
        for r in comments.groupBy("post_id").agg(F.count_distinct(normalized_email("email")).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_daily_payers_within_three_percent(spark, sf001):
    entries = load(spark, sf001, "revenue_entries")
    est = {r.dt: r.n_payers_est for r in approx_daily_active_payers(entries).collect()}
    exact = {
        r.dt: r.n
        for r in entries.groupBy(utc_date("booked_at").alias("dt"))
        .agg(F.count_distinct(F.when(F.col("amount") > 0, F.col("user_id"))).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.03 * n


def test_size_quantiles_rank_error(spark, sf001):
    photos = load(spark, sf001, "photos")
    values = sorted(r.size for r in photos.where("size is not null").select("size").collect())
    n = len(values)
    for row in approx_photo_size_quantiles(photos).collect():
        assert row.size_est in values
        lo = values.index(row.size_est)
        hi = n - 1 - values[::-1].index(row.size_est)
        target = row.quantile * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_size_quantiles_of_empty_table_are_null(spark):
    empty = spark.createDataFrame([], "size long")
    assert [r.size_est for r in approx_photo_size_quantiles(empty).collect()] == [None, None, None]


def test_heavy_albums(spark, sf001):
    photos = load(spark, sf001, "photos")
    n = photos.count()
    counts = {r.album_id: r.c for r in photos.groupBy("album_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.album_id: r.n_rows_est for r in approx_top_albums(photos).collect()}
    for album, c in counts.items():
        if c >= 0.01 * n:
            assert album in got
        if c < 0.005 * n:
            assert album not in got
    for album, est in got.items():
        assert abs(est - counts[album]) <= 0.001 * n


def test_anomaly_band_flags_held_out_spikes(spark):
    start = dt.date(2026, 9, 1)
    rows = []
    spikes = {20: 3.0, 45: 0.2, 70: 2.5}
    for i in range(90):
        weekly = 1.0 + 0.3 * math.sin(2 * math.pi * (i % 7) / 7)
        base = (1000 + 5 * i) * weekly * (1 + 0.01 * math.sin(i * 1.7))
        rows.append((start + dt.timedelta(days=i), base * spikes.get(i, 1.0)))
    daily = spark.createDataFrame(rows, "dt date, amount double")
    flagged = {r.dt for r in revenue_anomalies(daily).where("anomaly").collect()}
    assert flagged == {start + dt.timedelta(days=i) for i in spikes}
