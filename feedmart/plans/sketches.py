"""Approximate statistics for dashboards: distinct counts, quantiles and heavy hitters.

Each is a single aggregation whose per-group state is a bounded sketch
(an HLL sketch, a quantile summary) or a partial count, combined
map-side before the shuffle, so cost stays linear in the data and no group
ever materialises its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import normalized_email
from feedmart.functions.time import utc_date
from feedmart.sinks.store import commit_tables, read_table, stage_replacing
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root


def approx_distinct_commenters_per_post(comments: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct commenter addresses per post (theta sketch of up to 2^``lg_entries`` hashes).

    The sketch is exact while a post has fewer commenters than that, and keeps
    the smallest hashes beyond, with a relative standard error of about 0.8 %
    at 14; so millions of small posts stay cheap.  Duplicated rows and row
    order do not change the estimate.
    """
    return comments.groupBy("post_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(normalized_email("email"), lg_entries))
        .cast("double").alias("n_commenters_est")
    )


def approx_distinct_commenters_per_post_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_commenters_per_post(load(spark, folder, "comments"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_photo_size_quantiles(photos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of photo sizes (Greenwald-Khanna summary).

    With ``accuracy`` A the rank error is at most 1/A of the row count, and
    every estimate is a value of the column.
    """
    est = photos.agg(F.percentile_approx("size", list(QUANTILES), accuracy).alias("est"))
    return est.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                F.coalesce(F.col("est"), F.array(*[F.lit(None).cast("bigint")] * len(QUANTILES))).alias("size_est"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("size_est").cast("long"))


def approx_photo_size_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_photo_size_quantiles(load(spark, folder, "photos"))


def approx_top_albums(photos: DataFrame, share: float = 0.01) -> DataFrame:
    """Albums holding at least ``share`` of all photo rows, with their row counts.

    One scan: counts per album are combined map-side (one partial count per
    album and task); the total is a scalar subquery over those counts.
    Counts are exact, which satisfies any error bound.
    """
    per_album = photos.groupBy("album_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    total = per_album.agg(F.sum("n_rows_est")).scalar()
    return per_album.where(F.col("n_rows_est") >= F.lit(share) * total).select("album_id", "n_rows_est")


def approx_top_albums_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_albums(load(spark, folder, "photos"))


# --- distinct payers of weeks and months from stored days -----------------------------------

#: Hashes that a day's summary may keep (2 to this power): exact up to there, 0.4 % standard error beyond.
PAYER_ENTRIES = 16


def store_daily_payers(entries: DataFrame, root: str) -> None:
    """Store one mergeable summary of its paying users for every booking day in ``entries``.

    ``entries`` must hold all entries of its days.  Days that were stored before are replaced,
    all others stay.
    """
    payer = F.when(F.col("amount") > 0, F.col("user_id"))
    daily = entries.groupBy(utc_date("booked_at").alias("dt")).agg(F.theta_sketch_agg(payer, PAYER_ENTRIES).alias("payers"))
    commit_tables(entries.sparkSession, root, [stage_replacing(daily, root, "daily_payers", ["dt"])])


def period_payers(daily: DataFrame) -> DataFrame:
    """Estimated distinct payers of every week (from Monday) and calendar month, merged from daily summaries."""
    starts = F.explode(F.create_map(F.lit("week"), F.trunc("dt", "week"), F.lit("month"), F.trunc("dt", "month")))
    return (
        daily.select("payers", starts.alias("period", "period_start"))
        .groupBy("period", "period_start")
        .agg(F.theta_sketch_estimate(F.theta_union_agg("payers", PAYER_ENTRIES)).cast("double").alias("n_payers_est"))
    )


def revenue_rollup_sketches_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Summarise the payers of every day, then estimate weeks and months from the summaries alone."""
    root = root or new_run_root(spark, "revenue_rollup_sketches")
    store_daily_payers(load(spark, folder, "revenue_entries"), root)
    return period_payers(read_table(spark, root, "daily_payers"))
