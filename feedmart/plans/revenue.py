"""Revenue ledger: de-duplication, daily and weekly revenue, alerts and restatements.

Ledger rows equal in ``entry_id`` are redeliveries of one entry, so every
job first keeps one row per entry.  Day-level results are small (one row per
calendar day); windows over them (lag, trailing sums) run on that small
table only, never on ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.time import MICROS_PER_HOUR, day_start_utc, utc_date
from feedmart.operators.rank import top_k
from feedmart.sinks.publish import publish
from feedmart.sinks.store import read_table, store_table
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

MONEY = "decimal(18,2)"
ALERT_THRESHOLD = 0.05


def dedup_ledger(entries: DataFrame) -> DataFrame:
    """One row per ``entry_id`` (redelivered copies are identical)."""
    return entries.dropDuplicates(["entry_id"])


def revenue_dedup_ledger_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "revenue_dedup_ledger")
    store_table(dedup_ledger(load(spark, folder, "revenue_entries")), root, "revenue_ledger")
    return read_table(spark, root, "revenue_ledger")


REVENUE_DEDUP_LEDGER_SQL = """
SELECT entry_id, any_value(user_id) AS user_id, any_value(booked_at) AS booked_at,
       any_value(recorded_at) AS recorded_at, any_value(amount) AS amount
FROM revenue_entries GROUP BY entry_id
"""


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def revenue_daily(entries: DataFrame) -> DataFrame:
    """Net revenue per UTC booking day: exact decimal sum and distinct entries."""
    return (
        dedup_ledger(entries)
        .withColumn("dt", utc_date("booked_at"))
        .groupBy("dt")
        .agg(_money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("n_entries"))
    )


def revenue_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_daily(load(spark, folder, "revenue_entries"))


_LEDGER_SQL = "(SELECT DISTINCT ON (entry_id) * FROM revenue_entries)"
_DT_SQL = "CAST(booked_at AT TIME ZONE 'UTC' AS DATE)"

REVENUE_DAILY_SQL = f"""
SELECT {_DT_SQL} AS dt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount, count(*)::BIGINT AS n_entries
FROM {_LEDGER_SQL} GROUP BY 1
"""


def ratio_change(df: DataFrame, value: str, order_by: str, keys: tuple[str, ...] = (),
                 threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add ``ratio_change`` (value / previous value - 1, rounded to 6 places) and ``alert``.

    The ratio is null on the first row of each key and when the previous
    value is 0; ``alert`` is true when its absolute value exceeds
    ``threshold`` and false when it is null.  Run it on period-level data
    (days, weeks): the window sorts within each key only.
    """
    w = Window.partitionBy(*keys).orderBy(order_by) if keys else Window.orderBy(order_by)
    prev = F.lag(F.col(value)).over(w).cast("double")
    ratio = F.round(F.col(value).cast("double") / F.nullif(prev, F.lit(0.0)) - 1, 6)
    return df.withColumn("ratio_change", ratio).withColumn(
        "alert", F.coalesce(F.abs(F.col("ratio_change")) > F.lit(threshold), F.lit(False))
    )


def revenue_alert_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "revenue_alert_job")
    publish(revenue_daily(load(spark, folder, "revenue_entries")).select("dt", "amount"), root, "revenue", ["dt"])
    alerts = ratio_change(read_table(spark, root, "revenue"), "amount", "dt")
    publish(alerts, root, "revenue__ratio_change", ["dt"])
    return read_table(spark, root, "revenue__ratio_change")


REVENUE_ALERT_JOB_SQL = f"""
WITH d AS (SELECT {_DT_SQL} AS dt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount FROM {_LEDGER_SQL} GROUP BY 1),
r AS (SELECT dt, amount, round(amount::DOUBLE / nullif(lag(amount::DOUBLE) OVER (ORDER BY dt), 0) - 1, 6) AS ratio_change
      FROM d)
SELECT dt, amount, ratio_change, coalesce(abs(ratio_change) > 0.05, false) AS alert FROM r
"""


def revenue_weekly_ratio_alert(entries: DataFrame) -> DataFrame:
    """Weekly revenue (ISO weeks starting Monday) with a ratio-change alert."""
    daily = revenue_daily(entries)
    week_start = F.date_sub(F.col("dt"), F.pmod(F.dayofweek("dt") + 5, F.lit(7)))
    weekly = daily.groupBy(week_start.alias("week_start")).agg(_money(F.sum("amount")).alias("amount"))
    return ratio_change(weekly, "amount", "week_start")


def revenue_weekly_ratio_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_weekly_ratio_alert(load(spark, folder, "revenue_entries"))


REVENUE_WEEKLY_RATIO_ALERT_SQL = f"""
WITH w AS (SELECT date_trunc('week', {_DT_SQL})::DATE AS week_start, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount
           FROM {_LEDGER_SQL} GROUP BY 1),
r AS (SELECT week_start, amount,
             round(amount::DOUBLE / nullif(lag(amount::DOUBLE) OVER (ORDER BY week_start), 0) - 1, 6) AS ratio_change
      FROM w)
SELECT week_start, amount, ratio_change, coalesce(abs(ratio_change) > 0.05, false) AS alert FROM r
"""


def revenue_rolling_7d(entries: DataFrame) -> DataFrame:
    """Trailing seven-day revenue per calendar day between the first and last booking day."""
    daily = revenue_daily(entries).select("dt", "amount")
    bounds = daily.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    days = calendar.join(daily, "dt", "left").select("dt", _money(F.col("amount")).alias("amount"))
    w = Window.orderBy(F.unix_date("dt")).rangeBetween(-6, 0)
    return days.select(
        "dt", "amount",
        F.sum("amount").over(w).cast(MONEY).alias("amount_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def revenue_rolling_7d_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rolling_7d(load(spark, folder, "revenue_entries"))


REVENUE_ROLLING_7D_SQL = f"""
WITH d AS (SELECT {_DT_SQL} AS dt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount FROM {_LEDGER_SQL} GROUP BY 1),
c AS (SELECT unnest(generate_series((SELECT min(dt) FROM d), (SELECT max(dt) FROM d), INTERVAL 1 DAY))::DATE AS dt),
x AS (SELECT c.dt, coalesce(d.amount, 0)::DECIMAL(18,2) AS amount FROM c LEFT JOIN d USING (dt))
SELECT dt, amount,
       sum(amount) OVER (ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS amount_7d,
       count(*) OVER (ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::INTEGER AS n_days
FROM x
"""


def revenue_late_restatement(entries: DataFrame, report_hour_utc: int = 5) -> DataFrame:
    """Per booking day: revenue reported by the next morning's run, final revenue, late entries."""
    ledger = dedup_ledger(entries).withColumn("dt", utc_date("booked_at"))
    cutoff = F.timestamp_micros(
        F.unix_micros(day_start_utc(F.date_add("dt", 1))) + F.lit(report_hour_utc * MICROS_PER_HOUR)
    )
    on_time = F.col("recorded_at") < cutoff
    return ledger.groupBy("dt").agg(
        _money(F.sum(F.when(on_time, F.col("amount")))).alias("reported"),
        _money(F.sum("amount")).alias("final"),
        F.count_if(~on_time).alias("late_entries"),
    ).withColumn("restated", F.col("reported") != F.col("final"))


def revenue_late_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_late_restatement(load(spark, folder, "revenue_entries"))


REVENUE_LATE_RESTATEMENT_SQL = f"""
WITH l AS (SELECT *, {_DT_SQL} AS dt FROM {_LEDGER_SQL}),
m AS (SELECT *, recorded_at < ((dt + 1)::TIMESTAMP + INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS on_time FROM l)
SELECT dt, coalesce(sum(amount) FILTER (WHERE on_time), 0)::DECIMAL(18,2) AS reported,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS final,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_entries,
       coalesce(sum(amount) FILTER (WHERE on_time), 0) <> coalesce(sum(amount), 0) AS restated
FROM m GROUP BY dt
"""


def revenue_top_users(entries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with highest net revenue over the whole ledger."""
    per_user = dedup_ledger(entries).groupBy("user_id").agg(
        _money(F.sum("amount")).alias("net"), F.count(F.lit(1)).alias("n_entries")
    )
    return top_k(per_user, [F.col("net").desc(), F.col("user_id").asc()], k)


def revenue_top_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_top_users(load(spark, folder, "revenue_entries"))


REVENUE_TOP_USERS_SQL = f"""
WITH u AS (SELECT user_id, coalesce(sum(amount), 0)::DECIMAL(18,2) AS net, count(*) AS n FROM {_LEDGER_SQL}
           GROUP BY user_id)
SELECT rank::INTEGER AS rank, user_id, net, n::BIGINT AS n_entries FROM (
  SELECT row_number() OVER (ORDER BY net DESC, user_id) AS rank, * FROM u) WHERE rank <= 20
"""


def revenue_refund_share(entries: DataFrame) -> DataFrame:
    """Per booking day: gross charges, refunds and the refund share."""
    a = F.col("amount")
    daily = dedup_ledger(entries).withColumn("dt", utc_date("booked_at")).groupBy("dt").agg(
        _money(F.sum(F.when(a > 0, a))).alias("gross"),
        _money(F.sum(F.when(a < 0, -a))).alias("refunds"),
    )
    share = F.round(F.col("refunds").cast("double") / F.nullif(F.col("gross").cast("double"), F.lit(0.0)), 6)
    return daily.withColumn("refund_share", share)


def revenue_refund_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_refund_share(load(spark, folder, "revenue_entries"))


REVENUE_REFUND_SHARE_SQL = f"""
WITH d AS (SELECT {_DT_SQL} AS dt,
                  coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(18,2) AS gross,
                  coalesce(sum(-amount) FILTER (WHERE amount < 0), 0)::DECIMAL(18,2) AS refunds
           FROM {_LEDGER_SQL} GROUP BY 1)
SELECT dt, gross, refunds, round(refunds::DOUBLE / nullif(gross::DOUBLE, 0), 6) AS refund_share FROM d
"""


def approx_daily_active_payers(entries: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct paying users per booking day (HLL sketch, 2^``lg_config_k`` registers).

    The DataSketches HLL sketch counts small days exactly (it keeps a list
    of hashed values until it fills) and has a relative standard error of
    about 1.04 / 2^(k/2) (0.4 % at k=16) on large ones.  Redelivered copies
    carry the same user, so no de-duplication pass is needed: the sketch
    ignores repeats.  Day sketches can be merged into weeks or months with
    ``hll_union_agg`` without re-reading the ledger.
    """
    payer = F.when(F.col("amount") > 0, F.col("user_id"))
    return (
        entries.withColumn("dt", utc_date("booked_at"))
        .groupBy("dt")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(payer, lg_config_k)).cast("double").alias("n_payers_est"))
    )


def approx_daily_active_payers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_payers(load(spark, folder, "revenue_entries"))


def revenue_anomalies(daily: DataFrame, k: float = 4.0) -> DataFrame:
    """Flag days whose revenue falls outside a band learned from the series.

    ``daily`` has ``dt`` and ``amount``.  The model is a linear trend over
    the day index plus a median effect per weekday, fitted with aggregates;
    the band is ``k`` robust standard deviations (1.4826 * median absolute
    deviation of the residuals) around the fitted value, so a few extreme
    days do not widen it.  Returns dt, amount, expected, lower, upper and
    ``anomaly``.

    The series has one row per day, so it is checkpointed once (cutting the
    lineage back to the ledger) and the model's few parameters (slope,
    intercept, seven weekday effects, residual centre and scale) are read
    as values, the way a fitted model keeps its coefficients.
    """
    y = F.col("amount").cast("double")
    days = daily.select("dt", y.alias("y"), F.unix_date("dt").cast("double").alias("t"),
                        F.dayofweek("dt").alias("dow")).checkpoint(eager=True)
    fit = days.agg(
        F.coalesce(F.covar_pop("t", "y") / F.nullif(F.var_pop("t"), F.lit(0.0)), F.lit(0.0)).alias("slope"),
        F.avg("t").alias("t_mean"), F.avg("y").alias("y_mean"),
    ).first()
    if fit is None or fit.y_mean is None:
        return days.select("dt", F.col("y").alias("amount"), *[F.lit(None).cast("double").alias(c)
                                                                for c in ("expected", "lower", "upper")],
                           F.lit(False).alias("anomaly"))
    slope, intercept = fit.slope, fit.y_mean - fit.slope * fit.t_mean
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    effects = {r.dow: r.effect for r in days.groupBy("dow").agg(F.median(F.col("y") - trend).alias("effect")).collect()}
    effect = F.element_at(F.create_map(*[F.lit(x) for kv in effects.items() for x in kv]), F.col("dow"))
    fitted = days.withColumn("expected", trend + effect).withColumn("resid", F.col("y") - F.col("expected"))
    center = fitted.agg(F.median("resid")).first()[0]
    mad = fitted.agg(F.median(F.abs(F.col("resid") - F.lit(center)))).first()[0]
    band = F.lit(k * 1.4826 * mad)
    return fitted.select(
        "dt", F.col("y").alias("amount"), F.round("expected", 2).alias("expected"),
        F.round(F.col("expected") - band, 2).alias("lower"),
        F.round(F.col("expected") + band, 2).alias("upper"),
        (F.abs(F.col("resid") - F.lit(center)) > band).alias("anomaly"),
    )


def revenue_anomaly_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_anomalies(revenue_daily(load(spark, folder, "revenue_entries")).select("dt", "amount"))


# --- retention of paying users --------------------------------------------------------------

def payer_retention(entries: DataFrame) -> DataFrame:
    """How many users of each weekly cohort pay again in the weeks after their first payment.

    A user belongs to the week (from Monday, UTC) of the first payment.  Every cohort has a row
    for each week up to the latest one with payments, with 0 where nobody of it paid.  Payments
    are reduced to one row per user and week before they meet the cohorts.
    """
    weeks = entries.where("amount > 0").select("user_id", F.trunc(utc_date("booked_at"), "week").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    week_no = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    paid = weeks.join(cohorts, "user_id").groupBy("cohort_week", week_no.alias("week_no")).agg(F.count(F.lit(1)).alias("n"))
    latest = weeks.agg(F.max("week")).scalar()
    weeks_left = F.floor(F.datediff(latest, F.col("cohort_week")) / 7).cast("int")
    grid = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users")).withColumn("week_no", F.explode(F.sequence(F.lit(0), weeks_left)))
    n = F.coalesce("n", F.lit(0))
    return grid.join(paid, ["cohort_week", "week_no"], "left").select("cohort_week", "week_no", n.alias("n_payers"), F.round(n / F.col("users"), 6).alias("retention"))


def payer_retention_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return payer_retention(load(spark, folder, "revenue_entries"))


PAYER_RETENTION_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('week', booked_at AT TIME ZONE 'UTC')::DATE AS week FROM revenue_entries WHERE amount > 0),
c AS (SELECT user_id, min(week) AS cohort_week FROM p GROUP BY user_id),
g AS (SELECT cohort_week, count(*) AS users, unnest(range(0, (SELECT max(week) FROM p) - cohort_week + 1, 7)) // 7 AS week_no FROM c GROUP BY cohort_week)
SELECT g.cohort_week, g.week_no::INTEGER AS week_no, count(p.user_id) AS n_payers, round(count(p.user_id) / any_value(g.users), 6) AS retention
FROM g LEFT JOIN c ON c.cohort_week = g.cohort_week LEFT JOIN p ON p.user_id = c.user_id AND p.week = g.cohort_week + (7 * g.week_no)::INTEGER
GROUP BY g.cohort_week, g.week_no
"""


# --- what the morning alerts knew -------------------------------------------------------------

def revenue_alert_backtest(entries: DataFrame, report_hour_utc: int = 5) -> DataFrame:
    """Each day's revenue alert as the next morning's run gave it, and as the whole ledger gives it now.

    A run compares its day with the latest earlier day that it knew any entry of, both with the
    entries recorded by then.  Entries are first summed by day and by the run that saw them
    first, so all that follows works on a few rows per day.
    """
    seen_by = utc_date(F.col("recorded_at") - F.expr(f"INTERVAL {report_hour_utc} HOURS"))
    ledger = dedup_ledger(entries).withColumn("dt", utc_date("booked_at"))
    parts = ledger.groupBy("dt", F.greatest("dt", seen_by).alias("run")).agg(_money(F.sum("amount")).alias("amount"))
    days = parts.groupBy("dt").agg(F.min("run").alias("known"), F.sum("amount").alias("amount"))

    # A day can only be "the day before" until the next day that was known in time.
    later = Window.orderBy("dt").rowsBetween(1, Window.unboundedFollowing)
    last = F.coalesce(F.min(F.when(F.col("known") == F.col("dt"), F.col("dt"))).over(later), F.max("dt").over(later))
    first = F.greatest(F.date_add("dt", 1), F.col("known"))
    spans = days.select("dt", first.alias("first"), last.alias("last")).where("first <= last")
    before = spans.select("dt", F.explode(F.sequence("first", "last")).alias("at")).groupBy("at").agg(F.max("dt").alias("dt"))
    compared = parts.join(before, "dt").where("run <= at").groupBy(F.col("at").alias("dt")).agg(F.sum("amount").alias("before"))
    reported = parts.where("run = dt").select("dt", F.col("amount").alias("reported"))

    now = ratio_change(days.select("dt", "amount"), "amount", "dt").select("dt", F.col("ratio_change").alias("ratio_now"), F.col("alert").alias("alert_now"))
    ratio = F.round(F.col("reported").cast("double") / F.nullif(F.col("before").cast("double"), F.lit(0.0)) - 1, 6)
    then = now.join(reported, "dt", "left").join(compared, "dt", "left").withColumn("ratio_then", ratio)
    alert = F.coalesce(F.abs("ratio_then") > ALERT_THRESHOLD, F.lit(False))
    return then.select("dt", "ratio_then", "ratio_now", alert.alias("alert_then"), "alert_now")


def revenue_alert_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_alert_backtest(load(spark, folder, "revenue_entries"))


REVENUE_ALERT_BACKTEST_SQL = f"""
WITH l AS (SELECT *, {_DT_SQL} AS dt FROM {_LEDGER_SQL}),
d AS (SELECT DISTINCT dt, ((dt + 1)::TIMESTAMP + INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS run_at FROM l),
seen AS (SELECT d.dt AS run, l.dt, coalesce(sum(amount), 0)::DOUBLE AS amount FROM d JOIN l ON l.dt <= d.dt AND l.recorded_at < d.run_at GROUP BY ALL),
t AS (SELECT run, dt, amount / nullif(lag(amount) OVER (PARTITION BY run ORDER BY dt), 0) - 1 AS ratio FROM seen),
a AS (SELECT dt, coalesce(sum(amount), 0)::DOUBLE AS amount FROM l GROUP BY dt),
n AS (SELECT dt, round(amount / nullif(lag(amount) OVER (ORDER BY dt), 0) - 1, 6) AS ratio_now FROM a)
SELECT n.dt, round(t.ratio, 6) AS ratio_then, ratio_now, coalesce(abs(round(t.ratio, 6)) > 0.05, false) AS alert_then,
       coalesce(abs(ratio_now) > 0.05, false) AS alert_now
FROM n LEFT JOIN t ON t.run = n.dt AND t.dt = n.dt
"""
