"""Statistics that are kept current by applying only the pages that changed.

A feed's state on a UTC date is what the latest usable response of each of its pages held by the
end of that date.  A refresh decodes only the responses fetched since the last one.  It compares
them with the records that it stored for the same pages before, and adds the differences, as
signed counts, to the stored statistics.  A statistic that changed gets a row in a log under the
date of the change, so its latest row up to any date is its value on that date.

Everything that a refresh stores becomes current in one commit.  A stopped refresh changes
nothing and can be run again, and one that finds no new responses stores nothing.  Several dates
may be due at once: they are worked out together, with the same result as night by night.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.payload import payload_records, record_columns
from feedmart.functions.text import clean_text, sql_whitespace
from feedmart.functions.time import utc_date
from feedmart.operators.responses import COMPANY, counting_responses, latest_per_key
from feedmart.plans.decode_sql import USABLE, records_sql
from feedmart.plans.ingest import nested_value_sql
from feedmart.sinks.parts import PartedTable
from feedmart.sinks.store import StoredTable, commit_tables, read_table, stage_table, table_exists
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

#: What the statistics need to know of a record.
NOTED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("company", T.StructType([COMPANY["name"]])),
    ]
)
PAGE = T.StructType([T.StructField("feed", T.StringType()), T.StructField("url", T.StringType()), T.StructField("records", T.ArrayType(NOTED))])
BY_RUN = T.StructType([T.StructField("run_date", T.DateType())])
#: Date under which values from before a refresh take part in its running sums.
BEFORE = dt.date(1900, 1, 1)


def _rows_by_date(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"))


def changed_records(pages: DataFrame, root: str, log: str, feeds: list[str], until: dt.date | None) -> tuple[DataFrame, StoredTable] | None:
    """Records that the pages of ``feeds`` gained (``sign`` 1) or lost (-1), with the date of the change.

    Looks at responses fetched after the last date in ``log``, the table of page contents seen so
    far, up to ``until``.  Returns the records and the staged new contents, or None if no page has
    a new usable response.  A page that changes gives back all its earlier records.  Each date is
    taken up once, so refresh when it is over, or leave it out by ``until``.
    """
    spark = pages.sparkSession
    seen = PartedTable(spark, root, log, PAGE, BY_RUN)
    stored = seen.parts()
    last = None if stored is None else stored.agg(F.max("run_date")).first()[0]
    due = pages.where(F.col("feed").isin(feeds)).withColumn("run_date", utc_date("fetched_at"))
    if last is not None:
        due = due.where(F.col("run_date") > F.lit(last))
    if until is not None:
        due = due.where(F.col("run_date") <= F.lit(until))
    noted = F.transform(payload_records(F.col("payload"), F.col("shape")), lambda r: F.struct(*record_columns(r, NOTED)))
    responses = counting_responses(due).select("feed", "url", "run_date", "fetched_at", "page_id", noted.alias("records"))
    new = latest_per_key(responses, ["feed", "url", "run_date"], ["fetched_at", "page_id"]).select("feed", "url", "run_date", "records").checkpoint()
    dates = _rows_by_date(new)
    if dates.isEmpty():
        return None
    old = latest_per_key(seen.read().join(new.select("feed", "url").distinct(), ["feed", "url"], "left_semi"), ["feed", "url"], ["run_date"])
    versions = new.withColumn("from", F.col("run_date")).unionByName(old.withColumn("from", F.lit(None).cast("date")))
    replaced = F.lead("run_date").over(Window.partitionBy("feed", "url").orderBy("run_date"))
    changes = F.array(F.struct(F.col("from").alias("run_date"), F.lit(1).alias("sign")), F.struct(F.col("to").alias("run_date"), F.lit(-1).alias("sign")))
    dated = versions.withColumn("to", replaced).select("feed", "records", F.inline(changes)).where("run_date is not null")
    return dated.select("feed", "run_date", "sign", F.inline("records")), seen.stage(new, dates)


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return read_table(spark, root, name) if table_exists(spark, root, name) else spark.createDataFrame([], schema)


def _summed(rows: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _any_count(counts: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in counts])


def _apply(changes: DataFrame, root: str, name: str, key: T.StructField, counts: list[str]) -> list[StoredTable]:
    """Add signed counts by ``run_date`` and ``key`` to the statistics ``name``.

    Stages the current counts, one row per key that has any, and the log ``<name>_log`` of
    changed counts.  A key has at most one change for each date, so no key is ever large.
    """
    spark = changes.sparkSession
    fields = [T.StructField(c, T.LongType()) for c in counts]
    stored = _stored(spark, root, name, T.StructType([key, *fields]))
    changes = _summed(changes, ["run_date", key.name], counts).where(_any_count(counts)).checkpoint()
    every = changes.unionByName(stored.withColumn("run_date", F.lit(BEFORE)))
    so_far = Window.partitionBy(key.name).orderBy("run_date")
    log = every.select("run_date", key.name, *[F.sum(c).over(so_far).alias(c) for c in counts]).where(F.col("run_date") > F.lit(BEFORE))
    current = _summed(every, [key.name], counts).where(_any_count(counts))
    return [stage_table(current, root, name), _log(spark, root, name, key, counts).stage(log, _rows_by_date(changes))]


def _log(spark: SparkSession, root: str, name: str, key: T.StructField, counts: list[str]) -> PartedTable:
    return PartedTable(spark, root, f"{name}_log", T.StructType([key, *[T.StructField(c, T.LongType()) for c in counts]]), BY_RUN)


# --- activity of users -----------------------------------------------------------------------

USER = T.StructField("user_id", T.LongType())
ACTIVITY = ["n_todos", "n_completed", "n_posts", "n_albums"]


def refresh_activity(pages: DataFrame, root: str, until: dt.date | None = None) -> bool:
    """Bring the stored todos, posts and albums of every user up to date; tells whether any page was new.

    Records without a user are left out, and repeated records count each time.
    """
    changed = changed_records(pages, root, "activity_pages", ["todos", "posts", "albums"], until)
    if changed is None:
        return False
    records, seen = changed

    def signed(which: Column) -> Column:
        return F.when(which, F.col("sign")).otherwise(0).cast("long")

    todo = F.col("feed") == "todos"
    counted = records.where("user_id is not null").select(
        "run_date", "user_id", signed(todo).alias("n_todos"), signed(todo & F.col("completed")).alias("n_completed"),
        signed(F.col("feed") == "posts").alias("n_posts"), signed(F.col("feed") == "albums").alias("n_albums"),
    )
    commit_tables(pages.sparkSession, root, [seen, *_apply(counted, root, "user_activity", USER, ACTIVITY)])
    return True


def activity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user's counts: the date and the new counts."""
    return _log(spark, root, "user_activity", USER, ACTIVITY).read().select("run_date", "user_id", *ACTIVITY)


def activity_incremental_refresh_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all landed pages that are new to the activity counts and report each date's changed users."""
    root = root or new_run_root(spark, "activity_incremental_refresh")
    refresh_activity(load(spark, folder, "api_pages"), root)
    return activity_changes(spark, root)


# --- companies -------------------------------------------------------------------------------

COMPANY_KEY = T.StructField("company_key", T.StringType())
COMPANY_COUNTS = ["n_users", "n_posts"]


def refresh_companies(pages: DataFrame, root: str, until: dt.date | None = None) -> bool:
    """Bring the stored users and posts of every company up to date; tells whether any page was new.

    Companies are told apart by their name, trimmed and in lower case, and users without one
    share the key null.  A user counts once for each company that any of the user's records name,
    with all posts.  So that a user who moves takes all posts along, without reading them again,
    the number of posts of each user and the companies of each user are stored as well.
    """
    spark = pages.sparkSession
    changed = changed_records(pages, root, "company_pages", ["users", "posts"], until)
    if changed is None:
        return False
    records, seen = changed
    n = F.sum("sign").alias("n")
    named = records.where("feed = 'users' and id is not null").select("id", F.lower(clean_text("company.name")).alias("company_key"), "run_date", "sign")
    named = named.groupBy("id", "company_key", "run_date").agg(n).where("n != 0").checkpoint()
    wrote = records.where("feed = 'posts' and user_id is not null").groupBy(F.col("user_id").alias("id"), "run_date").agg(n).where("n != 0").checkpoint()

    members = named.unionByName(_stored(spark, root, "company_members", "id long, company_key string, n long").withColumn("run_date", F.lit(BEFORE)))
    writers = wrote.unionByName(_stored(spark, root, "post_writers", "id long, n long").withColumn("run_date", F.lit(BEFORE)))
    dates = named.select("id", "run_date").union(wrote.select("id", "run_date")).distinct()
    dates = dates.union(dates.select("id", F.lit(BEFORE).alias("run_date")).distinct())  # every date on which a user matters, and the time before

    # Each user's number of posts, and of records for each company, on each of these dates.
    none = F.lit(0).cast("long").alias("n")
    own = dates.select("id").distinct()
    grid = members.select("id", "company_key").distinct().join(dates, "id").select("id", "company_key", "run_date", none)
    member = _running(members.join(own, "id", "left_semi").unionByName(grid), ["id", "company_key"], "n_records")
    posts = _running(writers.join(own, "id", "left_semi").unionByName(dates.select("id", "run_date", none)), ["id"], "written")
    belongs = F.when(F.col("n_records") > 0, 1).otherwise(0).cast("long")
    counts = member.join(posts, ["id", "run_date"]).select("id", "company_key", "run_date", belongs.alias("n_users"), (belongs * F.col("written")).alias("n_posts"))
    before = Window.partitionBy("id", "company_key").orderBy("run_date")
    changes = counts.select("company_key", "run_date", *[(F.col(c) - F.lag(c).over(before)).alias(c) for c in COMPANY_COUNTS]).where(F.col("run_date") > F.lit(BEFORE))

    staged = [
        seen,
        stage_table(_summed(members, ["id", "company_key"], ["n"]).where("n != 0"), root, "company_members"),
        stage_table(_summed(writers, ["id"], ["n"]).where("n != 0"), root, "post_writers"),
        *_apply(changes, root, "company_activity", COMPANY_KEY, COMPANY_COUNTS),
    ]
    commit_tables(spark, root, staged)
    return True


def _running(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Running sum of ``n`` by ``run_date`` within ``keys``, one row per date."""
    daily = _summed(rows, [*keys, "run_date"], ["n"])
    return daily.select(*keys, "run_date", F.sum("n").over(Window.partitionBy(*keys).orderBy("run_date")).alias(name))


def company_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a company's counts: the date and the new counts."""
    return _log(spark, root, "company_activity", COMPANY_KEY, COMPANY_COUNTS).read().select("run_date", "company_key", *COMPANY_COUNTS)


def company_incremental_refresh_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all landed pages that are new to the company counts and report each date's changed companies."""
    root = root or new_run_root(spark, "company_incremental_refresh")
    refresh_companies(load(spark, folder, "api_pages"), root)
    return company_changes(spark, root)


# --- the same by a full rebuild for every date -----------------------------------------------

def _states_sql(feeds: str) -> str:
    """CTEs ``runs`` (dates with responses, numbered) and ``used`` (the responses that make up the state of each)."""
    return f"""
u AS (SELECT page_id, feed, page_url, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt FROM s WHERE shape IN {USABLE} AND feed IN ({feeds})),
runs AS (SELECT dt AS run_date, row_number() OVER (ORDER BY dt) AS nth FROM (SELECT DISTINCT dt FROM u)),
used AS (SELECT run_date, nth, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM runs JOIN u ON u.dt <= run_date GROUP BY run_date, nth, feed, page_url)"""


def _changes_sql(key: str, counts: list[str]) -> str:
    """Rows of ``state`` (run number, key, counts) that differ from the run before, absent ones being 0."""
    new = ", ".join(f"coalesce(a.{c}, 0)::BIGINT AS {c}" for c in counts)
    differ = " OR ".join(f"coalesce(a.{c}, 0) <> coalesce(b.{c}, 0)" for c in counts)
    return f"""
keys AS (SELECT DISTINCT {key} FROM state)
SELECT runs.run_date, keys.{key}, {new} FROM runs CROSS JOIN keys
LEFT JOIN state a ON a.nth = runs.nth AND a.{key} IS NOT DISTINCT FROM keys.{key}
LEFT JOIN state b ON b.nth = runs.nth - 1 AND b.{key} IS NOT DISTINCT FROM keys.{key}
WHERE {differ}"""


ACTIVITY_INCREMENTAL_REFRESH_SQL = "WITH " + records_sql() + "," + _states_sql("'todos', 'posts', 'albums'") + """,
state AS (SELECT nth, user_id, count(*) FILTER (WHERE feed = 'todos') AS n_todos, count(*) FILTER (WHERE feed = 'todos' AND completed) AS n_completed,
                 count(*) FILTER (WHERE feed = 'posts') AS n_posts, count(*) FILTER (WHERE feed = 'albums') AS n_albums
          FROM used JOIN typed USING (page_id) WHERE user_id IS NOT NULL GROUP BY nth, user_id),""" + _changes_sql("user_id", ACTIVITY)

COMPANY_INCREMENTAL_REFRESH_SQL = "WITH " + records_sql() + "," + _states_sql("'users', 'posts'") + f""",
c AS (SELECT page_id, pos, first(v ORDER BY key) FILTER (WHERE col = 'company') AS company FROM kv WHERE feed = 'users' GROUP BY page_id, pos),
n AS (SELECT page_id, pos, {nested_value_sql('company', 'name')} AS name FROM c),
k AS (SELECT page_id, pos, lower(nullif(trim(CASE WHEN json_type(name) = 'VARCHAR' THEN name ->> '$' END, {sql_whitespace()}), '')) AS company_key FROM n),
m AS (SELECT DISTINCT nth, id, company_key FROM used JOIN typed USING (page_id) JOIN k USING (page_id, pos) WHERE feed = 'users' AND id IS NOT NULL),
p AS (SELECT nth, user_id AS id, count(*) AS n FROM used JOIN typed USING (page_id) WHERE feed = 'posts' GROUP BY ALL),
state AS (SELECT m.nth, company_key, count(*) AS n_users, coalesce(sum(n), 0) AS n_posts FROM m LEFT JOIN p ON p.nth = m.nth AND p.id = m.id GROUP BY m.nth, company_key),""" + _changes_sql("company_key", COMPANY_COUNTS)
