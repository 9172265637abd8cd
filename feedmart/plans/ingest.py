"""Nightly ingest of landed API responses into typed tables, and record history.

The raw table of a feed holds the records of the latest counting response of
every page url; the two nightly pipelines publish two raw tables, their
union by name and a copy of it, each as a stored table with a CSV export,
counts and a preview.  All tables of a run and their exports are written first and
committed together at the end, so a failed run leaves every published table as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.payload import json_type, payload_records, record_field, typed_value
from feedmart.functions.text import json_column_name
from feedmart.functions.time import utc_hour_start, utc_instant
from feedmart.operators.combine import union_by_name
from feedmart.operators.responses import (
    FEED_SCHEMAS,
    counting_responses,
    decode_feed,
    latest_per_key,
    latest_response_per_url,
    quarantine,
    response_records,
)
from feedmart.operators.sequence import neighbour_in_key
from feedmart.plans.decode_sql import LATEST_PER_URL_SQL, USABLE, ingest_sql, records_sql
from feedmart.sinks.partitioned import bucketed_table, merge_buckets
from feedmart.sinks.parts import PartedTable
from feedmart.sinks.store import Release, StoredTable, read_table, store_table
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root


def ingest_pipeline(pages: DataFrame, root: str, feeds: tuple[str, str], union_name: str,
                    copy_name: str) -> dict[str, StoredTable]:
    """Publish raw tables of two feeds, their union by name and a copy of the union.

    Returns the run metadata of every published table plus the quarantine
    list of responses that could not be ingested.
    """
    release = Release(pages.sparkSession, root)
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        list(pool.map(lambda f: release.add(decode_feed(pages, f), f"raw_{f}"), feeds))
    release.add(union_by_name(*[release.read(f"raw_{f}") for f in feeds]), union_name)
    release.add(release.read(union_name), copy_name)
    release.add(quarantine(pages.where(F.col("feed").isin(*feeds))), f"{union_name}_quarantine")
    return release.publish()


TODOS_COMMENTS_INGEST_SQL = ingest_sql(
    ("todos", "comments"),
    [("todos", ["id", "user_id", "title", "completed"]), ("comments", ["id", "post_id", "name", "email", "body"])],
)
ALBUMS_PHOTOS_INGEST_SQL = ingest_sql(
    ("albums", "photos"),
    [("albums", ["id", "user_id", "title"]), ("photos", ["id", "album_id", "title", "url", "thumbnail_url"])],
)

JSON_TO_ROWS_SQL = "WITH " + records_sql() + """
SELECT page_id, pos, id, album_id, title, rec_url AS url, thumbnail_url FROM typed WHERE feed = 'photos'"""

_CURRENT_SQL = """
current_{n} AS (SELECT feed, id, arg_max(page_id, (fetched_at, page_id, pos)) AS page_id,
                       max(fetched_at) AS fetched_at,
                       arg_max(CASE WHEN feed <> 'users' THEN title END, (fetched_at, page_id, pos)) AS title
                FROM typed WHERE id IS NOT NULL AND page_id IN (SELECT page_id FROM s WHERE shape IN {usable}) {cond}
                GROUP BY feed, id)"""

CURRENT_RECORDS_MERGE_SQL = "WITH " + records_sql() + "," + _CURRENT_SQL.format(
    n="all", usable=USABLE, cond="") + """
SELECT feed, id, page_id, fetched_at, title FROM current_all"""

RECORDS_CHANGE_LOG_SQL = "WITH " + records_sql() + "," + _CURRENT_SQL.format(
    n="all", usable=USABLE, cond="") + "," + _CURRENT_SQL.format(
    n="before", usable=USABLE, cond="AND fetched_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'") + """
SELECT a.feed, a.id, CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change_type, a.page_id
FROM current_all a LEFT JOIN current_before b USING (feed, id)
WHERE b.id IS NULL OR a.title IS DISTINCT FROM b.title"""

USERS_HISTORY_VERSIONS_SQL = "WITH " + records_sql() + """,
per AS (SELECT id, page_id, fetched_at, arg_max(name, pos) AS name, arg_max(email, pos) AS email FROM typed
        WHERE feed = 'users' AND id IS NOT NULL AND page_id IN (SELECT page_id FROM s WHERE shape IN """ + USABLE + """)
        GROUP BY id, page_id, fetched_at),
marked AS (SELECT *, coalesce((name, email) IS DISTINCT FROM lag((name, email)) OVER w, true) AS is_new FROM per
           WINDOW w AS (PARTITION BY id ORDER BY fetched_at, page_id)),
v AS (SELECT id AS user_id, name, email, fetched_at AS valid_from FROM marked WHERE is_new)
SELECT user_id, name, email, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current FROM v"""


def todos_comments_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "todos_comments_ingest")
    ingest_pipeline(load(spark, folder, "api_pages"), root, ("todos", "comments"), "merged_data", "final_analytics")
    return read_table(spark, root, "final_analytics")


def albums_photos_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "albums_photos_ingest")
    ingest_pipeline(load(spark, folder, "api_pages"), root, ("albums", "photos"), "enriched_albums", "album_stats")
    return read_table(spark, root, "album_stats")


# --- photos records with their position --------------------------------------------------

def json_to_rows(pages: DataFrame, feed: str = "photos") -> tuple[DataFrame, DataFrame]:
    """Typed records of every successful response of ``feed`` (refetches included).

    Returns ``(records, rejected)``: records keep their response ``page_id``
    and 0-based ``pos``; rejected lists malformed bodies with a reason.
    """
    ok = pages.where((F.col("feed") == feed) & (F.col("status") == 200))
    records = response_records(counting_responses(ok), FEED_SCHEMAS[feed])
    rejected = quarantine(ok).select("page_id", "reason")
    return records, rejected


def json_to_rows_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "json_to_rows")
    records, rejected = json_to_rows(load(spark, folder, "api_pages"))
    store_table(rejected, root, "photos_rejected")
    return records


# --- users feed flattened ---------------------------------------------------------------

FLAT_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StructType([
            T.StructField("street", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("zipcode", T.StringType()),
            T.StructField("geo", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])),
        ])),
        T.StructField("phone", T.StringType()),
        T.StructField("company", T.StructType([T.StructField("name", T.StringType())])),
    ]
)


def users_feed_flatten(pages: DataFrame) -> DataFrame:
    """Users feed records with address, geo and company flattened into typed columns."""
    responses = counting_responses(pages.where(F.col("feed") == "users"))
    latest = latest_per_key(responses, ["url"], ["fetched_at", "page_id"])
    rec = response_records(latest, FLAT_USER, keep=[])
    return rec.select(
        "id", "name", "username", "email",
        F.col("address.street").alias("street"), F.col("address.city").alias("city"),
        F.col("address.zipcode").alias("zipcode"), F.col("address.geo.lat").alias("lat"),
        F.col("address.geo.lng").alias("lng"), "phone", F.col("company.name").alias("company_name"),
    )


def users_feed_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_feed_flatten(load(spark, folder, "api_pages"))


def nested_value_sql(obj: str, key: str) -> str:
    """DuckDB: the JSON value of the key of object ``obj`` that fills ``key``."""
    return (f"(SELECT value FROM json_each(CASE WHEN json_type({obj}) = 'OBJECT' THEN {obj} END) "
            f"WHERE lower(replace(key, '_', '')) = '{key.replace('_', '')}' ORDER BY key LIMIT 1)")


def _text_sql(v: str) -> str:
    return f"CASE WHEN json_type({v}) = 'VARCHAR' THEN {v} ->> '$' END"


def _double_sql(v: str) -> str:
    return (f"CASE WHEN json_type({v}) = 'VARCHAR' THEN TRY_CAST({v} ->> '$' AS DOUBLE) "
            f"WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) END")


USERS_FEED_FLATTEN_SQL = "WITH " + records_sql() + "," + LATEST_PER_URL_SQL + f""",
u AS (SELECT k.page_id, k.pos,
             first(k.v ORDER BY k.key) FILTER (WHERE k.col = 'address') AS address,
             first(k.v ORDER BY k.key) FILTER (WHERE k.col = 'company') AS company
      FROM kv k WHERE k.feed = 'users' AND k.page_id IN (SELECT page_id FROM latest) GROUP BY k.page_id, k.pos),
g AS (SELECT u.*, {nested_value_sql('address', 'geo')} AS geo FROM u)
SELECT t.id, t.name, t.username, t.email,
       {_text_sql(nested_value_sql('g.address', 'street'))} AS street,
       {_text_sql(nested_value_sql('g.address', 'city'))} AS city,
       {_text_sql(nested_value_sql('g.address', 'zipcode'))} AS zipcode,
       {_double_sql(nested_value_sql('g.geo', 'lat'))} AS lat,
       {_double_sql(nested_value_sql('g.geo', 'lng'))} AS lng,
       t.phone, {_text_sql(nested_value_sql('g.company', 'name'))} AS company_name
FROM typed t JOIN g USING (page_id, pos)
WHERE t.feed = 'users' AND t.page_id IN (SELECT page_id FROM latest)"""


# --- schema inferred from the payloads ----------------------------------------------------

def _snake_name(spellings: list[str]) -> str:
    """Column name for a key sent under several spellings: a snake_case one if sent, else derived."""
    for s in spellings:
        if "_" in s:
            return s.lower()
    camel = next((s for s in spellings if s != s.lower()), spellings[0])
    return "".join("_" + ch.lower() if ch.isupper() else ch for ch in camel).lstrip("_")


_SPARK_TYPE = {"number": "double", "string": "string", "boolean": "boolean", "object": "string", "array": "string"}


def inferred_schema_union(pages: DataFrame) -> DataFrame:
    """Every feed decoded without a declared schema, stacked by column name.

    Keys are matched to columns as in the typed tables (case and underscores
    ignored) and named in snake_case.  Column types are inferred from all
    payloads of each feed (a key that only ever holds null becomes text): a
    column whose
    values are all integers is ``bigint``, all numbers ``double``, all
    booleans ``boolean``; mixed kinds and nested values become JSON text,
    as a schema-less table would hold them.  The per-column inference result
    is small metadata (one row per feed and column) and is read on the
    driver to build the projection.
    """
    responses = latest_per_key(counting_responses(pages), ["url"], ["fetched_at", "page_id"])
    # Decoded once and checkpointed: the inference and every feed's projection read the same records.
    records = responses.select(
        "feed", "page_id", F.posexplode(payload_records(F.col("payload"), F.col("shape"))).alias("pos", "_r")
    ).checkpoint(eager=True)
    keys = records.select("feed", F.explode("_r").alias("_k", "_v")).select(
        "feed", "_k", json_column_name(F.col("_k")).alias("column"), json_type(F.col("_v")).alias("t"),
        F.schema_of_variant("_v").alias("s"),
    )
    kinds = keys.groupBy("feed", "column").agg(
        F.collect_set(F.when(F.col("t") != "null", F.col("t"))).alias("types"),
        F.coalesce(F.bool_and(F.when(F.col("t") != "null", F.col("s") == "BIGINT")), F.lit(False)).alias("integral"),
        F.array_sort(F.collect_set("_k")).alias("spellings"),
    ).orderBy("feed", "column").collect()
    per_feed: dict[str, list[tuple[str, str]]] = {}
    for row in kinds:
        types = set(row.types)
        if types == {"number"}:
            dtype = "bigint" if row.integral else "double"
        elif len(types) == 1:
            dtype = _SPARK_TYPE[types.pop()]
        else:
            dtype = "string"
        per_feed.setdefault(row.feed, []).append((row.column, dtype, _snake_name(row.spellings)))
    tables = []
    for feed, cols in sorted(per_feed.items()):
        part = records.where(F.col("feed") == feed)
        exprs = []
        for column, dtype, name in cols:
            value = record_field(F.col("_r"), column)
            if dtype == "string":
                expr = F.when(json_type(value) == "string", F.try_variant_get(value, "$", "string")).otherwise(
                    F.to_json(value)
                )
            else:
                expr = typed_value(value, T._parse_datatype_string(dtype))
            exprs.append(expr.alias(name))
        tables.append(part.select("feed", "page_id", "pos", *exprs))
    return union_by_name(*tables)


def inferred_schema_union_job(spark: SparkSession, folder: str) -> DataFrame:
    return inferred_schema_union(load(spark, folder, "api_pages"))


# --- current records and their history ------------------------------------------------------

CURRENT_COLUMNS = ["feed", "id", "page_id", "fetched_at", "title"]


def feed_records(pages: DataFrame) -> DataFrame:
    """Records with an id of every counting response: feed, id, page_id, fetched_at, pos, title.

    ``title`` is null for the users feed, whose records have none.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])
    rec = response_records(counting_responses(pages), schema, keep=["feed", "page_id", "fetched_at"])
    return rec.where(F.col("id").isNotNull()).withColumn(
        "title", F.when(F.col("feed") != "users", F.col("title"))
    )


def current_records(records: DataFrame) -> DataFrame:
    """One row per (feed, id): the record of the latest response, last within it."""
    latest = latest_per_key(records, ["feed", "id"], ["fetched_at", "page_id", "pos"])
    return latest.select(*CURRENT_COLUMNS)


CUTOFF = "2026-11-01 00:00:00"


CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("feed", T.StringType()),
    ]
)


def _merge_rows(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest row per (feed, id) among stored rows and batch records."""
    return latest_per_key(old.unionByName(batch), ["feed", "id"], ["fetched_at", "page_id", "pos"])


def _current_table(spark: SparkSession, path: str) -> PartedTable:
    root, name = path.rsplit("/", 1)
    return bucketed_table(spark, root, name, CURRENT_SCHEMA, ["feed"])


def merge_current_records(records: DataFrame, path: str, n_buckets: int = 16) -> None:
    """Upsert decoded records into the current-records table at ``path``.

    The table keeps, per (feed, id), the record of the latest response (and
    its position, so a later record of the same response wins).  It is
    stored by feed and id bucket; a merge rewrites only the buckets its
    records touch, and merging the same records again changes nothing.
    """
    batch = records.select("id", "page_id", "fetched_at", "title", "pos", "feed")
    merge_buckets(_current_table(records.sparkSession, path), batch, ["feed", "id"], _merge_rows, n_buckets)


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    """The current-records table: one row per (feed, id)."""
    return _current_table(spark, path).read().select(*CURRENT_COLUMNS)


def current_records_merge_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the current-records table from earlier responses and merge the later ones into it."""
    path = f"{root or new_run_root(spark, 'current_records_merge')}/current_records"
    pages = load(spark, folder, "api_pages")
    before = F.col("fetched_at") < utc_instant(CUTOFF)
    merge_current_records(feed_records(pages.where(before)), path)
    merge_current_records(feed_records(pages.where(~before)), path)
    return read_current_records(spark, path)


def records_change_log(pages: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Records added or retitled between the state at ``cutoff`` and the state with all responses."""
    records = feed_records(pages)
    before = current_records(records.where(F.col("fetched_at") < utc_instant(cutoff))).select(
        "feed", "id", F.col("title").alias("_old"), F.lit(True).alias("_seen")
    )
    after = current_records(records)
    joined = after.join(before, ["feed", "id"], "left")
    change = F.when(F.col("_seen").isNull(), F.lit("added")).when(
        ~F.col("title").eqNullSafe(F.col("_old")), F.lit("changed")
    )
    return joined.withColumn("change_type", change).where(F.col("change_type").isNotNull()).select(
        "feed", "id", "change_type", "page_id"
    )


def records_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return records_change_log(load(spark, folder, "api_pages"))


def users_history(pages: DataFrame) -> DataFrame:
    """Validity intervals of each user's (name, email) over successive fetches of the users feed.

    Per user, responses are ordered by (fetched_at, page_id); a response
    starts a new version when its content differs from the previous
    response holding the user.  Previous and next rows are found per user in
    UTC-hour buckets (:func:`feedmart.operators.sequence.neighbour_in_key`),
    so a user present in very many fetches never lands in a single task.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("email", T.StringType())])
    rec = response_records(counting_responses(pages.where(F.col("feed") == "users")), schema,
                           keep=["page_id", "fetched_at"]).where(F.col("id").isNotNull())
    per_response = latest_per_key(rec, ["id", "page_id"], ["pos"]).drop("pos")
    hour = utc_hour_start("fetched_at")
    prev = neighbour_in_key(per_response, ["id"], ["fetched_at", "page_id"], ["page_id", "name", "email"], hour)
    changed = F.col("prev_page_id").isNull() | ~F.struct("name", "email").eqNullSafe(
        F.struct(F.col("prev_name").alias("name"), F.col("prev_email").alias("email"))
    )
    starts = prev.where(changed).select("id", "page_id", "name", "email", "fetched_at")
    nxt = neighbour_in_key(starts, ["id"], ["fetched_at", "page_id"], ["fetched_at"], hour, direction="next",
                           prefix="next_")
    return nxt.select(
        F.col("id").alias("user_id"), "name", "email", F.col("fetched_at").alias("valid_from"),
        F.col("next_fetched_at").alias("valid_to"), F.col("next_fetched_at").isNull().alias("is_current"),
    )


def users_history_versions_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "users_history_versions")
    store_table(users_history(load(spark, folder, "api_pages")), root, "users_history")
    return read_table(spark, root, "users_history")


# --- overlap and coverage of decoded records -------------------------------------------------

def overlapping_page_records(pages: DataFrame) -> DataFrame:
    """Record ids that the latest responses of more than one page url of a feed both hold.

    Overlapping pages (a page shifting while a feed is paged through) are
    where repeated rows in the raw tables come from.  Returns feed, id, the
    number of urls and records holding it, and the sorted urls.
    """
    latest = latest_response_per_url(counting_responses(pages))
    schema = T.StructType([T.StructField("id", T.LongType())])
    rec = response_records(latest, schema, keep=["feed", "url"]).where(F.col("id").isNotNull())
    return (
        rec.groupBy("feed", "id")
        .agg(F.count_distinct("url").alias("n_urls"), F.count(F.lit(1)).alias("n_records"),
             F.array_sort(F.collect_set("url")).alias("urls"))
        .where(F.col("n_urls") > 1)
    )


def overlapping_page_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_page_records(load(spark, folder, "api_pages"))


OVERLAPPING_PAGE_RECORDS_SQL = "WITH " + records_sql() + "," + LATEST_PER_URL_SQL + """
SELECT feed, id, count(DISTINCT page_url)::BIGINT AS n_urls, count(*)::BIGINT AS n_records,
       list_sort(list(DISTINCT page_url)) AS urls
FROM typed WHERE id IS NOT NULL AND page_id IN (SELECT page_id FROM latest)
GROUP BY feed, id HAVING count(DISTINCT page_url) > 1"""


def decoded_field_coverage(pages: DataFrame) -> DataFrame:
    """Per feed and typed column: records, records holding the key, filled values, rejected values.

    A value is rejected when the key holds a non-null JSON value whose type
    does not fit the column (a number in a text column, a word in an id).
    Records are those of the raw tables (latest counting response per url).
    """
    latest = latest_response_per_url(counting_responses(pages))
    records = latest.select("feed", F.explode(payload_records(F.col("payload"), F.col("shape"))).alias("_r"))
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        checks = []
        for f in schema.fields:
            value = record_field(F.col("_r"), f.name)
            present = F.exists(F.map_keys("_r"), lambda k: json_column_name(k) == F.lit(f.name.replace("_", "")))
            filled = typed_value(value, f.dataType).isNotNull()
            sent = present & (json_type(value) != "null")
            checks.append(F.struct(F.lit(f.name).alias("column"), present.alias("present"), filled.alias("filled"),
                                   (sent & ~filled).alias("rejected")))
        parts.append(records.where(F.col("feed") == feed).select("feed", F.inline(F.array(*checks))))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("feed", "column").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("present").alias("n_present"),
        F.count_if("filled").alias("n_filled"), F.count_if("rejected").alias("n_rejected"),
    )


def decoded_field_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_field_coverage(load(spark, folder, "api_pages"))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.StructType):
        return "object"
    return "string"


_COVERAGE_COLUMNS = ", ".join(
    f"('{feed}', '{f.name}', '{_kind(f.dataType)}')" for feed, schema in FEED_SCHEMAS.items() for f in schema.fields
)

DECODED_FIELD_COVERAGE_SQL = "WITH " + records_sql() + "," + LATEST_PER_URL_SQL + f""",
cols(feed, "column", kind) AS (VALUES {_COVERAGE_COLUMNS}),
r AS (SELECT rec.feed, rec.page_id, rec.pos, c."column", c.kind FROM rec JOIN cols c ON c.feed = rec.feed
      WHERE rec.page_id IN (SELECT page_id FROM latest)),
m AS (SELECT r.feed, r.page_id, r.pos, r."column", r.kind, count(kv.key) > 0 AS present,
             first(kv.v ORDER BY kv.key) AS v
      FROM r LEFT JOIN kv ON kv.page_id = r.page_id AND kv.pos = r.pos AND kv.col = replace(r."column", '_', '')
      GROUP BY ALL),
f AS (SELECT *, coalesce(CASE kind
         WHEN 'bigint' THEN (json_type(v) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
                         OR (json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '[0-9]+')
                             AND TRY_CAST(v ->> '$' AS BIGINT) IS NOT NULL)
         WHEN 'boolean' THEN json_type(v) = 'BOOLEAN'
         WHEN 'object' THEN json_type(v) = 'OBJECT'
         ELSE json_type(v) = 'VARCHAR' END, false) AS filled FROM m)
SELECT feed, "column", count(*)::BIGINT AS n_records, count(*) FILTER (WHERE present)::BIGINT AS n_present,
       count(*) FILTER (WHERE filled)::BIGINT AS n_filled,
       count(*) FILTER (WHERE present AND json_type(v) <> 'NULL' AND NOT filled)::BIGINT AS n_rejected
FROM f GROUP BY feed, "column"
"""
