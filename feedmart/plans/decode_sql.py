"""Expected-result SQL (DuckDB) for the decoding rules, used to test the decoding jobs.

``records_sql`` states, independently of the Spark code, which records every
successful response yields and how its keys fill typed columns.  The jobs'
expected-result statements are built from it.
"""

from __future__ import annotations

# DuckDB expression giving the payload shape of ``body``.
SHAPE_SQL = """CASE
  WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
  WHEN json_type(body) = 'ARRAY' THEN CASE
    WHEN json_array_length(body) = 0 THEN 'empty'
    WHEN list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')) THEN 'array'
    ELSE 'other' END
  WHEN json_type(body) = 'OBJECT' THEN CASE
    WHEN len(json_keys(body)) = 0 THEN 'columnar'
    WHEN list_bool_and(list_transform(json_extract(body, '$.*'), lambda x: json_type(x) = 'ARRAY'))
     AND len(list_distinct(list_transform(json_extract(body, '$.*'), lambda x: json_array_length(x)))) = 1
    THEN 'columnar' ELSE 'object' END
  ELSE 'other' END"""

RECORDS_SQL = """CASE shape
  WHEN 'array' THEN json_array_length(body)
  WHEN 'columnar' THEN coalesce(json_array_length(json_extract(body, '$.*')[1]), 0)
  WHEN 'object' THEN 1 ELSE 0 END"""


USABLE = "('array', 'empty', 'columnar', 'object')"


def _typed(col: str, kind: str) -> str:
    v = f"first(v ORDER BY key) FILTER (WHERE col = '{col.replace('_', '')}')"
    t = f"json_type({v})"
    if kind == "bigint":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({v} ->> '$', '[0-9]+') THEN TRY_CAST({v} ->> '$' AS BIGINT) END")
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {v} ->> '$' END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN TRY_CAST({v} AS BOOLEAN) END"
    raise ValueError(kind)


# Typed columns decoded from records (``url`` of a photo is ``rec_url`` here).
RECORD_COLUMNS = {
    "id": "bigint", "user_id": "bigint", "post_id": "bigint", "album_id": "bigint",
    "title": "string", "completed": "boolean", "name": "string", "email": "string", "body": "string",
    "url": "string", "thumbnail_url": "string", "username": "string", "phone": "string",
}


def records_sql() -> str:
    """CTEs ``s`` (successful responses with shape) and ``typed`` (one row per record)."""
    typed_cols = ",\n       ".join(
        f"{_typed(c, k)} AS {'rec_url' if c == 'url' else c}" for c, k in RECORD_COLUMNS.items()
    )
    return f"""
s AS (SELECT page_id, feed, url AS page_url, fetched_at, body, {SHAPE_SQL} AS shape FROM api_pages WHERE status = 200),
rec AS (
  SELECT s.page_id, s.feed, s.page_url, s.fetched_at, CAST(e.key AS INTEGER) AS pos, e.value AS rec
  FROM s, json_each(s.body) e WHERE s.shape = 'array'
  UNION ALL
  SELECT page_id, feed, page_url, fetched_at, 0, body FROM s WHERE shape = 'object'
  UNION ALL
  SELECT page_id, feed, page_url, fetched_at, pos, json_group_object(key, v) FROM (
    SELECT s.page_id, s.feed, s.page_url, s.fetched_at, g.i::INTEGER AS pos, k.key,
           json_extract(k.value, '$[' || g.i || ']') AS v
    FROM s, json_each(s.body) k, range(json_array_length(json_extract(s.body, '$.*')[1])::BIGINT) g(i)
    WHERE s.shape = 'columnar')
  GROUP BY page_id, feed, page_url, fetched_at, pos),
kv AS (SELECT rec.page_id, rec.feed, rec.page_url, rec.fetched_at, rec.pos, rec.rec, k.key,
              lower(replace(k.key, '_', '')) AS col, k.value AS v
       FROM rec LEFT JOIN LATERAL json_each(rec.rec) k ON true),
typed AS (
  SELECT page_id, feed, page_url, fetched_at, pos,
       {typed_cols}
  FROM kv GROUP BY page_id, feed, page_url, fetched_at, pos)"""


LATEST_PER_URL_SQL = f"""
latest AS (SELECT arg_max(page_id, (fetched_at, page_id)) AS page_id FROM s WHERE shape IN {USABLE} GROUP BY page_url)"""


def ingest_sql(feeds: tuple[str, str], columns: list[tuple[str, list[str]]]) -> str:
    """Union of the latest-per-url records of two feeds, columns null where a feed lacks them."""
    parts = []
    for feed in feeds:
        present = dict(columns)[feed]
        select = ", ".join(
            (("rec_url" if c == "url" else c) if c in present else f"NULL::{RECORD_COLUMNS[c].upper()}") + f" AS {c}"
            for c in _all_columns(columns)
        )
        parts.append(f"SELECT {select} FROM typed WHERE feed = '{feed}' AND page_id IN (SELECT page_id FROM latest)")
    return "WITH " + records_sql() + "," + LATEST_PER_URL_SQL + "\n" + "\nUNION ALL\n".join(parts)


def _all_columns(columns):
    out = []
    for _, cols in columns:
        for c in cols:
            if c not in out:
                out.append(c)
    return out
