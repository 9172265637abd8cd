"""Decoding of response bodies against a plain-Python reading of the same rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.payload import parse_payload, payload_shape, typed_value
from feedmart.operators.responses import FEED_SCHEMAS, classify_responses, decode_feed, quarantine, response_records

BODIES = [
    ('[{"z":1,"a":"x"},{"a":"y"}]', "array"),
    ("[]", "empty"),
    ('{"a":[1,2],"b":["x","y"]}', "columnar"),
    ('{"a":[1,2],"b":["x"]}', "object"),
    ('{"id":1}', "object"),
    ('[{"id":1},', "unparsable"),
    ("<html><body>500</body></html>", "unparsable"),
    ("42", "other"),
    ("[1,2]", "other"),
    ('[{"id":1}, 3]', "other"),
]


def test_shapes(spark):
    df = spark.createDataFrame([(b, s) for b, s in BODIES], "body string, expected string")
    got = df.select("expected", payload_shape(parse_payload("body")).alias("shape")).collect()
    for row in got:
        assert row.shape == row.expected


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, feed, f"u{i}", i, status, body) for i, (feed, status, body) in enumerate(rows)],
        "page_id long, feed string, url string, page_no long, status int, body string",
    ).withColumn("fetched_at", F.timestamp_seconds(F.col("page_id")))


def test_records_keys_and_types(spark):
    # Made-up response bodies covering key spellings and value kinds.
    body = json.dumps([
        {"userId": 1, "id": "0007", "title": "  keep  ", "completed": True, "tags": ["t"]},
        {"user_id": "12", "id": 8, "title": 5, "completed": "yes"},
        {"userid": None, "id": "x9", "title": None},
    ])
    out = response_records(classify_responses(_pages(spark, [("todos", 200, body)])), FEED_SCHEMAS["todos"])
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [(r.pos, r.id, r.user_id, r.title, r.completed) for r in rows] == [
        (0, 7, 1, "  keep  ", True),
        (1, 8, 12, None, None),
        (2, None, None, None, None),
    ]


def test_columnar_and_single_object(spark):
    pages = _pages(spark, [
        ("albums", 200, '{"userId":[1,2],"id":[10,11],"title":["a","b"]}'),
        ("albums", 200, '{"userId":3,"id":12,"title":"c"}'),
    ])
    out = response_records(classify_responses(pages), FEED_SCHEMAS["albums"])
    assert sorted((r.page_id, r.pos, r.id, r.user_id, r.title) for r in out.collect()) == [
        (0, 0, 10, 1, "a"), (0, 1, 11, 2, "b"), (1, 0, 12, 3, "c")
    ]


def test_nested_struct_fields_match_by_normalized_key(spark):
    body = '[{"id":1,"company":{"name":"Acme","catchPhrase":"go","bs":null},"address":null}]'
    out = decode_feed(_pages(spark, [("users", 200, body)]), "users").collect()[0]
    assert out.company.name == "Acme" and out.company.catch_phrase == "go" and out.company.bs is None
    assert out.address is None


def test_latest_counting_response_per_url_wins(spark):
    rows = [("todos", 200, '[{"id":1,"title":"old"}]'), ("todos", 200, '[{"id":1,"title":"new"}]'),
            ("todos", 200, "[{bad")]
    pages = spark.createDataFrame(
        [(i, f, "same-url", 1, s, b) for i, (f, s, b) in enumerate(rows)],
        "page_id long, feed string, url string, page_no long, status int, body string",
    ).withColumn("fetched_at", F.timestamp_seconds(F.col("page_id")))
    assert [r.title for r in decode_feed(pages, "todos").collect()] == ["new"]


def test_quarantine_reasons(spark):
    pages = _pages(spark, [("photos", 404, "{}"), ("photos", 200, "[{"), ("photos", 200, "[1]"),
                           ("photos", 200, "[]")])
    got = {r.page_id: r.reason for r in quarantine(pages).collect()}
    assert got == {0: "http_status", 1: "unparsable", 2: "bad_shape"}


# --- brute force over the real landed responses ------------------------------------------

def _py_shape(body):
    try:
        v = json.loads(body)
    except Exception:
        return "unparsable", []
    if isinstance(v, list):
        if not v:
            return "empty", []
        if all(isinstance(x, dict) for x in v):
            return "array", v
        return "other", []
    if isinstance(v, dict):
        vals = list(v.values())
        if vals and all(isinstance(x, list) for x in vals) and len({len(x) for x in vals}) == 1:
            n = len(vals[0])
            return "columnar", [{k: v[k][i] for k in v} for i in range(n)]
        return "object", [v]
    return "other", []


def _py_value(v, kind):
    if v is None:
        return None
    if kind == "bigint":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and v.isascii() and v.isdigit():
            return int(v)
        return None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    raise AssertionError(kind)


def _py_decode(rows, feed, columns):
    latest = {}
    for r in rows:
        if r.feed != feed or r.status != 200:
            continue
        shape, records = _py_shape(r.body)
        if shape in ("unparsable", "other"):
            continue
        key = (r.fetched_at, r.page_id)
        if r.url not in latest or key > latest[r.url][0]:
            latest[r.url] = (key, records)
    out = []
    for _, records in latest.values():
        for rec in records:
            norm = {}
            for k, v in rec.items():
                norm.setdefault(k.lower().replace("_", ""), v)
            out.append(tuple(_py_value(norm.get(c.replace("_", "")), kind) for c, kind in columns))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["todos", "comments", "photos"])
def test_decode_matches_python_reading(spark, data_root, folder_name, feed):
    from feedmart.sources.tables import load

    pages = load(spark, f"{data_root}/{folder_name}", "api_pages")
    schema = FEED_SCHEMAS[feed]
    columns = [(f.name, {T.LongType: "bigint", T.StringType: "string", T.BooleanType: "boolean"}[type(f.dataType)])
               for f in schema.fields]
    expected = _py_decode(pages.collect(), feed, columns)
    got = sorted((tuple(r) for r in decode_feed(pages, feed).collect()), key=repr)
    assert got == expected


def _norm_get(obj, key):
    if not isinstance(obj, dict):
        return None
    for k, v in obj.items():
        if k.lower().replace("_", "") == key.replace("_", ""):
            return v
    return None


def text(obj, key):
    v = _norm_get(obj, key)
    return v if isinstance(v, str) else None


def _py_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_users_flatten_matches_python_reading(spark, data_root, folder_name):
    from feedmart.plans.ingest import users_feed_flatten
    from feedmart.sources.tables import load

    pages = load(spark, f"{data_root}/{folder_name}", "api_pages")
    latest = {}
    for r in pages.collect():
        if r.feed != "users" or r.status != 200:
            continue
        shape, records = _py_shape(r.body)
        if shape in ("unparsable", "other"):
            continue
        if r.url not in latest or (r.fetched_at, r.page_id) > latest[r.url][0]:
            latest[r.url] = ((r.fetched_at, r.page_id), records)
    expected = []
    for _, records in latest.values():
        for rec in records:
            address = _norm_get(rec, "address")
            geo = _norm_get(address, "geo")
            expected.append((
                _py_value(_norm_get(rec, "id"), "bigint"), text(rec, "name"), text(rec, "username"), text(rec, "email"),
                text(address, "street"), text(address, "city"), text(address, "zipcode"),
                _py_double(_norm_get(geo, "lat")), _py_double(_norm_get(geo, "lng")), text(rec, "phone"),
                text(_norm_get(rec, "company"), "name"),
            ))
    got = [tuple(r) for r in users_feed_flatten(pages).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_field_coverage_counts_rejected_values(spark):
    from feedmart.plans.ingest import decoded_field_coverage

    # Made-up todos bodies: a numeric title, a word as id, a missing user id.
    body = json.dumps([{"id": 1, "userId": 2, "title": 5, "completed": True},
                       {"id": "x", "user_id": 3, "title": "t", "completed": None},
                       {"id": "0004", "title": "u", "completed": False}])
    got = {r.column: (r.n_records, r.n_present, r.n_filled, r.n_rejected)
           for r in decoded_field_coverage(_pages(spark, [("todos", 200, body)])).collect()}
    assert got == {"id": (3, 3, 2, 1), "user_id": (3, 2, 2, 0), "title": (3, 3, 2, 1), "completed": (3, 3, 2, 0)}


def test_text_around_a_json_value_is_rejected(spark):
    # Made-up bodies: only the first three are one JSON value each.
    bodies = ['[{"id":1}] ', '{"a":1}', "null", '[{"id":1}] trailing', "[1]]", "1}", "1}]", "1,2", '1},{"v":2', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.ok for r in rows.select("i", parse_payload("body").isNotNull().alias("ok")).orderBy("i").collect()] == [True] * 3 + [False] * 8


def test_only_plain_numbers_become_numbers(spark):
    # Made-up values that a cast alone would accept.
    rows = spark.createDataFrame([('"12.3d"',), ('"NaN"',), ('"12.5"',), ('"12\\n"',)], "v string").select(F.parse_json("v").alias("v"))
    got = [tuple(r) for r in rows.select(typed_value(F.col("v"), T.DoubleType()).alias("d"), typed_value(F.col("v"), T.LongType()).alias("n")).collect()]
    assert got[:3] == [(None, None), (None, None), (12.5, None)] and got[3][1] is None


def test_keys_and_bodies_are_read_once(spark):
    # A made-up response body.
    pages = _pages(spark, [("photos", 200, '[{"albumId": 7, "album_id": 8, "id": "12", "title": "a"}]')])
    records = response_records(classify_responses(pages), FEED_SCHEMAS["photos"])
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
    assert plan.count("parseJson(") == 1
    assert [(r.id, r.album_id, r.title, r.url) for r in records.collect()] == [(12, 7, "a", None)]
