"""Landed API responses: classification, selection and decoding into records.

A landed response has at least ``page_id, feed, url, fetched_at, status,
body``.  A response *counts* when its status is 200 and its body has a usable
shape (see :mod:`feedmart.functions.payload`).  Bodies are parsed once per
response on the executors; the parsed VARIANT is compact binary, so later
shuffles move less than the raw text would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.payload import (
    USABLE_SHAPES,
    entry_field,
    listed_payload,
    parse_listed,
    payload_records,
    payload_shape,
    record_count,
    record_entries,
    typed_value,
)

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geo", T.StructType([T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])),
    ]
)
COMPANY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("catch_phrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ]
)

# Typed columns of every feed, in the column order of the stored tables.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "todos": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("completed", T.BooleanType()),
        ]
    ),
    "comments": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("post_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "albums": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("title", T.StringType()),
        ]
    ),
    "photos": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("album_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("thumbnail_url", T.StringType()),
        ]
    ),
    "posts": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("username", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("address", ADDRESS),
            T.StructField("phone", T.StringType()),
            T.StructField("website", T.StringType()),
            T.StructField("company", COMPANY),
        ]
    ),
}


def _once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """The columns ``keep`` and new ones, each computed once per row however often it is used.

    They come from a one-row generator, which the optimizer doesn't copy into later expressions.
    """
    return df.select(*[F.col(f"`{c}`") for c in keep], F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (parsed body, VARIANT) and ``shape`` to every response.

    Parsing, checking and classifying are one-row generators.  Filters on ``shape`` (or
    on anything derived from ``payload``) cannot be pushed below a
    generator, so the optimizer never inlines the parse into each predicate
    that uses it: every body is parsed exactly once.
    """
    listed, proof = parse_listed("body")
    parsed = _once(pages, pages.columns, _listed=listed, _proof=proof)
    payload = _once(parsed, pages.columns, payload=listed_payload(F.col("_listed"), F.col("_proof")))
    return _once(payload, payload.columns, shape=payload_shape(F.col("payload")))


def is_counting() -> Column:
    """Predicate on classified responses: status 200 and a usable body."""
    return (F.col("status") == 200) & F.col("shape").isin(*USABLE_SHAPES)


def counting_responses(pages: DataFrame) -> DataFrame:
    """Responses whose records are ingested (status 200, usable body)."""
    return classify_responses(pages.where(F.col("status") == 200)).where(is_counting())


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order`` (later columns break ties).

    One shuffle on ``keys``; groups are small (a url is refetched a few
    times), so no task ever holds a hot group.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_response_per_url(responses: DataFrame) -> DataFrame:
    """Per url, the latest response (greatest ``fetched_at``, then ``page_id``)."""
    return latest_per_key(responses, ["url"], ["fetched_at", "page_id"])


def typed_records(records: DataFrame, record: str, keep: list[str], schema: T.StructType) -> DataFrame:
    """The columns ``keep`` and those of ``schema``, typed, from a column of records.

    Keys are normalized once per record and each field is looked up once, however often the
    type rules look at it.
    """
    entries = _once(records, keep, _entries=record_entries(F.col(record)))
    names, values = F.col("_entries.names"), F.col("_entries.values")
    fields = _once(entries, keep, **{f"_field{i}": entry_field(names, values, f.name) for i, f in enumerate(schema.fields)})
    return fields.select(*[F.col(c) for c in keep], *[typed_value(F.col(f"_field{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def response_records(responses: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every classified response, typed by ``schema``.

    ``pos`` is the record's 0-based index within its body.  ``keep`` lists
    response columns copied onto each record (``page_id`` by default).
    """
    keep = keep if keep is not None else ["page_id"]
    exploded = responses.select(
        *[F.col(c) for c in keep],
        F.posexplode(payload_records(F.col("payload"), F.col("shape"))).alias("pos", "_record"),
    )
    typed = typed_records(exploded, "_record", [*keep, "pos"], schema)
    return typed.withColumn("pos", F.col("pos").cast("int"))


def records_per_response(responses: DataFrame) -> DataFrame:
    """Classified responses with ``n_records``, the number of records each yields."""
    return responses.withColumn("n_records", record_count(F.col("payload"), F.col("shape")))


def quarantine(pages: DataFrame) -> DataFrame:
    """Every response that cannot be ingested, with the reason.

    ``http_status`` when the status is not 200; else ``unparsable`` when the
    body is not JSON; else ``bad_shape`` when the JSON is neither an array of
    objects, ``[]`` nor an object.
    """
    classified = classify_responses(pages)
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("shape") == "unparsable", F.lit("unparsable"))
        .when(F.col("shape") == "other", F.lit("bad_shape"))
    )
    return (
        classified.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("page_id", "feed", "url", "status", "reason")
    )


def decode_feed(pages: DataFrame, feed: str, latest_per_url: bool = True) -> DataFrame:
    """Typed records of one feed from landed responses (the raw table of that feed).

    Only counting responses are used; with ``latest_per_url`` each url
    contributes its latest counting response only.
    """
    responses = counting_responses(pages.where(F.col("feed") == feed))
    if latest_per_url:
        responses = latest_response_per_url(responses)
    return response_records(responses, FEED_SCHEMAS[feed], keep=[]).drop("pos")
