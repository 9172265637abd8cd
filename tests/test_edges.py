"""Edge cases of the building blocks: SQL text, cleaning, joins and failed fetches."""

from __future__ import annotations

import os

import pytest

from feedmart.functions.text import clean_text, full_name, normalized_email
from feedmart.plans.engagement import lookup_join
from feedmart.plans.fetch import http_json_scan
from feedmart.sinks.store import read_table


def test_clean_text_blank_and_padded(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), (None,), ("\xa0b\t\n",), ("x#y",)], "s string")
    got = [tuple(r) for r in df.select(clean_text("s"), full_name("s"), normalized_email("s")).collect()]
    assert got == [("a", "a", "a"), (None, None, None), (None, None, None), ("b", "b", "b"), ("x#y", "x y", "x#y")]


def test_null_keys_never_join(spark):
    comments = spark.createDataFrame([(1, None), (2, 5)], "id long, post_id long")
    posts = spark.createDataFrame([(None, 9, "t0"), (5, 8, "t5")], "id long, user_id long, title string")
    assert [tuple(r) for r in lookup_join(comments, posts).collect()] == [(2, 5, 8, "t5")]


def test_failed_fetch_keeps_previous_landed_bodies(spark, root):
    folder = f"{root}/pages"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/ok.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    good = spark.createDataFrame([(1, f"file://{folder}/ok.json")], "page_id long, address string")
    http_json_scan(good, root).collect()
    bad = spark.createDataFrame([(2, f"file://{folder}/missing.json")], "page_id long, address string")
    with pytest.raises(Exception):
        http_json_scan(bad, root)
    assert [r.body for r in read_table(spark, root, "fetched_bodies").collect()] == ["[]"]
