from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from feedmart.llm import ranked_search
from feedmart.llm.ranked_search import build_index, search
from tests.llm.helpers import ODD_TEXTS, documents, fold

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _plain_ranking(texts, query, best):
    """Score every document by the formula itself."""
    found = [Counter(TERM.findall(fold(t or ""))) for t in texts]
    n_docs, all_terms = sum(1 for c in found if c), sum(c.total() for c in found)
    holding = Counter(t for c in found for t in c)
    scores = []
    for i, c in enumerate(found):
        length = 10 + 90 * c.total() * n_docs // max(all_terms, 1)
        score = 0
        for t in set(TERM.findall(fold(query or ""))):
            if c[t]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
        if score:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]


@pytest.mark.parametrize("together", [500, 2])
def test_best_documents_match_scoring_them_all(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", together)
    rng = random.Random(3)
    vocabulary = [f"t{i}" for i in range(60)] + ["Été", "x\0y", "a_b", "éa"]
    texts = [t for t in ODD_TEXTS] + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [texts[-1]] * 30 + ["rare " * 400 + "t1", "rare"]
    queries = [None, "", "?!", "RARE t1 t2", texts[-40], texts[20], "été x y b", "missing-everywhere", "one one one"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank string")
    items = spark.createDataFrame([(f"q{i}", q, 1) for i, q in enumerate(queries)], "item_id string, text string, doc_id int")
    got = {}
    for r in search(build_index(docs), items).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    expected = {f"q{i}": _plain_ranking(texts, q, 10) for i, q in enumerate(queries)}
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in expected.items() if v}


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "red apple"), (1, "red apple"), (None, "red apple"), (2, "green pear"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("a", "red"), (None, "pear")], "item_id string, text string")
    got = sorted((r.item_id or "", r["rank"], r.doc_id) for r in search(build_index(docs), items).collect())
    assert got == [("", 1, 2), ("a", 1, 1), ("a", 1, 1), ("a", 2, 1), ("a", 2, 1)]


def test_empty_tables(spark):
    items = spark.createDataFrame([("a", "red")], "item_id string, text string")
    assert search(build_index(documents(spark).limit(0)), items).count() == 0
    assert search(build_index(documents(spark)), items.limit(0)).count() == 0
