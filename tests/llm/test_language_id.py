from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedmart.llm import language_id
from feedmart.llm.language_id import FILL, Network, cut, identify_languages
from tests.llm.helpers import documents

# Made-up languages: words of each are spelled with syllables of its own and some common ones.
SYLLABLES = {"aa": ["ka", "ri", "to", "nen"], "bb": ["sch", "er", "ein", "to"], "cc": ["éa", "ou", "le", "nen"]}


def _text(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


def test_gradients_match_differences():
    network, rng = Network(3, 4), np.random.default_rng(0)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    symbols = rng.integers(0, 6, (7, 5)).astype(np.int16)
    symbols[5:, 2] = FILL
    labels = rng.integers(0, 3, 5)
    slopes = network.gradients(symbols, labels)[1]
    for name, weights in network.weights.items():
        for _ in range(5):
            at = tuple(int(rng.integers(0, d)) for d in weights.shape)
            if name[1] == "input":
                at = (int(symbols[rng.integers(0, 5), rng.integers(0, 5)]), at[1])
            before, losses = weights[at], []
            for step in (0.01, -0.01):
                weights[at] = before + step
                losses.append(network.gradients(symbols, labels)[0])
            weights[at] = before
            assert abs((losses[0] - losses[1]) / 0.02 - slopes[name][at]) < 1e-3


def test_segments_hold_whole_texts():
    import pyarrow as pa

    texts = ["", None, "é" * 70, "x", "a" * 64, ""]
    segments, text = cut(pa.array(texts))
    for i, t in enumerate(texts):
        symbols = segments[text == i].ravel()
        assert bytes(symbols[symbols != FILL].astype(np.uint8)) == (t or "").encode()


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !", "bb"), (1003, _text(rng, "bb", 20_000), "bb"), (None, _text(rng, "cc", 30), "cc"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = identify_languages(docs, lambda i: i % 5 == 0).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "bb", "cc"]
    held_out = [(lang, found[i]) for i, _, lang in rows[:400] if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


def test_nothing_to_learn_from(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    got = identify_languages(docs, language_id.fifth_held_out).collect()
    assert len(got) == docs.count() and {r.lang_pred for r in got} == {"und"}
    assert identify_languages(docs.limit(0), language_id.fifth_held_out).count() == 0
