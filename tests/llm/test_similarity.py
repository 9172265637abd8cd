from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm import embedding_neighbours, ngram_join
from feedmart.llm.components import components, pick
from feedmart.llm.embedding_neighbours import near_duplicate_vectors
from feedmart.llm.ngram_join import ngram_jaccard_components
from feedmart.llm.words import split_words
from tests.llm.helpers import BASE, ODD_TEXTS, documents, words


def _groups(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(60):  # near copies with a few changed words
        changed = BASE.split()
        for _ in range(rng.randint(0, 8)):
            changed[rng.randrange(len(changed))] = f"new{rng.randrange(9)}"
        texts.append(" ".join(changed))
    sets = {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = _groups(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_components(documents(spark, texts), size, percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), low[i]) for i in sets}


def test_sets_of_long_texts_below_the_threshold_are_not_moved(spark, monkeypatch):
    base = [f"w{i}" for i in range(3000)]
    texts = [" ".join(base), " ".join(base[:2400] + [f"x{i}" for i in range(600)]), " ".join([f"y{i}" for i in range(60)] + base[60:])]
    moved = []

    def keep(df, name, keep=ngram_join.keep):
        out = keep(df, name)
        moved.append(out.count() if name == "candidate-sets" else 0)
        return out

    monkeypatch.setattr(ngram_join, "keep", keep)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_jaccard_components(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0}
    assert sum(moved) == 2


def test_unrelated_texts_with_common_phrases_are_rarely_compared(spark, monkeypatch):
    # Made-up texts: each has its own words and the same few phrases; the last is a near copy of the first.
    texts = []
    for i in range(240):
        parts = [f"w{i}x{j}" for j in range(700)]
        for k in range(12):
            parts.insert((i * 37 + k * 53) % 700, f"common phrase {k} of five")
        texts.append(" ".join(parts))
    texts.append(texts[0].replace("w0x9 ", "other "))
    compared = []

    def keep(df, name, keep=ngram_join.keep):
        out = keep(df, name)
        compared.append(out.count() if name in ("central-pairs", "open-pairs") else 0)
        return out

    monkeypatch.setattr(ngram_join, "keep", keep)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_jaccard_components(docs).collect()}
    assert got == {i: i % 240 for i in range(241)}
    assert sum(compared) < len(texts)


def test_similar_sets_keep_a_signature_in_common():
    # Sets at the largest difference allowed, whatever signatures are the most shared ones.
    rng = np.random.default_rng(8)
    for percent in (60, 80, 90):
        for size in (2, 5, 8, 9, 11, 17, 30, 64, 150, 700):
            for _ in range(20):
                a = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
                gone = rng.integers(0, size * (100 - percent) // 100 + 1)
                new = max(0, (100 * (size - gone) - percent * size) // percent)
                b = np.sort(np.concatenate((a[gone:], rng.integers(0, 1 << 63, new, np.uint64) * np.uint64(2))))
                one, two = (set(ngram_join.signatures(x, percent).tolist()) for x in (np.sort(a), b))
                ranks = dict(zip(sorted(one | two), rng.permutation(len(one | two)).tolist(), strict=True))
                kept = []
                for signed in (one, two):
                    bands = {}
                    for s in sorted(signed, key=ranks.get):
                        bands.setdefault(s % (1 << ngram_join.BAND_BITS), []).append(s)
                    kept.append({s for i, ranked in bands.items() for s in ranked[ngram_join.crowded(i, percent) :]})
                assert kept[0] & kept[1]


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for n in (1, 40, 256, 257, 1000, 4097):
        a = rng.integers(0, 1 << 63, n, np.uint64)
        for left, new in ((0, 1), (n // 5, 0), (n // 9, n // 7), (n, n)):
            b = np.concatenate((a[left:], rng.integers(0, 1 << 63, new, np.uint64)))
            if len(b):
                bits = [np.frombuffer(ngram_join._long_parity(x), np.uint8) for x in (a, b)]
                assert ngram_join.different_bits(*bits) <= len(np.setxor1d(a, b))


def test_picked_rows_are_those_of_a_semi_join_and_others_stay_in_place(spark):
    df = spark.range(2000).selectExpr("id % 700 AS a", "if(id % 9 = 0, null, id % 11) AS b", "id")
    wanted = df.where("id % 50 = 0").select("a", "b")
    assert sorted(pick(df, wanted, ["a", "b"]).collect()) == sorted(df.join(wanted, ["a", "b"], "left_semi").select("a", "b", "id").collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pick(df, wanted, ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_jaccard_of_an_empty_table(spark):
    assert ngram_jaccard_components(documents(spark).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (None, 3)], "a long, b long")
    got = dict(components(links, "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    near = np.concatenate([centres + rng.standard_normal((30, 16)) * s for s in (0, 0.05, 0.1, 0.3)])
    vectors = [*near.tolist(), near[0].tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    x = np.array(vectors[:121]) / np.linalg.norm(vectors[:121], axis=1)[:, None]
    linked = [(a, b) for a, b in zip(*np.nonzero(x @ x.T >= 0.9), strict=True) if a != b]
    low = _groups(range(len(vectors)), linked)
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(vectors)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (sum(a == i for a, _ in linked), low[i], low[i] == i)

def test_links_between_large_tight_groups_are_found(spark):
    # Two groups of close copies, each larger than a list of neighbours, with links between them.
    rng = np.random.default_rng(5)
    one, side = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    centres = [one, 0.92 * one + np.sqrt(1 - 0.92**2) * side]
    x = np.concatenate([c + rng.standard_normal((200, 32)) * 0.002 for c in centres])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    expected = {i: (int(n) - 1, 0) for i, n in enumerate((x @ x.T >= 0.9).sum(1))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == expected


def test_missing_small_pairs_are_noticed_beside_a_large_group(spark, monkeypatch):
    # One large group whose links outnumber all others, and pairs just above the threshold.
    rng = np.random.default_rng(6)
    one = np.linalg.qr(rng.standard_normal((300, 64, 2)))[0]
    pairs = np.concatenate([one[:, :, 0], 0.905 * one[:, :, 0] + np.sqrt(1 - 0.905**2) * one[:, :, 1]])
    x = np.concatenate([pairs, rng.standard_normal(64) + rng.standard_normal((300, 64)) * 0.001])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embedding_neighbours, "CELL_SIZE", 4)  # as many hyperplanes as a larger table needs
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (1, i % 300) if i < 600 else (299, 600) for i in range(900)}


def test_zero_characters_count_in_words():
    hashes = split_words(pa.array(["a a\0 \0a aa \0 \0\0"])).hashes
    assert len(set(hashes.tolist())) == 6
