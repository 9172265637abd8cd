from __future__ import annotations

import hashlib
import random

import numpy as np

from feedmart.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.helpers import ODD_TEXTS, documents


def _split(text):
    return [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]


def _plain_runs(words, least):
    """Try every period from the shortest on; a stretch counts for its first period only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_small_alphabets_match_trying_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 2, 3])) for _ in range(rng.randint(1, 70))]
        period, start = rng.randint(1, 20), rng.randrange(len(words))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        words += words[: rng.choice([0, 0, len(words)])]
        least = rng.choice([2, 3, 6, 12])
        got = zip(*(x.tolist() for x in find_runs(np.array([*words, 9]), least)), strict=True)
        assert sorted(got) == _plain_runs(words, least)


def test_runs_and_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "x " + "a b c " * 9 + "d", "a a\0 " * 8, ("p q " * 7 + "r ") * 3, "A a " * 6, "no break " * 12]
    got = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    digests = {r.doc_id: r for r in run_digests(documents(spark, texts)).collect()}
    assert len(got) == len(texts) + 1 and got[None].runs == []
    for i, text in enumerate(texts):
        words = _split(text)
        runs = _plain_runs(words, 12)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert sorted(tuple(r) for r in got[i].runs) == runs
        assert got[i].collapsed == collapsed
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        assert d.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_runs_of_an_empty_table(spark):
    assert run_digests(documents(spark).limit(0)).count() == 0
