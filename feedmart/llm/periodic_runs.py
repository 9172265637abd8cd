"""Finding stretches of text that repeat a few words over and over.

A run is a stretch of words with a smallest period ``q``, at least twice as long as ``q``, that
neither neighbouring word extends.  The words of many texts are indexed together by one suffix
array.  Text is cut into blocks of 2, 4, 8, ... words; a run of a given period holds a whole
block of matching size in front of a copy one period later.  So each block looks up its
occurrences in the windows next to it: the suffix array gives all occurrences as one interval,
and a wavelet tree over the array finds the first and last of them in a window without listing
the others.  Occurrences in so small a window are evenly spaced, so first, last and number give
them all as candidate periods, which are then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.words import slices, split_words

#: Shortest run that is reported, in words.
LEAST_WORDS = 12
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class RepeatIndex:
    """Which stretches of a word sequence are equal, and where the copies of a stretch begin.

    ``ranks[k][i]`` is the number of suffixes that sort before the ``2**k`` words from ``i`` on,
    so equal stretches have equal ranks and their suffixes stand together in the suffix array.
    """

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        self.ranks: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        key = words
        while True:
            order = np.argsort(key)
            ordered = key[order]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            size = np.diff(np.append(first, n))
            rank, count = np.empty(n, np.int64), np.zeros(n, np.int64)
            rank[order] = np.repeat(first, size)
            count[first] = size
            self.ranks.append(rank)
            self.sizes.append(count)
            if len(first) == n:
                break
            step = 1 << (len(self.ranks) - 1)
            later = np.zeros(n, np.int64)
            later[: max(n - step, 0)] = rank[step:] + 1
            key = rank * (n + 1) + later
        self.levels: list[tuple[np.ndarray, int]] = []
        values = order
        self.bits = max(1, int(n).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            zeros = np.concatenate(([0], np.cumsum(low)))
            self.levels.append((zeros, int(zeros[-1])))
            values = np.concatenate((values[low], values[~low]))

    def count_before(self, lo: np.ndarray, hi: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the suffixes ``lo`` to ``hi`` begin before ``place``."""
        found = np.zeros(len(lo), np.int64)
        place = np.minimum(place, (1 << self.bits) - 1)
        for depth, (zeros, split) in enumerate(self.levels):
            right = (place >> (self.bits - 1 - depth)) & 1 == 1
            low_lo, low_hi = zeros[lo], zeros[hi]
            found += np.where(right, low_hi - low_lo, 0)
            lo, hi = np.where(right, split + lo - low_lo, low_lo), np.where(right, split + hi - low_hi, low_hi)
        return found

    def nth_place(self, lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Where the ``n``-th of the suffixes ``lo`` to ``hi`` begins, counted by place from 0."""
        place = np.zeros(len(lo), np.int64)
        for zeros, split in self.levels:
            low_lo, low_hi = zeros[lo], zeros[hi]
            right = n >= low_hi - low_lo
            n = np.where(right, n - (low_hi - low_lo), n)
            place = place * 2 + right
            lo, hi = np.where(right, split + lo - low_lo, low_lo), np.where(right, split + hi - low_hi, low_hi)
        return place

    def match_right(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from ``i`` and ``j`` on."""
        done = np.zeros(len(i), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = i + done, j + done
            inside = np.maximum(a, b) < self.n
            done += (inside & (self.ranks[k][np.where(inside, a, 0)] == self.ranks[k][np.where(inside, b, 0)]) & (i != j)).astype(np.int64) << k
        return done

    def match_left(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words right before ``i`` and ``j``."""
        done = np.zeros(len(i), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = i - done - (1 << k), j - done - (1 << k)
            inside = np.minimum(a, b) >= 0
            done += (inside & (self.ranks[k][np.where(inside, a, 0)] == self.ranks[k][np.where(inside, b, 0)])).astype(np.int64) << k
        return done


def _candidates(index: RepeatIndex, k: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``2**k`` words and the distances, from ``shortest`` to ``longest``, to their copies."""
    size = 1 << k
    blocks = np.arange(0, index.n - size + 1, size)
    blocks = blocks[index.sizes[k][index.ranks[k][blocks]] > 1]
    at, apart = [], []
    for nearest in range(shortest, longest + 1, size):
        lo = index.ranks[k][blocks]
        hi = lo + index.sizes[k][lo]
        before = index.count_before(lo, hi, blocks + nearest)
        many = index.count_before(lo, hi, blocks + min(nearest + size, longest + 1)) - before
        hit = many > 0
        b, lo, hi, before, many = blocks[hit], lo[hit], hi[hit], before[hit], many[hit]
        first = index.nth_place(lo, hi, before)
        last = index.nth_place(lo, hi, before + many - 1)
        gap = np.where(many > 1, (last - first) // np.maximum(many - 1, 1), 1)
        # Three or more copies that continue the block's own repetition all belong to the run of the nearest one.
        same = many > 2
        same[same] = index.match_right(b[same], b[same] + gap[same]) >= last[same] + size - b[same] - gap[same]
        many = np.where(same, 1, many)
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at.append(np.repeat(b, many))
        apart.append(np.repeat(first - b, many) + nth * np.repeat(gap, many))
    return np.concatenate(at), np.concatenate(apart)


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of ``least`` words or more, by start and period.

    ``words`` are non-negative numbers that stand for words.  Each text in it must end with a
    number of its own, which keeps runs within texts.
    """
    none = np.zeros(0, np.int64)
    if len(words) < least:
        return none, none, none
    index = RepeatIndex(words)
    # Words of a run that have a copy one period later: at least half the run and at least its length less one period.
    k = max(0, ((least + 1) // 2 + 1).bit_length() - 2)
    shortest, starts, lengths, periods = 1, [none], [none], [none]
    while k < len(index.ranks) and shortest <= len(words) // 2:
        longest = (4 << k) - 2
        at, apart = _candidates(index, k, shortest, longest)
        left, right = index.match_left(at, at + apart), index.match_right(at, at + apart)
        length = left + right + apart
        good = length >= np.maximum(least, 2 * apart)
        starts.append((at - left)[good])
        lengths.append(length[good])
        periods.append(apart[good])
        shortest, k = longest + 1, k + 1
    start, length, period = np.concatenate(starts), np.concatenate(lengths), np.concatenate(periods)
    # A multiple of a run's smallest period spans the same words.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_of_texts(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """For each text its runs and the text with each run cut down to its first period."""
    words = split_words(texts, fold_case=False)
    many = np.diff(words.offsets)
    text_of = np.repeat(np.arange(len(texts)), many)
    kinds = np.unique(words.hashes, return_inverse=True)[1]
    numbered = np.empty(len(kinds) + len(texts), np.int64)
    numbered[np.arange(len(kinds)) + text_of] = kinds
    numbered[words.offsets[1:] + np.arange(len(texts))] = len(kinds) + np.arange(len(texts))
    start, length, period = find_runs(numbered, least)
    # Texts end at their closing numbers; taking those out again gives places among the words.
    closing = words.offsets[1:] + np.arange(len(texts))
    text = np.searchsorted(closing, start)
    start = start - text

    change = np.zeros(len(kinds) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    edges = np.flatnonzero(dropped[1:] != dropped[:-1])

    # Each word stays with the one white space after it; the last one of a text goes.
    data = words.data
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    stays = ~space
    stays[words.ends] = True
    for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist(), strict=True):
        stays[words.starts[a] : words.ends[b - 1] + 1] = False
    kept = np.where(space, np.uint8(32), data)[stays]
    total = np.concatenate(([0], np.cumsum(stays)))
    filled = many > 0
    text_ends = np.zeros(len(texts), np.int64)
    text_ends[filled] = total[words.ends[words.offsets[1:][filled] - 1] + 1]
    text_ends = np.maximum.accumulate(text_ends)
    kept = np.delete(kept, text_ends[filled] - 1)
    offsets = np.concatenate(([0], text_ends - np.cumsum(filled))).astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(kept))

    rows = pa.StructArray.from_arrays(
        [pa.array(start - words.offsets[text]), pa.array(length), pa.array(period)], fields=list(RUNS_TYPE.value_type)
    )
    per_text = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts))))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(per_text), rows), collapsed


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, collapsed = _runs_of_texts(part.column("text"), least)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All periodic runs of ``least`` words or more in every whole text of ``docs``.

    Returns one row per input row: ``doc_id``, ``runs`` (word number of the start, length and
    smallest period, by start and then period) and ``collapsed`` (the text with every run cut
    down to its first period, words joined by one space).  Words are split at ASCII white space
    and compared exactly.  Null, empty and blank texts have no runs and an empty ``collapsed``;
    rows with equal or null ids are handled one by one.  Other columns are ignored.
    """
    out = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(_find(least), out)


def run_digests(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Number of runs of every text, its longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, least)
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    longest = F.array_max(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest.start).alias("start"),
        longest.length.alias("length"),
        (-longest.period).alias("period"),
        F.floor(1000 * longest.length / -longest.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
