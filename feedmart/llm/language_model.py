"""Log probabilities of texts under a word bigram model, as a weighted backoff automaton.

States are words.  A word pair seen in training is an arc from the state of
its first word; any other word is reached over the state's failure arc to the
root, which has an arc for every word.  Weights mix the pair's share with the
root's; how much is left to the root depends on how often the state was seen.

The automaton grows with the corpus and is never gathered.  Texts are cut into
blocks; a block asks for the counts of its own words and pairs only, which
other tasks add up by ranges of fingerprints, and then walks its texts over
the part of the automaton that they can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import keep
from feedmart.llm.words import mix, slices, split_words
from feedmart.sources.tables import load

#: Words of a block; a longer text makes a longer block.
BLOCK_WORDS = 500_000
#: Fingerprints that one task adds up.
RANGE_KEYS = 150_000
FOLDS, HELD_FOLD = 5, 1
_U = np.uint64
_END = _U(0xE2D)
_BINS = 256
_BLOCK = "block long, doc_ids array<long>, lengths array<long>, held array<boolean>, words binary, text binary"


def _pack(values: np.ndarray) -> bytes:
    """Byte planes of integers, which compress well when most values are small."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into blocks of words numbered by the block's own sorted word list."""
    number = TaskContext.get().partitionId() << 32
    ids: list[int | None] = []
    hashes: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    held = 0

    def block() -> pa.RecordBatch:
        words, text = np.unique(np.concatenate(hashes), return_inverse=True)
        out = [i is not None and crc32(str(i).encode()) % FOLDS == HELD_FOLD for i in ids]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                pa.array([out], pa.list_(pa.bool_())),
                pa.array([_pack(np.diff(words, prepend=_U(0)))], pa.binary()),
                pa.array([_pack(text.astype(np.uint32))], pa.binary()),
            ],
            names=["block", "doc_ids", "lengths", "held", "words", "text"],
        )

    for batch in batches:
        for part in slices(batch, "text"):
            found = split_words(part.column("text"))
            ids += part.column("doc_id").to_pylist()
            hashes.append(np.insert(found.hashes, found.offsets[1:], _END))
            lengths.append(np.diff(found.offsets) + 1)
            held += len(hashes[-1])
            if held >= BLOCK_WORDS:
                yield block()
                ids, hashes, lengths, held, number = [], [], [], 0, number + 1
    if ids:
        yield block()


class _Block:
    """A block's words, its word pairs and their counts in the texts that are learned from."""

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"], np.int64)
        self.held = np.array(row["held"], bool)
        self.words = np.cumsum(_unpack(row["words"], _U), dtype=_U)
        self.text = _unpack(row["text"], np.uint32).astype(np.int64)
        self.learned = np.repeat(~self.held, self.lengths)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        self.inside = np.ones(len(self.text), bool)  # a text's first word has no word before it
        self.inside[self.starts] = False

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.text[self.learned], minlength=len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct pair fingerprints, and each pair's place among them in text order."""
        second = np.flatnonzero(self.inside)
        return np.unique(mix(self.words[self.text[second - 1]] * _U(3) + self.words[self.text[second]]), return_inverse=True)


def _asked(of_pairs: bool, ranges: int):
    """What a block asks for: its fingerprints by range, with its own counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.array([(i << 64) // ranges for i in range(1, ranges)], _U)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]  # one block at a time
                block = _Block(row)
                if of_pairs:
                    keys, place = block.pairs()
                    counts = np.bincount(place[block.learned[block.inside]], minlength=len(keys))
                else:
                    keys, counts = block.words, block.word_counts()
                ends = np.concatenate(([0], np.searchsorted(keys, cuts), [len(keys)]))
                filled = np.flatnonzero(np.diff(ends))
                parts = [slice(ends[i], ends[i + 1]) for i in filled]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(filled, pa.int64()),
                        pa.array([row["block"]] * len(filled), pa.int64()),
                        pa.array([_pack(np.diff(keys[p], prepend=_U(0))) for p in parts], pa.binary()),
                        pa.array([_pack(counts[p].astype(np.uint32)) for p in parts], pa.binary()),
                    ],
                    names=["range", "block", "keys", "counts"],
                )

    return run


def _added(table: pa.Table) -> pa.Table:
    """Total counts for each block that asked, in the order it asked; and how the totals are spread (block -1)."""
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    keys = [np.cumsum(_unpack(r["keys"], _U), dtype=_U) for r in rows]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, np.concatenate([_unpack(r["counts"], np.uint32) for r in rows]).astype(np.int64))
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    seen = totals[totals > 0]
    bins = np.minimum((np.log2(seen) * 6).astype(np.int64), _BINS - 1)
    spread = np.stack((np.bincount(bins, minlength=_BINS), np.bincount(bins, seen, _BINS).astype(np.int64)))
    return pa.table(
        {
            "block": pa.array([r["block"] for r in rows] + [-1], pa.int64()),
            "range": pa.array([r["range"] for r in rows] + [rows[0]["range"]], pa.int64()),
            "totals": pa.array([_pack(a.astype(np.uint64)) for a in answers] + [b""], pa.binary()),
            "spread": pa.array([None] * len(rows) + [spread.ravel()], pa.list_(pa.int64())),
        }
    )


def _totals(blocks: DataFrame, of_pairs: bool, ranges: int) -> DataFrame:
    asked = blocks.mapInArrow(_asked(of_pairs, ranges), "range long, block long, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(_added, "block long, range long, totals binary, spread array<long>")


class Automaton:
    """Arc and failure weights (natural logarithms of probabilities) for the words and pairs of a block."""

    def __init__(self, word_totals: np.ndarray, counts: np.ndarray, sums: np.ndarray):
        self.tokens, self.types = int(sums.sum()), int(counts.sum())
        self.root = np.log(word_totals + 0.5) - np.log(self.tokens + 0.5 * (self.types + 1))
        # A state seen n times leaves the root the share of text made of words that n draws would miss.
        share, often = sums / max(self.tokens, 1), sums / np.maximum(counts, 1) / max(self.tokens, 1)
        grid = np.concatenate(([0.0], np.logspace(0, np.log10(max(self.tokens, 2)), 200)))
        missed = np.exp(-np.outer(grid, often)) @ share if self.tokens else np.ones(len(grid))
        left = np.clip(np.interp(np.log1p(word_totals), np.log1p(grid), missed), 1e-3, 1.0)
        self.left = np.where(word_totals > 0, left, 1.0)
        self.word_totals = word_totals

    def walk(self, block: _Block, pair_totals: np.ndarray) -> np.ndarray:
        """The weight of each token, left to right: the state before it is the previous word, or the root."""
        out = self.root[block.text]
        second = np.flatnonzero(block.inside)
        state = block.text[second - 1]
        arc = (1 - self.left[state]) * pair_totals / np.maximum(self.word_totals[state], 1)
        out[second] = np.log(arc + self.left[state] * np.exp(out[second]))
        return out


def _walked(counts: np.ndarray, sums: np.ndarray):
    def run(blocks: pa.Table, words: pa.Table, pairs: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0])

        def totals(answers: pa.Table) -> np.ndarray:
            parts = [_unpack(r["totals"], np.uint64) for r in sorted(answers.to_pylist(), key=lambda r: r["range"])]
            return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)

        automaton = Automaton(totals(words), counts, sums)
        place = block.pairs()[1]
        of_pairs = totals(pairs)[place] if len(place) else np.zeros(0)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.starts)

        return pa.table(
            {
                "doc_id": pa.array(blocks.column("doc_ids")[0].values),
                "held_out": pa.array(block.held),
                "n_tokens": pa.array(block.lengths),
                "n_known": pa.array(by_text((automaton.word_totals > 0)[block.text].astype(np.int64))),
                "train_tokens": pa.array(np.full(len(block.held), automaton.tokens)),
                "base_score": pa.array(by_text(automaton.root[block.text]) / np.log(10)),
                "score": pa.array(by_text(automaton.walk(block, of_pairs)) / np.log(10)),
            }
        )

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all texts with a model of those not held out.

    A fifth of the documents, chosen by a hash of ``doc_id``, is held out.  Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability from single words) and
    ``score`` (from the automaton).  Null texts count as empty; rows with a null ``doc_id`` are
    learned from.  Other columns are ignored.
    """
    blocks = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_blocks, _BLOCK), "text-blocks")
    size = blocks.agg(F.sum(F.octet_length("text") / 4)).first()[0] or 0
    ranges = max(1, round(size / RANGE_KEYS))
    words = keep(_totals(blocks, False, ranges), "word-totals")
    spread = np.zeros(2 * _BINS, np.int64)
    for at, n in words.where("block < 0").select(F.posexplode("spread")).groupBy("pos").agg(F.sum("col")).collect():  # a fixed number of bins
        spread[at] = n
    counts, sums = spread.reshape(2, _BINS)
    pairs = keep(_totals(blocks, True, ranges).where("block >= 0"), "pair-totals").groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("pair_totals"))
    word_rows = words.where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("word_totals"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    walk = _walked(counts, sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                answers = [
                    pa.table({"range": [a["range"] for a in found], "totals": [a["totals"] for a in found]})
                    for found in (row.column(c)[0].as_py() or [] for c in ("word_totals", "pair_totals"))
                ]
                yield from walk(row, *answers).to_batches()

    return blocks.join(word_rows, "block", "left").join(pairs, "block", "left").mapInArrow(run, schema)


def scored_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents."""
    return score_texts(load(spark, folder, "documents"))
