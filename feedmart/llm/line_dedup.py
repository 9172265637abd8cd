"""Removing runs of lines that repeat an earlier run, within or across documents.

The non-blank lines of all documents form one long sequence of line ids, whose
suffixes are sorted into groups by prefix doubling: round ``k`` names the
``2**k`` lines from each position by the names of their two halves.  Two
overlapping blocks of lines cover any run between two powers of two.  A name
depends on its lines alone, so all rounds are made beside the text, and one
grouping of all documents follows: suffixes that share the names of a run are
an interval of the suffix array whose common prefix has at least so many lines.
It tells for every run whether it occurred before; all copies but the first are
deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import keep, settle
from feedmart.llm.words import mix, slices, split_words
from feedmart.sources.tables import load

#: Words that a repeated run of lines must have.
LEAST_WORDS = 50
_KEY = ["doc_id", "text_hash"]
_RUNS = "doc_id long, text_hash long, first int, last int, length int, head long, tail long"


def shortest_runs(counts: np.ndarray, texts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and lengths, in order, of all shortest runs of lines that have ``words`` words.

    ``counts`` holds the words of each line and ``texts`` the number of its text.  From each line
    the shortest run that starts there, and the one that ends there.  Any run with enough words is
    exactly covered by those inside it.
    """
    n, lines = len(counts), np.arange(len(counts))
    sums = np.concatenate(([0], np.cumsum(counts)))
    last = np.searchsorted(sums, sums[:-1] + words) - 1
    first = np.searchsorted(sums, sums[1:] - words, side="right") - 1
    ahead = (last < n) & (texts[np.minimum(last, n - 1)] == texts)
    back = (first >= 0) & (texts[np.maximum(first, 0)] == texts)
    starts = np.concatenate((lines[ahead], first[back]))
    ends = np.concatenate((last[ahead], lines[back]))
    runs = np.unique(starts * (n + 1) + ends - starts + 1)
    return runs // (n + 1), runs % (n + 1)


def block_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the first and the last block of each run, in lines named ``names``.

    Blocks have the largest power of two of lines that fits into the run, so both cover all of it.
    """
    heads, tails = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    size, longest = 1, lengths.max(initial=0)
    while size <= longest:
        here = np.flatnonzero((lengths >= size) & (lengths < 2 * size))
        heads[here] = names[starts[here]]
        tails[here] = names[starts[here] + lengths[here] - size]
        names = mix(mix(names[:-size]) + names[size:])
        size *= 2
    return heads, tails


def _runs(words: int):
    """The shortest runs of each text: first and last line number, lines that aren't blank, and names of both blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), fold_case=False)
                breaks = np.flatnonzero(found.data == 10)
                row_of_word = np.repeat(np.arange(part.num_rows), np.diff(found.offsets))
                line_of_word = np.searchsorted(breaks, found.starts)
                new = np.concatenate(([True], line_of_word[1:] != line_of_word[:-1])) if len(line_of_word) else np.zeros(0, bool)
                begins = np.flatnonzero(new)
                if not len(begins):
                    continue
                counts = np.diff(np.append(begins, len(new)))
                # A line's name depends on its words and their order, not on the white space between them.
                place = (np.arange(len(new)) - np.repeat(begins, counts)).astype(np.uint64)
                names = mix(np.add.reduceat(mix(found.hashes + place * np.uint64(0x9E3779B97F4A7C15)), begins))
                rows, all_lines = row_of_word[begins], line_of_word[begins]
                text_starts = np.concatenate(([0], np.cumsum([len(t.as_buffer()) + 1 if t.is_valid else 1 for t in part.column("text")])[:-1]))
                line_numbers = (all_lines - np.searchsorted(breaks, text_starts)[rows]).astype(np.int32)
                starts, lengths = shortest_runs(counts, rows, words)
                heads, tails = block_names(names, starts, lengths)
                at = pa.array(rows[starts])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(at),
                        part.column("text_hash").take(at),
                        pa.array(line_numbers[starts]),
                        pa.array(line_numbers[starts + lengths - 1]),
                        pa.array(lengths.astype(np.int32)),
                        pa.array(heads.view(np.int64)),
                        pa.array(tails.view(np.int64)),
                    ],
                    names=["doc_id", "text_hash", "first", "last", "length", "head", "tail"],
                )

    return run


def repeated_runs(docs: DataFrame, words: int = LEAST_WORDS) -> DataFrame:
    """Lines that belong to a later copy of a run of lines with ``words`` or more words.

    Expects ``doc_id``, ``text_hash`` and ``text``; rows that repeat count once.  Returns ``doc_id``,
    ``text_hash`` and ``cuts``, the first and last line numbers (from 0, blank lines counted) of
    runs to delete.  Copies are ordered by ``doc_id``, ``text_hash`` and line.
    """
    runs = keep(docs.select(*_KEY, "text").mapInArrow(_runs(words), _RUNS), "line-runs")  # read twice below
    place, copies = F.struct(*_KEY, "first"), ["length", "head", "tail"]
    original = runs.groupBy(*copies).agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1")
    # Merged, as a broadcast would gather the originals, which grow with the corpus, in the driver.
    later = runs.join(original.hint("merge"), copies).where(~place.eqNullSafe(F.col("original")))
    return later.groupBy(*_KEY).agg(F.collect_set(F.struct("first", "last")).alias("cuts"))


def _cut(text: str, cuts: list[dict]) -> tuple[str, int]:
    lines = text.split("\n")
    depth = np.zeros(len(lines) + 1, np.int64)
    np.add.at(depth, [c["first"] for c in cuts], 1)
    np.add.at(depth, [c["last"] + 1 for c in cuts], -1)
    stays = np.cumsum(depth[:-1]) == 0
    filled = np.flatnonzero([bool(x.strip(" \t\x0b\x0c\r")) for x in lines])
    for before, after in zip(filled[:-1].tolist(), filled[1:].tolist(), strict=True):
        if after > before + 1 and not stays[before] and not stays[after]:
            stays[before + 1 : after] = False
    return "\n".join(x for x, keep_it in zip(lines, stays.tolist(), strict=True) if keep_it), int((~stays).sum())


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the lines out of the text in the first column; the last column holds the cuts and gets their number."""
    for batch in batches:
        texts, removed = [], []
        for text, cuts in zip(batch.column(0), batch.column(batch.num_columns - 1), strict=True):
            new, n = _cut(text.as_py(), cuts.as_py()) if cuts.is_valid else (text.as_py(), 0)
            texts.append(new)
            removed.append(n)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:-1], pa.array(removed, pa.int64())], names=batch.schema.names)


def delete_repeated_lines(docs: DataFrame, words: int = LEAST_WORDS, removed: str = "n_removed_lines") -> DataFrame:
    """Delete every run of lines with ``words`` or more words that occurred before.

    Keeps all rows and columns of ``docs``; ``text`` loses the later copies and the column named
    by ``removed`` tells how many lines went.  A text with nothing to delete stays as it is, null
    included.  Lines are compared by their words; blank lines are skipped and go when
    the lines on both sides of them go.  Rows with equal ``doc_id`` and text count as one document and stay equal.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    cuts = settle("line-cuts", lambda: repeated_runs(texts, words)).select(
        F.coalesce("doc_id", F.lit(0)).alias("cut_id"), F.col("doc_id").isNull().alias("cut_null"), F.col("text_hash").alias("cut_hash"), "cuts"
    )
    others = [c for c in docs.columns if c != "text"]
    named = docs.select(F.col("text").alias("c_text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.col("doc_id").cast("long").alias("row_doc"))
    same = (
        (F.coalesce("row_doc", F.lit(0)) == F.col("cut_id"))
        & (F.col("row_doc").isNull() == F.col("cut_null"))
        & (F.xxhash64("c_text") == F.col("cut_hash"))
    )
    joined = named.join(cuts, same, "left").select("c_text", *[f"c{i}" for i in range(len(others))], "cuts")
    schema = joined.drop("cuts").schema.add("removed", "long")
    out = joined.mapInArrow(_delete, schema)
    back = {"text": F.col("c_text")} | {c: F.col(f"c{i}") for i, c in enumerate(others)}
    return out.select(*[back[c].alias(c) for c in docs.columns], F.col("removed").alias(removed))


def deduplicated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 50 or more words that an earlier line run already had."""
    return delete_repeated_lines(load(spark, folder, "documents").select("doc_id", "text"))
