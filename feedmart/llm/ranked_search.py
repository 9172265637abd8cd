"""Ranked search for the documents that share the rarest terms with a query.

Each document is indexed by its terms with their counts, and by a sketch: terms hash to the
places of a few short arrays, and each place holds the largest count among its terms.  A count's
worth only grows with the count, so the least of the places of a query's term gives an upper
bound of what the term adds to the document's score.  A search takes many queries at once.  It reads all sketches,
and for each query scores documents exactly in descending order of their bounds, until no bound
left reaches the worst score among the best found so far.  The rest can't be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.components import keep
from feedmart.llm.words import slices, split_words
from feedmart.sources.tables import load

BEST = 10
#: How strongly the length of a document counts, in percent.
LENGTH_PERCENT = 90
#: Queries and query terms that are looked up together.
BLOCK_QUERIES = 500
BLOCK_TERMS = 50_000
#: Rows of sketches that are turned into bounds at once.
_ROWS = 512
#: The largest count that a place of a sketch tells apart.
_MOST = 255
#: Arrays of a sketch, and the least number of places of one array for each distinct term.
ARRAYS = 3
SPREAD = 4
_LEAST_WIDTH = 64
_U = np.uint64

#: Everything in ASCII but letters and digits separates terms.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX_COLUMNS = "doc_id long, n_terms long, sketch binary, terms binary, counts binary"


def _term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of terms, its distinct terms in order, and their counts."""
    words = split_words(texts, between=BETWEEN_TERMS)
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        terms, counts = np.unique(words.hashes[start:end], return_counts=True)
        yield end - start, terms, counts


def _places(terms: np.ndarray, width: int) -> np.ndarray:
    """Places of terms (column) in each array (row) of a sketch whose arrays have ``width`` places, a power of two."""
    turned = np.stack([(terms << _U(21 * i)) | (terms >> _U(63 - 21 * i) >> _U(1)) for i in range(ARRAYS)])
    return (turned >> _U(65 - width.bit_length())).astype(np.int64) + np.arange(0, ARRAYS * width, width)[:, None]


def _sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    width = max(_LEAST_WIDTH, 1 << (SPREAD * len(terms) - 1).bit_length()) if len(terms) else _LEAST_WIDTH
    out = np.zeros(ARRAYS * width, np.uint8)
    order = np.argsort(counts, kind="stable")  # where terms share a place, the last and largest count stays
    out[_places(terms[order], width)] = np.minimum(counts[order], _MOST)
    return out


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = [(n, _sketch(t, c).tobytes(), t.tobytes(), c.astype(np.uint32).tobytes()) for n, t, c in _term_counts(part.column("text"))]
            n, sketches, terms, counts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in (sketches, terms, counts))],
                names=["doc_id", "n_terms", "sketch", "terms", "counts"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """Index every whole text of ``docs`` and store the index in the session's shared folder.

    Terms are the runs of ASCII letters, digits and all characters beyond ASCII, with A-Z as a-z.
    Null and empty texts are indexed without terms.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keep(texts.mapInArrow(_index, INDEX_COLUMNS), "search-index")


@dataclass
class Queries:
    """A block of queries: their numbers and, for each, its distinct terms and the terms' weights."""

    numbers: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def _holding(vocabulary: np.ndarray):
    """How many documents hold each term of the vocabulary, by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            column = batch.column("terms")
            for at in range(0, batch.num_rows, _ROWS):
                terms = np.frombuffer(b"".join(x.as_buffer() for x in column[at : at + _ROWS]), _U)
                where = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                total += np.bincount(where[vocabulary[where] == terms], minlength=len(vocabulary))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n_docs"])

    return run


def _worth(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's count in a document is worth, given the document's length factor."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length)


def _bounds(sketches: pa.Array, length: np.ndarray, queries: Queries) -> np.ndarray:
    """Upper bound of every query's score (row) for every document (column)."""
    out = np.zeros((len(queries.terms), len(sketches)))
    vocabulary = np.unique(np.concatenate(queries.terms))
    spots = [np.searchsorted(vocabulary, t) for t in queries.terms]
    views = [np.frombuffer(s.as_buffer(), np.uint8) for s in sketches]
    widths = np.array([len(v) for v in views])
    for width in np.unique(widths).tolist():
        used = _places(vocabulary, width // ARRAYS)
        rows = np.flatnonzero(widths == width)
        for at in range(0, len(rows), _ROWS):
            part = rows[at : at + _ROWS]
            counts = np.stack([views[i] for i in part]).T[used].min(axis=0).astype(np.int64)
            worth = np.where(counts < _MOST, _worth(counts, length[part]), 1_000_000).astype(np.float64)
            for q, (at_terms, weights) in enumerate(zip(spots, queries.weights, strict=True)):
                out[q, part] = weights @ worth[at_terms]
    return out


def _exact(terms: np.ndarray, counts: np.ndarray, length: int, wanted: np.ndarray, weights: np.ndarray) -> int:
    where = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    held = terms[where] == wanted
    return int((weights[held] * _worth(counts[where[held]].astype(np.int64), length)).sum())


def _search(queries: Queries, n_docs: int, all_terms: int, best: int):
    """The best documents of a partition for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries.terms]  # (-score, doc_id), best first
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            n_terms = batch.column("n_terms").to_numpy()
            length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * n_terms * n_docs) // all_terms
            terms, counts = batch.column("terms"), batch.column("counts")
            bounds = _bounds(batch.column("sketch"), length, queries)
            for q, (bound, top) in enumerate(zip(bounds, found, strict=True)):
                least = -top[-1][0] if len(top) == best else 1
                hopeful = np.flatnonzero(bound >= least)
                for row in hopeful[np.argsort(-bound[hopeful])].tolist():
                    if bound[row] < least:
                        break
                    score = _exact(
                        np.frombuffer(terms[row].as_buffer(), _U), np.frombuffer(counts[row].as_buffer(), np.uint32), int(length[row]), queries.terms[q], queries.weights[q]
                    )
                    if score >= least:
                        top.append((-score, ids[row]))
                        top.sort()
                        del top[best:]
                        least = -top[-1][0] if len(top) == best else 1
        rows = [(queries.numbers[q], i, -s) for q, top in enumerate(found) for s, i in top]
        number, ids, scores = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (number, ids, scores)], names=["number", "doc_id", "score"])

    return run


def _search_block(index: DataFrame, items: list[tuple[int, np.ndarray]], n_docs: int, all_terms: int, best: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([t for _, t in items]))
    holding = np.zeros(len(vocabulary), np.int64)
    counted = index.select("terms").mapInArrow(_holding(vocabulary), "term long, n_docs long").groupBy("term").agg(F.sum("n_docs"))
    for term, n in counted.collect():  # at most the terms of one block
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in holding.tolist()], np.int64)
    queries = Queries([], [], [])
    for number, terms in items:
        where = np.searchsorted(vocabulary, terms)
        where = where[weight[where] > 0]
        if len(where):
            queries.numbers.append(number)
            queries.terms.append(vocabulary[where])
            queries.weights.append(weight[where])
    if not queries.numbers:
        return index.sparkSession.createDataFrame([], "number long, doc_id long, score long")
    named = index.where("doc_id is not null and n_terms > 0")
    return named.mapInArrow(_search(queries, n_docs, all_terms, best), "number long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of an index for each row of ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores rank by
    ``doc_id``, and documents that share no weighty term with an item aren't returned, so an item
    that is null or has no terms gets no rows.  Repeated items are answered one by one; so are
    repeated documents.  Documents without an id count in the statistics and are never returned.
    Terms are compared by 64-bit fingerprints.  Other columns are ignored.
    """
    n_docs, all_terms = index.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
    numbered = keep(items.select("item_id", "text", F.monotonically_increasing_id().alias("number")), "search-items")
    found: list[DataFrame] = []
    block: list[tuple[int, np.ndarray]] = []
    for row in numbered.select("number", "text").toLocalIterator():
        terms = next(_term_counts(pa.array([row.text], pa.string())))[1]
        if block and (len(block) == BLOCK_QUERIES or sum(len(t) for _, t in block) + len(terms) > BLOCK_TERMS):
            found.append(keep(_search_block(index, block, n_docs, all_terms, best), "search-results"))
            block = []
        if len(terms) and n_docs:
            block.append((row.number, terms))
    if block:
        found.append(_search_block(index, block, n_docs, all_terms, best))
    hits = index.sparkSession.createDataFrame([], "number long, doc_id long, score long")
    for part in found:
        hits = hits.union(part)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(build_index(load(spark, folder, "documents")), load(spark, folder, "benchmark"))
