"""Toxicity scores for texts whose insults may be disguised.

A disguised word is read as the output of a noisy channel that replaced
letters by look-alikes, repeated them, put marks between them or spread them
out.  Its possible readings form a lattice of characters, and Viterbi decoding
under a character model of the corpus finds the likeliest one.  A document is
scored by how strongly its restored words, and their first letters, go with
toxic labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.words import give_back_memory, slices
from feedmart.sources.tables import load

#: Labelled documents used to fit the word weights, taken evenly by a hash of their id.
FIT_ROWS = 15_000
TOXIC_FROM = 0.3
#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
READ_COST, DROP_COST, REPEAT_COST = 0.0, 7.0, 0.5
PREFIXES = (4, 5, 6)
#: Labelled documents that a word needs, and how many documents the general share of toxic ones counts for.
LEAST_DOCS, PRIOR_DOCS = 3, 4.0
TOP_WORDS = 3
KEPT_TOKENS = 300_000
#: Traits that a task counts before it passes the counts on.
COUNTED_TRAITS = 200_000
_LETTERS = 32
_SPREAD = re.compile(r"(?<!\S)\w(?:[ .*_-]{1,2}\w){3,}(?!\S)")
_TRAILING = re.compile(r"(?:!|([^\w\s])\1+)+$")
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in LOOKALIKES)


def _letter_classes() -> np.ndarray:
    """Class of each character below U+10000: 0 between words, 1-26 for a-z, 27-31 for letters beyond ASCII."""
    classes = np.zeros(0x10000, np.int32)
    classes[0xC0:] = 27 + np.arange(0xC0, 0x10000) % 5
    for i in range(26):
        classes[[65 + i, 97 + i]] = i + 1
    return classes


_CLASSES = _letter_classes()


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each three letters in a row occur in the task's texts."""
    counts = np.zeros(_LETTERS**3, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            text = "\n\n".join(t for t in part.column("text").to_pylist() if t)
            c = _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)]
            if len(c) > 2:
                counts += np.bincount((c[:-2] * _LETTERS + c[1:-1]) * _LETTERS + c[2:], minlength=len(counts))
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())], names=["letters", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Negative log probabilities of a letter class after two others, from all texts (a table of fixed size)."""
    rows = docs.select("text").mapInArrow(_count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n")).collect()
    counts = np.zeros(_LETTERS**3)
    for at, n in rows:
        counts[at] = n
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    pairs = counts.sum(0) + 0.1
    backed = counts + 5 * pairs / pairs.sum(1, keepdims=True)
    return -np.log(backed / backed.sum(2, keepdims=True))


def restore(token: str, costs: np.ndarray) -> str:
    """The likeliest plain word behind a lower-case token.

    Marks around the word go first.  Letters stay; a look-alike is read as a letter or
    dropped; other signs inside a word are dropped; a letter that repeats the one before it is kept or dropped.  A token whose
    lattice has a single path is returned without a search.
    """
    token = _TRAILING.sub("", token.strip(_EDGES)).strip(_EDGES)
    if token.isalpha() and all(len(list(run)) < 3 for _, run in groupby(token)) or not any(map(str.isalpha, token)):
        return token
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    before = ""
    for char in token:
        reads = [(c, READ_COST) for c in LOOKALIKES.get(char, "")]
        drop = DROP_COST if reads else 0.0
        if char.isalpha():
            reads, drop = [(char, 0.0)], REPEAT_COST if char == before else math.inf
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            steps = [((b, k := int(_CLASSES[min(ord(c), 0xFFFF)])), cost + extra + costs[a, b, k], text + c) for c, extra in reads]
            if drop < math.inf:
                steps.append(((a, b), cost + drop, text))
            for state, total, found in steps:
                if state not in longer or total < longer[state][0]:
                    longer[state] = (total, found)
        paths, before = longer, char
    return min((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]


def restored_words(text: str, known: dict[str, str], costs: np.ndarray) -> Counter[str]:
    """Plain words of a text and how often each occurs; spread-out words are joined."""
    text = text.lower()
    tokens = Counter(text.split())
    for spread in _SPREAD.findall(text):
        tokens[re.sub(r"[ .*_-]", "", spread)] += 1
    words: Counter[str] = Counter()
    for token, n in tokens.items():
        word = known.get(token)
        if word is None:
            if len(known) >= KEPT_TOKENS:
                known.clear()
            word = known[token] = restore(token, costs)
        words[word] += n
    return words


def traits(word: str) -> list[str]:
    """What is learned about a word: itself and its first letters."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def _trait_rows(found: tuple[Counter[str], Counter[str]]) -> pa.RecordBatch:
    names = list(found[0].keys() | found[1].keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), *(pa.array([f[t] for t in names], pa.int64()) for f in found)], names=["trait", "clean", "toxic"]
    )


def _count_traits(costs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        found = (Counter(), Counter())
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update({t for w in restored_words(text or "", known, costs.value) for t in traits(w)})
            if len(found[0]) + len(found[1]) >= COUNTED_TRAITS:
                yield _trait_rows(found)
                found = (Counter(), Counter())
        yield _trait_rows(found)
        give_back_memory(known, *found)

    return run


def _evidence(words: Counter[str], weigh) -> list[float]:
    """The strongest weights of a text's words, each as often as the word occurs."""
    top = sorted(((weigh(w), n) for w, n in words.items()), reverse=True)[:TOP_WORDS]
    return ([w for w, n in top for _ in range(min(n, TOP_WORDS))] + [0.0] * TOP_WORDS)[:TOP_WORDS]


class WordWeights:
    """How much each trait raises the log odds of a toxic label."""

    def __init__(self, counts: dict[str, tuple[int, int]], share: float):
        self.counts, self.share = counts, share

    def weight(self, word: str, own: int | None = None) -> float:
        """Weight of a word's strongest trait; ``own`` is the label of a fitted document, which doesn't count."""
        best = 0.0
        for trait in traits(word):
            if trait in self.counts:
                clean, toxic = self.counts[trait]
                clean, toxic = clean - (own == 0), toxic - (own == 1)
                if clean + toxic >= LEAST_DOCS - 1:
                    p = (toxic + PRIOR_DOCS * self.share) / (clean + toxic + PRIOR_DOCS)
                    best = max(best, math.log(p / (1 - p)) - math.log(self.share / (1 - self.share)))
        return best


def _labelled_evidence(costs, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            labels = batch.column("toxic").to_pylist()
            rows = [
                _evidence(restored_words(text or "", known, costs.value), lambda w, y=y: weights.value.weight(w, y))
                for text, y in zip(batch.column("text").to_pylist(), labels, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "evidence"])

    return run


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack((np.ones(len(x)), x))
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ beta)
    return beta


def _score(costs, weights, beta: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        weighed: dict[str, float] = {}

        def weigh(word: str) -> float:
            if word not in weighed:
                if len(weighed) >= KEPT_TOKENS:
                    weighed.clear()
                weighed[word] = weights.value.weight(word)
            return weighed[word]

        for batch in batches:
            rows = [_evidence(restored_words(t.as_py() or "", known, costs.value), weigh) for t in batch.column("text")]
            z = beta[0] + np.array(rows).reshape(-1, TOP_WORDS) @ beta[1:]
            yield pa.RecordBatch.from_arrays(
                [*(c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "text"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                names=[*(n for n in batch.schema.names if n != "text"), "score"],
            )
        give_back_memory(known, weighed)

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every text of ``docs`` with a model fitted to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``held_out`` maps a ``doc_id`` column to whether a document's label must not be used.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of
    0.3 on), one row per input row.  Null texts count as empty.  Labels that are null are
    ignored, and one toxic label outweighs others for the same id.  Without labels of both
    kinds every score is 0.  At most ``fit_rows`` labelled documents are used.
    """
    spark = docs.sparkSession
    ids = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(ids, "text")
    usable = labels.select(ids, F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    picked = F.broadcast(chosen)  # at most fit_rows pairs of numbers
    labelled = texts.join(picked, "doc_id").select("text", "toxic")

    costs = spark.sparkContext.broadcast(letter_model(texts))
    rows = (
        labelled.mapInArrow(_count_traits(costs), "trait string, clean long, toxic long")
        .groupBy("trait")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(f"clean + toxic >= {LEAST_DOCS} and toxic > clean")
        .collect()  # bounded by the words of fit_rows documents
    )
    totals = dict(chosen.groupBy("toxic").count().collect())
    scored = ids, F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    if len(totals) < 2:
        return docs.select(*scored, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    share = totals[1] / (totals[0] + totals[1])
    weights = spark.sparkContext.broadcast(WordWeights({r.trait: (r.clean, r.toxic) for r in rows}, share))
    evidence = labelled.mapInArrow(_labelled_evidence(costs, weights), "toxic int, evidence array<double>").collect()
    beta = _fit(np.array([r.evidence for r in evidence]).reshape(-1, TOP_WORDS), np.array([r.toxic for r in evidence], float))
    out = docs.select(*scored, "text").mapInArrow(_score(costs, weights, beta), "doc_id long, held_out boolean, score double")
    return out.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quarter_held_out(doc_id):
    """A fixed quarter of all ids, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, fitted without the labels of a fixed quarter."""
    return toxicity_scores(load(spark, folder, "documents"), load(spark, folder, "labels"), quarter_held_out)
