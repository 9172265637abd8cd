"""Language of texts by a bidirectional gated recurrent network over bytes.

Texts are cut into segments of a fixed number of bytes.  One network reads each segment forwards
and one backwards; the states of both at a byte give the probabilities of the languages at that
byte.  A document's probabilities are pooled over all of its bytes.  The network is trained by
backpropagation through time on segments spread over labelled documents, and is small enough to
travel with the tasks that apply it to all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.words import slices
from feedmart.sources.tables import load

#: Training reads at most this many documents of a language, and of all languages together.
FIT_DOCS_PER_LANGUAGE = 400
FIT_DOCS = 20_000
#: Segments that each of those documents gives, spread evenly over its whole text.
FIT_SEGMENTS = 4
SEGMENT_BYTES = 64
HIDDEN = 10
EPOCHS = 4
BATCH = 128
#: Symbol that fills up the last segment of a text.
FILL = 256
UNKNOWN = "und"
_READ_AT_ONCE = 2048


class Network:
    """Two gated recurrent units, one for each reading direction, and a softmax over both states."""

    def __init__(self, n_labels: int, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("forwards", "backwards"):
            self.weights[way, "input"] = rng.normal(0, 0.3, (FILL + 1, 3 * hidden)).astype(np.float32)
            self.weights[way, "state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.weights[way, "label"] = rng.normal(0, hidden**-0.5, (hidden, n_labels)).astype(np.float32)
        self.weights["label", "offset"] = np.zeros(n_labels, np.float32)

    def _read(self, way: str, symbols: np.ndarray) -> Iterator[tuple]:
        """Step through ``symbols`` (place, segment); yields place, old state, gates, memory, candidate, new state."""
        n = self.hidden
        table, state = self.weights[way, "input"], self.weights[way, "state"]
        h = np.zeros((symbols.shape[1], n), np.float32)
        for t in range(len(symbols)) if way == "forwards" else range(len(symbols) - 1, -1, -1):
            x, a = table.take(symbols[t], axis=0), h @ state
            gates = x[:, : 2 * n] + a[:, : 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5  # the logistic function
            candidate = gates[:, n:] * a[:, 2 * n :]
            candidate += x[:, 2 * n :]
            np.tanh(candidate, out=candidate)
            new = h - candidate
            new *= gates[:, :n]
            new += candidate
            yield t, h, gates, a[:, 2 * n :], candidate, new
            h = new

    def label_places(self, symbols: np.ndarray) -> np.ndarray:
        """Probabilities of the labels at every place of every segment."""
        scores = np.empty((*symbols.shape, len(self.weights["label", "offset"])), np.float32)
        for t, *_, h in self._read("forwards", symbols):
            scores[t] = h @ self.weights["forwards", "label"] + self.weights["label", "offset"]
        for t, *_, h in self._read("backwards", symbols):
            scores[t] += h @ self.weights["backwards", "label"]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all filled places, and its gradient by every weight."""
        n = self.hidden
        steps = {way: list(self._read(way, symbols)) for way in ("forwards", "backwards")}
        error = self.label_places(symbols)
        filled = (symbols != FILL).astype(np.float32)
        total = max(float(filled.sum()), 1.0)
        segment = np.arange(symbols.shape[1])
        loss = -float((np.log(np.maximum(error[:, segment, labels], 1e-30)) * filled).sum()) / total
        error[:, segment, labels] -= 1
        error *= filled[:, :, None] / total
        out = {name: np.zeros_like(w) for name, w in self.weights.items()}
        out["label", "offset"] = error.sum(axis=(0, 1))
        for way in steps:
            state, label = self.weights[way, "state"], self.weights[way, "label"]
            back = np.zeros((symbols.shape[1], n), np.float32)
            by_input = np.zeros((*symbols.shape, 3 * n), np.float32)
            for t, h, gates, memory, candidate, new in reversed(steps[way]):
                out[way, "label"] += new.T @ error[t]
                back += error[t] @ label.T
                keep, recall = gates[:, :n], gates[:, n:]
                d = by_input[t]
                d[:, :n] = back * (h - candidate) * keep * (1 - keep)
                d[:, 2 * n :] = back * (1 - keep) * (1 - candidate**2)
                d[:, n : 2 * n] = d[:, 2 * n :] * memory * recall * (1 - recall)
                through = d.copy()
                through[:, 2 * n :] *= recall
                out[way, "state"] += h.T @ through
                back = back * keep + through @ state.T
            np.add.at(out[way, "input"], symbols.ravel(), by_input.reshape(-1, 3 * n))
        return loss, out


def train(segments: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit a network to ``segments`` (segment, place) by stochastic gradient steps with adaptive moments."""
    network, rng = Network(n_labels, seed=seed), np.random.default_rng(seed)
    mean = {name: np.zeros_like(w) for name, w in network.weights.items()}
    square = {name: np.zeros_like(w) for name, w in network.weights.items()}
    steps = epochs * -(-len(segments) // BATCH)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(segments))
        for at in range(0, len(order), BATCH):
            step += 1
            chosen = order[at : at + BATCH]
            _, slopes = network.gradients(np.ascontiguousarray(segments[chosen].T), labels[chosen])
            size = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
            rate = 0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, g in slopes.items():
                g = g * min(1.0, 1.0 / max(size, 1e-9))
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g**2 - square[name])
                network.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return network


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in segments (segment, place), the last one of a text filled up, and each segment's text."""
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    sizes = np.diff(bounds)
    many = -(-sizes // SEGMENT_BYTES)
    text = np.repeat(np.arange(len(texts)), many)
    out = np.full(int(many.sum()) * SEGMENT_BYTES, FILL, np.int16)
    if len(out):
        body = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        gap = np.concatenate(([0], np.cumsum(many * SEGMENT_BYTES - sizes)[:-1]))
        out[np.arange(len(body)) + np.repeat(gap, sizes)] = body
    return out.reshape(-1, SEGMENT_BYTES), text


def _spread_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few segments of each text, spread evenly over the whole of it."""
    for batch in batches:
        for part in slices(batch, "text"):
            segments, text = cut(part.column("text"))
            many = np.bincount(text, minlength=part.num_rows)
            first = np.cumsum(many) - many
            take = np.minimum(many, FIT_SEGMENTS)
            nth = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
            chosen = np.repeat(first, take) + nth * np.repeat(many, take) // np.repeat(take, take)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[chosen])), part.column("lang").take(pa.array(text[chosen])), pa.array([s.tobytes() for s in segments[chosen]], pa.binary())],
                names=["doc_id", "lang", "segment"],
            )


def _identify(network: Network, languages: list[str]):
    """Pool the labels of all places of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                segments, text = cut(part.column("text"))
                pooled = np.zeros((part.num_rows, len(languages)))
                for at in range(0, len(segments), _READ_AT_ONCE):
                    symbols = np.ascontiguousarray(segments[at : at + _READ_AT_ONCE].T)
                    labels = network.label_places(symbols)
                    labels *= (symbols != FILL)[:, :, None]
                    np.add.at(pooled, text[at : at + _READ_AT_ONCE], labels.sum(axis=0, dtype=np.float64))
                share = pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
                best = share.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "held_out", "has_letter")), pa.array([languages[i] for i in best], pa.string()), pa.array(np.minimum(share.max(axis=1), 1.0))],
                    names=["doc_id", "held_out", "has_letter", "lang_pred", "score"],
                )

    return run


def identify_languages(docs: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """Predict the language of every whole text, learning from the ``lang`` of documents not held out.

    ``held_out`` maps a ``doc_id`` column to whether a document's ``lang`` must not be used.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the pooled probability), one
    row per input row.  Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts when there is nothing to learn from.  Rows without an id are predicted but not
    learned from.  At most ``FIT_DOCS_PER_LANGUAGE`` documents of a language are learned from.
    Other columns are ignored.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    out_of_fit = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~out_of_fit & has_letter)
        .select(ids, "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= FIT_DOCS_PER_LANGUAGE)
        .orderBy("nth", F.xxhash64("doc_id"))
        .limit(FIT_DOCS)
        .select(F.col("doc_id").alias("fit_id"), F.col("lang").alias("fit_lang"))
    )
    picked = F.broadcast(chosen)  # at most FIT_DOCS ids
    fitted = docs.join(picked, (docs["doc_id"] == F.col("fit_id")) & (docs["lang"] == F.col("fit_lang"))).select(ids, "lang", "text")
    rows = fitted.mapInArrow(_spread_segments, "doc_id long, lang string, segment binary").collect()  # bounded: FIT_DOCS x FIT_SEGMENTS
    rows.sort(key=lambda r: (r.doc_id, r.segment))
    languages = sorted({r.lang for r in rows})
    scored = docs.select(ids, out_of_fit.alias("held_out"), has_letter.alias("has_letter"), "text")
    if not languages:
        return scored.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    segments = np.stack([np.frombuffer(r.segment, np.int16) for r in rows])
    network = train(segments, np.array([languages.index(r.lang) for r in rows]), len(languages))
    found = scored.mapInArrow(_identify(network, languages), "doc_id long, held_out boolean, has_letter boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def fifth_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, whose languages are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned without a fixed fifth of them."""
    return identify_languages(load(spark, folder, "documents"), fifth_held_out)
