"""Similarity self-join of documents on their word-shingle sets.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  Candidates come from partitioning the universe of shingles: sets
of similar size share a size band, each band cuts the fingerprint range into
segments, and by the pigeonhole principle two sets that differ in at most
``d`` shingles agree on a segment.  A segment is indexed by its exact content
(it absorbs one difference); sets so small that they may differ in one shingle
only are one segment with all its one-deletion neighbours (it absorbs two).

Unrelated sets agree where a segment is empty or holds nothing but a common
shingle, and the number of such pairs grows with the square of the table.  So a
band has more segments than it needs, and each set leaves out as many: first empty
ones, then those whose content it shares with the most sets.  Candidates are compared by sketches that grow with the sets, which never
reject a similar pair, and those left are verified on the full sets.

A family of near copies can be large.  Its members are first compared with
one central member each, which links most of them; only pairs that are still
in different components are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.components import components, keep, pick, settle
from feedmart.llm.words import mix, shingle_sets, slices
from feedmart.sources.tables import load

SHINGLE_WORDS = 3
MIN_PERCENT = 90
BAND_GROWTH = 1.2
#: Share of a band's sets that may have more empty segments than are left out.
MANY_EMPTY = 1e-5
#: Low bits of a signature, which tell its band.
BAND_BITS = 7
SKETCH_LONGS = 4
_U = np.uint64


def most_differences(total: int, percent: int) -> int:
    """Largest symmetric difference of two sets of ``total`` members together at this similarity."""
    return (100 - percent) * total // (100 + percent)


@lru_cache(maxsize=4096)
def band(index: int) -> tuple[int, int]:
    """Smallest and largest set size of a band."""
    low = 1 if index == 0 else band(index - 1)[1] + 1
    return low, max(low, int(low * BAND_GROWTH))


def needed(index: int, percent: int) -> int:
    """Differences that a band's segments must absorb, one more than its similar sets can have."""
    return most_differences(2 * band(index)[1], percent) + 1


def crowded(index: int, percent: int) -> int:
    """How many of its most shared signatures in a band a set leaves out."""
    need = needed(index, percent)
    return -(-need // 8) if need > 2 else 0


@lru_cache(maxsize=4096)
def allocation(index: int, percent: int) -> tuple[np.ndarray, int]:
    """Inner cuts of a band's segments, and how many empty ones a set leaves out.

    The latter are enough for nearly all sets, by Bennett's bound on the number of empty
    segments when members fall evenly on all.
    """
    need = needed(index, percent)
    if need <= 2:
        return np.zeros(0, _U), 0
    low = max(1, -(-band(index)[0] * percent // 100))
    spare = np.arange(4 * need)
    parts = need + crowded(index, percent) + spare
    empty = (1 - 1 / parts) ** low
    variance = np.maximum(parts * empty * (1 - empty - low / parts * empty), 1e-9)
    excess = np.maximum(spare + 1 - parts * empty, 0) / variance
    too_many = np.exp(-variance * ((1 + excess) * np.log1p(excess) - excess))
    best = int(np.argmax(too_many <= MANY_EMPTY)) if too_many.min() <= MANY_EMPTY else int(np.argmin(too_many))
    return np.array([(i << 64) // int(parts[best]) for i in range(1, int(parts[best]))], _U), best


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one sorted set, for its own band and all bands of larger sets it may be similar to.

    Empty segments are left out from the first one on.  All sets do so in the same order, so two
    sets together never leave out more than the band allows for one.
    """
    out, size, index = [], len(members), 0
    while band(index)[1] < size:
        index += 1
    values = mix(members + _U(0x51ED270B))
    sums = np.concatenate((np.zeros(1, _U), np.cumsum(values, dtype=_U)))
    while size and band(index)[0] * percent <= 100 * size:
        cuts, spare = allocation(index, percent)
        ends = np.concatenate(([0], np.searchsorted(members, cuts), [size]))
        whole = sums[ends[1:]] - sums[ends[:-1]] + mix(np.arange(len(cuts) + 1, dtype=_U) + _U(index << 32))
        empty = ends[1:] == ends[:-1]
        signed = whole[~empty | (np.cumsum(empty) > spare)]
        if needed(index, percent) == 2:
            signed = np.concatenate((signed, whole - values))
        out.append(mix(signed) >> _U(BAND_BITS) << _U(BAND_BITS) | _U(index))
        index += 1
    return np.concatenate(out) if out else np.zeros(0, _U)


def _fingerprint(members: np.ndarray) -> int:
    return int((mix(mix(members) + _U(len(members))).sum(dtype=_U)).view(np.int64)) if len(members) else 0


def _parity(members: np.ndarray, bits: int = 64 * SKETCH_LONGS) -> np.ndarray:
    """Bit ``b``: whether an odd number of members hash to ``b``; two sets differ in at least as many members as bits."""
    odd = np.bincount((members & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _long_parity(members: np.ndarray) -> bytes:
    """Parity bits, at least one for each member; their number is a power of two."""
    return _parity(members, max(64 * SKETCH_LONGS, 1 << (len(members) - 1).bit_length())).tobytes()


def different_bits(a: np.ndarray, b: np.ndarray) -> int:
    """In how many parity bits two sets differ; the longer parity is folded to the length of the shorter."""
    short, long = sorted((a, b), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _sketch(words: int):
    """Per document: id, set size, set fingerprint; parity bits once for each distinct set of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                prints = [_fingerprint(s) for s in sets]
                bits, long_bits = [], []
                for s, p in zip(sets, prints, strict=True):
                    new = len(s) and p not in seen
                    bits.append(_parity(s).view(np.int64) if new else None)
                    long_bits.append(_long_parity(s) if new else None)
                    seen.add(p)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(prints, pa.int64()),
                        pa.array(bits, pa.list_(pa.int64())),
                        pa.array(long_bits, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "parity", "long_parity"],
                )

    return run


def _signed(words: int, percent: int):
    """The signatures of each distinct set of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in slices(batch, "text"):
                new = {p: s for s in shingle_sets(part.column("text"), words) if len(s) and (p := _fingerprint(s)) not in seen}
                seen.update(new)
                signed = [signatures(s, percent).view(np.int64) for s in new.values()]
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array(signed, pa.list_(pa.int64()))], names=["set_id", "signatures"])

    return run


def _sets(words: int):
    """Per document its set fingerprint and the sorted set itself as packed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "members"],
                )

    return run


def _perhaps_similar(percent: int):
    """Keep the pairs whose parity bits allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("bits_a"), batch.column("bits_b")
            totals = batch.column("total").to_pylist()
            keeps = [
                different_bits(np.frombuffer(left[i].as_buffer(), np.uint8), np.frombuffer(right[i].as_buffer(), np.uint8)) <= most_differences(total, percent)
                for i, total in enumerate(totals)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keeps, pa.bool_()))

    return run


def _similar(percent: int):
    """Keep the pairs whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("members_a"), batch.column("members_b")
            keeps = []
            for i in range(batch.num_rows):
                both = np.sort(np.concatenate((np.frombuffer(left[i].as_buffer(), _U), np.frombuffer(right[i].as_buffer(), _U))))
                common = int((both[1:] == both[:-1]).sum())
                keeps.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keeps, pa.bool_()))

    return run


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate pairs that reach the similarity; only sets whose sketches agree are built and moved."""
    bits = nodes.where("long_parity is not null").select("set_id", "n_shingles", "long_parity").dropDuplicates(["set_id"])
    left = bits.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("long_parity").alias("bits_a"))
    right = bits.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("long_parity").alias("bits_b"))
    sketched = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "bits_a", "bits_b")
    pairs = keep(sketched.mapInArrow(_perhaps_similar(percent), "a long, b long"), "likely-pairs")

    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = keep(classes.join(named, "set_id", "left_semi").select(F.col("first_id").alias("doc_id")), "chosen-documents")
    sets = keep(pick(texts, chosen, ["doc_id"]).mapInArrow(_sets(words), "set_id long, members binary").dropDuplicates(["set_id"]), "candidate-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("members").alias("members_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("members").alias("members_b"))
    return keep(pairs.join(left, "a").join(right, "b").mapInArrow(_similar(percent), "a long, b long"), "verified-links")


def ngram_jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the smallest
    ``doc_id`` reachable by links, one row for each input row.  Words are split at ASCII white
    space and A-Z count as a-z.  Null, empty and blank texts have no shingles and link with
    nothing; rows with a null ``doc_id`` keep a null component.  Other columns are ignored.
    """
    return settle("similar-documents", lambda: _grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), words, percent))


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    nodes = keep(
        texts.mapInArrow(
            _sketch(words),
            "doc_id long, n_shingles long, set_id long, parity array<long>, long_parity binary",
        ),
        "shingle-sets",
    )
    sized = nodes.select("doc_id", "n_shingles", "set_id")
    filled = sized.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))

    # Signatures that different sets share; the index keeps only those.  All others, several
    # times the size of the texts, are in the shuffle alone.  Similar sets share more signatures
    # of a band than each leaves out, and all rank them alike, so they keep one in common.
    by_signature = Window.partitionBy("signature")
    most_shared = Window.partitionBy("set_id", "band").orderBy(F.desc("crowd"), "signature")
    left_out = F.array(*[F.lit(crowded(i, percent)) for i in range(1 << BAND_BITS)])
    entries = keep(
        texts.where("doc_id is not null")
        .mapInArrow(_signed(words, percent), "set_id long, signatures array<long>")
        .select("set_id", F.explode("signatures").alias("signature"))
        .withColumn("low", F.min("set_id").over(by_signature))
        .withColumn("high", F.max("set_id").over(by_signature))
        .withColumn("crowd", F.count("*").over(by_signature))
        .where("low < high")
        .select("signature", "set_id", "crowd", F.col("signature").bitwiseAND((1 << BAND_BITS) - 1).cast("int").alias("band"))
        .distinct()
        .withColumn("rank", F.row_number().over(most_shared))
        .where(F.col("rank") > left_out[F.col("band")])
        .select("signature", "set_id"),
        "shared-signatures",
    )
    crowd = entries.groupBy("signature").agg(F.count("*").alias("n"))
    weight = entries.join(crowd, "signature").groupBy("set_id").agg(F.avg("n").alias("weight"))
    described = (
        nodes.where("parity is not null")
        .groupBy("set_id")
        .agg(F.first("n_shingles").alias("n"), *[F.first(F.col("parity")[i]).alias(f"p{i}") for i in range(SKETCH_LONGS)])
        .join(weight, "set_id")
    )
    described = keep(described, "described-sets")
    index = entries.join(described, "set_id")

    def near(x: str, y: str):
        """What two sets of this similarity always satisfy: close sizes and few different parity bits."""
        apart = sum((F.bit_count(F.col(f"{x}.p{i}").bitwiseXOR(F.col(f"{y}.p{i}"))) for i in range(SKETCH_LONGS)), F.lit(0))
        total = F.col(f"{x}.n") + F.col(f"{y}.n")
        return (apart * (100 + percent) <= total * (100 - percent)) & (
            F.least(f"{x}.n", f"{y}.n") * 100 >= F.greatest(f"{x}.n", f"{y}.n") * percent
        )

    centre = index.groupBy("signature").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("set_id"))
    centres = centre.join(described, "set_id")
    first = (
        index.alias("x")
        .join(centres.alias("y"), F.col("x.signature") == F.col("y.signature"))
        .where((F.col("x.set_id") != F.col("y.set_id")) & near("x", "y"))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    links = _verified(keep(first, "central-pairs"), nodes, texts, classes, words, percent)
    linked = components(links, "a", "b").withColumnRenamed("node", "set_id")
    open_index = index.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    rest = (
        open_index.alias("x")
        .join(open_index.alias("y"), F.col("x.signature") == F.col("y.signature"))
        .where((F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.component") != F.col("y.component")) & near("x", "y"))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )
    links = links.union(_verified(keep(rest, "open-pairs"), nodes, texts, classes, words, percent))
    named = components(
        links.join(classes.select(F.col("set_id").alias("a"), F.col("first_id").alias("first_a")), "a")
        .join(classes.select(F.col("set_id").alias("b"), F.col("first_id").alias("first_b")), "b"),
        "first_a",
        "first_b",
    )
    grouped = classes.join(named.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component")
    )
    return sized.join(grouped, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_jaccard_components(load(spark, folder, "documents"), SHINGLE_WORDS, MIN_PERCENT)
