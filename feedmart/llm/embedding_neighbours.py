"""Near-duplicate vectors by neighbour descent.

Vectors that fall into the same cell of random hyperplanes are compared with
each other, and those that link join into groups.  Each vector also keeps a
short list of its closest neighbours in other groups.  The lists are refined in
rounds: neighbours of a vector are compared with each other, until a round
joins no more groups.  Members of one's own group never enter a list, so a
large group cannot hide a link to another one.

The number of partitions into cells follows from the number of hyperplanes, so
that any link has the same chance to be seen at every size.  Samples of
vectors in small groups, in large ones and in none are compared with all others;
while too many of them lack links, more partitions are added.

Links within a group of near duplicates are counted at the end, block by
block, so that a large group needs no list of all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import components, keep
from feedmart.sources.tables import load

LINK_FROM = 0.9
#: Neighbours a list holds; vectors that link are joined instead.
NEIGHBOURS = 8
CELL_SIZE = 512
#: Chance that two vectors just close enough to link share a cell in one of the partitions.
CHANCE = 0.999
#: Vectors compared at once; larger groups are cut into blocks of about this size.
BLOCK = 1024
#: Vectors of each kind whose links are checked, the share of vectors that must have all, and the size of large groups.
AUDITED, WANTED_RECALL, LARGE = 512, 0.97, 32
#: Entries farther than this are no use in finding links.
FAR = 0.3


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as packed doubles; those that cannot be compared are left out."""
    for batch in batches:
        ids, units = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vec_id is None or not vector or None in vector:
                continue
            v = np.array(vector, float)
            if np.isfinite(v).all() and (largest := np.abs(v).max()) > 0:
                v = v / largest
                ids.append(vec_id)
                units.append((v / np.linalg.norm(v)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _cells(bits: int, first: int, count: int):
    """Add the cells of each vector in ``count`` random partitions: the signs towards ``bits`` directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()], np.int64)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = _matrix(part.column("unit"))
                cells = np.empty((len(x), count), np.int64)
                for k in range(count):
                    directions = np.random.default_rng([first + k, int(size)]).standard_normal((x.shape[1], bits))
                    cells[:, k] = ((x @ directions > 0) @ (1 << np.arange(bits))) + (np.int64(first + k) << 40)
                offsets = pa.array(np.arange(len(x) + 1) * count, pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(cells.ravel()))], names=[*part.schema.names, "cells"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with the same key, which follow each other, as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


_PAIRS = "a long, b long, cosine double"


def _trees(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's group, by the links of a square table."""
    tree = np.arange(len(linked))
    left = linked.any(1)
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & left)
            left[new], tree[new] = False, start
            reached.extend(new.tolist())
    return tree


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each tile.

    Returns pairs that join all groups with a link between them, without a cosine, and the
    closest neighbours of each vector in groups that stay apart.
    """
    for tile in _groups(batches, "tile"):
        lengths = np.array([len(u) for u in tile.column("unit").to_pylist()])
        for length in np.unique(lengths):
            group = tile.filter(pa.array(lengths == length))
            if group.num_rows < 2:
                continue
            ids, own, x = group.column("vec_id").to_numpy(), group.column("component").to_numpy(), _matrix(group.column("unit"))
            near = x @ x.T
            np.fill_diagonal(near, -2)
            tree = _trees(near >= LINK_FROM)
            joins = own != own[tree]
            row, column = np.nonzero(near >= LINK_FROM - FAR)
            apart = (tree[row] != tree[column]) & (own[row] != own[column])
            row, column = row[apart], column[apart]
            cosine = near[row, column]
            order = np.lexsort((-cosine, row))
            row, column, cosine = row[order], column[order], cosine[order]
            closest = np.arange(len(row)) - np.searchsorted(row, row) < NEIGHBOURS
            n = int(joins.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([own[tree][joins], ids[row[closest]]])),
                    pa.array(np.concatenate([own[joins], ids[column[closest]]])),
                    pa.array(np.concatenate([np.zeros(n), cosine[closest]]), mask=np.arange(n + closest.sum()) < n),
                ],
                names=["a", "b", "cosine"],
            )


def _compared(tiles: DataFrame, name: str) -> DataFrame:
    """Pairs found in tiles of ``vec_id``, ``component`` and ``unit``."""
    return keep(tiles.select("tile", "vec_id", "component", "unit").repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare, _PAIRS), name)


def _named(vectors: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Vectors with the group each is in; a vector without links is its own group."""
    if groups is None:
        return vectors.withColumn("component", F.col("vec_id"))
    known = groups.select(F.col("node").alias("vec_id"), "component")
    return vectors.join(known, "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))


def _in_cells(units: DataFrame, groups: DataFrame | None, bits: int, first: int, count: int) -> DataFrame:
    rows = _named(units, groups).select("vec_id", "component", "unit")
    placed = rows.mapInArrow(_cells(bits, first, count), "vec_id long, component long, unit binary, cells array<long>")
    return placed.select("vec_id", "component", "unit", F.explode("cells").alias("cell"))


def _crowded(cells: DataFrame) -> DataFrame:
    """Cells with more than a block of vectors: the blocks of each large group in them, and of all other vectors."""
    sizes = cells.groupBy("cell", "component").agg(F.count("*").alias("n"))
    large = F.col("n") > BLOCK
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    return keep(
        sizes.groupBy("cell")
        .agg(
            F.sum("n").alias("total"),
            F.ceil(F.coalesce(F.sum(F.when(~large, F.col("n"))), F.lit(0)) / BLOCK).cast("int").alias("others"),
            F.array_sort(F.collect_list(F.when(large, F.struct("component", blocks.alias("blocks"))))).alias("large"),
        )
        .where(F.col("total") > BLOCK)
        .drop("total"),
        "crowded-cells",
    )


def _block(blocks: str) -> str:
    return f"cast(pmod(xxhash64(vec_id, cell), {blocks}) as int)"


def _across(cells: DataFrame, crowded: DataFrame) -> DataFrame:
    """Tiles of two blocks of a crowded cell, without those whose vectors are all in one group."""
    placed = (
        cells.join(crowded, "cell")
        .withColumn("at", F.expr("cast(array_position(large.component, component) as int)"))
        .withColumn("own", F.expr("if(at = 0, others, large[greatest(at, 1) - 1].blocks)"))
        .withColumn("start", F.expr("if(at = 0, 0, others + aggregate(slice(large.blocks, 1, greatest(at, 1) - 1), 0, (s, x) -> s + x))"))
        .withColumn("block", F.expr("start + " + _block("own")))
        .withColumn("last", F.expr("others + aggregate(large.blocks, 0, (s, x) -> s + x) - 1"))
        .withColumn("other", F.explode(F.expr("filter(sequence(0, last), o -> at = 0 or o < start or o >= start + own)")))
    )
    return placed.withColumn("tile", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")))


def _best(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists: the closest neighbours of each vector in other groups, in both directions."""
    both = pairs.union(pairs.select("b", "a", "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    for end in ("a", "b"):
        both = _named(both.withColumnRenamed(end, "vec_id"), groups).withColumnsRenamed({"vec_id": end, "component": f"group_{end}"})
    ranked = both.where("group_a != group_b").groupBy("a").agg(F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("cosine", "b")))), 1, NEIGHBOURS).alias("near"))
    return ranked.select("a", F.explode("near").alias("n")).select("a", F.col("n.b").alias("b"), F.col("n.cosine").alias("cosine"))


def _joined(groups: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """The groups after joining those that the pairs without a cosine name."""
    new = pairs.where("cosine is null").select("a", "b")
    links = new if groups is None else new.union(groups.select("node", "component"))
    return keep(components(links, "a", "b"), "vector-groups")


def partitions_needed(bits: int) -> int:
    """Partitions by ``bits`` hyperplanes that bring a pair at the link threshold together with the wanted chance."""
    together = (1 - np.arccos(LINK_FROM) / np.pi) ** bits
    return int(np.ceil(np.log(1 - CHANCE) / np.log(1 - together)))


def _audit(units: DataFrame, groups: DataFrame) -> tuple[float, DataFrame]:
    """The share of linked vectors that have all their links within their group, and the links that are missing.

    Vectors without a group, in small and in large groups are sampled apart and weighed by how many
    there are.  The share is the lower one of large groups and of all other vectors.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    kinds = _named(units, groups).join(sizes, "component", "left").withColumn("kind", F.expr(f"case when size is null then 0 when size <= {LARGE} then 1 else 2 end"))
    members = dict(kinds.groupBy("kind").count().collect())
    asked = []
    for kind in members:
        sample = kinds.where(F.col("kind") == kind).orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED)  # a fixed number of vectors
        asked += [(r.vec_id, bytes(r.unit), kind) for r in sample.select("vec_id", "unit").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()], np.int64)
            for size in {len(u) for _, u, _ in asked} & set(sizes.tolist()):
                part = batch.filter(pa.array(sizes == size))
                own = [a for a in asked if len(a[1]) == size]
                ids, kind = np.array([a[0] for a in own]), np.array([a[2] for a in own])
                q = np.frombuffer(b"".join(a[1] for a in own), float).reshape(len(own), -1)
                others = part.column("vec_id").to_numpy()
                # Sums in another order can put a pair that is exactly on the threshold on either side of it.
                row, column = np.nonzero(_matrix(part.column("unit")) @ q.T >= LINK_FROM + 1e-12)
                differ = others[row] != ids[column]
                row, column = row[differ], column[differ]
                yield pa.RecordBatch.from_arrays([pa.array(ids[column]), pa.array(others[row]), pa.array(kind[column])], names=["a", "b", "kind"])

    true = units.mapInArrow(run, "a long, b long, kind long")
    for end in ("a", "b"):
        true = _named(true.withColumnRenamed(end, "vec_id"), groups).withColumnsRenamed({"vec_id": end, "component": f"group_{end}"})
    true = keep(true, "audited-links")
    whole = true.groupBy("kind", "a").agg(F.min((F.col("group_a") == F.col("group_b")).cast("int")).alias("whole"))
    counted = {r.kind: (r.linked, r.whole) for r in whole.groupBy("kind").agg(F.count("*").alias("linked"), F.sum("whole").alias("whole")).collect()}
    shares = []
    for together in ((0, 1), (2,)):
        weighed = [(members[k] / min(members[k], AUDITED), *counted[k]) for k in together if k in counted]
        if weighed:
            shares.append(sum(w * all_found for w, _, all_found in weighed) / sum(w * linked for w, linked, _ in weighed))
    missing = true.where("group_a != group_b").select("a", "b", F.lit(None).cast("double").alias("cosine"))
    return min(shares, default=1.0), missing


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two sides of a tile, for the vectors of the first side."""
    for group in _groups(batches, "tile"):
        side = group.column("side").to_numpy()
        ids, x = group.column("vec_id").to_numpy(), _matrix(group.column("unit"))
        own, other = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        counts = np.zeros(len(own), np.int64)
        for at in range(0, len(other), BLOCK):
            part = other[at : at + BLOCK]
            counts += ((x[own] @ x[part].T >= LINK_FROM) & (ids[own][:, None] != ids[part])).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(counts)], names=["vec_id", "n"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is 0.9 or more.

    Takes ``vec_id`` and ``embedding``.  Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether it is that one).  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, as do those of different lengths.  Rows that repeat an id
    count as one vector, the first by value.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = keep(rows.mapInArrow(_units, "vec_id long, unit binary").groupBy("vec_id").agg(F.min("unit").alias("unit")), "unit-vectors")
    total = units.count()
    bits = max(1, min(28, int(np.log2(max(total, 1) / CELL_SIZE + 1)) + 1))
    count = partitions_needed(bits)
    groups = pairs = None
    for attempt in itertools.count():
        cells = _in_cells(units, groups, bits, attempt * count, count)
        crowded = _crowded(cells)
        # Each block of a crowded cell is compared with itself first.  That joins large groups, so that
        # afterwards their blocks need only be compared with vectors outside them.
        total_blocks = F.expr("coalesce(others + aggregate(large.blocks, 0, (s, x) -> s + x), 1)")
        alone = cells.join(crowded, "cell", "left").withColumn("blocks", total_blocks).withColumn("tile", F.expr(f"xxhash64(cell, {_block('blocks')})"))
        found = _compared(alone, "cell-pairs")
        groups = _joined(groups, found)
        near = found.where("cosine is not null")
        pairs = near if pairs is None else pairs.union(near)
        if not crowded.isEmpty():
            cells = _in_cells(units, groups, bits, attempt * count, count)
            found = _compared(_across(cells, _crowded(cells)), "block-pairs")
            groups, pairs = _joined(groups, found), pairs.union(found.where("cosine is not null"))
        while True:
            # Neighbours of one vector meet under its id and are compared with each other.
            pairs = keep(_best(pairs, groups), "neighbours")
            met = pairs.select(F.col("a").alias("tile"), F.col("b").alias("vec_id")).union(pairs.select("a", "a").distinct())
            found = _compared(_named(met.join(units, "vec_id"), groups), "met-pairs")
            pairs = pairs.union(found.where("cosine is not null"))
            if found.where("cosine is null").isEmpty():
                break
            groups = _joined(groups, found)
        recall, missing = _audit(units, groups)
        if not missing.isEmpty():
            groups = _joined(groups, missing)
        if recall >= WANTED_RECALL:
            break

    # All members of a group are compared in tiles of two blocks, which only return counts.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("blocks"))
    placed = groups.withColumnRenamed("node", "vec_id").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    first = placed.select("vec_id", "component", "block", others)
    tiles = first.select("vec_id", "component", "block", "other", F.when(F.col("block") == F.col("other"), 0).otherwise(1).alias("side")).union(
        first.where("block != other").select("vec_id", "component", F.col("other"), F.col("block"), F.lit(2))
    )
    named = tiles.select(F.xxhash64("component", "block", "other").alias("tile"), "side", "vec_id").join(units, "vec_id").select("tile", "side", "vec_id", "unit")
    counts = named.repartition("tile").sortWithinPartitions("tile").mapInArrow(_count_links, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    found = groups.withColumnRenamed("node", "vec_id").join(counts, "vec_id", "left")
    return (
        rows.select("vec_id")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_duplicate_vectors(load(spark, folder, "embeddings"))
