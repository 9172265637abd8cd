"""Tables kept between the steps of an operator, and connected components of link tables.

Links never leave the executors.  Each step is written to the shared folder,
which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.workspace import new_run_root

#: Folders written since the innermost :func:`settle` began.
_KEPT: ContextVar[list[str] | None] = ContextVar("kept", default=None)
#: Hash slots by which :func:`pick` tells most rows apart.
SLOTS = 1 << 21
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    The shuffle files of the write are removed right after it, as nothing reads them again.
    """
    spark, path = df.sparkSession, new_run_root(df.sparkSession, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    if (kept := _KEPT.get()) is not None:
        kept.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Keep what ``build`` returns, then remove all that was kept on the way to it."""
    on_the_way: list[str] = []
    outer = _KEPT.set(on_the_way)
    try:
        df = build()
    finally:
        _KEPT.reset(outer)
    result = keep(df, name)
    context = df.sparkSession.sparkContext
    for folder in on_the_way:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def pick(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are in ``wanted``; few of the others are moved.

    Every executor gets a table of hash slots first, whose size has a bound.  Only rows in a
    slot that ``wanted`` fills take part in the join itself.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    filled = wanted.select(slot.alias("slot")).distinct()
    return df.join(F.broadcast(filled), slot == F.col("slot"), "left_semi").join(wanted, keys, "left_semi")


def _hook(near: DataFrame, above_only: bool) -> DataFrame:
    """Give the neighbours of each node the smallest node among them and itself."""
    least = near.groupBy("node").agg(F.min("other").alias("low"))
    linked = near.join(least, "node").withColumn("low", F.least("low", "node"))
    moved = linked.where("other > node") if above_only else linked
    return moved.select(F.col("other").alias("hi"), F.col("low").alias("lo"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, component)`` for every linked node, with the smallest reachable node.

    ``links`` holds pairs of ids of one integral type in columns ``a`` and ``b``, in any
    order and number; pairs with a null or with one id twice link nothing.  Alternates
    between hooking larger and smaller neighbours onto the smallest one, which takes a
    number of rounds that grows with the logarithm of the longest path.
    """
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    edges, before = keep(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select(F.col("lo"), F.col("lo")).distinct()
            )
        before = state
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        large = _hook(both, above_only=True).where("hi != lo").distinct()
        down = large.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
        roots = down.groupBy("node").agg(F.min("other").alias("lo")).select(F.col("node").alias("hi"), "lo")
        edges = keep(_hook(down, above_only=False).where("hi != lo").union(roots).distinct(), "links")
