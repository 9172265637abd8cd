"""Cleans a corpus for language-model training in five stages.

Each stage reads what the one before it kept, written as Parquet, and passes
on whole documents with the same columns; the last one returns token counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import byte_bpe, components, decontaminate, line_dedup, ngram_join, toxicity
from feedmart.sources.tables import load


def _fresh(name: str, docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``left_semi``) or isn't (``left_anti``) in ``ids``."""
    return docs.join(ids.select(F.col("doc_id").alias("listed_id")), docs["doc_id"] == F.col("listed_id"), how)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose text scores as toxic; rows without an id stay."""
    scored = toxicity.toxicity_scores(docs, load(spark, sf_dir, "labels"), toxicity.quarter_held_out)
    return _only(docs, components.keep(scored.where("predicted = 1").select("doc_id").distinct(), "toxic-documents"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages; documents with nothing else in them go."""
    removed = _fresh("n_removed_lines", docs)
    out = line_dedup.delete_repeated_lines(docs, removed=removed).where((F.col(removed) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.ngram_jaccard_components(docs)
    return _only(docs, components.keep(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-copies"), "left_anti")


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontaminate.find_phrases(docs, load(spark, sf_dir, "benchmark"))
    return _only(docs, components.keep(found.where("contaminated").select("doc_id").distinct(), "contaminated"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents left, and return each one's token count and digests."""
    return byte_bpe.bpe_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", keep_one_of_similar),
    ("decontamination", reject_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = components.keep(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
