"""Finding benchmark passages in training documents with a positional inverted index.

The index holds postings (text, position) of benchmark terms.  A phrase is looked up from its
rarest term: each posting, moved back by the term's offset in the phrase, is a place where the
phrase may start.  That list is intersected with the postings of the next rarest term, which
leaves few texts beyond those that really hold a phrase.  Only for these are the postings of all
other terms looked up, and the phrase is present where every term stands at its offset.  Equal
texts share their postings, so copies are looked up once.  Only DataFrame functions are used, so
all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import keep, pick, settle
from feedmart.sources.tables import load

WINDOW_WORDS = 10
#: Words by which the span of a proximity match may exceed its phrase on either side.
SLACK_WORDS = 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def index_words(text: Column) -> Column:
    """The words of a text, with A-Z as a-z: runs of ASCII letters, digits and all other characters beyond ASCII."""
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), "")


def phrases(items: DataFrame, size: int) -> DataFrame:
    """All runs of ``size`` words of the items: ``item_id``, ``phrase`` (its words).

    An item with fewer words, but not none, is one phrase.
    """
    words = items.select("item_id", index_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), size).alias("phrase")
    )


TEXT = ["text_a", "text_b"]


def _with_words(docs: DataFrame) -> DataFrame:
    """Documents with their words; two independent hashes stand for the whole text."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"), index_words(F.col("text")).alias("words"))


def _within(places: DataFrame, postings: DataFrame, width: int, slack: int) -> DataFrame:
    """Join ``places`` (text, start, n, term) with the postings of their term within ``slack`` words of the place.

    Positions are cut into stretches as long as the longest span, so that a text with many
    postings of a term is no single join key.
    """
    first, last = F.col("start") - slack, F.col("start") + F.col("n") + slack - 1
    stretches = F.array_distinct(F.array(F.floor(first / width), F.floor(last / width)))
    wanted = places.withColumn("first", first).withColumn("last", last).withColumn("stretch", F.explode(stretches))
    found = postings.withColumn("stretch", F.floor(F.col("position") / width))
    return wanted.join(found, [*TEXT, "term", "stretch"]).where(F.col("position").between(F.col("first"), F.col("last"))).drop("first", "last", "stretch")


def _hits(texts: DataFrame, items: DataFrame, size: int, slack: int) -> DataFrame:
    """Per text with a phrase or near match: hit words, items, and items matched nearly."""
    width = size + 2 * slack
    by_phrase = phrases(items, size).groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    wanted = keep(by_phrase.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    terms = keep(wanted.select(F.explode("phrase").alias("term")).distinct(), "phrase-terms")
    found = texts.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").count()
    frequency = keep(found, "term-frequencies")

    # The terms of each phrase from the rarest on; a phrase with a term that no document has is nowhere.
    offsets = wanted.select("phrase_id", F.size("phrase").alias("n"), F.posexplode("phrase").alias("offset", "term"))
    ordered = (
        offsets.join(frequency, "term")
        .groupBy("phrase_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("count", "term", "offset"))).alias("by_rarity"))
        .where(F.size("by_rarity") == F.col("n"))
    )
    rarest, second = F.col("by_rarity")[0], F.col("by_rarity")[F.least(F.lit(1), F.col("n") - 1)]
    anchors = keep(ordered.select("phrase_id", "n", rarest.term.alias("term"), rarest.offset.alias("offset"), second.term.alias("second")), "anchors")
    looked_up = keep(anchors.select("term").union(anchors.select("second")).distinct(), "looked-up-terms")
    postings = texts.select(*TEXT, F.posexplode("words").alias("position", "term")).join(looked_up, "term").select(*TEXT, "term", "position").distinct()
    index = keep(postings, "postings")

    places = index.join(anchors, "term").select(*TEXT, (F.col("position") - F.col("offset")).alias("start"), "phrase_id", "n", F.col("second").alias("term"))
    likely = keep(_within(places, index, width, slack).select(*TEXT, "start", "phrase_id", "n").distinct(), "likely-places")

    # All words of the texts that are left.
    left = keep(likely.select(*TEXT).distinct(), "likely-texts")
    words = pick(texts, left, TEXT).dropDuplicates(TEXT).select(*TEXT, F.posexplode("words").alias("position", "term"))
    standing = _within(likely.join(offsets.drop("n"), "phrase_id"), words, width, slack)
    by_term = standing.groupBy(*TEXT, "start", "phrase_id", "n", "offset").agg(F.bool_or(F.col("position") == F.col("start") + F.col("offset")).alias("exact"))
    matched = keep(
        by_term.groupBy(*TEXT, "start", "phrase_id", "n")
        .agg(F.count("*").alias("n_near"), F.sum(F.col("exact").cast("int")).alias("n_exact"))
        .where("n_near = n")
        .select(*TEXT, "start", "phrase_id", "n", (F.col("n_exact") == F.col("n")).alias("exact")),
        "phrase-places",
    )

    covered = F.explode(F.sequence("start", F.col("start") + F.col("n") - 1))
    n_hit = matched.where("exact").select(*TEXT, covered.alias("position")).distinct().groupBy(*TEXT).agg(F.count("*").alias("n_hit"))
    by_item = matched.join(wanted.select("phrase_id", F.explode("items").alias("item")), "phrase_id").groupBy(*TEXT, "item").agg(F.bool_or("exact").alias("exact"))
    found_items = by_item.groupBy(*TEXT).agg(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"), F.count("*").alias("n_near_items"))
    return found_items.join(n_hit, TEXT, "left")


def find_phrases(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slack: int = SLACK_WORDS) -> DataFrame:
    """Report where documents repeat ``size`` or more words in a row of an item.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of an item's phrase), ``n_items`` and ``items_sha256`` (the items found, their ids sorted as
    strings, comma-joined and hashed), ``contaminated`` (any word hit) and ``n_near_items`` (items
    with a phrase whose words all stand, in any order, within ``slack`` words of its place).
    Null and empty texts have no words; items without words are never found.  Rows with equal
    text get equal results.  Other columns are ignored.
    """
    texts = _with_words(docs)
    hits = settle("phrase-hits", lambda: _hits(texts, items, size, slack))
    none = F.array().cast("array<string>")
    return texts.select("doc_id", *TEXT, F.size("words").cast("long").alias("n_words")).join(hits, TEXT, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten or more words in all documents."""
    return find_phrases(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
