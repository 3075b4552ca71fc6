"""Benchmark passages in training documents, found with DataFrame functions only.

A window of ten consecutive words of a benchmark item that occurs in a document
must occur with all its words, so it is enough to look for its rarest ones.

1. Count the benchmark's words over all documents, and keep the two rarest of
   each window.
2. Join them with the documents' words.  Both must occur, and as far apart as in
   the item: a hit gives the item's possible place in the document.
3. Hold the item's words against the document's at these places, and mark the
   windows that really occur.

Equal texts are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.id_filter import split_by_ids
from facturo.session import stored

WINDOW = 10
_NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TEXT_KEY = ["key1", "key2"]


def _words(text: Column) -> Column:
    """The text's words; the first and last entry may be empty."""
    return F.split(text, _NOT_WORDS)


def _word_count(text: Column) -> Column:
    words = _words(text)
    edges = ((F.get(words, F.lit(0)) == "").cast("int")
             + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int"))
    return F.coalesce(F.size(words) - edges, F.lit(0)).cast("long")


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct word sequences: ``item, words, need, ids``."""
    words = F.filter(_words(F.translate("text", _UPPER, _LOWER)), lambda w: w != "")
    return (benchmark.select(F.col("item_id").cast("string").alias("id"), words.alias("words"))
            .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
            .select(F.sha2(F.array_join("words", " "), 256).alias("item"), "words",
                    F.least(F.size("words"), F.lit(WINDOW)).alias("need"), "ids"))


def _rarest(items: DataFrame, tokens: DataFrame) -> DataFrame:
    """``word, item, at, need``: the two rarest places of each window of each item."""
    places = items.select("item", "need", F.posexplode("words").alias("at", "exact"))
    places = places.select("item", "need", "at", F.lower("exact").alias("word"))
    counts = tokens.join(places.select("word").distinct(), "word").groupBy("word").count()
    # An item's places with their counts; one row for each item again.
    rated = (places.join(counts, "word", "left")
             .groupBy("item", "need")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "at", F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("places")))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("places") - F.col("need") + 1),
        lambda i: F.slice(F.sort_array(F.transform(
            F.slice("places", i, F.col("need")),
            lambda p: F.struct(p.n.alias("n"), p.at.alias("at"), p.word.alias("word")))), 1, 2))
    return (rated.select("item", "need", F.explode(F.array_distinct(F.flatten(windows))).alias("p"))
            .select("p.word", "item", "p.at", "need"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it stems from benchmark items.

    Words are runs of ASCII digits and letters and of all other characters
    beyond ASCII, without regard to the case of A-Z.  An item's windows are its
    runs of ``WINDOW`` words, or the whole item if it is shorter; a document's
    word is hit if it lies inside an occurrence of a window.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for
    every row of ``docs``.  A NULL text has no words.  Items without words are
    ignored; items without an id mark words, but are not counted or named.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("key1"),
                       F.xxhash64(F.lit(1), "text").alias("key2"))
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id")
    items = stored(_items(benchmark), "items")
    # Lower case also changes letters beyond A-Z; the exact words are compared below.
    tokens = docs.select(row_id, *_TEXT_KEY,
                         F.posexplode(_words(F.lower("text"))).alias("pos", "word"))
    rarest = stored(_rarest(items, tokens), "rarest-words")
    places = stored(
        tokens.join(rarest, "word")
        .groupBy(*_TEXT_KEY, "item", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.min("row_id").alias("row_id"), F.count_distinct("at").alias("n"),
             F.first("need").alias("need"))
        .filter(F.col("n") >= F.least("need", F.lit(2))), "possible-places")

    one = places.groupBy(*_TEXT_KEY).agg(F.min("row_id").alias("row_id"),
                                         F.collect_list(F.struct("item", "shift")).alias("places"))
    one = stored(one, "texts-to-search")
    texts = (split_by_ids(docs.select(row_id, *_TEXT_KEY, "text"), one, "key1")[0]
             .join(one, ["row_id", *_TEXT_KEY])
             .dropDuplicates(_TEXT_KEY)
             .select(*_TEXT_KEY, "places", _words(F.translate("text", _UPPER, _LOWER)).alias("own")))
    # Only the stretch of the document beside the item travels on.
    beside = (texts.select(*_TEXT_KEY, "own", F.explode("places").alias("place"))
              .select(*_TEXT_KEY, "own", "place.item", "place.shift")
              .join(items, "item"))
    equal = F.transform("words", lambda word, i: F.coalesce(
        F.when(i + F.col("shift") >= 0, F.get("own", i + F.col("shift"))) == word, F.lit(False)))
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - F.col("need")),
                      lambda i: F.forall(F.slice("equal", i + 1, F.col("need")), lambda x: x))
    hits = (beside.withColumn("equal", equal).withColumn("starts", starts)
            .filter(F.size("starts") > 0)
            .select(*_TEXT_KEY, "ids", F.flatten(F.transform("starts", lambda i: F.sequence(
                i + F.col("shift"), i + F.col("shift") + F.col("need") - 1))).alias("hit")))
    found = stored(hits.groupBy(*_TEXT_KEY).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids")),
        "contaminated-texts")
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", *_TEXT_KEY, _word_count(F.col("text")).alias("n_words"))
            .join(found, _TEXT_KEY, "left")
            .withColumn("ids", F.coalesce("ids", none))
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
