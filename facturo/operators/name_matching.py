"""Match the names of a further load with the aliases that are already stored.

Most incoming names are stored aliases, or differ from one in the order of words
only; plain joins find these.  The rest goes through a similarity join with an index of
the stored names: every stored key is cut into segments once, and only the incoming
keys are searched for them.  The index depends on the aliases alone, so it can be
kept for several loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.similarity import lcs_column, meets_threshold, score_from_lcs
from facturo.operators.resolution import (THRESHOLD, name_keys, segment_index, segment_matches,
                                          segment_probes, with_char_profile)
from facturo.session import stored


def _keyed_aliases(aliases: DataFrame) -> DataFrame:
    """``key, klen, best``: per key the first alias by text, then by customer."""
    alias = F.struct("alias_name", "customer_id")
    ids = aliases.groupBy("alias_name").agg(F.min("customer_id").alias("customer_id"))
    keyed = name_keys(ids.withColumnRenamed("alias_name", "name")).withColumnRenamed(
        "name", "alias_name")
    return (keyed.join(ids, "alias_name").groupBy("key", "klen").agg(F.min(alias).alias("best")))


def alias_index(aliases: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The segments of every stored key, for names of any length that can match it.

    Each row carries the alias that stands for the key and its character profile.
    """
    keys = with_char_profile(_keyed_aliases(aliases).filter("klen > 0"))
    return segment_index(keys, threshold, any_length=True)


def _similar(keys: DataFrame, index: DataFrame, threshold: int) -> DataFrame:
    """``key, alias_name, customer_id, score``: the best alias of every key that has one."""
    keys = with_char_profile(keys.select("key", "klen").filter("klen > 0").distinct())
    probes = segment_probes(keys, threshold, any_length=True)
    found = (stored(segment_matches(probes, index, threshold)
                    .select("key_a", "key_b", "la", "lb", "best").distinct(), "alias-candidates")
             .withColumn("lcs", lcs_column(F.col("key_a"), F.col("key_b"))))
    score = score_from_lcs(F.col("lcs"), F.col("la"), F.col("lb"))
    return (found.filter(meets_threshold(F.col("lcs"), F.col("la"), F.col("lb"), threshold))
            .groupBy(F.col("key_a").alias("key"))
            .agg(F.min(F.struct((-score).alias("less"), "best")).alias("top"))
            .select("key", "top.best.alias_name", "top.best.customer_id",
                    (-F.col("top.less")).alias("score")))


def match_names(names: DataFrame, aliases: DataFrame, index: DataFrame | None = None,
                threshold: int = THRESHOLD) -> DataFrame:
    """``name, alias_name, customer_id, score`` for every one of the distinct ``names``.

    The best alias is the name itself; else the one with the highest score, then the
    smallest text, then the smallest customer id.  A name without an alias that
    reaches ``threshold`` has NULLs.  ``index`` is a stored :func:`alias_index` of the
    same aliases; without one it is built.
    """
    exact = aliases.groupBy(F.col("alias_name").alias("name")).agg(
        F.min("customer_id").alias("customer_id"))
    known = stored(names.join(exact, "name", "left"), "known-names")
    own = known.filter("customer_id is not null").select(
        "name", F.col("name").alias("alias_name"), "customer_id", F.lit(100.0).alias("score"))

    same_words = _keyed_aliases(aliases).select("key", "best")
    turned = stored(name_keys(known.filter("customer_id is null").select("name"))
                    .join(same_words, "key", "left"), "turned-names")
    rest = turned.filter("best is null").select("name", "key", "klen")
    if index is None and not rest.isEmpty():
        index = stored(alias_index(aliases, threshold), "alias-index")
    similar = (_similar(rest, index, threshold) if index is not None else
               rest.select("key", F.lit(None).cast("string").alias("alias_name"),
                           F.lit(None).cast("long").alias("customer_id"),
                           F.lit(None).cast("double").alias("score")))
    return (own.unionByName(turned.filter("best is not null").select(
                "name", "best.alias_name", "best.customer_id", F.lit(100.0).alias("score")))
            .unionByName(rest.join(similar, "key", "left")
                         .select("name", "alias_name", "customer_id", "score")))


def add_matched_aliases(aliases: DataFrame, matches: DataFrame) -> DataFrame:
    """The stored aliases, and each matched name as an alias of the customer it was matched to."""
    new = matches.filter("customer_id is not null and name != alias_name").select(
        "customer_id", F.col("name").alias("alias_name"))
    return aliases.select("customer_id", "alias_name").unionByName(new)
