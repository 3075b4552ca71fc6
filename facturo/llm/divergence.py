"""How far the sources of each language differ in the words they use.

Every source of a language gives each of its terms a smoothed share, as a whole number
of billionths.  The distance of two shares is ``(p - q)^2 / (p + q)``, rounded down; the
distance of two sources is the sum over all terms.  All arithmetic is in whole numbers.

Most terms are absent from most sources, so the sum is taken as if one of the two
sources lacked every term, and corrected for the terms that both have.  The corrections
come from a frequent-pattern tree.  A term is a row of (source, share) in the order of
sources; equal rows, and rows that start alike, share their path from the root.  Each
node is held against its ancestors once, for all terms below it.  Rows arrive sorted,
so only the path to the current row is in memory, never the tree.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.operators.ranking import top_k_per_group
from facturo.session import stored

_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_TERM_END = re.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_CHARACTERS_AT_ONCE = 4 << 20
_DISTINCT_AT_ONCE = 500_000
_SUMS_AT_ONCE = 1 << 20
#: A language's sources are held against each other in so many parts.
_PARTS = 32


def _terms(text: str) -> Iterator[list[str]]:
    """The terms of a text, in parts of a few million characters."""
    text, begin = text.encode().lower().decode(), 0  # lowers A-Z only
    while begin < len(text):
        found = _TERM_END.search(text, begin + _CHARACTERS_AT_ONCE)
        end = found.start() if found else len(text)
        yield _TERM.findall(text[begin:end])
        begin = end


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``lang, term, total, counts``: terms in at least ``min_docs`` documents of a language.

    ``counts`` lists ``source, n`` in the order of sources.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in uses.items():
                terms, n = list(own), len(own)
                yield pa.record_batch(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                     pa.array(terms, pa.string()), pa.array(own.values(), pa.int64()),
                     pa.array(map(holders[lang, source].__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            uses.clear()
            holders.clear()

        waiting = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                group, distinct = (lang.as_py(), source.as_py()), set()
                for part in _terms(text.as_py()):
                    uses[group].update(part)
                    distinct.update(part)
                holders[group].update(distinct)
                waiting += len(distinct)
                if waiting > 8 * _DISTINCT_AT_ONCE:
                    waiting = sum(map(len, uses.values()))
                    if waiting > _DISTINCT_AT_ONCE:
                        yield from flush()
                        waiting = 0
        yield from flush()

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                 F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .filter(F.col("docs") >= min_docs).drop("docs"))


def _share(count: str, total: str) -> Column:
    """Billionths of ``total`` uses of ``terms`` terms, with two uses more for each term."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 as decimal(20, 0))) "
                  f"div cast({total} + 2 * terms as decimal(20, 0))")


class _Path:
    """The current path of the tree, and sums for the pairs of sources on finished ones."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.sums: dict[int, np.ndarray] = {}
        self.clear()

    def clear(self):
        self.nodes: list[tuple[str, int, int]] = []
        self.terms: list[int] = []
        self.source, self.share, self.absent = (np.zeros(64, np.int64) for _ in range(3))

    def follow(self, row: list[tuple[str, int, int]], terms: int) -> None:
        """Go on to the next row, which ``terms`` terms have."""
        same = 0
        while same < min(len(row), len(self.nodes)) and row[same] == self.nodes[same]:
            same += 1
        self.leave(same)
        while len(row) > len(self.source):
            self.source, self.share, self.absent = (
                np.append(x, np.zeros_like(x)) for x in (self.source, self.share, self.absent))
        for at in range(same, len(row)):
            name, self.share[at], self.absent[at] = row[at]
            self.source[at] = self.codes.setdefault(name, len(self.codes))
        self.nodes = row
        self.terms += [0] * (len(row) - same)
        self.terms[-1] += terms

    def leave(self, depth: int) -> None:
        """Finish all nodes below ``depth``: hold each against its ancestors."""
        while len(self.terms) > depth:
            terms = self.terms.pop()
            at = len(self.terms)
            if not at:
                break
            self.terms[-1] += terms
            p, p0, q, q0 = self.share[:at], self.absent[:at], self.share[at], self.absent[at]

            def apart(x, y):
                return (x - y) ** 2 // (x + y)

            own = self.sums.get(int(self.source[at]))
            if own is None or len(own) < len(self.codes):
                grown = np.zeros(2 * len(self.codes), np.int64)
                grown[:0 if own is None else len(own)] = 0 if own is None else own
                own = self.sums[int(self.source[at])] = grown
            own[self.source[:at]] += terms * (apart(p, q) - apart(p, q0) - apart(p0, q)
                                              + apart(p0, q0))

    def take(self, lang: str) -> pa.RecordBatch:
        """The sums so far, which start again from 0."""
        names, out = list(self.codes), []
        for code, own in self.sums.items():
            for other in np.flatnonzero(own).tolist():
                out.append((lang, names[code], names[other], int(own[other])))
        self.sums = {}
        return pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*out) if out else [[]] * 4, (pa.string(), pa.string(), pa.string(), pa.int64()))],
            ["lang", "source", "item", "value"])


def _corrections(shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for pairs of sources, once each, from their common terms."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, lang = _Path(), None
        for batch in batches:
            for row in batch.to_pylist():
                full = len(path.sums) * len(path.codes) > _SUMS_AT_ONCE
                if row["lang"] != lang or full:
                    path.leave(0)
                    yield path.take(lang)
                    path = _Path()
                    lang = row["lang"]
                path.follow([(x["source"], x["p"], x["absent"]) for x in row["path"]], row["n"])
        path.leave(0)
        yield path.take(lang)

    rows = (shares.groupBy("lang", "term")
            .agg(F.array_sort(F.collect_list(F.struct("source", "p", "absent"))).alias("path"))
            .filter(F.size("path") > 1)
            .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n")))
    return (rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(walk, "lang string, source string, item string, value long"))


def _apart_from_absent(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` as if ``item`` lacked every term that ``source`` has.

    The part that all terms have in common when both lack them is taken off once.
    """
    uses = (shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "n")).alias("uses")))
    part = F.pmod(F.xxhash64("source"), F.lit(_PARTS)).cast("int")
    own = groups.join(uses, ["lang", "source"], "left").withColumn("part", part)
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"),
                           F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    both_absent = "(absent - other) * (absent - other) div (absent + other)"
    # "value" counts the terms in use here, beyond what "base" counts for all terms
    # as if both sources lacked them.
    return (own.join(others, ["lang", "part"]).filter("source != item").select(
        "lang", "source", "item", F.expr(f"""
            aggregate(coalesce(uses, array()), 0L, (done, x) -> done + x.n * (
                (x.p - other) * (x.p - other) div (x.p + other) - {both_absent}))""").alias("value"),
        F.expr(f"terms * ({both_absent})").alias("base")))


def source_divergence(docs: DataFrame, min_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by their distance.  Part
    ``term`` ranks the ``most_terms`` terms that the source uses more than its language
    does.  Ranks follow ``value``, then ``item`` in the order of its bytes.

    A term is a run of letters, with A-Z lower-cased; it counts if at least ``min_docs``
    documents of the language have it.  NULL texts, languages and sources are read as empty ones.
    Repeated rows count again; other columns are ignored.  A source without such terms
    has the shares of an empty one, and a language without them has distances of 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(term_counts(docs, min_docs), "terms")
    counts = terms.select("lang", "term", "total", F.inline("counts"))
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                        F.sum("total").alias("lang_uses"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("uses")),
                    ["lang", "source"], "left")
              .join(of_lang, "lang", "left").fillna(0, ["uses", "terms", "lang_uses"]))
    groups = stored(groups.withColumn("absent", F.when(F.col("terms") > 0, _share("0", "uses"))
                                      .otherwise(1)), "source-groups")
    shares = stored(counts.join(groups, ["lang", "source"])
                    .select("lang", "source", "term", _share("n", "uses").alias("p"), "absent",
                            _share("total", "lang_uses").alias("q")), "shares")

    one_way = stored(_apart_from_absent(shares, groups.drop("uses")), "distances")
    common = stored(_corrections(shares), "common-terms")
    turned = ["lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"]
    pairs = (one_way.select("lang", "source", "item", (F.col("value") + F.col("base")).alias("value"))
             .unionAll(one_way.select(*turned)).unionAll(common).unionAll(common.select(*turned))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    more_used = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"),
                                              F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = [F.desc("value"), F.asc("item")]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    every = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", every).select(*columns)
            .unionAll(top_k_per_group(more_used, ["lang", "source"], order, most_terms)
                      .withColumn("part", F.lit("term")).select(*columns)))
