"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared by their words alone: case of A-Z, punctuation and spacing
do not count.  Equal lines are found by a 128-bit digest.  For nearly equal
lines the characters of each distinct line's words are cut into overlapping
grams of five bytes, and MinHashes of the grams make 16 keys of three.  Lines
with a common key, whose common grams stand at about the same places, are
compared by edit distance.  In samples of 5 words and more,
lines with one word changed, or with one character in 20 changed at random, have
a common key in over 95 of 100 cases; with one character in 11 changed, three in
four do.  Of each connected group the first line in the order of
(doc_id, line number) stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.id_filter import split_by_ids
from facturo.llm.linking import linked_groups
from facturo.llm.word_hashes import (mix, separators, slices, text_buffer, word_counts,
                                      words_between)
from facturo.session import stored, temporary_tables

#: Everything in ASCII but digits and letters separates words.
_NOT_WORDS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Up to so many edits are looked for along diagonals, which hardly depends on the length.
_FEW_EDITS = 32
_GRAM = 5
_KEYS = 16
_HASHES_PER_KEY = 3
_PARTS = 32
_AT_ONCE = 1 << 14
_NEWLINE = 10
_FACTORS = mix(np.arange(1, _KEYS * _HASHES_PER_KEY + 1, dtype=np.uint64)) & 0xFFFFFFFF | 1


def _sketches(raw: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[
        np.ndarray, np.ndarray]:
    """For each kept stretch between ``bounds``: keys, and the number of characters.

    Nearly equal lines tend to share the upper bits of a key.  Its lower 15 bits
    tell where in the line its three grams start, in 32nds of the line.
    Separators are in neither.
    """
    word = ~_NOT_WORDS[raw] & np.repeat(kept, np.diff(bounds))
    line = np.repeat(np.cumsum(kept) - 1, np.diff(bounds))[word]
    letters = raw[word]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    n = int(kept.sum())
    sizes = np.bincount(line, minlength=n)
    characters = np.bincount(line[(letters & 0xC0) != 0x80], minlength=n)
    # Zero bytes after each line keep its last grams apart from the next line.
    padded = np.zeros(len(letters) + _GRAM * n, np.uint8)
    padded[np.arange(len(letters)) + _GRAM * line] = letters
    grams = np.zeros(len(padded), np.uint64)
    for k in range(_GRAM):
        grams[:len(padded) - k] |= padded[k:].astype(np.uint64) << np.uint64(8 * k)
    grams = mix(grams) << np.uint64(32)
    starts = np.cumsum(sizes + _GRAM) - sizes - _GRAM
    ends = starts + np.maximum(sizes - _GRAM + 1, 1)
    hashes = np.zeros((len(_FACTORS), n), np.uint64)
    places = np.zeros((len(_FACTORS), n), np.uint64)
    first = 0
    while first < n:  # as many lines at a time as fit into a processor's cache
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _AT_ONCE, "right")))
        begin, end = starts[first], starts[last - 1] + sizes[last - 1] + _GRAM
        text = (padded[begin:end] & 0xC0) != 0x80
        place = np.cumsum(text, dtype=np.uint64) - text
        whole = np.stack([starts[first:last], ends[first:last]], axis=1).ravel() - begin
        values = np.empty(end - begin, np.uint64)
        for i, factor in enumerate(_FACTORS):
            np.multiply(grams[begin:end], factor, out=values)
            values |= place
            hashes[i, first:last] = np.minimum.reduceat(values, whole)[::2]
        places[:, first:last] = (hashes[:, first:last] & 0xFFFFFFFF) - place[whole[::2]]
        first = last
    hashes >>= 32
    places = np.minimum(places * _PARTS // np.maximum(characters, 1).astype(np.uint64), _PARTS - 1)
    keys = np.zeros((n, _KEYS), np.uint64)
    for key in range(_KEYS):
        of_key = slice(key * _HASHES_PER_KEY, (key + 1) * _HASHES_PER_KEY)
        for i, least in enumerate(hashes[of_key]):
            keys[:, key] = mix(keys[:, key] + least + np.uint64(key * _HASHES_PER_KEY + i))
        keys[:, key] &= ~np.uint64((1 << 15) - 1)
        for i, part in enumerate(places[of_key]):
            keys[:, key] |= part << np.uint64(5 * i)
    return keys.view(np.int64), characters


def line_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each line of at least ``min_words`` words of ``doc_id, text``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, texts = text_buffer(part.column("text"))
                breaks = np.flatnonzero(raw == _NEWLINE) + 1
                bounds = np.concatenate([texts[:-1], breaks])
                order = np.argsort(bounds, kind="stable")  # an empty text stays before the next
                bounds = bounds[order]
                doc = np.concatenate([np.arange(len(part)),
                                      np.searchsorted(texts, breaks - 1, "right") - 1])[order]
                line = np.arange(len(doc)) - np.searchsorted(doc, doc)
                bounds = np.append(bounds, len(raw))
                hashes, counts = words_between(raw, bounds, _NOT_WORDS)
                ends = np.cumsum(counts)
                starts = ends - counts
                place = np.arange(len(hashes)) - np.repeat(starts, counts)
                placed = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                kept = word_counts(raw, bounds, counts) >= max(min_words, 1)
                sums = np.append(np.uint64(0), np.cumsum(placed, dtype=np.uint64))
                high = sums[ends[kept]] - sums[starts[kept]]
                sums = np.append(np.uint64(0), np.cumsum(mix(~placed), dtype=np.uint64))
                low = sums[ends[kept]] - sums[starts[kept]]
                keys, size = _sketches(raw, bounds, kept)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(doc[kept])),
                     pa.array(line[kept].astype(np.int32)), pa.array(mix(high).view(np.int64)),
                     pa.array(low.view(np.int64)),
                     pa.array((size + counts[kept] - 1).astype(np.int32)),  # with spaces
                     pa.array(size.astype(np.int32)),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), _KEYS)
                     .cast(pa.list_(pa.int64()))],
                    ["doc_id", "line", "high", "low", "size", "letters", "keys"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        describe, "doc_id long, line int, high long, low long, size int, letters int, "
                  "keys array<long>")


def _normal(line):
    """A line as it is compared: lower-case words, one space apart."""
    return F.trim(F.lower(F.regexp_replace(line, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")))


def _common(a: str, b: str, i: int, j: int) -> int:
    """How many characters agree from ``a[i]`` and ``b[j]`` on."""
    size, same = 16, 0
    while a[i + same:i + same + size] == b[j + same:j + same + size]:
        if i + same + size >= len(a) or j + same + size >= len(b):
            return min(len(a) - i, len(b) - j)
        same += size
        size *= 2
    while size > 1:
        size //= 2
        if a[i + same:i + same + size] == b[j + same:j + same + size]:
            same += size
    return min(same, len(a) - i, len(b) - j)


def edits_within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or changed characters turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > most:
        return False
    if len(a) > 1000 or most <= 2:
        if _few_edits_within(a, b, min(most, _FEW_EDITS)):
            return True
        if most <= _FEW_EDITS:
            return False
    return _many_edits_within(a, b, most)


def _many_edits_within(a: str, b: str, most: int) -> bool:
    """The same by whole columns of the edit table, as the bits of one integer (Myers)."""
    size = len(a)
    if not size:
        return len(b) <= most
    places: dict[str, int] = {}
    if size <= 1000:
        for i, c in enumerate(a):
            places[c] = places.get(c, 0) | 1 << i
    else:
        codes = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), np.uint32)
        for c in set(a):
            bits = np.packbits(codes == ord(c), bitorder="little")
            places[c] = int.from_bytes(bits.tobytes(), "little")
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, edits, left = every, 0, size, len(b)
    for c in b:
        same = places.get(c, 0)
        flat = ((((same & up) + up) ^ up) | same | down) & every
        right_up = down | (every ^ (flat | up))
        right_down = flat & up
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
        left -= 1
        if edits - left > most:  # each column takes off one edit at most
            return False
        right_up = (right_up << 1 | 1) & every
        up = (right_down << 1 & every) | (every ^ (flat | right_up))
        down = right_up & flat
    return edits <= most


def _few_edits_within(a: str, b: str, most: int) -> bool:
    """The same along diagonals.

    Keeps, for each number of edits, how far every diagonal gets (Landau and
    Vishkin), so the work follows the edits and hardly the length.
    """
    size_a, size_b = len(a), len(b)
    goal = size_a - size_b
    if abs(goal) > most:
        return False
    reach = {0: _common(a, b, 0, 0)}  # diagonal i - j: the furthest i
    for left in range(most, 0, -1):
        if reach.get(goal, -1) >= size_a:
            return True
        further = {}
        # Diagonals from which the edits left no longer lead to the goal are given up.
        first, last = max(min(reach) - 1, goal - left + 1), min(max(reach) + 1, goal + left - 1)
        for d in range(first, last + 1):
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -2) + 1, reach.get(d + 1, -2))
            i = min(i, size_a, size_b + d)
            if i >= 0 and i >= d:
                if i < size_a and i - d < size_b and a[i] == b[i - d]:
                    i += _common(a, b, i, i - d)
                further[d] = i
        if not further:
            return False
        reach = further
    return reach.get(goal, -1) >= size_a


def _cut_lines(texts: DataFrame) -> DataFrame:
    """``high, line`` for each of the ``places`` of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                high, found = [], []
                for text, places in zip(part["text"].to_pylist(), part["places"].to_pylist()):
                    lines = text.split("\n") if text else []
                    # Rows that share a doc_id can have fewer lines than another one.
                    here = [p for p in places if p["line"] < len(lines)]
                    high += [p["high"] for p in here]
                    found += [lines[p["line"]] for p in here]
                yield pa.record_batch([pa.array(high, pa.int64()), pa.array(found, pa.string())],
                                      ["high", "line"])

    return texts.select("text", "places").mapInArrow(cut, "high long, line string")


def _may_be_alike(percent: int) -> Callable[[Column, Column], Column]:
    """Whether sizes and the places of common grams leave room for few enough edits.

    An edit moves what follows it by one character at most.  Places are known
    to a 32nd of a line, which the comparison allows for.
    """
    def holds(a: Column, b: Column) -> Column:
        longest = F.greatest(a["size"], b["size"])
        allowed = F.floor(longest * (100 - percent) / 100)
        near = F.abs(a["size"] - b["size"]) <= allowed
        for shift in (0, 5, 10):
            x, y = (F.shiftright(side["places"], shift).bitwiseAND(F.lit(_PARTS - 1))
                    * side["letters"] for side in (a, b))
            near &= F.abs(x - y) <= _PARTS * allowed + F.greatest(a["letters"], b["letters"])
        return near

    return holds


def _alike(docs: DataFrame, lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of line digests whose normalised texts are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("high")).distinct(), "wanted")
    places = stored(lines.join(wanted, "high").groupBy("doc_id")
                    .agg(F.collect_set(F.struct("line", "high")).alias("places")), "places")
    texts = stored(_cut_lines(split_by_ids(docs.select("doc_id", "text"), places)[0]
                              .join(places, "doc_id"))
                   .select("high", _normal(F.col("line")).alias("line"))
                   .dropDuplicates(["high"]), "line-texts")
    longest = F.greatest(F.length("a_line"), F.length("b_line"))
    allowed = F.floor(longest * (100 - percent) / 100).cast("int")

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([edits_within(*row) for row in zip(a, b, most)], dtype=bool)

    return (pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
            .filter(close("a_line", "b_line", allowed)).select("a", "b"))


def repeated_lines(docs: DataFrame, min_words: int = 5, percent: int = 90) -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line`` for each line that repeats an earlier one.

    Lines are numbered from 0.  Lines with fewer than ``min_words`` words are
    never repeats; where a script has no spaces, two characters count as a word.
    Two lines are alike when at most ``100 - percent`` percent
    of the longer one's characters need editing.  Documents without an id, and
    NULL or empty texts, have no repeats.  Rows that share a doc_id count as
    one document, whose equal line numbers are one line.
    """
    place = F.struct("doc_id", "line")
    with temporary_tables(docs.sparkSession):
        described = stored(line_digests(docs, min_words), "described-lines")
        lines = stored(described.select("doc_id", "line", "high", "low"), "lines", keep=True)
        # Equal lines have equal sizes and keys.
        firsts = stored(described.groupBy("high", "low").agg(
            F.min(place).alias("first"), F.count("*").alias("n"),
            *(F.any_value(c).alias(c) for c in ("size", "letters", "keys"))), "first-lines",
            keep=True)
    single = firsts.select("first.*", "high", "size", "letters", "keys")
    places = F.col("key").bitwiseAND(F.lit((1 << 15) - 1)).cast("int").alias("places")
    index = (single.select("high", "size", "letters", F.explode("keys").alias("key"))
             .select(F.shiftright("key", 15).alias("key"), F.col("high").alias("node"),
                     F.lit(0).alias("weight"), F.struct("size", "letters", places).alias("about")))
    groups = linked_groups(index, _may_be_alike(percent),
                           lambda pairs: _alike(docs, single, pairs, percent))
    firsts = firsts.select("high", "low", "first", "n")
    alike = stored(firsts.join(groups.withColumnRenamed("node", "high"), "high"), "alike")
    earliest = alike.groupBy("component").agg(F.min("first").alias("kept"))
    kept = stored(alike.join(earliest, "component").select("high", "low", "kept").unionByName(
        firsts.filter("n > 1").join(alike, ["high", "low"], "left_anti")
        .select("high", "low", F.col("first").alias("kept"))), "kept-lines")
    return (lines.join(kept, ["high", "low"]).filter(place != F.col("kept"))
            .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line").alias("kept_line")).distinct())


def without_repeated_lines(docs: DataFrame, min_words: int = 5, percent: int = 90) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds.

    All columns stay; ``text`` loses the repeated lines, and a document that
    consists of nothing else goes.
    """
    gone = stored(repeated_lines(docs, min_words, percent).groupBy("doc_id")
                  .agg(F.collect_set("line").alias("_gone")), "repeated-lines")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    maybe, untouched = split_by_ids(docs, gone)
    changed = (maybe.join(gone, "doc_id", "left")
               .filter(F.col("_gone").isNull() | (F.size(left) > 0))
               .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text"))
                           .otherwise(F.array_join(left, "\n"))))
    return untouched.unionByName(changed.select(*docs.columns))
