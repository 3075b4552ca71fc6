"""Removal of passages that repeat across documents.

A passage repeats if each of its stretches of ``min_words`` words occurs earlier in
the order of (doc_id, position); it may start and end at any word.  To keep
the number of stretches small, each text first gives a few anchors: the least hash
of half as many words in each stretch.  Equal stretches have equal anchors, so only
stretches around an anchor that occurs twice are compared over the corpus.  Whole
lines that repeat go from ``min_line_words`` words on; short phrases that recur by
chance stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.llm.id_filter import split_by_ids
from facturo.llm.word_hashes import (mix, separators, slices, text_buffer, unspaced_characters,
                                      words_between)
from facturo.session import stored, temporary_tables

_NOT_WORDS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Stretches are compared in so many parts, one after the other, which bounds the disk it takes.
_PARTS = 4
_SPAN = ["doc_id", "start", "end", "half", "half_end", "digest"]
_SPAN_TYPES = "doc_id long, start int, end int, half int, half_end int, digest long"


class _Words:
    """The words of a column; characters of scripts without spaces are half a word each."""

    def __init__(self, column: pa.Array):
        self.raw, self.texts = text_buffer(column)
        word = ~_NOT_WORDS[self.raw]
        alone = unspaced_characters(self.raw)
        first = word & ~np.append(False, word[:-1])[:len(word)]
        starts = np.union1d(np.flatnonzero(first | alone), self.texts[:-1])
        starts = starts[starts < len(self.raw)]
        self.hashes, counts = words_between(self.raw, np.append(starts, len(self.raw)), _NOT_WORDS)
        self.starts = starts[counts > 0]
        self.text = np.searchsorted(self.texts, self.starts, "right") - 1
        self.halves = np.append(0, np.cumsum(2 - alone[self.starts].astype(np.int64)))

    def runs(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words, also of those that cross texts."""
        total = np.zeros(max(len(self.hashes) - size + 1, 0), np.uint64)
        for k, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
            total += self.hashes[k:k + len(total)] * factor
        return mix(total)

    def spans(self, doc_id: pa.Array, first: np.ndarray, last: np.ndarray,
              digest: np.ndarray) -> list[pa.Array]:
        """Columns of ``_SPAN`` for runs of words; each ends where the next word starts."""
        text = self.text[first]
        ends = np.minimum(np.append(self.starts, len(self.raw))[last + 1], self.texts[text + 1])
        return [doc_id.take(pa.array(text)),
                pa.array((self.starts[first] - self.texts[text]).astype(np.int32)),
                pa.array((ends - self.texts[text]).astype(np.int32)),
                pa.array((self.halves[first] - self.halves[np.searchsorted(self.text, text)])
                         .astype(np.int32)),
                pa.array((self.halves[last + 1] - self.halves[np.searchsorted(self.text, text)])
                         .astype(np.int32)), pa.array(digest.view(np.int64))]


def _anchors_and_lines(docs: DataFrame, min_words: int, min_line_words: int) -> DataFrame:
    """Anchors with their ``word`` number in the text, and whole lines without one."""
    size = (min_words + 1) // 2

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _Words(part.column("text"))
                if not len(words.starts):
                    continue
                runs, place = words.runs(size), np.zeros(0, np.int64)
                if len(words.starts) >= min_words:
                    least = np.lib.stride_tricks.sliding_window_view(
                        runs, min_words - size + 1).argmin(axis=1)
                    inside = words.text[:len(least)] == words.text[min_words - 1:]
                    place = np.unique((np.arange(len(least)) + least)[inside])
                number = place - np.searchsorted(words.text, words.text[place])
                yield pa.record_batch(
                    [*words.spans(part.column("doc_id"), place, place + size - 1, runs[place]),
                     pa.array(number.astype(np.int32))], [*_SPAN, "word"])

                breaks = np.union1d(np.flatnonzero(words.raw == 10), words.texts)
                first = np.unique(np.searchsorted(words.starts, breaks))
                first = first[first < len(words.starts)]
                last = np.append(first[1:], len(words.starts)) - 1
                order = np.arange(len(words.starts)) - np.repeat(first, last - first + 1)
                placed = mix(words.hashes + mix(order.astype(np.uint64)))
                digest = mix(np.add.reduceat(placed, first) + np.uint64(1))
                kept = words.halves[last + 1] - words.halves[first] >= 2 * min_line_words
                first, last, digest = first[kept], last[kept], digest[kept]
                yield pa.record_batch(
                    [*words.spans(part.column("doc_id"), first, last, digest),
                     pa.nulls(len(first), pa.int32())], [*_SPAN, "word"])

    return docs.mapInArrow(describe, f"{_SPAN_TYPES}, word int")


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Each stretch of ``min_words`` words that holds one of the ``anchors`` of its text."""
    size = (min_words + 1) // 2

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _Words(part.column("text"))
                anchors = part.column("anchors")
                text = np.repeat(np.arange(len(part)), anchors.value_lengths().to_numpy())
                at = anchors.flatten().to_numpy() + np.searchsorted(words.text, text)
                runs = words.runs(min_words)
                change = np.zeros(len(words.starts) + 2 * min_words + 1, np.int64)
                np.add.at(change, np.maximum(at - (min_words - size), 0), 1)
                np.add.at(change, np.minimum(at + 1, len(change) - 1), -1)
                near = np.cumsum(change)[:len(runs)] > 0
                first = np.flatnonzero(near & (words.text[:len(runs)]
                                               == words.text[min_words - 1:][:len(runs)]))
                yield pa.record_batch(words.spans(part.column("doc_id"), first,
                                                  first + min_words - 1, runs[first]), _SPAN)

    return docs.select("doc_id", "text", "anchors").mapInArrow(describe, _SPAN_TYPES)


def _repeated(spans: DataFrame) -> DataFrame:
    """The spans whose digest occurs earlier, without an overlap."""
    first = (spans.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"),
                                         F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (spans.join(first, "digest")
            .filter("doc_id > first.doc_id or start >= first.end").drop("first", "digest"))


def repeated_passages(docs: DataFrame, min_words: int = 40, min_line_words: int = 10) -> DataFrame:
    """``doc_id, start, end, n_words`` of each passage that repeats earlier text.

    A passage has at least ``min_words`` words, or consists of whole lines of
    at least ``min_line_words``; ``start`` and ``end`` are offsets into the
    original text in UTF-8 bytes.  Where a script has no spaces, two characters
    count as a word.  NULL and empty texts, and documents without an id, have
    none.  Rows that share a doc_id count as one document.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    with temporary_tables(docs.sparkSession):
        with temporary_tables(docs.sparkSession):
            found = stored(_anchors_and_lines(docs, min_words, min_line_words), "anchors")
            lines = stored(found.filter("word is null").drop("word"), "lines", keep=True)
            anchors = found.filter("word is not null").select("doc_id", "word", "digest")
            shared = anchors.groupBy("digest").count().filter("count > 1").select("digest")
            places = stored(anchors.join(shared, "digest").groupBy("doc_id")
                            .agg(F.collect_set("word").alias("anchors")), "shared-anchors")
            stretches = stored(_stretches(split_by_ids(docs, places)[0].join(places, "doc_id"),
                                          min_words), "stretches", keep=True)
        part = F.pmod("digest", F.lit(_PARTS))
        within = [stored(_repeated(stretches.filter(part == i)), "repeats", keep=True)
                  for i in range(_PARTS)]
        whole = stored(_repeated(lines), "repeats", keep=True)
    repeats = (reduce(DataFrame.unionByName, within).withColumn("whole", F.lit(False))
               .unionByName(whole.withColumn("whole", F.lit(True))))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.floor((F.max("half_end") - F.min("half")) / 2).alias("n_words"),
                 F.max("whole").alias("whole"))
            .filter(F.col("whole") | (F.col("n_words") >= min_words)).drop("run", "whole"))


def without_repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """The documents that repeat earlier text, with what is left of them.

    ``doc_id, text, kept, removed``: ``kept`` and ``removed`` list the spans of
    the original text, in UTF-8 bytes; ``text`` joins the kept ones and is
    empty if nothing is left.  Documents without repeats are not returned.
    """
    span = F.struct("start", "end")
    removed = stored(repeated_passages(docs, min_words).groupBy("doc_id")
                     .agg(F.sort_array(F.collect_list(span)).alias("removed")), "passages")
    raw = F.encode("text", "UTF-8")
    # What lies between the end of one removed span and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    starts = F.concat(F.col("removed.start"), F.array(F.octet_length("text")))
    kept = F.filter(F.zip_with(ends, starts, lambda a, b: F.struct(a.alias("start"),
                                                                   b.alias("end"))),
                    lambda s: s.start < s.end)
    return (split_by_ids(docs.select("doc_id", "text"), removed)[0].join(removed, "doc_id")
            .withColumn("kept", kept).withColumn("raw", raw)
            .select("doc_id", F.array_join(F.transform("kept", lambda s: F.decode(
                F.substring(F.col("raw"), s.start + 1, s.end - s.start), "UTF-8")), "")
                .alias("text"), "kept", "removed"))
