"""Groups of words that are spelling variants of a more frequent word.

Two words are near if they differ by one inserted, deleted or replaced letter.
Near words are found by a bit-sliced position index: for every position and
letter, one bit per word of a group tells which words have that letter there.
A word is held against all words of its group at once, with a few bit
operations for each of its letters.

Groups keep this work small however large the vocabulary is.  At first, words of a
length and of the next length are one group.  A group of too many words is cut in
two: either the difference lies in the first half of the letters and all later ones are
equal, or it lies in the second half and all earlier ones are equal.  So groups
share more and more letters until few words are left in each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.session import stored

_LETTERS = "A-Za-zÀ-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
_WORD_END = re.compile(f"[^{_LETTERS}]")
_CHARACTERS_AT_ONCE = 4 << 20
_DISTINCT_AT_ONCE = 500_000
#: Most words that are compared with each other; larger groups are cut in two.
GROUP = 4096


def _parts(text: str) -> Iterator[str]:
    """The text in parts that end where a word ends."""
    begin = 0
    while begin < len(text):
        found = _WORD_END.search(text, begin + _CHARACTERS_AT_ONCE)
        end = found.start() if found else len(text)
        yield text[begin:end]
        begin = end


def word_counts(docs: DataFrame, drop_one_in: int | None = None, min_length: int = 6,
                min_count: int = 5) -> DataFrame:
    """``word, n``: the words of all texts and how often each occurs.

    A word is a run of Latin letters, with A-Z lower-cased.  With ``drop_one_in``,
    about one word in so many loses a letter, the same one wherever the word
    stands in the document; this gives a corpus with known misspellings.  Words
    of fewer than ``min_length`` letters or ``min_count`` occurrences are left out.

    NULL and empty texts have no words.  Repeated rows count again; a missing
    doc_id is read as an empty one.  Other columns are ignored.
    """
    def misspelt(word: str, seed: int) -> str:
        mark = zlib.crc32(word.encode(), seed)
        if mark % drop_one_in:
            return word
        at = mark % len(word)
        return word[:at] + word[at + 1:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words = [w for w in total if len(w) >= min_length]
            out = pa.record_batch([pa.array(words, pa.string()),
                                   pa.array([total[w] for w in words], pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                seed = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
                lowered = (text.as_py() or "").encode().lower().decode()  # A-Z only
                for part in _parts(lowered):
                    own = Counter(_WORD.findall(part))
                    if drop_one_in:
                        for word, n in own.items():
                            total[misspelt(word, seed)] += n
                    else:
                        total.update(own)
                    if len(total) > _DISTINCT_AT_ONCE:
                        yield flush()
        yield flush()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def near_words(words: list[str], shorter: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """For each word, the set of its near words, as one bit for each of ``words``.

    The words have ``shorter`` letters or one more.  They are equal in the first ``low``
    letters and in those that follow the first ``high`` of a shorter word.  Pairs that
    differ first outside of these bounds are left to other groups; pairs of two longer
    words too.
    """
    index: list[dict[str, int]] = [{} for _ in range(high + 1)]
    long = 0
    for i, word in enumerate(words):
        bit = 1 << i
        if len(word) > shorter:
            long |= bit
        for at in range(low, min(high + 1, len(word))):
            row = index[at]
            row[word[at]] = row.get(word[at], 0) | bit
    everything = (1 << len(words)) - 1
    short = everything ^ long
    for word in words:
        equal, replaced, moved = everything, 0, 0
        if len(word) == shorter:
            for at in range(low, high):
                letter = word[at]
                here = index[at].get(letter, 0)
                moved = (moved | equal) & index[at + 1].get(letter, 0)
                replaced = (replaced & here) | (equal & ~here)
                equal &= here
            moved = moved | equal if high == shorter else moved & ~equal
            yield (replaced & short) | (moved & long)
        else:
            for at in range(low, high):
                letter = word[at]
                moved = (moved & index[at - 1].get(letter, 0) if at > low else 0) | equal
                equal &= index[at].get(letter, 0)
            moved &= index[high - 1].get(word[high], 0)
            yield (moved | equal if high == shorter else moved & ~equal) & short


def _compare(rows: DataFrame) -> DataFrame:
    """``word, n_near, best``: near words inside each group of ``rows``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for group in batch.to_pylist():
                # The most frequent word comes first, so the lowest bit is the best.
                members = sorted(group["members"], key=lambda m: (-m["n"], m["word"]))
                words = [m["word"] for m in members]
                near = near_words(words, group["shorter"], group["low"], group["high"])
                for word, found in zip(words, near):
                    if found:
                        best = members[(found & -found).bit_length() - 1]
                        out.append((word, found.bit_count(), best["n"], best["word"]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 4,
                (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["word", "n_near", "best_n", "best"])

    groups = (rows.groupBy("shorter", "low", "high", "first", "last")
              .agg(F.collect_list(F.struct("word", "n")).alias("members"))
              .select("shorter", "low", "high", "members"))
    return groups.mapInArrow(compare, "word string, n_near long, best_n long, best string")


def _same_ends(rows: DataFrame) -> DataFrame:
    """``rows`` with the letters before ``low`` and after ``high``, which their group shares."""
    after: Column = F.col("shorter") - F.col("high")
    return (rows.withColumn("first", F.substring("word", F.lit(1), F.col("low")))
            .withColumn("last", F.substring("word", F.length("word") - after + 1, after)))


def most_frequent_near(words: DataFrame, group: int = GROUP) -> DataFrame:
    """``word, n_near, best, best_n`` for each of ``words`` that has a near word.

    ``words`` has distinct ``word`` and their ``n``.  ``best`` is the near word of the largest
    n, or the first in code-point order of several.
    """
    keys = ["shorter", "low", "high", "first", "last"]
    rows = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1))
                         .alias("shorter"))
            .filter("shorter > 0").select("*", F.lit(0).alias("low"), F.col("shorter").alias("high")))
    found = None
    while True:
        rows = _same_ends(rows)
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        sized = stored(rows.join(sizes, keys), "word-groups")
        large = (F.col("size") > group) & (F.col("high") - F.col("low") > 1)
        part = stored(_compare(sized.filter(~large)), "near-words")
        found = part if found is None else found.unionByName(part)
        left = sized.filter(large)
        if left.isEmpty():
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")),
                         F.struct(middle.alias("low"), F.col("high")))
        rows = (left.withColumn("half", F.explode(halves))
                .select("word", "n", "shorter", "half.low", "half.high"))
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top"))
            .select("word", "n_near", "top.best", (-F.col("top.less")).alias("best_n")))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` by way of ``form``."""
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        if joined.filter("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words``.

    ``words`` has distinct ``word`` and their ``n``.  The ``form`` of a word is its most
    frequent near word, if that occurs at least ``times`` as often; ``root`` is where
    forms of forms end, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    found = most_frequent_near(words)
    usual = F.col("best_n") >= times * F.col("n")
    forms = stored(words.join(found, "word", "left")
                   .select("word", F.when(usual, F.col("best")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    roots = _roots(forms.filter("form is not null"))
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                    "form_n"))
