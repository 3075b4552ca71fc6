"""License texts, file headers and short notices, found by patience alignment with templates.

Words that occur once in both a stretch of text and a template are anchors; the
longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned the same way.  The share of the template's words that
find a partner is its coverage.

Long templates are aligned only where a text shares enough runs of three words
with them.  Where found stretches overlap, as those of two versions of a license
do, the template that fits best counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from facturo.llm.word_hashes import mix, separators, slices, text_buffer, words_between

#: Short notices, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_WORD = re.compile(r"[^\W_]+")
_NOT_WORDS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Templates with fewer words are looked up by their rarest words.
_LONG = 30


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of each full license and standard file header."""
    files = (resources.files("facturo.llm") / "license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8"))
                  for f in files if f.name.endswith(".txt"))


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both, rising on both sides."""
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    pairs = [(i, i) for i in range(head)]
    text, template = text[head:], template[head:]
    in_text, in_template = Counter(text), Counter(template)
    place = {w: j for j, w in enumerate(template) if in_template[w] == 1}
    anchors = [(i, place[w]) for i, w in enumerate(text) if in_text[w] == 1 and w in place]
    # Longest increasing subsequence: the last anchor of the best run of each length.
    tails: list[int] = []
    runs: list[tuple[tuple[int, int], object]] = []
    for anchor in anchors:
        at = bisect_left(tails, anchor[1])
        run = (anchor, runs[at - 1] if at else None)
        tails[at:at + 1], runs[at:at + 1] = [anchor[1]], [run]
    kept, run = [], runs[-1] if runs else None
    while run:
        kept.append(run[0])
        run = run[1]
    if not kept:
        return pairs
    i, j = 0, 0
    for next_i, next_j in [*reversed(kept), (len(text), len(template))]:
        pairs += [(head + i + a, head + j + b)
                  for a, b in align(text[i:next_i], template[j:next_j])]
        if next_i < len(text):
            pairs.append((head + next_i, head + next_j))
        i, j = next_i + 1, next_j + 1
    return pairs


class _Template:
    def __init__(self, text: str, percent: int):
        self.words = [w.lower() for w in _WORD.findall(text)]
        self.needed = -(-percent * len(self.words) // 100)
        # Any text with enough of the words has one of these; long words are the rarest.
        longest = sorted(set(self.words), key=lambda w: (-len(w), w))
        self.signs, missing = [], 0
        for word in longest:
            self.signs.append(word)
            missing += self.words.count(word)
            if missing > len(self.words) - self.needed:
                break

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``start, end, words found`` of each notice."""
        done = 0
        reach = 40 * len(self.words)  # characters around a sign
        for sign in re.finditer("|".join(map(re.escape, self.signs)), text, re.IGNORECASE):
            if sign.start() < done:
                continue
            begin = max(done, sign.start() - reach)
            spans = [m.span() for m in _WORD.finditer(text, begin, sign.end() + reach)]
            center = next((k for k, s in enumerate(spans) if s[1] > sign.start()), 0)
            low, high = max(center - len(self.words) - 2, 0), center + len(self.words) + 2
            words = [text[a:b].lower() for a, b in spans]
            # A neighbour of the same notice would leave no word unique: stop at its sign.
            again = [k for k in range(center + 1, min(high, len(words)))
                     if words[k] == words[center]]
            best = []
            for stop in {high, *again[:1]}:
                pairs = align(words[low:stop], self.words)
                best = max(best, pairs, key=len)
            if len(best) >= self.needed:
                start, end = spans[low + best[0][0]][0], spans[low + best[-1][0]][1]
                yield start, end, len(best)
                done = end


class _LongTemplate:
    def __init__(self, text: str, percent: int):
        self.words = [w.lower() for w in _WORD.findall(text)]
        size = len(self.words)
        self.needed = -(-percent * size // 100)
        # Each missing word breaks three runs of three words.
        self.runs = max(size - 2 - 3 * (size - self.needed), 1)
        self.place = {run: j for j, run in enumerate(zip(self.words, self.words[1:],
                                                         self.words[2:]))}

    def find(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """``first word, last word, words found`` of each copy."""
        hits = [(i, self.place[run]) for i, run in enumerate(zip(words, words[1:], words[2:]))
                if run in self.place]
        at, size = [i for i, _ in hits], len(self.words)
        done = after = 0
        for i, j in hits:
            if i < after:
                continue
            low, high = max(i - j - size // 5, done), i - j + size + size // 5
            if bisect_left(at, high) - bisect_left(at, low) < self.runs:
                continue
            # A copy right before or behind would leave no word unique.
            start, best = max(((a, align(words[a:b], self.words)) for a, b in (
                (low, high), (max(i - j, done), i - j + size))), key=lambda x: len(x[1]))
            if len(best) >= self.needed:
                done = after = start + best[-1][0] + 1
                yield start + best[0][0], done - 1, len(best)
            else:
                after = i + size // 10  # a copy further on has more runs there


def _shingles(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:])))


def _shared_runs(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """How many runs of three words of each text are among the ``known`` ones."""
    raw, bounds = text_buffer(texts)
    hashes, counts = words_between(raw, bounds, _NOT_WORDS)
    runs = _shingles(hashes)
    place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    total = np.append(0, np.cumsum(np.append(known[place] == runs, [False, False])[:len(hashes)]))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _best_apart(found: list[tuple[str, int, int, int, int]]) -> list[tuple[str, int, int, float]]:
    """Of stretches that overlap, the one with most words found and fewest missing."""
    kept: list[tuple[str, int, int, float]] = []
    for name, start, end, n, size in sorted(found, key=lambda f: (f[4] - 2 * f[3], f)):
        if all(end <= a or start >= b for _, a, b, _ in kept):
            kept.append((name, start, end, n / size))
    return sorted(kept, key=lambda k: k[1])


def license_notices(docs: DataFrame, notices: Mapping[str, str] | None = None,
                    percent: int = 80) -> DataFrame:
    """``doc_id, license, start_char, end_char, coverage`` for each notice found.

    Without ``notices``, full license texts, standard file headers and short
    notices are looked for.  One counts if at least ``percent`` percent of its
    template's words are found in order; case and punctuation do not count.
    Positions are characters of the whole text, which may hold several notices.
    NULL and empty texts have none, and repeated rows each give theirs.
    """
    wanted = [*NOTICES.items(), *license_texts()] if notices is None else list(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = [], []
        for name, text in wanted:
            if len(_WORD.findall(text)) < _LONG:
                short.append((name, _Template(text, percent)))
            else:
                long.append((name, _LongTemplate(text, percent)))
        known = np.unique(np.concatenate([np.zeros(1, np.uint64)] + [
            _shingles(words_between(*text_buffer(pa.array([" ".join(t.words)])), _NOT_WORDS)[0])
            for _, t in long]))
        least = min((t.runs for _, t in long), default=0) // 2  # words are cut a little otherwise
        for batch in batches:
            rows = []
            for part in slices(batch, "text"):
                found: dict[int, list] = {}
                for name, template in short:
                    may = pc.match_substring_regex(
                        part.column("text"), "|".join(map(re.escape, template.signs)),
                        ignore_case=True).fill_null(False)
                    for i in np.flatnonzero(may.to_numpy(zero_copy_only=False)).tolist():
                        found.setdefault(i, []).extend(
                            (name, start, end, n, len(template.words)) for start, end, n
                            in template.find(part.column("text")[i].as_py()))
                shared = _shared_runs(part.column("text"), known) if long else np.zeros(0)
                for i in np.flatnonzero(shared >= max(least, 1)).tolist():
                    text = part.column("text")[i].as_py()
                    spans = [m.span() for m in _WORD.finditer(text)]
                    words = [text[a:b].lower() for a, b in spans]
                    for name, template in long:
                        found.setdefault(i, []).extend(
                            (name, spans[first][0], spans[last][1], n, len(template.words))
                            for first, last, n in template.find(words))
                for i, own in found.items():
                    doc_id = part.column("doc_id")[i].as_py()
                    rows += [(doc_id, *notice) for notice in _best_apart(own)]
            if rows:
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        batch.column("doc_id").type, pa.string(), pa.int32(), pa.int32(),
                        pa.float64()))],
                    ["doc_id", "license", "start_char", "end_char", "coverage"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, start_char int, end_char int, coverage double")
