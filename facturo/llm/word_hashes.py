"""Words and shingles of whole Arrow text columns as 64-bit hashes, with numpy.

A word's hash is a polynomial over its bytes, taken from one running sum over
the column's text buffer, so no Python string is made for any word.  Buffers
are walked in blocks that end at a separator: working memory follows the block
size, not the length of the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32  # A-Z count as a-z
_BYTE_VALUES = _BYTE_VALUES[_FOLDED]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: ASCII white space.
SPACES = separators((0x09, 0x0D), (0x20, 0x20))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def words_between(raw: np.ndarray, bounds: np.ndarray,
                  is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many lie in each stretch ``bounds[i]:bounds[i + 1]``.

    A word ends at a separator byte and at the end of its stretch.  Bytes A-Z
    count as a-z.
    """
    hashes, starts_at, begin = [], [], 0
    while begin < len(raw):
        end = min(begin + BLOCK_BYTES, len(raw))
        while end < len(raw):  # move on to the next separator
            gaps = np.flatnonzero(is_separator[raw[end:end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + 4096, len(raw))
        block = raw[begin:end]
        word = ~is_separator[block]
        cuts = bounds[np.searchsorted(bounds, begin):np.searchsorted(bounds, end)] - begin
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[cuts] = word[cuts]
        inner = cuts[cuts > 0]
        last[inner - 1] = word[inner - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _power_table(_ODD, len(block))[:len(block)],
                  out=running[1:])
        hashes.append(mix((running[e + 1] - running[s])
                          * _power_table(_ODD_INVERSE, len(block))[s]))
        starts_at.append(s + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(max(len(bounds) - 1, 0), np.int64)
    at = np.concatenate(starts_at)
    return np.concatenate(hashes), np.diff(np.searchsorted(at, bounds))


def unspaced_characters(raw: np.ndarray) -> np.ndarray:
    """Flags the first byte of each character of a script without spaces between words.

    These are Chinese characters, Japanese kana, Thai, Lao, Burmese and Khmer.
    """
    after = np.append(raw[1:], np.uint8(0))
    return (((raw >= 0xE4) & (raw <= 0xE9)) | ((raw == 0xE3) & (after > 0x80))
            | ((raw == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
            | ((raw == 0xE1) & ((after == 0x80) | (after == 0x81) | (after == 0x82)
                                | (after == 0x9E) | (after == 0x9F)))
            | ((raw == 0xF0) & (after >= 0xA0)))


def word_counts(raw: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` of each stretch, or half its characters without spaces if that is more."""
    total = np.append(0, np.cumsum(unspaced_characters(raw), dtype=np.int64))
    return np.maximum(counts, np.diff(total[bounds]) // 2)


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, width: int):
    """Each text's distinct shingles of ``width`` words, as a sorted array.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    total = len(hashes) - width + 1
    full = np.zeros(max(total, 0), np.uint64)
    for k in range(width):
        full += hashes[k:k + len(full)] * factors[k]
    full = mix(full)
    begin = 0
    for n in counts.tolist():
        if n >= width:
            yield np.unique(full[begin:begin + n - width + 1])
        elif n:
            short = (hashes[begin:begin + n] * factors[:n]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(n)], np.uint64))
        else:
            yield full[:0]
        begin += n


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """The batch in runs of rows whose texts take about ``limit`` bytes, one row at least."""
    texts = batch.column(column)
    raw_sizes = np.frombuffer(
        texts.cast(pa.large_string()).fill_null("").buffers()[1], np.int64)[:len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(raw_sizes, raw_sizes[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield batch.slice(begin, end - begin)
        begin = end
