"""Packing of tokenized documents into training sequences of a fixed size.

Documents become token ids, those too long for one sequence are cut, and the
pieces are placed by the sum-of-squares rule: a piece goes where the squared
numbers of open sequences, counted by the room left in them, add up to least.
Rooms then stay varied, so that later pieces find one that they fill.  Longer
pieces go first, and a new sequence is opened only if no open one has room.

Tasks pack lots of pieces on their own; a lot ends with about one sequence that
is not full, in some ten thousand.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.word_hashes import SPACES, slices, text_buffer
from facturo.session import stored

#: Pieces placed together by one task.
LOT = 100_000
_WORDS_AT_ONCE = 1 << 20
_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 64
_BETWEEN = "\0between words\0"
#: Second last bytes of white space beyond ASCII, and of some other characters.
_UNSURE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_LETTER, _DIGIT, _SIGN = 1, 2, 3
#: Kinds of ASCII characters.  The bar is left out, as it occurs in special tokens.
_KIND = np.array([_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit()
                  else _SIGN if 0x20 < c < 0x7F and chr(c) != "|" else 0 for c in range(128)]
                 + [0] * 128, np.uint8)


def _word_starts(raw: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens.

    That is before white space that follows another character, since the
    tokenizer joins white space to what comes after it only, and where a run
    of letters or of digits ends at another ASCII character.
    """
    start = np.zeros(len(raw), bool)
    before, kind = raw[:-1], _KIND[raw]
    solid = before > 0x20
    beyond = np.flatnonzero(before >= 0x80)
    solid[beyond] = ~_UNSURE[raw[np.maximum(beyond - 1, 0)]]
    start[1:] = SPACES[raw[1:]] & solid
    start[1:] |= ((kind[:-1] != kind[1:]) & (kind[1:] > 0) & (kind[:-1] > 0)
                  & (kind[:-1] != _SIGN))
    start[texts[:-1][np.diff(texts) > 0]] = True
    return np.flatnonzero(start)


class _Encoder:
    """Token ids of Arrow text columns; each distinct word is encoded about once a task.

    New words are encoded many at a time, joined by a token of their own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        def load():
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        self.plain, self.joining = load(), load()
        self.joining.add_special_tokens([_BETWEEN])
        self.between = self.joining.token_to_id(_BETWEEN)
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        together = [_BETWEEN.join(words[i:i + 100]) for i in range(0, len(words), 100)]
        ids = np.concatenate([np.array(e.ids + [self.between], np.uint32) for e in
                              self.joining.encode_batch_fast(together, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.between)
        raw = ids.tobytes()
        return [raw[4 * a:4 * b] for a, b in zip([0] + (ends[:-1] + 1).tolist(), ends.tolist())]

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found = {w: np.array(self.plain.encode(w, add_special_tokens=False).ids,
                             np.uint32).tobytes() for w in words if _BETWEEN in w}
        new = [w for w in words if w not in self.known and w not in found]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            found.update(zip(part, self._encode_words(part)))
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= _LONGEST_REMEMBERED)
        return [found.get(w) or self.known[w] for w in words]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offset of each text's first."""
        raw, texts = text_buffer(column)
        starts = _word_starts(raw, texts)
        ends = np.append(starts, len(raw))
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(starts), _WORDS_AT_ONCE):
            bounds = ends[at:at + _WORDS_AT_ONCE + 1]
            words = pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
                pa.py_buffer(raw)).dictionary_encode()
            codes = words.indices.to_numpy()
            own = self._look_up(words.dictionary.to_pylist())
            size = np.array([len(x) // 4 for x in own], np.int64)
            first = np.cumsum(size) - size
            n = size[codes]
            into = np.repeat(first[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ids.append(np.frombuffer(b"".join(own), np.uint32)[into])
            sizes.append(n)
        total = np.append(0, np.cumsum(np.concatenate(sizes)))
        return np.concatenate(ids), total[np.searchsorted(starts, texts)]


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """The token ids of every row of ``docs``, each followed by ``end_id``, in pieces.

    Only rows of more than ``size`` ids are cut; all their pieces but the first
    are then full.  Returns ``doc_id, piece, start, length, ids_crc32, number`` and, if
    wanted, ``ids``: 32-bit little-endian ids.  ``start`` counts the row's ids before the
    piece and ``number`` is different for each piece.  The table is stored, so numbers
    stay the same if a later task has to read it again.

    A NULL or empty text has only its end id.  Repeated rows and rows without a
    doc_id are pieces of their own; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
              "number long" + (", ids binary" if with_ids else ""))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], np.uint32(end_id)).astype("<u4", copy=False)
                offsets = offsets + np.arange(len(offsets))
                whole = np.diff(offsets)
                pieces = (whole + size - 1) // size
                row = np.repeat(np.arange(len(whole)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = whole[row] - (pieces[row] - 1 - piece) * size
                start = np.maximum(end - size, 0)
                raw = memoryview(ids).cast("B")
                parts = [raw[4 * a:4 * b] for a, b in zip((offsets[row] + start).tolist(),
                                                         (offsets[row] + end).tolist())]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                           pa.array(start), pa.array(end - start),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                           pa.array(np.arange(number, number + len(row)))]
                if with_ids:
                    columns.append(pa.array([p.tobytes() for p in parts], pa.binary()))
                number += len(row)
                yield pa.record_batch(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "number"] + ["ids"] * with_ids
    return stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "token-pieces")


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there."""
    rooms = np.zeros(size + 1, np.int64)  # open sequences by the room left in them
    open_ones: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        # Moving a sequence from room r to r - length changes the sum of squares by
        # twice (rooms[r - length] - rooms[r] + 1), by one less if that fills it.
        change = np.where(rooms[length:] > 0, rooms[:size + 1 - length] - rooms[length:] + 1.0,
                          np.inf)
        change[0] -= 0.5
        room = length + int(change.argmin())
        if rooms[room]:
            own = open_ones[room].pop()
            rooms[room] -= 1
        else:
            own, room = opened, size
            opened += 1
        sequence[at], offset[at] = own, size - room
        if room > length:
            open_ones[room - length].append(own)
            rooms[room - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each joins and its ``offset`` in it.

    ``pieces`` is a stored table with ``length``, from 1 to ``size``, and a ``number`` that
    differs for each row.  Sequences have no gaps.  All columns move with the
    pieces, so leave token ids out and join them by ``number``.
    """
    lots = max(1, -(-pieces.count() // LOT))

    def fill(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("number")
        sequence, offset = place(lot["length"].to_numpy(), size)
        first = lot["lot"][0].as_py() << 32
        return (lot.drop_columns(["lot"]).append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)))

    rows = pieces.drop("sequence_id", "offset", "lot")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
                       + ["sequence_id long", "offset long"])
    return (rows.withColumn("lot", F.pmod(F.xxhash64("number"), F.lit(lots)))
            .groupBy("lot").applyInArrow(fill, schema))


def sequences(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, as 32-bit little-endian numbers."""
    return (packed.select("number", "sequence_id", "offset")
            .join(pieces.select("number", "ids"), "number").groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part:
                                               F.concat(done, part["ids"])).alias("ids")))
