"""Encoding with a SentencePiece BPE model, also of giant documents, and decoding.

Documents up to ``GIANT_CHARS`` are encoded where they are.  Longer ones are cut
into chunks that Spark works on in parallel:

* A cut can fall inside a piece.  Its possible states are the pieces that could
  hold the character before the cut.
* Two neighbouring pieces are right exactly if encoding them together gives them
  back.  So each chunk can tell alone, for every state at its start and at its
  end, whether an encoding leads from one to the other: a matrix with 0 for yes
  and minus infinity for no.
* The matrices of a document combine by the max-plus product, which is
  associative.  The one path of value 0 gives the true state at each cut, and
  every chunk then writes down its own pieces.

The result is the library's own for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.word_hashes import slices
from facturo.session import stored

SPACE = "▁"
GIANT_CHARS = 1 << 16
CHUNK_CHARS = 1 << 14
_REMEMBERED = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Encoder:
    """Encodes stretches of text in which white space is already written as ``SPACE``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        if model.trainer_spec.model_type != 2 or model.normalizer_spec.name != "identity":
            raise ValueError("a BPE model without normalisation is needed")
        model.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        names = [p.piece for p in model.pieces if p.type == 1]
        self.vocabulary, self.longest = set(names), max(map(len, names))
        if any(SPACE in n.lstrip(SPACE) for n in names):
            raise ValueError("pieces of this model reach over white space")
        self.known: dict[str, bytes] = {}

    def packed(self, text: str) -> bytes:
        """The text's piece ids as 32-bit integers; words are encoded once and remembered."""
        words, known = _WORDS.findall(text), self.known
        new = list({w for w in words if w not in known})
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = list(set(words))
        if new:
            known.update((word, array("i", ids).tobytes()) for word, ids in
                         zip(new, self.library.encode(new, num_threads=1)))
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > 64:
                del known[word]
        return ids

    def ids(self, text: str) -> list[int]:
        """The text's piece ids."""
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Starts and ends of the pieces that may hold the character before ``cut``."""
        return [(i, j) for i in range(max(cut - self.longest, 0), cut)
                for j in range(cut, min(i + self.longest, len(text)) + 1)
                if j == i + 1 or text[i:j] in self.vocabulary]

    def leads(self, text: str, entry: tuple[int, int], leave: tuple[int, int]) -> bool:
        """Whether encoding from one piece's start to the other's end keeps both."""
        if leave[0] < entry[1]:
            return entry == leave
        own = [self.ids(text[i:j]) for i, j in (entry, leave)]
        middle = text[entry[0]:leave[1]]
        ids = self.ids(middle)
        return ids[:len(own[0])] == own[0] and ids[len(ids) - len(own[1]):] == own[1]

    def transfer(self, text: str, start: int, end: int, first: bool, last: bool):
        """States at both cuts, and the matrix between them."""
        entries = [(start, start)] if first else self.states(text, start)
        leaves = [(end, end)] if last else self.states(text, end)
        breaks = [m.start() for m in _WORDS.finditer(text)
                  if start + self.longest <= m.start() <= end - self.longest]
        # A match may begin inside a run of white space at the very start of the text.
        breaks = [b for b in breaks if b and text[b - 1] != SPACE]
        if breaks:  # no piece reaches over a word's start, so both ends are independent
            a, b = breaks[0], breaks[-1]
            enter = np.array([first or self.leads(text, e, (a, a)) for e in entries])
            leave = np.array([last or self.leads(text, (b, b), e) for e in leaves])
            possible = enter[:, None] & leave[None, :]
        else:
            possible = np.array([[self.leads(text, e, x) for x in leaves] for e in entries])
        return entries, leaves, np.where(possible, 0.0, -np.inf)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a model file."""
    return Encoder(path)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The best sum over the states in between."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the best path, both ends included.

    Both halves are combined on their own: the order of products is free.
    """
    if len(matrices) == 1:
        return list(np.unravel_index(matrices[0].argmax(), matrices[0].shape))
    half = len(matrices) // 2
    left, right = reduce(max_plus, matrices[:half]), reduce(max_plus, matrices[half:])
    middle = int((left.max(axis=0) + right.max(axis=1)).argmax())
    before = [*matrices[:half - 1], matrices[half - 1][:, [middle]]]
    after = [matrices[half][[middle], :], *matrices[half + 1:]]
    return [*best_states(before)[:-1], middle, *best_states(after)[1:]]


def _chunks(giants: DataFrame, context: int, chunk_chars: int) -> DataFrame:
    """Rows ``key, chunk, text, start, end, last``: chunks with some text around."""
    whole = F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))
    begin = F.col("chunk") * chunk_chars
    left = F.greatest(begin - context, F.lit(0))
    return (giants.select("key", whole.alias("whole")).withColumn("n", F.length("whole"))
            .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk_chars)
                                              .cast("int"))).alias("chunk"))
            .select("key", "chunk",
                    F.substring("whole", left + 1, begin - left + chunk_chars + context)
                    .alias("text"), (begin - left).alias("start"),
                    (F.least(begin + chunk_chars, "n") - left).alias("end"),
                    (begin + chunk_chars >= F.col("n")).alias("last")))


def _encode_giants(giants: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """``key, ids`` for distinct texts."""
    context = encoder(model_path).longest + 1
    chunks = stored(_chunks(giants, context, chunk_chars).repartition("key", "chunk"), "chunks")

    def transfer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model_path)
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                entries, leaves, matrix = own.transfer(r.text, r.start, r.end, r.chunk == 0, r.last)
                rows.append((r.key, r.chunk, [x - r.start for e in entries for x in e],
                             [x - r.end for e in leaves for x in e], matrix.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["key", "chunk", "entries", "leaves", "matrix"])

    def trace(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        entries = [np.reshape(e, (-1, 2)) for e in frame["entries"]]
        leaves = [np.reshape(e, (-1, 2)) for e in frame["leaves"]]
        best = best_states([np.reshape(m, (len(e), -1)) for m, e in zip(frame["matrix"], entries)])
        return pd.DataFrame({
            "key": frame["key"], "chunk": frame["chunk"],
            "entry": [e[s].tolist() for e, s in zip(entries, best)],
            "leave": [e[s].tolist() for e, s in zip(leaves, best[1:])]})

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model_path)
        for frame in frames:
            ids = []
            for r in frame.itertuples():
                piece = r.text[r.start + r.entry[0]:r.start + r.entry[1]]
                found = own.ids(r.text[r.start + r.entry[0]:r.end + r.leave[1]])
                ids.append(found[len(own.ids(piece)):])  # the first belongs to the chunk before
            yield pd.DataFrame({"key": frame["key"], "chunk": frame["chunk"], "ids": ids})

    matrices = stored(chunks.mapInPandas(
        transfer, "key string, chunk int, entries array<int>, leaves array<int>, "
                  "matrix array<double>"), "transfer-matrices")
    paths = matrices.groupBy("key").applyInPandas(
        trace, "key string, chunk int, entry array<int>, leave array<int>")
    return (chunks.join(paths, ["key", "chunk"])
            .select("key", "chunk", "text", "start", "end", "entry", "leave")
            .mapInPandas(write, "key string, chunk int, ids array<int>")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("c"))
            .select("key", F.flatten("c.ids").alias("ids")))


def encode(docs: DataFrame, model_path: str, giant_chars: int = GIANT_CHARS,
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text, as the library gives them.

    No begin or end pieces are added.  NULL gives NULL and an empty text an
    empty list.  ``model_path`` must be readable by every worker.
    """
    docs = docs.select("doc_id", "text")

    def direct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = part.column("text")
                ids = [own.packed(SPACE + t.replace(" ", SPACE)) if t else b""
                       for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.frombuffer(b"".join(ids), np.int32)),
                                              mask=texts.is_null())],
                    ["doc_id", "ids"])

    giant = F.coalesce(F.length("text") > giant_chars, F.lit(False))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    plain = docs.filter(~giant).mapInArrow(direct, f"doc_id {id_type}, ids array<int>")
    keyed = stored(docs.filter(giant).withColumn("key", F.sha2("text", 256)), "giant-texts")
    ids = _encode_giants(keyed.dropDuplicates(["key"]), model_path, chunk_chars)
    return plain.unionByName(keyed.select("doc_id", "key").join(ids, "key").select("doc_id", "ids"))


def _spellings(library) -> pa.Array:
    """What each piece adds to a text, as bytes."""
    texts = []
    for i in range(library.get_piece_size()):
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif library.is_control(i):
            texts.append(b"")
        elif library.is_unknown(i):
            texts.append(None)
        else:
            texts.append(piece.replace(SPACE, " ").encode())
    return pa.array(texts, pa.binary())


def _spell(ids: pa.ListArray, spellings: pa.Array, library) -> pa.Array:
    """The texts of lists of piece ids; the library itself spells what is not plain text."""
    pieces = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()]), pa.int32()),
        spellings.take(ids.flatten()))
    try:
        texts = pc.binary_join(pieces, b"").cast(pa.string())
        odd = texts.is_null()
    except pa.ArrowInvalid:  # bytes that form no character
        texts, odd = pa.nulls(len(ids), pa.string()), pa.array([True] * len(ids))
    # The encoder puts one space before each text.
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    if pc.any(odd).as_py():
        texts = pc.replace_with_mask(texts, odd, pa.array(
            [library.decode(i) if i else "" for i in ids.filter(odd).to_pylist()],
            pa.string()))
    return pc.if_else(ids.is_null(), None, texts)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``text`` that the pieces spell; NULL gives NULL."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model_path)
        spellings = _spellings(library)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                yield pa.record_batch([*part.columns, _spell(part["ids"], spellings, library)],
                                      [*part.schema.names, "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        spell, f"doc_id {id_type}, ids array<int>, text string")
