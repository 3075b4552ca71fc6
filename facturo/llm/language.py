"""Language identification with string kernels.

Two texts are compared by the blended spectrum of byte n-grams that occur in
them: the number of n-grams in common over the geometric mean of their own
numbers.  Landmark texts (Nystroem's method) make kernel ridge regression
small, with one regression against the rest for each language.  Since the
kernel is a product of presence vectors, all landmarks and regressions fold
into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from facturo.llm.word_hashes import mix, slices, text_buffer
from facturo.operators.ranking import top_k_per_group

GRAM_BYTES = (2, 3, 4)
BUCKETS_LOG2 = 15
_ROWS = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and one column of n-gram weights for each."""

    languages: list[str]
    weights: np.ndarray


def _presence(texts: pa.Array) -> np.ndarray:
    """A row for each text that flags the n-grams occurring in it."""
    raw, bounds = text_buffer(pc.utf8_lower(texts))
    found = np.zeros((len(texts), 1 << BUCKETS_LOG2), np.uint8)
    flat = found.reshape(-1)
    for i in range(len(texts)):
        text, at = raw[bounds[i]:bounds[i + 1]], i << BUCKETS_LOG2
        for begin in range(0, len(text), 1 << 20):  # bounded memory for the longest texts
            part = text[begin:begin + (1 << 20) + max(GRAM_BYTES) - 1].astype(np.uint32)
            code = part.copy()
            for n in range(2, max(GRAM_BYTES) + 1):
                code = (code[:-1] << np.uint32(8)) | part[n - 1:]
                if n in GRAM_BYTES:
                    bucket = (code + np.uint32(n)) * np.uint32(0x9E3779B1)
                    flat[at + (bucket >> np.uint32(32 - BUCKETS_LOG2))] = 1
    return found


def _batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, "text"):
        for begin in range(0, len(part), _ROWS):
            yield part.slice(begin, _ROWS)


def _normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float32, keepdims=True), 1))


def train(docs: DataFrame, per_language: int = 400, at_most: int = 2000,
          landmarks: int = 400, ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``docs`` (``doc_id, text, lang``); rows with a NULL are ignored.

    The model is fitted on a sample of fixed size: the first ``per_language``
    documents of each language by a hash of the id, ``at_most`` in all.  A
    language with fewer documents gives all it has.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch):
                bits = np.packbits(_presence(part.column("text")), axis=1)
                yield pa.record_batch([part.column("lang"), pa.array([b.tobytes() for b in bits])],
                                      ["lang", "grams"])

    usable = docs.select("doc_id", "lang", "text").dropna()
    chosen = (top_k_per_group(usable.select("doc_id", "lang"), ["lang"],
                              [F.xxhash64("doc_id"), F.col("doc_id")], per_language)
              .orderBy("rank", "lang").limit(at_most).select("doc_id").distinct())
    rows = (usable.join(F.broadcast(chosen), "doc_id").select("lang", "text")
            .mapInArrow(features, "lang string, grams binary").limit(at_most).toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKETS_LOG2, 0), np.float32))
    names = np.array(rows.column("lang").to_pylist())
    packed = np.frombuffer(b"".join(rows.column("grams").to_pylist()), np.uint8)
    packed = packed.reshape(len(names), -1)
    # The same landmarks whatever order the rows arrive in.
    order = np.lexsort((mix(packed.sum(axis=1, dtype=np.uint64)), names))
    names, packed = names[order], packed[order]
    places = np.unique(np.linspace(0, len(names) - 1, landmarks).astype(int))
    marks = _normalised(np.unpackbits(packed[places], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    # A few texts at a time: unpacked, all of them take hundreds of megabytes.
    mapped = np.concatenate([
        (_normalised(np.unpackbits(packed[i:i + _ROWS], axis=1)) @ marks.T) @ root
        for i in range(0, len(packed), _ROWS)])
    target = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    fitted = np.linalg.solve(mapped.T @ mapped + ridge * len(names) * np.eye(mapped.shape[1]),
                             mapped.T @ target)
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    ``score`` is the winning regression's value, moved from -1..1 to 0..1.
    Texts that are NULL or have no letter get ``und`` and 0, as does every
    text if the model has learned no language.  Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        names = pa.array([*languages, UNKNOWN], pa.string())
        for batch in batches:
            for part in _batches(batch):
                texts = part.column("text")
                known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
                known = known.to_numpy(zero_copy_only=False) & bool(languages)
                best, value = np.full(len(part), len(languages)), np.zeros(len(part))
                if known.any():
                    values = _normalised(_presence(texts)) @ weights
                    best = np.where(known, values.argmax(axis=1), best)
                    value = np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0.0)
                yield pa.record_batch([*part.columns, names.take(pa.array(best)),
                                       pa.array(value, pa.float64())],
                                      [*part.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the labelled documents and predict all of them.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = docs.select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
