"""Near-duplicate documents by Jaccard similarity of their word n-grams.

The documents form a sparse matrix with one row per document and one column
per n-gram; two documents' overlap is an entry of that matrix times its
transpose.  The product is taken in blocks, and only where it can matter:

1. Columns are ordered from rare to frequent.  Two sets that reach the
   threshold share one of their rarest columns, so the product over that
   first block of columns finds every candidate.
2. A candidate is dropped at the join when the sizes of the two sets, or the
   parities of their n-gram counts in 256 classes, already prove too large a
   difference.
3. The full overlap is counted for the pairs that are left.

Equal sets are joined beforehand.  Within a column, every set is first held
against one central set, and only sets that are still apart afterwards against
each other: a group of thousands of near copies costs a comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.id_filter import split_by_ids
from facturo.llm.linking import linked_groups
from facturo.llm.word_hashes import SPACES, mix, shingle_sets, slices, text_buffer, words_between
from facturo.session import stored

#: Columns are counted in this many slots; the table of counts has a fixed size.
COUNT_SLOTS_LOG2 = 22
_SEGMENTS = 64
_PARITIES = [f"parity{i}" for i in range(4)]


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    raw, bounds = text_buffer(texts)
    yield from shingle_sets(*words_between(raw, bounds, SPACES), width)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_SLOTS_LOG2)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the n-grams of each slot occur, over all documents.

    Every task sums its own documents and sends the slots that occur there, with counts of
    as few bytes as they need; segments of the table are then summed in parallel.  What
    reaches the caller has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_SLOTS_LOG2, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(_sets(part.column("text"), width))
                total += np.bincount(_slot(np.concatenate(found)),
                                     minlength=len(total)).astype(np.uint32)
        for segment, part in enumerate(total.reshape(_SEGMENTS, -1)):
            used = np.flatnonzero(part).astype(np.uint16)
            if len(used):
                counts = part[used].astype(np.min_scalar_type(part.max()))
                yield pa.record_batch([pa.array([segment], pa.int32()),
                                       pa.array([used.tobytes()], pa.binary()),
                                       pa.array([counts.tobytes()], pa.binary())],
                                      ["segment", "slots", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, slots, counts in zip(batch[0].to_pylist(), batch[1], batch[2]):
                if segment not in sums:
                    sums[segment] = np.zeros((1 << COUNT_SLOTS_LOG2) // _SEGMENTS, np.uint64)
                used = np.frombuffer(slots.as_buffer(), np.uint16)
                counts = counts.as_buffer()
                sums[segment][used] += np.frombuffer(counts, f"u{counts.size // len(used)}")
        yield pa.record_batch([pa.array(list(sums), pa.int32()),
                               pa.array([s.astype(np.uint64).tobytes() for s in sums.values()],
                                        pa.binary())], ["segment", "counts"])

    rows = (docs.select("text").mapInArrow(count, "segment int, slots binary, counts binary")
            .repartition(_SEGMENTS // 4, "segment")
            .mapInArrow(add, "segment int, counts binary").collect())
    table = np.zeros((_SEGMENTS, (1 << COUNT_SLOTS_LOG2) // _SEGMENTS), np.uint64)
    for row in rows:
        table[row.segment] = np.frombuffer(row.counts, np.uint64)
    return np.minimum(table.ravel(), np.iinfo(np.uint32).max).astype(np.uint32)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, digest, parities and the rarest n-grams."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, parities, centrality, rare = [], [], [], [], []
                for found in _sets(part.column("text"), width):
                    n = len(found)
                    sizes.append(n)
                    digests.append(np.array([mix(found).sum(dtype=np.uint64), mix(~found).sum(
                        dtype=np.uint64)]).tobytes() if n else None)
                    odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    often = counts[_slot(found)]
                    centrality.append(float(np.log1p(often).mean()) if n else 0.0)
                    first = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.lexsort((found, often))[:first]
                    rare.append(found[order].view(np.int64))
                parity = np.array(parities).reshape(-1, 4)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(centrality, pa.float64()),
                     *[pa.array(parity[:, i]) for i in range(4)],
                     pa.ListArray.from_arrays(
                         pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()),
                         pa.array(np.concatenate(rare)))],
                    ["doc_id", "n_shingles", "digest", "centrality", *_PARITIES, "rare"])

    fields = ", ".join(f"{p} long" for p in _PARITIES)
    return stored(docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, centrality double, "
                  f"{fields}, rare array<long>"), "signatures")


def _may_be_similar(percent: int, a: Column, b: Column) -> Column:
    """False only where two sets are surely below the threshold."""
    small, large = F.least(a.n_shingles, b.n_shingles), F.greatest(a.n_shingles, b.n_shingles)
    differ = sum((F.bit_count(a[p].bitwiseXOR(b[p])) for p in _PARITIES), F.lit(0))
    return ((100 * small >= percent * large)
            & ((100 + percent) * differ <= (100 - percent) * (small + large)))


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full overlap reaches the threshold.

    Texts travel to the comparison, as they take less room than their sets.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "a_text"):
                alike = []
                for a, b in zip(_sets(part.column("a_text"), width),
                                _sets(part.column("b_text"), width)):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    alike.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                    "wanted")
    texts = stored(split_by_ids(docs, wanted)[0].join(wanted, "doc_id", "left_semi")
                   .select("doc_id", "text"), "texts")
    return (pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
            .select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z.  Two documents are linked when their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest doc_id reachable by links, the document's
    own if there are none.  A text with fewer words is one shingle.  NULL and
    blank texts have no shingles and no links.  Rows that share a doc_id count
    as one document; rows without a doc_id get no component.  Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = _signatures(docs, width, percent)
    named = rows.filter("digest is not null and doc_id is not null")
    nodes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    sets = (named.join(nodes, (named.digest == nodes.digest) & (named.doc_id == nodes.node))
            .drop(nodes.digest))
    index = sets.select(F.explode("rare").alias("key"), "node",
                        F.col("centrality").alias("weight"),
                        F.struct("n_shingles", *_PARITIES).alias("about"))
    found = linked_groups(index, lambda a, b: _may_be_similar(percent, a, b),
                          lambda pairs: _similar(docs, pairs, width, percent))
    known = nodes.join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
