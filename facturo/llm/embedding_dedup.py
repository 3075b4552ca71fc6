"""Near-duplicate vectors by sorted projections.

Each pass draws random hyperplanes and writes down, as one 64-bit number, on
which sides of them a vector lies.  Sorted by that number, similar vectors
tend to stand close together, so each is compared with a bounded window of
neighbours.  Passes are independent; a pair found in any of them counts.
Equal vectors are compared once and weighted by their number.

A window does not hold all neighbours in a large group.  There the links are counted by
matrix products over all pairs of blocks of the group, which give counts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.components import connected_components
from facturo.session import stored

PASSES = 32
WINDOW = 48
_ROWS = 20_000
_BLOCK = 1000


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sort_keys(distinct: DataFrame, seed: int) -> DataFrame:
    """A row per vector and pass: ``turn, key`` beside the vector."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                sizes = part.column("size").to_numpy()
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    rows = _unit_rows(own.column("vector"))
                    for turn in range(PASSES):
                        planes = np.random.default_rng([seed, turn, int(size)]).normal(
                            size=(int(size), 64))
                        bits = np.packbits(rows @ planes > 0, axis=1)
                        key = bits.view(">u8").ravel().astype(np.uint64)
                        yield pa.record_batch(
                            [own.column("node"), own.column("label"), own.column("size"),
                             pa.array(np.full(len(own), turn, np.int32)),
                             pa.array((key >> np.uint64(1)).astype(np.int64)),
                             own.column("vector")],
                            ["node", "label", "size", "turn", "key", "vector"])

    return distinct.select("node", "label", "size", "vector").mapInArrow(
        project, "node long, label long, size int, turn int, key long, vector array<double>")


def _neighbours(keyed: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` within a window of the sorted order, similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                part = pa.Table.from_batches([batch.slice(begin, _ROWS)])
                old = len(kept) if kept is not None else 0
                rows = pa.concat_tables([kept, part]).combine_chunks() if old else part
                node = rows["node"].to_numpy()
                group = np.stack([rows[c].to_numpy() for c in ("turn", "size", "label")])
                edges = np.flatnonzero(np.append(True, np.diff(rows["size"].to_numpy()) != 0))
                for at, end in zip(edges, np.append(edges[1:], len(node))):
                    unit = _unit_rows(rows["vector"].slice(at, end - at).combine_chunks())
                    for gap in range(1, min(WINDOW, end - at - 1) + 1):
                        close = np.einsum("ij,ij->i", unit[:-gap], unit[gap:]) >= least
                        same = (group[:, at:end - gap] == group[:, at + gap:end]).all(axis=0)
                        i = np.flatnonzero(close & same) + at
                        i = i[i + gap >= old]  # the others were found in the turn before
                        if len(i):
                            yield pa.record_batch(
                                [pa.array(np.minimum(node[i], node[i + gap])),
                                 pa.array(np.maximum(node[i], node[i + gap]))], ["a", "b"])
                kept = rows.slice(max(len(rows) - WINDOW, 0))

    order = ["turn", "size", "label", "key", "node"]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "a long, b long"))


def _links_in_groups(members: DataFrame, least: float) -> DataFrame:
    """``node, others`` for ``node, component, n, copies, vector``: all links in each group."""
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    paired = (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "block", "node", "copies",
                      "vector"))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, node = table["block"].to_numpy(), table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        unit = _unit_rows(table["vector"].combine_chunks())
        low, high = (np.flatnonzero(block == table[c][0].as_py()) for c in ("low", "high"))
        others = np.zeros(len(node), np.int64)
        if not len(low) or not len(high):
            return pa.table({"node": node, "others": others})
        for begin in range(0, len(low), _BLOCK):
            rows = low[begin:begin + _BLOCK]
            close = (unit[rows] @ unit[high].T >= least) & (node[rows][:, None] != node[high])
            others[rows] += close @ copies[high]
            if block[low[0]] != block[high[0]]:
                others[high] += copies[rows] @ close
        return pa.table({"node": node, "others": others})

    return (paired.groupBy("component", "low", "high").applyInArrow(count, "node long, others long")
            .groupBy("node").agg(F.sum("others").alias("others")))


def similar_vectors(vectors: DataFrame, least: float = 0.98, seed: int = 11) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors are linked when their labels are equal and their cosine is at
    least ``least``; ``n_links`` counts the other vectors found that way.
    Vectors with a NULL label, and those that are NULL, empty, zero or hold
    NULL, NaN or infinity, have no links.  Vectors of different lengths are
    never linked.  ``vec_id`` must be unique for counts to be right; a row
    without one gets no component.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    # -0.0 and 0.0 are equal numbers, but hash differently.
    digest = F.sha2(F.to_json(F.struct(F.transform("vector", lambda x: x + F.lit(0.0)))), 256)
    named = stored(vectors.select("vec_id", "label", F.when(usable, digest).alias("digest")),
                   "vector-digests")
    nodes = stored(named.filter("digest is not null").groupBy("label", "digest")
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                   "distinct-vectors")
    distinct = (vectors.join(nodes.select(F.col("node").alias("vec_id")), "vec_id", "left_semi")
                .filter(usable).select(F.col("vec_id").alias("node"), "label",
                                       F.size("vector").alias("size"), "vector"))
    links = stored(_neighbours(_sort_keys(distinct, seed), least).filter("a != b").distinct(),
                   "vector-links")
    found = connected_components(links)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    reach = (both.join(nodes.select(F.col("node").alias("b"), "copies"), "b")
             .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others")))
    large = found.groupBy("component").agg(F.count("*").alias("n")).filter(F.col("n") > WINDOW)
    members = stored(found.join(large, "component").join(nodes.select("node", "copies"), "node"),
                     "large-groups")
    reach = (reach.join(members, "node", "left_anti").unionByName(_links_in_groups(
        members.join(distinct.select("node", "vector"), "node"), least)))
    about = stored(nodes.join(found, "node", "left").join(reach, "node", "left").select(
        "label", "digest", F.coalesce("component", "node").alias("component"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n")), "vector-groups")
    return (named.join(about, ["label", "digest"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"),
                                           F.lit(False))))
