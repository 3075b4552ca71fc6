"""A filter of fixed size that keeps texts from being shuffled for nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One bit for each slot: 8 MB, whatever the number of ids.
SLOTS = 1 << 26


def split_by_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame,
                                                                                   DataFrame]:
    """``docs`` in two parts: rows whose id may be in ``ids``, and rows surely not listed.

    All listed rows are in the first part, beside a few others, so an exact
    join has to follow there; it then moves only the texts it needs.  Each id
    sets one bit by its hash, and the bits are joined to ``docs`` in place.
    """
    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(SLOTS))

    bits = (ids.filter(F.col(column).isNotNull()).select(slot(F.col(column)).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))
    own = slot(F.col(column))
    place = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("int")
    listed = F.col("_named") & F.coalesce(
        byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0, F.lit(False))
    # The row travels as one value, so that no column name of docs can clash.
    marked = (docs.select(F.struct(*docs.columns).alias("_row"),
                          F.bitmap_bucket_number(own).alias("_bucket"), own.alias("_slot"),
                          F.col(column).isNotNull().alias("_named"))
              .join(F.broadcast(bits), "_bucket", "left"))
    return (marked.filter(listed).select("_row.*"), marked.filter(~listed).select("_row.*"))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``."""
    maybe, rest = split_by_ids(docs, ids)
    return rest.unionByName(maybe.join(ids, "doc_id", "left_anti").select(*docs.columns))
