"""Distributed numbering equals a sort on the driver-free plan, across partition counts."""

from pyspark.sql import functions as F

from facturo.operators.ranking import global_rank, top_k, top_k_per_group


def test_global_rank_is_dense_and_ordered(spark):
    df = (spark.range(0, 20_000, numPartitions=16)
          .select((F.col("id") * 7919 % 1000).alias("v"), F.col("id")))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 20_001))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r["v"], r["id"]) for r in by_rank]
    assert keys == sorted(keys)


def test_global_rank_of_empty_input(spark):
    df = spark.range(0).select(F.col("id"))
    assert global_rank(df, [F.col("id")]).count() == 0


def test_top_k_and_per_group(spark):
    df = spark.range(0, 1000, numPartitions=8).select(
        (F.col("id") % 3).alias("g"), F.col("id"))
    top = [r["id"] for r in top_k(df, [F.col("id").desc()], 5).orderBy("rank").collect()]
    assert top == [999, 998, 997, 996, 995]
    per = top_k_per_group(df, ["g"], [F.col("id")], 2).collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in per) == [
        (0, 1, 0), (0, 2, 3), (1, 1, 1), (1, 2, 4), (2, 1, 2), (2, 2, 5)]


def test_every_wide_row_is_ranked_once(spark):
    wide = spark.range(0, 200_000, numPartitions=8).select(
        F.xxhash64("id").alias("v"), "id", F.repeat(F.col("id").cast("string"), 40).alias("wide"))
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            rows = global_rank(wide, [F.col("v"), F.col("id")]).select("rank", "v").collect()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 200_001))
        assert [r[1] for r in rows] == sorted(r[1] for r in rows)
