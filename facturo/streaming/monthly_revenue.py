"""Monthly revenue kept current while documents stream in.

Documents may arrive in any order; a late document simply adds to its own
month.  The aggregation state holds one row per calendar month (bounded by
the calendar), so no watermark is needed and nothing is dropped.  After
each micro-batch the complete result replaces the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facturo.operators.revenue import gross, net
from facturo.schemas import FISCAL_DOCS


def monthly_totals(docs: DataFrame) -> DataFrame:
    return (docs.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(gross("amount_ars").alias("gross_ars"), net("amount_ars").alias("net_ars"),
                 F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("is_refund")).alias("credit_notes")))


def start_monthly_revenue_stream(spark: SparkSession, source_dir: str, table_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Maintain ``table_dir/batch_id=<n>`` snapshots of the complete monthly result."""
    reader = spark.readStream.schema(FISCAL_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = monthly_totals(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most recent complete snapshot."""
    snapshots = spark.read.parquet(table_dir)
    latest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return (snapshots.join(latest, "batch_id")
            .select("year", "month", "gross_ars", "net_ars", "documents", "credit_notes"))
