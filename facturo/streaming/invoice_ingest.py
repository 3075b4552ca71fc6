"""Clean export rows continuously as files arrive.

Rows of one file may arrive in any order and across micro-batches, while
cleaning needs the file's header (row 2, else row 1).  A per-file state,
kept by ``applyInPandasWithState``, remembers rows 1 and 2 and holds back
data rows only until the header is known; afterwards rows pass straight
through.  A file is decided once its second row has arrived; a file with a
single row has no data rows, so waiting for it loses nothing.  The parsing itself is the batch cleaning expressions, so stream
and batch give the same rows.

Each micro-batch is written under its batch id, replacing any earlier
attempt of the same id, and the checkpoint records progress: a restart
neither drops nor repeats a row.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from facturo.operators import cleaning
from facturo.schemas import SHEET_ROWS

RESOLVED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("kind", T.StringType()),
])

STATE = T.StructType([
    T.StructField("decided", T.BooleanType()),
    T.StructField("header_row", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("row1", T.StringType()),
    T.StructField("row2", T.StringType()),
    T.StructField("pending", T.StringType()),
])

def _names(cells) -> list:
    return [None if c is None else c.strip() for c in cells]


def _is_header(names) -> bool:
    return names is not None and all(k in names for k in cleaning.HEADER_KEYS)


def _decide(row1, row2, final: bool):
    """(decided, header_row) from the first two rows seen so far."""
    if row2 is not None and _is_header(row2):
        return True, 2
    if row2 is not None and row1 is not None:
        return True, (1 if _is_header(row1) else None)
    if final and row1 is not None:
        return True, (1 if _is_header(row1) else None)
    return False, None


def _resolve(key, batches, state: GroupState):
    (source_file,) = key
    if state.exists:
        decided, header_row, accepted, r1, r2, pending = state.get
        row1 = json.loads(r1) if r1 else None
        row2 = json.loads(r2) if r2 else None
        waiting = json.loads(pending) if pending else []
    else:
        decided, header_row, accepted, row1, row2, waiting = False, None, False, None, None, []
    timed_out = state.hasTimedOut
    fresh = []
    if not timed_out:
        for pdf in batches:
            for row_no, cells in zip(pdf["row_no"], pdf["cells"]):
                cells = [None if c is None else str(c) for c in cells]
                if row_no == 1:
                    row1 = _names(cells)
                if row_no == 2:
                    row2 = _names(cells)
                fresh.append((int(row_no), cells))
    out = []
    if decided:
        if accepted:
            out = [(r, c) for r, c in fresh if r > header_row]
    else:
        waiting.extend(fresh)
        decided, header_row = _decide(row1, row2, final=timed_out)
        if decided:
            header = row2 if header_row == 2 else row1 if header_row == 1 else None
            accepted = header is not None and all(c in header for c in cleaning.REQUIRED_COLUMNS)
            if accepted:
                out = [(r, c) for r, c in waiting if r > header_row]
            waiting = []
    header = row2 if header_row == 2 else row1 if header_row == 1 else None
    rows = [(source_file, r, c, header, "row") for r, c in out]
    if decided and not accepted and (not state.exists or not state.get[0]):
        rows.append((source_file, None, None, None, "skipped"))
    state.update((decided, header_row, accepted,
                  json.dumps(row1) if row1 is not None else None,
                  json.dumps(row2) if row2 is not None else None,
                  json.dumps(waiting) if waiting else None))
    if rows:
        yield pd.DataFrame(rows, columns=[f.name for f in RESOLVED.fields])


def resolve_headers(rows: DataFrame) -> DataFrame:
    """Streaming rows with their file's header names attached, plus skip markers."""
    return (rows.groupBy("source_file")
            .applyInPandasWithState(_resolve, RESOLVED, STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def clean_stream(resolved: DataFrame) -> DataFrame:
    """The batch cleaning expressions over header-resolved rows."""
    data = cleaning.cells_by_name(resolved.filter(F.col("kind") == "row"))
    clean = cleaning.clean_invoices(data)
    return clean.select("source_file", "row_no", "date", "customer", "is_refund",
                        F.col("amount_ars").alias("signed_amount"))


def start_invoice_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                         skipped_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream over Parquet files of export rows in ``source_dir``.

    Clean rows are appended to ``sink_dir`` and skipped files to
    ``skipped_dir``, one folder per micro-batch id.
    """
    reader = spark.readStream.schema(SHEET_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    resolved = resolve_headers(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clean_stream(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
        (batch.filter(F.col("kind") == "skipped").select("source_file")
         .write.mode("overwrite").parquet(f"{skipped_dir}/batch_id={batch_id}"))
        batch.unpersist()

    writer = (resolved.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    cols = ["source_file", "row_no", "date", "customer", "is_refund", "signed_amount"]
    return spark.read.parquet(sink_dir).select(*cols)
