"""Structured Streaming jobs: keep current-row tables, counts and key checks up to date.

Each job reads a table as a file stream and handles every micro-batch with
``foreachBatch``.  A batch's output is written to ``batch_id=<id>`` folders
with overwrite, so a batch replayed after a restart replaces its own output
and nothing is written twice; the checkpoint folder makes Spark resume from
the last committed batch.  Counts are kept as the counts of each batch, which
add up when the table is read, so a batch costs no more the more came before it.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.latest import latest_rows
from rowsmith.operators.relations import label_references
from rowsmith.session import cut_lineage

# Bytes of files read per micro-batch; a larger file is a batch of its own.
BYTES_PER_BATCH = 1 << 30


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream of micro-batches.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_folder(target: str, batch_id: int) -> str:
    return f"{target}/batch_id={batch_id:012d}"


def merge_latest(stream: DataFrame, key: list[str], time_col: str, target: str, checkpoint: str) -> None:
    """Merge each batch's current rows per key into ``target``.

    The batch is reduced to its greatest row per key before it is written;
    the table's current row of a key is the greatest over all batches, which
    a late, older row can never win.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_rows(batch, key, time_col).write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    run_until_caught_up(stream, handle, checkpoint)


def read_latest(spark: SparkSession, target: str, key: list[str], time_col: str, columns: list[str]) -> DataFrame:
    """The current-row table kept by :func:`merge_latest`."""
    return latest_rows(spark.read.parquet(target).select(*columns), key, time_col)


def route_by_reference(stream: DataFrame, child_col: str, parent: DataFrame, parent_col: str, target: str,
                       checkpoint: str) -> None:
    """Label each batch's rows by their parent key; valid rows to one table, the rest to quarantine."""
    parent = cut_lineage(parent.select(parent_col).distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = label_references(batch, child_col, parent, parent_col)
        labelled = labelled.withColumn("table", F.when(F.col("verdict") == "valid", "valid").otherwise("quarantine"))
        labelled.write.mode("overwrite").partitionBy("table").parquet(_batch_folder(target, batch_id))

    run_until_caught_up(stream, handle, checkpoint)


def keep_summaries(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], target: str, checkpoint: str) -> None:
    """Add ``summarise`` of each batch's rows to the table ``target``; its readers below put the batches together."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    run_until_caught_up(stream, handle, checkpoint)


def summarise_submissions(rows: DataFrame) -> DataFrame:
    """Per run, its current submission among ``rows`` and their number."""
    return rows.groupBy("run_id").agg(F.max(F.struct("attempt", "submitted_at", "status")).alias("best"),
                                      F.count(F.lit(1)).alias("submissions"))


def read_run_status(spark: SparkSession, target: str) -> DataFrame:
    """Current status per run from the summaries of all batches."""
    runs = spark.read.parquet(target).groupBy("run_id").agg(F.max("best").alias("best"), F.sum("submissions").alias("submissions"))
    return runs.select("run_id", "best.attempt", "best.status", "best.submitted_at", "submissions")


def summarise_headcount(rows: DataFrame) -> DataFrame:
    """Rows per (dept_id, emp_id)."""
    return rows.groupBy("dept_id", "emp_id").agg(F.count(F.lit(1)).alias("rows"))


def read_headcount(spark: SparkSession, target: str) -> DataFrame:
    """(dept_id, row_count, employees) from the summaries of all batches."""
    pairs = spark.read.parquet(target).groupBy("dept_id", "emp_id").agg(F.sum("rows").alias("rows"))
    return pairs.groupBy("dept_id").agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("employees"))
