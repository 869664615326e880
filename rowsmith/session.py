"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows that a lookup side may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000

OUTPUT_ROOT_CONF = "spark.rowsmith.outputRoot"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only a local session without one gets a fresh temporary folder;
    a cluster session without it is an error, since machine-local folders are
    not shared between executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowsmith-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.rowsmith.outputRoot`` when set, else a folder beside the
    checkpoint folder of this application.
    """
    try:
        root = spark.conf.get(OUTPUT_ROOT_CONF)
    except Exception:
        root = None
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/rowsmith-output"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one write."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder of a job that goes on where its last call ended.

    It stays the same as long as the session names an output root; without one
    there is no place to come back to, and each call starts anew.
    """
    return f"{output_root(spark)}/{name}" if spark.conf.get(OUTPUT_ROOT_CONF, None) else fresh_folder(spark, name)


@contextmanager
def without_time_zone(spark: SparkSession) -> Iterator[None]:
    """Plans made and run inside format and parse timestamps as they stand, whatever the session's time zone."""
    name = "spark.sql.session.timeZone"
    zone = spark.conf.get(name)
    spark.conf.set(name, "UTC")
    try:
        yield
    finally:
        spark.conf.set(name, zone)


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``limit`` rows.

    The count is one small job over the lookup side; above the limit the
    frame is returned as is and Spark picks a shuffle join (and AQE may still
    switch to a broadcast from runtime sizes).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a bigint ``key`` that differs on every row, written once so that all later reads see the same keys."""
    return cut_lineage(df.withColumn(key, F.monotonically_increasing_id()))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    The result is a plain scan of the written rows: later plans neither
    recompute nor re-analyse what produced it, and a lost executor does not
    send Spark back to the inputs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rowsmith-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
