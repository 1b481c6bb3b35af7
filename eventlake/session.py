"""Session-level helpers: time zone, shared work folder and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups and other small sides are broadcast only when a count proves them at
# most this many rows; larger sides fall back to a shuffled join.
MAX_BROADCAST_ROWS = 2_000_000
WIDE_ROW_FIELDS = 40
# HotSpot never compiles methods with more bytes of bytecode than this.
LONGEST_COMPILED_METHOD = 8000


def ensure_utc(spark: SparkSession) -> None:
    """Feed stamps carry no zone; keep session conversions zone-free."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage.  Only when it is unset (a
    local test session) is a private folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_dir(spark)}/eventlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows survives a lost executor without repeating
    the work before it, and steps that use the frame twice compute it once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_local_dir(path: str) -> str:
    """Create ``path`` if it is a local path; remote URIs are created by writers."""
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    ``rows`` may carry a count already known (for example from the load that
    wrote the table); otherwise the side is counted.  Beyond ``max_rows`` the
    frame is returned unhinted and Spark plans a shuffled join, with adaptive
    skew handling.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def wide_row_codegen(spark: SparkSession, max_fields: int = WIDE_ROW_FIELDS):
    """Plan actions inside the block without whole-stage fusion of wide operators.

    Feed lines have up to 61 text fields, each cleaned and converted; fusing
    all of them into one generated method exceeds the JVM's 64 KB method limit,
    and Spark would spend seconds compiling before falling back.  Operators
    with more than ``max_fields`` columns use per-operator generated code
    instead; narrower operators keep whole-stage fusion, unless the fused method
    is so long that the JVM would interpret it for every row.
    """
    settings = {"spark.sql.codegen.maxFields": max_fields, "spark.sql.codegen.hugeMethodLimit": LONGEST_COMPILED_METHOD}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
