"""The current version of every event, kept as a table that new publish days are merged into.

Events are sent again when more is known about them.  The table holds one row for
each event id: the latest one published.  It is divided by blocks of ids, which grow
with time, so merging a day reads and rewrites few blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.lake import empty_partitions, read_lake
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import EVENTS
from eventlake.session import materialize

TABLE = "events_current"
BLOCK = "id_block"
IDS_A_BLOCK = 1_000_000
COLUMNS = f"{EVENTS.lake_ddl()}, {BLOCK} bigint"


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per event id: greatest ``DATEADDED``, then greatest ``source_file``, then greatest other columns.

    The order covers every column, so the result does not depend on the order in
    which rows arrive, and merging new days is this function over the union of
    the table and the new rows.  A grouped maximum combines rows before they are
    shuffled, however often an id repeats.
    """
    first = ["DATEADDED", "source_file"]
    version = F.struct(*first, *[c for c in rows.columns if c not in first])
    return rows.groupBy(F.col("GLOBALEVENTID").alias("_id")).agg(F.max(version).alias("_row")).select("_row.*").select(*rows.columns)


def current_events(warehouse: Warehouse) -> DataFrame:
    """The stored table; empty before the first merge."""
    schema = T.StructType.fromDDL(COLUMNS)
    try:
        return warehouse.spark.read.schema(schema).parquet(f"{warehouse.root}/tables/{TABLE}")
    except AnalysisException:
        return warehouse.spark.createDataFrame([], schema)


def merge_days(warehouse: Warehouse, days: list[dt.date]) -> None:
    """Bring the table up to date with the lake's rows of the given publish days.

    The order of days does not matter, nor does merging one again.  If a day was loaded
    again without some of its events, their latest remaining rows come from the other days.
    """
    spark, stored = warehouse.spark, current_events(warehouse)
    lake = read_lake(spark, warehouse.root, EVENTS)
    new = lake.where(F.col("ingest_date").isin(*days))
    of_days = stored.where(F.col("ingest_date").isin(*days)).select("GLOBALEVENTID")
    gone = of_days.join(new.select("GLOBALEVENTID").distinct(), "GLOBALEVENTID", "left_anti").select("GLOBALEVENTID")
    gone = materialize(gone, "gone-events")
    fresh = new if gone.isEmpty() else new.unionByName(lake.join(gone, "GLOBALEVENTID", "left_semi"))
    fresh = materialize(latest_versions(fresh).withColumn(BLOCK, F.expr(f"GLOBALEVENTID div {IDS_A_BLOCK}")), "new-versions")
    blocks = {r[0] for r in fresh.select(BLOCK).union(gone.selectExpr(f"GLOBALEVENTID div {IDS_A_BLOCK}")).distinct().collect()}
    kept = stored.where(F.col(BLOCK).isin(*blocks)).join(gone, "GLOBALEVENTID", "left_anti")
    merged = materialize(latest_versions(kept.unionByName(fresh)), "merged-events")
    path = f"{warehouse.root}/tables/{TABLE}"
    merged.hint("rebalance", BLOCK).sortWithinPartitions(BLOCK, "GLOBALEVENTID").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).option("compression", "zstd").partitionBy(BLOCK).parquet(path)
    empty_partitions(spark, path, merged.schema, BLOCK, blocks - {r[0] for r in merged.select(BLOCK).distinct().collect()})
    warehouse.register(TABLE, COLUMNS, BLOCK)
