"""Catalog tables over the lake.

* ``events`` and ``mentions`` are external tables on the lake folders, with
  their day partitions registered after every load.
* The eight code lists are tables over their lake snapshots, ordered by code
  and replaced (never appended) on every load.
* ``events_summary`` is materialised as a table ordered by ``RecordDate``;
  ``mentions_summary`` is a view over ``mentions``.
* Month tables copy a feed into partitions of the event month.

Dropping a table never deletes lake files: every table here is external.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import year_month
from eventlake.operators.lookups import lookup_frame
from eventlake.operators.models import MENTIONS_SUMMARY_SQL
from eventlake.plans.lake import REJECTS_DDL, feed_path, write_snapshot
from eventlake.schemas import EVENTS, LOOKUPS, MENTIONS, FeedSpec

SOURCE_FEEDS = (EVENTS, MENTIONS)


class Warehouse:
    """A database of tables whose data lives under one lake root."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/db'")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- source tables -------------------------------------------------------------

    def register_feed(self, spec: FeedSpec) -> None:
        """External table over a feed's lake folder, partitions registered."""
        self._register(spec.name, spec.lake_ddl(), "ingest_date", feed_path(self.root, spec))

    def register(self, table: str, columns: str, partition: str) -> None:
        """External table over a partitioned folder of the lake's tables, partitions registered."""
        self._register(table, columns, partition, f"{self.root}/tables/{table}")

    def _register(self, table: str, columns: str, partition: str, path: str) -> None:
        self.create_database()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def register_rejects(self) -> None:
        """``load_rejects``: the skipped days of every run into this lake."""
        self.create_database()
        name = self.name("load_rejects")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({REJECTS_DDL}) USING parquet LOCATION '{self.root}/rejects'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def load_lookups(self, lookups: DataFrame) -> dict[str, int]:
        """Replace each list's snapshot and table; returns rows per list."""
        self.create_database()
        counts = {
            r["list_name"]: r["n"]
            for r in lookups.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        def snapshot(item):
            list_name, spec = item
            write_snapshot(lookup_frame(lookups, list_name), f"{self.root}/cameo/{list_name}", [spec.code_column])

        # Eight small independent writes: run their jobs side by side.
        with ThreadPoolExecutor(max_workers=len(LOOKUPS)) as pool:
            list(pool.map(snapshot, LOOKUPS.items()))
        for list_name, spec in LOOKUPS.items():
            path = f"{self.root}/cameo/{list_name}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(spec.table)} "
                f"(`{spec.code_column}` string, `{spec.label_column}` string) USING parquet LOCATION '{path}'"
            )
            self.spark.sql(f"REFRESH TABLE {self.name(spec.table)}")
        return {name: counts.get(name, 0) for name in LOOKUPS}

    def lookups(self) -> DataFrame:
        """All code lists as ``(list_name, code, label)``, read from their tables."""
        frames = [
            self.table(spec.table).select(
                F.lit(name).alias("list_name"),
                F.col(spec.code_column).alias("code"),
                F.col(spec.label_column).alias("label"),
            )
            for name, spec in LOOKUPS.items()
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def source_tables(self) -> list[str]:
        return [spec.name for spec in SOURCE_FEEDS] + [spec.table for spec in LOOKUPS.values()]

    def drop_source_tables(self) -> None:
        """Drop the ten source tables; their files stay in the lake."""
        for table in self.source_tables():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # -- models ---------------------------------------------------------------------

    def materialize(self, table: str, df: DataFrame, order_by: list[str], partition_by: list[str] | None = None) -> None:
        """Rebuild a model table in full, rows clustered by ``order_by``."""
        self.create_database()
        writer_df = df.repartitionByRange(*(partition_by or []), *order_by).sortWithinPartitions(
            *(partition_by or []), *order_by
        )
        writer = writer_df.write.mode("overwrite").option("compression", "zstd").option(
            "path", f"{self.root}/tables/{table}"
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database}.{table}")

    def publish_mentions_summary(self) -> None:
        """``mentions_summary`` as a view over the mentions table, not a copy."""
        body = MENTIONS_SUMMARY_SQL.format(mentions=self.name("mentions"))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('mentions_summary')} AS {body}")

    def load_month_table(self, spec: FeedSpec, rows: DataFrame, table: str) -> None:
        """Copy a feed into a table partitioned by event month, each row once.

        The copy is a single pass over the lake: rows are routed to their
        month by a partition column, never by one query per month.  The table
        holds the feed's own columns and ``event_month``.
        """
        self.create_database()
        monthly = rows.select(*spec.names, year_month(F.col(spec.event_time)).alias("event_month"))
        (
            monthly.hint("rebalance", "event_month")
            .sortWithinPartitions("event_month", *spec.order_by)
            .write.mode("overwrite")
            .option("compression", "zstd")
            .option("path", f"{self.root}/tables/{table}")
            .partitionBy("event_month")
            .saveAsTable(f"{self.database}.{table}")
        )

    def append(self, table: str, frame: DataFrame) -> None:
        """Append ``frame`` to ``table`` by column name, in the table's order and types.

        A frame with a column the table lacks is refused before anything is written.
        """
        target = self.table(table)
        unknown = [c for c in frame.columns if c not in target.columns]
        if unknown:
            raise ValueError(f"columns not in {table}: {unknown}")
        fields = {f.name: f.dataType for f in target.schema.fields}
        aligned = frame.select(
            *[
                (F.col(c) if c in frame.columns else F.lit(None)).cast(fields[c]).alias(c)
                for c in target.columns
            ]
        )
        aligned.write.insertInto(self.name(table))
