"""Raw feed snapshots stored as Parquet tables.

A staging area keeps what the load jobs receive, untouched: the master file
list, the 15-minute update lists, one row per archive line (every field as the
text written in the archive, plus ``source_file``) and the code lists.  Each is
a Parquet table named ``<name>.parquet`` under one root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.feeds import archive_date

RECORD_TABLES = {"events": "export_records", "mentions": "mention_records", "gkg": "gkg_records"}


class RawTables:
    """Reader for a folder of raw feed tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def masterlist(self) -> DataFrame:
        return self.table("masterlist")

    def update_lists(self) -> DataFrame:
        return self.table("update_lists")

    def records(self, feed: str, archives: DataFrame | None = None) -> DataFrame:
        """All lines of a feed; loads pick those of the listed ``archives`` themselves."""
        return self.table(RECORD_TABLES[feed])

    def code_lists(self) -> DataFrame:
        return self.table("code_lists")


class LinesByDay:
    """Raw lines stored by the publish day of their archive, so that a reader of a few archives opens few files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, feed: str, records: DataFrame) -> None:
        days = records.withColumn("day", archive_date("source_file"))
        days.hint("rebalance", "day").sortWithinPartitions("day", "source_file").write.mode("append").partitionBy("day").parquet(f"{self.root}/{feed}")

    def records(self, feed: str, archives: DataFrame) -> DataFrame:
        """All lines of the days on which the listed ``archives`` (``FileUrl``) were published."""
        days = [r[0] for r in archives.select(archive_date("FileUrl")).distinct().collect()]
        return self.spark.read.parquet(f"{self.root}/{feed}").where(F.col("day").isin(*days)).drop("day")
