"""Shared state of jobs run against one raw-table folder.

Analytic jobs read the stored tables that a backfill produced.  Within one
Spark application the backfill of a given source folder runs once; later jobs
reuse its tables.  Each backfill writes to a new folder under the shared work
folder (``spark.checkpoint.dir``), never to a machine-local temporary folder
unless the session names none.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans.backfill import BackfillConfig, BackfillResult, load_single_feed, run_backfill
from eventlake.plans.lake import read_lake
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import GKG
from eventlake.session import ensure_utc, fresh_dir
from eventlake.sources.raw import RawTables

_lock = threading.RLock()
_backfills: dict[tuple[str, str], BackfillResult] = {}
_gkg: dict[tuple[str, str], Warehouse] = {}


def _key(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, source_dir.rstrip("/"))


def new_database_name() -> str:
    return f"eventlake_{uuid.uuid4().hex[:10]}"


def fresh_backfill(spark: SparkSession, source_dir: str, config: BackfillConfig | None = None) -> BackfillResult:
    """Run a backfill of ``source_dir`` into a new lake and database.

    A run with the default parameters becomes the one later jobs of this
    application read.
    """
    ensure_utc(spark)
    root = fresh_dir(spark, "lake")
    result = run_backfill(spark, RawTables(spark, source_dir), root, new_database_name(), config)
    if config is None:
        with _lock:
            _backfills[_key(spark, source_dir)] = result
    return result


def backfilled(spark: SparkSession, source_dir: str) -> BackfillResult:
    """The default backfill of ``source_dir`` in this application, run once."""
    ensure_utc(spark)
    key = _key(spark, source_dir)
    with _lock:
        done = _backfills.get(key)
        if done is not None and done.warehouse.exists("events_summary"):
            return done
        done = fresh_backfill(spark, source_dir)
        _backfills[key] = done
        return done


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded event lines (the ``events`` table of the default backfill)."""
    return backfilled(spark, source_dir).warehouse.table("events")


def mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfilled(spark, source_dir).warehouse.table("mentions")


def summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfilled(spark, source_dir).warehouse.table("events_summary")


def lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfilled(spark, source_dir).warehouse.lookups()


def gkg_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The lake and database of the knowledge graph, loaded once per application."""
    ensure_utc(spark)
    key = _key(spark, source_dir)
    with _lock:
        if key not in _gkg:
            warehouse = Warehouse(spark, fresh_dir(spark, "gkg"), new_database_name())
            load_single_feed(spark, RawTables(spark, source_dir), GKG, warehouse.root)
            _gkg[key] = warehouse
        return _gkg[key]


def gkg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded knowledge-graph lines."""
    return read_lake(spark, gkg_warehouse(spark, source_dir).root, GKG)
