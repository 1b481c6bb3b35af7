"""Each load job against its SQL restatement, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from eventlake.jobs import load
from tests.helpers import assert_same_rows, duck

CASES = [
    (load.manifest_load, load.MANIFEST_LOAD_SQL),
    (load.manifest_feed_report, load.MANIFEST_FEED_REPORT_SQL),
    (load.manifest_daily_batches, load.MANIFEST_DAILY_BATCHES_SQL),
    (load.lookup_tables_load, load.LOOKUP_TABLES_LOAD_SQL),
    (load.events_lake_load, load.EVENTS_LAKE_LOAD_SQL),
    (load.mentions_lake_load, load.MENTIONS_LAKE_LOAD_SQL),
    (load.gkg_lake_load, load.GKG_LAKE_LOAD_SQL),
    (load.load_rejects, load.LOAD_REJECTS_SQL),
    (load.events_summary, load.EVENTS_SUMMARY_RESTATED_SQL),
    (load.mentions_summary, load.MENTIONS_SUMMARY_SQL),
    (load.file_load_audit, load.FILE_LOAD_AUDIT_SQL),
    (load.events_month_table_load, load.EVENTS_MONTH_TABLE_LOAD_SQL),
    (load.mentions_month_table_load, load.MENTIONS_MONTH_TABLE_LOAD_SQL),
    (load.events_dedup_by_id, load.EVENTS_DEDUP_BY_ID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_statement(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir, sql))


def test_backfill_is_rerunnable(spark, small_dir):
    """A second run on the same input, with or without clean start, leaves equal tables."""
    from eventlake.jobs import context
    from eventlake.plans.backfill import BackfillConfig, run_backfill
    from eventlake.sources.raw import RawTables

    first = context.fresh_backfill(spark, small_dir)
    wh = first.warehouse
    before = {t: wh.table(t).count() for t in wh.source_tables() + ["events_summary", "mentions_summary"]}
    for clean in (False, True):
        run_backfill(spark, RawTables(spark, small_dir), wh.root, wh.database, BackfillConfig(clean_start=clean))
        after = {t: wh.table(t).count() for t in before}
        assert after == before
    assert_same_rows(wh.table("events_summary"), duck(small_dir, load.EVENTS_SUMMARY_RESTATED_SQL))
