"""Report jobs against their SQL restatements, run by DuckDB over the same raw tables."""

from __future__ import annotations

import re

import pytest

from eventlake.jobs import reports
from tests.helpers import assert_same_rows, duck

NAMES = sorted(n[:-4].lower() for n in dir(reports) if re.fullmatch(r"[A-Z0-9_]+_SQL", n) and n[:-4].lower() in dir(reports))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_statement(spark, small_dir, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(job(spark, small_dir), duck(small_dir, sql))
