"""Current events: publish days merged in any order, again, and after a reload that lost events."""

from __future__ import annotations

import datetime as dt
import random

from eventlake.plans.current import current_events, merge_days
from eventlake.plans.lake import load_feed
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import EVENTS
from tests.test_loads import archives, event, frame

URLS = [f"http://feed.example.org/202303{10 + i}120000.export.CSV.zip" for i in range(4)]
DAYS = [dt.date(2023, 3, 10 + i) for i in range(4)]


def test_days_in_any_order_give_the_same_table(spark, tmp_path):
    chance, found = random.Random(9), []
    rows = [event(chance.choice([5, 6, 7, 10**6 + 1, 3 * 10**6]), url, NumMentions=str(n), DATEADDED=url.rsplit("/", 1)[1][:14]) for url in URLS for n in range(3)]
    latest = {}
    for row in rows:
        key = int(row[0])
        latest[key] = max(latest.get(key, ("", "")), (row[EVENTS.names.index("DATEADDED")], row[-1]))
    for number, order in enumerate(([[0], [1], [2], [3]], [[3], [1], [1, 0], [2], [3]])):
        warehouse = Warehouse(spark, str(tmp_path / f"lake{number}"), f"current_{number}")
        load_feed(spark, frame(spark, rows), archives(spark, URLS), EVENTS, warehouse.root)
        for days in order:
            merge_days(warehouse, [DAYS[i] for i in days])
        found.append(sorted(map(str, current_events(warehouse).collect())))
        assert {r["GLOBALEVENTID"]: r["source_file"] for r in warehouse.table("events_current").collect()} == {k: v[1] for k, v in latest.items()}
    assert found[0] == found[1]

    # The last day again, without its events: earlier versions are current once more.
    load_feed(spark, frame(spark, [event(99, URLS[3])]), archives(spark, URLS[3:]), EVENTS, warehouse.root)
    merge_days(warehouse, DAYS[3:])
    left = {int(r[0]): r[-1] for r in rows if r[-1] != URLS[3]} | {99: URLS[3]}
    assert {r["GLOBALEVENTID"]: r["source_file"] for r in current_events(warehouse).collect()} == left
