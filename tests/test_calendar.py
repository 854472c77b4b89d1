"""The stored calendar of active users: kept current by day, and reports from it."""

from __future__ import annotations

import pytest

from feedpulse.operators import calendar
from feedpulse.plans import runs
from feedpulse.sources.day_tables import new_name
from tests.conftest import canon_rows
from tests.test_plans import plan_of


def test_days_can_be_counted_anew_in_any_order(spark, sf01):
    table = new_name("calendar")
    for first, last in (("2026-04-20", "2026-06-01"), ("2026-03-01", "2026-04-10"), ("2026-04-05", "2026-04-25")):
        partial = runs.load_user_calendar(spark, sf01, first, last, table)
    assert canon_rows(partial.collect()) == canon_rows(runs.load_user_calendar(spark, sf01).collect())


@pytest.mark.parametrize("as_of", [runs.REPORT_AS_OF, "2026-03-31T23:59:00+00:00", "2026-04-01T00:00:00+00:00"])
def test_report_from_the_calendar_equals_the_one_from_the_logs(spark, sf01, as_of):
    table = new_name("calendar")
    runs.load_user_calendar(spark, sf01, target=table)  # holds later days too
    stored = runs.app_report(spark, sf01, as_of, calendar_table=table)
    assert canon_rows(stored.collect()) == canon_rows(runs.app_report(spark, sf01, as_of).collect())
    assert stored.count() == 1


def test_only_new_days_are_read_from_the_logs(spark, stored):
    table, as_of = new_name("calendar"), runs.as_of_instant(runs.REPORT_AS_OF)
    runs.load_user_calendar(spark, stored, target=table)
    feed, messages = runs._logs(spark, stored)
    active = calendar.calendar_until(feed, messages, as_of, spark.table(table))
    scans = [s for s in plan_of(active).split("FileScan parquet ")[1:] if "_actions[" in s[:200]]
    assert len(scans) == 2 and all(">= 2026-05-20)" in s and "<= 2026-05-20)" in s for s in scans)
