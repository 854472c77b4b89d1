"""The daily engagement load and its backfill.

The engagement table is a catalog table partitioned by ``event_date``. A run
replaces exactly one day, in one step: readers see the old day or the new one,
also when the run fails. A rerun gives the same table, and an empty day ends
with no rows. Other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import engagement
from feedpulse.sources import day_tables, tables
from feedpulse.sources.schemas import ENGAGEMENT_DAILY


def to_table_schema(summary: DataFrame) -> DataFrame:
    """Cast and order the summary to the engagement table's columns."""
    return summary.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENGAGEMENT_DAILY.fields])


def load_dimension_summary(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str, as_of: dt.datetime
) -> DataFrame:
    """Replace day d = date(as_of) - 1 of the table ``target`` with that day's summary; returns the whole table."""
    day_tables.create_table(spark, target, ENGAGEMENT_DAILY)
    summary = to_table_schema(engagement.dimension_summary(feed, messages, as_of))
    day_tables.replace_days(summary, target, [engagement.report_day(as_of)])
    return read_engagement(spark, target)


def read_engagement(spark: SparkSession, target: str) -> DataFrame:
    return spark.table(target).select(*ENGAGEMENT_DAILY.fieldNames())


def day_chunks(first_day: dt.date, last_day: dt.date, days_per_job: int) -> list[tuple[dt.date, dt.date]]:
    chunks = []
    start = first_day
    while start <= last_day:
        end = min(last_day, start + dt.timedelta(days=days_per_job - 1))
        chunks.append((start, end))
        start = end + dt.timedelta(days=1)
    return chunks


def engagement_backfill(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    target: str,
    first_day: dt.date,
    last_day: dt.date,
    days_per_job: int = 7,
    progress: str | None = None,
) -> DataFrame:
    """Load every day of [first_day, last_day] in jobs of ``days_per_job`` days.

    Each job computes its days in one pass and replaces exactly those days;
    days without activity end empty. A marker per finished chunk lets a stopped
    run resume where it stopped. Once the whole range is done, the next call
    loads it anew, late rows included.
    """
    day_tables.create_table(spark, target, ENGAGEMENT_DAILY)
    place = day_tables.location_of(spark, target)
    progress = progress or f"{place}/_backfill/{first_day.isoformat()}_{last_day.isoformat()}"
    finished = sum(name.startswith("finished_") for name in tables.list_names(spark, progress))
    markers = f"{progress}/run_{finished}"
    done = set(tables.list_names(spark, markers))
    for start, end in day_chunks(first_day, last_day, days_per_job):
        marker = f"{start.isoformat()}_{end.isoformat()}"
        if marker in done:
            continue
        days = engagement.user_day_activity_by_day(
            engagement.rows_of_days(feed, start, end), engagement.rows_of_days(messages, start, end)
        )
        chunk = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
        day_tables.replace_days(to_table_schema(engagement.dimension_summary_of(days)), target, chunk)
        tables.touch(spark, f"{markers}/{marker}")
    tables.touch(spark, f"{progress}/finished_{finished}")
    return read_engagement(spark, target)
