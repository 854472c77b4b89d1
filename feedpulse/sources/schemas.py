"""Declared schemas of the input logs, the metric store and the engagement table.

Times are UTC instants (``timestamp``). Declaring the schemas means a file with a
different column type is rejected before any job runs on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

METRIC_POINTS = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

ENGAGEMENT_COUNTERS = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

ENGAGEMENT_DAILY = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in ENGAGEMENT_COUNTERS]
)

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "metric_points": METRIC_POINTS,
    "engagement_daily": ENGAGEMENT_DAILY,
}
