"""Store deliveries of the event logs in catalog tables partitioned by day.

Each delivery has its own partition within every day it brings rows for, so
late rows join the day they belong to and no stored row is ever rewritten. A
delivery is known by its name. It is recorded once all of its rows are stored:
loading it again does nothing, and one that was stopped is stored anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import DAY
from feedpulse.sources import day_tables
from feedpulse.sources.logs import check_schema
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

LOGS = {"feed_actions": FEED_ACTIONS, "message_actions": MESSAGE_ACTIONS}
DELIVERY = "delivery"
DELIVERIES = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField(DELIVERY, T.StringType()),
    ]
)


def create_event_tables(spark: SparkSession, database: str) -> None:
    """Create the database, both log tables and the record of deliveries, where absent."""
    day_tables.create_database(spark, database)
    for name, schema in LOGS.items():
        stored = T.StructType([*schema.fields, T.StructField(DAY, T.DateType()), T.StructField(DELIVERY, T.StringType())])
        day_tables.create_table(spark, f"{database}.{name}", stored, (DAY, DELIVERY))
    day_tables.create_table(spark, f"{database}.deliveries", DELIVERIES, ("table_name", DELIVERY))


def loaded_deliveries(spark: SparkSession, database: str, name: str) -> DataFrame:
    """``event_date``, ``rows`` and ``delivery`` of what the log ``name`` has received."""
    return spark.table(f"{database}.deliveries").where(F.col("table_name") == name).drop("table_name")


def load_delivery(rows: DataFrame, database: str, name: str, delivery: str) -> bool:
    """Add a delivery of the log ``name``, columns and values unchanged; False if it is loaded already."""
    spark, schema = rows.sparkSession, LOGS[name]
    check_schema(rows.schema, schema, delivery)
    create_event_tables(spark, database)
    if loaded_deliveries(spark, database, name).where(F.col(DELIVERY) == delivery).head(1):
        return False
    by_day = rows.select(*schema.fieldNames(), F.to_date("time").alias(DAY), F.lit(delivery).alias(DELIVERY))
    day_tables.replace_partitions(by_day, f"{database}.{name}")
    stored = spark.table(f"{database}.{name}").where(F.col(DELIVERY) == delivery)
    counted = stored.groupBy(DAY).agg(F.count("*").alias("rows"))
    record = counted.select(DAY, "rows", F.lit(name).alias("table_name"), F.lit(delivery).alias(DELIVERY))
    day_tables.replace_partitions(record, f"{database}.deliveries")
    return True


def stored_log_days(spark: SparkSession, database: str) -> DataFrame:
    """Per log and day: its rows, distinct users (senders for messages), and first and last time."""
    logs = [
        spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), DAY, "user_id", "time") for name in LOGS
    ]
    return (
        logs[0].unionByName(logs[1])
        .groupBy("table_name", DAY)
        .agg(
            F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        )
    )
