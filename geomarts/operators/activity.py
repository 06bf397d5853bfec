"""Per-user activity summaries over every kind of event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.timefmt import week_start
from geomarts.operators.normalize import actor


def user_activity_summary(distinct_flat: DataFrame) -> DataFrame:
    """Per actor: rows of each kind, first and last valid event time, rows with a position.

    Expects exact copies already removed.
    """
    rows = distinct_flat.withColumn("user_id", actor()).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located_rows"),
    )


def weekly_retention(flat: DataFrame) -> DataFrame:
    """Per week of registration and number of weeks since: members still active, and how many registered.

    A sender registers with their first located message, by staging date.  One aggregation per user
    gives that date and the set of weeks with any activity, which no user can have more of than the
    calendar has; copies change neither.
    """
    located = (F.col("event_type") == "message") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = flat.select(actor().alias("user_id"), week_start("date").alias("week"), F.when(located, F.col("date")).alias("located"))
    users = rows.where("user_id is not null").groupBy("user_id").agg(
        week_start(F.min("located")).alias("cohort_week"), F.collect_set("week").alias("weeks")
    )
    active = users.select("cohort_week", F.explode("weeks").alias("week")).where("week >= cohort_week")
    counts = active.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("active_users")
    )
    # Everyone is active in the week they registered in.
    return counts.withColumn("cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week")))
