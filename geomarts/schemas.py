"""Declared schemas of the inputs and of the canonical flat event."""

from pyspark.sql import types as T

EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("message_ts", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("reaction_from", T.StringType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
    ]
)

# The staged event log: one nested payload for every kind of event.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event", EVENT_PAYLOAD),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# The city table as delivered: every column is text, coordinates use a decimal comma.
RAW_ZONES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

# Columns of the flat event produced by ``operators.normalize.normalize_events``.
FLAT_EVENT_COLUMNS = [
    "event_type",
    "date",
    "event_ts",
    "datetime",
    "message_from",
    "message_to",
    "message_id",
    "subscriber",
    "reaction_from",
    "channel",
    "lat",
    "lon",
]

EVENT_TYPES = ("message", "reaction", "subscription")
