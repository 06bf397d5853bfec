"""From the nested staged payload to the canonical flat event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.geo import is_position
from geomarts.functions.ids import digits_to_long
from geomarts.functions.timefmt import parse_event_time


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flat_columns(extra: dict[str, Column] | None = None) -> list[Column]:
    """Projection of a raw event row onto the canonical flat event.

    ``datetime`` is the server time when its text is a valid time; the event
    time ``event_ts`` is that, else the client ``message_ts``.  Ids sent as
    digit text become BIGINT; NaN coordinates become NULL.
    """
    datetime = parse_event_time(F.col("event.datetime"))
    cols = [
        F.col("event_type"),
        F.col("date"),
        F.coalesce(datetime, parse_event_time(F.col("event.message_ts"))).alias("event_ts"),
        datetime.alias("datetime"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.message_id").alias("message_id"),
        digits_to_long(F.col("event.user")).alias("subscriber"),
        digits_to_long(F.col("event.reaction_from")).alias("reaction_from"),
        F.col("event.subscription_channel").alias("channel"),
        _nan_to_null(F.col("lat")).alias("lat"),
        _nan_to_null(F.col("lon")).alias("lon"),
    ]
    for name, c in (extra or {}).items():
        cols.append(c.alias(name))
    return cols


def normalize_events(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One flat row per raw row; copies stay separate and no row is dropped."""
    return raw.select(*flat_columns(extra))


def row_identity(raw: DataFrame) -> DataFrame:
    """The raw row with the message body replaced by its SHA-256 digest.

    Two rows are exact copies when every field is equal; comparing the
    body's digest instead of the body keeps the deduplication shuffle narrow
    (32 bytes instead of up to tens of kilobytes per row).  No report reads
    the body itself.
    """
    fields = [f.name for f in raw.schema["event"].dataType.fields]
    payload = F.struct(
        *[
            (F.sha2(F.col("event.message"), 256) if f == "message" else F.col(f"event.{f}")).alias(f)
            for f in fields
        ]
    )
    return raw.withColumn("event", payload)


def distinct_events(raw: DataFrame) -> DataFrame:
    """Exact copies once: deduplication over every field of the raw row (the body by its digest)."""
    return row_identity(raw).dropDuplicates()


def row_digest(raw: DataFrame) -> Column:
    """16 bytes that are equal for exact copies only: the first half of a SHA-256 over every field.

    Each value is preceded by its length, so no two different rows read the same.
    """
    fields = [
        (F.col(f"{column.name}.{f.name}"), f.dataType)
        for column in raw.schema if isinstance(column.dataType, T.StructType)
        for f in column.dataType.fields
    ] + [(F.col(c.name), c.dataType) for c in raw.schema if not isinstance(c.dataType, T.StructType)]
    parts = []
    for value, kind in fields:
        # Adding zero turns -0.0 into the 0.0 that it equals.
        text = (value + F.lit(0.0) if isinstance(kind, T.DoubleType) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def with_position(raw: DataFrame) -> DataFrame:
    """Raw rows whose latitude and longitude are both present and not NaN."""
    return raw.where(is_position("lat", "lon"))


def distinct_flat_events(raw: DataFrame, located_only: bool = False,
                         extra: dict[str, Column] | None = None) -> DataFrame:
    """Flat events with exact copies once; the position filter runs before the shuffle."""
    src = with_position(raw) if located_only else raw
    return normalize_events(distinct_events(src), extra)


def distinct_flat_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the flat events with exact copies once; rows that differ elsewhere only stay apart.

    Only ``columns`` and a digest of the whole row are shuffled.
    """
    rows = normalize_events(raw, {"_digest": row_digest(raw)}).select(*columns, "_digest")
    return rows.dropDuplicates().drop("_digest")


def actor(flat: DataFrame | None = None) -> Column:
    """The user behind a row: sender of a message, reactor of a reaction, subscriber of a subscription."""
    return (
        F.when(F.col("event_type") == "message", F.col("message_from"))
        .when(F.col("event_type") == "reaction", F.col("reaction_from"))
        .when(F.col("event_type") == "subscription", F.col("subscriber"))
    )
