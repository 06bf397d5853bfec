"""Stream jobs over a staging folder laid out as ``date=YYYY-MM-DD/`` partitions.

Files are picked up in arrival order; ``max_files_per_trigger`` bounds a
micro-batch.  With ``available_now`` the job drains what has arrived and
stops, which suits scheduled runs; without it the query keeps running and the
returned handle is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.geo import is_position
from geomarts.operators import social, zones
from geomarts.operators.locate import attach_nearest_zone
from geomarts.operators.normalize import normalize_events, row_digest
from geomarts.runtime import Scratch, tune_session
from geomarts.schemas import RAW_EVENTS
from geomarts.sources.zones import ZoneCatalog
from geomarts.streaming import tables

LAST_TS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("last_ts", T.TimestampNTZType())])
PAIR_SCHEMA = T.StructType([T.StructField("user_left", T.LongType()), T.StructField("user_right", T.LongType())])
BUCKET_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("month", T.DateType()),
        T.StructField("week", T.DateType()),
        T.StructField("n_message", T.LongType()),
        T.StructField("n_reaction", T.LongType()),
        T.StructField("n_subscription", T.LongType()),
    ]
)
ZONE_COUNT_COLUMNS = [
    "month", "week", "zone_id", "week_message", "week_reaction", "week_subscription",
    "month_message", "month_reaction", "month_subscription",
]
# Keeps state on the executors' disks instead of their heaps, with one bounded cache for all stores of an executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def staged_stream(spark: SparkSession, staging_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The staging folder as a stream of raw events; ``date`` comes from the folder names."""
    tune_session(spark)
    reader = spark.readStream.schema(RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(staging_path)


def _run(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool, name: str,
         state_partitions: int | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Starts the query; ``state_partitions`` sets the partitions of its state store, ``settings`` more of Spark's.

    Spark fixes the number of state partitions when a query first starts and
    keeps it in the checkpoint, so session settings are changed only while
    the query starts and restored afterwards.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name).foreachBatch(sink)
    if available_now:
        w = w.trigger(availableNow=True)
    spark = df.sparkSession
    changed = dict(settings or {})
    if state_partitions:
        changed["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        q = w.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if available_now:
        q.awaitTermination()
    return q


def last_message_time_stream(spark: SparkSession, staging_path: str, table_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Keeps ``user_id, last_ts`` (each sender's latest message time) current in ``table_path``.

    The per-sender maximum lives in the state store; each batch's changed
    senders are merged into the previous version by ``max``, so a late row
    never lowers a value.
    """
    latest = social.last_message_time(normalize_events(staged_stream(spark, staging_path, max_files_per_trigger)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = tables.latest_before(spark, table_path, batch_id)
        base = (spark.read.schema(LAST_TS_SCHEMA).parquet(tables.version_path(table_path, prev))
                if prev is not None else spark.createDataFrame([], LAST_TS_SCHEMA))
        merged = base.unionByName(batch.select("user_id", "last_ts")).groupBy("user_id").agg(F.max("last_ts").alias("last_ts"))
        tables.write_version(merged, table_path, batch_id)

    return _run(latest, "update", checkpoint, merge, available_now, "last_message_time", state_partitions)


def read_last_message_time(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_latest(spark, table_path, LAST_TS_SCHEMA)


def contact_pairs_stream(spark: SparkSession, staging_path: str, table_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Appends each directed contact pair the first time it is seen; the table holds every pair once.

    Streaming ``dropDuplicates`` keeps the pairs already emitted in the state
    store, so each batch writes only new pairs, into its own version folder.
    """
    flat = normalize_events(staged_stream(spark, staging_path, max_files_per_trigger))
    msgs = flat.where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
    )
    both = msgs.select(
        F.explode(
            F.array(
                F.struct(F.col("message_from").alias("user_left"), F.col("message_to").alias("user_right")),
                F.struct(F.col("message_to").alias("user_left"), F.col("message_from").alias("user_right")),
            )
        ).alias("p")
    ).select("p.user_left", "p.user_right").dropDuplicates(["user_left", "user_right"])

    def append(batch: DataFrame, batch_id: int) -> None:
        tables.write_version(batch, table_path, batch_id)

    return _run(both, "append", checkpoint, append, available_now, "contact_pairs", state_partitions)


def read_contact_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_all_versions(spark, table_path, PAIR_SCHEMA)


def zone_event_counts_stream(spark: SparkSession, staging_path: str, table_path: str, checkpoint: str,
                             zone_catalog: ZoneCatalog, available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Keeps the weekly and monthly event counts per zone current as staged rows arrive.

    Exact copies are dropped across batches by streaming ``dropDuplicates``
    on a digest of the row, the only thing their state keeps.  Counts per
    (zone, month, week) are a stateful aggregation; each batch's changed
    buckets replace their previous values, and the week and month sums are
    recomputed over the small bucket table.  Without a watermark the copy
    state grows with the log, so it is kept on disk (RocksDB).
    """
    raw = staged_stream(spark, staging_path, max_files_per_trigger).where(is_position("lat", "lon"))
    rows = raw.select(row_digest(raw).alias("digest"), "event_type", "date", "lat", "lon")
    located = attach_nearest_zone(rows.dropDuplicates(["digest"]), zone_catalog)
    buckets = zones.bucket_counts(located)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = tables.latest_before(spark, table_path, batch_id)
        base = (spark.read.parquet(tables.version_path(table_path, prev)).select(*BUCKET_COUNT_SCHEMA.fieldNames())
                if prev is not None else spark.createDataFrame([], BUCKET_COUNT_SCHEMA))
        keys = ["zone_id", "month", "week"]
        with Scratch(spark, "zone-counts") as scratch:
            # Read several times below, while a batch's state may be read only once.
            changed = scratch.keep(batch.select(*BUCKET_COUNT_SCHEMA.fieldNames()))
            current = base.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
            counts = zones.zone_event_counts_from_buckets(current)
            tables.write_version(counts.join(current, keys), table_path, batch_id)

    return _run(buckets, "update", checkpoint, merge, available_now, "zone_event_counts", state_partitions, DISK_STATE)


def read_zone_event_counts(spark: SparkSession, table_path: str) -> DataFrame:
    versions = tables.committed_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], "month DATE, week DATE, zone_id INT, week_message BIGINT, "
                                         "week_reaction BIGINT, week_subscription BIGINT, month_message BIGINT, "
                                         "month_reaction BIGINT, month_subscription BIGINT")
    return spark.read.parquet(tables.version_path(table_path, versions[-1])).select(*ZONE_COUNT_COLUMNS)
