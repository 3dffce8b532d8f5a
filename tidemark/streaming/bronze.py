"""Structured Streaming jobs over the change stream: Bronze ingest, backfill,
idempotent append, incremental current state and running topic activity.

Sources. In production the change records come from the broker topics
(``format("kafka")``, capped at ``max_offsets_per_trigger`` offsets per
micro-batch, failing on data loss). A stored Bronze-shaped Parquet table or a
landing folder of such files can be replayed instead through Spark's file
source, capped at ``max_files_per_trigger`` files per micro-batch; that is
what the jobs use when given a path. :func:`capped_replay` first cuts the
files to the same number of records that a broker read would take at once.

Sinks. The Bronze table is a Parquet table partitioned by ``topic`` at a path.
Several jobs append to it (the main ingest, backfills), each under its own
checkpoint, so appends go through ``foreachBatch``: micro-batches are kept under
the job's checkpoint and enter the table ``BATCHES_PER_LOAD`` at a time, so that
frequent triggers don't leave a small file per topic each
(:class:`BatchLoads`). Current-state and activity tables are versioned (see
:mod:`tidemark.sources.sinks`): readers switch to a new version atomically once
it is complete.

None of these jobs collects data to the driver; the only driver-side values
are the per-batch topic names and offset ranges, bounded by the number of
topic partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tidemark.operators import cdc
from tidemark.presets import insurance as ins
from tidemark.sources.sinks import read_current, table_replace

BRONZE_COLUMNS = ("source_system", "topic", "partition", "offset", "kafka_timestamp",
                  "key_raw", "value_raw", "ingested_at")
BRONZE_SCHEMA = ("source_system string, topic string, partition int, offset bigint, "
                 "kafka_timestamp timestamp, key_raw binary, value_raw binary, ingested_at timestamp")
RECORD_COLUMNS = ("topic", "partition", "offset", "kafka_timestamp", "key_raw", "value_raw")
STATE_COLUMNS = ("source_system", "topic", "pk", "op", "partition", "offset", "kafka_timestamp")
STATE_SCHEMA = ("source_system string, topic string, pk string, op string, partition int, offset bigint, "
                "kafka_timestamp timestamp")

TRIGGER_AVAILABLE_NOW = "availableNow"
TRIGGER_EVERY_30S = "processingTime"
MAX_OFFSETS_PER_TRIGGER = 10_000
#: Micro-batches that enter a table together. With a trigger every 30 seconds, rows are there within ten minutes.
BATCHES_PER_LOAD = 20
#: Keeps a stream's state on the executors' disks rather than in their memory.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


# ---------------------------------------------------------------- sources

def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source watches folders; a table stored as one file is given as
    a one-alternative glob over its folder, which matches exactly that file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def broker_records(spark: SparkSession, *, path: str | None = None, kafka: dict | None = None,
                   topics: Sequence[str] | None = None, topic_pattern: str | None = None,
                   starting: str = "earliest", max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker records: topic, partition, offset, kafka_timestamp, key_raw, value_raw.

    Give ``kafka`` (options such as ``kafka.bootstrap.servers``) to read the
    broker, subscribed to ``topics`` or ``topic_pattern``; or ``path`` to
    replay Bronze-shaped Parquet files. ``starting`` is ``earliest`` or, for the
    broker only, ``latest``: files carry no position to start after.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting position must be 'earliest' or 'latest', not {starting!r}")
    if (path is None) == (kafka is None):
        raise ValueError("give exactly one of path or kafka options")
    if kafka is None and starting != "earliest":
        raise ValueError("a replay of files starts at the earliest record")
    if kafka is not None:
        reader: DataStreamReader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", topic_pattern or ".*")
        raw = (reader.option("startingOffsets", starting)
               .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
               .option("failOnDataLoss", "true")
               .load())
        return raw.select(
            "topic", "partition", "offset",
            F.col("timestamp").alias("kafka_timestamp"),
            F.col("key").alias("key_raw"), F.col("value").alias("value_raw"),
        )
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(stream_source_path(spark, path)).select(*RECORD_COLUMNS)
    if topics is not None:
        records = records.where(F.col("topic").isin(*list(topics)))
    elif topic_pattern is not None:
        records = records.where(F.col("topic").rlike(topic_pattern))
    return records


def capped_replay(log: DataFrame, folder: str, most: int = MAX_OFFSETS_PER_TRIGGER, files: int = 1) -> DataFrame:
    """A stream of the stored broker records ``log`` in micro-batches of at most ``files`` times ``most`` records.

    The file source takes whole files, so the records are first stored in
    ``folder`` as files of at most ``most`` records, of which each trigger reads ``files``.
    """
    log.select(*RECORD_COLUMNS).write.mode("errorifexists").option("maxRecordsPerFile", most).parquet(folder)
    return broker_records(log.sparkSession, path=folder, max_files_per_trigger=files)


def bronze_rows(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of stored Bronze rows (all eight columns) replayed from Parquet files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path)).select(*BRONZE_COLUMNS)


def to_bronze(records: DataFrame) -> DataFrame:
    """Bronze rows from broker records; ``ingested_at`` is the micro-batch's processing time."""
    return cdc.bronze_project(records, ingested_at=F.current_timestamp())


def _start(writer, trigger: str) -> StreamingQuery:
    if trigger == TRIGGER_AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger == TRIGGER_EVERY_30S:
        writer = writer.trigger(processingTime="30 seconds")
    else:
        raise ValueError(f"trigger must be {TRIGGER_AVAILABLE_NOW!r} or {TRIGGER_EVERY_30S!r}, not {trigger!r}")
    return writer.start()


def _finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    """For a drain-and-stop trigger, wait for the drain and surface any failure."""
    if trigger == TRIGGER_AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# ---------------------------------------------------------------- Bronze table

def ensure_bronze_table(spark: SparkSession, table: str) -> None:
    """Create the Bronze table (empty, partitioned by topic) when absent; fail if still missing."""
    if not path_exists(spark, table):
        spark.createDataFrame([], BRONZE_SCHEMA).write.mode("errorifexists").partitionBy("topic").parquet(table)
    if not path_exists(spark, table):
        raise FileNotFoundError(f"Bronze table {table} is missing after bootstrap")


def read_bronze_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(table).select(*BRONZE_COLUMNS)


def stored_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the micro-batches that are completely stored in ``folder``, in order."""
    fs, p = _fs(spark, folder)
    found = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name) for name in found if name.isdigit() and path_exists(spark, f"{folder}/{name}/_SUCCESS"))


class BatchLoads:
    """A ``foreachBatch`` function that appends micro-batches to ``table`` in larger loads, each row once.

    Every batch is first stored under ``checkpoint``. The last batch of each
    ``BATCHES_PER_LOAD`` writes all of them to partitions of their own; so does
    :meth:`finish` with those that remain when a stream has drained. Batches and
    loads that are written again, after a failure or because more batches have
    joined them, replace what they had stored. ``prepare`` is given the rows of
    a load and what other loads of the table hold, and returns the rows to store.
    """

    def __init__(self, table: str, checkpoint: str, prepare: Callable[[DataFrame, DataFrame], DataFrame] | None = None):
        self.table, self.folder, self.prepare = table, f"{checkpoint}/batches", prepare
        self.stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
        self.own: set[int] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/{batch_id}")
        # Earlier loads are complete, and Spark has committed their batches before it began this one.
        past = {b for b in self.own if b // BATCHES_PER_LOAD < batch_id // BATCHES_PER_LOAD}
        for done in past:
            fs, p = _fs(spark, f"{self.folder}/{done}")
            fs.delete(p, True)
        self.own = self.own - past | {batch_id}
        if (batch_id + 1) % BATCHES_PER_LOAD == 0:
            self.finish(spark)

    def finish(self, spark: SparkSession) -> None:
        """Write the newest load as far as its batches have come."""
        found = stored_batches(spark, self.folder)
        if not found:
            return
        load = found[-1] // BATCHES_PER_LOAD
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(*[f"{self.folder}/{b}" for b in found if b // BATCHES_PER_LOAD == load])
        name = f"{self.stream}-from-{load * BATCHES_PER_LOAD}"
        if self.prepare is not None:
            stored = spark.read.schema(f"{BRONZE_SCHEMA}, load string").parquet(self.table)
            rows = self.prepare(rows, stored.where(~F.col("load").eqNullSafe(name)))
        # One file for each topic, or several if it has many rows.
        (rows.select(*BRONZE_COLUMNS, F.lit(name).alias("load")).hint("rebalance", "topic")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "load").parquet(self.table))


def _start_append(rows: DataFrame, loads: BatchLoads, checkpoint: str, trigger: str) -> StreamingQuery:
    return _start(rows.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(loads), trigger)


def _finish_append(query: StreamingQuery, loads: BatchLoads, spark: SparkSession, trigger: str) -> StreamingQuery:
    _finish(query, trigger)
    if trigger == TRIGGER_AVAILABLE_NOW:
        loads.finish(spark)
    return query


def _append(rows: DataFrame, loads: BatchLoads, checkpoint: str, trigger: str) -> StreamingQuery:
    return _finish_append(_start_append(rows, loads, checkpoint, trigger), loads, rows.sparkSession, trigger)


def bronze_stream_ingest(records: DataFrame, table: str, checkpoint: str,
                         trigger: str = TRIGGER_AVAILABLE_NOW) -> StreamingQuery:
    """Append every broker record to the Bronze table: bytes, tombstones and replays kept.

    Nothing is parsed or filtered; each input row becomes exactly one Bronze
    row, and restarting from ``checkpoint`` neither loses nor repeats rows.
    """
    return bronze_shared_ingest([records], table, [checkpoint], trigger)[0]


def bronze_shared_ingest(shares: Sequence[DataFrame], table: str, checkpoints: Sequence[str],
                         trigger: str = TRIGGER_AVAILABLE_NOW) -> list[StreamingQuery]:
    """As :func:`bronze_stream_ingest`, with a stream and a checkpoint for each of ``shares``, all at the same time.

    A micro-batch of limited size keeps one core busy, so one stream alone
    leaves the rest of a cluster idle. If a stream fails, the others stop, too.
    """
    spark = shares[0].sparkSession
    ensure_bronze_table(spark, table)
    loads = [BatchLoads(table, checkpoint) for checkpoint in checkpoints]
    queries: list[StreamingQuery] = []
    try:
        for records, load, checkpoint in zip(shares, loads, checkpoints, strict=True):
            queries.append(_start_append(to_bronze(records), load, checkpoint, trigger))
        return [_finish_append(query, load, spark, trigger) for query, load in zip(queries, loads)]
    except BaseException:
        for query in queries:
            query.stop()
        raise


def sqlserver_topics() -> list[str]:
    """The SQL Server system's topics, the default subset for a backfill."""
    return [ins.sqlserver_topic(t) for t in ins.SQLSERVER_TABLES]


def bronze_topic_backfill(records: DataFrame, table: str, checkpoint: str,
                          topics: Iterable[str] | None = None) -> StreamingQuery:
    """Load some topics from their earliest position into the existing Bronze table.

    Runs under its own checkpoint, separate from the main ingest, and does not
    deduplicate against rows already stored: a second run adds its rows again.
    """
    spark = records.sparkSession
    if not path_exists(spark, table):
        raise FileNotFoundError(f"Bronze table {table} does not exist; run the ingest first")
    chosen = list(topics) if topics is not None else sqlserver_topics()
    kept = records.where(F.col("topic").isin(*chosen))
    return _append(to_bronze(kept), BatchLoads(table, checkpoint), checkpoint, TRIGGER_AVAILABLE_NOW)


def new_positions(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose (topic, partition, offset) is not yet in ``stored``; of repeated ones the first ingested.

    Of the stored rows only those within each topic's offset range in ``rows``
    take part in the anti-join: the topic prunes the table's folders, and the
    literal bounds reach the scan, which skips files and row groups outside them.
    """
    rest = [c for c in BRONZE_COLUMNS if c not in cdc.POSITION]
    first = rows.groupBy(*cdc.POSITION).agg(F.min_by(F.struct(*rest), "ingested_at").alias("row")).select(*cdc.POSITION, "row.*")
    spans = rows.groupBy("topic").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    if not spans:
        return first
    within = reduce(Column.__or__, [(F.col("topic") == r["topic"]) & F.col("offset").between(r["low"], r["high"]) for r in spans])
    return first.join(stored.where(within).select(*cdc.POSITION), list(cdc.POSITION), "left_anti")


def bronze_idempotent_append(records: DataFrame, table: str, checkpoint: str,
                             trigger: str = TRIGGER_AVAILABLE_NOW) -> StreamingQuery:
    """Append records so each log position is stored exactly once.

    Positions repeated within a load are dropped, positions already in the
    table are skipped, and the table is read afresh for every load, so
    replays, overlapping backfills and second runs leave it unchanged.
    """
    ensure_bronze_table(records.sparkSession, table)
    return _append(to_bronze(records), BatchLoads(table, checkpoint, new_positions), checkpoint, trigger)


# ---------------------------------------------------------------- current state

def merge_state(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Current state with delete markers after applying ``events``.

    Both sides are reduced with the same order-insensitive rule (newest
    (offset, partition) per key), so the merge is commutative and idempotent:
    batch order, replays and late older events cannot change the outcome.
    """
    batch_state = cdc.latest_state(events.select(*STATE_COLUMNS), keep_deletes=True)
    if state is None:
        return batch_state
    return cdc.latest_state(state.select(*STATE_COLUMNS).unionByName(batch_state), keep_deletes=True)


def live_state(state: DataFrame) -> DataFrame:
    """The published view of a state with delete markers: live keys only."""
    return state.where(F.col("op") != "d").select(*STATE_COLUMNS)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state on disk, unless the session names a state store itself."""
    chosen = spark.conf.get(STATE_PROVIDER, "")
    spark.conf.set(STATE_PROVIDER, chosen or DISK_STATE)
    try:
        yield
    finally:
        if not chosen:
            spark.conf.unset(STATE_PROVIDER)


def cdc_incremental_apply(records: DataFrame, state_table: str, checkpoint: str,
                          trigger: str = TRIGGER_AVAILABLE_NOW) -> StreamingQuery:
    """Keep the current state of every key up to date from the change stream.

    The newest event of each key, delete markers included, is in the stream's
    state store. A micro-batch writes only the keys that it has events of. Once
    the stream has drained, and after every ``BATCHES_PER_LOAD`` batches, these
    changes are merged into a new complete version of ``state_table``. After any
    sequence of batches the live rows equal a full rebuild of the current state
    over the same records.
    """
    changes = f"{checkpoint}/changes"
    own: list[str] = []

    def publish(spark: SparkSession) -> None:
        found = [f"{changes}/{b}" for b in stored_batches(spark, changes)]
        previous = read_current(spark, state_table) if _has_version(spark, state_table) else None
        if found or previous is None:
            changed = spark.read.schema(STATE_SCHEMA).parquet(*found) if found else spark.createDataFrame([], STATE_SCHEMA)
            table_replace(merge_state(previous, changed), state_table)
        # What an interrupted run has left is merged again each time, which changes nothing.
        while own:
            fs, p = _fs(spark, own.pop())
            fs.delete(p, True)

    def keep(batch: DataFrame, batch_id: int) -> None:
        path = f"{changes}/{batch_id}"
        batch.select(*STATE_COLUMNS).write.mode("overwrite").parquet(path)
        own.append(path)
        if (batch_id + 1) % BATCHES_PER_LOAD == 0:
            publish(batch.sparkSession)

    spark = records.sparkSession
    newest = cdc.latest_state(cdc.parse_events(to_bronze(records)).select(*STATE_COLUMNS), keep_deletes=True)
    writer = newest.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(keep)
    with state_on_disk(spark):
        query = _start(writer, trigger)
    _finish(query, trigger)
    if trigger == TRIGGER_AVAILABLE_NOW:
        publish(spark)
    return query


def _has_version(spark: SparkSession, path: str) -> bool:
    from tidemark.sources.sinks import complete_versions

    return bool(complete_versions(spark, path))


def read_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Live keys of the newest published state version."""
    return live_state(read_current(spark, state_table))


# ---------------------------------------------------------------- running activity

def stream_topic_activity(bronze_rows: DataFrame, table: str, checkpoint: str,
                          trigger: str = TRIGGER_AVAILABLE_NOW) -> StreamingQuery:
    """Running per-(system, topic) counts and latest event and ingestion times.

    A streaming aggregation without a watermark: late and out-of-order rows
    are always counted. The running totals live in the checkpointed state
    store, so a restart continues them without double counting; every
    micro-batch publishes the full (one row per topic) table as a new version.
    """
    totals = bronze_rows.groupBy("source_system", "topic").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("kafka_timestamp").alias("last_event_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table_replace(batch, table)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(publish))
    return _finish(_start(writer, trigger), trigger)
