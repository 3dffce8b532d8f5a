"""Change-data-capture operators over a Bronze log.

Bronze rows are (source_system, topic, partition, offset, kafka_timestamp,
key_raw, value_raw, ingested_at); ``value_raw`` is a UTF-8 JSON envelope
``{"schema": ..., "payload": {"op", "before", "after", "source"}}`` and NULL
marks a tombstone. Every operator here is a DataFrame -> DataFrame transform;
none collects data to the driver.

Scale notes: the current-state reduction is a grouped ``max_by`` with partial
(map-side) aggregation, so a key that holds a large share of the log is
combined inside each map task before the shuffle, instead of landing whole in
one window partition. Per-partition ordered work (offset gaps) is bucketed by
offset range so no task sees more than one bucket of a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import decode
from tidemark.presets import insurance as ins

PAYLOAD_SCHEMA = (
    "struct<payload: struct<op: string, ts_ms: bigint, before: map<string,string>, after: map<string,string>, "
    "source: struct<connector: string, table: string>>>"
)
FIELD_SCHEMA = (
    "struct<field: string, type: string, name: string, optional: boolean, "
    "parameters: map<string,string>>"
)
ENVELOPE_SCHEMA = (
    f"struct<schema: struct<fields: array<struct<field: string, fields: array<{FIELD_SCHEMA}>>>>, "
    "payload: struct<op: string, ts_ms: bigint, before: map<string,string>, after: map<string,string>, "
    "source: struct<connector: string, table: string>>>"
)
KEY_SCHEMA = "map<string,string>"
VALID_OPS = ("r", "c", "u", "d")
POSITION = ("topic", "partition", "offset")


def bronze_project(records: DataFrame, sqlserver_prefix: str = ins.SQLSERVER_SYSTEM_PREFIX,
                   ingested_at: Column | None = None) -> DataFrame:
    """Broker records to Bronze rows: tag the system, keep bytes and tombstones, stamp ingestion."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return records.select(
        F.when(F.col("topic").startswith(sqlserver_prefix), F.lit(ins.SQLSERVER))
        .otherwise(F.lit(ins.ORACLE)).alias("source_system"),
        F.col("topic").cast("string"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("kafka_timestamp").cast("timestamp"),
        F.col("key_raw").cast("binary"),
        F.col("value_raw").cast("binary"),
        stamp.cast("timestamp").alias("ingested_at"),
    )


def _message_key(key_raw: Column, key_name: Column) -> Column:
    """Key from the message key: bare JSON ``{"Id": 1}``, else wrapped ``{"payload": {...}}``."""
    parsed = F.from_json(key_raw.cast("string"), KEY_SCHEMA)
    wrapped = F.from_json(parsed.getItem("payload"), KEY_SCHEMA)
    return F.coalesce(parsed[key_name], wrapped[key_name])


def parse_events(bronze: DataFrame, key_rule=ins.key_field_col,
                 decimal_key_rule=ins.key_is_decimal_col, with_schema: bool = False,
                 with_time: bool = False) -> DataFrame:
    """Keyed change events with their images (internal form of :func:`cdc_events`).

    Drops tombstones, unparsable values and unknown operations. The key comes
    from the after image, then the before image, then the message key; rows
    with no key are dropped. Decimal-encoded keys become integer text, and
    malformed base64 raises. Columns: source_system, topic, partition, offset,
    kafka_timestamp, op, pk, after (map of raw field text), source, and with
    ``with_schema`` also ``fields``, the event's declared after-field list, and
    with ``with_time`` ``ts_ms``, when the source recorded the change.
    """
    events = bronze.where(_is_event(key_rule(F.col("source_system"), F.col("topic"))))
    return _keyed_records(events, key_rule, decimal_key_rule, with_schema).select(
        "source_system", "topic", "partition", "offset", "kafka_timestamp", F.col("p.op").alias("op"), "pk",
        F.col("p.after").alias("after"), F.col("p.source").alias("source"),
        *(["fields"] if with_schema else []), *([F.col("p.ts_ms").alias("ts_ms")] if with_time else []))


def _is_event(key_name: Column) -> Column:
    """Whether a Bronze row has a known operation and, in an image or the message key, a key.

    Spark parses the value again wherever a filter mentions it, and a filter on
    the decoded key would mention it dozens of times. So this one reads the raw
    row, and first the message key, which is short and rarely lacks the key.
    """
    p = F.from_json(F.col("value_raw").cast("string"), PAYLOAD_SCHEMA).getField("payload")
    key = F.coalesce(_message_key(F.col("key_raw"), key_name), p.getField("after")[key_name], p.getField("before")[key_name])
    return p.getField("op").isin(*VALID_OPS) & key.isNotNull()


def _keyed_records(bronze: DataFrame, key_rule=ins.key_field_col, decimal_key_rule=ins.key_is_decimal_col,
                   with_schema: bool = False) -> DataFrame:
    """Bronze rows that have a value, with its payload ``p`` and key ``pk``, each NULL if there is none."""
    env = F.from_json(F.col("value_raw").cast("string"), ENVELOPE_SCHEMA if with_schema else PAYLOAD_SCHEMA)
    extra = [_after_fields(env).alias("fields")] if with_schema else []
    parsed = bronze.where(F.col("value_raw").isNotNull()).select("*", env.getField("payload").alias("p"), *extra)
    kept = parsed.withColumn("_key_name", key_rule(F.col("source_system"), F.col("topic")))
    key_name = F.col("_key_name")
    kept = kept.withColumn("_key_raw", F.when(F.col("p.op").isin(*VALID_OPS), F.coalesce(
        F.col("p.after")[key_name], F.col("p.before")[key_name], _message_key(F.col("key_raw"), key_name)
    ))).withColumn("_key_dec", decimal_key_rule(F.col("source_system"), key_name))
    kept = decode.with_decoded_decimals(
        kept.withColumn("_key_b64", F.when(F.col("_key_dec"), F.col("_key_raw"))),
        [("_key_b64", "_key_int", None, None)],
    )
    pk = F.when(F.col("_key_dec"), F.col("_key_int")).otherwise(F.col("_key_raw"))
    return kept.withColumn("pk", pk).drop("_key_name", "_key_raw", "_key_dec", "_key_b64", "_key_int")


RAW = ("kafka_timestamp", "ingested_at", "key_raw", "value_raw")


def classified_rows(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with its key and operation if it is an event, or why it isn't one.

    Raw bytes stay only on rows that have a value but yield no event.
    """
    reason = F.when(F.col("p").isNull() | F.col("p.op").isNull(), "no change record").when(
        ~F.col("p.op").isin(*VALID_OPS), "unknown operation").when(F.col("pk").isNull(), "no key")
    valued = _keyed_records(bronze).withColumn("reason", reason).select(
        *POSITION, F.when(F.col("reason").isNull(), F.struct("pk", F.col("p.op").alias("op"))).alias("event"), "reason",
        *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in RAW])
    return valued.unionByName(bronze.where(F.col("value_raw").isNull()).select(*POSITION), allowMissingColumns=True)


def classified_positions(rows: DataFrame) -> DataFrame:
    """One line per log position: its rows, its event if any of them is one, and whether all are tombstones."""
    return rows.groupBy(*POSITION).agg(
        F.count("*").alias("rows"), F.max("event").alias("event"),
        F.bool_and(F.col("event").isNull() & F.col("reason").isNull()).alias("tombstone"))


def _is_unusable() -> Column:
    return F.col("event").isNull() & ~F.col("tombstone")


def quarantined(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """The raw bytes of every position that yields no event, and why."""
    odd = rows.where(F.col("reason").isNotNull()).dropDuplicates(list(POSITION)).select(*POSITION, "reason", *RAW)
    return odd.join(positions.where(_is_unusable()).select(*POSITION), list(POSITION), "left_semi")


def row_accounting(positions: DataFrame) -> DataFrame:
    """Per topic, where each row of the log ends up; the counts after ``rows`` add up to it.

    A key's events are counted before they are shuffled, so one that holds much
    of the log does not meet in one task.
    """
    stored = positions.groupBy("topic").agg(
        F.sum("rows").alias("rows"), (F.sum("rows") - F.count("*")).alias("repeated_rows"),
        F.count_if("tombstone").alias("tombstones"), F.count_if(_is_unusable()).alias("unusable"))
    keys = positions.where(F.col("event").isNotNull()).groupBy("topic", "event.pk").agg(
        F.count("*").alias("events"), F.max_by("event.op", F.struct("offset", "partition")).alias("newest"))
    states = keys.groupBy("topic").agg(
        F.sum(F.col("events") - 1).alias("superseded"), F.count_if(F.col("newest") == "d").alias("deleted"),
        F.count_if(F.col("newest") != "d").alias("live"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("superseded", "deleted", "live")]
    system = F.when(F.col("topic").startswith(ins.SQLSERVER_SYSTEM_PREFIX), F.lit(ins.SQLSERVER)).otherwise(F.lit(ins.ORACLE))
    return stored.join(states, "topic", "left").select(
        system.alias("source_system"), "topic", "rows", "repeated_rows", "tombstones", "unusable", *counts)


def cdc_events(bronze: DataFrame) -> DataFrame:
    """Keyed events, one per kept Bronze row (repeated positions repeat)."""
    return parse_events(bronze).select(
        "source_system", "topic", "partition", "offset", "kafka_timestamp", "op", "pk"
    )


def latest_state(events: DataFrame, keys: Sequence[str] = ("source_system", "topic", "pk"),
                 order: Sequence[str] = ("offset", "partition"), keep_deletes: bool = False) -> DataFrame:
    """Newest event per key by ``order``; only then are deleted keys removed.

    A key deleted and later re-created is live. With ``keep_deletes`` the
    delete markers stay, which incremental maintenance needs so an older event
    that arrives late cannot revive a deleted key.
    """
    rest = [c for c in events.columns if c not in keys]
    reduced = events.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")
    ).select(*keys, "_latest.*")
    return reduced if keep_deletes else reduced.where(F.col("op") != "d")


def live_keys(events: DataFrame) -> DataFrame:
    """The contract view of :func:`latest_state`."""
    # Images and source metadata are dropped first, so they are never shuffled.
    narrow = events.select("source_system", "topic", "pk", "op", "partition", "offset", "kafka_timestamp")
    return latest_state(narrow).select(
        "source_system", "topic", "pk", "op", "partition", "offset", "kafka_timestamp"
    )


def distinct_positions(bronze: DataFrame) -> DataFrame:
    """One Bronze row per (topic, partition, offset); replays carry identical bytes."""
    return bronze.dropDuplicates(list(POSITION))


def _after_fields(envelope: Column) -> Column:
    """The field list of the envelope schema's struct named 'after'."""
    return F.element_at(
        F.filter(envelope.getField("schema").getField("fields"), lambda f: f.getField("field") == "after"), 1
    ).getField("fields")


def typed_value_text(raw: Column, connect_type: Column, logical_type: Column) -> Column:
    """Text of a non-decimal field value decoded by its declared Connect type."""
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(logical_type == "io.debezium.time.Date", decode.epoch_days_to_date(raw).cast("string"))
        .when(logical_type == "io.debezium.time.Timestamp", decode.epoch_millis_utc_text(raw))
        .when(logical_type == "io.debezium.time.MicroTimestamp", decode.epoch_micros_utc_text(raw))
        .when(connect_type.isin("int8", "int16", "int32", "int64"), raw.cast("bigint").cast("string"))
        .when(connect_type.isin("float32", "float64"), raw.cast("double").cast("string"))
        .when(connect_type == "boolean", raw.cast("boolean").cast("string"))
        .otherwise(raw)
    )


def typed_fields(bronze: DataFrame) -> DataFrame:
    """One row per (position, declared after-field) with the value decoded as text.

    Each event is decoded with its own schema, so a scale change over time is
    read correctly. Repeated positions count once.
    """
    events = parse_events(distinct_positions(bronze), with_schema=True)
    exploded = events.where(F.col("after").isNotNull()).select(
        *POSITION, "after", F.explode("fields").alias("f")
    )
    fields = exploded.select(
        *POSITION,
        F.col("f.field").alias("field"),
        F.col("f.type").alias("connect_type"),
        F.col("f.name").alias("logical_type"),
        F.coalesce(F.col("f.parameters")["scale"].cast("int"), F.lit(0)).alias("_scale"),
        F.col("after")[F.col("f.field")].alias("_raw"),
    )
    is_decimal = F.col("logical_type") == "org.apache.kafka.connect.data.Decimal"
    fields = decode.with_decoded_decimals(
        fields.withColumn("_b64", F.when(is_decimal, F.col("_raw"))), [("_b64", "_dec", "_scale", None)]
    )
    value = F.when(is_decimal, F.col("_dec")).otherwise(
        typed_value_text(F.col("_raw"), F.col("connect_type"), F.col("logical_type"))
    )
    return fields.select(*POSITION, "field", "connect_type", "logical_type", value.alias("value"))


def newest_schemas(bronze: DataFrame) -> DataFrame:
    """Per topic, the after-field list of the newest event that carries a schema.

    Events without one have no position to compare, so they are passed over
    without a filter, for which Spark would parse every value once more.
    """
    env = F.from_json(F.col("value_raw").cast("string"), ENVELOPE_SCHEMA)
    position = F.when(F.col("fields").isNotNull(), F.struct("offset", "partition"))
    return (
        bronze.where(F.col("value_raw").isNotNull())
        .select("topic", "partition", "offset", _after_fields(env).alias("fields"))
        .groupBy("topic")
        .agg(F.max_by("fields", position).alias("fields"))
        .where(F.col("fields").isNotNull())
    )


def schema_inventory(bronze: DataFrame, sqlserver_prefix: str = ins.SQLSERVER_SYSTEM_PREFIX) -> DataFrame:
    """One row per (topic, after-field) of each topic's newest schema, with snake-case names."""
    from tidemark.functions.text import snake_case_col

    f = F.col("f")
    return newest_schemas(bronze).select("topic", F.explode("fields").alias("f")).select(
        F.when(F.col("topic").startswith(sqlserver_prefix), F.lit(ins.SQLSERVER))
        .otherwise(F.lit(ins.ORACLE)).alias("source_system"),
        "topic",
        f.getField("field").alias("source_column"),
        snake_case_col(f.getField("field")).alias("normalized_column"),
        f.getField("type").alias("connect_type"),
        f.getField("name").alias("logical_type"),
        f.getField("parameters")["scale"].alias("decimal_scale"),
        f.getField("parameters")["connect.decimal.precision"].alias("decimal_precision"),
        F.coalesce(f.getField("optional"), F.lit(True)).alias("nullable"),
    )


DECLARATION = ("source_column", "connect_type", "logical_type", "decimal_scale", "decimal_precision")


def _declaration(f: Column) -> Column:
    parameters = f.getField("parameters")
    values = (f.getField("field"), f.getField("type"), f.getField("name"), parameters["scale"],
              parameters["connect.decimal.precision"])
    return F.struct(*[v.alias(n) for v, n in zip(values, DECLARATION)])


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Columns and types that some events of a topic declare and others lack, and when they were in use.

    Events are counted by their whole set of declarations first, of which a
    topic has few, so only those sets are taken apart.
    """
    env = F.from_json(F.col("value_raw").cast("string"), ENVELOPE_SCHEMA)
    events = (distinct_positions(bronze.select(*POSITION, "kafka_timestamp", "value_raw"))
              .select("topic", "kafka_timestamp", env.alias("env")).where(F.col("env.schema").isNotNull())
              .select("topic", "kafka_timestamp", F.coalesce(_after_fields(F.col("env")), F.array()).alias("fields")))
    sets = (events.select("topic", "kafka_timestamp", F.array_sort(F.array_distinct(F.transform("fields", _declaration))).alias("declared"))
            .groupBy("topic", "declared").agg(F.count("*").alias("n"), F.min("kafka_timestamp").alias("first"),
                                              F.max("kafka_timestamp").alias("last")))
    totals = sets.groupBy("topic").agg(F.sum("n").alias("topic_events"))
    partial = (sets.select("topic", "n", "first", "last", F.explode("declared").alias("d")).groupBy("topic", "d")
               .agg(F.sum("n").alias("events"), F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at"))
               .join(totals, "topic").where("events < topic_events"))
    current = newest_schemas(bronze).select("topic", F.explode(F.array_distinct(F.transform("fields", _declaration))).alias("d")) \
        .withColumn("now", F.lit(True))
    return partial.join(current, ["topic", "d"], "left").select(
        F.when(F.col("topic").startswith(ins.SQLSERVER_SYSTEM_PREFIX), F.lit(ins.SQLSERVER))
        .otherwise(F.lit(ins.ORACLE)).alias("source_system"),
        "topic", "d.*", "events", "topic_events", "first_seen_at", "last_seen_at",
        F.coalesce("now", F.lit(False)).alias("is_current"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("source_system", "topic").agg(F.count("*").alias("column_count"))


def cdc_tail(bronze: DataFrame, k: int = 3) -> DataFrame:
    """Newest ``k`` distinct positions per topic, with key hex, op and image presence.

    ``dense_rank`` keeps replays of one position together; the planner applies
    the limit inside each map task before the shuffle.
    """
    w = Window.partitionBy("topic").orderBy(F.desc("offset"), F.desc("partition"))
    top = (
        bronze.select("topic", "partition", "offset", "kafka_timestamp", "key_raw", "value_raw")
        .withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= k)
        .dropDuplicates(list(POSITION))
    )
    p = F.from_json(F.col("value_raw").cast("string"), PAYLOAD_SCHEMA).getField("payload")
    tomb = F.col("value_raw").isNull()
    return top.select(
        "topic", F.col("rank").cast("int").alias("rank"), "partition", "offset", "kafka_timestamp",
        F.hex("key_raw").alias("key_hex"),
        p.getField("op").alias("op"),
        p.getField("source").getField("connector").alias("connector"),
        p.getField("source").getField("table").alias("source_table"),
        F.when(tomb, F.lit(False)).otherwise(F.coalesce(p.getField("before").isNotNull(), F.lit(False))).alias("has_before"),
        F.when(tomb, F.lit(False)).otherwise(F.coalesce(p.getField("after").isNotNull(), F.lit(False))).alias("has_after"),
    )


def batch_records(bronze: DataFrame) -> DataFrame:
    """Every stored record with its key, operation and source, for smoke checks; nothing is left out."""
    p = F.from_json(F.col("value_raw").cast("string"), PAYLOAD_SCHEMA).getField("payload")
    return bronze.select(
        "topic", "partition", "offset", "kafka_timestamp", F.hex("key_raw").alias("key_hex"), p.getField("op").alias("op"),
        p.getField("source").getField("connector").alias("connector"), p.getField("source").getField("table").alias("source_table"),
        *[F.coalesce(p.getField(i).isNotNull(), F.lit(False)).alias(f"has_{i}") for i in ("before", "after")])


def exactly_once_report(bronze: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct and repeated positions, extra rows, tombstones."""
    per_pos = bronze.groupBy(*POSITION).agg(
        F.count("*").alias("n"), F.count_if(F.col("value_raw").isNull()).alias("tomb")
    )
    return per_pos.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_positions"),
        F.count_if(F.col("n") > 1).alias("repeated_positions"),
        (F.sum("n") - F.count("*")).alias("extra_rows"),
        F.sum("tomb").alias("tombstones"),
    ).withColumn("passed", F.col("repeated_positions") == 0)


def position_occurrences(bronze: DataFrame, topic: str, partition: int, offset: int) -> DataFrame:
    """How many times one given position is stored (pruned to its topic by the scan)."""
    return bronze.where(
        (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") == offset)
    ).agg(F.count("*").alias("occurrences"))


def offset_gaps(bronze: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Missing offset ranges between the lowest and highest stored offset of each partition.

    Offsets are bucketed by range: gaps inside a bucket come from a window over
    that bucket only, and gaps across buckets from a window over per-bucket
    (min, max) summaries, so no task holds a whole hot partition.
    """
    d = bronze.select(*POSITION).distinct().withColumn(
        "bucket", F.floor(F.col("offset") / F.lit(bucket_size))
    )
    w_in = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    inner = (
        d.withColumn("prev", F.lag("offset").over(w_in))
        .where(F.col("offset") - F.col("prev") > 1)
        .select("topic", "partition", F.col("prev").alias("a"), F.col("offset").alias("b"))
    )
    summary = d.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    w_b = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (
        summary.withColumn("prev_hi", F.lag("hi").over(w_b))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("topic", "partition", F.col("prev_hi").alias("a"), F.col("lo").alias("b"))
    )
    return inner.unionByName(across).select(
        "topic", "partition",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing_count"),
    )


def topic_activity(bronze: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Events (tombstones and replays included) and latest times per (system, topic)."""
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    return bronze.groupBy("source_system", "topic").agg(
        F.count("*").alias("event_count"),
        F.max("kafka_timestamp").alias("last_event_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).withColumn("refreshed_at", stamp.cast("timestamp"))


def approx_distinct_keys(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct message keys per topic."""
    return bronze.groupBy("topic").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.hex("key_raw"), rsd).cast("double").alias("approx_distinct_keys"),
    )
