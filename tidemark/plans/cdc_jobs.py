"""Jobs over the Bronze change log: events, current state, Silver entities and checks.

Every job takes ``(spark, data_dir)``, reads ``cdc_log`` from ``data_dir``
restricted to the topics it needs (the filter reaches the Parquet scan), and
returns a DataFrame. Nothing is collected except schema metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, history, silver
from tidemark.presets import insurance as ins
from tidemark.session import run_dir
from tidemark.sources.sinks import table_replace
from tidemark.sources.tables import read_bronze

POLICY_TOPICS = (ins.sqlserver_topic("Policy"), ins.oracle_topic("POLICY"))
CLAIM_TOPICS = (ins.sqlserver_topic("Claims"), ins.oracle_topic("CLAIM"))
HOLDER_TOPICS = (ins.sqlserver_topic("Holder"), ins.oracle_topic("HOLDER"))
CLIENT_TOPICS = (ins.sqlserver_topic("PrivateClient"), ins.oracle_topic("PRIVATE_CLIENT"))
UNIT_TOPICS = (ins.sqlserver_topic("PolicyUnit"),)


def state_of(spark: SparkSession, data_dir: str, topics, stored: bool = False) -> DataFrame:
    """Live current state of some topics, with after images.

    With ``stored`` the reduced state is written once (partitioned by topic)
    under the session's work folder and read back, so jobs that derive
    several entities parse and shuffle the log once instead of once per entity.
    """
    state = cdc.latest_state(cdc.parse_events(read_bronze(spark, data_dir, topics)))
    if stored:
        state = table_replace(state, run_dir(spark, "current_state"), partition_by=["topic"])
    return state


def cdc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.cdc_events(read_bronze(spark, data_dir))


def cdc_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.typed_fields(read_bronze(spark, data_dir))


def cdc_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.live_keys(cdc.parse_events(read_bronze(spark, data_dir)))


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each source row has had, with when it was valid and what changed."""
    events = cdc.parse_events(cdc.distinct_positions(read_bronze(spark, data_dir)), with_time=True)
    images = table_replace(history.row_images(events), run_dir(spark, "row_images"))
    steps = table_replace(history.version_steps(images), run_dir(spark, "version_steps"))
    return history.row_versions(steps)


def bronze_row_accounting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each stored change record ends up, by topic; records without an event are set aside as ``quarantine``."""
    out = out_dir or run_dir(spark, "row_accounting")
    rows = table_replace(cdc.classified_rows(read_bronze(spark, data_dir)), f"{out}/classified_rows")
    positions = table_replace(cdc.classified_positions(rows), f"{out}/classified_positions")
    table_replace(cdc.quarantined(rows, positions), f"{out}/quarantine")
    return cdc.row_accounting(positions)


def silver_policy(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current policies, replacing the stored table; an empty result leaves it as it was."""
    policies = silver.silver_policy(state_of(spark, data_dir, POLICY_TOPICS))
    return table_replace(policies, out_path or f"{run_dir(spark, 'silver')}/policy", refuse_empty=True)


def silver_claim(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current claims, replacing the stored table; an empty result leaves it as it was."""
    claims = silver.silver_claim(state_of(spark, data_dir, CLAIM_TOPICS))
    return table_replace(claims, out_path or f"{run_dir(spark, 'silver')}/claim", refuse_empty=True)


def silver_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_holder(state_of(spark, data_dir, HOLDER_TOPICS))


def silver_private_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_private_client(state_of(spark, data_dir, CLIENT_TOPICS + HOLDER_TOPICS[:1]))


def silver_policy_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_policy_unit(state_of(spark, data_dir, UNIT_TOPICS))


def live_policy_cost_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = POLICY_TOPICS + UNIT_TOPICS + (
        ins.sqlserver_topic("PolicyTerms"), ins.oracle_topic("POLICY_CONTRACT"))
    return silver.live_policy_cost(state_of(spark, data_dir, topics, stored=True))


def schema_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each topic's current columns, stored with a report of columns that other events declare differently."""
    out = out_dir or run_dir(spark, "schema_inventory")
    bronze = read_bronze(spark, data_dir)
    table_replace(cdc.schema_drift(bronze), f"{out}/schema_drift")
    return table_replace(cdc.schema_inventory(bronze), f"{out}/inventory")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.schema_drift(read_bronze(spark, data_dir))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.inventory_summary(cdc.schema_inventory(read_bronze(spark, data_dir)))


def _extension_inputs(spark: SparkSession, data_dir: str, exts):
    topics = [t for e in exts for t in (e.sqlserver_topic, e.oracle_topic)]
    bronze = read_bronze(spark, data_dir, list(topics) + list(UNIT_TOPICS))
    inventory_rows = cdc.schema_inventory(bronze.where(F.col("topic").isin(*topics))).collect()
    state = table_replace(cdc.latest_state(cdc.parse_events(bronze)), run_dir(spark, "current_state"),
                          partition_by=["topic"])
    units = silver.silver_policy_unit(state)
    return state, inventory_rows, units


def silver_extension(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    ext = ins.EXTENSION_BY_ENTITY[entity]
    state, inventory_rows, units = _extension_inputs(spark, data_dir, [ext])
    return silver.silver_extension(state, inventory_rows, ext, units)


def silver_premium_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    df = silver_extension(spark, data_dir, "premium_financial")
    return df.select(
        "source_system", "source_primary_key", "policy_record_id", "policy_unit_id", "policy_row_id",
        "canonical_policy_key",
        F.col("total_policy_insurance_premium").cast("decimal(20,4)").alias("total_policy_insurance_premium"),
        F.col("federal_policy_fee").cast("decimal(20,4)").alias("federal_policy_fee"),
        F.col("hfiaa_surcharge").cast("decimal(20,4)").alias("hfiaa_surcharge"),
        *silver.PROVENANCE,
    )


def silver_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight extension entities as one long table: entity, keys and a JSON of typed fields."""
    state, inventory_rows, units = _extension_inputs(spark, data_dir, ins.EXTENSIONS)
    parts = []
    keys = ["source_system", "source_primary_key", "policy_record_id", "policy_unit_id", "canonical_policy_key"]
    for ext in ins.EXTENSIONS:
        df = silver.silver_extension(state, inventory_rows, ext, units)
        fields = [c for c in df.columns if c not in keys and c not in silver.PROVENANCE and c != "policy_row_id"]
        parts.append(df.select(F.lit(ext.entity).alias("entity"), *keys,
                               F.to_json(F.struct(*fields)).alias("typed_fields_json"),
                               "source_offset"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def harmonized_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = [t for e in ins.EXTENSIONS for t in (e.sqlserver_topic, e.oracle_topic)]
    return silver.harmonization_report(cdc.schema_inventory(read_bronze(spark, data_dir, topics)))


def policy_contract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.marts import policy_contract_snapshot as build

    state = state_of(spark, data_dir, (ins.oracle_topic("POLICY"), ins.oracle_topic("POLICY_CONTRACT")))
    return build(state)


def cdc_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.cdc_tail(read_bronze(spark, data_dir))


def cdc_batch_scan(spark: SparkSession, data_dir: str, topics: tuple[str, ...] | None = None) -> DataFrame:
    """All records of some topics, from the earliest position to the latest, outside the stream."""
    return cdc.batch_records(read_bronze(spark, data_dir, topics))


def check_exactly_once(spark: SparkSession, data_dir: str, position: tuple[str, int, int] | None = None) -> DataFrame:
    """Repeats by topic partition; fails if ``position`` (topic, partition, offset) is not stored exactly once."""
    bronze = read_bronze(spark, data_dir)
    if position is not None:
        n = cdc.position_occurrences(bronze, *position).first()["occurrences"]
        if n != 1:
            raise ValueError(f"position {position} is stored {n} times")
    return cdc.exactly_once_report(bronze)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.offset_gaps(read_bronze(spark, data_dir))


def gold_topic_activity(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Change activity by topic, replacing the stored mart; an empty log leaves it as it was."""
    activity = cdc.topic_activity(read_bronze(spark, data_dir))
    return table_replace(activity, out_path or f"{run_dir(spark, 'gold')}/topic_activity", refuse_empty=True)


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.approx_distinct_keys(read_bronze(spark, data_dir))


# Plain SQL (DuckDB dialect, tables as views under their own names) stating
# what some of the jobs above return; the test suite compares the two.

POSITION_CHECK_SQL = """
WITH per_position AS (
    SELECT topic, "partition", "offset", count(*) AS n,
           count(*) FILTER (WHERE value_raw IS NULL) AS tombstones
    FROM cdc_log GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", sum(n) AS "rows", count(*) AS distinct_positions,
       count(*) FILTER (WHERE n > 1) AS repeated_positions, sum(n) - count(*) AS extra_rows,
       sum(tombstones) AS tombstones, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM per_position GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH positions AS (SELECT DISTINCT topic, "partition", "offset" FROM cdc_log),
steps AS (
    SELECT topic, "partition", "offset" AS b,
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a
    FROM positions
)
SELECT topic, "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing_count
FROM steps WHERE a IS NOT NULL AND b > a + 1
"""

NEWEST_EVENTS_SQL = """
WITH positions AS (
    SELECT topic, "partition", "offset", any_value(kafka_timestamp) AS kafka_timestamp,
           any_value(key_raw) AS key_raw, any_value(value_raw) AS value_raw
    FROM cdc_log GROUP BY topic, "partition", "offset"
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "offset" DESC, "partition" DESC) AS rnk,
           CAST(decode(value_raw) AS JSON) -> '$.payload' AS p
    FROM positions
)
SELECT topic, CAST(rnk AS INTEGER) AS "rank", "partition", "offset", kafka_timestamp,
       upper(hex(key_raw)) AS key_hex,
       p ->> '$.op' AS op, p ->> '$.source.connector' AS connector, p ->> '$.source.table' AS source_table,
       coalesce(json_type(p, '$.before') NOT IN ('NULL'), false) AS has_before,
       coalesce(json_type(p, '$.after') NOT IN ('NULL'), false) AS has_after
FROM ranked WHERE rnk <= 3
"""
