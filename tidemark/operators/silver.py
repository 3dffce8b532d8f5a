"""Current-state (Silver) entities of both source systems.

Each builder takes ``state``: the output of :func:`tidemark.operators.cdc.latest_state`
over the relevant topics (one live row per key, with its after image as a map
of raw field text) and returns one entity table. Extensions are typed from
the schema inventory, bridged to their policy on the SQL Server side, their
column types harmonized across systems, and unioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import decode
from tidemark.functions.text import snake_case
from tidemark.presets import insurance as ins

DECIMAL = "org.apache.kafka.connect.data.Decimal"
DATE = "io.debezium.time.Date"
TIMESTAMP = "io.debezium.time.Timestamp"
MICRO_TIMESTAMP = "io.debezium.time.MicroTimestamp"

PROVENANCE = (
    "source_topic", "source_partition", "source_offset", "source_kafka_timestamp",
    "last_cdc_operation", "source_record_json",
)


def provenance() -> list[Column]:
    return [
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("kafka_timestamp").alias("source_kafka_timestamp"),
        F.col("op").alias("last_cdc_operation"),
        F.to_json("after").alias("source_record_json"),
    ]


def canonical_key(system: Column | str, record_id: Column | str) -> Column:
    """'SYSTEM:id', NULL when the id is NULL, so equal ids of two systems stay apart."""
    s = F.col(system) if isinstance(system, str) else system
    r = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.concat(s, F.lit(":"), r)


def on_topics(state: DataFrame, *topics: str) -> DataFrame:
    return state.where(F.col("topic").isin(*topics))


def _after(name: str) -> Column:
    return F.col("after")[name]


def _is_sqlserver() -> Column:
    return F.col("source_system") == ins.SQLSERVER


def with_after_decimals(df: DataFrame, specs: Mapping[str, tuple]) -> DataFrame:
    """Add decoded columns: ``name -> (after field or column, scale or None, cast or None)``.

    A spec's source may be an after-image field name or a Column (for
    example one that is NULL on the other system's rows).
    """
    raw = {f"_raw_{n}": (_after(src) if isinstance(src, str) else src) for n, (src, _, _) in specs.items()}
    df = df.withColumns(raw)
    df = decode.with_decoded_decimals(
        df, [(f"_raw_{n}", n, scale, cast) for n, (_, scale, cast) in specs.items()]
    )
    return df.drop(*raw)


def silver_policy(state: DataFrame) -> DataFrame:
    s = on_topics(state, ins.sqlserver_topic("Policy"), ins.oracle_topic("POLICY"))
    return s.select(
        canonical_key("source_system", "pk").alias("canonical_policy_key"),
        "source_system",
        F.col("pk").alias("policy_record_id"),
        F.when(_is_sqlserver(), _after("HolderId")).alias("holder_id"),
        F.when(~_is_sqlserver(), _after("HOLDER_CONTEXT")).alias("holder_context"),
        *provenance(),
    )


def silver_claim(state: DataFrame) -> DataFrame:
    s = on_topics(state, ins.sqlserver_topic("Claims"), ins.oracle_topic("CLAIM"))
    s = with_after_decimals(s, {"_oracle_policy": (F.when(~_is_sqlserver(), _after("POLICY_RECORD_ID")), None, None)})
    policy_id = F.when(_is_sqlserver(), _after("PolicyId")).otherwise(F.col("_oracle_policy"))
    loss = F.when(_is_sqlserver(), decode.epoch_days_to_date(_after("DateOfLoss"))) \
        .otherwise(decode.epoch_millis_to_date(_after("DATE_OF_LOSS")))
    return s.select(
        canonical_key("source_system", "pk").alias("canonical_claim_key"),
        canonical_key(F.col("source_system"), policy_id).alias("canonical_policy_key"),
        "source_system",
        F.col("pk").alias("claim_id"),
        policy_id.alias("policy_record_id"),
        loss.alias("date_of_loss"),
        *provenance(),
    )


def silver_holder(state: DataFrame) -> DataFrame:
    s = on_topics(state, ins.sqlserver_topic("Holder"), ins.oracle_topic("HOLDER"))
    ctx = F.when(_is_sqlserver(), _after("HolderContext")).otherwise(_after("HOLDER_CONTEXT"))
    return s.select(
        canonical_key(F.col("source_system"), ctx).alias("canonical_holder_key"),
        "source_system",
        F.col("pk").alias("source_primary_key"),
        F.when(_is_sqlserver(), _after("HolderId").cast("bigint")).alias("holder_id"),
        ctx.alias("holder_context"),
        F.when(_is_sqlserver(), _after("HolderType")).otherwise(_after("HOLDER_TYPE")).alias("holder_type"),
        *provenance(),
    )


def alias_fallback(prefixes: Sequence[str], name: str) -> Column:
    """First present, non-null value among prefixed aliases ('AP_EMAIL', then 'AB_EMAIL')."""
    return F.coalesce(*[_after(p + name) for p in prefixes])


def silver_private_client(state: DataFrame, alias_prefixes: Sequence[str] = ("AP_", "AB_")) -> DataFrame:
    """Private clients of both systems under canonical names; Oracle's renamed columns fall back."""
    pc = on_topics(state, ins.sqlserver_topic("PrivateClient"), ins.oracle_topic("PRIVATE_CLIENT"))
    pc = with_after_decimals(pc, {"_oracle_birth_year": (F.when(~_is_sqlserver(), _after("BIRTH_YEAR")), None, "int")})
    holders = silver_holder(state).where(_is_sqlserver()).select(
        F.col("holder_id").alias("_holder_id"), F.col("holder_context").alias("_holder_context")
    )
    ss = _is_sqlserver()

    def oracle(name: str) -> Column:
        return alias_fallback(alias_prefixes, name)

    typed = pc.select(
        "source_system", "pk",
        F.when(ss, _after("HolderId").cast("bigint")).alias("holder_id"),
        F.when(~ss, _after("HOLDER_CONTEXT")).alias("_oracle_context"),
        F.when(ss, _after("FullName")).alias("full_name"),
        F.when(~ss, oracle("PRENOM")).alias("first_name"),
        F.when(~ss, oracle("NOM")).alias("last_name"),
        F.when(ss, _after("Address")).otherwise(oracle("ADDRESS")).alias("address"),
        F.when(ss, _after("Email")).otherwise(oracle("EMAIL")).alias("email"),
        F.when(ss, _after("Sex")).otherwise(_after("SEX")).alias("sex"),
        F.when(ss, _after("BirthYear").cast("int"))
        .otherwise(F.col("_oracle_birth_year")).alias("birth_year"),
        F.when(ss, _after("State")).alias("state"),
        F.when(~ss, _after("STATE_CODE")).alias("state_code"),
        F.when(ss, _after("PhoneNumber")).alias("phone_number"),
        F.when(ss, decode.epoch_millis_to_timestamp(_after("CreatedAt"))).alias("created_at"),
    )
    # Oracle rows carry their context themselves; in the join their NULL ids would all meet in one task.
    own = typed.where(~ss).withColumns({"_holder_id": F.lit(None).cast("bigint"), "_holder_context": F.lit(None).cast("string")})
    joined = typed.where(ss).join(holders, F.col("holder_id") == F.col("_holder_id"), "left").unionByName(own)
    ctx = F.when(F.col("source_system") == ins.SQLSERVER, F.col("_holder_context")).otherwise(F.col("_oracle_context"))
    return joined.select(
        canonical_key(F.col("source_system"), ctx).alias("canonical_holder_key"),
        "source_system",
        F.col("pk").alias("source_primary_key"),
        "holder_id",
        ctx.alias("holder_context"),
        "full_name", "first_name", "last_name", "address", "email", "sex", "birth_year",
        "state", "state_code", "phone_number", "created_at",
    )


def silver_policy_unit(state: DataFrame) -> DataFrame:
    s = on_topics(state, ins.sqlserver_topic("PolicyUnit"))
    return s.select(
        _after("PolicyUnitId").cast("bigint").alias("policy_unit_id"),
        _after("PolicyId").cast("bigint").alias("policy_id"),
        *[_after(fk).cast("bigint").alias(snake_case(fk)) for fk in ins.UNIT_FOREIGN_KEYS],
        F.concat(F.lit(ins.SQLSERVER + ":"), _after("PolicyId").cast("bigint").cast("string")).alias("canonical_policy_key"),
    )


# ---- typing from the schema inventory ------------------------------------------------------


def spark_type(connect_type: str, logical_type: str | None, scale: str | None, precision: str | None) -> str:
    """Output type of a Connect field."""
    if logical_type == DECIMAL:
        s = int(scale or 0)
        p = int(precision) if precision else 38
        return f"decimal({min(max(p, s), 38)},{s})"
    if logical_type == DATE:
        return "date"
    if logical_type in (TIMESTAMP, MICRO_TIMESTAMP):
        return "timestamp"
    if connect_type in ("int8", "int16", "int32", "int64"):
        return "bigint"
    if connect_type in ("float32", "float64"):
        return "double"
    if connect_type == "boolean":
        return "boolean"
    return "string"


def typed_column(raw: Column, connect_type: str, logical_type: str | None, scale: str | None,
                 precision: str | None) -> Column:
    """A raw after-image value decoded to :func:`spark_type`."""
    t = spark_type(connect_type, logical_type, scale, precision)
    if logical_type == DECIMAL:
        return decode.decimal_text(raw, int(scale or 0)).cast(t)
    if logical_type == DATE:
        return decode.epoch_days_to_date(raw)
    if logical_type == TIMESTAMP:
        return decode.epoch_millis_to_timestamp(raw)
    if logical_type == MICRO_TIMESTAMP:
        return decode.epoch_micros_to_timestamp(raw)
    return raw.cast(t)


def _decimal_parts(t: str) -> tuple[int, int]:
    p, s = t[len("decimal("):-1].split(",")
    return int(p), int(s)


def harmonized_type(a: str, b: str, widen_integers: bool = False) -> str | None:
    """Common type of a column present in both systems, or None for a conflict.

    Equal types stay; boolean with bigint is boolean; date with timestamp is
    timestamp; two decimals take the larger integer digits plus the larger
    scale. With ``widen_integers`` a bigint meeting a decimal counts as
    decimal(19,0), which keeps every value exactly.
    """
    if a == b:
        return a
    pair = {a, b}
    if pair == {"boolean", "bigint"}:
        return "boolean"
    if pair == {"date", "timestamp"}:
        return "timestamp"
    if widen_integers and "bigint" in pair and any(t.startswith("decimal(") for t in pair):
        a = "decimal(19,0)" if a == "bigint" else a
        b = "decimal(19,0)" if b == "bigint" else b
    if a.startswith("decimal(") and b.startswith("decimal("):
        (p1, s1), (p2, s2) = _decimal_parts(a), _decimal_parts(b)
        s = max(s1, s2)
        return f"decimal({min(max(p1 - s1, p2 - s2) + s, 38)},{s})"
    return None


def cast_to(c: Column, source: str, target: str) -> Column:
    if source == target:
        return c
    if target == "boolean" and source == "bigint":
        return c != 0
    return c.cast(target)


def inventory_types(inventory_rows: Iterable, topic: str) -> list[tuple[str, str, str | None, str | None, str | None]]:
    """(source_column, connect_type, logical_type, scale, precision) of one topic's inventory."""
    return [
        (r["source_column"], r["connect_type"], r["logical_type"], r["decimal_scale"], r["decimal_precision"])
        for r in inventory_rows
        if r["topic"] == topic
    ]


def typed_business_columns(fields, exclude: Iterable[str], renames: Mapping[str, str],
                           prefix: str) -> tuple[dict[str, tuple[Column, str]], dict[str, tuple]]:
    """Canonical name -> (typed column, type) for an entity's business fields.

    Decimal fields are returned as decode specs for :func:`with_after_decimals`
    (staged, so each value is decoded once); their typed column reads the
    staged result ``<prefix><name>``.
    """
    out: dict[str, tuple[Column, str]] = {}
    decimals: dict[str, tuple] = {}
    skip = set(exclude)
    for name, ctype, ltype, scale, precision in fields:
        if name in skip:
            continue
        canon = renames.get(snake_case(name), snake_case(name))
        if canon in out:
            raise ValueError(f"two source columns map to {canon}")
        t = spark_type(ctype, ltype, scale, precision)
        if ltype == DECIMAL:
            decimals[prefix + canon] = (name, int(scale or 0), t)
            out[canon] = (F.col(prefix + canon), t)
        else:
            out[canon] = (typed_column(_after(name), ctype, ltype, scale, precision), t)
    return out, decimals


def silver_extension(state: DataFrame, inventory_rows: Sequence, ext: ins.Extension,
                     units: DataFrame, widen_integers: bool = True) -> DataFrame:
    """One policy extension of both systems, bridged, harmonized and unioned.

    SQL Server rows reach their policy through the PolicyUnit bridge (left
    join: a row referenced by two units appears twice, an unreferenced one
    keeps NULL policy keys). Oracle rows are keyed by the policy id itself.
    """
    ss_fields = inventory_types(inventory_rows, ext.sqlserver_topic)
    or_fields = inventory_types(inventory_rows, ext.oracle_topic)
    if not ss_fields and not or_fields:
        raise ValueError(f"no schema inventory for {ext.entity}")
    ss_cols, ss_decimals = typed_business_columns(ss_fields, [ext.unit_fk, "policy_row_id"], ext.renames, "_d_")
    or_cols, or_decimals = typed_business_columns(or_fields, ["POLICY_RECORD_ID"], ext.renames, "_d_")

    targets: dict[str, str] = {}
    for name in ss_cols.keys() & or_cols.keys():
        t = harmonized_type(ss_cols[name][1], or_cols[name][1], widen_integers)
        if t is None:
            raise TypeError(f"{ext.entity}.{name}: {ss_cols[name][1]} and {or_cols[name][1]} do not harmonize")
        targets[name] = t

    def business(cols):
        return [cast_to(c, t, targets.get(n, t)).alias(n) for n, (c, t) in sorted(cols.items())]

    fk = snake_case(ext.unit_fk)
    bridge = units.select(
        F.col(fk).alias("_fk"), "policy_unit_id", F.col("policy_id").cast("string").alias("_policy_id")
    )
    ss_rows = with_after_decimals(on_topics(state, ext.sqlserver_topic), ss_decimals)
    ss = ss_rows.join(bridge, ss_rows["pk"].cast("bigint") == bridge["_fk"], "left").select(
        "source_system",
        F.col("pk").alias("source_primary_key"),
        F.col("_policy_id").alias("policy_record_id"),
        F.col("policy_unit_id").cast("bigint"),
        _after("policy_row_id").cast("bigint").alias("policy_row_id"),
        *business(ss_cols),
        *provenance(),
    )
    orc = with_after_decimals(on_topics(state, ext.oracle_topic), or_decimals).select(
        "source_system",
        F.col("pk").alias("source_primary_key"),
        F.col("pk").alias("policy_record_id"),
        F.lit(None).cast("bigint").alias("policy_unit_id"),
        F.lit(None).cast("bigint").alias("policy_row_id"),
        *business(or_cols),
        *provenance(),
    )
    unioned = ss.unionByName(orc, allowMissingColumns=True)
    head = ["source_system", "source_primary_key", "policy_record_id", "policy_unit_id", "policy_row_id"]
    rest = [c for c in unioned.columns if c not in head and c not in PROVENANCE]
    return unioned.select(
        *head,
        canonical_key(F.col("source_system"), F.col("policy_record_id")).alias("canonical_policy_key"),
        *rest,
        *PROVENANCE,
    )


def harmonization_report(inventory: DataFrame, extensions: Sequence[ins.Extension] = ins.EXTENSIONS) -> DataFrame:
    """Per extension and shared column: both systems' types and the harmonized type or a conflict.

    Runs on the small inventory table; the type rules are the strict ones of
    :func:`harmonized_type` (an integer meeting a decimal is reported as a conflict).
    """
    spark = inventory.sparkSession
    rows = inventory.select("topic", "source_column", "normalized_column", "connect_type", "logical_type",
                            "decimal_scale", "decimal_precision").collect()
    out = []
    for ext in extensions:
        ss = {r["normalized_column"]: spark_type(r["connect_type"], r["logical_type"], r["decimal_scale"], r["decimal_precision"])
              for r in rows if r["topic"] == ext.sqlserver_topic}
        orc = {r["normalized_column"]: spark_type(r["connect_type"], r["logical_type"], r["decimal_scale"], r["decimal_precision"])
               for r in rows if r["topic"] == ext.oracle_topic}
        for name in sorted(ss.keys() & orc.keys()):
            h = harmonized_type(ss[name], orc[name])
            out.append((ext.sqlserver_table, name, ss[name], orc[name], h, h is None))
    schema = "entity string, column_name string, sqlserver_type string, oracle_type string, harmonized_type string, conflict boolean"
    return spark.createDataFrame(out, schema)


def policy_costs(state: DataFrame) -> DataFrame:
    """``cost`` of each policy's current terms, and ``n_costs``, how many amounts it is made of.

    SQL Server costs come from PolicyTerms rows reached through live units
    (a terms row reached by two units counts twice); Oracle costs from the
    POLICY_CONTRACT row of the same policy id.
    """
    units = silver_policy_unit(state).select("canonical_policy_key", "policy_terms_id")
    ss_terms = with_after_decimals(
        on_topics(state, ins.sqlserver_topic("PolicyTerms")), {"cost": ("PolicyCost", 4, "decimal(20,4)")}
    ).select(F.col("pk").cast("bigint").alias("policy_terms_id"), "cost")
    or_terms = with_after_decimals(
        on_topics(state, ins.oracle_topic("POLICY_CONTRACT")), {"cost": ("POLICY_COST", 4, "decimal(20,4)")}
    ).select(canonical_key(F.lit(ins.ORACLE), F.col("pk")).alias("canonical_policy_key"), "cost")
    costs = units.join(ss_terms, "policy_terms_id").select("canonical_policy_key", "cost").unionByName(or_terms)
    return costs.groupBy("canonical_policy_key").agg(F.sum("cost").alias("cost"), F.count("cost").alias("n_costs"))


def live_policy_cost(state: DataFrame) -> DataFrame:
    """Live policies per system and the exact total cost of their current terms.

    Costs are summed per policy first, so the join is one row per policy.
    """
    policies = silver_policy(state).select("canonical_policy_key", "source_system")
    return (
        policies.join(policy_costs(state), "canonical_policy_key", "left")
        .groupBy("source_system")
        .agg(
            F.count("*").alias("live_policies"),
            F.count_if(F.coalesce(F.col("n_costs"), F.lit(0)) > 0).alias("policies_with_cost"),
            F.sum("cost").cast("decimal(38,4)").alias("total_policy_cost"),
        )
    )
