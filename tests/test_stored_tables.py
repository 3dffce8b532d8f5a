"""What is written: each record once, no empty replacement, no dropped row, no page lost."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc, seed
from tidemark.plans import cdc_jobs, prep_jobs, silver_jobs
from tidemark.session import run_dir
from tidemark.sources.paged_api import read_paged
from tidemark.sources.sinks import read_current, table_replace
from tidemark.streaming import bronze as bz


def test_batch_that_runs_again_is_stored_once(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/cdc_log.parquet")
    base = run_dir(spark, "t-again")
    table = f"{base}/bronze"
    bz.ensure_bronze_table(spark, table)
    write = bz.BatchLoads(table, f"{base}/checkpoint")
    # The second call stands for a restart after the append but before the stream's own commit.
    write(log, 0)
    write.finish(spark)
    write(log, 0)
    write(log.limit(5), 1)
    write.finish(spark)
    assert bz.read_bronze_table(spark, table).count() == log.count() + 5


def test_replay_of_files_has_no_latest_position(spark, small_dir):
    with pytest.raises(ValueError):
        bz.broker_records(spark, path=f"{small_dir}/cdc_log.parquet", starting="latest")


def test_empty_result_leaves_the_table_as_it_was(spark):
    path = f"{run_dir(spark, 't-replace')}/table"
    table_replace(spark.range(3), path, refuse_empty=True)
    with pytest.raises(ValueError):
        table_replace(spark.range(0), path, refuse_empty=True)
    assert read_current(spark, path).count() == 3
    table_replace(spark.range(7), path, refuse_empty=True)
    assert read_current(spark, path).count() == 7


def test_policy_with_two_extension_rows_fails_the_export(spark):
    report = "entity string, null_keys long, duplicate_keys long, unmatched_keys long"
    silver_jobs.refuse_repeated_keys(spark.createDataFrame([("building", 2, 0, 3)], report))
    with pytest.raises(ValueError):
        silver_jobs.refuse_repeated_keys(spark.createDataFrame([("building", 0, 1, 0)], report))


@pytest.mark.parametrize("broken", ["<html>Bad gateway</html>", '{"records": [{"id": 1}, {"i', '{"error": "busy"}'])
def test_unreadable_page_fails_the_scan(spark, tmp_path, broken):
    # Pages are made up for the test; the third is what a failing server might send.
    for page, body in enumerate(['{"records": [{"id": 1}, {"id": 2}]}', '{"records": [{"id": 3}]}', broken, '{"records": []}', broken]):
        (tmp_path / f"{page}.json").write_text(body)
    schema = T.StructType([T.StructField("id", T.LongType())])
    scan = lambda: read_paged(spark, f"file://{tmp_path}/{{page}}.json", schema, wave=5, records_field="records")
    with pytest.raises(ValueError, match="page 2"):
        scan()
    (tmp_path / "2.json").write_text('{"records": [{"id": 4}]}')
    assert sorted(r["id"] for r in scan().collect()) == [1, 2, 3, 4]


def test_one_position_must_be_stored_once(spark, small_dir):
    counts = spark.read.parquet(f"{small_dir}/cdc_log.parquet").groupBy("topic", "partition", "offset").count()
    once, twice = counts.where("count = 1").first(), counts.where("count > 1").first()
    assert cdc_jobs.check_exactly_once(spark, small_dir, tuple(once)[:3]).count() > 0
    for wrong in (tuple(twice)[:3], ("none", 0, 0)):
        with pytest.raises(ValueError):
            cdc_jobs.check_exactly_once(spark, small_dir, wrong)


def test_schema_drift_by_hand(spark, mid_dir):
    seen, events = defaultdict(list), defaultdict(int)
    for row in spark.read.parquet(f"{mid_dir}/cdc_log.parquet").dropDuplicates(["topic", "partition", "offset"]).collect():
        schema = json.loads(row["value_raw"] or b"{}").get("schema")
        if schema:
            events[row["topic"]] += 1
            after = next((f["fields"] for f in schema["fields"] if f["field"] == "after"), [])
            for f in after:
                p = f.get("parameters") or {}
                seen[row["topic"], f["field"], f["type"], f.get("name"), p.get("scale"), p.get("connect.decimal.precision")].append(row["kafka_timestamp"])
    expected = {k + (len(v), events[k[0]], min(v), max(v)) for k, v in seen.items() if len(v) < events[k[0]]}
    rows = cdc.schema_drift(spark.read.parquet(f"{mid_dir}/cdc_log.parquet")).collect()
    got = {(r["topic"], *[r[c] for c in cdc.DECLARATION], r["events"], r["topic_events"], r["first_seen_at"], r["last_seen_at"]) for r in rows}
    assert expected and got == expected
    current = {r["source_column"] for r in rows if r["is_current"]}
    assert current and all(c.startswith("AP_") for c in current)


def test_nested_properties_flatten_back(spark, small_dir):
    flat = prep_jobs.signed_policies(spark, small_dir)
    nested = seed.nest_unit_properties(flat)
    columns = [c for cols in seed.UNIT_STRUCTS.values() for c in cols]
    back = seed.flatten_unit_properties(nested)
    assert sorted(map(str, back.select("id", *columns).collect())) == sorted(map(str, flat.select("id", *columns).collect()))


def test_review_file_and_pools(spark, mid_dir):
    review = prep_jobs.csv_review_export(spark, mid_dir).collect()
    changed = {r["geo_group_series"]: r["changed_columns"] for r in prep_jobs.changed_columns(spark, mid_dir).collect()}
    assert {r["geo_group_series"]: json.loads(r["changed_columns"]) for r in review} == changed
    for row in prep_jobs.rolling_parquet_sink(spark, mid_dir, 100).collect():
        pool = {"address": prep_jobs.address_pool, "first_name": prep_jobs.weighted_name_pool, "surname": prep_jobs.surname_thresholds}
        assert row["stored_rows"] == pool[row["pool"]](spark, mid_dir).count() and row["largest_file_rows"] <= 100


def test_published_identity_is_measured(spark, mid_dir):
    row = silver_jobs.verified_publish(spark, mid_dir).first()
    links = silver_jobs.holder_identity(spark, mid_dir, publish=False)
    assert row["passed"] and row["stored_links"] == links.count() == row["distinct_link_keys"]
    systems = links.groupBy("canonical_holder_id").agg(F.count_distinct("source_system").alias("n")).where("n = 2").count()
    assert row["stored_cross_system_ids"] == systems
