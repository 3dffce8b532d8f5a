"""Laws of the streaming jobs: restarts, replays and batch order do not change results."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.session import run_dir
from tidemark.streaming import bronze as bz

BROKER = list(bz.RECORD_COLUMNS)


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/cdc_log.parquet")


@pytest.fixture(scope="module")
def parts(log):
    return log.randomSplit([1.0, 1.0, 1.0], seed=7)


def _land(df, folder):
    df.coalesce(1).write.mode("errorifexists").parquet(folder)


def _same_multiset(a, b, cols):
    # the test tables are small, so both sides are compared as sorted row lists
    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    return rows(a) == rows(b)


def test_ingest_restart_neither_loses_nor_repeats(spark, log, parts):
    base = run_dir(spark, "t-ingest")
    landing, table, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/ckpt"
    _land(parts[0], f"{landing}/a")
    schema_src = f"{landing}/*"
    bz.bronze_stream_ingest(_records(spark, schema_src, log), table, ckpt)
    _land(parts[1], f"{landing}/b")
    _land(parts[2], f"{landing}/c")
    bz.bronze_stream_ingest(_records(spark, schema_src, log), table, ckpt)
    stored = bz.read_bronze_table(spark, table)
    assert _same_multiset(stored, log, BROKER + ["source_system"])
    assert stored.where(F.col("ingested_at").isNull()).isEmpty()


def test_streams_that_share_an_ingest_store_every_row_once(spark, log):
    base = run_dir(spark, "t-shared")
    even = F.col("offset") % 2 == 0
    shares = [bz.capped_replay(part, f"{base}/records-{i}", most=300) for i, part in enumerate((log.where(even), log.where(~even), log.limit(0)))]
    checkpoints = [f"{base}/checkpoint-{i}" for i in range(3)]
    for _ in range(2):
        queries = bz.bronze_shared_ingest(shares, f"{base}/bronze", checkpoints)
        assert len({q.id for q in queries}) == 3 and not any(q.isActive for q in queries)
        assert _same_multiset(bz.read_bronze_table(spark, f"{base}/bronze"), log, BROKER + ["source_system"])


def _records(spark, glob, log):
    # a glob over landing sub-folders; the schema is the log's
    return spark.readStream.schema(log.schema).parquet(glob).select(*bz.RECORD_COLUMNS)


def test_idempotent_append_stores_each_position_once(spark, log, parts):
    base = run_dir(spark, "t-once")
    landing, table = f"{base}/landing", f"{base}/bronze"
    _land(parts[0], f"{landing}/a")
    _land(parts[1], f"{landing}/b")
    bz.bronze_idempotent_append(_records(spark, f"{landing}/*", log), table, f"{base}/ckpt1")
    # a replay of an earlier batch arrives together with new rows
    _land(parts[2], f"{landing}/c")
    _land(parts[0], f"{landing}/a-replayed")
    bz.bronze_idempotent_append(_records(spark, f"{landing}/*", log), table, f"{base}/ckpt1")
    first = bz.read_bronze_table(spark, table)
    expected = cdc.distinct_positions(log)
    assert first.count() == expected.count()
    assert _same_multiset(first, expected, BROKER + ["source_system"])
    # a second, independent run over the same input adds nothing
    bz.bronze_idempotent_append(_records(spark, f"{landing}/*", log), table, f"{base}/ckpt2")
    assert bz.read_bronze_table(spark, table).count() == expected.count()


def test_incremental_state_equals_full_rebuild_in_any_batch_order(spark, log, parts):
    base = run_dir(spark, "t-state")
    landing = f"{base}/landing"
    # newest third first, so older events arrive after newer ones
    for i, part in enumerate(reversed(parts)):
        _land(part, f"{landing}/{i}")
    src = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1") \
        .parquet(f"{landing}/*").select(*bz.RECORD_COLUMNS)
    bz.cdc_incremental_apply(src, f"{base}/state", f"{base}/ckpt")
    got = bz.read_state(spark, f"{base}/state")
    want = cdc.live_keys(cdc.parse_events(log))
    assert _same_multiset(got, want, list(bz.STATE_COLUMNS))
    # replaying everything again under a new checkpoint leaves the state unchanged
    bz.cdc_incremental_apply(_records(spark, f"{landing}/*", log), f"{base}/state", f"{base}/ckpt-replay")
    assert _same_multiset(bz.read_state(spark, f"{base}/state"), want, list(bz.STATE_COLUMNS))


def test_small_batch_writes_only_the_keys_it_changes(spark, log, monkeypatch):
    base = run_dir(spark, "t-changes")
    written, published = [], []
    replace = bz.table_replace
    monkeypatch.setattr(bz, "table_replace", lambda df, path: published.append(path) or replace(df, path))
    merge = bz.merge_state
    monkeypatch.setattr(bz, "merge_state", lambda state, events: written.append(events.count()) or merge(state, events))
    source = lambda: _records(spark, f"{base}/landing/*", log)
    _land(log, f"{base}/landing/a")
    bz.cdc_incremental_apply(source(), f"{base}/state", f"{base}/ckpt")
    before = bz.read_state(spark, f"{base}/state").count()
    events = cdc.live_keys(cdc.parse_events(log)).limit(3).select("topic", "partition", "offset").collect()
    again = [(F.col("topic") == e["topic"]) & (F.col("partition") == e["partition"]) & (F.col("offset") == e["offset"]) for e in events]
    _land(log.where(again[0] | again[1] | again[2]), f"{base}/landing/b")
    bz.cdc_incremental_apply(source(), f"{base}/state", f"{base}/ckpt")
    assert written[0] > 100 and written[1] == 3
    assert len(published) == 2
    assert bz.read_state(spark, f"{base}/state").count() == before


def test_capped_replay_comes_in_several_small_batches(spark, log):
    base = run_dir(spark, "t-capped")
    source = log.limit(250)
    sizes = []
    stream = bz.capped_replay(source, f"{base}/records", most=100)
    query = stream.writeStream.option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True).foreachBatch(
        lambda batch, _: sizes.append(batch.count())).start()
    query.awaitTermination()
    assert len(sizes) >= 3 and max(sizes) <= 100 and sum(sizes) == 250


def test_many_batches_leave_few_files(spark, log, monkeypatch):
    monkeypatch.setattr(bz, "BATCHES_PER_LOAD", 3)
    base = run_dir(spark, "t-loads")
    table = f"{base}/bronze"
    some = spark.createDataFrame(log.where(F.col("topic").endswith("POLICY") | F.col("topic").endswith("Policy")).limit(70).collect(), log.schema)
    first, second = some.limit(40), some.exceptAll(some.limit(40))
    for i, (part, append) in enumerate([(first, bz.bronze_stream_ingest), (second, bz.bronze_stream_ingest)]):
        _land_in_files(part.coalesce(1), f"{base}/landing/{i}", 10)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/landing/*")
        append(stream.select(*bz.RECORD_COLUMNS), table, f"{base}/ckpt")
    stored = bz.read_bronze_table(spark, table)
    assert _same_multiset(stored, some, BROKER + ["source_system"])
    # 7 batches make 3 loads
    topics = some.select("topic").distinct().count()
    assert len(stored.inputFiles()) <= 3 * topics


def test_repeated_positions_in_different_batches_are_stored_once(spark, log, monkeypatch):
    monkeypatch.setattr(bz, "BATCHES_PER_LOAD", 2)
    base = run_dir(spark, "t-repeats")
    some = cdc.distinct_positions(log).limit(20).coalesce(1)
    for i in range(3):
        _land(some, f"{base}/landing/{i}")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/landing/*")
    bz.bronze_idempotent_append(stream.select(*bz.RECORD_COLUMNS), f"{base}/bronze", f"{base}/ckpt")
    assert bz.read_bronze_table(spark, f"{base}/bronze").count() == 20


def _land_in_files(df, folder, rows):
    df.write.option("maxRecordsPerFile", rows).parquet(folder)


def test_topic_activity_restart_does_not_double_count(spark, log, parts):
    base = run_dir(spark, "t-activity")
    landing, table, ckpt = f"{base}/landing", f"{base}/activity", f"{base}/ckpt"
    _land(parts[0], f"{landing}/a")
    rows = lambda: spark.readStream.schema(log.schema).parquet(f"{landing}/*").select(*bz.BRONZE_COLUMNS)
    bz.stream_topic_activity(rows(), table, ckpt)
    _land(parts[1].unionByName(parts[2]), f"{landing}/b")
    bz.stream_topic_activity(rows(), table, ckpt)
    from tidemark.sources.sinks import read_current

    got = read_current(spark, table)
    want = cdc.topic_activity(log).drop("refreshed_at")
    assert _same_multiset(got, want, want.columns)


def test_backfill_keeps_only_chosen_topics_and_does_not_deduplicate(spark, log):
    base = run_dir(spark, "t-backfill")
    table = f"{base}/bronze"
    bz.ensure_bronze_table(spark, table)
    src = f"{base}/landing"
    _land(log, f"{src}/all")
    chosen = ["carrier_a.underwriting.dbo.Policy", "carrier_b_v2.CARRIERB.CLAIM"]
    bz.bronze_topic_backfill(_records(spark, f"{src}/*", log), table, f"{base}/ck1", chosen)
    once = bz.read_bronze_table(spark, table)
    want = log.where(F.col("topic").isin(*chosen))
    assert _same_multiset(once, want, BROKER + ["source_system"])
    bz.bronze_topic_backfill(_records(spark, f"{src}/*", log), table, f"{base}/ck2", chosen)
    assert bz.read_bronze_table(spark, table).count() == 2 * want.count()


def test_backfill_requires_existing_table(spark, log):
    base = run_dir(spark, "t-missing")
    with pytest.raises(FileNotFoundError):
        bz.bronze_topic_backfill(_records(spark, f"{base}/none/*", log), f"{base}/bronze", f"{base}/ck")


def test_unknown_trigger_is_an_error(spark, log):
    base = run_dir(spark, "t-trigger")
    _land(log.limit(5), f"{base}/landing/a")
    with pytest.raises(ValueError):
        bz.bronze_stream_ingest(_records(spark, f"{base}/landing/*", log), f"{base}/bronze", f"{base}/ck",
                                trigger="once")


def test_backfill_takes_a_bounded_number_of_records_at_once(spark, small_dir, tmp_path, monkeypatch):
    from tidemark.plans import stream_jobs

    log = spark.read.parquet(stream_jobs._log(small_dir))
    wanted = log.where(log["topic"].isin(*bz.sqlserver_topics())).count()
    sizes, store = [], bz.BatchLoads.__call__

    def counted(self, batch, batch_id):
        sizes.append(batch.count())
        store(self, batch, batch_id)

    monkeypatch.setattr(bz.BatchLoads, "__call__", counted)
    most = -(-log.count() // 6)
    records = bz.capped_replay(log, f"{tmp_path}/records", most, files=2)
    bz.ensure_bronze_table(spark, f"{tmp_path}/bronze")
    bz.bronze_topic_backfill(records, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint")
    assert len(sizes) > 1 and max(sizes) <= 2 * most
    assert bz.read_bronze_table(spark, f"{tmp_path}/bronze").count() == sum(sizes) == wanted
