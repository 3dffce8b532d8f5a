"""The seed load of both source databases: order, keys and what reaches a database."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import snake_case
from tidemark.operators import seed
from tidemark.plans import prep_jobs, seed_jobs
from tidemark.presets import insurance as ins

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def built(spark, mid_dir):
    return seed_jobs.seed_tables(spark, mid_dir, n=200)


@pytest.fixture(scope="module")
def tables(built):
    return {(system, table): df for system, table, df in built}


@pytest.fixture(scope="module")
def order(built):
    return [(system, table) for system, table, _ in built]


def _missing(child, child_key, parent, parent_key):
    return child.join(parent.select(F.col(parent_key).alias(child_key)), child_key, "left_anti") \
        .where(F.col(child_key).isNotNull()).count()


def test_parents_come_before_children(order):
    for system in ins.SYSTEMS:
        names = [t for s, t in order if s == system]
        holder, client, policy = (("Holder", "PrivateClient", "Policy") if system == ins.SQLSERVER
                                  else ("HOLDER", "PRIVATE_CLIENT", "POLICY"))
        assert names[:3] == [holder, client, policy]
        assert len(names) == 3 + 8 + (1 if system == ins.ORACLE else 0)
        if system == ins.ORACLE:
            assert names[-1] == "CLAIM"


def test_foreign_keys_hold(tables):
    ss, orc = ins.SQLSERVER, ins.ORACLE
    for key, col in (((ss, "Holder"), "HolderContext"), ((orc, "HOLDER"), "HOLDER_CONTEXT")):
        holders = tables[key]
        assert 0 < holders.count() <= 200
        assert holders.select(col).distinct().count() == holders.count()
    assert _missing(tables[(ss, "PrivateClient")], "HolderContext", tables[(ss, "Holder")], "HolderContext") == 0
    assert _missing(tables[(orc, "PRIVATE_CLIENT")], "HOLDER_CONTEXT", tables[(orc, "HOLDER")], "HOLDER_CONTEXT") == 0
    assert _missing(tables[(ss, "Policy")], "HolderContext", tables[(ss, "Holder")], "HolderContext") == 0
    assert _missing(tables[(orc, "POLICY")], "holder_context", tables[(orc, "HOLDER")], "HOLDER_CONTEXT") == 0
    children = [k for k in tables if k[1] not in {"Holder", "PrivateClient", "Policy", "HOLDER", "PRIVATE_CLIENT",
                                                   "POLICY", "CLAIM"}]
    assert len(children) == 16
    for system, table in children:
        if system == ss:
            assert _missing(tables[(system, table)], "policy_row_id", tables[(ss, "Policy")], "PolicyRecordId") == 0
        else:
            assert _missing(tables[(system, table)], "POLICY_RECORD_ID", tables[(orc, "POLICY")],
                            "policy_record_id") == 0
    assert _missing(tables[(orc, "CLAIM")], "policy_record_id", tables[(orc, "POLICY")], "policy_record_id") == 0


def test_each_policy_goes_to_one_system(tables):
    ss = tables[(ins.SQLSERVER, "Policy")].select(F.col("PolicyRecordId").alias("id"))
    orc = tables[(ins.ORACLE, "POLICY")].select(F.col("policy_record_id").alias("id"))
    assert ss.join(orc, "id").count() == 0
    assert ss.count() == ss.distinct().count()
    assert orc.count() == orc.distinct().count()


def test_holders_and_policies_reach_a_database(spark, tables):
    folder = tempfile.mkdtemp(prefix="tidemark-derby-")
    url = f"jdbc:derby:{folder}/oracle;create=true"
    writer = seed_jobs.jdbc_writer({ins.ORACLE: url}, {ins.ORACLE: DERBY}, connections=2, batch_size=50)
    wanted = [(ins.ORACLE, "HOLDER", tables[(ins.ORACLE, "HOLDER")]),
              (ins.ORACLE, "POLICY", tables[(ins.ORACLE, "POLICY")])]
    log = seed_jobs.load_log(seed_jobs.load(wanted, writer)).orderBy("load_order").collect()
    for row, (_, table, df) in zip(log, wanted):
        stored = spark.read.format("jdbc").options(url=url, dbtable=table, **DERBY).load()
        assert stored.count() == df.count() == row["rows"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_child_tables_give_back_every_policy(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    flat = seed_jobs.child_table_round_trip(spark, folder, str(tmp_path))
    assert sorted(p.name for p in (tmp_path / "ORACLE").iterdir()) == sorted(t for _, t in seed.CHILD_TABLES)
    assert sorted(p.name for p in (tmp_path / "SQLSERVER").iterdir()) == sorted(t for t, _ in seed.CHILD_TABLES)
    assert spark.read.parquet(str(tmp_path / "SQLSERVER" / "PolicyRating")).columns == ["PolicyRecordId", "RateMethod"]
    wanted = prep_jobs.split_policies(spark, folder).join(prep_jobs.code_categories(spark, folder).distinct(), "id").distinct()
    named = wanted.select(F.col("id").alias("policy_record_id"), "source_system", *[
        F.col(c).alias(snake_case(c)) for columns in seed.CHILD_TABLES.values() for c in columns]).distinct()
    assert flat.count() == named.count() == named.select("policy_record_id").distinct().count() > 0
    assert flat.exceptAll(named).count() == 0


def test_child_tables_are_joined_without_a_shuffle(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flat = seed_jobs.child_table_round_trip(spark, os.path.join(data_root, "sf0.001"))
        plan = flat._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 14 and "Exchange" not in plan


def test_shredding_does_not_broadcast_the_policy_ids(spark, small_dir):
    from tidemark.operators import seed
    from tidemark.plans import prep_jobs

    nested = prep_jobs.nest_unit_properties(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in seed.shred_unit_properties(nested, nested.select("id"), "ORACLE").values():
            assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
            assert table.count() == nested.where("id IS NOT NULL").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
