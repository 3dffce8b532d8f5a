"""Holder summary and rollup: the bounded summary agrees with the full per-policy rollup."""

import datetime as dt
import os

import pytest

from tidemark.operators import enrich
from tidemark.plans import prep_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_split_equals_rollup_split(spark, data_root, folder):
    rows = prep_jobs._holder_rows(spark, os.path.join(data_root, folder))
    rollup = enrich.holder_rollup(rows)
    summary = enrich.holder_summary(rows)
    from_rollup = enrich.split_single_multi(rollup)
    from_summary = enrich.split_single_multi(summary)
    assert from_rollup.count() > 0
    assert from_rollup.exceptAll(from_summary).count() == 0
    assert from_summary.exceptAll(from_rollup).count() == 0
    shared = [c for c in summary.columns if c in rollup.columns]
    assert rollup.select(shared).exceptAll(summary.select(shared)).count() == 0
    assert summary.count() == rollup.count()


def test_rollup_keeps_repeated_unit_counts_in_order(spark):
    # Made-up policies: one holder with repeated and NULL unit counts, one with none at all.
    schema = ("id string, holder_context string, reportedZipCode string, primaryResidenceIndicator boolean, "
              "coverage_signal string, propertyState string, policyEffectiveDate date, "
              "originalConstructionDate date, policyCount int")
    d = dt.date(2020, 1, 1)
    rows = [("1", "h1", "02134", True, "NONE", "MA", d, d, 3), ("2", "h1", "02134", True, "NONE", "MA", d, d, 1),
            ("3", "h1", "02135", False, "NONE", "MA", d, d, 3), ("4", "h1", None, None, "NONE", "MA", d, d, None),
            ("4", "h1", None, None, "NONE", "MA", d, d, None), (None, "h2", "N/A", None, "NONE", None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = {r["holder_context"]: r for r in enrich.holder_rollup(df).collect()}
    assert got["h1"]["policy_counts"] == [1, 3, 3]
    assert got["h1"]["policy_ids_count"] == 5
    assert got["h1"]["reported_zip_codes"] == ["02134", "02135"]
    assert got["h2"]["policy_counts"] == []
    assert got["h2"]["policy_ids_count"] == 0
    summary = {r["holder_context"]: r for r in enrich.holder_summary(df).collect()}
    assert summary["h1"]["max_policy_count"] == 3
    assert summary["h2"]["max_policy_count"] is None
    split = {r["holder_context"]: r["unit_class"] for r in enrich.split_single_multi(enrich.holder_summary(df)).collect()}
    assert split == {"h1": "multi"}
