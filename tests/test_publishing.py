"""Replacing published tables and updating lead owners in place."""

from __future__ import annotations

import pytest
from leadflow.plans import jobs, reports


def test_second_owner_update_changes_nothing(spark, odd_dir):
    jobs.clean_leads_table(spark, odd_dir, "publishing_test")
    opps = reports.opportunities(spark, odd_dir)
    assert jobs.update_lead_owners(spark, opps, "publishing_test") > 0
    files = spark.table("publishing_test.leads_clean").inputFiles()
    assert jobs.update_lead_owners(spark, opps, "publishing_test") == 0
    assert spark.table("publishing_test.leads_clean").inputFiles() == files


def names_in(spark, namespace: str) -> set[str]:
    return {t.name for t in spark.catalog.listTables(namespace)}


# Reports on what the namespace holds, or that only hand on a table.
NOT_STORED = {"opp_stage_detail", "clean_leads"}


def test_loaded_history_is_shuffled_once_for_its_buckets(spark, odd_dir):
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for loaded, _ in (reports.loaded_opportunities(spark, odd_dir), reports.loaded_stage_history(spark, odd_dir)):
        plan = loaded.repartition(buckets, "opportunity_id")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
