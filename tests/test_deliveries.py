"""Reports kept up from deliveries equal those computed from all deals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.plans import deliveries, reports
from leadflow.schemas import OPPORTUNITIES


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def assert_reports_equal(spark, namespace, deals):
    for name, report in deliveries.DEAL_REPORTS.items():
        assert rows(spark.table(f"{namespace}.report_{name}")) == rows(report(deals)), name


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counts_follow_new_and_changed_deals(spark, request, tmp_path, which):
    deals = reports.opportunities(spark, request.getfixturevalue(which)).orderBy("opportunity_id").coalesce(1)
    landing, namespace = str(tmp_path / "new deals"), f"deliveries_{which}"
    late = F.pmod(F.xxhash64("opportunity_id"), F.lit(50))
    # Made-up history: some deals were still open in the first delivery, others not there yet.
    was_open = deals.withColumn("status", F.when(late == 1, "Open").otherwise(F.col("status"))) \
        .withColumn("status_reason", F.when(late != 1, F.col("status_reason")))
    was_open.where((late != 0) | F.col("opportunity_id").isNull()).write.parquet(f"{landing}/1")
    deliveries.refresh_deal_reports(spark, landing, namespace)
    assert_reports_equal(spark, namespace, spark.read.schema(OPPORTUNITIES).parquet(f"{landing}/1"))

    # The second one repeats some deals that did not change.
    deals.where((late <= 2) | (late.isNull())).write.parquet(f"{landing}/2")
    deals.where(late > 2).write.parquet(f"{landing}/3")
    deliveries.refresh_deal_reports(spark, landing, namespace)
    assert_reports_equal(spark, namespace, deals)
    files = spark.table(f"{namespace}.deal_counts").inputFiles()
    deliveries.refresh_deal_reports(spark, landing, namespace)
    assert spark.table(f"{namespace}.deal_counts").inputFiles() == files


def test_counted_files_are_not_read_again(spark, small_dir, tmp_path):
    deals = reports.opportunities(spark, small_dir).limit(100).coalesce(1).orderBy("opportunity_id")
    deals.write.parquet(str(tmp_path / "1"))
    deliveries.refresh_deal_reports(spark, str(tmp_path), "read_once")
    for file in (tmp_path / "1").glob("part-*"):
        file.write_bytes(b"no longer readable")
    deals.withColumn("opportunity_id", F.concat(F.lit("new "), "opportunity_id")).write.parquet(str(tmp_path / "2"))
    counts = deliveries.refresh_deal_reports(spark, str(tmp_path), "read_once")
    assert counts.agg(F.sum("deals")).first()[0] == 200


def test_an_empty_folder_gives_empty_reports(spark, tmp_path):
    assert deliveries.refresh_deal_reports(spark, str(tmp_path), "nothing_yet").count() == 0
    assert spark.table("nothing_yet.report_loss_reasons").count() == 0
