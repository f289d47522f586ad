"""Stage moves, win scores, lags and coverage on rows built for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from leadflow.sources.csv_export import read_clean_csv, write_clean_csv
from leadflow.schemas import LEADS_CLEAN, RAW_SCHEMAS
from leadflow.streaming import feeds


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_late_and_repeated_lead_files_are_each_counted_once(spark, odd_dir, tmp_path):
    rows = spark.read.schema(RAW_SCHEMAS["raw_leads"]).parquet(os.path.join(odd_dir, "raw_leads.parquet"))
    months = rows.withColumn("part", F.date_format("exported_at", "yyyy-MM")).persist()
    keys = sorted(r.part for r in months.select("part").distinct().collect())[:5]
    landing = str(tmp_path / "landing")
    for i, key in enumerate([keys[3], keys[0], keys[4], keys[0], keys[1]]):  # out of order, one twice
        months.where(F.col("part") == key).drop("part").repartition(2).write.parquet(f"{landing}/{i}")
        if i in (1, 4):  # stop and go on from the checkpoint
            stream = feeds.read_landing(spark, f"{landing}/*", "raw_leads", max_files_per_trigger=3)
            feeds.run_to_end(feeds.start_lead_ingestion(stream, str(tmp_path / "out"), str(tmp_path / "state")))
    found = feeds.read_ingested(spark, str(tmp_path / "out"))
    landed = months.where(F.col("part").isin(keys[3], keys[0], keys[4], keys[1])).drop("part")
    expected = feeds.ingested_lead_rows(landed)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def state_partitions(checkpoint) -> int:
    return len([d for d in os.listdir(checkpoint / "state" / "0") if d.isdigit()])


def test_state_of_ingested_leads_has_a_few_partitions_per_core(spark, odd_dir, tmp_path):
    rows = spark.read.schema(RAW_SCHEMAS["raw_leads"]).parquet(os.path.join(odd_dir, "raw_leads.parquet"))
    rows.limit(20).write.parquet(str(tmp_path / "landing" / "0"))
    before = {key: spark.conf.get(key, None) for key in ["spark.sql.shuffle.partitions", *feeds.STATE_SETTINGS]}
    for name, wanted in (("usual", None), ("chosen", 3)):
        stream = feeds.read_landing(spark, str(tmp_path / "landing" / "*"), "raw_leads")
        feeds.run_to_end(feeds.start_lead_ingestion(stream, str(tmp_path / f"{name}-out"), str(tmp_path / name),
                                                    state_partitions=wanted))
        assert state_partitions(tmp_path / name) == (wanted or 2 * spark.sparkContext.defaultParallelism)
    assert before == {key: spark.conf.get(key, None) for key in before}


def test_state_of_won_revenue_has_a_few_partitions_per_core(spark, odd_dir, tmp_path):
    rows = spark.read.schema(RAW_SCHEMAS["won_deals"]).parquet(os.path.join(odd_dir, "won_deals.parquet"))
    rows.limit(20).write.parquet(str(tmp_path / "landing" / "0"))
    won = feeds.won_revenue_feed(feeds.read_landing(spark, str(tmp_path / "landing" / "*"), "won_deals"))
    feeds.run_to_end(feeds.start_snapshot_query(won, str(tmp_path / "out"), str(tmp_path / "state")))
    assert state_partitions(tmp_path / "state") == 2 * spark.sparkContext.defaultParallelism


def test_csv_keeps_spaces_at_the_edges(spark, tmp_path):
    rows = [(1, " L-1 ", None, "Web", "Digital Signage", "West", "x", None, None, "P1", "Open", "  a note ", False)]
    leads = spark.createDataFrame(rows, LEADS_CLEAN)
    write_clean_csv(leads, str(tmp_path / "csv"))
    assert read_clean_csv(spark, str(tmp_path / "csv")).collect() == leads.collect()
