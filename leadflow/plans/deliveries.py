"""Reports on deals, kept up to date as files with new and changed deals arrive.

A refresh reads only the files that came since the last one. A log of changed deals
tells what a delivered deal looked like before, so its former count can be taken back.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import losses, scorecards
from leadflow.operators.deal_counts import add_counts, changed_deals, count_changes, latest_deals
from leadflow.schemas import OPPORTUNITIES
from leadflow.sources import catalog

# Reports that need no more than the number of deals by their attributes.
DEAL_REPORTS = {
    "loss_reasons": losses.loss_reasons,
    "loss_reasons_by_competition": losses.loss_reasons_by_competition,
    "loss_reasons_by_segment": losses.loss_reasons_by_segment,
    "loss_reasons_by_owner": losses.loss_reasons_by_owner,
    "top_loss_reasons": losses.top_loss_reasons,
    "owner_loss_mix": losses.owner_loss_mix,
    "competitive_loss_by_period": losses.competitive_loss_by_period,
    "loss_stage_distribution": losses.loss_stage_distribution,
    "owner_status_counts": scorecards.owner_status_counts,
    "owner_win_rates": scorecards.owner_win_rates,
    "fasttrack_comparison": scorecards.fasttrack_comparison,
    "fasttrack_effect_by_segment": scorecards.fasttrack_effect_by_segment,
    "period_win_rates": scorecards.period_win_rates,
}

COUNTED_FILES = "file string, refresh long, changes string"


def refresh_deal_reports(spark: SparkSession, delivery_dir: str, namespace: str = "deal_reports") -> DataFrame:
    """Count the deals in new files of ``delivery_dir`` and store ``DEAL_REPORTS`` as
    ``namespace.report_<name>``; returns the counts, ``namespace.deal_counts``.

    The folder holds Parquet files of opportunities, and may hold folders of them. A
    later file replaces what earlier ones said about a deal; a file never changes once
    it is there. Files that were counted are not read again, so without new files
    nothing happens. The counts, the reports and the list of counted files change all at
    once: a run that stops part way counts nothing, and is simply run again.
    """
    publisher = catalog.Publisher(spark, namespace)
    counted = _table(publisher, "counted_files", COUNTED_FILES)
    # Names of files only; Spark's own listing holds them on the driver too.
    done = counted.collect()
    found = spark.read.schema(OPPORTUNITIES).option("recursiveFileLookup", True).parquet(delivery_dir).inputFiles()
    new = sorted(set(found) - {row.file for row in done})
    if not new and done:
        return spark.table(publisher.table("deal_counts"))

    refresh = max((row.refresh for row in done), default=0) + 1
    changes = f"{spark.catalog.getDatabase(namespace).locationUri}/changed_deals_{uuid.uuid4().hex[:12]}"
    changed = _changes_in(spark, [unquote(f) for f in new] or [delivery_dir], sorted({row.changes for row in done}))
    changed.withColumn("refresh", F.lit(refresh).cast("long")).write.parquet(changes)
    added = count_changes(spark.read.parquet(changes))
    counts = publisher.stage({
        "deal_counts": add_counts(_table(publisher, "deal_counts", added.schema).unionByName(added)),
        "counted_files": counted.unionByName(spark.createDataFrame([(f, refresh, changes) for f in new], COUNTED_FILES)),
    })["deal_counts"]
    publisher.stage({f"report_{name}": report(counts) for name, report in DEAL_REPORTS.items()})
    publisher.commit()
    return spark.table(publisher.table("deal_counts"))


def _changes_in(spark: SparkSession, files: list[str], logs: list[str]) -> DataFrame:
    """Deals in ``files`` that are new or differ from what the logs say last."""
    rows = spark.read.schema(OPPORTUNITIES).parquet(*files).select(
        "*", F.col("_metadata.file_modification_time").alias("_time"), F.col("_metadata.file_path").alias("_file"))
    delivered = latest_deals(rows, ["_time", "_file"])
    if not logs:
        return delivered.withColumn("before", F.lit(None).cast(delivered.schema["now"].dataType))
    # Only the delivered deals are looked up: few ids are sent to the log, not the log to them.
    ids = rows.select(F.col("opportunity_id").alias("_id"))
    log = spark.read.parquet(*logs).join(ids, F.col("opportunity_id").eqNullSafe(F.col("_id")), "left_semi")
    return changed_deals(delivered, latest_deals(log.select("opportunity_id", "refresh", "now.*"), ["refresh"]))


def _table(publisher: catalog.Publisher, name: str, schema) -> DataFrame:
    """A table as last published, or an empty one."""
    if publisher.spark.catalog.tableExists(publisher.table(name)):
        return publisher.spark.table(publisher.table(name))
    return publisher.spark.createDataFrame([], schema)
