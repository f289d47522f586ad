"""Deals counted by the attributes that reports group by, kept up from changes.

A table of counted deals has one row per combination of ``ATTRIBUTES`` and its
number of ``deals``. The reports in ``losses`` and ``scorecards`` that only count
deals read it just like the deals themselves. When deals are added or change, the
counts change by those deals alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["product_line", "region", "nam_owner", "competitive_deal_flag", "used_fasttrack_approval", "period",
              "final_stage", "status", "status_reason"]


def latest_deals(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each deal's ``opportunity_id`` and, as ``now``, its attributes in the row that
    comes last by ``order``. Rows without an id count as one deal; among rows of equal
    order the greatest attributes win, so reruns agree."""
    last = F.max(F.struct(*order, F.struct(*ATTRIBUTES).alias("now")))
    return rows.groupBy("opportunity_id").agg(last["now"].alias("now"))


def changed_deals(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Deals of ``delivered`` that are new or differ from ``known``, with their former
    attributes as ``before`` (NULL for new deals). Both hold a row per deal."""
    before = known.select(F.col("opportunity_id").alias("_id"), F.col("now").alias("before"))
    joined = delivered.join(before, F.col("opportunity_id").eqNullSafe(F.col("_id")), "left")
    return joined.where(~F.col("now").eqNullSafe(F.col("before"))).select("opportunity_id", "now", "before")


def count_changes(changed: DataFrame) -> DataFrame:
    """What changed deals add to the counts: one where each belongs now, minus one where it was."""
    def counted(column: str, deals: int):
        return F.struct(F.col(column).alias("at"), F.lit(deals).cast("long").alias("deals"))

    # Reports ask whether a deal has an id, never which one.
    with_id = F.when(F.col("opportunity_id").isNotNull(), F.lit("")).alias("opportunity_id")
    steps = changed.select(with_id, F.explode(F.array(counted("now", 1), counted("before", -1))).alias("step"))
    return add_counts(steps.where("step.at IS NOT NULL").select("opportunity_id", "step.at.*", "step.deals"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Counts of equal attributes added up; those that cancel out go."""
    return counts.groupBy("opportunity_id", *ATTRIBUTES).agg(F.sum("deals").alias("deals")).where("deals != 0")
