"""Helpers shared by the analysis operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import pct
from leadflow.schemas import STAGES

WON, LOST = "Won", "Lost"


def is_won() -> Column:
    return F.coalesce(F.col("status") == WON, F.lit(False))


def is_lost() -> Column:
    return F.coalesce(F.col("status") == LOST, F.lit(False))


def stage_rank(col: str = "stage") -> Column:
    """Position of a stage in the funnel (0 for Qualify ... 3 for Close);
    -1 for a label outside the funnel."""
    c = F.col(col)
    expr = F.lit(-1)
    for i, s in reversed(list(enumerate(STAGES))):
        expr = F.when(c == s, F.lit(i)).otherwise(expr)
    return expr


def deals_in(df: DataFrame) -> Column:
    """How many deals a row stands for: one, or ``deals`` in a table of counted
    deals (see ``leadflow.operators.deal_counts``)."""
    return F.col("deals") if "deals" in df.columns else F.lit(1)


def count_deals(df: DataFrame, condition: Column | None = None) -> Column:
    """The number of deals of a group, or of those that meet the condition."""
    n = deals_in(df)
    return F.sum(n if condition is None else F.when(condition, n).otherwise(0)).cast("long")


def shares(df: DataFrame, keys: Sequence[str], within: Sequence[str], count: str,
           share: str, scale: int) -> DataFrame:
    """Count deals per ``keys`` and the share of each count within ``within``.

    The window runs over the aggregated rows only (one row per key), so even
    an unpartitioned share is a handful of rows in one task.
    """
    counted = df.groupBy(*keys).agg(count_deals(df).alias(count))
    total = F.sum(count).over(Window.partitionBy(*within))
    return counted.withColumn(share, pct(F.col(count), total, scale))


def outcome_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Won, lost and total deals per ``keys``, and the win rate (2 places)."""
    out = df.groupBy(*keys).agg(
        count_deals(df, is_won()).alias("won_opps"),
        count_deals(df, is_lost()).alias("lost_opps"),
        count_deals(df).alias("total_opportunities"),
    )
    return out.withColumn("win_rate", pct("won_opps", "total_opportunities", 2))


def opportunity_stats_by_lead(opps: DataFrame) -> DataFrame:
    """Per lead id: number of opportunities, number won and won value.

    Aggregating the opportunities before they meet the leads keeps the join
    one-to-one on the opportunity side, so a lead with many deals never
    multiplies rows in the shuffle.
    """
    return (opps.where(F.col("lead_id").isNotNull())
            .groupBy("lead_id").agg(
                F.count(F.lit(1)).alias("_n_opps"),
                F.count_if(is_won()).alias("_n_won"),
                F.sum(F.when(is_won(), F.col("deal_value_usd"))).alias("_won_value"),
            ))


def attach_opportunity_stats(leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Each lead row with the opportunity counts of its lead id.

    Adds ``joined_rows`` (the rows a plain left join would give: the number of
    matching opportunities, or 1 without a match; 0 for a NULL id),
    ``matched_opps``, ``won_matches`` and ``won_value``. Leads without an id
    get spread join keys so that no single task receives all of them.
    """
    stats = opportunity_stats_by_lead(opps)
    spread = F.coalesce(F.col("lead_id"), F.concat(F.lit("\u0000"), F.col("index").cast("string")))
    left = leads.withColumn("_jk", spread)
    right = stats.withColumnRenamed("lead_id", "_rk")
    joined = left.join(right, (left["_jk"] == right["_rk"]) & left["lead_id"].isNotNull(), "left")
    has_id = F.col("lead_id").isNotNull()
    return joined.select(
        *leads.columns,
        F.when(has_id, F.greatest(F.coalesce("_n_opps", F.lit(0)), F.lit(1))).otherwise(0)
         .cast("long").alias("joined_rows"),
        F.coalesce("_n_opps", F.lit(0)).cast("long").alias("matched_opps"),
        F.coalesce("_n_won", F.lit(0)).cast("long").alias("won_matches"),
        F.col("_won_value").alias("won_value"),
    )


def stage_flags(history: DataFrame) -> DataFrame:
    """Per opportunity id, whether it has a history row at each stage.

    Existence needs no deduplication, and one grouped pass replaces several
    distinct counts (which Spark would plan with an ``Expand`` multiplying
    the rows).
    """
    return history.groupBy("opportunity_id").agg(*[
        F.max(F.coalesce(F.col("stage") == s, F.lit(False))).cast("int").alias(f"_at_{i}")
        for i, s in enumerate(STAGES)])
