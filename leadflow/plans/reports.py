"""Reports over a folder of CRM extracts.

Every function here takes a session and the folder holding
``raw_leads.parquet``, ``opportunities.parquet``, ``stage_history.parquet``
and ``won_deals.parquet``, reads what it needs with the fixed schemas,
applies the cleaning and loading rules, and returns the report as a lazy
DataFrame. Exact repeats in the opportunity and history extracts count once
everywhere; leads are the rows of ``clean_leads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import (
    approx, cleaning, comparisons, funnel, lead_merge, losses, models, open_deals, profiling, quality, scorecards, velocity,
)
from leadflow.sources import distinct_rows, read_table
from leadflow.sources import loaders


# Inputs -------------------------------------------------------------------

def raw_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_leads")


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows with re-delivered copies counted once."""
    return cleaning.dedupe_export_rows(raw_leads(spark, data_dir))


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export as clean leads (see ``leadflow.operators.cleaning``)."""
    return cleaning.clean_leads(raw_leads(spark, data_dir))


def lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean leads without deal values, for reports that need none."""
    return cleaning.clean_lead_rows(raw_leads(spark, data_dir))


def opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "opportunities"), "opportunities")


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "stage_history"), "stage_history")


def won_deals_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "won_deals"), "won_deals")


def pre_repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.pre_repair_values(raw_leads(spark, data_dir))


def repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows after the row rules of cleaning, negatives nulled, before imputation."""
    rows = cleaning.dedupe_export_rows(cleaning.drop_marked_duplicates(raw_leads(spark, data_dir)))
    return cleaning.null_negatives(cleaning.prepare_lead_values(rows))


# Funnel -------------------------------------------------------------------

def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_conversion(lead_rows(spark, data_dir), opportunities(spark, data_dir),
                                    stage_history(spark, data_dir))


def lead_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.lead_status_totals(lead_rows(spark, data_dir))


def stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_reach(opportunities(spark, data_dir), stage_history(spark, data_dir))


def stage_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_cohort_outcomes(opportunities(spark, data_dir), stage_history(spark, data_dir))


def funnel_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_period(lead_rows(spark, data_dir), opportunities(spark, data_dir),
                                   stage_history(spark, data_dir))


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_bottleneck(funnel_conversion(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_segment(lead_rows(spark, data_dir), opportunities(spark, data_dir),
                                    stage_history(spark, data_dir))


def monthly_lead_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.monthly_lead_cohort_funnel(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def opp_stage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.opp_stage_detail(opportunities(spark, data_dir), stage_history(spark, data_dir))


# Losses -------------------------------------------------------------------

def loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_reasons(opportunities(spark, data_dir))


def loss_reasons_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_reasons_by_competition(opportunities(spark, data_dir))


def loss_reasons_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_reasons_by_segment(opportunities(spark, data_dir))


def loss_reasons_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_reasons_by_owner(opportunities(spark, data_dir))


def owner_loss_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.owner_loss_mix(opportunities(spark, data_dir))


def top_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.top_loss_reasons(opportunities(spark, data_dir))


def disqualification_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.disqualification_reasons(lead_rows(spark, data_dir))


def competitive_loss_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.competitive_loss_by_period(opportunities(spark, data_dir))


def loss_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_stage_distribution(opportunities(spark, data_dir))


# Scorecards ---------------------------------------------------------------

def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.owner_scorecard(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def owner_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.owner_status_counts(opportunities(spark, data_dir))


def owner_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.owner_win_rates(opportunities(spark, data_dir))


def lead_source_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.lead_source_roi(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def product_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.product_line_revenue(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def fasttrack_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.fasttrack_comparison(opportunities(spark, data_dir))


def period_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.period_win_rates(opportunities(spark, data_dir))


def fasttrack_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.fasttrack_effect_by_segment(opportunities(spark, data_dir))


def monthly_won_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.monthly_won_revenue(opportunities(spark, data_dir))


def win_rate_by_deal_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.win_rate_by_deal_size(opportunities(spark, data_dir))


# Profiling ----------------------------------------------------------------

def extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ["raw_leads", "opportunities", "stage_history", "won_deals"]}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shapes({**extracts(spark, data_dir), "leads_clean": clean_leads(spark, data_dir)})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(raw_leads(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(raw_leads(spark, data_dir))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_all(clean_leads(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_keys(export_rows(spark, data_dir))


def lead_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lead_audit_rows(export_rows(spark, data_dir), clean_leads(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(clean_leads(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.iqr_fences(pre_repair_values(spark, data_dir))


def positive_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.positive_median(pre_repair_values(spark, data_dir))


def group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.group_medians(repaired_rows(spark, data_dir))


def sparsest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sparsest_groups(repaired_rows(spark, data_dir), imputed=True)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_histogram(pre_repair_values(spark, data_dir))


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_density(pre_repair_values(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(pre_repair_values(spark, data_dir))


def canonicalize_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = export_rows(spark, data_dir)
    return profiling.canonicalize_by_keyword(rows).select("index", "lead_status", "canonical_status")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(lead_rows(spark, data_dir))


# Quality ------------------------------------------------------------------

def drop_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_inverted_dates(opportunities(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_records(lead_rows(spark, data_dir), opportunities(spark, data_dir),
                                  stage_history(spark, data_dir), won_deals_raw(spark, data_dir))


def stage_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_sequence_anomalies(stage_history(spark, data_dir))


def final_stage_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.final_stage_consistency(opportunities(spark, data_dir), stage_history(spark, data_dir))


def lead_opportunity_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lead_opportunity_disagreements(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def late_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_lead_rows(export_rows(spark, data_dir))


def won_deals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.won_deals_reconciliation(won_deals_raw(spark, data_dir), opportunities(spark, data_dir))


# Velocity -----------------------------------------------------------------

def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.stage_duration_stats(opportunities(spark, data_dir), stage_history(spark, data_dir))


def stage_age_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.stage_age_win_rates(opportunities(spark, data_dir), stage_history(spark, data_dir))


def stale_deal_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.stale_deal_actions(opportunities(spark, data_dir), stage_history(spark, data_dir))


def sales_cycle_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.sales_cycle_length(opportunities(spark, data_dir))


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.stage_duration_percentiles(opportunities(spark, data_dir), stage_history(spark, data_dir))


def open_deals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.open_deals_as_of(opportunities(spark, data_dir), stage_history(spark, data_dir))


def daily_stage_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.daily_stage_occupancy(stage_history(spark, data_dir))


def owner_stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.owner_stage_velocity(opportunities(spark, data_dir), stage_history(spark, data_dir))


# Models -------------------------------------------------------------------

def stage_absorption_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_absorption_win_probability(opportunities(spark, data_dir),
                                                   stage_history(spark, data_dir))


def stage_age_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_age_win_model(opportunities(spark, data_dir), stage_history(spark, data_dir))


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_transition_matrix(opportunities(spark, data_dir), stage_history(spark, data_dir))


def owner_pipeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.owner_pipeline_coverage(opportunities(spark, data_dir))


def lead_to_opportunity_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.lead_to_opportunity_lag(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def deal_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.deal_win_scoring(opportunities(spark, data_dir), stage_history(spark, data_dir))


# Comparisons and open deals ------------------------------------------------

def mix_adjusted_owner_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.mix_adjusted_owner_win_rates(opportunities(spark, data_dir))


def fasttrack_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.fasttrack_adjusted_effect(opportunities(spark, data_dir))


def won_value_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.won_value_vs_estimate(opportunities(spark, data_dir), raw_leads(spark, data_dir))


def lead_source_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = distinct_rows(read_table(spark, data_dir, "source_spend"), "source_spend")
    return comparisons.lead_source_return_on_spend(spend, lead_rows(spark, data_dir), opportunities(spark, data_dir))


def contact_follow_up_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deals.contact_follow_up_actions(opportunities(spark, data_dir),
                                                read_table(spark, data_dir, "deal_contacts"))


def monthly_open_deal_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deals.monthly_open_deal_balance(drop_inverted_dates(spark, data_dir))


def open_deal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deals.open_deal_revenue_forecast(opportunities(spark, data_dir), stage_history(spark, data_dir))


def merge_lead_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_merge.merge_lead_copies(raw_leads(spark, data_dir))


def stage_entry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deals.stage_entry_forecast(opportunities(spark, data_dir), stage_history(spark, data_dir))


def follow_up_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deals.follow_up_rule_backtest(opportunities(spark, data_dir), read_table(spark, data_dir, "deal_contacts"))


def intervention_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.intervention_thresholds(opportunities(spark, data_dir), stage_history(spark, data_dir))


def revenue_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.revenue_change_causes(lead_rows(spark, data_dir), opportunities(spark, data_dir))


def open_lead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.open_lead_scoring(clean_leads(spark, data_dir))


# Approximate aggregates ---------------------------------------------------

def approx_distinct_leads_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_leads_by_segment(lead_rows(spark, data_dir))


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_deal_value_quantiles(clean_leads(spark, data_dir))


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_group_medians(repaired_rows(spark, data_dir))


# Loading ------------------------------------------------------------------

def loaded_opportunities(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return loaders.load_opportunities(read_table(spark, data_dir, "opportunities"))


def loaded_stage_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return loaders.load_stage_history(read_table(spark, data_dir, "stage_history"),
                                      read_table(spark, data_dir, "opportunities"))


def loaded_won_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_won_deals(read_table(spark, data_dir, "won_deals"))
