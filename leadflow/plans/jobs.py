"""Jobs that write: loaders, the CSV export, catalog publishing, the owner
backfill and the end-to-end refresh.

Tables go to the caller's catalog namespace, other output to a new folder under
the cluster's shared scratch folder (``spark.checkpoint.dir``) or one that the
caller names, which must not exist yet. So reruns and restarts after a failure
never append twice, and no files but a job's own are replaced.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import (
    approx, cleaning, comparisons, funnel, lead_merge, losses, models, open_deals, profiling, quality, scorecards, velocity,
)
from leadflow.operators.funnel import OPP_STAGE_DETAIL_COLUMNS
from leadflow.plans import reports
from leadflow.session import fresh_output_dir
from leadflow.sources import catalog, distinct_rows, read_table
from leadflow.sources.csv_export import read_clean_csv, write_clean_csv
from leadflow.schemas import LEADS_CLEAN, OPPORTUNITIES, RAW_LEADS, STAGE_HISTORY, WON_DEALS

DEFAULT_NAMESPACE = "crm"


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def load_opportunities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the opportunity extract into ``<out>/opportunities`` and its
    rejected rows, with the failed rule, into ``<out>/opportunities_rejected``;
    return the loaded table as written."""
    out_dir = out_dir or fresh_output_dir(spark, "load-opportunities")
    loaded, rejected = reports.loaded_opportunities(spark, data_dir)
    _write_parquet(loaded, os.path.join(out_dir, "opportunities"))
    _write_parquet(rejected, os.path.join(out_dir, "opportunities_rejected"))
    return spark.read.schema(OPPORTUNITIES).parquet(os.path.join(out_dir, "opportunities"))


def load_stage_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the stage history into ``<out>/stage_history`` with orphan and
    out-of-domain rows reported in ``<out>/stage_history_rejected``."""
    out_dir = out_dir or fresh_output_dir(spark, "load-stage-history")
    loaded, rejected = reports.loaded_stage_history(spark, data_dir)
    _write_parquet(loaded, os.path.join(out_dir, "stage_history"))
    _write_parquet(rejected, os.path.join(out_dir, "stage_history_rejected"))
    return spark.read.schema(STAGE_HISTORY).parquet(os.path.join(out_dir, "stage_history"))


def load_won_deals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the won-deal export, day-first dates read as dates, into ``<out>/won_deals``."""
    out_dir = out_dir or fresh_output_dir(spark, "load-won-deals")
    _write_parquet(reports.loaded_won_deals(spark, data_dir), os.path.join(out_dir, "won_deals"))
    return spark.read.schema(WON_DEALS).parquet(os.path.join(out_dir, "won_deals"))


def export_clean_leads_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean leads as headered CSV part files (index first, NULL as an
    empty field) and return the folder read back with the clean schema."""
    path = out_dir or fresh_output_dir(spark, "clean-leads-csv")
    write_clean_csv(reports.clean_leads(spark, data_dir), path)
    return read_clean_csv(spark, path, LEADS_CLEAN)


def opp_stage_detail_sql(namespace: str) -> str:
    """The reporting view over the published tables."""
    o_cols = ", ".join(f"o.{c}" for c in OPP_STAGE_DETAIL_COLUMNS[:11])
    h_cols = ", ".join(f"h.{c}" for c in OPP_STAGE_DETAIL_COLUMNS[11:])
    ns = f"`{namespace}`"
    return (f"SELECT {o_cols}, {h_cols} FROM {ns}.`opportunities` o "
            f"JOIN {ns}.`stage_history` h ON o.opportunity_id = h.opportunity_id")


PUBLISHED = {"leads_clean": "table", "opportunities": "table", "stage_history": "table",
             "won_deals": "table", "opp_stage_detail": "view"}


# Opportunities and what belongs to them join by this key.
BUCKETED = {name: "opportunity_id" for name in ("opportunities", "stage_history", "won_deals")}


def stage_crm_tables(publisher: catalog.Publisher, data_dir: str, leads: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the clean leads (``leads`` if a caller has them) and the three loaded tables for the next commit."""
    spark = publisher.spark
    loaded_opps, _ = reports.loaded_opportunities(spark, data_dir)
    loaded_history, _ = reports.loaded_stage_history(spark, data_dir)
    tables = {"leads_clean": reports.clean_leads(spark, data_dir) if leads is None else leads, "opportunities": loaded_opps,
              "stage_history": loaded_history, "won_deals": reports.loaded_won_deals(spark, data_dir)}
    return publisher.stage(tables, BUCKETED)


def publish_crm_tables(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE,
                       publisher: catalog.Publisher | None = None) -> DataFrame:
    """Publish clean leads, the three loaded tables and the reporting view in
    ``namespace`` (created if absent); returns each object's row count. A caller
    that publishes often passes its own ``publisher``, which can remove old versions."""
    publisher = publisher or catalog.Publisher(spark, namespace)
    stage_crm_tables(publisher, data_dir)
    publisher.commit()
    catalog.replace_view(spark, publisher.namespace, "opp_stage_detail", opp_stage_detail_sql(publisher.namespace))
    return catalog.object_counts(spark, publisher.namespace, PUBLISHED)


def found_owners(leads: DataFrame, opps: DataFrame, unassigned: str = "Unassigned") -> DataFrame:
    """Unassigned leads whose opportunities have an owner, with the smallest
    one (byte order) as ``nam_owner``."""
    owners = opps.where(F.col("nam_owner").isNotNull() & F.col("lead_id").isNotNull()) \
        .groupBy("lead_id").agg(F.min("nam_owner").alias("nam_owner")).where(F.col("nam_owner") != unassigned)
    return leads.where(F.col("nam_owner") == unassigned).drop("nam_owner").join(owners, "lead_id").select(*leads.columns)


def update_lead_owners(spark: SparkSession, opps: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> int:
    """Give unassigned leads of ``namespace.leads_clean`` the owner of their
    opportunity, and return how many there were.

    Leads are matched by index; all others stay as they are. Only the parts of the
    table that hold such leads are written, none of them in a second run.
    """
    leads = spark.table(f"`{namespace}`.`leads_clean`")
    folder = fresh_output_dir(spark, "found-owners")
    found_owners(leads, opps).write.parquet(folder)
    found = spark.read.schema(leads.schema).parquet(folder)
    n = found.count()
    if n:
        catalog.Publisher(spark, namespace).replace_rows("leads_clean", found, "index")
    return n


def backfill_lead_owner_table(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish the clean leads of ``data_dir``, laid out in parts, and update their owners."""
    publisher = catalog.Publisher(spark, namespace)
    publisher.stage({"leads_clean": reports.clean_leads(spark, data_dir)}, part_by={"leads_clean": "index"})
    publisher.commit()
    update_lead_owners(spark, reports.opportunities(spark, data_dir), namespace)
    return spark.table(f"`{namespace}`.`leads_clean`").select(LEADS_CLEAN.names)


def report_builders(leads: DataFrame, opps: DataFrame, history: DataFrame, won: DataFrame) -> dict:
    """Every funnel report, as functions of the published tables."""
    # Models are fitted as their report is built, so they are built at the same time.
    fitted = {
        "stage_absorption_win_probability": lambda: models.stage_absorption_win_probability(opps, history),
        "stage_age_win_model": lambda: models.stage_age_win_model(opps, history),
        "deal_win_scoring": lambda: models.deal_win_scoring(opps, history),
        "open_lead_scoring": lambda: models.open_lead_scoring(leads),
    }
    with ThreadPoolExecutor(len(fitted)) as pool:
        fitted = dict(zip(fitted, pool.map(lambda build: build(), fitted.values())))
    f = funnel.funnel_conversion(leads, opps, history)
    return fitted | {
        "funnel_conversion": f,
        "funnel_by_period": funnel.funnel_by_period(leads, opps, history),
        "funnel_bottleneck": funnel.funnel_bottleneck(f),
        "funnel_by_segment": funnel.funnel_by_segment(leads, opps, history),
        "stage_reach": funnel.stage_reach(opps, history),
        "lead_status_totals": funnel.lead_status_totals(leads),
        "stage_cohort_outcomes": funnel.stage_cohort_outcomes(opps, history),
        "monthly_lead_cohort_funnel": funnel.monthly_lead_cohort_funnel(leads, opps),
        "loss_reasons": losses.loss_reasons(opps),
        "loss_reasons_by_competition": losses.loss_reasons_by_competition(opps),
        "loss_reasons_by_segment": losses.loss_reasons_by_segment(opps),
        "loss_reasons_by_owner": losses.loss_reasons_by_owner(opps),
        "top_loss_reasons": losses.top_loss_reasons(opps),
        "owner_loss_mix": losses.owner_loss_mix(opps),
        "disqualification_reasons": losses.disqualification_reasons(leads),
        "competitive_loss_by_period": losses.competitive_loss_by_period(opps),
        "loss_stage_distribution": losses.loss_stage_distribution(opps),
        "owner_scorecard": scorecards.owner_scorecard(leads, opps),
        "owner_win_rates": scorecards.owner_win_rates(opps),
        "lead_source_roi": scorecards.lead_source_roi(leads, opps),
        "product_line_revenue": scorecards.product_line_revenue(leads, opps),
        "fasttrack_comparison": scorecards.fasttrack_comparison(opps),
        "period_win_rates": scorecards.period_win_rates(opps),
        "fasttrack_effect_by_segment": scorecards.fasttrack_effect_by_segment(opps),
        "monthly_won_revenue": scorecards.monthly_won_revenue(opps),
        "win_rate_by_deal_size": scorecards.win_rate_by_deal_size(opps),
        "stage_duration_stats": velocity.stage_duration_stats(opps, history),
        "stage_age_win_rates": velocity.stage_age_win_rates(opps, history),
        "sales_cycle_length": velocity.sales_cycle_length(opps),
        "stage_duration_percentiles": velocity.stage_duration_percentiles(opps, history),
        "owner_stage_velocity": velocity.owner_stage_velocity(opps, history),
        "value_counts": profiling.value_counts(leads),
        "orphan_records": quality.orphan_records(leads, opps, history, won),
        "final_stage_consistency": quality.final_stage_consistency(opps, history),
        "stage_sequence_anomalies": quality.stage_sequence_anomalies(history),
        "lead_opportunity_disagreements": quality.lead_opportunity_disagreements(leads, opps),
        "owner_status_counts": scorecards.owner_status_counts(opps),
        "owner_pipeline_coverage": scorecards.owner_pipeline_coverage(opps),
        "stale_deal_actions": velocity.stale_deal_actions(opps, history),
        "open_deals_as_of": velocity.open_deals_as_of(opps, history),
        "daily_stage_occupancy": velocity.daily_stage_occupancy(history),
        "lead_to_opportunity_lag": velocity.lead_to_opportunity_lag(leads, opps),
        "stage_transition_matrix": models.stage_transition_matrix(opps, history),
        "mix_adjusted_owner_win_rates": comparisons.mix_adjusted_owner_win_rates(opps),
        "fasttrack_adjusted_effect": comparisons.fasttrack_adjusted_effect(opps),
        "monthly_open_deal_balance": open_deals.monthly_open_deal_balance(quality.drop_inverted_dates(opps)),
        "open_deal_revenue_forecast": open_deals.open_deal_revenue_forecast(opps, history),
        "stage_entry_forecast": open_deals.stage_entry_forecast(opps, history),
        "intervention_thresholds": velocity.intervention_thresholds(opps, history),
        "revenue_change_causes": comparisons.revenue_change_causes(leads, opps),
        "drop_inverted_dates": quality.drop_inverted_dates(opps),
        "describe_all": profiling.describe_all(leads),
        "preview_rows": profiling.preview_rows(leads),
        "sparsest_groups": profiling.sparsest_groups(leads),
        "approx_distinct_leads_by_segment": approx.approx_distinct_leads_by_segment(leads),
        "approx_deal_value_quantiles": approx.approx_deal_value_quantiles(leads),
    }


def extract_reports(spark: SparkSession, data_dir: str, export: DataFrame, opps: DataFrame, leads: DataFrame) -> dict:
    """The reports on the extracts themselves, on contacts and on spend. ``export``
    holds the rows of the lead export, each index once."""
    typed = cleaning.pre_repair_values(export, unique=True)
    repaired = cleaning.null_negatives(cleaning.prepare_lead_rows(export))
    contacts = read_table(spark, data_dir, "deal_contacts")
    spend = distinct_rows(read_table(spark, data_dir, "source_spend"), "source_spend")
    return {
        "won_deals_reconciliation": quality.won_deals_reconciliation(reports.won_deals_raw(spark, data_dir), opps),
        "late_lead_rows": quality.late_lead_rows(export),
        "contact_follow_up_actions": open_deals.contact_follow_up_actions(opps, contacts),
        "follow_up_rule_backtest": open_deals.follow_up_rule_backtest(opps, contacts),
        "lead_source_return_on_spend": comparisons.lead_source_return_on_spend(spend, leads, opps),
        "won_value_vs_estimate": comparisons.won_value_vs_estimate(opps, export),
        "merge_lead_copies": lead_merge.merge_lead_copies(export, unique=True),
        "null_counts": reports.null_counts(spark, data_dir),
        "distinct_values": reports.distinct_values(spark, data_dir),
        "duplicate_keys": profiling.duplicate_keys(export),
        "canonicalize_by_keyword": profiling.canonicalize_by_keyword(export).select("index", "lead_status", "canonical_status"),
        "iqr_fences": cleaning.iqr_fences(typed),
        "positive_median": profiling.positive_median(typed),
        "group_medians": cleaning.group_medians(repaired),
        "value_histogram": profiling.value_histogram(typed),
        "value_density": profiling.value_density(typed),
        "box_stats": profiling.box_stats(typed),
        "approx_group_medians": approx.approx_group_medians(repaired),
        "lead_audit_rows": profiling.lead_audit_rows(export, leads),
        "table_shapes": profiling.table_shapes({**reports.extracts(spark, data_dir), "leads_clean": leads}),
    }


def refresh_funnel_reports(spark: SparkSession, data_dir: str, namespace: str = "crm_reports") -> DataFrame:
    """Raw files to published reports: clean and load, then compute every report
    from the tables so written and publish all of it at once, reports as
    ``namespace.report_<name>``. Returns the stored flagship funnel row.

    A run that stops part way leaves the tables and reports of the last one, and is
    simply run again; a rerun on unchanged input publishes identical tables.
    """
    publisher = catalog.Publisher(spark, namespace)
    # Cleaning and a dozen reports need the export without re-delivered rows: they are removed once.
    folder = fresh_output_dir(spark, "export-rows")
    _write_parquet(reports.export_rows(spark, data_dir), folder)
    export = spark.read.schema(RAW_LEADS).parquet(folder)
    t = stage_crm_tables(publisher, data_dir, cleaning.clean_leads(export, unique=True))
    found = report_builders(t["leads_clean"], t["opportunities"], t["stage_history"], t["won_deals"])
    found |= extract_reports(spark, data_dir, export, t["opportunities"], t["leads_clean"])
    publisher.stage({f"report_{name}": df for name, df in found.items()})
    publisher.commit()
    catalog.delete_folder(spark, folder)
    catalog.replace_view(spark, namespace, "opp_stage_detail", opp_stage_detail_sql(namespace))
    return spark.table(f"`{namespace}`.`report_funnel_conversion`")


def clean_leads_table(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Clean the export and write it as ``namespace.leads_clean``."""
    catalog.ensure_namespace(spark, namespace)
    catalog.replace_table(spark, namespace, "leads_clean", cleaning.clean_leads(reports.raw_leads(spark, data_dir)))
    return spark.table(f"`{namespace}`.`leads_clean`")


# Reference SQL (DuckDB) --------------------------------------------------

def _reference_sql() -> dict[str, str]:
    from leadflow.operators.cleaning import CLEAN_LEADS_SQL, with_leads
    from leadflow.operators.funnel import FUNNEL_CONVERSION_SQL
    from leadflow.operators.quality import OPP_STAGE_DETAIL_SQL
    from leadflow.operators.sql_text import DISTINCT_HISTORY, DISTINCT_OPPS
    cols = ", ".join("CASE WHEN l.nam_owner = 'Unassigned' AND owners.m IS NOT NULL THEN owners.m "
                     "ELSE l.nam_owner END AS nam_owner" if c == "nam_owner" else f"l.{c}"
                     for c in LEADS_CLEAN.names)
    backfill = with_leads(f"""
, owners AS (SELECT lead_id, min(nam_owner) AS m FROM {DISTINCT_OPPS}
             WHERE nam_owner IS NOT NULL AND lead_id IS NOT NULL GROUP BY lead_id)
SELECT {cols} FROM leads l LEFT JOIN owners ON l.lead_id = owners.lead_id""")
    objects = [("leads_clean", "table", "leads"), ("opportunities", "table", DISTINCT_OPPS),
               ("stage_history", "table", DISTINCT_HISTORY),
               ("won_deals", "table", "(SELECT DISTINCT * FROM won_deals)"),
               ("opp_stage_detail", "view", f"({OPP_STAGE_DETAIL_SQL})")]
    publish = with_leads("\nUNION ALL ".join(
        f"SELECT '{n}' AS object_name, '{k}' AS kind, count(*) AS row_count FROM {src}" for n, k, src in objects))
    return {
        "load_opportunities": f"SELECT * FROM {DISTINCT_OPPS}",
        "load_stage_history": f"SELECT * FROM {DISTINCT_HISTORY}",
        "export_clean_leads_csv": CLEAN_LEADS_SQL,
        "backfill_lead_owner": backfill,
        "publish_crm_tables": publish,
        "refresh_funnel_reports": FUNNEL_CONVERSION_SQL,
    }


REFERENCE_SQL = _reference_sql()
