"""Fixed schemas of the CRM tables, raw and clean.

Every column is nullable: the CRM enforces no constraint, so the operators
handle NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, I = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.IntegerType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The lead export as it lands: labels and dates are free text.
RAW_LEADS = _struct(
    ("index", L), ("lead_id", S), ("created_date", S), ("lead_source", S),
    ("product_line", S), ("region", S), ("nam_owner", S), ("client_type", S),
    ("deal_value_usd", D), ("period", S), ("lead_status", S),
    ("disqualified_reason", S), ("exported_at", TS),
)

# Clean leads: parsed date, normalised labels, repaired values, outlier flag.
LEADS_CLEAN = _struct(
    ("index", L), ("lead_id", S), ("created_date", DATE), ("lead_source", S),
    ("product_line", S), ("region", S), ("nam_owner", S), ("client_type", S),
    ("deal_value_usd", D), ("period", S), ("lead_status", S),
    ("disqualified_reason", S), ("is_deal_value_outlier", B),
)

OPPORTUNITIES = _struct(
    ("opportunity_id", S), ("lead_id", S), ("opp_created_date", DATE),
    ("product_line", S), ("region", S), ("nam_owner", S), ("client_type", S),
    ("deal_value_usd", D), ("competitive_deal_flag", B),
    ("used_fasttrack_approval", B), ("period", S), ("final_stage", S),
    ("status", S), ("status_reason", S), ("closed_date", DATE),
)

STAGE_HISTORY = _struct(
    ("opportunity_id", S), ("stage", S), ("entry_date", DATE),
    ("exit_date", DATE), ("days_in_stage", I), ("period", S),
)

# The won-deal export keeps its day-first date text until it is loaded.
WON_DEALS_RAW = _struct(
    ("opportunity_id", S), ("lead_id", S), ("product_line", S), ("region", S),
    ("nam_owner", S), ("client_type", S), ("deal_value_usd", D),
    ("closed_date", S), ("period", S),
)

WON_DEALS = _struct(
    ("opportunity_id", S), ("lead_id", S), ("product_line", S), ("region", S),
    ("nam_owner", S), ("client_type", S), ("deal_value_usd", D),
    ("closed_date", DATE), ("period", S),
)

# Calls, mails and visits about a deal, and cost lines per lead source.
DEAL_CONTACTS = _struct(("contact_id", L), ("opportunity_id", S), ("contacted_at", TS), ("direction", S), ("channel", S))
SOURCE_SPEND = _struct(("spend_id", L), ("booked_date", DATE), ("lead_source", S), ("amount_usd", D))

RAW_SCHEMAS = {
    "raw_leads": RAW_LEADS,
    "opportunities": OPPORTUNITIES,
    "stage_history": STAGE_HISTORY,
    "won_deals": WON_DEALS_RAW,
    "deal_contacts": DEAL_CONTACTS,
    "source_spend": SOURCE_SPEND,
}

# Keys whose equal values mark re-delivered copies of the same row.
COPY_KEYS = {
    "raw_leads": ["index"],
    "opportunities": ["opportunity_id"],
    "stage_history": ["opportunity_id", "stage", "entry_date"],
    "won_deals": ["opportunity_id"],
    "deal_contacts": ["contact_id"],
    "source_spend": ["spend_id"],
}

# Funnel stages in order, and the outcome statuses.
STAGES = ["Qualify", "Develop", "Propose", "Close"]
STATUSES = ["Won", "Lost", "Open"]
PERIODS = ["P1", "P2"]
