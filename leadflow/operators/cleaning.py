"""Cleaning the raw lead export into ``leads_clean``.

The row-level rules (marked copies, missing tokens, dates, labels, defaults,
negative values, blank reasons) are plain projections and filters that stay
inside whole-stage code generation. The two rules that need the whole table,
the outlier fences and the group medians used for imputation, are small
aggregates joined back to the rows: the fences are one row, the medians one
row per (client_type, product_line).

Order matters: the fences are fixed on the values after marked copies are
dropped but before negatives are removed and gaps imputed, while the flag
tests the repaired value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import (
    LEAD_DATE_FORMATS, exact_quantiles, null_if_missing, parse_mixed_date, title_case_runs,
)
from leadflow.functions.copies import drop_copies
from leadflow.functions.quantiles import null_safe_join
from leadflow.schemas import LEADS_CLEAN, RAW_LEADS

TEXT_COLUMNS = [f.name for f in RAW_LEADS.fields if f.dataType.typeName() == "string"]
LABEL_COLUMNS = ["lead_source", "region"]
DEFAULTS = {"region": "Unknown", "nam_owner": "Unassigned"}
IMPUTE_KEYS = ["client_type", "product_line"]
VALUE = "deal_value_usd"
OUTLIER_FLAG = "is_deal_value_outlier"


def is_marked_duplicate(col: str = "lead_id", marker: str = "dup") -> Column:
    """True when the id contains the copy marker in any case; NULL ids are not marked."""
    return F.coalesce(F.lower(F.col(col)).contains(marker.lower()), F.lit(False))


def drop_marked_duplicates(df: DataFrame, col: str = "lead_id", marker: str = "dup") -> DataFrame:
    """Delete rows whose id carries the copy marker (``-DUP``, ``_Dup`` ...).

    Ids repeated without a marker survive; ``duplicate_keys`` reports them.
    """
    return df.where(~is_marked_duplicate(col, marker))


def dedupe_export_rows(raw: DataFrame) -> DataFrame:
    """One row per export index.

    A re-delivered row repeats its index and every other value, so keeping
    one row per index is exact. Only the index column and the few repeated rows
    are shuffled, and the scan reads only the columns a report uses.
    """
    return drop_copies(raw, ["index"])


def unmarked_rows(raw: DataFrame, unique: bool = False) -> DataFrame:
    """Export rows without marked copies, one per index. ``unique`` says that the
    rows have each index once already."""
    rows = drop_marked_duplicates(raw)
    return rows if unique else dedupe_export_rows(rows)


def null_missing_tokens(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing-value tokens in text columns, and NaN in the deal value, become NULL."""
    cols = [c for c in (cols or TEXT_COLUMNS) if c in df.columns]
    out = df.withColumns({c: null_if_missing(c) for c in cols})
    if VALUE in out.columns:
        out = out.withColumn(VALUE, F.when(~F.isnan(VALUE), F.col(VALUE)))
    return out


def parse_dates(df: DataFrame, col: str = "created_date",
                formats: Sequence[str] = LEAD_DATE_FORMATS) -> DataFrame:
    return df.withColumn(col, parse_mixed_date(col, formats))


def normalize_labels(df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    return df.withColumns({c: title_case_runs(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """NULL labels take a default; empty strings stay as they are."""
    return df.fillna(dict(defaults))


def null_negatives(df: DataFrame, col: str = VALUE) -> DataFrame:
    """Negative values become NULL; zero stays."""
    return df.withColumn(col, F.when(F.col(col) >= 0, F.col(col)))


def blank_to_null(df: DataFrame, cols: Sequence[str] = ("disqualified_reason",)) -> DataFrame:
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def prepare_lead_values(rows: DataFrame, formats: Sequence[str] = LEAD_DATE_FORMATS) -> DataFrame:
    """Value-level cleaning: missing tokens and NaN become NULL, dates are
    parsed, labels normalised and defaults filled. Deal values keep their sign,
    since the fences are taken on them."""
    out = null_missing_tokens(rows)
    out = parse_dates(out, "created_date", formats)
    out = normalize_labels(out)
    return fill_defaults(out)


def prepare_lead_rows(raw: DataFrame, formats: Sequence[str] = LEAD_DATE_FORMATS) -> DataFrame:
    """Row-level cleaning shared by batch and streaming ingestion: drops marked
    copies, then applies ``prepare_lead_values``."""
    return prepare_lead_values(drop_marked_duplicates(raw), formats)


def iqr_fences(values: DataFrame, col: str = VALUE, k: float = 1.5) -> DataFrame:
    """One row: q1, q2, q3 (linear interpolation), iqr and the fences
    ``q1 - k*iqr`` and ``q3 + k*iqr`` over the non-NULL, non-NaN values."""
    q = exact_quantiles(values, col, [0.25, 0.5, 0.75], names=["q1", "q2", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q2", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )


def group_medians(df: DataFrame, keys: Sequence[str] = IMPUTE_KEYS, col: str = VALUE,
                  name: str = "median_deal_value") -> DataFrame:
    """Median (linear interpolation) of each group's non-NULL values.

    Groups with a NULL key are left out, as the imputation never uses them; a
    group whose values are all NULL is kept with a NULL median.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    groups = keyed.select(*keys).distinct()
    med = exact_quantiles(keyed, col, [0.5], keys=keys, names=[name]).drop("n")
    return null_safe_join(groups, med, keys, "left")


def impute_group_median(df: DataFrame, medians: DataFrame, keys: Sequence[str] = IMPUTE_KEYS,
                        col: str = VALUE, median_col: str = "median_deal_value") -> DataFrame:
    """NULL values take their group's median. Rows with a NULL key, or in a
    group with no values, stay NULL. Plain equi-join: NULL keys never match."""
    m = medians.select(*[F.col(k).alias(f"__m_{k}") for k in keys], F.col(median_col).alias("__med"))
    cond = None
    for k in keys:
        c = df[k] == m[f"__m_{k}"]
        cond = c if cond is None else cond & c
    joined = df.join(m, cond, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("__med"))) \
        .drop("__med", *[f"__m_{k}" for k in keys])


def flag_iqr_outliers(df: DataFrame, fences: DataFrame, col: str = VALUE,
                      flag: str = OUTLIER_FLAG) -> DataFrame:
    """True strictly outside the fences, false for NULL; every row is kept.

    ``fences`` is the one-row output of ``iqr_fences``; joining a single row
    is a broadcast of fixed size.
    """
    f = fences.select(F.col("lower_bound").alias("__lo"), F.col("upper_bound").alias("__hi"))
    c = F.col(col)
    out = df.crossJoin(F.broadcast(f))
    return out.withColumn(flag, F.coalesce((c < F.col("__lo")) | (c > F.col("__hi")), F.lit(False))) \
        .drop("__lo", "__hi")


def pre_repair_values(raw: DataFrame, unique: bool = False) -> DataFrame:
    """Export rows with index copies counted once and marked copies dropped,
    with deal values as typed: NULL and NaN are left for the callers to skip,
    negatives and too-large values are kept. The base of the fences, the
    histogram, the density and the box-plot figures."""
    rows = unmarked_rows(raw, unique)
    return rows.withColumn(VALUE, F.when(~F.isnan(VALUE), F.col(VALUE)))


def repair_values(rows: DataFrame, k: float = 1.5) -> DataFrame:
    """Negative deal values become NULL, NULL ones take the median of their
    client type and product line, and values outside the fences are flagged.

    The fences come from every value, negatives included, and the medians from
    the non-negative ones with both keys. One quantile computation gives both:
    each row counts for the whole table and for its group. Its result, a number
    per group, reaches the rows as the value of a subquery that runs once.
    """
    v = F.col(VALUE)
    group = F.struct(*IMPUTE_KEYS)
    keyed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in IMPUTE_KEYS])
    scopes = F.array(F.struct(F.lit(None).cast(rows.select(group).schema[0].dataType).alias("group"), v.alias("v")),
                     F.struct(F.when(keyed & (v >= 0), group).alias("group"), F.when(keyed & (v >= 0), v).alias("v")))
    stacked = rows.select(F.inline(F.when(keyed & (v >= 0), scopes).otherwise(F.slice(scopes, 1, 1))))
    q = exact_quantiles(stacked, "v", [0.25, 0.5, 0.75], keys=["group"], names=["q1", "q2", "q3"])
    overall, iqr = F.col("group").isNull(), F.col("q3") - F.col("q1")
    found = q.agg(F.max(F.when(overall, F.col("q1") - k * iqr)).alias("low"), F.max(F.when(overall, F.col("q3") + k * iqr)).alias("high"),
                  F.map_from_entries(F.collect_list(F.when(~overall, F.struct("group", "q2")))).alias("medians"))
    found = found.select(F.struct("*")).scalar()
    value = F.coalesce(F.when(v >= 0, v), F.when(keyed, F.try_element_at(found["medians"], group)))
    return rows.withColumn(VALUE, value).withColumn(
        OUTLIER_FLAG, F.coalesce((v < found["low"]) | (v > found["high"]), F.lit(False)))


def clean_lead_rows(raw: DataFrame, formats: Sequence[str] = LEAD_DATE_FORMATS) -> DataFrame:
    """``clean_leads`` without the repaired deal value and the outlier flag.

    Each row is cleaned by itself, so a report reads and parses only the
    columns it uses.
    """
    rows = blank_to_null(prepare_lead_values(dedupe_export_rows(drop_marked_duplicates(raw)), formats))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEADS_CLEAN.fields
                         if f.name in rows.columns and f.name != VALUE])


def clean_leads(raw: DataFrame, k: float = 1.5,
                formats: Sequence[str] = LEAD_DATE_FORMATS, unique: bool = False) -> DataFrame:
    """The raw export as ``leads_clean``: one row per surviving export index,
    in the 13 clean columns (``exported_at`` is dropped)."""
    # The fences and medians read three columns of the export, and the rows are
    # cleaned as they are read again.
    rows = prepare_lead_values(unmarked_rows(raw, unique), formats)
    out = blank_to_null(repair_values(rows, k))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LEADS_CLEAN.fields])


# Reference SQL (DuckDB) --------------------------------------------------

def _clean_leads_ctes() -> str:
    from leadflow.operators.sql_text import mixed_date_sql, null_token_sql, title_sql
    text = ["lead_id", "created_date", "lead_source", "product_line", "region", "nam_owner",
            "client_type", "period", "lead_status", "disqualified_reason"]
    tok = ", ".join(f"{null_token_sql(c)} AS {c}" for c in text)
    return f"""
WITH base AS (
  SELECT DISTINCT * FROM raw_leads WHERE NOT coalesce(contains(lower(lead_id), 'dup'), false)
), tok AS (
  SELECT index, {tok}, CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS deal_value_usd
  FROM base
), prep AS (
  SELECT index, lead_id, {mixed_date_sql('created_date')} AS created_date,
         {title_sql('lead_source')} AS lead_source, product_line,
         coalesce({title_sql('region')}, 'Unknown') AS region, coalesce(nam_owner, 'Unassigned') AS nam_owner,
         client_type, deal_value_usd, period, lead_status, disqualified_reason
  FROM tok
), fences AS (
  SELECT quantile_cont(deal_value_usd, 0.25) AS q1, quantile_cont(deal_value_usd, 0.75) AS q3 FROM prep
), rep AS (
  SELECT * REPLACE (CASE WHEN deal_value_usd >= 0 THEN deal_value_usd END AS deal_value_usd) FROM prep
), med AS (
  SELECT client_type, product_line, quantile_cont(deal_value_usd, 0.5) AS m FROM rep
  WHERE client_type IS NOT NULL AND product_line IS NOT NULL GROUP BY client_type, product_line
), imp AS (
  SELECT rep.* REPLACE (coalesce(rep.deal_value_usd, med.m) AS deal_value_usd) FROM rep
  LEFT JOIN med ON rep.client_type = med.client_type AND rep.product_line = med.product_line
)"""


CLEAN_LEADS_CTES = _clean_leads_ctes()

# The clean_leads job as one statement; other reference statements read it
# as a CTE named leads.
CLEAN_LEADS_SQL = CLEAN_LEADS_CTES + """
SELECT index, lead_id, created_date, lead_source, product_line, region, nam_owner, client_type,
       deal_value_usd, period, lead_status, nullif(disqualified_reason, '') AS disqualified_reason,
       coalesce(deal_value_usd < q1 - 1.5 * (q3 - q1) OR deal_value_usd > q3 + 1.5 * (q3 - q1), false)
         AS is_deal_value_outlier
FROM imp CROSS JOIN fences"""

# Export rows with copies counted once and marked copies dropped, values as typed.
PRE_REPAIR_SQL = ("SELECT * REPLACE (CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END "
                  "AS deal_value_usd) FROM (SELECT DISTINCT * FROM raw_leads "
                  "WHERE NOT coalesce(contains(lower(lead_id), 'dup'), false))")


def with_leads(sql: str) -> str:
    """Prefix a statement with the clean leads as ``leads``."""
    return f"WITH leads AS ({CLEAN_LEADS_SQL}) {sql}"


IQR_FENCES_SQL = f"""
SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (SELECT quantile_cont(deal_value_usd, 0.25) q1, quantile_cont(deal_value_usd, 0.5) q2,
             quantile_cont(deal_value_usd, 0.75) q3 FROM ({PRE_REPAIR_SQL}))"""

GROUP_MEDIANS_SQL = CLEAN_LEADS_CTES + """
SELECT client_type, product_line, m AS median_deal_value FROM med"""

REFERENCE_SQL = {
    "clean_leads": CLEAN_LEADS_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "group_medians": GROUP_MEDIANS_SQL,
}
