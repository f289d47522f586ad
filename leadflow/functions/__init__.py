"""Column-expression helpers shared by the operators."""

from leadflow.functions.dates import LEAD_DATE_FORMATS, parse_day_first_date, parse_mixed_date
from leadflow.functions.labels import strip_unicode_space, title_case_runs
from leadflow.functions.missing import MISSING_TOKENS, is_missing_text, null_if_missing
from leadflow.functions.percent import pct, ratio_round, ratio_round_half_even
from leadflow.functions.quantiles import exact_quantiles

__all__ = [
    "LEAD_DATE_FORMATS", "parse_mixed_date", "parse_day_first_date",
    "strip_unicode_space", "title_case_runs",
    "MISSING_TOKENS", "is_missing_text", "null_if_missing",
    "pct", "ratio_round", "ratio_round_half_even",
    "exact_quantiles",
]
