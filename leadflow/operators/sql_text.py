"""Building blocks for the reference SQL kept beside each operator.

The reference statements are written for DuckDB over the four extracts
registered as views (``raw_leads``, ``opportunities``, ``stage_history``,
``won_deals``). They restate each report independently of the Spark code, so
tests can compare the two. Percentages use integer arithmetic so both engines
round the same exact value half away from zero.
"""

from __future__ import annotations

from leadflow.functions.missing import MISSING_TOKENS


def pct_sql(n: str, d: str, scale: int) -> str:
    """``n * 100 / d`` rounded half away from zero (n, d >= 0); NULL for d = 0."""
    mul = 2 * 10 ** (scale + 2)
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"((({n})::HUGEINT * {mul} + ({d})) // (2 * ({d})::HUGEINT)) / {10 ** scale}.0 END)::DOUBLE")


def tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def null_token_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({tokens_sql()}) THEN NULL ELSE {col} END"


def title_sql(col: str) -> str:
    """Strip edge white space and capitalise each run of letters."""
    s = f"regexp_replace({col}, '^[\\s\\x{{0B}}\\x{{A0}}]+|[\\s\\x{{0B}}\\x{{A0}}]+$', '', 'g')"
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END")


def mixed_date_sql(col: str) -> str:
    fmts = ["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y", "%Y-%m-%d %H:%M:%S", "%B %d, %Y", "%m-%d-%Y"]
    return "coalesce(" + ", ".join(f"try_strptime({col}, '{f}')" for f in fmts) + ")::DATE"


DISTINCT_OPPS = "(SELECT DISTINCT * FROM opportunities)"
DISTINCT_HISTORY = "(SELECT DISTINCT * FROM stage_history)"
