"""All reference statements (DuckDB), gathered from the operator and job modules."""

from leadflow.operators import (
    cleaning, comparisons, funnel, lead_merge, losses, open_deals, profiling, quality, scorecards, velocity,
)
from leadflow.plans import jobs

QUERIES: dict[str, str] = {}
for _module in (cleaning, comparisons, funnel, lead_merge, losses, open_deals, profiling, quality, scorecards, velocity,
                jobs):
    QUERIES.update(_module.REFERENCE_SQL)
