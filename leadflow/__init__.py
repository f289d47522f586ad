"""leadflow: Spark-native sales-funnel analytics.

Cleans raw CRM lead exports, loads opportunities, stage history and won-deal
exports into typed tables, and answers funnel questions (stage conversion,
loss reasons, owner performance, revenue by source and product, the effect of
a pricing change, time-in-stage versus winning) as lazy DataFrame operators.

Layout:

* ``leadflow.functions``  column-expression helpers (percentages, missing
  tokens, mixed-format dates, label normalisation, exact quantiles).
* ``leadflow.sources``    typed reads, loaders with validation side outputs,
  CSV export and catalog publishing.
* ``leadflow.operators``  ``DataFrame -> DataFrame`` analysis operators.
* ``leadflow.plans``      jobs that read the four CRM tables from a folder and
  run one report, plus the end-to-end refresh job.
* ``leadflow.streaming``  Structured Streaming ingestion and live aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
