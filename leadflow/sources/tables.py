"""Reading the CRM tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import COPY_KEYS, RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one CRM table (``raw_leads``, ``opportunities``, ``stage_history``
    or ``won_deals``) from ``<data_dir>/<name>.parquet`` with its fixed schema,
    so a drifting file fails loudly instead of changing types downstream."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Keep one row of every re-delivered copy (exact repeats count once).

    Rows equal on the table's copy key (``COPY_KEYS``) are whole-row copies,
    so keeping one row per key gives the same rows as a whole-row
    ``distinct``. Grouping by the key only lets Catalyst prune every column a
    report does not use down to the Parquet scan, and hashes a few key
    columns instead of whole rows with long free text.
    """
    return df.dropDuplicates(COPY_KEYS[table])
