"""Structured Streaming jobs over landing folders of export files.

Export files land in a folder over time; each job reads the folder as a file
stream with the table's fixed schema, so new files become new micro-batches
and the checkpoint records which files were taken. Restarting a job with the
same checkpoint resumes after the last committed batch: no file is read
twice and none is skipped.

Three jobs:

* ``daily_lead_intake``: running count of new leads per creation day and
  clean lead source.
* ``won_revenue_feed``: won deals and revenue per product line and period.
* ``lead_ingestion``: the row rules of cleaning applied to every landing
  lead row, appended once per export index to a leads table.

Re-delivered lead rows repeat their index and every other value, and files may
land months late or out of order. The index, and the id of a won deal, is
therefore kept in the state without expiry: one entry each, in RocksDB, off the
heap. Every batch opens and saves each partition of the state, whatever its size,
so a new job's state has a few partitions per core, not one per shuffle partition.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions import null_if_missing, parse_mixed_date, title_case_runs
from leadflow.operators import cleaning
from leadflow.schemas import RAW_SCHEMAS

INGESTED_COLUMNS = ["index", "lead_id", "created_date", "lead_source", "product_line", "region",
                    "nam_owner", "client_type", "deal_value_usd", "period", "lead_status",
                    "disqualified_reason", "exported_at"]
# A batch saves what it changed in the state, and no count of all keys is kept, which would read each before writing it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS_PER_CORE = 2


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A file stream over ``landing_dir`` (a folder or a glob such as
    ``landing/*``, re-listed every trigger) with the fixed schema of
    ``table`` (``raw_leads`` or ``won_deals``). Files are taken oldest first.

    A micro-batch takes the files that have landed, up to ``max_bytes_per_trigger``
    of them. Every batch saves the state of all partitions, so batches of a file
    each would make an export slower the more files it is written in;
    ``max_files_per_trigger`` asks for a limit by files instead."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else \
        {"maxBytesPerTrigger": max_bytes_per_trigger}
    return spark.readStream.schema(RAW_SCHEMAS[table]).options(**limit).parquet(landing_dir)


def unique_lead_rows(rows: DataFrame) -> DataFrame:
    """Each export index once, however late or out of order its copies land.

    The state holds every index seen and never expires, so no first delivery is
    taken for a late one.
    """
    return rows.dropDuplicates(["index"])


def daily_lead_intake(rows: DataFrame) -> DataFrame:
    """Leads per (day, lead_source) over a stream of raw export rows.

    Marked copies are left out, each index counts once, the day is the
    parsed creation date (NULL for junk) and the source is cleaned as in
    ``clean_leads``; NULLs form their own groups.
    """
    unique = unique_lead_rows(cleaning.drop_marked_duplicates(rows))
    keyed = unique.select(
        parse_mixed_date(null_if_missing("created_date")).alias("day"),
        title_case_runs(null_if_missing("lead_source")).alias("lead_source"))
    return keyed.groupBy("day", "lead_source").agg(F.count(F.lit(1)).alias("leads"))


def won_revenue_feed(rows: DataFrame) -> DataFrame:
    """Won deals (distinct opportunity ids) and revenue per (product_line,
    period) over a stream of won-deal export rows; repeats count once."""
    unique = rows.dropDuplicates(["opportunity_id"])
    return unique.groupBy("product_line", "period").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.sum("deal_value_usd").alias("won_revenue"))


def ingested_lead_rows(rows: DataFrame) -> DataFrame:
    """The row rules of cleaning on a stream of export rows, each index once.

    Rules needing the whole table (fences, imputation) are not applied, and
    the landing time is kept.
    """
    unique = unique_lead_rows(rows)
    out = cleaning.prepare_lead_rows(unique)
    out = cleaning.blank_to_null(cleaning.null_negatives(out))
    return out.select(*INGESTED_COLUMNS)


def _snapshot_writer(output_dir: str):
    """foreachBatch sink that writes each batch as a new snapshot in ``output_dir``.

    Used with complete output mode, where each batch is the whole result (a
    table bounded by its group domain). Readers take the latest finished
    snapshot, so they never find a half-written one. A batch that runs again after
    a failure gets a snapshot of its own with the same rows. Of the snapshots of
    this run, the last two stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output_dir}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(folder)
        written.append(folder)
        while len(written) > 2:
            path, files = _hadoop_path(batch.sparkSession, written.pop(0))
            files.delete(path, True)
    return write


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Settings for the state of a streaming query that is started inside.

    A query takes a copy of the session's settings when it starts, and one that goes
    on from a checkpoint keeps those it began with, so that the number of partitions
    never changes under its state.
    """
    partitions = partitions or STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(partitions), **STATE_SETTINGS}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_snapshot_query(result: DataFrame, output_dir: str, checkpoint_dir: str,
                         name: str | None = None, available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregate and keep its latest complete result in
    ``output_dir``. ``available_now`` processes what has landed and stops;
    otherwise the query keeps running on a processing-time trigger.
    ``state_partitions`` (two per core by default) is fixed by the first run."""
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_snapshot_writer(output_dir)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    with _state_settings(result.sparkSession, state_partitions):
        return writer.start()


def start_lead_ingestion(rows: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Append cleaned, deduplicated lead rows to the Parquet table at
    ``table_dir``. The file sink commits each batch in its metadata log, so
    readers of ``table_dir`` see every batch exactly once, across restarts.
    ``state_partitions`` (two per core by default) is fixed by the first run."""
    writer = (ingested_lead_rows(rows).writeStream.outputMode("append")
              .format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    with _state_settings(rows.sparkSession, state_partitions):
        return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to take everything that has landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_snapshot(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """The latest complete result written by ``start_snapshot_query``."""
    path, files = _hadoop_path(spark, f"{output_dir}/snapshot-*/_SUCCESS")
    finished = sorted(s.getPath().getParent().toString() for s in files.globStatus(path))
    return spark.read.schema(schema).parquet(finished[-1])


def job_dirs(base_dir: str) -> dict[str, str]:
    """Standard layout of one streaming job: its output and its checkpoint."""
    return {"output": os.path.join(base_dir, "output"), "checkpoint": os.path.join(base_dir, "checkpoint")}


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The leads table written by ``start_lead_ingestion`` (committed batches only)."""
    return spark.read.parquet(table_dir).select(*INGESTED_COLUMNS)
