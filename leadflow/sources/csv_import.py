"""Importing headered CSV exports of the CRM."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.missing import null_if_missing
from leadflow.schemas import RAW_SCHEMAS
from leadflow.session import fresh_output_dir

# Text is taken as stored; a file whose header differs from the first one's fails.
CSV_OPTIONS = {
    "header": "true", "enforceSchema": "false", "multiLine": "true", "lineSep": "\n", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}


def read_export_csv(spark: SparkSession, path: str, table: str = "raw_leads") -> DataFrame:
    """Read a CSV export (a file, folder or glob) as the raw table ``table``.

    Columns are matched by header name, in any order; further ones are ignored,
    and a missing one raises ``ValueError``. Files with another header than the
    first one's make the job fail. Missing-value tokens become NULL in every
    column. An export without the column ``index`` is numbered from 0 in the order
    of its files' names, numbers in them by size, and the records in them.
    """
    schema = RAW_SCHEMAS[table]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    numbered = "index" in schema.names and "index" not in header
    missing = [c for c in schema.names if c not in header and not (numbered and c == "index")]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    places = [f"_{i}" for i in range(len(header))]
    parsed = csv_records(spark, path).withColumn("record", F.from_csv("text", ", ".join(f"{p} STRING" for p in places), CSV_OPTIONS))
    names = F.array(*[F.col("record")[p] for p in places])
    other = F.raise_error(F.concat(F.lit("another header in "), "file")).cast("boolean")
    rows = parsed.where(F.when(F.col("position") > 0, True).when(names == F.array(*map(F.lit, header)), False).otherwise(other))
    return rows.select(*[
        (F.col("index") if numbered and f.name == "index" else null_if_missing(F.col("record")[f"_{header.index(f.name)}"]))
        .cast(f.dataType).alias(f.name) for f in schema.fields])


def _placed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its number in its part of the file, the quotes in it and before
    it, and the records begun up to it: if the part starts outside quotes, and within."""
    part, line, before, outside, within = None, 0, 0, 0, 0
    for batch in batches:
        file, block = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
        quotes = pc.count_substring(batch["value"], '"').to_numpy().astype("int64")
        filled = pc.binary_length(batch["value"]).to_numpy() > 0
        found = np.zeros((4, len(block)), "int64")
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            here = batch["file"][int(start)].as_py(), block[start]
            if here != part:
                part, line, before, outside, within = here, 0, 0, 0, 0
            here = slice(start, end)
            found[0, here] = line + np.arange(end - start)
            found[1, here] = before + np.cumsum(quotes[here]) - quotes[here]
            even = found[1, here] % 2 == 0
            found[2, here] = outside + np.cumsum(even & filled[here])
            found[3, here] = within + np.cumsum(~even & filled[here])
            line, before = line + end - start, int(found[1, end - 1] + quotes[end - 1])
            outside, within = int(found[2, end - 1]), int(found[3, end - 1])
        yield pa.RecordBatch.from_arrays(
            [batch["value"], batch["file"], batch["block"], pa.array(quotes), *map(pa.array, found)],
            ["value", "file", "block", "quotes", "line", "before", "outside", "within"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files, each as one text, read by as many tasks as their size asks for.

    A task that starts in the middle of a file can't know whether it starts within
    a quoted field, where a line break ends no record. So lines are read as they
    are and their quotes counted: a line starts a record if the quotes before it in
    the file are even. Sums per part of a file tell each part how it starts. Only
    the lines of records that go over several are shuffled.

    Returns ``file``, ``position`` (in the file, its header being 0), ``index`` (in
    all files, without headers) and ``text``. Empty lines are no records.
    """
    folder = fresh_output_dir(spark, "csv-lines")
    # Written once, as another read may cut the files into other parts.
    spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")).mapInArrow(
        _placed_lines, "value string, file string, block long, quotes long, line long, before long, outside long, within long"
    ).write.option("compression", "zstd").parquet(folder)
    lines = spark.read.parquet(folder)

    # These windows see a row per part or file.
    digits_by_size = F.transform(F.regexp_extract_all("file", F.lit(r"(\d+|\D+)")), lambda x: F.when(
        x.rlike(r"^\d"), F.lpad(x, 20, "0")).otherwise(x))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.orderBy(digits_by_size, "file").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "block").agg(F.sum("quotes").alias("in_part"), F.max("outside").alias("outside"),
                                               F.max("within").alias("within"))
    parts = parts.withColumn("open", F.coalesce(F.sum("in_part").over(before), F.lit(0)) % 2 == 1)
    parts = parts.withColumn("records", F.when(F.col("open"), F.col("within")).otherwise(F.col("outside")))
    parts = parts.withColumn("earlier", F.coalesce(F.sum("records").over(before), F.lit(0)))
    files = parts.groupBy("file").agg((F.sum("records") - 1).alias("records")).select(
        "file", F.coalesce(F.sum("records").over(earlier_files), F.lit(0)).alias("offset"))
    parts = parts.join(F.broadcast(files), "file").select("file", "block", "open", "earlier", "offset")

    # Lines before a part's first record belong to the last one before it.
    place = F.when(F.col("open"), F.col("within")).otherwise(F.col("outside"))
    starts = F.col("open") == (F.col("before") % 2 == 1)
    placed = lines.join(F.broadcast(parts), ["file", "block"]).where(~starts | (F.col("value") != "")).select(
        "file", "block", "line", "value", (F.col("earlier") + place - 1).alias("position"), "offset",
        (starts & (F.col("quotes") % 2 == 0)).alias("whole"))
    index = (F.col("offset") + F.col("position") - 1).alias("index")
    joined = placed.where(~F.col("whole")).groupBy("file", "position", "offset").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "line", "value")))["value"], "\n").alias("text"))
    return placed.where("whole").select("file", "position", index, F.col("value").alias("text")).unionByName(
        joined.select("file", "position", index, "text"))
