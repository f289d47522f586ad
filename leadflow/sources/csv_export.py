"""Exporting clean leads as headered CSV part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import LEADS_CLEAN

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_clean_csv(df: DataFrame, path: str, index_first: str = "index") -> None:
    """Write headered CSV part files with the index column first. NULL is an
    empty field; an empty string is written as a quoted empty field (Spark's
    default) so it reads back as text; fields with commas, quotes or line
    breaks are quoted."""
    cols = [index_first] + [c for c in df.columns if c != index_first]
    df.select(*cols).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Read-side stand-in for a quoted empty field. The CSV reader turns any field
# equal to the null token into NULL, so a quoted empty field is read as this
# marker first and turned back into the empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def read_clean_csv(spark: SparkSession, path: str, schema=LEADS_CLEAN) -> DataFrame:
    """Read an exported folder back with the clean-leads schema: an empty
    field is NULL and a quoted empty field is the empty string."""
    from pyspark.sql import functions as F
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    text = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})
