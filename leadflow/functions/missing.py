"""Missing-value tokens of spreadsheet-style exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader of the export treats as a missing value, compared
# exactly (no trimming, case-sensitive).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]


def is_missing_text(col: Column | str) -> Column:
    """True for NULL or a missing-value token; never NULL itself."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """The text, or NULL when it is NULL or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(MISSING_TOKENS), c)
