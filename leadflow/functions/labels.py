"""Normalising free-text category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tabs, newlines, no-break spaces and those of other widths.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Alternating runs of letters and of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"


def strip_unicode_space(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_SPACE))


def title_case_runs(col: Column | str) -> Column:
    """Strip edge white space, then capitalise the first letter of every run
    of letters and lower-case the rest: ``outbound SDR`` gives ``Outbound Sdr``,
    ``mixed-use dev`` gives ``Mixed-Use Dev`` and ``o'neil 3rd`` gives
    ``O'Neil 3Rd``. NULL stays NULL.
    """
    stripped = strip_unicode_space(col)
    runs = F.regexp_extract_all(stripped, F.lit(_RUNS), 1)
    # Letters and plain spaces only: ``initcap`` already capitalises each run.
    return (F.when(stripped.rlike(r"^[\p{L} ]*$"), F.initcap(stripped))
             .when(stripped.isNotNull(), F.array_join(F.transform(runs, F.initcap), "")))
