"""Parsing dates typed in several formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats found in the lead export, month-first ones before any other reading,
# so an ambiguous 04/05/2024 is 5 April.
LEAD_DATE_FORMATS = [
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MMM-yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "MMMM dd, yyyy",
    "MM-dd-yyyy",
]

# The won-deal export writes dates day first: 03-04-2025 is 3 April 2025.
WON_DEAL_DATE_FORMAT = "dd-MM-yyyy"


# Pattern letters and the text shapes they accept when parsing.
_SHAPES = [
    ("yyyy", r"\d{4}"), ("MMMM", r"\p{L}+"), ("MMM", r"\p{L}{3}"), ("MM", r"\d{1,2}"),
    ("dd", r"\d{1,2}"), ("HH", r"\d{1,2}"), ("mm", r"\d{1,2}"), ("ss", r"\d{1,2}"),
    ("M", r"\d{1,2}"), ("d", r"\d{1,2}"),
]


def format_shape(fmt: str) -> str:
    """A regular expression for the text a datetime pattern can parse.

    Used as a cheap guard so that each value is handed only to the formats
    it could match: a failed parse costs far more than a regex test.
    """
    out, i = [], 0
    while i < len(fmt):
        for letters, shape in _SHAPES:
            if fmt.startswith(letters, i):
                out.append(shape)
                i += len(letters)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_mixed_date(col: Column | str, formats: Sequence[str] = LEAD_DATE_FORMATS) -> Column:
    """Date from text in any of ``formats``, tried in order; time of day dropped.

    Text matching no format, impossible dates such as 2024-02-30, and NULL
    give NULL. Every attempt is a JVM-side ``try_to_date`` behind a shape test.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(c.rlike(format_shape(fmt)), F.try_to_date(c, fmt))
                        for fmt in formats])


def parse_day_first_date(col: Column | str, fmt: str = WON_DEAL_DATE_FORMAT) -> Column:
    """Date from day-first text; never read month first. Junk gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(format_shape(fmt)), F.try_to_date(c, fmt))
