"""Texts of an Arrow column as Python values.

An Arrow batch may hold thousands of long texts. Only a few of them are turned
into Python values at a time, so a task's memory stays near that of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

AT_ONCE = 64


def _values(column: pa.Array) -> Iterator:
    for i in range(0, len(column), AT_ONCE):
        yield from column.slice(i, AT_ONCE).to_pylist()
    pa.default_memory_pool().release_unused()  # what earlier batches took


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null becomes empty.

    ``bytes.split()`` then cuts words at exactly space, tab, newline, vertical
    tab, form feed and carriage return.
    """
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (x or b"" for x in _values(column.cast(kind)))


def as_text(column: pa.Array) -> Iterator[str]:
    """Each text; null becomes empty."""
    return (x or "" for x in _values(column))
