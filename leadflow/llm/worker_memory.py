"""What a Python worker remembers from one task to the next.

Spark reuses its Python workers, but functions that travel with a job start
anew in each task. Costly things, such as a loaded vocabulary and what it made
of frequent words, are kept here instead.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable


def _memory() -> dict:
    return sys.modules.setdefault("_leadflow_worker_memory", types.ModuleType("memory")).__dict__


def remembered(key: Hashable, make: Callable[[], object]) -> object:
    """The object that ``make`` gave in this worker for the same ``key``.

    A worker keeps the last object only.
    """
    known = _memory().get("last")
    if known is None or known[0] != key:
        forget()
        _memory()["last"] = known = (key, make())
    return known[1]


def forget() -> None:
    """Free what this worker remembers, for work that has no use for it."""
    _memory().pop("last", None)
