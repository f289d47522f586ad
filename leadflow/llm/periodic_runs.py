"""Stretches of a text whose words recur at a fixed distance, its period.

A run of period p and at least twice that length matches itself, shifted by p,
over half of ``min_words`` or more, and over p words or more. So sequences of
that many words are indexed, and each two equal ones of a text are a seed: their
distance is a possible period, and the match around them is extended both ways.
A table keeps how far each distance is covered, so no match is extended twice.

Longer periods guarantee longer matches. The indexed sequences therefore double
in length from one level to the next, and each level looks at the periods from
its own length to twice that. In a text that repeats one word, even this leaves a
great many equal pairs; but the first sequence of a run or its first repetition
never follows an equal sequence closely, so only pairs with such a member count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from leadflow.llm.arrow_text import as_bytes

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def _longer(names: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Numbers of sequences of ``wanted`` words from those of ``length`` words, at least half as long."""
    return _pair_names(names[:len(names) - (wanted - length)], names[wanted - length:])


def _seeds(names: np.ndarray, length: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``shortest`` to below twice ``length`` between equal
    sequences, and where the first of the two starts."""
    n = len(names) + 2 * length
    places = np.sort(names * n + np.arange(len(names)))
    name, start = np.divmod(places, n)
    follows = np.zeros(len(places), bool)
    follows[1:] = (name[1:] == name[:-1]) & (start[1:] - start[:-1] <= length // 2)
    name, start = name[~follows] * n, start[~follows]
    found_start, found_period = [], []
    for low, high in ((shortest, 2 * length - 1), (1 - 2 * length, -shortest)):
        first = np.searchsorted(places, name + np.maximum(start + low, 0))
        last = np.searchsorted(places, name + np.maximum(start + high + 1, 0))
        count = last - first
        own = np.repeat(start, count)
        partner = places[np.repeat(last - np.cumsum(count), count) + np.arange(count.sum())] % n
        found_start.append(np.minimum(own, partner))
        found_period.append(np.abs(own - partner))
    return np.concatenate(found_start), np.concatenate(found_period)


def _first_difference(words: np.ndarray, start: int, period: int) -> int:
    """The first place from ``start`` on whose word differs from that a period later."""
    step, last = 64, len(words) - period
    while start < last:
        end = min(start + step, last)
        differ = words[start:end] != words[start + period:end + period]
        if differ.any():
            return start + int(differ.argmax())
        start, step = end, 2 * step
    return last


def find_runs(words: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """The start, length and smallest period of every run of ``words``, numbers
    that are equal for equal words, by start and then period."""
    length, backwards = -(-min_words // 2), words[::-1]
    if len(words) < min_words:
        return []
    names, known = np.unique(words, return_inverse=True)[1], 1
    while known < length:
        names, known = _longer(names, known, min(2 * known, length)), min(2 * known, length)
    runs: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    shortest = 1
    while names.max() + 1 < len(names):  # else no sequence occurs twice, and no longer one does
        start, period = _seeds(names, length, shortest)
        # A seed within a run, at a multiple of its period, leads back to it.
        new = (run_end[start] < start + period + length) | (period % run_period[start] != 0)
        start, period = start[new], period[new]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # Neighbouring seeds of one distance belong to the same match.
        heads = np.ones(len(start), bool)
        heads[1:] = (np.diff(period) != 0) | (np.diff(start) > 1)
        covered: dict[int, int] = {}
        for a, p in zip(start[heads].tolist(), period[heads].tolist()):
            if a < covered.get(p, 0):
                continue
            end = _first_difference(words, a, p)
            covered[p] = end
            # The same search from the right: its place of a word is counted from the end.
            a = len(words) - p - _first_difference(backwards, len(words) - p - a, p)
            if end - a >= max(min_words - p, p):
                whole = (a, end - a + p)
                runs[whole] = min(p, runs.get(whole, p))
        for (a, size), p in runs.items():
            longer = run_end[a:a + size] < a + size
            run_end[a:a + size][longer] = a + size
            run_period[a:a + size][longer] = p
        if len(words) < 4 * length:
            break
        names, length = _longer(names, length, 2 * length), 2 * length
        shortest = length
    return sorted(((a, size, p) for (a, size), p in runs.items()), key=lambda run: (run[0], run[2]))


def outside_repetitions(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words no run contains after its first period."""
    depth = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return np.cumsum(depth)[:n] == 0


def periodic_runs(text: Column, min_words: int = 12) -> Column:
    """A struct of each text's ``runs`` and of its ``collapsed`` form.

    A run is a stretch of at least ``min_words`` words, and at least twice its
    period, that can't be extended; ``runs`` gives start (words count from 0),
    length and smallest period of each, by start and then period. ``collapsed``
    holds the words outside repetitions, each run shrunk to its first period,
    joined by single spaces. Words are parted by ASCII white space. A null or
    empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for data in as_bytes(texts):
            words, numbers = data.split(), {}
            codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
            own = find_runs(codes, min_words)
            if own:
                words = [w for w, kept in zip(words, outside_repetitions(len(words), own)) if kept]
            runs.append([{"start": a, "length": size, "period": p} for a, size, p in own])
            collapsed.append(b" ".join(words).decode())
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(kind)), pa.array(collapsed, pa.string())],
                                          ["runs", "collapsed"])

    return found(text)
