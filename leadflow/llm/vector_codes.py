"""Compression of vectors to a few small numbers each, by product quantisation.

Vectors are cut into parts. Each part position has a codebook, and a part is
replaced by the index of the nearest entry. Codebooks are fitted in rounds that
assign all parts and then move each entry to the mean of its parts.

A round rarely moves all entries, and a part remembers its exact distance to its
entry. If that entry stayed where it was, only the entries that moved can have
come nearer, so the part is compared with those alone; if it moved, the part is
compared with all entries. Both give the same codes as a full search, as equal
distances always go to the lower index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from leadflow.llm.storage import Workspace

# Beyond this size of a component, squared distances might not fit 64 bits.
LARGEST = 2 ** 27


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part position: whole numbers, ``scale`` to a unit."""

    entries: np.ndarray  # part position, entry, place within the part
    scale: int

    def decode(self, codes: Sequence[int]) -> list[float]:
        """The vector that a row's codes stand for."""
        return [x / self.scale for book, code in zip(self.entries, codes) for x in book[code].tolist()]


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * parts.shape[1] * int(largest) ** 2 < 2 ** 53:  # then doubles are exact, and much faster
        parts, entries = parts.astype(float), entries.astype(float)
    found = (parts ** 2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(1)
    return found.astype(np.int64)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
                    distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance.

    ``codes`` and ``distances`` are those before the entries flagged in ``moved`` moved.
    """
    codes, distances = codes.copy(), distances.copy()
    open_ = moved[codes]
    if open_.any():
        found = squared_distances(parts[open_], entries)
        codes[open_], distances[open_] = found.argmin(1), found.min(1)
    settled, active = np.flatnonzero(~open_), np.flatnonzero(moved)
    if len(settled) and len(active):
        found = squared_distances(parts[settled], entries[active])
        code, distance = active[found.argmin(1)], found.min(1)
        nearer = (distance < distances[settled]) | (distance == distances[settled]) & (code < codes[settled])
        codes[settled[nearer]], distances[settled[nearer]] = code[nearer], distance[nearer]
    return codes, distances


def compress_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                     keep: Sequence[str] = (), parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that give them meaning.

    The table has the id column, the columns named in ``keep``, ``codes`` (an
    entry's index for each part) and ``error`` (the squared distance between the
    vector and what its codes stand for, in units of 1 / ``scale`` squared).
    Vectors that are null, empty or hold null or non-finite numbers are left
    out. The others must have one length, a multiple of ``parts``, and
    components below 2 ** 27 / ``scale``; else the job fails.

    Components are rounded down to whole units. Each codebook starts as that part
    of the ``entries`` vectors with the lowest ids (missing ids last, equal ones
    by vector), and an entry moves to the rounded-down mean of its parts; one
    without parts stays. Without any vector, the codebooks are empty.
    """
    work = Workspace(vectors.sparkSession, "codes")
    numbers = F.col(vector_column).cast("array<double>")
    sound = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(numbers, lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x * F.lit(float(scale))))
                        .otherwise(F.raise_error(F.lit("a component is too large to be compressed")).cast("long")))
    kept = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_column).alias("id"), F.struct(*keep, F.lit(0).alias("_")).alias("kept"), units.alias("vector"))
    state = work.save(kept)
    first = [r.vector for r in state.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    width = len(first[0]) // parts if first else 0
    if first and len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} numbers can't be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    schema = StructType([*state.schema.fields, StructField("codes", ArrayType(IntegerType())),
                         StructField("distances", ArrayType(LongType()))])

    def assign(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch.num_rows
                if not n:
                    continue
                values = batch.column("vector").flatten().to_numpy().reshape(n, parts, width)
                before = [batch.column(c).flatten().to_numpy().reshape(n, parts) if c in batch.schema.names
                          else np.zeros((n, parts), np.int64) for c in ("codes", "distances")]
                found = [nearest_entries(values[:, p], books[p], moved[p], before[0][:, p], before[1][:, p])
                         for p in range(parts)]
                codes, distances = (np.stack(x, 1).ravel() for x in zip(*found))
                ends = pa.array(np.arange(n + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c) for c in ("id", "kept", "vector")),
                    pa.ListArray.from_arrays(ends, pa.array(codes.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(distances))], names=schema.names)

        after = work.save(state.mapInArrow(assigned, schema))
        work.drop(state)
        return after

    for _ in range(rounds if first else 0):
        state = assign(state, books, moved)
        # As many sums as the codebooks have numbers, whatever the size of the table.
        sums = (state.select(F.posexplode("codes").alias("part", "entry"), "vector")
                .select("part", "entry", F.posexplode(F.slice("vector", F.col("part") * width + 1, F.lit(width))))
                .groupBy("part", "entry", "pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).collect())
        after = books.copy()
        for part, entry, pos, total, n in sums:
            after[part, entry, pos] = total // n
        moved, books = (after != books).any(2), after
    if first:
        state = assign(state, books, moved)
    else:
        state = state.selectExpr("*", "array(0) AS codes", "array(0L) AS distances")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return state.select(F.col("id").alias(id_column), *[F.col("kept")[c].alias(c) for c in keep], "codes",
                        error.alias("error")), Codebooks(books, scale)
