"""Near duplicates among embeddings by Euclidean locality-sensitive hashing.

Vectors are brought to length 1, where a cosine is a distance. Each of several
tables projects them on random directions, shifts and rounds the results to
whole steps, and vectors with the same steps share a bucket. Within buckets,
exact cosines decide; a pair is counted in the first table that joins it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from leadflow.llm.components import components
from leadflow.llm.storage import Workspace


@dataclass(frozen=True)
class Tables:
    """Shape of the hash tables.

    With these values a pair at cosine 0.9 shares a bucket of one of the tables
    in 95 of 100 cases, one at 0.95 practically always.
    """

    tables: int = 40
    projections: int = 10
    step: float = 1.6
    seed: int = 11
    # Vectors compared at once. Larger buckets are cut into parts of this size,
    # and each two parts meet in a cell of their own.
    part: int = 4_000


class Hasher:
    """Bucket numbers of unit vectors."""

    def __init__(self, dimensions: int, tables: Tables):
        random = np.random.default_rng(tables.seed)
        n = tables.tables * tables.projections
        self.tables = tables
        self.directions = random.normal(size=(dimensions, n))
        self.shifts = random.uniform(0, tables.step, n)
        self.factors = random.integers(0, 2 ** 62, n, np.int64) * 2 + 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One number per vector and table."""
        steps = np.floor((vectors @ self.directions + self.shifts) / self.tables.step).astype(np.int64)
        mixed = (steps * self.factors).reshape(len(vectors), self.tables.tables, self.tables.projections).sum(2)
        return mixed ^ mixed >> 29


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)  # else squares may overflow
    return values / np.sqrt((values ** 2).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                 min_cosine: float = 0.9, tables: Tables = Tables()) -> DataFrame:
    """Links between vectors whose cosine is at least ``min_cosine``.

    Returns a row per row of ``vectors``: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is the row's own). Vectors that are null, empty, zero
    or hold null or non-finite numbers have no links, and vectors of different
    lengths never link. Equal vectors are compared as one.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    values = F.col("vector")
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(values, lambda x: x != 0)
    # Single-precision input stays so until it is compared, which halves what is shuffled.
    number = "float" if vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType()) else "double"
    # Adding 0 turns a negative zero into a plain one, so equal vectors group together.
    rows = work.save(vectors.select(F.col(id_column).alias("id"), F.transform(
        F.col(vector_column).cast(f"array<{number}>"), lambda x: x + F.lit(0.0).cast(number)).alias("vector"))
        .withColumn("vector", F.when(F.coalesce(sound, F.lit(False)), values))
        .withColumn("digest", F.xxhash64("vector")))
    classes = work.save(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers: dict[int, Hasher] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes):
                own = pa.array(np.flatnonzero(sizes == size))
                unit = _unit(batch.column(1).take(own))
                hasher = hashers.setdefault(size, Hasher(size, tables))
                buckets = hasher.buckets(unit) ^ int(size)
                nodes = batch.column(0).take(own).to_numpy(zero_copy_only=False)
                for first in range(0, len(nodes), 1000):
                    part = buckets[first:first + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(nodes[first:first + 1000], tables.tables)),
                        pa.array(np.tile(np.arange(tables.tables), len(part))), pa.array(part.ravel())],
                        names=["node", "hash_table", "bucket"])

    placed = work.save(classes.select("node", "vector").mapInArrow(hashed, "node long, hash_table long, bucket long"))
    shared = placed.groupBy("hash_table", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    # A vector of part p of n meets part q in the cell (smaller, larger) of both.
    parts = F.ceil(F.col("members") / tables.part)
    own = F.pmod(F.xxhash64("node"), parts)
    cells = (placed.join(shared, ["hash_table", "bucket"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("node", "hash_table", "own", F.xxhash64(
                 "hash_table", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                 (F.col("own") == F.col("other")).alias("same")))
    filled = cells.join(classes.select("node", "copies", "vector"), "node").select(
        "cell", "hash_table", "own", "same", "node", "copies", "vector")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers: dict[int, Hasher] = {}

        def links(cell: pa.Table) -> pa.RecordBatch | None:
            own, node, copies = (cell.column(c).to_numpy() for c in ("own", "node", "copies"))
            vectors = _unit(cell.column("vector").combine_chunks())
            table, same = cell.column("hash_table")[0].as_py(), cell.column("same")[0].as_py()
            a, b = [], []
            for i in range(0, len(node), 500):
                x, y = np.nonzero(vectors[i:i + 500] @ vectors[i:].T >= min_cosine)
                keep = (y > x) & (same | (own[i + x] != own[i + y]))
                a.append(i + x[keep])
                b.append(i + y[keep])
            a, b = np.concatenate(a), np.concatenate(b)
            if not len(a):
                return None
            # Pairs that an earlier table has joined are counted there.
            hasher = hashers.setdefault(vectors.shape[1], Hasher(vectors.shape[1], tables))
            buckets = hasher.buckets(vectors)[:, :table]
            fresh = np.ones(len(a), bool)
            for i in range(0, len(a), 100_000):
                part = slice(i, i + 100_000)
                fresh[part] = ~(buckets[a[part]] == buckets[b[part]]).any(1)
            a, b = a[fresh], b[fresh]
            if not len(a):
                return None
            n = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            low = np.arange(len(node))
            while True:  # the first member that each one reaches in this cell
                before = low.copy()
                np.minimum.at(low, a, before[b])
                np.minimum.at(low, b, before[a])
                low = low[low]
                if (low == before).all():
                    break
            linked = np.flatnonzero(n)
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[low[linked]]),
                                               pa.array(n[linked].astype(np.int64))], names=["node", "other", "n"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if held and held[0].column(0)[0] != part.column(0)[0]:
                    if (found := links(pa.Table.from_batches(held))) is not None:
                        yield found
                    held = []
                if part.num_rows:
                    held.append(part)
        if held and (found := links(pa.Table.from_batches(held))) is not None:
            yield found

    joined = work.save(filled.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compared, "node long, other long, n long"))
    counts = joined.groupBy("node").agg(F.sum("n").alias("others"))
    groups = components(joined.select("node", "other"), work).withColumnRenamed("node", "member")
    named = (classes.join(groups, classes.node == groups.member, "left").drop("member").join(counts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select(
        F.col("vector").alias("class_vector"), F.xxhash64("vector").alias("class_digest"), "component_id",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    found = rows.join(named, (rows.digest == named.class_digest) & (rows.vector == named.class_vector), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
