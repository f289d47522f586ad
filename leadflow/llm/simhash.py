"""Near duplicates by SimHash, found with a Gray-order hierarchical index.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it. Texts link when few bits of their fingerprints differ.

Fingerprints meet in groups that agree on one band of their bits; with one
band more than bits may differ, every link's two ends share a group. In a
group, fingerprints are sorted by Gray rank, which puts those with long common
bit patterns next to each other. The index factors the bits that neighbours
share into nodes above them, each node holding only bits that the nodes over it
don't. A search walks down from the top, adds up the bits that differ and
leaves a node with all below it once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from leadflow.llm.arrow_text import as_bytes
from leadflow.llm.components import components
from leadflow.llm.storage import Workspace
from leadflow.llm.worker_memory import forget

BITS = 64
SEED = 42
# Children of an index node.
FAN_OUT = 16
# Search steps held at a time.
FRONTIER = 1 << 20
# Groups above this size are cut into groups that agree on more bits.
LARGE_GROUP = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    A-Z count as lower case. A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-shingle_words] + 1])
        shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null counts as empty."""
    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        forget()
        found = np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each bit pattern in the Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Finds fingerprints of the same group within a number of differing bits."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        """``groups`` numbers the group of each fingerprint."""
        self.order = np.lexsort((gray_rank(prints), groups))
        groups, prints = groups[self.order], prints[self.order]
        level_groups, first, mask = groups, prints, np.full(len(prints), 2 ** 64 - 1, np.uint64)
        patterns, masks, children = [prints], [mask], []
        while True:  # a level of parents over the last one, until each group has one root
            change = np.concatenate([[True], level_groups[1:] != level_groups[:-1]])
            begin = np.flatnonzero(change)
            if len(begin) == len(level_groups):
                break
            inside = np.arange(len(level_groups)) - np.repeat(begin, np.diff([*begin, len(level_groups)]))
            starts = np.flatnonzero(inside % FAN_OUT == 0)
            ends = np.concatenate([starts[1:], [len(level_groups)]])
            parent = np.repeat(np.arange(len(starts)), ends - starts)
            differs = np.bitwise_or.reduceat((first ^ first[starts][parent]) | ~mask, starts)
            shared = ~differs
            masks[-1] = mask & ~shared[parent]  # the parent compares these bits
            children.append((starts, ends))
            level_groups, first, mask = level_groups[starts], first[starts], shared
            patterns.append(first)
            masks.append(mask)
        self.groups, self.prints = groups, prints
        self.patterns, self.masks, self.children = patterns, masks, children
        self.root_of = np.searchsorted(level_groups, groups)

    def near(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) of positions in sorted order, the query first."""
        found = [], []
        stack = [(len(self.patterns) - 1, queries, self.root_of[queries], np.zeros(len(queries), np.uint8))]
        while stack:
            level, query, node, differing = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(level, query[s], node[s], differing[s]) for s in (slice(half), slice(half, None))]
                continue
            bits = (self.prints[query] ^ self.patterns[level][node]) & self.masks[level][node]
            differing = differing + np.bitwise_count(bits)
            keep = differing <= most
            if level == 0:
                keep &= query < node
                found[0].append(query[keep])
                found[1].append(node[keep])
                continue
            query, node, differing = query[keep], node[keep], differing[keep]
            starts, ends = (x[node] for x in self.children[level - 1])
            width = ends - starts
            below = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(starts, width)
            stack.append((level - 1, np.repeat(query, width), below, np.repeat(differing, width)))
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in found)

    def forest(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that join what can be reached within ``most`` bits at each step:
        each fingerprint that has a link, with the first one of its component."""
        label = np.arange(len(self.prints))
        step = max(1, FRONTIER // 64)
        for i in range(0, len(label), step):
            a, b = self.near(np.arange(i, min(i + step, len(label))), most)
            while len(a):
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                while (label[label] != label).any():
                    label = label[label]
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return self.order[linked], self.order[label[linked]]


def _band(prints: Column, index: int, width: int, low: int = 0) -> Column:
    """Bits ``low + index * width`` and up, a band's number above them."""
    return F.shiftrightunsigned(prints, low + index * width).bitwiseAND((1 << width) - 1)


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct numbers in column ``fingerprint``
    as links of at most ``max_bits`` differing bits do."""
    bands = max_bits + 1
    width = BITS // bands
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(
        _band(F.col("fingerprint"), i, width) for i in range(bands))))).select(
            "fingerprint", F.col("pos").alias("band"), F.col("col").alias("value"))
    # At most (max_bits + 1) * 2 ** width groups, however many fingerprints there are.
    sizes = keyed.groupBy("band", "value").count().where("count > 1").withColumn(
        "large", F.col("count") > LARGE_GROUP).drop("count")
    # The bits outside the band again hold one unbroken part more than may differ.
    rest = F.when(F.col("band") == 0, F.lit(0)).otherwise(
        F.col("fingerprint").bitwiseAND(F.expr(f"shiftleft(1L, band * {width}) - 1")))
    rest = rest.bitwiseOR(F.expr(f"shiftleft(shiftrightunsigned(shiftrightunsigned(fingerprint, band * {width}), "
                                 f"{width}), band * {width})"))
    narrow = (BITS - width) // bands
    parts = F.array(*(F.struct(F.lit(i).alias("part"), _band(F.col("rest"), i, narrow).alias("part_value"))
                      for i in range(bands)))
    none = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("part_value")))
    grouped = (keyed.join(sizes, ["band", "value"]).withColumn("rest", rest)
               .select("fingerprint", "band", "value", F.explode(F.when(F.col("large"), parts).otherwise(none)).alias("p"))
               .select("fingerprint", F.xxhash64("band", "value", "p.part", "p.part_value").alias("key")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_prints, held_keys = [], []

        def search(prints: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
            a, b = GrayIndex(np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])), prints).forest(max_bits)
            return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            held_prints.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            held_keys.append(batch.column(1).to_numpy(zero_copy_only=False))
            if sum(map(len, held_keys)) < LARGE_GROUP:
                continue
            prints, keys = np.concatenate(held_prints), np.concatenate(held_keys)
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if whole:
                yield search(prints[:whole], keys[:whole])
            held_prints, held_keys = [prints[whole:]], [keys[whole:]]
        if held_keys:
            yield search(np.concatenate(held_prints), np.concatenate(held_keys))

    return grouped.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every text.

    Returns a row per row of ``docs``: the id column, ``fingerprint`` (signed
    64-bit) and ``component_id``, the smallest id that links of at most
    ``max_bits`` differing bits reach. Texts without words have fingerprint 0
    and link like others; null ids never name a group of others. Only these
    two columns are read, so others may have any name.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column), shingle_words)
                                   .alias("fingerprint")))
    # Equal fingerprints are one node, so copies never meet in pairs.
    nodes = work.save(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = components(link_fingerprints(nodes.select("fingerprint"), max_bits), work)
    named = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
