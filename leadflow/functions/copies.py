"""Removing copies of rows without sending every row through a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 22


def drop_copies(df: DataFrame, keys: Sequence[str], filter_bits: int = FILTER_BITS) -> DataFrame:
    """Keep one of the rows that are equal on ``keys``, where such rows are whole copies.

    Few rows have copies, so only they are worth shuffling. The key columns are
    counted first, and the keys found twice set bits in a filter of fixed size (half a MB
    by default). A row whose bit is not set is surely unique and stays where it was
    read; the others, those with copies and some that share a bit with them, are
    grouped by key. With more than about ``filter_bits`` / 10 repeated keys more and
    more unique rows are grouped too, which costs time but never changes the result.
    """
    keys = list(keys)
    place = F.pmod(F.xxhash64(*keys), F.lit(filter_bits))
    word = F.shiftright(place, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    words = df.sparkSession.range(filter_bits // 64).join(marks, F.col("id") == F.col("_word"), "left")
    marked = words.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("_bits", F.lit(0)).alias("bits"))))["bits"]
                       .alias("_marked"))
    has_copies = F.get("_marked", word.cast("int")).bitwiseAND(bit) != 0
    grouped = df.join(F.broadcast(marked), has_copies, "left_semi").groupBy(*keys)
    others = [F.first(c).alias(c) for c in df.columns if c not in keys]
    # With dropDuplicates in a union, Spark doesn't see that two uses of the result are
    # equal, and a report that uses it several times would compute it as often.
    once = grouped.agg(*others) if others else grouped.agg(F.count(F.lit(1))).select(*keys)
    return df.join(F.broadcast(marked), ~has_copies, "left_semi").unionByName(once)
