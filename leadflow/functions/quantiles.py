"""Exact quantiles that stay distributed, by counting digits.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a column with billions of distinct
amounts or a group holding a third of all rows. ``exact_quantiles`` never brings
the values of a group together. Each value is a 64-bit number in the same order,
read as three digits of 21 or 22 bits. The first round counts the values per
leading digit, which shows the digit that the value of each wanted rank begins
with; the next round counts the second digit among the values that begin so, and
after three rounds the value itself is known. Amounts within a few powers of ten
have some ten thousand leading digits, and no round has more than four million
counts per group and rank, whatever the size of the table.

All of it is one lazy plan. Equal values are counted first, and the rounds share
that shuffle.

Interpolation follows the usual definition: the value at position
``q * (n - 1)`` of the sorted values, counting from 0, interpolating linearly
between its neighbours. ``discrete=True`` gives the lower value instead: the
smallest value with at least ``q * n`` values at or below it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of a value that are known after each round.
KNOWN_BITS = (22, 43, 64)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; keeps the left key columns.

    With no keys the right side must be a single row (a global aggregate),
    which is joined as a fixed-size broadcast.
    """
    if not keys:
        if how == "inner":
            return left.crossJoin(F.broadcast(right))
        return left.join(F.broadcast(right), how=how)
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"__rk_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__rk_{k}" for k in keys])


def with_ordered_bits(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``, a 64-bit number for each double of ``value``, in the same order.

    It is the number that the double's exponent and fraction make up, negated for
    negative values, from exact arithmetic: scaling by a power of two loses
    nothing. Both zeros are 0.
    """
    v, size, exponent, half = (F.col(c) for c in (value, "_size", "_exponent", "_half"))

    def power(exponent: Column) -> Column:
        return F.pow(F.lit(2.0), exponent)

    # Each step is a column of its own, so that it is computed once. The logarithm
    # may be off by one next to a power of two.
    steps = df.withColumn("_size", F.least(F.abs(v), F.lit(sys.float_info.max)))
    steps = steps.withColumn("_exponent", F.greatest(F.floor(F.log2(size)).cast("int"), F.lit(-1022)))
    steps = steps.withColumn("_exponent", exponent - F.when(size < power(exponent), 1).otherwise(0))
    steps = steps.withColumn("_exponent", F.greatest(exponent + F.when(size / 2 >= power(exponent), 1).otherwise(0), F.lit(-1022)))
    steps = steps.withColumn("_half", F.shiftright(52 - exponent, 1))  # two steps, as 2 ** 1074 is no double
    whole = (size * power(half) * power(52 - exponent - half)).cast("long")
    bits = F.when(size == 0, F.lit(0).cast("long")).when(F.abs(v) == float("inf"), F.lit(2047 << 52)) \
        .otherwise(F.shiftleft((exponent + 1022).cast("long"), 52) + whole)
    steps = steps.withColumn(name, bits).drop("_size", "_exponent", "_half")
    return steps.withColumn(name, F.when(v < 0, -F.col(name)).otherwise(F.col(name)))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    keys: Sequence[str] = (), names: Sequence[str] | None = None,
                    discrete: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    Returns the keys, ``n`` (number of non-NULL, non-NaN values) and one
    double column per probability, named by ``names`` (default ``q0``,
    ``q1``...). NULL keys form their own group. With keys, groups without
    values are absent; with no keys there is always one row (NULL quantiles
    and ``n`` = 0 on empty input).
    """
    keys = list(keys)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    v = F.col("_v")
    counted = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(v.isNotNull() & ~F.isnan(v))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    counted = with_ordered_bits(counted, "_v", "_bits")

    def leading(known_bits: int) -> Column:
        return F.shiftright("_bits", 64 - known_bits)

    # The ranks (from 0) whose values are wanted, in a group of _n values.
    n = F.col("_n")
    ranks = []
    for p in probs:
        if discrete:
            ranks.append(F.greatest(F.ceil(F.lit(float(p)) * n) - 1, F.lit(0)))
        else:
            ranks += [F.floor(F.lit(float(p)) * (n - 1)), F.ceil(F.lit(float(p)) * (n - 1))]

    # Windows run over counts per digit only.
    def running(*partition: str) -> Column:
        return F.sum("_c").over(Window.partitionBy(*partition).orderBy("_digits")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    first = counted.groupBy(*keys, leading(KNOWN_BITS[0]).alias("_digits")).agg(F.sum("_c").alias("_c"))
    first = first.withColumns({"_n": F.sum("_c").over(Window.partitionBy(*keys)), "_end": running(*keys)})
    inside = F.filter(F.array(*[F.struct(F.lit(i).alias("_j"), r.cast("long").alias("_rank")) for i, r in enumerate(ranks)]),
                      lambda r: (r["_rank"] < F.col("_end")) & (r["_rank"] >= F.col("_end") - F.col("_c")))
    found = first.select(*keys, "_n", "_digits", (F.col("_end") - F.col("_c")).alias("_before"), F.inline(inside))
    for before, now in zip(KNOWN_BITS, KNOWN_BITS[1:]):
        among = counted.select(*keys, "_v", "_bits", "_c", leading(before).alias("_digits"))
        among = null_safe_join(among, found, [*keys, "_digits"])
        per_digit = among.groupBy(*keys, "_j", "_rank", "_n", "_before", leading(now).alias("_digits")).agg(
            F.sum("_c").alias("_c"), F.min("_v").alias("_v"))
        per_digit = per_digit.withColumn("_end", F.col("_before") + running(*keys, "_j"))
        found = per_digit.where((F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_c"))).select(
            *keys, "_n", "_digits", (F.col("_end") - F.col("_c")).alias("_before"), "_j", "_rank",
            *["_v"] * (now == 64))

    def at(j: int) -> Column:
        return F.max(F.when(F.col("_j") == j, v))

    quantiles = []
    for i, (p, name) in enumerate(zip(probs, names)):
        if discrete:
            quantiles.append(at(i).alias(name))
        else:
            place = F.lit(float(p)) * (F.max("_n") - 1)
            share = place - F.floor(place)
            quantiles.append(F.when(share == 0, at(2 * i)).otherwise(at(2 * i) + share * (at(2 * i + 1) - at(2 * i))).alias(name))
    return found.groupBy(*keys).agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n"), *quantiles)
