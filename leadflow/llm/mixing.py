"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight. A document is expected so
many times in the mix: the whole part are certain copies, the rest is the
chance of one more. For that one, every document draws a random number; its
odds divided by the odds of inclusion rank the documents, and the first ones
are taken until the source has its words. The sample thus has a fixed size and
unequal chances. Everything runs as DataFrame operations, and no source is
gathered in one task: sums over slices of the rank find where to cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.llm.storage import Workspace

# Slices of the rank per step; two steps leave a source's documents in 2 ** 24 slices.
SLICES = 1 << 12
# Documents of about one size that may fill what a source lacks in the end.
OFFERS = 16


def n_words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; null has none."""
    pieces = F.size(F.split(text, "[ \\t-\\r]+"))
    edges = (F.when(text.rlike("^[ \\t-\\r]"), 1).otherwise(0)
             + F.when(text.rlike("[ \\t-\\r]\\z"), 1).otherwise(0))
    return F.when(text.isNull() | ~text.rlike("[^ \\t-\\r]"), 0).otherwise(pieces - edges).cast("long")


def _level(cells: DataFrame, group: list[str], total: Column) -> DataFrame:
    """Add ``level``: the factor of ``weight`` at which the cells of a group
    share ``total``, none getting more than its ``cap``."""
    order = Window.partitionBy(*group).orderBy(F.try_divide("cap", "weight").asc_nulls_first())
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return cells.withColumn("level", F.try_divide(total - full, open_weight)).withColumn(
        "level", F.max("level").over(Window.partitionBy(*group)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Words that each source gives to the mix.

    Sources in code point order, null last, take ``weights`` in turn. Together
    they give ``share`` times all words. None gives more than ``max_copies``
    times its own; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), position % len(weights) + 1)
    cells = by_source.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * float(max_copies)).alias("cap"))
    shared = _level(cells, [], share * F.sum("source_size").over(everything))
    return shared.select("source", "source_size",
                         F.least("cap", F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def _cut(ranked: DataFrame, cuts: DataFrame, slice_of: Column) -> tuple[DataFrame, DataFrame]:
    """Find the slice of each source's rank in which it has its words.

    Returns the slice and the words still wanted from it per source, and the
    ranked documents with their slice.
    """
    sliced = ranked.withColumn("slice", slice_of)
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    last = (sums.withColumn("before", before).join(cuts, sums.source.eqNullSafe(cuts.mixed))
            .where("before <= wanted").groupBy("mixed", "wanted")
            .agg(F.max_by(F.struct("slice", "before"), "slice").alias("at"))
            .select("mixed", F.col("at.slice").alias("cut"), (F.col("wanted") - F.col("at.before")).alias("wanted")))
    return last, sliced


def mix_sources(docs: DataFrame, *, weights: Sequence[float], share: float, max_copies: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                preference: Column | None = None, draw_by: Sequence[Column] | None = None, seed: int = 0) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    See ``source_targets`` for the shares. Within a source, documents are
    expected equally often, or in proportion to ``preference``, a column with a
    few positive values such as quality grades; a missing grade counts as 1. No
    document has more than ``max_copies`` copies. The random draw depends on
    ``draw_by``, which is the id if not given, and ``seed`` alone, so reruns agree.
    What a source still lacks when the next document is too long goes to a few
    shorter ones that fit.

    Returns a row per row of ``docs``: the id column, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words). Null texts
    are empty, null sources are one source, equal rows are separate documents.
    """
    work = Workspace(docs.sparkSession, "mixing")
    grade = F.lit(1.0) if preference is None else F.coalesce(F.nanvl(preference.cast("double"), F.lit(1.0)), F.lit(1.0))
    sizes = work.save(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                  n_words(F.col(text_column)).alias("size"), grade.alias("grade"),
                                  F.xxhash64(*(draw_by or [F.col(id_column)]), F.lit(seed)).alias("draw"))
                      .withColumn("row", F.monotonically_increasing_id()))
    targets = source_targets(sizes, weights, share, max_copies)
    cells = sizes.groupBy("source", "grade").agg(F.sum("size").alias("cell_size"))
    cells = cells.join(targets.withColumnRenamed("source", "mixed"), F.col("source").eqNullSafe(F.col("mixed")))
    cells = cells.select("source", "grade", "source_size", "target", "cell_size",
                         (F.col("cell_size") * float(max_copies)).alias("cap"),
                         (F.col("cell_size") * F.col("grade")).alias("weight"))
    expected = F.least(F.lit(float(max_copies)), F.coalesce("level", F.lit(0.0)) * F.col("grade"))
    rates = work.save(_level(cells, ["source"], F.col("target")).select(
        F.col("source").alias("mixed"), F.col("grade").alias("mixed_grade"), "source_size", "target", "cell_size",
        F.floor(expected + 1e-9).alias("whole"),
        F.greatest(expected - F.floor(expected + 1e-9), F.lit(0.0)).alias("chance")))

    # Odds of a random number over the odds of inclusion, brought into 0 to 1.
    draw = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    ranked = sizes.join(rates, sizes.source.eqNullSafe(rates.mixed) & (sizes.grade == rates.mixed_grade))
    odds = draw / (1 - draw) * F.try_divide(1 - F.col("chance"), F.col("chance"))
    ranked = work.save(ranked.withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)))
                       .select("id", "source", "size", "row", "source_size", "target", "whole", "rank"))

    wanted = rates.groupBy("mixed").agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("cell_size"))).alias("wanted"))
    in_play = ranked.where("rank is not null")
    coarse, sliced = _cut(in_play, wanted, F.floor(F.col("rank") * SLICES))
    coarse = work.save(coarse)
    inside = (sliced.join(coarse, sliced.source.eqNullSafe(coarse.mixed) & (sliced.slice == coarse.cut))
              .select(sliced["*"]).drop("slice"))
    fine, sliced = _cut(inside, coarse.drop("cut"), F.floor(F.col("rank") * SLICES * SLICES))
    fine = work.save(fine)
    rest = sliced.join(fine, sliced.source.eqNullSafe(fine.mixed) & (sliced.slice == fine.cut))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "row"))
    ends = (rest.withColumn("running", running).where("running <= wanted").groupBy("mixed")
            .agg(F.max(F.struct("rank", "row")).alias("end"), F.max("running").alias("used")))
    ends = work.save(fine.join(ends.withColumnRenamed("mixed", "ended"), F.col("mixed").eqNullSafe(F.col("ended")), "left")
                     .select("mixed", F.coalesce("end", F.struct(
                         (F.col("cut") / (SLICES * SLICES)).alias("rank"), F.lit(-1).cast("long").alias("row"))).alias("end"),
                         (F.col("wanted") - F.coalesce("used", F.lit(0))).alias("lacking")))

    placed = ranked.join(ends, ranked.source.eqNullSafe(ends.mixed), "left").withColumn(
        "chosen", F.coalesce(F.struct("rank", "row") <= F.col("end"), F.lit(False)) & F.col("rank").isNotNull())
    # The first few documents of each range of sizes are on offer, the largest first.
    in_range = Window.partitionBy("source", F.floor(4 * F.log2("size"))).orderBy("rank", "row")
    offers = (placed.where("rank is not null and not chosen and size > 0 and size <= lacking")
              .withColumn("place", F.row_number().over(in_range)).where(F.col("place") <= OFFERS)
              .groupBy("source", "lacking").agg(F.array_sort(F.collect_list(F.struct(
                  (-F.col("size")).alias("less"), "rank", "row"))).alias("offers")))
    none = F.struct(F.col("lacking").cast("double").alias("lacking"), F.array().cast("array<bigint>").alias("rows"))
    fitting = F.aggregate("offers", none, lambda so_far, offer: F.when(-offer["less"] <= so_far["lacking"], F.struct(
        (so_far["lacking"] + offer["less"]).cast("double").alias("lacking"),
        F.concat(so_far["rows"], F.array(offer["row"])).alias("rows"))).otherwise(so_far))
    nearest = offers.select(F.explode(fitting["rows"]).alias("filler"))
    copies = F.col("whole") + F.when(F.col("chosen") | F.col("filler").isNotNull(), 1).otherwise(0)
    return (placed.join(nearest, placed.row == nearest.filler, "left")
            .withColumn("copies", copies.cast("long"))
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
