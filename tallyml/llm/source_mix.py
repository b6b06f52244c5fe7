"""Mixing sources to target weights with hash-threshold histograms.

Every row has a fixed pseudo-random hash.  A source whose target is 2.3 times its size takes
each row twice and a third time those rows whose hash lies below the source's threshold; of the row
at the threshold it takes the words that are still missing.  The threshold comes from histograms, not from a sort: sizes are summed per source and hash bucket,
the running sum shows in which bucket the budget runs out, and only the rows of that bucket are
summed again by finer buckets.  After ``LEVELS`` rounds a bucket holds a single hash.
All steps are DataFrame operations; the histograms are combined inside each task first and the plan,
one row per source, is broadcast below a checked size, so a source that holds most of the rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.common import column, written

LEVELS = 4
LEVEL_BITS = 12
HASH_BITS = LEVELS * LEVEL_BITS
MAX_REPEATS = 3
# Plans of up to this many sources are broadcast.
BROADCAST_SOURCES = 100_000


def source_targets(totals: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the
    sum of all sizes.  No target exceeds ``max_repeats`` times its source's size; the excess is
    shared by weight among the others until none is above.  That end state is a common level
    per weight: with sources ordered by limit per weight, the level is what the sources not
    yet at their limit share, at the first source that stays within its own limit.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("__ratio", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("__limit").over(before), F.lit(0))) \
        / (F.sum("__weight").over(whole) - F.coalesce(F.sum("__weight").over(before), F.lit(0)))
    weighted = (totals
                .withColumn("__weight", (F.row_number().over(every) - 1) % 3 + 1)
                .withColumn("__limit", F.col("source_size") * max_repeats)
                .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
                .withColumn("__level", level)
                .withColumn("__place", F.row_number().over(fill)))
    common = F.min_by(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level")),
                      F.when(F.col("__level") <= F.col("__ratio"), F.col("__place"))).over(whole)
    target = F.least(F.col("__limit").cast("double"),
                     F.coalesce(common, F.lit(float("inf"))) * F.col("__weight"))
    return weighted.withColumn("target", target).select("source", "source_size", "target")


def budget_thresholds(rows: DataFrame, budgets: DataFrame, small: bool) -> DataFrame:
    """Where each source's budget runs out: (``source``, ``cut``, ``rest``, ``rest_size``).

    ``rows`` has ``source``, ``size`` and ``hash`` (below 2**HASH_BITS); ``budgets`` has
    ``source`` and ``left``, above 0 and below the source's total; ``small`` says that they may be
    broadcast.  All rows with hash < cut fit; ``rest`` is what they leave of the budget, for the rows at
    hash = cut, whose sizes add up to ``rest_size``.
    """
    state = budgets.select(F.col("source").alias("__source"), F.lit(0).cast("long").alias("__cut"),
                           F.col("left").cast("double").alias("__left"))
    for level in range(LEVELS):
        width = 1 << (HASH_BITS - level * LEVEL_BITS)
        step = width >> LEVEL_BITS
        inside = rows.join(F.broadcast(state) if small else state, rows["source"].eqNullSafe(state["__source"])
                           & (rows["hash"] >= state["__cut"])
                           & (rows["hash"] < state["__cut"] + width))
        histogram = inside.groupBy(
            "__source", "__cut", "__left",
            F.floor((F.col("hash") - F.col("__cut")) / step).alias("__bucket"),
        ).agg(F.sum("size").alias("__size"))
        running = F.sum("__size").over(
            Window.partitionBy("__source").orderBy("__bucket")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        boundary = (histogram.withColumn("__sum", running)
                    .where(F.col("__sum") > F.col("__left"))
                    .groupBy("__source", "__cut", "__left")
                    .agg(F.min(F.struct("__bucket", "__sum", "__size")).alias("b")))
        state = boundary.select(
            "__source", (F.col("__cut") + F.col("b.__bucket") * step).alias("__cut"),
            (F.col("__left") - (F.col("b.__sum") - F.col("b.__size"))).alias("__left"),
            F.col("b.__size").alias("__size"))
    return state.select(F.col("__source").alias("source"), F.col("__cut").alias("cut"),
                        F.col("__left").alias("rest"), F.col("__size").alias("rest_size"))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    ``size`` is the expression of a document's size.  Returns ``id_col``, ``size``,
    ``source_size``, ``target``, ``copies`` (0 to 3 whole ones) and ``part`` (the size taken of one copy
    more), one row per input row.  All copies and parts of a source add up to its target, rounded.  A null source
    is a source of its own; documents of size 0 count as any others but take nothing.  Rows
    that share an id share its hash, so they enter together.  Reruns agree.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(column(id_col), F.lit(seed)), 64 - HASH_BITS)
    rows = written(docs.select(column(id_col).alias("id"), column(source_col).alias("source"),
                               F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                               hashed.alias("hash")), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    fixed = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets = written(source_targets(totals).withColumn("whole", fixed)
                      .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")),
                      "mix-targets")
    small = targets.count() <= BROADCAST_SOURCES
    open_ones = targets.where((F.col("left") > 0) & (F.col("left") < F.col("source_size")))
    cuts = budget_thresholds(rows, open_ones.select("source", "left"), small)
    plan = targets.join(cuts.withColumnRenamed("source", "__s"),
                        targets["source"].eqNullSafe(F.col("__s")), "left").drop("__s", "left")
    plan = plan.withColumnRenamed("source", "__source")
    joined = rows.join(F.broadcast(plan) if small else plan, rows["source"].eqNullSafe(plan["__source"]))
    extra = F.coalesce(F.col("hash") < F.col("cut"), F.lit(False)).cast("long")
    part = F.when(F.col("hash") == F.col("cut"), F.round(
        F.col("rest") * F.col("size") / F.greatest(F.col("rest_size"), F.lit(1)))).otherwise(0)
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("whole") + extra).alias("copies"), part.cast("long").alias("part"))
