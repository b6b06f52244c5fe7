"""Search for the attribute combinations in which a model errs most.

The search goes level by level, from single values to ever longer combinations.  A combination
is looked at only when all its parts cover enough rows and none of them is bad enough itself:
longer combinations cover fewer rows, so nothing else can be a result.  Rows are first reduced to
counts per distinct combination of all attributes, and values that are too rare alone are
forgotten, so free text costs nothing after the first level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyml.operators.joins import join_table
from tallyml.sources.tables import checkpointed


def subsets(items: Column, size: int) -> Column:
    """All ways to take ``size`` of the ascending ``items``, each ascending."""
    found = F.transform(items, lambda item: F.array(item))
    for _ in range(size - 1):
        found = F.flatten(F.transform(found, lambda taken: F.transform(
            F.filter(items, lambda item: item > F.element_at(taken, -1)),
            lambda item: F.array_append(taken, item))))
    return found


def _wide(count: Column) -> Column:
    """A count as a decimal, so that products of two cannot overflow."""
    return count.cast("decimal(18,0)")


def error_combinations(rows: DataFrame, group: str, attributes: Sequence[str], min_percent: int = 1,
                       min_ratio: int = 2) -> DataFrame:
    """The smallest combinations of attribute values with an outstanding error rate, per group.

    ``rows`` has ``group``, the attributes and ``error`` (0 or 1).  A combination is returned when it
    covers at least ``min_percent`` of the group's rows, holds an error, errs at least ``min_ratio`` times
    as often as the group, and no part of it does so.  Null is a value like any other.
    Returns ``group``, ``attributes``, ``values``, ``n``, ``errors`` and ``error_rate``.
    """
    sums = [F.sum("n").alias("n"), F.sum("errors").alias("errors")]
    cells = checkpointed(rows.groupBy(group, *attributes).agg(
        F.count("*").alias("n"), F.sum("error").cast("long").alias("errors")))
    totals = checkpointed(cells.groupBy(group).agg(F.sum("n").alias("all_n"), F.sum("errors").alias("all_errors")))

    def covering(counted: DataFrame) -> DataFrame:
        enough = 100 * _wide(F.col("n")) >= min_percent * _wide(F.col("all_n"))
        return join_table(counted, totals, [group]).where(enough)

    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(a).alias("value")) for i, a in enumerate(attributes)])
    singles = covering(cells.select(group, "n", F.inline(pairs)).groupBy(group, "place", "value")
                       .agg(F.sum("n").alias("n")))
    # at most 100 / min_percent values of each attribute are left, so the window holds few rows
    number = F.row_number().over(Window.partitionBy(group).orderBy("place", "value"))
    items = checkpointed(singles.select(group, "place", "value", number.alias("item")))
    coded = cells
    for i, a in enumerate(attributes):
        own = items.where(F.col("place") == i).select(group, F.col("value").alias(a), F.col("item").alias(f"__{i}"))
        coded = join_table(coded, own, [group, a], "left")
    coded = checkpointed(coded.select(group, "n", "errors", F.array_compact(
        F.array(*[F.col(f"__{i}") for i in range(len(attributes))])).alias("items"))
        .groupBy(group, "items").agg(*sums))

    bad = (F.col("errors") > 0) & (_wide(F.col("errors")) * _wide(F.col("all_n"))
                                   >= min_ratio * _wide(F.col("all_errors")) * _wide(F.col("n")))
    found, open_parts = [], None
    for size in range(1, len(attributes) + 1):
        counted = covering(coded.select(group, "n", "errors", F.explode(subsets(F.col("items"), size)).alias("taken"))
                           .groupBy(group, "taken").agg(*sums))
        if open_parts is not None:
            part = F.explode(F.transform("taken", lambda item: F.array_remove("taken", item))).alias("part")
            whole = counted.select(group, "taken", part).join(open_parts, [group, "part"]) \
                .groupBy(group, "taken").count().where(F.col("count") == size).drop("count")
            counted = counted.join(whole, [group, "taken"])
        level = checkpointed(counted.withColumn("bad", bad))
        found.append(level.where("bad"))
        open_parts = level.where("not bad").select(group, F.col("taken").alias("part"))
        if open_parts.isEmpty():
            break
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    named = results.withColumn("item", F.explode("taken")).join(items, [group, "item"]) \
        .groupBy(group, "taken", "n", "errors").agg(
            F.sort_array(F.collect_list(F.struct("item", "place", "value"))).alias("parts"))
    names = F.array(*map(F.lit, attributes))
    return named.select(
        group, F.transform("parts", lambda p: F.get(names, p["place"])).alias("attributes"),
        F.col("parts.value").alias("values"), "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate"))
