"""Category codes as tables: vocabularies, slot names and encoded rows of any size.

Free-text columns can have millions of distinct values, so codes are numbered, named and looked
up as DataFrames; the Spark driver only learns how many values each column has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyml.sources.tables import checkpointed

SLOT_MARK = "classVec_"
# The most frequent values of a column are looked up in a broadcast table of this many rows.  Any
# other value fills at most one in as many rows, so the shuffle join for the rest has no hot key.
FREQUENT_VALUES = 1000
KEY_CHARS = 64


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n, code) for every categorical column and distinct value.

    Codes run 0..k-1 by descending count, ties by value ascending (code-point order).  Values are
    range-partitioned in that order and numbered inside each partition; adding up the lengths of
    the partitions before gives the code, so no task has to hold a whole column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    order = [F.col("column_name").asc(), F.col("n").desc(), F.col("value").asc()]
    # the ids hold the partition in their upper bits and count up from 0 in the lower 33
    placed = checkpointed(counts.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("__at", F.monotonically_increasing_id())
                          .withColumn("__part", F.shiftright("__at", 33)))
    earlier = Window.partitionBy("column_name").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = placed.groupBy("column_name", "__part").agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__length")).select(
        "column_name", "__part",
        (F.coalesce(F.sum("__length").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    # one row per partition and column at most, whatever the number of values
    return placed.join(F.broadcast(starts), ["column_name", "__part"]).select(
        "column_name", "value", "n", (F.col("__at") + F.col("__shift")).cast("int").alias("code"))


def _blocks(vocabulary: DataFrame, categorical: Sequence[str]) -> dict[str, tuple[int, int]]:
    """First slot and number of slots of each column; the last code of a column has no slot."""
    widths = dict(vocabulary.groupBy("column_name").agg(F.max("code")).collect())
    blocks, first = {}, 0
    for c in categorical:
        blocks[c] = first, widths.get(c, 0)
        first += blocks[c][1]
    return blocks


def feature_slots(vocabulary: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(slot, name) for every slot of the feature vector."""
    blocks = _blocks(vocabulary, categorical)
    end = sum(width for _, width in blocks.values())
    slots = vocabulary.sparkSession.createDataFrame(
        [(end + i, c) for i, c in enumerate(numeric)], "slot int, name string")
    for c, (first, width) in blocks.items():
        own = vocabulary.where((F.col("column_name") == c) & (F.col("code") < width))
        slots = slots.union(own.select(F.col("code") + first, F.concat(F.lit(c + SLOT_MARK), "value")))
    return slots


def _key(value: Column) -> Column:
    """A value of bounded length to join on: long texts are represented by their digest."""
    return F.when(F.length(value) > KEY_CHARS, F.sha2(value, 256)).otherwise(value)


def _with_code(df: DataFrame, column: str, codes: DataFrame, width: int) -> DataFrame:
    """Add ``__code_<column>``, null for values without a slot."""
    name, key = f"__code_{column}", _key(F.col(column))
    codes = codes.where(F.col("code") < width).select(_key(F.col("value")).alias("__value"), "code")
    frequent = codes.where(F.col("code") < FREQUENT_VALUES).withColumnRenamed("code", name)
    found = df.join(F.broadcast(frequent), key == F.col("__value"), "left").drop("__value")
    if width <= FREQUENT_VALUES:
        return found
    # rows that have their code already match nothing here and are spread by their content
    spread = F.when(F.col(name).isNull(), 0).otherwise(F.xxhash64(*df.columns).bitwiseOR(F.lit(1)))
    others = codes.where(F.col("code") >= FREQUENT_VALUES).withColumn("__none", F.lit(0).cast("long"))
    joined = found.join(others, (key == F.col("__value")) & (spread == F.col("__none")), "left")
    return joined.withColumn(name, F.coalesce(name, "code")).drop("__value", "__none", "code")


def encoded_entries(df: DataFrame, vocabulary: DataFrame, categorical: Sequence[str],
                    numeric: Sequence[str]) -> DataFrame:
    """Add ``slots`` and ``values``: the non-zero entries of each row's feature vector.

    Code k of a column whose block starts at slot o sets slot o + k; numeric column j sets slot
    base + j when it is not zero.  Values that the vocabulary lacks set no slot.  ``df`` has no
    nulls in these columns.
    """
    blocks = _blocks(vocabulary, categorical)
    coded, entries, end = df, [], 0
    for c, (first, width) in blocks.items():
        if width:
            coded = _with_code(coded, c, vocabulary.where(F.col("column_name") == c), width)
            code = F.col(f"__code_{c}")
            entries.append(F.when(code.isNotNull(), F.struct(
                (code + first).alias("slot"), F.lit(1.0).alias("value"))))
        end = first + width
    for j, c in enumerate(numeric):
        x = F.col(c).cast("double")
        entries.append(F.when(x != 0, F.struct(F.lit(end + j).alias("slot"), x.alias("value"))))
    present = coded.withColumn("__entries", F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return present.select(*df.columns, F.col("__entries.slot").alias("slots"),
                          F.col("__entries.value").alias("values"))
