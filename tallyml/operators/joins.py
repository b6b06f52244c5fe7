"""Joins of a large table with a small, computed one, or with a few of its own ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small side (in rows) that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 100_000
MEMBER_BITS = 1 << 26  # at most 8 MB are sent to each executor
BITMAP_BITS = 1 << 15  # of each bitmap that Spark builds


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it provably has at most ``max_rows`` rows.

    The small side is usually an aggregate of the big table (one row per model or per
    group).  It is computed once here and held as a local relation, so the join neither
    recomputes it nor shuffles the big side.  When it is larger than ``max_rows`` it is
    returned unchanged and the join falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return small
    spark = small.sparkSession
    return F.broadcast(spark.createDataFrame(rows, small.schema))


def join_table(big: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a computed table on equal keys, where null equals null.

    The table is broadcast up to ``max_rows`` rows, and shuffled beyond.
    """
    table = broadcast_if_small(table, max_rows)
    for k in keys:
        table = table.withColumnRenamed(k, f"__key_{k}")
    same = F.lit(True)
    for k in keys:
        same = same & big[k].eqNullSafe(table[f"__key_{k}"])
    return big.join(table, same, how).drop(*[f"__key_{k}" for k in keys])


def likely_in(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: false only where ``key`` is surely not among ``ids`` (one column).

    The ids (null is one too) become one bit each in a table of fixed size that every executor gets.
    So a join of large rows with a few ids has to shuffle only the rows that may match.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c.cast("long")), F.lit(MEMBER_BITS))

    found = ids.select(place(F.col(ids.columns[0])).alias("__place"))
    bits = found.groupBy(F.floor(F.col("__place") / BITMAP_BITS).alias("__page")) \
        .agg(F.bitmap_construct_agg(F.col("__place") % BITMAP_BITS).alias("__bits"))
    own = place(F.col(key))
    spot = own % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(spot / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    flagged = df.join(F.broadcast(bits), F.floor(own / BITMAP_BITS) == F.col("__page"), "left")
    return flagged.select(*[df["`" + c.replace("`", "``") + "`"] for c in df.columns],
                          F.coalesce(F.getbit(byte, (spot % 8).cast("int")) == 1, F.lit(False)).alias(flag))
