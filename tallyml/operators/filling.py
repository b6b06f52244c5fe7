"""Filling gaps from neighbouring rows of a group, however large the group is.

Rows are sorted by group and time over the whole cluster, so a large group lies in several
contiguous parts.  Gaps are filled inside each part first.  What a part cannot fill itself comes from
the last or first values of the parts around it, which are carried along a table of one row per
group and part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.operators.joins import join_table
from tallyml.sources.tables import stored

FILLED = "filled_columns"


def fill_from_neighbours(df: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` with nulls in ``columns`` filled, and ``filled_columns``, the names filled in each row.

    A gap takes the value of the nearest earlier row of its group that has one, or else of the
    nearest later one; values filled in do not count.  ``order`` must order the rows of a group
    without ties.  Rows whose group is null form one group.
    """
    parts = stored(df.repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id()))
    place, keys = F.struct(*order), [group, "__part"]
    ends = parts.groupBy(*keys).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"__last_{c}") for c in columns],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"__first_{c}") for c in columns])
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(group).orderBy(F.desc("__part")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *keys, *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__before_{c}") for c in columns],
        *[F.last(f"__first_{c}", ignorenulls=True).over(later).alias(f"__after_{c}") for c in columns])

    # both windows look back, once in each direction: looking ahead would cost the square of a part
    back = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    near = parts.select(
        *parts.columns, *[F.last(c, ignorenulls=True).over(back).alias(f"__back_{c}") for c in columns],
        *[F.last(c, ignorenulls=True).over(ahead).alias(f"__ahead_{c}") for c in columns])
    whole = join_table(near, carried, keys)
    filled = {c: F.coalesce(f"__back_{c}", f"__before_{c}", f"__ahead_{c}", f"__after_{c}") for c in columns}
    names = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() & filled[c].isNotNull(), F.lit(c)) for c in columns]))
    return whole.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns], names.alias(FILLED))
