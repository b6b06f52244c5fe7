"""Running totals and exact quantiles without putting a whole group in one task.

A window ``PARTITION BY g ORDER BY x ROWS UNBOUNDED PRECEDING`` sends every row of group ``g``
to one task; a group that holds a third of the table then serialises the job.  Instead the
ordered rows of each group are cut into contiguous buckets at approximate quantiles of ``x``:

1. ``percentile_approx`` over all rows gives ``num_buckets - 1`` cut values (one partial
   aggregate, no shuffle of rows); what bounds a bucket of all rows bounds each group's part;
2. each row finds its bucket by binary search (ties always share a bucket);
3. per (group, bucket) totals are summed, and their running offsets computed on that small
   table (at most ``num_buckets`` rows per group);
4. running sums are taken inside each (group, bucket) window and the bucket's offset added.

Every window partition therefore holds about ``1 / num_buckets`` of all rows at most.  The result is
exact: the cuts only decide how work is split, never which rows are counted.  By default the
bucket count is chosen from the data so that no bucket holds many more than ``ROWS_PER_BUCKET``
rows; when every group is that small a plain window per group is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyml.operators.joins import broadcast_if_small
from tallyml.sources.tables import checkpointed

DEFAULT_BUCKETS = None
# When the bucket count is chosen from the data, buckets hold about this many rows at most.
ROWS_PER_BUCKET = 1_000_000


def _join_small(
    big: DataFrame, small: DataFrame, keys: Sequence[str], max_rows: int = 100_000
) -> DataFrame:
    small = broadcast_if_small(small, max_rows)
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = F.lit(True)
    for k in keys:
        cond = cond & big[k].eqNullSafe(renamed[f"__r_{k}"])
    joined = big.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def assign_buckets(
    df: DataFrame,
    order_col: str,
    descending: bool,
    num_buckets: int = 256,
    bucket_col: str = "__bucket",
) -> DataFrame:
    """Add ``bucket_col``: contiguous, ordered buckets of ``order_col``, lowest number first.

    The first values in the requested order have the lowest number.  Equal values share a bucket.
    """
    if num_buckets <= 1:
        return df.withColumn(bucket_col, F.lit(0.0))
    # adding zero turns -0.0 into 0.0, which binary search would tell apart
    valued = df.withColumn("__x", F.col(order_col).cast("double") + F.lit(0.0))
    probs = [i / num_buckets for i in range(1, num_buckets)]
    cuts = valued.agg(F.percentile_approx("__x", probs, 10 * num_buckets)).first()[0] or []
    inner = sorted({c for c in cuts if math.isfinite(c)})
    if not inner:  # no finite value: there is nothing to cut
        return df.withColumn(bucket_col, F.lit(0.0))
    splits = [-math.inf, *inner, math.inf]
    found = Bucketizer(splits=splits, inputCol="__x", outputCol=bucket_col, handleInvalid="keep") \
        .transform(valued).drop("__x")
    return found.withColumn(bucket_col, -F.col(bucket_col)) if descending else found


def buckets_for(df: DataFrame, group_cols: Sequence[str],
                rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets needed so that no group has many more than ``rows_per_bucket`` rows in one."""
    sizes = df.groupBy(*group_cols).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return 1 if (largest or 0) <= rows_per_bucket else -(-total // rows_per_bucket)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = True,
    num_buckets: int | None = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over rows of the same group up to this row.

    Rows are ordered by ``order_col`` (descending by default); rows with equal
    ``order_col`` are ordered arbitrarily, so callers that need totals "at or above a value"
    should pass one row per distinct value.  Also adds ``<prefix>prev_<v>``, the total of
    the rows before this one, and keeps the ``__bucket`` column for callers that need to
    find a bucket's first row.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    if num_buckets is None:
        num_buckets = buckets_for(df, group_cols)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if num_buckets <= 1:
        # every group fits one window partition of bounded size
        whole = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        out = df.withColumn("__bucket", F.lit(0.0))
        for v in value_cols:
            out = out.withColumn(f"{prefix}{v}", F.sum(v).over(whole))
            out = out.withColumn(f"{prefix}prev_{v}", F.col(f"{prefix}{v}") - F.col(v))
        return out
    bucketed = assign_buckets(df, order_col, descending, num_buckets)
    keys = group_cols + ["__bucket"]

    totals = bucketed.groupBy(*keys).agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    by_bucket = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        *[
            F.coalesce(F.sum(f"__tot_{v}").over(by_bucket), F.lit(0)).alias(f"__off_{v}")
            for v in value_cols
        ],
    )
    with_offsets = _join_small(bucketed, offsets, keys)

    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = with_offsets
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.sum(v).over(within) + F.col(f"__off_{v}"))
        out = out.withColumn(f"{prefix}prev_{v}", F.col(f"{prefix}{v}") - F.col(v))
    return out.drop(*[f"__off_{v}" for v in value_cols])


def exact_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    num_buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group, over non-null values.

    The p-quantile of m ascending values v_0..v_{m-1} sits at position p*(m-1):
    v_lo + (pos - lo) * (v_hi - v_lo) with lo = floor(pos), hi = ceil(pos).
    ``long_df`` has one row per value (``group_col``, ``value_col``); returns one row per
    group with ``n_values`` and one column per name in ``names``.
    """
    values = long_df.where(F.col(value_col).isNotNull())
    # one pass over the input: distinct values and their counts, read by every later step
    counts = checkpointed(
        values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_totals(
        counts, [group_col], value_col, ["__c"], descending=False,
        num_buckets=num_buckets, prefix="__cum",
    )
    # rows before this value: __cumprev___c ; rows through it: __cum__c
    sizes = counts.groupBy(group_col).agg(F.sum("__c").alias("__m"))
    with_m = _join_small(ranked, sizes, [group_col])

    before = F.col("__cumprev___c")
    through = F.col("__cum__c")
    m = F.col("__m")

    def holds(rank: Column) -> Column:
        return (before <= rank) & (rank < through)

    aggs = [F.first("__m").alias("n_values")]
    for p, name in zip(probs, names):
        pos = (m - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when(holds(lo), F.col(value_col))).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when(holds(hi), F.col(value_col))).alias(f"__hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"__fr_{name}"))
    needed = F.lit(False)
    for p in probs:
        pos = (m - 1).cast("double") * F.lit(float(p))
        needed = needed | holds(F.floor(pos)) | holds(F.ceil(pos))
    picked = with_m.where(needed).groupBy(group_col).agg(*aggs)
    out_cols = [F.col(group_col), F.col("n_values")]
    for name in names:
        lo_v, hi_v, fr = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__fr_{name}")
        out_cols.append((lo_v + fr * (hi_v - lo_v)).alias(name))
    return picked.select(*out_cols)
