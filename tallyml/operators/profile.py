"""Grouped rates and typed column summaries.

All grouped operators aggregate with Spark's partial (map-side) hash aggregation, so a group
that holds a large share of the rows is reduced inside each input task before any shuffle.
Groups are the distinct stored values of the key: case and padding are significant and null
is one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.functions.predicates import indicator, is_unknown_marker
from tallyml.functions.rounding import round_rate_half_up
from tallyml.operators.joins import broadcast_if_small
from tallyml.operators.running import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def rate_profile(
    df: DataFrame,
    by: str,
    rates: Mapping[str, Column],
    digits: int | None = 2,
    with_n: bool = True,
    order: str | None = "size",
    top: int | None = None,
) -> DataFrame:
    """Per group of ``by``: the row count ``n`` and the share of rows passing each predicate.

    ``rates`` maps an output name to a boolean Column; a null predicate counts as failing.
    Shares are rounded to ``digits`` decimals with exact halves rounded up (``None`` keeps
    the unrounded share).  ``order`` is ``"size"`` (largest group first), ``"rate"`` (first
    rate highest first) or ``None``; ties are broken by the key ascending with null last.
    ``top`` keeps the first ``top`` rows of that order (a top-k report).
    """
    names = list(rates)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(indicator(p)).alias(f"__k_{name}") for name, p in rates.items()]
    grouped = df.groupBy(by).agg(*aggs)

    def share(name: str) -> Column:
        k = F.col(f"__k_{name}")
        if digits is None:
            return (k.cast("double") / F.col("n").cast("double")).alias(name)
        return round_rate_half_up(k, F.col("n"), digits).alias(name)

    cols = [F.col(by)] + ([F.col("n")] if with_n else []) + [share(n) for n in names]
    out = grouped.select(*cols)
    if order == "size":
        out = out.orderBy(F.col("n").desc(), F.col(by).asc_nulls_last())
    elif order == "rate":
        out = out.orderBy(F.col(names[0]).desc(), F.col(by).asc_nulls_last())
    elif order is not None:
        raise ValueError(f"unknown order {order!r}")
    if top is not None:
        out = out.limit(top)
    return out


def category_target_rates(
    df: DataFrame, columns: Sequence[str], target: Column, rate_name: str = "plus_50k"
) -> DataFrame:
    """For every column and stored value: row count ``n`` and the unrounded target share.

    Rows are expanded to (column, value) pairs inside the scan stage and partially
    aggregated before the shuffle, so the shuffle carries one row per distinct value per
    input task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
          for c in columns]
    )
    expanded = df.select(F.inline(pairs), indicator(target).alias("__hit"))
    return expanded.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("__hit").cast("double") / F.count(F.lit(1)).cast("double")).alias(rate_name),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max of numeric columns, as typed doubles.

    One row per statistic (``summary``) and one double column per input column, over the
    column's non-null values; stddev is null below two values.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    one = df.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "max"]
    rows = F.array(
        *[F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}__{c}").alias(c) for c in columns])
          for s in stats]
    )
    return one.select(F.inline(rows))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
          for c in columns]
    )
    return df.select(F.inline(pairs))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed summary of numeric columns, one row per column.

    n_rows, n_values, mean, stddev (divisor n_values - 1), min, exact interpolated q25,
    median and q75, and max.  Quantiles use distributed running counts over the distinct
    values (see ``operators.running``), so no column's values are gathered in one task.
    """
    basic_aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        x = F.col(c).cast("double")
        basic_aggs += [
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    basic = df.agg(*basic_aggs).select(
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("n_rows"),
                F.col(f"mean__{c}").alias("mean"),
                F.col(f"stddev__{c}").alias("stddev"),
                F.col(f"min__{c}").alias("min"),
                F.col(f"max__{c}").alias("max"),
            )
            for c in columns
        ]))
    )
    quants = exact_quantiles(
        _long_values(df, columns), "column_name", "value", QUARTILES, ["q25", "median", "q75"]
    )
    quants = broadcast_if_small(quants)
    joined = basic.join(quants, "column_name", "left")
    return joined.select(
        "column_name",
        "n_rows",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        "mean", "stddev", "min", "q25", "median", "q75", "max",
    )


def value_summary(df: DataFrame, column: str) -> DataFrame:
    """One row of count, mean, std, min, interpolated q25/q50/q75 and max of one column."""
    x = F.col(column).cast("double")
    basic = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).withColumn("column_name", F.lit(column))
    quants = exact_quantiles(
        _long_values(df, [column]), "column_name", "value", QUARTILES, ["q25", "q50", "q75"]
    )
    joined = basic.join(broadcast_if_small(quants), "column_name", "left")
    return joined.select("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate q25, q50, q75 per numeric column in one aggregate pass.

    ``percentile_approx`` keeps a bounded sketch per task; the rank error is at most
    1/accuracy of the non-null count.  Returned values occur in the column.
    """
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c)
        for c in columns
    ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c)[0].alias("q25"),
            F.col(c)[1].alias("q50"),
            F.col(c)[2].alias("q75"),
        )
        for c in columns
    ])
    return one.select(F.inline(rows))


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct non-null stored values per column (HyperLogLog++), one pass.

    Values are expanded to (column, value) pairs so that each column gets one sketch per
    task; one aggregation buffer holding every column's sketch is far slower to update.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_values"))


def null_and_unknown_counts(
    df: DataFrame, columns: Sequence[str], string_columns: Sequence[str]
) -> DataFrame:
    """Per column: table rows, nulls, '?' markers (string columns only) and rows with any null."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    aggs = [
        F.count(F.lit(1)).alias("__rows"),
        F.sum(indicator(any_null)).cast("long").alias("__any_null"),
    ]
    for c in columns:
        aggs.append(F.sum(indicator(F.col(c).isNull())).cast("long").alias(f"null__{c}"))
        if c in string_columns:
            aggs.append(F.sum(indicator(is_unknown_marker(c))).cast("long").alias(f"unk__{c}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("n_rows"),
            F.coalesce(F.col(f"null__{c}"), F.lit(0)).cast("long").alias("null_count"),
            (F.coalesce(F.col(f"unk__{c}"), F.lit(0)) if c in string_columns
             else F.lit(0)).cast("long").alias("unknown_count"),
            F.coalesce(F.col("__any_null"), F.lit(0)).cast("long").alias("rows_with_any_null"),
        )
        for c in columns
    ])
    return one.select(F.inline(rows))
