"""Evaluation of scored rows: curves, areas, confusion counts and threshold policies.

Inputs are DataFrames with a 0/1 ``label``, a continuous ``score`` and optionally a 0/1
``prediction``, grouped by ``group_cols`` (for example ``["model_name"]``).  Class 1 is
positive.  All metrics come from aggregates, so a model that holds most of the rows is
reduced map-side; the exact curves use bucketed running totals (``operators.running``)
instead of one window per model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyml.operators.joins import broadcast_if_small
from tallyml.operators.running import DEFAULT_BUCKETS, running_totals
from tallyml.sources.tables import checkpointed

_ALL = "__all"


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    cols = list(group_cols)
    if cols:
        return df, cols
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _finish(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.drop(_ALL)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def usable(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with both a label and a score."""
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def _join_keys(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
               max_rows: int = 100_000) -> DataFrame:
    small = broadcast_if_small(small, max_rows)
    for k in keys:
        small = small.withColumnRenamed(k, f"__r_{k}")
    cond = F.lit(True)
    for k in keys:
        cond = cond & big[k].eqNullSafe(small[f"__r_{k}"])
    return big.join(small, cond, how).drop(*[f"__r_{k}" for k in keys])


# --------------------------------------------------------------------------- score counts


def _keys(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) if group_cols else [_ALL]


def score_counts(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    prediction: str | None = None,
) -> DataFrame:
    """The one pass over scored rows that every metric here starts from.

    Per group and distinct score (and distinct prediction, when given): ``p`` and ``n``,
    the positive and negative rows.  Rows lacking a label or score are left out.  The
    aggregate is partial (map-side) and checkpointed, so the scored table is read once no
    matter how many metrics are derived from it.
    """
    df, keys = _groups(usable(df, label, score), group_cols)
    pos = (F.col(label) == 1).cast("long")
    by = [*keys, F.col(score).alias("threshold")]
    if prediction is not None:
        by.append(F.col(prediction).alias("prediction"))
    counts = df.groupBy(*by).agg(F.sum(pos).alias("p"), F.sum(1 - pos).alias("n"))
    return checkpointed(counts)


def binned_score_counts(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                        score: str = "score", max_points: int = 1000) -> DataFrame:
    """Like :func:`score_counts`, with neighbouring scores merged into at most ``max_points`` bins a group.

    Rows are binned before they are shuffled, so only bins travel, however many scores differ.  Bins
    are cut at approximate quantiles of the positive and of the negative scores, and every cut is
    a bin of its own.  No other bin holds much more than one part in ``max_points / 4`` of either
    class, which bounds the error of the ROC area by about ``2 / max_points``.
    """
    df, keys = _groups(usable(df, label, score), group_cols)
    value, positive = F.col(score).cast("double"), F.col(label) == 1
    parts = max(1, (max_points - 1) // 4)
    fractions = [(i + 0.5) / parts for i in range(parts)]

    def quantiles(side: Column) -> Column:
        found = F.percentile_approx(F.when(side, value), fractions, 40 * parts)
        return F.coalesce(found, F.array().cast("array<double>"))

    cuts = df.groupBy(*keys).agg(
        F.array_sort(F.array_union(quantiles(positive), quantiles(~positive))).alias("__cuts"))
    # binary search: the number of cuts below the score
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((2 * parts).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(F.col("__cuts"), at + step - 1) < value, step).otherwise(0))
    binned = _join_keys(df, cuts, keys).withColumn("__below", below)
    on_cut = F.coalesce(F.get(F.col("__cuts"), F.col("__below")) == value, F.lit(False))
    pos = positive.cast("long")
    return checkpointed(binned.groupBy(*keys, "__below", on_cut.alias("__on_cut")).agg(
        F.min(value).alias("threshold"), F.sum(pos).alias("p"), F.sum(1 - pos).alias("n"))
        .drop("__below", "__on_cut"))


def curve_from_counts(
    counts: DataFrame, group_cols: Sequence[str] = (), num_buckets: int | None = DEFAULT_BUCKETS
) -> DataFrame:
    """One row per group and distinct score, highest score first.

    Columns: the group columns, ``threshold`` (the score), ``p``/``n`` (positive and
    negative rows at that score), ``tp``/``fp`` (rows at that score or higher), ``prev_tp``/
    ``prev_fp`` (rows strictly higher) and the group totals ``n_pos``/``n_neg``.
    """
    keys = _keys(group_cols)
    per_score = counts
    if "prediction" in counts.columns:
        per_score = counts.groupBy(*keys, "threshold").agg(
            F.sum("p").alias("p"), F.sum("n").alias("n"))
    cum = running_totals(per_score, keys, "threshold", ["p", "n"], descending=True,
                         num_buckets=num_buckets)
    totals = per_score.groupBy(*keys).agg(F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"))
    curve = _join_keys(cum, totals, keys).select(
        *keys, "threshold", "p", "n",
        F.col("cum_p").alias("tp"), F.col("cum_n").alias("fp"),
        F.col("cum_prev_p").alias("prev_tp"), F.col("cum_prev_n").alias("prev_fp"),
        "n_pos", "n_neg",
    )
    return _finish(curve, group_cols)


def score_curve(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    num_buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """The exact curve of scored rows (see :func:`curve_from_counts`)."""
    return curve_from_counts(score_counts(df, group_cols, label, score), group_cols, num_buckets)


def f_measure(curve: DataFrame) -> Column:
    """F1 of class 1 at a curve point: 2tp / (tp + fp + P), 0 when P is 0."""
    return F.when(F.col("n_pos") == 0, F.lit(0.0)).otherwise(
        (2 * F.col("tp")).cast("double") / (F.col("tp") + F.col("fp") + F.col("n_pos")).cast("double")
    )


def f_measure_curve(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return curve.select(*group_cols, "threshold", f_measure(curve).alias("f_measure"))


def best_f1(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the threshold with the highest F1; ties go to the highest threshold."""
    df, keys = _groups(curve, group_cols)
    best = df.groupBy(*keys).agg(
        F.max(F.struct(f_measure(df).alias("f"), F.col("threshold").alias("t"))).alias("b")
    )
    out = best.select(*keys, F.col("b.t").alias("threshold"), F.col("b.f").alias("f_measure"))
    return _finish(out, group_cols)


def areas(curve: DataFrame, group_cols: Sequence[str] = (), null_pr_if_one_class=False) -> DataFrame:
    """Exact trapezoid ROC and PR areas per group from a curve.

    ROC: sum of n * (tp - p/2) / (P * N), tied scores counting half; null with one class.
    PR: sum of (p / P) * (prec + prev_prec) / 2 with the first point using its own
    precision (the curve starts at recall 0 with the first precision); null when P is 0,
    and also when N is 0 if ``null_pr_if_one_class``.
    """
    df, keys = _groups(curve, group_cols)
    tp, fp, p, n = F.col("tp"), F.col("fp"), F.col("p"), F.col("n")
    prec = tp.cast("double") / (tp + fp).cast("double")
    prev_den = F.col("prev_tp") + F.col("prev_fp")
    prev_prec = F.when(prev_den == 0, prec).otherwise(F.col("prev_tp").cast("double") / prev_den)
    agg = df.groupBy(*keys).agg(
        F.sum(n.cast("double") * (tp.cast("double") - p.cast("double") / 2)).alias("__roc"),
        F.sum(p.cast("double") * (prec + prev_prec) / 2).alias("__pr"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
    )
    P, N = F.col("n_pos"), F.col("n_neg")
    roc = F.when((P == 0) | (N == 0), F.lit(None)).otherwise(
        F.col("__roc") / (P.cast("double") * N.cast("double")))
    pr_null = (P == 0) | (N == 0) if null_pr_if_one_class else (P == 0)
    pr = F.when(pr_null, F.lit(None)).otherwise(F.col("__pr") / P.cast("double"))
    out = agg.select(*keys, roc.cast("double").alias("roc_auc"), pr.cast("double").alias("pr_auc"))
    return _finish(out, group_cols)


def coarse_f_measure_curve(curve: DataFrame, group_cols: Sequence[str] = (),
                           max_points: int = 1000) -> DataFrame:
    """At most ``max_points`` thresholds per group with their F1, the best one among them.

    Thresholds are binned by steps of 1% in the denominator of F1, and each bin keeps its best
    threshold; the highest score always keeps a point of its own.  Where that leaves more bins
    than points (a few thousand at most, however large the input), those with the least F1 go.
    """
    df, keys = _groups(curve, group_cols)
    size = (F.col("tp") + F.col("fp") + F.col("n_pos")).cast("double")
    top = F.col("prev_tp") + F.col("prev_fp") == 0
    bins = df.withColumn("__bin", F.when(top, -1).otherwise(F.floor(F.log(size) / math.log(1.01)))) \
        .groupBy(*keys, "__bin").agg(
            F.max(F.struct(f_measure(df).alias("f_measure"), F.col("threshold"))).alias("b"))
    best_first = Window.partitionBy(*keys).orderBy(
        (F.col("__bin") >= 0), F.col("b.f_measure").desc(), "__bin")
    points = bins.withColumn("__place", F.row_number().over(best_first)) \
        .where(F.col("__place") <= max_points)
    return _finish(points.select(*keys, "b.threshold", "b.f_measure"), group_cols)


# --------------------------------------------------------------------------- hard labels


def confusion_from_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn per group from :func:`score_counts` taken with a prediction column."""
    keys = _keys(group_cols)
    yes, no = F.col("prediction") == 1, F.col("prediction") == 0

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0))), F.lit(0)).cast("long")

    out = counts.groupBy(*keys).agg(
        total(yes, "p").alias("tp"), total(yes, "n").alias("fp"),
        total(no, "p").alias("fn"), total(no, "n").alias("tn"),
    )
    return _finish(out, group_cols)


def confusion_long(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Four rows per group: (label, prediction, n)."""
    cells = F.array(
        F.struct(F.lit(0.0).alias("label"), F.lit(0.0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0.0).alias("label"), F.lit(1.0).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1.0).alias("label"), F.lit(0.0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1.0).alias("label"), F.lit(1.0).alias("prediction"), F.col("tp").alias("n")),
    )
    return counts.select(*group_cols, F.inline(cells))


def count_metrics(counts: DataFrame) -> dict[str, Column]:
    """Metric columns computed from tp, fp, fn, tn columns."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    P, N = tp + fn, fp + tn
    prec1, rec1 = safe_div(tp, tp + fp), safe_div(tp, P)
    prec0, rec0 = safe_div(tn, tn + fn), safe_div(tn, N)

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    f1_1, f1_0 = f1(prec1, rec1), f1(prec0, rec0)
    w1, w0 = safe_div(P, total), safe_div(N, total)
    one_class = (P == 0) | (N == 0)
    r = tp.cast("double") / P.cast("double")
    pr_hat = tp.cast("double") / (tp + fp).cast("double")
    pi = P.cast("double") / total.cast("double")
    hard_pr = F.when(tp + fp == 0, pi).otherwise(r * pr_hat + (1 - r) * (pr_hat + pi) / 2)
    return {
        "accuracy": safe_div(tp + tn, total),
        "precision_0": prec0, "recall_0": rec0, "f1_0": f1_0,
        "precision_1": prec1, "recall_1": rec1, "f1_1": f1_1,
        "weighted_precision": w0 * prec0 + w1 * prec1,
        "weighted_recall": w0 * rec0 + w1 * rec1,
        "weighted_f1": w0 * f1_0 + w1 * f1_1,
        "tpr_0": rec0, "fpr_0": safe_div(fn, P),
        "tpr_1": rec1, "fpr_1": safe_div(fp, N),
        "hard_roc_auc": F.when(one_class, F.lit(None).cast("double")).otherwise(
            (tp.cast("double") / P.cast("double") + tn.cast("double") / N.cast("double")) / 2),
        "hard_pr_auc": F.when(one_class, F.lit(None).cast("double")).otherwise(hard_pr),
    }


def predict_above(score: Column, threshold: Column, inclusive: bool = False) -> Column:
    """1.0 where the score exceeds the threshold (or reaches it when ``inclusive``), else 0.0."""
    test = score >= threshold if inclusive else score > threshold
    return F.when(test, F.lit(1.0)).otherwise(F.lit(0.0))


POLICIES = ("half", "prior", "best_f1")


def decision_thresholds(
    scored: DataFrame,
    policy: str | float,
    group_cols: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Per group, the decision threshold of a policy and whether it is inclusive.

    ``"half"`` is 0.5 and ``"prior"`` the group's mean label, both deciding 1 when the score
    is strictly above; ``"best_f1"`` is the score of highest F1 (ties to the higher score),
    deciding 1 at or above it; a number is a fixed threshold, strictly above.
    """
    keys = list(group_cols)
    counts = score_counts(scored, keys, label, score)
    k = _keys(keys)
    if policy == "best_f1":
        best = best_f1(curve_from_counts(counts, keys), keys)
        return best.select(*keys, "threshold", F.lit(True).alias("inclusive"))
    if policy == "prior":
        rate = counts.groupBy(*k).agg(
            (F.sum("p").cast("double") / (F.sum("p") + F.sum("n")).cast("double")).alias("threshold"))
        return _finish(rate.withColumn("inclusive", F.lit(False)), keys)
    value = 0.5 if policy == "half" else float(policy)
    groups = counts.select(*k).distinct()
    return _finish(groups.select(*k, F.lit(value).alias("threshold"),
                                 F.lit(False).alias("inclusive")), keys)


def apply_threshold_policy(
    scored: DataFrame,
    policy: str | float,
    group_cols: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Add ``threshold`` and a 0/1 ``decision`` to every scored row under ``policy``.

    The thresholds (one row per group) are broadcast under a checked size, so the scored
    rows are not shuffled.
    """
    thresholds = decision_thresholds(scored, policy, group_cols, label, score)
    df, keys = _groups(scored, group_cols)
    if not group_cols:
        thresholds = thresholds.withColumn(_ALL, F.lit(0))
    joined = _join_keys(df, thresholds, keys)
    yes = F.when(F.col("inclusive"), F.col(score) >= F.col("threshold")).otherwise(
        F.col(score) > F.col("threshold"))
    out = joined.withColumn("decision", F.when(yes, F.lit(1.0)).otherwise(F.lit(0.0))).drop("inclusive")
    return _finish(out, group_cols)
