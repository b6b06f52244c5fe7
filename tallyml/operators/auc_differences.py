"""Comparing ROC areas of models that scored the same people.

The area is the mean place of the positives among the negatives.  How much places vary from person
to person tells how much the area may vary by chance, and since two models are compared
on the same people, the differences of their places give the uncertainty of the difference.
No resampling is needed: everything follows from counts per pair of scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.operators.joins import join_table
from tallyml.operators.running import running_totals
from tallyml.sources.tables import checkpointed

PAIR = ["model_a", "model_b"]
NORMAL_95 = 1.96


def _pairs_of(scores: Column) -> Column:
    """Every two entries of an array, in order."""
    return F.flatten(F.transform(scores, lambda a, i: F.transform(
        F.slice(scores, i + 2, F.size(scores)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def _variance(count: Column, total: Column, squares: Column) -> Column:
    """Sample variance from a count, a sum and a sum of squares; null below two values."""
    spread = F.greatest(squares - total * total / F.when(count > 0, count), F.lit(0.0))
    return F.when(count > 1, spread) / F.when(count > 1, count - 1)


def auc_differences(scores: DataFrame) -> DataFrame:
    """One row for every two models: both areas, their difference and standard errors.

    ``scores`` has ``model_name``, ``record_id``, ``label`` (0 or 1) and ``score``; copies of a score count
    once.  Only people whom both models scored count, with the same label.  The interval from
    ``low`` to ``high`` holds the true difference with 95% confidence.  Values that too few people
    define are null.
    """
    models = scores.select("model_name").distinct()
    people = scores.dropna(subset=["label", "score"]).dropDuplicates(["model_name", "record_id"]) \
        .groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "label", "score"))).alias("all"))
    both = people.select(F.explode(_pairs_of(F.col("all"))).alias("pair")).where("pair.a.label = pair.b.label")
    cells = checkpointed(both.groupBy(
        F.col("pair.a.model_name").alias("model_a"), F.col("pair.b.model_name").alias("model_b"),
        (F.col("pair.a.label") == 1).alias("positive"), F.col("pair.a.score").alias("score_a"),
        F.col("pair.b.score").alias("score_b")).agg(F.count("*").alias("n")))

    sizes = checkpointed(cells.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("n_positive"),
        F.sum(F.when(F.col("positive"), 0).otherwise(F.col("n"))).alias("n_negative")))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])
    by_score = cells.select(*PAIR, "positive", "n", F.inline(sides)).groupBy(*PAIR, "side", "score").agg(
        F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("positive"), 0).otherwise(F.col("n"))).alias("n"))
    totals = join_table(running_totals(checkpointed(by_score), [*PAIR, "side"], "score", ["p", "n"], descending=False),
                        sizes, PAIR)
    places = checkpointed(totals.select(
        *PAIR, "side", "score",
        ((F.col("cum_prev_n") + F.col("n") / 2) / F.when(F.col("n_negative") > 0, F.col("n_negative"))).alias("over"),
        ((F.col("n_positive") - F.col("cum_p") + F.col("p") / 2)
         / F.when(F.col("n_positive") > 0, F.col("n_positive"))).alias("under")))
    placed = cells
    for s in "ab":
        own = places.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), F.col("over").alias(f"over_{s}"), F.col("under").alias(f"under_{s}"))
        placed = join_table(placed, own, [*PAIR, f"score_{s}"])
        placed = placed.withColumn(s, F.when(F.col("positive"), F.col(f"over_{s}")).otherwise(F.col(f"under_{s}")))

    # places are taken around one half, which keeps the sums of squares small and exact
    values = {"a": F.col("a") - 0.5, "b": F.col("b") - 0.5, "d": F.col("a") - F.col("b")}
    sums = []
    for sign, rows in (("pos", F.col("positive")), ("neg", ~F.col("positive"))):
        for name, value in values.items():
            sums += [F.sum(F.when(rows, F.col("n") * value)).alias(f"{name}_{sign}"),
                     F.sum(F.when(rows, F.col("n") * value * value)).alias(f"{name}2_{sign}")]
    found = join_table(placed.groupBy(*PAIR).agg(*sums), sizes, PAIR)
    n_pos, n_neg = F.col("n_positive"), F.col("n_negative")

    def error(name: str) -> Column:
        return F.sqrt(_variance(n_pos, F.col(f"{name}_pos"), F.col(f"{name}2_pos")) / F.when(n_pos > 0, n_pos)
                      + _variance(n_neg, F.col(f"{name}_neg"), F.col(f"{name}2_neg")) / F.when(n_neg > 0, n_neg))

    measured = found.select(
        *PAIR, "n_positive", "n_negative",
        *[(F.col(f"{s}_pos") / F.when(n_pos > 0, n_pos) + 0.5).alias(f"auc_{s}") for s in "ab"],
        error("a").alias("std_error_a"), error("b").alias("std_error_b"),
        (F.col("d_pos") / F.when(n_pos > 0, n_pos)).alias("difference"), error("d").alias("std_error"))
    # one row per two models, also where they share nobody
    named = models.withColumnRenamed("model_name", "model_a").join(
        F.broadcast(models.withColumnRenamed("model_name", "model_b")), F.col("model_a") < F.col("model_b"))
    margin = NORMAL_95 * F.col("std_error")
    return named.join(measured, PAIR, "left").na.fill(0, ["n_positive", "n_negative"]).select(
        *PAIR, "n_positive", "n_negative", "auc_a", "auc_b", "std_error_a", "std_error_b", "difference", "std_error",
        (F.col("difference") - margin).alias("low"), (F.col("difference") + margin).alias("high"))
