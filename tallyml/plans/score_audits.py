"""Audits of ``model_scores``: what scores really stand for, and for whom models err more."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.operators.auc_differences import auc_differences
from tallyml.operators.error_groups import error_combinations
from tallyml.operators.running import running_totals
from tallyml.sources.tables import CATEGORICAL_COLUMNS, checkpointed, read_table


def calibrated_scores(scored: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Per group and distinct score: rows, mean label and the isotonic fit of the labels.

    The fit never falls as the score rises and has the least squared error among all such
    functions.  It is made on one weighted row per distinct score, with one Spark fit per
    group; Spark's driver sees only the steps of the fitted function.
    """
    counts = M.score_counts(scored, [group_col]).select(
        group_col, F.col("threshold").alias("score"), (F.col("p") + F.col("n")).alias("n"),
        (F.col("p") / (F.col("p") + F.col("n"))).alias("observed_rate"))
    isotonic = IsotonicRegression(featuresCol="score", labelCol="observed_rate", weightCol="n",
                                  predictionCol="calibrated")
    result = counts.where("false").withColumn("calibrated", F.lit(0.0))
    for group in sorted(r[0] for r in counts.select(group_col).distinct().collect()):
        part = counts.where(F.col(group_col) == group)
        result = result.union(isotonic.fit(part).transform(part))
    return result


def calibrate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each score of each model really stands for."""
    return calibrated_scores(read_table(spark, data_dir, "model_scores"))


def errors_by_group(scores: DataFrame, people: DataFrame, attributes=CATEGORICAL_COLUMNS) -> DataFrame:
    """Error rates and ROC area per model, attribute and stored value of the scored people.

    Copies of a score or a person count once.  Everything follows from one table of counts
    per distinct score; its running totals are cut into buckets, so no group fills a task.
    """
    used = scores.dropna(subset=["label", "score", "prediction"]) \
        .select("model_name", "record_id", "label", "score", "prediction") \
        .dropDuplicates(["model_name", "record_id"])
    people = people.select("record_id", *attributes).dropDuplicates(["record_id"])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    keys = ["model_name", "attribute", "value"]
    yes, said = F.col("label") == 1, F.col("prediction") == 1
    cells = checkpointed(
        used.join(people, "record_id")
        .select("model_name", "label", "score", "prediction", F.inline(pairs))
        .groupBy(*keys, "score").agg(
            F.count_if(yes).alias("p"), F.count_if(~yes).alias("n"),
            F.count_if(yes & said).alias("tp"), F.count_if(~yes & said).alias("fp")))
    wins = F.col("n").cast("double") * (F.col("cum_p") - F.col("p") / 2)
    sums = running_totals(cells, keys, "score", ["p"]).groupBy(*keys).agg(
        F.sum(wins).alias("wins"), *[F.sum(c).alias(c) for c in ("p", "n", "tp", "fp")])
    p, n, tp, fp = (F.col(c) for c in ("p", "n", "tp", "fp"))
    return sums.select(
        *keys, (p + n).alias("n"), (p / (p + n)).alias("positive_rate"),
        ((tp + fp) / (p + n)).alias("predicted_rate"), ((tp + n - fp) / (p + n)).alias("accuracy"),
        F.when(p > 0, tp / p).alias("tpr"), F.when(n > 0, fp / n).alias("fpr"),
        F.when((p > 0) & (n > 0), F.col("wins") / (p.cast("double") * n)).alias("roc_auc"))


def model_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which groups of people, in every categorical attribute, each model errs more."""
    return errors_by_group(read_table(spark, data_dir, "model_scores"),
                           read_table(spark, data_dir, "persons"))


def scored_errors(scores: DataFrame, people: DataFrame, attributes=CATEGORICAL_COLUMNS) -> DataFrame:
    """Whether each scored person was decided wrongly (``error`` 0 or 1), with their attributes."""
    used = scores.dropna(subset=["label", "prediction"]).select("model_name", "record_id", "label", "prediction") \
        .dropDuplicates(["model_name", "record_id"])
    people = people.select("record_id", *attributes).dropDuplicates(["record_id"])
    return used.join(people, "record_id").withColumn("error", (F.col("label") != F.col("prediction")).cast("int"))


def worst_error_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of personal attributes in which a model errs at least twice as often as overall."""
    rows = scored_errors(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "persons"))
    return error_combinations(rows, "model_name", CATEGORICAL_COLUMNS)


def model_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two models, whether one really ranks people better or the difference may be chance."""
    return auc_differences(read_table(spark, data_dir, "model_scores"))


# ---------------------------------------------------------------------------------------
# The same results in SQL, for DuckDB over views named ``model_scores`` and ``persons``.

MODEL_ERRORS_BY_GROUP_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (model_name, record_id) * FROM model_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND prediction IS NOT NULL),
people AS (SELECT DISTINCT ON (record_id) * FROM persons),
g AS ({" UNION ALL ".join(
    f"SELECT model_name, '{a}' AS attribute, {a} AS value, label, score, prediction "
    f"FROM s JOIN people USING (record_id)" for a in CATEGORICAL_COLUMNS)}),
r AS (
  SELECT *, rank() OVER (PARTITION BY model_name, attribute, value ORDER BY score)
         + (count(*) OVER (PARTITION BY model_name, attribute, value, score) - 1) / 2.0 AS place
  FROM g),
c AS (
  SELECT model_name, attribute, value, count(*) AS n, avg(label) AS positive_rate,
         avg(prediction) AS predicted_rate, avg((label = prediction)::INTEGER) AS accuracy,
         avg(prediction) FILTER (WHERE label = 1) AS tpr, avg(prediction) FILTER (WHERE label = 0) AS fpr,
         sum(place) FILTER (WHERE label = 1) AS places, sum(label) AS p
  FROM r GROUP BY ALL)
SELECT model_name, attribute, value, n, positive_rate, predicted_rate, accuracy, tpr, fpr,
       CASE WHEN p > 0 AND p < n THEN (places - p * (p + 1) / 2) / (p * (n - p)) END AS roc_auc
FROM c
"""

_HELD = {a: f"(1 - grouping({a}))" for a in CATEGORICAL_COLUMNS}

WORST_ERROR_COMBINATIONS_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (model_name, record_id) * FROM model_scores
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
r AS (SELECT s.model_name, (label <> prediction)::INTEGER AS error, p.*
      FROM s JOIN (SELECT DISTINCT ON (record_id) * FROM persons) p USING (record_id)),
c AS (
  SELECT model_name, {", ".join(CATEGORICAL_COLUMNS)}, {", ".join(f"{h} AS h_{a}" for a, h in _HELD.items())},
         count(*) AS n, sum(error)::BIGINT AS errors
  FROM r GROUP BY model_name, CUBE ({", ".join(CATEGORICAL_COLUMNS)})),
q AS (
  SELECT c.*, {" + ".join(f"h_{a}" for a in CATEGORICAL_COLUMNS)} AS size
  FROM c JOIN (SELECT model_name, count(*) AS all_n, sum(error) AS all_errors FROM r GROUP BY 1) t USING (model_name)
  WHERE size > 0 AND errors > 0 AND 100 * n >= all_n AND errors * all_n >= 2 * all_errors * n)
SELECT model_name,
       list_filter([{", ".join(f"CASE WHEN h_{a} = 1 THEN '{a}' END" for a in CATEGORICAL_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS attributes,
       list_transform(list_filter([{", ".join(f"{{'h': h_{a}, 'v': {a}}}" for a in CATEGORICAL_COLUMNS)}],
                                  lambda x: x.h = 1), lambda x: x.v) AS values,
       n, errors, errors / n AS error_rate
FROM q
WHERE NOT EXISTS (
  SELECT 1 FROM q AS part WHERE part.model_name = q.model_name AND part.size < q.size
  AND {" AND ".join(f"(part.h_{a} = 0 OR (q.h_{a} = 1 AND part.{a} IS NOT DISTINCT FROM q.{a}))"
                    for a in CATEGORICAL_COLUMNS)})
"""

MODEL_AUC_DIFFERENCES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (model_name, record_id) * FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL),
b AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.label, a.score AS sa, b.score AS sb
  FROM s a JOIN s b ON a.record_id = b.record_id AND a.label = b.label AND a.model_name < b.model_name),
r AS (
  SELECT *, count(*) FILTER (label = 1) OVER (PARTITION BY model_a, model_b) AS p,
         count(*) FILTER (label = 0) OVER (PARTITION BY model_a, model_b) AS n,
         rank() OVER (PARTITION BY model_a, model_b ORDER BY sa)
           + (count(*) OVER (PARTITION BY model_a, model_b, sa) - 1) / 2.0
           - rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sa)
           - (count(*) OVER (PARTITION BY model_a, model_b, label, sa) - 1) / 2.0 AS others_a,
         rank() OVER (PARTITION BY model_a, model_b ORDER BY sb)
           + (count(*) OVER (PARTITION BY model_a, model_b, sb) - 1) / 2.0
           - rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sb)
           - (count(*) OVER (PARTITION BY model_a, model_b, label, sb) - 1) / 2.0 AS others_b
  FROM b),
v AS (
  SELECT *, CASE WHEN label = 1 THEN others_a / nullif(n, 0) ELSE 1 - others_a / nullif(p, 0) END AS a,
         CASE WHEN label = 1 THEN others_b / nullif(n, 0) ELSE 1 - others_b / nullif(p, 0) END AS b
  FROM r),
m AS (
  SELECT model_a, model_b, max(p) AS n_positive, max(n) AS n_negative,
         avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
         sqrt(var_samp(a) FILTER (label = 1) / max(p) + var_samp(a) FILTER (label = 0) / max(n)) AS std_error_a,
         sqrt(var_samp(b) FILTER (label = 1) / max(p) + var_samp(b) FILTER (label = 0) / max(n)) AS std_error_b,
         sqrt(var_samp(a - b) FILTER (label = 1) / max(p) + var_samp(a - b) FILTER (label = 0) / max(n)) AS std_error
  FROM v GROUP BY ALL),
names AS (SELECT DISTINCT model_name FROM model_scores)
SELECT x.model_name AS model_a, y.model_name AS model_b, coalesce(n_positive, 0) AS n_positive,
       coalesce(n_negative, 0) AS n_negative, auc_a, auc_b, std_error_a, std_error_b,
       auc_a - auc_b AS difference, std_error,
       auc_a - auc_b - 1.96 * std_error AS low, auc_a - auc_b + 1.96 * std_error AS high
FROM names x JOIN names y ON x.model_name < y.model_name
LEFT JOIN m ON m.model_a = x.model_name AND m.model_b = y.model_name
"""
