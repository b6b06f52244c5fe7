"""Evaluation jobs over ``model_scores``: one table of scores from several income models.

Per ``model_name`` the rows with both a label and a score are used; repeated rows count each
time and class 1 is positive.  Each job is a function of ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.operators.joins import broadcast_if_small
from tallyml.sources.tables import read_table

MODEL = ["model_name"]


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.usable(read_table(spark, data_dir, "model_scores"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.score_counts(scored_rows(spark, data_dir), MODEL, prediction="prediction")
    return M.confusion_from_counts(counts, MODEL)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid ROC area of each model's score, ties counting half."""
    curve = M.score_curve(scored_rows(spark, data_dir), MODEL)
    return M.areas(curve, MODEL).select("model_name", "roc_auc")


def score_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid precision-recall area of each model's score."""
    curve = M.score_curve(scored_rows(spark, data_dir), MODEL)
    return M.areas(curve, MODEL).select("model_name", "pr_auc")


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas computed from the 0/1 prediction instead of the score."""
    counts = _counts(spark, data_dir)
    m = M.count_metrics(counts)
    return counts.select(
        "model_name", m["hard_roc_auc"].alias("hard_roc_auc"), m["hard_pr_auc"].alias("hard_pr_auc")
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used and the share whose prediction equals the label, per model."""
    counts = _counts(spark, data_dir)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select("model_name", n.alias("n"), M.count_metrics(counts)["accuracy"].alias("accuracy"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four (label, prediction, n) rows per model, zero-filled."""
    return M.confusion_long(_counts(spark, data_dir), MODEL)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class, micro and label-weighted, four rows per model."""
    counts = _counts(spark, data_dir)
    m = M.count_metrics(counts)
    rows = F.array(
        F.struct(F.lit("class_0").alias("average"), m["precision_0"].alias("precision"),
                 m["recall_0"].alias("recall"), m["f1_0"].alias("f1")),
        F.struct(F.lit("class_1").alias("average"), m["precision_1"].alias("precision"),
                 m["recall_1"].alias("recall"), m["f1_1"].alias("f1")),
        F.struct(F.lit("micro").alias("average"), m["accuracy"].alias("precision"),
                 m["accuracy"].alias("recall"), m["accuracy"].alias("f1")),
        F.struct(F.lit("weighted").alias("average"), m["weighted_precision"].alias("precision"),
                 m["weighted_recall"].alias("recall"), m["weighted_f1"].alias("f1")),
    )
    return counts.select("model_name", F.inline(rows))


def class_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True- and false-positive rate of each class taken as the positive one."""
    counts = _counts(spark, data_dir)
    m = M.count_metrics(counts)
    rows = F.array(
        F.struct(F.lit(0.0).alias("class"), m["tpr_0"].alias("tpr"), m["fpr_0"].alias("fpr")),
        F.struct(F.lit(1.0).alias("class"), m["tpr_1"].alias("tpr"), m["fpr_1"].alias("fpr")),
    )
    return counts.select("model_name", F.inline(rows))


REPORT_COLUMNS = (
    "roc_auc", "pr_auc", "hard_roc_auc", "hard_pr_auc", "accuracy", "tp", "fp", "fn", "tn",
    "precision_1", "recall_1", "f1_1", "weighted_f1", "fpr_0", "tpr_1",
)


def report(scored: DataFrame, group_cols=("model_name",), label="label",
           score="score", prediction="prediction") -> DataFrame:
    """One row of evaluation metrics per group: areas, counts and class metrics."""
    group_cols = list(group_cols)
    by_score = M.score_counts(scored, group_cols, label, score, prediction)
    counts = M.confusion_from_counts(by_score, group_cols)
    m = M.count_metrics(counts)
    count_part = counts.select(
        *group_cols, "tp", "fp", "fn", "tn",
        *[m[c].alias(c) for c in ("hard_roc_auc", "hard_pr_auc", "accuracy", "precision_1",
                                  "recall_1", "f1_1", "weighted_f1", "fpr_0", "tpr_1")],
    )
    curve = M.curve_from_counts(by_score, group_cols)
    area_part = broadcast_if_small(M.areas(curve, group_cols, null_pr_if_one_class=True))
    joined = count_part.join(area_part, group_cols, "left")
    return joined.select(*group_cols, *REPORT_COLUMNS)


def model_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All evaluation metrics side by side, one row per model."""
    return report(scored_rows(spark, data_dir))


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of class 1 at every distinct score taken as the threshold (score >= t is 1)."""
    curve = M.score_curve(scored_rows(spark, data_dir), MODEL)
    return M.f_measure_curve(curve, MODEL)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the highest F1 per model, ties to the highest threshold."""
    curve = M.score_curve(scored_rows(spark, data_dir), MODEL)
    return M.best_f1(curve, MODEL)


def _priors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("model_name").agg(F.avg("label").alias("threshold"))


def prior_threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-decide each row with its model's positive-label rate as threshold (score > rate)."""
    rows = scored_rows(spark, data_dir)
    priors = broadcast_if_small(_priors(rows))
    joined = rows.join(priors, "model_name")
    return joined.select(
        "record_id", "model_name", "score", "threshold",
        M.predict_above(F.col("score"), F.col("threshold")).alias("prediction"),
    )


def policy_comparison(scored: DataFrame, group_cols=("model_name",), label: str = "label",
                      score: str = "score") -> DataFrame:
    """Counts and class-1 metrics per group under three thresholds: 0.5, prior, best F1.

    'half' and 'prior' (the group's mean label) decide 1 when the score is strictly above;
    'best_f1' (the score of highest F1, ties to the higher score) decides 1 at or above.
    All three are evaluated on the per-score counts, so the scored rows are read once.
    """
    keys = list(group_cols)
    counts = M.score_counts(scored, keys, label, score)
    curve = M.curve_from_counts(counts, keys)
    best = M.best_f1(curve, keys).select(*keys, F.col("threshold").alias("t_best"))
    totals = counts.groupBy(*keys).agg(
        (F.sum("p").cast("double") / (F.sum("p") + F.sum("n")).cast("double")).alias("t_prior"))
    policies = broadcast_if_small(totals.join(best, keys))
    joined = counts.join(policies, keys)
    s, p, n = F.col("threshold"), F.col("p"), F.col("n")
    decisions = {
        "half": (F.lit(0.5), s > F.lit(0.5)),
        "prior": (F.col("t_prior"), s > F.col("t_prior")),
        "best_f1": (F.col("t_best"), s >= F.col("t_best")),
    }
    aggs = []
    for name, (threshold, yes) in decisions.items():
        aggs.append(F.first(threshold).alias(f"{name}__threshold"))
        for cell, value in (("tp", F.when(yes, p)), ("fp", F.when(yes, n)),
                            ("fn", F.when(~yes, p)), ("tn", F.when(~yes, n))):
            aggs.append(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(f"{name}__{cell}"))
    wide = joined.groupBy(*keys).agg(*aggs)
    structs = []
    for name in decisions:
        tp, fp, fn, tn = (F.col(f"{name}__{c}") for c in ("tp", "fp", "fn", "tn"))
        structs.append(F.struct(
            F.lit(name).alias("policy"),
            F.col(f"{name}__threshold").cast("double").alias("threshold"),
            tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
            M.safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
            M.safe_div(tp, tp + fp).alias("precision"),
            M.safe_div(tp, tp + fn).alias("recall"),
            M.safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ))
    return wide.select(*keys, F.inline(F.array(*structs)))


def threshold_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and class-1 metrics under three thresholds: 0.5, the label rate, best F1."""
    return policy_comparison(scored_rows(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from a curve of at most 1,000 points, binned before the rows are shuffled."""
    counts = M.binned_score_counts(scored_rows(spark, data_dir), MODEL, max_points=1000)
    return M.areas(M.curve_from_counts(counts, MODEL), MODEL).select("model_name", "roc_auc")


def approx_f_measure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at up to 1,000 thresholds per model, among them the best one and the top score."""
    return M.coarse_f_measure_curve(M.score_curve(scored_rows(spark, data_dir), MODEL), MODEL, 1000)


# ---------------------------------------------------------------------------------------
# The same results in SQL, for DuckDB over a view named ``model_scores``.

_USED = "SELECT * FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL"

_CURVE_SQL = f"""
WITH used AS ({_USED}),
s AS (
  SELECT model_name, score AS threshold,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS p,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END)::BIGINT AS n
  FROM used GROUP BY model_name, score),
c AS (
  SELECT *,
         sum(p) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS tp,
         sum(n) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS fp,
         sum(p) OVER (PARTITION BY model_name) AS n_pos,
         sum(n) OVER (PARTITION BY model_name) AS n_neg
  FROM s),
k AS (
  SELECT *, tp::DOUBLE / (tp + fp) AS prec,
         coalesce(lag(tp::DOUBLE / (tp + fp)) OVER (PARTITION BY model_name ORDER BY threshold DESC),
                  tp::DOUBLE / (tp + fp)) AS prev_prec
  FROM c)"""

SCORE_ROC_AUC_SQL = f"""{_CURVE_SQL}
SELECT model_name,
       CASE WHEN max(n_pos) = 0 OR max(n_neg) = 0 THEN NULL
            ELSE sum(n * (tp - p / 2.0)) / (max(n_pos)::DOUBLE * max(n_neg)) END AS roc_auc
FROM k GROUP BY model_name
"""

SCORE_PR_AUC_SQL = f"""{_CURVE_SQL}
SELECT model_name,
       CASE WHEN max(n_pos) = 0 THEN NULL
            ELSE sum(p * (prec + prev_prec) / 2.0) / max(n_pos) END AS pr_auc
FROM k GROUP BY model_name
"""

F_MEASURE_BY_THRESHOLD_SQL = f"""{_CURVE_SQL}
SELECT model_name, threshold,
       CASE WHEN n_pos = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + n_pos) END AS f_measure
FROM k
"""

_BEST_SQL = f"""{_CURVE_SQL},
f AS (SELECT model_name, threshold,
             CASE WHEN n_pos = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + n_pos) END AS f_measure FROM k),
best AS (
  SELECT model_name, threshold, f_measure FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f_measure DESC, threshold DESC) AS r
    FROM f) WHERE r = 1)"""

BEST_F1_THRESHOLD_SQL = f"""{_BEST_SQL}
SELECT model_name, threshold, f_measure FROM best
"""

_COUNTS_SQL = f"""
WITH used AS ({_USED}),
cnt AS (
  SELECT model_name,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS tp,
         sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END)::BIGINT AS tn
  FROM used GROUP BY model_name)"""

CONFUSION_COUNTS_SQL = f"""{_COUNTS_SQL}
SELECT model_name, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction, tn AS n FROM cnt
UNION ALL SELECT model_name, 0.0, 1.0, fp FROM cnt
UNION ALL SELECT model_name, 1.0, 0.0, fn FROM cnt
UNION ALL SELECT model_name, 1.0, 1.0, tp FROM cnt
"""

PREDICTION_ACCURACY_SQL = f"""{_COUNTS_SQL}
SELECT model_name, tp + fp + fn + tn AS n,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy
FROM cnt
"""

HARD_LABEL_AUC_SQL = f"""{_COUNTS_SQL}
SELECT model_name,
       CASE WHEN tp + fn = 0 OR fp + tn = 0 THEN NULL
            ELSE (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (fp + tn)) / 2 END AS hard_roc_auc,
       CASE WHEN tp + fn = 0 OR fp + tn = 0 THEN NULL
            WHEN tp + fp = 0 THEN (tp + fn)::DOUBLE / (tp + fp + fn + tn)
            ELSE (tp::DOUBLE / (tp + fn)) * (tp::DOUBLE / (tp + fp))
                 + (1 - tp::DOUBLE / (tp + fn))
                   * (tp::DOUBLE / (tp + fp) + (tp + fn)::DOUBLE / (tp + fp + fn + tn)) / 2
       END AS hard_pr_auc
FROM cnt
"""

_RATES_SQL = f"""{_COUNTS_SQL},
r AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS acc,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fn)::DOUBLE / (tp + fp + fn + tn) END AS w1,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (fp + tn)::DOUBLE / (tp + fp + fn + tn) END AS w0
  FROM cnt),
f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM r)"""

PRECISION_RECALL_F1_SQL = f"""{_RATES_SQL}
SELECT model_name, 'class_0' AS average, p0 AS precision, r0 AS recall, f0 AS f1 FROM f
UNION ALL SELECT model_name, 'class_1', p1, r1, f1 FROM f
UNION ALL SELECT model_name, 'micro', acc, acc, acc FROM f
UNION ALL SELECT model_name, 'weighted', w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1 FROM f
"""

CLASS_ERROR_RATES_SQL = f"""{_RATES_SQL}
SELECT model_name, 0.0::DOUBLE AS class, r0 AS tpr,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE fn::DOUBLE / (tp + fn) END AS fpr FROM f
UNION ALL
SELECT model_name, 1.0::DOUBLE, r1, CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp::DOUBLE / (fp + tn) END FROM f
"""

MODEL_SCORE_REPORT_SQL = f"""
WITH roc AS ({SCORE_ROC_AUC_SQL}), pr AS ({SCORE_PR_AUC_SQL}), hard AS ({HARD_LABEL_AUC_SQL}),
m AS ({_RATES_SQL} SELECT * FROM f)
SELECT m.model_name, roc.roc_auc,
       CASE WHEN roc.roc_auc IS NULL THEN NULL ELSE pr.pr_auc END AS pr_auc,
       hard.hard_roc_auc, hard.hard_pr_auc, m.acc AS accuracy, m.tp, m.fp, m.fn, m.tn,
       m.p1 AS precision_1, m.r1 AS recall_1, m.f1 AS f1_1, m.w0 * m.f0 + m.w1 * m.f1 AS weighted_f1,
       CASE WHEN m.tp + m.fn = 0 THEN 0.0 ELSE m.fn::DOUBLE / (m.tp + m.fn) END AS fpr_0,
       m.r1 AS tpr_1
FROM m JOIN roc USING (model_name) JOIN pr USING (model_name) JOIN hard USING (model_name)
"""

PRIOR_THRESHOLD_PREDICTIONS_SQL = f"""
WITH used AS ({_USED}),
t AS (SELECT model_name, avg(label) AS threshold FROM used GROUP BY model_name)
SELECT record_id, model_name, score, threshold,
       CASE WHEN score > threshold THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM used JOIN t USING (model_name)
"""

THRESHOLD_POLICY_COMPARISON_SQL = f"""{_BEST_SQL},
pol AS (
  SELECT model_name, 'half' AS policy, 0.5::DOUBLE AS threshold FROM best
  UNION ALL SELECT model_name, 'prior', avg(label) FROM used GROUP BY model_name
  UNION ALL SELECT model_name, 'best_f1', threshold FROM best),
pd AS (
  SELECT pol.model_name, pol.policy, pol.threshold, used.label,
         CASE WHEN pol.policy = 'best_f1' THEN used.score >= pol.threshold
              ELSE used.score > pol.threshold END AS yes
  FROM pol JOIN used USING (model_name)),
pc AS (
  SELECT model_name, policy, any_value(threshold) AS threshold,
         sum(CASE WHEN yes AND label = 1 THEN 1 ELSE 0 END)::BIGINT AS tp,
         sum(CASE WHEN yes AND label = 0 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN NOT yes AND label = 1 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN NOT yes AND label = 0 THEN 1 ELSE 0 END)::BIGINT AS tn
  FROM pd GROUP BY model_name, policy)
SELECT model_name, policy, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM pc
"""
