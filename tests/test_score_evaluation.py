"""Score metrics over model_scores, compared with SQL, hand-computed cases and brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.plans import score_evaluation as se

from sql_compare import assert_same_rows, duck_rows

SQL_CASES = [
    (se.score_roc_auc, se.SCORE_ROC_AUC_SQL),
    (se.score_pr_auc, se.SCORE_PR_AUC_SQL),
    (se.hard_label_auc, se.HARD_LABEL_AUC_SQL),
    (se.prediction_accuracy, se.PREDICTION_ACCURACY_SQL),
    (se.confusion_counts, se.CONFUSION_COUNTS_SQL),
    (se.precision_recall_f1, se.PRECISION_RECALL_F1_SQL),
    (se.class_error_rates, se.CLASS_ERROR_RATES_SQL),
    (se.model_score_report, se.MODEL_SCORE_REPORT_SQL),
    (se.f_measure_by_threshold, se.F_MEASURE_BY_THRESHOLD_SQL),
    (se.best_f1_threshold, se.BEST_F1_THRESHOLD_SQL),
    (se.prior_threshold_predictions, se.PRIOR_THRESHOLD_PREDICTIONS_SQL),
    (se.threshold_policy_comparison, se.THRESHOLD_POLICY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_metrics_match_sql(spark, sf_small, odd_dir, job, sql):
    for data_dir in (sf_small, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


# Ten rows with one tied score; the prediction is score > 0.5.
GOLDEN = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 0), (0.4, 0), (0.3, 1), (0.2, 0),
          (0.1, 0), (0.05, 0)]


@pytest.fixture()
def golden(spark):
    rows = [("m", float(y), s, 1.0 if s > 0.5 else 0.0) for s, y in GOLDEN]
    return spark.createDataFrame(rows, "model_name string, label double, score double, prediction double")


def test_golden_metrics(golden):
    rep = se.report(golden).collect()[0]
    assert (rep.tn, rep.fp, rep.fn, rep.tp) == (4, 2, 1, 3)
    assert rep.roc_auc == pytest.approx(0.8125)
    assert rep.pr_auc == pytest.approx(0.792262, abs=1e-6)
    assert rep.hard_roc_auc == pytest.approx(0.708333, abs=1e-6)
    assert rep.hard_pr_auc == pytest.approx(0.575)
    assert rep.accuracy == pytest.approx(0.7)
    assert rep.weighted_f1 == pytest.approx(0.703030, abs=1e-6)
    assert (rep.precision_1, rep.recall_1) == (pytest.approx(0.6), pytest.approx(0.75))
    assert rep.f1_1 == pytest.approx(0.666667, abs=1e-6)
    assert rep.fpr_0 == pytest.approx(0.25)


def test_roc_unchanged_by_increasing_transform(golden):
    base = M.areas(M.score_curve(golden, ["model_name"]), ["model_name"]).collect()[0]
    moved = golden.withColumn("score", F.exp(F.col("score") * 3) - 7)
    again = M.areas(M.score_curve(moved, ["model_name"]), ["model_name"]).collect()[0]
    assert again.roc_auc == pytest.approx(base.roc_auc)
    assert again.pr_auc == pytest.approx(base.pr_auc)


def test_running_totals_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    # many distinct scores in one hot group and a few in small groups, with ties
    rows = [("hot", float(rnd.random() < 0.3), round(rnd.random(), 3)) for _ in range(5000)]
    rows += [("cold", float(i % 2), float(i % 3)) for i in range(7)]
    rows += [("one", 1.0, 0.5)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    curve = M.score_curve(df, ["g"], num_buckets=16).collect()
    for r in curve:
        members = [x for x in rows if x[0] == r.g]
        assert r.tp == sum(1 for x in members if x[2] >= r.threshold and x[1] == 1)
        assert r.fp == sum(1 for x in members if x[2] >= r.threshold and x[1] == 0)
        assert r.prev_tp == sum(1 for x in members if x[2] > r.threshold and x[1] == 1)
    areas = {r.g: r for r in M.areas(M.score_curve(df, ["g"], num_buckets=16), ["g"]).collect()}
    assert areas["one"].roc_auc is None
    hot = [x for x in rows if x[0] == "hot"]
    pos = [x[2] for x in hot if x[1] == 1]
    neg = [x[2] for x in hot if x[1] == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert areas["hot"].roc_auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_approx_roc_within_tolerance(spark, sf_mid):
    exact = {r.model_name: r.roc_auc for r in se.score_roc_auc(spark, sf_mid).collect()}
    approx = {r.model_name: r.roc_auc for r in se.approx_roc_auc(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.01 * exact[k]


def test_binned_scores_keep_the_roc_area_of_uneven_models(spark):
    """Made-up scores: rare negatives just below one very common score, rare positives, few scores, one class."""
    rows = spark.range(20_000).selectExpr("id", "cast(id as double) / 20000 as u")
    rare_negatives = rows.selectExpr("'common' as m", "double(id >= 9) as label", "if(id < 9, 0.9, 1.0) as score")
    rare_positives = rows.selectExpr("'rare' as m", "double(id % 1000 = 7) as label", "u * u as score")
    few = rows.selectExpr("'few' as m", "double(id % 3 = 0) as label", "double((id % 3 + id % 7) % 4) as score")
    one_class = rows.selectExpr("'one' as m", "1.0d as label", "u as score")
    scored = rare_negatives.union(rare_positives).union(few).union(one_class)
    counts = M.binned_score_counts(scored, ["m"], max_points=100)
    assert all(r["count"] <= 100 for r in counts.groupBy("m").count().collect())
    binned = {r.m: r.roc_auc for r in M.areas(M.curve_from_counts(counts, ["m"]), ["m"]).collect()}
    exact = {r.m: r.roc_auc for r in M.areas(M.score_curve(scored, ["m"]), ["m"]).collect()}
    assert binned["one"] is None and exact["one"] is None
    assert binned["common"] == exact["common"] == 1.0
    assert binned["few"] == pytest.approx(exact["few"])
    assert binned["rare"] == pytest.approx(exact["rare"], abs=0.02)


def test_approx_f_curve_properties(spark, sf_mid):
    curve = se.approx_f_measure_curve(spark, sf_mid)
    best = {r.model_name: r.f_measure for r in se.best_f1_threshold(spark, sf_mid).collect()}
    _, tops = duck_rows(sf_mid, "SELECT model_name, max(score) FROM model_scores "
                                "WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY 1")
    rows = curve.collect()
    for model, top in tops:
        mine = [r for r in rows if r.model_name == model]
        assert 0 < len(mine) <= 1000
        assert len({r.threshold for r in mine}) == len(mine)
        assert top in {r.threshold for r in mine}
        assert all(0 <= r.f_measure <= 1 for r in mine)
        got = max(r.f_measure for r in mine)
        assert abs(got - best[model]) <= 0.01 * best[model]


def test_threshold_policies_on_golden(golden):
    half = M.apply_threshold_policy(golden, "half", ["model_name"]).collect()
    assert all(r.decision == (1.0 if r.score > 0.5 else 0.0) for r in half)
    prior = M.apply_threshold_policy(golden, "prior", ["model_name"]).collect()
    assert {r.threshold for r in prior} == {0.4}
    assert all(r.decision == (1.0 if r.score > 0.4 else 0.0) for r in prior)
    best = M.apply_threshold_policy(golden, "best_f1").collect()
    # F1 at 0.3 is 2*4/(4+3+4) = 0.727, above 0.667 at 0.8 and at 0.6
    assert {r.threshold for r in best} == {0.3}
    assert sum(r.decision for r in best) == 7
    fixed = M.apply_threshold_policy(golden, 0.65).collect()
    assert sum(r.decision for r in fixed) == 3


def test_best_f1_ties_go_to_the_higher_threshold(spark):
    # F1 is 2/3 at 0.9 (tp 1, fp 0) and again at 0.6 (tp 2, fp 2)
    rows = [(1.0, 0.9), (0.0, 0.8), (0.0, 0.7), (1.0, 0.6)]
    df = spark.createDataFrame(rows, "label double, score double")
    best = M.best_f1(M.score_curve(df)).collect()[0]
    assert best.threshold == 0.9 and best.f_measure == pytest.approx(2 / 3)
