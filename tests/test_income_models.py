"""Encoding, splitting and the income models: SQL parity and the laws each job promises."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyml.operators import category_codes as codes
from tallyml.operators import features as fe
from tallyml.operators import metrics as M
from tallyml.plans import income_models as im

from sql_compare import assert_same_rows, duck_rows

SQL_CASES = [
    (im.category_vocabulary, im.CATEGORY_VOCABULARY_SQL),
    (im.feature_slot_names, im.FEATURE_SLOT_NAMES_SQL),
    (im.train_test_split, im.TRAIN_TEST_SPLIT_SQL),
    (im.split_sizes, im.SPLIT_SIZES_SQL),
    (im.training_positive_rate, im.TRAINING_POSITIVE_RATE_SQL),
    (im.cv_fold_assignment, im.CV_FOLD_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, sf_small, odd_dir, job, sql):
    for data_dir in (sf_small, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_split_is_stable_under_repartitioning(spark, sf_mid):
    base = im.train_test_split(spark, sf_mid)
    shuffled = im.persons(spark, sf_mid).repartition(13).orderBy(F.rand(3)).select(
        "record_id", fe.split_side("record_id").alias("split"))
    diff = base.exceptAll(shuffled).count() + shuffled.exceptAll(base).count()
    assert diff == 0
    sizes = {r.split: r.n for r in im.split_sizes(spark, sf_mid).collect()}
    total = im.persons(spark, sf_mid).count()
    assert sizes["train"] + sizes["test"] == total
    distinct = base.distinct()
    share = distinct.where("split = 'train'").count() / distinct.select("record_id").distinct().count()
    assert abs(share - 0.7) <= 0.02
    folds = im.cv_fold_assignment(spark, sf_mid).distinct()
    half = folds.where("fold = 0").count() / folds.count()
    assert abs(half - 0.5) <= 0.02
    # repeats share a side and a fold
    assert distinct.groupBy("record_id").count().where("count > 1").count() == 0
    assert folds.groupBy("record_id").count().where("count > 1").count() == 0


def test_vocabulary_ties_and_unseen_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    vocab = {r.value: r.code for r in codes.category_vocabulary(df, ["x"]).collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2}
    enc = fe.fit_encoder(df, ["x"], [])
    assert enc.slot_names == ["xclassVec_c", "xclassVec_a"]
    assert fe.slot_names_from_metadata(enc.transform(df)) == [(0, "xclassVec_c"), (1, "xclassVec_a")]
    probe = spark.createDataFrame([("c",), ("a",), ("b",), ("q",)], "x string")
    slots, _ = fe.sparse_entries()
    got = [r.s for r in enc.transform(probe).select(slots.alias("s")).collect()]
    assert got == [[0], [1], [], []]


def test_codes_of_many_distinct_values(spark):
    # made-up free text: one hot value, long values, and thousands that occur once or twice
    values = ["hot"] * 3000 + [f"v{i}" for i in range(4000)] + [f"v{i}" for i in range(0, 4000, 3)] + ["é" * 5000]
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)], "t string, x double").repartition(5)
    counts = Counter(values)
    expected = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    vocabulary = codes.category_vocabulary(df, ["t"])
    assert {r.value: r.code for r in vocabulary.collect()} == expected
    last = len(expected) - 1
    for r in codes.encoded_entries(df, vocabulary, ["t"], ["x"]).collect():
        own = [expected[r.t]] if expected[r.t] < last else []
        assert r.slots == own + ([last] if r.x else [])
    names = dict(codes.feature_slots(vocabulary, ["t"], ["x"]).collect())
    assert names == {i: f"tclassVec_{v}" for v, i in expected.items() if i < last} | {last: "x"}


def test_feature_table_agrees_with_slot_names(spark, sf_small):
    table = im.income_feature_table(spark, sf_small)
    names = im.feature_slot_names(spark, sf_small).collect()
    width = len(names)
    _, kept = duck_rows(sf_small, f"SELECT count(*) FROM ({im._KEPT_SQL}) "
                                  "WHERE income IS NOT NULL")
    assert table.count() == kept[0][0]
    rows = table.limit(200).collect()
    for r in rows:
        assert r.slots == sorted(r.slots) and all(0 <= s < width for s in r.slots)
        assert all(v != 0 for v in r.values)
    assert sorted(spark.table(im.SLOT_TABLE).collect()) == sorted(names)
    numeric = {n.slot for n in names if "classVec_" not in n.name}
    assert len(numeric) == 6


@pytest.fixture(scope="module")
def mid_study(spark, sf_mid):
    return im.study(spark, sf_mid)


def _exact_auc(df, score="probability"):
    return M.areas(M.score_curve(df, [], score=score), []).collect()[0].roc_auc


def test_logistic_prior_threshold_fit(spark, sf_mid, mid_study):
    r = im.logistic_prior_threshold_fit(spark, sf_mid).collect()[0]
    kept = mid_study.rows.count()
    assert r.n_train + r.n_test == kept
    mean_label = mid_study.rows.where("split = 'train'").agg(F.avg("label")).first()[0]
    assert r.threshold == pytest.approx(mean_label)
    assert r.test_roc_auc >= 0.80


def test_scored_test_rows(spark, sf_mid, mid_study):
    scored = im.scored_test_rows(spark, sf_mid)
    assert scored.count() == mid_study.rows.where("split = 'test'").count()
    for r in scored.limit(500).collect():
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.raw_score)), abs=1e-9)
        assert r.prediction == (1.0 if r.probability > mid_study.prior else 0.0)
    assert _exact_auc(scored) >= 0.80


def test_gbt_fit_predict(spark, sf_mid, mid_study):
    scored = im.gbt_fit_predict(spark, sf_mid)
    test_ids = mid_study.rows.where("split = 'test'").select("record_id")
    assert scored.select("record_id").exceptAll(test_ids).count() == 0
    assert scored.count() == test_ids.count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert _exact_auc(scored) >= 0.80


def test_logistic_best_threshold_is_exact(spark, sf_mid, mid_study):
    best = im.logistic_best_threshold(spark, sf_mid).collect()[0]
    from tallyml.operators import models

    probs = models.score(mid_study.logistic, mid_study.train, keep=["label"]).collect()
    pairs = sorted(((r.probability, r.label) for r in probs), reverse=True)
    P = sum(1 for _, y in pairs if y == 1)
    tp = fp = 0
    top = (-1.0, -1.0)
    i = 0
    while i < len(pairs):
        t = pairs[i][0]
        while i < len(pairs) and pairs[i][0] == t:
            tp += pairs[i][1] == 1
            fp += pairs[i][1] == 0
            i += 1
        top = max(top, (2 * tp / (tp + fp + P), t))
    assert best.f_measure == pytest.approx(top[0])
    assert best.threshold == top[1]
    assert best.f_measure >= 0.5


def test_forest_importance_laws(spark, sf_mid):
    rows = im.forest_feature_importance(spark, sf_mid).collect()
    values = [r.feature_importance for r in rows]
    assert all(v >= 0 for v in values)
    assert sum(values) == pytest.approx(1.0, abs=1e-9)
    assert sum(1 for v in values if v > 0) <= 300
    assert values == sorted(values, reverse=True)
    top5 = [r.feature_name for r in rows[:5]]
    assert any(n.startswith(("marital_status", "relationship")) or n in ("education_num", "capital_gain")
               for n in top5)


def test_single_category_logistic_rates(spark, sf_mid):
    for r in im.single_category_logistic_rates(spark, sf_mid).collect():
        if r.observed_rate in (0.0, 1.0):
            assert abs(r.fitted_probability - r.observed_rate) <= 1e-4
        else:
            assert abs(r.fitted_probability - r.observed_rate) <= 1e-3 * r.observed_rate


def test_shared_round_search_equals_cross_validator(spark, sf_small):
    from tallyml.operators import tuning

    train = im.study(spark, sf_small).train
    grid = {"maxDepth": [2, 3], "maxIter": [3, 6]}
    shared = tuning.cross_validate_boosted(train, grid)
    plain = tuning.cross_validate(train, "gbt", grid)
    assert shared.points == plain.points
    assert shared.mean_roc_auc == pytest.approx(plain.mean_roc_auc, abs=1e-12)
    assert shared.best_index == plain.best_index


def test_tuning_tables(spark, sf_small):
    lr = im.tune_logistic(spark, sf_small).orderBy("point_id").collect()
    assert len(lr) == 18 and sum(r.is_best for r in lr) == 1
    best = max(lr, key=lambda r: (r.mean_roc_auc, -r.point_id))
    assert best.is_best and best.mean_roc_auc >= 0.80
    assert (lr[0].reg_param, lr[0].elastic_net_param, lr[0].max_iter) == (0.01, 0.0, 2)
    assert (lr[1].reg_param, lr[1].elastic_net_param, lr[1].max_iter) == (0.01, 0.0, 5)
    coefs = im.logistic_coefficients(spark, sf_small).collect()
    slots = im.study(spark, sf_small).encoder.slot_names
    assert len(coefs) == len(slots) + 1
    assert [r.coef for r in coefs] == sorted((r.coef for r in coefs), reverse=True)
    weight = {r.feature: r.coef for r in coefs}
    married, never = (f"marital_statusclassVec_ {v}" for v in ("Married-civ-spouse", "Never-married"))
    assert married not in weight or never not in weight or weight[married] >= weight[never]
    gbt = im.tune_gbt(spark, sf_small).orderBy("point_id").collect()
    assert [(r.max_depth, r.max_iter) for r in gbt] == [(2, 50), (2, 100), (5, 50), (5, 100)]
    assert [r.mean_roc_auc for r in gbt if r.is_best] == [max(r.mean_roc_auc for r in gbt)]
    assert max(r.mean_roc_auc for r in gbt) >= 0.80
    imp = im.gbt_feature_importance(spark, sf_small).collect()
    assert any(r.feature_name.startswith(("marital_status", "relationship")) or r.feature_name == "capital_gain"
               for r in imp[:5])
    assert sum(r.feature_importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    report = {r.model: r for r in im.holdout_model_report(spark, sf_small).collect()}
    n_test = im.study(spark, sf_small).test.count()
    assert set(report) == {"logistic", "gbt", "logistic_tuned", "gbt_tuned", "forest"}
    for r in report.values():
        assert r.tp + r.fp + r.fn + r.tn == n_test
        assert r.accuracy == pytest.approx((r.tp + r.tn) / n_test)
        assert r.roc_auc >= (0.70 if r.model == "forest" else 0.80)
    study = {r.model: r for r in im.income_model_study(spark, sf_small).collect()}
    assert set(study) == set(report)
    for name, r in study.items():
        assert r.roc_auc == report[name].roc_auc and r.top_feature in slots


def test_holdout_policies_list_three_thresholds_per_model(spark, sf_small):
    n_test = im.study(spark, sf_small).test.count()
    policies = defaultdict(dict)
    for r in im.holdout_threshold_policies(spark, sf_small).collect():
        policies[r.model][r.policy] = r
        assert r.tp + r.fp + r.fn + r.tn == n_test
    assert len(policies) == 5
    for rows in policies.values():
        assert set(rows) == {"half", "prior", "best_f1"}
        assert rows["best_f1"].f1 == max(r.f1 or 0 for r in rows.values())


def test_sparse_entries_equal_vector_entries(spark, sf_small):
    kept = im._all_kept_rows(spark, sf_small)
    enc = fe.fit_encoder(kept, im.CATEGORICAL_COLUMNS, im.NUMERIC_COLUMNS)
    # an unseen value must set no slot on either path
    probe = kept.withColumn("sex", F.when(F.col("record_id") % 7 == 0, F.lit("unseen")).otherwise(F.col("sex")))
    vocabulary = codes.category_vocabulary(kept, im.CATEGORICAL_COLUMNS)
    direct = codes.encoded_entries(probe, vocabulary, im.CATEGORICAL_COLUMNS, im.NUMERIC_COLUMNS).select(
        "record_id", "slots", "values")
    slots, values = fe.sparse_entries()
    via_vector = enc.transform(probe).select("record_id", slots.alias("slots"), values.alias("values"))
    assert direct.exceptAll(via_vector).count() == 0
    assert via_vector.exceptAll(direct).count() == 0


def test_gbt_round_curve_ends_at_the_fitted_model(spark, sf_mid, mid_study):
    curve = im.gbt_round_curve(spark, sf_mid).collect()
    assert [r.round for r in curve] == list(range(1, 11))
    final = _exact_auc(im.gbt_fit_predict(spark, sf_mid))
    assert curve[-1].test_roc_auc == pytest.approx(final, abs=1e-12)


def test_fitted_models_are_kept_and_reused(spark, sf_small):
    first = im.IncomeStudy(spark, sf_small)
    fitted = first.logistic
    search = first.logistic_search
    again = im.IncomeStudy(spark, sf_small)
    assert again.model_dir == first.model_dir
    assert again.logistic.coefficients == fitted.coefficients
    reloaded = again.logistic_search
    assert reloaded.points == search.points
    assert reloaded.mean_roc_auc == search.mean_roc_auc
    assert reloaded.best_index == search.best_index
    assert reloaded.best_model.coefficients == search.best_model.coefficients


def test_single_value_column_gets_no_slots(spark):
    # made-up rows: column k holds one value only
    df = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 0.0), ("a", "x", 2.0)],
                               "c string, k string, v double")
    enc = fe.fit_encoder(df, ["c", "k"], ["v"])
    assert enc.slot_names == ["cclassVec_a", "v"]
    coded = codes.encoded_entries(df, codes.category_vocabulary(df, ["c", "k"]), ["c", "k"], ["v"])
    got = [(r.slots, r.values) for r in coded.orderBy("v").collect()]
    assert got == [([], []), ([0, 1], [1.0, 1.0]), ([0, 1], [1.0, 2.0])]
    assert fe.slot_names_from_metadata(enc.transform(df)) == [(0, "cclassVec_a"), (1, "v")]


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_study_follows_changed_persons(spark, sf_small, tmp_path, prefix):
    folder = prefix + str(tmp_path)
    persons = im.persons(spark, sf_small)
    persons.limit(300).write.parquet(f"{folder}/persons.parquet")
    first = im.study(spark, folder)
    assert im.study(spark, folder) is first
    persons.limit(500).write.mode("append").parquet(f"{folder}/persons.parquet")
    second = im.study(spark, folder)
    assert second is not first and second.model_dir != first.model_dir
    assert second.train.count() + second.test.count() > 300


def test_forest_does_not_depend_on_the_number_of_files(spark, sf_small, tmp_path):
    persons = im.persons(spark, sf_small).limit(1500).cache()
    found = []
    for files in (1, 7):
        folder = str(tmp_path / str(files))
        persons.repartition(files).write.parquet(f"{folder}/persons.parquet")
        found.append(im.study(spark, folder).forest.featureImportances)
    assert found[0] == found[1]
