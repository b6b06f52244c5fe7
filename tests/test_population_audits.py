"""Error search, ROC differences, gap filling, population weights and score explanations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sql_compare import duck_rows

from tallyml.operators import models
from tallyml.operators.error_groups import error_combinations
from tallyml.operators.filling import fill_from_neighbours
from tallyml.operators.raking import raked_weights
from tallyml.plans import income_models, population_weights, score_audits


def rounded(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(map(rounded, value)) if isinstance(value, (list, tuple)) else value


def assert_equals_sql(df, data_dir, sql):
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names
    assert sorted(map(rounded, df.collect()), key=repr) == sorted(map(rounded, expected), key=repr)


@pytest.mark.parametrize("job,sql", [
    (score_audits.worst_error_combinations, score_audits.WORST_ERROR_COMBINATIONS_SQL),
    (score_audits.model_auc_differences, score_audits.MODEL_AUC_DIFFERENCES_SQL),
])
def test_jobs_equal_their_sql(spark, odd_dir, job, sql):
    assert_equals_sql(job(spark, odd_dir), odd_dir, sql)


def test_a_bad_part_hides_longer_combinations(spark):
    # all errors lie with a = 1; b adds nothing to that
    rows = [("m", i % 4, i % 2, int(i % 4 == 1)) for i in range(400)]
    found = error_combinations(spark.createDataFrame(rows, "g string, a int, b int, error int"), "g", ["a", "b"])
    assert sorted(map(tuple, found.select("attributes", "values", "n", "errors").collect())) == [
        (["a"], [1], 100, 100), (["b"], [1], 200, 100)]
    none = spark.createDataFrame(rows, "g string, a int, b int, error int").withColumn("error", F.lit(0))
    assert error_combinations(none, "g", ["a", "b"]).count() == 0


def test_models_without_common_people_have_a_row(spark):
    scores = spark.createDataFrame(
        [("a", 1, 1.0, 0.5), ("b", 2, 0.0, 0.5), ("c", 1, 1.0, 0.4), ("c", 3, 0.0, 0.6), ("a", 3, 0.0, 0.1)],
        "model_name string, record_id long, label double, score double")
    found = {(r.model_a, r.model_b): r for r in score_audits.auc_differences(scores).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert tuple(found["a", "b"])[2:6] == (0, 0, None, None)
    assert tuple(found["a", "c"])[2:6] == (1, 1, 1.0, 0.0) and found["a", "c"].std_error is None


def test_chance_interval_holds_the_true_difference(spark):
    """Of 200 simulated pairs of equally good models, about 95% of intervals hold zero."""
    rng = random.Random(2)
    rows = []
    for trial in range(200):
        for person in range(60):
            label, shared = float(person % 3 == 0), rng.gauss(0, 1)
            rows += [(f"{trial:03}{m}", 1000 * trial + person, label, label + shared + rng.gauss(0, 1)) for m in "ab"]
    scores = spark.createDataFrame(rows, "model_name string, record_id long, label double, score double")
    found = score_audits.auc_differences(scores).where("n_positive > 0").collect()
    assert len(found) == 200
    assert 0.88 <= sum(r.low <= 0 <= r.high for r in found) / 200 <= 0.99


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_gaps_take_the_nearest_answer_of_the_group(spark, partitions):
    rng = random.Random(6)
    rows = [(rng.choice(["x", "x", "x", "y", None]), rng.randrange(40), i, rng.choice([None, None, None, i]),
             rng.choice([None] * 60 + [f"v{i}"])) for i in range(400)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame(rows, "area string, at int, id int, n int, s string")
        got = {r.id: r for r in fill_from_neighbours(table, "area", ["at", "id"], ["n", "s"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1:3]):
        groups[row[0]].append(row)
    for own in groups.values():
        for i, row in enumerate(own):
            expected = [next((r[c] for r in [row, *own[:i][::-1], *own[i:]] if r[c] is not None), None) for c in (3, 4)]
            assert [got[row[2]].n, got[row[2]].s] == expected
            assert got[row[2]].filled_columns == [
                name for name, old, new in zip("ns", row[3:], expected) if old is None and new is not None]


def test_weights_meet_the_population(spark, odd_dir):
    """Every total is met by the used part, and equal lines weigh the same."""
    weights = population_weights.upload_population_weights(spark, odd_dir)
    lines = population_weights.comparable(population_weights.parse_lines(
        population_weights.census_lines(spark, odd_dir))).join(weights, ["file_name", "line_no"]).cache()
    people = population_weights.comparable(
        spark.read.parquet(f"{odd_dir}/persons.parquet").dropDuplicates(["record_id"]).where("fnlwgt > 0"))
    for a in population_weights.ATTRIBUTES:
        people = people.join(lines.select(a).distinct(), a, "left_semi")
    for a in population_weights.ATTRIBUTES:
        totals = dict(lines.groupBy(a).agg(F.sum("weight")).collect())
        assert totals == pytest.approx(dict(people.groupBy(a).agg(F.sum("fnlwgt")).collect()), rel=1e-8)
    spread = lines.groupBy(*population_weights.ATTRIBUTES).agg((F.max("weight") - F.min("weight")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == 0


def test_weights_that_cannot_exist(spark):
    # men and women can only be told apart by education here, so their totals would have to agree
    sample = spark.createDataFrame([("low", "m", 1), ("high", "f", 1)], "e string, s string, n long")
    people = spark.createDataFrame([("low", "m", 5.0), ("high", "f", 5.0), ("low", "f", 3.0)], "e string, s string, n double")
    assert raked_weights(sample, people, ["e", "s"]).count() == 0
    fitting = raked_weights(sample, people.where("n = 5"), ["e", "s"]).collect()
    assert sorted(r.weight for r in fitting) == pytest.approx([5, 5])
    assert raked_weights(sample, people.where("e = 'none'"), ["e", "s"]).count() == 0


def test_answers_explain_the_raw_score(spark, sf_small):
    found = income_models.explain_income_scores(spark, sf_small)
    scores = income_models.scored_test_rows(spark, sf_small).select("record_id", F.col("raw_score").alias("expected"))
    rows = found.groupBy("record_id", "raw_score").agg(
        F.count("*").alias("n"), F.sum("contribution").alias("total"), F.first("base_score").alias("base"),
        F.count_distinct("column_name").alias("columns"))
    for r in rows.join(scores.distinct(), "record_id").collect():
        copies = r.n // 14
        assert r.columns == 14 and r.n == 14 * copies and r.raw_score == r.expected
        assert r.total / copies + r.base == pytest.approx(r.raw_score, abs=1e-6)
    people = spark.read.parquet(f"{sf_small}/persons.parquet").dropDuplicates(["record_id"])
    by_answer = found.where("column_name = 'occupation'").join(people, "record_id").groupBy("occupation")
    assert by_answer.agg((F.max("contribution") - F.min("contribution")).alias("d")).agg(F.max("d")).first()[0] < 1e-9
