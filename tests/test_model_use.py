"""Cleaning, calibration, group errors, the backtest and the model saved whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.plans import score_audits as sa
from tallyml.plans.census_loading import census_lines
from tallyml.sources import tables
from tallyml.sources.census_csv import parse_lines

from sql_compare import assert_same_rows


def test_group_errors_match_sql(spark, sf_small):
    assert_same_rows(sa.model_errors_by_group(spark, sf_small), sf_small, sa.MODEL_ERRORS_BY_GROUP_SQL)


def test_calibration_is_the_isotonic_fit(spark):
    rng = random.Random(4)
    rows = [("m", rng.randrange(12) / 10, float(rng.random() < 0.4)) for _ in range(200)]
    rows += [("four", s, y) for s, y in ((0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0))]
    table = spark.createDataFrame(rows + [("m", None, 1.0)], "model_name string, score double, label double")
    for model in ("m", "four"):
        labels = {}
        for name, score, label in rows:
            if name == model:
                labels.setdefault(score, []).append(label)
        scores = sorted(labels)

        def mean(a, b):
            block = [y for s in scores[a:b + 1] for y in labels[s]]
            return sum(block) / len(block)

        got = sa.calibrated_scores(table).where(F.col("model_name") == model).orderBy("score").collect()
        assert [r.score for r in got] == scores
        for i, r in enumerate(got):
            # the fit at a score is a maximum over lower ends of the minimum over upper ends
            best = max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1))
            assert r.calibrated == pytest.approx(best)
            assert r.n == len(labels[r.score]) and r.observed_rate == pytest.approx(mean(i, i))


def test_coarse_f_measure_keeps_the_best_point_when_positives_are_rare(spark):
    rows = spark.range(100_000).select(
        (F.col("id") < 50).cast("double").alias("label"), (-F.col("id")).cast("double").alias("score"))
    curve = M.coarse_f_measure_curve(M.score_curve(rows), max_points=100).collect()
    assert len(curve) <= 100 and max(r.f_measure for r in curve) == 1.0
    assert 0.0 in {r.threshold for r in curve}


def test_large_tables_are_placed_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "PLACED_ROWS", 1000)
    assert tables.placed(spark.range(20_001), "id").rdd.getNumPartitions() == 21
    assert tables.placed(spark.range(10), "id").rdd.getNumPartitions() == 8
