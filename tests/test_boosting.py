"""Boosted trees on compact rows, compared with Spark's own fit on made-up numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyml.operators import boosting, models


def made_up_rows(spark, n):
    """Two many-valued columns (one with negative values), one with few values, and one that is mostly zero."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=n), rng.gamma(2.0, size=n), rng.integers(0, 4, n),
                         np.where(rng.random(n) < 0.8, 0.0, rng.normal(size=n))])
    y = x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + x[:, 3] + rng.normal(size=n) > 1
    rows = [(i, float(label), values) for i, (label, values) in enumerate(zip(y, x.tolist()))]
    return spark.createDataFrame(rows, "id long, label double, x array<double>").select(
        "id", "label", array_to_vector("x").alias("features"), (F.col("id") % 2).cast("int").alias("fold"))


def probabilities(model, rows):
    return [p for _, p in sorted((r.id, r.probability) for r in models.score(model, rows, keep=["id"]).collect())]


def test_equals_spark_fit(spark):
    rows = made_up_rows(spark, 3000)
    settings = dict(maxIter=5, maxDepth=3, stepSize=0.2, seed=1)
    compact, plain = boosting.BoostedTrees(**settings).fit(rows), GBTClassifier(**settings).fit(rows)
    assert probabilities(compact, rows) == pytest.approx(probabilities(plain, rows), abs=1e-6)
    assert compact.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray(), abs=1e-5)


def test_does_not_depend_on_partitions_or_on_models_beside(spark):
    rows = made_up_rows(spark, 12_000).cache()
    small, large = (boosting.BoostedTrees(maxIter=n, maxDepth=d, seed=1) for n, d in ((2, 2), (3, 4)))
    found = [probabilities(large.fit(rows.repartition(parts, "features")), rows) for parts in (2, 7)]
    width, grown = boosting.grow(rows, [(small, 0), (large, None), (large, 1)], "fold")
    found.append(probabilities(boosting.as_model(rows, large, grown[1], width), rows))
    assert found[0] == found[1] == found[2]
    alone = large.fit(rows.where("fold <> 1"))
    assert probabilities(alone, rows) == probabilities(boosting.as_model(rows, large, grown[2], width), rows)


def test_long_models_keep_their_margins(spark, monkeypatch):
    rows = made_up_rows(spark, 500)
    est = boosting.BoostedTrees(maxIter=7, maxDepth=2, seed=1)
    whole = probabilities(est.fit(rows), rows)
    monkeypatch.setattr(boosting, "LINEAGE_ROUNDS", 3)
    assert probabilities(est.fit(rows), rows) == whole
