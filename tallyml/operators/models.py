"""Training and scoring of binary classifiers with Spark ML.

``train`` fits one of three families on a DataFrame holding ``label`` and ``features``;
``score`` appends the class-1 probability (and the raw margin where the model has one) as
plain double columns, so evaluation and thresholding stay in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.operators.boosting import BoostedTrees

FAMILIES = ("logistic", "gbt", "forest")

# Settings each family uses unless the caller overrides them.
DEFAULTS = {
    "logistic": dict(maxIter=10, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                     standardization=True, family="binomial"),
    "gbt": dict(maxIter=10, maxDepth=5, stepSize=0.1, maxBins=32, subsamplingRate=1.0,
                lossType="logistic", featureSubsetStrategy="all", seed=42),
    "forest": dict(numTrees=100, maxDepth=2, impurity="gini", maxBins=32, bootstrap=True,
                   featureSubsetStrategy="auto", seed=42),
}


def estimator(family: str, label: str = "label", features: str = "features", **params):
    """An unfitted Spark ML estimator of ``family`` with the defaults above."""
    if family not in FAMILIES:
        raise ValueError(f"unknown family {family!r}; expected one of {FAMILIES}")
    settings = {**DEFAULTS[family], **params}
    cls = {"logistic": LogisticRegression, "gbt": BoostedTrees,
           "forest": RandomForestClassifier}[family]
    return cls(labelCol=label, featuresCol=features, **settings)


def train(df: DataFrame, family: str, label: str = "label", features: str = "features", **params):
    """Fit ``family`` on ``df`` and return the Spark ML model."""
    return estimator(family, label, features, **params).fit(df)


def probability_of_one(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def score(model, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append ``probability`` (of class 1) and ``raw_score`` (the margin for class 1).

    ``keep`` lists the input columns to carry along (all when None).  The model's own
    ``prediction`` is dropped: decisions are taken with an explicit threshold.
    """
    scored = model.transform(df)
    cols = keep if keep is not None else [c for c in df.columns]
    return scored.select(
        *cols,
        vector_to_array(F.col(model.getRawPredictionCol()))[1].alias("raw_score"),
        probability_of_one(model.getProbabilityCol()).alias("probability"),
    )
