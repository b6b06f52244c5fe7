"""Cross-validated grid search with folds taken from a key hash.

Spark's ``CrossValidator`` assigns folds with ``rand(seed)``, which depends on partitioning;
here the fold column comes from :func:`tallyml.operators.features.fold_of`, so repeated
deliveries of a record always share a fold and the search is reproducible.  Grid points are
scored by the exact ROC area (``numBins=0``) on the held-out fold, averaged over folds; the
best mean wins (ties to the first point) and is refitted on all training rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.operators import boosting
from tallyml.operators.models import estimator

# The search grids of the modelling job: parameter -> values, in grid order (last varies fastest).
LOGISTIC_GRID = {"regParam": [0.01, 0.5, 2.0], "elasticNetParam": [0.0, 0.5, 1.0],
                 "maxIter": [2, 5]}
GBT_GRID = {"maxDepth": [2, 5], "maxIter": [50, 100]}


@dataclass
class SearchResult:
    points: list[dict]
    mean_roc_auc: list[float]
    best_index: int
    best_model: object


def grid_points(grid: Mapping[str, Sequence]) -> list[dict]:
    """The Cartesian product of the grid, the last parameter varying fastest."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def cross_validate(
    train: DataFrame,
    family: str,
    grid: Mapping[str, Sequence],
    fold_col: str = "fold",
    num_folds: int = 2,
    parallelism: int = 4,
    label: str = "label",
    features: str = "features",
    **fixed,
) -> SearchResult:
    """Search ``grid`` for ``family`` on ``train`` (which carries ``fold_col``)."""
    est = estimator(family, label, features, **fixed)
    points = grid_points(grid)
    maps = [{est.getParam(k): v for k, v in p.items()} for p in points]
    evaluator = BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol=est.getRawPredictionCol(),
        metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=evaluator,
                        numFolds=num_folds, foldCol=fold_col, parallelism=parallelism)
    model = cv.fit(train)
    means = [float(m) for m in model.avgMetrics]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    return SearchResult(points, means, best, model.bestModel)


def prefix_margins(model, df: DataFrame, rounds: Sequence[int]) -> DataFrame:
    """Add ``__margin_<k>``: the boosted margin of the first k trees, for each k in ``rounds``."""
    trees, weights = model.trees, model.treeWeights
    out = df
    for i, tree in enumerate(trees[: max(rounds)]):
        tree = tree.copy()
        tree.setFeaturesCol(model.getFeaturesCol())
        tree.setPredictionCol(f"__tree_{i}")
        out = tree.transform(out)
    for k in rounds:
        margin = F.lit(0.0)
        for i in range(k):
            margin = margin + F.lit(float(weights[i])) * F.col(f"__tree_{i}")
        out = out.withColumn(f"__margin_{k}", margin)
    return out.drop(*[f"__tree_{i}" for i in range(max(rounds))])


def cross_validate_boosted(
    train: DataFrame,
    grid: Mapping[str, Sequence],
    fold_col: str = "fold",
    num_folds: int = 2,
    parallelism: int = 4,
    label: str = "label",
    features: str = "features",
    **fixed,
) -> SearchResult:
    """The same search as :func:`cross_validate` for gradient-boosted trees, with shared rounds.

    Without subsampling and with all features tried at every split, boosting is
    deterministic: a model of k rounds is exactly the first k trees of a longer model on
    the same rows.  So per depth and fold only the longest model is fitted, and every
    shorter round count in the grid is scored from its first trees.  The models of all depths
    and folds grow side by side, and with them those of all training rows: the best point's
    refit is the first trees of one of these.
    """
    settings = {**fixed}
    if settings.get("subsamplingRate", 1.0) != 1.0 or settings.get(
            "featureSubsetStrategy", "all") != "all":
        raise ValueError("shared rounds need subsamplingRate=1 and featureSubsetStrategy='all'")
    points = grid_points(grid)
    rounds = sorted({p["maxIter"] for p in points})
    shapes = [{k: v for k, v in p.items() if k != "maxIter"} for p in points]
    distinct_shapes = [dict(t) for t in dict.fromkeys(tuple(sorted(s.items())) for s in shapes)]

    estimators = [estimator("gbt", label, features, **{**settings, **shape, "maxIter": max(rounds)})
                  for shape in distinct_shapes]
    if not all(map(boosting.fits_compact, estimators)):
        raise ValueError(f"models grown side by side need {boosting.FIXED_SETTINGS} and no weights")
    folds = [*range(num_folds), None]
    width, grown = boosting.grow(train, [(est, fold) for est in estimators for fold in folds], fold_col)
    trees = {(i, fold): grown[i * len(folds) + k] for i in range(len(estimators)) for k, fold in enumerate(folds)}

    def run(task):
        i, fold = task
        model = boosting.as_model(train, estimators[i], trees[task], width)
        margins = prefix_margins(model, train.where(F.col(fold_col) == fold), rounds)
        # the trees run once per row; every round count then reads its own margin
        held = margins.select(label, *[f"__margin_{k}" for k in rounds]).persist()
        scores = {}
        for k in rounds:
            evaluator = BinaryClassificationEvaluator(
                labelCol=label, rawPredictionCol=f"__margin_{k}", metricName="areaUnderROC",
                numBins=0)
            scores[k] = evaluator.evaluate(held)
        held.unpersist()
        return task, scores

    tasks = [(i, fold) for i in range(len(estimators)) for fold in range(num_folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    means = []
    for p in points:
        i = distinct_shapes.index({k: v for k, v in p.items() if k != "maxIter"})
        per_fold = [scores[p["maxIter"]] for (shape, _), scores in results if shape == i]
        means.append(float(sum(per_fold) / len(per_fold)))
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    i = distinct_shapes.index({k: v for k, v in points[best].items() if k != "maxIter"})
    refitted = estimator("gbt", label, features, **{**settings, **points[best]})
    best_model = boosting.as_model(train, refitted, trees[i, None][:points[best]["maxIter"]], width)
    return SearchResult(points, means, best, best_model)
