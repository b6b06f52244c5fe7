"""The income modelling jobs: encode, split, train, tune, evaluate and explain.

Model rows are ``persons`` rows (repeats included) with no null among the eight categorical
columns, the six numeric columns and ``income``.  The label is 1.0 when the income, with all
spaces removed and one trailing '.' dropped, is '>50K'.  Rows are split about 70/30 by a
seeded hash of ``record_id`` (seed 100); training rows are further hashed into two folds.
Category codes are learned from the training rows only; a test value unseen in training
sets no slot.

Fitting is shared: one :class:`IncomeStudy` per session and data folder holds the encoder,
the encoded training set (persisted once) and every fitted model, and each job asks it for
what it needs.  Fitted models are also written below the session's shared folder so that
they are kept for later scoring.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import wraps

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators import category_codes, explain, features as fe, metrics as M, models, tuning
from tallyml.operators.features import FeatureEncoder
from tallyml.plans.score_evaluation import policy_comparison, report
from tallyml.sources.tables import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    TARGET_COLUMN,
    placed,
    read_table,
    replace_external_table,
    shared_dir,
)

LOG = logging.getLogger(__name__)
SEED = 100
TRAIN_FRACTION = 0.7
NUM_FOLDS = 2
MODEL_INPUTS = list(CATEGORICAL_COLUMNS) + list(NUMERIC_COLUMNS) + [TARGET_COLUMN]
SCORE_COLUMNS = ["record_id", "label"]
SLOT_TABLE = "income_feature_slots"


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def model_rows(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Complete rows of the model inputs with ``label``, ``split`` and ``fold`` columns."""
    rows = fe.with_label(fe.complete_rows(df.select("record_id", *MODEL_INPUTS), MODEL_INPUTS))
    return rows.withColumn("split", fe.split_side("record_id", seed, TRAIN_FRACTION)).withColumn(
        "fold", fe.fold_of("record_id", seed, NUM_FOLDS))


def _once(method):
    """Compute a study attribute on first use, under its own lock, and keep it.

    Each attribute has its own lock, so independent fits can run at the same time while a
    second caller of the same attribute waits for the first.
    """
    name = f"_{method.__name__}_value"

    @wraps(method)
    def getter(self):
        with self._lock:
            lock = self._locks.setdefault(name, threading.RLock())
        with lock:
            if not hasattr(self, name):
                setattr(self, name, method(self))
            return getattr(self, name)

    return property(getter)


class IncomeStudy:
    """Lazily fitted pieces of the modelling job for one persons table.

    Every piece is computed once, under a lock, so jobs that run concurrently in one
    session share the fits instead of repeating them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SEED,
                 cv_parallelism: int = 4):
        self.spark = spark
        self.data_dir = data_dir
        self.seed = seed
        self.fingerprint = _fingerprint(spark, data_dir, seed)
        self.cv_parallelism = cv_parallelism
        self._lock = threading.RLock()
        self._locks: dict[str, threading.RLock] = {}

    # ----------------------------------------------------------------- rows and encoding

    @_once
    def rows(self) -> DataFrame:
        """Complete, labelled rows with their side and fold."""
        inputs = persons(self.spark, self.data_dir).select("record_id", *MODEL_INPUTS)
        return model_rows(placed(inputs, "record_id"), self.seed)

    @_once
    def encoder(self) -> FeatureEncoder:
        # codes do not depend on where rows lie, so they are counted without placing them
        train_rows = model_rows(persons(self.spark, self.data_dir), self.seed).where(F.col("split") == "train")
        return fe.fit_encoder(train_rows, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)

    @_once
    def encoded(self) -> DataFrame:
        """Both sides with their feature vectors, encoded in one pass and held."""
        encoded = self.encoder.transform(self.rows).select("record_id", "label", "split", "fold", "features") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
        return encoded

    @property
    def train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "test").drop("split")

    @_once
    def prior(self) -> float:
        """Mean training label: the decision threshold of the logistic models and the forest."""
        return float(self.train.agg(F.avg("label")).first()[0])

    # ----------------------------------------------------------------- models

    @property
    def model_dir(self) -> str:
        return shared_dir(self.spark, "models", self.fingerprint)

    def release(self) -> None:
        """Free the encoded rows of a study that newer data has replaced."""
        held = self.__dict__.get("_encoded_value")
        if held is not None:
            held.unpersist()

    def _kept(self, name: str, kind, fit):
        """The model kept under ``name`` for this data, or a new fit that is then kept.

        Models are written below the shared folder under a fingerprint of the input files,
        so a later job (also in another process) scores with the same fitted model instead
        of fitting again.
        """
        try:
            return kind.load(self._kept_path(name))
        except Exception:
            model = fit()
            _keep_quietly(lambda: self._keep(name, model))
            return model

    def _kept_path(self, name: str) -> str:
        """Where the last completely written model of this name lies."""
        return self.spark.read.parquet(f"{self.model_dir}/{name}_ready").first().path

    def _keep(self, name: str, model) -> None:
        """Write the model to a new folder and name that folder only afterwards.

        A stop while writing leaves a folder that nothing names, and the next fit is kept.
        """
        path = f"{self.model_dir}/{name}-{uuid.uuid4().hex}"
        model.write().save(path)
        self.spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append") \
            .parquet(f"{self.model_dir}/{name}_ready")

    def _kept_search(self, name: str, kind, search) -> tuning.SearchResult:
        """A kept search: its table of grid points and means beside the refitted best model."""
        table_path = f"{self.model_dir}/{name}_search"
        try:
            row = self.spark.read.parquet(table_path).first()
            best_model = kind.load(self._kept_path(name))
            return tuning.SearchResult(json.loads(row.points), list(row.means), row.best,
                                       best_model)
        except Exception:
            result = search()
            _keep_quietly(lambda: self._keep(name, result.best_model))
            table = self.spark.createDataFrame(
                [(json.dumps(result.points), result.mean_roc_auc, result.best_index)],
                "points string, means array<double>, best int",
            )
            _keep_quietly(lambda: table.write.mode("append").parquet(table_path))
            return result

    @_once
    def logistic(self):
        return self._kept("logistic", LogisticRegressionModel,
                          lambda: models.train(self.train, "logistic", threshold=self.prior))

    @_once
    def saved_pipeline(self) -> PipelineModel:
        """Category codes, weights and threshold of the logistic model, saved together."""
        return self._kept("logistic_pipeline", PipelineModel,
                          lambda: self.encoder.pipeline(self.logistic))

    @_once
    def gbt(self):
        return self._kept("gbt", GBTClassificationModel, lambda: models.train(self.train, "gbt"))

    @_once
    def forest(self):
        return self._kept("forest", RandomForestClassificationModel,
                          lambda: models.train(self.train, "forest"))

    @_once
    def logistic_search(self) -> tuning.SearchResult:
        return self._kept_search("logistic_tuned", LogisticRegressionModel, lambda: (
            tuning.cross_validate(self.train, "logistic", tuning.LOGISTIC_GRID,
                                  parallelism=self.cv_parallelism, threshold=self.prior)))

    @_once
    def gbt_search(self) -> tuning.SearchResult:
        return self._kept_search("gbt_tuned", GBTClassificationModel, lambda: (
            tuning.cross_validate_boosted(self.train, tuning.GBT_GRID,
                                          parallelism=self.cv_parallelism)))

    # ----------------------------------------------------------------- scoring

    def scored(self, model, data: DataFrame, threshold: float) -> DataFrame:
        out = models.score(model, data, keep=SCORE_COLUMNS)
        return out.withColumn(
            "prediction", M.predict_above(F.col("probability"), F.lit(float(threshold))))

    def fit_all(self) -> None:
        """Fit the five compared models concurrently (independent Spark jobs)."""
        pieces = [lambda: self.gbt_search, lambda: self.logistic_search, lambda: self.gbt,
                  lambda: self.forest, lambda: self.logistic]
        _ = self.prior  # encodes and holds both sides once, before the fits start
        with ThreadPoolExecutor(max_workers=len(pieces)) as pool:
            for future in [pool.submit(piece) for piece in pieces]:
                future.result()

    def holdout(self) -> dict[str, tuple[object, float]]:
        """The five compared models with their decision thresholds."""
        self.fit_all()
        return {
            "logistic": (self.logistic, self.prior),
            "gbt": (self.gbt, 0.5),
            "logistic_tuned": (self.logistic_search.best_model, self.prior),
            "gbt_tuned": (self.gbt_search.best_model, 0.5),
            "forest": (self.forest, self.prior),
        }


def _keep_quietly(write) -> None:
    """Write a kept model, leaving any existing (for example half-written) copy untouched.

    Keeping is an optimisation: when the target already exists but could not be loaded, the
    fit is used for this run and nothing is deleted.
    """
    try:
        write()
    except Exception as err:
        LOG.warning("fitted model not kept: %s", err)


# Bump when the encoding or the model settings change, so older kept models are not reused.
MODEL_FORMAT = "income-models-4"


def _fingerprint(spark: SparkSession, data_dir: str, seed: int = SEED) -> str:
    """A folder name that changes whenever the persons input or the model settings change.

    Spark itself reports the path, size and modification time of each file read, so this
    works on any file system.  No column is read.
    """
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, data_dir, "persons").select(*file).distinct()
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    parts = [MODEL_FORMAT, str(seed), spark.conf.get("spark.sql.shuffle.partitions"), *map(str, found)]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


_STUDIES: dict[tuple[str, int, str], IncomeStudy] = {}
_STUDIES_LOCK = threading.Lock()


def study(spark: SparkSession, data_dir: str) -> IncomeStudy:
    """The shared :class:`IncomeStudy` for this session and folder, anew once its files change."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir)
    with _STUDIES_LOCK:
        held = _STUDIES.get(key)
        if held is None or held.fingerprint != _fingerprint(spark, data_dir):
            if held is not None:
                held.release()
            _STUDIES[key] = IncomeStudy(spark, data_dir)
        return _STUDIES[key]


# --------------------------------------------------------------------------- feature jobs


def _all_kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = persons(spark, data_dir).select("record_id", *MODEL_INPUTS)
    return fe.with_label(fe.complete_rows(inputs, MODEL_INPUTS))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical column's stored values with row counts and frequency-ordered codes."""
    kept = _all_kept_rows(spark, data_dir)
    return category_codes.category_vocabulary(kept, CATEGORICAL_COLUMNS)


def income_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete record as a label and the sparse entries of its feature vector.

    Codes are learned from all complete rows; the named table ``income_feature_slots`` then
    holds the name of every slot.
    """
    kept = _all_kept_rows(spark, data_dir)
    vocabulary = category_codes.category_vocabulary(kept, CATEGORICAL_COLUMNS)
    names = category_codes.feature_slots(vocabulary, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    replace_external_table(names, SLOT_TABLE, shared_dir(spark, "tables", SLOT_TABLE))
    return category_codes.encoded_entries(kept, vocabulary, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS) \
        .select("record_id", "label", "slots", "values")


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, name) for every slot of the feature vector, codes learned from all complete rows."""
    kept = _all_kept_rows(spark, data_dir)
    vocabulary = category_codes.category_vocabulary(kept, CATEGORICAL_COLUMNS)
    return category_codes.feature_slots(vocabulary, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)


# --------------------------------------------------------------------------- split jobs


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' for every persons row, from a seeded hash of its record_id."""
    return persons(spark, data_dir).select(
        "record_id", fe.split_side("record_id", SEED, TRAIN_FRACTION).alias("split"))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the split (both sides always listed)."""
    side = fe.split_side("record_id", SEED, TRAIN_FRACTION)
    counts = persons(spark, data_dir).agg(
        F.sum(F.when(side == "train", 1).otherwise(0)).cast("long").alias("train"),
        F.sum(F.when(side == "test", 1).otherwise(0)).cast("long").alias("test"),
    )
    rows = F.array(
        F.struct(F.lit("train").alias("split"), F.coalesce(F.col("train"), F.lit(0)).alias("n")),
        F.struct(F.lit("test").alias("split"), F.coalesce(F.col("test"), F.lit(0)).alias("n")),
    )
    return counts.select(F.inline(rows))


def _training_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons(spark, data_dir).where(
        fe.split_side("record_id", SEED, TRAIN_FRACTION) == "train")


def training_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows and their mean label."""
    labelled = fe.with_label(_training_side(spark, data_dir))
    return labelled.agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("positive_rate"))


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0 or 1 for every training row, from a separately salted hash of its record_id."""
    return _training_side(spark, data_dir).select(
        "record_id", fe.fold_of("record_id", SEED, NUM_FOLDS).alias("fold"))


# --------------------------------------------------------------------------- model jobs


def logistic_prior_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and classify test rows above the training positive rate."""
    s = study(spark, data_dir)
    scored = s.scored(s.logistic, s.test, s.prior)
    metrics = report(scored.withColumn("model_name", F.lit("logistic")), ["model_name"],
                     score="probability")
    n_train = s.train.count()
    return metrics.select(
        F.lit(n_train).cast("long").alias("n_train"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        F.lit(s.prior).alias("threshold"),
        F.lit(float(s.logistic.intercept)).alias("intercept"),
        F.col("roc_auc").alias("test_roc_auc"),
        F.col("accuracy").alias("test_accuracy"),
    )


def logistic_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cut-off with the highest training-set F1 for the logistic model."""
    s = study(spark, data_dir)
    scored = models.score(s.logistic, s.train, keep=["label"])
    curve = M.score_curve(scored, [], score="probability")
    return M.best_f1(curve, [])


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the logistic model's margin, probability and prior-threshold decision."""
    s = study(spark, data_dir)
    return s.scored(s.logistic, s.test, s.prior).select(
        "record_id", "label", "raw_score", "probability", "prediction")


def explain_income_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each answer raised or lowered the logistic model's raw score of each test row."""
    s = study(spark, data_dir)
    scored = models.score(s.logistic, s.test, keep=("record_id", "features"))
    return explain.contributions(s.logistic, scored.select("record_id", "features", "raw_score"), s.train,
                                 s.encoder.slot_blocks) \
        .select("record_id", "column_name", "contribution", "base_score", "raw_score")


def gbt_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 5) scored on every test row, 0.5 threshold."""
    s = study(spark, data_dir)
    return s.scored(s.gbt, s.test, 0.5).select("record_id", "label", "probability", "prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees of depth 2) importance of every named slot."""
    s = study(spark, data_dir)
    return explain.importances(spark, s.forest, s.encoder.slot_names)


def _search_table(spark: SparkSession, result: tuning.SearchResult, columns: dict[str, str],
                  ) -> DataFrame:
    rows = []
    for i, (point, mean) in enumerate(zip(result.points, result.mean_roc_auc)):
        rows.append((i, *[point[k] for k in columns], mean, i == result.best_index))
    schema = ", ".join(["point_id int", *[f"{name} {kind}" for name, kind in
                                          ((columns[k], _KIND[columns[k]]) for k in columns)],
                        "mean_roc_auc double", "is_best boolean"])
    return spark.createDataFrame(rows, schema)


_KIND = {"reg_param": "double", "elastic_net_param": "double", "max_iter": "int",
         "max_depth": "int"}


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold grid search for logistic regression: one row per grid point."""
    s = study(spark, data_dir)
    return _search_table(spark, s.logistic_search, {
        "regParam": "reg_param", "elasticNetParam": "elastic_net_param", "maxIter": "max_iter"})


def tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold grid search for gradient-boosted trees over depth and rounds."""
    s = study(spark, data_dir)
    return _search_table(spark, s.gbt_search, {"maxDepth": "max_depth", "maxIter": "max_iter"})


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned logistic model's intercept and named coefficients, largest first."""
    s = study(spark, data_dir)
    return explain.coefficients(spark, s.logistic_search.best_model, s.encoder.slot_names)


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned gradient-boosted model's importance of every named slot."""
    s = study(spark, data_dir)
    return explain.importances(spark, s.gbt_search.best_model, s.encoder.slot_names)


def _holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    parts = [
        s.scored(model, s.test, threshold).withColumn("model", F.lit(name))
        for name, (model, threshold) in s.holdout().items()
    ]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored


def holdout_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five models evaluated on the same test rows, one metrics row per model."""
    return report(_holdout_scores(spark, data_dir), ["model"], score="probability")


def holdout_threshold_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five holdout models under three decision thresholds: 0.5, training prior, best F1.

    The prior is each model's test-set label rate here (as for any scored table) and the
    best-F1 threshold is chosen on the test scores, so this compares the policies' reach
    rather than giving an unbiased estimate for the tuned one.
    """
    return policy_comparison(_holdout_scores(spark, data_dir), ["model"], score="probability")


def gbt_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC and PR area of the gradient-boosted model after each boosting round.

    The margin after k rounds is the weighted sum of the model's first k trees, so one
    fitted model gives the whole curve; it shows how many rounds the data supports.
    """
    s = study(spark, data_dir)
    model = s.gbt
    rounds = list(range(1, len(model.trees) + 1))
    margins = tuning.prefix_margins(model, s.test.select("label", "features"), rounds)
    per_round = margins.select("label", F.inline(F.array(*[
        F.struct(F.lit(k).alias("round"), F.col(f"__margin_{k}").alias("score")) for k in rounds
    ])))
    curve = M.score_curve(per_round, ["round"])
    return M.areas(curve, ["round"]).select(
        "round", F.col("roc_auc").alias("test_roc_auc"), F.col("pr_auc").alias("test_pr_auc")
    ).orderBy("round")


def single_category_logistic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on occupation alone reproduces each occupation's label rate."""
    df = fe.with_label(persons(spark, data_dir).where(F.col("occupation").isNotNull()))
    encoder = fe.fit_encoder(df, ["occupation"], [])
    encoded = encoder.transform(df).select("occupation", "label", "features")
    model = models.train(encoded, "logistic", maxIter=1000, tol=1e-12)
    groups = df.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("observed_rate"))
    fitted = models.score(model, encoder.transform(groups), keep=["occupation", "n", "observed_rate"])
    return fitted.select("occupation", "n", "observed_rate",
                         F.col("probability").alias("fitted_probability"))


def income_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: holdout metrics of all five models with their settings and top slot.

    The top slot is the largest importance for tree models and the largest coefficient
    times the slot's training standard deviation for logistic models.
    """
    s = study(spark, data_dir)
    rep = holdout_model_report(spark, data_dir)
    lr_best = s.logistic_search.points[s.logistic_search.best_index]
    gbt_best = s.gbt_search.points[s.gbt_search.best_index]
    names = s.encoder.slot_names

    def top(values) -> str:
        arr = list(values)
        return names[max(range(len(arr)), key=lambda i: abs(arr[i]))]

    detail = [
        ("logistic", "maxIter=10", s.prior, top(explain.standardized_effects(s.logistic, s.train))),
        ("gbt", "maxIter=10, maxDepth=5", 0.5, top(s.gbt.featureImportances.toArray())),
        ("logistic_tuned", ", ".join(f"{k}={v}" for k, v in lr_best.items()), s.prior,
         top(explain.standardized_effects(s.logistic_search.best_model, s.train))),
        ("gbt_tuned", ", ".join(f"{k}={v}" for k, v in gbt_best.items()), 0.5,
         top(s.gbt_search.best_model.featureImportances.toArray())),
        ("forest", "numTrees=100, maxDepth=2", s.prior, top(s.forest.featureImportances.toArray())),
    ]
    info = spark.createDataFrame(
        detail, "model string, settings string, threshold double, top_feature string")
    return rep.join(F.broadcast(info), "model").select(
        "model", "settings", "threshold", "top_feature", "roc_auc", "pr_auc", "accuracy",
        "precision_1", "recall_1", "f1_1")


# ---------------------------------------------------------------------------------------
# The same results in SQL, for DuckDB over a view named ``persons``.  u is the split hash:
# the first 32 bits of md5('<salt><seed>:<record_id>') over 2^32.

_KEPT_SQL = "SELECT * FROM persons WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS)


def _u_sql(salt: str) -> str:
    return (f"(('0x' || substr(md5('{salt}{SEED}:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT"
            " / 4294967296.0)")


CATEGORY_VOCABULARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT column_name, value, n, code FROM (
  SELECT '{c}' AS column_name, {c} AS value, count(*) AS n,
         (row_number() OVER (ORDER BY count(*) DESC, {c} ASC) - 1)::INTEGER AS code
  FROM ({_KEPT_SQL}) GROUP BY {c})"""
    for c in CATEGORICAL_COLUMNS
)

FEATURE_SLOT_NAMES_SQL = f"""
WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),
blocks AS (
  SELECT column_name, max(code) AS width,
         CASE column_name {' '.join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_COLUMNS))} END AS pos
  FROM vocab GROUP BY column_name),
offs AS (
  SELECT column_name, width, pos,
         coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM blocks),
total AS (SELECT sum(width) AS w FROM blocks)
SELECT (offs.off + vocab.code)::INTEGER AS slot, vocab.column_name || 'classVec_' || vocab.value AS name
FROM vocab JOIN offs USING (column_name) WHERE vocab.code < offs.width
UNION ALL
SELECT (total.w + n.i)::INTEGER, n.name FROM total, (VALUES {', '.join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_COLUMNS))}) AS n(i, name)
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT record_id, CASE WHEN {_u_sql('')} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS split
FROM persons
"""

SPLIT_SIZES_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL})
SELECT 'train' AS split, count(*) FILTER (WHERE split = 'train') AS n FROM s
UNION ALL SELECT 'test', count(*) FILTER (WHERE split = 'test') FROM s
"""

TRAINING_POSITIVE_RATE_SQL = f"""
SELECT count(*) AS n_train,
       avg(CASE WHEN regexp_replace(replace(income, ' ', ''), '\\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END)::DOUBLE
         AS positive_rate
FROM persons WHERE income IS NOT NULL AND {_u_sql('')} < {TRAIN_FRACTION}
"""

CV_FOLD_ASSIGNMENT_SQL = f"""
SELECT record_id, least(floor({_u_sql('fold:')} * {NUM_FOLDS}), {NUM_FOLDS - 1})::INTEGER AS fold
FROM persons WHERE {_u_sql('')} < {TRAIN_FRACTION}
"""
