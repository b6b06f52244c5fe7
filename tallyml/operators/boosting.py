"""Gradient-boosted trees for tables of many rows, several models side by side.

Spark's own fit holds every slot of every row as a number and runs a job per level and tree of each
model.  Here a row holds the bins of its non-zero entries only, a few bytes each, and one job per level
adds up the histograms of all models.  Settings, loss and tree weights are those of ``GBTClassifier``,
and the result is its ordinary model.

Residuals are added up as whole multiples of ``1 / SCALE``.  Such sums do not depend on the order of
rows, so equally good splits are recognised as equal (the first slot wins), and a model depends neither
on partitions nor on the models fitted beside it.
"""

from __future__ import annotations

import json
import pickle
import sys
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.operators.features import sparse_entries
from tallyml.sources.tables import fresh_dir

# Executors need not have this package: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 2.0**22
BLOCK_ROWS = 2**14
# One sum holds a block's residuals (below 2**38 in size) and, in units of ROW, the number of its rows.
ROW = 2.0**39
PARTITION_ROWS = 4_000_000
# Thresholds are chosen from the values of about this many rows (Spark's own fit takes 10,000).
THRESHOLD_ROWS = 100_000
# Margins are built anew from all trees after so many rounds, which keeps lineages short.
LINEAGE_ROUNDS = 50
MAX_DEPTH = 10  # every level doubles the histograms
FIXED_SETTINGS = {"subsamplingRate": 1.0, "featureSubsetStrategy": "all", "minInstancesPerNode": 1,
                  "minInfoGain": 0.0, "minWeightFractionPerNode": 0.0}


class BoostedTrees(GBTClassifier):
    """``GBTClassifier`` with a fit on compact rows.  Settings that this fit lacks use Spark's own."""

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        if not fits_compact(self):
            return super()._fit(dataset)
        width, (trees,) = grow(dataset, [(self, None)])
        return as_model(dataset, self, trees, width)


def fits_compact(est: GBTClassifier) -> bool:
    """Whether the settings are among those that the compact fit knows."""
    plain = all(est.getOrDefault(name) == value for name, value in FIXED_SETTINGS.items())
    return plain and est.getMaxDepth() <= MAX_DEPTH and not any(est.isDefined(p) for p in ("weightCol", "validationIndicatorCol", "thresholds"))


@dataclass
class Tree:
    """Nodes in heap order: the children of node i are 2i + 1 and 2i + 2."""

    weight: float
    total: np.ndarray  # rows and sum of residuals per node; no rows where there is no node
    slot: np.ndarray  # -1 for leaves
    threshold: np.ndarray
    gain: np.ndarray
    test: np.ndarray  # first bin, number of bins, and whether rows with a bin among them go left

    @classmethod
    def of_depth(cls, depth: int, weight: float) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(weight, np.zeros((2, n), np.int64), np.full(n, -1), np.zeros(n), np.zeros(n),
                   np.zeros((n, 3), np.int64))

    @property
    def values(self) -> np.ndarray:
        return self.total[1] / np.maximum(self.total[0], 1) / SCALE

    @property
    def tests(self) -> list[tuple[int, ...]]:
        """Every node with a split, and its test; all that tasks need to place rows."""
        return [(i, *map(int, self.test[i])) for i in np.flatnonzero(self.slot >= 0).tolist()]


@dataclass
class Bins:
    """All slots' bins in one row of numbers; bin b of a slot holds values up to its cut b."""

    cuts: list[np.ndarray]

    def __post_init__(self) -> None:
        sizes = np.array([len(c) + 1 for c in self.cuts])
        self.first = np.cumsum(sizes) - sizes
        self.count = int(sizes.sum())
        self.zero = self.first + [np.searchsorted(c, 0.0) for c in self.cuts]
        self.slot = np.repeat(np.arange(len(sizes)), sizes)
        self.cut = np.concatenate([np.append(c, np.inf) for c in self.cuts])

    def find(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The bin of each entry; entries of slots without a cut get the number after the last bin."""
        found = self.first[slots] + (values > self.cut[self.first[slots]])
        sizes = np.array([len(c) for c in self.cuts])
        for s in np.flatnonzero(sizes > 1):
            own = slots == s
            found[own] = self.first[s] + np.searchsorted(self.cuts[s], values[own])
        found[sizes[slots] == 0] = self.count
        return found


# Rows of one fold: the fold, labels as -1.0 or 1.0, a line of bins per entry (unused places hold the
# number after the last bin), the lowest and highest bin of each line, and margins per model (None where
# the model leaves the fold out).
Block = tuple[int, np.ndarray, np.ndarray, list[tuple[int, int]], list[np.ndarray | None]]


def _nodes(bins: np.ndarray, reach: list[tuple[int, int]], tests: list[tuple[int, ...]]) -> np.ndarray:
    """The node that each row reaches."""
    kind = np.uint8 if not tests or tests[-1][0] < 127 else np.uint32
    node = np.zeros(bins.shape[1], kind)
    for i, first, count, left in tests:
        met = np.zeros(len(node), bool)
        for line, (low, high) in zip(bins, reach):
            if low < first + count and high >= first:
                met |= (line - line.dtype.type(first)) < count  # unsigned: lower bins wrap around
        node += (node == i).astype(kind) * ((met != bool(left)).astype(kind) + kind(i + 1))
    return node


# --------------------------------------------------------------------------- thresholds and bins


def _thresholds(rows: DataFrame, features: str, tasks: set[tuple[int, int | None]], sizes: dict[int, int],
                ) -> dict[tuple[int, int | None], dict[int, np.ndarray]]:
    """Thresholds per slot for each number of bins and fold left out.

    They lie between all values if few, else between about equal numbers of rows.  Rows are taken by a
    hash of their features, so the same ones are taken wherever they lie.
    """
    counted = {fold: sum(n for f, n in sizes.items() if f != fold) for _, fold in tasks}
    shares = {fold: min(1.0, THRESHOLD_ROWS / max(n, 1)) for fold, n in counted.items()}
    slots, values = sparse_entries(features)
    place = F.pmod(F.xxhash64(features), F.lit(2**32)) / 2**32
    taken = rows.withColumn("place", place).where(F.col("place") < max(shares.values())).select(
        "fold", "place", F.arrays_zip(slots.alias("slot"), values.alias("value")).alias("entries")).persist()
    found = {}
    for fold, share in shares.items():
        own = taken.where((F.col("place") < share) & (F.lit(fold is None) | (F.col("fold") != F.lit(fold or 0))))
        n = own.count()
        counts = defaultdict(dict)
        entries = own.select(F.explode("entries").alias("e")).groupBy("e.slot", "e.value").count()
        for slot, value, count in entries.collect():
            counts[slot][value] = count
        for max_bins in {b for b, f in tasks if f == fold}:
            found[max_bins, fold] = {slot: _cuts(c, n, max_bins) for slot, c in counts.items()}
    taken.unpersist()
    return found


def _cuts(counts: dict[float, int], n: int, max_bins: int) -> np.ndarray:
    rest = n - sum(counts.values())
    found = sorted((counts | {0.0: rest} if rest else counts).items())
    between = [(a + b) / 2 for (a, _), (b, _) in zip(found, found[1:])]
    if len(between) < max_bins:
        return np.array(between)
    stride = target = n / max_bins
    cuts = []
    reached = list(accumulate(count for _, count in found))
    for middle, before, after in zip(between, reached, reached[1:]):
        if abs(before - target) < abs(after - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


def _packed(bins: Bins):
    """Turns (label, fold, vector) batches into pickled blocks."""
    kind = np.uint16 if bins.count < 2**16 else np.uint32

    def blocks_of(rows: pa.RecordBatch) -> Iterator[Block]:
        labels, folds, vectors = rows.columns
        entries = vectors.field("values")
        lengths = entries.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(rows)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        slot = place.copy()
        sparse = vectors.field("type").to_numpy(zero_copy_only=False)[row] == 0
        slot[sparse] = vectors.field("indices").flatten().to_numpy(zero_copy_only=False)
        table = np.full((lengths.max(initial=0), len(rows)), bins.count, kind)
        table[place, row] = bins.find(slot, entries.flatten().to_numpy(zero_copy_only=False))
        sign = labels.to_numpy(zero_copy_only=False) * 2 - 1
        fold = folds.to_numpy(zero_copy_only=False)
        for f in np.unique(fold):
            own = np.ascontiguousarray(table[:, fold == f])
            reach = [(int(line.min()), int(np.where(line < bins.count, line, 0).max())) for line in own]
            yield int(f), sign[fold == f], own, reach, []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= BLOCK_ROWS):
                rows = pa.Table.from_batches(held).combine_chunks().to_batches(BLOCK_ROWS)
                found = [pickle.dumps(b) for part in rows for b in blocks_of(part)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["block"])
                held = []
    return pack


# --------------------------------------------------------------------------- growing trees


def _histograms(models: list[list[tuple[int, ...]] | None], level: int, bins: int, first_round: bool):
    """Adds up rows and residuals per model, node of this level and bin; the last bin holds all rows.

    ``models`` has the splits above this level of each model's new tree, or None where none is grown.
    """
    start, nodes = 2**level - 1, 2**level
    shape = nodes + 1, bins + 1

    def add_up(blocks: Iterator[Block]) -> Iterator[list[np.ndarray | None]]:
        sums = [None if tests is None else np.zeros((2, *shape), np.int64) for tests in models]
        for _, sign, lines, reach, margins in blocks:
            for tests, margin, total in zip(models, margins, sums):
                if tests is None or margin is None:
                    continue
                residual = sign if first_round else 4 * sign / (1 + np.exp(2 * sign * margin))
                residual = np.rint(residual * SCALE) + ROW
                node = _nodes(lines, reach, tests).astype(np.int64) - start
                node[node < 0] = nodes  # rows in leaves of earlier levels
                at = node * (bins + 1)
                added = np.zeros(total[0].size)
                for line in lines:
                    added += np.bincount(at + line, residual, added.size)
                added = added.reshape(shape)
                added[:, bins] = np.bincount(node, residual, nodes + 1)
                rows = np.rint(added / ROW)
                total[0] += rows.astype(np.int64)
                total[1] += (added - rows * ROW).astype(np.int64)
        yield [None if s is None else s[:, :nodes] for s in sums]
    return add_up


def _split(tree: Tree, level: int, sums: np.ndarray, bins: Bins, allowed: np.ndarray) -> None:
    """Give every node of a level its best split, if any gains, and its children their totals."""
    start, nodes = 2**level - 1, 2**level
    total, sums = sums[:, :, -1:], sums[:, :, :-1].copy()
    tree.total[:, start:start + nodes] = total[:, :, 0]
    # entries that are zero are not held: they are what the other bins of the slot leave
    sums[:, :, bins.zero] += total - np.add.reduceat(sums, bins.first, axis=2)
    reached = np.cumsum(sums, axis=2)
    left = (reached - (reached - sums)[:, :, bins.first][:, :, bins.slot])[:, :, allowed]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = total[1] * (total[1] / total[0])
        gain = left[1] * (left[1] / left[0]) + right[1] * (right[1] / right[0]) - whole
    gain[(left[0] == 0) | (right[0] == 0)] = -np.inf
    if not len(allowed):
        return
    best = gain.argmax(axis=1)
    for k in range(nodes):
        n, at = total[0, k, 0], best[k]
        if not n or not gain[k, at] > 1e-12 * (whole[k, 0] + n * SCALE):
            continue
        i, b = start + k, int(allowed[at])
        slot = int(bins.slot[b])
        low, end = int(bins.first[slot]), int(bins.first[slot]) + len(bins.cuts[slot]) + 1
        tree.slot[i], tree.threshold[i] = slot, bins.cut[b]
        tree.gain[i] = gain[k, at] / n / SCALE**2
        # the side without zeros is looked for among the entries that rows hold
        tree.test[i] = (low, b + 1 - low, 1) if bins.zero[slot] > b else (b + 1, end - b - 1, 0)
        tree.total[:, 2 * i + 1], tree.total[:, 2 * i + 2] = left[:, k, at], right[:, k, at]


def _moved(rounds: list[list[tuple | None]], left_out: Sequence[int | None]):
    """Adds the trees of some rounds, as tests and weighted values, to the margins of a block."""
    def move(block: Block) -> Block:
        fold, sign, bins, reach, margins = block
        margins = margins or [None if out == fold else np.zeros(len(sign)) for out in left_out]
        for trees in rounds:
            margins = [m if m is None or t is None else m + t[1][_nodes(bins, reach, t[0])]
                       for m, t in zip(margins, trees)]
        return fold, sign, bins, reach, margins
    return move


def grow(train: DataFrame, tasks: Sequence[tuple[GBTClassifier, int | None]], fold_col: str | None = None,
         ) -> tuple[int, list[list[Tree]]]:
    """The number of slots and the trees of one boosted model per task.

    A task is an estimator and the fold whose rows it leaves out (None: it takes all rows).
    """
    label, features = tasks[0][0].getLabelCol(), tasks[0][0].getFeaturesCol()
    rows = train.select(F.col(label).cast("double").alias("label"),
                        (F.col(fold_col) if fold_col else F.lit(0)).cast("int").alias("fold"), features)
    width = rows.select(features).first()[0].size
    left_out = [fold for _, fold in tasks]
    sizes = dict(rows.groupBy("fold").count().collect())
    chosen = _thresholds(rows, features, {(est.getMaxBins(), fold) for est, fold in tasks}, sizes)
    own_cuts = [chosen[est.getMaxBins(), fold] for est, fold in tasks]
    bins = Bins([np.unique(np.concatenate([c.get(s, np.empty(0)) for c in chosen.values()])) for s in range(width)])
    allowed = [np.flatnonzero([cut in own for own, cuts in ((set(c.get(s, ())), bins.cuts[s]) for s in range(width))
                               for cut in (*cuts, np.inf)]) for c in own_cuts]

    parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-sum(sizes.values()) // PARTITION_ROWS))
    packed = rows.coalesce(parts).mapInArrow(_packed(bins), "block binary").rdd.map(
        lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    state: RDD = packed.map(_moved([], left_out)).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree | None]] = []
    shipped = []
    replaced = None
    for r in range(max(est.getMaxIter() for est, _ in tasks)):
        trees = [Tree.of_depth(est.getMaxDepth(), est.getStepSize() if r else 1.0) if r < est.getMaxIter() else None
                 for est, _ in tasks]
        for level in range(max(est.getMaxDepth() for est, _ in tasks)):
            active = [t if t is not None and level < est.getMaxDepth() else None for t, (est, _) in zip(trees, tasks)]
            found = state.mapPartitions(_histograms(
                [t and t.tests for t in active], level, bins.count, r == 0)).collect()
            for i, tree in enumerate(active):
                if tree is not None:
                    _split(tree, level, sum(part[i] for part in found), bins, allowed[i])
            if replaced is not None:
                replaced.unpersist()  # its successor has been computed now
                replaced = None
        grown.append(trees)
        shipped.append([t and (t.tests, t.weight * t.values) for t in trees])
        anew = len(grown) % LINEAGE_ROUNDS == 0
        replaced, state = state, (packed if anew else state).map(_moved(shipped if anew else shipped[-1:], left_out)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
    for held in (replaced, state, packed):
        held.unpersist()
    return width, [[trees[i] for trees in grown if trees[i] is not None] for i in range(len(tasks))]


# --------------------------------------------------------------------------- models


def _saved_nodes(tree: Tree) -> list[tuple]:
    """The nodes in the order in which Spark saves them, every node before its children."""
    order, waiting = [], [0]
    while waiting:
        i = waiting.pop()
        order.append(i)
        if tree.slot[i] >= 0:
            waiting += [2 * i + 2, 2 * i + 1]
    place = {i: k for k, i in enumerate(order)}
    nodes, values, unknown = [], tree.values, float("nan")
    for k, i in enumerate(order):
        n, inner = int(tree.total[0, i]), tree.slot[i] >= 0
        split = (int(tree.slot[i]), [float(tree.threshold[i])], -1) if inner else (-1, [], -1)
        nodes.append((k, float(values[i]), unknown, [float(n), float(values[i] * n), unknown], n,
                      float(tree.gain[i]) if inner else -1.0, place.get(2 * i + 1, -1) if inner else -1,
                      place.get(2 * i + 2, -1) if inner else -1, split))
    return nodes


def as_model(df: DataFrame, est: GBTClassifier, trees: Sequence[Tree], width: int) -> GBTClassificationModel:
    """The trees as Spark's model, by way of its saved form."""
    spark = df.sparkSession
    path = fresh_dir(spark, "boosted")

    def described(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    settings = {p.name: v for p, v in est.extractParamMap().items()}
    about = described("classification.GBTClassificationModel", est.uid, settings, numFeatures=width, numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    shared = {k: settings[k] for k in ("maxDepth", "maxBins", "featuresCol", "predictionCol", "impurity") if k in settings}
    listed = [(i, described("regression.DecisionTreeRegressionModel", f"{est.uid}_{i}", shared), t.weight)
              for i, t in enumerate(trees)]
    spark.createDataFrame(listed, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [(i, node) for i, t in enumerate(trees) for node in _saved_nodes(t)]
    spark.createDataFrame(nodes, "treeID int, nodeData struct<id int, prediction double, impurity double, "
                          "impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int, "
                          "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>") \
        .coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
