"""One-hot feature vectors for Spark ML models, key-hash splits and folds.

Encoding follows the usual Spark ML layout: each categorical column is coded 0..k-1 by
descending row count (ties by value in code-point order), becomes k-1 one-hot slots (the
last code, and any value not seen when fitting, sets no slot), and the blocks are followed
by the unscaled numeric columns.  Slot names are ``<column>classVec_<value>`` for category
slots and the column name for numeric slots; they travel in the vector column's metadata.

A fitted model holds one weight per slot and its indexer every label, so here the labels reach
the driver.  ``category_codes`` names and encodes without that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.functions.hashing import unit_hash
from tallyml.functions.labels import income_label
from tallyml.operators.category_codes import category_vocabulary

INDEX_SUFFIX = "Index"
VECTOR_SUFFIX = "classVec"
FEATURES = "features"
FOLD_SALT = "fold:"


# --------------------------------------------------------------------------- rows and labels


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_label(df: DataFrame, target: str = "income", label: str = "label") -> DataFrame:
    """Add the 0/1 label; rows whose target is null are left out."""
    return df.where(F.col(target).isNotNull()).withColumn(label, income_label(target))


# --------------------------------------------------------------------------- splits and folds


def split_side(key: str | Column, seed: int = 100, train_fraction: float = 0.7) -> Column:
    """'train' or 'test' from a seeded hash of the key (see ``functions.hashing``)."""
    return F.when(unit_hash(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test"))


def fold_of(key: str | Column, seed: int = 100, num_folds: int = 2) -> Column:
    """Cross-validation fold 0..num_folds-1 from a hash with its own salt.

    A different salt from the split keeps the folds uniform inside the training side.
    """
    u = unit_hash(key, seed, salt=FOLD_SALT)
    return F.least(F.floor(u * num_folds), F.lit(num_folds - 1)).cast("int")


# --------------------------------------------------------------------------- encoder


@dataclass
class FeatureEncoder:
    """A fitted category indexer, one-hot encoder and assembler.

    ``labels[c]`` lists column ``c``'s values in code order; ``slot_names`` names every
    vector slot.  ``transform`` adds ``features`` (and keeps the input columns); it works on
    batch and streaming DataFrames alike.
    """

    categorical: list[str]
    numeric: list[str]
    labels: dict[str, list[str]]
    indexer: StringIndexerModel
    one_hot: OneHotEncoderModel | None
    assembler: VectorAssembler

    @property
    def slot_names(self) -> list[str]:
        names = []
        for c in self.categorical:
            names += [f"{c}{VECTOR_SUFFIX}_{v}" for v in self.labels[c][:-1]]
        return names + list(self.numeric)

    @property
    def blocks(self) -> list[str]:
        """Categorical columns that get slots (a column with one value gets none)."""
        return [c for c in self.categorical if len(self.labels[c]) > 1]

    @property
    def slot_blocks(self) -> dict[str, tuple[int, int]]:
        """First slot and number of slots of every input column."""
        widths = {c: len(self.labels[c]) - 1 for c in self.categorical} | dict.fromkeys(self.numeric, 1)
        ends = list(accumulate(widths.values()))
        return {c: (end - width, width) for (c, width), end in zip(widths.items(), ends)}

    def transform(self, df: DataFrame) -> DataFrame:
        indexed = _declare_slots(self.indexer.transform(df), self.blocks, self.labels)
        encoded = indexed
        if self.one_hot is not None:
            encoded = self.one_hot.transform(encoded)
        encoded = self.assembler.transform(encoded)
        helper = [f"{c}{INDEX_SUFFIX}" for c in self.categorical]
        helper += [f"{c}{VECTOR_SUFFIX}" for c in self.blocks]
        return encoded.drop(*helper)

    def pipeline(self, classifier) -> PipelineModel:
        """Codes, encoding and a fitted classifier as one model that can be saved whole.

        Adding zero to a code drops the indexer's column metadata, which lists one category
        more than the encoder gives slots to.
        """
        codes = self.indexer.copy({self.indexer.outputCols: [f"{c}Code" for c in self.categorical]})
        plain = ", ".join(f"{c}Code + 0D AS {c}{INDEX_SUFFIX}" for c in self.categorical)
        declared = SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")
        stages = [codes, declared, self.one_hot, self.assembler, classifier]
        return PipelineModel([s for s in stages if s is not None])


def _declare_slots(
    df: DataFrame, categorical: Sequence[str], labels: dict[str, list[str]]
) -> DataFrame:
    """Attach nominal metadata listing k-1 categories to each index column.

    The last code, and the code the indexer gives unseen values, then fall into the one-hot
    encoder's dropped "invalid" slot and set no slot at all.
    """
    index_cols = {f"{c}{INDEX_SUFFIX}": c for c in categorical}
    cols = []
    for name in df.columns:
        if name in index_cols:
            vals = labels[index_cols[name]][:-1]
            meta = {"ml_attr": {"type": "nominal", "name": name, "vals": vals}}
            cols.append(F.col(name).alias(name, metadata=meta))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def fit_encoder(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> FeatureEncoder:
    """Learn codes from ``df`` and build the encoder."""
    categorical, numeric = list(categorical), list(numeric)
    vocab = category_vocabulary(df, categorical)
    rows = vocab.select("column_name", "value", "code").collect()
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in categorical}
    for r in rows:
        labels[r.column_name].append((r.code, r.value))
    ordered = {c: [v for _, v in sorted(labels[c])] for c in categorical}
    for c in categorical:
        if not ordered[c]:
            raise ValueError(f"column {c!r} has no values to encode")
    indexer = StringIndexerModel.from_arrays_of_labels(
        [ordered[c] for c in categorical],
        inputCols=categorical,
        outputCols=[f"{c}{INDEX_SUFFIX}" for c in categorical],
        handleInvalid="keep",
    )
    blocks = [c for c in categorical if len(ordered[c]) > 1]
    one_hot = None
    if blocks:
        sample = _declare_slots(indexer.transform(df.limit(0)), blocks, ordered)
        one_hot = OneHotEncoder(
            inputCols=[f"{c}{INDEX_SUFFIX}" for c in blocks],
            outputCols=[f"{c}{VECTOR_SUFFIX}" for c in blocks],
            dropLast=True,
            handleInvalid="keep",
        ).fit(sample)
    assembler = VectorAssembler(
        inputCols=[f"{c}{VECTOR_SUFFIX}" for c in blocks] + numeric,
        outputCol=FEATURES,
        handleInvalid="error",
    )
    return FeatureEncoder(categorical, numeric, ordered, indexer, one_hot, assembler)


def slot_names_from_metadata(df: DataFrame, column: str = FEATURES) -> list[tuple[int, str]]:
    """(slot, name) pairs read from a vector column's ML attribute metadata."""
    attrs = df.schema[column].metadata["ml_attr"]["attrs"]
    pairs = [(a["idx"], a["name"]) for group in attrs.values() for a in group]
    return sorted(pairs)


def sparse_entries(features: str | Column = FEATURES) -> tuple[Column, Column]:
    """(slots, values): ascending indices of the non-zero entries of a vector and those entries."""
    col = F.col(features) if isinstance(features, str) else features
    arr = vector_to_array(col)
    entries = F.filter(
        F.transform(arr, lambda x, i: F.struct(i.alias("slot"), x.alias("value"))),
        lambda e: e["value"] != 0,
    )
    return entries["slot"].cast("array<int>"), entries["value"]
