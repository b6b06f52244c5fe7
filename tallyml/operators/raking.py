"""Weights that make a sample's totals match those of a population (iterative proportional fitting).

A row's weight is the product of one factor per attribute value.  Every sweep takes the attributes in
turn and scales the factors of one of them so that its totals are met, which disturbs the others less
and less.  The sample takes part as counts per distinct combination, which stay on the cluster;
the factors, one number per attribute value, are the model being fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.sources.tables import checkpointed

TOLERANCE = 1e-9
MAX_SWEEPS = 200
# A fit whose largest error has not halved in this many sweeps has no solution.
PATIENCE = 20


def shared_cells(sample: DataFrame, population: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The largest parts of both tables that hold the same values in every attribute.

    Returns the attributes, ``n`` (rows of the sample) and ``people`` (of the population).  Leaving out
    the rows of one value may make another value disappear, so this repeats until nothing changes.
    """
    cells = checkpointed(
        sample.select(*attributes, "n", F.lit(0.0).alias("people"))
        .unionByName(population.select(*attributes, F.lit(0).alias("n"), F.col("n").cast("double").alias("people")))
        .groupBy(*attributes).agg(F.sum("n").alias("n"), F.sum("people").alias("people")))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    while True:
        lone = cells.select("n", "people", F.inline(pairs)).groupBy("attribute", "value") \
            .agg((F.max("n") > 0).alias("in_sample"), (F.max("people") > 0).alias("in_population")) \
            .where("in_sample != in_population").collect()
        if not lone:
            return cells
        for a in {r.attribute for r in lone}:
            cells = cells.where(~F.col(a).cast("string").isin([r.value for r in lone if r.attribute == a]))


def _factors(df: DataFrame, name: str, values: dict) -> DataFrame:
    table = df.sparkSession.createDataFrame(list(values.items()), f"`{name}` {df.schema[name].dataType.simpleString()}, "
                                                                  f"`factor_{name}` double")
    return df.drop(f"factor_{name}").join(F.broadcast(table), name)


def raked_weights(sample: DataFrame, population: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """(attributes, ``weight``) for every combination in the sample; no rows if no weights fit.

    ``sample`` has the attributes and ``n``, its rows per combination; ``population`` the attributes and
    ``n``, the people per combination.  Combinations with a value that only one side holds are left out.
    """
    shared = checkpointed(shared_cells(sample, population, attributes))
    targets = {a: dict(shared.groupBy(a).agg(F.sum("people")).collect()) for a in attributes}
    cells = shared.where("n > 0").drop("people")
    factors = {a: dict.fromkeys(targets[a], 1.0) for a in attributes}
    weight = F.lit(1.0)
    for a in attributes:
        weight = weight * F.col(f"factor_{a}")

    def weighted() -> DataFrame:
        found = cells
        for a in attributes:
            found = _factors(found, a, factors[a])
        return found

    errors = []
    for _ in range(MAX_SWEEPS if not cells.isEmpty() else 0):
        worst = 0.0
        for a in attributes:
            totals = weighted().groupBy(a).agg(F.sum(F.col("n") * weight).alias("t")).collect()
            for value, total in totals:
                scale = targets[a][value] / total
                worst = max(worst, abs(scale - 1))
                factors[a][value] *= scale
        errors.append(worst)
        if worst <= TOLERANCE:
            return weighted().select(*attributes, weight.alias("weight"))
        if len(errors) > PATIENCE and worst > errors[-PATIENCE - 1] / 2:
            break
    return cells.where("false").select(*attributes, F.lit(0.0).alias("weight"))
