"""Weights with which the uploaded census sample represents the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators.joins import join_table
from tallyml.operators.raking import raked_weights
from tallyml.plans.census_cleaning import trimmed
from tallyml.plans.census_loading import census_lines
from tallyml.sources.census_csv import parse_lines
from tallyml.sources.tables import read_table

ATTRIBUTES = ("education", "marital_status", "race", "sex")


def comparable(df: DataFrame) -> DataFrame:
    """Rows with all four attributes known, their spelling made alike."""
    for a in ATTRIBUTES:
        df = df.withColumn(a, F.when(~trimmed(a).isin("", "?"), F.lower(trimmed(a))))
    return df.dropna(subset=list(ATTRIBUTES))


def upload_population_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people every uploaded line stands for: ``file_name``, ``line_no`` and ``weight``.

    The lines' weights add up to the population's people for every education, marital status,
    race and sex.  A person record stands for ``fnlwgt`` people.
    """
    lines = comparable(parse_lines(census_lines(spark, data_dir)))
    people = comparable(read_table(spark, data_dir, "persons").dropDuplicates(["record_id"]).where("fnlwgt > 0"))
    weights = raked_weights(lines.groupBy(*ATTRIBUTES).agg(F.count("*").alias("n")),
                            people.groupBy(*ATTRIBUTES).agg(F.sum("fnlwgt").alias("n")), ATTRIBUTES)
    return join_table(lines, weights, ATTRIBUTES).select("file_name", "line_no", "weight")
