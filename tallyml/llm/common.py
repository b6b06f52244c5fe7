"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.sources.tables import fresh_dir

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"
# bytes.translate table: A-Z to a-z, every other byte unchanged
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def column(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(column(name), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table below the cluster's shared folder and read it back.

    This cuts the lineage: lost executors never cause the steps before it to run again, and
    several later steps may read the result.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_name(name: str, taken: tuple[str, ...]) -> str:
    """``name``, refused when the result already has a column of that name, in whatever case."""
    if name.lower() in taken:
        raise ValueError(f"the column {name!r} has the name of a result column; rename it first")
    return name
