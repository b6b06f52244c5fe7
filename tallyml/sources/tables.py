"""Table access: the census Parquet tables, named views and external tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The fifteen census fields in their declared order (the layout of an upload line).
CENSUS_FIELDS = (
    ("age", "double"),
    ("workclass", "string"),
    ("fnlwgt", "double"),
    ("education", "string"),
    ("education_num", "double"),
    ("marital_status", "string"),
    ("occupation", "string"),
    ("relationship", "string"),
    ("race", "string"),
    ("sex", "string"),
    ("capital_gain", "double"),
    ("capital_loss", "double"),
    ("hours_per_week", "double"),
    ("native_country", "string"),
    ("income", "string"),
)

CATEGORICAL_COLUMNS = (
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "sex", "native_country",
)
NUMERIC_COLUMNS = (
    "age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week",
)
TARGET_COLUMN = "income"
PLACED_ROWS = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make a DataFrame queryable by name from SQL and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_external_table(
    df: DataFrame, name: str, base: str, fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` as a new version below ``base`` and point the table ``name`` at it.

    Every call writes a fresh folder ``<base>/<version>`` and then switches the catalog entry in
    one step; a table whose columns changed has to be created anew.  Readers switch from the old
    version to the complete new one, nothing is deleted, and a rerun after a stopped run leaves
    every row exactly once in the table.  Old versions stay for audit until removed by
    whoever manages the storage.
    """
    spark = df.sparkSession
    location = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    same = spark.catalog.tableExists(name) and [
        (f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]
    if same:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables, checkpoints and models that every executor can reach.

    The folder is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set on its
    context).  Only when the session names none is a new folder below the session's warehouse,
    which executors share too, set as the context's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_tallyml/{uuid.uuid4().hex}")
        base = spark.sparkContext.getCheckpointDir()
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run's outputs."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small aggregated tables that several later steps read, so that the large
    input they come from is scanned once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet files in the shared folder and read them back.

    For large tables: a checkpoint keeps rows as they lie in memory, which takes many times the disk.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, key: str) -> DataFrame:
    """Put rows into partitions by ``key`` and into a fixed order within each.

    Seeded tree models depend on how rows are placed.  Here that follows from the rows and from
    ``spark.sql.shuffle.partitions`` alone, not from the number of input files or cores.  Large tables
    get more partitions than that, so that no task holds many more than ``PLACED_ROWS`` rows.
    """
    count = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PLACED_ROWS))
    return df.repartition(count, key).sortWithinPartitions(key, *[c for c in df.columns if c != key])
