"""Loading jobs over ``census_files``: typed census table and quarantine of bad lines.

Both write a new version of an external Parquet table below the session's shared folder
and point the table name at it; a rerun replaces the table as a whole, so each line's row
exists once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyml.sources import census_csv
from tallyml.sources.tables import CENSUS_FIELDS, read_table, shared_dir

CENSUS_TABLE = "census"
REJECTS_TABLE = "census_rejects"


def census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_files")


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload line into the typed 15-column table ``census``, replacing it."""
    base = shared_dir(spark, "tables", CENSUS_TABLE)
    return census_csv.load_census_table(census_lines(spark, data_dir), CENSUS_TABLE, base)


def census_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the data lines that do not fit the 15-field schema, with the reason."""
    base = shared_dir(spark, "tables", REJECTS_TABLE)
    return census_csv.quarantine_rejects(census_lines(spark, data_dir), REJECTS_TABLE, base)


# ---------------------------------------------------------------------------------------
# The same results in SQL, for DuckDB over a view named ``census_files``.

_DECIMAL = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _field_sql(i: int, kind: str) -> str:
    piece = f"f[{i + 1}]"
    if kind == "double":
        return (f"CASE WHEN regexp_full_match(trim({piece}, ' '), '{_DECIMAL}') "
                f"THEN trim({piece}, ' ')::DOUBLE END")
    return f"nullif({piece}, '')"


_LINES_SQL = ("SELECT file_name, line_no, line, string_split(line, ',') AS f FROM census_files "
              "WHERE line_no <> 1 AND line <> ''")

CENSUS_CSV_LOAD_SQL = f"""
SELECT file_name, line_no,
       {', '.join(f'{_field_sql(i, kind)} AS {name}' for i, (name, kind) in enumerate(CENSUS_FIELDS))}
FROM ({_LINES_SQL})
"""

CENSUS_LOAD_REJECTS_SQL = f"""
SELECT file_name, line_no, reason, line FROM (
  SELECT file_name, line_no, line,
         CASE WHEN len(f) <> {len(CENSUS_FIELDS)} THEN 'field_count'
              WHEN {' OR '.join(f"(f[{i + 1}] <> '' AND NOT regexp_full_match(trim(f[{i + 1}], ' '), '{_DECIMAL}'))" for i, (n, k) in enumerate(CENSUS_FIELDS) if k == 'double')}
              THEN 'bad_number' END AS reason
  FROM ({_LINES_SQL}))
WHERE reason IS NOT NULL
"""
