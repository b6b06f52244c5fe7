"""Typed census records from raw CSV upload lines.

Uploads arrive as text lines (``file_name``, ``line_no``, ``line``).  Every line is parsed
with column expressions only, so the same code serves batch loads and streams:

* the first line of each file is a header (or is treated as one) and yields no row, and
  empty lines yield no row;
* fields are the pieces between commas in the declared order; fields past the fifteenth are
  ignored and missing ones are null; an empty field is null;
* a string field is kept exactly as delivered, leading space and case included;
* a numeric field is the plain decimal number it spells once surrounding spaces are
  removed (' 39', ' 40.0'); any other text ('4O', 'n/a', '3.1.4', a header word) gives null
  for that field only.

No field is quoted in these uploads, so splitting on ',' is exact.  When the uploads are
files rather than lines, :func:`read_census_csv` reads them as text and parses the lines by the
same rules.  Spark's CSV reader is not used: it skips lines that hold only spaces, and its
number parsing accepts forms such as '12d', 'NaN' or 'Inf'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.operators.joins import broadcast_if_small
from tallyml.sources.tables import CENSUS_FIELDS, replace_external_table

PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SEPARATOR = ","
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_NUMBER = "bad_number"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that become records: not a file's first line, not empty."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def _fields(line: Column) -> Column:
    return F.split(line, SEPARATOR, -1)


def _field(fields: Column, i: int) -> Column:
    piece = F.get(fields, i)
    return F.when(piece == "", F.lit(None).cast("string")).otherwise(piece)


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_number(text: Column) -> Column:
    """The decimal number a field spells (surrounding spaces ignored), else null."""
    return F.when(is_plain_decimal(text), F.trim(text).cast("double")).otherwise(
        F.lit(None).cast("double"))


def _typed_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the fifteen census fields of the column ``line``.

    The fields come from ``inline``, past which no later filter on them moves: such a filter would
    split and parse the line again for each of its conditions.
    """
    typed = []
    for i, (name, kind) in enumerate(CENSUS_FIELDS):
        piece = _field(F.col("__fields"), i)
        typed.append((parse_number(piece) if kind == "double" else piece).alias(name))
    return lines.select(*keep, _fields(F.col("line")).alias("__fields")) \
        .select(*keep, F.inline(F.array(F.struct(*typed))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One typed row per data line: file_name, line_no and the fifteen census fields."""
    return _typed_fields(data_lines(lines), "file_name", "line_no")


def reject_reason(line: Column) -> Column:
    """Why a data line does not fit the 15-field schema, or null when it fits.

    ``field_count`` when it does not split into exactly 15 fields; otherwise ``bad_number``
    when a numeric field is non-empty and, spaces ignored, not a plain decimal number.
    """
    fields = _fields(line)
    bad = F.lit(False)
    for i, (name, kind) in enumerate(CENSUS_FIELDS):
        if kind == "double":
            piece = F.get(fields, i)
            bad = bad | ((piece != "") & ~is_plain_decimal(piece))
    return (
        F.when(F.size(fields) != len(CENSUS_FIELDS), F.lit(REJECT_FIELD_COUNT))
        .when(bad, F.lit(REJECT_BAD_NUMBER))
        .otherwise(F.lit(None).cast("string"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, reason and the unchanged text of every rejected data line."""
    judged = data_lines(lines).select(
        "file_name", "line_no", reject_reason(F.col("line")).alias("reason"), "line")
    return judged.where(F.col("reason").isNotNull())


def load_census_table(lines: DataFrame, table: str, base: str) -> DataFrame:
    """Parse ``lines`` into a new version of the external table ``table`` below ``base``."""
    return replace_external_table(parse_lines(lines), table, base)


def quarantine_rejects(lines: DataFrame, table: str, base: str) -> DataFrame:
    """Write the rejected lines as a new version of the quarantine table ``table``."""
    return replace_external_table(rejected_lines(lines), table, base)


def read_census_csv(spark, path: str, header: bool = True) -> DataFrame:
    """The fifteen typed fields of every line in census CSV files, by the rules of :func:`parse_lines`.

    With ``header`` the first line of every file is dropped, even when it holds data.  Large files
    are read in splits, so the first line is found as the first row of the split at a file's start.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("row"))
    if header:
        first = lines.where(F.col("split_start") == 0).groupBy("file").agg(F.min("row").alias("row"))
        lines = lines.join(broadcast_if_small(first.select("row")), "row", "left_anti")
    return _typed_fields(lines.where(F.col("line") != ""))
