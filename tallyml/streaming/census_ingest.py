"""Streaming ingest of census upload lines into the typed census table.

Upload lines land as Parquet files (``file_name``, ``line_no``, ``line``) in a landing
folder.  Parsing is stateless (a line's row depends only on the line and its position), so
the stream applies the batch parser to each micro-batch and appends to a named external
Parquet table through the file sink.
The sink's commit log together with the checkpoint makes every line's row appear exactly
once, also when the stream is stopped and restarted from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyml.sources.census_csv import parse_lines

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of upload lines from the Parquet files arriving in ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_census_ingest(
    lines: DataFrame,
    table: str,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the typed rows of ``lines`` (a streaming DataFrame) to ``table``.

    The table is an external Parquet table at ``location``, created on first use.  With
    ``available_now`` the query processes what has landed and stops; otherwise it runs
    continuously with the given ``processing_time`` trigger.
    """
    writer = (parse_lines(lines).writeStream.format("parquet")
              .option("path", location)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(table)
