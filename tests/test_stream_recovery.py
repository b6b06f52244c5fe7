"""Streams that stop inside a micro-batch continue without losing or doubling a row."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyml.sources.census_csv import parse_lines
from tallyml.sources.tables import fresh_dir
from tallyml.streaming import census_ingest


def broken_at(stream, column, condition):
    """The stream with a made-up failure in the rows where the condition holds."""
    return stream.withColumn(column, F.when(condition, F.raise_error(F.lit("stopped for the test")))
                             .otherwise(F.col(column)))


def write_files(rows, landing, parts):
    for part in range(parts):
        rows.where(F.col("line_no") % parts == part).repartition(2).write.parquet(f"{landing}/{part}")


def run(start):
    query = start()
    query.awaitTermination()


def test_ingest_stopped_inside_a_batch(spark):
    base = fresh_dir(spark, "stopped_ingest")
    # made-up upload lines, each with the 15 fields of a census record
    line = F.concat(F.col("id").cast("string"), F.lit(", " + ", ".join("abcdefghijklmn")))
    lines = spark.range(1, 61).select(F.lit("f.csv").alias("file_name"), F.col("id").alias("line_no"),
                                      line.alias("line"))
    write_files(lines, f"{base}/landing", 3)

    def start(stop_at=None):
        stream = census_ingest.read_line_stream(spark, f"{base}/landing/*", max_files_per_trigger=2)
        if stop_at:
            stream = broken_at(stream, "line", F.col("line_no") == stop_at)
        return census_ingest.start_census_ingest(stream, "stopped_ingest", f"{base}/out", f"{base}/checkpoint")

    with pytest.raises(StreamingQueryException):
        run(lambda: start(stop_at=31))
    run(start)
    spark.catalog.refreshTable("stopped_ingest")
    found, expected = spark.table("stopped_ingest"), parse_lines(lines)
    assert found.count() == expected.count() > 50
    assert found.exceptAll(expected).count() == 0
