"""Scoring census records with a fitted income model as they arrive.

The encoder, model and threshold are fixed before the stream starts; scoring is a stateless
projection (indexer, one-hot encoder, assembler and model are all JVM column functions), so
each micro-batch equals scoring the same rows in one batch.  Scores are appended to a
Parquet file sink whose commit log and checkpoint make each record's score appear once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyml.operators import features as fe
from tallyml.operators.metrics import predict_above
from tallyml.operators.models import probability_of_one


def score_records(
    records: DataFrame, encoder: fe.FeatureEncoder, model, threshold: float,
    required: list[str],
) -> DataFrame:
    """record_id, probability of class 1 and the decision probability > threshold.

    Records with a null among ``required`` are skipped; unseen category values set no slot.
    """
    complete = fe.complete_rows(records, required)
    scored = model.transform(encoder.transform(complete))
    probability = probability_of_one(model.getProbabilityCol())
    return scored.select(
        "record_id",
        probability.alias("probability"),
        predict_above(probability, F.lit(float(threshold))).alias("prediction"),
    )


def start_scoring_stream(
    records: DataFrame,
    encoder: fe.FeatureEncoder,
    model,
    threshold: float,
    required: list[str],
    table: str,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending scores of ``records`` (a streaming DataFrame) to ``table``.

    The table is an external Parquet table at ``location``, created on first use.
    """
    writer = (score_records(records, encoder, model, threshold, required).writeStream
              .format("parquet")
              .option("path", location)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(table)
