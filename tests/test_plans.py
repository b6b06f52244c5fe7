"""The physical plans keep the properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from tallyml.plans import census_profile as cp
from tallyml.plans import score_evaluation as se


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schema(df) -> set[str]:
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))
    return {field.split(":")[0] for block in found for field in block.split(",")}


def test_profile_reads_only_its_columns(spark, sf_small):
    df = cp.marital_rate_profile(spark, sf_small)
    assert read_schema(df) == {"occupation", "marital_status"}
    text = plan_text(df)
    # partial aggregation before the exchange, final after it
    assert text.count("HashAggregate") >= 2


def test_threshold_rows_are_not_shuffled(spark, sf_small):
    df = se.prior_threshold_predictions(spark, sf_small)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(label), IsNotNull(score)" in text


def test_running_totals_window_is_split_by_bucket(spark):
    from tallyml.operators.running import running_totals

    # made-up counts: one group with many distinct values
    df = spark.range(5000).selectExpr("'hot' AS g", "CAST(id % 997 AS DOUBLE) AS x", "1L AS c")
    counts = df.groupBy("g", "x").sum("c").withColumnRenamed("sum(c)", "c")
    out = running_totals(counts, ["g"], "x", ["c"], num_buckets=8)
    sections = re.split(r"\n(?=\(\d+\) )", plan_text(out))
    windows = [sec for sec in sections if re.match(r"\(\d+\) Window\n", sec)]
    assert windows
    for sec in windows:
        arguments = next(line for line in sec.splitlines() if line.startswith("Arguments:"))
        partition = re.findall(r"\], \[([^\]]*)\], \[", arguments)
        assert partition and "__bucket" in partition[-1]
