"""Property tests: the distributed metrics equal a brute-force computation on random tables."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyml.operators import metrics as M

ROW = st.tuples(
    st.sampled_from(["a", "b"]),
    st.sampled_from([0.0, 1.0]),
    st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]),
    st.sampled_from([0.0, 1.0]),
)


def brute(rows):
    pos = [s for _, y, s, _ in rows if y == 1]
    neg = [s for _, y, s, _ in rows if y == 0]
    roc = None
    if pos and neg:
        roc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    pr, prev, best = 0.0, None, (-1.0, -1.0)
    for t in sorted({s for _, _, s, _ in rows}, reverse=True):
        tp = sum(1 for p in pos if p >= t)
        fp = sum(1 for q in neg if q >= t)
        p_here = sum(1 for p in pos if p == t)
        prec = tp / (tp + fp)
        prev = prec if prev is None else prev
        if pos:
            pr += (p_here / len(pos)) * (prec + prev) / 2
        prev = prec
        f1 = 2 * tp / (tp + fp + len(pos)) if pos else 0.0
        best = max(best, (f1, t))
    counts = {
        "tp": sum(1 for _, y, _, d in rows if y == 1 and d == 1),
        "fp": sum(1 for _, y, _, d in rows if y == 0 and d == 1),
        "fn": sum(1 for _, y, _, d in rows if y == 1 and d == 0),
        "tn": sum(1 for _, y, _, d in rows if y == 0 and d == 0),
    }
    return roc, (pr if pos else None), best, counts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_metrics_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, label double, score double, prediction double")
    counts = M.score_counts(df, ["g"], prediction="prediction")
    curve = M.curve_from_counts(counts, ["g"], num_buckets=3)
    areas = {r.g: r for r in M.areas(curve, ["g"]).collect()}
    best = {r.g: r for r in M.best_f1(curve, ["g"]).collect()}
    conf = {r.g: r for r in M.confusion_from_counts(counts, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        roc, pr, (f1, t), cells = brute(mine)
        if roc is None:
            assert areas[g].roc_auc is None
        else:
            assert areas[g].roc_auc == pytest.approx(roc)
        if pr is None:
            assert areas[g].pr_auc is None
        else:
            assert areas[g].pr_auc == pytest.approx(pr)
        assert best[g].f_measure == pytest.approx(f1)
        assert best[g].threshold == t
        assert {k: getattr(conf[g], k) for k in cells} == cells
        assert sum(cells.values()) == len(mine)


VALUE_ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=30).map(float)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUE_ROW, min_size=1, max_size=60), st.sampled_from([1, 2, 5]))
def test_exact_quantiles_equal_numpy(spark, rows, buckets):
    import numpy as np

    from tallyml.operators.running import exact_quantiles

    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], ["a", "b", "c"],
                                           num_buckets=buckets).collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if not values:
            assert g not in got
            continue
        want = np.quantile(values, [0.25, 0.5, 0.75], method="linear")
        assert got[g].n_values == len(values)
        assert [got[g].a, got[g].b, got[g].c] == pytest.approx(list(want))


def test_quantiles_of_nothing(spark):
    """Only nulls, or nothing finite, leave no cut points between buckets."""
    from tallyml.operators.running import assign_buckets, exact_quantiles

    nulls = spark.createDataFrame([("a", None), ("b", None)], "g string, v double")
    assert exact_quantiles(nulls, "g", "v", [0.5], ["m"], num_buckets=5).collect() == []
    endless = spark.createDataFrame([(float("inf"),), (None,)], "v double")
    assert {r[0] for r in assign_buckets(endless, "v", False, 4).select("__bucket").collect()} == {0.0}
