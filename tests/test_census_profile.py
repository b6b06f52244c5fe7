"""Profiling jobs over persons, compared with the SQL stated beside them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyml.plans import census_profile as cp

from sql_compare import assert_same_rows, duck_rows

SQL_CASES = [
    (cp.marital_rate_profile, cp.MARITAL_RATE_PROFILE_SQL),
    (cp.area_marital_rate_profile, cp.AREA_MARITAL_RATE_PROFILE_SQL),
    (cp.bachelor_rate_by_education, cp.BACHELOR_RATE_BY_EDUCATION_SQL),
    (cp.top_bachelor_rate_by_education, cp.TOP_BACHELOR_RATE_BY_EDUCATION_SQL),
    (cp.top_divorced_rate_by_occupation, cp.TOP_DIVORCED_RATE_BY_OCCUPATION_SQL),
    (cp.high_income_rate_by_occupation, cp.HIGH_INCOME_RATE_BY_OCCUPATION_SQL),
    (cp.high_income_rate_summary, cp.HIGH_INCOME_RATE_SUMMARY_SQL),
    (cp.age_education_describe, cp.AGE_EDUCATION_DESCRIBE_SQL),
    (cp.all_category_target_rates, cp.ALL_CATEGORY_TARGET_RATES_SQL),
    (cp.numeric_column_summary, cp.NUMERIC_COLUMN_SUMMARY_SQL),
    (cp.encoder_input_check, cp.ENCODER_INPUT_CHECK_SQL),
    (cp.padding_match_audit, cp.PADDING_MATCH_AUDIT_SQL),
    (cp.income_class_balance, cp.INCOME_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_profile_matches_sql(spark, sf_small, odd_dir, job, sql):
    for data_dir in (sf_small, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (cp.marital_rate_profile, cp.MARITAL_RATE_PROFILE_SQL),
    (cp.top_divorced_rate_by_occupation, cp.TOP_DIVORCED_RATE_BY_OCCUPATION_SQL),
    (cp.top_bachelor_rate_by_education, cp.TOP_BACHELOR_RATE_BY_EDUCATION_SQL),
])
def test_profile_order(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ordered=True)


def test_padding_spellings(spark, odd_dir):
    rows = {r.marital_status: r for r in cp.padding_match_audit(spark, odd_dir).collect()}
    if " Divorced " in rows:
        r = rows[" Divorced "]
        assert not (r.is_divorced or r.is_divorced_exact)
    if "Divorced" in rows:
        r = rows["Divorced"]
        assert r.is_divorced and not r.is_divorced_exact
    if "\xa0Divorced" in rows:
        assert not rows["\xa0Divorced"].is_divorced
    assert not any(getattr(rows[None], f) for f in rows[None].__fields__[2:]) if None in rows else True


def test_approx_quartiles_rank_error(spark, sf_small):
    got = {r.column_name: r for r in cp.approx_numeric_quartiles(spark, sf_small).collect()}
    for col in ("age", "fnlwgt", "hours_per_week"):
        _, vals = duck_rows(sf_small, f"SELECT {col} FROM persons WHERE {col} IS NOT NULL ORDER BY 1")
        values = [v[0] for v in vals]
        m = len(values)
        for p, q in ((0.25, got[col].q25), (0.5, got[col].q50), (0.75, got[col].q75)):
            assert q in values
            lo = values.index(q)
            hi = m - 1 - values[::-1].index(q)
            assert lo - 0.01 * m <= p * m <= hi + 1 + 0.01 * m


def test_approx_cardinality_within_tolerance(spark, sf_mid):
    got = {r.column_name: r.distinct_values
           for r in cp.approx_category_cardinality(spark, sf_mid).collect()}
    for col, approx in got.items():
        _, exact = duck_rows(sf_mid, f"SELECT count(DISTINCT {col}) FROM persons")
        assert abs(approx - exact[0][0]) <= 0.05 * exact[0][0]


def test_preview_and_view(spark, sf_small):
    prev = cp.census_preview(spark, sf_small)
    assert prev.count() == 5
    assert prev.columns == cp.persons(spark, sf_small).columns
    view = cp.profile_view_query(spark, sf_small)
    assert view.count() == 5
    full = {tuple(r) for r in cp.marital_rate_profile(spark, sf_small).collect()}
    assert {tuple(r) for r in view.collect()} <= full
    assert spark.table(cp.PROFILE_VIEW).count() == len(full)


def test_rounding_halves_up(spark):
    from tallyml.functions.rounding import round_rate_half_up

    # shares 0.125, 0.145, 0.285, 0.575 and 0.005 written as k / n
    df = spark.createDataFrame([(1, 8), (29, 200), (57, 200), (23, 40), (1, 200)], "k long, n long")
    got = [r[0] for r in df.select(round_rate_half_up(F.col("k"), F.col("n"))).collect()]
    assert got == [0.13, 0.15, 0.29, 0.58, 0.01]


def test_exact_quantiles_bucketed_match_single_window(spark):
    import random

    from tallyml.operators.running import exact_quantiles

    rnd = random.Random(11)
    # one hot group with many distinct values and ties, one tiny group, one single value
    rows = [("hot", float(rnd.randint(0, 3000))) for _ in range(6000)]
    rows += [("tiny", 1.0), ("tiny", 2.0), ("tiny", 3.0), ("tiny", 4.0), ("one", 7.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    split = {r.g: r for r in exact_quantiles(df, "g", "v", probs, names, num_buckets=32).collect()}
    whole = {r.g: r for r in exact_quantiles(df, "g", "v", probs, names, num_buckets=1).collect()}
    assert split == whole
    assert (split["tiny"].q25, split["tiny"].q50, split["tiny"].q75) == (1.75, 2.5, 3.25)
    assert split["one"].q50 == 7.0 and split["one"].n_values == 1
    hot = sorted(v for g, v in rows if g == "hot")
    for p, name in zip(probs, names):
        pos = p * (len(hot) - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        assert getattr(split["hot"], name) == hot[lo] + (pos - lo) * (hot[hi] - hot[lo])
