"""Profiling jobs over the ``persons`` census table.

Each job is a function of ``(spark, data_dir)`` that reads ``<data_dir>/persons.parquet`` and
returns a DataFrame.  Every row of the table counts, repeated deliveries included; groups are
the distinct stored values (case and padding significant, null is one group).

The SQL constants beside the jobs state the same results for DuckDB over a view named
``persons``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.functions.labels import income_label
from tallyml.functions.predicates import matches
from tallyml.operators import profile as prof
from tallyml.sources.tables import (
    CATEGORICAL_COLUMNS,
    CENSUS_FIELDS,
    NUMERIC_COLUMNS,
    read_table,
    register_view,
)

PROFILE_VIEW = "occupation_marital_profile"
HIGH_INCOME = " >50K"
CATEGORY_COLUMNS_WITH_AREA = CATEGORICAL_COLUMNS + ("area_code",)


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def marital_rates(c: str = "marital_status") -> dict[str, Column]:
    """The five marital-status shares of the profile, as predicates on the stored value."""
    return {
        "married_rate": matches(c, "Married-", "prefix"),
        "widow_rate": matches(c, "widow", "contains"),
        "divorce_rate": matches(c, "Divorced", "trimmed"),
        "separated_rate": matches(c, "Separated", "trimmed"),
        "bachelor_rate": matches(c, "Never-married", "trimmed"),
    }


def marital_profile(df: DataFrame, by: str) -> DataFrame:
    """Group size and the five rounded marital shares per group, largest group first."""
    return prof.rate_profile(df, by, marital_rates(), digits=2, order="size")


def marital_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupation: n and the shares married, widowed, divorced, separated, never married."""
    return marital_profile(persons(spark, data_dir), "occupation")


def area_marital_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marital profile per enumeration area (thousands of groups, one very large)."""
    return marital_profile(persons(spark, data_dir), "area_code")


def bachelor_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per education level: n and the rounded share never married (after trimming)."""
    return prof.rate_profile(
        persons(spark, data_dir),
        "education",
        {"bachelor_rate": matches("marital_status", "Never-married", "trimmed")},
        order="size",
    )


def top_bachelor_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five education levels with the highest rounded share stored exactly ' Never-married'."""
    return prof.rate_profile(
        persons(spark, data_dir),
        "education",
        {"bachelor_rate": matches("marital_status", " Never-married", "exact")},
        with_n=False,
        order="rate",
        top=5,
    )


def top_divorced_rate_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five occupations with the highest rounded share stored exactly ' Divorced'."""
    return prof.rate_profile(
        persons(spark, data_dir),
        "occupation",
        {"divorced_rate": matches("marital_status", " Divorced", "exact")},
        with_n=False,
        order="rate",
        top=5,
    )


def high_income_by_occupation(df: DataFrame) -> DataFrame:
    return prof.rate_profile(
        df,
        "occupation",
        {"plus_50k": matches("income", HIGH_INCOME, "exact")},
        digits=None,
        with_n=False,
        order="rate",
    )


def high_income_rate_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupation, the unrounded share with income exactly ' >50K', highest first."""
    return high_income_by_occupation(persons(spark, data_dir))


def high_income_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of the per-occupation shares."""
    rates = high_income_by_occupation(persons(spark, data_dir))
    return prof.value_summary(rates, "plus_50k")


def age_education_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of age and education_num as typed doubles."""
    return prof.describe(persons(spark, data_dir), ["age", "education_num"])


def all_category_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact ' >50K' share for every categorical column and stored value."""
    return prof.category_target_rates(
        persons(spark, data_dir),
        CATEGORY_COLUMNS_WITH_AREA,
        matches("income", HIGH_INCOME, "exact"),
    )


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, stddev, extremes and exact interpolated quartiles per numeric column."""
    return prof.numeric_summary(persons(spark, data_dir), NUMERIC_COLUMNS)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per numeric column in one aggregate pass."""
    return prof.approx_quartiles(persons(spark, data_dir), NUMERIC_COLUMNS)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stored values per categorical column, to size encoders."""
    return prof.approx_distinct_counts(persons(spark, data_dir), CATEGORY_COLUMNS_WITH_AREA)


def encoder_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input column: nulls and '?' markers the encoder or assembler cannot take."""
    columns = [name for name, _ in CENSUS_FIELDS]
    strings = [name for name, kind in CENSUS_FIELDS if kind == "string"]
    return prof.null_and_unknown_counts(persons(spark, data_dir), columns, strings)


def padding_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exact, trimmed, prefix and contains tests each stored marital spelling passes."""
    m = "marital_status"
    counts = persons(spark, data_dir).groupBy(m).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        m,
        "n",
        matches(m, "Married-", "prefix").alias("is_married"),
        matches(m, "widow", "contains").alias("is_widow"),
        matches(m, "Divorced", "trimmed").alias("is_divorced"),
        matches(m, "Separated", "trimmed").alias("is_separated"),
        matches(m, "Never-married", "trimmed").alias("is_never_married"),
        matches(m, " Divorced", "exact").alias("is_divorced_exact"),
        matches(m, " Never-married", "exact").alias("is_never_married_exact"),
    )


def income_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored income spelling with its row count, binary label and share of the table."""
    df = persons(spark, data_dir)
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = df.groupBy("income").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "income",
        "n",
        income_label("income").alias("label"),
        (F.col("n").cast("double") / total).alias("share"),
    )


def census_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of unchanged census records to eyeball the table."""
    return persons(spark, data_dir).limit(n)


def profile_view_query(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Register the occupation marital profile as a view and read a few rows back by SQL."""
    register_view(marital_profile(persons(spark, data_dir), "occupation"), PROFILE_VIEW)
    return spark.sql(f"SELECT * FROM {PROFILE_VIEW} LIMIT {int(n)}")


# ---------------------------------------------------------------------------------------
# The same results in SQL, for DuckDB over a view named ``persons``.  A share k/n rounded
# half up to two decimals is written floor((200k + n) / (2n)) / 100; ltrim(x, ' ') removes
# leading spaces only.

_MARITAL_RATES_SQL = """
    floor((200 * sum(CASE WHEN starts_with(ltrim(marital_status, ' '), 'Married-') THEN 1 ELSE 0 END) + count(*))
          / (2 * count(*))) / 100 AS married_rate,
    floor((200 * sum(CASE WHEN contains(lower(marital_status), 'widow') THEN 1 ELSE 0 END) + count(*))
          / (2 * count(*))) / 100 AS widow_rate,
    floor((200 * sum(CASE WHEN ltrim(marital_status, ' ') = 'Divorced' THEN 1 ELSE 0 END) + count(*))
          / (2 * count(*))) / 100 AS divorce_rate,
    floor((200 * sum(CASE WHEN ltrim(marital_status, ' ') = 'Separated' THEN 1 ELSE 0 END) + count(*))
          / (2 * count(*))) / 100 AS separated_rate,
    floor((200 * sum(CASE WHEN ltrim(marital_status, ' ') = 'Never-married' THEN 1 ELSE 0 END) + count(*))
          / (2 * count(*))) / 100 AS bachelor_rate"""

MARITAL_RATE_PROFILE_SQL = f"""
SELECT occupation, count(*) AS n,{_MARITAL_RATES_SQL}
FROM persons GROUP BY occupation ORDER BY n DESC, occupation
"""

AREA_MARITAL_RATE_PROFILE_SQL = f"""
SELECT area_code, count(*) AS n,{_MARITAL_RATES_SQL}
FROM persons GROUP BY area_code ORDER BY n DESC, area_code
"""

BACHELOR_RATE_BY_EDUCATION_SQL = """
SELECT education, count(*) AS n,
       floor((200 * sum(CASE WHEN ltrim(marital_status, ' ') = 'Never-married' THEN 1 ELSE 0 END) + count(*))
             / (2 * count(*))) / 100 AS bachelor_rate
FROM persons GROUP BY education ORDER BY n DESC, education
"""

TOP_BACHELOR_RATE_BY_EDUCATION_SQL = """
SELECT education,
       floor((200 * sum(CASE WHEN marital_status = ' Never-married' THEN 1 ELSE 0 END) + count(*))
             / (2 * count(*))) / 100 AS bachelor_rate
FROM persons GROUP BY education
ORDER BY bachelor_rate DESC, education ASC NULLS LAST LIMIT 5
"""

TOP_DIVORCED_RATE_BY_OCCUPATION_SQL = """
SELECT occupation,
       floor((200 * sum(CASE WHEN marital_status = ' Divorced' THEN 1 ELSE 0 END) + count(*))
             / (2 * count(*))) / 100 AS divorced_rate
FROM persons GROUP BY occupation
ORDER BY divorced_rate DESC, occupation ASC NULLS LAST LIMIT 5
"""

HIGH_INCOME_RATE_BY_OCCUPATION_SQL = """
SELECT occupation, avg(CASE WHEN income = ' >50K' THEN 1 ELSE 0 END) AS plus_50k
FROM persons GROUP BY occupation ORDER BY plus_50k DESC, occupation
"""

HIGH_INCOME_RATE_SUMMARY_SQL = """
WITH r AS (
  SELECT occupation, avg(CASE WHEN income = ' >50K' THEN 1 ELSE 0 END) AS plus_50k
  FROM persons GROUP BY occupation)
SELECT count(plus_50k) AS count, avg(plus_50k) AS mean, stddev_samp(plus_50k) AS std,
       min(plus_50k) AS min,
       quantile_cont(plus_50k, 0.25) AS q25, quantile_cont(plus_50k, 0.5) AS q50,
       quantile_cont(plus_50k, 0.75) AS q75, max(plus_50k) AS max
FROM r
"""

AGE_EDUCATION_DESCRIBE_SQL = """
SELECT 'count' AS summary, count(age)::DOUBLE AS age, count(education_num)::DOUBLE AS education_num FROM persons
UNION ALL SELECT 'mean', avg(age), avg(education_num) FROM persons
UNION ALL SELECT 'stddev', stddev_samp(age), stddev_samp(education_num) FROM persons
UNION ALL SELECT 'min', min(age), min(education_num) FROM persons
UNION ALL SELECT 'max', max(age), max(education_num) FROM persons
"""

ALL_CATEGORY_TARGET_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n,
       avg(CASE WHEN income = ' >50K' THEN 1 ELSE 0 END) AS plus_50k
FROM persons GROUP BY {c}"""
    for c in CATEGORY_COLUMNS_WITH_AREA
)

NUMERIC_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_values,
       avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM persons"""
    for c in NUMERIC_COLUMNS
)

ENCODER_INPUT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
       count(*) - count({name}) AS null_count,
       {f"sum(CASE WHEN trim({name}, ' ') = '?' THEN 1 ELSE 0 END)" if kind == 'string' else '0'}::BIGINT
         AS unknown_count,
       (SELECT count(*) FROM persons WHERE {' OR '.join(f'{n} IS NULL' for n, _ in CENSUS_FIELDS)})
         AS rows_with_any_null
FROM persons"""
    for name, kind in CENSUS_FIELDS
)

PADDING_MATCH_AUDIT_SQL = """
SELECT marital_status, count(*) AS n,
       coalesce(starts_with(ltrim(marital_status, ' '), 'Married-'), false) AS is_married,
       coalesce(contains(lower(marital_status), 'widow'), false) AS is_widow,
       coalesce(ltrim(marital_status, ' ') = 'Divorced', false) AS is_divorced,
       coalesce(ltrim(marital_status, ' ') = 'Separated', false) AS is_separated,
       coalesce(ltrim(marital_status, ' ') = 'Never-married', false) AS is_never_married,
       coalesce(marital_status = ' Divorced', false) AS is_divorced_exact,
       coalesce(marital_status = ' Never-married', false) AS is_never_married_exact
FROM persons GROUP BY marital_status
"""

INCOME_CLASS_BALANCE_SQL = """
SELECT income, count(*) AS n,
       CASE WHEN income IS NULL THEN NULL
            WHEN regexp_replace(replace(income, ' ', ''), '\\.$', '') = '>50K' THEN 1.0
            ELSE 0.0 END AS label,
       count(*) / (SELECT count(*) FROM persons)::DOUBLE AS share
FROM persons GROUP BY income
"""
