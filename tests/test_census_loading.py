"""Loading raw census upload lines: SQL parity, table replacement and a CSV file round trip."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tallyml.plans import census_loading as cl
from tallyml.sources import census_csv
from tallyml.sources.tables import CENSUS_FIELDS, replace_external_table

from sql_compare import assert_same_rows


def test_load_matches_sql(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        assert_same_rows(cl.census_csv_load(spark, data_dir), data_dir, cl.CENSUS_CSV_LOAD_SQL)


def test_rejects_match_sql(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        assert_same_rows(cl.census_load_rejects(spark, data_dir), data_dir,
                         cl.CENSUS_LOAD_REJECTS_SQL)


def test_rerun_replaces_and_drop_keeps_files(spark, sf_small):
    first = cl.census_csv_load(spark, sf_small).count()
    again = cl.census_csv_load(spark, sf_small).count()
    assert first == again == spark.table(cl.CENSUS_TABLE).count()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {cl.CENSUS_TABLE}").where(
        "col_name = 'Location'").first().data_type
    spark.sql(f"DROP TABLE {cl.CENSUS_TABLE}")
    assert spark.read.parquet(location).count() == first


def test_field_rules(spark):
    # made-up upload lines covering the dirt the parser must handle
    lines = [
        ("f.csv", 1, "age,workclass,fnlwgt,education,education_num,marital_status,occupation,"
                     "relationship,race,sex,capital_gain,capital_loss,hours_per_week,"
                     "native_country,income"),
        ("f.csv", 2, "39, Private, 77516, Bachelors, 13, Never-married, Adm, Own, White, Male,"
                     " 0, 0, 40.0, Country, <=50K"),
        ("f.csv", 3, ""),
        ("f.csv", 4, " 4O, ?, n/a, X, 3.1.4, M, O, R, W, F, 12abc, --, unknown, C, >50K"),
        ("f.csv", 5, "50, short line"),
        ("f.csv", 6, "50, a, 1, b, 2, c, d, e, f, g, 3, 4, 5, h, i, note-123"),
        ("g.csv", 1, "22, first line of a headerless file, 1, , , , , , , , , , , , "),
        ("g.csv", 2, "a prose line without any separator at all"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {(r.file_name, r.line_no): r for r in census_csv.parse_lines(df).collect()}
    assert set(rows) == {("f.csv", 2), ("f.csv", 4), ("f.csv", 5), ("f.csv", 6), ("g.csv", 2)}
    r = rows[("f.csv", 2)]
    assert (r.age, r.workclass, r.hours_per_week, r.income) == (39.0, " Private", 40.0, " <=50K")
    r = rows[("f.csv", 4)]
    assert r.age is None and r.fnlwgt is None and r.education_num is None
    assert r.workclass == " ?" and r.capital_gain is None and r.hours_per_week is None
    r = rows[("f.csv", 5)]
    assert r.age == 50.0 and r.workclass == " short line" and r.income is None
    r = rows[("f.csv", 6)]
    assert r.income == " i" and r.hours_per_week == 5.0
    r = rows[("g.csv", 2)]
    assert r.age is None and r.workclass is None
    rejects = {(x.file_name, x.line_no): x.reason for x in census_csv.rejected_lines(df).collect()}
    assert rejects == {("f.csv", 4): "bad_number", ("f.csv", 5): "field_count",
                       ("f.csv", 6): "field_count", ("g.csv", 2): "field_count"}


def test_csv_file_round_trip(spark, sf_small):
    lines = cl.census_lines(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="census-csv-")
    files = [r.file_name for r in lines.select("file_name").distinct().limit(4).collect()]
    for name in files:
        text = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(text) + "\n")
    from_files = census_csv.read_census_csv(spark, folder, header=True)
    from_lines = census_csv.parse_lines(lines.where(F.col("file_name").isin(files))).drop(
        "file_name", "line_no")
    assert from_files.columns == [n for n, _ in CENSUS_FIELDS]
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0


def test_external_table_replacement(spark):
    folder = tempfile.mkdtemp(prefix="ext-table-")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    first = replace_external_table(a, "ext_probe", os.path.join(folder, "t"))
    first_files = set(first.inputFiles())
    t = replace_external_table(b, "ext_probe", os.path.join(folder, "t"))
    assert [r.x for r in t.collect()] == [3]
    # the earlier version is left in place, untouched
    assert all(os.path.exists(f.removeprefix("file:")) for f in first_files)


def test_number_before_a_carriage_return_is_no_number(spark):
    from tallyml.sources.census_csv import PLAIN_DECIMAL
    row = spark.createDataFrame([("12", "12\r")], "a string, b string").selectExpr(
        *[f"{c} rlike '{PLAIN_DECIMAL}'".replace("\\", "\\\\") for c in "ab"]).first()
    assert tuple(row) == (True, False)


def test_quotes_in_csv_files_are_text(spark, tmp_path):
    """An opening quote does not swallow the commas behind it (made-up line)."""
    from tallyml.sources.census_csv import read_census_csv

    line = '39, "Private, 77516, "Ba"chelors", 13' + ", x" * 5 + ", 0, 0, 40, Here, <=50K"
    (tmp_path / "upload.csv").write_text(f"header\n{line}\n")
    row = read_census_csv(spark, str(tmp_path)).first()
    assert (row.age, row.workclass, row.fnlwgt, row.education) == (39.0, ' "Private', 77516.0, ' "Ba"chelors"')


def test_csv_lines_of_spaces_are_records_and_large_files_lose_one_header(spark, tmp_path):
    """Made-up files: one with a line of spaces, one headed by an empty line, one read in several splits."""
    from tallyml.sources.census_csv import read_census_csv

    (tmp_path / "a.csv").write_text("header\n   \n\n1,x\n")
    (tmp_path / "b.csv").write_text("\n2,x\n")
    (tmp_path / "c.csv").write_text("header\n" + "3,long\n" * 5000)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        rows = read_census_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 3
        found = {(r.age, r.workclass): r["count"] for r in rows.groupBy("age", "workclass").count().collect()}
        assert found == {(None, None): 1, (1.0, "x"): 1, (2.0, "x"): 1, (3.0, "long"): 5000}
        assert read_census_csv(spark, str(tmp_path), header=False).count() == 5005
    finally:
        spark.conf.set(size, before)


def test_a_filter_on_fields_does_not_split_lines_again(spark):
    lines = spark.createDataFrame([("f", 2, "39, State-gov"), ("f", 3, ", Private")], "file_name string, line_no long, line string")
    kept = census_csv.parse_lines(lines).where("age IS NOT NULL AND workclass IS NOT NULL")
    assert [(r.age, r.workclass) for r in kept.collect()] == [(39.0, " State-gov")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
