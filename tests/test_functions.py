"""Column expressions: text, rounding and dates."""

import datetime

from pyspark.sql import functions as F

from scrubline.functions.dates import parse_iso_date
from scrubline.functions.numeric import r2
from scrubline.functions.text import standardise_label


def test_standardise_label_cases(spark):
    values = [" north", "EAST ", "o'neil", "3rd ave", "\tWEST\n", " NONE ", None, "South", "",
              "usb-c HUB", "4k", "kids' tablet", "North　", " east ", "ulric ÅKERLUND"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(standardise_label("s")).collect()]
    assert got == ["North", "East", "O'Neil", "3Rd Ave", "West", None, None, "South", "",
                   "Usb-C Hub", "4K", "Kids' Tablet", "North", "East", "Ulric Åkerlund"]


def test_standardise_label_matches_python_title(spark):
    samples = ["mIxEd-case o'brien", "ÉCOLE élève", "x1y2z", "ab\tcd", "ß-straße", "ĳssel"]
    df = spark.createDataFrame([(v,) for v in samples], "s string")
    got = [r[0] for r in df.select(standardise_label("s")).collect()]
    assert got == [v.strip().title() for v in samples]


def test_labels_with_nothing_to_change_keep_their_text(spark):
    from scrubline.functions.text import TITLED

    right = ["North", "Wi-Fi Kit", "Emrik O'Fenwick", "4K Monitor (2)", "A B", "X1Y2", ""]
    wrong = ["NOrth", "wi-Fi", "Wi-fi", "AB", "x", "O'neil", "Åkerlund", "North\t", "North\n"]
    df = spark.createDataFrame([(v,) for v in [*right, *wrong]], "s string")
    rows = df.select("s", standardise_label("s").alias("label"), F.col("s").rlike(TITLED).alias("titled")).collect()
    assert [r["s"] for r in rows if r["titled"]] == right
    assert [r["label"] for r in rows] == [v.strip().title() for v in [*right, *wrong]]


def test_half_even_rounding_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (0.125,), (8.345,), (-0.001,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [1.01, 0.55, 0.12, 8.35, 0.0]


def test_strict_iso_dates(spark):
    texts = ["2024-02-29", "2024-02-30", "junk", "03/04/2024", None, "2024-1-5",
             "2024-01-05 00:00:00", " 2024-01-05", "2024-01-05\n", "", "0000-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [datetime.date(2024, 2, 29)] + [None] * 10


def test_month_name_and_quarter(spark):
    from scrubline.operators.derive import derive_calendar

    df = spark.createDataFrame([(datetime.date(2024, 11, 23),), (None,)], "date date")
    rows = derive_calendar(df).collect()
    assert (rows[0]["year"], rows[0]["month"], rows[0]["quarter"]) == (2024, "November", "Q4")
    assert (rows[1]["year"], rows[1]["month"], rows[1]["quarter"]) == (None, None, None)


def test_net_revenue_spot_values(spark):
    from scrubline.operators.derive import derive_net_revenue

    df = spark.createDataFrame([(1935.25, 10.4), (2607.42, 1.2), (-999.0, 21.4), (1995.0, 11.5),
                                (float("nan"), 1.0), (None, 1.0)], "revenue double, discount_pct double")
    got = [r[0] for r in derive_net_revenue(df).select("net_revenue").collect()]
    assert got == [1733.98, 2576.13, -785.21, 1765.58, None, None]
