"""Operators on small hand-made tables, including odd rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from scrubline.operators import missing as mv
from scrubline.operators import quality, reports
from scrubline.operators.casting import enforce_types
from scrubline.operators.dedup import dedup_keep_first, mark_first_lines
from scrubline.operators.outliers import iqr_fence, remove_outliers
from scrubline.operators.stats import exact_median, exact_quantiles, order_statistics


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dedup_keeps_first_in_order_and_groups_null_keys(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("a", 3, 3), (None, 4, 4), (None, 5, 5)],
                               "k string, v int, o int")
    out = dedup_keep_first(df, "k", order_by=["o"])
    assert sorted(rows(out, "v")) == [(1,), (2,), (4,)]
    assert dedup_keep_first(out, "k", order_by=["o"]).count() == 3
    counts = quality.duplicate_count(df.drop("o"), ["k"]).first()
    assert counts["duplicates"] == 2 and counts["distinct_keys"] == 3


def test_dedup_needs_an_order(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(ValueError):
        dedup_keep_first(df, "k", order_by=[])


def test_mark_first_lines_splits_exact_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3)], "order_id string, o int")
    out = mark_first_lines(df, "order_id", ["o"])
    assert sorted(rows(out, "order_id", "o", "is_first"), key=repr) == sorted(
        [("a", 1, True), ("a", 1, False), ("a", 2, False), (None, 3, True)], key=repr)


def test_mean_fill_ignores_nan_and_rounds(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (None,), (float("nan"),)], "x double")
    value = mv.fill_value(df, "x", "mean")
    assert value == 1.67
    assert [r[0] for r in mv.fill_missing(df, "x", value).collect()] == [1.0, 2.0, 2.0, 1.67, 1.67]


def test_median_fill_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    value = mv.fill_value(df, "x", "median")
    assert value == 2.5
    out = mv.fill_missing(df, "x", value)
    assert dict(out.dtypes)["x"] == "double"
    assert out.where(F.col("x") == 2.5).count() == 1


def test_mode_fill_prefers_smallest_on_tie(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None]], "s string")
    assert mv.fill_value(df, "s", "mode") == "a"


def test_literal_fill_keeps_fraction_and_rejects_wrong_type(spark):
    df = spark.createDataFrame([(1,), (None,)], "x bigint")
    assert [r[0] for r in mv.fill_missing(df, "x", 9.5).collect()] == [1.0, 9.5]
    with pytest.raises(TypeError):
        mv.fill_missing(df, "x", "nine")
    s = spark.createDataFrame([("a",), (None,)], "s string")
    with pytest.raises(TypeError):
        mv.fill_missing(s, "s", 3)


def test_strategy_order_matters(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (None, 90.0), (1, None)], "d int, x double")
    out, _ = mv.apply_strategy(df, {"d": "drop", "x": "mean"})
    assert sorted(r["x"] for r in out.collect()) == [10.0, 15.0, 20.0]
    out2, _ = mv.apply_strategy(df, {"x": "mean", "d": "drop"})
    assert sorted(r["x"] for r in out2.collect()) == [10.0, 20.0, 40.0]


def test_all_missing_column_is_left_alone(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    out, steps = mv.apply_strategy(df, {"x": "median"})
    assert out.where(F.col("x").isNull()).count() == 2
    assert steps[0].nulls == 0


def test_iqr_fence_keeps_ends_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,), (None,)], "x double")
    fence = iqr_fence(df, "x")
    assert (fence.lower, fence.upper) == (-1.0, 7.0)
    assert remove_outliers(df, "x", fence).count() == 6
    df2 = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    assert remove_outliers(df2, "x", iqr_fence(df2, "x")).count() == 5


def test_given_lower_bound_is_honoured(spark):
    df = spark.createDataFrame([(-1.0,), (2.0,), (3.0,), (4.0,), (7.0,)], "x double")
    fence = iqr_fence(df, "x", lower=0)
    assert fence.lower == 0.0
    assert sorted(r[0] for r in remove_outliers(df, "x", fence).collect()) == [2.0, 3.0, 4.0, 7.0]
    with pytest.raises(ValueError):
        iqr_fence(df, "x", method="zscore")


def test_order_statistics_agree_with_sorting_beyond_the_small_path(spark):
    import random

    rng = random.Random(7)
    values = [round(rng.uniform(-50, 50), 2) for _ in range(5000)] + [3.0] * 700
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = [0, 1, 2499, 2850, 5699]
    got = order_statistics(df, len(values), ranks, small=100, accuracy=200)
    ordered = sorted(values)
    assert got == {r: ordered[r] for r in ranks}
    (q1, q3), n = exact_quantiles(df, "v", [0.25, 0.75])
    import numpy as np
    assert n == len(values)
    assert (q1, q3) == tuple(float(x) for x in np.percentile(values, [25, 75]))
    assert exact_median(df, "v")[0] == float(np.median(values))


def test_casts_are_all_or_nothing(spark):
    df = spark.createDataFrame([(9.5, 1.0, "1"), (-9.5, None, "x")], "a double, b double, c string")
    out, outcomes = enforce_types(df, {"a": "int64", "b": "int64", "c": "int64", "zz": "int64"})
    assert [r["a"] for r in out.collect()] == [9, -9]
    assert dict(out.dtypes)["b"] == "double" and dict(out.dtypes)["c"] == "string"
    assert [o.cast for o in outcomes] == [True, False, False]
    out2, outcomes2 = enforce_types(df, {"b": "Int64"})
    assert outcomes2[0].cast and dict(out2.dtypes)["b"] == "bigint"


def test_region_report_skips_null_groups_and_sums_to_zero(spark):
    df = spark.createDataFrame([("A", 10.0), ("B", None), (None, 5.0)], "region string, net_revenue double")
    assert rows(reports.revenue_by_region(df), "region", "net_revenue") == [("A", 10.0), ("B", 0.0)]


def test_totals_row_uses_unweighted_means(spark):
    df = spark.createDataFrame([("A", "1", 10.0, 10.0, 4.0), ("A", "2", 20.0, 20.0, 4.0), ("A", "3", 30.0, 30.0, 4.0),
                                ("B", "4", 100.0, 100.0, 2.0)],
                               "region string, order_id string, revenue double, net_revenue double, customer_rating double")
    out = reports.regional_totals(df).collect()
    assert [r["region"] for r in out] == ["B", "A", "TOTAL"]
    total = out[-1]
    assert (total["net_revenue"], total["avg_order_value"], total["avg_rating"], total["orders"]) == (160.0, 60.0, 3.0, 4)


def test_zero_units_give_null_revenue_per_unit(spark):
    df = spark.createDataFrame([("P", "1", 0, 10.0, 5.0)],
                               "product string, order_id string, quantity bigint, net_revenue double, discount_pct double")
    assert reports.product_performance(df).first()["revenue_per_unit"] is None


def test_months_without_orders_are_absent(spark):
    df = spark.createDataFrame([(datetime.date(2024, 1, 5), 1.0), (datetime.date(2024, 3, 1), 2.0),
                                (datetime.date(2025, 1, 9), 3.0)], "date date, net_revenue double")
    assert [r[0] for r in reports.monthly_revenue(df).collect()] == ["2024-01", "2024-03", "2025-01"]


def test_top_value_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 1.0)], "k string, net_revenue double")
    assert reports.top_value(df, "k").first()["top_value"] == "a"


def test_top_reps_limit_and_flag(spark):
    data = [(f"rep {i:02d}", float(i)) for i in range(12)]
    df = spark.createDataFrame(data, "sales_rep string, net_revenue double")
    out = reports.top_reps(df).collect()
    assert [r["sales_rep"] for r in out] == [f"rep {i:02d}" for i in range(11, 3, -1)]
    assert [r["top_performer"] for r in out] == [True] + [False] * 7


def test_format_measures_rounds_half_even(spark):
    df = spark.createDataFrame([(1234.5, 1234567, -2.5, "N", "P", 2.995)],
                               "total_net_revenue double, orders bigint, avg_net_revenue double, "
                               "top_region string, top_product string, avg_rating double")
    r = reports.format_measures(df).first()
    assert (r["total_revenue_text"], r["orders_text"], r["avg_order_text"]) == ("$1,234", "1,234,567", "-$2")


def test_display_headers_labels():
    assert reports.display_label("avg_order_value") == "Avg Order Value"
