"""Quantiles by group and several columns at once against NumPy."""

import numpy as np
from pyspark.sql import functions as F

from scrubline.operators.fences import fences_by_group
from scrubline.operators.stats import column_medians, group_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_quantiles_of_groups_equal_numpy(spark):
    draw = np.random.default_rng(4)
    groups = {f"g{n}": draw.normal(0, 50, n).round(1) for n in (1, 2, 3, 4, 5, 6, 7, 10, 101)}
    groups |= {"hot": draw.normal(100, 5, 60_000), "few": draw.choice([1.0, 2.0, 9.5], 30_000), "same": np.full(5_000, 7.0)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "group string, v double").repartition(5)
    for accuracy in (10_000, 100):
        got = {r["group"]: (r["n"], r["q"]) for r in group_quantiles(df, PROBS, accuracy).collect()}
        assert got == {g: (len(v), [float(x) for x in np.quantile(v, PROBS)]) for g, v in groups.items()}


def test_groups_with_and_without_brackets_agree(spark):
    draw = np.random.default_rng(5)
    groups = {"one": [3.0], "two": [1.0, 8.0], "ties": draw.choice([1.0, 2.0, 9.5], 500), "wide": draw.normal(0, 50, 5_000)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "group string, v double").repartition(3)
    for small in (0, 100, 10_000):
        got = {r["group"]: (r["n"], r["q"]) for r in group_quantiles(df, PROBS, 50, small).collect()}
        assert got == {g: (len(v), [float(x) for x in np.quantile(v, PROBS)]) for g, v in groups.items()}


def test_rows_are_not_dealt_by_group_or_multiplied(spark):
    """Only brackets travel to the rows, however large the table is thought to be."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
        for group in (F.lit(0), F.col("g")):
            plan = group_quantiles(rows.select(group.alias("group"), "v"), [0.25])._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_medians_of_columns_come_together(spark):
    df = spark.createDataFrame([(1.0, 5, None), (float("nan"), 6, None), (4.0, 9, None), (None, None, None)], "a double, b int, c double")
    assert column_medians(df, ["a", "b", "c"]) == {"a": 2.5, "b": 6.0}


def test_fence_of_each_group(spark):
    rows = [("x", float(v)) for v in (1, 2, 3, 4, 100)] + [("y", None), ("y", 5.0), (None, 9.0), ("z", None)]
    df = spark.createDataFrame(rows, "p string, v double")
    assert [tuple(r) for r in fences_by_group(df, "p", "v").collect()] == [
        ("x", 2.0, 4.0, -1.0, 7.0, 5, 1), ("y", 5.0, 5.0, 5.0, 5.0, 2, 0), ("z", None, None, None, None, 1, 0)]
