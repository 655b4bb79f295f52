"""Headline figures, workbook tables, cast reports, injected faults and learned risk against plain Python."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from scrubline import jobs, snapshots
from scrubline.operators import inject, models, reports


def test_headline_figures(spark):
    rows = [("N", "a", 10.0, 4.0), ("N", "b", None, None), ("S", "b", 30.5, 1.0), (None, "a", 25.0, 3.0)]
    df = spark.createDataFrame(rows, "region string, product string, net_revenue double, customer_rating double")
    assert tuple(reports.kpis(df).first()) == (65.5, 4, 65.5 / 3, "S", "a", 8 / 3)
    assert tuple(reports.kpis(df.limit(0)).first()) == (0.0, 0, None, None, None, None)
    assert reports.kpis(df)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1  # the rows are read once


def test_workbook_tables_are_labelled_and_counted(spark, sf_small):
    sheets = {r.sheet: r.rows for r in jobs.report_export(spark, sf_small).collect()}
    root = jobs.published_at(spark, sf_small, "workbook")
    clean = jobs.clean_orders(spark, sf_small)
    assert sheets["Cleaned Data"] == clean.count() and sheets["Monthly Trend"] == reports.monthly_trend(clean).count()
    table = snapshots.read(spark, root, "regional_summary")
    assert table.columns == ["Region", "Orders", "Total Revenue", "Net Revenue", "Avg Order Value", "Avg Rating"]
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, reports.regional_totals(clean).collect()))


def test_refused_casts_are_reported(spark, sf_small):
    jobs.enforce_types(spark, sf_small)
    report = {r.column_name: r for r in spark.read.parquet(jobs.enforce_types_report_path(spark, sf_small)).collect()}
    absent = jobs.landed_orders(spark, sf_small).where("quantity IS NULL OR isnan(quantity)").count()
    assert absent and not report["quantity"].cast and str(absent) in report["quantity"].reason
    assert not report["customer_rating"].cast and report["src_line"].cast


def test_sentinels_and_copies_come_in_exact_numbers_from_all_values(spark):
    df = spark.range(3000).select(F.format_string("o%d", "id").alias("order_id"), F.col("id").cast("double").alias("revenue"), F.col("id").alias("tag"))
    changed = inject.inject_sentinels(df, 5, "revenue", 300).join(df.withColumnRenamed("revenue", "was"), "order_id").where("NOT revenue <=> was")
    assert changed.count() == 300 and {r[0] for r in changed.select("revenue").distinct().collect()} == {None, -999.0, 99999.0}
    out = inject.inject_duplicates(df, 5, 2500, redrawn=["tag"])
    copies = out.where("copy")
    assert out.where("NOT copy").drop("copy").exceptAll(df).count() == 0 and out.count() == 5500
    assert copies.join(df.withColumnRenamed("tag", "own"), ["order_id", "revenue"]).count() == copies.select("order_id").distinct().count() == 2500
    # So many draws with replacement hit about 1700 of 3000 values.
    assert 1600 < copies.select("tag").distinct().count() < 1800
    assert copies.exceptAll(inject.inject_duplicates(df.repartition(7), 5, 2500, redrawn=["tag"]).where("copy")).count() == 0


def test_risk_follows_what_cancels_orders(spark):
    draw = random.Random(2)
    # Made-up orders: cash orders are often cancelled, others rarely.
    rows = [(f"O{i}", draw.choice([" CASH", "Card"]), i % 20 + 1) for i in range(3000)]
    terms = spark.createDataFrame([(o, "Store", p, d, None, 0, 0) for o, p, d in rows],
                                  "order_id string, channel string, payment_method string, promised_days long, backorder boolean, earlier_orders long, earlier_cancelled long")
    history = spark.createDataFrame([(o, "Cancelled" if draw.random() < (0.8 if "C" == p[1] else 0.1) else "Completed") for o, p, _ in rows] + [("O1x", "Pending")], "order_id string, status string")
    model, quality = models.train_cancellation(history, terms)
    assert quality.first()["area_under_roc"] > 0.75 and quality.first()["log_loss"] < 0.55
    landed = spark.createDataFrame([("o0 ",), ("new",)], "order_id string")
    assert all(0 < r.cancel_probability < 1 for r in models.score_cancellation(model, models.cancellation_features(landed, terms)).collect())
    risk = {r.payment_method: r.p for r in models.score_cancellation(model, models.cancellation_features(history, terms)).groupBy("payment_method").agg(F.avg("cancel_probability").alias("p")).collect()}
    assert risk["Cash"] > 0.7 > 0.2 > risk["Card"]


def test_risk_can_be_learned_after_a_table_was_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("id").alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up orders, every third one cancelled.
    history = spark.createDataFrame([(f"O{i}", "Completed" if i % 3 else "Cancelled") for i in range(90)], "order_id string, status string")
    terms = spark.createDataFrame([(f"O{i}", "Store" if i % 3 else "Phone", "Card", 5, False, 0, 0) for i in range(90)],
                                  "order_id string, channel string, payment_method string, promised_days long, backorder boolean, earlier_orders long, earlier_cancelled long")
    _, quality = models.train_cancellation(history, terms)
    assert quality.first()["area_under_roc"] == 1.0


def test_forecast_goes_on_along_the_trend(spark):
    rows = [("N", dt.date(2024, m, 3), 100.0 * m) for m in range(1, 13)] + [("S", dt.date(2024, 12, 1), 7.0)]
    out = models.forecast_monthly(spark.createDataFrame(rows, "region string, date date, net_revenue double"), horizon=2).collect()
    assert [(r.region, r.month, r.forecast_net_revenue) for r in out] == [("N", "2025-01", 1300.0), ("N", "2025-02", 1400.0), ("S", "2025-01", 7.0), ("S", "2025-02", 7.0)]
