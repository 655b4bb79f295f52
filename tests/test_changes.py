"""Versions, restated months, change feeds and charted series on small rows."""

import datetime as dt

from scrubline.operators import changes, cube


def day(text):
    return dt.datetime.fromisoformat(text)


def test_versions_follow_changed_values_only(spark):
    rows = [
        ("a", "North", 5.0, "2024-01-01", "f1", 2), ("a", " north ", 5.0, "2024-02-01", "f2", 2),
        ("a", "South", 5.0, "2024-03-01", "f3", 9), ("a", "East", 5.0, "2024-03-01", "f3", 10), ("a", "East", 5.0, "2024-03-01", "f3", 10),
        ("a", "East", None, "2024-04-01", "f4", 2), ("a", "East", float("nan"), "2024-05-01", "f5", 2), ("b", None, None, "2024-01-01", "f1", 3),
        (None, "North", 1.0, "2024-01-01", "f1", 4)]
    df = spark.createDataFrame([(o, r, d, day(t), f, n) for o, r, d, t, f, n in rows],
                               "order_id string, region string, discount_pct double, loaded_at timestamp_ntz, src_file string, src_line long")
    got = changes.order_versions(df, ["region", "discount_pct"], ["region"]).orderBy("order_id", "version").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, "North", 5.0, day("2024-01-01"), day("2024-03-01"), False),
        ("a", 2, "East", 5.0, day("2024-03-01"), day("2024-04-01"), False),
        ("a", 3, "East", None, day("2024-04-01"), None, True),
        ("b", 1, None, None, day("2024-01-01"), None, True)]


def test_months_are_restated_until_the_latest_landing(spark):
    rows = [("2024-01-05", "2024-01-06", 10.0), ("2024-01-07", "2024-03-01", 30.0), ("2024-03-02", "2024-03-02", None), ("2024-02-10", "2024-01-31", 5.0)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d), day(t), n) for d, t, n in rows], "date date, loaded_at timestamp_ntz, net_revenue double")
    assert sorted(tuple(r) for r in changes.restated_months(df).collect()) == [
        ("2024-01", "2024-01", 1, 10.0, 0.25), ("2024-01", "2024-02", 1, 10.0, 0.25), ("2024-01", "2024-03", 2, 40.0, 1.0),
        ("2024-02", "2024-02", 1, 5.0, 1.0), ("2024-02", "2024-03", 1, 5.0, 1.0), ("2024-03", "2024-03", 1, 0.0, None)]


def test_changes_turn_one_table_into_the_other(spark):
    schema = "order_id string, a int, b string"
    before = spark.createDataFrame([("x", 1, "u"), ("y", 2, None), (None, 3, "w"), ("gone", 4, "v")], schema)
    after = spark.createDataFrame([("x", 1, "u"), ("y", None, "t"), (None, 5, "w"), ("new", 6, None)], schema)
    got = {r.order_id: tuple(r)[1:] for r in changes.table_changes(before, after).collect()}
    assert got == {"y": ("changed", ["a", "b"], None, "t"), None: ("changed", ["a"], 5, "w"), "gone": ("removed", None, 4, "v"), "new": ("added", None, 6, None)}


def test_charted_series_come_from_one_pass_and_equal_the_reports(spark):
    from scrubline.operators import reports

    rows = [(f"o{i}", dt.date(2024, 1 + i % 3, 1), ["N", "S", None][i % 3], f"p{i % 4}", f"rep{i % 11}", ["Open", None][i % 2], float(i) if i % 5 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "order_id string, date date, region string, product string, sales_rep string, status string, net_revenue double")
    got = {}
    for r in cube.charted_reports(df).collect():
        got.setdefault(r.report, {})[r.label] = r.value
    assert got["revenue_by_region"] == {r.region: r.net_revenue for r in reports.revenue_by_region(df).collect()}
    assert got["monthly_revenue"] == {r.month: r.net_revenue for r in reports.monthly_revenue(df).collect()}
    assert got["product_mix"] == {r["product"]: r.net_revenue for r in reports.product_mix(df).collect()}
    assert got["top_reps"] == {r.sales_rep: r.net_revenue for r in reports.top_reps(df).collect()}
    assert got["status_distribution"] == {r.status: float(r.orders) for r in reports.status_distribution(df).collect()}


def test_cube_holds_every_subset_and_no_row_of_a_missing_value(spark):
    rows = [("1", dt.date(2024, 1, 1), "N", "p", None, 2, 10.0, 4.0), ("2", dt.date(2024, 1, 9), None, "p", "Open", 1, None, None), (None, dt.date(2024, 2, 1), "N", "q", "Open", 3, 5.5, 2.0)]
    df = spark.createDataFrame(rows, "order_id string, date date, region string, product string, status string, quantity int, net_revenue double, customer_rating double")
    got = cube.sales_cube(df)
    level = {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()}
    assert len(level) == got.count()
    assert level[(None, None, None, None)] == (2, 6, 15.5, 7.75, 3.0)
    assert level[("N", None, None, None)] == (1, 5, 15.5, 7.75, 3.0)
    assert level[("N", "p", None, "2024-01")] == (1, 2, 10.0, 10.0, 4.0)
    assert level[(None, "p", None, None)] == (2, 3, 10.0, 10.0, 4.0)
    expected = {tuple(v if k & 1 << i else None for i, v in enumerate(values)) for *_, values in
                ((*r[:2], (r[2], r[3], r[4], f"{r[1]:%Y-%m}")) for r in rows) for k in range(16) if all(v is not None or not k & 1 << i for i, v in enumerate(values))}
    assert set(level) == expected


def test_discount_bands_end_below_the_next(spark):
    df = spark.createDataFrame([("a", 0.0, 1, 2.0), ("b", 4.9, 1, None), (None, 5.0, 2, 8.0), ("c", None, 1, 1.0)],
                               "order_id string, discount_pct double, quantity int, net_revenue double")
    assert sorted(tuple(r) for r in cube.discount_bands(df).collect()) == [(0, 2, 2, 2.0, 2.0), (5, 0, 2, 8.0, 8.0)]
