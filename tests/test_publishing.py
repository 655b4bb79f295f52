"""Published sets of tables, reruns, stops, CSV files and tables of other layouts."""

import os

import pytest
from pyspark.sql import functions as F

from scrubline import jobs, snapshots
from scrubline.functions.dates import first_date_form
from scrubline.operators.dedup import dedup_keep_first
from scrubline.plans import publish
from scrubline.sources import csv_tables


def bag(df):
    return sorted(map(repr, df.collect()))


def test_readers_find_finished_sets_only(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        snapshots.read(spark, root, "t")
    with snapshots.Publication(spark, root) as p:
        first = p.write("t", spark.range(3))
        assert snapshots.current(spark, root) is None
    with pytest.raises(RuntimeError), snapshots.Publication(spark, root) as p:
        p.write("t", spark.range(5))
        raise RuntimeError
    assert not os.path.exists(p.folder) and snapshots.read(spark, root, "t").count() == 3
    for n in (7, 8):
        with snapshots.Publication(spark, root) as p:
            p.write("t", spark.range(n))
        assert snapshots.read(spark, root, "t").count() == n
    assert first.count() == 3


def test_clean_orders_stay_readable_while_other_runs_publish(spark, sf_small):
    orders = jobs.clean_sales(spark, sf_small)
    before = orders.count()
    audit = jobs.clean_sales_audit(spark, sf_small)
    jobs.clean_sales_quality_summary(spark, sf_small)
    assert len(orders.collect()) == before and audit.orderBy(F.desc("seq")).first()["rows_affected"] == before


def test_a_stopped_run_is_never_seen(spark, sf_small):
    out = jobs.clean_sales_restart(spark, sf_small).persist()
    early = jobs.landed_orders(spark, sf_small).where("loaded_at < '2025-01-01'")
    first = jobs.publish_clean_run(spark, sf_small, "early", early)["orders"]
    assert bag(out.where("moment = 'stopped'").drop("moment")) == bag(first)
    assert bag(out.where("moment = 'restarted'").drop("moment")) == bag(jobs.clean_orders(spark, sf_small))
    out.unpersist()


def test_added_reports_stand_in_the_manifest(spark, sf_small):
    out = jobs.run_sales_report(spark, sf_small, {"by_quarter": lambda clean: clean.groupBy("quarter").count()})
    manifest = {r.output: r.rows for r in out["manifest"].collect()}
    assert manifest["by_quarter"] == 4 and manifest["clean_sales"] == out["clean_sales"].count() and len(manifest) == 13
    with pytest.raises(ValueError):
        jobs.run_sales_report(spark, sf_small, {"kpis": lambda clean: clean})


def test_history_merge_can_be_repeated(spark, sf_small):
    first = jobs.history_upsert(spark, sf_small)
    assert bag(jobs.history_upsert(spark, sf_small)) == bag(first)


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, ' a "b",\r\n c '), (4, '""'), (5, "\\")], "n int, t string")
    publish.write_csv(df, str(tmp_path / "csv"))
    assert bag(publish.read_csv(spark, str(tmp_path / "csv"), df.schema)) == bag(df)


def test_types_are_as_narrow_as_all_values_allow(spark):
    columns = {"whole": ["1", "-2", None], "big": ["9223372036854775807", "+0", "9223372036854775808"], "part": ["1", "2.5", "-0.1"], "flag": ["true", "FALSE", None],
               "text": ["1", "x", None], "none": [None] * 3, "exponent": ["1e5", "1", "2"], "a.b`c": ["1", "2", "3"]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
    types = csv_tables.infer_types(df, list(columns))
    assert [t.type for t in types] == ["bigint", "double", "double", "boolean", "string", "double", "string", "bigint"]
    assert [t.nulls for t in types] == [1, 0, 0, 1, 1, 3, 0, 0]
    assert csv_tables.with_types(df, types).first()["flag"] is True
    assert csv_tables.unique_names(["a", "A", "", None, "a"]) == ["a", "A.1", "column_3", "column_4", "a.2"]


def test_stored_lines_of_unknown_layout(spark):
    lines = [("f1", 1, "id,name,ok"), ("f1", 2, "1,a,true"), ("f1", 3, " \t"), ("f1", 4, ""), ("f1", 5, 'NaN,"NA",false'), ("f1", 6, "2,b"), ("f1", 7, '3,"c,true'),
             ("f2", 1, "other,header,line"), ("f2", 2, "id,name,ok"), ("f2", 3, '4,"d ""e"", f",-nan')]
    rows, bad, names = csv_tables.split_table(spark.createDataFrame(lines, "src_file string, line_no long, line string"))
    assert names == ["id", "name", "ok"]
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, spark.createDataFrame(
        [("1", "a", "true"), (None, None, "false"), ("other", "header", "line"), ("4", 'd "e", f', None)], "id string, name string, ok string").collect()))
    assert {(r.src_file, r.line_no, r.reason) for r in bad.collect()} == {("f1", 6, "field_count"), ("f1", 7, "unclosed_quote")}


def test_dates_are_read_in_the_first_form_that_fits(spark):
    forms = ("YYYY-MM-DD HH:MM:SS", "MM/DD/YYYY", "DD/MM/YYYY", "YYYY-M-D")
    cases = {"2024-02-29 23:59:59": (forms[0], "2024-02-29"), "2024-02-29 24:00:00": (None, None), "2023-02-29 00:00:00": (None, None), "03/04/2024": (forms[1], "2024-03-04"),
             "13/04/2024": (forms[2], "2024-04-13"), "2024-1-9": (forms[3], "2024-01-09"), "2024-1-32": (None, None), " 2024-1-9": (None, None), "2024-1-9\n": (None, None), "0000-1-1": (None, None), "": (None, None)}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", first_date_form("t", forms).alias("f"))
    assert {r.t: (r.f.form, r.f.date and str(r.f.date)) for r in df.collect()} == cases
