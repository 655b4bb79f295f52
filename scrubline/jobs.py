"""Ready-to-run jobs over a landing folder.

Every job takes a SparkSession and the folder that holds the landed tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that publish
tables write them below ``scrubline.storage.output_root``; the DataFrame
they return reads the published table back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scrubline import snapshots, storage
from scrubline.operators import approx, changes, cube, fences, landing, models, quality, reports
from scrubline.operators import inject as faults
from scrubline.operators import missing as mv
from scrubline.operators.casting import enforce_types as cast_columns
from scrubline.operators.dedup import dedup_keep_first as keep_first
from scrubline.operators.derive import derive_calendar as add_calendar
from scrubline.operators.derive import derive_net_revenue as add_net_revenue
from scrubline.operators.derive import net_revenue as net_revenue_of
from scrubline.operators.outliers import iqr_fence, remove_outliers
from scrubline.operators.parsing import parse_dates as parse_date_column
from scrubline.operators.parsing import recovered_dates
from scrubline.operators.standardise import standardise_text as standardise_labels
from scrubline.plans import publish, resume
from scrubline.plans.generate import RAW_COLUMNS, dirty_sales
from scrubline.plans.cleaner import AuditRecord, Cleaner
from scrubline.plans.recipe import CLEAN_COLUMNS, LABEL_COLUMNS, MISSING_PLAN, Plan, clean_columns, clean_sales_session, prepare
from scrubline.snapshots import Publication
from scrubline.sources import csv_lines, csv_tables
from scrubline.sources.tables import landed_orders, read_table


# -- the cleaning run ---------------------------------------------------------

def clean_run(spark: SparkSession, folder: str, lines: DataFrame | None = None,
              with_audit: bool = True):
    """Run the recipe and return (clean rows, audit, summary, session).

    The clean rows are checkpointed into the session's checkpoint folder,
    which cuts their lineage, so the session's tables can be deleted before
    the caller uses them. ``with_audit=False`` skips the audit and summary
    (returned as None), which saves the summary's passes over the input.
    """
    storage.checkpoint_dir(spark)
    lines = lines if lines is not None else landed_orders(spark, folder)
    cleaner = clean_sales_session(lines)
    try:
        clean = clean_columns(cleaner.clean_frame()).checkpoint(eager=True)
        audit = cleaner.audit_frame() if with_audit else None
        summary = cleaner.summary_frame() if with_audit else None
    finally:
        cleaner.close()
    return clean, audit, summary, cleaner


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clean_run(spark, folder, with_audit=False)[0]


@contextmanager
def cleaned(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """The clean orders, straight from the session. They can be read until the context ends."""
    cleaner = clean_sales_session(landed_orders(spark, folder))
    try:
        yield clean_columns(cleaner.clean_frame())
    finally:
        cleaner.close()


def clean_report(spark: SparkSession, folder: str, build: publish.Report) -> DataFrame:
    """A report over the clean orders. Only the report is kept, not the orders behind it."""
    storage.checkpoint_dir(spark)
    with cleaned(spark, folder) as clean:
        return build(clean).checkpoint()


def published_at(spark: SparkSession, folder: str, name: str = "clean_sales") -> str:
    """Where runs over this folder publish: read it with ``snapshots.read(spark, here, "orders")``."""
    return storage.output_path(spark, name, storage.source_key(folder))


def write_clean_run(publication: Publication, lines: DataFrame, plan: Plan = Plan(),
                    on_record: Callable[[AuditRecord], None] | None = None) -> dict[str, DataFrame]:
    """Clean the lines and write orders, audit and quality_summary. The orders are written once,
    straight from the session, and their nulls are counted on the way."""
    cleaner = clean_sales_session(lines, plan=plan, on_record=on_record)
    try:
        clean, written = clean_columns(cleaner.clean_frame()), Observation()
        orders = publication.write("orders", clean.observe(written, *quality.null_cells(clean)))
        return {"orders": orders, "audit": publication.write("audit", cleaner.audit_frame().coalesce(1)),
                "quality_summary": publication.write("quality_summary", cleaner.summary_frame(sum(written.get.values())).coalesce(1))}
    finally:
        cleaner.close()


def publish_clean_run(spark: SparkSession, folder: str, name: str = "clean_sales", lines: DataFrame | None = None,
                      on_record: Callable[[AuditRecord], None] | None = None) -> dict[str, DataFrame]:
    """Publish the clean orders with the audit trail and quality summary of the same run. Tables that
    an earlier run published stay readable; a run that fails or stops publishes nothing."""
    with Publication(spark, published_at(spark, folder, name)) as publication:
        return write_clean_run(publication, landed_orders(spark, folder) if lines is None else lines, on_record=on_record)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The standard recipe over all landed lines, published and read back."""
    return publish_clean_run(spark, folder)["orders"]


def clean_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    return publish_clean_run(spark, folder)["audit"].orderBy("seq")


def clean_sales_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return publish_clean_run(spark, folder)["quality_summary"]


class _Stopped(Exception):
    pass


def clean_sales_restart(spark: SparkSession, folder: str, earlier_than: str = "2025-01-01", stop_after: str = "outliers") -> DataFrame:
    """What readers find while a cleaning run is stopped midway, and after its restart.

    A run over the lines loaded before a day is published first. Then a run over all lines stops
    after one of its steps and is started again. Both moments come from the published orders.
    """
    def stop(record: AuditRecord) -> None:
        if record.step == stop_after:
            raise _Stopped

    lines, name = landed_orders(spark, folder), "clean_sales_restart"
    publish_clean_run(spark, folder, name, lines.where(F.col("loaded_at") < F.lit(earlier_than).cast("timestamp_ntz")))
    try:
        publish_clean_run(spark, folder, name, lines, on_record=stop)
    except _Stopped:
        pass
    found = snapshots.read(spark, published_at(spark, folder, name), "orders").select(F.lit("stopped").alias("moment"), "*")
    publish_clean_run(spark, folder, name, lines)
    return found.unionByName(snapshots.read(spark, published_at(spark, folder, name), "orders").select(F.lit("restarted").alias("moment"), "*"))


# -- single operators over the landed lines ------------------------------------

def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first(landed_orders(spark, folder), "order_id")


def standardise_text(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_labels(landed_orders(spark, folder, spread=True), LABEL_COLUMNS)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return parse_date_column(landed_orders(spark, folder, spread=True), "date")


def missing_drop(spark: SparkSession, folder: str) -> DataFrame:
    return mv.drop_missing(landed_orders(spark, folder), "date")


def _fill_with(spark: SparkSession, folder: str, column: str, method: str) -> DataFrame:
    df = landed_orders(spark, folder)
    return mv.fill_missing(df, column, mv.fill_value(df, column, method))


def missing_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _fill_with(spark, folder, "customer_rating", "mean")


def missing_median(spark: SparkSession, folder: str) -> DataFrame:
    return _fill_with(spark, folder, "revenue", "median")


def missing_mode(spark: SparkSession, folder: str) -> DataFrame:
    return _fill_with(spark, folder, "sales_rep", "mode")


def missing_literal(spark: SparkSession, folder: str) -> DataFrame:
    df = landed_orders(spark, folder)
    df = mv.fill_missing(df, "status", "Unknown")
    return mv.fill_missing(df, "discount_pct", 0.0)


def missing_strategy(spark: SparkSession, folder: str) -> DataFrame:
    return mv.apply_strategy(landed_orders(spark, folder), MISSING_PLAN)[0]


def outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    df = landed_orders(spark, folder)
    return remove_outliers(df, "revenue", iqr_fence(df, "revenue"))


def outliers_bounds(spark: SparkSession, folder: str) -> DataFrame:
    df = landed_orders(spark, folder)
    return remove_outliers(df, "revenue", iqr_fence(df, "revenue", lower=0))


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast three columns, and publish beside the result which casts were refused and why."""
    df, outcomes = cast_columns(landed_orders(spark, folder),
                                {"quantity": "int64", "customer_rating": "Int64", "src_line": "string"})
    report = spark.createDataFrame([(o.column, o.target, o.cast, o.reason) for o in outcomes],
                                   "column_name string, target string, cast boolean, reason string")
    report.write.mode("overwrite").parquet(enforce_types_report_path(spark, folder))
    return df


def enforce_types_report_path(spark: SparkSession, folder: str) -> str:
    return storage.output_path(spark, "enforce_types_report", storage.source_key(folder))


def derive_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return add_calendar(parse_date_column(landed_orders(spark, folder, spread=True), "date"))


def derive_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return add_net_revenue(landed_orders(spark, folder, spread=True))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(landed_orders(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_count(landed_orders(spark, folder), ["order_id"], landing.LINE_KEY)


def text_change_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.text_change_count(landed_orders(spark, folder, spread=True), LABEL_COLUMNS)


def date_coercion_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_coercion_count(landed_orders(spark, folder, spread=True), "date")


# -- reports over the clean rows -------------------------------------------------

def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.revenue_by_region)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.monthly_revenue)


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.product_mix)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.status_distribution)


def regional_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.regional_summary)


def regional_totals(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.regional_totals)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.product_performance)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.monthly_trend)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.kpis)


def top_reps(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.top_reps)


def top_group(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.top_group)


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, lambda clean: reports.format_measures(reports.kpis(clean)))


def display_headers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, lambda clean: reports.display_headers(reports.regional_summary(clean)))


def quarterly_rep_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.quarterly_rep_leaderboard)


def product_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.product_month_matrix)


def region_status_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.region_status_crosstab)


def yearly_region_growth(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, reports.yearly_region_growth)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, cube.sales_cube)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each month's figures were at the end of every month since."""
    storage.checkpoint_dir(spark)
    cleaner = clean_sales_session(landed_orders(spark, folder), keep=["loaded_at"])
    try:
        return changes.restated_months(cleaner.df).checkpoint()
    finally:
        cleaner.close()


def clean_sales_changes(spark: SparkSession, folder: str, earlier_than: str = "2025-01-01") -> DataFrame:
    """What changed in the clean orders between a run over the lines loaded before a day and one over all."""
    lines = landed_orders(spark, folder)
    with Publication(spark, published_at(spark, folder, "clean_sales_before")) as before:
        old = write_clean_run(before, lines.where(F.col("loaded_at") < F.lit(earlier_than).cast("timestamp_ntz")))["orders"]
    new = publish_clean_run(spark, folder)["orders"]
    with Publication(spark, published_at(spark, folder, "clean_sales_changes")) as publication:
        return publication.write("changes", changes.table_changes(old, new))


PLANS = {
    "standard": Plan(),
    "drop_missing": Plan(missing={**MISSING_PLAN, "revenue": "drop", "quantity": "drop"}),
    "no_negative_revenue": Plan(lower=0),
    "keep_outliers": Plan(drop_outliers=False),
}


def cleaning_plan_comparison(spark: SparkSession, folder: str, plans: dict[str, Plan] = PLANS) -> DataFrame:
    """Headline figures of the same orders under several cleaning plans, against the first plan's."""
    storage.checkpoint_dir(spark)
    rows = []
    for name, plan in plans.items():
        cleaner = clean_sales_session(landed_orders(spark, folder), plan=plan)
        try:
            rows.append((name, *reports.kpis(clean_columns(cleaner.clean_frame())).first()))
        finally:
            cleaner.close()
    standard = rows[0][1]
    return spark.createDataFrame([(*r, 100 * (r[1] / standard - 1) if standard else None) for r in rows],
                                 "plan string, total_net_revenue double, orders bigint, avg_net_revenue double, top_region string, "
                                 "top_product string, avg_rating double, net_change_pct double")


# -- tables and files of other layouts -------------------------------------------

def csv_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load stored CSV lines of unknown layout as a typed table, and report the columns found."""
    rows, bad, names = csv_tables.split_table(read_table(spark, folder, "order_csv_lines", spread=True))
    with Publication(spark, published_at(spark, folder, "csv_table")) as publication:
        texts = publication.write("texts", rows)
        types = csv_tables.infer_types(texts, names)
        publication.write("rows", csv_tables.with_types(texts, types))
        publication.write("quarantine", bad)
    return spark.createDataFrame([(i, t.name, t.type, t.nulls, t.rows) for i, t in enumerate(types, 1)],
                                 "position int, column_name string, column_type string, nulls bigint, rows bigint")


def clean_csv_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Clean a folder of plain CSV files of orders by the standard recipe, and write the result as
    CSV with a header to ``out``. Names and types come from the files, duplicates go by file order."""
    orders = csv_tables.read_csv_files(spark, path).withColumnRenamed("discount_%", "discount_pct")
    storage.checkpoint_dir(spark)
    cleaner = clean_sales_session(orders)
    try:
        clean = clean_columns(cleaner.clean_frame())
        publish.write_csv(clean, out)
        return publish.read_csv(spark, out, clean.schema)
    finally:
        cleaner.close()


def clean_own_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean an event log by a plan of its own, and publish it with its audit trail and quality summary."""
    order = [F.col(c).asc_nulls_last() for c in ("ts", "user_id", "event_type", "value", "props")]
    with Cleaner(read_table(spark, folder, "events"), order_by=order, duplicate_key="event_id") as c:
        (c.remove_duplicates("event_id").standardise_text(["event_type"])
          .handle_missing({"ts": "drop", "event_type": "Unknown", "value": "median"})
          .remove_outliers("value", lower=0).add_derived_columns("ts", revenue=None))
        with Publication(spark, published_at(spark, folder, "clean_events")) as publication:
            publication.write("audit", c.audit_frame())
            publication.write("quality_summary", c.summary_frame())
            return publication.write("events", c.clean_frame())


# -- landing checks and reconciliations ------------------------------------------

def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_versions(landed_orders(spark, folder))


def recover_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of orders that cleaning would drop, because they are written in another form."""
    return recovered_dates(keep_first(landed_orders(spark, folder), "order_id"))


def landed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_validation(read_table(spark, folder, "file_arrivals"),
                                   landed_orders(spark, folder),
                                   read_table(spark, folder, "order_csv_lines"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.late_arrivals(landed_orders(spark, folder))


def resent_history_orders(spark: SparkSession, folder: str) -> DataFrame:
    return landing.resent_history(landed_orders(spark, folder), read_table(spark, folder, "order_history"))


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_scorecard(landed_orders(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return landing.duplicate_conflicts(landed_orders(spark, folder))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return landing.spelling_variants(landed_orders(spark, folder, spread=True), LABEL_COLUMNS)


def _rejected(lines: DataFrame) -> DataFrame:
    """Lines that the recipe removes, by the statistics of a run over all of them."""
    cleaner = clean_sales_session(lines)
    cleaner.close()
    return landing.rejected_lines(lines, cleaner.stats.get("fills", {}).get("revenue"), cleaner.stats["fences"]["revenue"])


def clean_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line the recipe removed, with its reason, written as a quarantine table."""
    with Publication(spark, published_at(spark, folder, "clean_sales_rejects")) as publication:
        return publication.write("rejects", _rejected(landed_orders(spark, folder)))


def rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of both feeds per file and reason, with the sender to send them back to."""
    classified = _scan_csv_feed(spark, folder)
    rows = landed_orders(spark, folder).withColumn("feed", F.lit("orders"))
    good = csv_lines.good_rows(classified).withColumnRenamed("line_no", "src_line").withColumn("feed", F.lit("orders_csv"))
    bad = csv_lines.quarantine(classified).select(F.lit("orders_csv").alias("feed"), "src_file")
    union = rows.unionByName(good.select(*rows.columns))
    rejected = _rejected(union).select("feed", "src_file", "reason").unionAll(bad.select("feed", "src_file", F.lit("malformed")))
    return landing.rejects_per_file(rejected, union.select("feed", "src_file").unionAll(bad), read_table(spark, folder, "file_arrivals"))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    target = storage.output_path(spark, "landing", storage.source_key(folder))
    return resume.resume_load(spark, landed_orders(spark, folder), read_table(spark, folder, "load_runs"),
                              target)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clean orders into the published history; new ids only. What an earlier merge added
    stays as it was published."""
    target = published_at(spark, folder, "order_history")
    history = read_table(spark, folder, "order_history").withColumn("origin", F.lit("history"))
    if snapshots.current(spark, target):
        added = snapshots.read(spark, target, "orders").where("origin = 'new'")
        history = history.unionByName(added.join(history.select("order_id"), "order_id", "left_anti"))
    with cleaned(spark, folder) as clean, Publication(spark, target) as publication:
        out = publication.write("orders", landing.upsert_history(history, clean, datetime.now()))
        inserted = out.count() - history.count()
        source = clean.where(F.col("order_id").isNotNull()).count()
        publication.write("merge_counts", spark.createDataFrame([(inserted, source - inserted)], "inserted bigint, skipped bigint"))
    return out


# -- CSV feed --------------------------------------------------------------------

def _scan_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the CSV feed's lines; write the quarantine and the per-file counts."""
    classified = csv_lines.classify_lines(read_table(spark, folder, "order_csv_lines", spread=True))
    out = storage.output_path(spark, "csv_feed", storage.source_key(folder))
    classified.write.mode("overwrite").parquet(f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    csv_lines.quarantine(stored).write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_lines.line_counts(stored).write.mode("overwrite").parquet(f"{out}/line_counts")
    return stored


def csv_export_scan(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.good_rows(_scan_csv_feed(spark, folder))


def all_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order lines plus the good CSV lines, with line_no as src_line."""
    rows = landed_orders(spark, folder)
    csv_rows = csv_lines.good_rows(_scan_csv_feed(spark, folder)).withColumnRenamed("line_no", "src_line")
    return rows.unionByName(csv_rows.select(*rows.columns))


def clean_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return publish_clean_run(spark, folder, "clean_all_feeds", all_feed_lines(spark, folder))["orders"]


# -- publishing ------------------------------------------------------------------

def clean_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.output_path(spark, "exports", storage.source_key(folder), "clean_sales_csv")
    with cleaned(spark, folder) as clean:
        publish.write_csv(clean, path)
    return publish.read_csv(spark, path, clean.schema)


def publish_clean_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.output_path(spark, "exports", storage.source_key(folder), "clean_sales_by_month")
    with cleaned(spark, folder) as clean:
        publish.publish_partitioned(clean, path)
    return publish.partition_counts(spark, path)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    with cleaned(spark, folder) as clean, Publication(spark, published_at(spark, folder, "workbook")) as publication:
        written = publish.write_sheets(publication, clean)
    return spark.createDataFrame([(sheet, df.count()) for sheet, df in written.items()], "sheet string, rows bigint")


def run_sales_report(spark: SparkSession, folder: str, extra: dict[str, publish.Report] | None = None) -> dict[str, DataFrame]:
    """Clean once, then publish the clean table, audit, summary and every report as one set.

    ``extra`` names reports of the caller's own, each a function of the clean rows. They are written
    beside the standard ones and stand in the manifest, which is part of the set.
    """
    with Publication(spark, published_at(spark, folder, "sales_report")) as publication:
        run = write_clean_run(publication, landed_orders(spark, folder))
        out = {"clean_sales": run["orders"], "clean_sales_audit": run["audit"], "clean_sales_quality_summary": run["quality_summary"]}
        out |= publish.write_reports(publication, run["orders"], extra)
        out["manifest"] = publication.write("manifest", spark.createDataFrame(
            [(name, df.count()) for name, df in out.items()], publish.MANIFEST_SCHEMA).coalesce(1))
    return out


def sales_report_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_sales_report(spark, folder)["manifest"]


def custom_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The full sales report with one more: what deeper discounts bring in."""
    return run_sales_report(spark, folder, {"discount_bands": cube.discount_bands})["discount_bands"]


def nightly_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both feeds, add their new orders to the published history and refresh the charted reports."""
    with Publication(spark, published_at(spark, folder, "nightly")) as publication:
        new = write_clean_run(publication, all_feed_lines(spark, folder))["orders"]
        history = read_table(spark, folder, "order_history").withColumn("origin", F.lit("history"))
        merged = publication.write("order_history", landing.upsert_history(history, new, datetime.now()))
        return publication.write("reports", cube.charted_reports(merged))


# -- seeded fault injection --------------------------------------------------------


SEED = 42


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_history")


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    df = _history(spark, folder)
    n = df.count()
    return faults.inject_nulls(df, SEED, exact={"date": n // 30}, rates={"customer_rating": 0.1})


def inject_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    df = _history(spark, folder)
    return faults.inject_sentinels(df, SEED, "revenue", (8 * df.count()) // 300)


def inject_label_noise(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_label_noise(_history(spark, folder), SEED, LABEL_COLUMNS,
                                     nullable=("status", "sales_rep"))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    df = _history(spark, folder)
    out = faults.inject_duplicates(df, SEED, df.count() // 20)
    return out.withColumn("net_revenue", F.when(F.col("copy"), net_revenue_of())
                                          .otherwise(F.col("net_revenue")))


def generate_dirty_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty raw sales from the published history, written as CSV and read back."""
    raw = dirty_sales(_history(spark, folder), SEED).select(*RAW_COLUMNS)
    path = storage.output_path(spark, "generated", storage.source_key(folder), "dirty_sales_csv")
    publish.write_csv(raw, path)
    return publish.read_csv(spark, path, raw.schema)


# -- approximate statistics, fences and models ---------------------------------------

def approx_revenue_median(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median(landed_orders(spark, folder), "revenue", rank_error=0.01)


def approx_outlier_fence(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_fence(landed_orders(spark, folder), "revenue", rank_error=0.001)


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_per_month(landed_orders(spark, folder))


def approx_top_reps(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_values(landed_orders(spark, folder), "sales_rep", 0.01)


def _before_outliers(spark: SparkSession, folder: str, fills: bool = True):
    """A cleaning session stopped before its outlier step (after dedup,
    labels, dates and the date drop, plus the fills when ``fills``)."""
    lines = landed_orders(spark, folder)
    cleaner = Cleaner(lines, carry=[c for c in lines.columns if c not in CLEAN_COLUMNS])
    return prepare(cleaner, Plan() if fills else Plan(missing={"date": "drop"}))


def outliers_by_product(spark: SparkSession, folder: str) -> DataFrame:
    cleaner = _before_outliers(spark, folder)
    try:
        return fences.fences_by_group(cleaner.df, "product", "revenue").checkpoint(eager=True)
    finally:
        cleaner.close()


def outliers_iqr_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    cleaner = _before_outliers(spark, folder)
    try:
        passes = fences.fence_until_stable(cleaner.df, "revenue")
    finally:
        cleaner.close()
    return spark.createDataFrame(
        [(p["pass"], p["q1"], p["q3"], p["lower"], p["upper"], p["removed"], p["remaining"]) for p in passes],
        "pass int, q1 double, q3 double, lower double, upper double, removed bigint, remaining bigint")


def learned_revenue_fill(spark: SparkSession, folder: str) -> DataFrame:
    cleaner = _before_outliers(spark, folder, fills=False)
    try:
        return models.learned_revenue_fill(cleaner.df).checkpoint(eager=True)
    finally:
        cleaner.close()


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return clean_report(spark, folder, lambda clean: models.forecast_monthly(clean, "region", horizon=3))


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the published history which orders end cancelled, and score every landed order.

    The scores are published with the model's quality on orders that it has not seen.
    """
    terms = read_table(spark, folder, "order_terms")
    model, model_quality = models.train_cancellation(_history(spark, folder), terms)
    orders = keep_first(landed_orders(spark, folder), "order_id").where(F.col("order_id").isNotNull()).select("order_id")
    scored = models.score_cancellation(model, models.cancellation_features(orders, terms))
    with Publication(spark, published_at(spark, folder, "cancellation_risk")) as publication:
        publication.write("quality", model_quality)
        return publication.write("scores", scored.select(
            "order_id", *models.CATEGORICAL, *models.NUMERIC, "cancel_probability", (F.col("prediction") == 1.0).alias("predicted_cancelled")))
