"""SQL statements (DuckDB dialect) of what some jobs return.

Each statement lives in a ``.sql`` file beside the code of its job and
reads views named after the landed tables. Statements about reports read
a view ``clean_sales``; ``with_clean`` prefixes them with the recipe's own
statement so that they run over the landed lines alone.
"""

from __future__ import annotations

from importlib import resources

LANDED = ("dedup_keep_first", "standardise_text", "parse_dates", "missing_drop", "missing_mean",
          "missing_median", "missing_mode", "missing_literal", "outliers_iqr", "outliers_bounds",
          "derive_calendar", "derive_net_revenue", "null_profile", "duplicate_count", "text_change_count",
          "date_coercion_count", "label_spelling_variants", "late_arrival_report", "resent_history_orders",
          "landed_file_validation", "file_quality_scorecard")
OVER_CLEAN = ("revenue_by_region", "monthly_revenue", "product_mix", "status_distribution",
              "regional_summary", "regional_totals", "product_performance", "monthly_trend", "top_reps",
              "top_group", "display_headers", "quarterly_rep_leaderboard", "product_month_matrix",
              "region_status_crosstab", "yearly_region_growth")

# Whole runs whose result follows from the clean rows.
RUNS = ("sales_cube", "custom_report_run")


def statement(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def with_clean(report_sql: str) -> str:
    """Prefix a statement with the recipe as a ``clean_sales`` common table."""
    clean = statement("scrubline.plans", "clean_sales")
    head = f"WITH clean_sales AS (\n{clean}\n)"
    body = report_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def oracle_sql() -> dict[str, str]:
    out = {name: statement("scrubline.plans", name) for name in ("clean_sales", "clean_sales_rejects")}
    out.update({n: statement("scrubline.operators", n) for n in LANDED})
    out.update({n: with_clean(statement("scrubline.operators", n)) for n in (*OVER_CLEAN, *RUNS)})
    return out
