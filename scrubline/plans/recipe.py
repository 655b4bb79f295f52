"""The standard cleaning recipe for landed sales orders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from scrubline.plans.cleaner import AuditRecord, Cleaner

LABEL_COLUMNS = ("region", "product", "status", "sales_rep")

# Per-column plan, applied in this order: drop undated rows, then fills.
MISSING_PLAN = {
    "date": "drop",
    "revenue": "median",
    "quantity": "median",
    "sales_rep": "mode",
    "status": "mode",
    "customer_rating": "mean",
}

CLEAN_COLUMNS = (
    "order_id", "date", "region", "product", "sales_rep", "quantity", "revenue", "status",
    "discount_pct", "customer_rating", "year", "month", "quarter", "net_revenue",
)


@dataclass(frozen=True)
class Plan:
    """Choices of a cleaning run: how missing values are handled, and which revenue counts as an
    outlier. A bound that is None comes from the quartiles."""

    missing: dict[str, Any] = field(default_factory=lambda: dict(MISSING_PLAN))
    drop_outliers: bool = True
    lower: float | None = None
    upper: float | None = None


def prepare(cleaner: Cleaner, plan: Plan = Plan(), keep: Sequence[str] = ()) -> Cleaner:
    """Steps 1 to 4: dedup, standardise labels, parse dates, drop and fill. Of the carried columns,
    which tell what line is first, only those in ``keep`` are still there afterwards."""
    return (cleaner.remove_duplicates("order_id")
                   .forget([c for c in cleaner.carry if c not in keep])
                   .standardise_text(LABEL_COLUMNS)
                   .parse_dates("date")
                   .handle_missing(plan.missing))


def finish(cleaner: Cleaner, plan: Plan = Plan()) -> Cleaner:
    """Steps 5 to 7: revenue outliers, quantity to int64, derived columns."""
    if plan.drop_outliers:
        cleaner.remove_outliers("revenue", plan.lower, plan.upper)
    return cleaner.enforce_types({"quantity": "int64"}).add_derived_columns()


def clean_sales_session(lines: DataFrame, order_by: Sequence[str] | None = None, plan: Plan = Plan(),
                        on_record: Callable[[AuditRecord], None] | None = None, keep: Sequence[str] = ()) -> Cleaner:
    """Run the whole recipe over landed order lines; the caller closes the session. ``keep`` names
    landing columns that its rows shall have besides the clean ones."""
    carry = [c for c in lines.columns if c not in CLEAN_COLUMNS]
    cleaner = None
    try:
        cleaner = Cleaner(lines, order_by=order_by, carry=carry, on_record=on_record)
        finish(prepare(cleaner, plan, keep), plan)
    except BaseException:
        if cleaner:
            cleaner.close()
        raise
    return cleaner


def clean_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_COLUMNS)
