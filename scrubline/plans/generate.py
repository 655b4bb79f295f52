"""Seeded generator of dirty raw sales from a clean order table.

The mix of faults follows the shape of a typical landed export: missing
dates, revenue sentinels, missing quantities and ratings, respelled and
missing labels, and re-sent orders whose descriptive columns disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.draws import choice, uniform
from scrubline.operators.inject import (donor_values, inject_nulls, inject_sentinels,
                                        pick_exactly, redraw)

RAW_COLUMNS = ("order_id", "date", "region", "product", "sales_rep", "quantity", "revenue",
               "status", "discount_pct", "customer_rating")
LABELS = ("region", "product", "status", "sales_rep")

# Chance that a label is respelled (lower case, upper case or padded), per column.
RESPELL_RATE = {"region": 1 / 2, "product": 3 / 8, "status": 1 / 3, "sales_rep": 1 / 4}
# Chance that a label is then missing.
MISSING_LABEL_RATE = {"status": 1 / 6, "sales_rep": 1 / 8}
REDRAWN = ("region", "product", "sales_rep", "status", "discount_pct", "customer_rating")


def noisy_labels(df: DataFrame, seed: int, keys) -> DataFrame:
    updates = {}
    for c in LABELS:
        v = F.col(c)
        forms = F.array(F.lower(v), F.upper(v), F.concat(F.lit(" "), v, F.lit(" ")))
        respelled = F.element_at(forms, choice(seed, f"respell-form:{c}", keys, 3) + 1)
        out = F.when(uniform(seed, f"respell:{c}", keys) < F.lit(RESPELL_RATE[c]), respelled).otherwise(v)
        if c in MISSING_LABEL_RATE:
            out = F.when(uniform(seed, f"missing:{c}", keys) >= F.lit(MISSING_LABEL_RATE[c]), out)
        updates[c] = out
    return df.withColumns(updates)


def dirty_sales(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Raw sales rows: every input row with faults, then n//20 re-sent copies.

    ``clean`` needs distinct ``order_id`` values and the raw columns, with
    ``date`` as a date. Output columns are text and doubles as a CSV reader
    would infer them; ``_copy`` marks the re-sent rows.
    """
    keys = ["order_id"]
    n = clean.count()
    base = clean.select(
        "order_id", F.date_format("date", "yyyy-MM-dd").alias("date"), "region", "product",
        "sales_rep", F.col("quantity").cast("double").alias("quantity"),
        F.col("revenue").cast("double").alias("revenue"), "status",
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("customer_rating").cast("double").alias("customer_rating"))
    faulty = inject_nulls(base, seed, exact={"date": n // 30, "quantity": n // 50},
                          rates={"customer_rating": 0.1}, keys=keys)
    faulty = inject_sentinels(faulty, seed, "revenue", (8 * n) // 300, keys=keys)
    originals = noisy_labels(faulty, seed, [F.col("order_id"), F.lit(0)])
    picked = pick_exactly(base, n // 20, seed, "resend", keys)
    donors = donor_values(base, seed, REDRAWN, keys)
    copies = redraw(faulty.where(picked), donors, seed, REDRAWN, keys)
    copy_keys = [F.col("order_id"), F.lit(1)]
    copies = noisy_labels(copies, seed, copy_keys).withColumn(
        "customer_rating",
        F.when(uniform(seed, "null-rate:customer_rating", copy_keys) >= F.lit(0.1), F.col("customer_rating")))
    return (originals.select(*RAW_COLUMNS, F.lit(False).alias("_copy"))
                     .unionByName(copies.select(*RAW_COLUMNS, F.lit(True).alias("_copy"))))
