"""Small learned models over order tables, trained and applied with Spark.

Per-group fits are grouped aggregates (means, population covariance and
variance), so a fit costs one shuffle of one row per group and task; the
fitted table (one row per group) joins back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import month_key
from scrubline.functions.numeric import exact_sum, is_missing, r2
from scrubline.functions.text import standardise_label, strip_unicode


def fit_linear_by_group(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Least-squares y = a + b*x per group; b = 0 and a = mean(y) when x has
    fewer than two distinct values."""
    cx, cy = F.col(x), F.col(y)
    flat = F.min(cx) == F.max(cx)
    return (df.groupBy(group)
              .agg(F.avg(cx).alias("_mx"), F.avg(cy).alias("_my"),
                   F.covar_pop(cx, cy).alias("_cxy"), F.var_pop(cx).alias("_vx"), flat.alias("_flat"))
              .select(group,
                      F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col("_cxy") / F.col("_vx")).alias("b"),
                      "_mx", "_my")
              .select(group, (F.col("_my") - F.col("b") * F.col("_mx")).alias("a"), "b"))


def learned_revenue_fill(df: DataFrame, group: str = "product", x: str = "quantity",
                         y: str = "revenue", low: float = 0.0, high: float = 99998.0) -> DataFrame:
    """Fill missing ``y`` from a per-group linear fit on ``x``.

    Training rows have both values, y above ``low`` and not above ``high``
    (sentinels excluded). Fills are rounded half-even to cents; rows
    without a group, an x or a fitted group keep their null.
    """
    cx, cy = F.col(x), F.col(y)
    train = df.where(F.col(group).isNotNull() & ~is_missing(cx) & ~is_missing(cy)
                     & (cy > F.lit(low)) & (cy <= F.lit(high)))
    fits = fit_linear_by_group(train, group, x, y)
    guess = r2(F.col("a") + F.col("b") * cx)
    can_fill = is_missing(cy) & F.col(group).isNotNull() & ~is_missing(cx) & F.col("a").isNotNull()
    return (df.join(fits, group, "left")
              .select("order_id", group, F.when(is_missing(cx), F.lit(None)).otherwise(cx).alias(x),
                      F.when(can_fill, guess).when(~is_missing(cy), cy).alias(y),
                      can_fill.alias("filled")))


def monthly_by_group(clean: DataFrame, group: str = "region") -> DataFrame:
    """Net revenue per group and month, with a month index t = 12*year + month."""
    return (clean.where(F.col(group).isNotNull() & F.col("date").isNotNull())
                 .groupBy(group, month_key("date").alias("month"),
                          (F.year("date") * 12 + F.month("date") - 1).alias("t"))
                 .agg(exact_sum("net_revenue").alias("net_revenue")))


def forecast_monthly(clean: DataFrame, group: str = "region", horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` months per group.

    The trend is a least-squares line over the group's months; the band is
    the line plus or minus 1.96 residual standard deviations. Months are
    generated from the last month seen in the whole table.
    """
    monthly = monthly_by_group(clean, group)
    fit = (monthly.groupBy(group)
                  .agg(F.regr_slope("net_revenue", "t").alias("slope"),
                       F.regr_intercept("net_revenue", "t").alias("intercept"),
                       F.count(F.lit(1)).alias("months"), F.avg("net_revenue").alias("mean")))
    fit = fit.select(group, F.coalesce("slope", F.lit(0.0)).alias("slope"),
                     F.coalesce("intercept", F.col("mean")).alias("intercept"), "months")
    resid = (monthly.join(fit, group)
                    .withColumn("_e", F.col("net_revenue") - (F.col("intercept") + F.col("slope") * F.col("t")))
                    .groupBy(group).agg(F.coalesce(F.stddev_pop("_e"), F.lit(0.0)).alias("sigma")))
    last = monthly.agg(F.max("t").alias("_last"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = (fit.join(resid, group).crossJoin(F.broadcast(last))
                .select(group, "slope", "intercept", "sigma", "months", "_last", steps)
                .withColumn("t", F.col("_last") + F.col("step")))
    point = F.col("intercept") + F.col("slope") * F.col("t")
    year = F.floor(F.col("t") / 12).cast("int")
    month = (F.col("t") % 12 + 1).cast("int")
    return ahead.select(
        group,
        F.format_string("%04d-%02d", year, month).alias("month"),
        "step",
        r2(point).alias("forecast_net_revenue"),
        r2(point - F.lit(1.96) * F.col("sigma")).alias("lower"),
        r2(point + F.lit(1.96) * F.col("sigma")).alias("upper"),
        F.col("months").alias("months_used"),
    ).orderBy(group, "month")


CATEGORICAL = ("channel", "payment_method", "backorder", "has_terms")
NUMERIC = ("promised_days", "cancelled_share")
HASHED_FEATURES = 1 << 12


def cancellation_features(orders: DataFrame, terms: DataFrame) -> DataFrame:
    """Orders with what was known about them when they were placed.

    A customer's share of cancelled orders is drawn towards one in five where there were few. Orders
    without terms keep typical values, and ``has_terms`` tells them apart.
    """
    known = terms.select(F.col("order_id").alias("_terms_of"), "channel", "payment_method", "promised_days", "backorder", "earlier_orders", "earlier_cancelled")
    # Landed ids can be padded or in lower case.
    joined = orders.join(known, F.upper(strip_unicode("order_id")) == F.col("_terms_of"), "left")
    share = (F.col("earlier_cancelled") + 0.4) / (F.col("earlier_orders") + 2)
    return joined.select(*[F.col(c) for c in orders.columns], *[F.coalesce(standardise_label(c), F.lit("?")).alias(c) for c in ("channel", "payment_method")],
                         F.coalesce(F.col("backorder").cast("string"), F.lit("?")).alias("backorder"), F.col("_terms_of").isNotNull().cast("string").alias("has_terms"),
                         F.coalesce(F.col("promised_days"), F.lit(7)).cast("double").alias("promised_days"), F.coalesce(share, F.lit(0.2)).alias("cancelled_share"))


def train_cancellation(history: DataFrame, terms: DataFrame):
    """A logistic regression on which orders end cancelled, and its quality on every fifth order,
    which it does not learn from: one row with orders, area under the ROC curve, and log loss.

    Orders that are neither completed nor cancelled have not ended, so they teach nothing. Labels
    are hashed into features, so their number does not matter.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import FeatureHasher

    ended = cancellation_features(history.where(F.col("status").isin("Completed", "Cancelled")).select("order_id", "status"), terms)
    data = ended.withColumn("label", (F.col("status") == "Cancelled").cast("double"))
    unseen = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=HASHED_FEATURES)
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=0.001, maxIter=50)]).fit(data.where(~unseen))
    # The summary of the training holds the session, which cannot always be sent to tasks with the model.
    model.stages[-1]._java_obj.setSummary(history.sparkSession._jvm.scala.Option.empty())
    tested = score_cancellation(model, data.where(unseen))
    p = F.least(F.greatest("cancel_probability", F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = F.avg(-F.when(F.col("label") == 1, F.ln(p)).otherwise(F.ln(1 - p)))
    area = BinaryClassificationEvaluator().evaluate(tested)
    return model, tested.agg(F.count(F.lit(1)).alias("orders"), F.lit(area).alias("area_under_roc"), loss.alias("log_loss"))


def score_cancellation(model, features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(features).withColumn("cancel_probability", vector_to_array("probability")[1])
