"""Store revenue forecast: trend and month-of-year seasonality, fitted per store with aggregates.

For every store the monthly revenue series is fitted with a least-squares line
over the month index (closed form from five sums, one aggregate per store) and
a seasonal factor per calendar month (the mean ratio of actual to trend). The
forecast for each of the next ``horizon`` months after the table's last month
is trend x seasonal factor. Months without sales count as zero, so a store that
closed long ago is not forecast to sell as it once did. Everything is a grouped aggregate or join over the
small monthly series; no per-store Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.calendar import month_index


def monthly_store_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per store and month, from the store's first month with sales to the table's last."""
    sold = (facts.where(F.col("order_date").isNotNull())
            .groupBy("store_id", month_index("order_date").alias("m"))
            .agg(F.sum("total_sale").cast("double").alias("revenue")))
    last = facts.agg(F.max(month_index("order_date"))).first()[0]
    return (sold.groupBy("store_id").agg(F.min("m").alias("_first"))
            .select("store_id", F.explode(F.sequence("_first", F.lit(last).cast("int"))).alias("m"))
            .join(sold, ["store_id", "m"], "left").fillna(0.0, "revenue"))


def store_revenue_forecast(facts: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast revenue per store for the ``horizon`` months after the table's last month."""
    monthly = monthly_store_revenue(facts)
    fit = (monthly.groupBy("store_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("sx"), F.sum("revenue").alias("sy"),
                F.sum(F.col("m") * F.col("revenue")).alias("sxy"), F.sum(F.col("m") * F.col("m")).alias("sxx"),
                F.max("m").alias("last_m")))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = (fit.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")))
    trend = F.col("intercept") + F.col("slope") * F.col("m")
    seasonal = (monthly.join(fit.select("store_id", "slope", "intercept"), "store_id")
                .withColumn("_trend", trend)
                .where(F.col("_trend") > 0)
                .groupBy("store_id", (F.col("m") % 12).alias("moy"))
                .agg(F.avg(F.col("revenue") / F.col("_trend")).alias("season_factor")))
    ahead = fit.select("store_id", "slope", "intercept",
                       F.explode(F.sequence(F.col("last_m") + 1, F.col("last_m") + horizon)).alias("m"))
    out = (ahead.withColumn("moy", F.col("m") % 12)
           .join(seasonal, ["store_id", "moy"], "left")
           .withColumn("trend_revenue", trend)
           .withColumn("forecast_revenue",
                       F.greatest(F.lit(0.0), F.col("trend_revenue") * F.coalesce("season_factor", F.lit(1.0)))))
    return out.select("store_id", (F.floor(F.col("m") / 12)).cast("int").alias("year"),
                      (F.col("moy") + 1).cast("int").alias("month"),
                      F.round("trend_revenue", 2).alias("trend_revenue"),
                      F.round("forecast_revenue", 2).alias("forecast_revenue"))
