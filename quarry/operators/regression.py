"""Simple linear regression by group from SQL regression aggregates.

Every model here has one predictor, so a single grouped aggregate (count, means, centred sums of
squares and cross-products) fits a model per group in one pass, with partial aggregation before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_by_group(df: DataFrame, by: list[str], y: Column, x: Column) -> DataFrame:
    """Per group: n, mean_x, mean_y, sxx, syy, sxy, intercept, slope, sse, sigma (divisor n - 2), r2."""
    g = df.groupBy(*by).agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mean_x"), F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    g = g.withColumn("slope", slope).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return (g.withColumn("sse", sse)
            .withColumn("sigma", F.when(F.col("n") > 2, F.sqrt(F.col("sse") / (F.col("n") - 2))))
            .withColumn("r2", F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))))
