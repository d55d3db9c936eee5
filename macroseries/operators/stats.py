"""Summary statistics per series, exact and null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, keys: Sequence[str], value: str, percentiles: dict[str, float]) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated percentiles.

    ``percentile`` interpolates linearly at position (n - 1) q of the sorted
    values; the approximate variant would not match that definition.
    """
    names = list(percentiles)
    pct = F.percentile(F.col(value), F.array(*[F.lit(percentiles[k]) for k in names]))
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        pct.alias("_pct"),
    )
    return stats.select(
        *keys, "n", "mean", "std", "min",
        *[F.col("_pct")[i].alias(name) for i, name in enumerate(names)],
        "max",
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null for fewer than three pairs or a constant side."""
    pairs = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    both_x = F.when(y.isNotNull(), x)
    both_y = F.when(x.isNotNull(), y)
    sx, sy = F.stddev_samp(both_x), F.stddev_samp(both_y)
    corr = F.try_divide(F.covar_samp(both_x, both_y), sx * sy)
    return F.when((pairs >= 3) & (sx > 0) & (sy > 0), corr)


def ls_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of y on x; null for fewer than two pairs or constant x."""
    both_x = F.when(y.isNotNull(), x)
    both_y = F.when(x.isNotNull(), y)
    pairs = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    return F.when((pairs >= 2) & (F.var_samp(both_x) > 0), F.try_divide(F.covar_samp(both_x, both_y), F.var_samp(both_x)))
