"""Statistics over grouped rows: means with normal intervals, Pearson
correlations, least-squares lines, scaling and a bootstrap of 0/1 means.

All sums of squares come from Spark's ``regr_*`` aggregates, which use only
rows where both values are present and aggregate partially before shuffling.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

Z95 = 1.96


def mean_with_interval(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``n`` rows, ``mean`` of non-NULL values and the half width
    1.96 × sample sd / √(non-NULL count), NULL below two values."""
    v = F.col(value).cast("double")
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
                              F.stddev_samp(v).alias("_sd"), F.count(v).alias("_m"))
    hw = F.when(F.col("_m") >= 2, F.lit(Z95) * F.col("_sd") / F.sqrt(F.col("_m")))
    return g.select(*keys, "n", "mean", hw.alias("half_width"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; NULL for n < 2 or zero variance."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_pairs(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """``(key, x, y, n, r)`` for every ordered pair of measures, x = y included.

    Each row is unpivoted into its unordered measure pairs and aggregated per
    ``(key, pair)``, partially before the shuffle; every aggregated pair is
    then emitted in both orders, so r(x, y) and r(y, x) are the same number.
    """
    pairs = list(itertools.combinations_with_replacement(measures, 2))
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                 F.col(a).cast("double").alias("xv"), F.col(b).cast("double").alias("yv"))
        for a, b in pairs])))
    xv, yv = F.col("xv"), F.col("yv")
    same = F.col("x") == F.col("y")
    g = long.groupBy(key, "x", "y").agg(
        F.regr_count(yv, xv).alias("n"),
        F.when(same, F.when((F.regr_count(yv, xv) >= 2) & (F.regr_sxx(yv, xv) > 0), F.lit(1.0)))
        .otherwise(pearson(xv, yv)).alias("r"))
    both = F.array(F.struct("x", "y", "n", "r"),
                   F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "n", "r"))
    return g.select(key, F.inline(F.when(same, F.slice(both, 1, 1)).otherwise(both)))


def linear_fit(df: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group: n, slope, intercept and r²."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    n = F.regr_count(yc, xc)
    ok = (n >= 2) & (F.regr_sxx(yc, xc) > 0)
    r = pearson(xc, yc)
    return df.groupBy(*keys).agg(
        n.alias("n"),
        F.when(ok, F.regr_slope(yc, xc)).alias("slope"),
        F.when(ok, F.regr_intercept(yc, xc)).alias("intercept"),
        F.when(ok, r * r).alias("r2"),
    )


def within_group_fit(df: DataFrame, group: str, y: str, xs: list[str]) -> DataFrame:
    """Least squares of ``y`` on ``xs`` with a constant for every group.

    One row per measure: coefficient, std_error, n and the number of groups.
    Only rows with all values count. Each group is reduced to its covariances,
    whose sums are the normal equations, so one task sees a single row of sums.
    Coefficients are NULL when the rows don't determine all of them.
    """
    names = [y, *xs]
    pairs = [(a, b) for a in range(len(names)) for b in range(a, len(names))]
    rows = df.select(group, *[F.col(c).cast("double").alias(c) for c in names]).dropna(subset=names)
    n = F.count(F.lit(1))
    groups = rows.groupBy(group).agg(n.alias("n"), *[
        (F.covar_pop(names[a], names[b]) * n).alias(f"s{a}_{b}") for a, b in pairs])
    sums = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("groups"), *[
        F.coalesce(F.sum(f"s{a}_{b}"), F.lit(0.0)).alias(f"s{a}_{b}") for a, b in pairs])

    def solved(batches):
        for batch in batches:
            for _, row in batch.iterrows():
                s = np.zeros((len(names), len(names)))
                for a, b in pairs:
                    s[a, b] = s[b, a] = row[f"s{a}_{b}"]
                yield pd.DataFrame({"measure": xs, **_solve(s, int(row["n"]), int(row["groups"])),
                                    "n": int(row["n"]), "groups": int(row["groups"])})

    return sums.mapInPandas(solved, "measure string, coefficient double, std_error double, n bigint, groups bigint")


def _solve(s: np.ndarray, n: int, groups: int) -> dict[str, list[float | None]]:
    """Coefficients and standard errors from sums of products, the first row and column being y's."""
    count = len(s) - 1
    scale = np.sqrt(np.diag(s)[1:])
    unknown = [None] * count
    if not (scale > 0).all():
        return {"coefficient": unknown, "std_error": unknown}
    a = s[1:, 1:] / np.outer(scale, scale)  # correlations, so that units don't matter for the rank
    if np.linalg.eigvalsh(a)[0] < 1e-10:
        return {"coefficient": unknown, "std_error": unknown}
    inverse = np.linalg.inv(a)
    b = inverse @ (s[0, 1:] / scale)
    free = n - groups - count
    rest = max(0.0, s[0, 0] - b @ (s[0, 1:] / scale))
    error = (np.sqrt(rest / free * np.diag(inverse)) / scale).tolist() if free > 0 else unknown
    return {"coefficient": (b / scale).tolist(), "std_error": error}


def minmax_scale(df: DataFrame, key: str, columns: dict[str, str]) -> list[Column]:
    """Columns ``(v − min) / (max − min)`` within each key, for a ``select`` on
    ``df``; NULL when v is NULL or max = min. ``columns`` maps input columns to
    output names."""
    w = Window.partitionBy(key)
    out = []
    for src, dst in columns.items():
        v = F.col(src).cast("double")
        lo, hi = F.min(v).over(w), F.max(v).over(w)
        out.append(F.when(hi > lo, (v - lo) / (hi - lo)).alias(dst))
    return out


def zscore(df: DataFrame, key: str, columns: list[str]) -> list[Column]:
    """Columns ``(v − mean) / sd`` within each key, for a ``select`` on ``df``, with the sample sd; NULL for v NULL,
    fewer than two values, or sd 0."""
    w = Window.partitionBy(key)
    out = []
    for c in columns:
        v = F.col(c).cast("double")
        sd, m, cnt = F.stddev_samp(v).over(w), F.avg(v).over(w), F.count(v).over(w)
        out.append(F.when((cnt >= 2) & (sd > 0), (v - m) / sd).alias(c))
    return out


def _binomial_quantiles(n: int, p: float, levels: tuple[float, ...]) -> list[int]:
    """For each level the least number of successes in n trials that is not exceeded with that chance."""
    if p in (0.0, 1.0):
        return [int(n * p)] * len(levels)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    k = np.arange(n + 1)
    chance = np.exp(logs[n] - logs[k] - logs[n - k] + k * np.log(p) + (n - k) * np.log1p(-p))
    return [int(np.searchsorted(np.cumsum(chance), level - 1e-12)) for level in levels]


def _bootstrap_schema():
    return StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())])


@F.pandas_udf(_bootstrap_schema())
def _bootstrap_bounds(n: pd.Series, mean: pd.Series) -> pd.DataFrame:
    lower, upper = [], []
    for k, p in zip(n, mean):
        if k is None or pd.isna(p) or k <= 0:
            lower.append(None)
            upper.append(None)
            continue
        lo, hi = _binomial_quantiles(int(k), float(p), (0.025, 0.975))
        lower.append(min(lo / k, p))
        upper.append(max(hi / k, p))
    return pd.DataFrame({"lower": lower, "upper": upper})


def bootstrap_mean_interval(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of 0/1 values: n, the exact mean, and the 2.5th and 97.5th
    percentiles of the mean of n rows drawn with replacement.

    The number of ones in such a resample is binomial, so the percentiles that
    more and more resamples approach are computed directly. Spark reduces each
    group to ``(n, mean)`` first.
    """
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                              F.avg(F.col(value).cast("double")).alias("mean"))
    b = _bootstrap_bounds(F.col("n"), F.col("mean"))
    return g.select(*keys, "n", "mean", b["lower"].alias("lower"), b["upper"].alias("upper"))
