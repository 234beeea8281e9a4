import pytest
from pyspark.sql import functions as F

from termlens.operators.stats import (
    bootstrap_mean_interval, correlation_pairs, linear_fit, minmax_scale, zscore,
)


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(
        [(1, 1.0, 2.0, 5.0), (1, 2.0, 4.0, 5.0), (1, 3.0, None, 5.0), (1, 4.0, 9.0, 5.0)],
        "k int, x double, y double, c double")


def test_pairwise_correlation(df):
    r = {(a.x, a.y): (a.n, a.r) for a in correlation_pairs(df, "k", ["x", "y", "c"]).collect()}
    assert r[("x", "y")][0] == 3 and r[("x", "y")][1] == pytest.approx(0.998625, abs=1e-6)
    assert r[("y", "x")] == r[("x", "y")]
    assert r[("x", "x")][1] == 1.0
    assert all(v[1] is None for (a, b), v in r.items() if "c" in (a, b))
    assert len(r) == 9


def test_linear_fit(df):
    f = linear_fit(df, ["k"], "y", "x").first()
    assert f.n == 3
    assert f.slope == pytest.approx(2.357143, abs=1e-6)
    assert f.intercept == pytest.approx(-0.5, abs=1e-9)
    assert linear_fit(df, ["k"], "x", "c").first().slope is None


def test_scaling(df):
    rows = df.select("x", *minmax_scale(df, "k", {"x": "sx", "c": "sc"})).orderBy("x").collect()
    assert [r.sx for r in rows] == pytest.approx([0, 1 / 3, 2 / 3, 1])
    assert all(r.sc is None for r in rows)
    z = df.select("x", *zscore(df, "k", ["x", "c"])).orderBy("x").collect()
    assert [r[1] for r in z] == pytest.approx([-1.161895, -0.387298, 0.387298, 1.161895], abs=1e-6)
    assert all(r.c is None for r in z)


def test_bootstrap_close_to_binomial_quantiles(spark):
    from scipy_free_binom import binom_quantile

    rows = [(g, 1 if i < ones else 0) for g, n, ones in ((1, 40, 10), (2, 200, 150), (3, 5, 5))
            for i in range(n)]
    df = spark.createDataFrame(rows, "g int, v int")
    out = {r.g: r for r in bootstrap_mean_interval(df, ["g"], "v").collect()}
    for g, n, ones in ((1, 40, 10), (2, 200, 150), (3, 5, 5)):
        p = ones / n
        r = out[g]
        assert r.n == n and r.mean == pytest.approx(p)
        assert r.lower <= r.mean <= r.upper
        assert abs(r.lower - binom_quantile(n, p, 0.025) / n) <= 0.05
        assert abs(r.upper - binom_quantile(n, p, 0.975) / n) <= 0.05
