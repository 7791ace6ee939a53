"""Quantile operators against brute force on data the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import quantiles as qmod
from farebox.plans import dashboard


def hazen(values, p):
    xs = sorted(values)
    n = len(xs)
    h = min(max(n * p + 0.5, 1), n)
    lo, hi = xs[math.floor(h) - 1], xs[math.ceil(h) - 1]
    return lo + (h - math.floor(h)) * (hi - lo)


def frame(spark, groups):
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "transport_type string, ridership double")


def test_box_fixture_cases(spark):
    rows = frame(spark, {"a": [1, 2, 3, 4, 5, 6, 7, 12], "b": [1, 2, 3, 4, 5, 6, 7, 100]})
    stats = {r.transport_type: r for r in dashboard.box_stats(rows).collect()}
    for g in "ab":
        assert (stats[g].q1, stats[g].median, stats[g].q3) == (2.5, 4.5, 6.5)
        assert stats[g].lower_whisker == 1
    assert stats["a"].upper_whisker == 12 and stats["b"].upper_whisker == 7
    out = [(r.transport_type, r.ridership) for r in dashboard.box_outliers(rows).collect()]
    assert out == [("b", 100.0)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("merged", ["true", "false"])
def test_exact_quantiles_match_brute_force(spark, seed, merged):
    # Unless small ranges are merged, each group and the value that very many rows share lie in several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    rng = np.random.default_rng(seed)
    groups = {
        "hot": list(rng.integers(0, 50, 3000)) + [1e9, -7.5],      # many ties and far outliers
        "same": [5.0] * 4000 + [6.0],
        "wide": list(rng.normal(0, 1e6, 500)),
        "one": [42.0],
        "two": [1.0, 1.0000000000000002],                          # adjacent doubles
        "neg": list(-rng.exponential(10, 97)),
    }
    ordered = qmod.in_order(frame(spark, groups), ["transport_type"], "ridership")
    if merged == "false":
        ranges = ordered.filter("transport_type = 'same'").select(F.shiftright("_place", qmod.PLACE_BITS)).distinct()
        assert ranges.count() > 1
    got = {r.transport_type: r for r in qmod.hazen_quantiles(
        ordered, ["transport_type"], "ridership", names=("q1", "median", "q3")).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g, vs in groups.items():
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert math.isclose(getattr(got[g], name), hazen(vs, p), rel_tol=1e-12, abs_tol=1e-12), (g, name)
        assert got[g].n == len(vs) and got[g].min == min(vs) and got[g].max == max(vs)


def _rank_bounds(vs, p):
    xs = sorted(vs)
    n = len(xs)
    lo = min(max(math.floor(n * (p - 0.01) + 0.5), 1), n)
    hi = min(max(math.ceil(n * (p + 0.01) + 0.5), 1), n)
    return xs[lo - 1], xs[hi - 1]


def test_approximate_quartiles_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(7)
    groups = {"bus": list(rng.lognormal(8, 1, 20000)), "ferry": list(rng.integers(0, 9, 5000)), "tram": [3.0]}
    got = {r.transport_type: r for r in dashboard.approx_box_stats(frame(spark, groups)).collect()}
    for g, vs in groups.items():
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = _rank_bounds(vs, p)
            assert lo <= getattr(got[g], name) <= hi
        assert got[g].n == len(vs)


def test_approximate_outlier_counts_within_fences(spark):
    rng = np.random.default_rng(11)
    groups = {"bus": list(rng.standard_cauchy(20000)), "subway": list(rng.normal(100, 5, 3000))}
    got = {r.transport_type: r.outliers for r in dashboard.approx_box_outliers(frame(spark, groups)).collect()}
    for g, vs in groups.items():
        lo25, hi25 = _rank_bounds(vs, 0.25)
        lo75, hi75 = _rank_bounds(vs, 0.75)
        wide = (lo25 - 1.5 * (hi75 - lo25), hi75 + 1.5 * (hi75 - lo25))
        narrow = (hi25 - 1.5 * (lo75 - hi25), lo75 + 1.5 * (lo75 - hi25))
        outside = lambda f: sum(1 for v in vs if v < f[0] or v > f[1])
        assert outside(wide) <= got[g] <= outside(narrow)
