"""Distribution tails for statistical tests, evaluated on aggregated rows.

Spark has no chi-square, Student t or signed-rank distribution functions. These are
small numeric helpers (finite sums) applied through Arrow-batched pandas UDFs to one row per test,
after all ranking and summing has been done by Spark.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail P(X >= x) of a chi-square with a whole number of degrees of freedom.

    The tail is a finite sum: of Poisson terms for an even number, and of a normal tail
    with terms half a step apart for an odd one.
    """
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(dof) % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    powers = [j + 0.5 * odd for j in range(int(dof) // 2)]
    return tail + math.fsum(math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers)


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


# Above so many degrees of freedom the t density is integrated at fixed points.
MANY_DEGREES = 200
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(80)


def t_cdf(t: float, dof: float) -> float:
    """Distribution function of Student's t for a whole number of degrees of freedom.

    With t = sqrt(dof) tan(angle) the density becomes a power of the cosine, whose integral
    follows from the integral two powers below. For many degrees of freedom the density is close
    to the normal one, and a fixed number of points gives its integral.
    """
    n = int(dof)
    if n > MANY_DEGREES:
        end = min(abs(t), 40.0)
        x = end * (_POINTS + 1.0) / 2.0
        area = float(_WEIGHTS @ np.exp(-(n + 1) / 2.0 * np.log1p(x * x / n))) * end / 2.0
        # The ratio of the gamma functions at (n + 1) / 2 and n / 2, over sqrt(n / 2).
        ratio = 1.0 - 1.0 / (4 * n) + 1.0 / (32 * n ** 2) + 5.0 / (128 * n ** 3)
        return 0.5 + math.copysign(ratio * area / math.sqrt(2.0 * math.pi), t)
    angle = math.atan(t / math.sqrt(n))
    sine, cosine = math.sin(angle), math.cos(angle)
    power = (n - 1) % 2
    area = sine if power else angle
    while power < n - 1:
        power += 2
        area = (sine * cosine ** (power - 1) + (power - 1) * area) / power
    scale = math.exp(math.lgamma((n + 1) / 2.0) - math.lgamma(n / 2.0)) / math.sqrt(math.pi)
    return 0.5 + scale * area


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t by bisection on its distribution function."""
    if dof is None or dof <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, dof) > p:
        lo *= 2.0
    while t_cdf(hi, dof) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, dof) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def signed_rank_cdf(t: float, n: int) -> float:
    """P(T <= t) for the Wilcoxon signed-rank statistic of ``n`` untied nonzero
    differences: the share of the 2^n sign patterns whose positive rank sum is at
    most ``t`` (counted by dynamic programming over the ranks 1..n)."""
    top = n * (n + 1) // 2
    counts = [0] * (top + 1)
    counts[0] = 1
    for r in range(1, n + 1):
        for s in range(top, r - 1, -1):
            counts[s] += counts[s - r]
    limit = int(math.floor(t + 1e-9))
    return sum(counts[: max(0, min(limit, top)) + 1]) / float(2 ** n)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(k) else chi2_sf(float(a), float(k))
                      for a, k in zip(x, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(q) or pd.isna(k) else t_quantile(float(q), float(k))
                      for q, k in zip(p, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def wilcoxon_p_udf(statistic: pd.Series, n_nonzero: pd.Series, n_all: pd.Series,
                   n_zero: pd.Series, tie_term: pd.Series, exact: pd.Series) -> pd.Series:
    """Two-sided signed-rank p-value: exact for small untied samples, otherwise the
    zero- and tie-corrected normal form without continuity correction."""
    out = []
    for w, n, big_n, z0, ties, use_exact in zip(statistic, n_nonzero, n_all, n_zero, tie_term,
                                                exact):
        if pd.isna(w) or n == 0:
            out.append(1.0)
        elif use_exact:
            out.append(min(1.0, 2.0 * signed_rank_cdf(float(w), int(n))))
        else:
            big_n, z0 = float(big_n), float(z0)
            mean = (big_n * (big_n + 1) - z0 * (z0 + 1)) / 4.0
            var = ((big_n * (big_n + 1) * (2 * big_n + 1) - z0 * (z0 + 1) * (2 * z0 + 1)) / 24.0
                   - float(ties) / 48.0)
            if var <= 0:
                out.append(1.0)
            else:
                z = (float(w) - mean) / math.sqrt(var)
                out.append(min(1.0, 2.0 * normal_cdf(-abs(z))))
    return pd.Series(out, dtype="float64")
