"""Distribution functions for result rows.

``norm_ppf`` and ``norm_pdf`` are Column expressions, so they run inside whole-stage code over full
tables. Student t and chi-square tails need the incomplete beta and gamma functions, which Spark
SQL lacks; they are Arrow-batched pandas UDFs meant for aggregated rows (one per group or test).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Coefficients of Wichura's algorithm AS241 (PPND16) for the standard normal quantile:
# central region numerator/denominator, then the two tail regions.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833,
      7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5,
      2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15]


MAX_TERMS = 10_000_000  # of a series or continued fraction; reaching it is an error, never a result


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a JVM expression (AS241, ~1e-16 accurate)."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_c) / _poly(_B, r_c)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    mid = _poly(_C, r - 1.6) / _poly(_D, r - 1.6)
    far = _poly(_E, r - 5.0) / _poly(_F, r - 5.0)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central).otherwise(tail))


def norm_pdf(x: Column) -> Column:
    """Standard normal density."""
    return F.exp(-x * x / 2.0) / math.sqrt(2.0 * math.pi)


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction for the incomplete beta function (modified Lentz method).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, MAX_TERMS):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"incomplete beta function did not converge for a={a}, b={b}, x={x}")


def _log_gamma_ratio(a: float, b: float) -> float:
    """ln(gamma(a + b) / gamma(a)); for large ``a`` from Stirling's series, whose large terms cancel exactly."""
    if a < 100.0:
        return math.lgamma(a + b) - math.lgamma(a)
    c = a + b
    return ((a - 0.5) * math.log1p(b / a) + b * (math.log(c) - 1.0)
            + (1.0 / c - 1.0 / a) / 12.0 - (c ** -3 - a ** -3) / 360.0)


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    large, small = max(a, b), min(a, b)
    lbt = _log_gamma_ratio(large, small) - math.lgamma(small) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    lg = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(MAX_TERMS):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                return 1.0 - total * math.exp(-x + a * math.log(x) - lg)
        raise ArithmeticError(f"incomplete gamma function did not converge for a={a}, x={x}")
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, MAX_TERMS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = b + an / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return math.exp(-x + a * math.log(x) - lg) * h
    raise ArithmeticError(f"incomplete gamma function did not converge for a={a}, x={x}")


def t_sf2(t: float, df: float) -> float:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``df`` degrees of freedom."""
    if not df > 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    if df > 1e7:
        # Here df / (df + t^2) is too close to 1 for a double; the normal form is off by about 1 / df^2 only.
        return math.erfc(abs(t) * (1.0 - 0.25 / df) / math.sqrt(1.0 + t * t / (2.0 * df)) / math.sqrt(2.0))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t (bisection on the tail probability; for result rows)."""
    if not (0.0 < p < 1.0) or df is None or not df > 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    target = 2.0 * min(p, 1.0 - p)
    lo, hi = 0.0, 1.0
    while t_sf2(hi, df) > target:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf2(mid, df) > target:
            lo = mid
        else:
            hi = mid
    q = 0.5 * (lo + hi)
    return q if p > 0.5 else -q


def chi2_sf(x: float, df: float) -> float:
    """Upper tail P(X >= x) of the chi-square law with ``df`` degrees of freedom."""
    if x is None or df is None or not df > 0 or math.isnan(x):
        return float("nan")
    return gammaincc(df / 2.0, max(x, 0.0) / 2.0)


def binomial_sf(k: float, n: float, p: float) -> float:
    """P(X >= k) for ``n`` trials of probability ``p``, exact in the far tail, where 1 - cdf would round to nothing."""
    if k <= 0:
        return 1.0
    return 0.0 if k > n else betainc(k, n - k + 1.0, p)


def _vectorize(fn):
    """Evaluate each distinct set of arguments of a batch once."""
    def apply(*cols: pd.Series) -> pd.Series:
        known: dict[tuple, float] = {}
        out = np.empty(len(cols[0]))
        for i, vals in enumerate(zip(*cols)):
            if vals not in known:
                missing = any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
                known[vals] = float("nan") if missing else fn(*vals)
            out[i] = known[vals]
        return pd.Series(out)
    return apply


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_sf2)(t, df)


@pandas_udf(DoubleType())
def _t_q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_ppf)(p, df)


@pandas_udf(DoubleType())
def _chi2_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(chi2_sf)(x, df)


@pandas_udf(DoubleType())
def _binomial_udf(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _vectorize(binomial_sf)(k, n, p)


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value; null where t or df is null."""
    return F.when(t.isNull() | df.isNull(), F.lit(None).cast("double")) \
        .otherwise(_nan_to_null(_t_p_udf(t.cast("double"), df.cast("double"))))


def t_quantile(p: Column, df: Column) -> Column:
    """Student t quantile; null where df is null or not positive."""
    return F.when(df.isNull() | (df <= 0), F.lit(None).cast("double")) \
        .otherwise(_nan_to_null(_t_q_udf(p.cast("double"), df.cast("double"))))


def chi2_upper_p(x: Column, df: Column) -> Column:
    """Chi-square upper-tail p-value; null where x is null."""
    return F.when(x.isNull() | df.isNull(), F.lit(None).cast("double")) \
        .otherwise(_nan_to_null(_chi2_udf(x.cast("double"), df.cast("double"))))


def binomial_upper_p(k: Column, n: Column, p: Column) -> Column:
    """Probability of at least ``k`` successes in ``n`` trials of probability ``p``."""
    return _nan_to_null(_binomial_udf(k.cast("double"), n.cast("double"), p.cast("double")))
