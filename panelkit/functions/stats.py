"""Student t and F probabilities for aggregated statistics.

Applied to model-sized results only (a handful of coefficients), never to
data rows. With ``x = sqrt(df) * tan(angle)`` the density becomes a power of
the cosine on a finite interval, which Gauss-Legendre panels integrate to
machine precision.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_PANELS = 48


def _cosine_power(low: float, high: float, power: float, sine_power: float = 0.0) -> float:
    """Integral of ``cos(angle) ** power * sin(angle) ** sine_power`` between two angles."""
    edges = np.linspace(low, high, _PANELS + 1)
    half = np.diff(edges)[:, None] / 2
    angles = (edges[:-1, None] + half) + half * _NODES
    logs = power * np.log(np.cos(angles))
    if sine_power:
        logs += sine_power * np.log(np.sin(angles))
    return float((half * _WEIGHTS * np.exp(logs)).sum())


def _upper_tail(t: float, df: float) -> float:
    """P(T > t) for ``t >= 0``."""
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    start = math.atan(t / math.sqrt(df))
    if df < 1 or t < 0.5:  # the part below t is smooth and not much larger than the tail
        return 0.5 - scale * _cosine_power(0.0, start, df - 1)
    end = math.pi / 2
    if df > 1:  # beyond this angle the power is under 1e-30 of its value at the start
        end = math.acos(math.cos(start) * math.exp(-70.0 / (df - 1)))
    return scale * _cosine_power(start, end, df - 1)


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(df) or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return 2.0 * _upper_tail(abs(t), df)


def t_cdf(t: float, df: float) -> float:
    """P(T <= t)."""
    tail = _upper_tail(abs(t), df)
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse of ``t_cdf`` by bisection (to machine precision)."""
    low, high = -1.0, 1.0
    while t_cdf(low, df) > p:
        low *= 2.0
    while t_cdf(high, df) < p:
        high *= 2.0
    while high - low > 1e-14 * max(1.0, abs(low)):
        middle = 0.5 * (low + high)
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, df) < p else (low, middle)
    return 0.5 * (low + high)


def f_upper_p(f: float, df1: float, df2: float) -> float:
    """P(F > f) for ``f >= 0``, with ``df1`` and ``df2`` of at least one.

    With ``tan(angle) ** 2 = df1 * f / df2`` the density is a product of powers of sine and cosine.
    """
    if f <= 0:
        return 1.0
    scale = 2 * math.exp(math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2))
    start, peak = math.atan(math.sqrt(df1 * f / df2)), math.atan(math.sqrt((df1 - 1) / max(df2 - 1, 1e-9)))
    if start < peak:
        return max(0.0, 1 - scale * _cosine_power(0.0, start, df2 - 1, df1 - 1))
    end = math.acos(math.cos(start) * math.exp(-70.0 / (df2 - 1))) if df2 > 1 else math.pi / 2
    return min(1.0, scale * _cosine_power(start, end, df2 - 1, df1 - 1))
