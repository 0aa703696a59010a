"""Closed-form linear models from distributed moments.

A fit is one aggregation pass over the rows that returns cross-products
about a centre (a d x d matrix, model-sized); the solve happens on the
driver with NumPy. Sweeps over a penalty or a polynomial order reuse the same
moments, so 500 ridge fits cost one pass over the data, not 500.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sums over rows of deviations dx = x - cx and dy = y - cy about a centre (cx, cy)."""

    n: int
    cx: np.ndarray
    cy: float
    xx: np.ndarray  # sum dx dx^T
    xy: np.ndarray  # sum dx dy
    yy: float  # sum dy^2
    sx: np.ndarray  # sum dx
    sy: float  # sum dy

    def __add__(self, other: Moments) -> Moments:
        """Moments of both sets of rows, which must have the same centre."""
        sums = {name: getattr(self, name) + getattr(other, name) for name in ("n", "xx", "xy", "yy", "sx", "sy")}
        return Moments(cx=self.cx, cy=self.cy, **sums)

    def centred(self) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        """Means and cross-products about the rows' own means."""
        mx = self.cx + self.sx / self.n
        my = self.cy + self.sy / self.n
        xx = self.xx - np.outer(self.sx, self.sx) / self.n
        xy = self.xy - self.sx * self.sy / self.n
        return mx, my, xx, xy


def feature_means(df: DataFrame, features: str, label: str, d: int) -> tuple[np.ndarray, float]:
    row = df.agg(F.avg(label), *[F.avg(F.col(features)[i]) for i in range(d)]).first()
    return np.array([v or 0.0 for v in row[1:]], dtype=float), float(row[0] or 0.0)


def moments(df: DataFrame, features: str, label: str, d: int, centre: tuple[np.ndarray, float]) -> Moments:
    """One partially aggregated pass: counts, sums and cross-products of deviations from ``centre``."""
    return _as_moments(df.agg(*_deviation_sums(features, label, d, centre)).first(), d, centre)


def moments_by(df: DataFrame, group: str, features: str, label: str, d: int, centre: tuple[np.ndarray, float]) -> dict:
    """The moments of every group, from one pass; there must be few groups."""
    rows = df.groupBy(group).agg(*_deviation_sums(features, label, d, centre)).collect()
    return {row[0]: _as_moments(row[1:], d, centre) for row in rows}


def _deviation_sums(features: str, label: str, d: int, centre: tuple[np.ndarray, float]) -> list[Column]:
    cx, cy = centre
    xs = [F.col(features)[i] - F.lit(float(cx[i])) for i in range(d)]
    y = F.col(label) - F.lit(float(cy))
    aggs = [F.count(F.lit(1)), F.sum(y * y), F.sum(y)]
    aggs += [F.sum(x) for x in xs] + [F.sum(x * y) for x in xs]
    return aggs + [F.sum(xs[i] * xs[j]) for i in range(d) for j in range(i, d)]


def _as_moments(sums, d: int, centre: tuple[np.ndarray, float]) -> Moments:
    vals = [0.0 if v is None else float(v) for v in sums]
    xx = np.zeros((d, d))
    upper = np.triu_indices(d)
    xx[upper] = xx.T[upper] = vals[3 + 2 * d :]
    return Moments(
        n=int(vals[0]), cx=np.asarray(centre[0], dtype=float), cy=float(centre[1]), xx=xx,
        xy=np.array(vals[3 + d : 3 + 2 * d]), yy=vals[1], sx=np.array(vals[3 : 3 + d]), sy=vals[2],
    )


def solve_ridge(m: Moments, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    """w, b minimising sum (y - x.w - b)^2 + alpha |w|^2; the intercept is not penalised.

    With alpha = 0 and a singular system, (w, b) is the solution of least norm, b included.
    """
    mx, my, xx, xy = m.centred()
    if alpha == 0.0:
        w = np.linalg.pinv(xx, rcond=1e-13, hermitian=True) @ xy
        size, axes = np.linalg.eigh(xx)
        free = axes[:, np.abs(size) <= 1e-13 * np.abs(size).max()]
        # Moving w along a free axis changes only b; this is the step with the smallest |w|^2 + b^2.
        slope = free.T @ mx
        w = w + free @ slope * (my - float(mx @ w)) / (1.0 + float(slope @ slope))
    else:
        w = np.linalg.solve(xx + alpha * np.eye(len(xy)), xy)
    return w, my - float(mx @ w)


def sse(m: Moments, w: np.ndarray, b: float) -> float:
    """Sum of squared errors of (w, b) over the rows summarised by ``m``."""
    c = m.cy - float(m.cx @ w) - b
    quad = m.yy - 2.0 * float(w @ m.xy) + float(w @ m.xx @ w)
    return max(quad + 2.0 * c * (m.sy - float(w @ m.sx)) + m.n * c * c, 0.0)


def rmse(m: Moments, w: np.ndarray, b: float) -> float:
    return float(np.sqrt(sse(m, w, b) / m.n)) if m.n else float("nan")


def predict(features: Column, w: np.ndarray, b: float) -> Column:
    terms = [features[i] * F.lit(float(w[i])) for i in range(len(w))]
    return sum(terms[1:], terms[0]) + F.lit(float(b))
