"""Deterministic randomness derived from row keys.

A draw is a hash of ``seed``, a purpose string and the row's keys, so it does
not depend on partitioning, row order or task retries, and DuckDB can repeat
it exactly: ``u = (h + 0.5) / 2**52`` where ``h`` is the integer value of the
first 13 hex digits of ``md5(concat_ws(':', seed, purpose, keys...))``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def _as_col(key) -> Column:
    return key if isinstance(key, Column) else F.col(key) if isinstance(key, str) else F.lit(key)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform draw in (0, 1) for every row, fixed by ``seed``, ``purpose`` and the keys."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_as_col(k).cast("string") for k in keys]
    digest = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13)
    return (F.conv(digest, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def uniform_sql(seed: int, purpose: str, *keys: str) -> str:
    """The same draw as DuckDB SQL text, for oracles over the same rows."""
    args = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"((('0x' || substr(md5(concat_ws(':', {args})), 1, 13))::BIGINT + 0.5) / {_SCALE!r})"


def normal(seed: int, purpose: str, *keys) -> Column:
    """A standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = uniform(seed, purpose + ":r", *keys)
    u2 = uniform(seed, purpose + ":t", *keys)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _poisson_one_bounds(max_count: int = 20) -> list[float]:
    """Cumulative probabilities of Poisson(1) for counts 0..max_count-1."""
    bounds, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_count):
        total += term
        bounds.append(total)
        term /= k + 1
    return bounds


POISSON_ONE_CDF = _poisson_one_bounds(14)


def poisson_one(u: Column) -> Column:
    """Inverse CDF of Poisson(1) applied to a uniform draw: a bootstrap multiplicity."""
    expr = F.lit(len(POISSON_ONE_CDF))
    for k in reversed(range(len(POISSON_ONE_CDF))):
        expr = F.when(u < F.lit(POISSON_ONE_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def poisson_one_sql(u_sql: str) -> str:
    """DuckDB text of :func:`poisson_one`."""
    cases = " ".join(f"WHEN {u_sql} < {b!r} THEN {k}" for k, b in enumerate(POISSON_ONE_CDF))
    return f"(CASE {cases} ELSE {len(POISSON_ONE_CDF)} END)"
