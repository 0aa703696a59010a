"""Resampling of sums: bootstrap replicates and paired permutations.

Rows with equal values are interchangeable, so they are counted first and the
draws are made for whole groups: a multinomial count per group is the same as
drawing n single rows with replacement. The work follows the number of distinct
values, and a replicate always holds exactly n rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import ensure_checkpoint_dir

#: Distinct values whose draws are made in one task.
BLOCK_GROUPS = 20_000


def value_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct values of ``columns`` and how many ``rows`` hold them, computed once and stored."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).checkpoint()


def bootstrap_sums(groups: DataFrame, columns: list[str], replicates: int, seed: int, purpose: str = "bootstrap",
                   block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """Per replicate: ``n`` and the sums of ``columns`` over n of the n rows, drawn with replacement.

    ``groups`` comes from :func:`value_groups`; a null value adds nothing. The n draws are first dealt out to
    blocks of groups and then, block by block, to the groups. Without rows there are no replicates.
    """
    blocks = max(1, -(-groups.count() // block_groups))
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]
    placed = groups.select(F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("block"), "rows", *values)
    sizes = dict(sorted(map(tuple, placed.groupBy("block").agg(F.sum("rows")).collect())))
    total = sum(sizes.values())
    key = [seed, zlib.crc32(purpose.encode())]
    shares = np.random.default_rng(key).multinomial(total, [s / total for s in sizes.values()], replicates) if total else np.zeros((0, 0))
    dealt = dict(zip(sizes, shares.T, strict=True))

    def draw(block: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(columns)
        chances, x = part["rows"].to_numpy() / part["rows"].sum(), part[columns].to_numpy(float)
        rng = np.random.default_rng([*key, int(block[0])])
        sums = np.stack([rng.multinomial(n, chances) @ x for n in dealt[block[0]]])
        return pd.DataFrame({"replicate": np.arange(replicates), "n": dealt[block[0]], **dict(zip(columns, sums.T, strict=True))})

    schema = "replicate int, n long, " + ", ".join(f"`{c}` double" for c in columns)
    drawn = placed.groupBy("block").applyInPandas(draw, schema)
    return drawn.groupBy("replicate").agg(*[F.sum(c).alias(c) for c in ("n", *columns)])


def permutation_sums(groups: DataFrame, a: str, b: str, replicates: int, seed: int, purpose: str = "permutation") -> DataFrame:
    """Per replicate: the ``total`` over all rows of either ``a`` or ``b``, chosen by a fair coin for each row."""
    key = [seed, zlib.crc32(purpose.encode())]

    def draw(batches):
        for batch in batches:
            for x, y, rows in zip(batch[a], batch[b], batch["rows"], strict=True):
                rng = np.random.default_rng([*key, zlib.crc32(f"{float(x)} {float(y)}".encode())])
                heads = rng.binomial(rows, 0.5, replicates)
                yield pd.DataFrame({"replicate": np.arange(replicates), "total": heads * float(x) + (rows - heads) * float(y)})

    return groups.mapInPandas(draw, "replicate int, total double").groupBy("replicate").agg(F.sum("total").alias("total"))
