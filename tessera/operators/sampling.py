"""Sampling with replacement.

``poisson_sample`` is Spark's own ``sample(withReplacement=True)``: each row
appears a Poisson(fraction) number of times. It is fast but, even with a
seed, its draw depends on how the data is partitioned.

``keyed_poisson_sample`` makes the draw a function of (seed, row key) only:
the first 32 bits of ``md5("<seed>:<key>")`` give a uniform integer, which
is turned into a Poisson count by comparing it with the cumulative
distribution scaled to 2^32. The same seed gives the same bag of rows on any
partitioning, rows with equal content but different keys are drawn
independently, and any engine with md5 can reproduce the sample exactly.
"""
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO_32 = 2**32


def poisson_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def poisson_cdf(mean: float, tail: float = 1e-16) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the next term is below ``tail``
    (past the mode), so draws beyond the table have negligible probability."""
    if mean <= 0:
        return [1.0]
    term = math.exp(-mean)
    total, k, cdf = term, 0, [term]
    while k < mean or term >= tail:
        k += 1
        term *= mean / k
        total += term
        cdf.append(min(total, 1.0))
    return cdf


def poisson_thresholds(mean: float) -> list[int]:
    """Cumulative Poisson probabilities scaled to 32-bit integers; the last
    is 2^32, so every 32-bit draw falls below it."""
    thresholds = [min(_TWO_32, int(math.floor(c * _TWO_32))) for c in poisson_cdf(mean)]
    thresholds[-1] = _TWO_32
    return thresholds


def keyed_poisson_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Each row repeated k times, k ~ Poisson(fraction) drawn from (seed, keys)."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    u = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    # Inverse CDF as a CASE chain: k is the first index with u < T(k).
    thresholds = poisson_thresholds(fraction)
    copies = F.when(u < F.lit(thresholds[0]), F.lit(0))
    for k, threshold in enumerate(thresholds[1:], start=1):
        copies = copies.when(u < F.lit(threshold), F.lit(k))
    copies = copies.otherwise(F.lit(len(thresholds)))
    drawn = df.withColumn("_k", copies).where(F.col("_k") > 0)
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_k")))).drop("_k", "_copy")
