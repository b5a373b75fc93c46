"""Deterministic pseudo-random values from row keys, stable across reruns and task retries."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.columns import ColumnOrName


def hash_uniform(*keys: ColumnOrName) -> Column:
    """Hash `keys` to a value in [0, 1), uniformly distributed over distinct keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * 2.0**-53


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Hash `key` to a bucket in [0, `num_buckets`), uniformly distributed over distinct keys."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def poisson_from_uniform(uniform: Column) -> Column:
    """Convert a `hash_uniform` value to a Poisson(1) sample using the inverse CDF."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    sample = F.when(uniform < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < threshold, count)
    return sample.otherwise(len(cdf))
