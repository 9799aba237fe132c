"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt and the row's keys. Unlike ``F.rand``, it does not depend
on row order or partitioning, so task retries and reruns produce the same values.
Values generated with different salts are independent of each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Clip normal samples at this many standard deviations to bound their range (affects ~1 in 10^15).
MAX_DEVIATIONS = 8.0

_FRACTION_BITS = 52


def random_bits(salt: str, keys: Sequence[Column | str], seed: int) -> Column:
    """Return a signed 64-bit integer, uniformly distributed over its full range."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys)


def uniform(salt: str, keys: Sequence[Column | str], seed: int) -> Column:
    """Return a uniformly distributed double in the open interval (0, 1)."""
    fraction = F.shiftrightunsigned(random_bits(salt, keys, seed), 64 - _FRACTION_BITS)
    return (fraction + 0.5) / 2.0**_FRACTION_BITS


def standard_normal(salt: str, keys: Sequence[Column | str], seed: int) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(radius_quantile(salt, keys, seed)))
    angle = 2.0 * math.pi * uniform(f"{salt} angle", keys, seed)
    return F.greatest(
        F.lit(-MAX_DEVIATIONS), F.least(radius * F.cos(angle), F.lit(MAX_DEVIATIONS))
    )


def radius_quantile(salt: str, keys: Sequence[Column | str], seed: int) -> Column:
    """Return the upper-tail probability of the sample's Box-Muller radius, using a single hash."""
    return uniform(f"{salt} radius", keys, seed)


def max_radius_quantile(z_score: Column) -> Column:
    """Return the largest :func:`radius_quantile` at which a normal sample can reach ``z_score``."""
    return F.exp(-0.5 * z_score**2)
