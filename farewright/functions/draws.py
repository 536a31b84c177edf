"""Deterministic pseudorandom values derived by hashing a row key.

Unlike ``rand``, a hash is stable across task retries, repartitioning and job restarts, so splits
stay consistent without sorting or caching.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_MANTISSA_BITS = 53

# Above this count, the Poisson tail probability is below the resolution of a uniform draw.
_LARGEST_POISSON_COUNT = 18


def random_bits(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent draws."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(
        random_bits(salt, *key_cols, seed=seed), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)


def random_int(
    upper_bound: int, salt: str, *key_cols: Column | str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(random_bits(salt, *key_cols, seed=seed), F.lit(upper_bound)).cast(
        "int"
    )


def poisson_count(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 using the inverse CDF."""
    pmf = (
        math.exp(-1) / math.factorial(count) for count in range(_LARGEST_POISSON_COUNT)
    )
    cases = [F.when(draw < bound, count) for count, bound in enumerate(accumulate(pmf))]
    return F.coalesce(*cases, F.lit(_LARGEST_POISSON_COUNT))
