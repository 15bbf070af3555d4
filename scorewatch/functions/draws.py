"""Hash-based random numbers that are deterministic across retries and file layouts."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

_DOUBLE_BITS = 53
# Beyond this count the Poisson(1) tail is smaller than the resolution of a uniform draw.
_POISSON_SUPPORT = 18


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by ``seed`` and ``cols``."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def poisson_count(uniform_draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_POISSON_SUPPORT))
    zero_prob, *cumulative_probs = itertools.accumulate(pmf)
    count_expr = when(uniform_draw < zero_prob, 0)
    for count, cumulative_prob in enumerate(cumulative_probs, start=1):
        count_expr = count_expr.when(uniform_draw < cumulative_prob, count)
    return count_expr.otherwise(_POISSON_SUPPORT)
