"""Deterministic pseudorandom column expressions.

``F.rand(seed)`` depends on partitioning, and therefore on the cluster. These expressions hash the
seed, the draw name and the row's key columns instead, so values are reproducible across task
retries and clusters. Draws with different names are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


class RandomDraws:
    """Generate deterministic random values for rows identified by ``key_columns``."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._seed = seed
        self._identity = key_columns

    def uniform(self, name: str) -> Column:
        """Draw a double from 0 (inclusive) to 1 (exclusive)."""
        hashed = F.xxhash64(
            F.lit(self._seed).cast("long"), F.lit(name), *self._identity
        )
        bits = F.shiftrightunsigned(hashed, 64 - _DOUBLE_PRECISION_BITS)
        return bits / float(2**_DOUBLE_PRECISION_BITS)

    def integer(self, name: str, start: int, end: int) -> Column:
        """Draw an integer from ``start`` (inclusive) to ``end`` (exclusive)."""
        if end <= start:
            raise ValueError(f"no integer lies in [{start}, {end})")
        return (F.floor(self.uniform(name) * (end - start)) + start).cast("int")

    def chance(self, name: str, probability: float) -> Column:
        """Draw a boolean that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"{probability} is not a probability")
        return self.uniform(name) < probability

    def choice(self, name: str, *values: int | str) -> Column:
        """Draw one of ``values`` with equal probability."""
        return F.array(*map(F.lit, values))[self.integer(name, 0, len(values))]
