"""Seeded hash draws.

Randomness in this library is a function of a seed and a row key, never of
row order or partitioning, so every split, sample and permutation is
reproducible after a repartition or an executor loss, and can be restated in
SQL.  The draw takes the first 13 hex digits of ``md5(seed || ':' || key)``
as a 52-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
HASH_RANGE = float(2**HASH_BITS)


def _key_text(key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def hash_int(seed: int | str | Column, key: Column | str) -> Column:
    """First 13 hex digits of md5('<seed>:<key>') as a bigint in [0, 2^52)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), _key_text(key)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def hash_unit(seed: int | str | Column, key: Column | str) -> Column:
    """Uniform draw in (0, 1): (h + 0.5) / 2^52."""
    return (hash_int(seed, key).cast("double") + F.lit(0.5)) / F.lit(HASH_RANGE)


def hash_normal(seed: int, key: Column | str) -> Column:
    """Standard normal draw by Box-Muller on two seeded uniforms."""
    u1 = hash_unit(f"{seed}a", key)
    u2 = hash_unit(f"{seed}b", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
