"""Deterministic per-row pseudo-random numbers.

Seeded samplers such as ``DataFrame.sample`` depend on how rows are laid out in
partitions, so a recomputed partition (after a lost executor, or under another
partitioning) can pick different rows. Hashing a salt, a seed and a row key
instead gives every row a fixed number in [0, 1): the same seed and input pick
the same rows on any cluster, at any parallelism, on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_63 = float(2**63)


def unit_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) derived from ``(salt, seed, keys)``.

    Different salts give independent streams, so a sample and a split drawn
    with the same seed do not predict each other.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    # Clear the sign bit, then scale the 63 remaining bits to [0, 1).
    return F.shiftrightunsigned(F.shiftleft(h, 1), 1).cast("double") / F.lit(_TWO_POW_63)
