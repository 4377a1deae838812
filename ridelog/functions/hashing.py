"""Stable hashing of keys to buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_mod(data: Column, n: int | Column) -> Column:
    """SHA-256 digest of ``data`` read as an unsigned big-endian integer, mod n.

    The 256-bit digest is folded in eight 32-bit pieces:
    r = (r * 2^32 + piece) mod n, which stays inside a bigint for n < 2^31.
    """
    digest = F.sha2(data, 256)
    modulus = n if isinstance(n, Column) else F.lit(n)
    modulus = modulus.cast("bigint")
    rest = F.lit(0).cast("bigint")
    for at in range(1, 65, 8):
        rest = F.pmod(rest * F.lit(4294967296) + F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint"), modulus)
    return rest.cast("int")
