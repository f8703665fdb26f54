"""Pseudo-random numbers hashed from row keys, so they are deterministic across retries, reruns and partitionings."""

import zlib

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def uniform_draw(purpose: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Draws for different purposes or seeds are independent."""
    salt = lit(zlib.crc32(f"{purpose}:{seed}".encode())).cast("long")
    return shiftrightunsigned(xxhash64(salt, *keys), 11) * 2.0**-53
