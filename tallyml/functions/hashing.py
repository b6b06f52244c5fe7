"""Seeded, partition-independent pseudo-random numbers from a row key.

``randomSplit`` and ``rand(seed)`` depend on how rows are partitioned, so the same seed can put
a row on different sides in different runs.  Hashing the key instead makes a row's side depend
only on its key and the seed: repeated deliveries of a record land together, and the result
does not change with row order, partitioning or other rows.

u = first 32 bits of md5('<salt><seed>:<key>') / 2^32, uniform in [0, 1).
The same value is computable in any SQL engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str | Column, seed: int, salt: str = "") -> Column:
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}{seed}:"), col.cast("string")))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return top32.cast("double") / F.lit(4294967296.0)
