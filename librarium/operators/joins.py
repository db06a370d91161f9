"""Join keys that cannot pile up in one partition.

Rows whose key can never match (null, or a placeholder such as '') would all
hash to the same shuffle partition.  Giving each such row a filler key, spread
over many buckets by a row id, keeps them evenly spread; the join condition
must also require the row's key to be usable, so a filler never matches.
The filler uses a non-deterministic row id, so compute it in a projection
before the join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILLER_PREFIX = "\u0001unmatched:"


def spread_key(key: Column, usable: Column, buckets: int = 4096) -> Column:
    """``key`` where ``usable``, else a filler spread over ``buckets`` values."""
    filler = F.concat(F.lit(FILLER_PREFIX), (F.monotonically_increasing_id() % buckets).cast("string"))
    return F.when(usable, key).otherwise(filler)
