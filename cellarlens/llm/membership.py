"""A filter of fixed size that spares a join most of the rows without a partner."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26
_PER_BITMAP = 1 << 15


def possible_members(keys: DataFrame) -> Callable[..., Column]:
    """A test whether the values of some columns may be a row of ``keys``.

    It never misses a row of ``keys``.  Its bitmap takes 8 MB whatever the number of keys; the more keys,
    the more other rows pass, so a join must follow.
    """
    def slot(columns) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(_BITS)) + 1

    marked = keys.select(slot(keys.columns).alias("slot"))
    maps = (marked.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
    table = np.zeros((_BITS // _PER_BITMAP, _PER_BITMAP // 8), np.uint8)
    for bucket, bits in zip(maps["bucket"].to_pylist(), maps["bits"].to_pylist()):
        table[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.ravel())

    @F.arrow_udf("boolean")
    def marked_slot(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy() - 1
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda *columns: marked_slot(slot(columns))
