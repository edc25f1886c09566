"""A fixed-size filter of 64-bit hashes, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22  # half a megabyte, for any number of hashes


def hash_bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits for the values of the bigint column ``hash``, by their top bits; further hashes may pass by chance."""
    slot = F.shiftrightunsigned("hash", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) % 32 as int))")
    cells = (hashes.where("hash is not null").groupBy(F.shiftright(slot, 5).alias("cell"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 5), np.uint32)
    out[np.asarray(cells["cell"], np.int64)] = np.asarray(cells["bits"], np.int64).astype(np.uint32)
    return out


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - BITS)
    return (bitmap[(slot >> np.uint64(5)).astype(np.int64)] >> (slot % np.uint64(32)).astype(np.uint32)) & np.uint32(1) == 1
