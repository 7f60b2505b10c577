"""A fixed-size table of bits that says which 64-bit values can't be in a set."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**25 bits are 4 MB, whatever the size of the set.
BITS = 25


def bit_table(values: DataFrame, column: str) -> Broadcast:
    """Broadcast one bit per value of a long column, built in pieces by the executors.

    The table has the same size for any input.  A fuller table lets more
    foreign values pass, so what it lets through is joined exactly afterwards.
    """
    place = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    parts = (values.select(F.bitmap_bucket_number(place).alias("part"),
                           F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros((1 << BITS) // 8, np.uint8)
    for row in parts:
        piece = np.frombuffer(row["bits"], np.uint8)
        start = (row["part"] - 1) * len(piece)
        table[start:start + len(piece)] = piece
    return values.sparkSession.sparkContext.broadcast(table)


def may_contain(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that are surely not in the set."""
    place = values.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0
