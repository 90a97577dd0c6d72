"""Small filters that tell most rows apart without moving them.

A filter is a table of 64-bit words with a bit for each cell that holds a value.
It is broadcast, so its size is bounded by ``MAX_BITS``.  A look-up can be wrong
only in one way, by finding a value that isn't there; rows found go on to an
exact step, all others are settled where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28  # at most 4 million words
BITS_PER_VALUE = 16


def bits_for(values: int) -> int:
    """A power of two of at least 16 bits per value, within the bound."""
    return min(MAX_BITS, max(1 << 16, 1 << (values * BITS_PER_VALUE - 1).bit_length()))


def cell(value: Column, bits: int, function: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(function), value), F.lit(bits))


def build(cells: DataFrame) -> DataFrame:
    """The filter of a table with a column ``cell``."""
    return (cells.groupBy(F.shiftright("cell", 6).alias("filter_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("filter_bits")))


def look_up(rows: DataFrame, filter_: DataFrame, cell_: Column, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: whether the filter has the cell."""
    found = F.coalesce(F.getbit("filter_bits", F.col("filter_cell") % 64) == 1, F.lit(False))
    return (rows.withColumn("filter_cell", cell_)
            .withColumn("filter_word", F.shiftright("filter_cell", 6))
            .join(F.broadcast(filter_), "filter_word", "left").withColumn(name, found)
            .drop("filter_word", "filter_cell", "filter_bits"))


def with_shared_value(rows: DataFrame, value: str) -> DataFrame:
    """The rows whose ``value`` occurs in several rows, with the ``count`` of these.  Values
    move once to be counted; after that only rows move that have a chance to stay."""
    shared = rows.groupBy(value).count().where("count > 1").checkpoint()
    bits = bits_for(shared.count())
    filter_ = build(shared.select(cell(F.col(value), bits).alias("cell")))
    likely = look_up(rows, filter_, cell(F.col(value), bits), "likely")
    return likely.where("likely").drop("likely").join(shared, value)
