"""How many different customers ordered in any period, from small summaries of single days.

A day's summary is a sketch of its customer ids.  Sketches of several days merge into that
of their union, whatever the overlap, so a period needs only summaries, never orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 registers, at most 16 KB a day: a standard error of about 0.8 %.
REGISTERS_LOG2 = 14
PERIODS = (7, 30, 365)


def daily_buyers(orders: DataFrame) -> DataFrame:
    """(day, buyers) with a sketch of each day's customers; late orders make a second row."""
    return (orders.where("order_date is not null").groupBy(F.to_date("order_date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS_LOG2)).alias("buyers")))


def add_days(orders: DataFrame, folder: str) -> None:
    """Add the summaries of new orders to those in ``folder``.

    Only the new orders are read.  Adding the same orders again changes no estimate."""
    daily_buyers(orders).write.mode("append").parquet(folder)


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))


def distinct_buyers(summaries: DataFrame, days: tuple[int, ...] = PERIODS) -> DataFrame:
    """For each day from the first to the last one, how many customers ordered on it or in the
    days before it, as ``buyers_<n>d`` for each number of days.

    Sketches of 2, 4, 8 and more days are made from two of half the length each.  Any period
    is covered by two of these, which may overlap, so a year costs no more than a week.
    """
    daily = _merged(summaries)
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    lengths, runs = 1, {1: daily.checkpoint()}
    while 2 * lengths <= max(days):
        half, lengths = runs[lengths], 2 * lengths
        runs[lengths] = _merged(half.unionByName(half.withColumn("day", F.date_add("day", lengths // 2)))
                                ).checkpoint()
    result = calendar
    for n in days:
        length = 1 << (n.bit_length() - 1)
        both = runs[length].unionByName(runs[length].withColumn("day", F.date_add("day", n - length)))
        counted = both.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(f"buyers_{n}d"))
        result = result.join(counted, "day", "left")
    return result.select("day", *[F.coalesce(f"buyers_{n}d", F.lit(0)).alias(f"buyers_{n}d") for n in days])
