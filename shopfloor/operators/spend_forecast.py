"""What each customer will spend in the next quarter, learned from earlier quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.kpis import total

QUARTER = dt.timedelta(days=91)
#: Quarters before the cut-off whose spend the model learns from.
LEARNED_QUARTERS = 4


def quarters(orders: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Per customer and quarter: what they spent in it, and what was known of them when it began.

    ``cut`` is the quarter's start: ``cut_off`` or one of those before it.  ``recent`` is the
    spend of the quarter before, ``usual`` the mean of the four before, and ``activity`` the
    power of two that their number of orders reaches.  Customers have rows from their first
    order on.
    """
    cuts = F.array(*[F.lit(cut_off - QUARTER * back) for back in range(LEARNED_QUARTERS + 1)])
    rows = orders.select("customer_id", "order_date", "total_amount", F.explode(cuts).alias("cut"))
    at, cut = F.col("order_date"), F.col("cut")

    def spent(first: int, last: int):
        within = (at >= cut + F.lit(QUARTER * first)) & (at < cut + F.lit(QUARTER * last))
        return F.coalesce(F.sum(F.when(within, F.col("total_amount"))), F.lit(0))

    known = F.count_if((at < cut) & (at >= cut - F.lit(QUARTER * 4)))
    return (rows.groupBy("customer_id", "cut").agg(
                total(spent(0, 1)).alias("spend"), total(spent(-1, 0)).alias("recent"),
                (spent(-4, 0).cast("double") / 4).alias("usual"),
                F.floor(F.log2(known + 1)).alias("activity"), F.min(at).alias("first_order"))
            .where("first_order < cut").drop("first_order"))


def fit(past: DataFrame) -> DataFrame:
    """For each activity, the share of their usual spend that customers spend in a quarter.

    The median of the shares, weighted by usual spend, has the least absolute error.  Shares
    are rounded to hundredths, so few different ones have to be counted.
    """
    share = F.round(F.col("spend").cast("double") / F.col("usual"), 2)
    return past.where("usual > 0").groupBy("activity").agg(
        F.percentile(share, 0.5, F.ceil("usual")).alias("share"))


def predict(now: DataFrame, model: DataFrame) -> DataFrame:
    """``now`` with ``predicted_spend``; the usual spend where the model knows no share."""
    guess = F.greatest(F.round(F.col("usual") * F.coalesce("share", F.lit(1.0)), 2), F.lit(0.0))
    return now.join(F.broadcast(model), "activity", "left").withColumn("predicted_spend", guess)


def errors(predicted: DataFrame) -> DataFrame:
    """The summed absolute error, next to that of taking the last quarter's spend."""
    return predicted.agg(F.sum(F.abs(F.col("predicted_spend") - F.col("spend"))).alias("model_error"),
                         F.sum(F.abs(F.col("recent") - F.col("spend"))).cast("double").alias("simple_error"))
