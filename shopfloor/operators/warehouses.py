"""Where stock lies: its course at each warehouse, and what to move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ranking import running_sum


def with_warehouse(events: DataFrame, places: DataFrame) -> DataFrame:
    """Stock events with their ``warehouse``: lower case without surrounding spaces, '' if unknown."""
    name = F.coalesce(F.trim(F.lower("warehouse")), F.lit(""))
    return (events.select("event_id", "product_id", "event_timestamp", "quantity_change")
            .join(places.select("event_id", "warehouse"), "event_id", "left")
            .withColumn("warehouse", name))


def warehouse_stock_report(events: DataFrame, places: DataFrame) -> DataFrame:
    """Stock now, lowest stock and stock-outs of every product at each warehouse.

    A stock-out starts at an event that leaves nothing where there was something, or at the
    first event if it leaves nothing.  The last start is the open stock-out's when the stock
    is still at or below zero.
    """
    after, before = F.col("stock_after"), F.col("stock_after") - F.col("quantity_change")
    runs = running_sum(with_warehouse(events, places), ["product_id", "warehouse"],
                       ["event_timestamp", "event_id"], F.to_date("event_timestamp"),
                       {"stock_after": F.col("quantity_change"), "number": F.lit(1)})
    empties = (after <= 0) & ((before > 0) | (F.col("number") == 1))
    return runs.groupBy("product_id", "warehouse").agg(
        F.sum("quantity_change").alias("stock_now"), F.min("stock_after").alias("lowest_stock"),
        F.count_if(empties).alias("stockouts"),
        F.when(F.sum("quantity_change") <= 0, F.max(F.when(empties, F.col("event_timestamp"))))
        .alias("out_since"))


def plan_stock_transfers(events: DataFrame, places: DataFrame) -> DataFrame:
    """Which units to move so that warehouses short of a product get them from those that hold it.

    Per product, held units stand in one line and missing units in another, the largest
    stock or shortage first, and the n-th missing unit is covered by the n-th held one.  The
    ends of all shares are laid on one scale: between two neighbouring ends, giver and taker
    are those whose shares end next.  This takes a row per warehouse, not per pair.  Stock
    of unknown place takes no part.
    """
    stock = (with_warehouse(events, places).where("warehouse != ''")
             .groupBy("product_id", "warehouse").agg(F.sum("quantity_change").alias("stock"))
             .where("stock != 0").withColumn("holds", F.col("stock") > 0))
    line = (Window.partitionBy("product_id", "holds").orderBy(F.abs("stock").desc(), "warehouse")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = stock.withColumn("end", F.sum(F.abs("stock")).over(line))
    scale = Window.partitionBy("product_id").orderBy("end", "holds")
    onward = scale.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def next_to_end(holds: bool):
        return F.first(F.when(F.col("holds") == holds, F.col("warehouse")), ignorenulls=True).over(onward)

    return (ends.select("product_id", next_to_end(True).alias("from_warehouse"),
                        next_to_end(False).alias("to_warehouse"),
                        (F.col("end") - F.lag("end", 1, 0).over(scale)).alias("units"))
            .where("units > 0 and from_warehouse is not null and to_warehouse is not null"))


WAREHOUSE_STOCK_REPORT_SQL = """
WITH placed AS (
  SELECT e.*, coalesce(trim(lower(w.warehouse)), '') AS warehouse
  FROM stock_events e LEFT JOIN stock_event_warehouses w USING (event_id)),
runs AS (
  SELECT *, sum(quantity_change) OVER (PARTITION BY product_id, warehouse
                                       ORDER BY event_timestamp, event_id) AS stock
  FROM placed),
steps AS (
  SELECT *, stock <= 0 AND coalesce(lag(stock) OVER (PARTITION BY product_id, warehouse
                                                     ORDER BY event_timestamp, event_id), 1) > 0 AS empties
  FROM runs)
SELECT product_id, warehouse, sum(quantity_change)::BIGINT AS stock_now, min(stock)::BIGINT AS lowest_stock,
       count(*) FILTER (empties) AS stockouts,
       CASE WHEN sum(quantity_change) <= 0 THEN max(event_timestamp) FILTER (empties) END AS out_since
FROM steps GROUP BY ALL
"""

PLAN_STOCK_TRANSFERS_SQL = """
WITH stock AS (
  SELECT product_id, trim(lower(warehouse)) AS warehouse, sum(quantity_change) AS units
  FROM stock_events JOIN stock_event_warehouses USING (event_id)
  WHERE trim(lower(warehouse)) != '' GROUP BY ALL),
shares AS (
  SELECT *, sum(abs(units)) OVER (PARTITION BY product_id, units > 0 ORDER BY abs(units) DESC, warehouse) AS upto
  FROM stock WHERE units != 0)
SELECT h.product_id, h.warehouse AS from_warehouse, m.warehouse AS to_warehouse,
       (least(h.upto, m.upto) - greatest(h.upto - h.units, m.upto + m.units))::BIGINT AS units
FROM shares h JOIN shares m ON h.product_id = m.product_id AND h.units > 0 AND m.units < 0
WHERE least(h.upto, m.upto) > greatest(h.upto - h.units, m.upto + m.units)
"""
