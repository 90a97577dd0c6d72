"""Orders and their lines stored in matching buckets, so that joining them moves no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = {"orders": "orders_by_order", "lines": "order_lines_by_order"}


def store_by_order(table: DataFrame, name: str, folder: str, buckets: int) -> None:
    """Write ``table`` whole as the catalogue's table ``name``, in buckets of ``order_id``.

    The files go to a new folder under ``folder``; a table of the same name then points
    there, and its earlier files stay where they are."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    (table.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", path)
     .format("parquet").saveAsTable(name))


def stored_order_lines(spark: SparkSession) -> DataFrame:
    """Each line whose order is stored, with its order, read bucket by bucket."""
    orders = spark.table(TABLES["orders"]).select(
        "order_id", "customer_id", "order_date", "order_status", "acquisition_channel")
    return (spark.table(TABLES["lines"]).join(orders.hint("merge"), "order_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "order_status",
                    "acquisition_channel", "product_id", "quantity", "line_total"))
