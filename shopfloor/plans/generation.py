"""Generation jobs sized from an existing store.

Each job generates tables with as many customers, products and orders as the
store under ``path`` holds, so a generated set can stand in for (or be
compared with) that store at the same scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import generate
from shopfloor.operators.integrity import union_all
from shopfloor.session import work_dir
from shopfloor.sources.csv import csv_export, csv_scan
from shopfloor.sources.store import read_table


def store_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Row counts of the customers, products and orders tables (three rows come back)."""
    names = ("shop_customers", "shop_products", "shop_orders")
    counted = union_all([read_table(spark, path, n).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(n).alias("t"), "n") for n in names])
    return {r.t: r.n for r in counted.collect()}


def generate_customers(spark: SparkSession, path: str, seed: int = generate.SEED,
                       as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """Generated customers, as many as the store holds."""
    n = store_sizes(spark, path)["shop_customers"]
    return generate.generate_customers(spark, n, seed, as_of).drop("gid")


def generate_products(spark: SparkSession, path: str, seed: int = generate.SEED,
                      as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """A generated catalogue, as large as the store's."""
    n = store_sizes(spark, path)["shop_products"]
    return generate.generate_products(spark, n, seed, as_of).drop("gid")


def _orders_and_items(spark: SparkSession, path: str, seed: int, as_of: dt.datetime):
    s = store_sizes(spark, path)
    products = generate.generate_products(spark, s["shop_products"], seed, as_of)
    return generate.generate_orders(spark, s["shop_orders"], s["shop_customers"], products,
                                    s["shop_products"], seed, as_of)


def generate_orders(spark: SparkSession, path: str, seed: int = generate.SEED,
                    as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """Generated orders with totals and running sentiment, as many as the store's."""
    return _orders_and_items(spark, path, seed, as_of)[0]


def generate_order_items(spark: SparkSession, path: str, seed: int = generate.SEED,
                         as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """Lines of the generated orders, priced from the generated catalogue."""
    return _orders_and_items(spark, path, seed, as_of)[1]


def generate_stock_events(spark: SparkSession, path: str, seed: int = generate.SEED,
                          as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """Stock movements of the generated products from their units sold."""
    s = store_sizes(spark, path)
    products = generate.generate_products(spark, s["shop_products"], seed, as_of)
    _, items = generate.generate_orders(spark, s["shop_orders"], s["shop_customers"], products,
                                        s["shop_products"], seed, as_of)
    return generate.generate_stock_events(products, items, seed, as_of)


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a CSV folder and count the records read back."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        target = f"{out_dir.rstrip('/')}/{name}"
        csv_export(df, target, name)
        frames.append(csv_scan(spark, target).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(frames)


def generate_store(spark: SparkSession, path: str, out_dir: str | None = None,
                   seed: int = generate.SEED, as_of: dt.datetime = generate.AS_OF) -> DataFrame:
    """Generate a full related data set sized like the store and export it as CSV."""
    s = store_sizes(spark, path)
    tables = generate.generate_store(spark, s["shop_customers"], s["shop_products"],
                                     s["shop_orders"], seed, as_of)
    return export_tables(tables, out_dir or work_dir(spark, "generated"))
