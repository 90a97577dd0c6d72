"""Differences between two exports of the store, found without comparing equal parts.

An export spreads each table over parts by a hash of its key and keeps a tree of digests
over them.  Two trees are compared from the top: where a node's digests are equal, nothing
below it is looked at, and only parts that differ are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopfloor.operators.integrity import union_all

#: Parts of each table, and the parts or nodes under one node of the tree.
PARTS, BRANCHES = 64, 8
LEVELS = 3

DIFFERENCE = "table_name string, row_key string, change string, changed_columns array<string>"


def _digest(table: DataFrame) -> list:
    """Rows and the sum of their hashes; a null differs from an empty value."""
    cells = [cell for c in table.columns if c != "part" for cell in (F.col(c).isNull(), F.col(c))]
    return [F.count("*").alias("rows"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("digest")]


def write_export(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table, whose first column is its key, and the tree of digests to a new folder."""
    spark, leaves = next(iter(tables.values())).sparkSession, []
    for name, table in tables.items():
        part = F.pmod(F.xxhash64(table.columns[0]), F.lit(PARTS)).cast("int")
        placed = table.withColumn("part", part)
        placed.repartition(PARTS, "part").write.partitionBy("part").parquet(f"{folder}/{name}")
        written = spark.read.schema(placed.schema).parquet(f"{folder}/{name}")
        leaves.append(written.groupBy("part").agg(*_digest(written)).withColumn("table_name", F.lit(name)))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    node = F.floor(F.col("part") / F.pow(F.lit(BRANCHES), F.col("level"))).cast("int").alias("node")
    (union_all(leaves).select("*", levels).groupBy("level", "table_name", node)
     .agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
     .coalesce(1).write.partitionBy("level").parquet(f"{folder}/_digests"))


def different_parts(spark: SparkSession, old: str, new: str) -> dict[str, list[int]]:
    """The parts of each table whose digests differ, found from the top of the trees down."""
    trees = [spark.read.parquet(f"{folder}/_digests") for folder in (old, new)]
    above = None
    for level in range(LEVELS, -1, -1):
        sides = [tree.where(F.col("level") == level).select("table_name", "node", "rows", "digest") for tree in trees]
        if above is not None:
            under = [(F.col("table_name") == name) & F.floor(F.col("node") / BRANCHES).isin(nodes)
                     for name, nodes in above.items()]
            sides = [side.where(F.expr("false") if not under else _any(under)) for side in sides]
        differing = sides[0].exceptAll(sides[1]).unionByName(sides[1].exceptAll(sides[0]))
        above = {}
        for row in differing.select("table_name", "node").distinct().collect():
            above.setdefault(row.table_name, []).append(row.node)
        if not above:
            break
    return above


def _any(conditions: list):
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found


def compare_exports(spark: SparkSession, old: str, new: str, schemas: dict[str, StructType]) -> DataFrame:
    """One row for each row that was added, changed or removed from ``old`` to ``new``, in the
    tables that ``schemas`` names.

    Rows are matched by their table's first column, which is unique.  ``changed_columns``
    names what differs in a changed row.  Two nulls are equal, a null and '' are not.
    """
    found = [spark.createDataFrame([], DIFFERENCE)]
    parts = different_parts(spark, old, new)
    for name in (t for t in schemas if t in parts):
        placed = StructType([*schemas[name].fields, StructField("part", IntegerType())])
        sides = [spark.read.schema(placed).parquet(f"{folder}/{name}").where(F.col("part").isin(parts[name]))
                 for folder in (old, new)]
        key, *columns = schemas[name].names
        before, after = (side.select(F.col(key).cast("string").alias("row_key"), F.struct(*columns).alias(which))
                         for side, which in zip(sides, ("before", "after")))
        differs = F.filter(F.array(*[F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c))
                                     for c in columns]), lambda c: c.isNotNull())
        change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
                  .otherwise("changed"))
        found.append(before.join(after, "row_key", "full").select(
            F.lit(name).alias("table_name"), "row_key", change.alias("change"),
            F.when(change == "changed", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("change <> 'changed' or size(changed_columns) > 0"))
    return union_all(found)
