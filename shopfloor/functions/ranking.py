"""Order statistics and running totals that stay parallel at any size.

``with_position`` numbers rows in a global order without a single-partition
window: the data is range-partitioned and sorted by Spark, each row takes its
partition id and index within the partition, and a per-partition offset (one
row per partition, a bounded broadcast) turns that into a global position.
The tagged rows are checkpointed to the shared folder first, so positions do
not change if a task is retried after an executor loss.

``running_sum`` computes per-key running totals in a given order.  A plain
window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one task,
which fails when one key (a reseller, a hot product) holds a large share of
the table.  Instead the rows are split into ordered buckets (for example the
day of the timestamp), running totals are taken within each (key, bucket) and
the totals of earlier buckets, a table of at most keys x buckets rows, are
added as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 1 << 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_spread(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally by ``order``, breaking ties by a per-row id.

    Range partitioning by the sort key alone puts every row of a repeated
    value into one partition; with the id in the key, such a run is split
    over as many partitions as its size calls for.
    """
    return (df.withColumn("_tie", F.monotonically_increasing_id())
            .orderBy(*order, F.col("_tie")).drop("_tie"))


def with_position(df: DataFrame, *order: Column | str, name: str = "pos",
                  total_name: str | None = None) -> DataFrame:
    """Add the 0-based position of each row in the global order ``order``.

    Ties get distinct, arbitrary positions.  A per-row id is appended to the
    sort order, so a value shared by a large share of the rows is split over
    several range partitions instead of filling one.  With ``total_name`` the
    total row count is added as well, without a separate action.
    """
    cols = list(df.columns)
    tagged = (sort_spread(df, *order)
              .select(*cols, F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is bounded.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    local = F.col("_mid") - F.col("_pid").cast("long") * F.lit(_LOCAL_BITS)
    extra = [F.col("_total").alias(total_name)] if total_name else []
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + local).alias(name), *extra))


def nearest_rank(df: DataFrame, value: str, ps: list[float]) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(p * n) in ascending order.

    Returns ``(percentile, value, n)`` with one row per ``p``.  Only the rows at
    the wanted positions leave the sorted data.
    """
    spark = df.sparkSession
    pos = with_position(df.select(value), F.col(value).asc())
    wanted = spark.createDataFrame([(float(p),) for p in ps], "percentile double")
    k = F.greatest(F.ceil(F.col("percentile") * F.col("_n")), F.lit(1)) - 1
    n = df.agg(F.count(F.lit(1))).scalar()
    targets = wanted.withColumn("_n", n).select("percentile", k.alias("pos"), "_n")
    return (pos.select(value, "pos").join(F.broadcast(targets), "pos")
            .select("percentile", F.col(value).alias("value"), F.col("_n").alias("n")))


def rank_below(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name``: how many rows have a strictly smaller ``value`` (larger if descending).

    Rows are numbered in the value order; the first position of each distinct
    value is the count of rows strictly before it.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    pos = with_position(df, order, name="_pos")
    first = pos.groupBy(value).agg(F.min("_pos").alias(name))
    return pos.drop("_pos").join(first, value)


def _null_safe_keys(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key column by a non-null value plus an is-null flag.

    Plain equality on the pair matches null with null, so a join on them keeps
    its keys as columns and can reuse the hash partitioning of an earlier
    window on the same columns (a null-safe ``<=>`` join cannot).
    """
    out, names = df, []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            zero = F.lit("")
        elif isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            zero = F.lit(0).cast("timestamp").cast(dtype)
        elif isinstance(dtype, T.BooleanType):
            zero = F.lit(False)
        else:
            zero = F.lit(0).cast(dtype)
        out = (out.withColumn(f"_kn_{c}", F.col(c).isNull())
               .withColumn(f"_kv_{c}", F.coalesce(F.col(c), zero)))
        names += [f"_kv_{c}", f"_kn_{c}"]
    return out, names


def count_below_in_small_domain(df: DataFrame, value: str, name: str,
                                descending: bool = False) -> DataFrame:
    """Add ``name``: rows with a strictly smaller ``value`` (larger if descending).

    For columns with few distinct values (days in a calendar span, order
    counts): rows are counted per value, the counts are accumulated over the
    sorted distinct values in one small window, and the result joins back.
    The window holds one row per distinct value, not per row.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = counts.select(value, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias(name))
    return df.join(below, value)


def running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums per ``keys`` in the order ``order``.

    ``bucket`` must not decrease along ``order`` within a key (the day of the
    ordering timestamp, say).  Each output column ``name`` in ``sums`` is the
    sum of its expression over the key's rows up to and including this one.
    Rows are shuffled once, by key and bucket; the offsets table (keys x
    buckets rows) joins them on that same partitioning.
    """
    b = df.withColumn("_bucket", bucket)
    for name, expr in sums.items():
        b = b.withColumn(f"_v_{name}", expr)
    b, key_cols = _null_safe_keys(b, keys)
    b, bucket_cols = _null_safe_keys(b, ["_bucket"])
    part = key_cols + bucket_cols
    within = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.select(*df.columns, *part,
                     *[F.sum(f"_v_{n}").over(within).alias(f"_in_{n}") for n in sums])
    per_bucket = b.groupBy(*part).agg(*[F.sum(f"_v_{n}").alias(f"_bt_{n}") for n in sums])
    # Null buckets sort first, as they do in the window's ordering.
    earlier = (Window.partitionBy(*key_cols)
               .orderBy(F.col("_kn__bucket").desc(), F.col("_kv__bucket").asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(*part, *[F.coalesce(F.sum(f"_bt_{n}").over(earlier), F.lit(0))
                                         .alias(f"_off_{n}") for n in sums])
    out = inner.join(offsets, part)
    return out.select(*df.columns, *[(F.col(f"_in_{n}") + F.col(f"_off_{n}")).alias(n)
                                     for n in sums])
