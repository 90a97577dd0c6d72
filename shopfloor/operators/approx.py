"""Approximate aggregates and random sampling.

Sketch-based aggregates (HyperLogLog for distinct counts, the Greenwald-Khanna
style quantile summary behind ``percentile_approx``) merge partial sketches per
task, so their memory per group is fixed no matter how many rows a product or
the whole table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ranking import with_position

SUBTOTAL_QUANTILES = [0.01, 0.25, 0.50, 0.75, 0.90, 0.99]


def approx_distinct_buyers(orders: DataFrame, items: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Estimated distinct buyers per product, from a sketch of 2^``registers_log2`` registers.

    Up to some hundred buyers the sketch keeps each one's hash, so small counts are exact;
    beyond that the standard error is below one percent.
    """
    pairs = (items.select("order_id", "product_id")
             .join(orders.select("order_id", "customer_id"), "order_id"))
    return pairs.groupBy("product_id").agg(F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", F.lit(registers_log2))).alias("est_buyers"))


def approx_heavy_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting lines per product is an algebraic aggregate: every task sends at
    most one partial count per product, so the exact count costs no more
    shuffle than a sketch would and its error is zero.  The total line count
    is a scalar subquery.
    """
    per = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    lines = items.agg(F.count(F.lit(1))).scalar()
    return (per.withColumn("lines", lines)
            .filter(F.col("est_lines") >= F.lit(share) * F.col("lines"))
            .select("product_id", "est_lines",
                    (F.col("est_lines") / F.col("lines")).alias("share")))


def approx_subtotal_quantiles(orders: DataFrame, ps: list[float] = SUBTOTAL_QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order subtotal; rank error at most ``1 / accuracy``."""
    q = orders.agg(F.percentile_approx("subtotal", ps, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("v"))
    return q.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.v").cast("decimal(18,2)").alias("value"))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float,
                      seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n_s)`` rows of each stratum, uniformly at random.

    Each row draws a pseudo-random number from a hash of ``seed`` and its key,
    so a rerun with the same seed picks the same rows, and the sample is the
    rows with the smallest draws in each stratum.  ``stratum`` has few values:
    their sizes are sent to all tasks, so that rows stay where they are and no
    task gets all rows of a stratum.  Rows whose draw is far
    above the expected cut-off are dropped before ranking (the bound holds
    ``k + 10 sqrt(k) + 10`` rows in expectation, and strata that still fall
    short keep all rows), so only about ``fraction`` of the table is sorted,
    and the sort is the distributed one of :func:`with_position`.
    """
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         / F.lit(float(2 ** 63)))
    drawn = df.withColumn("_u", u)
    sizes = (drawn.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.ceil(F.lit(fraction) * F.col("_n")))
             .withColumn("_cut", F.least(F.lit(1.0),
                                         (F.col("_k") + F.sqrt("_k") * 10 + 10) / F.col("_n"))))
    cand = drawn.join(F.broadcast(sizes), stratum).filter(F.col("_u") <= F.col("_cut"))
    short = (cand.groupBy(stratum, "_k").agg(F.count(F.lit(1)).alias("_got"))
             .filter(F.col("_got") < F.col("_k")).select(stratum))
    extra = (drawn.join(F.broadcast(short), stratum, "left_semi").join(F.broadcast(sizes), stratum)
             .filter(F.col("_u") > F.col("_cut")))
    cand = cand.unionByName(extra)
    ranked = with_position(cand, F.col(stratum), F.col("_u"), F.col(key), name="_pos")
    first = ranked.groupBy(stratum).agg(F.min("_pos").alias("_first"))
    return (ranked.join(F.broadcast(first), stratum)
            .filter(F.col("_pos") - F.col("_first") < F.col("_k"))
            .select(*df.columns))


def sampled_order_audit(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent stratified random sample of orders per status, rows unchanged."""
    cols = ["order_id", "customer_id", "order_date", "order_status", "total_amount"]
    return stratified_sample(orders.select(*cols), "order_status", "order_id", fraction, seed)
