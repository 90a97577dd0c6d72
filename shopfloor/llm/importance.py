"""Draws documents so that they resemble a target, by importance resampling.

Words and word pairs are hashed to buckets.  A bucket's gain is how much more often
the target uses it than the corpus does, as a logarithm in thousandths.  A document's
weight is the mean gain of its features.  Documents are drawn without replacement in
proportion to their weights: with random noise of the right shape added to each
logarithm, the highest sums are such a draw (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

Weights are exact integers from a bit-sliced sum.  A document's counts become bit
planes, with one bit per bucket each, and so do the gains, in two's complement.  Two
planes have as many buckets in common as their AND has bits, and each of these counts
for the product of the planes' powers of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.ranking import with_position
from shopfloor.llm.tokens import text_slices
from shopfloor.llm.words import LETTERS_AND_DIGITS, word_blocks
from shopfloor.session import shared_dir

BUCKETS = 10_000


def bucket_counts(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and how many words and word pairs fall into each bucket."""
    words, counts, before = 0, np.zeros(BUCKETS, "int64"), None
    for block in word_blocks(text, LETTERS_AND_DIGITS):
        words += len(block)
        singles = list(map(crc32, block))
        # The checksum of "a b" continues that of "a ".
        openings = list(map(crc32, repeat(b" "), singles))
        seconds = block[1:] if before is None else block
        firsts = openings if before is None else [before, *openings]
        hashes = np.array(singles + list(map(crc32, seconds, firsts)), "int64")
        counts += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        before = openings[-1]
    return words, counts


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Plane ``i`` has bit ``i`` of every value, packed into 64-bit words."""
    planes = (values >> np.arange(bits)[:, None]) & 1
    packed = np.packbits(planes.astype("uint8"), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("uint64")


def signed_planes(values: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The planes of signed values with what a bit in each counts for."""
    bits = int(np.abs(values).max(initial=0)).bit_length() + 1
    return bit_planes(values, bits), [*(1 << i for i in range(bits - 1)), -(1 << (bits - 1))]


def planes_product(counts: np.ndarray, planes: np.ndarray, powers: list[int]) -> int:
    """The exact sum of ``counts`` times the values behind ``planes``."""
    own = bit_planes(counts, int(counts.max(initial=0)).bit_length())
    common = np.bitwise_count(own[:, None] & planes[None]).sum(axis=2, dtype="int64")
    return sum(power * n << i for i, row in enumerate(common.tolist()) for power, n in zip(powers, row))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, "int64")
    for batch in batches:
        for text in batch.column("text"):
            total += bucket_counts(text.as_py())[1]
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_totals(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The counts of all texts together; each task sends one row per bucket."""
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    total = np.zeros(BUCKETS, "int64")
    for bucket, n in (texts.mapInArrow(_add_up, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share of the target over that
    of the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], "int64")


def _weigh(gains, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes, powers = signed_planes(gains)
    for batch in text_slices(batches, "text"):
        words, features, weights = [], [], []
        for text in batch.column("text"):
            n, counts = bucket_counts(text.as_py())
            words.append(n)
            features.append(int(counts.sum()))
            weights.append(planes_product(counts, planes, powers) // max(features[-1], 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, pa.int64()) for c in (words, features, weights))],
            ["id", "n_words", "n_features", "weight"])


def ranked_by_importance(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                         seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and, if it is among
    the drawn, its ``rank`` from 1.

    ``percent`` of the documents with at least ``min_words`` words are drawn, by the highest
    scores; equal scores go by id.  The noise depends on ``seed`` and the id alone.  Null and
    empty texts have no features and weight 0.  A repeated row is drawn for itself, with the
    same score; rows without an id have the noise of an empty id and come last among equals.
    Other columns are not looked at, and an empty ``target`` only flattens the corpus.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_totals(docs, text_col), bucket_totals(target, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(lambda batches: _weigh(gains, batches),
                              f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    fit = F.col("n_words") >= min_words
    placed = with_position(scored.where(fit), F.desc("score"), F.asc_nulls_last("id"),
                           name="place", total_name="candidates")
    drawn = F.expr(f"place < candidates * {percent} div 100")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (placed.select(*columns, F.when(drawn, F.col("place") + 1).alias("rank"))
            .unionByName(scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id",
              **options) -> DataFrame:
    """The rows of ``docs`` that a draw towards ``target`` takes, with all their columns.

    Rows that share an id are taken together if one of them is drawn."""
    ranked = ranked_by_importance(docs, target, percent, id_col=id_col, **options)
    drawn = ranked.where("rank is not null").select(F.col(id_col)).distinct()
    return docs.join(drawn, id_col, "left_semi")


def document_importance(spark: SparkSession, store: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the quarter drawn by it."""
    return ranked_by_importance(spark.read.parquet(f"{store}/documents.parquet"),
                                spark.read.parquet(f"{store}/benchmark.parquet"))
