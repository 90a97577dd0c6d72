"""Exact duplicates with a two-pass Bloom filter.

Most documents of a corpus have no copy, so moving them across the cluster to
find that out is wasted work.  The first pass hashes every text to two cells of
a filter and keeps the cells that more than one row fell into.  The second pass
looks every row up: only rows whose two cells are both shared can have a copy.
They are grouped by their full SHA-256; all others go straight through.

The filter decides only how many rows move, never the result.  It has 16 bits
per row up to a bound on what is broadcast; a corpus too large for that bound
moves more rows and gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bit_filter
from shopfloor.session import shared_dir

def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def fingerprint(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def mark_possible_copies(rows: DataFrame, prints: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``possible``: false if no other of ``prints`` (as many as ``count``)
    equals the row's own ``print``."""
    half = bit_filter.bits_for(count) // 2
    for function in (0, 1):
        cells = prints.select(bit_filter.cell(F.col("print"), half, function).alias("cell"))
        shared = cells.groupBy("cell").count().where("count > 1")
        rows = bit_filter.look_up(rows, bit_filter.build(shared), bit_filter.cell(
            F.col("print"), half, function), f"shared_{function}")
    return (rows.withColumn("possible", F.col("shared_0") & F.col("shared_1"))
            .drop("shared_0", "shared_1"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the smallest id with an equal
    text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are so after ``normalised``; null and empty texts are
    equal.  Exactly one row of a group is kept, also where its smallest id occurs
    several times; null ids come last.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("print"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    marked = mark_possible_copies(rows, rows, rows.count())
    alone = marked.where(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "print")
    suspects = marked.where("possible")
    groups = suspects.groupBy("print").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"),
        F.count("*").alias("group_size"))
    together = suspects.join(groups, "print").select(
        "id", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "print")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("print")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id.

    All columns stay as they are.  Rows without a possible copy are not moved.
    """
    rows = docs.select(F.struct("*").alias("doc"), fingerprint(F.col(text_col)).alias("print"))
    marked = mark_possible_copies(rows, rows.select("print"), docs.count())
    order = F.struct(F.col("doc")[id_col].isNull(), F.col("doc")[id_col])
    kept = marked.where("possible").groupBy("print").agg(F.min_by("doc", order).alias("doc"))
    return marked.where(~F.col("possible")).select("doc.*").unionByName(kept.select("doc.*"))


def document_copies(spark: SparkSession, store: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return copy_groups(spark.read.parquet(f"{store}/documents.parquet"))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
