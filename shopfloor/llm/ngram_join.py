"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by PartEnum.

PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006)
turns similarity into equality.  Sets of similar size that reach the threshold
differ in at most ``k`` elements.  The domain of elements is divided into parts
by hash, and each part into two halves; with more than ``k / 2`` parts, one part
holds at most one difference, so one of its halves agrees.  Every set therefore
signs each half, and similar sets share a signature.  Signatures are made for each
band of sizes, and a set also signs for the bands of smaller sets that it could match.

Passages that many texts hold make signatures that say little.  There are therefore
some more parts than needed, so that similar sets share several signatures, and each
set leaves out as many of its most frequent ones as it can without losing the last.

Sets that signatures connect are compared exactly, in blocks of bounded size, and
only as many links leave a block as it takes to join up its similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.components import component_stars
from shopfloor.llm import bit_filter
from shopfloor.llm.tokens import forget_tokenizers, text_slices
from shopfloor.session import shared_dir

NGRAM_WORDS = 5
SIMILAR_PERCENT = 80

#: Signatures in percent of the differences that similar sets can have.
SIGNED_PERCENT = 130

#: Sets and elements in a block, on average; two blocks are compared at once.
BLOCK_SETS, BLOCK_ELEMENTS = 1 << 10, 1 << 20
ELEMENTS_AT_ONCE = 4096

#: Upper ends of the size bands; each is about 1.3 times the one before.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 13 // 10))
BAND_ENDS = np.array(BANDS)

#: A-Z in lower case, all other bytes as they are.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """A good 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes; a text with fewer
    words has them all as one, and one without words has none."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, "uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, "uint64")
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - size + 1 + i]
    return np.unique(mix(rolled))


def signatures(elements: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each size band that a set can meet others in: the band, ``spare`` and signatures.

    Every set of at least ``percent`` Jaccard similarity has more than ``spare`` of them
    too in one of the bands."""
    n = len(elements)
    first = np.searchsorted(BAND_ENDS, -(-n * percent // 100))
    for band in range(first, np.searchsorted(BAND_ENDS, n) + 1) if n else ():
        differences = int(BAND_ENDS[band]) * (100 - percent) // percent
        seed = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % 2**64)
        if differences == 0:
            yield band, 0, mix(elements.sum(keepdims=True) + seed)
            continue
        halves = 2 * (differences * SIGNED_PERCENT // 200 + 1)
        half = (mix(elements + seed) % np.uint64(halves)).astype("int64")
        order = np.argsort(half)
        used, starts = np.unique(half[order], return_index=True)
        sums = np.zeros(halves, "uint64")
        sums[used] = np.add.reduceat(elements[order], starts)
        yield band, halves - differences - 1, mix(mix(sums + seed) + np.arange(halves, dtype="uint64"))


def _digest(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size and digest of each text's set."""
    forget_tokenizers()
    for batch in text_slices(batches, "text"):
        sets = [ngram_set(t, size) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())],
            ["id", "n", "set"])


def _sign(size: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        signed = [(xxhash.xxh3_128_digest(s.tobytes()), band, spare, found.view("int64"))
                  for t in batch.column("text").to_pylist() for s in [ngram_set(t, size)]
                  for band, spare, found in signatures(s, percent)]
        columns = list(zip(*signed)) or [()] * 4
        kinds = pa.binary(), pa.int32(), pa.int64(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["set", "band", "spare", "signatures"])


def _elements(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = [ngram_set(t, size) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array([s.view("int64") for s in sets], pa.list_(pa.int64()))], ["set", "elements"])


def _links_in_block(percent: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join up the similar sets of one block or two, without those that
    others make needless."""
    nodes, sets = rows["node"].to_numpy(), list(rows["elements"])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    owner, element = owner[shared], element[shared]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], np.unique(element[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), "float32")
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, ELEMENTS_AT_ONCE):
        low, high = np.searchsorted(element, (start, start + ELEMENTS_AT_ONCE))
        has = np.zeros((len(sets), ELEMENTS_AT_ONCE), "float32")
        has[owner[low:high], element[low:high] - start] = 1
        common += has @ has.T
    common = common.astype("int64")
    linked = common * 100 >= (sizes[:, None] + sizes - common) * percent
    apart, found = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        reached = [start] if apart[start] else []
        apart[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & apart)
            apart[new] = False
            found += [(nodes[at], nodes[other]) for other in new]
            reached += new.tolist()
    return pd.DataFrame(found, columns=["node", "other"], dtype="int64")


def _links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that form the same groups as all links between similar sets.

    ``near`` has each ``node``, its ``n`` and the ``label`` of those it may be similar to;
    ``sets`` has the ``elements`` of each node.  A label's nodes are split into blocks of
    bounded size, and every two blocks are compared in one task, which returns no more
    links than it has sets."""
    blocks = near.groupBy("label").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_ELEMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (near.join(blocks, "label").withColumn("own", own)
             .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("own <> against or blocks = 1")
             .select("label", F.least("own", "against").alias("low"),
                     F.greatest("own", "against").alias("high"), "node"))
    return (dealt.join(sets, "node").groupBy("label", "low", "high")
            .applyInPandas(lambda rows: _links_in_block(percent, rows), "node long, other long")
            .checkpoint())


def _texts_of(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``text`` of all ids of ``chosen``, and perhaps of a few more."""
    bits = bit_filter.bits_for(chosen.count())
    cell = bit_filter.cell(F.col("id"), bits)
    return bit_filter.look_up(texts, bit_filter.build(chosen.select(cell.alias("cell"))), cell,
                              "chosen").where("chosen").select("text")


def _possibly_similar(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Each ``node`` of ``classes`` that shares a telling signature, and the ``label`` of all
    that signatures connect it to."""
    shared = bit_filter.with_shared_value(
        signed.select("set", "band", "spare", F.explode("signatures").alias("signature")), "signature")
    frequent = Window.partitionBy("set", "band").orderBy(F.desc("count"), "signature")
    members = (shared.withColumn("place", F.row_number().over(frequent)).where("place > spare")
               .join(classes.select("set", "node"), "set").select("signature", "node").checkpoint())
    hosts = members.groupBy("signature").agg(F.min("node").alias("other"))
    stars = component_stars(members.join(hosts, "signature").select("node", "other"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())


def similar_classes(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents' sets, and the classes of equal sets with the groups they form.

    The first table has ``id``, ``n`` and ``set`` (a 128-bit digest) per row of ``docs``;
    the second has per non-empty ``set`` its ``group``, ``component_id`` (the smallest
    id of the group) and ``group_size`` in documents."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(lambda b: _digest(size, b), f"id {kind}, n long, set binary").checkpoint()
    classes = rows.where("n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()

    # One document of each class signs; only those that then meet others show their elements.
    signed = _texts_of(texts, classes).mapInArrow(
        lambda b: _sign(size, percent, b),
        "set binary, band int, spare long, signatures array<long>").checkpoint()
    near = classes.join(_possibly_similar(signed, classes), "node").checkpoint()
    sets = (_texts_of(texts, near).mapInArrow(lambda b: _elements(size, b),
                                              "set binary, elements array<long>")
            .join(near.select("set", "node"), "set").dropDuplicates(["node"])
            .select("node", "elements"))
    links = _links(near.select("node", "n", "label"), sets, percent)
    grouped = classes.join(component_stars(links), "node", "left").withColumn(
        "group", F.coalesce("label", "node"))
    totals = grouped.groupBy("group").agg(F.min("id").alias("component_id"),
                                          F.sum("copies").alias("group_size"))
    return rows.select("id", "n", "set"), grouped.select("set", "group").join(totals, "group")


def near_copies(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id
    that links reach.

    Two documents link when the Jaccard similarity of their sets of word n-grams is at
    least ``percent``.  Documents without words link with nothing, and repeated rows
    link with each other.  The result is exact but for collisions of 64-bit hashes."""
    rows, classes = similar_classes(docs, size, percent, id_col, text_col)
    known = rows.where("n > 0").join(classes, "set").select("id", "n", "component_id")
    empty = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return known.unionByName(empty).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                           "component_id")


def drop_near_copies(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked documents: the one with the smallest id.

    All columns stay as they are.  Only rows that may belong to a group are moved."""
    rows, classes = similar_classes(docs, size, percent, id_col, text_col)
    groups = classes.where("group_size > 1").select("set", "group").checkpoint()
    grouped = rows.join(groups, "set", "left_semi").select("id").checkpoint()
    bits = bit_filter.bits_for(grouped.count())
    whole = docs.select(F.struct("*").alias("doc"))
    cell = bit_filter.cell(F.col("doc")[id_col], bits)
    marked = bit_filter.look_up(whole, bit_filter.build(grouped.select(
        bit_filter.cell(F.col("id"), bits).alias("cell"))), cell, "grouped")
    digest = F.arrow_udf(lambda texts: pa.array(
        [xxhash.xxh3_128_digest(ngram_set(t.as_py(), size).tobytes()) for t in texts],
        pa.binary()), "binary")
    moved = marked.where("grouped").withColumn("set", digest(F.col("doc")[text_col])).join(
        groups, "set", "left")
    order = F.struct(F.col("doc")[id_col].isNull(), F.col("doc")[id_col])
    first = moved.where("group is not null").groupBy("group").agg(F.min_by("doc", order).alias("doc"))
    return (marked.where(~F.col("grouped")).select("doc.*")
            .unionByName(moved.where("group is null").select("doc.*"))
            .unionByName(first.select("doc.*")))


def document_near_copies(spark: SparkSession, store: str) -> DataFrame:
    """Every document with its group of near copies: at least 90% of their distinct
    three-word sequences in common."""
    return near_copies(spark.read.parquet(f"{store}/documents.parquet"), size=3, percent=90)
