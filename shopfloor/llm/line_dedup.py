"""Near-duplicate lines: an exact set-similarity join of lines as sets of words.

A line is dropped when an earlier line of the corpus has a Jaccard similarity of
at least 0.8 with it.  The join follows PPJoin (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008).  The words of each line are put in
one global order, rare ones first.  Similar lines then share a word among their
first few, so only those words are compared across lines.  Pairs are ruled out by
their lengths, by how many words can still follow the shared one, and by a sketch of
128 bits: each word flips one bit, so two lines differ in at least as many words as
their sketches do in bits (Sandes et al., "Bitmap Filter", 2020).  Few other pairs are
left, and these are verified on the whole sets.

Rarity comes from counts of hashed words, in a table of fixed size.  Words that
fall together are ordered by hash; any order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bit_filter
from shopfloor.llm.ngram_join import LOWER, mix
from shopfloor.llm.tokens import text_slices
from shopfloor.session import work_dir

SIMILAR_PERCENT = 80
#: Cells that count words (4 MB), stored in rows of ``BLOCK`` cells.
CELLS, BLOCK = 1 << 20, 1 << 12
#: Text whose words a task handles at once.
SLICE_BYTES = 2_000_000

SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], "uint64")
LONG_WORD = 256


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts, and its hash; A to Z count as lower case."""
    text = text.translate(LOWER) + b" " * 8
    edges = np.flatnonzero(np.diff(~SPACE[np.frombuffer(text, "uint8")], prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes from each place on
    hashes, at = mix(sizes.astype("uint64")), 0
    left = np.flatnonzero(sizes <= LONG_WORD)
    while len(left):
        part = eight[starts[left] + at] & FIRST_BYTES[np.minimum(sizes[left] - at, 8)]
        hashes[left] = mix(hashes[left] ^ part)
        at += 8
        left = left[sizes[left] > at]
    for word in np.flatnonzero(sizes > LONG_WORD):
        hashes[word] = xxhash.xxh3_64_intdigest(text[starts[word]:starts[word] + sizes[word]])
    return starts, hashes


def line_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with words: its text, its number there and how many distinct words it
    has; and these words' hashes, line after line."""
    whole = b"\n".join(texts)
    starts, hashes = hashed_words(whole)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(whole, "uint8") == 10), starts)
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    used, sizes = np.unique(line[new], return_counts=True)
    lines = np.array([text.count(b"\n") + 1 for text in texts])
    text = np.searchsorted(np.cumsum(lines), used, side="right")
    return text, used - (np.cumsum(lines) - lines)[text], sizes, hashes[new]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(text or "").encode() for text in batch.column("text").to_pylist()]


def text_key(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, "int64")
    for batch in text_slices(batches, "text", SLICE_BYTES):
        cells = hashed_words(b"\n".join(_texts(batch)))[1] % CELLS
        counts += np.bincount(cells.astype("int64"), minlength=CELLS)
    blocks = counts.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([blocks[b].tobytes() for b in used], pa.binary())],
        ["block", "counts"])


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, "int64") for c in rows["counts"])
    return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [total.tobytes()]})


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each cell occur in all texts."""
    rows = texts.select("text").mapInArrow(_count_words, "block int, counts binary")
    table = np.zeros((CELLS // BLOCK, BLOCK), "int64")
    for row in rows.groupBy("block").applyInPandas(_add_counts, rows.schema).toLocalIterator():
        table[row.block] = np.frombuffer(row.counts, "int64")
    return table.ravel()


def prefix_length(n, percent: int):
    """First words of which sets of at least this similarity must share one."""
    return n - -(-n * percent // 100) + 1


def matches_other_sets(n, percent: int):
    """Whether a set of ``n`` words can be this similar to one that isn't equal; the most
    similar has one word more."""
    return n * 100 >= (n + 1) * percent


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _lines(counts, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line with words: where it is, a digest and a sketch of its set, and the words
    that it is joined by, as shorter hashes."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = _texts(batch)
        text, line, sizes, words = line_sets(texts)
        if not len(text):
            continue
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        digests = [np.add.reduceat(mix(words + np.uint64(seed)), starts) for seed in (1, 2)]
        bit = mix(words + np.uint64(3))
        flips, high = np.uint64(1) << (bit & np.uint64(63)), bit >> np.uint64(63) == 1
        sketch = [np.bitwise_xor.reduceat(np.where(half, flips, np.uint64(0)), starts) for half in (~high, high)]
        order = np.lexsort((counts.value[(words % CELLS).astype("int64")], owner))
        compared = np.where(matches_other_sets(sizes, percent), prefix_length(sizes, percent), 0)
        first = order[np.arange(len(words)) - starts[owner] < compared[owner]]
        keys = np.array([text_key(t) for t in texts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(text)), pa.array(keys[text]), pa.array(line, pa.int32()),
             pa.array(sizes, pa.int32()), *(pa.array(c.view("int64")) for c in (*digests, *sketch)),
             _lists((words[first] >> np.uint64(32)).astype("uint32").view("int32"), compared)],
            ["id", "text_key", "line", "n", "set", "set2", "low", "high", "prefix"])


def _words_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = _texts(batch)
        text, line, sizes, words = line_sets(texts)
        keys = np.array([text_key(t) for t in texts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(text)), pa.array(keys[text]), pa.array(line, pa.int32()),
             _lists(words.view("int64"), sizes)], ["id", "text_key", "line", "words"])


def _place() -> Column:
    return F.struct(F.col("id").isNull().alias("none"), "id", "text_key", "line").alias("place")


def _marked(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``among``: false where ``column`` is not one of the only column of ``values``,
    true for those that are and few others."""
    bits = bit_filter.bits_for(values.count())
    filter_ = bit_filter.build(values.select(bit_filter.cell(F.col(values.columns[0]), bits).alias("cell")))
    return bit_filter.look_up(rows, filter_, bit_filter.cell(F.col(column), bits), "among")


def _among(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    return _marked(rows, values, column).where("among").drop("among")


def _pairs(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Places ``a.place`` and ``b.place`` of sets that share a word and may be similar, the
    second one earlier; a pair comes once for each such word."""
    n, other_n = F.col("a.n"), F.col("b.n")
    needed = F.ceil((n + other_n) * percent / F.lit(100 + percent))
    following = F.least(n - F.col("a.at"), other_n - F.col("b.at"))
    bits = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("low", "high"))
    return members.alias("a").join(others.alias("b"), (
        (F.col("a.word") == F.col("b.word")) & (F.col("b.place") < F.col("a.place"))
        & (F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent)
        & (F.least("a.at", "b.at") + following >= needed) & (bits <= n + other_n - 2 * needed)))


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``place`` and ``other``, each similar one's ``place`` with an ``earlier`` one."""
    wanted = pairs.select(F.explode(F.array("place", "other")).alias("place")).distinct().checkpoint()
    words = (_among(texts, wanted.select("place.id").distinct(), "id")
             .mapInArrow(_words_of_lines, texts.select("id").schema.simpleString()[7:-1].replace(":", " ")
                         + ", text_key long, line int, words array<long>").select(_place(), "words"))
    words = _among(words, wanted, "place").dropDuplicates(["place"]).checkpoint()
    theirs = words.select(F.col("place").alias("other"), F.col("words").alias("theirs"))
    common = F.size(F.array_intersect("words", "theirs"))
    union = F.size("words") + F.size("theirs") - common
    return (pairs.join(words, "place").join(theirs, "other").where(common * 100 >= union * percent)
            .groupBy("place").agg(F.min("other").alias("earlier")).checkpoint())


def _earlier_matches(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Each set that has a similar earlier one, by its ``place``, with an ``earlier`` place.

    Sets are first compared with the first and the last of those that may be similar.  Only
    where neither is and there may be more, all are compared."""
    ends = (_pairs(members, members, percent).groupBy("a.place")
            .agg(F.min("b.place").alias("first"), F.max("b.place").alias("last")).checkpoint())
    pairs = ends.select("place", F.explode(F.array_distinct(F.array("first", "last"))).alias("other"))
    found = _verified(pairs, texts, percent)
    rest = ends.where("first < last").join(found, "place", "left_anti").select("place").checkpoint()
    if rest.isEmpty():
        return found
    left = _among(members, rest, "place").join(rest, "place", "left_semi").checkpoint()
    others = _among(members, left.select("word").distinct(), "word")
    pairs = _pairs(left, others, percent).select("a.place", F.col("b.place").alias("other")).distinct().checkpoint()
    more = _verified(pairs, texts, percent).withColumnRenamed("earlier", "other")
    return found.join(more, "place", "full").select("place", F.coalesce("earlier", "other").alias("earlier"))


def repeated_lines(docs: DataFrame, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every line that has an earlier match: the document's id, ``text_key`` (a hash of its
    text), ``line`` (from 0), and ``earlier_id`` and ``earlier_line``, one such match.

    Earlier means in a document with a smaller id (null ids come last), or further up in
    the same one.  Lines without words are never dropped.  Rows that repeat with the same
    id and text count as one document."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lines")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = spark.sparkContext.broadcast(word_counts(texts))
    texts.mapInArrow(lambda b: _lines(counts, percent, b),
                     f"id {kind}, text_key long, line int, n int, set long, set2 long, low long, high long, "
                     "prefix array<int>").write.parquet(folder)
    lines = spark.read.parquet(folder)
    classes = lines.groupBy("set", "set2").agg(F.min(F.struct(_place(), "n", "low", "high", "prefix")).alias("one"))
    members = classes.select("one.*").select("place", "n", "low", "high", F.posexplode("prefix").alias("at", "word"))
    similar = _earlier_matches(members, texts, percent)

    placed = lines.select("set", "set2", _place())
    firsts = placed.groupBy("set", "set2").agg(F.min("place").alias("place"), F.count("*").alias("n_lines"))
    known = firsts.join(similar, "place", "left").where("n_lines > 1 or earlier is not null").select(
        "set", "set2", F.least("place", F.coalesce("earlier", "place")).alias("earlier")).checkpoint()
    return (_among(placed, known.select("set"), "set").join(known, ["set", "set2"]).where("earlier < place").distinct()
            .select(F.col("place.id").alias(id_col), "place.text_key", "place.line",
                    F.col("earlier.id").alias("earlier_id"),
                    F.col("earlier.line").alias("earlier_line")))


def drop_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` found taken out of their texts.

    With ``count_col``, a column of that name has the number of lines taken out."""
    digest = F.arrow_udf(lambda texts: pa.array([text_key((t or "").encode()) for t in texts.to_pylist()],
                                                pa.int64()), "long")
    gone = repeated.groupBy(F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key")).agg(
        F.collect_set("line").alias("gone")).checkpoint()
    # Only documents that may lose lines move to meet them.
    rows = _marked(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id")),
                   gone.select("gone_id").distinct(), "own_id")
    whole = rows.where("not among").select("doc", F.lit(0).alias("removed"))
    rows = rows.where("among").withColumn("key", digest(F.col("doc")[text_col]))
    rows = rows.join(gone, F.col("own_id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left")
    lines = F.filter(F.split(F.col("doc")[text_col], "\n", -1),
                     lambda _, i: ~F.array_contains("gone", i))
    left = F.when(F.col("gone").isNull(), F.col("doc")[text_col]).otherwise(F.array_join(lines, "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    cleaned = whole.unionByName(rows.select(F.col("doc").withField(text_col, left).alias("doc"), removed.alias("removed")))
    return cleaned.select("doc.*", *([F.col("removed").alias(count_col)] if count_col else []))


def documents_without_repeats(spark: SparkSession, store: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, in full or nearly, and
    ``n_removed``, the number of these."""
    docs = spark.read.parquet(f"{store}/documents.parquet")
    return drop_lines(docs, repeated_lines(docs), count_col="n_removed")
