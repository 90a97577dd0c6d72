"""Language-model scores from a filter of rounded n-gram counts.

All words and word pairs of the training documents are counted.  Their counts are rounded
to levels, each about half as high again as the one before, and a Bloom filter holds each
n-gram once per level up to its own (Talbot and Osborne, "Smoothed Bloom Filter Language
Models", 2007).  Asking for level 1, 2 and so on until one is missing gives the count back
in about ten bits per n-gram.  A word's probability after another mixes their pair's share
of the first word with the second word's own share of all text.

The filter is built in shares, each by one task from its part of the n-grams.  It grows with
the corpus, so workers get as many shares at a time as fit in ``FILTER_BYTES``; the scores
of several such passes add up.  What makes that possible is that everything known of a word
lies in one share.  Common words would make theirs too large, so their counts are sent to
all, exactly, and their pairs are spread over all shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tokens import text_slices
from shopfloor.llm.words import VISIBLE, word_blocks
from shopfloor.session import shared_dir

#: Bytes of the filter that workers hold at once, and training tokens per share of it.
FILTER_BYTES, SHARE_TOKENS = 128_000_000, 4_000_000
#: The most words whose exact counts are sent to all workers, at 16 bytes each.
COMMON_WORDS = 1 << 20
#: Filter bits for each n-gram and level.
BITS_PER_ENTRY = 10
#: Added to each word's count.
ADDED = 0.1
#: How much a pair's share counts after a common word, and how many occurrences after
#: another one the following word's own share is worth.
PAIR_WEIGHT, PRIOR = 0.4, 20.0
#: Text whose words a task handles at once.
SLICE_BYTES = 4_000_000
#: Distinct n-grams that a task collects before it passes them on.
HELD = 2_000_000
#: Entries of a share whose counts are added up at once, and how many of them one stands for
#: where their keys are divided into ranges.
ADDED_AT_ONCE, SAMPLED = 1 << 19, 1 << 9

#: A document's end, which is also what stands before its first word.
END = np.uint64(xxhash.xxh3_64_intdigest(b" "))
#: The least count of each level.
LEVELS = [1]
while LEVELS[-1] < 1 << 50:
    LEVELS.append(LEVELS[-1] + (LEVELS[-1] + 1) // 2)
LEVELS = np.array(LEVELS)
#: The count that each level stands for; level 0 is for n-grams that were not found.
ESTIMATES = np.array([0, *(LEVELS[:-1] + LEVELS[1:] - 1) / 2])
SHARE_BITS = np.uint64(44)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text's followed by its end, and each text's number."""
    parts, sizes = [], []
    for text in texts:
        own = [np.fromiter(map(xxhash.xxh3_64_intdigest, block), "uint64", len(block))
               for block in word_blocks(text.as_py(), VISIBLE)]
        parts += [*own, np.array([END])]
        sizes.append(sum(map(len, own)) + 1)
    return np.concatenate(parts), np.array(sizes)


def mix(values: np.ndarray, seeds) -> np.ndarray:
    mixed = (values ^ (seeds << np.uint64(1)) ^ (seeds >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _before(words: np.ndarray) -> np.ndarray:
    """What stands before each word.  Every text ends with ``END``, so the next starts after one."""
    return np.concatenate([[END], words[:-1]])


class CommonWords:
    """Exact counts of the most frequent words, by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def count(self, words: np.ndarray) -> np.ndarray:
        """0 for words that are not common."""
        if not len(self.words):
            return np.zeros(len(words), "int64")
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.counts[place], 0)


def pair_keys(before: np.ndarray, words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys of word pairs; those of a word that isn't common lie in its own share."""
    mixed, low = mix(words, before), np.uint64((1 << 44) - 1)
    return np.where(common, mixed, (mixed & low) | (words & ~low))


def share_of(keys: np.ndarray, shares: int) -> np.ndarray:
    """Shares rise with the keys."""
    return ((keys >> SHARE_BITS) * np.uint64(shares) >> np.uint64(20)).astype("int64")


def collected(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys with their counts, from as many parts at a time as ``HELD`` allows."""
    keys, counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
    for part in parts:
        more, times = np.unique(part, return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype("int64")
        if len(keys) >= HELD:
            yield keys, counts
            keys, counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
    yield keys, counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (tokens(batch.column("text"))[0] for batch in text_slices(batches, "text", SLICE_BYTES))
    for words, counts in collected(found):
        yield pa.RecordBatch.from_arrays([pa.array(words.view("int64")), pa.array(counts)], ["word", "n"])


def _count_pairs(common, shares: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of the filter, by share: all pairs, and words that aren't common."""
    def found() -> Iterator[np.ndarray]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words = tokens(batch.column("text"))[0]
            known = common.value.count(words) > 0
            yield np.concatenate([pair_keys(_before(words), words, known), words[~known]])
    for keys, counts in collected(found()):
        used, starts = np.unique(share_of(keys, shares), return_index=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array([part.tobytes() for part in np.split(column, starts[1:])][:len(used)],
                                        pa.binary()) for column in (keys, counts.astype("uint32")))],
            ["share", "keys", "counts"])


def _cells(keys: np.ndarray, level, words) -> tuple[np.ndarray, np.ndarray]:
    """The filter's word for each key and level, of ``words``, and the four bits to look at."""
    hashed = mix(keys, np.asarray(level, "uint64"))
    bits = np.zeros(len(keys), "uint64")
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashed >> np.uint64(shift) & np.uint64(63))
    return ((hashed >> np.uint64(32)) * np.asarray(words, "uint64") >> np.uint64(32)).astype("int64"), bits


def add_counts(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct keys of all rows and their counts, in ranges of about ``ADDED_AT_ONCE``
    entries.  Each row's own keys are sorted."""
    parts = [(np.frombuffer(keys, "uint64"), np.frombuffer(counts, "uint32"))
             for keys, counts in zip(rows["keys"], rows["counts"])]
    some = np.sort(np.concatenate([keys[::SAMPLED] for keys, _ in parts]))
    ends = np.unique(some[ADDED_AT_ONCE // SAMPLED::ADDED_AT_ONCE // SAMPLED])
    stops = [np.append(np.searchsorted(keys, ends), len(keys)) for keys, _ in parts]
    starts = [0] * len(parts)
    for number in range(len(ends) + 1):
        here = [slice(start, stop[number]) for start, stop in zip(starts, stops)]
        starts = [part.stop for part in here]
        keys, place = np.unique(np.concatenate([keys[part] for (keys, _), part in zip(parts, here)]),
                                return_inverse=True)
        counts = np.concatenate([counts[part] for (_, counts), part in zip(parts, here)])
        yield keys, np.bincount(place, counts, len(keys)).astype("int64")


def filter_share(ranges: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The share of the filter that holds these keys with their counts, all of that share."""
    entries = sum(int(np.searchsorted(LEVELS, counts, side="right").sum()) for _, counts in ranges)
    share = np.zeros(entries * BITS_PER_ENTRY // 64 + 1, "uint64")
    for keys, counts in ranges:
        tops = np.searchsorted(LEVELS, counts, side="right")
        for level in range(1, int(tops.max(initial=0)) + 1):
            cells, bits = _cells(keys[tops >= level], level, len(share))
            np.bitwise_or.at(share, cells, bits)
    return share


def _build_share(rows: pd.DataFrame) -> pd.DataFrame:
    share = filter_share(list(add_counts(rows)))
    return pd.DataFrame({"share": rows["share"].iloc[:1], "bits": [share.tobytes()], "size": [share.nbytes]})


class CountFilter:
    """Some consecutive shares of the filter."""

    def __init__(self, shares: int, first: int, parts: list[bytes]):
        self.shares, self.first, self.last = shares, first, first + len(parts)
        self.sizes = np.array([len(part) // 8 for part in parts])
        self.starts, self.bits = np.cumsum(self.sizes) - self.sizes, b"".join(parts)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        share = share_of(keys, self.shares)
        return (share >= self.first) & (share < self.last)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key, all of them in shares held here."""
        share, words = share_of(keys, self.shares) - self.first, np.frombuffer(self.bits, "uint64")
        levels, left, level = np.zeros(len(keys), "int64"), np.flatnonzero(self.sizes[share]), 1
        while len(left):
            cells, bits = _cells(keys[left], level, self.sizes[share[left]])
            left = left[words[self.starts[share[left]] + cells] & bits == bits]
            levels[left] = level
            level += 1
        return ESTIMATES[np.minimum(levels, len(ESTIMATES) - 1)]


def _score(common, part, n_all: int, distinct: int, batches: Iterator[pa.RecordBatch]
           ) -> Iterator[pa.RecordBatch]:
    """What a part of the filter adds to each text's score.  The first part also gives what the
    common words add to the base score, and the words that are left to look up."""
    held, whole = part.value, n_all + ADDED * (distinct + 1)
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words, sizes = tokens(batch.column("text"))
        texts = np.repeat(np.arange(len(sizes)), sizes)
        exact = common.value.count(words)
        known = exact > 0
        keys = pair_keys(_before(words), words, known)
        here = held.holds(keys)
        rare = here & ~known
        counts = exact.astype("float64")
        counts[rare] = held.count(words[rare])
        own, pairs = (counts[here] + ADDED) / whole, held.count(keys[here])
        first = np.roll(exact, 1)[here]
        logs = np.zeros(len(words))
        logs[here] = np.log10(np.where(first > 0, PAIR_WEIGHT * pairs / np.maximum(first, 1)
                                       + (1 - PAIR_WEIGHT) * own, pairs + PRIOR * own))
        # What stands before a word may lie in another share: each rare word divides here
        # for the one after it.
        logs[rare] -= np.log10(counts[rare] + PRIOR)
        columns = [batch.column("key"), pa.array(np.bincount(texts, logs, len(sizes)))]
        names = ["key", "score"]
        if held.first == 0:
            base = np.where(known, np.log10((exact + ADDED) / whole), 0)
            rest = np.split(words[~known], np.cumsum(np.bincount(texts[~known], minlength=len(sizes)))[:-1])
            rest = [np.unique(own, return_counts=True) for own in rest]
            columns += [batch.column("id"), batch.column("held_out"), pa.array(sizes),
                        pa.array(np.bincount(texts, known).astype("int64")),
                        pa.array(np.bincount(texts, base, len(sizes))),
                        pa.array([own.view("int64") for own, _ in rest], pa.list_(pa.int64())),
                        pa.array([times for _, times in rest], pa.list_(pa.int64()))]
            names += ["id", "held_out", "n_tokens", "n_known", "base_score", "words", "times"]
        yield pa.RecordBatch.from_arrays(columns, names)


def common_words(counts: DataFrame) -> CommonWords:
    """As many levels of the most frequent words as ``COMMON_WORDS`` allows."""
    levels = F.floor(F.log2("n")).alias("level")
    least, total = None, 0
    for row in counts.groupBy(levels).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON_WORDS:
            break
        least = 1 << row.level
    found = counts.where(F.lit(False) if least is None else F.col("n") >= least).toArrow()
    return CommonWords(found["word"].to_numpy().view("uint64"), found["n"].to_numpy())


def send_part(built: DataFrame, shares: int, first: int, last: int) -> Broadcast:
    """The shares from ``first`` until before ``last``, as a filter that workers get."""
    rows = built.where(F.col("share").between(first, last - 1)).select("share", "bits").toLocalIterator()
    parts = {row.share: bytes(row.bits) for row in rows}
    return built.sparkSession.sparkContext.broadcast(
        CountFilter(shares, first, [parts.get(s, b"") for s in range(first, last)]))


def score_documents(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, by a model of the rows for which the SQL condition
    ``held_out`` isn't true.

    Tokens are the words between white space, with A to Z lower-cased, and one end per text.
    ``score`` is the model's log10 probability of the text; ``base_score`` takes each token by
    itself, from exact counts.  Null and empty texts hold only their end.  A repeated row
    counts, and is returned, as often as it comes; other columns are not looked at.  Without
    training text every token is unknown and all scores are 0.
    """
    shared_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    train = rows.where("not held_out").select("text")
    counts = (train.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .checkpoint())
    n_all, distinct = (value or 0 for value in counts.agg(F.sum("n"), F.count("*")).first())
    known = common_words(counts)
    common, shares = context.broadcast(known), min(n_all // SHARE_TOKENS + 1, 1 << 20)
    built = (train.mapInArrow(lambda batches: _count_pairs(common, shares, batches),
                              "share long, keys binary, counts binary")
             .groupBy("share").applyInPandas(_build_share, "share long, bits binary, size long").checkpoint())

    keyed = rows.withColumn("key", F.xxhash64("id", "text", "held_out"))
    kind = keyed.schema["id"].dataType.simpleString()
    added = None
    for first, last in passes(built, shares):
        part = send_part(built, shares, first, last)
        columns = "key long, score double"
        if first == 0:
            columns += (f", id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
                        "words array<long>, times array<long>")
        scored = keyed.mapInArrow(lambda batches, part=part: _score(common, part, n_all, distinct, batches), columns)
        if first == 0:
            found = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
        else:
            scored = scored.dropDuplicates(["key"]).checkpoint()
            added = scored if added is None else added.unionByName(scored)
        part.unpersist()
    if added is not None:
        added = added.groupBy("key").agg(F.sum("score").alias("added"))
        found = found.join(added, "key").withColumn("score", F.col("score") + F.col("added"))

    # What other words add to the base score needs their exact counts.
    rare = found.select("row", F.explode(F.arrays_zip("words", "times")).alias("own")).select(
        "row", F.col("own.words").alias("word"), F.col("own.times").alias("times"))
    log = F.log10((F.coalesce("n", F.lit(0)) + ADDED) / (n_all + ADDED * (distinct + 1)))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * log).alias("rare_score"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"))
    return found.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def passes(built: DataFrame, shares: int) -> Iterator[tuple[int, int]]:
    """Ranges of shares that together are at most ``FILTER_BYTES``, or one share."""
    first = size = 0
    for row in built.select("share", "size").orderBy("share").toLocalIterator():
        if size and size + row["size"] > FILTER_BYTES:
            yield first, row.share
            first, size = row.share, 0
        size += row["size"]
    yield first, shares


def document_scores(spark: SparkSession, store: str) -> DataFrame:
    """Every document's score by a model of nine tenths of them, chosen by id."""
    return score_documents(spark.read.parquet(f"{store}/documents.parquet"),
                           "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0")
