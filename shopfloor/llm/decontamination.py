"""Benchmark decontamination with suffix arrays of the training text.

Each task sorts the word suffixes of its share of the corpus and searches them
for every suffix of every benchmark item by bisection.  What it finds are
verbatim matches, which it extends to their longest form and reports with their
place.  Documents in which such matches cover a given share of the words are
contaminated.

Only suffixes that begin with a full window of benchmark words can match, so
only those are sorted.  Suffixes are ordered by as many words as a window has;
longer matches are read off the text.  Documents are never moved.  Benchmarks
are small beside a corpus: they are broadcast in blocks of bounded size, and a
benchmark of several blocks is searched block by block.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tokens import text_slices

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is covered.
ONE_WORD_IN = 20

#: Characters of benchmark text that are broadcast and searched at once.
BLOCK_CHARS = 32_000_000
#: Words of training text in one suffix array.
ARRAY_WORDS = 1_000_000

#: Bytes that belong to words (ASCII letters and digits, and all others from
#: 0x80), with A-Z in lower case; every other byte separates words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else
                   b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
                   for b in range(256))

FOUND = ("struct<n_words: bigint, matches: array<struct<item_id: string, item_start: int, "
         "start: int, length: int>>>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Benchmark:
    """The suffixes of a block of items, as search keys over numbered words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.vocabulary = window, {}
        texts = [(name, words(text)) for name, text in items]
        texts = [(name, text) for name, text in texts if text]
        self.names = [name for name, _ in texts]
        flat, item, start, width = [0], [], [], []
        for n, (_, text) in enumerate(texts):
            size = min(window, len(text))
            for at in range(len(text) - size + 1):
                item.append(n)
                start.append(len(flat) + at)
                width.append(size)
            flat += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text] + [0]
        self.flat = np.array(flat, "int32")
        self.item, self.start, self.width = (np.array(x, "int64") for x in (item, start, width))
        self.shortest = min(width, default=window)
        self.first = self.start - np.array([0, *np.cumsum([len(t) + 1 for _, t in texts])])[
            self.item] - 1 if texts else self.start
        span = np.arange(window)
        inside = span < self.width[:, None]
        cells = self.flat[np.minimum(self.start[:, None] + span, len(flat) - 1)]
        self.low = self._keys(np.where(inside, cells, 0))
        self.high = self._keys(np.where(inside, cells, 2**32 - 1))

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        """Rows of word numbers as strings that sort in the same order."""
        return np.ascontiguousarray(cells.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def number(self, text: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, text, repeat(0)), "int32", len(text))

    def search(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches in numbered words (0: not of the benchmark, and between
        documents): the search key, the place in the text and the length."""
        places = np.arange(len(text))
        ends = np.minimum.accumulate(np.where(text == 0, places, len(text))[::-1])[::-1]
        suffixes = np.flatnonzero(ends - places >= self.shortest)
        none = np.zeros(0, "int64")
        if not len(suffixes) or not len(self.low):
            return none, none, none
        at = suffixes[:, None] + np.arange(self.window)
        keys = self._keys(np.where(at < ends[suffixes][:, None],
                                   text[np.minimum(at, len(text) - 1)], 0))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        counts = high - low
        query = np.repeat(np.arange(len(low)), counts)
        place = suffixes[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                         + np.repeat(low, counts)]
        # A match that starts a word earlier contains this one.
        earlier = self.flat[self.start[query] - 1]
        longest = (place == 0) | (earlier == 0) | (earlier != text[place - 1])
        query, place = query[longest], place[longest]
        length = self.width[query].copy()
        growing = np.arange(len(query))
        while len(growing):
            ours = self.flat[self.start[query[growing]] + length[growing]]
            there = place[growing] + length[growing]
            theirs = np.where(there < len(text), text[np.minimum(there, len(text) - 1)], 0)
            growing = growing[(ours == theirs) & (ours != 0)]
            length[growing] += 1
        return query, place, length

    def find(self, texts: list[str | None]) -> list[dict]:
        """Per text its number of words and its matches."""
        results, shard, filled = [], [], 0
        for text in texts:
            numbered = self.number(words(text))
            results.append({"n_words": len(numbered), "matches": []})
            shard.append((len(results) - 1, numbered))
            filled += len(numbered)
            if filled >= ARRAY_WORDS:
                self._collect(shard, results)
                shard, filled = [], 0
        self._collect(shard, results)
        return results

    def _collect(self, shard: list[tuple[int, np.ndarray]], results: list[dict]) -> None:
        if not shard:
            return
        gap = np.zeros(1, "int32")
        text = np.concatenate([part for _, numbered in shard for part in (numbered, gap)])
        starts = np.cumsum([0] + [len(numbered) + 1 for _, numbered in shard])
        query, place, length = self.search(text)
        owner = np.searchsorted(starts, place, "right") - 1
        for q, doc, at, size in zip(query.tolist(), owner.tolist(),
                                    (place - starts[owner]).tolist(), length.tolist()):
            results[shard[doc][0]]["matches"].append(
                {"item_id": self.names[self.item[q]], "item_start": int(self.first[q]),
                 "start": at, "length": size})


def _blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """The items in blocks of at most about ``BLOCK_CHARS`` characters."""
    size = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    for block in range(blocks):
        mine = F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block
        rows = benchmark.where(mine).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                                            text_col).collect()
        yield [tuple(r) for r in rows]


def find_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text",
                 window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` as a struct ``doc``, with ``n_words``, ``n_hit`` (words inside matches)
    and ``matches``: the longest verbatim matches of at least ``window`` words.

    A match has the ``item_id`` (as a string), its first word in the item and in the
    document, and its length in words.  Items shorter than a window match as a whole.
    Null and empty texts have no words and match nothing; an empty benchmark
    matches nothing; repeated rows and items are reported each.
    """
    kind = F.lit(None).cast(FOUND)
    rows = docs.select(F.struct("*").alias("doc"))
    parts = []
    for number, items in enumerate(_blocks(benchmark, item_id, item_text)):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items, window))
        find = F.arrow_udf(lambda texts, shared=shared: _find_in_slices(shared.value, texts), FOUND)
        rows = rows.withColumn(f"found_{number}", find(F.col("doc")[text_col]))
        parts.append(F.col(f"found_{number}"))
    matches = F.concat(*(p["matches"] for p in parts)) if parts else kind["matches"]
    return (rows.withColumn("matches", matches).withColumn("n_words", parts[0]["n_words"])
            .select("doc", "n_words", covered(F.col("matches")).alias("n_hit"), "matches"))


def _find_in_slices(benchmark: Benchmark, texts: pa.Array) -> pa.Array:
    """``benchmark.find`` on a few MB of texts at a time."""
    slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
    return pa.concat_arrays([pa.array([], ARROW_FOUND), *(
        pa.array(benchmark.find(part.column("text").to_pylist()), ARROW_FOUND) for part in slices)])


ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
    ("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int32()),
    ("length", pa.int32())])))])


def covered(matches: Column) -> Column:
    """Words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    start = F.struct(F.lit(0).alias("reached"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["reached"], x["b"]).alias("reached"),
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["reached"], x["a"]))).alias("n")),
        lambda s: s["n"])


def contaminated(one_word_in: int = ONE_WORD_IN) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay as they are."""
    return find_matches(docs, benchmark, **options).where(~contaminated()).select("doc.*")


def benchmark_overlap(spark: SparkSession, store: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    found = find_matches(spark.read.parquet(f"{store}/documents.parquet"),
                         spark.read.parquet(f"{store}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
