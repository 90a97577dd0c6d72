"""Ranked full-text search: the documents that match each query best, exactly.

Documents are scored by BM25 in whole numbers.  They are indexed in segments of a few
thousand, and each segment is searched on its own, so the work spreads over tasks and no
posting list travels.

Within a segment, a query's terms are of two kinds.  Short lists are read term at a time:
their scores are summed into accumulators.  The accumulators then act as one more list,
with a bound on what it can add to a document, next to the long lists in a
document-at-a-time search.  Lists whose bounds together can't lift a document into the
query's best are not walked; they are only looked up for the documents that still can get
there.  The best of one segment raise the bar for the next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopfloor.llm.tokens import text_slices
from shopfloor.llm.words import LETTERS_AND_DIGITS, word_blocks
from shopfloor.session import shared_dir

#: Text in a segment, and text of the queries that are answered in one pass.
SEGMENT_BYTES, QUERY_BYTES = 32_000_000, 4_000_000
#: A short list holds at most one in so many of a segment's documents.
SHORT_SHARE = 32
#: Documents between two looks at the bar.
STRETCH = 4096

SEGMENT = ("n_docs long, n_terms long, lengths binary, terms binary, sizes binary, docs binary, "
           "times binary")


def _index(numbers, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of documents in the order of their ids, with a posting list for each known term."""
    known = numbers.value
    for batch in text_slices(batches, "text", SEGMENT_BYTES):
        batch = batch.sort_by("id")
        lengths, found = np.zeros(batch.num_rows, "int64"), [np.zeros(0, "int64")]
        for doc, text in enumerate(batch.column("text")):
            for block in word_blocks(text.as_py(), LETTERS_AND_DIGITS):
                lengths[doc] += len(block)
                hits = [known[word] for word in block if word in known]
                found.append(np.array(hits, "int64") * batch.num_rows + doc)
        postings, times = np.unique(np.concatenate(found), return_counts=True)
        terms, sizes = np.unique(postings // batch.num_rows, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column("id").to_pylist()], pa.list_(batch.schema.field("id").type)),
             pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
             *(pa.array([part.tobytes()], pa.binary()) for part in (
                 lengths, terms.astype("int32"), sizes.astype("int32"),
                 (postings % batch.num_rows).astype("int32"), times.astype("int32")))],
            ["ids", *(field.split()[0] for field in SEGMENT.split(", "))])


def _document_counts(terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(terms, "int64")
    for batch in batches:
        for part, sizes in zip(batch.column("terms"), batch.column("sizes")):
            total[np.frombuffer(part.as_py(), "int32")] += np.frombuffer(sizes.as_py(), "int32")
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "n"])


class Postings:
    """One list of a segment: documents in order, what the list adds to each, and the most
    it adds to any."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        self.docs, self.scores, self.bound = docs, scores, int(scores.max(initial=0))

    def between(self, first: int, last: int) -> Postings:
        low, high = np.searchsorted(self.docs, (first, last))
        return Postings(self.docs[low:high], self.scores[low:high])

    def at(self, docs: np.ndarray) -> np.ndarray:
        """What the list adds to each of ``docs``."""
        place = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[place] == docs, self.scores[place], 0)


def summed(lists: list[Postings]) -> Postings:
    """Accumulators: the documents of all lists with what these add up to."""
    if len(lists) == 1:
        return lists[0]
    docs, place = np.unique(np.concatenate([each.docs for each in lists]), return_inverse=True)
    scores = np.zeros(len(docs), "int64")
    np.add.at(scores, place, np.concatenate([each.scores for each in lists]))
    return Postings(docs, scores)


def best_of_segment(lists: list[Postings], n_docs: int, k: int, bar: int) -> list[tuple[int, int]]:
    """The ``k`` best documents as (score, document), leaving out those below ``bar`` or with
    score 0; equal scores go to the smaller document."""
    short = [each for each in lists if len(each.docs) * SHORT_SHARE <= n_docs]
    walked = [each for each in lists if len(each.docs) * SHORT_SHARE > n_docs]
    if short:
        sums = summed(short)
        walked.append(sums)
        if len(sums.docs) >= k:  # these have at least their sums
            bar = max(bar, int(np.partition(sums.scores, -k)[-k]))
    walked.sort(key=lambda each: each.bound)
    reach = np.cumsum([each.bound for each in walked])
    docs, scores = np.zeros(0, "int64"), np.zeros(0, "int64")
    for first in range(0, n_docs, STRETCH):
        # Documents found only in the lists before this one stay below the bar.
        needed = int(np.searchsorted(reach, max(bar, 1)))
        here = [part for each in walked[needed:]
                if len((part := each.between(first, first + STRETCH)).docs)]
        if not here:
            continue
        found = summed(here)
        new, total = found.docs, found.scores
        for i in range(needed - 1, -1, -1):
            alive = total + reach[i] >= bar
            new, total = new[alive], total[alive]
            total = total + walked[i].at(new)
        docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
        order = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[order], scores[order]
        if len(docs) == k:
            bar = max(bar, int(scores[-1]))
    good = scores >= max(bar, 1)
    return list(zip(scores[good].tolist(), docs[good].tolist()))


def _by_rank(hit: tuple) -> tuple:
    """Highest score first, then the smallest id; null ids come last."""
    return -hit[0], hit[1] is None, hit[1] or 0


def _search(queries, weights: np.ndarray, n_all: int, length_all: int, k: int, id_type: pa.DataType,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of this task for each query."""
    best: list[list[tuple]] = [[] for _ in queries.value]
    for batch in batches:
        for row in batch.to_pylist():
            terms, sizes, docs, times = (np.frombuffer(row[c], "int32").astype("int64")
                                         for c in ("terms", "sizes", "docs", "times"))
            norm = 25 + 75 * np.frombuffer(row["lengths"], "int64") * n_all // max(length_all, 1)
            scores = np.repeat(weights[terms], sizes) * (10**9 * times // (1000 * times + 8 * norm[docs]))
            ends = np.cumsum(sizes)
            lists = {term: Postings(docs[end - size:end], scores[end - size:end])
                     for term, size, end in zip(terms.tolist(), sizes.tolist(), ends.tolist())}
            for number, query in enumerate(queries.value):
                mine = [lists[term] if times == 1 else Postings(lists[term].docs, lists[term].scores * times)
                        for term, times in query.items() if term in lists]
                if mine:
                    top = best[number]
                    bar = top[-1][0] if len(top) == k else 0
                    hits = best_of_segment(mine, len(row["ids"]), k, bar)
                    best[number] = sorted(top + [(s, row["ids"][d]) for s, d in hits], key=_by_rank)[:k]
    hits = [(number, *hit) for number, top in enumerate(best) for hit in top]
    yield pa.RecordBatch.from_arrays(
        [pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], pa.int64()),
         pa.array([h[2] for h in hits], id_type)], ["query", "score", "id"])


def _answer(rows: DataFrame, texts: list[bytes | None], k: int) -> DataFrame:
    """(query, rank, id, score) for the queries with these texts, by position."""
    context = rows.sparkSession.sparkContext
    numbers: dict[bytes, int] = {}
    queries = [Counter(numbers.setdefault(word, len(numbers)) for block in
                       word_blocks(text, LETTERS_AND_DIGITS) for word in block) for text in texts]
    kind, known = rows.schema["id"].dataType.simpleString(), context.broadcast(numbers)
    index = rows.mapInArrow(lambda batches: _index(known, batches),
                            f"ids array<{kind}>, {SEGMENT}").checkpoint()
    n_all, length_all = (value or 0 for value in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    weights, terms = np.zeros(len(numbers), "int64"), len(numbers)
    for term, n in (index.select("terms", "sizes")
                    .mapInArrow(lambda batches: _document_counts(terms, batches), "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        weights[term] = math.floor(1000 * math.log((2 * n_all + 2) / (2 * n + 1)))
    asked, id_type = context.broadcast(queries), to_arrow_type(rows.schema["id"].dataType)
    hits = index.mapInArrow(
        lambda batches: _search(asked, weights, n_all, length_all, k, id_type, batches),
        f"query long, score long, id {kind}").withColumn("part", F.spark_partition_id() % 1000)
    # Two rounds, so that a query's hits from very many tasks don't meet in one.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for keys in (["query", "part"], ["query"]):
        hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
                               ).where(F.col("rank") <= k)
    return hits.select("query", "rank", "id", "score")


def _blocks(queries: DataFrame) -> Iterator[list]:
    """The rows of ``queries``, as many at a time as ``QUERY_BYTES`` allow."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text or b"")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``: its id,
    ``rank`` from 1, the document's id and ``score``.

    Equal scores go by document id.  Null and empty texts match nothing.  Each row counts for
    itself: a repeated query has its answers repeated, and a repeated document takes a rank
    for each copy.  Other columns are not looked at.  Queries are answered in blocks, each in
    one pass over the documents, so any number of them fits in memory.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"),
                           F.col(query_text_col).cast("binary").alias("text"))
    numbered = StructType().add("query", "long").add("query_id", asked.schema["query_id"].dataType)
    answers = docs.sparkSession.createDataFrame([], numbered).join(
        rows.where("false").selectExpr("id", "0 rank", "0L score"))
    for block in _blocks(asked):
        names = docs.sparkSession.createDataFrame(
            [(number, row.query_id) for number, row in enumerate(block)], numbered)
        found = _answer(rows, [row.text for row in block], k).join(F.broadcast(names), "query")
        answers = answers.unionByName(found.checkpoint())
    return answers.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_neighbours(spark: SparkSession, store: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{store}/documents.parquet"),
                  spark.read.parquet(f"{store}/benchmark.parquet"))
