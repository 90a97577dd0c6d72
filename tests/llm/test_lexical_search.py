"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import odd_texts, random_text, table

from shopfloor.llm import lexical_search
from shopfloor.llm.lexical_search import benchmark_neighbours, search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[str | None], queries: list[str | None], k: int = 10) -> set[tuple]:
    """(query, rank, document, score), ids being positions."""
    counts = [Counter(terms(text)) for text in docs]
    n_all, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    having, found = Counter(term for c in counts for term in c), set()
    for query, text in enumerate(queries):
        hits = []
        for doc, own in enumerate(counts):
            norm = 25 + 75 * own.total() * n_all // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * having[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 8 * norm))
                        for term in terms(text) if own[term])
            hits += [(-score, doc)] if score else []
        found |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str | None], list[str | None]]:
    """Documents with common and rare words and many copies, and queries of both kinds."""
    rng = random.Random(8)
    docs = odd_texts()
    for _ in range(300):
        common = random_text(rng, rng.randrange(5, 60), 25)
        docs.append(f"{common} {random_text(rng, rng.randrange(1, 30), 2000)}")
    docs += [docs[20]] * 30
    queries = [None, "", "?!", "nowhere", "ONE one two", docs[20]]
    queries += [f"{random_text(rng, 6, 25)} {random_text(rng, rng.randrange(6), 2000)}" for _ in range(40)]
    return docs, queries


@pytest.mark.parametrize("segment_rows,block", [(10_000, 4_000_000), (40, 300)])
def test_same_as_scoring_every_document(spark, corpus, monkeypatch, segment_rows, block):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", block)
    rows_setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_setting)
    spark.conf.set(rows_setting, segment_rows)
    docs, queries = corpus
    asked = table(spark, queries).withColumnRenamed("doc_id", "item_id")
    got = search(table(spark, docs).repartition(3), asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_search(docs, queries)
    spark.conf.set(rows_setting, before)


def test_segments_find_the_same_best_with_any_bar(monkeypatch):
    monkeypatch.setattr(lexical_search, "STRETCH", 100)
    rng = random.Random(9)
    for _ in range(200):
        n_docs, lists, total = rng.choice([50, 700, 9000]), [], Counter()
        for _ in range(rng.randrange(1, 9)):
            own = sorted(rng.sample(range(n_docs), rng.randrange(1, n_docs)))
            scores = [rng.randrange(rng.choice([3, 900])) for _ in own]
            total.update(dict(zip(own, scores)))
            lists.append(lexical_search.Postings(*(lexical_search.np.array(x) for x in (own, scores))))
        want = sorted(((s, -d) for d, s in total.items() if s), reverse=True)[:10]
        bar = rng.choice([0, want[len(want) // 2][0] if want else 5])
        got = lexical_search.best_of_segment(lists, n_docs, 10, bar)
        assert got == [(s, -d) for s, d in want if s >= bar]


def test_empty_tables_and_repeated_rows(spark):
    some, none = table(spark, ["a b", "a c"], [3, 3]), table(spark, ["x"]).where("false")
    options = {"query_id_col": "lang"}
    assert search(none, some, **options).count() == search(some, none, **options).count() == 0
    rows = search(some, table(spark, ["b", "b"]), **options).collect()
    assert [(r.lang, r["rank"], r.doc_id) for r in rows] == [("en", 1, 3)] * 2


def test_job_reads_the_store(spark, corpus, tmp_path):
    docs, queries = corpus
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    items = table(spark, queries).selectExpr("cast(doc_id as string) item_id", "text")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(int(r[0]), *r[1:]) for r in benchmark_neighbours(spark, str(tmp_path)).collect()}
    assert got == plain_search(docs, queries)
