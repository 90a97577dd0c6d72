"""Importance resampling against a plain computation over words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
from corpus_rows import odd_texts, random_text, table

from shopfloor.llm.importance import (BUCKETS, document_importance, draw_like, planes_product,
                                      ranked_by_importance, signed_planes)


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def plain_ranking(docs: list[str | None], target: list[str | None], percent: int) -> list[tuple]:
    """Per document: features, weight, score and rank, ids being positions."""
    counts = []
    for texts in (docs, target):
        total = np.zeros(BUCKETS, int)
        for text in texts:
            np.add.at(total, features(text), 1)
        counts.append(total)
    s_all, t_all = (int(c.sum()) + BUCKETS for c in counts)
    gains = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
             for s, t in zip(*(c.tolist() for c in counts))]
    rows = []
    for i, text in enumerate(docs):
        own = features(text)
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([len(own), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None])
    fit = [i for i, row in enumerate(rows) if row[0] >= 39]  # 20 words have 39 features
    for rank, i in enumerate(sorted(fit, key=lambda i: (-rows[i][2], i))[:percent * len(fit) // 100]):
        rows[i][3] = rank + 1
    return [tuple(row) for row in rows]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    return [*odd_texts(), "Größe ÄB-cd 12a", *(random_text(rng, rng.randrange(15, 60), 300) for _ in range(150)),
            " ".join(["again"] * 3000)]


def test_same_as_plain_computation(spark):
    docs, rng = made_up_texts(), random.Random(4)
    target = [None, "", *(random_text(rng, 30, 40) for _ in range(20))]
    got = ranked_by_importance(table(spark, docs).repartition(5), table(spark, target), percent=30)
    want = plain_ranking(docs, target, 30)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == dict(enumerate(want))
    assert sum(row[3] is not None for row in want) > 30


def test_draw_resembles_the_target(spark):
    rng = random.Random(5)
    docs = [random_text(rng, 40, 100) if i % 5 == 0 else random_text(rng, 40) for i in range(400)]
    drawn = draw_like(table(spark, docs), table(spark, [random_text(rng, 40, 100) for _ in range(30)]), 20)
    assert drawn.columns == table(spark, docs).columns
    ids = [r.doc_id for r in drawn.collect()]
    # A fifth of all documents; noise as large as the weights leaves the draw diverse.
    assert len(ids) == 80 and sum(i % 5 == 0 for i in ids) > 25


def test_products_of_bit_planes_are_exact():
    rng = np.random.default_rng(6)
    for high in (1, 2, 9, 1 << 20):
        counts, values = rng.integers(0, high, BUCKETS), rng.integers(-12_345, 9_999, BUCKETS)
        assert planes_product(counts, *signed_planes(values)) == int(counts @ values)


def test_empty_and_repeated_rows(spark):
    some, none = table(spark, ["a b " * 20] * 3, [5, 5, None]), table(spark, ["x"]).where("false")
    assert ranked_by_importance(none, some).count() == 0
    rows = ranked_by_importance(some, none, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert len({r.score for r in rows if r.doc_id == 5}) == 1


def test_job_reads_the_store(spark, tmp_path):
    docs = made_up_texts()
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, docs[9:12]).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_importance(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(plain_ranking(docs, docs[9:12], 25)))
