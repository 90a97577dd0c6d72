"""The count-filter model: exact parts by brute force, the model on held-out text."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from corpus_rows import odd_texts, table

from shopfloor.llm import count_filter
from shopfloor.llm.count_filter import document_scores, score_documents

HELD_OUT = "doc_id % 10 = 0"


def chain_text(rng: random.Random, words: int) -> str:
    """Each word is followed by one of five others, which differ from word to word."""
    now, out = rng.randrange(500), []
    for _ in range(words):
        out.append(f"Word{now}")
        now = (now * 7 + rng.randrange(5)) % 500
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(12)
    docs = [*odd_texts(), *(chain_text(rng, rng.randrange(30, 300)) for _ in range(300))]
    shuffled = chain_text(rng, 300).split()
    rng.shuffle(shuffled)
    return docs + [""] * (-len(docs) % 10) + [" ".join(shuffled), "never seen Ä\x00b never"]


def plain_scores(texts: list[str | None], held_out) -> list[tuple]:
    docs = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
            for t in texts]
    counts = Counter(word for i, doc in enumerate(docs) if not held_out(i) for word in doc)
    whole = counts.total() + 0.1 * (len(counts) + 1)
    return [(held_out(i), len(doc), sum(word in counts for word in doc), counts.total(),
             pytest.approx(sum(math.log10((counts[word] + 0.1) / whole) for word in doc)))
            for i, doc in enumerate(docs)]


@pytest.mark.parametrize("common", [1 << 20, 100])
def test_exact_columns_and_passes(spark, texts, monkeypatch, common):
    monkeypatch.setattr(count_filter, "COMMON_WORDS", common)
    docs = table(spark, texts).repartition(3)
    whole = {r.doc_id: r for r in score_documents(docs, HELD_OUT).collect()}
    assert [tuple(whole[i])[1:6] for i in range(len(texts))] == plain_scores(texts, lambda i: i % 10 == 0)
    # Many small passes add up to what one gives; only chance hits of the filter differ.
    monkeypatch.setattr(count_filter, "SHARE_TOKENS", 9_000)
    monkeypatch.setattr(count_filter, "FILTER_BYTES", 60_000)
    passes = {r.doc_id: r for r in score_documents(docs, HELD_OUT).collect()}
    for i, row in whole.items():
        assert tuple(passes[i])[:6] == tuple(row)[:5] + (pytest.approx(row.base_score),)
        assert passes[i].score == pytest.approx(row.score, rel=0.1)


def test_model_knows_the_order_of_words(spark, texts):
    rows = {r.doc_id: r for r in score_documents(table(spark, texts), HELD_OUT).collect()}
    held = [rows[i] for i in range(20, len(texts) - 2, 10)]
    assert len(held) > 25 and all(r.score > r.base_score + 0.3 * r.n_tokens for r in held)
    shuffled = rows[len(texts) - 2]
    assert shuffled.held_out and shuffled.score < shuffled.base_score + 0.1 * shuffled.n_tokens


def test_filter_returns_rounded_counts():
    rng = np.random.default_rng(13)
    keys, counts = rng.integers(0, 1 << 63, 50_000).astype("uint64") * np.uint64(2), rng.geometric(0.3, 50_000) ** 3
    rows = count_filter.pd.DataFrame({"share": [0], "keys": [keys.tobytes()],
                                      "counts": [counts.astype("uint32").tobytes()]})
    held = count_filter.CountFilter(1, 0, [count_filter._build_share(rows)["bits"][0]])
    found = held.count(keys)
    assert (found >= 0.66 * counts).all() and (found <= 1.5 * counts).mean() > 0.95
    assert (held.count(keys + np.uint64(1)) == 0).mean() > 0.95


def test_counts_of_a_large_share_add_up_in_little_memory():
    rng = np.random.default_rng(14)
    parts = [np.unique(rng.integers(0, 3_000_000, 100_000).astype("uint64")) << np.uint64(40) for _ in range(20)]
    rows = count_filter.pd.DataFrame({"share": 0, "keys": [part.tobytes() for part in parts],
                                      "counts": [np.full(len(part), 2, "uint32").tobytes() for part in parts]})
    keys, counts = map(np.concatenate, zip(*count_filter.add_counts(rows)))
    want, times = np.unique(np.concatenate(parts), return_counts=True)
    assert (keys == want).all() and (counts == 2 * times).all()
    tracemalloc.start()
    count_filter._build_share(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 12 * sum(map(len, parts))


def test_empty_tables_and_repeated_rows(spark):
    rows = table(spark, ["a b", "a b", None], [1, 1, None])
    assert score_documents(rows.where("false"), HELD_OUT).count() == 0
    got = score_documents(rows, HELD_OUT).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 1, 7), (3, 3, 7), (3, 3, 7)]
    unknown = score_documents(rows, "true").collect()
    assert {(r.n_known, r.train_tokens, r.base_score, round(r.score, 9)) for r in unknown} == {(0, 0, 0, 0)}


def test_job_reads_the_store(spark, texts, tmp_path):
    table(spark, texts[:60]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:6] for r in document_scores(spark, str(tmp_path)).collect()}
    want = plain_scores(texts[:60], lambda i: crc32(str(i).encode()) % 10 == 0)
    assert [got[i] for i in range(60)] == want

