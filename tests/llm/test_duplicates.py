"""Exact, near and line duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import odd_texts, random_text, table

from shopfloor.llm.exact_dedup import copy_groups, drop_exact_copies
from shopfloor.llm.line_dedup import (CELLS, _lines, _pairs, documents_without_repeats, drop_lines,
                                      repeated_lines)
from shopfloor.llm.ngram_join import drop_near_copies, near_copies


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Groups of versions that differ more or less, so that some link only through others."""
    rng, out = random.Random(11), odd_texts()
    for size in (6, 12, 60, 200):
        for _ in range(3):
            first = random_text(rng, size)
            out += [first] + [edited(rng, first, rng.randrange(1, 2 + size // 25)) for _ in range(9)]
            out.append(edited(rng, out[-1], 1))
    return out


def test_exact_copies(spark, texts):
    texts = texts + texts[:12]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r.doc_id: r for r in copy_groups(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(normal):
        assert (got[i].keep_id, got[i].group_size) == (normal.index(text), normal.count(text))
        assert got[i].kept == (normal.index(text) == i)
    docs = table(spark, texts)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({normal.index(t) for t in normal})


def test_repeated_ids_keep_one_row(spark):
    docs = table(spark, ["a", "a", "a", "b", "b"], [4, 4, 7, None, None])
    assert sum(r.kept for r in copy_groups(docs).collect()) == 2
    assert sorted(r.text for r in drop_exact_copies(docs).collect()) == ["a", "b"]
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == ["a", "b"]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies(spark, texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
                    if words else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_copies(table(spark, texts), size, percent).collect()}
    assert [got[i].component_id for i in range(len(sets))] == group
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    kept = drop_near_copies(table(spark, texts), size, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_repeated_lines(spark, texts):
    docs = ["\n".join(t or "" for t in texts[i::7] if len(t or "") < 5000) for i in range(7)]
    docs += [None, "", docs[0]]
    seen, want = [], set()
    for doc, text in enumerate(docs):
        for line, part in enumerate((text or "").split("\n")):
            words = set(part.lower().split())
            if words and any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                want.add((doc, line))
            seen.append(words)
    found = repeated_lines(table(spark, docs))
    assert {(r.doc_id, r.line) for r in found.collect()} == want and len(want) > 20
    cleaned = {r.doc_id: r.text for r in drop_lines(table(spark, docs), found).collect()}
    for doc, text in enumerate(docs):
        left = None if text is None else "\n".join(
            part for line, part in enumerate(text.split("\n")) if (doc, line) not in want)
        assert cleaned[doc] == left


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    for result in (copy_groups(none), drop_exact_copies(none), near_copies(none),
                   drop_near_copies(none), repeated_lines(none)):
        assert result.count() == 0


def test_documents_lose_their_repeated_lines(spark, tmp_path):
    texts = ["a b c d e\nfirst", "a b c d e\nsecond\na b c d e", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.n_removed) for r in documents_without_repeats(spark, tmp_path).collect()}
    assert got == {0: (texts[0], 0), 1: ("second", 2), 2: (None, 0)}


def test_short_lines_match_longer_ones(spark):
    docs = table(spark, ["red green blue", "red green blue grey", "one", "one two"])
    assert {r.doc_id for r in repeated_lines(docs, 75).collect()} == {1}
    assert {r.doc_id for r in repeated_lines(docs, 50).collect()} == {1, 3}
    assert repeated_lines(docs).count() == 0


def test_a_line_is_compared_with_all_that_may_be_similar(spark):
    """The first and third line share rare words with the last one too, but only the second is similar."""
    def words(name: str, n: int) -> list[str]:
        return [f"{name}{i}" for i in range(n)]

    same, left, right = words("same", 350), words("left", 25), words("right", 25)
    first, third = words("first", 375), words("third", 375)
    lines = [first + left, same, third + right, same + left + right]
    # Pairs of words, so that the other lines' own words are not the rarest.
    frequent = "\n".join(f"{own[i - 1]} {own[i]}" for own in (first, third) for i in range(375))
    docs = table(spark, [" ".join(line) for line in lines] + [frequent])
    assert [(r.doc_id, r.earlier_id) for r in repeated_lines(docs).collect()] == [(3, 1)]


def test_lines_that_only_share_rare_words_are_not_paired(spark):
    texts = [" ".join(["rare", *(f"word{number}x{i}" for i in range(40))]) for number in range(20)]
    texts.append(texts[3] + " more")
    rows = list(_lines(SimpleNamespace(value=np.zeros(CELLS, "int64")), 80, iter([pa.RecordBatch.from_pydict(
        {"id": list(range(len(texts))), "text": texts})])))
    # Joined by the word that all of them have.
    members = spark.createDataFrame(pa.Table.from_batches(rows)).selectExpr(
        "id as place", "n", "low", "high", "0 as at", "1 as word")
    assert [tuple(r) for r in _pairs(members, members, 80).select("a.place", "b.place").collect()] == [(20, 3)]
