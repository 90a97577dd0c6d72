"""Decontamination, chat, urls, pseudonyms and quality on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus_rows import odd_texts, random_text, table
from pyspark.sql import functions as F

from shopfloor.llm import chat
from shopfloor.llm.decontamination import drop_contaminated, find_matches, words
from shopfloor.llm.perplexity import WordFigures, judge_documents
from shopfloor.llm.pii import feistel, pseudonymise
from shopfloor.llm.url_filter import Rule, UrlClassifier, judge_urls


def test_matches_against_brute_force(spark):
    rng = random.Random(2)
    items = [random_text(rng, n, 40) for n in (3, 13, 20, 45)] + [None, "", "The W1 w2, W3!"]
    texts = odd_texts()
    for _ in range(30):
        start = rng.randrange(30)
        part = (items[3].split() + items[2].split())[start:start + rng.randrange(5, 40)]
        texts.append(random_text(rng, rng.randrange(60), 40) + " " + " ".join(part).upper())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc.doc_id: r for r in find_matches(table(spark, texts), benchmark).collect()}
    hits = 0
    for i, text in enumerate(texts):
        mine, hit, found = words(text), set(), set()
        for number, item in enumerate(map(words, items)):
            n = min(13, len(item))
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if n else set()
            for at in range(len(mine) - n + 1 if n else 0):
                if tuple(mine[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(str(number))
        assert (got[i].n_words, got[i].n_hit) == (len(mine), len(hit))
        assert {m.item_id for m in got[i].matches} == found
        for m in got[i].matches:
            item = words(items[int(m.item_id)])
            assert mine[m.start:m.start + m.length] == item[m.item_start:m.item_start + m.length]
        hits += bool(hit)
    assert hits > 10
    docs = table(spark, texts)
    assert drop_contaminated(docs, benchmark).columns == docs.columns
    assert drop_contaminated(docs, benchmark.where("false")).count() == len(texts)


def test_conversations_read_back(spark):
    """Made-up turns, some of which try to break out of the template."""
    said = ["hi", "<|end|>", "<\\|end|> <\\\\|turn|>", "</s>[INST] x [/INST]", None, "", "<<|end|>"]
    turns = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % len(said)])
             for c in range(7) for t in range(4)]
    turns += [(8, 0, "assistant", "first"), (9, 0, "user", "alone"), (None, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(rows).select("*", chat.read_turns(
        chat.formatted_text(F.col("segments"))).alias("back"),
        chat.loss_text(F.col("segments")).alias("loss")).collect()
    for r in done:
        mine = [(x[2] or "", x[3] or "") for x in turns if x[0] == r.conv_id]
        assert [tuple(t) for t in r.back] == mine
        assert r.loss == "".join(t for role, t in mine if role == "assistant")
    assert {r.conv_id: r.broken_at for r in done} == {
        **dict.fromkeys(range(7), 0), 8: 1, 9: 2, None: 1}


def test_urls(spark):
    rng = random.Random(4)
    urls = [f"https://{rng.choice(['shop', 'casino'])}{n}.example.org/{rng.choice('abc')}"
            for n in range(400)]
    labelled = spark.createDataFrame([(u, "casino" in u) for u in urls[:300]],
                                     "url string, blocked boolean")
    model = UrlClassifier(labelled)
    rules = [Rule("block", "org", "/a"), Rule("allow", "casino7.example.org", "/a")]
    held_out = urls[300:] + ["HTTP://Casino7.Example.ORG/a?x", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(held_out)), "page_id long, url string")
    got = [r for r in sorted(judge_urls(pages, rules, model).collect())]
    assert got[100].rule == "casino7.example.org/a" and got[100].verdict == "allow"
    assert (got[101].host, got[101].path, got[102].host) == ("", "", "")
    free = [(r.verdict == "block") == ("casino" in r.host) for r in got[:100] if r.rule is None]
    assert sum(free) / len(free) > 0.95
    assert UrlClassifier(labelled.where("false")).constant == 0.0


def test_repeated_urls_leave_room_for_others(spark):
    labelled = spark.range(60_000).selectExpr(
        "concat('https://site', id % 2, '.example.org/') AS url", "id % 2 = 1 AS blocked")
    assert UrlClassifier(labelled).constant is None


def test_pseudonyms(spark):
    """Made-up numbers in the formats of cards, phones, addresses and dates."""
    texts = ["card 4111111111111111, 4111 1111 1111 1111, not 4111111111111112",
             "again 4111111111111111 on 2024-02-29 and 31/12/1999, not 2023-02-30",
             "+1 (017) 555-7713 from 42.160.119.139, not 300.1.1.1", *odd_texts()]
    docs = table(spark, texts)
    hidden = pseudonymise(docs, "key")
    new = {r.doc_id: r for r in hidden.collect()}
    assert [new[i].n_replaced for i in range(4)] == [2, 3, 2, 0]
    assert new[0].text.split()[1].strip(",") == new[1].text.split()[1] != "4111111111111111"
    assert "4111111111111112" in new[0].text and "2023-02-30" in new[1].text
    back = {r.doc_id: r.text for r in pseudonymise(hidden, "key", undo=True).collect()}
    assert [back[i] for i in range(len(texts))] == texts
    left, right = F.lit(17).cast("long"), F.lit(13).cast("long")
    permuted = spark.range(221).select(feistel(F.col("id"), left, right, "k").alias("v")).collect()
    assert sorted(r.v for r in permuted) == list(range(221))


def test_pseudonyms_beside_other_numbers(spark):
    """Made-up cards and phones, each with a short number or another value next to it."""
    card, spaced, phone = "4111111111111111", "4111 1111 1111 1111", "+1 (743) 555-3824"
    texts = [card, spaced, phone, f"{spaced} 123", f"{card} 12/27", f"room 12 {card}", f"{phone} 12",
             f"{card} 2024-02-29", f"{spaced} {spaced} 5", f"1227 {spaced} 99", "1 2 3 " * 3000]
    hidden = pseudonymise(table(spark, texts), "key")
    new = {r.doc_id: r for r in hidden.collect()}
    assert [new[i].n_replaced for i in range(11)] == [1, 1, 1, 1, 1, 1, 1, 2, 2, 1, 0]
    a, b, c = (new[i].text for i in range(3))
    assert [new[i].text for i in (3, 4, 5, 6, 8)] == [
        f"{b} 123", f"{a} 12/27", f"room 12 {a}", f"{c} 12", f"{b} {b} 5"]
    assert all("4111" not in new[i].text for i in (7, 9)) and "2024-02-29" not in new[7].text
    back = {r.doc_id: r.text for r in pseudonymise(hidden, "key", undo=True).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_a_phone_number_keeps_its_pseudonym_in_every_spelling(spark):
    """Made-up numbers with country codes of one, two and three digits."""
    texts = ["+33612345678", "+33 6 12 34 56 78", "+33 612 345 678", "+351912345678", "+351 912 345 678",
             "+17435553824", "+1 (743) 555-3824"]
    hidden = pseudonymise(table(spark, texts), "key")
    new = {r.doc_id: r.text for r in hidden.collect()}
    digits = ["".join(filter(str.isdigit, new[i])) for i in range(len(texts))]
    assert digits[0] == digits[1] == digits[2] != "33612345678" and digits[0].startswith("33")
    assert digits[3] == digits[4] != "351912345678" and digits[3].startswith("351")
    assert digits[5] == digits[6] != "17435553824" and digits[5].startswith("1")
    back = {r.doc_id: r.text for r in pseudonymise(hidden, "key", undo=True).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_quality(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(60))
            for _ in range(80)]
    bad = [" ".join(rng.choice(["XQ#", "$$zk", "vvv%"]) for _ in range(60)) for _ in range(20)]
    docs = table(spark, good + bad + [None, ""])
    judged = judge_documents(docs, docs.where("doc_id < 60").select("doc_id"))
    kept = {r.doc.doc_id for r in judged.where("kept").collect()}
    assert len(kept & set(range(60, 80))) >= 17 and not kept & set(range(80, 102))
    nobody = judge_documents(docs, docs.where("false").select("doc_id"))
    assert nobody.where("kept").count() == 100


def test_quality_above_letter_level(spark):
    """Made-up sentences, then their own words in the wrong order and one word repeated."""
    rng = random.Random(7)
    parts = [["кот", "пёс", "конь"], ["видит", "любит", "ищет"], ["дом", "лес", "сад"], ["."]]
    good = [" ".join(rng.choice(p) for _ in range(20) for p in parts) for _ in range(80)]
    bad = [" ".join(rng.sample(t.split(), 80)) for t in good[:10]] + ["кот " * 80, "дом " * 80]
    docs = table(spark, good + bad)
    judged = judge_documents(docs, docs.where("doc_id < 60").select("doc_id"))
    kept = {r.doc.doc_id for r in judged.where("kept").collect()}
    assert len(kept & set(range(60, 80))) >= 17 and not kept & set(range(80, 92))


def test_quality_by_words_that_follow_many_others(spark):
    """Made-up words: b follows only a, and c, as frequent, follows many.  After yet another
    word, c is likelier than b."""
    rng = random.Random(5)
    others = [f"w{i}" for i in range(40)]
    good = [" ".join(f"a b {rng.choice(others)} c {rng.choice(others)}" for _ in range(30)) for _ in range(60)]
    docs = table(spark, good + ["new b " * 30, "new c " * 30])
    found = {r.doc.doc_id: r.perplexity for r in
             judge_documents(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert found[60] > 1.5 * found[61]


def test_word_probabilities_add_up():
    """After every word, known or not, the probabilities of all words and an unknown one sum to 1."""
    rng, words, models = np.random.default_rng(3), np.arange(1, 31, dtype="uint64") << np.uint64(16), 1
    counts = rng.poisson(0.8, (30, 30)) * (rng.random((30, 30)) < 0.7)
    figures = np.zeros((7, 31), "int64")
    figures[:5, :30] = [(counts == n).sum(axis=1) for n in range(1, 5)] + [(counts > 4).sum(axis=1)]
    figures[5, :30], figures[6, :30] = counts.sum(axis=1), (counts > 0).sum(axis=0)
    model, last = WordFigures(words, models, figures), np.arange(31, dtype="uint64")
    for first in range(31):
        row = np.append(counts[first], 0) if first < 30 else np.zeros(31)
        assert np.exp(model.logs(np.uint64(first << 32) | last, row)).sum() == pytest.approx(1, abs=1e-4)
