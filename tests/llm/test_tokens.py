"""Token counts and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from corpus_rows import odd_texts, table
from tokenizers import Tokenizer

from shopfloor.llm import packing
from shopfloor.llm.token_counts import (characters_within, prefix_token_counts, tokens_before,
                                        PrefixCounter)
from shopfloor.llm.tokens import tokenizer_file

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "re", "'re", "'ll", "'v", "é", "日本", "1", "23", "!",
         "--", "<|endoftext|>", "<|", "|>", "\x1c", "\xa0", "Ing", "ation", "😀", "\r\n", "é"]


def made_up(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(10))) for _ in range(n)]


def test_every_prefix_has_its_own_count():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counter = PrefixCounter(library)
    for text in made_up(1500):
        want = [len(library.encode(text[:i + 1], add_special_tokens=False)) for i in range(len(text))]
        assert counter.running(text).tolist() == want, text


def test_many_special_strings_in_a_row():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counted = PrefixCounter(library).running("<|endoftext|>" * 3000 + "a" + "<|endoftext|>")
    assert counted[-1] == 3002 and counted[12] == 1 and counted[25] == 2


def test_special_strings_in_other_letter_case():
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = packing.WordEncoder(library)
    for text in ("<|ENDOFTEXT|>", "a <|Startoftext|>", "<|endoftext|>B", " X<|EndOfText|>.", "B<|endoftext|>"):
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, text


def test_counts_and_look_ups(spark):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = odd_texts() + made_up(50)
    counted = prefix_token_counts(table(spark, texts), tokenizer_file("byte_bpe_50k.json"))
    rows = counted.select("*", tokens_before("prefix_counts", "doc_id").alias("before"),
                          characters_within("prefix_counts", "doc_id").alias("fits")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode())
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False))
        assert r.before == len(library.encode(text[:r.doc_id], add_special_tokens=False))
        assert len(library.encode(text[:r.fits], add_special_tokens=False)) <= r.doc_id


def test_word_encoder_equals_library():
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = packing.WordEncoder(library)
    for text in made_up(1500):
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, text


def test_packed_documents_read_back(spark):
    texts, capacity = odd_texts() + made_up(300), 64
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = packing.pack_documents(table(spark, texts), tokenizer_file("word_bpe_49k.json"),
                                    capacity, keep_ids=True).cache()
    tape = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    whole: dict[int, list] = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = tape[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += ids.tolist()
    for i, text in enumerate(texts):
        assert whole[i] == library.encode(text or "", add_special_tokens=False).ids + [1]
    total = sum(map(len, tape.values()))
    assert max(map(len, tape.values())) <= capacity and len(tape) == -(-total // capacity)
    assert packing.pack_documents(table(spark, ["x"]).where("false"),
                                  tokenizer_file("word_bpe_49k.json")).count() == 0


def test_evolution_improves_on_best_fit():
    """Lengths that fill sequences exactly in threes, which best fit alone doesn't find."""
    rng, lengths = np.random.default_rng(3), []
    for _ in range(20):
        a, b = rng.integers(260, 380, 2)
        lengths += [a, b, 1000 - a - b]
    lengths = np.array(lengths)
    groups = np.full(len(lengths), -1)
    packing.best_fit(lengths, np.argsort(-lengths), groups, 1000)
    better = packing.evolve(lengths, [groups], 1000, seed=1, generations=150)
    assert np.bincount(better, lengths).max() <= 1000
    assert packing.fitness(lengths, better, 1000) > packing.fitness(lengths, groups, 1000)


@pytest.mark.parametrize("block", [8, 50])
def test_blocks_are_joined_up(spark, block):
    pieces = spark.range(300).selectExpr("id AS piece_key", "1 + id * 37 % 90 AS length")
    rows = packing.pack_pieces(pieces, 100, block).collect()
    assert sorted(r.piece_key for r in rows) == list(range(300))
    used: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(used.setdefault(r.sequence_id, []))
        used[r.sequence_id].append(r.length)
    assert max(map(sum, used.values())) <= 100


def test_short_pieces_share_a_sequence(spark):
    """Many pieces that fit in few sequences must not be dealt to blocks that none fills."""
    pieces = spark.range(300).selectExpr("id AS piece_key", "1L AS length")
    rows = packing.pack_pieces(pieces, 1000, 50).collect()
    assert sorted(r.offset for r in rows) == list(range(300))
    assert len({r.sequence_id for r in rows}) == 1
