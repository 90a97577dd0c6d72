"""Token counts of every prefix of every text.

One pass stores, for each text, how many tokens the tokenizer gives for the
text cut after each character.  Truncation ("how many characters fit in 1,024
tokens?") and budget questions ("what does the first paragraph cost?") are then
array look-ups, without encoding anything again.

The counts come from a dynamic program.  Within one piece of text the encoding
of a prefix ends with exactly one token, and removing it leaves the encoding of
a shorter prefix.  So the last token of a prefix is the one that may follow the
last token of the prefix before it, and its count is that prefix's count plus
one.  Pieces are independent of each other, so a text's counts are running sums.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from shopfloor.llm.tokens import (CHUNK, REMEMBERED, SPACES, Memo, for_worker, share_tokenizer,
                                  text_slices, tokenizer_file)

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

ONE = struct.pack("<h", 1)

#: Contractions that the tokenizer splits off as one piece, of three characters:
#: cut after the second, they fall apart into the apostrophe and a letter.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts of all prefixes of a word, for a byte-level BPE tokenizer
    without normaliser."""

    def __init__(self, tokenizer: Tokenizer):
        if tokenizer.normalizer is not None:
            raise ValueError("prefix counts need a tokenizer that does not rewrite its text")
        self.tokenizer, self.model = tokenizer, tokenizer.model
        added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.vocabulary = set(tokenizer.get_vocab()) - added
        self.longest = max(map(len, self.vocabulary))
        self.special = sorted(added)
        self.memo = Memo(self._steps)
        self.follows: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, tuple[int, str]] = {}
        # Latin letters as the model spells their bytes.
        self.letters = {n: "".join(m for m, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chr(n)))
                        for n in range(1, 0x250)}

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether the model keeps these two tokens apart."""
        key = (before, token)
        if (known := self.follows.get(key)) is None:
            if len(self.follows) > 1_000_000:
                self.follows.clear()
            known = [t.value for t in self.model.tokenize(before + token)] == [t for t in key if t]
            self.follows[key] = known
        return known

    def _piece(self, mapped: str) -> list[int]:
        """Counts after 0, 1, ... bytes of one piece, given in the model's alphabet.

        Words share beginnings, so what is known of a prefix is kept for the next."""
        if len(self.prefixes) > REMEMBERED:
            self.prefixes.clear()
        counts, last = [0], [""]
        for end in range(1, len(mapped) + 1):
            prefix = mapped[:end] if end <= 32 else None
            state = self.prefixes.get(prefix)
            if state is None:
                for start in range(max(0, end - self.longest), end):
                    token = mapped[start:end]
                    if token in self.vocabulary and self._may_follow(last[start], token):
                        break
                state = counts[start] + 1, token
                if prefix:
                    self.prefixes[prefix] = state
            counts.append(state[0])
            last.append(state[1])
        return counts

    def _plain(self, text: str) -> list[int]:
        """Counts after each character of a text without special strings that has
        white space at its start only."""
        counts, base = [], 0
        visible = text.lstrip(SPACES)
        space = text[:len(text) - len(visible)]
        if len(space) > 1 and visible:  # cut within, white space is one piece of its own
            counts += self._plain(space)
        for mapped, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            piece = text[start:end]
            by_byte = self._piece(mapped)
            if len(mapped) > end - start:  # characters of several bytes
                by_byte = [0, *(by_byte[e] for e in accumulate(len(c.encode()) for c in piece))]
            own = [base + n for n in by_byte[1:]]
            if piece in LONG_CONTRACTIONS:
                own[1] = base + 2
            base = own[-1]
            counts += own[max(0, len(counts) - start):]
        return counts

    def counts(self, text: str) -> list[int]:
        """Tokens of ``text[:1]``, ``text[:2]``, ... for a chunk of text."""
        counts, base, start = [], 0, 0
        while found := min(((at, s) for s in self.special if (at := text.find(s, start)) >= 0), default=None):
            at, special = found
            # Until it is complete, a special string is ordinary text.
            head = self._plain(text[start:at + len(special)])[:-1]
            counts += [base + n for n in head]
            base += (head[at - start - 1] if at > start else 0) + 1
            counts.append(base)
            start = at + len(special)
        return counts + [base + n for n in self._plain(text[start:])]

    def _steps(self, text: str) -> bytes:
        if len(text) > 2 and text[-1] in ".," and text[-2].isalpha():  # always a piece of its own
            return self.memo[text[:-1]] + ONE
        word = text[text[0] == " ":]
        if word.isalpha() and max(word) < "\u0250":  # one piece
            counts = self._piece(text.translate(self.letters))[1:]
            if len(counts) > len(text):
                counts = [counts[n - 1] for n in accumulate(len(c.encode()) for c in text)]
        else:
            counts = self.counts(text)
        return struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))

    def running(self, text: str) -> np.ndarray:
        """Token counts of all prefixes of a whole text."""
        steps = b"".join(map(self.memo.__getitem__, CHUNK.findall(text)))
        return np.cumsum(np.frombuffer(steps, "<i2"), dtype="<i4")


def _count(definition, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = for_worker(PrefixCounter, definition.value)
    for batch in text_slices(batches, "text"):
        prefixes, totals, sizes = [], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            running = counter.running(text)
            prefixes.append(running.tobytes())
            totals.append(int(running[-1]) if len(running) else 0)
            sizes.append(len(text.encode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
             pa.array(prefixes, pa.binary())], ["id", "n_bytes", "n_tokens", "prefix_counts"])


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``prefix_counts``.

    ``prefix_counts`` holds one little-endian 32-bit integer per character: the
    tokens of the text up to and including it.  Read it with ``tokens_before``
    and ``characters_within``.  A null text counts as empty and has no counts;
    repeated rows give repeated results; other columns are not looked at.  Special
    strings inside a text become their special token, as the library does.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lambda batches: _count(definition, batches),
                              f"id {kind}, n_bytes long, n_tokens long, prefix_counts binary")
    return counted.withColumnRenamed("id", id_col)


@F.udf(LongType())
def tokens_before(counts: bytes | None, characters: int | None) -> int | None:
    """Tokens of a text's first ``characters`` characters."""
    if counts is None or characters is None:
        return None
    at = min(characters, len(counts) // 4)
    return int.from_bytes(counts[at * 4 - 4:at * 4], "little") if at > 0 else 0


@F.udf(LongType())
def characters_within(counts: bytes | None, budget: int | None) -> int | None:
    """The most characters of a text that fit in ``budget`` tokens."""
    if counts is None or budget is None:
        return None
    fits = np.flatnonzero(np.frombuffer(counts, "<i4") <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def document_token_counts(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = spark.read.parquet(f"{store}/documents.parquet")
    counted = prefix_token_counts(docs, tokenizer_file(TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
