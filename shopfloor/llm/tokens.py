"""Fast, exact use of byte-level tokenizers inside Spark tasks.

Text of a corpus repeats its words, so each task encodes a distinct word once
and joins the remembered results.  That is exact because the splitting rules of
these tokenizers always cut between a visible character and the white space
after it: no token spans such a place, and what follows does not change what
came before.  The memory is bounded; when full it starts again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: White space as the tokenizers' own patterns see it (Unicode White_Space).
SPACES = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")
#: A word with the white space before it, or white space at the end.
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")

#: Words a worker remembers before it forgets the older half; about 200 bytes each.
REMEMBERED = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer's definition, a file of a few MB, so that tasks
    need no file of their own."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Memo(dict):
    """Results of ``make`` by text, at most twice ``limit`` of them.

    ``memo[text]`` is a plain dictionary look-up for a known text.  When full, it
    keeps only what is asked for again before it is next full.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, text: str) -> bytes:
        value = self.older.pop(text, None)
        if value is None:
            value = self.make(text)
        if len(text) <= 64:  # long strings rarely repeat
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


_KEPT: dict[tuple, object] = {}


def for_worker(kind: Callable[[Tokenizer], object], definition: str):
    """This worker's ``kind`` built on a tokenizer, kept with its memory between tasks."""
    key = (kind, hash(definition))
    if key not in _KEPT:
        _KEPT[key] = kind(Tokenizer.from_str(definition))
    return _KEPT[key]


def forget_tokenizers() -> None:
    """Free what ``for_worker`` keeps.  Workers serve one stage after another, so those
    that need memory for other things call this first."""
    _KEPT.clear()


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch in slices whose texts hold about ``max_bytes`` (one row
    at least), so that results as long as the texts stay small."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if i > start and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if batch.num_rows > start:
            yield batch.slice(start)
