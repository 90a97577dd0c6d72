"""Small made-up documents for the corpus tests, odd ones included."""

from __future__ import annotations

import random

#: Columns whose names operators might use themselves must not get in their way.
SCHEMA = ("doc_id long, text string, lang string, id string, set string, cell string, "
          "print string, kept string, doc string, word string, found string")


def random_text(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(spark, texts: list[str | None], ids: list[int | None] | None = None):
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", "a", None, "b", "c", "d", "e", "f", "g")
                                  for i, t in zip(ids, texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, the same twice, and a very long text."""
    return [None, "", " \n\t ", "one", "one", "Two  words", "two words", "x" * 50_000,
            random_text(random.Random(5), 30_000)]
