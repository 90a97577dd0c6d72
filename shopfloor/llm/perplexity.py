"""A quality classifier: how surprising a text is to a model of trusted text.

The model gives each word's probability after the one before it, by modified Kneser-Ney
smoothing (Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling", 1999).  A pair's count is discounted, by amounts estimated from how many pairs
occur once to four times.  What that frees goes to all words, in proportion to the number
of different words that each one follows.  A document is rejected when its perplexity is
above almost all trusted documents of its language.

The trusted text of a language is halved by a hash of the texts.  Each half is a model for
documents of the other one, trusted or not, so no text is judged by a model that has read
it, and all are measured alike.

Pair counts are kept in the filter of ``count_filter``, exact up to two and rounded above.
What is known of single words is sent to all workers.  Its size is bounded: in a very large
corpus the rarest words count as one unknown word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bit_filter
from shopfloor.llm.count_filter import (END, SHARE_TOKENS, SLICE_BYTES, add_counts, collected, common_words,
                                        filter_share, mix, passes, send_part, share_of)
from shopfloor.llm.tokens import forget_tokenizers, text_slices
from shopfloor.session import shared_dir

#: The share of trusted documents of a language that its threshold lets through.
TRUSTED_QUANTILE = 0.995
#: Bits of a word's key that name its model: two for each language, and the first two for
#: all languages together, which judge texts in languages without trusted text.
MODEL_BITS = np.uint64((1 << 16) - 1)
#: As many trusted ids are sent to all workers; more are joined by moving their texts.
SENT_IDS = 1_000_000
#: Words whose figures are added up together.
BLOCK = 1 << 16
#: Discounts where a model has too few pairs to estimate them.
USUAL_DISCOUNTS = np.array([[0.5], [1.0], [1.5]])

#: Scripts written without spaces, in which every character counts as a word.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]|[^\w\s]")


def word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each text's words and its end, once for each of its ``models``, and how
    many these are."""
    parts = []
    for text, models in zip(batch.column("text").to_pylist(), batch.column("models").to_pylist()):
        found = WORD.findall((text or "").lower())
        words = np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, found), "uint64", len(found)), END)
        parts += [words & ~MODEL_BITS | np.uint64(model) for model in models]
    return np.concatenate(parts), np.array([len(part) for part in parts])


def word_pairs(words: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The number of the word before and that of each word, as one; a text starts after its
    end.  ``words`` has the sorted keys of known words; each model's unknown word follows them."""
    place = np.searchsorted(words, keys)
    known = np.append(words, np.uint64(0))[place] == keys
    known &= place < len(words)
    numbers = np.where(known, place.astype("uint64"), np.uint64(len(words)) + (keys & MODEL_BITS))
    before, ends = np.roll(numbers, 1), np.cumsum(sizes) - 1
    before[ends - sizes + 1] = numbers[ends]
    return before << np.uint64(32) | numbers


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_tokenizers()
    for words, counts in collected(word_keys(b)[0] for b in text_slices(batches, "text", SLICE_BYTES)):
        yield pa.RecordBatch.from_arrays([pa.array(words.view("int64")), pa.array(counts)], ["word", "n"])


def _count_pairs(words, shares: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs, counts in collected(word_pairs(words.value, *word_keys(b))
                                   for b in text_slices(batches, "text", SLICE_BYTES)):
        share = share_of(mix(pairs, np.uint64(0)), shares)
        order = np.argsort(share, kind="stable")
        used, starts = np.unique(share[order], return_index=True)
        parts = np.split(order, starts[1:])[:len(used)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array([column[part].tobytes() for part in parts], pa.binary())
                               for column in (pairs, counts.astype("uint32")))], ["share", "keys", "counts"])


def _build_share(size: int, rows: pd.DataFrame) -> pd.DataFrame:
    """A share of the filter and, by block of words, what its pairs tell of single words: the
    pairs that each one starts and that occur 1, 2, 3, 4 and more times, the occurrences of
    all these, and the pairs that it ends."""
    forget_tokenizers()
    ranges = list(add_counts(rows))
    share = filter_share([(mix(pairs, np.uint64(0)), counts) for pairs, counts in ranges])
    figures = np.zeros((7, size), "int64")
    while ranges:
        pairs, counts = ranges.pop()
        first, last = (pairs >> np.uint64(32)).astype("int64"), (pairs & np.uint64(0xFFFFFFFF)).astype("int64")
        times = np.minimum(counts, 5)
        for n in range(1, 6):
            figures[n - 1] += np.bincount(first[times == n], minlength=size)
        figures[5] += np.bincount(first, counts, size).astype("int64")
        figures[6] += np.bincount(last, minlength=size)
    blocks = [figures[:, start:start + BLOCK].tobytes() for start in range(0, size, BLOCK)]
    return pd.DataFrame({"share": rows["share"].iloc[0], "block": range(-1, len(blocks)),
                         "bits": [share.tobytes(), *blocks], "size": share.nbytes})


def _add_figures(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(figures, "int64") for figures in rows["bits"])
    return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [total.tobytes()]})


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken from counts of 1, 2 and more, by model, from how many counts are 1 to 4."""
    with np.errstate(all="ignore"):
        share = seen[0] / (seen[0] + 2 * seen[1])
        found = np.array([n - (n + 1) * share * seen[n] / seen[n - 1] for n in (1, 2, 3)])
    fine = (found > 0) & (found < np.array([[1], [2], [3]]))
    return np.where(fine.all(axis=0), found, USUAL_DISCOUNTS)


def _taken(discount: np.ndarray, counts: np.ndarray, models: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, discount[np.clip(counts, 1, 3).astype("int64") - 1, models], 0)


class WordFigures:
    """What the models know of single words: ``total`` occurrences before another word,
    ``freed``, what the discounts take from these, and ``own``, the word's probability
    without regard to the one before."""

    def __init__(self, words: np.ndarray, models: int, figures: np.ndarray):
        self.words = words
        self.model = np.concatenate([words & MODEL_BITS, np.arange(models, dtype="uint64")]).astype("uint16")

        def by_model(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.model, values, models)

        *seen, total, ended = figures
        self.discount = discounts(np.array([by_model(n) for n in seen[:4]]))
        self.total, self.freed = total.astype("float32"), np.zeros(len(total), "float32")
        for times, pairs in enumerate(seen):
            self.freed += self.discount[min(times, 2), self.model] * pairs
        taken = _taken(discounts(np.array([by_model(ended == n) for n in (1, 2, 3, 4)])), ended, self.model)
        spread = by_model(taken) / (by_model(ended > 0) + 1)
        self.trained = by_model(ended) > 0
        self.own = ((ended - taken + spread[self.model]) / np.maximum(by_model(ended), 1)[self.model]).astype("float32")

    def logs(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log probability of each pair's last word after the first."""
        first, last = (pairs >> np.uint64(32)).astype("int64"), (pairs & np.uint64(0xFFFFFFFF)).astype("int64")
        total, own = self.total[first].astype("float64"), self.own[last]
        left = counts - _taken(self.discount, counts, self.model[last])
        with np.errstate(all="ignore"):
            return np.log(np.where(total > 0, (left + self.freed[first] * own) / total, own))


def word_figures(blocks: DataFrame, words: np.ndarray, models: int) -> WordFigures:
    """The figures of all shares together."""
    figures = np.zeros((7, len(words) + models), "int64")
    for row in blocks.groupBy("block").applyInPandas(_add_figures, "block int, bits binary").toLocalIterator():
        start = row.block * BLOCK
        figures[:, start:start + BLOCK] = np.frombuffer(row.bits, "int64").reshape(7, -1)
    return WordFigures(words, models, figures)


def _score(figures, part, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs in a part of the filter add to the log probability of each text."""
    forget_tokenizers()
    model, held = figures.value, part.value
    for batch in text_slices(batches, "text", SLICE_BYTES):
        keys, sizes = word_keys(batch)
        pairs = word_pairs(model.words, keys, sizes)
        mixed = mix(pairs, np.uint64(0))
        here = np.flatnonzero(held.holds(mixed))
        logs = model.logs(pairs[here], held.count(mixed[here]))
        texts = np.repeat(np.arange(len(sizes)), sizes)[here]
        models = [m for own in batch.column("models").to_pylist() for m in own]
        rows = pa.array([row for row, own in enumerate(batch.column("models").to_pylist()) for _ in own])
        main = [not i for own in batch.column("models").to_pylist() for i in range(len(own))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key").take(rows), batch.column("id").take(rows), pa.array(models, pa.int32()),
             pa.array(main), pa.array(sizes), pa.array(np.bincount(texts, logs, len(sizes)),
                                                       mask=~model.trained[models])],
            ["row_key", "id", "model", "main", "tokens", "log_sum"])


def judge_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` as a struct ``doc``, with ``perplexity``, ``threshold`` and ``kept``, by the
    text of those documents whose ids ``trusted`` lists.

    A text without words has no perplexity and is rejected.  A null language is one of
    its own.  Where trusted text is missing, for a model or to set its threshold, every
    document that isn't empty is kept.  Repeated rows count, and come back, as often as they come."""
    shared_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col(lang_col), F.lit(""))
    row_key = F.xxhash64(F.col(id_col), F.col(text_col), lang)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lang.alias("lang"),
                       row_key.alias("row_key"), F.pmod(F.xxhash64(text_col), F.lit(2)).alias("half"))
    ids = trusted.select(F.col(id_col).alias("id")).distinct().checkpoint()
    n_ids = ids.count()
    bits = bit_filter.bits_for(n_ids)
    cell = bit_filter.cell(F.col("id"), bits)
    rows = bit_filter.look_up(rows, bit_filter.build(ids.select(cell.alias("cell"))), cell, "likely")
    training = rows.where("likely").join(F.broadcast(ids) if n_ids <= SENT_IDS else ids, "id", "left_semi")

    langs = [r.lang for r in training.groupBy("lang").count().orderBy(F.desc("count"), "lang")
             .limit(int(MODEL_BITS) // 2).collect()]
    listed = F.array(*map(F.lit, langs)).cast("array<string>")
    number = F.array_position(listed, F.col("lang")).cast("int") * 2
    mixed = not rows.where(number == 0).isEmpty()
    own, other = F.col("half").cast("int"), (1 - F.col("half")).cast("int")
    models = 2 * len(langs) + 2

    training = training.select("text", F.array_distinct(
        F.array(number + own, own) if mixed else F.array(number + own)).alias("models"))
    counts = (training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .checkpoint())
    words = common_words(counts).words
    shares = min((counts.agg(F.sum("n")).first()[0] or 0) // SHARE_TOKENS + 1, 1 << 20)
    sent, size = context.broadcast(words), len(words) + models
    built = (training.mapInArrow(lambda batches: _count_pairs(sent, shares, batches),
                                 "share long, keys binary, counts binary")
             .groupBy("share").applyInPandas(lambda rows: _build_share(size, rows),
                                             "share long, block int, bits binary, size long").checkpoint())
    known = context.broadcast(word_figures(built.where("block >= 0"), words, models))
    sent.destroy()

    asked = rows.select("row_key", "id", "text", F.array_distinct(
        F.when(F.col("likely"), F.array(number + other, other)).otherwise(F.array(number + other))
        if mixed else F.array(number + other)).alias("models"))
    kind = rows.schema["id"].dataType.simpleString()
    built, scores = built.where("block = -1"), None
    for first, last in passes(built, shares):
        part = send_part(built, shares, first, last)
        scored = asked.mapInArrow(
            lambda batches, part=part: _score(known, part, batches),
            f"row_key long, id {kind}, model int, main boolean, tokens long, log_sum double").checkpoint()
        scored = scored.dropDuplicates(["row_key", "model"])
        scores = scored if scores is None else scores.unionByName(scored)
        part.destroy()
    known.destroy()
    perplexity = F.when(F.first("tokens") > 1, F.exp(-F.sum("log_sum") / F.first("tokens")))
    scores = scores.groupBy("row_key", "id", "model", "main").agg(perplexity.alias("perplexity"))
    thresholds = scores.join(ids, "id", "left_semi").groupBy("model").agg(
        F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10_000).alias("threshold"))
    scores = scores.where("main").join(F.broadcast(thresholds), "model", "left").select(
        "row_key", "perplexity", "threshold")

    judged = docs.select(F.struct("*").alias("doc"), row_key.alias("row_key"),
                         (F.coalesce(F.length(text_col), F.lit(0)) > 0).alias("filled")).join(scores, "row_key", "left")
    fine = F.when(F.col("threshold").isNull(), F.col("filled")).otherwise(
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
    return judged.select("doc", "perplexity", "threshold", fine.alias("kept"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Every document's perplexity, and whether it reads like trusted text."""
    docs = spark.read.parquet(f"{store}/documents.parquet").select("doc_id", "text", "lang")
    return judge_documents(docs, trusted_ids(spark.read.parquet(f"{store}/labels.parquet"))).select(
        "doc.doc_id", "perplexity", "threshold", "kept")
