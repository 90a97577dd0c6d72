"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised once into pieces no longer than a sequence.  The pieces
are dealt at random into blocks of bounded size, and each block is a bin-packing
problem of its own, so blocks pack in parallel and none grows with the corpus.

A grouping genetic algorithm packs a block.  Its genes are whole sequences: a
child takes well-filled sequences from one parent, drops the other parent's
sequences that share a piece with them, and puts the pieces displaced by that
where they fit best.  Best-fit packing starts the search and often reaches the
lower bound by itself; blocks that stay above it evolve on several islands at
once, which exchange their best solutions after every epoch.

Every block leaves one sequence that is the least full.  Those few pieces are
packed again together, so the total waste doesn't grow with the blocks.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shopfloor.llm.tokens import (CHUNK, SPACES, Memo, for_worker, share_tokenizer, text_slices,
                                  tokenizer_file)
from shopfloor.session import shared_dir

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Pieces dealt to a block, on average; a block is one row of a task.
BLOCK_PIECES = 4096
#: Sequences that a block's tokens fill at least, on average.  As one of them is packed
#: again, each level has at most this fraction of the blocks of the level before.
BLOCK_SEQUENCES = 16
ISLANDS = 4
EPOCHS = 4
GENERATIONS = 30
POPULATION = 8


# --- One block ---------------------------------------------------------------

def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: the tokens must fit, and so must the
    pieces too long to share with one another."""
    best = -(-int(lengths.sum()) // capacity)
    for small in np.unique(lengths[lengths <= capacity // 2]):
        alone = lengths > capacity - small  # nothing of at least ``small`` fits beside these
        large = (lengths > capacity // 2) & ~alone
        rest = lengths[(lengths <= capacity // 2) & (lengths >= small)].sum()
        over = int(rest) - (int(large.sum()) * capacity - int(lengths[large].sum()))
        best = max(best, int(alone.sum() + large.sum()) + max(0, -(-over // capacity)))
    return max(best, int((lengths > capacity // 2).sum()))


def best_fit(lengths: np.ndarray, order: np.ndarray, groups: np.ndarray, capacity: int) -> None:
    """Put the pieces in ``order`` each into the fullest group with room for it.

    ``groups`` has each piece's group, or -1 for those still to be placed."""
    placed = groups >= 0
    used = np.bincount(groups[placed], lengths[placed]).astype(int) if placed.any() else []
    rooms = sorted((capacity - u, g) for g, u in enumerate(used) if 0 < u < capacity)
    fresh = len(used)
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            room, group, fresh = capacity, fresh, fresh + 1
        else:
            room, group = rooms.pop(at)
        groups[i] = group
        if room > size:
            insort(rooms, (room - size, group))


def fitness(lengths: np.ndarray, groups: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer groups are better; among equals, full ones beside empty ones."""
    used = np.bincount(groups, lengths)
    used = used[used > 0]
    return -len(used), float(((used / capacity) ** 2).sum())


def cross(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int,
          rng: np.random.Generator) -> np.ndarray:
    """A child with some of the father's well-filled groups in the mother's packing."""
    used = np.bincount(father, lengths)
    full = np.flatnonzero(used >= np.quantile(used[used > 0], 0.5))
    chosen = rng.choice(full, max(1, int(len(full) * rng.uniform(0.1, 0.5))), replace=False)
    injected = np.isin(father, chosen)
    broken = np.isin(mother, mother[injected])
    loosest = np.bincount(mother, lengths)
    loosest = np.argsort(np.where(loosest > 0, loosest, np.inf))[:3]
    displaced = (broken | np.isin(mother, loosest)) & ~injected
    child = mother.copy()
    child[injected] = father[injected] + mother.max() + 1
    child[displaced] = -1
    child[~displaced] = np.unique(child[~displaced], return_inverse=True)[1]
    again = np.flatnonzero(displaced)
    again = again[np.argsort(-lengths[again] * rng.uniform(0.8, 1.0, len(again)), kind="stable")]
    best_fit(lengths, again, child, capacity)
    return child


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int,
           generations: int = GENERATIONS) -> np.ndarray:
    """One island's epoch: the best packing bred from the elites and random starts."""
    rng, bound = np.random.default_rng(seed), lower_bound(lengths, capacity)
    population = [np.asarray(e) for e in elites]
    while len(population) < POPULATION:
        start = np.full(len(lengths), -1)
        best_fit(lengths, np.argsort(-lengths * rng.uniform(0.6, 1.0, len(lengths))), start,
                 capacity)
        population.append(start)
    scored = sorted(((fitness(lengths, g, capacity), i, g) for i, g in enumerate(population)),
                    reverse=True)
    born = len(scored)
    for _ in range(generations):
        if -scored[0][0][0] <= bound:
            break
        for _ in range(POPULATION // 2):
            a, b = (scored[min(rng.integers(len(scored), size=2))][2] for _ in range(2))
            child = cross(lengths, a, b, capacity, rng)
            scored.append((fitness(lengths, child, capacity), born := born + 1, child))
        scored = sorted(scored, reverse=True)[:POPULATION]
    return scored[0][2]


def slots(lengths: np.ndarray, groups: np.ndarray, capacity: int) -> np.ndarray:
    """Where each piece starts on a tape of sequences laid end to end."""
    order = np.argsort(groups, kind="stable")
    sizes, number = lengths[order], np.unique(groups[order], return_inverse=True)[1]
    ends = np.cumsum(sizes)
    before = (ends - sizes)[np.searchsorted(number, number)]
    result = np.empty(len(lengths), "int64")
    result[order] = number * capacity + ends - sizes - before
    return result


# --- All blocks --------------------------------------------------------------

def _search(capacity: int):
    """Functions on a column of blocks: a first packing, an epoch, and the slots.

    Packings come with their score, the lower bound and their number of sequences, so
    that a stage needs one Python worker a task."""
    def packing(f):
        def run(*columns):
            found = [(row[0], f(*row)) for row in zip(*columns)]
            return pd.DataFrame({"groups": [groups for _, groups in found], "score": [
                [lower_bound(lengths, capacity), -fitness(lengths, groups, capacity)[0]]
                for lengths, groups in found]})
        return F.pandas_udf(run, "groups array<int>, score array<int>")

    def first(lengths):
        groups = np.full(len(lengths), -1)
        best_fit(lengths, np.argsort(-lengths, kind="stable"), groups, capacity)
        return groups

    return (packing(first),
            packing(lambda x, elites, seed: evolve(x, list(elites), capacity, seed)),
            F.pandas_udf(lambda lengths, groups: pd.Series(
                [slots(x, g, capacity) for x, g in zip(lengths, groups)], dtype=object), ArrayType(LongType())))


def _pack_blocks(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """``pieces`` with ``block`` and ``slot``."""
    first, epoch, slot = _search(capacity)
    dealt = (pieces.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("*")).alias("rows"))
             .withColumn("lengths", F.col("rows.length").cast("array<int>")))
    state = dealt.withColumn("found", first("lengths")).select("*", "found.*").drop("found").checkpoint()
    done = []
    for number in range(EPOCHS):
        done.append(state.where("score[1] <= score[0]"))
        state = state.where("score[1] > score[0]")
        if state.isEmpty():
            break
        if number == 0:
            state = state.withColumn("elites", F.array("groups"))
        islands = (state.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))))
                   .repartition("block", "island")
                   .withColumn("seed", F.lit(number * ISLANDS) + F.col("island"))
                   .select("block", "rows", "lengths", epoch("lengths", "elites", "seed").alias("found"))
                   .select("block", "rows", "lengths", "found.*"))
        # The islands' best solutions meet here, and all islands start from them.
        state = (islands.groupBy("block").agg(
            F.first("rows").alias("rows"), F.first("lengths").alias("lengths"),
            F.min_by("groups", "score").alias("groups"), F.min("score").alias("score"),
            F.collect_list("groups").alias("elites")).checkpoint())
    done.append(state)
    columns = ["block", "rows", "lengths", "groups"]
    packed = done[0].select(columns)
    for more in done[1:]:
        packed = packed.unionByName(more.select(columns))
    return (packed.withColumn("slots", slot("lengths", "groups"))
            .select("block", F.explode(F.arrays_zip("rows", "slots")).alias("one"))
            .select("block", "one.rows.*", F.col("one.slots").alias("slot")))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as the search finds.

    ``pieces`` has a unique ``piece_key`` and a ``length`` from 1 to ``capacity``;
    its other columns stay.  Added are ``sequence_id`` and ``offset``, the piece's
    place in its sequence; sequences have no gaps."""
    results, level = [], 0
    while True:
        count, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        blocks = max(1, min(-(-count // block_pieces), tokens // (capacity * BLOCK_SEQUENCES)))
        packed = _pack_blocks(pieces, blocks, capacity).withColumns({
            "group": F.expr(f"slot div {capacity}"), "offset": F.expr(f"slot % {capacity}")})
        key = F.col("block") * (1 << 28) + F.col("group")
        numbered = packed.withColumn("sequence_id", F.lit(level << 56) + key)
        if blocks == 1:
            results.append(numbered)
            break
        numbered = numbered.checkpoint()
        filled = numbered.groupBy("block", "group").agg(F.sum("length").alias("filled"))
        loosest = filled.groupBy("block").agg(F.min(F.struct("filled", "group")).alias("least"))
        loosest = loosest.select("block", "least.group").withColumn("loose", F.lit(True))
        marked = numbered.join(loosest, ["block", "group"], "left")
        results.append(marked.where("loose is null").drop("loose"))
        pieces = marked.where("loose").select(pieces.columns).checkpoint()
        level += 1
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.drop("block", "group", "slot")


# --- Documents ---------------------------------------------------------------

class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers."""

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.memo = Memo(self._word)
        # Where the tokenizer drops white space and case, plain words need no rules
        # but the model's own.
        self.plain = self._ids(" Ab") == self._ids("ab") != self._ids("a b")
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {n: "".join(m for m, _ in split(chr(n))) for n in range(0x61, 0x250)}
        # Words that other letter case would turn into something else.
        self.as_given = re.compile("|".join(["\u0130", "\u03a3", *(
            f"(?i:{re.escape(t.content)})" for t in tokenizer.get_added_tokens_decoder().values())]))

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, text: str) -> bytes:
        if not self.plain:
            return self._ids(text)
        word = text.strip(SPACES).lower()
        if word != text:
            return self._ids(text) if self.as_given.search(text) else self.memo[word]
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():  # a piece of its own
            return self.memo[word[:-1]] + self.memo[word[-1]]
        if word.isalpha() and max(word) < "\u0250":
            ids = [t.id for t in self.model.tokenize(word.translate(self.letters))]
            return struct.pack(f"<{len(ids)}I", *ids)
        return self._ids(word)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, CHUNK.findall(text)))


def _cut(definition, capacity: int, end_id: int, keep_ids: bool,
         batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, last = for_worker(WordEncoder, definition.value), np.array([end_id], "<u4").tobytes()
    for batch in text_slices(batches, "text"):
        rows, out = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = encoder.encode(text or "") + last
            for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                part = ids[at:at + capacity * 4]
                rows.append(row)
                out.append((piece, at // 4, len(part) // 4, zlib.crc32(part),
                            part if keep_ids else None))
        columns = list(zip(*out))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), pa.array(columns[0], pa.int32()),
             *(pa.array(c, pa.int64()) for c in columns[1:4]), pa.array(columns[4], pa.binary())],
            ["id", "piece", "start", "length", "ids_crc32", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``; with ``keep_ids`` also ``ids``
    in that binary form, which ``sequences`` joins up.  Only documents longer than a
    sequence are cut.  A null or empty text is the end token alone, repeated rows
    are packed each, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(
        lambda batches: _cut(definition, capacity, end_id, keep_ids, batches),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    pieces = pieces.withColumn("piece_key", F.monotonically_increasing_id()).checkpoint()
    packed = pack_pieces(pieces.drop("ids"), capacity)
    if keep_ids:
        packed = packed.join(pieces.select("piece_key", "ids"), "piece_key")
    return packed.drop("piece_key").withColumnRenamed("id", id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (little-endian 32-bit
    integers) and ``starts``, the offsets where another document's piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (a, p) -> a || p.ids)").alias("ids"),
                    F.col("parts.offset").alias("starts")))


def packed_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{store}/documents.parquet"),
                          tokenizer_file(TOKENIZER))
