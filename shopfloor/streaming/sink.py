"""An exactly-once table sink for ``foreachBatch`` that never deletes.

Every call for micro-batch ``N`` writes its rows to a fresh folder
``<root>/batch_id=N/attempt=<id>`` and then records the attempt in a small
commit table, ``<root>__commits``.  A query that stops after writing but
before its checkpoint commits replays batch ``N`` under the same id; the replay
writes a second attempt.  Readers take, per batch, only the first committed
attempt, so no row is lost or counted twice, and nothing written earlier is
removed or overwritten.  An attempt without a commit record (a write cut short)
is never read.

Keyed logs can be compacted: :meth:`BatchLog.compact` writes the newest row per
key as a snapshot, recorded the same way, and readers combine the newest
snapshot with the batches after it, pruning older batch folders by their
``batch_id`` partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMITS = "kind string, batch_id bigint, attempt string"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- writing -------------------------------------------------------------
    def _commit(self, kind: str, batch_id: int, attempt: str) -> None:
        self.spark.createDataFrame([(kind, int(batch_id), attempt)], COMMITS).coalesce(1) \
            .write.mode("errorifexists").json(f"{self.root}__commits/{kind}-{batch_id}-{attempt}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.root}/batch_id={batch_id}/attempt={attempt}")
        self._commit("batch", batch_id, attempt)

    # -- reading -------------------------------------------------------------
    def _logged(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])

    def _chosen(self, kind: str) -> DataFrame | None:
        """The first committed attempt of every batch (or snapshot), a small table."""
        try:
            commits = self.spark.read.schema(COMMITS).json(f"{self.root}__commits/{kind}-*")
        except AnalysisException:
            return None
        return (commits.filter(F.col("kind") == kind).groupBy("batch_id")
                .agg(F.min("attempt").alias("attempt")))

    def _batches(self) -> DataFrame:
        chosen = self._chosen("batch")
        if chosen is None:
            return self.spark.createDataFrame([], self._logged())
        with_attempt = T.StructType(self._logged().fields
                                    + [T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(with_attempt).parquet(self.root)
        return (rows.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi")
                .select(*self._logged().fieldNames()))

    def _snapshot(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The newest committed snapshot (covering batches below ``before``, if given)."""
        chosen = self._chosen("snapshot")
        if chosen is None:
            return None
        # One row per snapshot comes back here, a handful at most.
        picks = {r.batch_id: r.attempt for r in chosen.collect()
                 if before is None or r.batch_id < before}
        if not picks:
            return None
        upto = max(picks)
        rows = self.spark.read.schema(self._logged()).parquet(
            f"{self.root}__snapshots/upto={upto}/attempt={picks[upto]}")
        return int(upto), rows

    def read(self, before: int | None = None) -> DataFrame:
        """Every logged row with its ``batch_id``; after compaction the snapshot's rows
        stand for all batches it covers.  With ``before``, only earlier batches."""
        snap = self._snapshot(before)
        if snap is None:
            out = self._batches()
            return out if before is None else out.filter(F.col("batch_id") < before)
        upto, rows = snap
        out = rows.unionByName(self._batches().filter(F.col("batch_id") > upto))
        return out if before is None else out.filter(F.col("batch_id") < before)

    def rows(self) -> DataFrame:
        return self.read().drop("batch_id")

    def latest(self, keys: list[str], deleted: str | None = None,
               before: int | None = None) -> DataFrame:
        """The newest row per key; rows flagged in column ``deleted`` remove their key.

        With ``before``, only batches with a smaller id count: a replayed batch
        then sees exactly the table its first attempt saw.
        """
        values = [c for c in self.schema.fieldNames() if c not in keys]
        newest = (self.read(before).groupBy(*keys)
                  .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
                  .select(*keys, "_r.*"))
        if deleted:
            newest = newest.filter(~F.col(deleted))
        return newest.select(*[c for c in self.schema.fieldNames() if c != deleted])

    # -- compaction -------------------------------------------------------------
    def compact(self, keys: list[str], upto: int) -> None:
        """Snapshot the newest row per key over batches up to ``upto``.

        A replayed micro-batch that compacts again writes another attempt of
        the same snapshot; readers use the first committed one.
        """
        values = [c for c in self.schema.fieldNames() if c not in keys]
        current = (self.read().filter(F.col("batch_id") <= upto).groupBy(*keys)
                   .agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_r"))
                   .select(*keys, "_r.*"))
        attempt = uuid.uuid4().hex
        current.select(*self._logged().fieldNames()).write.mode("errorifexists").parquet(
            f"{self.root}__snapshots/upto={upto}/attempt={attempt}")
        self._commit("snapshot", upto, attempt)
