"""Reading and committing the shop store.

A store is a folder.  In its simplest form it holds one Parquet table per
name (``<root>/<name>.parquet``), which is how exports and test sets arrive.
Once a load has committed to it, the folder also holds versioned manifests
under ``<root>/_manifests/v<N>/``: small JSON tables that list, for every
stored table, the Parquet folders that make it up.  A reader takes the newest
manifest, so a multi-table load becomes visible all at once when its manifest
is written, and a load that fails before that leaves the previous version in
place.  A store may also be *seeded* from a read-only folder: version 0 then
points at the seed's tables without copying them.

Manifests are written and read with Spark's own JSON source, so the store
works on any file system the cluster can reach.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopfloor.schema import SPECS

MANIFEST_SCHEMA = "version bigint, table_name string, paths array<string>, row_count bigint"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def reader(spark: SparkSession, name: str):
    """A Parquet reader for table ``name``.

    Stored tables are read with their declared schema, which skips footer
    inference (a file-system round trip per table per job on a large store)
    and pins the column types the jobs rely on.  Raw inbound tables, whose
    columns vary by export, are read with the schema found in the files.
    """
    spec = SPECS.get(name)
    return spark.read.schema(spec.schema) if spec is not None else spark.read


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a plain store folder, ``<root>/<name>.parquet``."""
    return reader(spark, name).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        read_table(spark, root, name)
        return True
    except AnalysisException:
        return False


@dataclass
class Snapshot:
    """One committed version of a store: table name to the Parquet folders holding it."""

    version: int
    paths: dict[str, list[str]]
    row_counts: dict[str, int]


class Store:
    """A versioned store rooted at a writable folder, optionally seeded from another."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    # -- reading -----------------------------------------------------------
    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifests/v*")
        except AnalysisException:
            return None

    def snapshot(self) -> Snapshot:
        """The newest committed version (version 0 is the seed or the plain folder)."""
        m = self._manifests()
        if m is not None:
            # A manifest has one row per table, so this collect is bounded by the
            # number of stored tables, not by the data.
            newest = m.agg(F.max("version")).first()[0]
            if newest is not None:
                rows = m.filter(F.col("version") == newest).collect()
                return Snapshot(int(newest), {r.table_name: list(r.paths) for r in rows},
                                {r.table_name: r.row_count for r in rows})
        base = self.seed or self.root
        paths = {}
        for name in SPECS:
            if table_exists(self.spark, base, name):
                paths[name] = [table_path(base, name)]
        return Snapshot(0, paths, {})

    def table(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        snap = snapshot or self.snapshot()
        if name not in snap.paths:
            raise KeyError(f"table {name!r} is not in the store")
        return reader(self.spark, name).parquet(*snap.paths[name])

    def has(self, name: str, snapshot: Snapshot | None = None) -> bool:
        snap = snapshot or self.snapshot()
        return name in snap.paths

    # -- writing -----------------------------------------------------------
    def new_run_dir(self) -> str:
        """A fresh folder for the data files of one load; invisible until committed."""
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def commit(self, paths: dict[str, list[str]], row_counts: dict[str, int],
               expected_version: int) -> int:
        """Write manifest ``expected_version + 1`` listing ``paths``; return the new version.

        The manifest is the last thing a load writes.  It is written to a folder of
        its own and then takes the version's name in one step, so a stop at any
        moment leaves either the old version or the new one.  A second writer that
        raced us to the same version number makes this raise instead of silently
        mixing two loads.
        """
        version = expected_version + 1
        rows = [(version, name, list(p), int(row_counts.get(name, -1)))
                for name, p in sorted(paths.items())]
        df = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        attempt = f"{self.root}/_manifests/attempts/{uuid.uuid4().hex}"
        df.write.json(attempt)
        self._publish(attempt, f"{self.root}/_manifests/v{version:010d}")
        return version

    def _publish(self, attempt: str, path: str) -> None:
        """Rename a folder; fails if ``path`` exists."""
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(attempt), hadoop.Path(path)
        files = hadoop.FileContext.getFileContext(source.toUri(),
                                                  context._jsc.hadoopConfiguration())
        no_options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        files.rename(files.makeQualified(source), files.makeQualified(target), no_options)
