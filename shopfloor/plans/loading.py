"""Loading the inbound batch into the store, and other jobs that write.

The store is versioned (:class:`shopfloor.sources.store.Store`): a load
validates the whole typed batch first, writes the new data files into a fresh
run folder and only then commits a manifest naming them.  Readers see either
the old version or the new one, never a mix, and a load that stops half way
leaves nothing visible.  Re-running a finished load finds every batch key
already stored, so it is rejected and the store stays as it is.

Each ``(spark, path)`` job treats ``path`` as a read-only folder that holds the
current store (``shop_*``, ``stock_events``) and the inbound batch
(``inbound_*``).  Its writes go to a fresh folder under the cluster's shared
``spark.checkpoint.dir`` unless a ``store_dir`` is given.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import conform, integrity, kpis, reports
from shopfloor.schema import (CUSTOMER_KPIS, CUSTOMERS, INBOUND_OF, INBOUND_TABLES, STORE_TABLES,
                              TableSpec)
from shopfloor.session import work_dir
from shopfloor.sources.csv import csv_export, csv_scan
from shopfloor.sources.order_lines import TABLES, store_by_order, stored_order_lines
from shopfloor.sources.store import Snapshot, Store, read_table, reader, table_exists

log = logging.getLogger(__name__)

STORED_NAMES = [s.name for s in STORE_TABLES]
SUMMARY_SCHEMA = "table_name string, batch_rows bigint, rows_after bigint"


# -- preflight and counts ----------------------------------------------------

def inbound_preflight(spark: SparkSession, path: str) -> DataFrame:
    """Dry run: every inbound table must exist; report rows and columns, write nothing."""
    missing = [t for t in INBOUND_TABLES if not table_exists(spark, path, t)]
    if missing:
        raise FileNotFoundError(f"inbound tables missing under {path}: {', '.join(missing)}")
    frames = []
    for t in INBOUND_TABLES:
        df = read_table(spark, path, t)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns")))
    return integrity.union_all(frames)


def row_counts(store: Store, snap: Snapshot | None = None) -> DataFrame:
    """Row count of each stored table, plus customer_kpis when the store has it."""
    snap = snap or store.snapshot()
    names = STORED_NAMES + ([CUSTOMER_KPIS.name] if store.has(CUSTOMER_KPIS.name, snap) else [])
    return integrity.union_all([
        store.table(n, snap).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count") for n in names])


def store_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count of each stored table."""
    return row_counts(Store(spark, path))


# -- the load ----------------------------------------------------------------

@dataclass
class LoadResult:
    summary: DataFrame
    violations: DataFrame
    committed: bool
    version: int


def raw_parquet_batch(spark: SparkSession, batch_dir: str) -> dict[str, DataFrame]:
    """The inbound batch as raw text tables, from ``<batch_dir>/inbound_*.parquet``."""
    return {s.name: read_table(spark, batch_dir, INBOUND_OF[s.name]) for s in STORE_TABLES}


CSV_FILES = {s.name: f"{s.name.removeprefix('shop_')}.csv" for s in STORE_TABLES}


def raw_csv_batch(spark: SparkSession, csv_dir: str,
                  files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The inbound batch as raw text tables, from headered CSV files or folders.

    ``files`` maps stored table names to file names under ``csv_dir``
    (default ``customers.csv``, ``products.csv``, ``orders.csv``,
    ``order_items.csv``, ``stock_events.csv``).
    """
    files = files or CSV_FILES
    return {n: csv_scan(spark, f"{csv_dir.rstrip('/')}/{files[n]}") for n in STORED_NAMES}


def csv_preflight(spark: SparkSession, csv_dir: str,
                  files: dict[str, str] | None = None) -> DataFrame:
    """Dry run over CSV exports: every file must exist; report records and header columns."""
    files = files or CSV_FILES
    frames = []
    for n in STORED_NAMES:
        df = csv_scan(spark, f"{csv_dir.rstrip('/')}/{files[n]}")
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(files[n]).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns")))
    return integrity.union_all(frames)


def _typed_batch(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {s.name: conform.conform(raw[s.name], s, keep_raw=True) for s in STORE_TABLES}


def _count_all(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job (one bounded row per table comes back)."""
    counted = integrity.union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        for name, df in frames.items()])
    return {r.t: r.n for r in counted.collect()}


def load_batch(spark: SparkSession, batch_dir: str, store: Store,
               mode: str = "append") -> LoadResult:
    """Validate and load the inbound tables under ``batch_dir`` into ``store``, all or none."""
    return load_raw(spark, raw_parquet_batch(spark, batch_dir), store, mode)


def load_raw(spark: SparkSession, raw: dict[str, DataFrame], store: Store,
             mode: str = "append") -> LoadResult:
    """Type, validate and load raw text tables (keyed by stored table) into ``store``.

    ``mode="append"`` validates against the stored rows and adds the batch;
    ``mode="replace"`` validates the batch alone and makes it the whole store.
    The customer KPI table is rebuilt from the resulting store in the same
    commit.  Violations are returned (and written beside the run) instead of
    raising, so the caller decides how to report them.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    snap = store.snapshot()
    stored = {n: store.table(n, snap) for n in STORED_NAMES if store.has(n, snap)}
    # The typed batch feeds the checks, the counts and the writes: type it once.
    # It is a few percent of the store; a lost partition is retyped from its source.
    batch = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in _typed_batch(raw).items()}
    try:
        return _load_typed(spark, batch, store, snap, stored, mode)
    finally:
        for df in batch.values():
            df.unpersist()


def _load_typed(spark: SparkSession, batch: dict[str, DataFrame], store: Store,
                snap: Snapshot, stored: dict[str, DataFrame], mode: str) -> LoadResult:
    violations = integrity.batch_violations(batch, stored if mode == "append" else None)
    run = store.new_run_dir()
    # Materialise the violations once: they are both the decision and the report.
    violations.write.mode("errorifexists").parquet(f"{run}/_violations.parquet")
    violations = spark.read.parquet(f"{run}/_violations.parquet")
    bad = violations.limit(1).count() > 0
    batch_rows = _count_all({n: df for n, df in batch.items()})
    if bad:
        log.warning("inbound batch rejected; see %s/_violations.parquet", run)
        before = _count_all({n: df for n, df in stored.items()})
        kpi_rows = (store.table(CUSTOMER_KPIS.name, snap).count()
                    if store.has(CUSTOMER_KPIS.name, snap) else 0)
        after = {**before, CUSTOMER_KPIS.name: kpi_rows}
        return LoadResult(_summary(spark, batch_rows, after), violations, False, snap.version)
    for n, df in batch.items():
        if df.limit(1).count() == 0:
            log.warning("inbound table %s has no rows", INBOUND_OF[n])
    paths: dict[str, list[str]] = {}
    for n in STORED_NAMES:
        conform.typed_only(batch[n], n).write.parquet(f"{run}/{n}.parquet")
        old = snap.paths.get(n, []) if mode == "append" else []
        paths[n] = old + [f"{run}/{n}.parquet"]
    new_tables = {n: reader(spark, n).parquet(*paths[n]) for n in STORED_NAMES}
    kpi = kpis.customer_kpis(new_tables["shop_customers"], new_tables["shop_orders"],
                             new_tables["shop_order_items"])
    kpi.write.parquet(f"{run}/{CUSTOMER_KPIS.name}.parquet")
    paths[CUSTOMER_KPIS.name] = [f"{run}/{CUSTOMER_KPIS.name}.parquet"]
    counts = _count_all({n: reader(spark, n).parquet(*p) for n, p in paths.items()})
    version = store.commit(paths, counts, snap.version)
    return LoadResult(_summary(spark, batch_rows, counts), violations, True, version)


def _summary(spark: SparkSession, batch_rows: dict[str, int], after: dict[str, int]) -> DataFrame:
    rows = [(n, int(batch_rows.get(n, 0)), int(after.get(n, 0)))
            for n in STORED_NAMES + [CUSTOMER_KPIS.name]]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def load_inbound_batch(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Append the inbound batch to the store all-or-none, then rebuild customer KPIs."""
    store = Store(spark, store_dir or work_dir(spark, "store"), seed=path)
    return load_batch(spark, path, store, mode="append").summary


def replace_store_from_batch(spark: SparkSession, path: str,
                             store_dir: str | None = None) -> DataFrame:
    """Make the inbound batch the whole store all-or-none, then rebuild customer KPIs."""
    store = Store(spark, store_dir or work_dir(spark, "store"), seed=path)
    return load_batch(spark, path, store, mode="replace").summary


# -- loading what is valid ----------------------------------------------------

def judge_rows(raw: DataFrame, spec: TableSpec, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of ``raw``, typed and with their raw text, and ``reasons`` to reject each.

    Besides faults of its own, a row is rejected if its key is stored or on another row, and
    if a reference isn't among the keys in ``parents``, which has one table ``known`` for each
    parent.  Rows that differ only in ``source_file`` are one.
    """
    rows = conform.conform(raw.drop("source_file").distinct(), spec, keep_raw=True)
    rows = rows.withColumn("reasons", integrity.rejection_reasons(spec))

    def note(rows: DataFrame, keys: DataFrame, column: str, reason: str, if_found: bool) -> DataFrame:
        found = rows.join(keys.toDF(column).withColumn("found", F.lit(True)), column, "left")
        wrong = F.col("found").isNotNull() if if_found else F.col("found").isNull() & F.col(column).isNotNull()
        return found.withColumn("reasons", F.when(wrong, F.array_append("reasons", F.lit(reason)))
                                .otherwise(F.col("reasons"))).drop("found")

    repeated = rows.groupBy(spec.key).count().where("count > 1").select(spec.key)
    rows = note(rows, repeated, spec.key, f"repeated_key:{spec.key}", True)
    rows = note(rows, stored.select(spec.key), spec.key, f"stored_key:{spec.key}", True)
    for reference in spec.references:
        rows = note(rows, parents[reference.parent], reference.column,
                    f"foreign_key:{reference.column}", False)
    return rows


def load_valid_rows(spark: SparkSession, raw: dict[str, DataFrame], store: Store) -> DataFrame:
    """Append the valid rows of all tables together and set the others aside.

    Tables are judged parents first, so a rejected customer takes along their new orders and
    those orders' lines.  Rejected rows go to ``_quarantine`` beside the run's data, as raw
    text with their reasons.  The new rows and the rebuilt KPI table appear in one commit at
    the end.  A second run finds every loaded key stored and loads nothing.
    """
    snap, run = store.snapshot(), store.new_run_dir()
    known, judged, paths = {}, {}, {}
    for spec in STORE_TABLES:
        stored = store.table(spec.name, snap)
        rows = judge_rows(raw[spec.name], spec, stored, known).checkpoint()
        valid, rejected = rows.where("size(reasons) = 0"), rows.where("size(reasons) > 0")
        valid.select(*spec.columns).write.parquet(f"{run}/{spec.name}.parquet")
        rejected.select(*[F.col(f"_raw_{c}").alias(c) for c in spec.columns], "reasons").write.parquet(
            f"{run}/_quarantine/{spec.name}.parquet")
        known[spec.name] = stored.select(spec.key).unionByName(valid.select(spec.key))
        judged[spec.name] = rows
        paths[spec.name] = [*snap.paths[spec.name], f"{run}/{spec.name}.parquet"]
    after = {n: reader(spark, n).parquet(*paths[n]) for n in STORED_NAMES}
    kpi_path = f"{run}/{CUSTOMER_KPIS.name}.parquet"
    kpis.customer_kpis(after["shop_customers"], after["shop_orders"], after["shop_order_items"]).write.parquet(kpi_path)
    counts = _count_all(after)
    store.commit({**paths, CUSTOMER_KPIS.name: [kpi_path]}, counts, snap.version)
    loaded = F.count_if(F.size("reasons") == 0)
    return integrity.union_all([
        rows.agg(F.count("*").alias("batch_rows"), loaded.alias("loaded_rows"),
                 (F.count("*") - loaded).alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "*", F.lit(counts[name]).cast("long").alias("rows_after"))
        for name, rows in judged.items()])


def load_valid_inbound_rows(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Append the inbound rows that pass validation; quarantine the rest and what depends on them."""
    store = Store(spark, store_dir or work_dir(spark, "store"), seed=path)
    return load_valid_rows(spark, raw_parquet_batch(spark, path), store)


# -- KPI materialisation -----------------------------------------------------

def materialise_kpis(store: Store) -> DataFrame:
    """Replace the store's customer_kpis table wholly with a full rebuild."""
    snap = store.snapshot()
    t = {n: store.table(n, snap) for n in ("shop_customers", "shop_orders", "shop_order_items")}
    run = store.new_run_dir()
    out = f"{run}/{CUSTOMER_KPIS.name}.parquet"
    kpis.customer_kpis(t["shop_customers"], t["shop_orders"], t["shop_order_items"]) \
        .write.parquet(out)
    paths = {**snap.paths, CUSTOMER_KPIS.name: [out]}
    store.commit(paths, {}, snap.version)
    return store.spark.read.parquet(out)


def build_customer_kpis(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Materialise the customer KPI table into the store and return it as written."""
    return materialise_kpis(Store(spark, store_dir or work_dir(spark, "store"), seed=path))


def refresh_kpis(previous: DataFrame, customers: DataFrame, orders: DataFrame,
                 items: DataFrame, changed_orders: DataFrame) -> DataFrame:
    """Recompute KPIs only for customers named by ``changed_orders``; keep the other rows.

    ``customers``, ``orders`` and ``items`` are the store after the append.  The
    touched customers' orders and lines are selected with semi joins, so the
    work grows with the batch rather than the store.  Customers that are new
    and untouched get the empty KPI row.
    """
    touched = changed_orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    their_customers = customers.join(touched, "customer_id", "left_semi")
    their_orders = orders.join(touched, "customer_id", "left_semi")
    their_items = items.join(their_orders.select("order_id"), "order_id", "left_semi")
    fresh = kpis.customer_kpis(their_customers, their_orders, their_items)
    kept = previous.join(touched, "customer_id", "left_anti")
    have = kept.select("customer_id").unionByName(fresh.select("customer_id"))
    newcomers = customers.select("customer_id").join(have, "customer_id", "left_anti")
    empty = kpis.customer_kpis(newcomers, orders.limit(0), items.limit(0))
    return kept.unionByName(fresh).unionByName(empty)


def append_refreshing_kpis(spark: SparkSession, batch_dir: str, store: Store) -> DataFrame:
    """Append a valid batch and bring the KPI table up to date, in one commit; returns the table.

    Recomputed are the customers of new orders and of orders, new or stored, that gain a
    line.  A rejected batch leaves the store and the table as they are.
    """
    snap = store.snapshot()
    if not store.has(CUSTOMER_KPIS.name, snap):
        materialise_kpis(store)
        snap = store.snapshot()
    previous = store.table(CUSTOMER_KPIS.name, snap)
    stored = {n: store.table(n, snap) for n in STORED_NAMES if store.has(n, snap)}
    batch = _typed_batch(raw_parquet_batch(spark, batch_dir))
    if integrity.batch_violations(batch, stored).limit(1).count() > 0:
        return previous
    run, paths = store.new_run_dir(), dict(snap.paths)
    for n in STORED_NAMES:
        conform.typed_only(batch[n], n).write.parquet(f"{run}/{n}.parquet")
        paths[n] = snap.paths.get(n, []) + [f"{run}/{n}.parquet"]
    customers, orders, items = (reader(spark, n).parquet(*paths[n])
                                for n in ("shop_customers", "shop_orders", "shop_order_items"))
    new_orders, new_items = (reader(spark, n).parquet(f"{run}/{n}.parquet")
                             for n in ("shop_orders", "shop_order_items"))
    changed = new_orders.select("customer_id").unionByName(
        orders.join(new_items, "order_id", "left_semi").select("customer_id"))
    kpi_path = f"{run}/{CUSTOMER_KPIS.name}.parquet"
    refresh_kpis(previous, customers, orders, items, changed).write.parquet(kpi_path)
    store.commit({**paths, CUSTOMER_KPIS.name: [kpi_path]}, {}, snap.version)
    return spark.read.parquet(kpi_path)


def incremental_customer_kpis(spark: SparkSession, path: str,
                              store_dir: str | None = None) -> DataFrame:
    """Append the inbound batch, then refresh KPIs only for the customers it touches."""
    return append_refreshing_kpis(spark, path, Store(spark, store_dir or work_dir(spark, "store"), seed=path))


# -- upsert, delete, export, report run --------------------------------------

def valid_customer_rows() -> Column:
    """Typed customer rows with no parse failure, no missing required value and
    tier and bucket inside their domains."""
    ok = F.size("bad_columns") == 0
    for c in CUSTOMERS.required:
        ok = ok & F.col(c).isNotNull()
    for c, dom in CUSTOMERS.domains.items():
        ok = ok & F.col(c).isin(*dom)
    return ok


def upsert_customers(stored: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid inbound customer rows into ``stored`` by key.

    ``raw`` must be a file scan: table order is the file path and row index of
    each row.  Among valid rows with the same id the last in table order
    wins, via ``max_by`` (a partial aggregate, so a repeated id is never
    gathered whole).  Returns ``(merged, rejected)``; ``rejected`` keeps the raw
    text and the reasons.
    """
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    staged = conform.conform(raw.select("*", order.alias("_order")), CUSTOMERS, keep_raw=True,
                             carry=("_order",))
    cols = CUSTOMERS.columns
    latest = (staged.filter(valid_customer_rows()).groupBy("customer_id")
              .agg(F.max_by(F.struct(*cols), F.col("_order")).alias("r"))
              .select("r.*"))
    merged = stored.select(*cols).join(latest.select("customer_id"), "customer_id",
                                       "left_anti").unionByName(latest)
    rejected = staged.filter(~valid_customer_rows()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in cols], integrity.rejection_reasons(CUSTOMERS).alias("reasons"))
    return merged, rejected


def upsert_inbound_customers(spark: SparkSession, path: str,
                             store_dir: str | None = None) -> DataFrame:
    """Merge the valid inbound customers into the stored customers; quarantine the rest.

    Re-running gives the same table: every valid row replaces a customer with
    itself.
    """
    store = Store(spark, store_dir or work_dir(spark, "store"), seed=path)
    snap = store.snapshot()
    merged, rejected = upsert_customers(store.table(CUSTOMERS.name, snap),
                                        read_table(spark, path, INBOUND_OF[CUSTOMERS.name]))
    run = store.new_run_dir()
    rejected.write.parquet(f"{run}/_quarantine_customers.parquet")
    merged.write.parquet(f"{run}/{CUSTOMERS.name}.parquet")
    store.commit({**snap.paths, CUSTOMERS.name: [f"{run}/{CUSTOMERS.name}.parquet"]}, {},
                 snap.version)
    return spark.read.parquet(f"{run}/{CUSTOMERS.name}.parquet")


def delete_orders_cascade(orders: DataFrame, items: DataFrame,
                          doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the orders in ``doomed`` (a DataFrame of ``order_id``) and all their lines."""
    ids = doomed.select("order_id").distinct()
    return (orders.join(ids, "order_id", "left_anti").select(*orders.columns),
            items.join(ids, "order_id", "left_anti").select(*items.columns))


def delete_cancelled_orders_cascade(spark: SparkSession, path: str,
                                    store_dir: str | None = None) -> DataFrame:
    """Delete every cancelled order with its lines; return the lines that remain."""
    store = Store(spark, store_dir or work_dir(spark, "store"), seed=path)
    snap = store.snapshot()
    orders, items = store.table("shop_orders", snap), store.table("shop_order_items", snap)
    doomed = orders.filter(F.col("order_status") == "cancelled").select("order_id")
    kept_orders, kept_items = delete_orders_cascade(orders, items, doomed)
    run = store.new_run_dir()
    kept_orders.write.parquet(f"{run}/shop_orders.parquet")
    kept_items.write.parquet(f"{run}/shop_order_items.parquet")
    paths = {**snap.paths, "shop_orders": [f"{run}/shop_orders.parquet"],
             "shop_order_items": [f"{run}/shop_order_items.parquet"]}
    store.commit(paths, {}, snap.version)
    return spark.read.parquet(f"{run}/shop_order_items.parquet")


def export_store(store: Store, out_dir: str) -> DataFrame:
    """Export the five stored tables as CSV folders and count the records read back.

    ``out_dir`` must be a new folder; each export goes to its own folder and
    supersedes earlier ones without deleting them.
    """
    snap = store.snapshot()
    frames = []
    for n in STORED_NAMES:
        target = f"{out_dir.rstrip('/')}/{n}"
        csv_export(store.table(n, snap), target, n)
        back = csv_scan(store.spark, target)
        frames.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(n).alias("table_name"), "row_count"))
    return integrity.union_all(frames)


def export_store_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Export the store as headered CSV folders and report the records read back."""
    return export_store(Store(spark, path), out_dir or work_dir(spark, "export"))


def order_line_store(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Store orders and lines in matching buckets and return each line with its order."""
    folder = out_dir or work_dir(spark, "order-lines")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_by_order(read_table(spark, path, "shop_orders"), TABLES["orders"], folder, buckets)
    store_by_order(read_table(spark, path, "shop_order_items"), TABLES["lines"], folder, buckets)
    return stored_order_lines(spark)


REPORT_NAMES = ("ltv_leaderboard", "order_status_summary", "category_contribution",
                "inventory_health_summary")


def run_reports(store: Store, out_dir: str) -> DataFrame:
    """Write the four reports from one snapshot of the store and count what was written.

    ``out_dir`` must be a new folder; nothing already there is replaced.
    """
    snap = store.snapshot()
    t = {n: store.table(n, snap) for n in STORED_NAMES}
    results = {
        "ltv_leaderboard": reports.ltv_leaderboard(
            t["shop_customers"], t["shop_orders"], t["shop_order_items"], t["stock_events"]),
        "order_status_summary": reports.order_status_summary(
            t["shop_orders"], t["shop_order_items"]),
        "category_contribution": reports.category_contribution(
            t["shop_order_items"], t["shop_products"], t["shop_orders"]),
        "inventory_health_summary": reports.inventory_health_summary(
            t["shop_products"], t["stock_events"]),
    }
    frames = []
    for name in REPORT_NAMES:
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        results[name].write.mode("errorifexists").parquet(target)
        frames.append(store.spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return integrity.union_all(frames)


def ltv_report_run(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Run the report job end to end and return the row count written per report."""
    return run_reports(Store(spark, path), out_dir or work_dir(spark, "reports"))



# Reference SQL (DuckDB) over the store and inbound views.
def _columns_of(view: str) -> str:
    return (f"(SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns "
            f"WHERE table_name = '{view}')")


INBOUND_PREFLIGHT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"{_columns_of(t)} AS columns FROM {t}" for t in INBOUND_TABLES)

STORE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in STORED_NAMES)

EXPORT_STORE_CSV_SQL = STORE_ROW_COUNTS_SQL

DELETE_CANCELLED_ORDERS_CASCADE_SQL = """
SELECT * FROM shop_order_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_status = 'cancelled')
"""


def _load_sql(with_store: bool) -> str:
    checked = integrity.violations_sql(with_store)
    rows = []
    for t in STORED_NAMES:
        inbound = INBOUND_OF[t]
        grown = (f"(SELECT COUNT(*) FROM {t}) + (SELECT COUNT(*) FROM {inbound})" if with_store
                 else f"(SELECT COUNT(*) FROM {inbound})")
        rows.append(f"SELECT '{t}' AS table_name, "
                    f"CAST((SELECT COUNT(*) FROM {inbound}) AS BIGINT) AS batch_rows, "
                    f"CAST(CASE WHEN bad THEN (SELECT COUNT(*) FROM {t}) ELSE {grown} END "
                    f"AS BIGINT) AS rows_after FROM verdict")
    customers = ("(SELECT COUNT(*) FROM shop_customers) + (SELECT COUNT(*) FROM "
                 "inbound_customers)" if with_store else "(SELECT COUNT(*) FROM inbound_customers)")
    rows.append(f"SELECT 'customer_kpis', CAST(0 AS BIGINT), "
                f"CAST(CASE WHEN bad THEN 0 ELSE {customers} END AS BIGINT) FROM verdict")
    return (f"WITH verdict AS (SELECT COUNT(*) > 0 AS bad FROM ({checked})) "
            + " UNION ALL ".join(rows))


LOAD_INBOUND_BATCH_SQL = _load_sql(with_store=True)
REPLACE_STORE_FROM_BATCH_SQL = _load_sql(with_store=False)
