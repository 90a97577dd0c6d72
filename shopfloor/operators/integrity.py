"""Integrity checks for a typed inbound batch and for the stored tables.

The loader's constraints are run as DataFrame jobs that return *all*
offending rows instead of stopping at the first one:

- required values (every column except ``phone``, ``coupon_code``, ``note``;
  '' is a value, a cell that failed to parse is null),
- enumerations inside their case-sensitive domains,
- primary keys unique within the batch and not already stored,
- references resolving to a parent in the batch or in the store,
- order totals reconciling within 1.00.

A batch is a mapping from stored table name (``shop_orders``...) to the
conformed DataFrame of its inbound export, built with ``keep_raw=True``.
Reports name the inbound table (``inbound_orders``...).  ``stored`` maps the
same names to the current store; pass ``None`` to validate a batch alone, as a
replace-the-store load does.

Row-level rules are evaluated in one projection per table that explodes an
array of possible findings, so a table is scanned once for all of them.  Key
and reference checks share one probe of each stored table's key column with
the keys the batch mentions, so the work on the store side is one scan per
table and the shuffle is sized by the batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.text_rules import is_typed, parse_sql, quote
from shopfloor.schema import INBOUND_OF, ORDERS, SPECS, STORE_TABLES, TableSpec

Batch = Mapping[str, DataFrame]
VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key", "value"]
ORDER_TOTAL_TOLERANCE = 1.00


def union_all(frames: list[DataFrame], empty: str | None = None) -> DataFrame:
    """Union by column name; with no frames, an empty table of schema ``empty``."""
    if not frames:
        if empty is None:
            raise ValueError("nothing to union")
        return SparkSession.getActiveSession().createDataFrame([], empty)
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_gap() -> Column:
    """subtotal + shipping_cost + tax_amount - total_amount, exact and signed."""
    return (F.col("subtotal") + F.col("shipping_cost") + F.col("tax_amount")
            - F.col("total_amount")).cast("decimal(20,2)")


def rejection_reasons(spec: TableSpec) -> Column:
    """What is wrong with a typed row by itself, as ``rule:column`` strings; empty if nothing is."""
    reasons = [F.transform("bad_columns", lambda c: F.concat(F.lit("cast:"), c))]
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*dom), F.lit(f"domain:{c}"))
               for c, dom in spec.domains.items()]
    if spec is ORDERS:
        checks.append(F.when(F.abs(order_gap()) > ORDER_TOTAL_TOLERANCE,
                             F.lit("order_total:total_amount")))
    reasons.append(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return F.concat(*reasons)


def order_total_violations(orders: DataFrame,
                           tolerance: float = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """Orders whose amounts are more than ``tolerance`` apart; exactly 1.00 passes."""
    return (orders.select("order_id", "subtotal", "shipping_cost", "tax_amount", "total_amount",
                          order_gap().alias("gap"))
            .filter(F.abs(F.col("gap")) > F.lit(tolerance).cast("decimal(20,2)")))


def _findings(df: DataFrame, table: str) -> DataFrame:
    """Cast, not-null, domain and order-total findings of one conformed table.

    All candidate findings of a row go into one array expression, exploded
    after dropping the nulls, so the table is read once for every rule.
    """
    spec = SPECS[table]

    def finding(rule: str, column: str, value: str) -> str:
        return (f"named_struct('rule', '{rule}', 'column_name', '{column}', "
                f"'value', CAST({value} AS STRING))")

    cands = []
    for field in spec.schema.fields:
        c, q = field.name, quote(field.name)
        if is_typed(field.dataType):
            cands.append(f"CASE WHEN array_contains(bad_columns, '{c}') "
                         f"THEN {finding('cast', c, quote('_raw_' + c))} END")
        if c in spec.required:
            cands.append(f"CASE WHEN {q} IS NULL THEN {finding('not_null', c, 'NULL')} END")
        if c in spec.domains:
            dom = ", ".join(f"'{v}'" for v in spec.domains[c])
            cands.append(f"CASE WHEN {q} IS NOT NULL AND {q} NOT IN ({dom}) "
                         f"THEN {finding('domain', c, q)} END")
    if table == ORDERS.name:
        gap = ("CAST(subtotal + shipping_cost + tax_amount - total_amount AS DECIMAL(20,2))")
        cands.append(f"CASE WHEN abs({gap}) > {ORDER_TOTAL_TOLERANCE:.2f} "
                     f"THEN {finding('order_total', 'total_amount', gap)} END")
    found = f"explode(filter(array({', '.join(cands)}), x -> x IS NOT NULL)) AS f"
    return (df.selectExpr(f"{quote(spec.key)} AS row_key", found)
            .selectExpr(f"'{INBOUND_OF[table]}' AS table_name", "f.rule", "f.column_name",
                        "row_key", "f.value"))


def required_nulls(batch: Batch) -> DataFrame:
    """One row per (inbound table, required column, row key) with a null, with its row count."""
    frames = []
    for table, df in batch.items():
        spec = SPECS[table]
        nulls = ", ".join(f"CASE WHEN {quote(c)} IS NULL THEN '{c}' END" for c in spec.required)
        frames.append(df.selectExpr(
            f"'{INBOUND_OF[table]}' AS table_name",
            f"explode(filter(array({nulls}), x -> x IS NOT NULL)) AS column_name",
            f"{quote(spec.key)} AS row_key"))
    return (union_all(frames, "table_name string, column_name string, row_key string")
            .groupBy("table_name", "column_name", "row_key").agg(F.count(F.lit(1)).alias("rows")))


def enum_violations(batch: Batch) -> DataFrame:
    """One row per (inbound table, column, value outside its domain) with its row count."""
    frames = []
    for table, df in batch.items():
        spec = SPECS[table]
        if not spec.domains:
            continue
        cases = []
        for c, dom in spec.domains.items():
            values = ", ".join(f"'{v}'" for v in dom)
            cases.append(f"CASE WHEN {quote(c)} IS NOT NULL AND {quote(c)} NOT IN ({values}) "
                         f"THEN named_struct('column_name', '{c}', 'value', {quote(c)}) END")
        frames.append(df.selectExpr(
            f"'{INBOUND_OF[table]}' AS table_name",
            f"explode(filter(array({', '.join(cases)}), x -> x IS NOT NULL)) AS b")
            .selectExpr("table_name", "b.column_name", "b.value"))
    return (union_all(frames, "table_name string, column_name string, value string")
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def stored_hits(batch: Batch, stored: Mapping[str, DataFrame] | None) -> DataFrame | None:
    """The stored keys the batch mentions, as ``(tbl, _v)`` rows.

    The probe set of a stored table is the batch's own keys for it plus every
    batch reference pointing at it; it grows with the batch, not the store.
    All stored key columns, tagged with their table, are semi-joined with all
    probes in one join, so the store is scanned once per table and shuffled
    (or probed against a broadcast of the batch) in a single exchange.  Both
    the key and the reference checks read the result.
    """
    if not stored:
        return None
    probes, keys = [], []
    for spec in STORE_TABLES:
        if spec.name not in stored:
            continue
        if spec.name in batch:
            probes.append(batch[spec.name].select(F.lit(spec.name).alias("tbl"),
                                                  F.col(spec.key).alias("_v")))
        for child in STORE_TABLES:
            if child.name in batch:
                probes += [batch[child.name].select(F.lit(spec.name).alias("tbl"),
                                                    F.col(r.column).alias("_v"))
                           for r in child.references if r.parent == spec.name]
        keys.append(stored[spec.name].select(F.lit(spec.name).alias("tbl"),
                                             F.col(spec.key).alias("_v")))
    if not probes:
        return None
    # A semi join ignores repeats on its probe side, so no distinct is needed there.
    probe = union_all(probes).filter(F.col("_v").isNotNull())
    return union_all(keys).join(probe, ["tbl", "_v"], "left_semi").distinct()


def key_violations(batch: Batch, stored: Mapping[str, DataFrame] | None,
                   hits: DataFrame | None = None) -> DataFrame:
    """Batch keys that repeat within their table or already exist in the store.

    All batch tables' keys are counted in one aggregate keyed by table.
    """
    hits = stored_hits(batch, stored) if hits is None else hits
    keys = union_all([df.select(F.lit(t).alias("tbl"),
                                F.col(SPECS[t].key).alias("key_value"))
                      for t, df in batch.items()], "tbl string, key_value string")
    counts = (keys.filter(F.col("key_value").isNotNull()).groupBy("tbl", "key_value")
              .agg(F.count(F.lit(1)).alias("batch_rows")))
    if hits is not None:
        found = hits.select("tbl", F.col("_v").alias("key_value"), F.lit(True).alias("stored"))
        counts = counts.join(found, ["tbl", "key_value"], "left")
        flag = F.coalesce(F.col("stored"), F.lit(False))
    else:
        flag = F.lit(False)
    names = F.create_map(*[x for t in batch for x in (F.lit(t), F.lit(INBOUND_OF[t]))])
    return (counts.select(names[F.col("tbl")].alias("table_name"), "key_value", "batch_rows",
                          flag.alias("stored"))
            .filter((F.col("batch_rows") > 1) | F.col("stored")))


def orphan_references(batch: Batch, stored: Mapping[str, DataFrame] | None,
                      hits: DataFrame | None = None) -> DataFrame:
    """Per child row and reference: references with no parent in the batch or the store.

    Returns ``(table_name, row_key, column_name, _ref)``.  A reference resolves
    if the parent's batch table holds it or the store's hits for that parent
    do (see :func:`stored_hits`), so the stored parent table is never shuffled
    whole.  All references are anti-joined with all known parents in one join
    keyed by (parent table, value).
    """
    hits = stored_hits(batch, stored) if hits is None else hits
    refs = []
    for spec in STORE_TABLES:
        if spec.name not in batch:
            continue
        refs += [batch[spec.name].select(
            F.lit(INBOUND_OF[spec.name]).alias("table_name"),
            F.col(spec.key).alias("row_key"), F.lit(r.column).alias("column_name"),
            F.col(r.column).alias("_ref"), F.lit(r.parent).alias("tbl"))
            for r in spec.references]
    out_schema = "table_name string, row_key string, column_name string, _ref string"
    if not refs:
        return union_all([], out_schema)
    all_refs = union_all(refs).filter(F.col("_ref").isNotNull())
    known = [batch[t].select(F.lit(t).alias("tbl"), F.col(SPECS[t].key).alias("_ref"))
             for t in batch]
    if hits is not None:
        known.append(hits.select("tbl", F.col("_v").alias("_ref")))
    known_all = union_all(known).filter(F.col("_ref").isNotNull())
    return (all_refs.join(known_all, ["tbl", "_ref"], "left_anti")
            .select("table_name", "row_key", "column_name", "_ref"))


def reference_violations(batch: Batch, stored: Mapping[str, DataFrame] | None) -> DataFrame:
    """One row per (child table, column, missing value) with the number of child rows."""
    return (orphan_references(batch, stored)
            .groupBy(F.col("table_name").alias("child_table"), "column_name",
                     F.col("_ref").alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def batch_violations(batch: Batch, stored: Mapping[str, DataFrame] | None) -> DataFrame:
    """Every violation of the batch, as distinct (table, rule, column, row key, value) rows."""
    frames = [_findings(df, table) for table, df in batch.items()]
    hits = stored_hits(batch, stored)
    keys = key_violations(batch, stored, hits).select(
        "table_name", F.lit("primary_key").alias("rule"),
        F.lit(None).cast("string").alias("column_name"), F.col("key_value").alias("row_key"),
        F.col("key_value").alias("value"))
    # Put each table's key column name on its key violations.
    key_names = F.create_map(*[x for t in batch for x in (F.lit(INBOUND_OF[t]),
                                                          F.lit(SPECS[t].key))])
    keys = keys.withColumn("column_name", key_names[F.col("table_name")])
    refs = orphan_references(batch, stored, hits).select(
        "table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_key",
        F.col("_ref").alias("value"))
    return union_all(frames + [keys.select(*VIOLATION_COLUMNS), refs]).distinct()


CHECK_ORDER_TOTALS_SQL = """
SELECT order_id, subtotal, shipping_cost, tax_amount, total_amount,
       CAST(subtotal + shipping_cost + tax_amount - total_amount AS DECIMAL(20,2)) AS gap
FROM shop_orders
WHERE ABS(subtotal + shipping_cost + tax_amount - total_amount) > 1.00
"""


def parse_audit(raw_batch: Batch) -> DataFrame:
    """How the text rules treat each typed inbound cell: null, empty, failed or parsed.

    One aggregate pass per table.  An empty timestamp cell fails; empty numbers
    and booleans take their defaults and count as empty.  Booleans never fail.
    """
    from pyspark.sql import types as T

    frames = []
    for table, raw in raw_batch.items():
        spec = SPECS[table]
        cols = [f for f in spec.schema.fields if is_typed(f.dataType) and f.name in raw.columns]
        aggs, stack = [], []
        for i, f in enumerate(cols):
            q = quote(f.name)
            _, failed = parse_sql(f.name, f.dataType)
            empty = "false" if isinstance(f.dataType, T.TimestampNTZType) else f"{q} = ''"
            aggs += [f"count_if({q} IS NULL) AS n{i}",
                     f"count_if(coalesce({empty}, false)) AS e{i}",
                     f"count_if(coalesce({failed}, false)) AS f{i}", f"count(1) AS t{i}"]
            stack.append(f"named_struct('column_name', '{f.name}', 'null_cells', n{i}, "
                         f"'empty_cells', e{i}, 'failed_cells', f{i}, "
                         f"'parsed_cells', t{i} - n{i} - e{i} - f{i})")
        frames.append(raw.selectExpr(*aggs).selectExpr(
            f"'{INBOUND_OF[table]}' AS table_name", f"explode(array({', '.join(stack)})) AS s")
            .selectExpr("table_name", "s.*"))
    return union_all(frames)


# Reference SQL (DuckDB) for the checks over the inbound views, written per
# column and per rule rather than sharing the DataFrame code above.
def _sql_tables() -> list[tuple[str, str, str, tuple[str, ...]]]:
    out = []
    for spec in STORE_TABLES:
        absent = ("active_flag",) if spec.name == "shop_products" else ()
        out.append((spec.name, INBOUND_OF[spec.name], spec.key, absent))
    return out


def _typed_view(table: str, inbound: str, absent: tuple[str, ...]) -> str:
    from shopfloor.operators.conform import conform_sql
    return f"({conform_sql(table, inbound, absent)})"


def _required_nulls_sql() -> str:
    parts = []
    for table, inbound, key, absent in _sql_tables():
        for c in SPECS[table].required:
            parts.append(f"SELECT '{inbound}' AS table_name, '{c}' AS column_name, "
                         f"{key} AS row_key FROM {_typed_view(table, inbound, absent)} t "
                         f"WHERE {c} IS NULL")
    return ("SELECT table_name, column_name, row_key, CAST(COUNT(*) AS BIGINT) AS rows FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY ALL")


def _enum_sql() -> str:
    parts = []
    for table, inbound, _, _ in _sql_tables():
        for c, dom in SPECS[table].domains.items():
            values = ", ".join(f"'{v}'" for v in dom)
            parts.append(f"SELECT '{inbound}' AS table_name, '{c}' AS column_name, {c} AS value "
                         f"FROM {inbound} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})")
    return ("SELECT table_name, column_name, value, CAST(COUNT(*) AS BIGINT) AS rows FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY ALL")


def _keys_sql(with_store: bool = True) -> str:
    parts = []
    for table, inbound, key, _ in _sql_tables():
        stored = (f"EXISTS (SELECT 1 FROM {table} s WHERE s.{key} = b.{key})" if with_store
                  else "false")
        parts.append(f"SELECT '{inbound}' AS table_name, {key} AS key_value, "
                     f"CAST(COUNT(*) AS BIGINT) AS batch_rows, {stored} AS stored "
                     f"FROM {inbound} b WHERE {key} IS NOT NULL GROUP BY {key} "
                     f"HAVING COUNT(*) > 1 OR {stored}")
    return " UNION ALL ".join(parts)


def _orphans_sql(with_store: bool = True) -> str:
    parts = []
    for spec in STORE_TABLES:
        inbound = INBOUND_OF[spec.name]
        for ref in spec.references:
            pkey = SPECS[ref.parent].key
            parents = f"SELECT {pkey} FROM {INBOUND_OF[ref.parent]} WHERE {pkey} IS NOT NULL"
            if with_store:
                parents += f" UNION SELECT {pkey} FROM {ref.parent} WHERE {pkey} IS NOT NULL"
            parts.append(f"SELECT '{inbound}' AS table_name, {spec.key} AS row_key, "
                         f"'{ref.column}' AS column_name, {ref.column} AS ref FROM {inbound} "
                         f"WHERE {ref.column} IS NOT NULL AND {ref.column} NOT IN ({parents})")
    return " UNION ALL ".join(parts)


def violations_sql(with_store: bool = True) -> str:
    """Reference SQL for :func:`batch_violations`; ``with_store=False`` checks the batch alone."""
    from shopfloor.operators.conform import _sql_cell
    parts = []
    for table, inbound, key, absent in _sql_tables():
        spec = SPECS[table]
        typed = _typed_view(table, inbound, absent)
        for f in spec.schema.fields:
            c = f.name
            if c in absent:
                continue
            if is_typed(f.dataType):
                _, failed = _sql_cell(c, spec)
                parts.append(f"SELECT '{inbound}', 'cast', '{c}', {key}, {c} FROM {inbound} "
                             f"WHERE {failed}")
            if c in spec.required:
                parts.append(f"SELECT '{inbound}', 'not_null', '{c}', {key}, NULL "
                             f"FROM {typed} t WHERE {c} IS NULL")
            if c in spec.domains:
                values = ", ".join(f"'{v}'" for v in spec.domains[c])
                parts.append(f"SELECT '{inbound}', 'domain', '{c}', {key}, {c} FROM {inbound} "
                             f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})")
        if table == "shop_orders":
            gap = "CAST(subtotal + shipping_cost + tax_amount - total_amount AS DECIMAL(20,2))"
            parts.append(f"SELECT '{inbound}', 'order_total', 'total_amount', {key}, "
                         f"CAST({gap} AS VARCHAR) FROM {typed} t WHERE ABS({gap}) > 1.00")
    keys = [f"SELECT table_name, 'primary_key', CASE table_name "
            + " ".join(f"WHEN '{i}' THEN '{k}'" for _, i, k, _ in _sql_tables())
            + f" END, key_value, key_value FROM ({_keys_sql(with_store)})"]
    refs = [f"SELECT table_name, 'foreign_key', column_name, row_key, ref "
            f"FROM ({_orphans_sql(with_store)})"]
    body = " UNION ALL ".join(parts + keys + refs)
    return (f"SELECT DISTINCT * FROM ({body}) "
            f"AS v(table_name, rule, column_name, row_key, value)")


def _audit_sql() -> str:
    from pyspark.sql import types as T

    from shopfloor.operators.conform import _sql_cell
    parts = []
    for table, inbound, _, absent in _sql_tables():
        spec = SPECS[table]
        for f in spec.schema.fields:
            c = f.name
            if c in absent or not is_typed(f.dataType):
                continue
            _, failed = _sql_cell(c, spec)
            empty = "false" if isinstance(f.dataType, T.TimestampNTZType) else f"{c} = ''"
            parts.append(
                f"SELECT '{inbound}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_cells, "
                f"CAST(COUNT(*) FILTER (WHERE {empty}) AS BIGINT) AS empty_cells, "
                f"CAST(COUNT(*) FILTER (WHERE {failed}) AS BIGINT) AS failed_cells, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({empty}) "
                f"AND NOT ({failed})) AS BIGINT) AS parsed_cells FROM {inbound}")
    return " UNION ALL ".join(parts)


CHECK_REQUIRED_VALUES_SQL = _required_nulls_sql()
CHECK_ENUM_DOMAINS_SQL = _enum_sql()
CHECK_PRIMARY_KEYS_SQL = _keys_sql()
CHECK_FOREIGN_KEYS_SQL = (
    "SELECT table_name AS child_table, column_name, ref AS missing_value, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM ({_orphans_sql()}) GROUP BY ALL")
INBOUND_VIOLATIONS_SQL = violations_sql()
TEXT_CELL_PARSE_AUDIT_SQL = _audit_sql()
