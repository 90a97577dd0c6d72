"""Typing raw inbound text into the stored schemas.

Raw exports bind columns by name: order is free, extra columns (such as
``source_file``) are dropped, and a column missing from the export takes its
table's default (``phone`` and ``note`` null, ``marketing_opt_in`` false,
``active_flag`` true, ``coupon_code`` '').  Every row survives, repeats
included; a cell that fails its rule becomes null and its column is listed in
``bad_columns`` (schema order, empty when none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopfloor.functions.text_rules import parse_sql, quote
from shopfloor.schema import SPECS, TableSpec


def conform(raw: DataFrame, spec: TableSpec, keep_raw: bool = False,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Type ``raw`` into ``spec``'s schema in one projection.

    With ``keep_raw`` the raw text of every schema column is kept as
    ``_raw_<column>`` for violation reports and quarantine tables.  Columns
    named in ``carry`` pass through unchanged after those.  The projection is
    written as Spark SQL and built in one call.
    """
    present = set(raw.columns)
    typed, flags, raws = [], [], []
    for field in spec.schema.fields:
        name = field.name
        if name in present:
            value, failed = parse_sql(name, field.dataType)
            flags.append(f"CASE WHEN {failed} THEN '{name}' END")
            raws.append(f"{quote(name)} AS {quote('_raw_' + name)}")
        else:
            default = spec.absent_defaults.get(name)
            value = _sql_literal(default, field.dataType)
            raws.append(f"CAST(NULL AS STRING) AS {quote('_raw_' + name)}")
        typed.append(f"{value} AS {quote(name)}")
    bad = f"filter(array({', '.join(flags) or 'CAST(NULL AS STRING)'}), x -> x IS NOT NULL)"
    exprs = typed + [f"{bad} AS bad_columns"] + (raws if keep_raw else []) + \
        [quote(c) for c in carry]
    return raw.selectExpr(*exprs)


def _sql_literal(value: object, dtype: T.DataType) -> str:
    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, str):
        text = "'" + value.replace("'", "''") + "'"
    else:
        text = str(value)
    return f"CAST({text} AS {dtype.simpleString()})"


def conform_table(raw: DataFrame, table: str, keep_raw: bool = False) -> DataFrame:
    """Type the raw export of stored table ``table`` (e.g. ``shop_orders``)."""
    return conform(raw, SPECS[table], keep_raw)


def typed_only(conformed: DataFrame, table: str) -> DataFrame:
    """The stored columns alone, as they would be appended."""
    return conformed.select(*SPECS[table].columns)


def _sql_cell(name: str, spec: TableSpec) -> tuple[str, str]:
    """DuckDB expressions (value, failed) for one column under the same text rules."""
    t = spec.type_of(name)
    s = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
    num = "^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$"
    ts = "^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)?$"
    if isinstance(t, T.BooleanType):
        return f"COALESCE(lower({s}) IN ('1', 'true', 't', 'yes'), false)", "false"
    if isinstance(t, T.TimestampNTZType):
        v = (f"CASE WHEN regexp_full_match({name}, '{ts}') "
             f"THEN TRY_CAST(replace({name}, 'T', ' ') AS TIMESTAMP) END")
        return v, f"({name} IS NOT NULL AND ({v}) IS NULL)"
    if isinstance(t, (T.DecimalType, T.LongType)):
        if isinstance(t, T.DecimalType):
            sql_type = f"DECIMAL({t.precision},{t.scale})"
            parsed = f"TRY_CAST({s} AS {sql_type})"
        else:
            sql_type = "BIGINT"
            parsed = f"TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38,18))) AS BIGINT)"
        ok = f"regexp_full_match({s}, '{num}')"
        v = (f"CAST(CASE WHEN {name} IS NULL OR {name} = '' THEN 0 "
             f"WHEN {ok} THEN {parsed} END AS {sql_type})")
        return v, f"({name} IS NOT NULL AND {name} <> '' AND ({v}) IS NULL)"
    return name, "false"


def conform_sql(table: str, inbound: str, absent: tuple[str, ...] = ()) -> str:
    """Reference SQL for :func:`conform` over the inbound view ``inbound``."""
    spec = SPECS[table]
    values, flags = [], []
    for c in spec.columns:
        if c in absent:
            d = spec.absent_defaults.get(c)
            lit = "NULL" if d is None else ("true" if d is True else "false" if d is False
                                            else f"'{d}'")
            values.append(f"{lit} AS {c}")
            continue
        v, f = _sql_cell(c, spec)
        values.append(f"{v} AS {c}")
        flags.append(f"CASE WHEN {f} THEN '{c}' END")
    bad = f"list_filter([{', '.join(flags)}], lambda x: x IS NOT NULL) AS bad_columns"
    return f"SELECT {', '.join(values)}, {bad} FROM {inbound}"


CONFORM_INBOUND_CUSTOMERS_SQL = conform_sql("shop_customers", "inbound_customers")
CONFORM_INBOUND_PRODUCTS_SQL = conform_sql("shop_products", "inbound_products",
                                           absent=("active_flag",))
CONFORM_INBOUND_ORDERS_SQL = conform_sql("shop_orders", "inbound_orders")
CONFORM_INBOUND_ORDER_ITEMS_SQL = conform_sql("shop_order_items", "inbound_order_items")
CONFORM_INBOUND_STOCK_EVENTS_SQL = conform_sql("stock_events", "inbound_stock_events")
