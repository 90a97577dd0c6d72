"""The loader's rules for turning raw CSV text into typed values.

Each rule is a Spark SQL expression, so typing a whole table is one narrow
projection that stays inside whole-stage code generation, and a wide
projection is built with a single ``selectExpr`` call.  Every parser returns a
pair ``(value, failed)``: ``failed`` is true for a non-null cell the rule
rejects, in which case ``value`` is null.

- Boolean: true only when the text, stripped of white space and lower-cased,
  is one of ``1``, ``true``, ``t``, ``yes``.  Anything else, null and ``''``
  included, is false.  Booleans never fail.
- Number: null or ``''`` is 0.  Otherwise the stripped text must be a signed
  decimal number with an optional exponent; ``1e2`` is 100.  Money rounds
  half-up to cents, rates to four places, counts truncate toward zero.  Text
  such as ``n/a``, ``12,50``, ``1_0``, ``NaN`` or ``inf`` fails.
- Timestamp: ``yyyy-MM-dd``, optionally followed by ``T`` or a space and
  ``HH:mm:ss`` with up to six fraction digits.  A date alone is midnight.
  Null stays null without failing; any other text, ``''`` included, fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRUE_WORDS = ("1", "true", "t", "yes")
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
SPACE_PATTERN = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z"


def quote(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def stripped_sql(col: str) -> str:
    """Leading and trailing white space of any kind removed (``trim`` only removes spaces)."""
    return f"regexp_replace({col}, r'{SPACE_PATTERN}', '')"


def parse_sql(name: str, target: T.DataType) -> tuple[str, str]:
    """Spark SQL for ``(value, failed)`` of column ``name`` typed as ``target``."""
    c = quote(name)
    if isinstance(target, T.BooleanType):
        words = ", ".join(f"'{w}'" for w in TRUE_WORDS)
        return f"coalesce(lower({stripped_sql(c)}) IN ({words}), false)", "false"
    if isinstance(target, T.TimestampNTZType):
        value = (f"try_cast(CASE WHEN {c} RLIKE r'{TIMESTAMP_PATTERN}' "
                 f"THEN replace({c}, 'T', ' ') END AS TIMESTAMP_NTZ)")
        return value, f"({c} IS NOT NULL AND ({value}) IS NULL)"
    if isinstance(target, (T.DecimalType, T.LongType)):
        s = stripped_sql(c)
        shaped = f"CASE WHEN {s} RLIKE r'{NUMBER_PATTERN}' THEN {s} END"
        if isinstance(target, T.DecimalType):
            sql_type = f"DECIMAL({target.precision},{target.scale})"
            parsed = f"try_cast({shaped} AS {sql_type})"
        else:
            # Wide enough to hold any count exactly before truncating to a long.
            sql_type = "BIGINT"
            parsed = f"try_cast(try_cast({shaped} AS DECIMAL(38,18)) AS BIGINT)"
        empty = f"({c} IS NULL OR {c} = '')"
        value = f"CASE WHEN {empty} THEN CAST(0 AS {sql_type}) ELSE {parsed} END"
        return value, f"(NOT {empty} AND ({parsed}) IS NULL)"
    return c, "false"


def parse(name: str, target: T.DataType) -> tuple[Column, Column]:
    """The rule for ``target`` applied to column ``name``; text columns are kept exactly."""
    value, failed = parse_sql(name, target)
    return F.expr(value), F.expr(failed)


def is_typed(target: T.DataType) -> bool:
    """Whether a column of this type goes through a parsing rule (text does not)."""
    return not isinstance(target, T.StringType)
