"""CSV import and export of store tables.

Exports are UTF-8 with a header, in the schema's column order: money with two
decimals, rates as stored, timestamps as ``yyyy-MM-ddTHH:mm:ss.ffffff``,
booleans ``true``/``false`` and null as an empty cell.  Text that holds commas,
quotes or line breaks is quoted with doubled quotes, and an empty string is
written as ``""`` so that it reads back as '' rather than null.

Imports read every column as text, binding columns by name; typing is the job
of :mod:`shopfloor.operators.conform`.  An unquoted empty cell reads as null and
a quoted one (``""``) as ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.schema import SPECS

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Spark's reader turns a cell equal to ``nullValue`` into null.  Unquoted empty
# cells come back from the parser as ``nullValue`` and quoted empty ones as
# ``emptyValue``; a NUL ``nullValue`` keeps the two apart ('' would merge them).
_READ_NULL = "\u0000"
_WRITE_OPTIONS = dict(header="true", quote='"', escape='"', quoteAll="false",
                      nullValue="", emptyValue='""', ignoreLeadingWhiteSpace="false",
                      ignoreTrailingWhiteSpace="false", encoding="UTF-8")


def _as_text(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, ISO_TIMESTAMP)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def csv_export(df: DataFrame, path: str, table: str) -> None:
    """Write ``df`` to the new folder ``path`` as headered CSV in ``table``'s column order.

    The folder must not exist yet: an export never replaces files it did not
    create.  A fresh folder per export supersedes the earlier ones.
    """
    spec = SPECS[table]
    out = df.select(*[_as_text(f.name, f.dataType).alias(f.name) for f in spec.schema.fields])
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV file or folder with every column as text.

    ``multi_line`` allows quoted line breaks inside cells; it also stops Spark
    from splitting a single large file, so turn it off for inputs known to
    have none.
    """
    return (spark.read.options(header="true", quote='"', escape='"', multiLine=str(multi_line),
                               inferSchema="false", nullValue=_READ_NULL, emptyValue="",
                               ignoreLeadingWhiteSpace="false",
                               ignoreTrailingWhiteSpace="false", encoding="UTF-8")
            .csv(path))
