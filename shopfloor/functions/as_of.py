"""What a key's changes add up to at given moments, without pairing moments and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ranking import running_sum


def totals_at(moments: DataFrame, changes: DataFrame, key: str, at: str, sums: list[str],
              inclusive: bool = True) -> DataFrame:
    """``moments`` with the sums of these columns of ``changes`` for the same key up to ``at``.

    Both tables have the columns ``key`` and ``at``.  A change at exactly the moment counts
    if ``inclusive``.  Moments without earlier changes get 0.  The two tables are laid in one
    line per key and summed along it in day-sized stretches, so the work grows with their
    rows, not their pairs, and a key with a large share of them is spread over tasks.
    """
    line = changes.select(key, at, F.lit(0 if inclusive else 2).alias("turn"),
                          *[F.col(c).alias(f"sum_{c}") for c in sums])
    line = line.withColumn("moment", F.lit(None).cast(moments.schema))
    asked = moments.select(key, at, F.lit(1).alias("turn"), F.struct("*").alias("moment"),
                           *[F.lit(0).cast(line.schema[f"sum_{c}"].dataType).alias(f"sum_{c}")
                             for c in sums])
    summed = running_sum(line.unionByName(asked), [key], [at, "turn"], F.to_date(at),
                         {c: F.coalesce(F.col(f"sum_{c}"), F.lit(0)) for c in sums})
    return summed.where("turn = 1").select("moment.*", *sums)
