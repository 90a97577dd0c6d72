"""Comparing exports: every difference is found, and equal parts are not read."""

from __future__ import annotations

from pyspark.sql.types import StructType

from shopfloor.operators import exports

def schema(amount: str) -> StructType:
    return StructType().add("id", "string").add("name", "string").add("amount", amount)


def test_every_difference_and_no_other(spark, tmp_path):
    old = {f"k{n}": (f"name {n}", n) for n in range(3000)}
    new = old | {"k5": ("", 5), "k6": ("name 6", None), "k7": (None, 8), "new": ("", None)}
    new.pop("k9")
    small = [("a", None, 1), ("b", "", None)]
    for folder, rows in (("old", old), ("new", new)):
        # Other files and another order of rows don't matter.
        table = spark.createDataFrame([(k, name, amount) for k, (name, amount) in rows.items()],
                                      schema("integer")).repartition(len(folder))
        table = table.selectExpr("id", "name", "cast(amount as decimal(18,2)) amount")
        exports.write_export({"big": table, "small": spark.createDataFrame(small, schema("integer"))},
                             f"{tmp_path}/{folder}")

    def changes(first: str, second: str) -> dict:
        found = exports.compare_exports(spark, f"{tmp_path}/{first}", f"{tmp_path}/{second}",
                                        {"big": schema("decimal(18,2)"), "small": schema("integer")})
        return {(r.table_name, r.row_key): (r.change, r.changed_columns) for r in found.collect()}

    both = {("big", "k5"): ("changed", ["name"]), ("big", "k6"): ("changed", ["amount"]),
            ("big", "k7"): ("changed", ["name", "amount"])}
    assert changes("old", "new") == both | {("big", "new"): ("added", []), ("big", "k9"): ("removed", [])}
    assert changes("new", "old") == both | {("big", "new"): ("removed", []), ("big", "k9"): ("added", [])}
    assert changes("new", "new") == {}
    parts = exports.different_parts(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert set(parts) == {"big"} and len(parts["big"]) <= 5
