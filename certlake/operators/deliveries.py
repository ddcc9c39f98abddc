"""What changed between two full deliveries of a register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compare_deliveries(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)``: one row for each key that differs.

    ``change`` is ``added``, ``withdrawn`` or ``changed``; ``changed_columns``
    names the differing columns in alphabetical order and is empty unless the
    row changed.  Null equals null and differs from any value; a column that
    one delivery lacks is null there.  Rows that repeat a key are copies and
    count once; rows without a key are left out.

    Text travels as its 64-bit hash, so that wide certificates aren't shuffled
    whole; two different texts pass for equal once in 10^19 comparisons.
    """
    columns = sorted({*old.columns, *new.columns} - {key})
    types = [dict(old.dtypes), dict(new.dtypes)]
    text = {c for c in columns if {t[c] for t in types if c in t} == {"string"}}
    same_key = Window.partitionBy(key).orderBy(key)

    def short(column: str) -> Column:
        value = F.col(f"`{column}`")
        return F.when(value.isNotNull(), F.xxhash64(value)) if column in text else value

    def packed(delivery: DataFrame, name: str) -> DataFrame:
        values = [(short(c) if c in delivery.columns else F.lit(None)).alias(f"c{i}") for i, c in enumerate(columns)]
        rows = delivery.where(F.col(key).isNotNull()).select(key, F.struct(F.lit(True).alias("here"), *values).alias(name))
        # The join needs this order as well, so rows are sorted once, after the shuffle.
        return rows.withColumn("_copy", F.lag(F.lit(True)).over(same_key)).where("_copy is null").drop("_copy")

    both = packed(old, "_old").join(packed(new, "_new"), key, "full")
    differs = [
        F.when(~F.col(f"_old.c{i}").eqNullSafe(F.col(f"_new.c{i}")), F.lit(c)) for i, c in enumerate(columns)
    ]
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changed = F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "withdrawn").otherwise("changed")
    compared = both.select(key, change.alias("change"), changed.alias("changed_columns"))
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
