"""Clean each distinct value once and join the result back.

Registers repeat a few thousand descriptions across millions of rows, and a
description goes through well over a hundred replacements.  Evaluating the
cleaning on the distinct values and joining the small dictionary back turns
that into one aggregation plus one join per column; adaptive execution
broadcasts the dictionary when its measured size is small and otherwise
keeps a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnTransform = Callable[[Column], Column]
FrameTransform = Callable[[DataFrame, str, str], DataFrame]


def distinct_values(df: DataFrame, column: str, name: str = "input") -> DataFrame:
    """Distinct non-null values of ``column`` as a one-column DataFrame."""
    return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def dictionary(
    df: DataFrame,
    column: str,
    transform: ColumnTransform | FrameTransform,
    frame: bool = False,
) -> DataFrame:
    """``(input, output)`` for every distinct non-null value of ``column``.

    ``transform`` maps a Column to a Column, or, with ``frame=True``, maps
    ``(DataFrame, input_name, output_name)`` to a DataFrame (for steps that
    join rule tables).
    """
    values = distinct_values(df, column)
    if frame:
        return transform(values, "input", "output").select("input", "output")
    return values.select("input", transform(F.col("input")).alias("output"))


def map_distinct(
    df: DataFrame,
    column: str,
    transform: ColumnTransform | FrameTransform,
    output: str | None = None,
    frame: bool = False,
) -> DataFrame:
    """Replace (or add as ``output``) ``column`` by its transformed value.

    Equal to applying ``transform`` row by row; nulls stay null.
    """
    out = output or column
    mapped = dictionary(df, column, transform, frame).withColumnsRenamed(
        {"input": "_dict_in", "output": "_dict_out"}
    )
    joined = df.join(mapped, df[column] == mapped["_dict_in"], "left")
    return joined.withColumn(out, F.col("_dict_out")).drop("_dict_in", "_dict_out")
