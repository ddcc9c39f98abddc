"""Plain CSV extracts: typed, inferred and two-header files.

These read with Spark's own CSV reader, which splits large files across
tasks.  Typing is one projection of ``try_cast`` over text columns, so a
value that does not parse becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.convert import restrict_to_domain

_TRIM = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def _null_text(df: DataFrame, markers: Sequence[str] = ("", "NA")) -> DataFrame:
    """Trim every text field (quoted ones too) and null the markers."""
    trimmed = {c: F.btrim(F.col(f"`{c}`"), F.lit(" \t")) for c, t in df.dtypes if t == "string"}
    df = df.withColumns(trimmed)
    return df.withColumns({c: F.when(~F.col(f"`{c}`").isin(*markers), F.col(f"`{c}`")) for c in trimmed})


def read_text_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """All columns as text: header on line 1, quotes doubled, fields trimmed,
    the empty string and ``NA`` null."""
    reader = spark.read.options(header="true", escape='"', **_TRIM, **options)
    return _null_text(reader.csv(path))


def type_columns(df: DataFrame, types: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Type the listed columns; the others stay text.

    A type is a Spark SQL type name (``int``, ``double``, ``date``, ...) or a
    list of allowed levels.  Values that do not parse, or are outside the
    levels, become null.
    """
    exprs = {}
    for name, kind in types.items():
        if name not in df.columns:
            continue
        c = F.col(f"`{name}`")
        exprs[name] = restrict_to_domain(c, list(kind)) if not isinstance(kind, str) else c.try_cast(kind)
    return df.withColumns(exprs) if exprs else df


def read_typed_csv(spark: SparkSession, path: str, types: Mapping[str, str | Sequence[str]], **options: str) -> DataFrame:
    """Read as text, then type the listed columns by name."""
    return type_columns(read_text_csv(spark, path, **options), types)


def read_inferred_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read with types guessed from the data; the jobs cast what they use."""
    reader = spark.read.options(header="true", escape='"', inferSchema="true", nullValue="NA", **_TRIM, **options)
    return reader.csv(path)


def read_two_header_csv(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Files whose line 1 is a title and line 2 the header, stacked by name.

    Files are grouped by their header line (read from the first two lines
    of each file only).  Spark drops each file's first line as its header;
    the real header then arrives as a data row, which is filtered out.
    Groups are stacked by name, a missing column giving null.
    """
    from certlake.operators.relational import union_registers

    spark_headers: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        lines = spark.read.text(path).limit(2).collect()
        parsed = spark.read.options(**_TRIM).csv(spark.sparkContext.parallelize([lines[1][0]]))
        header = tuple(str(v).strip() for v in parsed.first())
        spark_headers.setdefault(header, []).append(path)
    frames = []
    for header, files in spark_headers.items():
        schema = ", ".join(f"`{c}` string" for c in header)
        raw = spark.read.options(header="true", escape='"', enforceSchema="true", **_TRIM, **options).schema(schema).csv(files)
        is_header = F.lit(True)
        for c in header:
            is_header = is_header & F.col(f"`{c}`").eqNullSafe(F.lit(c))
        frames.append(_null_text(raw.where(~is_header)))
    return union_registers(frames, allow_missing=True)


#: What a value can be read as; a column's kinds are added up, one bit for each.
BIGINT, DOUBLE, DATE, TIMESTAMP, TEXT = 1, 2, 4, 8, 16
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _kind(value: Column) -> Column:
    """The narrowest kind of a non-null text.

    Numbers and dates start with a digit or a minus.  Most values don't, so this is
    compared first and the patterns are tried on the rest only.
    """
    fits = [
        (F.rlike(value, F.lit(r"^-?[0-9]+\z")) & value.try_cast("bigint").isNotNull(), BIGINT),
        (F.rlike(value, F.lit(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")), DOUBLE),
        (F.rlike(value, F.lit(rf"^{_DAY}\z")) & value.try_cast("date").isNotNull(), DATE),
        (F.rlike(value, F.lit(rf"^{_DAY}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?\z")) & value.try_cast("timestamp_ntz").isNotNull(), TIMESTAMP),
    ]
    found = F.lit(TEXT)
    for fit, kind in reversed(fits):
        found = F.when(fit, F.lit(kind)).otherwise(found)
    return F.when(value.between("-", ":"), found).otherwise(F.lit(TEXT))


def column_types(text: DataFrame) -> DataFrame:
    """Each column's type by all of its values: (column_name, type, filled).

    ``text`` is as ``read_text_csv`` gives it.  One pass adds up which kinds a column's
    values have, so any split of the rows over files and tasks gives the same
    types.  ``filled`` counts the rows with a value; a column without any is text.
    """
    facts = {c: (F.bit_or(F.when(F.col(f"`{c}`").isNotNull(), _kind(F.col(f"`{c}`")))), F.count(f"`{c}`")) for c in text.columns}
    row = text.agg(*(F.struct(kinds.alias("kinds"), filled.alias("filled")).alias(c) for c, (kinds, filled) in facts.items()))
    columns = row.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.kinds"), F.col(f"`{c}`.filled")) for c in text.columns))))
    names = {"bigint": [BIGINT], "double": [DOUBLE, BIGINT | DOUBLE], "date": [DATE], "timestamp": [TIMESTAMP]}
    kind = F.lit("string")
    for name, kinds in names.items():
        kind = F.when(F.col("kinds").isin(kinds), F.lit(name)).otherwise(kind)
    return columns.select("column_name", kind.alias("type"), "filled")


def type_by_values(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``text`` with the types that ``column_types`` finds, and that report."""
    report = column_types(text)
    rows = report.collect()  # one for each column
    types = {r.column_name: "timestamp_ntz" if r.type == "timestamp" else r.type for r in rows if r.type != "string"}
    found = text.sparkSession.createDataFrame(rows, report.schema)
    return type_columns(text, types), found
