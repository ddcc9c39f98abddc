"""English wording for descriptions that the register holds only in Welsh.

Many certificates carry a description in both languages, ``English | Welsh``.
Those pairs are the dictionary: numbers are left out of the wording, so a pair
that names one insulation depth translates every depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.sources import tables

NUMBER = r"[0-9]+"


def wording(text: Column) -> Column:
    """``text`` in lower case, without spaces at its ends, each number as ``#``."""
    return F.regexp_replace(F.trim(F.lower(text)), NUMBER, "#")


def numbers(text: Column) -> Column:
    """The numbers of ``text`` in order, as text."""
    return F.regexp_extract_all(text, F.lit(NUMBER), F.lit(0))


def with_numbers(words: Column, found: Column) -> Column:
    """Put numbers back in place of each ``#``; one without a number stays."""
    parts = F.split(words, "#", -1)
    last = F.size(parts) - 1
    return F.array_join(
        F.transform(parts, lambda part, i: F.concat(part, F.when(i == last, "").otherwise(F.coalesce(F.get(found, i), F.lit("#"))))), ""
    )


def description_counts(certificates: DataFrame) -> DataFrame:
    """``(column_name, input, rows)``: the different descriptions of each column."""
    columns = [c for c in certificates.columns if c.endswith("_DESCRIPTION")]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("input")) for c in columns))
    melted = certificates.select(F.inline(values)).where(F.col("input").isNotNull())
    return melted.groupBy("column_name", "input").agg(F.count(F.lit(1)).alias("rows"))


def learned_phrases(counts: DataFrame) -> DataFrame:
    """``(welsh, english)`` wordings from the descriptions given in both languages.

    A pair is a value with one ``|`` and text on both sides.  Sides that are
    equal, or whose numbers differ, aren't translations.  The English wording
    used in most rows wins, and of equally common ones the first.
    """
    sides = F.split("input", r"\|", -1)
    pairs = counts.select(sides.alias("sides"), "rows").where(F.size("sides") == 2)
    pairs = pairs.select(F.col("sides")[0].alias("left"), F.col("sides")[1].alias("right"), "rows")
    pairs = pairs.where(numbers(F.col("left")) == numbers(F.col("right")))
    pairs = pairs.select(wording(F.col("right")).alias("welsh"), wording(F.col("left")).alias("english"), "rows")
    pairs = pairs.where("welsh <> '' and english <> '' and welsh <> english")
    uses = pairs.groupBy("welsh", "english").agg(F.sum("rows").alias("rows"))
    commonest = F.min(F.struct((-F.col("rows")).alias("order"), "english"))
    return uses.groupBy("welsh").agg(commonest["english"].alias("english"))


def translated_descriptions(certificates: DataFrame) -> DataFrame:
    """``(column_name, input, output, rows)`` for each description in Welsh only."""
    counts = description_counts(certificates)
    single = counts.where(~F.contains("input", F.lit("|"))).withColumn("welsh", wording(F.col("input")))
    return single.join(learned_phrases(counts), "welsh").select(
        "column_name", "input", with_numbers(F.col("english"), numbers(F.col("input"))).alias("output"), "rows"
    )


def translate_welsh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate the Welsh-only descriptions of the E&W domestic register."""
    return translated_descriptions(tables.read_table(spark, source_dir, tables.DOMESTIC))


# DuckDB SQL stating the translations.
WELSH_TRANSLATIONS_SQL = r"""
WITH v AS (
  UNPIVOT (SELECT COLUMNS('.*_DESCRIPTION') FROM domestic_certs) ON * INTO NAME column_name VALUE input
), c AS (
  SELECT column_name, input, count(*) AS rows FROM v GROUP BY ALL
), sides AS (
  SELECT split_part(input, '|', 1) AS l, split_part(input, '|', 2) AS r, rows
  FROM c WHERE length(input) - length(replace(input, '|', '')) = 1
), pairs AS (
  SELECT regexp_replace(trim(lower(r)), '[0-9]+', '#', 'g') AS welsh,
    regexp_replace(trim(lower(l)), '[0-9]+', '#', 'g') AS english, sum(rows) AS n
  FROM sides
  WHERE regexp_extract_all(l, '[0-9]+') = regexp_extract_all(r, '[0-9]+')
  GROUP BY ALL
), phrases AS (
  SELECT welsh, english FROM pairs
  WHERE welsh <> '' AND english <> '' AND welsh <> english
  QUALIFY row_number() OVER (PARTITION BY welsh ORDER BY n DESC, english) = 1
), found AS (
  SELECT column_name, input, rows, string_split(english, '#') AS parts, regexp_extract_all(input, '[0-9]+') AS numbers
  FROM c JOIN phrases ON welsh = regexp_replace(trim(lower(input)), '[0-9]+', '#', 'g')
  WHERE NOT contains(input, '|')
)
SELECT column_name, input,
  array_to_string(list_transform(range(1, len(parts) + 1),
    lambda i: parts[i] || CASE WHEN i = len(parts) THEN '' ELSE coalesce(numbers[i], '#') END), '') AS output,
  rows
FROM found
"""
