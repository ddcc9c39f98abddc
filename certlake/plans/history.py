"""What a home's certificates tell together: gaps filled, advice followed, ratings over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL, parse_uprn
from certlake.operators.ordering import number_in_order
from certlake.operators.relational import latest_per_key
from certlake.sources import tables

ATTRIBUTES = [
    "BUILT_FORM", "CONSTRUCTION_AGE_BAND", "TOTAL_FLOOR_AREA", "GLAZED_TYPE",
    "FLOOR_DESCRIPTION", "WALLS_DESCRIPTION", "ROOF_DESCRIPTION", "WINDOWS_DESCRIPTION",
]
MISSING = ["", "NO DATA!", "INVALID!", "N/A"]
RATINGS = ["A", "B", "C", "D", "E", "F", "G"]


def _keyed(certificates: DataFrame, *columns: str) -> DataFrame:
    return certificates.select(parse_uprn(F.col("UPRN")).alias("UPRN"), "LMK_KEY", "INSPECTION_DATE", *columns).where("UPRN is not null")


def complete_homes_frame(certificates: DataFrame) -> DataFrame:
    """Each home's attributes, from the newest certificate that has them.

    One aggregation finds the newest certificate and, for each attribute, the
    newest that isn't missing it.  ``filled`` names what the newest one lacks and an
    older one has.
    """
    newest = F.struct((-F.unix_date("INSPECTION_DATE")).isNull().alias("undated"), (-F.unix_date("INSPECTION_DATE")).alias("age"), F.col("LMK_KEY").alias("id"))

    def present(column: str) -> Column:
        value = F.col(column)
        return F.when(value.isNotNull() & ~value.cast("string").isin(MISSING), F.struct(newest.alias("order"), value.alias("value")))

    found = _keyed(certificates, *ATTRIBUTES).groupBy("UPRN").agg(F.min(newest).alias("newest"), *(F.min(present(c)).alias(c) for c in ATTRIBUTES))
    older = [F.when(F.col(f"{c}.order") != F.col("newest"), F.lit(c)) for c in sorted(ATTRIBUTES)]
    return found.select("UPRN", F.col("newest.id").alias("LMK_KEY"), *(F.col(f"{c}.value").alias(c) for c in ATTRIBUTES), F.array_compact(F.array(*older)).alias("filled"))


def complete_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete each E&W home's record from its older certificates."""
    return complete_homes_frame(tables.read_table(spark, source_dir, tables.DOMESTIC))


def stock_by_year_frame(certificates: DataFrame) -> DataFrame:
    """Homes and their mean efficiency by rating at each year's end.

    A home changes the stock only in years with a new certificate: it leaves the old
    rating and joins the new one.  Running totals of those changes give
    every year, so no home is repeated for each year it stands.
    """
    dated = _keyed(certificates, "CURRENT_ENERGY_RATING", "CURRENT_ENERGY_EFFICIENCY").where("INSPECTION_DATE is not null").withColumn("year", F.year("INSPECTION_DATE"))
    last = latest_per_key(dated, ["UPRN", "year"], "INSPECTION_DATE", ties=["LMK_KEY"])
    rating = F.when(F.col("CURRENT_ENERGY_RATING").isin(RATINGS), F.col("CURRENT_ENERGY_RATING"))
    last = last.select("UPRN", "year", F.coalesce(rating, F.lit("")).alias("rating"), F.col("CURRENT_ENERGY_EFFICIENCY").cast("long").alias("efficiency"))
    # A home has as many rows as it has years with certificates.
    following = F.lead("year").over(Window.partitionBy("UPRN").orderBy("year"))
    enter = F.struct("year", F.lit(1).alias("sign"))
    leave = F.struct(following.alias("year"), F.lit(-1).alias("sign"))
    moves = last.withColumn("moves", F.array(enter, leave)).select("rating", "efficiency", F.inline("moves")).where("year is not null")
    changes = moves.groupBy("year", "rating").agg(
        F.sum("sign").alias("homes"), F.sum(F.col("sign") * F.col("efficiency")).alias("total"), F.sum(F.when(F.col("efficiency").isNotNull(), F.col("sign"))).alias("known")
    )
    years = changes.agg(F.min("year").alias("first"), F.max("year").alias("last")).where("first is not null")
    grid = years.select(F.explode(F.sequence("first", "last")).alias("year")).withColumn("rating", F.explode(F.array(*map(F.lit, ["", *RATINGS]))))
    sums = {c: F.coalesce(F.sum(c).over(Window.partitionBy("rating").orderBy("year")), F.lit(0)) for c in ("homes", "total", "known")}
    stock = grid.join(changes, ["year", "rating"], "left").withColumns(sums).where("homes > 0")
    mean = F.when(F.col("known") > 0, F.col("total") / F.col("known"))
    return stock.select("year", F.when(F.col("rating") != "", F.col("rating")).alias("rating"), "homes", mean.alias("mean_efficiency"))


def stock_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the energy ratings of the E&W housing stock through the years."""
    return stock_by_year_frame(tables.read_table(spark, source_dir, tables.DOMESTIC))


def advice_outcomes_frame(certificates: DataFrame, recommendations: DataFrame) -> DataFrame:
    """How often advice is gone from a home's next certificate, and what efficiency gained.

    A home's certificates are numbered in order, and each meets the one with the next
    number.  A home with very many of them is dealt over tasks like any others.
    """
    dated = _keyed(certificates, "CURRENT_ENERGY_EFFICIENCY").where("INSPECTION_DATE is not null").dropDuplicates(["LMK_KEY"])
    placed = number_in_order(dated, ["INSPECTION_DATE", "LMK_KEY"], within=["UPRN"])
    later = placed.select("UPRN", (F.col("position") - 1).alias("position"), F.col("LMK_KEY").alias("later"), F.col("CURRENT_ENERGY_EFFICIENCY").alias("after"))
    pairs = placed.join(later, ["UPRN", "position"]).select("LMK_KEY", "later", (F.col("after") - F.col("CURRENT_ENERGY_EFFICIENCY")).alias("gain"))
    advice = recommendations.where("IMPROVEMENT_SUMMARY_TEXT <> ''").select("LMK_KEY", F.col("IMPROVEMENT_SUMMARY_TEXT").alias("advice")).distinct()
    kept = advice.select(F.col("LMK_KEY").alias("later"), "advice", F.lit(True).alias("kept"))
    advised = pairs.join(advice, "LMK_KEY").join(kept, ["later", "advice"], "left")
    gone = F.col("kept").isNull()
    return advised.groupBy("advice").agg(
        F.count(F.lit(1)).alias("advised"),
        F.count_if(gone).alias("gone"),
        F.avg(F.when(gone, F.col("gain"))).alias("gain_gone"),
        F.avg(F.when(~gone, F.col("gain"))).alias("gain_kept"),
    )


def advice_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find out which improvement advice E&W homes follow."""
    return advice_outcomes_frame(tables.read_table(spark, source_dir, tables.DOMESTIC), tables.read_table(spark, source_dir, tables.RECOMMENDATIONS))


# DuckDB SQL stating the results.
COMPLETE_HOMES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS n
  FROM (SELECT DISTINCT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE, {", ".join(ATTRIBUTES)} FROM domestic_certs) WHERE key IS NOT NULL
), f AS (
  SELECT key, arg_min(LMK_KEY, n) AS LMK_KEY, {", ".join(
      f"arg_min({c}, n) FILTER (WHERE CAST({c} AS VARCHAR) NOT IN ('', 'NO DATA!', 'INVALID!', 'N/A')) AS {c}, "
      f"min(n) FILTER (WHERE CAST({c} AS VARCHAR) NOT IN ('', 'NO DATA!', 'INVALID!', 'N/A')) AS {c}_n" for c in ATTRIBUTES)}
  FROM r GROUP BY key
)
SELECT key AS UPRN, LMK_KEY, {", ".join(ATTRIBUTES)},
  list_filter([{", ".join(f"CASE WHEN {c}_n > 1 THEN '{c}' END" for c in sorted(ATTRIBUTES))}], lambda x: x IS NOT NULL) AS filled
FROM f
"""

STOCK_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT DISTINCT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE AS d, CURRENT_ENERGY_EFFICIENCY AS efficiency,
    CASE WHEN CURRENT_ENERGY_RATING IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN CURRENT_ENERGY_RATING END AS rating
  FROM domestic_certs WHERE INSPECTION_DATE IS NOT NULL
), years AS (
  SELECT unnest(range(min(year(d)), max(year(d)) + 1)) AS year FROM c WHERE key IS NOT NULL
), standing AS (
  SELECT years.year, rating, efficiency FROM years JOIN c ON year(d) <= years.year WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY years.year, key ORDER BY d DESC, LMK_KEY) = 1
)
SELECT CAST(year AS INTEGER) AS year, rating, count(*) AS homes, avg(efficiency) AS mean_efficiency FROM standing GROUP BY ALL
"""

ADVICE_OUTCOMES_SQL = f"""
WITH c AS (
  SELECT DISTINCT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE AS d, CURRENT_ENERGY_EFFICIENCY AS efficiency
  FROM domestic_certs WHERE INSPECTION_DATE IS NOT NULL
), pairs AS (
  SELECT LMK_KEY AS earlier, lead(LMK_KEY) OVER w AS later, lead(efficiency) OVER w - efficiency AS gain
  FROM c WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY d, LMK_KEY)
), advice AS (
  SELECT DISTINCT LMK_KEY, IMPROVEMENT_SUMMARY_TEXT AS advice FROM domestic_recommendations WHERE IMPROVEMENT_SUMMARY_TEXT <> ''
)
SELECT a.advice, count(*) AS advised, count(*) FILTER (WHERE b.advice IS NULL) AS gone,
  avg(gain) FILTER (WHERE b.advice IS NULL) AS gain_gone, avg(gain) FILTER (WHERE b.advice IS NOT NULL) AS gain_kept
FROM pairs JOIN advice a ON a.LMK_KEY = earlier LEFT JOIN advice b ON b.LMK_KEY = later AND b.advice = a.advice
WHERE later IS NOT NULL GROUP BY a.advice
"""
