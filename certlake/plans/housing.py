"""The state of the housing stock: what improvements would cost, and where homes stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL
from certlake.plans import publication
from certlake.plans.analytics import newest_domestic
from certlake.sources import tables

#: One amount in pounds, or a lower and an upper one.
COST = r"^£([0-9]+)(?:-£([0-9]+))?\z"
RATINGS = ["A", "B", "C", "D", "E", "F", "G"]
SQUARE_METRES = 10_000


def advice_costs(recommendations: DataFrame) -> DataFrame:
    """Per certificate: items of advice, those without an amount, and the sums of low and high costs."""
    text = F.translate("INDICATIVE_COST", " ,", "")
    low = F.regexp_extract(text, COST, 1).try_cast("long")
    high = F.coalesce(F.regexp_extract(text, COST, 2).try_cast("long"), low)
    priced = recommendations.select("LMK_KEY", low.alias("low"), high.alias("high"))
    return priced.groupBy("LMK_KEY").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("low").isNull()).alias("uncosted"),
        F.sum("low").alias("low"),
        F.sum("high").alias("high"),
    )


def retrofit_costs_frame(domestic: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Homes, their advice and its cost for each energy rating of the newest certificate."""
    homes = newest_domestic(domestic.select("UPRN", "LMK_KEY", "INSPECTION_DATE", "CURRENT_ENERGY_RATING"))
    rating = F.when(F.col("CURRENT_ENERGY_RATING").isin(RATINGS), F.col("CURRENT_ENERGY_RATING"))
    advised = homes.join(advice_costs(recommendations), "LMK_KEY", "left")
    total = {"items": "items", "uncosted": "uncosted", "low": "low_cost", "high": "high_cost"}
    return advised.groupBy(rating.alias("rating")).agg(
        F.count(F.lit(1)).alias("homes"),
        F.count("items").alias("advised_homes"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in total.items()),
    )


def retrofit_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the improvements advised for current E&W homes would cost, by rating."""
    return retrofit_costs_frame(
        tables.read_table(spark, source_dir, tables.DOMESTIC), tables.read_table(spark, source_dir, tables.RECOMMENDATIONS)
    )


def energy_map_frame(homes: DataFrame) -> DataFrame:
    """Published homes counted by grid square of 10 km.

    A home on the edge of two squares belongs to the eastern or northern one.
    """
    east, north = (F.floor(F.col(f"geometry.{axis}") / SQUARE_METRES) for axis in "xy")
    return homes.groupBy(east.alias("east"), north.alias("north")).agg(
        F.count(F.lit(1)).alias("homes"),
        F.avg("cur_ee").alias("mean_efficiency"),
        F.count_if(F.col("cur_rate").isin("A", "B", "C")).alias("rated_a_to_c"),
        F.count_if(F.startswith("fuel", F.lit("mains gas"))).alias("gas_homes"),
    )


def energy_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy performance and gas heating of GB homes per 10 km grid square."""
    return energy_map_frame(publication.gb_domestic(spark, source_dir))


# DuckDB SQL stating both results.
RETROFIT_COSTS_SQL = f"""
WITH newest AS (
  SELECT LMK_KEY, CASE WHEN CURRENT_ENERGY_RATING IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN CURRENT_ENERGY_RATING END AS rating
  FROM (SELECT {UPRN_KEY_SQL} AS key, * FROM domestic_certs) WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) = 1
), priced AS (
  SELECT LMK_KEY, string_split(translate(INDICATIVE_COST, ' ,', ''), '-') AS amounts,
    regexp_full_match(translate(INDICATIVE_COST, ' ,', ''), '£[0-9]+(-£[0-9]+)?') AS priced
  FROM domestic_recommendations
), advice AS (
  SELECT LMK_KEY, count(*) AS items, count(*) FILTER (WHERE priced IS NOT TRUE) AS uncosted,
    sum(CAST(amounts[1][2:] AS BIGINT)) FILTER (WHERE priced) AS low,
    sum(CAST(amounts[-1][2:] AS BIGINT)) FILTER (WHERE priced) AS high
  FROM priced GROUP BY LMK_KEY
)
SELECT rating, count(*) AS homes, count(items) AS advised_homes, coalesce(sum(items), 0) AS items,
  coalesce(sum(uncosted), 0) AS uncosted, coalesce(sum(low), 0) AS low_cost, coalesce(sum(high), 0) AS high_cost
FROM newest LEFT JOIN advice USING (LMK_KEY) GROUP BY rating
"""

ENERGY_MAP_SQL = f"""
SELECT CAST(floor(geometry.x / 10000) AS BIGINT) AS east, CAST(floor(geometry.y / 10000) AS BIGINT) AS north,
  count(*) AS homes, avg(cur_ee) AS mean_efficiency, count(*) FILTER (WHERE cur_rate IN ('A', 'B', 'C')) AS rated_a_to_c,
  count(*) FILTER (WHERE starts_with(fuel, 'mains gas')) AS gas_homes
FROM ({publication.GB_DOMESTIC_SQL}) GROUP BY ALL
"""
