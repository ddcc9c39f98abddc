"""Where heat networks and gas or heat-pump connections would pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL
from certlake.operators.places import near_totals, nearest_place, write_by_place
from certlake.operators.relational import keep_located
from certlake.plans import cleaning
from certlake.plans.analytics import newest_domestic
from certlake.session import stage_dir
from certlake.sources import stage, tables

NEAR_METRES = 2_000


def heat_sites_frame(buildings: DataFrame, homes: DataFrame) -> DataFrame:
    """Public buildings with their heat use and the homes within 2 km along both axes.

    ``buildings`` and ``homes`` are clean tables with x and y.
    """
    sites = buildings.select("UPRN", F.col("ANNUAL_THERMAL_FUEL_USAGE").alias("thermal_use"), "x", "y")
    totals = {
        "homes": F.lit(1),
        "electric_homes": F.startswith("MAIN_FUEL", F.lit("electric")).cast("long"),
        "floor_area": F.coalesce("TOTAL_FLOOR_AREA", F.lit(0.0)),
    }
    found = near_totals(sites, homes, "UPRN", NEAR_METRES, totals)
    return found.select("UPRN", "thermal_use", F.col("homes").cast("long"), F.col("electric_homes").cast("long"), F.col("floor_area").cast("double"))


def heat_network_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the homes around every public building.

    The located homes are stored by place, so that a map window of them can be read
    alone (``operators.places.read_window``).
    """
    place = [F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y")]
    path = f"{stage_dir(spark)}/published/homes_by_place"
    homes = cleaning.current_domestic(spark, source_dir).select("UPRN", "MAIN_FUEL", "TOTAL_FLOOR_AREA", *place)
    version = write_by_place(homes, path)
    buildings = cleaning.clean_display(spark, source_dir).select("*", *place)
    return heat_sites_frame(buildings, stage.read_stage(spark, path, version))


def off_gas_frame(certificates: DataFrame, locations: DataFrame) -> DataFrame:
    """Homes without mains gas and the nearest home that has it.

    The newest certificate tells; a home whose flag is neither Y nor N counts as neither.
    """
    homes = newest_domestic(certificates.select("UPRN", "LMK_KEY", "INSPECTION_DATE", "MAINS_GAS_FLAG"))
    homes = keep_located(homes.where(F.col("MAINS_GAS_FLAG").isin("Y", "N")), locations)
    homes = homes.select("UPRN", "MAINS_GAS_FLAG", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))
    without = homes.where("MAINS_GAS_FLAG = 'N'").drop("MAINS_GAS_FLAG")
    nearest = nearest_place(without, homes.where("MAINS_GAS_FLAG = 'Y'").select(F.col("UPRN").alias("id"), "x", "y"))
    return without.join(nearest, ["x", "y"]).select("UPRN", "metres", F.col("id").alias("nearest_uprn"))


def off_gas_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find how far each E&W home without mains gas is from one that has it."""
    return off_gas_frame(tables.read_table(spark, source_dir, tables.DOMESTIC), tables.read_table(spark, source_dir, tables.LOCATIONS))


# DuckDB SQL stating the heat network sites.
HEAT_SITES_SQL = f"""
WITH homes AS (SELECT geometry.x AS x, geometry.y AS y, MAIN_FUEL, TOTAL_FLOOR_AREA FROM ({cleaning.CLEAN_DOMESTIC_SQL})),
buildings AS (SELECT UPRN, ANNUAL_THERMAL_FUEL_USAGE AS thermal_use, geometry.x AS x, geometry.y AS y FROM ({cleaning.CLEAN_DISPLAY_SQL}))
SELECT b.UPRN, any_value(thermal_use) AS thermal_use, count(h.x) AS homes, count(*) FILTER (WHERE starts_with(MAIN_FUEL, 'electric')) AS electric_homes,
  coalesce(sum(TOTAL_FLOOR_AREA), 0) AS floor_area
FROM buildings b LEFT JOIN homes h ON abs(h.x - b.x) <= {NEAR_METRES} AND abs(h.y - b.y) <= {NEAR_METRES} GROUP BY b.UPRN
"""

# The distance only: of several homes at one distance, any may be named.
OFF_GAS_DISTANCES_SQL = f"""
WITH newest AS (
  SELECT key, MAINS_GAS_FLAG AS gas FROM (SELECT {UPRN_KEY_SQL} AS key, * FROM domestic_certs) WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) = 1
), homes AS (
  SELECT key, gas, geometry.x AS x, geometry.y AS y FROM newest JOIN uprn_locations ON uprn = key WHERE geometry.x IS NOT NULL AND geometry.y IS NOT NULL
)
SELECT a.key AS UPRN, min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS metres
FROM homes a LEFT JOIN homes b ON b.gas = 'Y' WHERE a.gas = 'N' GROUP BY a.key
"""
