"""Group E&W homes into buildings through their building reference numbers.

An assessor's building reference usually stays with one property, but
certificates of neighbouring flats, or a property whose reference changed,
link keys together; following those links transitively gives buildings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL, parse_uprn
from certlake.operators.graph import connected_keys, with_group_size
from certlake.sources import tables


def building_groups(certificates: DataFrame) -> DataFrame:
    """``(UPRN, group_id, group_size)`` for every keyed E&W home."""
    links = certificates.select(
        parse_uprn(F.col("UPRN")).alias("UPRN"), F.col("BUILDING_REFERENCE_NUMBER").alias("BRN")
    )
    groups = connected_keys(links, "UPRN", "BRN")
    return with_group_size(groups).select("UPRN", "group_id", F.col("group_size").cast("long"))


def link_building_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homes grouped into buildings through shared building references."""
    return building_groups(tables.read_table(spark, source_dir, tables.DOMESTIC))


# DuckDB SQL stating the groups: reachability between keys by brute force.
BUILDING_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT {UPRN_KEY_SQL} AS u, BUILDING_REFERENCE_NUMBER AS b FROM domestic_certs
), keys AS (
  SELECT DISTINCT u FROM links WHERE u IS NOT NULL
), pairs AS (
  SELECT u AS a, u AS c FROM keys
  UNION
  SELECT l1.u, l2.u FROM links l1 JOIN links l2 ON l1.b = l2.b
  WHERE l1.u IS NOT NULL AND l2.u IS NOT NULL
), reach(a, c) AS (
  SELECT a, c FROM pairs
  UNION
  SELECT r.a, p.c FROM reach r JOIN pairs p ON p.a = r.c
)
SELECT a AS UPRN, min(c) AS group_id, count(DISTINCT c) AS group_size FROM reach GROUP BY a
"""
