"""Property-level analytics over the registers.

Each job aggregates with map-side partial aggregation; none gathers a
property's certificates into one task, so a key holding a large share of
all certificates costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL, parse_uprn
from certlake.functions.ages import age_band
from certlake.functions.publish import publish_fuel
from certlake.operators.relational import keep_located, latest_per_key
from certlake.sources import tables

# Registers of the distinct-count sketch, as a power of two.  2^16 have a standard
# error of 0.4%, so the 2% bound holds at five of them; a sketch of few keys
# stores just those.
DISTINCT_REGISTER_BITS = 16
# Accuracy of the quantile sketch: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, source_dir, name)


def keyed_domestic(domestic: DataFrame) -> DataFrame:
    """Domestic certificates with the text key parsed; null keys dropped."""
    return domestic.withColumn("UPRN", parse_uprn(F.col("UPRN"))).where(F.col("UPRN").isNotNull())


def newest_domestic(domestic: DataFrame) -> DataFrame:
    """Newest domestic certificate per key (latest inspection, lowest id on ties)."""
    return latest_per_key(keyed_domestic(domestic), "UPRN", "INSPECTION_DATE", ties=["LMK_KEY"])


def located_fuel_counts_frame(domestic: DataFrame, locations: DataFrame) -> DataFrame:
    newest = newest_domestic(domestic.select("UPRN", "LMK_KEY", "INSPECTION_DATE", "MAIN_FUEL"))
    homes = keep_located(newest, locations)
    return homes.groupBy(publish_fuel("MAIN_FUEL").alias("fuel")).agg(F.count(F.lit(1)).alias("properties"))


def located_fuel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many located E&W homes currently use each (published) main fuel."""
    return located_fuel_counts_frame(
        _read(spark, source_dir, tables.DOMESTIC), _read(spark, source_dir, tables.LOCATIONS)
    )


def rating_band_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates per lodgement year and raw current rating band."""
    certs = _read(spark, source_dir, tables.DOMESTIC).select(
        "LMK_KEY",
        F.year("LODGEMENT_DATE").cast("int").alias("year"),
        F.col("CURRENT_ENERGY_RATING").alias("band"),
    )
    return certs.distinct().groupBy("year", "band").agg(F.count(F.lit(1)).alias("certificates"))


def property_history_frame(domestic: DataFrame) -> DataFrame:
    """Per home: certificate count, date range, first and newest efficiency.

    Certificates are deduplicated first (a shuffle on the whole row, which
    spreads even a key holding a large share of all rows); every measure
    after that is a grouped aggregate that combines partially on the map
    side.  The earliest and newest dated certificates are found with
    ``min``/``max`` over ``(date, id, efficiency)`` structs; the newest uses
    the negated id so that ties go to the lowest.
    """
    certs = keyed_domestic(
        domestic.select("UPRN", "LMK_KEY", "INSPECTION_DATE", "CURRENT_ENERGY_EFFICIENCY")
    ).distinct()
    dated = F.col("INSPECTION_DATE").isNotNull()
    first = F.min(F.when(dated, F.struct("INSPECTION_DATE", "LMK_KEY", "CURRENT_ENERGY_EFFICIENCY")))
    last = F.max(
        F.when(dated, F.struct("INSPECTION_DATE", (-F.col("LMK_KEY")).alias("neg_id"), "CURRENT_ENERGY_EFFICIENCY"))
    )
    history = certs.groupBy("UPRN").agg(
        F.count(F.lit(1)).alias("certificates"),
        F.min("INSPECTION_DATE").alias("first_date"),
        F.max("INSPECTION_DATE").alias("last_date"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return history.select(
        "UPRN",
        "certificates",
        "first_date",
        "last_date",
        F.col("_first.CURRENT_ENERGY_EFFICIENCY").alias("first_eff"),
        F.col("_last.CURRENT_ENERGY_EFFICIENCY").alias("last_eff"),
        (F.col("_last.CURRENT_ENERGY_EFFICIENCY") - F.col("_first.CURRENT_ENERGY_EFFICIENCY")).alias("change"),
    )


def property_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate history per E&W home."""
    return property_history_frame(_read(spark, source_dir, tables.DOMESTIC))


def recommendations_for_current_homes_frame(domestic: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per recommendation text: homes whose newest certificate carries it,
    and the number of such recommendation rows.

    Counting per ``(summary, home)`` first shuffles on both columns, so a
    recommendation given to most homes is still counted across many tasks;
    the per-summary totals then combine partially.
    """
    newest = newest_domestic(domestic.select("UPRN", "LMK_KEY", "INSPECTION_DATE")).select("UPRN", "LMK_KEY")
    advice = newest.join(recommendations.select("LMK_KEY", "IMPROVEMENT_SUMMARY_TEXT"), "LMK_KEY")
    per_home = advice.groupBy(F.col("IMPROVEMENT_SUMMARY_TEXT").alias("summary"), "UPRN").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_home.groupBy("summary").agg(
        F.count(F.lit(1)).alias("homes"), F.sum("n").cast("long").alias("items")
    )


def recommendations_for_current_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Improvement advice on each home's newest certificate, by recommendation."""
    return recommendations_for_current_homes_frame(
        _read(spark, source_dir, tables.DOMESTIC), _read(spark, source_dir, tables.RECOMMENDATIONS)
    )


def efficiency_by_age_band_frame(domestic: DataFrame) -> DataFrame:
    """Per published age band and property type, over each home's newest
    certificate: homes, and mean current and potential efficiency (rounded
    to 6 decimals).  Aggregates combine partially, so a band holding most
    homes is summed across many tasks."""
    newest = newest_domestic(
        domestic.select(
            "UPRN", "LMK_KEY", "INSPECTION_DATE", "CONSTRUCTION_AGE_BAND", "PROPERTY_TYPE",
            "CURRENT_ENERGY_EFFICIENCY", "POTENTIAL_ENERGY_EFFICIENCY",
        )
    )
    return newest.groupBy(age_band(F.col("CONSTRUCTION_AGE_BAND")).alias("age"), "PROPERTY_TYPE").agg(
        F.count(F.lit(1)).alias("homes"),
        F.round(F.avg("CURRENT_ENERGY_EFFICIENCY"), 6).alias("current_efficiency"),
        F.round(F.avg("POTENTIAL_ENERGY_EFFICIENCY"), 6).alias("potential_efficiency"),
    )


def efficiency_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """How efficient current E&W homes are by construction age and type."""
    return efficiency_by_age_band_frame(_read(spark, source_dir, tables.DOMESTIC))


def _copies(df: DataFrame, register: str, id_col: str) -> DataFrame:
    counted = df.groupBy(F.col(id_col).cast("string").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(F.lit(register).alias("register"), "id", "copies")


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates delivered more than once in a register snapshot."""
    return (
        _copies(_read(spark, source_dir, tables.DOMESTIC), "domestic", "LMK_KEY")
        .unionByName(_copies(_read(spark, source_dir, tables.NONDOMESTIC), "nondomestic", "LMK_KEY"))
        .unionByName(
            _copies(_read(spark, source_dir, tables.SCOT_DOMESTIC), "scotland", "REPORT_REFERENCE_NUMBER")
        )
    )


def register_keys(spark: SparkSession, source_dir: str, registers: list[str]) -> DataFrame:
    """``(register, key, ...)`` property keys of the named registers.

    E&W domestic keys are parsed from text, Scottish keys are OSG_UPRN, the
    others UPRN.  Null keys are dropped.  Lodgement time rides along.
    """
    specs = {
        "domestic": (tables.DOMESTIC, parse_uprn(F.col("UPRN")), F.col("LODGEMENT_DATE")),
        "nondomestic": (tables.NONDOMESTIC, F.col("UPRN").cast("long"), F.col("LODGEMENT_DATE")),
        "scot_domestic": (tables.SCOT_DOMESTIC, F.col("OSG_UPRN").cast("long"), F.col("LODGEMENT_DATE")),
        "scot_nondomestic": (tables.SCOT_NONDOMESTIC, F.col("OSG_UPRN").cast("long"), F.col("LODGEMENT_DATE")),
        "display": (tables.DISPLAY, F.col("UPRN").cast("long"), F.to_date("LODGEMENT_DATETIME")),
    }
    out = None
    for register in registers:
        name, key, lodged = specs[register]
        part = _read(spark, source_dir, name).select(
            F.lit(register).alias("register"), key.alias("key"), lodged.alias("lodged")
        )
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("key").isNotNull())


def unlocated_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per register: distinct keys, keys absent from the lookup, keys with an empty point."""
    keys = register_keys(
        spark, source_dir, ["domestic", "nondomestic", "scot_domestic", "scot_nondomestic", "display"]
    ).select("register", "key").distinct()
    lookup = _read(spark, source_dir, tables.LOCATIONS).select(
        F.col("uprn").alias("key"),
        (F.col("geometry").isNull() | F.col("geometry.x").isNull() | F.col("geometry.y").isNull()).alias("_empty"),
        F.lit(True).alias("_found"),
    )
    joined = keys.join(lookup, "key", "left")
    return joined.groupBy("register").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count(F.when(F.col("_found").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty"),
    )


def _certificates_per_key(keys: DataFrame, name: str) -> DataFrame:
    """Distinct certificates per key: deduplicate ``(key, id)`` pairs (a
    shuffle on both), then count per key with map-side partial counts."""
    return keys.distinct().groupBy("UPRN").agg(F.count(F.lit(1)).alias(name))


def mixed_use_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties holding both domestic and non-domestic E&W certificates."""
    dom = _certificates_per_key(
        keyed_domestic(_read(spark, source_dir, tables.DOMESTIC).select("UPRN", "LMK_KEY")), "domestic_certs"
    )
    nondom = _certificates_per_key(
        _read(spark, source_dir, tables.NONDOMESTIC)
        .where(F.col("UPRN").isNotNull())
        .select(F.col("UPRN").cast("long").alias("UPRN"), "LMK_KEY"),
        "nondomestic_certs",
    )
    return dom.join(nondom, "UPRN")


def operational_vs_asset_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest operational rating of each public building against its newest asset rating."""
    display = latest_per_key(
        _read(spark, source_dir, tables.DISPLAY).where(F.col("UPRN").isNotNull()),
        "UPRN", "INSPECTION_DATE", ties=["LMK_KEY"],
    ).select(
        "UPRN",
        F.col("CURRENT_OPERATIONAL_RATING").alias("operational"),
        F.col("OPERATIONAL_RATING_BAND").alias("operational_band"),
    )
    asset = latest_per_key(
        _read(spark, source_dir, tables.NONDOMESTIC).where(F.col("UPRN").isNotNull()),
        "UPRN", "INSPECTION_DATE", ties=["LMK_KEY"],
    ).select("UPRN", F.col("ASSET_RATING").alias("asset"), F.col("ASSET_RATING_BAND").alias("asset_band"))
    both = display.join(asset, "UPRN")
    return both.select(
        "UPRN", "operational", "asset", "operational_band", "asset_band",
        (F.col("operational") - F.col("asset")).alias("gap"),
    )


def approx_distinct_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct properties per register and lodgement year (HyperLogLog)."""
    keys = register_keys(spark, source_dir, ["domestic", "nondomestic", "display"])
    return keys.groupBy("register", F.year("lodged").cast("int").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", DISTINCT_REGISTER_BITS)).alias("properties")
    )


def floor_area_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of floor area per property type, with exact counts."""
    certs = (
        _read(spark, source_dir, tables.DOMESTIC)
        .select("LMK_KEY", "PROPERTY_TYPE", "TOTAL_FLOOR_AREA")
        .where(F.col("TOTAL_FLOOR_AREA").isNotNull())
        .distinct()
    )
    q = F.percentile_approx("TOTAL_FLOOR_AREA", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = certs.groupBy("PROPERTY_TYPE").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "PROPERTY_TYPE",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "n",
    )


# DuckDB SQL stating what the analytics jobs return.

_NEWEST_DOMESTIC_SQL = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
    FROM (SELECT {UPRN_KEY_SQL} AS key, * FROM domestic_certs) WHERE key IS NOT NULL
  ) WHERE rn = 1
"""

LOCATED_FUEL_COUNTS_SQL = f"""
WITH homes AS (
  SELECT n.MAIN_FUEL FROM ({_NEWEST_DOMESTIC_SQL}) n
  JOIN uprn_locations l ON l.uprn = n.key
  WHERE l.geometry.x IS NOT NULL AND l.geometry.y IS NOT NULL
)
SELECT trim(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      lower(MAIN_FUEL),
      '- this is for backwards compatibility only and should not be used', ''),
      'to be used only when there is no heating/hot-water system or data is from a community network', 'none'),
      'to be used only when there is no heating/hot-water system', 'none'),
      'no heating/hot-water system or data is from a community network', 'none'),
      'appliances able to use ', ''),
      '(not community)', ''),
      'solid fuel: ', ''),
      'gas: ', ''),
      'electric', 'electricity'),
      'electricity: ', ''),
      'oil: ', ''),
    ' ' || chr(9) || chr(13) || chr(10)) AS fuel,
  count(*) AS properties
FROM homes GROUP BY 1
"""

RATING_BAND_BY_YEAR_SQL = """
SELECT CAST(year(LODGEMENT_DATE) AS INTEGER) AS year, CURRENT_ENERGY_RATING AS band, count(*) AS certificates
FROM (SELECT DISTINCT LMK_KEY, LODGEMENT_DATE, CURRENT_ENERGY_RATING FROM domestic_certs)
GROUP BY 1, 2
"""

PROPERTY_HISTORY_SQL = f"""
WITH c AS (
  SELECT DISTINCT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE, CURRENT_ENERGY_EFFICIENCY FROM domestic_certs
), k AS (SELECT * FROM c WHERE key IS NOT NULL),
firsts AS (
  SELECT key, CURRENT_ENERGY_EFFICIENCY AS eff FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE, LMK_KEY) AS rn
    FROM k WHERE INSPECTION_DATE IS NOT NULL) WHERE rn = 1
), lasts AS (
  SELECT key, CURRENT_ENERGY_EFFICIENCY AS eff FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC, LMK_KEY) AS rn
    FROM k WHERE INSPECTION_DATE IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT key, count(DISTINCT LMK_KEY) AS certificates, min(INSPECTION_DATE) AS first_date,
         max(INSPECTION_DATE) AS last_date
  FROM k GROUP BY key
)
SELECT g.key AS UPRN, g.certificates, g.first_date, g.last_date, f.eff AS first_eff, l.eff AS last_eff,
       l.eff - f.eff AS change
FROM g LEFT JOIN firsts f ON f.key = g.key LEFT JOIN lasts l ON l.key = g.key
"""

RECOMMENDATIONS_FOR_CURRENT_HOMES_SQL = f"""
SELECT r.IMPROVEMENT_SUMMARY_TEXT AS summary, count(DISTINCT n.key) AS homes, count(*) AS items
FROM ({_NEWEST_DOMESTIC_SQL}) n JOIN domestic_recommendations r ON r.LMK_KEY = n.LMK_KEY
GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'domestic' AS register, CAST(LMK_KEY AS VARCHAR) AS id, count(*) AS copies
FROM domestic_certs GROUP BY LMK_KEY HAVING count(*) > 1
UNION ALL
SELECT 'nondomestic', CAST(LMK_KEY AS VARCHAR), count(*) FROM nondom_certs GROUP BY LMK_KEY HAVING count(*) > 1
UNION ALL
SELECT 'scotland', REPORT_REFERENCE_NUMBER, count(*) FROM scot_domestic_certs
GROUP BY REPORT_REFERENCE_NUMBER HAVING count(*) > 1
"""

UNLOCATED_PROPERTIES_SQL = f"""
WITH keys AS (
  SELECT DISTINCT 'domestic' AS register, {UPRN_KEY_SQL} AS key FROM domestic_certs
  UNION SELECT 'nondomestic', UPRN FROM nondom_certs
  UNION SELECT 'scot_domestic', OSG_UPRN FROM scot_domestic_certs
  UNION SELECT 'scot_nondomestic', OSG_UPRN FROM scot_nondom_certs
  UNION SELECT 'display', UPRN FROM display_certs
)
SELECT k.register, count(*) AS properties,
  count(*) FILTER (WHERE l.uprn IS NULL) AS missing,
  count(*) FILTER (WHERE l.uprn IS NOT NULL AND (l.geometry.x IS NULL OR l.geometry.y IS NULL)) AS empty
FROM keys k LEFT JOIN uprn_locations l ON l.uprn = k.key
WHERE k.key IS NOT NULL
GROUP BY k.register
"""

MIXED_USE_PROPERTIES_SQL = f"""
WITH d AS (
  SELECT key, count(DISTINCT LMK_KEY) AS domestic_certs
  FROM (SELECT {UPRN_KEY_SQL} AS key, LMK_KEY FROM domestic_certs) WHERE key IS NOT NULL GROUP BY key
), n AS (
  SELECT UPRN AS key, count(DISTINCT LMK_KEY) AS nondomestic_certs FROM nondom_certs
  WHERE UPRN IS NOT NULL GROUP BY UPRN
)
SELECT d.key AS UPRN, d.domestic_certs, n.nondomestic_certs FROM d JOIN n ON n.key = d.key
"""

OPERATIONAL_VS_ASSET_RATING_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
    FROM display_certs WHERE UPRN IS NOT NULL) WHERE rn = 1
), a AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
    FROM nondom_certs WHERE UPRN IS NOT NULL) WHERE rn = 1
)
SELECT d.UPRN, d.CURRENT_OPERATIONAL_RATING AS operational, a.ASSET_RATING AS asset,
       d.OPERATIONAL_RATING_BAND AS operational_band, a.ASSET_RATING_BAND AS asset_band,
       d.CURRENT_OPERATIONAL_RATING - a.ASSET_RATING AS gap
FROM d JOIN a ON a.UPRN = d.UPRN
"""

def _efficiency_by_age_band_sql() -> str:
    from certlake.plans.columns import AGE_BANDS_SQL

    return f"""
WITH ages AS (SELECT * FROM ({AGE_BANDS_SQL})), n AS ({_NEWEST_DOMESTIC_SQL})
SELECT a.output AS age, n.PROPERTY_TYPE, count(*) AS homes,
       round(avg(n.CURRENT_ENERGY_EFFICIENCY), 6) AS current_efficiency,
       round(avg(n.POTENTIAL_ENERGY_EFFICIENCY), 6) AS potential_efficiency
FROM n LEFT JOIN ages a ON a.input = n.CONSTRUCTION_AGE_BAND
GROUP BY 1, 2
"""


EFFICIENCY_BY_AGE_BAND_SQL = _efficiency_by_age_band_sql()
