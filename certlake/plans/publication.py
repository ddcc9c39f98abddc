"""Publish: the GB domestic and non-domestic tables under short names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.ages import age_band
from certlake.functions.publish import (
    publish_built_form,
    publish_element_rating,
    publish_fuel,
    publish_nondomestic_band,
    publish_rating,
    publish_solar,
    publish_tenure,
    publish_transaction,
    publish_window_description,
)
from certlake.operators.relational import align_to, union_registers
from certlake.plans import cleaning
from certlake.session import stage_dir
from certlake.sources import stage

# Clean domestic column -> published name, in published order.
DOMESTIC_PUBLISHED: dict[str, str] = {
    "UPRN": "UPRN",
    "ADDRESS1": "addr",
    "CURRENT_ENERGY_RATING": "cur_rate",
    "CURRENT_ENERGY_EFFICIENCY": "cur_ee",
    "POTENTIAL_ENERGY_EFFICIENCY": "per_ee",
    "INSPECTION_DATE": "INSPECTION_DATE",
    "BUILT_FORM": "b_type",
    "PROPERTY_TYPE": "p_type",
    "TENURE": "tenure",
    "CONSTRUCTION_AGE_BAND": "age",
    "TOTAL_FLOOR_AREA": "area",
    "MAIN_FUEL": "fuel",
    "MAINHEAT_DESCRIPTION": "heat_d",
    "GLAZED_TYPE": "g_type",
    "FLOOR_DESCRIPTION": "floor_d",
    "FLOOR_ENERGY_EFF": "floor_ee",
    "HOTWATER_DESCRIPTION": "water_d",
    "HOT_WATER_ENERGY_EFF": "water_ee",
    "WINDOWS_DESCRIPTION": "wind_d",
    "WINDOWS_ENERGY_EFF": "wind_ee",
    "WALLS_DESCRIPTION": "wall_d",
    "WALLS_ENERGY_EFF": "wall_ee",
    "ROOF_DESCRIPTION": "roof_d",
    "ROOF_ENERGY_EFF": "roof_ee",
    "MAINHEAT_ENERGY_EFF": "heat_ee",
    "MAINHEATCONT_DESCRIPTION": "con_d",
    "MAINHEATC_ENERGY_EFF": "con_ee",
    "LIGHTING_ENERGY_EFF": "light_ee",
    "PHOTO_SUPPLY": "pv",
    "SOLAR_WATER_HEATING_FLAG": "sol_wat",
    "geometry": "geometry",
}

NONDOMESTIC_PUBLISHED: dict[str, str] = {
    "UPRN": "UPRN",
    "ADDRESS1": "adr1",
    "ADDRESS2": "adr2",
    "ASSET_RATING": "rating",
    "PROPERTY_TYPE": "type",
    "ASSET_RATING_BAND": "band",
    "TRANSACTION_TYPE": "transaction",
    "FLOOR_AREA": "area",
    "INSPECTION_DATE": "INSPECTION_DATE",
    "MAIN_HEATING_FUEL": "fuel",
    "geometry": "geometry",
}

ELEMENT_PUBLISHED = ["floor_ee", "water_ee", "wind_ee", "wall_ee", "roof_ee", "heat_ee", "con_ee", "light_ee"]


def publish_names(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename by name (not by position), in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def with_inspection_year(df: DataFrame) -> DataFrame:
    """Replace INSPECTION_DATE by its calendar year ``year``."""
    return df.withColumn("year", F.year("INSPECTION_DATE").cast("int")).drop("INSPECTION_DATE")


def gb_domestic_frame(ew_clean: DataFrame, scot_clean: DataFrame) -> DataFrame:
    """Stack both clean domestic tables and harmonise them for publication.

    E&W is projected onto the Scottish columns first, dropping the E&W-only
    columns.  Flags are cast to text before stacking, since E&W holds
    booleans and Scotland text.
    """
    shared = [c for c in DOMESTIC_PUBLISHED if c in scot_clean.columns and c in ew_clean.columns]
    stacked = union_registers([align_to(ew_clean, shared), align_to(scot_clean, shared)])
    named = with_inspection_year(publish_names(stacked, {c: DOMESTIC_PUBLISHED[c] for c in shared}))
    return named.withColumns(
        {
            "cur_rate": publish_rating("cur_rate"),
            "b_type": publish_built_form("b_type"),
            "tenure": publish_tenure("tenure"),
            "age": age_band("age"),
            "area": F.bround("area", 0),
            # Both wordings of a home without heating.
            "fuel": F.replace(publish_fuel("fuel"), F.lit("no heating/hot-water system"), F.lit("none")),
            "heat_d": F.lower("heat_d"),
            "wind_d": publish_window_description("wind_d"),
            "water_d": F.lower("water_d"),
            "sol_wat": publish_solar("sol_wat"),
            **{c: publish_element_rating(c) for c in ELEMENT_PUBLISHED},
        }
    )


def gb_nondomestic_frame(ew_clean: DataFrame, scot_clean: DataFrame) -> DataFrame:
    """Stack both clean non-domestic tables (no deduplication) and harmonise."""
    stacked = union_registers([ew_clean, scot_clean])
    named = with_inspection_year(publish_names(stacked, NONDOMESTIC_PUBLISHED))
    return named.withColumns(
        {
            "band": publish_nondomestic_band("band"),
            "transaction": publish_transaction("transaction"),
            "fuel": F.lower("fuel"),
        }
    )


def _published_path(spark: SparkSession, name: str) -> str:
    return f"{stage_dir(spark)}/published/{name}"


def gb_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the published GB table from both clean domestic tables.

    A register is cleaned only if its files, the locations or the rules have
    changed since it was cleaned last.
    """
    frame = gb_domestic_frame(
        cleaning.current_domestic(spark, source_dir), cleaning.current_domestic_scotland(spark, source_dir)
    )
    return stage.stage_and_reload(frame, _published_path(spark, "gb_domestic"))


def gb_nondomestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean both non-domestic registers and write the published GB table."""
    frame = gb_nondomestic_frame(
        cleaning.clean_nondomestic(spark, source_dir), cleaning.clean_nondomestic_scotland(spark, source_dir)
    )
    return stage.stage_and_reload(frame, _published_path(spark, "gb_nondomestic"))


# DuckDB SQL stating the published GB non-domestic table.
GB_NONDOMESTIC_SQL = f"""
WITH stacked AS (
  SELECT * FROM ({cleaning.NEWEST_LOCATED_NONDOMESTIC_SQL})
  UNION ALL
  SELECT * FROM ({cleaning.NEWEST_LOCATED_SCOTTISH_NONDOMESTIC_SQL})
)
SELECT UPRN, ADDRESS1 AS adr1, ADDRESS2 AS adr2, ASSET_RATING AS rating, PROPERTY_TYPE AS type,
  CASE WHEN ASSET_RATING_BAND = 'Carbon Neu' THEN 'A+'
       WHEN ASSET_RATING_BAND = 'INVALID!' THEN NULL
       ELSE ASSET_RATING_BAND END AS band,
  replace(TRANSACTION_TYPE, '.', '') AS transaction,
  FLOOR_AREA AS area,
  lower(MAIN_HEATING_FUEL) AS fuel,
  geometry,
  CAST(year(INSPECTION_DATE) AS INTEGER) AS year
FROM stacked
"""


def _gb_domestic_sql() -> str:
    """DuckDB SQL stating the published GB domestic table: both cleaned
    registers (see ``cleaning.domestic_sql_parts``) stacked, renamed and
    harmonised."""
    parts = cleaning.domestic_sql_parts()
    located, ew, scot, with_dict = parts["located"], parts["ew"], parts["scot"], parts["with_dict"]
    ew_specs, scot_specs = parts["ew_specs"], parts["scot_specs"]
    shared = [c for c in DOMESTIC_PUBLISHED if c != "geometry"]
    body_cols = [c for c in shared if c != "UPRN"]
    ew_cols = ", ".join(f"n.{c}" for c in body_cols)
    fuel = "lower(fuel)"
    for a, b in [
        ("- this is for backwards compatibility only and should not be used", ""),
        ("to be used only when there is no heating/hot-water system or data is from a community network", "none"),
        ("to be used only when there is no heating/hot-water system", "none"),
        ("no heating/hot-water system or data is from a community network", "none"),
        ("appliances able to use ", ""), ("(not community)", ""), ("solid fuel: ", ""), ("gas: ", ""),
        ("electric", "electricity"), ("electricity: ", ""), ("oil: ", ""),
    ]:
        fuel = f"replace({fuel}, '{a}', '{b}')"
    levels = "('Very Good', 'Good', 'Average', 'Poor', 'Very Poor')"
    elements = ["floor_ee", "water_ee", "wind_ee", "wall_ee", "roof_ee", "heat_ee", "con_ee", "light_ee"]
    num_re = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    age_t = "CASE WHEN replace(age, 'England and Wales: ', '') NOT IN ('INVALID!', 'NO DATA!') THEN replace(age, 'England and Wales: ', '') END"
    bands = [(1899, "before 1900"), (1929, "1900-1929"), (1949, "1930-1949"), (1966, "1950-1966"),
             (1975, "1967-1975"), (1982, "1976-1982"), (1990, "1983-1990"), (1995, "1991-1995"),
             (2002, "1996-2002"), (2006, "2003-2006"), (2011, "2007-2011")]
    yr = f"(CASE WHEN regexp_full_match(trim({age_t}), '{num_re}') THEN TRY_CAST(trunc(TRY_CAST(trim({age_t}) AS DOUBLE)) AS INTEGER) END)"
    binned = f"(CASE WHEN {yr} IS NULL THEN {age_t} " + " ".join(
        f"WHEN {yr} <= {last} THEN '{label}'" for last, label in bands
    ) + " ELSE '2012 onwards' END)"
    aliases = [("before 1919", "before 1900"), ("1919-1929", "1900-1929"), ("1950-1964", "1950-1966"),
               ("1965-1975", "1967-1975"), ("1976-1983", "1976-1982"), ("1984-1991", "1983-1990"),
               ("1992-1998", "1991-1995"), ("1999-2002", "1996-2002"), ("2003-2007", "2003-2006"),
               ("2007 onwards", "2007-2011"), ("2008 onwards", "2007-2011")]
    age = f"(CASE {binned} " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in aliases) + f" ELSE {binned} END)"
    published = {DOMESTIC_PUBLISHED[c]: c for c in shared}
    out_cols = []
    for name in [DOMESTIC_PUBLISHED[c] for c in shared] + ["geometry"]:
        expr = name
        if name == "cur_rate":
            expr = "CASE WHEN cur_rate IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN cur_rate END"
        elif name == "b_type":
            expr = "CASE WHEN b_type <> 'NO DATA!' THEN b_type END"
        elif name == "tenure":
            expr = (
                "replace(lower(CASE WHEN tenure IN ('NO DATA!', 'Not defined - use in the case of a new dwelling "
                "for which the intended tenure in not known. It is not to be used for an existing dwelling') "
                "THEN 'unknown' ELSE tenure END), 'rental', 'rented')"
            )
        elif name == "age":
            expr = age
        elif name == "area":
            expr = "round_even(area, 0)"
        elif name == "fuel":
            expr = f"replace(trim({fuel}, ' ' || chr(9) || chr(13) || chr(10)), 'no heating/hot-water system', 'none')"
        elif name in ("heat_d", "water_d"):
            expr = f"lower({name})"
        elif name == "wind_d":
            expr = "lower(replace(wind_d, 'description: ', ''))"
        elif name == "sol_wat":
            expr = (
                "CASE WHEN sol_wat IN ('false', 'FALSE', 'N') THEN 'no' "
                "WHEN sol_wat IN ('true', 'TRUE', 'Y') THEN 'yes' ELSE sol_wat END"
            )
        elif name in elements:
            expr = f"CASE WHEN {name} IN {levels} THEN {name} END"
        elif name == "INSPECTION_DATE":
            continue
        out_cols.append(f"{expr} AS {name}")
    out_cols.append("CAST(year(INSPECTION_DATE) AS INTEGER) AS year")
    renamed = ", ".join(f"{c} AS {DOMESTIC_PUBLISHED[c]}" for c in shared) + ", geometry"
    return f"""
WITH RECURSIVE
{located},
{ew},
{scot},
stacked AS (
  SELECT {", ".join(shared)}, geometry FROM ({with_dict("ew", "ew_base", ew_specs, shared + ["geometry"])})
  UNION ALL
  SELECT {", ".join(shared)}, geometry FROM ({with_dict("scot", "scot_base", scot_specs, shared + ["geometry"])})
),
named AS (SELECT {renamed} FROM stacked)
SELECT {", ".join(out_cols)} FROM named
"""




GB_DOMESTIC_SQL = _gb_domestic_sql()
