"""Import: type the raw registers and land them in the raw stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from certlake.functions.convert import flags_to_boolean, null_markers, truncate_to_int
from certlake.operators.relational import drop_columns, union_registers
from certlake.session import stage_dir
from certlake.sources import stage, tables
from certlake.sources.archive import ARCHIVE_COLUMN, MEMBER_COLUMN, read_zipped_csv
from certlake.sources.csv import read_text_csv, type_by_values, type_columns

# Columns the domestic registers carry but the data products never use.
DOMESTIC_UNUSED = ["CONSTITUENCY", "CONSTITUENCY_LABEL", "ADDRESS"]
# Columns the non-domestic and display registers carry but never use.
NONDOMESTIC_UNUSED = [
    "CONSTITUENCY",
    "CONSTITUENCY_LABEL",
    "ADDRESS",
    "COUNTY",
    "LOCAL_AUTHORITY",
    "LOCAL_AUTHORITY_LABEL",
    "POSTTOWN",
]

# E&W Y/N flags, converted to booleans.
DOMESTIC_FLAGS = ["MAINS_GAS_FLAG", "FLAT_TOP_STOREY", "SOLAR_WATER_HEATING_FLAG"]

# E&W numeric text whose decimals are entry errors: cut toward zero to int.
DOMESTIC_TRUNCATED = [
    "ENERGY_CONSUMPTION_POTENTIAL",
    "LIGHTING_COST_CURRENT",
    "LIGHTING_COST_POTENTIAL",
    "HEATING_COST_CURRENT",
    "HEATING_COST_POTENTIAL",
    "HOT_WATER_COST_CURRENT",
    "HOT_WATER_COST_POTENTIAL",
    "MAIN_HEATING_CONTROLS",
]

_ELEMENTS = ["ROOF", "HOT_WATER", "MAINHEAT", "MAINHEATC", "LIGHTING", "WINDOWS", "WALLS", "SHEATING"]

# E&W marker values that mean "no value", per column (exact, case-sensitive).
DOMESTIC_MARKERS: dict[str, list[str]] = {
    "MAIN_HEATING_CONTROLS": ["%%MAINHEATCONTROL%%"],
    "FLOOR_LEVEL": ["NO DATA!", "NODATA!"],
    "ENERGY_TARIFF": ["NO DATA!", "INVALID!"],
    "GLAZED_TYPE": ["NO DATA!", "INVALID!"],
    "MAIN_FUEL": ["NO DATA!", "INVALID!"],
    "GLAZED_AREA": ["NO DATA!"],
    "MECHANICAL_VENTILATION": ["NO DATA!"],
    "FLOOR_ENERGY_EFF": ["NO DATA!", "N/A"],
    "FLOOR_ENV_EFF": ["NO DATA!", "N/A"],
    "CURRENT_ENERGY_RATING": ["INVALID!"],
    "POTENTIAL_ENERGY_RATING": ["INVALID!"],
    **{f"{e}_{kind}_EFF": ["N/A"] for e in _ELEMENTS for kind in ("ENERGY", "ENV")},
}

# Scottish marker values: no data, and "N/A" once, twice or three times for
# buildings described in parts.
SCOTTISH_MARKERS = ["NO DATA!", "N/A", "N/A | N/A", "N/A | N/A | N/A"]
_SCOT_ELEMENTS = ["ROOF", "HOT_WATER", "MAINHEAT", "MAINHEATC", "LIGHTING", "WINDOWS", "WALL", "SHEATING"]
SCOTTISH_MARKER_COLUMNS = ["FLOOR_ENERGY_EFF"] + [
    f"{e}_{kind}_EFF" for e in _SCOT_ELEMENTS for kind in ("ENERGY", "ENV")
]
SCOTTISH_DOMESTIC_MARKERS = {
    **dict.fromkeys(SCOTTISH_MARKER_COLUMNS, SCOTTISH_MARKERS),
    "MULTIPLE_GLAZING_TYPE": DOMESTIC_MARKERS["GLAZED_TYPE"],
}
SCOTTISH_TRUNCATED = ["WIND_TURBINES_COUNT", "OPEN_FIREPLACES_COUNT"]


def without_markers(raw: DataFrame, scottish: bool = False) -> DataFrame:
    """A domestic register as delivered, with its marker values made null."""
    markers = SCOTTISH_DOMESTIC_MARKERS if scottish else DOMESTIC_MARKERS
    return raw.withColumns({c: null_markers(F.col(c), markers[c]) for c in raw.columns if c in markers})


def type_domestic(raw: DataFrame) -> DataFrame:
    """Typed E&W domestic register (one output row per input row).

    Unused columns are dropped; flags become booleans (an unknown flag value
    stops the job); decimal-error numbers are cut to int; markers are null.
    All conversions are one projection, so the scan streams straight into
    the write.
    """
    df = drop_columns(raw, DOMESTIC_UNUSED)
    exprs = {}
    for c in df.columns:
        expr = F.col(c)
        if c in DOMESTIC_MARKERS:
            expr = null_markers(expr, DOMESTIC_MARKERS[c])
        if c in DOMESTIC_FLAGS:
            expr = flags_to_boolean(expr, c)
        if c in DOMESTIC_TRUNCATED:
            expr = truncate_to_int(expr)
        if c in DOMESTIC_MARKERS or c in DOMESTIC_FLAGS or c in DOMESTIC_TRUNCATED:
            exprs[c] = expr
    return df.withColumns(exprs)


def type_domestic_scotland(raw: DataFrame) -> DataFrame:
    """Scottish domestic register: counts cut to int, markers null, flags text."""
    df = drop_columns(raw, DOMESTIC_UNUSED)
    exprs = {c: truncate_to_int(c) for c in SCOTTISH_TRUNCATED if c in df.columns}
    exprs.update(
        {c: null_markers(c, SCOTTISH_MARKERS) for c in SCOTTISH_MARKER_COLUMNS if c in df.columns}
    )
    return df.withColumns(exprs)


def type_nondomestic(raw: DataFrame) -> DataFrame:
    """E&W non-domestic or display register with unused columns dropped."""
    return drop_columns(raw, NONDOMESTIC_UNUSED)


def stack_files(frames: list[DataFrame]) -> DataFrame:
    """Stack register files by name; a file lacking a column gives null there."""
    return union_registers(frames, allow_missing=True)


def _raw_path(spark: SparkSession, name: str) -> str:
    return f"{stage_dir(spark)}/raw/{name}"


def _store_and_report(spark: SparkSession, typed: DataFrame, name: str) -> DataFrame:
    """Store a typed register; its empty columns, noticed while writing, go to a report."""
    filled = Observation()
    counted = typed.observe(filled, *(F.count(F.col(f"`{c}`")).alias(c) for c in typed.columns))
    stored = stage.stage_and_reload(counted, _raw_path(spark, name))
    # A task that runs again may count twice, but never makes an empty column look filled.
    empty = [(c,) for c, n in filled.get.items() if n == 0]
    stage.write_stage(spark.createDataFrame(empty, "column_name string"), f"{stage_dir(spark)}/reports/{name}_empty_columns")
    return stored


# Declared types of the E&W domestic extract's columns; the rest stay text.
DOMESTIC_TYPES: dict[str, str] = {
    "LMK_KEY": "bigint",
    "BUILDING_REFERENCE_NUMBER": "bigint",
    "EXTENSION_COUNT": "int",
    "NUMBER_HABITABLE_ROOMS": "int",
    "NUMBER_HEATED_ROOMS": "int",
    "NUMBER_OPEN_FIREPLACES": "int",
    "WIND_TURBINE_COUNT": "int",
    "MULTI_GLAZE_PROPORTION": "double",
    "LOW_ENERGY_LIGHTING": "int",
    "FLOOR_HEIGHT": "double",
    "CURRENT_ENERGY_EFFICIENCY": "int",
    "POTENTIAL_ENERGY_EFFICIENCY": "int",
    "ENVIRONMENT_IMPACT_CURRENT": "int",
    "ENERGY_CONSUMPTION_CURRENT": "int",
    "CO2_EMISSIONS_CURRENT": "double",
    "TOTAL_FLOOR_AREA": "double",
    "INSPECTION_DATE": "date",
    "LODGEMENT_DATE": "date",
    "LODGEMENT_DATETIME": "timestamp_ntz",
}


def import_domestic_archives(spark: SparkSession, folder: str, member: str = r"(^|/)certificates\.csv$") -> DataFrame:
    """Type the E&W domestic register straight from its zipped CSV extract."""
    text = read_zipped_csv(spark, folder, member).drop(ARCHIVE_COLUMN, MEMBER_COLUMN)
    typed = type_domestic(type_columns(text, DOMESTIC_TYPES))
    return _store_and_report(spark, typed, "domestic")


def import_domestic_scotland_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stack and type the Scottish domestic files (title on line 1, header on line 2)."""
    text = read_zipped_csv(spark, folder, header_line=2).drop(MEMBER_COLUMN)
    return _store_and_report(spark, type_domestic_scotland(text.withColumnRenamed(ARCHIVE_COLUMN, "source_file")), "scot_domestic")


def load_export(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files whose types nobody declared into the raw stage.

    Returns the stored table and a report: column_name, type and filled, the number of
    rows with a value.
    """
    typed, report = type_by_values(read_text_csv(spark, path, multiLine="true"))
    return stage.stage_and_reload(typed, _raw_path(spark, f"{name}_export")), report


# Declared types of the Scottish domestic exports; the rest stay text.
SCOTTISH_TYPES: dict[str, str] = {
    "OSG_UPRN": "bigint",
    "PROPERTY_UPRN": "bigint",
    "CURRENT_ENERGY_EFFICIENCY_RATING": "int",
    "POTENTIAL_ENERGY_EFFICIENCY_RATING": "int",
    "DATE_OF_ASSESSMENT": "date",
    "LODGEMENT_DATE": "date",
    "TOTAL_FLOOR_AREA_M2": "double",
}


def load_scottish_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the exports of a zipped Scottish delivery with their types, otherwise unchanged.

    Each export has a title on line 1 and its header on line 2; the order of
    columns may differ.  The table is stored in the raw stage.
    """
    text = read_zipped_csv(spark, folder, header_line=2).drop(ARCHIVE_COLUMN, MEMBER_COLUMN)
    return stage.stage_and_reload(type_columns(text, SCOTTISH_TYPES), _raw_path(spark, "scot_domestic_delivery"))


def import_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the E&W domestic register, store it raw, report empty columns."""
    typed = type_domestic(tables.read_table(spark, source_dir, tables.DOMESTIC))
    return _store_and_report(spark, typed, "domestic")


def import_domestic_scotland(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the stacked Scottish domestic register and store it raw."""
    typed = type_domestic_scotland(tables.read_table(spark, source_dir, tables.SCOT_DOMESTIC))
    return _store_and_report(spark, typed, "scot_domestic")


def import_nondomestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the E&W non-domestic register, and its recommendations unchanged
    when the folder holds them (``nondom_recommendations``)."""
    typed = type_nondomestic(tables.read_table(spark, source_dir, tables.NONDOMESTIC))
    stored = stage.stage_and_reload(typed, _raw_path(spark, "nondomestic"))
    if tables.table_exists(spark, source_dir, tables.NONDOMESTIC_RECOMMENDATIONS):
        stage.write_stage(
            tables.read_table(spark, source_dir, tables.NONDOMESTIC_RECOMMENDATIONS),
            _raw_path(spark, "nondomestic_recommendations"),
        )
    return stored


def import_nondomestic_scotland(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the stacked Scottish non-domestic register unchanged."""
    raw = stack_files([tables.read_table(spark, source_dir, tables.SCOT_NONDOMESTIC)])
    return stage.stage_and_reload(raw, _raw_path(spark, "scot_nondomestic"))


def import_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the display-certificate register with unused columns dropped."""
    typed = type_nondomestic(tables.read_table(spark, source_dir, tables.DISPLAY))
    return stage.stage_and_reload(typed, _raw_path(spark, "display"))


def ingest_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the domestic improvement recommendations unchanged."""
    recs = tables.read_table(spark, source_dir, tables.RECOMMENDATIONS)
    return stage.stage_and_reload(recs, _raw_path(spark, "domestic_recommendations"))


def load_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The property location lookup: key plus point geometry, unchanged."""
    return tables.read_table(spark, source_dir, tables.LOCATIONS).select("uprn", "geometry")


# DuckDB SQL stating what the import jobs return.

_NUMBER_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _truncated_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '{_NUMBER_RE}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({column}) AS DOUBLE)) AS INTEGER) END"
    )


def _flag_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN NULL WHEN {column} = 'Y' THEN true "
        f"WHEN {column} = 'N' THEN false ELSE error('unknown flag in {column}') END"
    )


def _nulled_sql(column: str, markers: list[str]) -> str:
    listed = ", ".join("'" + m + "'" for m in markers)
    return f"CASE WHEN {column} NOT IN ({listed}) THEN {column} END"


_DOMESTIC_MARKER_SQL = {
    "MAIN_HEATING_CONTROLS": ["%%MAINHEATCONTROL%%"],
    "FLOOR_LEVEL": ["NO DATA!", "NODATA!"],
    "ENERGY_TARIFF": ["NO DATA!", "INVALID!"],
    "GLAZED_TYPE": ["NO DATA!", "INVALID!"],
    "MAIN_FUEL": ["NO DATA!", "INVALID!"],
    "GLAZED_AREA": ["NO DATA!"],
    "MECHANICAL_VENTILATION": ["NO DATA!"],
    "FLOOR_ENERGY_EFF": ["NO DATA!", "N/A"],
    "MAINHEAT_ENERGY_EFF": ["N/A"],
    "MAINHEATC_ENERGY_EFF": ["N/A"],
    "HOT_WATER_ENERGY_EFF": ["N/A"],
    "WINDOWS_ENERGY_EFF": ["N/A"],
    "WALLS_ENERGY_EFF": ["N/A"],
    "ROOF_ENERGY_EFF": ["N/A"],
    "LIGHTING_ENERGY_EFF": ["N/A"],
    "SHEATING_ENERGY_EFF": ["N/A"],
    "CURRENT_ENERGY_RATING": ["INVALID!"],
    "POTENTIAL_ENERGY_RATING": ["INVALID!"],
}

TYPED_DOMESTIC_SQL = (
    "SELECT * EXCLUDE (CONSTITUENCY) REPLACE (\n  "
    + ",\n  ".join(
        [f"{_flag_sql(c)} AS {c}" for c in ("MAINS_GAS_FLAG", "FLAT_TOP_STOREY", "SOLAR_WATER_HEATING_FLAG")]
        + [
            f"{_truncated_sql(c)} AS {c}"
            for c in ("ENERGY_CONSUMPTION_POTENTIAL", "HEATING_COST_CURRENT", "HOT_WATER_COST_CURRENT",
                      "LIGHTING_COST_CURRENT")
        ]
        + [f"{_truncated_sql(_nulled_sql('MAIN_HEATING_CONTROLS', ['%%MAINHEATCONTROL%%']))} AS MAIN_HEATING_CONTROLS"]
        + [f"{_nulled_sql(c, m)} AS {c}" for c, m in _DOMESTIC_MARKER_SQL.items() if c != "MAIN_HEATING_CONTROLS"]
    )
    + "\n) FROM domestic_certs"
)

_SCOTTISH_MARKER_LIST = ["NO DATA!", "N/A", "N/A | N/A", "N/A | N/A | N/A"]

TYPED_SCOTTISH_DOMESTIC_SQL = (
    "SELECT * REPLACE (\n  "
    + ",\n  ".join(
        [f"{_truncated_sql(c)} AS {c}" for c in ("WIND_TURBINES_COUNT", "OPEN_FIREPLACES_COUNT")]
        + [
            f"{_nulled_sql(c, _SCOTTISH_MARKER_LIST)} AS {c}"
            for c in ("FLOOR_ENERGY_EFF", "MAINHEAT_ENERGY_EFF", "MAINHEATC_ENERGY_EFF", "HOT_WATER_ENERGY_EFF",
                      "WINDOWS_ENERGY_EFF", "WALL_ENERGY_EFF", "ROOF_ENERGY_EFF", "LIGHTING_ENERGY_EFF")
        ]
    )
    + "\n) FROM scot_domestic_certs"
)

RAW_NONDOMESTIC_SQL = "SELECT * EXCLUDE (POSTTOWN) FROM nondom_certs"
RAW_SCOTTISH_NONDOMESTIC_SQL = "SELECT * FROM scot_nondom_certs"
RAW_DISPLAY_SQL = "SELECT * FROM display_certs"
RAW_RECOMMENDATIONS_SQL = "SELECT * FROM domestic_recommendations"
LOCATION_LOOKUP_SQL = "SELECT uprn, geometry FROM uprn_locations"
