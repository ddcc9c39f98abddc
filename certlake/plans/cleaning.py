"""Clean: one located, canonical row per property and register.

Every cleaner follows the same order, which keeps the costly work small:
require the key, keep the newest certificate per key (one shuffle on the
key, with a partial limit before it), keep located rows (a join on the same
key), and only then clean text, on distinct values.
"""

from __future__ import annotations
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.text import normalise_u_value, split_bilingual, standardise_text
from certlake.operators.quality import UnknownValuesError, u_value_levels, unknown_values
from certlake.operators.relational import (
    SCOTTISH_DOMESTIC_NAMES,
    SCOTTISH_NONDOMESTIC_NAMES,
    harmonise_names,
    located,
    newest_rows,
    require_key,
)
from certlake.operators.rules import RULE_ARRAY_TYPE, field_rule_arrays, fold_rules
from certlake.plans.imports import DOMESTIC_MARKERS, SCOTTISH_DOMESTIC_MARKERS, without_markers
from certlake.session import stage_dir
from certlake.sources import stage, tables

NONDOMESTIC_COLUMNS = [
    "UPRN",
    "ADDRESS1",
    "ADDRESS2",
    "ASSET_RATING",
    "PROPERTY_TYPE",
    "ASSET_RATING_BAND",
    "TRANSACTION_TYPE",
    "FLOOR_AREA",
    "INSPECTION_DATE",
    "MAIN_HEATING_FUEL",
]

DISPLAY_COLUMNS = [
    "UPRN",
    "ADDRESS1",
    "MAIN_HEATING_FUEL",
    "INSPECTION_DATE",
    "PROPERTY_TYPE",
    "TOTAL_FLOOR_AREA",
    "CURRENT_OPERATIONAL_RATING",
    "OPERATIONAL_RATING_BAND",
    "ANNUAL_THERMAL_FUEL_USAGE",
    "ANNUAL_ELECTRICAL_FUEL_USAGE",
    "BUILDING_ENVIRONMENT",
]

# Key variables of a domestic certificate, in published order.
DOMESTIC_COLUMNS = [
    "UPRN",
    "ADDRESS1",
    "CURRENT_ENERGY_RATING",
    "CURRENT_ENERGY_EFFICIENCY",
    "POTENTIAL_ENERGY_EFFICIENCY",
    "INSPECTION_DATE",
    "BUILT_FORM",
    "PROPERTY_TYPE",
    "TENURE",
    "CONSTRUCTION_AGE_BAND",
    "TOTAL_FLOOR_AREA",
    "MAIN_FUEL",
    "MAINHEAT_DESCRIPTION",
    "GLAZED_TYPE",
    "FLOOR_DESCRIPTION",
    "FLOOR_ENERGY_EFF",
    "HOTWATER_DESCRIPTION",
    "HOT_WATER_ENERGY_EFF",
    "WINDOWS_DESCRIPTION",
    "WINDOWS_ENERGY_EFF",
    "WALLS_DESCRIPTION",
    "WALLS_ENERGY_EFF",
    "ROOF_DESCRIPTION",
    "ROOF_ENERGY_EFF",
    "MAINHEAT_ENERGY_EFF",
    "MAINHEATCONT_DESCRIPTION",
    "MAINHEATC_ENERGY_EFF",
    "LIGHTING_ENERGY_EFF",
    "PHOTO_SUPPLY",
    "SOLAR_WATER_HEATING_FLAG",
]

# E&W-only columns that are cleaned when present and left out at publication.
DOMESTIC_EXTRA_COLUMNS = [
    "LIGHTING_DESCRIPTION",
    "SECONDHEAT_DESCRIPTION",
    "FLOOR_LEVEL",
    "TRANSACTION_TYPE",
]

WELSH_RULES = "welsh"


@dataclass(frozen=True)
class TextSpec:
    """How one text column is cleaned.

    ``split``: keep the English parts first; ``translate``: apply the Welsh
    phrase rules after standardising; ``fix_units``: repair U-values;
    ``passes``: how many times the common cleaning runs; ``rules``: the rule
    fields applied afterwards, in order.
    """

    column: str
    split: bool = True
    translate: bool = True
    fix_units: bool = False
    passes: int = 1
    rules: Sequence[str] = field(default_factory=tuple)


# Rule fields are short names in the general rule table and column names in the
# domestic one; a field without rules changes nothing.
DOMESTIC_TEXT: list[TextSpec] = [
    TextSpec("FLOOR_DESCRIPTION", fix_units=True, passes=2, rules=("floor", "FLOOR_DESCRIPTION")),
    TextSpec("WALLS_DESCRIPTION", fix_units=True, rules=("walls", "WALLS_DESCRIPTION")),
    TextSpec("ROOF_DESCRIPTION", fix_units=True, rules=("roof", "ROOF_DESCRIPTION")),
    TextSpec("MAINHEATCONT_DESCRIPTION", split=False, rules=("controls", "MAINHEATCONT_DESCRIPTION")),
    TextSpec("LIGHTING_DESCRIPTION", rules=("LIGHTING_DESCRIPTION",)),
    TextSpec("MAINHEAT_DESCRIPTION", rules=("main_heating", "MAINHEAT_DESCRIPTION")),
    TextSpec("HOTWATER_DESCRIPTION", rules=("hot_water", "HOTWATER_DESCRIPTION")),
    TextSpec("SECONDHEAT_DESCRIPTION", rules=("second_heating", "SECONDHEAT_DESCRIPTION")),
    TextSpec("WINDOWS_DESCRIPTION", rules=("windows", "WINDOWS_DESCRIPTION")),
    TextSpec("FLOOR_LEVEL", split=False, translate=False, rules=("floor_level", "FLOOR_LEVEL")),
    TextSpec("TRANSACTION_TYPE", split=False, translate=False, rules=("transaction", "TRANSACTION_TYPE")),
    TextSpec("MAIN_FUEL", split=False, translate=False, rules=("fuel", "MAIN_FUEL")),
]

FUEL_TEXT = TextSpec("MAIN_HEATING_FUEL", split=False, translate=False, rules=("fuel",))

_SPECS = {s.column: s for s in DOMESTIC_TEXT}

# The field canonicalisers: each cleans one domestic column by its spec and
# checks it against a vocabulary field, with generated U-value levels up to
# the given value for element descriptions that carry U-values.
CANONICALISERS: dict[str, tuple[TextSpec, str | None, float | None]] = {
    "floor": (_SPECS["FLOOR_DESCRIPTION"], "floor", 5.00),
    "walls": (_SPECS["WALLS_DESCRIPTION"], "walls", 5.00),
    "roof": (_SPECS["ROOF_DESCRIPTION"], "roof", 5.05),
    "controls": (_SPECS["MAINHEATCONT_DESCRIPTION"], "controls", None),
    "lighting": (_SPECS["LIGHTING_DESCRIPTION"], None, None),
    "main_heating": (_SPECS["MAINHEAT_DESCRIPTION"], "main_heating", None),
    "hot_water": (_SPECS["HOTWATER_DESCRIPTION"], "hot_water", None),
    "second_heating": (_SPECS["SECONDHEAT_DESCRIPTION"], "second_heating", None),
    "windows": (_SPECS["WINDOWS_DESCRIPTION"], "windows", None),
    "floor_level": (_SPECS["FLOOR_LEVEL"], "floor_level", None),
    "transaction": (_SPECS["TRANSACTION_TYPE"], "transaction", None),
    "fuel": (_SPECS["MAIN_FUEL"], "main_fuel", None),
}


def _spec_table(spark: SparkSession, specs: Sequence[TextSpec], rules: DataFrame | None) -> DataFrame:
    """One row per cleaned column: its flags and its ordered rule arrays.

    ``welsh_rules`` holds the phrase rules applied after standardising;
    ``field_rules`` the column's own rule fields, concatenated in order.
    The table has one row per spec, so it is broadcast.
    """
    spec_df = spark.createDataFrame(
        [(s.column, s.split, s.translate, s.fix_units, s.passes, list(s.rules)) for s in specs],
        "column_name string, split boolean, translate boolean, fix_units boolean, passes int, fields array<string>",
    )
    empty = F.array().cast(RULE_ARRAY_TYPE)
    if rules is None:
        return spec_df.select("*", empty.alias("welsh_rules"), empty.alias("field_rules")).drop("fields")
    arrays = field_rule_arrays(rules)
    exploded = spec_df.select("column_name", F.posexplode_outer("fields").alias("pos", "field"))
    ordered = exploded.join(arrays, "field", "left").groupBy("column_name").agg(
        F.array_sort(
            F.collect_list(F.struct(F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("rules", empty).alias("r")))
        ).alias("_parts")
    )
    field_rules = ordered.select("column_name", F.flatten(F.transform("_parts", lambda p: p["r"])).alias("field_rules"))
    welsh = arrays.where(F.col("field") == WELSH_RULES).select("rules").scalar()
    return (
        spec_df.drop("fields")
        .join(field_rules, "column_name", "left")
        .withColumns(
            {
                "welsh_rules": F.coalesce(welsh, empty),
                "field_rules": F.coalesce("field_rules", empty),
            }
        )
    )


def _common_steps(df: DataFrame, source: str, target: str, specs: Sequence[TextSpec]) -> DataFrame:
    """Split (when set), standardise, translate (when set), repair U-values
    (when set), one projection per step so no step's expression is copied
    into the next.  A step no spec asks for is left out of the plan."""
    steps = []
    if any(s.split for s in specs):
        steps.append(F.when(F.col("split"), split_bilingual(source)).otherwise(F.col(source)))
    steps.append(standardise_text(F.col("_step") if steps else F.col(source)))
    if any(s.translate for s in specs):
        steps.append(
            F.when(F.col("translate"), fold_rules(F.col("_step"), F.col("welsh_rules"))).otherwise(F.col("_step"))
        )
    if any(s.fix_units for s in specs):
        steps.append(F.when(F.col("fix_units"), normalise_u_value(F.col("_step"))).otherwise(F.col("_step")))
    for expr in steps:
        df = df.withColumn("_step", expr)
    return df.withColumnRenamed("_step", target)


def clean_values(values: DataFrame, specs: Sequence[TextSpec], rules: DataFrame | None) -> DataFrame:
    """``(column_name, input, output)`` for distinct ``(column_name, input)`` rows.

    Every column's cleaning runs in the same projections: the broadcast spec
    table supplies each value's flags and rule arrays, and the ordered rules
    are folded over the value with ``aggregate``.
    """
    spec = F.broadcast(_spec_table(values.sparkSession, specs, rules))
    joined = values.join(spec, "column_name")
    cleaned = _common_steps(joined, "input", "_clean", specs)
    for turn in range(2, max(s.passes for s in specs) + 1):
        again = _common_steps(cleaned.where(F.col("passes") >= turn), "_clean", "_again", specs)
        again = again.drop("_clean").withColumnRenamed("_again", "_clean")
        cleaned = cleaned.where(F.col("passes") < turn).unionByName(again)
    # What a removed "description:" leaves in front would keep rules from matching.
    trimmed = F.when(F.col("split"), F.btrim("_clean")).otherwise(F.col("_clean"))
    return cleaned.withColumn("_clean", trimmed).select(
        "column_name", "input", fold_rules(F.col("_clean"), F.col("field_rules")).alias("output")
    )


def text_dictionary(df: DataFrame, specs: Sequence[TextSpec], rules: DataFrame | None) -> DataFrame:
    """``(column_name, input, output)`` for every cleaned column at once.

    One unpivot and one distinct over the table feed all columns, so the
    table is read once however many columns are cleaned.
    """
    present = [s for s in specs if s.column in df.columns]
    if not present:
        raise ValueError("no text column to clean")
    melted = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(s.column).alias("column_name"), F.col(s.column).cast("string").alias("input")) for s in present]
            )
        )
    ).where(F.col("input").isNotNull())
    return clean_values(melted.distinct(), present, rules)


# A dictionary up to this size (bytes of text) is broadcast to the rows by
# an explicit hint; a larger one is joined without it, and adaptive
# execution decides per join from the measured size.
BROADCAST_DICTIONARY_BYTES = 64 * 1024 * 1024


def apply_dictionary(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str], measure: bool = True
) -> DataFrame:
    """Replace each column by its cleaned value from ``dictionary``.

    With ``measure`` (for a stored dictionary) its size is taken first, one
    aggregation over the small table; when it is within
    ``BROADCAST_DICTIONARY_BYTES`` every column's lookup is a broadcast hash
    join, and all of them run in the same stage as the scan of ``df``.
    Without it, adaptive execution chooses each join from the measured size
    of the dictionary at run time.
    """
    small = False
    if measure:
        size = dictionary.agg(
            F.sum(F.octet_length("input") + F.coalesce(F.octet_length("output"), F.lit(0)) + F.lit(32)).alias("bytes")
        ).first()["bytes"]
        small = size is None or size <= BROADCAST_DICTIONARY_BYTES
    present = [c for c in columns if c in df.columns]
    out = df
    for c in present:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("input").alias(f"_{c}_in"), F.col("output").alias(f"_{c}_out")
        )
        if small:
            d = F.broadcast(d)
        out = out.join(d, out[c] == d[f"_{c}_in"], "left")
    return out.select(*[F.col(f"_{c}_out").alias(c) if c in present else F.col(c) for c in df.columns])


def canonicalise(
    df: DataFrame,
    field: str,
    rules: DataFrame | None,
    vocabulary: DataFrame | None = None,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Clean one field's column (see ``CANONICALISERS``) over its distinct values.

    Returns the table with the column replaced, and, when a vocabulary is
    given and the field has one, the report of cleaned values outside it
    (generated U-value levels count as known).  With ``strict`` an unknown
    value raises before anything is returned.
    """
    spec, vocabulary_field, u_value_last = CANONICALISERS[field]
    cleaned = apply_dictionary(df, text_dictionary(df, [spec], rules), [spec.column], measure=False)
    if vocabulary is None or vocabulary_field is None:
        return cleaned, None
    levels = vocabulary.select("field", "value", "ordinal")
    if u_value_last is not None:
        levels = levels.unionByName(u_value_levels(df.sparkSession, vocabulary_field, u_value_last))
    report = unknown_values(cleaned, levels, {spec.column: vocabulary_field})
    if strict and report.limit(1).count() > 0:
        raise UnknownValuesError(f"{spec.column} holds values outside the {vocabulary_field} vocabulary")
    return cleaned, report


def newest_located(
    df: DataFrame,
    locations: DataFrame,
    tie: str,
    key: str = "UPRN",
    parse_key_text: bool = False,
) -> DataFrame:
    """Require the key, keep the newest certificate per key, keep located rows."""
    keyed = require_key(df, key, parse_text=parse_key_text)
    places = located(locations).select(F.col(locations.columns[0]).alias(key), "geometry")
    return newest_rows(keyed, key, "INSPECTION_DATE", tie, places)


def clean_nondomestic_frame(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """One located row per E&W non-domestic property, values unchanged."""
    picked = raw.select(*NONDOMESTIC_COLUMNS, "LMK_KEY")
    return newest_located(picked, locations, tie="LMK_KEY").select(*NONDOMESTIC_COLUMNS, "geometry")


def clean_nondomestic_scotland_frame(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Scottish non-domestic: E&W names, newest located row, fuel standardised.

    Thirteen literal replacements cost less per row than a dictionary's
    extra shuffle, so the fuel text is standardised in place.
    """
    renamed = harmonise_names(raw, SCOTTISH_NONDOMESTIC_NAMES)
    picked = renamed.select(*NONDOMESTIC_COLUMNS, "REPORT_REFERENCE_NUMBER")
    newest = newest_located(picked, locations, tie="REPORT_REFERENCE_NUMBER")
    cleaned = newest.withColumn("MAIN_HEATING_FUEL", standardise_text("MAIN_HEATING_FUEL"))
    return cleaned.select(*NONDOMESTIC_COLUMNS, "geometry")


def clean_display_frame(
    raw: DataFrame, locations: DataFrame, rules: DataFrame | None, rows_path: str | None = None
) -> DataFrame:
    """One located display certificate per building, heating fuel cleaned.

    With ``rows_path`` the newest rows are stored there first, so the register
    is read once for the fuel dictionary and the rows.
    """
    picked = raw.select(*DISPLAY_COLUMNS, "LMK_KEY")
    newest = newest_located(picked, locations, tie="LMK_KEY")
    if rows_path:
        newest = stage.stage_and_reload(newest, rows_path)
    dictionary = text_dictionary(newest, [FUEL_TEXT], rules)
    return apply_dictionary(newest, dictionary, [FUEL_TEXT.column], measure=False).select(
        *DISPLAY_COLUMNS, "geometry"
    )


def unknown_fuels(cleaned: DataFrame, vocabulary: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Cleaned heating fuels outside the fuel vocabulary, whose wording is cleaned alike."""
    column, fuels = FUEL_TEXT.column, vocabulary.where("field = 'main_fuel'")
    values = fuels.select(F.lit(column).alias("column_name"), F.col("value").alias("input")).distinct()
    known = clean_values(values, [FUEL_TEXT], rules).select(F.lit("main_fuel").alias("field"), F.col("output").alias("value"))
    return unknown_values(cleaned, known, {column: "main_fuel"})


def clean_domestic_frame(
    raw: DataFrame,
    locations: DataFrame,
    rules: DataFrame | None,
    dictionary_path: str | None = None,
    scottish: bool = False,
) -> DataFrame:
    """One located, canonical row per home.

    E&W keys are text and are parsed; Scottish columns are renamed to E&W
    names first.  The text dictionary is built from the located newest rows
    (so only surviving values are cleaned) and, when ``dictionary_path`` is
    given, stored there before being joined back.
    """
    raw = without_markers(raw, scottish)
    if scottish:
        raw = harmonise_names(raw, SCOTTISH_DOMESTIC_NAMES)
        tie = "REPORT_REFERENCE_NUMBER"
        specs = [s for s in DOMESTIC_TEXT if s.column not in DOMESTIC_EXTRA_COLUMNS]
    else:
        tie = "LMK_KEY"
        specs = DOMESTIC_TEXT
    extra = [c for c in DOMESTIC_EXTRA_COLUMNS if c in raw.columns and not scottish]
    keep = [c for c in DOMESTIC_COLUMNS + extra if c in raw.columns]
    picked = raw.select(*keep, tie, *(["BUILDING_REFERENCE_NUMBER"] if "BUILDING_REFERENCE_NUMBER" in raw.columns else []))
    newest = newest_located(picked, locations, tie=tie, parse_key_text=not scottish)
    if dictionary_path:
        newest = stage.stage_and_reload(newest, dictionary_path + "_rows")
    dictionary = text_dictionary(newest, specs, rules)
    if dictionary_path:
        dictionary = stage.stage_and_reload(dictionary, dictionary_path)
    cleaned = apply_dictionary(newest, dictionary, [s.column for s in specs])
    return cleaned.drop(tie)


def _clean_path(spark: SparkSession, name: str) -> str:
    return f"{stage_dir(spark)}/clean/{name}"


def _rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.RULES)


def domestic_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules for domestic certificates, one order over all columns."""
    rules = tables.read_table(spark, source_dir, tables.DOMESTIC_RULES)
    return rules.select("field", F.col("rule_no").cast("int").alias("seq"), "kind", "from_text", "to_text")


def clean_nondomestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the E&W non-domestic register into the clean stage."""
    frame = clean_nondomestic_frame(
        tables.read_table(spark, source_dir, tables.NONDOMESTIC),
        tables.read_table(spark, source_dir, tables.LOCATIONS),
    )
    return stage.stage_and_reload(frame, _clean_path(spark, "nondomestic"))


def clean_nondomestic_scotland(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the Scottish non-domestic register into the clean stage."""
    frame = clean_nondomestic_scotland_frame(
        tables.read_table(spark, source_dir, tables.SCOT_NONDOMESTIC),
        tables.read_table(spark, source_dir, tables.LOCATIONS),
    )
    return stage.stage_and_reload(frame, _clean_path(spark, "scot_nondomestic"))


def clean_display(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Clean display certificates into their own clean table.

    Fuel values outside the fuel vocabulary are written to a report; with
    ``strict`` the job fails on them before writing the clean table.
    """
    path, rules = _clean_path(spark, "display"), _rules(spark, source_dir)
    frame = clean_display_frame(
        tables.read_table(spark, source_dir, tables.DISPLAY),
        tables.read_table(spark, source_dir, tables.LOCATIONS),
        rules,
        rows_path=path + "_rows",
    )
    vocabulary = tables.read_table(spark, source_dir, tables.VOCABULARY)
    if strict and not unknown_fuels(frame, vocabulary, rules).isEmpty():
        raise UnknownValuesError("MAIN_HEATING_FUEL holds values outside the fuel vocabulary")
    stored = stage.stage_and_reload(frame, path)
    stage.write_stage(unknown_fuels(stored, vocabulary, rules), f"{stage_dir(spark)}/reports/display_unknown_fuel")
    return stored


def _report_unknown_texts(spark: SparkSession, source_dir: str, cleaned: DataFrame, name: str) -> None:
    """Write the cleaned texts that their column's vocabulary lacks, where the folder has one."""
    if tables.table_exists(spark, source_dir, tables.CLEAN_VOCABULARY):
        vocabulary = tables.read_table(spark, source_dir, tables.CLEAN_VOCABULARY)
        # Lighting is free text with percentages and has no vocabulary.
        columns = {s.column: s.column for s in DOMESTIC_TEXT if s.column != "LIGHTING_DESCRIPTION"}
        stage.write_stage(unknown_values(cleaned, vocabulary, columns), f"{stage_dir(spark)}/reports/{name}_unknown_texts")


#: Counts changes of what cleaning does; tables of another count aren't used again.
CLEANING_VERSION = 1


def _made_from(spark: SparkSession, source_dir: str, register: str) -> str:
    """A note that names the files a clean domestic table depends on."""
    names = [register, tables.LOCATIONS, tables.DOMESTIC_RULES]
    return " ".join([f"cleaning={CLEANING_VERSION}", *(f"{n}={tables.table_version(spark, source_dir, n)}" for n in names)])


def current_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean E&W domestic table, cleaned anew only if its sources have changed."""
    path = _clean_path(spark, "domestic")
    if stage.version_info(spark, path) == _made_from(spark, source_dir, tables.DOMESTIC):
        return stage.read_stage(spark, path)
    return clean_domestic(spark, source_dir)


def current_domestic_scotland(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean Scottish domestic table, cleaned anew only if its sources have changed."""
    path = _clean_path(spark, "scot_domestic")
    if stage.version_info(spark, path) == _made_from(spark, source_dir, tables.SCOT_DOMESTIC):
        return stage.read_stage(spark, path)
    return clean_domestic_scotland(spark, source_dir)


def clean_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the E&W domestic register into the clean stage."""
    path = _clean_path(spark, "domestic")
    frame = clean_domestic_frame(
        tables.read_table(spark, source_dir, tables.DOMESTIC),
        tables.read_table(spark, source_dir, tables.LOCATIONS),
        domestic_rules(spark, source_dir),
        dictionary_path=path + "_dictionary",
    )
    stored = stage.stage_and_reload(frame, path, info=_made_from(spark, source_dir, tables.DOMESTIC))
    _report_unknown_texts(spark, source_dir, stored, "domestic")
    return stored


def clean_domestic_scotland(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the Scottish domestic register into the clean stage."""
    path = _clean_path(spark, "scot_domestic")
    frame = clean_domestic_frame(
        tables.read_table(spark, source_dir, tables.SCOT_DOMESTIC),
        tables.read_table(spark, source_dir, tables.LOCATIONS),
        domestic_rules(spark, source_dir),
        dictionary_path=path + "_dictionary",
        scottish=True,
    )
    stored = stage.stage_and_reload(frame, path, info=_made_from(spark, source_dir, tables.SCOT_DOMESTIC))
    _report_unknown_texts(spark, source_dir, stored, "scot_domestic")
    return stored


# DuckDB SQL stating what the non-domestic cleaners return.

NEWEST_LOCATED_NONDOMESTIC_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
  FROM nondom_certs WHERE UPRN IS NOT NULL
)
SELECT r.UPRN, r.ADDRESS1, r.ADDRESS2, r.ASSET_RATING, r.PROPERTY_TYPE, r.ASSET_RATING_BAND,
       r.TRANSACTION_TYPE, r.FLOOR_AREA, r.INSPECTION_DATE, r.MAIN_HEATING_FUEL, l.geometry
FROM r JOIN uprn_locations l ON l.uprn = r.UPRN
WHERE r.rn = 1 AND l.geometry.x IS NOT NULL AND l.geometry.y IS NOT NULL
"""


def _newest_located_scottish_nondomestic_sql() -> str:
    from certlake.plans.columns import standardised_sql

    return f"""
WITH s AS (
  SELECT OSG_UPRN AS UPRN, ADDRESS1, ADDRESS2, CURRENT_ENERGY_PERFORMANCE_RATING AS ASSET_RATING,
         PROPERTY_TYPE, ENERGY_BAND AS ASSET_RATING_BAND, TRANSACTION_TYPE,
         TOTAL_FLOOR_AREA_M2 AS FLOOR_AREA, DATE_OF_ASSESSMENT AS INSPECTION_DATE,
         MAIN_HEATING_FUEL, REPORT_REFERENCE_NUMBER
  FROM scot_nondom_certs
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, REPORT_REFERENCE_NUMBER) AS rn
  FROM s WHERE UPRN IS NOT NULL
)
SELECT r.UPRN, r.ADDRESS1, r.ADDRESS2, r.ASSET_RATING, r.PROPERTY_TYPE, r.ASSET_RATING_BAND,
       r.TRANSACTION_TYPE, r.FLOOR_AREA, r.INSPECTION_DATE,
       {standardised_sql('r.MAIN_HEATING_FUEL')} AS MAIN_HEATING_FUEL,
       l.geometry
FROM r JOIN uprn_locations l ON l.uprn = r.UPRN
WHERE r.rn = 1 AND l.geometry.x IS NOT NULL AND l.geometry.y IS NOT NULL
"""


NEWEST_LOCATED_SCOTTISH_NONDOMESTIC_SQL = _newest_located_scottish_nondomestic_sql()


def domestic_sql_parts() -> dict:
    """Pieces of DuckDB SQL stating the cleaned domestic tables.

    ``located``, ``ew`` and ``scot`` are CTE texts (the located lookup, and
    each register's newest located rows plus its cleaning dictionary);
    ``with_dict(name, rows, specs, columns)`` selects ``columns`` from
    ``rows`` with the cleaned columns looked up in that register's
    dictionary.

    Each cleaned column's steps (split, standardise, Welsh rules, U-value
    repair, a second pass where asked, then the column's own rule fields)
    are numbered per column and applied one at a time to every distinct
    value by a recursive query.
    """
    from certlake.functions.keys import UPRN_KEY_SQL
    from certlake.plans.columns import standardised_sql

    def split_sql(v: str) -> str:
        body = f"(CASE WHEN suffix({v}, '|') THEN left({v}, length({v}) - 1) ELSE {v} END)"
        pieces = f"string_split({body}, '|')"
        return (
            f"(CASE WHEN len({pieces}) % 2 = 0 "
            f"THEN array_to_string(list_filter({pieces}, lambda x, i: i % 2 = 1), '') ELSE {v} END)"
        )

    units = ["w/m?k", "w/m-¦k", "w/m¦k", "w/m+é-¦k", "w/m+é¦k", "w/ma?k", "w/mâ2k", "w/mand#0178;k", "w/m??k"]

    def fix_sql(v: str) -> str:
        rep = f"replace({v}, '²', '2')"
        for u in units:
            rep = f"replace({rep}, '{u}', 'w/m2k')"
        rep = f"replace({rep}, '-', '')"
        tok = f"string_split({rep}, ' ')"
        first = f"{tok}[1]"
        num = (
            f"(CASE WHEN regexp_full_match({first}, '[+]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+]?[0-9]+)?') "
            f"THEN TRY_CAST({first} AS DOUBLE) END)"
        )
        sci = f"printf('%.1e', {num})"
        needed = (
            f"(CASE WHEN {num} > 0 THEN (CASE WHEN substr({sci}, 3, 1) = '0' THEN 0 ELSE 1 END) "
            f"- CAST(split_part({sci}, 'e', 2) AS INTEGER) END)"
        )
        return (
            f"(CASE WHEN NOT contains({v}, 'w') THEN {v} "
            f"WHEN NOT contains({rep}, 'w/m2k') OR len({tok}) <> 2 THEN {rep} "
            f"WHEN length({first}) = 4 THEN {rep} "
            f"WHEN {first} = 'nan' THEN {rep} "
            f"WHEN {num} IS NULL THEN 'NA ' || {tok}[2] "
            f"ELSE printf('%.' || CAST(greatest(2, coalesce({needed}, 2)) AS VARCHAR) || 'f', {num}) || ' ' || {tok}[2] END)"
        )

    def steps_sql(specs) -> str:
        parts = []
        for s in specs:
            for p in range(1, s.passes + 1):
                if s.split:
                    parts.append(f"SELECT '{s.column}' AS col, {p} AS pass, 1 AS phase, 0 AS seq, 'split' AS op, NULL AS f, NULL AS t")
                parts.append(f"SELECT '{s.column}', {p}, 2, 0, 'standardise', NULL, NULL")
                if s.translate:
                    parts.append(
                        f"SELECT '{s.column}', {p}, 3, rule_no AS seq, kind, from_text, to_text FROM cleaning_rules WHERE field = 'welsh'"
                    )
                if s.fix_units:
                    parts.append(f"SELECT '{s.column}', {p}, 4, 0, 'fix', NULL, NULL")
            if s.split:
                parts.append(f"SELECT '{s.column}', 98, 1, 0, 'trim', NULL, NULL")
            for i, field in enumerate(s.rules):
                parts.append(
                    f"SELECT '{s.column}', 99, {10 + i}, rule_no AS seq, kind, from_text, to_text FROM cleaning_rules WHERE field = '{field}'"
                )
        return "\n  UNION ALL ".join(parts)

    def cleaned_sql(name: str, rows: str, specs) -> str:
        melt = "\n    UNION ".join(f"SELECT '{s.column}' AS col, {s.column} AS v FROM {rows}" for s in specs)
        return f"""
{name}_values AS (
  SELECT col, v FROM ({melt}) WHERE v IS NOT NULL
), {name}_steps AS (
  SELECT col, op, f, t, row_number() OVER (PARTITION BY col ORDER BY pass, phase, seq) AS step
  FROM ({steps_sql(specs)})
), {name}_applied(col, input, value, step) AS (
  SELECT col, v, v, 0 FROM {name}_values
  UNION ALL
  SELECT a.col, a.input,
    CASE s.op WHEN 'split' THEN {split_sql('a.value')}
              WHEN 'standardise' THEN {standardised_sql('a.value')}
              WHEN 'trim' THEN trim(a.value)
              WHEN 'fix' THEN {fix_sql('a.value')}
              WHEN 'substring' THEN replace(a.value, s.f, coalesce(s.t, ''))
              WHEN 'recode' THEN (CASE WHEN a.value = s.f THEN s.t ELSE a.value END)
              ELSE a.value END,
    a.step + 1
  FROM {name}_applied a JOIN {name}_steps s ON s.col = a.col AND s.step = a.step + 1
), {name}_dict AS (
  SELECT a.col, a.input, a.value AS output FROM {name}_applied a
  WHERE a.step = (SELECT coalesce(max(s.step), 0) FROM {name}_steps s WHERE s.col = a.col)
)"""

    def with_dict(name: str, rows: str, specs, columns) -> str:
        cleaned = {s.column for s in specs}
        select = ", ".join(
            f"(SELECT d.output FROM {name}_dict d WHERE d.col = '{c}' AND d.input = r.{c}) AS {c}"
            if c in cleaned else f"r.{c}"
            for c in columns
        )
        return f"SELECT {select} FROM {rows} r"

    def unmarked(table: str, markers: dict[str, list[str]], columns: list[str]) -> str:
        missing = {"WALLS_ENERGY_EFF"} if table.startswith("scot") else set()
        nulled = ", ".join(
            f"CASE WHEN {c} NOT IN ({', '.join(repr(m) for m in markers[c])}) THEN {c} END AS {c}" for c in columns if c in markers and c not in missing
        )
        return f"(SELECT * REPLACE ({nulled}) FROM {table})"

    ew_specs = DOMESTIC_TEXT
    scot_specs = [s for s in DOMESTIC_TEXT if s.column not in DOMESTIC_EXTRA_COLUMNS]
    renames = {
        "OSG_UPRN": "UPRN", "CURRENT_ENERGY_EFFICIENCY_RATING_BAND": "CURRENT_ENERGY_RATING",
        "CURRENT_ENERGY_EFFICIENCY_RATING": "CURRENT_ENERGY_EFFICIENCY",
        "POTENTIAL_ENERGY_EFFICIENCY_RATING": "POTENTIAL_ENERGY_EFFICIENCY",
        "DATE_OF_ASSESSMENT": "INSPECTION_DATE", "PART_1_CONSTRUCTION_AGE_BAND": "CONSTRUCTION_AGE_BAND",
        "TOTAL_FLOOR_AREA_M2": "TOTAL_FLOOR_AREA", "MAIN_HEATING_1_FUEL_TYPE": "MAIN_FUEL",
        "MULTIPLE_GLAZING_TYPE": "GLAZED_TYPE", "WALL_DESCRIPTION": "WALLS_DESCRIPTION",
        "WALL_ENERGY_EFF": "WALLS_ENERGY_EFF", "PHOTOVOLTAIC_SUPPLY": "PHOTO_SUPPLY",
        "SOLAR_WATER_HEATING": "SOLAR_WATER_HEATING_FLAG",
    }
    scot_select = ", ".join(f"{src} AS {dst}" for src, dst in renames.items())
    located = """located AS (
  SELECT uprn AS loc_key, geometry FROM uprn_locations WHERE geometry.x IS NOT NULL AND geometry.y IS NOT NULL
)"""
    ew = f"""ew_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
    FROM (SELECT {UPRN_KEY_SQL} AS key, * EXCLUDE (UPRN) FROM {unmarked('domestic_certs', DOMESTIC_MARKERS, DOMESTIC_COLUMNS + DOMESTIC_EXTRA_COLUMNS)}) WHERE key IS NOT NULL
  ) n JOIN located l ON l.loc_key = n.key WHERE n.rn = 1
),
ew_base AS (SELECT key AS UPRN, * EXCLUDE (key, rn, loc_key) FROM ew_rows),
{cleaned_sql("ew", "ew_base", ew_specs)}"""
    scot = f"""scot_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, REPORT_REFERENCE_NUMBER) AS rn
    FROM (SELECT {scot_select}, * EXCLUDE ({", ".join(renames)}) FROM {unmarked('scot_domestic_certs', SCOTTISH_DOMESTIC_MARKERS, [*DOMESTIC_COLUMNS, 'WALL_ENERGY_EFF', 'MULTIPLE_GLAZING_TYPE'])}) WHERE UPRN IS NOT NULL
  ) n JOIN located l ON l.loc_key = n.UPRN WHERE n.rn = 1
),
scot_base AS (SELECT * EXCLUDE (rn, loc_key) FROM scot_rows),
{cleaned_sql("scot", "scot_base", scot_specs)}"""
    return {
        "located": located,
        "ew": ew,
        "scot": scot,
        "with_dict": with_dict,
        "ew_specs": ew_specs,
        "scot_specs": scot_specs,
    }


def _cleaned_domestic_sql(scottish: bool) -> str:
    parts = domestic_sql_parts()
    if scottish:
        columns = DOMESTIC_COLUMNS + ["geometry"]
        select = parts["with_dict"]("scot", "scot_base", parts["scot_specs"], columns)
        return f"WITH RECURSIVE\n{parts['located']},\n{parts['scot']}\n{select}"
    columns = DOMESTIC_COLUMNS + DOMESTIC_EXTRA_COLUMNS + ["BUILDING_REFERENCE_NUMBER", "geometry"]
    select = parts["with_dict"]("ew", "ew_base", parts["ew_specs"], columns)
    return f"WITH RECURSIVE\n{parts['located']},\n{parts['ew']}\n{select}"


# DuckDB SQL stating the cleaned E&W and Scottish domestic tables: every
# cleaning step applied one at a time to each distinct value.
CLEAN_DOMESTIC_SQL = _cleaned_domestic_sql(scottish=False)
CLEAN_DOMESTIC_SCOTLAND_SQL = _cleaned_domestic_sql(scottish=True)


def _clean_display_sql() -> str:
    from certlake.plans.columns import standardised_sql

    columns = ", ".join(f"d.output AS {c}" if c == "MAIN_HEATING_FUEL" else f"r.{c}" for c in DISPLAY_COLUMNS)
    return f"""
WITH RECURSIVE located AS (
  SELECT uprn AS loc_key, geometry FROM uprn_locations WHERE geometry.x IS NOT NULL AND geometry.y IS NOT NULL
), r AS (
  SELECT n.*, l.geometry FROM (
    SELECT *, row_number() OVER (PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
    FROM display_certs WHERE UPRN IS NOT NULL
  ) n JOIN located l ON l.loc_key = n.UPRN WHERE n.rn = 1
), v AS (
  SELECT DISTINCT MAIN_HEATING_FUEL AS input FROM r WHERE MAIN_HEATING_FUEL IS NOT NULL
), rules AS (
  SELECT row_number() OVER (ORDER BY seq) AS step, kind, from_text, to_text FROM text_rules WHERE field = 'fuel'
), applied(input, output, step) AS (
  SELECT input, {standardised_sql('input')}, 0 FROM v
  UNION ALL
  SELECT a.input,
    CASE WHEN r.kind = 'substring' THEN replace(a.output, r.from_text, coalesce(r.to_text, ''))
         WHEN a.output = r.from_text THEN r.to_text
         ELSE a.output END,
    a.step + 1
  FROM applied a JOIN rules r ON r.step = a.step + 1
), d AS (
  SELECT input, output FROM applied WHERE step = (SELECT coalesce(max(step), 0) FROM rules)
)
SELECT {columns}, r.geometry FROM r LEFT JOIN d ON d.input = r.MAIN_HEATING_FUEL
"""


# DuckDB SQL stating the cleaned display table, fuel text cleaned as the
# domestic fuel is: standardised, then the fuel rules one at a time.
CLEAN_DISPLAY_SQL = _clean_display_sql()
