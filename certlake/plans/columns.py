"""Column jobs: each cleaning or publication step run over the distinct
values of the register columns it applies to, as a reviewable dictionary
``(input, output)``, plus the key, join and vocabulary checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions import publish as pub
from certlake.functions.ages import age_band
from certlake.functions.keys import UPRN_KEY_SQL, parse_uprn
from certlake.functions.convert import truncate_to_int
from certlake.functions.text import lighting_text, normalise_u_value, split_bilingual, standardise_text
from certlake.operators import quality
from certlake.operators.dictionary import map_distinct
from certlake.operators.relational import (
    SCOTTISH_DOMESTIC_NAMES,
    align_report,
    attach_location,
    harmonise_names,
)
from certlake.operators.rules import RECODE, SUBSTRING, apply_rules
from certlake.session import stage_dir
from certlake.sources import stage, tables


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, source_dir, name)


def distinct_inputs(frames: Sequence[tuple[DataFrame, str]], prepare=None) -> DataFrame:
    """Distinct non-null values (``input``) over several table columns."""
    out = None
    for df, column in frames:
        value = F.col(column).cast("string")
        part = df.select((prepare(value) if prepare else value).alias("input"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("input").isNotNull()).distinct()


def value_map(values: DataFrame, transform) -> DataFrame:
    return values.select("input", transform(F.col("input")).alias("output"))


def split_bilingual_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """English parts of the main-heating descriptions."""
    dom = _read(spark, source_dir, tables.DOMESTIC)
    return value_map(distinct_inputs([(dom, "MAINHEAT_DESCRIPTION")]), split_bilingual)


def standardise_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised floor, main-heating and window descriptions."""
    dom = _read(spark, source_dir, tables.DOMESTIC)
    cols = ["FLOOR_DESCRIPTION", "MAINHEAT_DESCRIPTION", "WINDOWS_DESCRIPTION"]
    return value_map(distinct_inputs([(dom, c) for c in cols]), standardise_text)


def standardised_fuels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-domestic certificate with its heating fuel in standard wording.

    The few different texts are standardised once each and joined back.
    """
    certificates = _read(spark, source_dir, tables.NONDOMESTIC).select("LMK_KEY", "MAIN_HEATING_FUEL")
    return map_distinct(certificates, "MAIN_HEATING_FUEL", standardise_text, output="fuel")


def normalise_u_value_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """U-value repair of lower-cased floor, wall and roof descriptions."""
    dom = _read(spark, source_dir, tables.DOMESTIC)
    cols = ["FLOOR_DESCRIPTION", "WALLS_DESCRIPTION", "ROOF_DESCRIPTION"]
    return value_map(distinct_inputs([(dom, c) for c in cols], prepare=F.lower), normalise_u_value)


def _rule_values(spark, source_dir, column: str, field: str, kinds) -> DataFrame:
    dom = _read(spark, source_dir, tables.DOMESTIC)
    values = distinct_inputs([(dom, column)], prepare=F.lower)
    rules = _read(spark, source_dir, tables.RULES)
    return apply_rules(values, "input", rules, [field], output="output", kinds=kinds).select("input", "output")


def apply_substring_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generic description rules (replace-all only) on floor descriptions."""
    return _rule_values(spark, source_dir, "FLOOR_DESCRIPTION", "description", [SUBSTRING])


def apply_recode_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roof rules (replace-all and whole-value) on roof descriptions."""
    return _rule_values(spark, source_dir, "ROOF_DESCRIPTION", "roof", [SUBSTRING, RECODE])


def age_band_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published age band of every raw E&W and Scottish construction age."""
    values = distinct_inputs(
        [
            (_read(spark, source_dir, tables.DOMESTIC), "CONSTRUCTION_AGE_BAND"),
            (_read(spark, source_dir, tables.SCOT_DOMESTIC), "PART_1_CONSTRUCTION_AGE_BAND"),
        ]
    )
    return value_map(values, age_band)


def tenure_values(spark: SparkSession, source_dir: str) -> DataFrame:
    values = distinct_inputs(
        [
            (_read(spark, source_dir, tables.DOMESTIC), "TENURE"),
            (_read(spark, source_dir, tables.SCOT_DOMESTIC), "TENURE"),
        ]
    )
    return value_map(values, pub.publish_tenure)


def fuel_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_map(distinct_inputs([(_read(spark, source_dir, tables.DOMESTIC), "MAIN_FUEL")]), pub.publish_fuel)


def solar_values(spark: SparkSession, source_dir: str) -> DataFrame:
    values = distinct_inputs(
        [
            (_read(spark, source_dir, tables.DOMESTIC), "SOLAR_WATER_HEATING_FLAG"),
            (_read(spark, source_dir, tables.SCOT_DOMESTIC), "SOLAR_WATER_HEATING"),
        ]
    )
    return value_map(values, pub.publish_solar)


def window_description_values(spark: SparkSession, source_dir: str) -> DataFrame:
    values = distinct_inputs([(_read(spark, source_dir, tables.DOMESTIC), "WINDOWS_DESCRIPTION")])
    return value_map(values, pub.publish_window_description)


def lighting_percent(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Share of low-energy lighting per distinct lighting description.

    Each value gets the lighting column's common cleaning (English parts,
    standardised, Welsh phrases translated), then the lighting wording is
    reduced to a number.  ``percent`` is that number cut to an integer; text
    that is not a number is left in ``cleaned`` with a null ``percent`` for
    review; with ``strict`` such text stops the job instead.
    """
    from certlake.plans.cleaning import DOMESTIC_TEXT, text_dictionary

    spec = [s for s in DOMESTIC_TEXT if s.column == "LIGHTING_DESCRIPTION"]
    dom = _read(spark, source_dir, tables.DOMESTIC).select("LIGHTING_DESCRIPTION")
    cleaned = text_dictionary(dom, spec, _read(spark, source_dir, tables.RULES))
    reduced = cleaned.select("input", lighting_text(F.col("output")).alias("cleaned"))
    result = reduced.select("input", "cleaned", truncate_to_int(F.col("cleaned")).alias("percent"))
    if strict:
        leftover = result.where(F.col("percent").isNull() & (F.col("cleaned") != ""))
        if leftover.limit(1).count() > 0:
            raise quality.UnknownValuesError("LIGHTING_DESCRIPTION holds text that is not a percentage")
    return result


ELEMENT_RATING_COLUMNS = [
    "MAINHEAT_ENERGY_EFF",
    "MAINHEATC_ENERGY_EFF",
    "HOT_WATER_ENERGY_EFF",
    "FLOOR_ENERGY_EFF",
    "WINDOWS_ENERGY_EFF",
    "WALLS_ENERGY_EFF",
    "ROOF_ENERGY_EFF",
    "LIGHTING_ENERGY_EFF",
]


def publish_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of each certificate restricted to their closed level sets."""
    certs = _read(spark, source_dir, tables.DOMESTIC).select(
        "LMK_KEY", "CURRENT_ENERGY_RATING", "BUILT_FORM", *ELEMENT_RATING_COLUMNS
    ).distinct()
    return certs.select(
        "LMK_KEY",
        pub.publish_rating("CURRENT_ENERGY_RATING").alias("cur_rate"),
        pub.publish_built_form("BUILT_FORM").alias("b_type"),
        *[pub.publish_element_rating(c).alias(c) for c in ELEMENT_RATING_COLUMNS],
    )


def round_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Floor area per certificate rounded to whole m², halves to even."""
    certs = _read(spark, source_dir, tables.DOMESTIC).select("LMK_KEY", "TOTAL_FLOOR_AREA").distinct()
    return certs.select("LMK_KEY", F.bround("TOTAL_FLOOR_AREA", 0).cast("double").alias("area"))


def inspection_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year of each certificate's inspection."""
    certs = _read(spark, source_dir, tables.DOMESTIC).select(
        "LMK_KEY", F.year("INSPECTION_DATE").cast("int").alias("year")
    )
    return certs.distinct()


def require_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """E&W domestic certificates with a parsed property key."""
    certs = _read(spark, source_dir, tables.DOMESTIC).select("LMK_KEY", parse_uprn(F.col("UPRN")).alias("UPRN"))
    return certs.where(F.col("UPRN").isNotNull())


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest E&W domestic certificate per property by inspection date."""
    from certlake.operators import relational

    certs = _read(spark, source_dir, tables.DOMESTIC).select(
        parse_uprn(F.col("UPRN")).alias("UPRN"), "LMK_KEY", "INSPECTION_DATE"
    ).where(F.col("UPRN").isNotNull())
    return relational.latest_per_key(certs, "UPRN", "INSPECTION_DATE", ties=["LMK_KEY"])


def attach_location_nondomestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-domestic certificate with its lookup point (null if none)."""
    certs = _read(spark, source_dir, tables.NONDOMESTIC).select("LMK_KEY", "UPRN")
    return attach_location(certs, _read(spark, source_dir, tables.LOCATIONS), "UPRN", how="left")


def harmonise_scottish_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scottish domestic register under E&W column names."""
    return harmonise_names(_read(spark, source_dir, tables.SCOT_DOMESTIC), SCOTTISH_DOMESTIC_NAMES)


def align_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns the E&W and renamed Scottish domestic registers do not share."""
    ew = _read(spark, source_dir, tables.DOMESTIC)
    scot = harmonise_names(_read(spark, source_dir, tables.SCOT_DOMESTIC), SCOTTISH_DOMESTIC_NAMES)
    return align_report(ew, scot, "ew", "scotland")


def unknown_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw categorical values outside their field's vocabulary, with row counts."""
    vocabulary = _read(spark, source_dir, tables.VOCABULARY)
    dom = quality.unknown_values(
        _read(spark, source_dir, tables.DOMESTIC), vocabulary, quality.DOMESTIC_VOCABULARY_COLUMNS
    )
    nondom = quality.unknown_values(
        _read(spark, source_dir, tables.NONDOMESTIC), vocabulary, quality.NONDOMESTIC_VOCABULARY_COLUMNS
    )
    return dom.unionByName(nondom)


def enforce_vocabulary(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Encode the wall rating by vocabulary order; quarantine unknown ratings.

    Certificates whose rating is outside the vocabulary are written, with
    the value, to a quarantine table.  With ``strict`` the job fails before
    writing anything when there is any such certificate.
    """
    certs = _read(spark, source_dir, tables.DOMESTIC).select("LMK_KEY", "WALLS_ENERGY_EFF").distinct()
    accepted, quarantined = quality.split_by_vocabulary(
        certs, "WALLS_ENERGY_EFF", _read(spark, source_dir, tables.VOCABULARY), "energy_eff"
    )
    if strict and quarantined.limit(1).count() > 0:
        raise quality.UnknownValuesError("WALLS_ENERGY_EFF holds values outside the energy_eff vocabulary")
    stage.write_stage(quarantined, f"{stage_dir(spark)}/quarantine/walls_energy_eff")
    return stage.stage_and_reload(
        accepted.select("LMK_KEY", "WALLS_ENERGY_EFF", F.col("code").cast("int").alias("code")),
        f"{stage_dir(spark)}/clean/walls_energy_eff_coded",
    )


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of heating fuel and rating band among non-domestic certificates."""
    return quality.value_counts(
        _read(spark, source_dir, tables.NONDOMESTIC), ["MAIN_HEATING_FUEL", "ASSET_RATING_BAND"], distinct_on="LMK_KEY"
    )


def all_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw domestic register that hold no value in any row."""
    return quality.all_null_columns(_read(spark, source_dir, tables.DOMESTIC))


# DuckDB SQL (over the tables as views under their names) stating
# what each column job returns.  The test suite compares the jobs with them.


_ELEMENT_LEVELS = "('Very Good', 'Good', 'Average', 'Poor', 'Very Poor')"

PUBLISHED_RATINGS_SQL = f"""
SELECT DISTINCT
  LMK_KEY,
  CASE WHEN CURRENT_ENERGY_RATING IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN CURRENT_ENERGY_RATING END AS cur_rate,
  CASE WHEN BUILT_FORM <> 'NO DATA!' THEN BUILT_FORM END AS b_type,
  {", ".join(f"CASE WHEN {c} IN {_ELEMENT_LEVELS} THEN {c} END AS {c}" for c in ELEMENT_RATING_COLUMNS)}
FROM domestic_certs
"""

PUBLISHED_TENURE_SQL = """
WITH v AS (
  SELECT TENURE AS input FROM domestic_certs
  UNION SELECT TENURE FROM scot_domestic_certs
)
SELECT input,
  replace(lower(CASE WHEN input IN ('NO DATA!',
      'Not defined - use in the case of a new dwelling for which the intended tenure in not known. It is not to be used for an existing dwelling')
    THEN 'unknown' ELSE input END), 'rental', 'rented') AS output
FROM v WHERE input IS NOT NULL
"""

PUBLISHED_FUEL_SQL = """
SELECT input,
  trim(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      lower(input),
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
    ' ' || chr(9) || chr(13) || chr(10)) AS output
FROM (SELECT DISTINCT MAIN_FUEL AS input FROM domestic_certs WHERE MAIN_FUEL IS NOT NULL)
"""

PUBLISHED_SOLAR_SQL = """
WITH v AS (
  SELECT CAST(SOLAR_WATER_HEATING_FLAG AS VARCHAR) AS input FROM domestic_certs
  UNION SELECT CAST(SOLAR_WATER_HEATING AS VARCHAR) FROM scot_domestic_certs
)
SELECT input,
  CASE WHEN input IN ('false', 'FALSE', 'N') THEN 'no'
       WHEN input IN ('true', 'TRUE', 'Y') THEN 'yes'
       ELSE input END AS output
FROM v WHERE input IS NOT NULL
"""

PUBLISHED_WINDOW_DESCRIPTIONS_SQL = """
SELECT input, lower(replace(input, 'description: ', '')) AS output
FROM (SELECT DISTINCT WINDOWS_DESCRIPTION AS input FROM domestic_certs WHERE WINDOWS_DESCRIPTION IS NOT NULL)
"""

ENGLISH_PARTS_SQL = """
WITH v AS (
  SELECT DISTINCT MAINHEAT_DESCRIPTION AS input FROM domestic_certs WHERE MAINHEAT_DESCRIPTION IS NOT NULL
), p AS (
  SELECT input,
    string_split(CASE WHEN suffix(input, '|') THEN left(input, length(input) - 1) ELSE input END, '|') AS pieces
  FROM v
)
SELECT input,
  CASE WHEN len(pieces) % 2 = 0
       THEN array_to_string(list_filter(pieces, lambda x, i: i % 2 = 1), '')
       ELSE input END AS output
FROM p
"""



def standardised_sql(expr: str) -> str:
    """DuckDB text of the standardisation of the SQL expression ``expr``."""
    return f"""replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    lower({expr}),
    repeat('?', 52), ', '),
    'house coal', 'coal'),
    '&', 'and'),
    ', , ', ', '),
    ' , ', ', '),
    'average thermal transmittance ', ''),
    'trawsyriannedd thermol cyfartalog ', ''),
    '= ', ''),
    '- ', ' '),
    '  ', ' '),
    'fully', 'full'),
    'electricity', 'electric'),
    'description:', '')"""


STANDARDISED_TEXT_SQL = f"""
WITH v AS (
  SELECT FLOOR_DESCRIPTION AS input FROM domestic_certs
  UNION SELECT MAINHEAT_DESCRIPTION FROM domestic_certs
  UNION SELECT WINDOWS_DESCRIPTION FROM domestic_certs
)
SELECT input,
  {standardised_sql('input')} AS output
FROM v WHERE input IS NOT NULL
"""

# The number is printed with max(2, d) decimals, d being the decimals that
# show it at two significant digits: C-style '%.1e' gives those digits.
U_VALUES_SQL = r"""
WITH v AS (
  SELECT lower(FLOOR_DESCRIPTION) AS input FROM domestic_certs
  UNION SELECT lower(WALLS_DESCRIPTION) FROM domestic_certs
  UNION SELECT lower(ROOF_DESCRIPTION) FROM domestic_certs
), r AS (
  SELECT input,
    replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(
        replace(input, '²', '2'),
        'w/m?k', 'w/m2k'), 'w/m-¦k', 'w/m2k'), 'w/m¦k', 'w/m2k'), 'w/m+é-¦k', 'w/m2k'),
        'w/m+é¦k', 'w/m2k'), 'w/ma?k', 'w/m2k'), 'w/mâ2k', 'w/m2k'), 'w/mand#0178;k', 'w/m2k'),
        'w/m??k', 'w/m2k'),
      '-', '') AS fixed
  FROM v WHERE input IS NOT NULL
), t AS (
  SELECT *, string_split(fixed, ' ') AS tok FROM r
), n AS (
  SELECT *, tok[1] AS first,
    CASE WHEN regexp_full_match(tok[1], '[+]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+]?[0-9]+)?')
         THEN TRY_CAST(tok[1] AS DOUBLE) END AS num
  FROM t
), d AS (
  SELECT *,
    CASE WHEN num > 0 THEN
      (CASE WHEN substr(printf('%.1e', num), 3, 1) = '0' THEN 0 ELSE 1 END)
      - CAST(split_part(printf('%.1e', num), 'e', 2) AS INTEGER)
    END AS needed
  FROM n
)
SELECT input,
  CASE WHEN NOT contains(input, 'w') THEN input
       WHEN NOT contains(fixed, 'w/m2k') OR len(tok) <> 2 THEN fixed
       WHEN length(first) = 4 THEN fixed
       WHEN first = 'nan' THEN fixed
       WHEN num IS NULL THEN 'NA ' || tok[2]
       ELSE printf('%.' || CAST(greatest(2, coalesce(needed, 2)) AS VARCHAR) || 'f', num) || ' ' || tok[2]
  END AS output
FROM d
"""


def _rules_sql(column: str, field: str, kinds: tuple[str, ...]) -> str:
    """Rules applied one at a time in seq order by a recursive query."""
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
WITH RECURSIVE v AS (
  SELECT DISTINCT lower({column}) AS input FROM domestic_certs WHERE {column} IS NOT NULL
), rules AS (
  SELECT row_number() OVER (ORDER BY seq) AS step, kind, from_text, to_text
  FROM text_rules WHERE field = '{field}' AND kind IN ({kind_list})
), applied(input, output, step) AS (
  SELECT input, input, 0 FROM v
  UNION ALL
  SELECT a.input,
    CASE WHEN r.kind = 'substring' THEN replace(a.output, r.from_text, coalesce(r.to_text, ''))
         WHEN a.output = r.from_text THEN r.to_text
         ELSE a.output END,
    a.step + 1
  FROM applied a JOIN rules r ON r.step = a.step + 1
)
SELECT input, output FROM applied
WHERE step = (SELECT coalesce(max(step), 0) FROM rules)
"""


DESCRIPTION_RULES_SQL = _rules_sql("FLOOR_DESCRIPTION", "description", ("substring",))
ROOF_RULES_SQL = _rules_sql("ROOF_DESCRIPTION", "roof", ("substring", "recode"))

ROUNDED_AREA_SQL = """
SELECT DISTINCT LMK_KEY, CAST(round_even(TOTAL_FLOOR_AREA, 0) AS DOUBLE) AS area FROM domestic_certs
"""

INSPECTION_YEAR_SQL = """
SELECT DISTINCT LMK_KEY, CAST(year(INSPECTION_DATE) AS INTEGER) AS year FROM domestic_certs
"""

_NUMBER_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

AGE_BANDS_SQL = rf"""
WITH v AS (
  SELECT CONSTRUCTION_AGE_BAND AS input FROM domestic_certs
  UNION SELECT PART_1_CONSTRUCTION_AGE_BAND FROM scot_domestic_certs
), s AS (
  SELECT input, replace(input, 'England and Wales: ', '') AS t FROM v WHERE input IS NOT NULL
), m AS (
  SELECT input, CASE WHEN t NOT IN ('INVALID!', 'NO DATA!') THEN t END AS t FROM s
), y AS (
  SELECT input, t,
    CASE WHEN regexp_full_match(trim(t), '{_NUMBER_RE}')
         THEN TRY_CAST(trunc(TRY_CAST(trim(t) AS DOUBLE)) AS INTEGER) END AS yr
  FROM m
), b AS (
  SELECT input,
    CASE WHEN yr IS NULL THEN t
         WHEN yr <= 1899 THEN 'before 1900'
         WHEN yr <= 1929 THEN '1900-1929'
         WHEN yr <= 1949 THEN '1930-1949'
         WHEN yr <= 1966 THEN '1950-1966'
         WHEN yr <= 1975 THEN '1967-1975'
         WHEN yr <= 1982 THEN '1976-1982'
         WHEN yr <= 1990 THEN '1983-1990'
         WHEN yr <= 1995 THEN '1991-1995'
         WHEN yr <= 2002 THEN '1996-2002'
         WHEN yr <= 2006 THEN '2003-2006'
         WHEN yr <= 2011 THEN '2007-2011'
         ELSE '2012 onwards' END AS t
  FROM y
)
SELECT input,
  CASE t WHEN 'before 1919' THEN 'before 1900'
         WHEN '1919-1929' THEN '1900-1929'
         WHEN '1950-1964' THEN '1950-1966'
         WHEN '1965-1975' THEN '1967-1975'
         WHEN '1976-1983' THEN '1976-1982'
         WHEN '1984-1991' THEN '1983-1990'
         WHEN '1992-1998' THEN '1991-1995'
         WHEN '1999-2002' THEN '1996-2002'
         WHEN '2003-2007' THEN '2003-2006'
         WHEN '2007 onwards' THEN '2007-2011'
         WHEN '2008 onwards' THEN '2007-2011'
         ELSE t END AS output
FROM b
"""

KEYED_CERTIFICATES_SQL = f"""
SELECT LMK_KEY, UPRN FROM (SELECT LMK_KEY, {UPRN_KEY_SQL} AS UPRN FROM domestic_certs) WHERE UPRN IS NOT NULL
"""

NEWEST_BY_INSPECTION_SQL = f"""
WITH k AS (
  SELECT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE FROM domestic_certs
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
  FROM k WHERE key IS NOT NULL
)
SELECT key AS UPRN, LMK_KEY, INSPECTION_DATE FROM r WHERE rn = 1
"""

NONDOMESTIC_LOCATIONS_SQL = """
SELECT c.LMK_KEY, c.UPRN, l.geometry
FROM nondom_certs c LEFT JOIN uprn_locations l ON l.uprn = c.UPRN
"""

SCOTTISH_UNDER_EW_NAMES_SQL = """
SELECT * RENAME (
  OSG_UPRN AS UPRN,
  CURRENT_ENERGY_EFFICIENCY_RATING_BAND AS CURRENT_ENERGY_RATING,
  CURRENT_ENERGY_EFFICIENCY_RATING AS CURRENT_ENERGY_EFFICIENCY,
  POTENTIAL_ENERGY_EFFICIENCY_RATING AS POTENTIAL_ENERGY_EFFICIENCY,
  DATE_OF_ASSESSMENT AS INSPECTION_DATE,
  PART_1_CONSTRUCTION_AGE_BAND AS CONSTRUCTION_AGE_BAND,
  TOTAL_FLOOR_AREA_M2 AS TOTAL_FLOOR_AREA,
  MAIN_HEATING_1_FUEL_TYPE AS MAIN_FUEL,
  MULTIPLE_GLAZING_TYPE AS GLAZED_TYPE,
  WALL_DESCRIPTION AS WALLS_DESCRIPTION,
  WALL_ENERGY_EFF AS WALLS_ENERGY_EFF,
  PHOTOVOLTAIC_SUPPLY AS PHOTO_SUPPLY,
  SOLAR_WATER_HEATING AS SOLAR_WATER_HEATING_FLAG
) FROM scot_domestic_certs
"""

UNSHARED_COLUMNS_SQL = """
WITH ew AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'domestic_certs'
), scot AS (
  SELECT CASE column_name
    WHEN 'OSG_UPRN' THEN 'UPRN'
    WHEN 'CURRENT_ENERGY_EFFICIENCY_RATING_BAND' THEN 'CURRENT_ENERGY_RATING'
    WHEN 'CURRENT_ENERGY_EFFICIENCY_RATING' THEN 'CURRENT_ENERGY_EFFICIENCY'
    WHEN 'POTENTIAL_ENERGY_EFFICIENCY_RATING' THEN 'POTENTIAL_ENERGY_EFFICIENCY'
    WHEN 'DATE_OF_ASSESSMENT' THEN 'INSPECTION_DATE'
    WHEN 'PART_1_CONSTRUCTION_AGE_BAND' THEN 'CONSTRUCTION_AGE_BAND'
    WHEN 'TOTAL_FLOOR_AREA_M2' THEN 'TOTAL_FLOOR_AREA'
    WHEN 'MAIN_HEATING_1_FUEL_TYPE' THEN 'MAIN_FUEL'
    WHEN 'MULTIPLE_GLAZING_TYPE' THEN 'GLAZED_TYPE'
    WHEN 'WALL_DESCRIPTION' THEN 'WALLS_DESCRIPTION'
    WHEN 'WALL_ENERGY_EFF' THEN 'WALLS_ENERGY_EFF'
    WHEN 'PHOTOVOLTAIC_SUPPLY' THEN 'PHOTO_SUPPLY'
    WHEN 'SOLAR_WATER_HEATING' THEN 'SOLAR_WATER_HEATING_FLAG'
    ELSE column_name END AS column_name
  FROM information_schema.columns WHERE table_name = 'scot_domestic_certs'
)
SELECT column_name, 'ew' AS side FROM ew WHERE column_name NOT IN (SELECT column_name FROM scot)
UNION ALL
SELECT column_name, 'scotland' AS side FROM scot WHERE column_name NOT IN (SELECT column_name FROM ew)
"""

_VOCABULARY_PAIRS = [(c, f) for c, f in quality.DOMESTIC_VOCABULARY_COLUMNS.items()]

UNKNOWN_VALUES_SQL = (
    "WITH v AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{f}' AS field, CAST({c} AS VARCHAR) AS value FROM domestic_certs"
        for c, f in _VOCABULARY_PAIRS
    )
    + "\n  UNION ALL SELECT 'ASSET_RATING_BAND', 'nondom_band', ASSET_RATING_BAND FROM nondom_certs\n)\n"
    + """SELECT column_name, value, count(*) AS rows
FROM v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM field_vocabulary w WHERE w.field = v.field AND w.value = v.value)
GROUP BY column_name, value
"""
)

WALL_RATING_CODES_SQL = """
WITH c AS (SELECT DISTINCT LMK_KEY, WALLS_ENERGY_EFF FROM domestic_certs),
codes AS (SELECT value, min(ordinal) AS code FROM field_vocabulary WHERE field = 'energy_eff' GROUP BY value)
SELECT c.LMK_KEY, c.WALLS_ENERGY_EFF, CAST(codes.code AS INTEGER) AS code
FROM c LEFT JOIN codes ON codes.value = c.WALLS_ENERGY_EFF
WHERE c.WALLS_ENERGY_EFF IS NULL OR codes.code IS NOT NULL
"""

NONDOMESTIC_VALUE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT LMK_KEY, MAIN_HEATING_FUEL, ASSET_RATING_BAND FROM nondom_certs)
SELECT 'MAIN_HEATING_FUEL' AS field, MAIN_HEATING_FUEL AS value, count(*) AS n FROM c GROUP BY 2
UNION ALL
SELECT 'ASSET_RATING_BAND', ASSET_RATING_BAND, count(*) FROM c GROUP BY 2
"""

EMPTY_COLUMNS_SQL = """
WITH counts AS (SELECT count(COLUMNS(*)) FROM domestic_certs)
SELECT column_name FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n) WHERE n = 0
"""


def _lighting_percent_sql() -> str:
    from certlake.functions.text import LIGHTING_RECODES, LIGHTING_REPLACEMENTS

    def quoted(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    replaced = "t.output"
    for source, target in LIGHTING_REPLACEMENTS:
        replaced = f"replace({replaced}, {quoted(source)}, {quoted(target)})"
    recoded = "r"
    for source, target in LIGHTING_RECODES:
        recoded = f"CASE WHEN {recoded} = {quoted(source)} THEN {quoted(target)} ELSE {recoded} END"
    return f"""
WITH RECURSIVE v AS (
  SELECT DISTINCT LIGHTING_DESCRIPTION AS input FROM domestic_certs WHERE LIGHTING_DESCRIPTION IS NOT NULL
), p AS (
  SELECT input,
    string_split(CASE WHEN suffix(input, '|') THEN left(input, length(input) - 1) ELSE input END, '|') AS pieces
  FROM v
), e AS (
  SELECT input,
    CASE WHEN len(pieces) % 2 = 0
         THEN array_to_string(list_filter(pieces, lambda x, i: i % 2 = 1), '')
         ELSE input END AS english
  FROM p
), s AS (
  SELECT input, {standardised_sql('english')} AS standard FROM e
), rules AS (
  SELECT row_number() OVER (ORDER BY seq) AS step, kind, from_text, to_text
  FROM text_rules WHERE field = 'welsh'
), applied(input, output, step) AS (
  SELECT input, standard, 0 FROM s
  UNION ALL
  SELECT a.input,
    CASE WHEN r.kind = 'substring' THEN replace(a.output, r.from_text, coalesce(r.to_text, ''))
         WHEN a.output = r.from_text THEN r.to_text
         ELSE a.output END,
    a.step + 1
  FROM applied a JOIN rules r ON r.step = a.step + 1
), t AS (
  SELECT input, output FROM applied WHERE step = (SELECT coalesce(max(step), 0) FROM rules)
), l AS (
  SELECT input, {recoded} AS cleaned
  FROM (SELECT input, {replaced} AS r FROM t)
)
SELECT input, cleaned,
  CASE WHEN regexp_full_match(trim(cleaned), '{_NUMBER_RE}')
       THEN TRY_CAST(trunc(TRY_CAST(trim(cleaned) AS DOUBLE)) AS INTEGER) END AS percent
FROM l
"""


LIGHTING_PERCENT_SQL = _lighting_percent_sql()
