"""Each job against DuckDB SQL stating what it returns, over the same tables.

Both the smallest full table set and the odd set (nulls, repeated rows,
repeated keys) are used.
"""

from __future__ import annotations

import pytest

from certlake.plans import  columns, welsh
from tests.compare import assert_same

CASES = {
    "publish_ratings": (columns.publish_ratings, columns.PUBLISHED_RATINGS_SQL),
    "publish_tenure": (columns.tenure_values, columns.PUBLISHED_TENURE_SQL),
    "publish_fuel": (columns.fuel_values, columns.PUBLISHED_FUEL_SQL),
    "publish_solar": (columns.solar_values, columns.PUBLISHED_SOLAR_SQL),
    "publish_descriptions": (columns.window_description_values, columns.PUBLISHED_WINDOW_DESCRIPTIONS_SQL),
    "split_bilingual": (columns.split_bilingual_values, columns.ENGLISH_PARTS_SQL),
    "standardise_text": (columns.standardise_text_values, columns.STANDARDISED_TEXT_SQL),
    "normalise_u_value": (columns.normalise_u_value_values, columns.U_VALUES_SQL),
    "apply_substring_rules": (columns.apply_substring_rules, columns.DESCRIPTION_RULES_SQL),
    "apply_recode_rules": (columns.apply_recode_rules, columns.ROOF_RULES_SQL),
    "round_area": (columns.round_area, columns.ROUNDED_AREA_SQL),
    "inspection_year": (columns.inspection_year, columns.INSPECTION_YEAR_SQL),
    "age_bands": (columns.age_band_values, columns.AGE_BANDS_SQL),
    "lighting_percent": (columns.lighting_percent, columns.LIGHTING_PERCENT_SQL),
    "require_key": (columns.require_key, columns.KEYED_CERTIFICATES_SQL),
    "latest_per_key": (columns.latest_per_key, columns.NEWEST_BY_INSPECTION_SQL),
    "attach_location": (columns.attach_location_nondomestic, columns.NONDOMESTIC_LOCATIONS_SQL),
    "harmonise_scottish_names": (columns.harmonise_scottish_names, columns.SCOTTISH_UNDER_EW_NAMES_SQL),
    "align_schemas": (columns.align_schemas, columns.UNSHARED_COLUMNS_SQL),
    "unknown_values": (columns.unknown_values, columns.UNKNOWN_VALUES_SQL),
    "enforce_vocabulary": (columns.enforce_vocabulary, columns.WALL_RATING_CODES_SQL),
    "value_counts": (columns.value_counts, columns.NONDOMESTIC_VALUE_COUNTS_SQL),
    "all_null_columns": (columns.all_null_columns, columns.EMPTY_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table_set", ["small_dir", "odd_dir"])
def test_job_matches_its_sql(spark, request, name, table_set):
    folder = request.getfixturevalue(table_set)
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)
