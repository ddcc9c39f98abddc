"""Approximate queries against exact answers, within their stated bounds,
and the display cleaner on everything but its open fuel text."""

from __future__ import annotations

import math

from certlake.functions.keys import UPRN_KEY_SQL
from certlake.plans import analytics, cleaning
from tests.compare import assert_same, duckdb_over

EXACT_DISTINCT_SQL = f"""
WITH k AS (
  SELECT 'domestic' AS register, {UPRN_KEY_SQL} AS key, year(LODGEMENT_DATE) AS year FROM domestic_certs
  UNION ALL SELECT 'nondomestic', UPRN, year(LODGEMENT_DATE) FROM nondom_certs
  UNION ALL SELECT 'display', UPRN, year(LODGEMENT_DATETIME) FROM display_certs
)
SELECT register, CAST(year AS INTEGER), count(DISTINCT key) FROM k WHERE key IS NOT NULL GROUP BY 1, 2
"""


def test_distinct_properties_within_two_percent(spark, medium_dir):
    exact = {(r[0], r[1]): r[2] for r in duckdb_over(medium_dir).execute(EXACT_DISTINCT_SQL).fetchall()}
    got = {(r["register"], r["year"]): r["properties"] for r in analytics.approx_distinct_properties(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n, (k, got[k], n)


def test_floor_area_quantiles_within_one_percent_of_rank(spark, odd_dir):
    con = duckdb_over(odd_dir)
    groups = {}
    for ptype, area in con.execute(
        "SELECT PROPERTY_TYPE, TOTAL_FLOOR_AREA FROM (SELECT DISTINCT LMK_KEY, PROPERTY_TYPE, TOTAL_FLOOR_AREA "
        "FROM domestic_certs WHERE TOTAL_FLOOR_AREA IS NOT NULL)"
    ).fetchall():
        groups.setdefault(ptype, []).append(area)
    result = {r["PROPERTY_TYPE"]: r for r in analytics.floor_area_quantiles(spark, odd_dir).collect()}
    assert result.keys() == groups.keys()
    for ptype, values in groups.items():
        values.sort()
        n = len(values)
        row = result[ptype]
        assert row["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = math.ceil(q * n)
            # ranks the reported value can hold (equal values share ranks)
            lo = sum(v < row[name] for v in values) + 1
            hi = sum(v <= row[name] for v in values)
            assert hi >= 1 and lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1, (ptype, name)


DISPLAY_WITHOUT_FUEL_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY UPRN ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
  FROM display_certs WHERE UPRN IS NOT NULL
)
SELECT r.UPRN, r.ADDRESS1, r.INSPECTION_DATE, r.PROPERTY_TYPE, r.TOTAL_FLOOR_AREA, r.CURRENT_OPERATIONAL_RATING,
       r.OPERATIONAL_RATING_BAND, r.ANNUAL_THERMAL_FUEL_USAGE, r.ANNUAL_ELECTRICAL_FUEL_USAGE,
       r.BUILDING_ENVIRONMENT, l.geometry
FROM r JOIN uprn_locations l ON l.uprn = r.UPRN
WHERE r.rn = 1 AND l.geometry.x IS NOT NULL AND l.geometry.y IS NOT NULL
"""


def test_display_cleaner_keeps_newest_located_rows(spark, odd_dir):
    cleaned = cleaning.clean_display(spark, odd_dir)
    assert cleaned.columns == cleaning.DISPLAY_COLUMNS + ["geometry"]
    assert_same(cleaned.drop("MAIN_HEATING_FUEL"), odd_dir, DISPLAY_WITHOUT_FUEL_SQL)
    fuels = {r[0] for r in cleaned.select("MAIN_HEATING_FUEL").distinct().collect()}
    assert all(f is None or f == f.lower() for f in fuels)
