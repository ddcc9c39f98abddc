"""Jobs over a home's certificates, on certificates made up for the test."""

from __future__ import annotations

import datetime as dt

from certlake.plans import columns, history, pages
from certlake.sources import csv

SCHEMA = (
    "UPRN string, LMK_KEY long, INSPECTION_DATE date, CURRENT_ENERGY_RATING string, CURRENT_ENERGY_EFFICIENCY int, BUILT_FORM string, TOTAL_FLOOR_AREA double, "
    "CONSTRUCTION_AGE_BAND string, GLAZED_TYPE string, FLOOR_DESCRIPTION string, WALLS_DESCRIPTION string, ROOF_DESCRIPTION string, WINDOWS_DESCRIPTION string, ADDRESS1 string, POSTCODE string"
)


def certificate(uprn, key, year, rating="C", efficiency=70, form=None, area=None):
    return (uprn, key, year and dt.date(year, 6, 1), rating, efficiency, form, area, *[None] * 6, "1 High St", "AB1")


def test_gaps_are_filled_from_the_newest_that_has_them(spark):
    rows = [
        certificate("1", 10, 2020, form="NO DATA!"), certificate("1", 11, 2015, form=" Flat ", area=50.0), certificate("1", 12, 2012, form="House", area=40.0),
        certificate("1", 13, None, form="Undated"), certificate("2.0", 20, None, form="", area=1.0), certificate("x", 30, 2020, form="House"),
    ]
    got = {r.UPRN: r for r in history.complete_homes_frame(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert {u: (r.LMK_KEY, r.BUILT_FORM, r.TOTAL_FLOOR_AREA, r.filled) for u, r in got.items()} == {
        1: (10, " Flat ", 50.0, ["BUILT_FORM", "TOTAL_FLOOR_AREA"]), 2: (20, None, 1.0, []),
    }


def test_stock_keeps_homes_until_their_next_certificate(spark):
    rows = [
        certificate("1", 1, 2010, "D", 60), certificate("1", 2, 2013, "B", 85), certificate("1", 3, 2013, "A", 95),
        certificate("2", 4, 2011, "INVALID!", None), certificate("3", 5, 2010, "D", 50), certificate("4", 6, None), certificate(None, 7, 1990),
    ]
    got = history.stock_by_year_frame(spark.createDataFrame(rows + rows[:1], SCHEMA)).orderBy("year", "rating").collect()
    assert [tuple(r) for r in got] == [
        (2010, "D", 2, 55.0), (2011, None, 1, None), (2011, "D", 2, 55.0), (2012, None, 1, None), (2012, "D", 2, 55.0),
        (2013, None, 1, None), (2013, "B", 1, 85.0), (2013, "D", 1, 50.0),
    ]


def test_advice_that_is_gone_or_kept(spark):
    rows = [certificate("1", 1, 2010, efficiency=50), certificate("1", 2, 2012, efficiency=60), certificate("1", 3, 2014, efficiency=None), certificate("2", 4, 2010), certificate("3", 5, None)]
    advice = [(1, "loft"), (1, "loft"), (1, "walls"), (2, "walls"), (2, ""), (3, "solar"), (4, "loft"), (5, "loft"), (2, None)]
    got = history.advice_outcomes_frame(spark.createDataFrame(rows + rows[:1], SCHEMA), spark.createDataFrame(advice, "LMK_KEY long, IMPROVEMENT_SUMMARY_TEXT string"))
    assert sorted(tuple(r) for r in got.collect()) == [("loft", 1, 1, 10.0, None), ("walls", 2, 1, None, 10.0)]


def test_a_page_is_read_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_ROWS", 7)
    monkeypatch.setattr(pages, "SECTION_PAGES", 2)
    rows = [certificate(str(i), i, 2000 + i % 9 if i % 5 else None) for i in range(50)]
    pages.write_pages(spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(4), str(tmp_path / "pages"))
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or dt.date.min).toordinal(), r[1]))
    for page in (1, 4, 8):
        found = pages.read_page(spark, str(tmp_path / "pages"), page)
        assert [(r.position, r.LMK_KEY) for r in found.collect()] == [(i + 1, order[i][1]) for i in range(7 * page - 7, min(7 * page, 50))]
        assert all(f"section={page // 2}" in f for f in found.inputFiles()) or len(found.inputFiles()) > 1


def test_types_follow_from_all_values(spark, tmp_path):
    columns = {
        "whole": ["1", " -20\t", "NA", "9223372036854775807"], "large": ["1", "9223372036854775808", "", "2"], "decimal": ["1.5", "-2e10", "3", "NA"],
        "day": ["2020-02-29", "2021-01-01", "", ""], "no_day": ["2021-02-29", "2021-01-01", "", ""], "time": ["2020-01-01 10:00:00", "2020-01-01 10:00:00.5", "", ""],
        "mixed": ["2020-01-01 10:00:00", "2020-01-01", "", ""], "cost": ["1", "2", "n/a", "3"], "none": ["", "NA", " ", ""], "text": ["a, b", 'say "x"', "two\nlines", "é"],
    }
    rows = list(zip(*columns.values(), strict=True))
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).repartition(3)
    frame.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(str(tmp_path / "export"))
    typed, report = csv.type_by_values(csv.read_text_csv(spark, str(tmp_path / "export"), multiLine="true"))
    assert {r.column_name: (r.type, r.filled) for r in report.collect()} == {
        "whole": ("bigint", 3), "large": ("double", 3), "decimal": ("double", 3), "day": ("date", 2), "no_day": ("string", 2), "time": ("timestamp", 2),
        "mixed": ("string", 2), "cost": ("string", 4), "none": ("string", 0), "text": ("string", 4),
    }
    assert {r.whole for r in typed.collect()} == {1, -20, None, 9223372036854775807}
    assert {r.text for r in typed.collect()} == set(columns["text"])


def test_only_values_that_start_like_numbers_are_matched_against_patterns(spark):
    values = {
        "5": "bigint", "-5": "bigint", "-0.5": "double", "9e9": "double", "0001-01-01": "date", "2020-01-01T10:00": "timestamp",
        ".5": "string", "+5": "string", "/5": "string", ":5": "string", "-": "string", "5 High St": "string", "٣": "string", "~": "string", "": "string", None: "string",
    }
    text = spark.createDataFrame([tuple(values)] * 2, ", ".join(f"c{i} string" for i in range(len(values))))
    got = [(r.type, r.filled) for r in csv.column_types(text).collect()]
    assert got == [(kind, 0 if value is None else 2) for value, kind in values.items()]
    plan = csv.column_types(text.select("c0"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("<= :)") < plan.find("RLIKE")


def test_fuels_are_standardised_once_and_joined_back(spark, tmp_path):
    rows = [(1, "Grid Supplied Electricity & Gas"), (2, None), (3, "OIL"), (4, "OIL")]
    spark.createDataFrame(rows, "LMK_KEY long, MAIN_HEATING_FUEL string").write.parquet(str(tmp_path / "nondom_certs.parquet"))
    got = columns.standardised_fuels(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(1, rows[0][1], "grid supplied electric and gas"), (2, None, None), (3, "OIL", "oil"), (4, "OIL", "oil")]
