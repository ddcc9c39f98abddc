"""Learned translations, retrofit costs and the energy map on made-up rows."""

from __future__ import annotations

import datetime as dt

from certlake.plans import housing, welsh


def test_welsh_wording_takes_the_commonest_english_and_the_numbers_of_the_text(spark):
    texts = [
        "Pitched, 150 mm loft insulation|Ar oleddf, 150 mm o inswleiddio yn y llofft",
        "Ar oleddf, 200 mm o inswleiddio yn y llofft",
        " AR OLEDDF, 75 mm o inswleiddio yn y llofft ",
        "Solid|Solet",
        "Solid|Solet",
        "Firm|Solet",
        "Solet",
        "Solet",
        "Wall 5|Wal 6",  # other numbers
        "Wal 7",
        "|Dim",  # no English
        "Dim",
        "Same|same",
        "same",
        "a|b|c",
        "b",
        None,
    ]
    frame = spark.createDataFrame([(t,) for t in texts], "ROOF_DESCRIPTION string")
    got = {r["input"]: (r["column_name"], r["output"], r["rows"]) for r in welsh.translated_descriptions(frame).collect()}
    assert got == {
        "Ar oleddf, 200 mm o inswleiddio yn y llofft": ("ROOF_DESCRIPTION", "pitched, 200 mm loft insulation", 1),
        " AR OLEDDF, 75 mm o inswleiddio yn y llofft ": ("ROOF_DESCRIPTION", "pitched, 75 mm loft insulation", 1),
        "Solet": ("ROOF_DESCRIPTION", "solid", 2),
    }


def test_costs_of_advice_on_the_newest_certificate(spark):
    day = dt.date(2020, 1, 1)
    homes = [("1", 10, day, "C"), ("1", 11, dt.date(2021, 1, 1), "B"), ("2", 20, day, "INVALID!"), ("3", 30, None, "B"), (None, 40, day, "B")]
    domestic = spark.createDataFrame(homes, "UPRN string, LMK_KEY long, INSPECTION_DATE date, CURRENT_ENERGY_RATING string")
    advice = [(10, "£999"), (11, "£500 - £1,500"), (11, "£30"), (11, "about £5"), (11, None), (11, ""), (20, "£1 -£2\n"), (40, "£7")]
    recommendations = spark.createDataFrame(advice, "LMK_KEY long, INDICATIVE_COST string")
    got = {r["rating"]: tuple(r)[1:] for r in housing.retrofit_costs_frame(domestic, recommendations).collect()}
    assert got == {"B": (2, 1, 5, 3, 530, 1530), None: (1, 1, 1, 1, 0, 0)}


def test_homes_on_an_edge_belong_to_the_next_square(spark):
    homes = [
        ((10_000.0, 9_999.9), 60, "C", "mains gas (unknown)"),
        ((19_999.9, 0.0), None, "D", None),
        ((-0.1, 20_000.0), None, None, "electricity"),
    ]
    frame = spark.createDataFrame(homes, "geometry struct<x: double, y: double>, cur_ee int, cur_rate string, fuel string")
    got = {tuple(r) for r in housing.energy_map_frame(frame).collect()}
    assert got == {(1, 0, 2, 60.0, 1, 1), (-1, 2, 1, None, 0, 0)}
