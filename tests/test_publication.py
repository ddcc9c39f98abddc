"""The published GB domestic table against the publication rules applied
row by row in plain Python to the two cleaned registers."""

from __future__ import annotations

import re
from collections import Counter

from certlake.plans import cleaning, publication
from tests.compare import _norm

TENURE_NOTICE = (
    "Not defined - use in the case of a new dwelling for which the intended tenure in not known. "
    "It is not to be used for an existing dwelling"
)
FUEL_STEPS = [
    ("- this is for backwards compatibility only and should not be used", ""),
    ("to be used only when there is no heating/hot-water system or data is from a community network", "none"),
    ("to be used only when there is no heating/hot-water system", "none"),
    ("no heating/hot-water system or data is from a community network", "none"),
    ("appliances able to use ", ""),
    ("(not community)", ""),
    ("solid fuel: ", ""),
    ("gas: ", ""),
    ("electric", "electricity"),
    ("electricity: ", ""),
    ("oil: ", ""),
]
BANDS = [(1899, "before 1900"), (1929, "1900-1929"), (1949, "1930-1949"), (1966, "1950-1966"),
         (1975, "1967-1975"), (1982, "1976-1982"), (1990, "1983-1990"), (1995, "1991-1995"),
         (2002, "1996-2002"), (2006, "2003-2006"), (2011, "2007-2011")]
ALIASES = {"before 1919": "before 1900", "1919-1929": "1900-1929", "1950-1964": "1950-1966",
           "1965-1975": "1967-1975", "1976-1983": "1976-1982", "1984-1991": "1983-1990",
           "1992-1998": "1991-1995", "1999-2002": "1996-2002", "2003-2007": "2003-2006",
           "2007 onwards": "2007-2011", "2008 onwards": "2007-2011"}
LEVELS = {"Very Good", "Good", "Average", "Poor", "Very Poor"}


def _age(v):
    if v is None:
        return None
    v = v.replace("England and Wales: ", "")
    if v in ("INVALID!", "NO DATA!"):
        return None
    t = v.strip()
    if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        year = int(float(t))
        v = next((label for last, label in BANDS if year <= last), "2012 onwards")
    return ALIASES.get(v, v)


def _fuel(v):
    if v is None:
        return None
    v = v.lower()
    for a, b in FUEL_STEPS:
        v = v.replace(a, b)
    # A home without heating has one wording, whatever its certificate said.
    return v.strip(" \t\r\n").replace("no heating/hot-water system", "none")


def _solar(v):
    if v is None:
        return None
    v = str(v).lower() if isinstance(v, bool) else v
    return {"false": "no", "FALSE": "no", "N": "no", "true": "yes", "TRUE": "yes", "Y": "yes"}.get(v, v)


def low(v):
    return None if v is None else v.lower()


def rating(v):
    return v if v in LEVELS else None


def _publish(r):
    tenure = r["TENURE"]
    if tenure is not None:
        tenure = ("unknown" if tenure in ("NO DATA!", TENURE_NOTICE) else tenure).lower().replace("rental", "rented")
    area = r["TOTAL_FLOOR_AREA"]
    return (
        r["UPRN"], r["ADDRESS1"],
        r["CURRENT_ENERGY_RATING"] if r["CURRENT_ENERGY_RATING"] in list("ABCDEFG") else None,
        r["CURRENT_ENERGY_EFFICIENCY"], r["POTENTIAL_ENERGY_EFFICIENCY"],
        None if r["BUILT_FORM"] == "NO DATA!" else r["BUILT_FORM"],
        r["PROPERTY_TYPE"], tenure, _age(r["CONSTRUCTION_AGE_BAND"]),
        None if area is None else float(round(area)),
        _fuel(r["MAIN_FUEL"]), low(r["MAINHEAT_DESCRIPTION"]), r["GLAZED_TYPE"], r["FLOOR_DESCRIPTION"],
        rating(r["FLOOR_ENERGY_EFF"]), low(r["HOTWATER_DESCRIPTION"]), rating(r["HOT_WATER_ENERGY_EFF"]),
        None if r["WINDOWS_DESCRIPTION"] is None else r["WINDOWS_DESCRIPTION"].replace("description: ", "").lower(),
        rating(r["WINDOWS_ENERGY_EFF"]), r["WALLS_DESCRIPTION"], rating(r["WALLS_ENERGY_EFF"]),
        r["ROOF_DESCRIPTION"], rating(r["ROOF_ENERGY_EFF"]), rating(r["MAINHEAT_ENERGY_EFF"]),
        r["MAINHEATCONT_DESCRIPTION"], rating(r["MAINHEATC_ENERGY_EFF"]), rating(r["LIGHTING_ENERGY_EFF"]),
        r["PHOTO_SUPPLY"], _solar(r["SOLAR_WATER_HEATING_FLAG"]), r["geometry"],
        None if r["INSPECTION_DATE"] is None else r["INSPECTION_DATE"].year,
    )


def test_gb_domestic_applies_every_publication_rule(spark, odd_dir):
    ew = cleaning.clean_domestic(spark, odd_dir)
    scot = cleaning.clean_domestic_scotland(spark, odd_dir)
    published = publication.gb_domestic_frame(ew, scot)
    assert published.columns[0] == "UPRN" and published.columns[-1] == "year"
    assert "INSPECTION_DATE" not in published.columns and "LIGHTING_DESCRIPTION" not in published.columns
    expected = Counter(_norm(_publish(r)) for r in ew.collect() + scot.collect())
    got = Counter(_norm(r) for r in published.collect())
    assert got == expected
