"""Publication harmonisers of the GB domestic and non-domestic tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certlake.functions.text import replace_all

RATING_BANDS = ["A", "B", "C", "D", "E", "F", "G"]
ELEMENT_RATINGS = ["Very Good", "Good", "Average", "Poor", "Very Poor"]

# Tenure values that publish as "unknown": the no-data marker and the
# register's notice for new dwellings.
TENURE_UNKNOWN = [
    "NO DATA!",
    "Not defined - use in the case of a new dwelling for which the intended "
    "tenure in not known. It is not to be used for an existing dwelling",
]

# Main-fuel wording, applied in this order after lower-casing.
FUEL_REPLACEMENTS: list[tuple[str, str]] = [
    ("- this is for backwards compatibility only and should not be used", ""),
    (
        "to be used only when there is no heating/hot-water system or data is "
        "from a community network",
        "none",
    ),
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

SOLAR_NO = ["false", "FALSE", "N"]
SOLAR_YES = ["true", "TRUE", "Y"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_rating(col: Column | str) -> Column:
    """Current rating band limited to A-G (exact), else null."""
    c = _col(col)
    return F.when(c.isin(*RATING_BANDS), c)


def publish_element_rating(col: Column | str) -> Column:
    """Element rating limited to Very Good ... Very Poor (exact), else null."""
    c = _col(col)
    return F.when(c.isin(*ELEMENT_RATINGS), c)


def publish_built_form(col: Column | str) -> Column:
    """Built form with the ``NO DATA!`` marker made null."""
    c = _col(col)
    return F.when(c != "NO DATA!", c)


def publish_tenure(col: Column | str) -> Column:
    """Markers -> 'unknown', lower-case, then 'rental' -> 'rented'."""
    c = _col(col)
    recoded = F.when(c.isin(*TENURE_UNKNOWN), F.lit("unknown")).otherwise(c)
    return F.replace(F.lower(recoded), F.lit("rental"), F.lit("rented"))


def publish_fuel(col: Column | str) -> Column:
    """Lower-case, ``FUEL_REPLACEMENTS`` in order, trim space/tab/CR/LF."""
    return F.btrim(replace_all(F.lower(_col(col)), FUEL_REPLACEMENTS), F.lit(" \t\r\n"))


def publish_solar(col: Column | str) -> Column:
    """Solar water heating flag as yes/no; other text is kept unchanged."""
    c = _col(col).cast("string")
    return F.when(c.isin(*SOLAR_NO), F.lit("no")).when(c.isin(*SOLAR_YES), F.lit("yes")).otherwise(c)


def publish_window_description(col: Column | str) -> Column:
    """Delete every case-sensitive 'description: ', then lower-case."""
    return F.lower(F.replace(_col(col), F.lit("description: "), F.lit("")))


def publish_nondomestic_band(col: Column | str) -> Column:
    """'Carbon Neu' -> 'A+', 'INVALID!' -> null, others unchanged."""
    c = _col(col)
    return F.when(c == "Carbon Neu", F.lit("A+")).when(c == "INVALID!", F.lit(None)).otherwise(c)


def publish_transaction(col: Column | str) -> Column:
    """Every full stop deleted."""
    return F.replace(_col(col), F.lit("."), F.lit(""))
