"""Construction age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certlake.functions.convert import truncate_to_int

# The twelve published age bands, oldest first, each with its inclusive
# last year (None: open-ended).  Bare years are binned into them.
AGE_BANDS: list[tuple[str, int | None]] = [
    ("before 1900", 1899),
    ("1900-1929", 1929),
    ("1930-1949", 1949),
    ("1950-1966", 1966),
    ("1967-1975", 1975),
    ("1976-1982", 1982),
    ("1983-1990", 1990),
    ("1991-1995", 1995),
    ("1996-2002", 2002),
    ("2003-2006", 2006),
    ("2007-2011", 2011),
    ("2012 onwards", None),
]

# Band labels of other schemes (Scottish bands, older E&W labels) and the
# published band each one becomes.
BAND_ALIASES: list[tuple[str, str]] = [
    ("before 1919", "before 1900"),
    ("1919-1929", "1900-1929"),
    ("1950-1964", "1950-1966"),
    ("1965-1975", "1967-1975"),
    ("1976-1983", "1976-1982"),
    ("1984-1991", "1983-1990"),
    ("1992-1998", "1991-1995"),
    ("1999-2002", "1996-2002"),
    ("2003-2007", "2003-2006"),
    ("2007 onwards", "2007-2011"),
    ("2008 onwards", "2007-2011"),
]

AGE_PREFIX = "England and Wales: "
AGE_MARKERS = ["INVALID!", "NO DATA!"]


def bin_year(year: Column) -> Column:
    """Published band of an integer year (bounds inclusive).

    The band's position is the number of band ends the year lies beyond,
    so the year appears once in the expression however many bands there are.
    """
    ends = F.array(*[F.lit(last) for _, last in AGE_BANDS if last is not None])
    labels = F.array(*[F.lit(label) for label, _ in AGE_BANDS])
    beyond = F.aggregate(ends, F.lit(0), lambda n, last: n + F.when(year > last, 1).otherwise(0))
    return F.when(year.isNotNull(), F.element_at(labels, beyond + 1))


def simplify_age(col: Column | str) -> Column:
    """Bands of any scheme, bare years ('1899', '2019.0') -> published band.

    Numeric text is cut to an integer and binned; the aliases then map other
    schemes' labels; any other text passes through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    binned = F.coalesce(bin_year(truncate_to_int(c)), c)
    aliases = F.create_map(*[F.lit(x) for pair in BAND_ALIASES for x in pair])
    return F.coalesce(F.element_at(aliases, binned), binned)


def age_band(col: Column | str) -> Column:
    """Raw construction age -> published band.

    Deletes the ``England and Wales: `` prefix, nulls the two markers, then
    applies ``simplify_age``.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.replace(c, F.lit(AGE_PREFIX), F.lit(""))
    return simplify_age(F.when(~stripped.isin(*AGE_MARKERS), stripped))
