"""Description text: bilingual splitting, standardising and U-value repair.

All three are plain column expressions built from Spark's string functions,
so they stay inside whole-stage code generation.  The cleaning jobs apply
them to the distinct values of the columns only (see
``certlake.plans.cleaning.text_dictionary``, and
``certlake.operators.dictionary.map_distinct`` for a single column),
because registers repeat a few thousand descriptions across millions of
rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_all(col: Column, pairs: list[tuple[str, str]]) -> Column:
    """Ordered literal replace-all: each pair sees the previous pair's output."""
    out = col
    for search, repl in pairs:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def split_bilingual(col: Column | str) -> Column:
    """Keep the English parts of pipe-joined English/Welsh text.

    The text is split on ``|`` keeping empty pieces, and one trailing empty
    piece is dropped.  With an even number of pieces the 1st, 3rd, 5th...
    pieces are joined with no separator; with an odd number the input is
    returned unchanged.  Nothing is trimmed and case is kept.
    """
    c = _col(col)
    body = F.when(c.endswith(F.lit("|")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    pieces = F.split(body, r"\|", -1)
    english = F.array_join(F.filter(pieces, lambda _x, i: i % 2 == 0), "")
    return F.when(F.size(pieces) % 2 == 0, english).otherwise(c)


# The fixed standardisation of description text, applied in this order after
# lower-casing; each replaces every occurrence once.  The first search text
# is 52 question marks (a run left behind by a broken encoding).
STANDARD_REPLACEMENTS: list[tuple[str, str]] = [
    ("?" * 52, ", "),
    ("house coal", "coal"),
    ("&", "and"),
    (", , ", ", "),
    (" , ", ", "),
    ("average thermal transmittance ", ""),
    ("trawsyriannedd thermol cyfartalog ", ""),
    ("= ", ""),
    ("- ", " "),
    ("  ", " "),
    ("fully", "full"),
    ("electricity", "electric"),
    ("description:", ""),
]


def standardise_text(col: Column | str) -> Column:
    """Lower-case, then apply ``STANDARD_REPLACEMENTS`` in order.

    There is no trimming, and the result is not idempotent: three spaces
    become two.
    """
    return replace_all(F.lower(_col(col)), STANDARD_REPLACEMENTS)


# Garbled spellings of the U-value unit W/m²K found in register exports,
# repaired to "w/m2k" in this order (after "²" has become "2").
GARBLED_UNITS: list[str] = [
    "w/m?k",
    "w/m-¦k",
    "w/m¦k",
    "w/m+é-¦k",
    "w/m+é¦k",
    "w/ma?k",
    "w/mâ2k",
    "w/mand#0178;k",
    "w/m??k",
]

# A number as a U-value token may hold it: digits with an optional fraction
# and exponent.  Minus signs are already gone when this is tested.
_U_NUMBER = r"^[+]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+]?[0-9]+)?\z"


def _two_significant_decimals(value: Column) -> Column:
    """Decimals shown by the value at two significant digits, at least 2.

    ``0.3`` -> 2 (prints ``0.30``), ``0.089`` -> 3, ``18`` -> 2.  Trailing
    zeros of the two-digit rounding do not count, as in R-style ``format``.
    """
    exponent = F.floor(F.log10(value)).cast("int")
    k = F.lit(1) - exponent
    mantissa = F.bround(value * F.pow(F.lit(10.0), k), 0)
    needed = (
        F.when(mantissa >= 100, k - 2)
        .when(mantissa % 10 == 0, k - 1)
        .otherwise(k)
    )
    safe = (value > 0) & (value < 1e15) & (value >= 1e-15)
    return F.greatest(F.lit(2), F.when(safe, needed).otherwise(F.lit(2)))


def normalise_u_value(col: Column | str) -> Column:
    """Repair garbled U-value units and reformat the number.

    Values without ``w`` are returned unchanged.  Otherwise ``²`` becomes
    ``2``, the ``GARBLED_UNITS`` become ``w/m2k`` in order, and every hyphen
    is deleted.  When the text then holds ``w/m2k`` and splits on single
    spaces into exactly two tokens, the first token is reformatted: a
    four-character token stays, ``nan`` stays, other non-numbers become
    ``NA``, numbers print with ``max(2, decimals for two significant
    digits)`` decimals.  Any other text is returned repaired.
    """
    c = _col(col)
    repaired = F.replace(c, F.lit("²"), F.lit("2"))
    repaired = replace_all(repaired, [(u, "w/m2k") for u in GARBLED_UNITS])
    repaired = F.replace(repaired, F.lit("-"), F.lit(""))
    tokens = F.split(repaired, " ", -1)
    first = tokens.getItem(0)
    unit = tokens.getItem(1)
    number = F.when(first.rlike(_U_NUMBER), first.try_cast("double"))
    decimals = _two_significant_decimals(number)
    pattern = F.concat(F.lit("0."), F.repeat(F.lit("0"), decimals))
    formatted = F.call_function("format_number", number, pattern)
    return (
        F.when(~c.contains("w"), c)
        .when(~repaired.contains("w/m2k") | (F.size(tokens) != 2), repaired)
        .when(F.length(first) == 4, repaired)
        .when(first == "nan", repaired)
        .when(number.isNull(), F.concat(F.lit("NA "), unit))
        .otherwise(F.concat(formatted, F.lit(" "), unit))
    )


# Lighting text, after the common cleaning, reduced to the percentage of
# fixed outlets with low-energy lighting: English and Welsh wording (with
# its garbled spellings) deleted or replaced in this order...
LIGHTING_REPLACEMENTS: list[tuple[str, str]] = [
    ("low energy lighting in ", ""),
    ("% fixed outlets", ""),
    ("% of fixed outlets", ""),
    ("all fixed outlets", "100"),
    ("no low energy lighting", "0"),
    ("sap05:lighting", ""),
    ("goleuadau ynni-isel mewn ", ""),
    ("% o'r mannau gosod", ""),
    ("% o?r mannau gosod", ""),
    ("ogçör mannau gosod", ""),
    ("% o???r mannau gosod", ""),
    ("goleuadau ynni-isel ym mhob un o?r mannau gosod", "100"),
]
# ...then these whole values recoded, in this order.
LIGHTING_RECODES: list[tuple[str, str]] = [
    ("dim goleuadau ynni-isel", "0"),
    ("low energy lighting 100% 100", "100"),
    ("goleuadau ynni-isel ym mhob un o'r mannau gosod", "100"),
    ("goleuadau ynni-isel ym mhob un ogçör mannau gosod", "100"),
]


def lighting_text(col: Column | str) -> Column:
    """Cleaned lighting text reduced to the text of a percentage."""
    out = replace_all(_col(col), LIGHTING_REPLACEMENTS)
    for source, target in LIGHTING_RECODES:
        out = F.when(out == source, F.lit(target)).otherwise(out)
    return out
