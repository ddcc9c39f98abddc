"""Property keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a decimal point and zeros ("12", "12.0", "12.").
_KEY_TEXT = r"^[0-9]+(\.0*)?\z"


def parse_uprn(col: Column | str) -> Column:
    """Read a property key written as text into a long.

    Spaces at either end are trimmed.  Digits with an optional decimal point
    and trailing zeros become the number; anything else (empty text, other
    characters, a value too large for a long) becomes null.  Numeric inputs
    pass through the same rule via their text form.
    """
    text = F.btrim(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"), F.lit(" "))
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(_KEY_TEXT), digits.try_cast("long"))


# The same reading of a text key in DuckDB SQL, for the SQL statements over a
# column named UPRN.
UPRN_KEY_SQL = (
    r"CASE WHEN regexp_full_match(trim(UPRN), '[0-9]+(\.0*)?') "
    r"THEN TRY_CAST(regexp_extract(trim(UPRN), '^[0-9]+') AS BIGINT) END"
)
