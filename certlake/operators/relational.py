"""Keys, newest-per-key, location joins, renames and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certlake.functions.keys import parse_uprn

# Scottish domestic headers and the E&W names they carry in the shared schema.
SCOTTISH_DOMESTIC_NAMES: dict[str, str] = {
    "OSG_UPRN": "UPRN",
    "CURRENT_ENERGY_EFFICIENCY_RATING_BAND": "CURRENT_ENERGY_RATING",
    "CURRENT_ENERGY_EFFICIENCY_RATING": "CURRENT_ENERGY_EFFICIENCY",
    "POTENTIAL_ENERGY_EFFICIENCY_RATING": "POTENTIAL_ENERGY_EFFICIENCY",
    "DATE_OF_ASSESSMENT": "INSPECTION_DATE",
    "PART_1_CONSTRUCTION_AGE_BAND": "CONSTRUCTION_AGE_BAND",
    "TOTAL_FLOOR_AREA_M2": "TOTAL_FLOOR_AREA",
    "MAIN_HEATING_1_FUEL_TYPE": "MAIN_FUEL",
    "MULTIPLE_GLAZING_TYPE": "GLAZED_TYPE",
    "WALL_DESCRIPTION": "WALLS_DESCRIPTION",
    "WALL_ENERGY_EFF": "WALLS_ENERGY_EFF",
    "PHOTOVOLTAIC_SUPPLY": "PHOTO_SUPPLY",
    "SOLAR_WATER_HEATING": "SOLAR_WATER_HEATING_FLAG",
}

# Scottish non-domestic headers and their E&W names.
SCOTTISH_NONDOMESTIC_NAMES: dict[str, str] = {
    "OSG_UPRN": "UPRN",
    "CURRENT_ENERGY_PERFORMANCE_RATING": "ASSET_RATING",
    "ENERGY_BAND": "ASSET_RATING_BAND",
    "TOTAL_FLOOR_AREA_M2": "FLOOR_AREA",
    "DATE_OF_ASSESSMENT": "INSPECTION_DATE",
}


def harmonise_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns present in ``df``; absent source names are skipped."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; names not present are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def require_key(df: DataFrame, key: str = "UPRN", parse_text: bool = False) -> DataFrame:
    """Make ``key`` a long (parsing key text when ``parse_text``) and drop nulls."""
    parsed = parse_uprn(F.col(key)) if parse_text else F.col(key).cast("long")
    return df.withColumn(key, parsed).where(F.col(key).isNotNull())


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str | Column,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """The whole newest row per key: latest ``order_by`` first, nulls last.

    ``ties`` (columns or sort expressions; plain names sort ascending) decide
    between equal times.  Filtering ``row_number() == 1`` lets Spark plan a
    partial window-group limit before the shuffle, so a key holding a large
    share of the rows sends one row per input partition, not all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    tie_cols = [F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in ties]
    window = Window.partitionBy(*keys).orderBy(order.desc_nulls_last(), *tie_cols)
    ranked = df.withColumn("_newest", F.row_number().over(window))
    return ranked.where(F.col("_newest") == 1).drop("_newest")


def newest_rows(
    df: DataFrame, key: str, order_by: str, tie: str, lookup: DataFrame | None = None
) -> DataFrame:
    """``latest_per_key`` for wide tables: rows are chosen by ``key``, ``order_by`` and ``tie`` alone.

    Sorting whole certificates spills to disk.  So only these three columns are
    sorted, and the chosen ones, which are small, are hashed to pick the whole rows
    out of ``df``.  Copies of a chosen row are rare and are sorted to keep one.
    ``lookup`` (``key`` and more) drops keys that it lacks and adds its columns.
    """
    names = [key, order_by, tie]
    certificates = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    chosen = latest_per_key(certificates, key, order_by, ties=[tie])
    if lookup is not None:
        chosen = chosen.join(lookup, key)
    chosen = chosen.withColumnsRenamed({name: f"_chosen_{name}" for name in names}).hint("shuffle_hash")
    same = [df[name].eqNullSafe(chosen[f"_chosen_{name}"]) for name in (order_by, tie)]
    found = df.join(chosen, [df[key] == chosen[f"_chosen_{key}"], *same]).drop(*(f"_chosen_{name}" for name in names))
    one = found.where("_copies = 1")
    copied = latest_per_key(found.where("_copies > 1"), key, order_by, ties=[tie])
    return one.unionAll(copied).drop("_copies")


def located(locations: DataFrame, key: str = "UPRN") -> DataFrame:
    """Lookup rows whose point has both coordinates."""
    return locations.where(
        F.col("geometry").isNotNull()
        & F.col("geometry.x").isNotNull()
        & F.col("geometry.y").isNotNull()
    )


def attach_location(
    df: DataFrame, locations: DataFrame, key: str = "UPRN", how: str = "left"
) -> DataFrame:
    """Equi-join ``geometry`` from the lookup on ``key``.

    ``how='left'`` keeps rows without a location (geometry null);
    ``how='inner'`` with a ``located`` lookup keeps only located rows.  No
    broadcast hint: the lookup has a row per property and grows with the
    registers, so adaptive execution decides from its measured size.
    """
    lookup = locations.select(F.col(locations.columns[0]).alias("_loc_key"), "geometry")
    joined = df.join(lookup, df[key] == lookup["_loc_key"], how)
    return joined.drop("_loc_key")


def keep_located(df: DataFrame, locations: DataFrame, key: str = "UPRN") -> DataFrame:
    """Attach geometry and keep only rows whose location has both coordinates."""
    return attach_location(df, located(locations), key, how="inner")


def pad_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add null columns of the given types so that tables can be stacked."""
    missing = {n: F.lit(None).cast(t) for n, t in columns.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df


def union_registers(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union all by name, no deduplication.

    Columns whose types differ between the inputs are cast to string first,
    so that a boolean flag and its text form can be stacked.
    """
    types: dict[str, set[str]] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {n for n, t in types.items() if len(t) > 1}
    result = None
    for f in frames:
        if mixed:
            f = f.withColumns({n: F.col(n).cast("string") for n in mixed if n in f.columns})
        result = f if result is None else result.unionByName(f, allowMissingColumns=allow_missing)
    return result


def align_report(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Columns present in exactly one of two tables, with the side holding it."""
    spark = left.sparkSession
    only_left = [(c, left_name) for c in left.columns if c not in right.columns]
    only_right = [(c, right_name) for c in right.columns if c not in left.columns]
    return spark.createDataFrame(only_left + only_right, "column_name string, side string")


def align_to(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``target_columns`` (in that order)."""
    return df.select(*target_columns)


def newest_first(df: DataFrame, order_by: str | Column, ties: Sequence[Column | str] = ()) -> DataFrame:
    """Sort newest first (nulls last), for outputs a person reads in order.

    A global sort is a range-partitioned shuffle of the whole table; use it
    only on request, never between steps.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    tie_cols = [F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in ties]
    return df.orderBy(order.desc_nulls_last(), *tie_cols)
