"""Rows that have a place in metres: stored so that neighbours lie together, and joined by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.session import scratch_dir
from certlake.sources import stage

#: Side of the finest squares that order stored rows, and bits of their numbers.
ORDER_METRES = 100
ORDER_BITS = 20

#: The search for the nearest place starts with squares of this many metres ...
WIDEST = 1 << 21
#: ... and cuts each into this many by as many, down to the last size.
CUTS = 4
FINEST = 1 << 7


def curve(x: Column, y: Column) -> Column:
    """Place on a curve that visits near squares one after another.

    The bits of both square numbers alternate in it: read as digits of base 4,
    they leave every other place free.
    """
    half = 1 << (ORDER_BITS - 1)
    squares = [F.greatest(F.lit(0), F.least(F.lit(2 * half - 1), F.floor(c / ORDER_METRES) + half)).cast("long") for c in (x, y)]
    spread = [F.conv(F.bin(s), 4, 10).cast("long") for s in squares]
    return 2 * spread[0] + spread[1]


def write_by_place(rows: DataFrame, path: str) -> int:
    """Store ``rows`` (x, y and more) along the curve; returns the table's version.

    A file then covers a small area, which its statistics tell.  Rows without
    a place come first.
    """
    ordered = rows.withColumn("_curve", curve(F.col("x"), F.col("y")))
    ordered = ordered.repartitionByRange("_curve", "x", "y").sortWithinPartitions("_curve", "x", "y")
    return stage.write_stage(ordered.drop("_curve"), path)


def read_window(spark: SparkSession, path: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """Stored rows in a map window, edges included; files that don't touch it aren't read."""
    return stage.read_stage(spark, path).where(F.col("x").between(west, east) & F.col("y").between(south, north))


def near_totals(sites: DataFrame, rows: DataFrame, key: str, metres: int, totals: dict[str, Column]) -> DataFrame:
    """``sites`` (key, x, y and more) with sums over all ``rows`` (x, y) near them.

    A row is near if its x and its y each differ by at most ``metres``.  ``totals`` are
    columns of ``rows`` to sum; a site with nothing near has 0.  Rows at one point are
    summed up before they meet the sites, and sites look into the nine squares around.
    """
    columns = {name: F.sum(column).alias(name) for name, column in totals.items()}
    square = [F.floor(F.col(c) / metres).alias(f"_{c}") for c in "xy"]
    points = rows.where("x is not null and y is not null").groupBy("x", "y").agg(*columns.values()).select(F.col("x").alias("_at_x"), F.col("y").alias("_at_y"), *square, *totals)
    around = F.array(*(F.struct((F.floor(F.col("x") / metres) + i).alias("_x"), (F.floor(F.col("y") / metres) + j).alias("_y")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    looking = sites.select(key, "x", "y", F.inline(around))
    near = (F.abs(F.col("x") - F.col("_at_x")) <= metres) & (F.abs(F.col("y") - F.col("_at_y")) <= metres)
    sums = looking.join(points, ["_x", "_y"]).where(near).groupBy(key).agg(*(F.sum(name).alias(name) for name in totals))
    found = sites.join(sums, key, "left")
    return found.withColumns({name: F.coalesce(name, F.lit(0)) for name in totals})


def _squares(places: DataFrame, size: int) -> DataFrame:
    """Occupied squares, each with one of its places and the larger square around it."""
    own = [F.floor(F.col(c) / size).alias(f"s{c}") for c in "xy"]
    one = places.groupBy(*own).agg(F.min(F.struct("id", "x", "y")).alias("one"))
    return one.select(*(F.floor(F.col(f"s{c}") / CUTS).alias(f"p{c}") for c in "xy"), "sx", "sy", "one")


def nearest_place(sites: DataFrame, places: DataFrame) -> DataFrame:
    """For each point of ``sites`` (x, y), the nearest of ``places`` (id, x, y), however far.

    Returns x, y, metres and id, once for each different point; the last two are null if there are no places.
    The search goes from wide squares to narrow ones.  One known place in each
    square tells how far the nearest is at most, and only squares that reach that near
    are cut further.  So a point meets a few places, in town and in the country.
    """
    spark = sites.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        return stage.stage_and_reload(frame, scratch_dir(spark, name))

    points = kept(sites.select("x", "y").where("x is not null and y is not null").distinct(), "points")
    places = places.where("x is not null and y is not null").groupBy("x", "y").agg(F.min("id").alias("id"))
    places = kept(places, "places")

    def apart(x: Column, y: Column) -> Column:
        return F.sqrt(F.pow(F.col("x") - x, F.lit(2)) + F.pow(F.col("y") - y, F.lit(2)))

    def gap(axis: str, size: int) -> Column:
        """How far the square is away along an axis; 0 inside."""
        low = F.col(f"s{axis}") * size
        return F.greatest(F.lit(0.0), low - F.col(axis), F.col(axis) - (low + size))

    size = WIDEST
    widest = _squares(places, size).select("sx", "sy").distinct()
    # The whole country lies in a handful of the widest squares.
    first = widest.agg(F.collect_list(F.struct("sx", "sy")).alias("all"))
    left = points.select("x", "y", F.explode(first.select("all").scalar()).alias("s")).select("x", "y", F.col("s.sx").alias("px"), F.col("s.sy").alias("py"))
    while size > FINEST:
        size //= CUTS
        met = left.join(_squares(places, size), ["px", "py"])
        reach = F.sqrt(F.pow(gap("x", size), F.lit(2)) + F.pow(gap("y", size), F.lit(2)))
        met = met.select("x", "y", F.struct("sx", "sy", reach.alias("reach")).alias("square"), apart(F.col("one.x"), F.col("one.y")).alias("most"))
        best = met.groupBy("x", "y").agg(F.min("most").alias("most"), F.collect_list("square").alias("squares"))
        # A little slack, so that rounding drops no square.
        near = F.filter("squares", lambda s: s["reach"] <= F.col("most") + 0.001)
        left = kept(best.select("x", "y", F.inline(near)).select("x", "y", F.col("sx").alias("px"), F.col("sy").alias("py")), "squares")
    inside = places.select(*(F.floor(F.col(c) / size).alias(f"p{c}") for c in "xy"), F.col("x").alias("ax"), F.col("y").alias("ay"), "id")
    found = left.join(inside, ["px", "py"]).groupBy("x", "y").agg(F.min(F.struct(apart(F.col("ax"), F.col("ay")).alias("metres"), "id")).alias("best"))
    return points.join(found, ["x", "y"], "left").select("x", "y", "best.metres", "best.id")
