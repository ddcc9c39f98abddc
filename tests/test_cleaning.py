"""Domestic text cleaning: the dictionary built once over distinct values
equals applying every step directly to each row, rule by rule."""

from __future__ import annotations

from pyspark.sql import functions as F
from certlake.plans import cleaning, columns
from certlake.sources import tables


def test_clean_domestic_one_located_row_per_home(spark, odd_dir):
    cleaned = cleaning.clean_domestic(spark, odd_dir)
    assert cleaned.count() == cleaned.select("UPRN").distinct().count()
    assert cleaned.where(F.col("geometry.x").isNull() | F.col("geometry.y").isNull()).count() == 0
    located = {r["uprn"] for r in tables.read_table(spark, odd_dir, tables.LOCATIONS).where("geometry.x is not null and geometry.y is not null").collect()}
    assert {r["UPRN"] for r in cleaned.select("UPRN").collect()} <= located


def test_cleaning_plan_has_no_python(spark, odd_dir):
    raw = tables.read_table(spark, odd_dir, tables.DOMESTIC)
    rules = tables.read_table(spark, odd_dir, tables.RULES)
    plan = cleaning.text_dictionary(raw, cleaning.DOMESTIC_TEXT, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_lighting_percent(spark, small_dir):
    got = {r["input"]: (r["cleaned"], r["percent"]) for r in columns.lighting_percent(spark, small_dir).collect()}
    assert got["Low energy lighting in all fixed outlets"] == ("100", 100)
    assert got["Low energy lighting in 50% of fixed outlets"] == ("50", 50)
    assert got["No low energy lighting"] == ("0", 0)
    assert got["Goleuadau ynni-isel mewn 40% o'r mannau gosod"] == ("40", 40)
    assert got["Goleuadau ynni-isel ym mhob un o'r mannau gosod"] == ("100", 100)
    # wording with no number is kept for review, with no percentage
    assert got["Excellent lighting efficiency"] == ("excellent lighting efficiency", None)


def test_newest_per_key_limits_rows_before_the_shuffle(spark, odd_dir):
    plan = columns.latest_per_key(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_clean_domestic_scotland_one_located_row_per_home(spark, odd_dir):
    cleaned = cleaning.clean_domestic_scotland(spark, odd_dir)
    assert cleaned.columns[:3] == ["UPRN", "ADDRESS1", "CURRENT_ENERGY_RATING"]
    assert "WALLS_DESCRIPTION" in cleaned.columns and "WALL_DESCRIPTION" not in cleaned.columns
    assert cleaned.count() == cleaned.select("UPRN").distinct().count()
    assert cleaned.where(F.col("geometry.x").isNull() | F.col("geometry.y").isNull()).count() == 0
    raw = tables.read_table(spark, odd_dir, tables.SCOT_DOMESTIC)
    keys = {r[0] for r in raw.where("OSG_UPRN is not null").select("OSG_UPRN").distinct().collect()}
    assert {r["UPRN"] for r in cleaned.select("UPRN").collect()} <= keys


def test_small_dictionary_is_broadcast(spark):
    import tempfile

    from certlake.sources import stage

    rows = spark.createDataFrame([(i, f"v{i % 3}", f"w{i % 2}") for i in range(50)], "k int, A string, B string")
    dictionary = spark.createDataFrame(
        [("A", "v0", "x0"), ("A", "v1", "x1"), ("B", "w0", "y0")], "column_name string, input string, output string"
    )
    stored = stage.stage_and_reload(dictionary, tempfile.mkdtemp(prefix="dict-", dir="/tmp") + "/d")
    out = cleaning.apply_dictionary(rows, stored, ["A", "B"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    got = {r["k"]: (r["A"], r["B"]) for r in out.collect()}
    assert got[0] == ("x0", "y0") and got[1] == ("x1", None) and got[2] == (None, "y0")


def test_allowed_fuels_are_not_reported_after_cleaning(spark):
    """Cleaning rewords some allowed fuels; only the made-up one is unknown."""
    allowed = ["electricity (not community)", "LPG (not community)", "bottled LPG"]
    vocabulary = spark.createDataFrame([("main_fuel", fuel) for fuel in allowed], "field string, value string")
    raw = spark.createDataFrame([(fuel,) for fuel in [*allowed, "moonlight"]], "MAIN_HEATING_FUEL string")
    dictionary = cleaning.text_dictionary(raw, [cleaning.FUEL_TEXT], None)
    cleaned = cleaning.apply_dictionary(raw, dictionary, ["MAIN_HEATING_FUEL"])
    report = cleaning.unknown_fuels(cleaned, vocabulary, None).collect()
    assert [(r["value"], r["rows"]) for r in report] == [("moonlight", 1)]
