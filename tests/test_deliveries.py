"""Two deliveries compared, on rows made up for the test."""

from __future__ import annotations

from certlake.operators.deliveries import compare_deliveries

SCHEMA = "id long, town string, area double, rating string"


def _compared(old, new):
    return {r["id"]: (r["change"], r["changed_columns"]) for r in compare_deliveries(old, new, "id").collect()}


def test_added_withdrawn_and_changed_rows(spark):
    old = [(1, "York", 50.0, "C"), (2, "Bath", None, "D"), (3, "Hull", 70.0, None), (4, "Ely", 1.0, "A"), (4, "Ely", 1.0, "A")]
    new = [(2, "Bath", None, "D"), (3, "hull", 70.0, "B"), (4, "Ely ", 1.0, "A"), (5, None, None, None), (None, "x", 1.0, "A")]
    got = _compared(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    assert got == {
        1: ("withdrawn", []),
        3: ("changed", ["rating", "town"]),
        4: ("changed", ["town"]),
        5: ("added", []),
    }


def test_a_delivery_equals_itself_in_any_order(spark):
    rows = [(i, f"town {i % 3}", None if i % 2 else float(i), "A") for i in range(50)]
    old, new = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[::-1] + rows[:7], SCHEMA)
    assert _compared(old, new) == {}


def test_a_column_that_one_delivery_lacks_is_null_there(spark):
    old = spark.createDataFrame([(1, "York"), (2, None)], "id long, town string")
    new = spark.createDataFrame([(1,), (2,)], "id long")
    assert _compared(old, new) == {1: ("changed", ["town"])}


def test_empty_deliveries(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert _compared(empty, empty) == {}
    assert _compared(empty, spark.createDataFrame([(1, "York", 1.0, "A")], SCHEMA)) == {1: ("added", [])}


def test_long_texts_are_not_shuffled_whole(spark):
    old = spark.range(2000).selectExpr("id", "concat_ws(' ', transform(sequence(1, 40), i -> hex(hash(id, i)))) as note")
    new = old.selectExpr("id", "if(id = 5, concat(note, ' '), note) as note")
    compared = compare_deliveries(old, new, "id")
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "Aggregate" not in plan
    assert [tuple(r) for r in compared.collect()] == [(5, "changed", ["note"])]
