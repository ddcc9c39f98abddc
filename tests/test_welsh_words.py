"""Welsh wordings without a pair, learned from pairs made up for the test."""

from __future__ import annotations

from certlake.plans import welsh_words

PAIRS = [
    ("solet, dim inswleiddio (rhagdybiaeth)", "solid, no insulation (assumed)"),
    ("waliau ceudod, wedi'u llenwi", "cavity wall, filled cavity"),
    ("dim system", "no system"), ("dim thermostat", "no thermostat"), ("system nwy", "gas system"), ("bwyler nwy", "gas boiler"), ("bwyler olew", "oil boiler"),
    ("gwresogydd olew", "oil heater"), ("gwresogydd nwy", "gas heater"), ("gwresogydd trydan", "electric heater"), ("bwyler trydan", "electric boiler"),
]


def test_words_and_clauses_are_put_together(spark):
    phrases = spark.createDataFrame(PAIRS, "welsh string, english string")
    texts = ["waliau ceudod, dim inswleiddio (rhagdybiaeth)", "dim bwyler", "dim", "thermostat, rhywbeth"]
    got = {r.welsh: (r.english, r.known) for r in welsh_words.translate_wordings(spark.createDataFrame([(t,) for t in texts * 2], "welsh string"), phrases).collect()}
    assert got == {
        texts[0]: ("cavity wall, no insulation (assumed)", 1.0), "dim bwyler": ("no boiler", 1.0), "dim": ("no", 1.0), "thermostat, rhywbeth": ("thermostat, rhywbeth", 0.5),
    }
    report = welsh_words.held_out_accuracy(phrases).first()
    assert report.pairs == len(PAIRS) // welsh_words.HELD_OUT and report.words_found >= 0.5


def test_only_unpaired_welsh_texts_are_taken(spark):
    phrases = spark.createDataFrame(PAIRS, "welsh string, english string")
    rows = [("A", "Dim bwyler", 3), ("A", "gas boiler", 1), ("A", "dim system", 1), ("B", "no boiler | dim bwyler", 2), ("B", "thermostat", 1)]
    got = welsh_words.unpaired_welsh(spark.createDataFrame(rows, "column_name string, input string, rows long"), phrases).collect()
    assert [(r.column_name, r.input, r.rows) for r in got] == [("A", "Dim bwyler", 3)]


def test_register(spark, medium_dir):
    found = {r.input: r for r in welsh_words.translate_welsh_wordings(spark, medium_dir).collect()}
    right = [r for r in found.values() if r.input.lower().startswith("waliau ceudod, dim inswleiddio")]
    assert right and all(r.output == "cavity wall, no insulation (assumed)" and r.known == 1 for r in right)
