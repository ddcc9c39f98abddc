"""Age imputation: learns a real dependence, and fills every missing band."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from certlake.plans import imputation

BANDS = imputation.BANDS


def _made_up_register(spark, rows: int = 3000):
    """Invented certificates whose wall text mostly gives away the age band,
    with some noise, repeated deliveries, markers and missing ages."""
    rnd = random.Random(5)
    data = []
    for i in range(rows):
        band = BANDS[rnd.randrange(len(BANDS))]
        walls = f"wall type {band}" if rnd.random() < 0.8 else f"wall type {rnd.choice(BANDS)}"
        raw = "England and Wales: " + band
        if i % 10 == 0:
            raw = None
        elif i % 17 == 0:
            raw = "NO DATA!"
        data.append((i, raw, walls, rnd.choice(["House", "Flat", None]), float(rnd.randint(30, 200)),
                     dt.date(2015, 1, 1)))
        if i % 50 == 0:
            data.append(data[-1])
    return spark.createDataFrame(
        data,
        "LMK_KEY long, CONSTRUCTION_AGE_BAND string, WALLS_DESCRIPTION string, PROPERTY_TYPE string, "
        "TOTAL_FLOOR_AREA double, LODGEMENT_DATE date",
    )


def test_model_beats_majority_when_age_is_learnable(spark):
    rows = imputation.labelled_certificates(_made_up_register(spark))
    model, report = imputation.train_and_score(rows)
    r = report.first()
    assert r["holdout_rows"] > 300
    assert r["accuracy"] > r["majority_accuracy"] + 0.3


def test_every_missing_age_gets_a_band(spark):
    register = _made_up_register(spark)
    rows = imputation.labelled_certificates(register)
    model, _ = imputation.train_and_score(rows)
    predicted = imputation.predict_missing(model, rows)
    missing = register.where(
        F.col("CONSTRUCTION_AGE_BAND").isNull() | F.col("CONSTRUCTION_AGE_BAND").isin("NO DATA!", "INVALID!")
    ).select("LMK_KEY").distinct()
    assert predicted.count() == missing.count() == predicted.select("LMK_KEY").distinct().count()
    assert predicted.join(missing, "LMK_KEY", "left_anti").count() == 0
    assert {r["predicted_age"] for r in predicted.collect()} <= set(BANDS)


def test_a_rare_wording_reaches_the_model(spark):
    """Each of 400 made-up wall texts is rare and gives its age away."""
    rows = [(i, BANDS[i // 10 % len(BANDS)], f"made-up wall {i // 10}") for i in range(4000)]
    register = spark.createDataFrame(rows, "LMK_KEY long, CONSTRUCTION_AGE_BAND string, WALLS_DESCRIPTION string")
    _, report = imputation.train_and_score(imputation.labelled_certificates(register))
    assert report.first()["accuracy"] > 0.8


def test_the_training_sample_is_bounded_and_the_holdout_whole(spark):
    rows = imputation.labelled_certificates(_made_up_register(spark))
    _, whole = imputation.train_and_score(rows)
    _, sampled = imputation.train_and_score(rows, training_rows=500)
    assert sampled.first()["holdout_rows"] == whole.first()["holdout_rows"]
    assert sampled.first()["accuracy"] > sampled.first()["majority_accuracy"] + 0.3
