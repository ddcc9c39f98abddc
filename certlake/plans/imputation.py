"""Learn construction age from other home attributes and fill missing bands.

Two registers take part: the domestic one and a housing survey that describes
homes by the same columns.  Labels are the published age bands; features are
the attributes both tables have.  Every attribute value, however rare, is
hashed into one vector of fixed width, numbers as steps of their range, so the
model stays the same size whatever text the registers hold.

A logistic regression is fitted on a seeded 80% of the survey's labelled homes
and scored on the other 20% against always predicting the most common band;
the scores are written to a report table.  The model then predicts the band of
every certificate without one, in both tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.ages import AGE_BANDS, age_band
from certlake.session import stage_dir
from certlake.sources import stage, tables

TEXT_FEATURES = [
    "PROPERTY_TYPE",
    "BUILT_FORM",
    "GLAZED_TYPE",
    "FLOOR_DESCRIPTION",
    "WALLS_DESCRIPTION",
    "ROOF_DESCRIPTION",
]
#: Numbers and the width of their steps.
NUMBER_FEATURES = {"TOTAL_FLOOR_AREA": 10, "CURRENT_ENERGY_EFFICIENCY": 5}
FEATURES = [*TEXT_FEATURES, *NUMBER_FEATURES]
BANDS = [label for label, _ in AGE_BANDS]
HASHED_WIDTH = 1 << 12
#: The model is fitted on a random sample of about this many labelled homes.
TRAINING_ROWS = 500_000
HOLDOUT_PERCENT = 20
SEED = 20240630


def labelled_certificates(certificates: DataFrame) -> DataFrame:
    """One row per certificate: LMK_KEY, ``age`` (a published band or null) and the features.

    An attribute that the table lacks, or that is null, counts as missing.
    """
    features = {c: F.lower(F.btrim(F.col(c))) for c in TEXT_FEATURES if c in certificates.columns}
    features |= {
        c: F.floor(F.col(c) / step).cast("string") for c, step in NUMBER_FEATURES.items() if c in certificates.columns
    }
    return certificates.dropDuplicates(["LMK_KEY"]).select(
        "LMK_KEY",
        age_band(F.col("CONSTRUCTION_AGE_BAND")).alias("age"),
        *(F.coalesce(features.get(c, F.lit(None)), F.lit("(missing)")).alias(c) for c in FEATURES),
    )


def age_model() -> Pipeline:
    """Hash the attributes and fit a multinomial logistic regression on them."""
    label = StringIndexer(inputCol="age", outputCol="label", stringOrderType="alphabetAsc")
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASHED_WIDTH)
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-3, standardization=False)
    return Pipeline(stages=[label, hasher, model])


def train_and_score(rows: DataFrame, training_rows: int = TRAINING_ROWS):
    """Fit on 80% of the labelled rows; ``(model, report)`` on the other 20%.

    Of the 80%, a random sample of about ``training_rows`` is used to fit.
    The split goes by certificate id, so it is the same in every run.
    """
    labelled = rows.where(F.col("age").isin(*BANDS))
    draw = F.pmod(F.xxhash64("LMK_KEY", F.lit(SEED)), F.lit(100))
    train, holdout = labelled.where(draw >= HOLDOUT_PERCENT), labelled.where(draw < HOLDOUT_PERCENT)
    counts = {r["age"]: r["count"] for r in train.groupBy("age").count().collect()}
    if not counts:
        raise ValueError("no certificate with a construction age to learn from")
    majority = min(counts, key=lambda band: (-counts[band], band))
    share = training_rows / sum(counts.values())
    model = age_model().fit(train.sample(share, seed=SEED) if share < 1 else train)
    scored = predicted_bands(model, holdout.withColumnRenamed("age", "actual"))
    report = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("predicted_age") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("actual")).cast("double")).alias("majority_accuracy"),
    ).withColumn("majority_band", F.lit(majority))
    return model, report


def predicted_bands(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's band as ``predicted_age``."""
    label, *others = model.stages
    for step in others:
        rows = step.transform(rows)
    bands = F.array(*(F.lit(band) for band in label.labels))
    return rows.withColumn("predicted_age", F.get(bands, F.col("prediction").cast("int")))


def predict_missing(model, rows: DataFrame) -> DataFrame:
    """``(LMK_KEY, predicted_age)`` for certificates without an age."""
    return predicted_bands(model, rows.where(F.col("age").isNull())).select("LMK_KEY", "predicted_age")


def impute_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted construction age band of every certificate lacking one.

    The hold-out scores are written to ``reports/age_model`` in the stage
    folder.
    """
    survey = labelled_certificates(tables.read_table(spark, source_dir, tables.SURVEY))
    survey = stage.stage_and_reload(survey, f"{stage_dir(spark)}/features/age")
    model, report = train_and_score(survey)
    stage.write_stage(report, f"{stage_dir(spark)}/reports/age_model")
    register = labelled_certificates(tables.read_table(spark, source_dir, tables.DOMESTIC))
    missing = register.unionByName(survey).where(F.col("age").isNull()).dropDuplicates(["LMK_KEY"])
    return stage.stage_and_reload(predict_missing(model, missing), f"{stage_dir(spark)}/clean/imputed_age")
