"""Keep the published GB domestic table current as full E&W deliveries arrive.

A delivery holds the whole register, but few homes differ from the one before.  Each
home's certificates are summed up in a digest that is kept with the clean
table.  Only homes with another digest are cleaned again; their old rows give way
to the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import parse_uprn
from certlake.operators.relational import require_key
from certlake.plans import cleaning, publication
from certlake.sources import stage, tables

_DIGEST = ["certificates", "a", "b"]


def home_digests(certificates: DataFrame) -> DataFrame:
    """Each home with the number and a digest of its different certificates.

    Rows that repeat and the order of rows make no difference.
    """
    columns = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in sorted(certificates.columns)]
    rows = require_key(certificates, parse_text=True).select("UPRN", F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns[::-1]).alias("b"))
    return rows.distinct().groupBy("UPRN").agg(F.count(F.lit(1)).alias("certificates"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))


def differing_homes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Homes that only one delivery has, or whose digests differ."""
    before = old.select("UPRN", F.struct(*_DIGEST).alias("old"))
    return before.join(new.select("UPRN", F.struct(*_DIGEST).alias("new")), "UPRN", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("UPRN")


def apply_delivery(spark: SparkSession, certificates: DataFrame, source_dir: str, folder: str) -> DataFrame:
    """Bring the published table below ``folder`` up to date with an E&W delivery.

    ``source_dir`` has the Scottish register, locations and rules.  If locations or
    rules have changed, all homes are cleaned.  The same delivery again changes
    nothing.  ``<folder>/report`` says how many homes were cleaned.  A run that
    stops is made up for by the next one: digests are written last.
    """
    used = [*cleaning.DOMESTIC_COLUMNS, *cleaning.DOMESTIC_EXTRA_COLUMNS, "LMK_KEY", "BUILDING_REFERENCE_NUMBER"]
    certificates = certificates.select(*dict.fromkeys(c for c in used if c in certificates.columns))
    locations = tables.read_table(spark, source_dir, tables.LOCATIONS)
    setting = " ".join(tables.table_version(spark, source_dir, n) for n in (tables.LOCATIONS, tables.DOMESTIC_RULES))
    scottish = tables.table_version(spark, source_dir, tables.SCOT_DOMESTIC)
    clean_path, homes_path, table_path = (f"{folder}/{name}" for name in ("clean", "homes", "published"))

    digests = stage.stage_and_reload(home_digests(certificates), f"{folder}/delivered")
    known = stage.version_info(spark, homes_path) == setting
    homes = cleaned = digests.count()
    if known:
        affected = stage.stage_and_reload(differing_homes(stage.read_stage(spark, homes_path), digests), f"{folder}/affected")
        cleaned = affected.count()
    if cleaned or not known:
        if known:
            differing = affected.withColumnRenamed("UPRN", "_home")
            certificates = certificates.join(differing, parse_uprn(F.col("UPRN")) == F.col("_home"), "left_semi")
        rows = cleaning.clean_domestic_frame(certificates, locations, cleaning.domestic_rules(spark, source_dir), f"{folder}/dictionary")
        if known:
            rows = stage.read_stage(spark, clean_path).join(affected, "UPRN", "left_anti").unionByName(rows)
        stage.write_stage(rows, clean_path)
    if cleaned or not known or stage.version_info(spark, table_path) != scottish:
        published = publication.gb_domestic_frame(stage.read_stage(spark, clean_path), cleaning.current_domestic_scotland(spark, source_dir))
        stage.write_stage(published, table_path, info=scottish)
    stage.write_stage(spark.createDataFrame([(cleaned, homes)], "homes_cleaned long, homes long"), f"{folder}/report")
    if cleaned or not known:
        stage.write_stage(digests, homes_path, info=setting)
    return stage.read_stage(spark, table_path)
