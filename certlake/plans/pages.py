"""The domestic register in numbered pages, newest certificate first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.operators.ordering import number_in_order
from certlake.session import stage_dir
from certlake.sources import stage, tables

PAGE_ROWS = 1_000
#: Pages that share a folder of files.
SECTION_PAGES = 1_000
COLUMNS = ["LMK_KEY", "INSPECTION_DATE", "UPRN", "ADDRESS1", "POSTCODE", "CURRENT_ENERGY_RATING"]


def write_pages(certificates: DataFrame, path: str) -> int:
    """Store the different certificates in order; returns the table's version.

    Latest INSPECTION_DATE first, undated last, ties by lowest LMK_KEY.  No task
    sorts more than a range of them.
    """
    once = certificates.select(*COLUMNS).dropDuplicates(["LMK_KEY"])
    placed = number_in_order(once, [F.desc_nulls_last("INSPECTION_DATE"), "LMK_KEY"])
    page = F.floor(F.col("position") / PAGE_ROWS) + 1
    paged = placed.select((F.col("position") + 1).alias("position"), page.alias("page"), *COLUMNS)
    return stage.write_stage(paged.withColumn("section", F.floor(F.col("page") / SECTION_PAGES)), path, partition_by=["section"])


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page in order; only its own section's files are read, and of those what may hold it."""
    found = stage.read_stage(spark, path).where((F.col("section") == page // SECTION_PAGES) & (F.col("page") == page))
    return found.drop("section").orderBy("position")


def newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number all E&W domestic certificates from the newest on and store them in pages."""
    path = f"{stage_dir(spark)}/published/domestic_pages"
    version = write_pages(tables.read_table(spark, source_dir, tables.DOMESTIC), path)
    return stage.read_stage(spark, path, version).drop("section")


# DuckDB SQL stating the pages.
NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER w AS position, (row_number() OVER w - 1) // {PAGE_ROWS} + 1 AS page, *
FROM (SELECT DISTINCT {", ".join(COLUMNS)} FROM domestic_certs)
WINDOW w AS (ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY)
"""
