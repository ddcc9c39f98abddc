"""File round trips: zipped and plain CSV extracts, stage tables, GIS export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import csv
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from certlake.plans import imports
from certlake.session import stage_dir
from certlake.sources import archive, stage
from certlake.sources import csv as csv_source
from certlake.sources import tables


def _scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _write_csv(path: str, header: list[str], rows: list[list], title: str | None = None) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        if title is not None:
            f.write(title + "\n")
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def _certificates(spark, folder):
    df = tables.read_table(spark, folder, tables.NONDOMESTIC).select(
        "LMK_KEY", "UPRN", "ADDRESS1", "ASSET_RATING", "INSPECTION_DATE"
    )
    return df.collect()


def test_zipped_members_chosen_by_name(spark, small_dir):
    rows = _certificates(spark, small_dir)
    header = ["LMK_KEY", "UPRN", "ADDRESS1", "ASSET_RATING", "INSPECTION_DATE"]
    root = _scratch("zips-")
    for i, part in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        work = _scratch("member-")
        _write_csv(f"{work}/certificates.csv", header, [list(r) for r in part])
        _write_csv(f"{work}/recommendations.csv", ["LMK_KEY", "TEXT"], [[1, "x"]])
        with zipfile.ZipFile(f"{root}/extract-{i}.zip", "w") as z:
            z.write(f"{work}/certificates.csv", f"domestic-{i}/certificates.csv")
            z.write(f"{work}/recommendations.csv", f"domestic-{i}/recommendations.csv")
    got = archive.read_zipped_csv(spark, root, member_pattern=r"(^|/)certificates\.csv$")
    assert got.columns == ["_archive", "_member", *header]
    assert got.count() == len(rows)
    as_text = {
        (str(r[0]), None if r[1] is None else str(r[1]), r[2].strip() or None if r[2] else None) for r in rows
    }
    assert {(r["LMK_KEY"], r["UPRN"], r["ADDRESS1"]) for r in got.collect()} == as_text
    typed = csv_source.type_columns(got, {"LMK_KEY": "bigint", "ASSET_RATING": "double", "INSPECTION_DATE": "date"})
    assert typed.schema["LMK_KEY"].dataType.simpleString() == "bigint"
    assert typed.agg(F.sum("LMK_KEY")).first()[0] == sum(r[0] for r in rows)


def test_two_header_members_stack_by_name(spark):
    # Files and rows made up for the test.
    root = _scratch("zips2-")
    work = _scratch("member2-")
    _write_csv(f"{work}/a.csv", ["OSG_UPRN", "Tenure"], [[1, " owner-occupied "], [2, "NA"]], title="Exported 2024 Q1")
    _write_csv(f"{work}/b.csv", ["OSG_UPRN", "Tenure", "Extra"], [[3, "", "x"]], title="Exported 2024 Q2")
    with zipfile.ZipFile(f"{root}/scotland.zip", "w") as z:
        z.write(f"{work}/a.csv", "q1/a.csv")
        z.write(f"{work}/b.csv", "q2/b.csv")
    got = archive.read_zipped_csv(spark, root, header_line=2)
    rows = {(r["OSG_UPRN"], r["Tenure"], r["Extra"]) for r in got.collect()}
    # trimmed; empty and NA are null; a column missing from a file is null
    assert rows == {("1", "owner-occupied", None), ("2", None, None), ("3", None, "x")}


def test_plain_two_header_files(spark):
    # Files and rows made up for the test.
    work = _scratch("plain2-")
    _write_csv(f"{work}/a.csv", ["OSG_UPRN", "Tenure"], [[1, "rented (social)"], [2, "NA"]], title="Title line")
    _write_csv(f"{work}/b.csv", ["OSG_UPRN", "Other"], [[5, "y"]], title="Another title")
    got = csv_source.read_two_header_csv(spark, [f"{work}/a.csv", f"{work}/b.csv"])
    rows = {tuple(r) for r in got.select("OSG_UPRN", "Tenure", "Other").collect()}
    assert rows == {("1", "rented (social)", None), ("2", None, None), ("5", None, "y")}


def test_typed_and_inferred_csv(spark):
    # Rows made up for the test, with junk values on purpose.
    work = _scratch("typed-")
    _write_csv(
        f"{work}/t.csv",
        ["ID", "RATING", "DATE", "BAND", "NOTE"],
        [[1, "12.5", "2020-01-31", "A", "x"], [2, "junk", "not a date", "Z", "NA"], [3, "", "", "B", ' quoted "q" ']],
    )
    typed = csv_source.read_typed_csv(spark, f"{work}/t.csv", {"ID": "int", "RATING": "double", "DATE": "date", "BAND": ["A", "B"]})
    rows = sorted(tuple(r) for r in typed.collect())
    assert rows[0][:4] == (1, 12.5, __import__("datetime").date(2020, 1, 31), "A")
    assert rows[1][1:5] == (None, None, None, None)
    assert rows[2][1:4] == (None, None, "B") and rows[2][4] == 'quoted "q"'
    inferred = csv_source.read_inferred_csv(spark, f"{work}/t.csv")
    assert inferred.schema["ID"].dataType.simpleString() == "int"


def test_stage_versions_replace_atomically(spark):
    path = _scratch("stage-") + "/table"
    assert stage.current_version(spark, path) is None
    v1 = stage.write_stage(spark.range(3), path)
    v2 = stage.write_stage(spark.range(5), path, info="second")
    assert (v1, v2) == (1, 2)
    assert stage.read_stage(spark, path).count() == 5
    # A version whose write never committed is invisible to readers.
    os.makedirs(f"{path}/v000003")
    assert stage.current_version(spark, path) == 2
    assert stage.read_stage(spark, path, 1).count() == 3


def test_domestic_import_from_archive(spark, small_dir):
    raw = tables.read_table(spark, small_dir, tables.DOMESTIC).limit(200).collect()
    header = list(raw[0].asDict().keys())
    work, root = _scratch("dom-"), _scratch("domzip-")
    _write_csv(f"{work}/certificates.csv", header, [list(r) for r in raw])
    with zipfile.ZipFile(f"{root}/all-domestic.zip", "w") as z:
        z.write(f"{work}/certificates.csv", "all/certificates.csv")
    from certlake.plans import imports

    typed = imports.import_domestic_archives(spark, root)
    assert typed.count() == len(raw)
    assert typed.schema["MAINS_GAS_FLAG"].dataType.simpleString() == "boolean"
    assert typed.schema["HEATING_COST_CURRENT"].dataType.simpleString() == "int"
    assert "CONSTITUENCY" not in typed.columns


def test_nondomestic_import_loads_recommendations_when_present(spark, small_dir):
    from certlake.plans import imports
    from certlake.session import stage_dir

    folder = _scratch("nondom-")
    tables.read_table(spark, small_dir, tables.NONDOMESTIC).write.parquet(f"{folder}/nondom_certs.parquet")
    before = stage.current_version(spark, f"{stage_dir(spark)}/raw/nondomestic_recommendations")
    imports.import_nondomestic(spark, folder)
    assert stage.current_version(spark, f"{stage_dir(spark)}/raw/nondomestic_recommendations") == before
    # A recommendation made up for the test.
    spark.createDataFrame([(1, "Add insulation")], "LMK_KEY long, TEXT string").write.parquet(
        f"{folder}/nondom_recommendations.parquet"
    )
    imports.import_nondomestic(spark, folder)
    stored = stage.read_stage(spark, f"{stage_dir(spark)}/raw/nondomestic_recommendations")
    assert [tuple(r) for r in stored.collect()] == [(1, "Add insulation")]


def test_stage_write_takes_the_next_free_version(spark):
    path = _scratch("stage-race-") + "/table"
    stage.write_stage(spark.range(1), path)
    # Another writer has claimed version 2 but not finished (no marker yet).
    os.makedirs(f"{path}/v000002")
    assert stage.write_stage(spark.range(4), path) == 3
    assert stage.read_stage(spark, path).count() == 4


def test_scottish_import_from_archive(spark, small_dir):
    from certlake.plans import imports

    raw = tables.read_table(spark, small_dir, tables.SCOT_DOMESTIC).limit(60).collect()
    header = [c for c in raw[0].asDict() if c != "source_file"]
    work, root = _scratch("scot-"), _scratch("scotzip-")
    # The title line above the header is made up for the test.
    _write_csv(
        f"{work}/q1.csv", header, [[r[c] for c in header] for r in raw], title="Domestic certificates 2024 Q1"
    )
    with zipfile.ZipFile(f"{root}/scotland-2024.zip", "w") as z:
        z.write(f"{work}/q1.csv", "2024/q1.csv")
    typed = imports.import_domestic_scotland_archives(spark, root)
    assert typed.count() == len(raw)
    assert typed.schema["WIND_TURBINES_COUNT"].dataType.simpleString() == "int"
    assert typed.where("source_file is null").count() == 0
    markers = typed.where("FLOOR_ENERGY_EFF in ('NO DATA!', 'N/A', 'N/A | N/A', 'N/A | N/A | N/A')").count()
    assert markers == 0


def test_writers_at_the_same_time_get_a_version_each(spark):
    path = _scratch("stage-writers-") + "/table"
    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(lambda n: stage.write_stage(spark.range(n), path), range(1, 7)))
    assert sorted(versions) == [1, 2, 3, 4, 5, 6]
    assert [stage.read_stage(spark, path, v).count() for v in versions] == [1, 2, 3, 4, 5, 6]
