"""Joins by distance against all pairs, on places made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from certlake.operators import places


def town(rng: random.Random, n: int) -> list[tuple[float, float]]:
    """A dense town, some farms and repeated places."""
    found = [(400_000 + rng.gauss(0, 900), 300_000 + rng.gauss(0, 900)) for _ in range(n)]
    found += [(rng.uniform(-5_000, 650_000), rng.uniform(0, 1_200_000)) for _ in range(n // 10)]
    return [(round(x, 1), round(y, 1)) for x, y in found + found[:5]]


def test_nearest_place_at_any_distance(spark):
    rng = random.Random(1)
    sites, others = [*town(rng, 60), (0.0, 0.0), (655_000.0, 1_219_000.0), (None, 1.0)], [*town(rng, 300), (None, None)]
    ids = [(i, x, y) for i, (x, y) in enumerate(others)]
    frame = spark.createDataFrame(sites, "x double, y double")
    got = places.nearest_place(frame, spark.createDataFrame(ids, "id long, x double, y double")).collect()
    assert len(got) == len({s for s in sites if s[0] is not None})
    for row in got:
        near = min(math.dist((row.x, row.y), p) for p in others if p[0] is not None)
        assert math.isclose(row.metres, near, abs_tol=1e-9) and math.isclose(math.dist((row.x, row.y), others[row.id]), near, abs_tol=1e-9)
    none = places.nearest_place(frame.limit(3), spark.createDataFrame([], "id long, x double, y double")).collect()
    assert [(r.metres, r.id) for r in none] == [(None, None)] * 3


def test_totals_near_a_site(spark):
    rng = random.Random(2)
    rows, sites = town(rng, 400), [(i, *p) for i, p in enumerate([*town(rng, 20), (402_000.0, 300_000.0)])]
    rows += [(400_000.0, 298_000.0), (404_000.0, 302_000.0), (None, 5.0)]
    got = places.near_totals(spark.createDataFrame(sites, "id long, x double, y double"), spark.createDataFrame(rows, "x double, y double"), "id", 2_000, {"n": F.lit(1)})
    want = {i: sum(x is not None and abs(x - sx) <= 2_000 and abs(y - sy) <= 2_000 for x, y in rows) for i, sx, sy in sites}
    assert {r.id: r.n for r in got.collect()} == want


def test_a_window_reads_few_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(40_000).select((F.col("id") % 200 * 1_000.0).alias("x"), (F.floor(F.col("id") / 200) * 1_000.0).alias("y"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places.write_by_place(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = places.read_window(spark, path, 10_000, 20_000, 14_000, 22_000)
    assert found.count() == 5 * 3
    files = spark.read.parquet(path + "/v000001")
    areas = files.groupBy(F.input_file_name()).agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).collect()
    touching = [a for a in areas if a[1] <= 14_000 and a[2] >= 10_000 and a[3] <= 22_000 and a[4] >= 20_000]
    assert len(areas) >= 8 and len(touching) <= 2
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,10000.0)" in found._jdf.queryExecution().toString()
