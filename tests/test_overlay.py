"""The overlay of towers and regions against known coordinates and a raster of points."""

from __future__ import annotations

import numpy as np
import pytest

from table_checks import data_dir
from welfarecast.functions.expressions import utm_metres
from welfarecast.operators.geometry import region_vertices
from welfarecast.operators.overlay import projected_towers, tower_region_overlay
from welfarecast.plans import models
from welfarecast.plans.models import BOUNDARY_MERIDIAN


def test_utm_metres_of_known_points(spark):
    # On the central meridian, the northing is the meridian arc times 0.9996; on the
    # equator, three degrees away, the easting is the well-known edge of a zone.
    points = spark.createDataFrame([(0.0, 81.0), (45.0, 81.0), (0.0, 84.0), (0.0, 78.0)], "lat double, lon double")
    got = [tuple(r) for r in points.select(*utm_metres("lat", "lon", 81.0)).collect()]
    want = [(500000.0, 0.0), (500000.0, 4982950.400), (833978.557, 0.0), (166021.443, 0.0)]
    assert np.allclose(got, want, atol=2e-3)


SHAPES = [
    (1, "POLYGON ((400000 700000, 410000 700000, 410000 708000, 400000 708000, 400000 700000), "
        "(403000 702000, 405000 702000, 405000 705000, 403000 705000, 403000 702000))"),
    # The same square ring as an L, written clockwise, with a repeated vertex and an islet.
    (2, "MULTIPOLYGON (((410000 700000, 410000 708000, 413000 708000, 413000 703000, 413000 703000, 418000 703000, "
        "418000 700000, 410000 700000)), ((430000 700000, 431000 700000, 431000 701000, 430000 700000)))"),
    (3, None),
]
WHOLE = {1: 74e6, 2: 39e6 + 0.5e6}


def inside(ring: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Even-odd rule, edge by edge."""
    odd = np.zeros(len(points), bool)
    for (x0, y0), (x1, y1) in zip(ring, np.roll(ring, -1, axis=0)):
        if y0 != y1:
            odd ^= ((y0 > points[:, 1]) != (y1 > points[:, 1])) & (points[:, 0] < x0 + (points[:, 1] - y0) * (x1 - x0) / (y1 - y0))
    return odd


def test_overlay_matches_a_raster_of_points(spark):
    rng = np.random.default_rng(5)
    towers = [(f"K{i:02}", float(6.33 + 0.09 * a), float(80.08 + 0.2 * b)) for i, (a, b) in enumerate(rng.random((25, 2)))]
    towers += [("A", *towers[0][1:]), ("K01", *towers[1][1:]), ("Z", None, 80.0)]
    towers = spark.createDataFrame(towers, "location_id string, latitude double, longitude double")
    vertices = region_vertices(spark.createDataFrame(SHAPES, "code_7 bigint, geometry string"))
    got = {(r["gnd_id"], r["tower_id"]): (r["intersection_area"], r["gnd_area"])
           for r in tower_region_overlay(vertices, towers, BOUNDARY_MERIDIAN).collect()}

    places = projected_towers(towers, BOUNDARY_MERIDIAN).collect()
    at = np.array([(r["tower_x"], r["tower_y"]) for r in places])
    assert "A" in {r["tower_id"] for r in places} and not {"K00", "Z"} & {r["tower_id"] for r in places}
    step, want = 25.0, {}
    rings: dict[int, dict] = {}
    for r in vertices.orderBy("code_7", "part_index", "ring_index", "vertex_index").collect():
        rings.setdefault(r["code_7"], {}).setdefault((r["part_index"], r["ring_index"]), []).append((r["x"], r["y"]))
    for region, parts in rings.items():
        every = np.concatenate([np.array(p) for p in parts.values()])
        xs, ys = (np.arange(lo + step / 2, hi, step) for lo, hi in zip(every.min(0), every.max(0)))
        points = np.stack(np.meshgrid(xs, ys), axis=-1).reshape(-1, 2)
        points = points[np.logical_xor.reduce([inside(np.array(p), points) for p in parts.values()])]
        owner = ((points[:, None] - at) ** 2).sum(axis=2).argmin(axis=1)
        for place, count in zip(*np.unique(owner, return_counts=True)):
            want[region, places[place]["tower_id"]] = count * step * step
    for key in got.keys() | want.keys():
        assert got.get(key, (0.0,))[0] == pytest.approx(want.get(key, 0.0), abs=1e5), key
    for region, whole in WHOLE.items():
        mine = [v for (g, _), v in got.items() if g == region]
        assert sum(a for a, _ in mine) == pytest.approx(whole, abs=10) and all(w == pytest.approx(whole) for _, w in mine)


def test_overlay_covers_every_region(spark):
    rows = models.tower_region_overlay_table(spark, data_dir("sf0.01")).toPandas()
    shapes = spark.read.parquet(f"{data_dir('sf0.01')}/gnd_polygons.parquet").where("geometry is not null").count()
    assert not rows.duplicated(["gnd_id", "tower_id"]).any() and rows["gnd_id"].nunique() == shapes
    parts = rows.groupby("gnd_id").agg({"intersection_area": "sum", "gnd_area": "first"})
    assert np.allclose(parts["intersection_area"], parts["gnd_area"], atol=20)


def test_overlay_without_towers_is_empty(spark):
    none = spark.createDataFrame([], "location_id string, latitude double, longitude double")
    vertices = region_vertices(spark.createDataFrame(SHAPES, "code_7 bigint, geometry string"))
    assert tower_region_overlay(vertices, none, BOUNDARY_MERIDIAN).count() == 0
