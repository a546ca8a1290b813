"""Overlay of tower coverage and regions, from tower coordinates and region boundaries.

Every point belongs to the nearest tower. Towers that can own a part of a region are found
by equi-joins on square grids of doubling cell size, so no region meets all towers; each
region is then cut along the lines halfway between those towers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welfarecast.functions.expressions import utm_metres

# Side in metres of the finest grid's cells, and the number of grids. Around any cell of the
# coarsest one, the next cells reach past the whole projection.
FINEST_CELL = 250.0
GRIDS = 18

# Smallest overlap in square metres; what is smaller is a sliver.
SMALLEST_OVERLAP = 1.0

OVERLAY_SCHEMA = "gnd_id bigint, tower_id string, intersection_area double, gnd_area double"


def projected_towers(towers: DataFrame, meridian: float) -> DataFrame:
    """Towers in metres; of several at the same coordinates, that of the smallest id."""
    x, y = utm_metres("latitude", "longitude", meridian)
    return (towers.where("latitude is not null and longitude is not null")
            .groupBy("latitude", "longitude").agg(F.min("location_id").alias("tower_id"))
            .select("tower_id", x.alias("tower_x"), y.alias("tower_y")))


def _cell(position: str, grid: Column) -> Column:
    return F.floor(F.col(position) / (F.lit(FINEST_CELL) * F.pow(F.lit(2.0), grid)))


def _with_near_cells(regions: DataFrame) -> DataFrame:
    """Each region once for the cell of its centre and each of the eight around it."""
    around = F.sequence(F.lit(-1), F.lit(1))
    return (regions.withColumn("across", F.explode(around)).withColumn("up", F.explode(around))
            .withColumns({"cell_x": _cell("x", F.col("grid")) + F.col("across"), "cell_y": _cell("y", F.col("grid")) + F.col("up")})
            .drop("across", "up"))


def near_towers(vertices: DataFrame, towers: DataFrame) -> DataFrame:
    """For each region, all towers that may be the nearest one of some point in it.

    Any tower at distance d from the centre of a region of radius r bounds the search: the
    owner of a point in the region is at most d + 2r from the centre. One tower of each
    occupied cell is enough to find a small d.
    """
    cell = ["grid", "cell_x", "cell_y"]
    width, height = F.max("x") - F.min("x"), F.max("y") - F.min("y")
    regions = vertices.groupBy("gnd_id").agg((F.min("x") + width / 2).alias("x"), (F.min("y") + height / 2).alias("y"),
                                             (F.hypot(width, height) / 2).alias("radius"))
    grids = F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1)))
    placed = towers.withColumn("grid", grids).withColumns({"cell_x": _cell("tower_x", F.col("grid")),
                                                           "cell_y": _cell("tower_y", F.col("grid"))})
    distance = F.hypot(F.col("x") - F.col("tower_x"), F.col("y") - F.col("tower_y"))

    occupied = placed.groupBy(*cell).agg(F.min(F.struct("tower_id", "tower_x", "tower_y")).alias("tower")).select(*cell, "tower.*")
    reach = (_with_near_cells(regions.withColumn("grid", grids)).join(occupied, cell)
             .groupBy("gnd_id", "x", "y", "radius").agg(F.min(distance).alias("found"))
             .select("gnd_id", "x", "y", (F.col("found") + 2 * F.col("radius")).alias("reach")))
    fitting = F.ceil(F.log2(F.greatest(F.col("reach") / FINEST_CELL, F.lit(1.0)))).cast("int")
    searched = _with_near_cells(reach.withColumn("grid", F.least(fitting, F.lit(GRIDS - 1))))
    return searched.join(placed, cell).where(distance <= F.col("reach") * (1 + 1e-9)).select("gnd_id", "tower_id", "tower_x", "tower_y")


def area(ring: np.ndarray) -> float:
    """Signed area of a closed ring of points."""
    after = np.roll(ring, -1, axis=0)
    return float((ring[:, 0] * after[:, 1] - after[:, 0] * ring[:, 1]).sum() / 2)


def clip(ring: np.ndarray, normal: np.ndarray, limit: float) -> np.ndarray:
    """The part of a ring where ``normal . point <= limit``.

    If the ring falls into pieces, lines of no area along the cut join them.
    """
    beyond = ring @ normal - limit
    inside = beyond <= 0
    if inside.all():
        return ring
    after, crosses = np.roll(beyond, -1), inside != np.roll(inside, -1)
    part = np.where(crosses, beyond / np.where(crosses, beyond - after, 1.0), 0.0)
    cuts = ring + part[:, None] * (np.roll(ring, -1, axis=0) - ring)
    return np.stack([ring, cuts], axis=1)[np.stack([inside, crosses], axis=1)]


def divide(rings: list[np.ndarray], towers: np.ndarray) -> Iterator[tuple[int, float]]:
    """Place and area of each tower that owns some of the region between ``rings``.

    Outer rings run counterclockwise and holes clockwise, so their areas add up.
    """
    points = np.concatenate(rings)
    low, high = points.min(axis=0), points.max(axis=0)
    corners = np.array([low, high, [low[0], high[1]], [high[0], low[1]]])
    squares = ((corners[:, None] - towers) ** 2).sum(axis=2)
    for place, tower in enumerate(towers):
        nearer = squares < squares[:, [place]]
        if nearer.all(axis=0).any():
            continue
        # A tower that is nearer to no corner is nearer to no point of the region.
        others = towers[nearer.any(axis=0)]
        others = others[np.argsort(((others - tower) ** 2).sum(axis=1))]
        owned = 0.0
        for ring in rings:
            for other in others:
                if not len(ring):
                    break
                ring = clip(ring, other - tower, float(other @ other - tower @ tower) / 2)
            owned += area(ring) if len(ring) else 0.0
        yield place, owned


def tower_region_overlay(vertices: DataFrame, towers: DataFrame, meridian: float) -> DataFrame:
    """Area of each region that is nearest to each tower, and the region's whole area.

    ``vertices`` are those of the boundaries, in metres of the UTM zone around ``meridian``,
    as :func:`~welfarecast.operators.geometry.region_vertices` returns them; the polygons of
    a region must not overlap. Overlaps below a square metre are left out. A task handles one
    region at a time, with the towers near it.
    """
    corners = vertices.where("x is not null and y is not null").withColumnRenamed("code_7", "gnd_id").checkpoint(eager=True)
    near = near_towers(corners, projected_towers(towers, meridian).checkpoint(eager=True))

    def run(boundary: pd.DataFrame, owners: pd.DataFrame) -> pd.DataFrame:
        if boundary.empty or owners.empty:
            return pd.DataFrame(columns=["gnd_id", "tower_id", "intersection_area", "gnd_area"])
        centre = boundary[["x", "y"]].mean().to_numpy()
        rings = []
        for (_, ring_index), ring in boundary.sort_values("vertex_index").groupby(["part_index", "ring_index"]):
            points = ring[["x", "y"]].to_numpy() - centre
            rings.append(points if (area(points) > 0) == (ring_index == 0) else points[::-1])
        found = list(divide(rings, owners[["tower_x", "tower_y"]].to_numpy() - centre))
        whole = sum(map(area, rings))
        rows = [(boundary["gnd_id"].iloc[0], owners["tower_id"].iloc[place], owned, whole)
                for place, owned in found if owned >= SMALLEST_OVERLAP]
        return pd.DataFrame(rows, columns=["gnd_id", "tower_id", "intersection_area", "gnd_area"])

    return corners.groupBy("gnd_id").cogroup(near.withColumnRenamed("gnd_id", "region").groupBy("region")).applyInPandas(run, OVERLAY_SCHEMA)
