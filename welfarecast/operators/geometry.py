"""Region boundaries: WKT vertices, queen contiguity and islands.

WKT is parsed with native string functions (``regexp_replace``, ``split``,
``posexplode``), one row per vertex. Contiguity is an equi-join on a fine snapping
grid: vertices closer than the tolerance fall in the same or an adjacent cell, and a
vertex near a cell border is also offered to the neighbouring cell, so no candidate
pair is missed and no cross join is needed. A grid cell only ever holds the vertices
at one boundary point (the regions meeting there), so the join groups stay tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest coordinate difference (in both x and y, metres) at which two boundary
# vertices count as the same point.
SNAP_TOLERANCE = 1.5e-8

# Grid cell size for the contiguity join; larger than twice the tolerance.
SNAP_CELL = 1e-6


def region_vertices(polygons: DataFrame, id_col: str = "code_7", wkt_col: str = "geometry") -> DataFrame:
    """One row per written vertex of each POLYGON or MULTIPOLYGON.

    ``part_index`` numbers polygons of a multipolygon, ``ring_index`` the rings of a
    polygon (0 is the outer ring) and ``vertex_index`` the vertices of a ring, closing
    and repeated vertices kept. NULL geometries give no rows.
    """
    g = F.upper(F.trim(F.col(wkt_col)))
    compact = F.regexp_replace(F.regexp_replace(g, r"\s*([(),])\s*", "$1"), r"\s+", " ")
    is_multi = compact.startswith("MULTIPOLYGON")
    body = F.regexp_replace(compact, r"^(MULTIPOLYGON|POLYGON)\s*", "")
    # Every polygon becomes "ring),(ring": strip the outer brackets and split parts.
    parts = F.when(is_multi, F.split(F.regexp_replace(body, r"^\(\(\(|\)\)\)$", ""), r"\)\),\(\("))\
        .otherwise(F.array(F.regexp_replace(body, r"^\(\(|\)\)$", "")))
    base = (polygons.where(F.col(wkt_col).isNotNull())
            .select(F.col(id_col), F.posexplode(parts).alias("part_index", "part")))
    rings = base.select(id_col, "part_index", F.posexplode(F.split("part", r"\),\(")).alias("ring_index", "ring"))
    verts = rings.select(id_col, "part_index", "ring_index",
                         F.posexplode(F.split("ring", ",")).alias("vertex_index", "xy"))
    xy = F.split(F.trim("xy"), " ")
    return verts.select(
        F.col(id_col), F.col("part_index").cast("int"), F.col("ring_index").cast("int"),
        F.col("vertex_index").cast("int"),
        xy.getItem(0).try_cast("double").alias("x"), xy.getItem(1).try_cast("double").alias("y"))


def _cell(c, size: float) -> F.Column:
    return F.floor(c / F.lit(size)).cast("long")


def _near_cells(c, size: float, tol: float) -> F.Column:
    """The vertex's own cell plus a neighbour when the vertex lies within tolerance of its border."""
    own = _cell(c, size)
    lo_edge = own.cast("double") * F.lit(size)
    hi_edge = (own + 1).cast("double") * F.lit(size)
    return F.array_distinct(F.array(
        own,
        F.when(c - lo_edge <= F.lit(tol), own - 1).otherwise(own),
        F.when(hi_edge - c <= F.lit(tol), own + 1).otherwise(own)))


def contiguity_edges(vertices: DataFrame, id_col: str = "code_7", tol: float = SNAP_TOLERANCE) -> DataFrame:
    """Queen neighbours: ordered pairs of regions with a common boundary vertex.

    Two regions are neighbours when some of their vertices differ by at most ``tol`` in
    both x and y. Both directions are returned, without self pairs or repeats.
    """
    # A cell is wider than the tolerance, so partners lie in the same or the next cell.
    size = max(SNAP_CELL, 2 * tol)
    pts = vertices.where(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .select(F.col(id_col).alias("rid"), "x", "y").distinct()
    probe = pts.select(F.col("rid").alias("src"), F.col("x").alias("sx"), F.col("y").alias("sy"),
                       F.explode(_near_cells(F.col("x"), size, tol)).alias("cx"), F.col("y").alias("_y")) \
        .select("src", "sx", "sy", "cx", F.explode(_near_cells(F.col("_y"), size, tol)).alias("cy"))
    home = pts.select(F.col("rid").alias("dst"), F.col("x").alias("dx"), F.col("y").alias("dy"),
                      _cell(F.col("x"), size).alias("cx"), _cell(F.col("y"), size).alias("cy"))
    pairs = probe.join(home, ["cx", "cy"], "inner").where(
        (F.col("src") != F.col("dst"))
        & (F.abs(F.col("sx") - F.col("dx")) <= F.lit(tol))
        & (F.abs(F.col("sy") - F.col("dy")) <= F.lit(tol)))
    return pairs.select("src", "dst").distinct()


def island_regions(polygons: DataFrame, vertices: DataFrame, edges: DataFrame,
                   id_col: str = "code_7", wkt_col: str = "geometry") -> DataFrame:
    """Regions with a boundary but no neighbour, with their vertex counts."""
    with_shape = polygons.where(F.col(wkt_col).isNotNull()).select(id_col)
    lonely = with_shape.join(edges.select(F.col("src").alias(id_col)), id_col, "left_anti")
    counts = vertices.groupBy(id_col).agg(F.count(F.lit(1)).alias("vertex_count"))
    return lonely.join(counts, id_col, "left").select(
        id_col, F.coalesce(F.col("vertex_count"), F.lit(0)).cast("long").alias("vertex_count"))
