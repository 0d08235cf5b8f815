"""Raster tiles as tables: unpack band tiles to cells and locate points on the grid.

A tile row holds one band of one scenario as a row-major array.  Unpacking
first gathers the bands of one tile (a group bounded by the tile size, never
by the data size), then explodes cell positions, so the cell table is built
with one shuffle of tile arrays instead of a shuffle of every cell value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = list(range(1, 20))
BAND_COLUMNS = [f"bio{b}" for b in BANDS]
TILE_COLUMNS = ["scenario", "tile_id", "tile_row", "tile_col", "x_origin", "y_origin", "cell_size", "n_rows", "n_cols"]
_SNAP = 1e-7


def snapped_floor(t: Column) -> Column:
    """floor(t), except that values within 1e-7 of an integer count as that integer.

    Points on a cell edge then belong to the cell east or south of it, as
    intended, despite rounding in (coordinate - origin) / cell size.
    """
    r = F.round(t)
    return F.when(F.abs(t - r) < F.lit(_SNAP), r).otherwise(F.floor(t)).cast("long")


def whole_tiles(tiles: DataFrame) -> DataFrame:
    """One row per scenario and tile, with its bands in the map ``__b``."""
    return tiles.groupBy(*TILE_COLUMNS).agg(F.map_from_entries(F.collect_list(F.struct("band", "values"))).alias("__b"))


def band_value(band: int, index: Column) -> Column:
    """Value of one band of a whole tile at a 0-based cell index; NULL where it is NaN."""
    v = F.element_at(F.element_at(F.col("__b"), F.lit(band)), index + 1).cast("double")
    return F.when(~F.isnan(v), v)


def all_present(bands: list[int]) -> Column:
    """True on land: no band is missing."""
    land = F.lit(True)
    for b in bands:
        land = land & F.col(f"bio{b}").isNotNull()
    return land


def tiles_to_cells(tiles: DataFrame, bands: list[int] = BANDS) -> DataFrame:
    """One row per scenario and grid cell: grid position, centre, land flag and one column per band."""
    cells = whole_tiles(tiles).select(*TILE_COLUMNS, "__b", F.explode(F.sequence(F.lit(0), F.col("n_rows") * F.col("n_cols") - 1)).alias("__i"))
    r = F.floor(F.col("__i") / F.col("n_cols")).cast("int")
    c = F.pmod(F.col("__i"), F.col("n_cols")).cast("int")

    out = cells.select(
        "scenario",
        (F.col("tile_row") * F.col("n_rows") + r).cast("int").alias("grid_row"),
        (F.col("tile_col") * F.col("n_cols") + c).cast("int").alias("grid_col"),
        (F.col("x_origin") + (c + 0.5) * F.col("cell_size")).alias("x"),
        (F.col("y_origin") - (r + 0.5) * F.col("cell_size")).alias("y"),
        *[band_value(b, F.col("__i")).alias(f"bio{b}") for b in bands],
    )
    return out.select("scenario", "grid_row", "grid_col", "x", "y", all_present(bands).alias("land"), *[f"bio{b}" for b in bands])


def cells_to_tiles(cells: DataFrame, tiles: DataFrame, value_col: str) -> DataFrame:
    """The reverse of :func:`tiles_to_cells` for one column: a row-major ``values`` array per scenario and tile.

    ``cells`` holds scenario, grid_row, grid_col and the column, whose NULLs
    become NaN.  A group is one tile, so its size does not grow with the data.
    """
    layout = tiles.select(*TILE_COLUMNS).distinct()
    shape = layout.agg(F.max("n_rows").alias("r"), F.max("n_cols").alias("c")).first()
    place = F.pmod("grid_row", F.lit(shape["r"])) * shape["c"] + F.pmod("grid_col", F.lit(shape["c"]))
    value = F.coalesce(F.col(value_col), F.lit(float("nan"))).cast("float")
    packed = cells.groupBy(
        "scenario", F.floor(F.col("grid_row") / shape["r"]).cast("int").alias("tile_row"),
        F.floor(F.col("grid_col") / shape["c"]).cast("int").alias("tile_col"),
    ).agg(F.array_sort(F.collect_list(F.struct(place.alias("i"), value.alias("v")))).getField("v").alias("values"))
    return layout.join(packed, ["scenario", "tile_row", "tile_col"]).select(*TILE_COLUMNS, "values")


def grid_spec(tiles: DataFrame) -> dict:
    """Global grid origin and cell size shared by all tiles (fails when tiles disagree)."""
    row = tiles.agg(
        F.min("cell_size").alias("cs_min"), F.max("cell_size").alias("cs_max"),
        F.avg(F.col("x_origin") - F.col("tile_col") * F.col("n_cols") * F.col("cell_size")).alias("x0"),
        F.avg(F.col("y_origin") + F.col("tile_row") * F.col("n_rows") * F.col("cell_size")).alias("y0"),
        F.max(F.abs(F.col("x_origin") - F.col("tile_col") * F.col("n_cols") * F.col("cell_size"))).alias("x0_abs"),
        F.min(F.abs(F.col("x_origin") - F.col("tile_col") * F.col("n_cols") * F.col("cell_size"))).alias("x0_abs_min"),
        F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols"),
    ).first()
    if row["cs_min"] is None:
        raise ValueError("no tiles")
    if abs(row["cs_max"] - row["cs_min"]) > 1e-12 or abs(row["x0_abs"] - row["x0_abs_min"]) > 1e-6:
        raise ValueError("tiles do not share one grid")
    return {"x0": float(row["x0"]), "y0": float(row["y0"]), "cell_size": float(row["cs_min"]),
            "n_rows": row["n_rows"], "n_cols": row["n_cols"]}


def locate(points: DataFrame, lon: str, lat: str, spec: dict) -> DataFrame:
    """Add grid_row and grid_col of the cell whose square holds each point (edges go east and south)."""
    cs = spec["cell_size"]
    return points.withColumns({
        "grid_col": snapped_floor((F.col(lon) - F.lit(spec["x0"])) / F.lit(cs)),
        "grid_row": snapped_floor((F.lit(spec["y0"]) - F.col(lat)) / F.lit(cs)),
    })


def sample_tiles(points: DataFrame, tiles: DataFrame, lon: str, lat: str, bands: list[int] = BANDS) -> DataFrame:
    """Points plus grid_row, grid_col, land and the band values of their cells in the tiles of one scenario.

    Points meet whole tiles and read one position of each array, so cells
    without a point are never unpacked.  All new columns are NULL where no
    tile covers the point.
    """
    spec = grid_spec(tiles)
    located = locate(points, lon, lat, spec).withColumns({
        "tile_row": F.floor(F.col("grid_row") / spec["n_rows"]).cast("int"),
        "tile_col": F.floor(F.col("grid_col") / spec["n_cols"]).cast("int"),
    })
    found = located.join(whole_tiles(tiles).select("tile_row", "tile_col", "__b"), ["tile_row", "tile_col"], "left")
    covered = F.col("__b").isNotNull()
    index = F.pmod("grid_row", F.lit(spec["n_rows"])) * spec["n_cols"] + F.pmod("grid_col", F.lit(spec["n_cols"]))
    read = found.select(
        *points.columns, *[F.when(covered, F.col(c).cast("int")).alias(c) for c in ("grid_row", "grid_col")],
        covered.alias("__covered"), *[band_value(b, index.cast("int")).alias(f"bio{b}") for b in bands])
    return read.withColumn("land", F.when(F.col("__covered"), all_present(bands))).drop("__covered")
