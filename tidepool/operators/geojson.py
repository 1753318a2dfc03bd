"""Geotags as GeoJSON geometries, whichever coordinate order the archive uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXIS_ORDERS = {"lat_lon": (1, 0), "lon_lat": (0, 1)}


def geotagged_positions(activities: DataFrame, axis_order: str = "lat_lon") -> DataFrame:
    """``line_id, id, geometry, positions`` of activities with a usable point or polygon.

    ``axis_order`` says how the archive's coordinates are written; positions are
    always ``[longitude, latitude]``.  A polygon's rings become one closed ring.
    """
    longitude, latitude = AXIS_ORDERS[axis_order]
    kind, coordinates = F.col("geo.type"), F.col("geo.coordinates")
    # Read as text, so that what follows the two numbers of a position may be anything.
    point = F.array(F.from_json(coordinates, "array<string>"))
    ring = F.flatten(F.from_json(coordinates, "array<array<array<string>>>"))
    found = activities.select(
        "line_id",
        "id",
        F.when(kind.isin("Point", "point"), "Point").when(kind == "Polygon", "Polygon").alias("geometry"),
        F.when(kind == "Polygon", ring).otherwise(point).alias("_given"),
    ).where(F.col("geometry").isNotNull())
    positions = F.transform("_given", lambda p: F.array(*[F.get(p, at).try_cast("double") for at in (longitude, latitude)]))
    usable = (F.size("_open") > 0) & F.forall("_open", lambda p: F.forall(p, lambda x: x.isNotNull()))
    is_open = (F.col("geometry") == "Polygon") & (F.get("_open", 0) != F.element_at("_open", -1))
    return (
        found.withColumn("_open", positions)
        .where(usable)
        .withColumn("positions", F.when(is_open, F.concat("_open", F.slice("_open", 1, 1))).otherwise(F.col("_open")))
        .select("line_id", "id", "geometry", "positions")
    )


def feature() -> Column:
    """A row of ``geotagged_positions`` as the text of a GeoJSON feature."""
    is_point = F.col("geometry") == "Point"
    coordinates = F.when(is_point, F.to_json(F.get("positions", 0))).otherwise(F.to_json(F.array("positions")))
    return F.concat(
        F.lit('{"type":"Feature","properties":'), F.to_json(F.struct("id")),
        F.lit(',"geometry":{"type":"'), F.col("geometry"), F.lit('","coordinates":'), coordinates, F.lit("}}"),
    )
