"""Points without a spatial library: a struct and its WKT text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<lon:double,lat:double,srid:int>"


def make_point(lon: Column, lat: Column, existing: Column | None = None, srid: int = 4326) -> Column:
    """WGS84 point from both coordinates; null when either is missing. With ``existing`` the
    stored point wins and a new one is filled only where it is null."""
    point = F.when(lon.isNotNull() & lat.isNotNull(),
                   F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"),
                            F.lit(srid).alias("srid")))
    return F.coalesce(existing, point) if existing is not None else point


def point_wkt(point: Column) -> Column:
    """``POINT(lon lat)`` text of a point struct."""
    return F.when(point.isNotNull(), F.format_string("POINT(%s %s)", point["lon"], point["lat"]))
