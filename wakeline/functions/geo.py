"""Points, distances and angles as built-in expressions. Coordinates are WGS84 degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth, radius of the Web Mercator sphere, and knots in one km/h.
EARTH_RADIUS_KM = 6371.0
MERCATOR_RADIUS_KM = 6378.137
KNOTS_PER_KPH = 0.539957


def point(lon: str, lat: str) -> Column:
    """A location as ``struct<lon, lat>``: x first, as spatial formats have it."""
    return F.expr(f"struct(double({lon}) AS lon, double({lat}) AS lat)")


def _mercator_x_sql(lon: str) -> str:
    return f"{MERCATOR_RADIUS_KM} * radians({lon})"


def _mercator_y_sql(lat: str) -> str:
    return f"{MERCATOR_RADIUS_KM} * ln(tan(pi() / 4 + radians({lat}) / 2))"


def mercator_x(lon: str) -> Column:
    """Kilometres east of longitude 0 in the Web Mercator plane."""
    return F.expr(_mercator_x_sql(lon))


def mercator_y(lat: str) -> Column:
    """Kilometres north of the equator in the Web Mercator plane."""
    return F.expr(_mercator_y_sql(lat))


def mercator_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Straight distance on a web map; null at the poles, which the map does not show.

    It overstates the true distance by about 1 / cos(latitude) and does not wrap at longitude 180.
    """
    return F.expr(f"""
        CASE WHEN abs({lat1}) < 90 AND abs({lat2}) < 90
             THEN hypot({_mercator_x_sql(lon2)} - {_mercator_x_sql(lon1)}, {_mercator_y_sql(lat2)} - {_mercator_y_sql(lat1)}) END
    """)


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Shortest distance over the sphere, by the haversine formula; null if a coordinate is."""
    haversine = f"""
        pow(sin(radians(double({lat2}) - double({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(double({lon2}) - double({lon1})) / 2), 2)
    """
    known = " AND ".join(
        f"({coordinate}) IS NOT NULL" for coordinate in (lat1, lon1, lat2, lon2)
    )
    return F.expr(
        f"CASE WHEN {known} THEN 2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))) END"
    )


def course_change(before: str, after: str) -> Column:
    """Degrees turned the short way. Courses over 360 apart, which are faulty, give a negative."""
    apart = f"abs({after} - {before})"
    return F.expr(f"cast(least({apart}, 360 - {apart}) AS decimal(7, 2))")


def wrap_degrees(angle: str) -> Column:
    """Bring a longitude or a difference of angles into -180..180, leaving values there unchanged."""
    return F.expr(f"if(abs({angle}) <= 180, {angle}, pmod(({angle}) + 180, 360) - 180)")


def sphere_xyz(lat: str, lon: str) -> dict[str, Column]:
    """Earth-centred coordinates in km, in which the poles and longitude 180 are ordinary places."""
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def degree_cell(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """The one-degree cell of a position, named by its south-west corner."""
    return {
        "cell_lat": F.expr(f"int(floor({lat}))"),
        "cell_lon": F.expr(f"int(floor({lon}))"),
    }
