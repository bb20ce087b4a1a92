"""Geospatial distances between coordinates given in degrees. The result is null if any coordinate is null."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.columns import column

# Mean Earth radius, and the mile rounded to whole metres as used in reports.
EARTH_RADIUS_METRES = 6_371_008.8
METRES_PER_MILE = 1609

# GRS80 ellipsoid parameters.
EQUATORIAL_RADIUS_METRES = 6_378_137.0
FLATTENING = 1 / 298.257222101
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


class Position(NamedTuple):
    """Latitude and longitude column names."""

    lat: str
    lng: str


def point_text(position: Position) -> Column:
    """Format the position as a well-known text (WKT) point, longitude first."""
    return F.concat(
        F.lit("POINT("),
        column(position.lng),
        F.lit(" "),
        column(position.lat),
        F.lit(")"),
    )


def great_circle_metres(origin: Position, target: Position) -> Column:
    """Return the haversine distance on a sphere, using a form that is numerically stable for antipodal points."""
    lat1, lng1, lat2, lng2 = (F.radians(column(name)) for name in (*origin, *target))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def _authalic_q(sin_lat, atanh):
    """Compute Snyder's q from the sine of a latitude, given as a number or a Column."""
    e_sin_lat = ECCENTRICITY * sin_lat
    return (1 - ECCENTRICITY**2) * (
        sin_lat / (1 - e_sin_lat * e_sin_lat) + atanh(e_sin_lat) / ECCENTRICITY
    )


@dataclass(frozen=True)
class AlbersProjection:
    """Albers equal-area projection of the GRS80 ellipsoid (Snyder, *Map Projections: A Working Manual*, 1987)."""

    standard_parallels: tuple[float, float]
    central_meridian: float

    def distance_metres(self, origin: Position, target: Position) -> Column:
        """Return the Euclidean distance between two positions in the projected plane."""
        (x1, y1), (x2, y2) = self._project(origin), self._project(target)
        return F.hypot(x1 - x2, y1 - y2)

    def _project(self, position: Position) -> tuple[Column, Column]:
        """Return projected (x, y) relative to the cone's apex, since the origin offset cancels out in distances."""
        n, c = self._cone()
        q = _authalic_q(F.sin(F.radians(column(position.lat))), F.atanh)
        radius = EQUATORIAL_RADIUS_METRES / n * F.sqrt(c - n * q)
        lng_offset = column(position.lng) - self.central_meridian
        angle = n * F.radians(lng_offset - 360 * F.rint(lng_offset / 360))
        return radius * F.sin(angle), -radius * F.cos(angle)

    def _cone(self) -> tuple[float, float]:
        """Return Snyder's projection constants n (the cone constant) and C."""
        sin_lats = [
            math.sin(math.radians(parallel)) for parallel in self.standard_parallels
        ]
        m1_squared, m2_squared = (
            (1 - sin_lat**2) / (1 - (ECCENTRICITY * sin_lat) ** 2)
            for sin_lat in sin_lats
        )
        q1, q2 = (_authalic_q(sin_lat, math.atanh) for sin_lat in sin_lats)
        n = (m1_squared - m2_squared) / (q2 - q1)
        return n, m1_squared + n * q1


# Projection parameters from EPSG:3310.
CALIFORNIA_ALBERS = AlbersProjection(
    standard_parallels=(34.0, 40.5), central_meridian=-120.0
)
