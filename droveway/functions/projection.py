"""Coordinate system transformations and great-circle distances.

Transverse Mercator uses Krüger's series to fourth order, as given in C. F. F. Karney, "Transverse Mercator with an
accuracy of a few nanometers", Journal of Geodesy 85 (2011). The error is below one millimetre within thousands
of kilometres of the central meridian.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from droveway.functions.geometry import moved


class CoordinateSystem:
    """Longitude and latitude in degrees, the storage format for shapes.

    Methods take and return SQL expressions for an array of polygons.
    """

    def from_degrees(self, polygons: str) -> str:
        return polygons

    def to_degrees(self, polygons: str) -> str:
        return polygons


class WebMercator(CoordinateSystem):
    """The spherical Mercator projection used by web maps."""

    _RADIUS = "6378137D"

    def from_degrees(self, polygons: str) -> str:
        return moved(
            polygons,
            (
                f"{self._RADIUS} * radians(point.x)",
                f"{self._RADIUS} * asinh(tan(radians(point.y)))",
            ),
        )

    def to_degrees(self, polygons: str) -> str:
        return moved(
            polygons,
            (
                f"degrees(point.x / {self._RADIUS})",
                f"degrees(atan(sinh(point.y / {self._RADIUS})))",
            ),
        )


@dataclass(frozen=True)
class TransverseMercator(CoordinateSystem):
    """A projection from degrees on an ellipsoid to metres in a plane. Methods take and return SQL expressions."""

    semi_major_axis: float
    inverse_flattening: float
    origin_lat: float
    origin_lon: float
    scale: float
    false_easting: float
    false_northing: float

    def from_degrees(self, polygons: str) -> str:
        return moved(
            moved(polygons, self.to_sphere("point.x", "point.y")),
            self.to_plane("point.x", "point.y"),
        )

    def to_degrees(self, polygons: str) -> str:
        return moved(
            moved(polygons, self.from_plane("point.x", "point.y")),
            self.from_sphere("point.x", "point.y"),
        )

    def to_sphere(self, lon: str, lat: str) -> tuple[str, str]:
        """Convert longitude and latitude to ``xi`` and ``eta`` on the conformal sphere (first projection step)."""
        e = self._eccentricity
        isometric_lat = (
            f"(asinh(tan(radians({lat}))) - {e}D * atanh({e}D * sin(radians({lat}))))"
        )
        delta_lon = f"radians({lon} - ({self.origin_lon}D))"
        return (
            f"atan2(sinh({isometric_lat}), cos({delta_lon}))",
            f"atanh(sin({delta_lon}) / cosh({isometric_lat}))",
        )

    def to_plane(self, xi: str, eta: str) -> tuple[str, str]:
        """Convert ``xi`` and ``eta`` to easting and northing (second projection step)."""
        north, east = _add_harmonics(xi, eta, self._forward_terms)
        return (
            f"{self.false_easting}D + {self._radius}D * {east}",
            f"{self.false_northing}D + {self._radius}D * ({north} - ({self._origin_arc}D))",
        )

    def from_plane(self, easting: str, northing: str) -> tuple[str, str]:
        """Convert easting and northing to ``xi`` and ``eta``; the inverse of ``to_plane``."""
        n = self._third_flattening
        coefficients = (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )
        north = f"(({northing} - {self.false_northing}D) / {self._radius}D + {self._origin_arc}D)"
        east = f"(({easting} - {self.false_easting}D) / {self._radius}D)"
        return _add_harmonics(north, east, [-coeff for coeff in coefficients])

    def from_sphere(self, xi: str, eta: str) -> tuple[str, str]:
        """Convert ``xi`` and ``eta`` to longitude and latitude; the inverse of ``to_sphere``."""
        n = self._third_flattening
        coefficients = (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )
        conformal_lat = f"asin(sin({xi}) / cosh({eta}))"
        correction = " + ".join(
            f"{coeff}D * sin({2 * j} * {conformal_lat})"
            for j, coeff in enumerate(coefficients, 1)
        )
        lon = f"{self.origin_lon}D + degrees(atan2(sinh({eta}), cos({xi})))"
        return lon, f"degrees({conformal_lat} + {correction})"

    @property
    def _third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _eccentricity(self) -> float:
        return 2 * math.sqrt(self._third_flattening) / (1 + self._third_flattening)

    @property
    def _radius(self) -> float:
        n = self._third_flattening
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def _forward_terms(self) -> tuple[float, ...]:
        n = self._third_flattening
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )

    @property
    def _origin_arc(self) -> float:
        """The meridian arc length from the equator to the origin, in units of the radius."""
        e = self._eccentricity
        lat = math.radians(self.origin_lat)
        xi = math.atan(
            math.sinh(math.asinh(math.tan(lat)) - e * math.atanh(e * math.sin(lat)))
        )
        return xi + sum(
            coeff * math.sin(2 * j * xi)
            for j, coeff in enumerate(self._forward_terms, 1)
        )


def _add_harmonics(xi: str, eta: str, coefficients: Sequence[float]) -> tuple[str, str]:
    xi_terms = (
        f"{coeff}D * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})"
        for j, coeff in enumerate(coefficients, 1)
    )
    eta_terms = (
        f"{coeff}D * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})"
        for j, coeff in enumerate(coefficients, 1)
    )
    return f"({xi} + {' + '.join(xi_terms)})", f"({eta} + {' + '.join(eta_terms)})"


# EPSG:3116, the Bogotá zone of Colombia's national grid, on the GRS80 ellipsoid.
BOGOTA_ZONE = TransverseMercator(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    origin_lat=4.596200416667,
    origin_lon=-74.077507916667,
    scale=1.0,
    false_easting=1_000_000.0,
    false_northing=1_000_000.0,
)

# Keyed by EPSG code: WGS84 and MAGNA-SIRGAS degrees, Web Mercator, the five national grid zones, and their
# single-origin successor. The two datums differ by less than a metre and are treated as identical.
COORDINATE_SYSTEMS = {
    4326: CoordinateSystem(),
    4686: CoordinateSystem(),
    3857: WebMercator(),
    **{
        3116 + zone: replace(BOGOTA_ZONE, origin_lon=BOGOTA_ZONE.origin_lon + 3 * zone)
        for zone in range(-2, 3)
    },
    9377: replace(
        BOGOTA_ZONE,
        origin_lat=4.0,
        origin_lon=-73.0,
        scale=0.9992,
        false_easting=5e6,
        false_northing=2e6,
    ),
}

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine distance in kilometres between two points given in degrees; null if any input is null."""
    haversine = f"""(pow(sin(radians({lat2} - {lat1}) / 2), 2)
                     + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"""
    return (
        f"{2 * EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"
    )
