"""Distances on the globe, and cubes that cut its surface into cells.

Points are also given as coordinates in space, in km from a corner of the cube around
the globe. Cells of that space have no seams at the poles or the date line, and points
of one cell are at most its diagonal apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_KM) -> Column:
    """Distance between two points given in degrees (haversine)."""
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def space_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """``x, y, z`` in km, none below 0."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((EARTH_KM * (1 + F.cos(lat) * F.cos(lon))).alias("x"), (EARTH_KM * (1 + F.cos(lat) * F.sin(lon))).alias("y"),
                    (EARTH_KM * (1 + F.sin(lat))).alias("z"))


def cell(point: Column, edge: Column | float, shift: Column | None = None) -> Column:
    """The cube of ``edge`` km that holds a point, or the one ``shift`` (x, y, z) cubes away."""
    return F.struct(*[(F.floor(point[axis] / edge) + (shift[axis] if shift is not None else 0)).cast("long").alias(axis) for axis in "xyz"])


def shifts(reach: int) -> Column:
    """All (x, y, z) of whole numbers from -``reach`` to ``reach``."""
    steps = range(-reach, reach + 1)
    return F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(z).alias("z")) for x in steps for y in steps for z in steps])


def z_order(point: Column, edge: float = 2.0**-7) -> Column:
    """A number for the cell of ``edge`` km that holds a point; cells close in this order are close in space.

    It takes the bits of the cell's x, y and z in turn, so that each larger cube is one run of numbers.
    """
    def spread(whole: Column) -> Column:  # two zeros before each of 21 bits
        for by, kept in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
            whole = whole.bitwiseOR(F.shiftleft(whole, by)).bitwiseAND(F.lit(kept))
        return whole

    x, y, z = (spread(F.floor(point[axis] / edge).cast("long")) for axis in "xyz")
    return x.bitwiseOR(F.shiftleft(y, 1)).bitwiseOR(F.shiftleft(z, 2))
