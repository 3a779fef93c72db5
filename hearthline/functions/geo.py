"""Great-circle distance expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, nanvl, pi, sqrt

EARTH_RADIUS_MILES = 3956.0

# Latitude and longitude of the cities used to approximate the California coast, north to south.
COAST_ANCHORS = (
    (37.7749, -122.4194),  # San Francisco
    (36.6002, -121.8947),  # Monterey
    (34.4208, -119.6982),  # Santa Barbara
    (34.0195, -118.4912),  # Santa Monica
    (32.7157, -117.1611),  # San Diego
)


def haversine_miles(
    start: tuple[str | float, str | float],
    end: tuple[str | float, str | float],
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null.

    Args:
        start: Latitude and longitude of the first point, each a column name or a number.
        end: Latitude and longitude of the second point, in the same format.
        radius: The radius of the sphere, in miles.
    """
    start_lat, start_lon, end_lat, end_lon = (
        f"radians(double({degrees}))" for degrees in (*start, *end)
    )
    haversine = (
        f"pow(sin(({end_lat} - {start_lat}) / 2), 2)"
        f" + cos({start_lat}) * cos({end_lat}) * pow(sin(({end_lon} - {start_lon}) / 2), 2)"
    )
    # Floating-point error can push the term just below 0 or above 1, where sqrt and asin give NaN.
    return expr(f"2 * nanvl(asin(sqrt(abs({haversine}))), pi() / 2) * double({radius})")


def chord_to_miles(squared_chord: Column, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in miles."""
    return nanvl(asin(sqrt(squared_chord) / 2), pi() / 2) * (2 * radius)
