"""Column expressions used across the operators. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean equatorial radius of the WGS84 ellipsoid, in kilometres.
EQUATORIAL_RADIUS_KM = 6378.137

# The night window that decides where a subscriber lives: 21:00 through 04:59.
NIGHT_START_HHMM = 2100
NIGHT_END_HHMM = 500


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_night(hhmm: Column | str = "call_time_hhmm", start: int = NIGHT_START_HHMM,
             end: int = NIGHT_END_HHMM) -> Column:
    """True from ``start`` through just before ``end``, wrapping midnight; NULL is not night."""
    t = col_(hhmm)
    return F.coalesce((t >= F.lit(start)) | (t < F.lit(end)), F.lit(False))


def is_incoming(direction: Column | str = "call_direction") -> Column:
    """True for calls received by the subscriber."""
    return F.coalesce(col_(direction) == F.lit("Incoming"), F.lit(False))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius: float = EQUATORIAL_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL.

    The ``asin`` argument is capped at 1 with ``when`` (``least`` would turn a NULL
    into 1).
    """
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlam = F.radians(col_(lon2)) - F.radians(col_(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    root = F.sqrt(h)
    capped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius) * F.asin(capped)


def date_bit(yyyymmdd: Column | str) -> tuple[Column, Column]:
    """A ``yyyymmdd`` date as a block of two months and a 64-bit integer with that day's bit set.

    Dates of a block can be collected with ``bit_or`` and counted with ``bit_count``.
    Different integers never share a bit, as one that is no date gets a block of its own.
    """
    d = col_(yyyymmdd).cast("bigint")
    month, day = F.floor(d / 100) + 1, F.pmod(d, F.lit(100))
    is_day = day < 32
    block = F.when(is_day, F.floor(month / 2)).otherwise(d + F.lit(2**40))
    bit = F.when(is_day, F.pmod(month, F.lit(2)) * 32 + day).otherwise(F.lit(0))
    return block, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.when(d.isNotNull(), bit).cast("int"))


def packed_id(text: Column | str) -> Column:
    """A text id as bytes for grouping and joining; equal where, and only where, the ids are.

    Lower-case hexadecimal ids, the form of hashed phone numbers, take half the space; any
    other text is kept as it is. The first byte tells which.
    """
    c = col_(text)
    digits = F.unhex(c)
    return (F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(b"\x00"), digits))
            .otherwise(F.concat(F.lit(b"\x01"), c.cast("binary"))))


def unpacked_id(packed: Column | str) -> Column:
    """The text id that :func:`packed_id` was given."""
    c = col_(packed)
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def province_of(region_id: Column | str) -> Column:
    """First character of the region code written as decimal text."""
    return F.substring(col_(region_id).cast("string"), 1, 1)


def ln_positive(x: Column | str) -> Column:
    """Natural log, NULL where the value is NULL or not positive."""
    c = col_(x)
    return F.when(c > 0, F.log(c.cast("double")))


def ln_one_plus(x: Column | str) -> Column:
    """``ln(1 + x)``, NULL where the value is NULL or at most -1."""
    c = col_(x)
    return F.when(c > -1, F.log1p(c.cast("double")))


def all_not_null(cols: list[str]) -> Column:
    """True when every listed column is non-NULL (true for an empty list)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def utm_metres(latitude: Column | str, longitude: Column | str, meridian: float) -> tuple[Column, Column]:
    """Easting and northing of WGS84 degrees in the northern UTM zone around ``meridian``.

    The transverse Mercator series in the third flattening n, up to its fourth power, is
    exact to less than a millimetre within the zone.
    """
    flattening = 1 / 298.257223563
    n = flattening / (2 - flattening)
    radius = 0.9996 * EQUATORIAL_RADIUS_KM * 1000 / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    terms = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
             13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
             61 * n**3 / 240 - 103 * n**4 / 140,
             49561 * n**4 / 161280]
    eccentricity = 2 * n**0.5 / (1 + n)
    sine = F.sin(F.radians(col_(latitude)))
    from_meridian = F.radians(col_(longitude) - F.lit(meridian))
    conformal = F.sinh(F.atanh(sine) - F.lit(eccentricity) * F.atanh(F.lit(eccentricity) * sine))
    up = F.atan2(conformal, F.cos(from_meridian))
    across = F.atanh(F.sin(from_meridian) / F.sqrt(1 + conformal * conformal))
    easting, northing = across, up
    for i, term in enumerate(terms, start=1):
        easting = easting + F.lit(term) * F.cos(2 * i * up) * F.sinh(2 * i * across)
        northing = northing + F.lit(term) * F.sin(2 * i * up) * F.cosh(2 * i * across)
    return F.lit(500_000.0) + F.lit(radius) * easting, F.lit(radius) * northing
