"""Column expressions for the record formats: fixed-width weather lines,
access-point log lines, link edges and starting ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import TAB_OR_COMMA, field, field_count, positive_bigint, split_fields

# Fixed-width weather layout, 1-based start and length of each field.
WEATHER_LAYOUT = {
    "usaf": (5, 6),
    "wban": (11, 5),
    "date": (16, 8),
    "year": (16, 4),
    "month": (20, 2),
    "observed_at": (16, 12),
    "latitude": (29, 6),
    "longitude": (35, 7),
    "elevation": (47, 5),
    "reading": (88, 5),
    "quality": (93, 1),
    "dew_point": (94, 5),
    "pressure": (100, 5),
}
# A line shorter than this cannot hold the reading and its quality code.
WEATHER_MIN_LENGTH = 93
# A reading field is a sign and four digits, or five digits.
READING_PATTERN = "^(?:[+-][0-9]{4}|[0-9]{5})\\z"
# The sentinel for a missing reading (only the positive value).
MISSING_READING = 9999
# Quality codes of trusted readings.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")

# A device MAC address: six two-digit lower-case hexadecimal groups.
MAC_PATTERN = "^[0-9a-f]{2}(?::[0-9a-f]{2}){5}\\z"
# A starting rank: optional sign, digits, optional fraction and exponent.
RANK_PATTERN = "^[+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weather_part(value: Column | str, name: str) -> Column:
    start, length = WEATHER_LAYOUT[name]
    return F.substring(_col(value), start, length)


def weather_well_formed(value: Column | str) -> Column:
    """True when the line is long enough and its reading field is numeric."""
    value = _col(value)
    return F.coalesce(
        (F.length(value) >= WEATHER_MIN_LENGTH)
        & weather_part(value, "reading").rlike(READING_PATTERN),
        F.lit(False),
    )


def weather_reject_reason(value: Column | str) -> Column:
    """'short', 'bad_reading' or NULL for a well-formed line."""
    value = _col(value)
    short = value.isNull() | (F.length(value) < WEATHER_MIN_LENGTH)
    return (
        F.when(short, F.lit("short"))
        .when(~weather_part(value, "reading").rlike(READING_PATTERN), F.lit("bad_reading"))
    )


def weather_reading(value: Column | str) -> Column:
    """Signed reading in tenths of a degree; only meaningful on well-formed lines."""
    return F.when(weather_well_formed(value), weather_part(value, "reading").cast("int"))


def weather_valid(reading: Column, quality: Column) -> Column:
    """A reading that is not the missing sentinel and has a trusted quality code."""
    return F.coalesce(
        (reading != F.lit(MISSING_READING)) & quality.isin(*ACCEPTED_QUALITY), F.lit(False)
    )


def weather_number(value: Column | str, name: str, missing: int) -> Column:
    """Field ``name`` as an integer in its unscaled unit.

    NULL when the line ends before the field does, when it isn't digits after
    an optional sign, and when it holds the ``missing`` value.
    """
    text = weather_part(value, name)
    whole = (F.length(text) == WEATHER_LAYOUT[name][1]) & text.rlike("^[+-]?[0-9]+\\z")
    number = F.when(whole, text.cast("int"))
    return F.nullif(number, F.lit(missing))


def weather_station_key(value: Column | str) -> Column:
    return F.concat(weather_part(value, "usaf"), F.lit("-"), weather_part(value, "wban"))


def weather_observed_at(value: Column | str) -> Column:
    """Date and time (yyyyMMddHHmm) as TIMESTAMP_NTZ, NULL when not a real one."""
    text = weather_part(value, "observed_at")
    ok = text.rlike("^[0-9]{12}\\z")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).cast("int"),
            F.substring(text, 5, 2).cast("int"),
            F.substring(text, 7, 2).cast("int"),
            F.substring(text, 9, 2).cast("int"),
            F.substring(text, 11, 2).cast("int"),
            F.lit(0),
        ),
    )


def weather_day(value: Column | str) -> Column:
    """The yyyyMMdd date as DATE, NULL when not a real one."""
    text = weather_part(value, "date")
    year, month, day = (F.substring(text, start, n).cast("int") for start, n in ((1, 4), (5, 2), (7, 2)))
    real = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike("^[0-9]{8}\\z"), real.cast("date"))


def log_fields(value: Column | str) -> Column:
    """Fields of an access-point log line, split at single spaces."""
    return split_fields(_col(value), " ")


def normalized_mac(parts: Column, position: int = 7) -> Column:
    """Lower-cased field ``position`` when it is a MAC address, else NULL."""
    mac = F.lower(field(parts, position))
    return F.when(mac.rlike(MAC_PATTERN), mac)


def edge_fields(value: Column | str) -> Column:
    """Fields of an edge or rank line, split at every tab or comma."""
    return split_fields(_col(value), TAB_OR_COMMA, literal=False)


def edge_endpoints(parts: Column) -> tuple[Column, Column]:
    """(src, dst) as BIGINT, each NULL when not a positive 64-bit digit string."""
    return positive_bigint(field(parts, 1)), positive_bigint(field(parts, 2))


def edge_reject_reason(parts: Column) -> Column:
    """'too_few_fields', 'not_a_number' or NULL for a valid edge line."""
    src, dst = edge_endpoints(parts)
    return F.when(field_count(parts) < 2, F.lit("too_few_fields")).when(
        src.isNull() | dst.isNull(), F.lit("not_a_number")
    )


def rank_value(parts: Column) -> Column:
    """Field 2 as a DOUBLE when it is a decimal number, else NULL."""
    text = field(parts, 2)
    return F.when(F.coalesce(text.rlike(RANK_PATTERN), F.lit(False)), text.try_cast("double"))


def wall_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, whatever the session's time zone."""
    days = F.unix_date(ntz.cast("date")).cast("bigint")
    seconds = (days * 24 + F.hour(ntz)) * 3600 + F.minute(ntz) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("bigint")


def from_wall_micros(micros: Column) -> Column:
    """Inverse of :func:`wall_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
