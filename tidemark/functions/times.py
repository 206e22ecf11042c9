"""Extended ISO-8601 event times.

Accepted text is ``YYYY-MM-DD``, optionally followed by ``T`` or a space and
``hh:mm[:ss[.fraction]]`` with an optional ``Z`` or ``+hh:mm``/``-hh:mm``
offset.  Dates must be real calendar dates, there is no padding, and a time
without an offset is UTC.  Fractions beyond microseconds are truncated.
"""

from pyspark.sql import Column, functions as F

_DAY_MICROS = 86_400_000_000
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_iso_utc(c: Column) -> Column:
    """Parse ISO text to a UTC timestamp; NULL when the text is not valid.

    One regular-expression match checks the shape.  Spark's own cast then reads the text before the offset as
    UTC, whatever the session time zone, and the offset is taken off.
    """
    n = F.length(c)
    has_off = (n >= 22) & F.substring(c, -6, 1).isin("+", "-")
    text = F.when(has_off, F.substr(c, F.lit(1), n - 6)).otherwise(F.rtrim(c, F.lit("Z")))
    rest = F.when(F.length(text) == 10, F.lit("T00:00:00Z")).when(F.length(text) == 16, F.lit(":00Z")).otherwise(F.lit("Z"))
    local = F.concat(text, rest).try_cast("timestamp")
    off_h, off_m = F.substring(c, -5, 2).try_cast("int"), F.substring(c, -2, 2).try_cast("int")
    minutes = F.when((off_h <= 23) & (off_m <= 59), off_h * 60 + off_m)
    sign = F.when(F.substring(c, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = F.timestamp_micros(F.unix_micros(local) - sign * minutes * F.lit(60_000_000).cast("long"))
    return F.when(c.rlike(ISO_PATTERN) & ~F.startswith(c, F.lit("0000")), F.when(has_off, shifted).otherwise(local))


def iso_z_text(ts: Column) -> Column:
    """UTC time as ``yyyy-MM-ddTHH:mm:ssZ``, with six fraction digits only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(
        micros == 0, F.concat(whole, F.lit("Z"))
    ).otherwise(F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).try_cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the timestamp's UTC day."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _DAY_MICROS) * _DAY_MICROS)
