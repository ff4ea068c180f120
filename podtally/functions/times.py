"""Timestamp parsing and formatting.

Request times arrive as text in mixed shapes.  ``try_cast`` alone accepts
junk such as ``T18:00:00`` (today at 18:00) or a bare year, so each shape is
recognised first and only then converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import strip_whitespace

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
# Date-time with optional 1-9 fraction digits and optional zone.
DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
EPOCH_SECONDS = r"^\d+$"

# Unix seconds of 0001-01-01 and 9999-12-31T23:59:59, the timestamp range.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def parse_trimmed_instant(text: Column) -> Column:
    """``parse_instant`` for text that is already trimmed.  Pass a column
    reference: the text is read by several branches."""
    as_date_time = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    seconds = text.try_cast("long")
    return (
        F.when(text.rlike(DATE_TIME), as_date_time.try_cast("timestamp"))
        .when(text.rlike(DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(
            text.rlike(EPOCH_SECONDS) & seconds.between(_MIN_EPOCH, _MAX_EPOCH),
            F.timestamp_seconds(seconds),
        )
    )


def parse_instant(col: Column) -> Column:
    """Parse request-time text into a UTC instant (``TimestampType``).

    Accepted after trimming: ``YYYY-MM-DD`` (midnight UTC);
    ``YYYY-MM-DDThh:mm:ss`` with optional ``.`` and 1-9 digits (kept to the
    microsecond) and optional ``Z`` or ``+hh:mm``/``-hh:mm`` (no zone is UTC);
    or digits only, read as Unix seconds.  Impossible dates, other text,
    ``''`` and null give null.  The result does not depend on the session
    time zone: zone-less text is read as UTC explicitly.

    The trimmed text is used by several branches; ``with_instant`` computes
    it once in its own projection, which is preferable inside larger plans.
    """
    return parse_trimmed_instant(strip_whitespace(col))


def with_instant(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the instant parsed from ``text_col``, trimming once."""
    trimmed = f"_{out_col}_text"
    staged = df.withColumn(trimmed, strip_whitespace(F.col(text_col).cast("string")))
    return staged.withColumn(out_col, parse_trimmed_instant(F.col(trimmed))).drop(trimmed)


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ss`` in UTC, whatever the session's time zone."""
    seconds = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400)).cast("int")
    two = lambda n: F.lpad(F.floor(n).cast("string"), 2, "0")
    clock = F.concat_ws(":", two(seconds / 3_600), two(F.pmod(seconds, F.lit(3_600)) / 60), two(F.pmod(seconds, F.lit(60))))
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)


def rfc3339_utc(ts: Column) -> Column:
    """Format an instant as RFC 3339 UTC text: ``YYYY-MM-DDThh:mm:ss``, then
    ``.`` and six digits only when the microseconds are not zero, then
    ``+00:00``."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    whole = _utc_text(ts)
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(whole, fraction, F.lit("+00:00")))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    hour_us = 3_600 * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(hour_us)))


def hour_label(ts: Column) -> Column:
    """Label of the UTC hour holding ``ts``: ``YYYY-MM-DDTHH:00:00+00:00``."""
    return F.concat(_utc_text(hour_start(ts)), F.lit("+00:00"))


def day_start(ts: Column, offset_seconds: int = 0) -> Column:
    """Start of the 24-hour counting window holding ``ts``.

    Windows are half-open ``[M + offset, M + offset + 86400 s)`` for UTC
    midnights ``M``; offset 3600 starts each day at 01:00 UTC."""
    day_us = 86_400 * 1_000_000
    off_us = (offset_seconds % 86_400) * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(off_us), F.lit(day_us)))
