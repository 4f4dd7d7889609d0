"""Scalar column helpers: id prefixes, calendar days, label classes, map scaling."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(c) -> Column:
    """Drop the first three characters (a type prefix such as ``t3_``), whatever they are.

    Shorter text gives ``''``; NULL stays NULL.
    """
    return F.substring(_col(c), 4, 2147483647)


def utc_day(epoch_seconds) -> Column:
    """UTC calendar date of an epoch-seconds value; independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def local_day(epoch_seconds, tz: str = "UTC") -> Column:
    """Calendar date in time zone `tz` at an epoch-seconds instant (daylight saving included).

    The instant becomes a UTC wall-clock TIMESTAMP_NTZ by interval arithmetic, then
    ``convert_timezone`` moves it to `tz`; no step reads the session time zone.
    """
    if tz.upper() == "UTC":
        return utc_day(epoch_seconds)
    wall_utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=_col(epoch_seconds).cast("decimal(18,6)")
    )
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))


def strip_space(c) -> Column:
    """Remove leading and trailing white space (tabs, newlines and Unicode spaces too)."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def label_class(c) -> Column:
    """Stance label text to a class: trimmed '1' is 'positive', trimmed '-1' 'negative'.

    Anything else (NULL, '', 'x', '1.0', '0') is 'neither'.  Comparing text rather than
    casting keeps dirty values from failing the job under ANSI mode.
    """
    t = strip_space(c)
    return (
        F.when(t == F.lit("1"), F.lit("positive"))
        .when(t == F.lit("-1"), F.lit("negative"))
        .otherwise(F.lit("neither"))
    )


def is_usable_label(c) -> Column:
    """True when the trimmed label is exactly '1', '0' or '-1'."""
    return F.coalesce(strip_space(c).isin("1", "0", "-1"), F.lit(False))


def positive_target(c) -> Column:
    return (label_class(c) == F.lit("positive")).cast("int")


def negative_target(c) -> Column:
    return (label_class(c) == F.lit("negative")).cast("int")


def map_intensity(rate, vmin: float = 0.0, vmax: float = 1.0) -> Column:
    """Colour intensity of a rate on the map scale: 1 - sqrt((rate - vmin) / (vmax - vmin))."""
    return F.lit(1.0) - F.sqrt((_col(rate) - F.lit(vmin)) / F.lit(vmax - vmin))


def parse_day_key(c) -> Column:
    """Parse a ``yyyyMMdd`` day key; anything but eight digits forming a real date is NULL."""
    key = _col(c)
    return F.when(
        key.rlike("^[0-9]{8}$"), F.try_to_date(key, "yyyyMMdd")
    )


def class_probability(vector_col) -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(_col(vector_col)).getItem(1)
