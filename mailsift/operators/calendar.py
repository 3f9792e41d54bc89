"""Calendar fields from sender-local time, zone offsets and coarse zone regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.dates import offset_hours

AMERICAS = "Americas"
EUROPE_AFRICA = "Europe/Africa"
MIDDLE_EAST = "Middle East/South Asia"
ASIA_PACIFIC = "Asia-Pacific"
OCEANIA = "Oceania/Pacific"
UNKNOWN = "Unknown"


def timezone_region(hours: Column, scheme: str = "current") -> Column:
    """Region of an offset in hours.

    ``current``: Americas [-12,-4), Europe/Africa [-4,2], Middle East/South Asia
    (2,6], Asia-Pacific (6,10], Oceania/Pacific (10,14], otherwise Unknown.
    ``legacy`` cuts left-closed at -3, 3, 6 and 10.
    """
    if scheme == "legacy":
        return (
            F.when(hours.isNull(), F.lit(UNKNOWN))
            .when((hours >= -12) & (hours < -3), AMERICAS)
            .when((hours >= -3) & (hours < 3), EUROPE_AFRICA)
            .when((hours >= 3) & (hours < 6), MIDDLE_EAST)
            .when((hours >= 6) & (hours < 10), ASIA_PACIFIC)
            .when((hours >= 10) & (hours <= 14), OCEANIA)
            .otherwise(UNKNOWN)
        )
    return (
        F.when(hours.isNull(), F.lit(UNKNOWN))
        .when((hours >= -12) & (hours < -4), AMERICAS)
        .when((hours >= -4) & (hours <= 2), EUROPE_AFRICA)
        .when((hours > 2) & (hours <= 6), MIDDLE_EAST)
        .when((hours > 6) & (hours <= 10), ASIA_PACIFIC)
        .when((hours > 10) & (hours <= 14), OCEANIA)
        .otherwise(UNKNOWN)
    )


def is_night(hour: Column, start: int = 22, end: int = 6) -> Column:
    """Night flag for hours >= start or <= end (both inclusive)."""
    return ((hour >= start) | (hour <= end)).cast("int")


def calendar_features(
    df: DataFrame, local: str = "date", offset: str = "timezone_offset", night=(22, 6), scheme: str = "current"
) -> DataFrame:
    """Per message: calendar fields of local time, offset hours, region and region flags."""
    t = F.col(local)
    hours = offset_hours(F.col(offset))
    wd = F.weekday(t)
    region = timezone_region(hours, scheme)
    return df.select(
        "*",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.date_format(t, "MMMM").alias("month_name"),
        F.dayofmonth(t).alias("day"),
        wd.alias("weekday"),
        F.date_format(t, "EEEE").alias("day_name"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        (wd >= 5).cast("int").alias("is_weekend"),
        is_night(F.hour(t), *night).alias("is_night"),
        hours.alias("offset_hours"),
        region.alias("timezone_region"),
        (region == MIDDLE_EAST).cast("int").alias("is_middle_east"),
        region.isin(MIDDLE_EAST, ASIA_PACIFIC).cast("int").alias("is_high_risk_region"),
    )


CALENDAR_COLUMNS = [
    "email_id",
    "year",
    "month",
    "month_name",
    "day",
    "weekday",
    "day_name",
    "hour",
    "minute",
    "is_weekend",
    "is_night",
    "offset_hours",
    "timezone_region",
    "is_middle_east",
    "is_high_risk_region",
]


def filter_valid_time(
    cal: DataFrame, years=(1990, 2025), offsets=(-12.0, 14.0), drop_unknown: bool = True
) -> DataFrame:
    """Keep rows with a plausible year and offset; optionally drop the Unknown region."""
    keep = F.col("year").between(*years) & F.col("offset_hours").between(*offsets)
    if drop_unknown:
        keep = keep & (F.col("timezone_region") != UNKNOWN)
    return cal.filter(keep)
