"""Date and time expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.columns import column

SATURDAY = 5


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(date_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def midnight(day: date) -> Column:
    """Return a TIMESTAMP_NTZ literal for the start of ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def weekend_flag(timestamp: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for weekdays and nulls."""
    return F.when(F.weekday(date_of(timestamp)) >= SATURDAY, 1).otherwise(0)


def night_flag(
    timestamp: Column | str, first_day_hour: int = 6, last_day_hour: int = 20
) -> Column:
    """Return 1 for hours outside the inclusive daytime range, and 0 for daytime hours and nulls."""
    return F.when(
        ~F.hour(column(timestamp)).between(first_day_hour, last_day_hour), 1
    ).otherwise(0)
